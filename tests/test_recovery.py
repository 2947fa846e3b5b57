"""Streams after a crash, moving clocks, and inputs that are not quite what they should be."""

import datetime as dt
import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows, ts
from txnwatch.functions.features import format_wire_time
from txnwatch.functions.parsing import parse_payload
from txnwatch.operators import scoring
from txnwatch.plans import table_jobs
from txnwatch.schemas import MESSAGE_SCHEMA, STORED_SCHEMA
from txnwatch.sources.accounts import AccountSnapshot
from txnwatch.streaming import metrics as smetrics
from txnwatch.streaming.history import AccountCounts, current_counts
from txnwatch.streaming.scoring import ScoringBatches
from txnwatch.streaming.sinks import BatchTable, IdStore

AS_OF = "2024-03-31 00:00:00"


def messages(spark, payloads, first=0):
    return spark.createDataFrame([("t", 0, first + i, ts(AS_OF), None, p) for i, p in enumerate(payloads)], MESSAGE_SCHEMA)


def payment(account):
    return json.dumps({"account_id": account, "transaction_amount": 5.0, "transaction_time": "2024-03-30 10:00:00",
                       "location": "Japan", "transaction_method": "card", "user_transactions_last_24h": 1})


def test_half_written_batch_and_changed_accounts_give_each_row_and_id_once(spark, scratch):
    def handler(known):
        table = spark.createDataFrame([(k, ts("2020-01-01 00:00:00")) for k in known], "account_id bigint, signup_time timestamp")
        return ScoringBatches(AccountSnapshot(lambda: table), AS_OF, IdStore(f"{scratch}/store", 10), BatchTable(f"{scratch}/bad"))

    first, second = messages(spark, map(payment, [1, 2, 3])), messages(spark, map(payment, [1, 4]), 3)
    handler([1, 2, 3])(first, 0)
    # The job stopped after the rows were written and before the batch was logged.
    os.rename(f"{scratch}/store/_batches/b=0", f"{scratch}/lost")
    handler([1, 2])(first, 0)
    handler([1, 2, 4])(second, 1)
    handler([1, 2, 3, 4])(second, 1)
    found = IdStore(f"{scratch}/store").read(spark, ["transaction_id", "account_id"])
    assert rows(found) == [(11, 1), (12, 2), (13, 1), (14, 4)]


def test_live_metrics_follow_the_clock(spark, scratch):
    def stored(*times):
        return spark.createDataFrame([(i, 1, 5.0, ts(t), "Japan", "card", 1, 0, 1, True) for i, t in enumerate(times)], STORED_SCHEMA)

    clock = iter([ts("2024-03-30 10:05:00"), ts("2024-03-30 10:12:00"), ts("2024-03-30 11:00:00")])
    state = smetrics.MetricState(scratch)
    handler = smetrics.MetricBatches(state, lambda: next(clock), "10 minutes", snapshot=True)
    seen = []
    for batch_id, times in enumerate([["2024-03-30 10:00:00", "2024-03-30 10:04:00"], ["2024-03-30 10:11:00"], []]):
        handler(stored(*times) if times else stored("2024-03-30 10:00:00").limit(0), batch_id)
        seen.append(state.snapshot.current(spark).where("metric = 'recent_fraud_count'").first()["value"])
    assert seen == [2.0, 2.0, 0.0]
    latest = state.snapshot.current(spark).where("metric = 'latest_frauds'").first()
    assert json.loads(latest["details"])["location"] == "Japan"


def test_live_metrics_refresh_without_new_payments(spark, scratch):
    feed = f"{scratch}/feed"
    spark.createDataFrame([(1, 1, 5.0, dt.datetime.now(dt.timezone.utc), "Japan", "card", 1, 0, 1, True)], STORED_SCHEMA).write.parquet(feed)
    query = smetrics.start_live_metrics(spark.readStream.schema(STORED_SCHEMA).parquet(feed), f"{scratch}/state", f"{scratch}/checkpoint",
                                        trigger={"processingTime": "1 second"})
    try:
        for _ in range(60):
            query.awaitTermination(2)
            log = BatchTable(f"{scratch}/state/snapshot").log(spark)
            if log is not None and log.count() >= 3:
                break
    finally:
        query.stop()
    assert query.exception() is None and log.count() >= 3


@pytest.mark.parametrize("payload", ["{'account_id': 5}", '{"account_id": 5} trailing', '{"account_id": 5} {"account_id": 6}',
                                     '{"account_id": 5}, {"account_id": 6}', '{"account_id": 5}]', '[{"account_id": 5}]',
                                     '{"account_id": 5}],[{}', 'null', '5', '', '{}, {}', '{"account_id": 5'])
def test_text_that_is_not_one_json_object_is_quarantined(spark, payload):
    parsed = messages(spark, [payload]).select(parse_payload(F.col("payload")).alias("p")).first()["p"]
    assert parsed["account_id"] is None and not parsed["is_object"]
    accounts = spark.createDataFrame([(5, None)], "account_id bigint, signup_time timestamp")
    assert scoring.rejected_messages(messages(spark, [payload]), accounts).first()["reason"] == "unparseable"


def test_space_around_an_object_is_fine_but_not_inside_a_time(spark):
    parsed = messages(spark, [' {"account_id": 5, "transaction_time": "2024-03-30 10:00:00\\n"} \n']).select(
        parse_payload(F.col("payload")).alias("p")).first()["p"]
    assert parsed["account_id"] == 5 and parsed["transaction_time"] is None


def test_counts_start_with_a_batch_of_junk(spark, scratch):
    handler = AccountCounts(f"{scratch}/events")
    handler(messages(spark, ["junk", None]), 0)
    handler(messages(spark, [payment(1), payment(1)], 2), 1)
    assert [r["count_24h"] for r in current_counts(spark, AccountCounts(f"{scratch}/events")).collect()] == [2, 2]


def test_wire_time_in_a_daylight_saving_gap(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([(ts("2024-03-10 02:30:00"),), (ts("1969-12-31 23:59:59"),), (None,)], "t timestamp")
        assert [r[0] for r in times.select(format_wire_time(F.col("t"))).collect()] == ["2024-03-10 02:30:00", "1969-12-31 23:59:59", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_account_snapshot_belongs_to_its_session(spark, small_tables):
    assert table_jobs.read_accounts_job(spark, small_tables).count() > 0
    assert all(key[0] == spark.sparkContext.applicationId for key in table_jobs._SNAPSHOTS)
