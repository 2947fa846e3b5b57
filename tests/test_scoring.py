"""Scoring path: ages, joins, verdicts, quarantine and the expected-result SQL on real tables."""

import pytest
from pyspark.sql import functions as F

from txnwatch.functions import features as fx
from txnwatch.operators import scoring
from txnwatch.operators.joins import join_dimension
from txnwatch.plans import scoring_jobs, table_jobs
from txnwatch.schemas import ACCOUNT_SCHEMA
from txnwatch.session import utc_timestamp

from .helpers import duck, rows, sql_rows, ts


def _messages(spark, payloads):
    return spark.createDataFrame(
        [(0, i, p) for i, p in enumerate(payloads)], "kafka_partition int, msg_offset bigint, payload string"
    )


def _pay(account, count=1, amount=10.0, time="2024-09-19 02:30:00"):
    acc = "null" if account is None else str(account)
    return (f'{{"account_id": {acc}, "transaction_amount": {amount}, "transaction_time": "{time}", '
            f'"location": "USA", "transaction_method": "PayPal", "user_transactions_last_24h": {count}}}')


def test_account_age_golden(spark):
    acc = spark.createDataFrame([(11111, ts("2022-09-18 14:35:22")), (22222, ts("2021-08-05 09:15:37"))],
                                ACCOUNT_SCHEMA)
    age = fx.account_age_days(F.col("signup_time"), utc_timestamp("2024-09-19 02:35:22"))
    got = {r[0]: (r[1], r[2]) for r in acc.select("account_id", age, fx.stored_account_age(age)).collect()}
    assert got[11111] == (731.5, 732)
    assert got[22222][0] == pytest.approx(1140.722, abs=1e-3) and got[22222][1] == 1141


def test_age_sign_and_range(spark):
    acc = spark.createDataFrame([(1, ts("2030-01-01 00:00:00")), (2, ts("1950-01-01 00:00:00"))], ACCOUNT_SCHEMA)
    age = fx.account_age_days(F.col("signup_time"), utc_timestamp("2024-01-01 00:00:00"))
    got = dict(acc.select("account_id", age).collect())
    assert got[1] < 0 and got[2] > 27000


def test_join_drops_unknown_and_null_and_multiplies_duplicates(spark):
    msgs = _messages(spark, [_pay(1), _pay(2), _pay(None), _pay(3, count=9), "junk"])
    acc = spark.createDataFrame(
        [(1, ts("2020-01-01 00:00:00")), (3, ts("2020-01-01 00:00:00")), (3, None), (None, ts("2020-01-01 00:00:00"))],
        ACCOUNT_SCHEMA,
    )
    out = scoring.score_messages(msgs, acc, "2024-01-01 00:00:00").collect()
    assert sorted(r["msg_offset"] for r in out) == [0, 3, 3]
    three = [r for r in out if r["msg_offset"] == 3]
    assert {r["account_age"] for r in three} == {1461, None}
    assert all(r["is_fraud"] for r in three)
    rejected = {r["msg_offset"]: r["reason"] for r in scoring.rejected_messages(msgs, acc).collect()}
    assert rejected == {1: "unknown_account", 2: "null_account", 4: "unparseable"}


def test_null_count_keeps_row_with_null_verdict(spark):
    msgs = _messages(spark, [_pay(1).replace('"user_transactions_last_24h": 1', '"user_transactions_last_24h": null')])
    acc = spark.createDataFrame([(1, ts("2020-01-01 00:00:00"))], ACCOUNT_SCHEMA)
    out = scoring.score_messages(msgs, acc, "2024-01-01 00:00:00").collect()
    assert len(out) == 1 and out[0]["is_fraud"] is None


@pytest.mark.parametrize(
    "job,sql",
    [
        (scoring_jobs.parse_transactions_job, scoring_jobs.PARSE_TRANSACTIONS_SQL),
        (scoring_jobs.enrich_accounts_job, scoring_jobs.ENRICH_ACCOUNTS_SQL),
        (scoring_jobs.score_transactions_job, scoring_jobs.SCORE_TRANSACTIONS_SQL),
        (scoring_jobs.batch_scoring_job, scoring_jobs.BATCH_SCORING_SQL),
        (scoring_jobs.rejected_messages_job, scoring_jobs.REJECTED_MESSAGES_SQL),
        (scoring_jobs.scoring_counts_job, scoring_jobs.SCORING_COUNTS_SQL),
        (scoring_jobs.account_age_days_job, scoring_jobs.ACCOUNT_AGE_DAYS_SQL),
        (table_jobs.merge_feeds_job, table_jobs.MERGE_FEEDS_SQL),
        (table_jobs.backfill_scoring_job, table_jobs.BACKFILL_SCORING_SQL),
        (table_jobs.append_to_store_job, table_jobs.APPEND_TO_STORE_SQL),
        (table_jobs.key_violations_job, table_jobs.KEY_VIOLATIONS_SQL),
        (table_jobs.retried_write_report_job, table_jobs.RETRIED_WRITE_REPORT_SQL),
    ],
)
@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_jobs_match_expected_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert rows(job(spark, tables)) == sql_rows(duck(tables), sql)


def test_every_message_accounted_once(spark, odd_tables):
    scored = scoring_jobs.batch_scoring_job(spark, odd_tables)
    rejected = scoring_jobs.rejected_messages_job(spark, odd_tables)
    msgs = spark.read.parquet(f"{odd_tables}/payment_messages.parquet")
    stored_keys = scoring_jobs.scored_message_rows(spark, odd_tables).select("kafka_partition", "msg_offset").distinct()
    assert stored_keys.count() + rejected.count() == msgs.count()
    ids = scored.select("transaction_id")
    assert ids.distinct().count() == scored.count() and ids.where("transaction_id is null").count() == 0


def test_message_lateness_matches_expected_sql(spark, odd_tables):
    got = rows(scoring_jobs.message_lateness_job(spark, odd_tables))
    assert got == sql_rows(duck(odd_tables), scoring_jobs.MESSAGE_LATENESS_SQL)
    total = sum(r[1] for r in got)
    assert total == spark.read.parquet(f"{odd_tables}/payment_messages.parquet").count()


def test_training_csv_round_trip_is_exact(spark, odd_tables):
    back = table_jobs.training_csv_roundtrip_job(spark, odd_tables)
    original = spark.read.parquet(f"{odd_tables}/training_samples.parquet")
    assert back.dtypes == original.dtypes
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_account_age_ignores_daylight_saving_in_the_session_zone(spark):
    acc = spark.createDataFrame([(1, ts("2024-03-09 12:00:00"))], ACCOUNT_SCHEMA)
    age = fx.account_age_days(F.col("signup_time"), utc_timestamp("2024-03-11 12:00:00"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert acc.select(age).first()[0] == 2.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_accounts_by_the_million_are_not_broadcast(spark):
    payments, accounts = spark.range(3).toDF("account_id"), spark.range(3).toDF("account_id")
    plans = {rows: join_dimension(payments, accounts, "account_id", dim_rows=rows)._jdf.queryExecution().logical().toString()
             for rows in (200_000, 2_000_000)}
    assert "broadcast" in plans[200_000] and "broadcast" not in plans[2_000_000]
