"""Stream equals batch across micro-batches, a restart and a replayed batch."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from txnwatch.operators import metrics as m
from txnwatch.operators import scoring
from txnwatch.operators.ids import number_scored_messages
from txnwatch.schemas import MESSAGE_SCHEMA, STORED_COLUMNS, STORED_SCHEMA
from txnwatch.sources.accounts import AccountSnapshot, typed_accounts
from txnwatch.streaming import metrics as smetrics
from txnwatch.streaming.scoring import ScoringBatches, start_scoring
from txnwatch.streaming.sinks import BatchTable, IdStore

from .helpers import rows

AS_OF = "2024-03-31 00:00:00"


def _write_parts(df, folder, order, n=3):
    keyed = df.withColumn("_part", F.ntile(n).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, n + 1):
        path = os.path.join(folder, f"part-{i}")
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _run(spark, schema, live, start_fn):
    return start_fn(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(live, "*")))


def test_scoring_stream_equals_batch_with_restart_and_replay(spark, small_tables, scratch):
    msgs = spark.read.parquet(f"{small_tables}/payment_messages.parquet")
    acc_path = f"{small_tables}/accounts.parquet"
    parts = _write_parts(msgs, os.path.join(scratch, "staged"), ["kafka_partition", "msg_offset"])
    live = os.path.join(scratch, "feed")
    os.makedirs(live)
    snapshot = AccountSnapshot(lambda: typed_accounts(spark.read.parquet(acc_path)))
    store = IdStore(os.path.join(scratch, "store"))
    quarantine = BatchTable(os.path.join(scratch, "quarantine"))
    handler = ScoringBatches(snapshot, AS_OF, store, quarantine)
    ckpt = os.path.join(scratch, "ckpt")
    os.symlink(parts[0], os.path.join(live, "p0"))
    _run(spark, MESSAGE_SCHEMA, live, lambda s: start_scoring(s, handler, ckpt, trigger={"availableNow": True})).awaitTermination()
    for i, p in enumerate(parts[1:], 1):
        os.symlink(p, os.path.join(live, f"p{i}"))
    _run(spark, MESSAGE_SCHEMA, live, lambda s: start_scoring(s, handler, ckpt, trigger={"availableNow": True})).awaitTermination()
    handler(spark.read.parquet(parts[0]), 0)  # a replayed micro-batch
    streamed = store.read(spark, STORED_COLUMNS)
    batch = number_scored_messages(scoring.score_messages(msgs, typed_accounts(spark.read.parquet(acc_path)), AS_OF))
    assert rows(streamed) == rows(batch)
    rejected = scoring.rejected_messages(msgs, typed_accounts(spark.read.parquet(acc_path)))
    assert rows(quarantine.read(spark, ["kafka_partition", "msg_offset", "reason", "payload"])) == rows(rejected)


def test_metric_stream_equals_batch(spark, odd_tables, scratch):
    st = spark.read.parquet(f"{odd_tables}/scored_transactions.parquet")
    parts = _write_parts(st, os.path.join(scratch, "staged"), ["transaction_id"], n=4)
    live = os.path.join(scratch, "feed")
    os.makedirs(live)
    for i, p in enumerate(parts):
        os.symlink(p, os.path.join(live, f"p{i}"))
    state = smetrics.MetricState(os.path.join(scratch, "state"))
    handler = smetrics.MetricBatches(state, AS_OF, "7 days", snapshot=True)
    q = _run(spark, STORED_SCHEMA, live, lambda s: smetrics.start_metrics(
        s, handler, os.path.join(scratch, "ckpt"), trigger={"availableNow": True}))
    q.awaitTermination()
    assert rows(smetrics.per_bucket_result(spark, state)) == rows(m.fraud_per_minute(st))
    assert rows(smetrics.latest_result(spark, state)) == rows(m.latest_frauds(st))
    assert rows(smetrics.rate_by_method_result(spark, state)) == rows(m.fraud_rate_by_method(st, AS_OF, "7 days"))
    assert rows(smetrics.by_country_result(spark, state)) == rows(m.fraud_by_country(st, AS_OF, "7 days"))
    counts = smetrics.recent_counts_result(spark, state, AS_OF).first()
    assert counts["total_fraud_count"] == m.recent_fraud_count(st, AS_OF, "7 days").first()[0]
    assert state.snapshot.current(spark).select("metric").distinct().count() == 7


def test_account_snapshot_refresh_admits_later_accounts(spark, scratch):
    from txnwatch.schemas import ACCOUNT_SCHEMA

    from .helpers import ts

    path = os.path.join(scratch, "accounts")
    spark.createDataFrame([(1, ts("2020-01-01 00:00:00"))], ACCOUNT_SCHEMA).write.parquet(path)
    snapshot = AccountSnapshot(lambda: typed_accounts(spark.read.parquet(path)))
    msgs = spark.createDataFrame(
        [(0, i, f'{{"account_id": {a}, "user_transactions_last_24h": 1}}') for i, a in enumerate([1, 2])],
        "kafka_partition int, msg_offset bigint, payload string",
    )
    first = scoring.score_messages(msgs, snapshot.get(), AS_OF, accounts_rows=snapshot.rows)
    assert sorted(r["account_id"] for r in first.collect()) == [1]
    # An account created after the job started.
    spark.createDataFrame([(2, ts("2024-03-30 00:00:00"))], ACCOUNT_SCHEMA).write.mode("append").parquet(path)
    cached = scoring.score_messages(msgs, snapshot.get(), AS_OF, accounts_rows=snapshot.rows)
    assert sorted(r["account_id"] for r in cached.collect()) == [1]
    snapshot.refresh()
    fresh = scoring.score_messages(msgs, snapshot.get(), AS_OF, accounts_rows=snapshot.rows)
    assert sorted(r["account_id"] for r in fresh.collect()) == [1, 2]


def test_stream_24h_counts_include_late_arrivals(spark, scratch):
    import datetime as dt
    import json

    from txnwatch.streaming.history import AccountCounts, current_counts, start_counts

    base = dt.datetime(2024, 3, 10, 12, 0, 0)
    # Made-up payments: account 1 is busy; the last message arrives late, dated before the others.
    events = [(1, base), (1, base + dt.timedelta(hours=3)), (2, base), (1, base + dt.timedelta(hours=23, minutes=59)),
              (1, base + dt.timedelta(days=1, hours=1)), (None, base), (1, base - dt.timedelta(minutes=30))]
    msgs = [(0, i, json.dumps({"account_id": a, "transaction_time": t.strftime("%Y-%m-%d %H:%M:%S"),
                               "user_transactions_last_24h": 1}))
            for i, (a, t) in enumerate(events)]
    df = spark.createDataFrame(msgs, "kafka_partition int, msg_offset bigint, payload string").selectExpr(
        "'raw_transactions' AS topic", "kafka_partition", "msg_offset", "CAST(NULL AS timestamp) AS broker_time",
        "CAST(NULL AS binary) AS msg_key", "payload")
    parts = _write_parts(df, os.path.join(scratch, "staged"), ["msg_offset"], n=3)
    live = os.path.join(scratch, "feed")
    os.makedirs(live)
    handler = AccountCounts(os.path.join(scratch, "counts"))
    ckpt = os.path.join(scratch, "ckpt")
    for i, p in enumerate(parts):
        os.symlink(p, os.path.join(live, f"p{i}"))
        _run(spark, MESSAGE_SCHEMA, live, lambda s: start_counts(s, handler, ckpt, trigger={"availableNow": True})).awaitTermination()
    got = {r["msg_offset"]: r["count_24h"] for r in current_counts(spark, handler).collect()}
    want = {}
    for i, (a, t) in enumerate(events):
        if a is not None:
            want[i] = sum(1 for b, u in events if b == a and t - dt.timedelta(days=1) <= u <= t)
    assert got == want
