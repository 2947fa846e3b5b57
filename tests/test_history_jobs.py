"""Journeys, training rows from history, counts kept by a stream, store repair and calibrated probabilities."""

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.helpers import duck, rows, sql_rows, ts
from txnwatch.operators.repair import store_differences
from txnwatch.plans import calibration, history_jobs, table_jobs
from txnwatch.schemas import FEATURES, MESSAGE_SCHEMA, STORED_SCHEMA
from txnwatch.streaming import history

START = ts("2024-03-01 00:00:00")


@pytest.mark.parametrize("job, sql", [
    (history_jobs.impossible_travel_job, history_jobs.IMPOSSIBLE_TRAVEL_SQL),
    (history_jobs.training_from_history_job, history_jobs.TRAINING_FROM_HISTORY_SQL),
])
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_jobs_equal_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    found = rows(job(spark, folder))
    assert found and found == sql_rows(duck(folder), sql)


def stored_row(i, account, time, place="Japan", amount=5.0):
    return (i, account, amount, time, place, "card", 10, 0, 1, False)


def test_travel_over_midnight_and_within_one_moment(spark):
    places = spark.createDataFrame([("Japan", 36.0, 138.0), ("Brazil", -10.0, -55.0), ("Japan", 36.0, 138.0)], "country string, latitude double, longitude double")
    late = START + dt.timedelta(hours=23, minutes=59)
    stored = spark.createDataFrame([
        stored_row(1, 1, late), stored_row(2, 1, late + dt.timedelta(minutes=2), "Brazil"), stored_row(3, 1, late + dt.timedelta(days=9)),
        stored_row(4, 2, late), stored_row(5, 2, late, "Brazil"), stored_row(6, 2, late, "japan"), stored_row(7, None, late, "Brazil"),
    ], STORED_SCHEMA)
    found = {(r["previous_id"], r["transaction_id"], r["seconds"]) for r in history_jobs.impossible_travel(stored, places).collect()}
    assert found == {(1, 2, 120.0), (4, 5, 0.0)}
    assert history_jobs.impossible_travel(stored.limit(0), places).count() == 0


@pytest.mark.parametrize("batches", [1, 4])
def test_stream_counts_equal_brute_force(spark, scratch, batches):
    rng, messages, expected = random.Random(batches), [], {}
    for i in range(300):
        account = rng.choice([1, 1, 2, None])
        time = START + dt.timedelta(seconds=rng.choice([0, 86400, 86401, rng.randrange(5 * 86400)]))
        text = json.dumps({"account_id": account, "transaction_time": time.strftime("%Y-%m-%d %H:%M:%S")})
        messages.append(("t", 0, i, START, None, text if i % 9 else "junk"))
        if account and i % 9:
            expected[i] = (account, time)
    handler = history.AccountCounts(scratch)
    handler(spark.createDataFrame(messages[:1], MESSAGE_SCHEMA), 0)  # nothing usable yet
    assert history.current_counts(spark, handler) is None
    for b in range(batches):
        batch = spark.createDataFrame(messages[b::batches], MESSAGE_SCHEMA)
        handler(batch, b + 1)
        handler(batch, b + 1)  # delivered again
    found = {r["msg_offset"]: r["count_24h"] for r in history.current_counts(spark, handler).collect()}
    day = dt.timedelta(days=1)
    assert found == {i: sum(b == a and t - day <= u <= t for b, u in expected.values()) for i, (a, t) in expected.items()}


def test_batch_that_stopped_half_way_is_completed(spark, scratch, monkeypatch):
    payment = json.dumps({"account_id": 1, "transaction_time": "2024-03-01 00:00:00"})
    batch = spark.createDataFrame([("t", 0, i, START, None, payment) for i in range(3)], MESSAGE_SCHEMA)
    handler = history.AccountCounts(scratch)
    with monkeypatch.context() as broken:
        broken.setattr(handler.counts, "write", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            handler(batch, 0)
    handler(batch, 0)
    assert [r["count_24h"] for r in history.current_counts(spark, handler).collect()] == [3, 3, 3]


def test_repaired_store_holds_what_was_expected(spark, scratch):
    times = [None, *(START + dt.timedelta(days=d) for d in range(4))]
    genuine = [stored_row(i, i % 3 or None, times[i % 5], amount=[5.0, None, float("nan")][i % 3]) for i in range(60)]
    rng = random.Random(3)
    kept = [r for r in genuine if rng.random() < 0.7]
    written = kept + [(100_000 * (1 + i), *r[1:]) for i, r in enumerate(kept) if rng.random() < 0.3]
    expected, stored = (spark.createDataFrame(x, STORED_SCHEMA) for x in (genuine, written))
    content = lambda table: Counter(repr(r[1:]) for r in table)
    difference = table_jobs.repair_store(stored, expected, scratch)
    wrong = {repr(tuple(r)[:9]): (r["expected"], r["stored"]) for r in difference.collect()}
    plain = lambda table: content(tuple(r) for r in spark.createDataFrame(table, STORED_SCHEMA).collect())
    want, had = plain(genuine), plain(written)
    assert wrong == {c: (want[c], had[c]) for c in want | had if want[c] != had[c]}
    repaired = spark.read.parquet(f"{scratch}/scored_transactions.parquet")
    assert store_differences(expected, repaired).count() == 0
    found = {r["transaction_id"]: tuple(r)[1:] for r in repaired.collect()}
    assert len(found) == len(genuine)
    old = {r["transaction_id"]: tuple(r)[1:] for r in stored.collect()}
    # Rows that stay keep their ids, the first copies stay, and new ids follow the largest old one.
    assert all(repr(found[i]) == repr(old[i]) for i in found if i in old)
    assert sum(i in old for i in found) == sum(min(want[c], had[c]) for c in want)
    assert sorted(i for i in found if i not in old) == [max(old) + 1 + i for i in range(sum((want - had).values()))]


def test_probabilities_are_calibrated_and_follow_the_score(spark, small_tables, scratch):
    training = spark.read.parquet(f"{small_tables}/training_samples.parquet")
    noisy = training.withColumn("is_fraud", F.when(F.pmod(F.xxhash64("sample_id"), F.lit(4)) == 0, F.lit(0)).otherwise(F.col("is_fraud")))
    odd = training.limit(3).withColumn("sample_id", -F.col("sample_id") - 1).withColumn("transaction_hour", F.lit(None).cast("int"))
    model = calibration.train_calibrated(noisy.union(odd), f"{scratch}/model")
    loaded = PipelineModel.load(f"{scratch}/model")
    found = calibration.fraud_probabilities(loaded, training.union(odd)).collect()
    assert sorted(map(repr, calibration.fraud_probabilities(model, training.union(odd)).collect())) == sorted(map(repr, found))
    for r in found:
        assert (r["score"] is None) == (r["fraud_probability"] is None) == any(r[f] is None for f in FEATURES)
    pairs = sorted((r["score"], r["fraud_probability"]) for r in found if r["score"] is not None)
    assert all(0 <= p <= 1 and 0 <= s <= 1 for s, p in pairs)
    assert all(p <= q and (s < t or p == q) for (s, p), (t, q) in zip(pairs, pairs[1:]))
    report = spark.read.parquet(f"{scratch}/model_calibration").collect()
    assert sum(r["rows"] for r in report) == 200
    off = sum(r["rows"] * abs(r["expected_share"] - r["observed_share"]) for r in report) / 200
    assert off < 0.03
