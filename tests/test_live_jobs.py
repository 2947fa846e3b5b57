"""Streams that learn, remember and wait: new models, the dashboard's history, late accounts and monitoring."""

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck, rows, sql_rows, ts
from txnwatch.operators.drift import feature_drift
from txnwatch.plans import analysis_jobs
from txnwatch.schemas import ACCOUNT_SCHEMA, MESSAGE_SCHEMA
from txnwatch.sources.accounts import AccountSnapshot
from txnwatch.streaming import dashboard_history, late_accounts, monitoring
from txnwatch.streaming.sinks import BatchTable

AS_OF = "2024-03-31 00:00:00"
START = ts("2024-03-30 23:50:00")


def payment(account, time, count=1):
    return json.dumps({"account_id": account, "transaction_amount": 5.0, "transaction_time": time and time.strftime("%Y-%m-%d %H:%M:%S"),
                       "location": "Japan", "transaction_method": "card", "user_transactions_last_24h": count})


def made_up_messages(n=150, accounts=6):
    """Payments over midnight: most on time, some late, future-dated or broken."""
    rng, out = random.Random(7), []
    for i in range(n):
        arrived = START + dt.timedelta(seconds=i * 9 + rng.choice([0, 0.25, 5]))
        time = arrived - dt.timedelta(seconds=rng.choice([1, 3, 590, 601, 5000, -700]))
        text = payment(rng.choice([*range(accounts), None]), rng.choice([time, time, time, None]), rng.choice([1, 8, None]))
        out.append(("t", 0, i, arrived, None, rng.choice([text] * 9 + ["junk"])))
    return out


def account_table(spark, ids):
    return spark.createDataFrame([(i, ts("2020-01-01 00:00:00")) for i in ids], ACCOUNT_SCHEMA)


def known_payments(messages, ids):
    for _, _, offset, arrived, _, text in messages:
        fields = json.loads(text) if text != "junk" else {}
        for _ in range(ids.count(fields.get("account_id"))):
            time = fields["transaction_time"] and dt.datetime.fromisoformat(fields["transaction_time"]).replace(tzinfo=dt.timezone.utc)
            yield offset, arrived, time, (fields["user_transactions_last_24h"] or 0) >= 5


def expected_history(messages, ids):
    """Both counts at every refresh, from all payments known by then."""
    payments, out, last = list(known_payments(messages, ids)), [], (0, 0)
    tick, newest = START - dt.timedelta(seconds=5), max(m[3] for m in messages)
    while True:
        recent = [flag for _, arrived, time, flag in payments if time and arrived <= tick and time >= tick - dt.timedelta(minutes=10)]
        now = (len(recent), sum(recent))
        if now != last:
            out.append((tick.replace(tzinfo=None), *now, round(100 * now[1] / now[0], 6) if now[0] else None))
        last = now
        if tick >= newest:
            return sorted(out, key=repr)
        tick += dt.timedelta(seconds=5)


@pytest.mark.parametrize("cuts", [[150], [40, 41, 150]])
def test_history_equals_brute_force_for_any_micro_batches(spark, scratch, cuts):
    messages, ids = made_up_messages(), [0, 1, 2, 2, 3]
    shuffled = random.Random(len(cuts)).sample(messages, len(messages))
    handler = dashboard_history.HistoryBatches(scratch, AccountSnapshot(lambda: account_table(spark, ids)), AS_OF)
    for batch_id, (low, high) in enumerate(zip([0, *cuts], cuts)):
        batch = spark.createDataFrame(shuffled[low:high], MESSAGE_SCHEMA)
        handler(batch, batch_id)
        handler(batch, batch_id)  # delivered again after a restart
    assert rows(dashboard_history.current_history(spark, handler)) == expected_history(messages, ids)


def test_history_without_payments(spark, scratch):
    handler = dashboard_history.HistoryBatches(scratch, AccountSnapshot(lambda: account_table(spark, [1])), AS_OF)
    handler(spark.createDataFrame([], MESSAGE_SCHEMA), 0)
    handler(spark.createDataFrame([("t", 0, 0, START, None, "junk")], MESSAGE_SCHEMA), 1)
    assert dashboard_history.current_history(spark, handler).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_late_accounts_release_their_payments_once(spark, scratch, seed):
    rng, messages = random.Random(seed), made_up_messages(60)
    accounts = [(i, ts("2020-01-01 00:00:00")) for i in (0, 1, 2, 2, 3)] + [(None, None)]
    handler = late_accounts.WaitingPayments(scratch, AS_OF)
    when_m, when_a = [rng.randrange(3) for _ in messages], [rng.randrange(3) for _ in accounts]
    for batch_id in range(3):
        both = late_accounts.messages_and_accounts(
            spark.createDataFrame([m for m, w in zip(messages, when_m) if w == batch_id], MESSAGE_SCHEMA),
            spark.createDataFrame([a for a, w in zip(accounts, when_a) if w == batch_id], ACCOUNT_SCHEMA))
        handler(both, batch_id)
        handler(both, batch_id)
    stored = handler.store.read(spark, late_accounts.SCORED_COLUMNS).collect()
    assert sorted(r["msg_offset"] for r in stored) == sorted(p[0] for p in known_payments(messages, [0, 1, 2, 3]))
    assert {r["account_age"] for r in stored} == {1551}
    assert sorted(r["msg_offset"] for r in handler.still_waiting(spark).collect()) == sorted(p[0] for p in known_payments(messages, [4, 5]))


def test_drift_equals_sql_and_handles_missing_values(spark, odd_tables):
    assert rows(analysis_jobs.training_drift_job(spark, odd_tables)) == sql_rows(duck(odd_tables), analysis_jobs.TRAINING_DRIFT_SQL)
    values = lambda *v: spark.createDataFrame([(x,) for x in v], "x double")
    drift = lambda a, b: tuple(feature_drift(a, b, ["x"]).first())
    assert drift(values(1.0, 2.0), values(1.0, 1.0, 2.0, 2.0)) == ("x", 4, 0, 0, 0.0)
    assert drift(values(0.0, 1.0), values(-0.0, 5.0, math.nan, None)) == ("x", 2, 2, 1, 0.5)
    assert drift(values(), values(1.0)) == ("x", 1, 0, 0, None) and drift(values(1.0), values()) == ("x", 0, 0, 0, None)


def test_latency_of_stored_rows(spark, scratch):
    messages, ids = made_up_messages(40), [0, 1, 1, 2]
    latency = BatchTable(f"{scratch}/latency")
    handler = monitoring.TimedScoring(AccountSnapshot(lambda: account_table(spark, ids)), AS_OF, BatchTable(f"{scratch}/store"), latency)
    for batch_id, part in enumerate([messages[:20], messages[20:], []]):
        handler(spark.createDataFrame(part, MESSAGE_SCHEMA), batch_id)
        handler(spark.createDataFrame(part, MESSAGE_SCHEMA), batch_id)
    found = sorted(monitoring.latency_report(spark, latency).collect())
    assert [r["batch_id"] for r in found] == [0, 1]
    for r, part in zip(found, [messages[:20], messages[20:]]):
        waits = [r["stored_at"].astimezone(dt.timezone.utc).timestamp() - arrived.timestamp() for _, arrived, *_ in known_payments(part, ids)]
        assert r["stored_rows"] == len(waits)
        assert (r["min_delay"], r["avg_delay"], r["max_delay"]) == pytest.approx((min(waits), sum(waits) / len(waits), max(waits)), abs=1e-3)


def test_key_watch_equals_the_report_over_the_whole_table(spark, odd_tables, scratch):
    from txnwatch.operators.ids import key_violations
    from txnwatch.sources.accounts import typed_accounts

    accounts = typed_accounts(spark.read.parquet(f"{odd_tables}/accounts.parquet"))
    report = BatchTable(f"{scratch}/report")
    for i in range(3):
        accounts.where(F.pmod(F.xxhash64("account_id", "signup_time"), F.lit(3)) == i).write.parquet(f"{scratch}/feed/{i}")
        feed = spark.readStream.schema(ACCOUNT_SCHEMA).parquet(f"{scratch}/feed/*")
        monitoring.start_key_watch(feed, report, f"{scratch}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    assert rows(monitoring.key_report(spark, report)) == rows(key_violations(accounts))


def test_published_payloads_go_out_without_a_key(spark, small_tables, scratch):
    from txnwatch.operators.feeds import to_wire_messages
    from txnwatch.schemas import STORED_SCHEMA
    from txnwatch.streaming.feeds import start_publish_stream

    stored = spark.read.schema(STORED_SCHEMA).parquet(f"{small_tables}/scored_transactions.parquet")
    stored.write.parquet(f"{scratch}/feed")
    for _ in range(2):  # the second run resumes and finds nothing new
        feed = spark.readStream.schema(STORED_SCHEMA).parquet(f"{scratch}/feed")
        start_publish_stream(feed, f"{scratch}/out", f"{scratch}/checkpoint", trigger={"availableNow": True}, with_id=False).awaitTermination()
    out = spark.read.parquet(f"{scratch}/out")
    assert out.columns == ["payload"] and rows(out) == rows(to_wire_messages(stored).select("payload"))
