"""The monitoring metrics on a hand-worked example and on edge cases."""

import pytest
from pyspark.sql import functions as F

from txnwatch.operators import metrics as m
from txnwatch.schemas import STORED_SCHEMA
from txnwatch.streaming.metrics import MetricBatches, MetricState

from .helpers import ts

AS_OF = "2024-09-19 02:35:22"

# A small stored table built for the test: (id, amount, time, location, method, count, verdict).
GOLDEN = [
    (1, 120.50, "02:25:21", "USA", "CreditCard", 8),
    (2, 990.00, "02:25:22", "USA", "CreditCard", 7),
    (3, 45.10, "02:30:00", "UK", "PayPal", 0),
    (4, 1400.00, "02:30:59", "India", "PayPal", 9),
    (5, 10.00, "02:31:00", "USA", "BankTransfer", 4),
    (6, 1200.00, "02:40:00", "USA", "CreditCard", 5),
]


def stored(spark, extra=()):
    data = [
        (i, 11111, amt, ts(f"2024-09-19 {t}"), loc, meth, 700, int(t[:2]), cnt, cnt >= 5)
        for i, amt, t, loc, meth, cnt in GOLDEN
    ]
    return spark.createDataFrame(data + list(extra), STORED_SCHEMA)


def test_recent_count_and_percentage(spark):
    df = stored(spark)
    assert m.recent_fraud_count(df, AS_OF).first()[0] == 3
    assert m.recent_fraud_percentage(df, AS_OF).first()[0] == pytest.approx(60.0)
    assert m.fraud_percentage_band(df, AS_OF).first()["band"] == "red"


def test_per_minute_buckets_newest_first(spark):
    got = [(r[0].strftime("%H:%M"), r[1]) for r in m.fraud_per_minute(stored(spark)).collect()]
    assert got == [("02:40", 1), ("02:30", 1), ("02:25", 2)]


def test_rate_by_method_and_countries(spark):
    df = stored(spark)
    rates = [(r[0], r[1]) for r in m.fraud_rate_by_method(df, AS_OF).collect()]
    assert rates == [("CreditCard", 100.0), ("PayPal", 50.0), ("BankTransfer", 0.0)]
    assert [(r[0], r[1]) for r in m.fraud_by_country(df, AS_OF).collect()] == [("USA", 2), ("India", 1)]
    assert sorted((r[1], r[0]) for r in m.fraud_by_location(df, AS_OF).collect()) == [("India", 1), ("USA", 2)]
    bands = {r[0]: r[2] for r in m.country_fraud_band(df, AS_OF).collect()}
    assert bands == {"USA": "green", "India": "green"}


def test_latest_frauds_by_id(spark):
    assert [r[0] for r in m.latest_frauds(stored(spark)).collect()] == [6, 4, 2, 1]


def test_rollup_laws(spark):
    df = stored(spark)
    roll = m.method_location_rollup(df, AS_OF).collect()
    assert sum(r["flagged"] for r in roll) == 3
    assert 100.0 * sum(r["flagged"] for r in roll) / sum(r["rows"] for r in roll) == pytest.approx(60.0)


def test_empty_window(spark):
    df = stored(spark)
    later = "2030-01-01 00:00:00"
    assert m.recent_fraud_count(df, later).first()[0] == 0
    assert m.recent_fraud_percentage(df, later).first()[0] is None
    assert m.fraud_percentage_band(df, later).first()["band"] is None
    assert m.fraud_rate_by_method(df, later).count() == 0
    assert m.fraud_by_country(df, later).count() == 0


def test_null_time_bucket_sorts_first_and_null_verdict_counts_as_row(spark):
    extra = [
        (7, 11111, 5.0, None, "USA", "PayPal", 1, None, 9, True),
        (8, 11111, 5.0, ts("2024-09-19 02:33:00"), None, None, 1, 2, None, None),
    ]
    df = stored(spark, extra)
    first = m.fraud_per_minute(df).first()
    assert first[0] is None and first[1] == 1
    assert m.recent_fraud_percentage(df, AS_OF).first()[0] == pytest.approx(300.0 / 6)
    methods = {r[0]: r[1] for r in m.fraud_rate_by_method(df, AS_OF).collect()}
    assert methods[None] == 0.0


def test_bucket_widths_nest(spark):
    df = stored(spark)
    small = {r[0]: r[1] for r in m.fraud_per_bucket(df, 60).collect()}
    big = {r[0]: r[1] for r in m.fraud_per_bucket(df, 300).collect()}
    assert sum(small.values()) == sum(big.values())
    assert small == {r[0]: r[1] for r in m.fraud_per_minute(df).collect()}


def test_unmapped_locations(spark):
    extra = [
        (7, 11111, 5.0, ts("2024-09-19 02:33:00"), " UK", "PayPal", 1, 2, 9, True),
        (8, 11111, 5.0, ts("2024-09-19 02:33:00"), None, "PayPal", 1, 2, 9, True),
    ]
    places = spark.createDataFrame([("USA", 39.5, -98.4), ("UK", 54.2, -2.9)], "country string, latitude double, longitude double")
    got = [(r[0], r[1]) for r in m.unmapped_locations(stored(spark, extra), places, AS_OF).collect()]
    assert sorted(got, key=repr) == sorted([("India", 1), (" UK", 1), (None, 1)], key=repr)


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, odd_tables, parts):
    from txnwatch.operators.history import trailing_count

    from .helpers import rows

    st = spark.read.parquet(f"{odd_tables}/scored_transactions.parquet")
    shuffled = st.repartition(parts)
    as_of, lookback = "2024-03-31 00:00:00", "7 days"
    assert rows(m.fraud_per_bucket(shuffled, 300)) == rows(m.fraud_per_bucket(st, 300))
    assert rows(m.method_location_rollup(shuffled, as_of, lookback)) == rows(m.method_location_rollup(st, as_of, lookback))
    assert rows(m.latest_frauds(shuffled)) == rows(m.latest_frauds(st))
    a = trailing_count(shuffled.select("transaction_id", "account_id", "transaction_time"), account="account_id", time="transaction_time", out="c")
    b = trailing_count(st.select("transaction_id", "account_id", "transaction_time"), account="account_id", time="transaction_time", out="c")
    assert rows(a) == rows(b)


def test_recent_state_is_written_by_several_tasks(spark, scratch):
    """The state has a row per payment time, too many for one task when traffic is busy."""
    payments = spark.range(2000).selectExpr(
        "id AS transaction_id", "timestamp_seconds(1711843200 - id) AS transaction_time", "'PayPal' AS transaction_method",
        "'UK' AS location", "id % 4 = 0 AS is_fraud")
    state = MetricState(scratch)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        for batch_id in range(2):
            MetricBatches(state, "2024-03-31 00:00:00", 86400, keep=("rollup",))(payments, batch_id)
    finally:
        spark.conf.set(setting, before)
    current = state.rollup.current(spark)
    assert len(current.inputFiles()) > 1
    assert current.agg(F.sum("rows"), F.sum("flagged")).first() == (4000, 1000)
