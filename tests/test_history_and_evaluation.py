"""Trailing counts and evaluation metrics against brute force."""

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F
from txnwatch.operators.history import trailing_count

from .helpers import ts


def test_trailing_count_matches_brute_force(spark):
    rnd = random.Random(7)
    base = ts("2024-03-01 00:00:00")
    rows = []
    for i in range(600):
        account = 1 if i % 3 == 0 else rnd.choice([2, 3, 4, None])  # account 1 is hot
        t = base + dt.timedelta(seconds=rnd.choice([0, 86400, 86399, 86401]) + rnd.randrange(0, 3 * 86400))
        rows.append((i, account, None if i % 97 == 0 else t))
    rows.append((1000, 1, base + dt.timedelta(days=1)))
    rows.append((1001, 1, base + dt.timedelta(days=1)))  # same second twice
    df = spark.createDataFrame(rows, "id bigint, account bigint, t timestamp")
    got = {r[0]: r[1] for r in trailing_count(df, account="account", time="t", out="c").select("id", "c").collect()}
    for i, a, t in rows:
        if a is None or t is None:
            assert got[i] is None
            continue
        want = sum(1 for _, b, u in rows if b == a and u is not None and t - dt.timedelta(days=1) <= u <= t)
        assert got[i] == want, i


def test_busy_account_takes_no_longer_than_many_quiet_ones(spark):
    """A day with 80,000 payment times of one account costs as much as the same times of many accounts."""
    def seconds(accounts):
        times = spark.range(80_000).select(F.col("id"), (F.col("id") % accounts).alias("account"),
                                           F.timestamp_seconds(F.col("id") + 1_709_251_200).alias("t"))
        start = time.monotonic()
        counted = trailing_count(times, account="account", time="t", out="c")
        assert counted.where(F.col("c") != F.floor(F.col("id") / accounts) + 1).count() == 0
        return time.monotonic() - start

    quiet = seconds(1000)
    assert seconds(1) < 5 * quiet + 5
