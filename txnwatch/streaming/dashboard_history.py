"""What the dashboard showed at every refresh: recent payments and frauds on a moving clock.

A payment is recent from its arrival until it is older than the lookback, so it changes the
counts twice: at the refresh where it enters and at the one where it has left.  The state holds the sum
of these changes per refresh, whatever the number of payments, and running sums over it give the history.
Late payments change the sums of their own refreshes, so the division into micro-batches does not matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.functions import features as fx
from txnwatch.operators import scoring
from txnwatch.operators.metrics import DEFAULT_LOOKBACK
from txnwatch.session import interval_seconds
from txnwatch.sources.accounts import AccountSnapshot
from txnwatch.streaming.sinks import VersionedState

REFRESH_SECONDS = 5
DAY_MICROS = 86_400_000_000
_CHANGES = ["tick", "payments", "flagged", "arrival"]


def refresh_changes(scored: DataFrame, lookback=DEFAULT_LOOKBACK, refresh_seconds: int = REFRESH_SECONDS) -> DataFrame:
    """Changes of both counts per refresh from scored rows with ``broker_time``, ``transaction_time`` and ``is_fraud``.

    Payments that are too old when they arrive, or have no time, change nothing.
    """
    width = F.lit(refresh_seconds * 1_000_000).cast("long")
    arrived = F.unix_micros("broker_time")
    until = F.unix_micros("transaction_time") + F.lit(interval_seconds(lookback) * 1_000_000)
    enters, leaves = arrived + F.pmod(-arrived, width), until - F.pmod(until, width) + width
    flag = F.coalesce(F.col("is_fraud"), F.lit(False)).cast("long")
    change = lambda tick, sign: F.struct(tick.alias("tick"), F.lit(sign).cast("long").alias("payments"), (flag * sign).alias("flagged"))
    counted = scored.where(enters < leaves).select(F.inline(F.array(change(enters, 1), change(leaves, -1))))
    return counted.withColumn("arrival", F.lit(False))


def clock_change(messages: DataFrame, refresh_seconds: int = REFRESH_SECONDS) -> DataFrame:
    """The refresh at which the newest message is known; the clock has come that far."""
    newest = F.unix_micros(F.max("broker_time"))
    none = F.lit(0).cast("long")
    return messages.agg((newest + F.pmod(-newest, F.lit(refresh_seconds * 1_000_000))).alias("tick")).select(
        "tick", none.alias("payments"), none.alias("flagged"), F.lit(True).alias("arrival")).where("tick is not null")


def _merged(changes: DataFrame) -> DataFrame:
    return changes.groupBy("tick").agg(F.sum("payments").alias("payments"), F.sum("flagged").alias("flagged"), F.max("arrival").alias("arrival"))


def history(changes: DataFrame) -> DataFrame:
    """``(as_of, payments, flagged, fraud_percentage)`` for every refresh at which a count differs from the one before.

    Sums run within a day; what the days before it left over is added from one row per day.
    """
    clock = changes.agg(F.max(F.when(F.col("arrival"), F.col("tick")))).first()[0]
    daily = changes.where(F.col("tick") <= F.lit(clock)).withColumn("day", F.floor(F.col("tick") / DAY_MICROS))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = daily.groupBy("day").agg(F.sum("payments").alias("p"), F.sum("flagged").alias("f")).select(
        "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in "pf"))
    so_far = Window.partitionBy("day").orderBy("tick")
    moved = (F.col("payments") != 0) | (F.col("flagged") != 0)
    rows = daily.where(moved).join(before, "day").select(
        F.timestamp_micros("tick").alias("as_of"), (F.col("p") + F.sum("payments").over(so_far)).alias("payments"),
        (F.col("f") + F.sum("flagged").over(so_far)).alias("flagged"))
    return rows.withColumn("fraud_percentage", fx.safe_percentage(F.col("flagged"), F.col("payments")))


class HistoryBatches:
    """foreachBatch handler that scores a micro-batch of messages and brings the history up to date."""

    def __init__(self, root: str, accounts: AccountSnapshot, as_of, lookback=DEFAULT_LOOKBACK):
        self.changes = VersionedState(os.path.join(root, "changes"))
        self.history = VersionedState(os.path.join(root, "history"))
        self.accounts, self.as_of, self.lookback = accounts, as_of, lookback

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not self.changes.is_logged(spark, batch_id):
            accounts = self.accounts.get()
            enriched = scoring.enrich_accounts(scoring.parse_messages(batch, keep=("broker_time",)), accounts, accounts_rows=self.accounts.rows)
            new = refresh_changes(scoring.score_transactions(enriched, self.as_of), self.lookback).union(clock_change(batch))
            earlier = self.changes.latest_before(spark, batch_id)
            self.changes.write(_merged(new if earlier is None else new.union(earlier.select(*_CHANGES))), batch_id)
        if not self.history.is_logged(spark, batch_id):
            self.history.write(history(self.changes.latest_before(spark, batch_id + 1)), batch_id)


def current_history(spark: SparkSession, handler: HistoryBatches) -> DataFrame | None:
    return handler.history.current(spark)
