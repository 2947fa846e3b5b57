"""24-hour counts kept up to date from the raw stream, late payments included.

A payment changes the counts of its account from its own time until a day later, whenever it arrives.  Each
micro-batch therefore reads only the payments of its own accounts around its own days, and writes only the
counts that it changes.  The newest count of an account at a moment is the valid one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnwatch.operators import scoring
from txnwatch.operators.history import DAY_SECONDS, trailing_sums
from txnwatch.streaming.sinks import BatchTable

_MOMENT = ["account_id", "transaction_time"]


class AccountCounts:
    """foreachBatch handler that keeps every account's payments and counts in ``folder``.

    Payments lie in one folder per period of the window's length, so a batch reads the periods next to its
    own and no others.  A batch that stopped half way is completed when it is delivered again.
    """

    def __init__(self, folder: str, window_seconds: int = DAY_SECONDS):
        self.payments = BatchTable(os.path.join(folder, "payments"))
        self.counts = BatchTable(os.path.join(folder, "counts"))
        self.window_seconds = window_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.counts.is_logged(spark, batch_id):
            return
        usable = scoring.parse_messages(batch).where("account_id is not null and transaction_time is not null")
        period = F.floor(F.unix_micros("transaction_time") / F.lit(self.window_seconds * 1_000_000))
        self.payments.write(usable.select("kafka_partition", "msg_offset", *_MOMENT, period.alias("period")), batch_id, partition_by=("period",))
        stored = self.payments.read(spark)
        if stored is not None:
            self.counts.write(self._changed(stored, batch_id), batch_id)

    def _changed(self, stored: DataFrame, batch_id: int) -> DataFrame:
        """The new count at every moment whose window holds a payment of this batch."""
        fresh = stored.where(F.col("batch_id") == batch_id)
        # A batch spans few periods, and literal values keep the other folders from being listed for the scan.
        near = {row["period"] + step for row in fresh.select("period").distinct().collect() for step in (-1, 0, 1)}
        around = stored.where((F.col("batch_id") <= batch_id) & F.col("period").isin(sorted(near))).join(
            fresh.select("account_id").distinct(), "account_id", "left_semi")
        totals = around.groupBy(*_MOMENT).agg(F.count("*").alias("count_24h"), F.count_if(F.col("batch_id") == batch_id).alias("fresh"))
        sums = trailing_sums(totals, ["count_24h", "fresh"], account="account_id", time="transaction_time", window_seconds=self.window_seconds)
        return sums.where("fresh > 0").drop("fresh")


def start_counts(messages: DataFrame, handler: AccountCounts, checkpoint: str, *, trigger: dict | None = None) -> StreamingQuery:
    writer = messages.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def current_counts(spark: SparkSession, handler: AccountCounts) -> DataFrame | None:
    """The count of every payment so far; None before the first usable payment."""
    payments, counts = handler.payments.read(spark), handler.counts.read(spark)
    if payments is None or counts is None:
        return None
    newest = counts.groupBy(*_MOMENT).agg(F.max_by("count_24h", "batch_id").alias("count_24h"))
    return payments.join(newest, _MOMENT).select("kafka_partition", "msg_offset", *_MOMENT, "count_24h")
