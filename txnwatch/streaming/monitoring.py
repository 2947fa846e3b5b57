"""Watching the feeds: how long messages wait before they are stored, and account keys that break the rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnwatch.operators import scoring
from txnwatch.session import utc_timestamp
from txnwatch.sources.accounts import AccountSnapshot
from txnwatch.streaming.sinks import BatchTable


class TimedScoring:
    """foreachBatch handler that stores scored payments and, beside them, how long their messages waited."""

    def __init__(self, accounts: AccountSnapshot, as_of, store: BatchTable, latency: BatchTable):
        self.accounts, self.as_of, self.store, self.latency = accounts, as_of, store, latency

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.latency.is_logged(spark, batch_id):
            return
        accounts = self.accounts.get()
        enriched = scoring.enrich_accounts(scoring.parse_messages(batch, keep=("broker_time",)), accounts, accounts_rows=self.accounts.rows)
        self.store.write(scoring.score_transactions(enriched, self.as_of), batch_id)
        stored_at = utc_timestamp(dt.datetime.now(dt.timezone.utc))
        stored = self.store.read(spark).where(F.col("batch_id") == batch_id)
        self.latency.write(waiting_times(stored, stored_at), batch_id)


def waiting_times(stored: DataFrame, stored_at) -> DataFrame:
    """One row with the number of rows and their least, mean and greatest delay in seconds; none without rows."""
    waited = F.unix_micros(stored_at) - F.unix_micros("broker_time")
    found = stored.agg(F.count("*").alias("stored_rows"), F.min(waited).alias("low"), F.max(waited).alias("high"), F.avg(waited / 1e6).alias("mean"))
    seconds = lambda c: F.col(c) / 1e6
    return found.where("stored_rows > 0").select(
        stored_at.alias("stored_at"), "stored_rows", seconds("low").alias("min_delay"),
        F.greatest(seconds("low"), F.least(seconds("high"), "mean")).alias("avg_delay"), seconds("high").alias("max_delay"))


def latency_report(spark: SparkSession, latency: BatchTable) -> DataFrame:
    return latency.read(spark).select(F.col("batch_id").cast("long").alias("batch_id"), "stored_at", "stored_rows", "min_delay", "avg_delay", "max_delay")


def start_key_watch(accounts: DataFrame, report: BatchTable, checkpoint: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Count the rows and signup times of every account key as exports arrive.

    Spark keeps the counts per key in its state store, and each micro-batch hands on the keys that changed.  Those that
    break the rule (a repeated key, or none at all) are written.
    """
    held = accounts.groupBy("account_id").agg(
        F.count("*").alias("row_count"), F.size(F.collect_set(F.struct("signup_time"))).cast("long").alias("distinct_signups"))

    def write(changed: DataFrame, batch_id: int) -> None:
        report.write(changed.where("row_count > 1 or account_id is null"), batch_id)

    writer = held.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def key_report(spark: SparkSession, report: BatchTable) -> DataFrame:
    """The newest counts of every key that breaks the rule."""
    newest = F.max_by(F.struct("row_count", "distinct_signups"), "batch_id").alias("newest")
    return report.read(spark).groupBy("account_id").agg(newest).select("account_id", "newest.*")
