"""Monitoring metrics kept current from the scored stream.

Each micro-batch is reduced to small partials which are merged into the
previous version of each state table:

* per-bucket flagged counts (late rows add to their own old bucket);
* the top 100 flagged rows by id (the union of the old list and the batch's
  own top 100 holds the new list);
* recent rows by (second, method, location).  ``as_of`` is read again for every
  batch, and seconds that have left the window are dropped.

No watermark is used, because the monitoring queries never drop late rows.
State sizes are bounded by the number of buckets, 100 rows, and the number
of (method, location) pairs.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnwatch.functions import features as fx
from txnwatch.operators import metrics as m
from txnwatch.session import utc_timestamp
from txnwatch.streaming.sinks import VersionedState

# The dashboard refresh interval.
LIVE_TRIGGER = {"processingTime": "5 seconds"}

_LATEST_COLUMNS = ["transaction_id", "transaction_amount", "location", "transaction_method", "transaction_time"]


class MetricState:
    """Folders of the state tables under one root."""

    def __init__(self, root: str):
        self.root = root
        self.per_bucket = VersionedState(os.path.join(root, "per_bucket"))
        self.latest = VersionedState(os.path.join(root, "latest"))
        self.rollup = VersionedState(os.path.join(root, "recent_rollup"))
        self.snapshot = VersionedState(os.path.join(root, "snapshot"))


class MetricBatches:
    """foreachBatch handler that merges each batch into the metric state tables."""

    def __init__(self, state: MetricState, as_of, lookback=m.DEFAULT_LOOKBACK, *, bucket_seconds: int = 60,
                 keep=("per_bucket", "latest", "rollup"), snapshot: bool = False):
        """``as_of`` is a fixed time, or a function that returns the time of each refresh."""
        self.state = state
        self.clock = as_of if callable(as_of) else lambda: as_of
        self.lookback = lookback
        self.bucket_seconds = bucket_seconds
        self.keep = set(keep)
        self.snapshot = snapshot

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, as_of = batch.sparkSession, self.clock()
        rows = batch.persist()
        if "per_bucket" in self.keep:
            part = m.fraud_per_bucket(rows, self.bucket_seconds)
            prev = self.state.per_bucket.latest_before(spark, batch_id)
            merged = part if prev is None else prev.unionByName(part)
            merged = merged.groupBy("bucket_start").agg(F.sum("fraud_count").cast("bigint").alias("fraud_count"))
            self.state.per_bucket.write(merged.coalesce(1), batch_id)
        if "latest" in self.keep:
            part = m.latest_frauds(rows)
            prev = self.state.latest.latest_before(spark, batch_id)
            merged = part if prev is None else prev.select(*_LATEST_COLUMNS).unionByName(part)
            self.state.latest.write(
                merged.orderBy(F.col("transaction_id").desc()).limit(m.LATEST_LIMIT).coalesce(1), batch_id
            )
        if "rollup" in self.keep:
            part = m.recent_partials(rows, as_of, self.lookback)
            prev = self.state.rollup.latest_before(spark, batch_id)
            merged = part if prev is None else m.recent_rows(prev.select(*part.columns), as_of, self.lookback).unionByName(part)
            merged = merged.groupBy("transaction_time", "transaction_method", "location").agg(
                *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "flagged", "unscored")]
            )
            # One row per payment time can be millions, so the state is merged and written by all tasks.
            self.state.rollup.write(merged.withColumn("as_of", utc_timestamp(as_of)), batch_id)
        if self.snapshot:
            snap = metrics_snapshot(spark, self.state, as_of)
            if snap is not None:
                self.state.snapshot.write(snap.coalesce(1), batch_id)
        rows.unpersist()


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def start_live_metrics(stored: DataFrame, state_root: str, checkpoint: str, as_of=_now,
                       lookback=m.DEFAULT_LOOKBACK, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Keep all seven results current, refreshed every five seconds, each stamped with its ``as_of``.

    A clock source that adds no rows keeps the refreshes coming while no payments arrive.
    """
    ticks = stored.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load().where("value < 0")
    idle = ticks.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in stored.schema))
    handler = MetricBatches(MetricState(state_root), as_of, lookback, snapshot=True)
    return start_metrics(stored.unionByName(idle), handler, checkpoint, trigger=trigger)


def start_metrics(stored: DataFrame, handler: MetricBatches, checkpoint: str, *,
                  trigger: dict | None = None) -> StreamingQuery:
    writer = stored.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def per_bucket_result(spark: SparkSession, state: MetricState) -> DataFrame | None:
    cur = state.per_bucket.current(spark)
    return None if cur is None else cur.select("bucket_start", "fraud_count").orderBy(
        F.col("bucket_start").desc_nulls_first()
    )


def latest_result(spark: SparkSession, state: MetricState) -> DataFrame | None:
    cur = state.latest.current(spark)
    return None if cur is None else cur.select(*_LATEST_COLUMNS).orderBy(F.col("transaction_id").desc())


def recent_counts_result(spark: SparkSession, state: MetricState, as_of) -> DataFrame | None:
    cur = state.rollup.current(spark)
    if cur is None:
        return None
    return cur.agg(
        F.sum("flagged").alias("f"), F.sum("rows").alias("n")
    ).select(
        utc_timestamp(as_of).alias("as_of"),
        F.coalesce(F.col("f"), F.lit(0)).cast("bigint").alias("total_fraud_count"),
        fx.safe_percentage(F.col("f"), F.col("n")).alias("fraud_percentage"),
    )


def rate_by_method_result(spark: SparkSession, state: MetricState) -> DataFrame | None:
    cur = state.rollup.current(spark)
    return None if cur is None else m.rates_from_rollup(cur)


def by_country_result(spark: SparkSession, state: MetricState) -> DataFrame | None:
    cur = state.rollup.current(spark)
    return None if cur is None else m.country_counts_from_rollup(cur)


def metrics_snapshot(spark: SparkSession, state: MetricState, as_of) -> DataFrame | None:
    """All seven monitoring results in one long table: (metric, dimension, value, details, as_of).

    ``details`` holds all columns of each of the latest flagged payments as JSON.

    The recent metrics come from the rollup at ``as_of``; per-minute counts and
    the latest flagged ids from their merged state.
    """
    rollup = state.rollup.current(spark)
    buckets = state.per_bucket.current(spark)
    latest = state.latest.current(spark)
    if rollup is None or buckets is None or latest is None:
        return None
    stamp = utc_timestamp(as_of)
    counts = recent_counts_result(spark, state, as_of)
    parts = [
        counts.select(F.lit("recent_fraud_count").alias("metric"), F.lit(None).cast("string").alias("dimension"),
                      F.col("total_fraud_count").cast("double").alias("value")),
        counts.select(F.lit("recent_fraud_percentage"), F.lit(None).cast("string"), F.col("fraud_percentage")),
        m.rates_from_rollup(rollup).select(F.lit("fraud_rate_by_method"), F.col("transaction_method"),
                                           F.col("fraud_rate")),
        m.country_counts_from_rollup(rollup).select(F.lit("fraud_by_country"), F.col("country"),
                                                    F.col("fraud_count").cast("double")),
        m.country_counts_from_rollup(rollup).select(F.lit("fraud_by_location"), F.col("country"),
                                                    F.col("fraud_count").cast("double")),
        buckets.select(F.lit("fraud_per_minute"), F.col("bucket_start").cast("string"),
                       F.col("fraud_count").cast("double")),
        latest.select(F.lit("latest_frauds"), F.col("transaction_id").cast("string"),
                      F.col("transaction_amount")),
    ]
    none = F.lit(None).cast("string").alias("details")
    details = F.to_json(F.struct(*_LATEST_COLUMNS))
    out = parts[0].select("*", none)
    for p in parts[1:-1]:
        out = out.union(p.select("*", none))
    out = out.union(latest.select(F.lit("latest_frauds"), F.col("transaction_id").cast("string"), F.col("transaction_amount"), details))
    return out.withColumn("as_of", stamp)
