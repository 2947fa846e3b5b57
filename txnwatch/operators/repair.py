"""Compare a damaged store with what it should hold, and repair it.

Stored rows do not name their message, so rows are compared by content: all stored columns but the id, where
nulls are equal.  Equal payments from different messages are all genuine, so contents are counted, not matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.operators import ids
from txnwatch.schemas import STORED_COLUMNS

CONTENT = [c for c in STORED_COLUMNS if c != "transaction_id"]
IDS_PER_BUCKET = 1 << 16


def store_differences(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per content that ``stored`` holds more or less often than ``expected``, with both numbers."""
    side = lambda rows, e, s: rows.select(*CONTENT, F.lit(e).alias("expected"), F.lit(s).alias("stored"))
    both = side(expected, 1, 0).union(side(stored, 0, 1))
    return both.groupBy(*CONTENT).agg(F.sum("expected").alias("expected"), F.sum("stored").alias("stored")).where("expected <> stored")


def _content() -> Column:
    return F.struct(*CONTENT).alias("content")


def repaired_store(stored: DataFrame, differences: DataFrame) -> DataFrame:
    """``stored`` without surplus copies and with the missing payments under new ids.

    Of equal rows those with the smallest ids stay, under these ids.  ``differences`` is read several times and
    should be a written table.
    """
    surplus = differences.where("stored > expected").select(_content(), "expected")
    matched = stored.select("*", _content()).join(surplus, "content", "left")
    suspects = matched.where("expected is not null").withColumn("bucket", F.floor(F.col("transaction_id") / IDS_PER_BUCKET))
    # Copies are ranked within ranges of ids, so a payment that was written very often is not ranked by one task.
    sizes = suspects.groupBy("content", "bucket").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("content").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("content", "bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("content", "bucket").orderBy("transaction_id"))
    ranked = suspects.withColumn("place", place).join(starts, ["content", "bucket"])
    kept = matched.where("expected is null").select(*STORED_COLUMNS).union(
        ranked.where("start + place <= expected").select(*STORED_COLUMNS))
    missing = differences.where("expected > stored").select(*CONTENT, F.explode(F.sequence(F.lit(1), F.col("expected") - F.col("stored"))).alias("copy"))
    day = F.coalesce(F.floor(F.unix_micros("transaction_time") / F.lit(86_400_000_000)), F.lit(0))
    added = ids.assign_dense_ids(
        missing, bucket=[day, F.pmod(F.xxhash64(*CONTENT, "copy"), F.lit(256))],
        order=[*map(F.col, CONTENT), F.col("copy")], start_after=ids.max_id(stored))
    return kept.union(added.select(*STORED_COLUMNS))
