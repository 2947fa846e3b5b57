"""Store ids and key reports.

Dense ids are numbered without a global single-task sort: rows are grouped
into buckets of bounded size, the small table of bucket counts is turned into
starting offsets, and rows are ranked inside their own bucket.  The order is
total up to identical rows, so a recomputed task assigns the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.schemas import STORED_COLUMNS

# Offsets of one message partition per numbering bucket.
OFFSETS_PER_BUCKET = 1 << 16
# The bucket-offset table is broadcast up to this many buckets.
MAX_BROADCAST_BUCKETS = 2_000_000


def max_id(table: DataFrame, column: str = "transaction_id") -> int:
    """Largest id in the table, 0 when it is empty."""
    value = table.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_dense_ids(df: DataFrame, *, bucket: Sequence[Column], order: Sequence[Column],
                     start_after: int = 0, id_column: str = "transaction_id") -> DataFrame:
    """Number the rows ``start_after + 1 .. start_after + n`` without gaps.

    ``bucket`` columns split the rows into groups of bounded size (for messages:
    partition and offset range); ``order`` ranks rows inside a bucket.  Buckets
    are numbered in ascending bucket order.
    """
    bucket_cols = [c.alias(f"_b{i}") for i, c in enumerate(bucket)]
    names = [f"_b{i}" for i in range(len(bucket_cols))]
    keyed = df.select("*", *bucket_cols)
    counts = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket; the running sum runs over the bucket table only.
    running = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*names, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_start"))
    n_buckets = counts.count()
    if n_buckets <= MAX_BROADCAST_BUCKETS:
        offsets = F.broadcast(offsets)
    within = Window.partitionBy(*names).orderBy(*order)
    numbered = keyed.join(offsets, names).withColumn(
        id_column, F.lit(int(start_after)) + F.col("_start") + F.row_number().over(within)
    )
    return numbered.drop(*names, "_start")


def number_scored_messages(scored: DataFrame, start_after: int = 0) -> DataFrame:
    """Ids for scored message rows, in (partition, offset, account row) order; stored columns only."""
    order = [F.col("kafka_partition"), F.col("msg_offset"), F.col("signup_time").asc_nulls_first()]
    numbered = assign_dense_ids(
        scored,
        bucket=[F.col("kafka_partition"), F.floor(F.col("msg_offset") / F.lit(OFFSETS_PER_BUCKET))],
        order=order,
        start_after=start_after,
    )
    return numbered.select(*STORED_COLUMNS)


def key_violations(table: DataFrame, key: str = "account_id", other: str = "signup_time") -> DataFrame:
    """Keys that break a primary-key rule: present more than once, or null.

    One row per repeated key with its row count and the number of distinct
    ``other`` values (a null counting as one value); one more row for the null
    key when there are null keys.  The aggregation is partial per partition, so
    a hot key costs one counter per task.
    """
    grouped = table.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count_distinct(other) + F.max(F.col(other).isNull().cast("int"))).cast("bigint").alias(
            "distinct_signups"
        ),
    )
    return grouped.where((F.col("row_count") > 1) | F.col(key).isNull())


def retried_writes(stored: DataFrame, id_column: str = "transaction_id") -> DataFrame:
    """Groups of stored rows equal in every column but the id (nulls equal).

    One row per group of two or more: first_id, last_id and copies.  Grouping
    treats nulls as one value, as GROUP BY does.
    """
    others = [c for c in stored.columns if c != id_column]
    grouped = stored.groupBy(*others).agg(
        F.min(id_column).alias("first_id"),
        F.max(id_column).alias("last_id"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.where(F.col("copies") > 1).select("first_id", "last_id", "copies")
