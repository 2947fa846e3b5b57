"""Dimension joins with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension up to this many rows is broadcast; 16-byte account rows make
# that about 16 MB before compression.  A stream repeats its broadcasts in every
# micro-batch, and each passes through Spark's driver.
DEFAULT_BROADCAST_ROWS = 1_000_000


def join_dimension(facts: DataFrame, dim: DataFrame, key, *, how: str = "inner",
                   max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                   dim_rows: int | None = None) -> DataFrame:
    """Join a fact table to a dimension on ``key`` (a column name or a join condition).

    The dimension is broadcast only after counting it: a scan over JDBC reports
    no useful size, and a dimension that grows with the data must not be
    shipped to every executor.  Above the limit the join is a shuffle join on
    the key, and adaptive execution splits partitions of hot keys
    (``spark.sql.adaptive.skewJoin.enabled``), so one account holding a large
    share of the payments does not end up in a single task.
    """
    if max_broadcast_rows is not None:
        n = dim.count() if dim_rows is None else dim_rows
        if n <= max_broadcast_rows:
            return facts.join(F.broadcast(dim), key, how)
    return facts.join(dim, key, how)
