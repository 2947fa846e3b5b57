"""Per-account trailing counts computed from history instead of trusted from senders.

count(t) = rows of the same account with time in [t - L, t].  Rows are first counted per account and
exact time, so a hot account shrinks to one row per instant.  These totals are laid out in periods of
length L.  A total counts from its own time on and leaves the window in the next period, so one running
sum over an account's period gives every count, in time that grows with the rows and not with their number
in a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def trailing_count(df: DataFrame, *, account: str, time: str, window_seconds: int = DAY_SECONDS,
                   out: str = "computed_count") -> DataFrame:
    """Add ``out`` to every row of ``df``: rows of the same account in [t - window, t].

    Rows with a null account or time get a null count and never count for others.
    """
    totals = df.where(F.col(account).isNotNull() & F.col(time).isNotNull()).groupBy(
        F.col(account).alias("_a"), F.col(time).alias("_t")).agg(F.count("*").alias(out))
    counts = trailing_sums(totals, [out], account="_a", time="_t", window_seconds=window_seconds)
    return df.join(counts, (df[account] == counts["_a"]) & (df[time] == counts["_t"]), "left").drop("_a", "_t")


def trailing_sums(totals: DataFrame, values: list[str], *, account: str, time: str, window_seconds: int = DAY_SECONDS) -> DataFrame:
    """Replace ``values`` by their sums over [t - window, t] of the same account.

    ``totals`` has one row per account and time, neither is null, and the values are whole numbers.
    """
    length = window_seconds * 1_000_000
    us = F.unix_micros(time)
    own = F.floor(us / F.lit(length))
    entry = lambda period, at, leaves: F.struct(period.alias("_period"), at.alias("_us"), F.lit(leaves).alias("_leaves"))
    # A total that leaves at t + window + 1 us still counts exactly a window later.
    laid_out = totals.select(account, time, *values, F.inline(F.array(entry(own, us, False), entry(own + 1, us + length + 1, True))))
    period = Window.partitionBy(account, "_period").orderBy("_us")
    so_far, whole = period.rangeBetween(Window.unboundedPreceding, Window.currentRow), period.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    # What the period before left over, and what has changed since.
    summed = laid_out.select(account, time, "_leaves", *(
        (F.sum(F.when(F.col("_leaves"), F.col(v))).over(whole).alias(f"_before_{v}")) for v in values), *(
        F.sum(F.when(F.col("_leaves"), -F.col(v)).otherwise(F.col(v))).over(so_far).alias(v) for v in values))
    return summed.where(~F.col("_leaves")).select(account, time, *((F.coalesce(f"_before_{v}", F.lit(0)) + F.col(v)).alias(v) for v in values))
