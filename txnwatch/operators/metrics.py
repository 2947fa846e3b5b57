"""Monitoring metrics over the stored scored table.

"Recent" rows have transaction_time >= as_of - lookback, with no upper bound,
so future-dated rows count and null times never do.  "Flagged" means
is_fraud is true; a null verdict is not flagged but is still a row.  Each
metric is one scan with a pushed-down time filter and a partial aggregate;
the shared rollup by (method, location) answers five of them from one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions import features as fx
from txnwatch.session import interval_seconds, utc_timestamp

DEFAULT_LOOKBACK = "10 minutes"
LATEST_LIMIT = 100


def _flagged() -> Column:
    return F.col("is_fraud") == F.lit(True)


def recent_rows(stored: DataFrame, as_of, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Rows with transaction_time >= as_of - lookback (inclusive, no upper bound)."""
    cut = utc_timestamp(as_of) - F.make_dt_interval(secs=F.lit(interval_seconds(lookback)))
    return stored.where(F.col("transaction_time") >= cut)


def recent_fraud_count(stored: DataFrame, as_of, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Always one row: total_fraud_count, 0 when nothing recent is flagged."""
    return recent_rows(stored, as_of, lookback).agg(F.count_if(_flagged()).cast("bigint").alias("total_fraud_count"))


def recent_fraud_percentage(stored: DataFrame, as_of, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Always one row: 100 x flagged / recent rows, null when nothing is recent."""
    return recent_rows(stored, as_of, lookback).agg(
        fx.safe_percentage(F.count_if(_flagged()), F.count(F.lit(1))).alias("fraud_percentage")
    )


def fraud_percentage_band(stored: DataFrame, as_of, lookback=DEFAULT_LOOKBACK,
                          steps=fx.PERCENTAGE_STEPS) -> DataFrame:
    """The recent percentage with its severity band (green, amber, red)."""
    pct = recent_fraud_percentage(stored, as_of, lookback)
    return pct.select("fraud_percentage", fx.severity_band(F.col("fraud_percentage"), steps).alias("band"))


def fraud_per_bucket(stored: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Flagged rows per fixed-width bucket over all history, newest first, null bucket first.

    Empty buckets are omitted; late and future-dated rows count in their own bucket.
    """
    return (
        stored.where(_flagged())
        .groupBy(fx.time_bucket(F.col("transaction_time"), width_seconds).alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("fraud_count"))
        .orderBy(F.col("bucket_start").desc_nulls_first())
    )


def fraud_per_minute(stored: DataFrame) -> DataFrame:
    return fraud_per_bucket(stored, 60)


def method_location_rollup(stored: DataFrame, as_of, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Recent rows, flagged and unscored rows per (transaction_method, location)."""
    return recent_rows(stored, as_of, lookback).groupBy("transaction_method", "location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_flagged()).cast("bigint").alias("flagged"),
        F.count_if(F.col("is_fraud").isNull()).cast("bigint").alias("unscored"),
    )


def recent_partials(stored: DataFrame, as_of, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """The same counts per payment time as well, so that old times can be dropped later."""
    return recent_rows(stored, as_of, lookback).groupBy("transaction_time", "transaction_method", "location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_flagged()).cast("bigint").alias("flagged"),
        F.count_if(F.col("is_fraud").isNull()).cast("bigint").alias("unscored"),
    )


def fraud_rate_by_method(stored: DataFrame, as_of, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Per method among recent rows: 100 x flagged / rows, highest first (one shuffle)."""
    return (
        recent_rows(stored, as_of, lookback)
        .groupBy("transaction_method")
        .agg(fx.safe_percentage(F.count_if(_flagged()), F.count(F.lit(1))).alias("fraud_rate"))
        .orderBy(F.col("fraud_rate").desc(), F.col("transaction_method").asc_nulls_first())
    )


def rates_from_rollup(rollup: DataFrame) -> DataFrame:
    return (
        rollup.groupBy("transaction_method")
        .agg(fx.safe_percentage(F.sum("flagged"), F.sum("rows")).alias("fraud_rate"))
        .orderBy(F.col("fraud_rate").desc(), F.col("transaction_method").asc_nulls_first())
    )


def country_counts_from_rollup(rollup: DataFrame) -> DataFrame:
    return (
        rollup.groupBy(F.col("location").alias("country"))
        .agg(F.sum("flagged").cast("bigint").alias("fraud_count"))
        .where(F.col("fraud_count") > 0)
        .orderBy(F.col("fraud_count").desc(), F.col("country").asc_nulls_first())
    )


def fraud_by_country(stored: DataFrame, as_of, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Recent flagged rows per location (exact strings), as country, highest first."""
    return (
        recent_rows(stored, as_of, lookback)
        .where(_flagged())
        .groupBy(F.col("location").alias("country"))
        .agg(F.count(F.lit(1)).alias("fraud_count"))
        .orderBy(F.col("fraud_count").desc(), F.col("country").asc_nulls_first())
    )


def fraud_by_location(stored: DataFrame, as_of, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """The same counts as ``fraud_by_country``, count column first, unsorted."""
    return (
        recent_rows(stored, as_of, lookback)
        .where(_flagged())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("count", "location")
    )


def country_fraud_band(stored: DataFrame, as_of, lookback=DEFAULT_LOOKBACK,
                       steps=fx.COUNTRY_COUNT_STEPS) -> DataFrame:
    counts = fraud_by_country(stored, as_of, lookback)
    return counts.select("country", "fraud_count", fx.severity_band(F.col("fraud_count"), steps).alias("band")).orderBy(
        F.col("fraud_count").desc(), F.col("country").asc_nulls_first()
    )


def fraud_map_points(stored: DataFrame, places: DataFrame, as_of, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Country counts with map coordinates from a lookup keyed by exact country name.

    The lookup is joined after the aggregate, so only one row per country
    meets it; it is deduplicated by country so no count is repeated.
    """
    counts = fraud_by_country(stored, as_of, lookback).select("country", "fraud_count")
    lookup = places.groupBy("country").agg(F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"))
    return counts.join(lookup, "country", "left").select("country", "fraud_count", "latitude", "longitude")


def latest_frauds(stored: DataFrame, limit: int = LATEST_LIMIT) -> DataFrame:
    """The ``limit`` flagged rows with the highest transaction_id, highest first (a top-k)."""
    return (
        stored.where(_flagged())
        .select("transaction_id", "transaction_amount", "location", "transaction_method", "transaction_time")
        .orderBy(F.col("transaction_id").desc())
        .limit(limit)
    )


def unmapped_locations(stored: DataFrame, places: DataFrame, as_of, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Recent flagged counts per location that has no map coordinates, highest first.

    These are the flagged payments the map cannot show: spelling, case or
    spacing variants, rare countries and null locations.  The exact-name
    anti-join runs after the aggregate, so it meets one row per location.
    """
    counts = fraud_by_country(stored, as_of, lookback).select("country", "fraud_count")
    names = places.select("country").distinct()
    return counts.join(names, counts["country"].eqNullSafe(names["country"]), "left_anti").orderBy(
        F.col("fraud_count").desc(), F.col("country").asc_nulls_first()
    )
