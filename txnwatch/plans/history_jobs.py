"""Jobs over each account's stored history: journeys no one can make, and training rows from real traffic."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions import features as fx
from txnwatch.operators.history import trailing_count
from txnwatch.operators.joins import join_dimension
from txnwatch.schemas import STORED_COLUMNS, TRAINING_SCHEMA
from txnwatch.session import read_table, run_folder
from txnwatch.sources.accounts import typed_accounts

EARTH_RADIUS_KM = 6371.0
MAX_SPEED_KMH = 1000.0


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance between two structs with ``latitude`` and ``longitude`` in degrees (haversine formula)."""
    half = lambda name: F.sin(F.radians(b[name] - a[name]) / 2)
    chord = half("latitude") ** 2 + F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * half("longitude") ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def impossible_travel(stored: DataFrame, places: DataFrame, max_speed: float = MAX_SPEED_KMH) -> DataFrame:
    """Payments whose account paid just before in a country too far away, a sign of a stolen account.

    Payments are put in order within one day of one account.  The first of a day follows the last of the
    account's previous day, found from one row per day, so no task orders a busy account's whole history.
    """
    points = places.where("country is not null").groupBy(F.col("country").alias("location")).agg(
        F.min(F.struct("latitude", "longitude")).alias("point"))
    known = stored.where("account_id is not null and transaction_time is not null").select(
        "account_id", "transaction_time", "transaction_id", "location")
    payment = F.struct("transaction_time", "transaction_id", "location", "point")
    placed = join_dimension(known, points, "location").select(
        "account_id", F.floor(F.unix_micros("transaction_time") / F.lit(86_400_000_000)).alias("day"), payment.alias("to"))
    days = placed.groupBy("account_id", "day").agg(F.max("to").alias("last"))
    before = days.select("account_id", "day", F.lag("last").over(Window.partitionBy("account_id").orderBy("day")).alias("day_before"))
    in_day = Window.partitionBy("account_id", "day").orderBy("to")
    steps = placed.withColumn("from", F.lag("to").over(in_day)).join(before, ["account_id", "day"]).withColumn(
        "from", F.coalesce("from", "day_before"))
    moved = steps.where(F.col("from.location") != F.col("to.location")).select(
        F.col("to.transaction_id").alias("transaction_id"), F.col("from.transaction_id").alias("previous_id"), "account_id",
        F.col("from.location").alias("from_country"), F.col("to.location").alias("to_country"),
        ((F.unix_micros("to.transaction_time") - F.unix_micros("from.transaction_time")) / 1e6).alias("seconds"),
        great_circle_km(F.col("from.point"), F.col("to.point")).alias("distance_km"))
    return moved.where(F.col("distance_km") > max_speed * F.col("seconds") / 3600)


def impossible_travel_job(spark, tables_dir):
    return impossible_travel(read_table(spark, tables_dir, "scored_transactions"), read_table(spark, tables_dir, "country_places"))


IMPOSSIBLE_TRAVEL_SQL = f"""
WITH s AS (
  SELECT transaction_id, account_id, transaction_time AS t, country, latitude AS lat, longitude AS lon,
         lag(transaction_id) OVER w AS previous_id, lag(transaction_time) OVER w AS t0, lag(country) OVER w AS country0,
         lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0
  FROM scored_transactions JOIN country_places ON location = country
  WHERE account_id IS NOT NULL AND transaction_time IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY transaction_time, transaction_id)
), d AS (
  SELECT *, (epoch_us(t) - epoch_us(t0)) / 1e6 AS seconds,
         2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1, sin(radians(lat - lat0) / 2) ** 2
           + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ** 2))) AS distance_km
  FROM s WHERE country <> country0
)
SELECT transaction_id, previous_id, account_id, country0 AS from_country, country AS to_country, seconds, distance_km
FROM d WHERE distance_km > {MAX_SPEED_KMH} * seconds / 3600
"""


def training_from_history(stored: DataFrame, accounts: DataFrame) -> DataFrame:
    """Training rows from stored payments, each feature as it stood when the payment was made.

    A payment that was written repeatedly gives one row and counts once in its account's 24-hour count.
    Payments without amount, time, verdict or known signup time give no row, but count for others.
    """
    content = [c for c in STORED_COLUMNS if c != "transaction_id"]
    payments = stored.groupBy(*content).agg(F.min("transaction_id").alias("sample_id"))
    counted = trailing_count(payments.select("sample_id", "account_id", "transaction_time", "transaction_amount", "is_fraud"),
                             account="account_id", time="transaction_time", out="recent")
    signups = accounts.where("account_id is not null").groupBy("account_id").agg(F.min("signup_time").alias("signup_time"))
    usable = counted.where("transaction_time is not null and is_fraud is not null and transaction_amount is not null and not isnan(transaction_amount)")
    known = join_dimension(usable, signups.where("signup_time is not null"), "account_id")
    age = F.floor((F.unix_micros("transaction_time") - F.unix_micros("signup_time")) / F.lit(86_400_000_000))
    values = {"transaction_hour": fx.utc_hour(F.col("transaction_time")), "account_age": age, "user_transactions_last_24h": F.col("recent")}
    return known.select(*(values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in TRAINING_SCHEMA))


def training_from_history_job(spark, tables_dir, output: str | None = None):
    """Write the new training table as ``training_samples.parquet``, where the training jobs look for it."""
    rows = training_from_history(read_table(spark, tables_dir, "scored_transactions"), typed_accounts(read_table(spark, tables_dir, "accounts")))
    folder = output or run_folder(spark, "training_from_history")
    rows.write.parquet(os.path.join(folder, "training_samples.parquet"))
    return read_table(spark, folder, "training_samples")


TRAINING_FROM_HISTORY_SQL = """
WITH p AS (
  SELECT min(transaction_id) AS sample_id, account_id, transaction_amount, transaction_time, is_fraud
  FROM scored_transactions
  GROUP BY account_id, transaction_amount, transaction_time, is_fraud, location, transaction_method, account_age, transaction_hour,
           user_transactions_last_24h
), c AS (
  SELECT *, count(*) OVER (PARTITION BY account_id ORDER BY transaction_time RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS n
  FROM p WHERE account_id IS NOT NULL AND transaction_time IS NOT NULL
), a AS (SELECT account_id, min(signup_time) AS signup_time FROM accounts WHERE signup_time IS NOT NULL GROUP BY account_id)
SELECT sample_id, transaction_amount, extract(hour FROM timezone('UTC', transaction_time))::INTEGER AS transaction_hour,
       floor((epoch_us(transaction_time) - epoch_us(signup_time)) / 86400000000)::INTEGER AS account_age,
       n::INTEGER AS user_transactions_last_24h, is_fraud::INTEGER AS is_fraud
FROM c JOIN a USING (account_id) WHERE is_fraud IS NOT NULL AND transaction_amount IS NOT NULL AND NOT isnan(transaction_amount)
"""
