"""Jobs about accounts: loading the account table and listing the incidents to investigate."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from txnwatch.session import read_table, run_folder


def flagged_incidents_job(spark, tables_dir, gap_seconds: int = 86400):
    """Flagged payments of each account grouped into incidents, the cases an investigator works through.

    A payment at most ``gap_seconds`` after the account's previous flagged one belongs to the same
    incident.  Payments are added up per account and second before they are put in order, so a busy
    account brings at most one row per second.
    """
    flagged = read_table(spark, tables_dir, "scored_transactions").where(
        "is_fraud and account_id is not null and transaction_time is not null")
    moments = flagged.groupBy("account_id", "transaction_time").agg(
        F.count("*").alias("payments"), F.sum("transaction_amount").alias("amount"), F.collect_set("location").alias("places"))
    order = Window.partitionBy("account_id").orderBy("transaction_time")
    us = F.unix_micros("transaction_time")
    begins = F.coalesce(us - F.lag(us).over(order) > gap_seconds * 1_000_000, F.lit(True))
    numbered = moments.withColumn("begins", begins.cast("int")).withColumn("incident", F.sum("begins").over(order))
    return numbered.groupBy("account_id", "incident").agg(
        F.min("transaction_time").alias("first_time"), F.max("transaction_time").alias("last_time"),
        F.sum("payments").alias("payments"), F.sum("amount").alias("total_amount"),
        F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast("long").alias("locations")).drop("incident")


FLAGGED_INCIDENTS_SQL = """
WITH f AS (
  SELECT *, coalesce(transaction_time - lag(transaction_time) OVER w > INTERVAL 24 HOURS, true)::INT AS begins
  FROM scored_transactions WHERE is_fraud AND account_id IS NOT NULL AND transaction_time IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY transaction_time, transaction_id)
), n AS (SELECT *, sum(begins) OVER (PARTITION BY account_id ORDER BY transaction_time, transaction_id ROWS UNBOUNDED PRECEDING) AS i FROM f)
SELECT account_id, timezone('UTC', min(transaction_time)) AS first_time, timezone('UTC', max(transaction_time)) AS last_time,
       count(*)::BIGINT AS payments, sum(transaction_amount) AS total_amount, count(DISTINCT location)::BIGINT AS locations
FROM n GROUP BY account_id, i
"""


def account_table_load_job(spark, tables_dir, output: str | None = None):
    """Load the account export into a table with one row per account, so that scoring finds each once.

    Of several signup times the latest is taken.  Rows without an id, and rows whose signup time differs
    from the loaded one, are kept in two quarantine tables beside it.
    """
    export = read_table(spark, tables_dir, "accounts").select("account_id", "signup_time")
    folder = output or run_folder(spark, "account_table_load")
    named = export.where("account_id is not null")
    named.groupBy("account_id").agg(F.max("signup_time").alias("signup_time")).write.parquet(os.path.join(folder, "accounts"))
    loaded = spark.read.parquet(os.path.join(folder, "accounts"))
    export.where("account_id is null").write.parquet(os.path.join(folder, "without_id"))
    named.join(loaded.withColumnRenamed("signup_time", "loaded_time"), "account_id").where(
        ~F.col("signup_time").eqNullSafe(F.col("loaded_time"))).write.parquet(os.path.join(folder, "other_signup_time"))
    return loaded


ACCOUNT_TABLE_LOAD_SQL = """
SELECT account_id, timezone('UTC', max(signup_time)) AS signup_time FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id
"""
