"""Jobs that build, extend, check and export tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from txnwatch.operators import feeds, ids
from txnwatch.operators.repair import repaired_store, store_differences
from txnwatch.plans import scoring_jobs as sj
from txnwatch.schemas import STORED_COLUMNS, TRAINING_SCHEMA
from txnwatch.session import read_table, run_folder, table_path
from txnwatch.sources.accounts import AccountSnapshot, typed_accounts

_ROW_ORDER_SQL = "ORDER BY kafka_partition, msg_offset, signup_time NULLS FIRST"
_STORED_SELECT_SQL = """account_id, transaction_amount, timezone('UTC', transaction_time) AS transaction_time, location,
       transaction_method, round_even(account_age_days, 0)::INTEGER AS account_age, transaction_hour,
       user_transactions_last_24h, is_fraud"""


def merged_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.merge_feeds(read_table(spark, tables_dir, "archived_messages"),
                             read_table(spark, tables_dir, "payment_messages"))


def merge_feeds_job(spark, tables_dir, output: str | None = None):
    """Write the merged message history: one row per topic position."""
    out = output or os.path.join(run_folder(spark, "merge_feeds"), "message_history")
    merged_messages(spark, tables_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


_MERGED_SQL = """(SELECT DISTINCT ON (topic, kafka_partition, msg_offset) *
   FROM (SELECT * FROM archived_messages UNION ALL SELECT * FROM payment_messages))"""

MERGE_FEEDS_SQL = f"""
SELECT topic, kafka_partition, msg_offset, timezone('UTC', broker_time) AS broker_time, msg_key, payload
FROM {_MERGED_SQL} m
"""


def _scored_sql(source: str) -> str:
    return sj.parsed_messages_sql(source) + f"""
, enriched AS (SELECT p.*, a.signup_time FROM parsed p JOIN accounts a ON a.account_id = p.account_id)
, scored AS (
  SELECT *, extract(hour FROM timezone('UTC', transaction_time))::INTEGER AS transaction_hour,
         {sj._AGE_SQL} AS account_age_days, user_transactions_last_24h >= 5 AS is_fraud
  FROM enriched)
"""


def backfill_scoring_job(spark, tables_dir, as_of=sj.SCORING_AS_OF, output: str | None = None):
    """Score the archive merged with the live topic, once per message, and write the table."""
    rows = sj.scored_message_rows(spark, tables_dir, as_of, messages=merged_messages(spark, tables_dir))
    return sj.number_and_store(rows, output or run_folder(spark, "backfill_scoring"))


BACKFILL_SCORING_SQL = _scored_sql(_MERGED_SQL) + f"""
SELECT row_number() OVER ({_ROW_ORDER_SQL})::BIGINT AS transaction_id, {_STORED_SELECT_SQL}
FROM scored
"""


def assign_ids_job(spark, tables_dir, as_of=sj.SCORING_AS_OF):
    """Newly scored rows numbered M+1..M+n after the stored table's largest id M."""
    start = ids.max_id(read_table(spark, tables_dir, "scored_transactions"))
    rows = sj.scored_message_rows(spark, tables_dir, as_of)
    return sj.number_and_store(rows, run_folder(spark, "assign_ids"), start_after=start)


ASSIGN_IDS_SQL = _scored_sql("payment_messages") + f"""
SELECT ((SELECT coalesce(max(transaction_id), 0) FROM scored_transactions) + row_number() OVER ({_ROW_ORDER_SQL}))::BIGINT
       AS transaction_id, {_STORED_SELECT_SQL}
FROM scored
"""


def append_to_store(store_paths: list[str], new_rows: DataFrame, append_path: str) -> DataFrame:
    """Append rows by column name to a stored table kept as Parquet folders.

    Existing files are never rewritten: the new rows go to ``append_path`` and
    the table is the union of its folders.
    """
    spark = new_rows.sparkSession
    new_rows.select(*STORED_COLUMNS).write.mode("append").parquet(append_path)
    return spark.read.parquet(*store_paths, append_path).select(*STORED_COLUMNS)


def append_to_store_job(spark, tables_dir, as_of=sj.SCORING_AS_OF):
    """The stored table after appending this run's scored messages with continuing ids."""
    new_rows = assign_ids_job(spark, tables_dir, as_of)
    out = os.path.join(run_folder(spark, "append_to_store"), "appended")
    return append_to_store([table_path(tables_dir, "scored_transactions")], new_rows, out)


APPEND_TO_STORE_SQL = f"""
SELECT transaction_id, account_id, transaction_amount, timezone('UTC', transaction_time) AS transaction_time,
       location, transaction_method, account_age, transaction_hour, user_transactions_last_24h, is_fraud
FROM scored_transactions
UNION ALL
SELECT * FROM ({ASSIGN_IDS_SQL})
"""

_SNAPSHOTS: dict[tuple[str, str], AccountSnapshot] = {}


def read_accounts_job(spark, tables_dir):
    """The whole account dimension, typed, as one persisted snapshot for the session."""
    path = table_path(tables_dir, "accounts")
    key = (spark.sparkContext.applicationId, path)
    snap = _SNAPSHOTS.get(key)
    if snap is None:
        snap = AccountSnapshot(lambda: typed_accounts(spark.read.parquet(path)))
        _SNAPSHOTS[key] = snap
    return snap.get()


READ_ACCOUNTS_SQL = "SELECT account_id, timezone('UTC', signup_time) AS signup_time FROM accounts"


def key_violations_job(spark, tables_dir):
    return ids.key_violations(typed_accounts(read_table(spark, tables_dir, "accounts")))


KEY_VIOLATIONS_SQL = """
SELECT account_id, count(*)::BIGINT AS row_count,
       (count(DISTINCT signup_time) + max(CASE WHEN signup_time IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_signups
FROM accounts GROUP BY account_id
HAVING count(*) > 1 OR account_id IS NULL
"""


def retried_write_report_job(spark, tables_dir):
    return ids.retried_writes(read_table(spark, tables_dir, "scored_transactions"))


RETRIED_WRITE_REPORT_SQL = """
SELECT min(transaction_id) AS first_id, max(transaction_id) AS last_id, count(*)::BIGINT AS copies
FROM scored_transactions
GROUP BY account_id, transaction_amount, transaction_time, location, transaction_method, account_age,
         transaction_hour, user_transactions_last_24h, is_fraud
HAVING count(*) > 1
"""


def json_publish_job(spark, tables_dir, output: str | None = None):
    """Stored payments as wire messages, also written to a folder as unkeyed lines."""
    messages = feeds.to_wire_messages(read_table(spark, tables_dir, "scored_transactions"))
    out = output or os.path.join(run_folder(spark, "json_publish"), "outbox")
    messages.write.mode("errorifexists").parquet(out + "-keyed")
    published = spark.read.parquet(out + "-keyed")
    feeds.publish_to_folder(published, out)
    return published


def write_training_csv(df: DataFrame, path: str) -> None:
    """CSV with one header line and no index column, replacing earlier output at ``path``."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the training CSV with its header and the table's own column types."""
    return spark.read.option("header", True).schema(TRAINING_SCHEMA).csv(path)


def training_csv_roundtrip_job(spark, tables_dir):
    path = os.path.join(run_folder(spark, "training_csv"), "training_samples_csv")
    write_training_csv(read_table(spark, tables_dir, "training_samples"), path)
    return read_training_csv(spark, path)


TRAINING_CSV_ROUNDTRIP_SQL = "SELECT * FROM training_samples"


def preview_rows_job(spark, tables_dir, n: int = 5):
    """The first rows of the training table by sample_id (a top-k on the key)."""
    return read_table(spark, tables_dir, "training_samples").orderBy("sample_id").limit(n)


PREVIEW_ROWS_SQL = "SELECT * FROM training_samples ORDER BY sample_id LIMIT 5"



def repair_store(stored: DataFrame, expected: DataFrame, folder: str) -> DataFrame:
    """Write the repaired store to ``<folder>/scored_transactions.parquet`` and return what was wrong.

    After an outage or a retried write, the store lacks payments or holds them twice.  ``expected`` is
    the topic scored again.
    """
    report = os.path.join(folder, "differences")
    store_differences(expected, stored).write.parquet(report)
    differences = stored.sparkSession.read.parquet(report)
    repaired_store(stored, differences).write.parquet(table_path(folder, "scored_transactions"))
    return differences
