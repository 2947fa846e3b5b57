"""Scoring jobs over the topic table and the account dimension."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.functions import features as fx
from txnwatch.operators import ids, scoring
from txnwatch.operators.joins import join_dimension
from txnwatch.plans.reports import REPORT_AS_OF, REPORT_LOOKBACK
from txnwatch.session import interval_seconds, read_table, run_folder, utc_timestamp
from txnwatch.sources.accounts import typed_accounts

# The scoring clock: account ages are measured to this instant ("job start").
SCORING_AS_OF = REPORT_AS_OF
_AS_OF_SQL = "TIMESTAMPTZ '2024-03-31 00:00:00+00'"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_messages")


def _accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_accounts(read_table(spark, tables_dir, "accounts"))


# Permissive parse of the payloads in DuckDB: fields keep only their own JSON type.
PARSED_MESSAGES_SQL = r"""
WITH raw AS (
  SELECT kafka_partition, msg_offset, payload, try_cast(payload AS JSON) AS j FROM {source}
), typed AS (
  SELECT kafka_partition, msg_offset, payload,
         coalesce(json_type(j) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
  FROM raw
), fields AS (
  SELECT kafka_partition, msg_offset, payload, is_object,
    CASE WHEN json_type(o, '$.account_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(o->>'$.account_id' AS BIGINT) END AS account_id,
    CASE WHEN json_type(o, '$.transaction_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(o->>'$.transaction_amount' AS DOUBLE) END AS transaction_amount,
    CASE WHEN json_type(o, '$.transaction_time') = 'VARCHAR' THEN o->>'$.transaction_time' END AS time_text,
    CASE WHEN json_type(o, '$.location') = 'VARCHAR' THEN o->>'$.location' END AS location,
    CASE WHEN json_type(o, '$.transaction_method') = 'VARCHAR' THEN o->>'$.transaction_method' END AS transaction_method,
    CASE WHEN json_type(o, '$.user_transactions_last_24h') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(o->>'$.user_transactions_last_24h' AS INTEGER) END AS user_transactions_last_24h
  FROM typed
), parsed AS (
  SELECT kafka_partition, msg_offset, payload, is_object, account_id, transaction_amount,
    CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches(time_text, '(Z|[+-]\d{2}:\d{2})$') THEN time_text ELSE time_text || 'Z' END AS TIMESTAMPTZ)
    END AS transaction_time,
    location, transaction_method, user_transactions_last_24h
  FROM fields
)
"""


def parsed_messages_sql(source: str) -> str:
    """The DuckDB parse over any message relation (a table name or a parenthesised query)."""
    return PARSED_MESSAGES_SQL.replace("{source}", source)


def parse_transactions_job(spark, tables_dir):
    """Every message with its six typed payment fields (all null for non-objects)."""
    return scoring.parse_messages(_messages(spark, tables_dir)).drop("is_object")


PARSE_TRANSACTIONS_SQL = parsed_messages_sql("payment_messages") + """
SELECT kafka_partition, msg_offset, account_id, transaction_amount, timezone('UTC', transaction_time) AS transaction_time,
       location, transaction_method, user_transactions_last_24h
FROM parsed
"""


def enrich_accounts_job(spark, tables_dir):
    parsed = scoring.parse_messages(_messages(spark, tables_dir)).drop("is_object")
    return scoring.enrich_accounts(parsed, _accounts(spark, tables_dir))


_ENRICHED_SQL = parsed_messages_sql("payment_messages") + """
, enriched AS (
  SELECT p.*, a.signup_time FROM parsed p JOIN accounts a ON a.account_id = p.account_id
)
"""

ENRICH_ACCOUNTS_SQL = _ENRICHED_SQL + """
SELECT kafka_partition, msg_offset, account_id, transaction_amount, timezone('UTC', transaction_time) AS transaction_time,
       location, transaction_method, user_transactions_last_24h, timezone('UTC', signup_time) AS signup_time
FROM enriched
"""


def account_age_days_job(spark, tables_dir, as_of=SCORING_AS_OF):
    """Age in fractional days at ``as_of`` for every account row with a key."""
    accounts = _accounts(spark, tables_dir).where(F.col("account_id").isNotNull())
    age = fx.account_age_days(F.col("signup_time"), utc_timestamp(as_of))
    return accounts.select(
        "account_id", "signup_time", age.alias("account_age"), fx.stored_account_age(age).alias("account_age_stored")
    )


_AGE_SQL = f"((epoch_us({_AS_OF_SQL}) - epoch_us(signup_time)) // 1000000)::DOUBLE / 86400.0"

ACCOUNT_AGE_DAYS_SQL = f"""
SELECT account_id, timezone('UTC', signup_time) AS signup_time, {_AGE_SQL} AS account_age,
       round_even({_AGE_SQL}, 0)::INTEGER AS account_age_stored
FROM accounts WHERE account_id IS NOT NULL
"""


def score_transactions_job(spark, tables_dir, as_of=SCORING_AS_OF):
    parsed = scoring.parse_messages(_messages(spark, tables_dir)).drop("is_object")
    enriched = scoring.enrich_accounts(parsed, _accounts(spark, tables_dir))
    scored = scoring.score_transactions(enriched, as_of)
    return scored.select(
        "kafka_partition", "msg_offset", "transaction_amount", "transaction_hour", "account_age",
        "user_transactions_last_24h", "is_fraud",
    )


_SCORED_SQL = _ENRICHED_SQL + f"""
, scored AS (
  SELECT *, extract(hour FROM timezone('UTC', transaction_time))::INTEGER AS transaction_hour,
         {_AGE_SQL} AS account_age_days,
         user_transactions_last_24h >= 5 AS is_fraud
  FROM enriched
)
"""

SCORE_TRANSACTIONS_SQL = _SCORED_SQL + """
SELECT kafka_partition, msg_offset, transaction_amount, transaction_hour, account_age_days AS account_age,
       user_transactions_last_24h, is_fraud
FROM scored
"""


def scored_message_rows(spark: SparkSession, tables_dir: str, as_of=SCORING_AS_OF, scorer=None,
                        messages: DataFrame | None = None) -> DataFrame:
    """Stored rows without ids, still carrying the message key."""
    msgs = _messages(spark, tables_dir) if messages is None else messages
    return scoring.score_messages(msgs, _accounts(spark, tables_dir), as_of, scorer=scorer)


def write_stored(df: DataFrame, path: str) -> DataFrame:
    """Write a stored scored table as Parquet and return it as read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def number_and_store(rows: DataFrame, folder: str, start_after: int = 0) -> DataFrame:
    """Stage unnumbered scored rows, number them from the staged copy and write the table.

    Numbering needs two passes (bucket counts, then ranks); staging makes the
    second pass re-read a written table instead of re-parsing and re-joining
    the messages, and a lost executor re-reads files instead of lineage.
    """
    staged = write_stored(rows, os.path.join(folder, "staged"))
    numbered = ids.number_scored_messages(staged, start_after=start_after)
    return write_stored(numbered, os.path.join(folder, "scored_transactions"))


def batch_scoring_job(spark, tables_dir, as_of=SCORING_AS_OF, output: str | None = None):
    """Score every message once and write the stored table; ids 1..n in message order."""
    folder = output or run_folder(spark, "batch_scoring")
    return number_and_store(scored_message_rows(spark, tables_dir, as_of), folder)


BATCH_SCORING_SQL = _SCORED_SQL + """
SELECT row_number() OVER (ORDER BY kafka_partition, msg_offset, signup_time NULLS FIRST)::BIGINT AS transaction_id,
       account_id, transaction_amount, timezone('UTC', transaction_time) AS transaction_time, location,
       transaction_method, round_even(account_age_days, 0)::INTEGER AS account_age, transaction_hour,
       user_transactions_last_24h, is_fraud
FROM scored
"""


def rejected_messages_job(spark, tables_dir, output: str | None = None):
    """Quarantine table of unscorable messages with their reasons."""
    rejected = scoring.rejected_messages(_messages(spark, tables_dir), _accounts(spark, tables_dir))
    out = output or os.path.join(run_folder(spark, "rejected_messages"), "quarantine")
    rejected.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


REJECTED_MESSAGES_SQL = parsed_messages_sql("payment_messages") + """
SELECT kafka_partition, msg_offset,
       CASE WHEN NOT is_object THEN 'unparseable' WHEN account_id IS NULL THEN 'null_account' ELSE 'unknown_account' END AS reason,
       payload
FROM parsed p
WHERE NOT is_object OR account_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = p.account_id)
"""


def scoring_counts_job(spark, tables_dir, as_of=SCORING_AS_OF, lookback=REPORT_LOOKBACK):
    """Stage counts of one scoring run: messages, parsed, joined, flagged, recent, recent-flagged.

    A message counts as often as its account has rows, so one join to the number of rows per account
    gives all stages in a single pass over the messages.
    """
    parsed = scoring.parse_messages(_messages(spark, tables_dir))
    rows = _accounts(spark, tables_dir).where("account_id is not null").groupBy("account_id").agg(F.count("*").alias("times"))
    joined = join_dimension(parsed, rows, "account_id", how="left")
    recent = F.col("transaction_time") >= recent_cut(as_of, lookback)
    flagged = fx.fraud_rule(F.col("user_transactions_last_24h"))
    times = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("times"))), F.lit(0)).alias
    return joined.agg(
        F.count("*").alias("messages"), F.count_if("is_object").alias("parsed"), times(F.lit(True))("joined"),
        times(flagged)("flagged"), times(recent)("recent"), times(recent & flagged)("recent_flagged"))


def recent_cut(as_of, lookback):
    return utc_timestamp(as_of) - F.make_dt_interval(secs=F.lit(interval_seconds(lookback)))


SCORING_COUNTS_SQL = _SCORED_SQL + """
SELECT (SELECT count(*) FROM payment_messages)::BIGINT AS messages,
       (SELECT count(*) FROM parsed WHERE is_object)::BIGINT AS parsed,
       count(*)::BIGINT AS joined,
       count(*) FILTER (WHERE is_fraud)::BIGINT AS flagged,
       count(*) FILTER (WHERE transaction_time >= TIMESTAMPTZ '2024-03-24 00:00:00+00')::BIGINT AS recent,
       count(*) FILTER (WHERE transaction_time >= TIMESTAMPTZ '2024-03-24 00:00:00+00' AND is_fraud)::BIGINT AS recent_flagged
FROM scored
"""


# Lateness classes of a message: payment time against broker append time.
LATENESS_CLASSES = ["unknown_time", "future", "on_time", "late_minutes", "late_hours", "late_days"]


def message_lateness_job(spark, tables_dir):
    """How late payments reach the topic: messages per lateness class.

    delay = broker_time - transaction_time.  'future' when the payment is dated
    after its append; 'on_time' under a minute; 'late_minutes' under an hour;
    'late_hours' under a day; 'late_days' beyond; 'unknown_time' when the
    payment time is missing or unparseable.  Late rows still count in every
    metric, so this shows how far back live buckets keep changing.
    """
    parsed = scoring.parse_messages(_messages(spark, tables_dir), keep=("broker_time",))
    delay = F.unix_micros("broker_time") - F.unix_micros("transaction_time")
    minute, hour, day = 60_000_000, 3_600_000_000, 86_400_000_000
    lateness = (
        F.when(F.col("transaction_time").isNull(), F.lit("unknown_time"))
        .when(delay < 0, F.lit("future"))
        .when(delay < minute, F.lit("on_time"))
        .when(delay < hour, F.lit("late_minutes"))
        .when(delay < day, F.lit("late_hours"))
        .otherwise(F.lit("late_days"))
    )
    return parsed.groupBy(lateness.alias("lateness_class")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max(F.when(F.col("transaction_time").isNotNull(), delay)).alias("max_delay_us"),
    )


MESSAGE_LATENESS_SQL = parsed_messages_sql("payment_messages") + """
, d AS (
  SELECT p.transaction_time, epoch_us(m.broker_time) - epoch_us(p.transaction_time) AS delay
  FROM parsed p JOIN payment_messages m USING (kafka_partition, msg_offset)
)
SELECT CASE WHEN transaction_time IS NULL THEN 'unknown_time' WHEN delay < 0 THEN 'future'
            WHEN delay < 60000000 THEN 'on_time' WHEN delay < 3600000000 THEN 'late_minutes'
            WHEN delay < 86400000000 THEN 'late_hours' ELSE 'late_days' END AS lateness_class,
       count(*)::BIGINT AS messages,
       max(delay) FILTER (WHERE transaction_time IS NOT NULL) AS max_delay_us
FROM d GROUP BY 1
"""
