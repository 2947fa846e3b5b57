"""Message feeds: merging exports of a topic and publishing rows as wire messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions import features as fx
from txnwatch.schemas import MESSAGE_KEY, WIRE_FIELDS


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union feeds of one topic and keep one row per (topic, partition, offset).

    Rows sharing a position are copies, so which copy survives does not
    matter; equal payloads at different positions are different messages and
    all stay.  The deduplication is one shuffle on the position key with a
    partial aggregate before it, and a position has at most a few copies, so
    no task receives a hot group.
    """
    if not feeds:
        raise ValueError("merge_feeds needs at least one feed")
    merged = feeds[0]
    for feed in feeds[1:]:
        merged = merged.unionByName(feed)
    return merged.dropDuplicates(MESSAGE_KEY)


def wire_payload(df: DataFrame) -> "F.Column":
    """The senders' JSON text: six keys, amount to cents (half even), UTC time text, nulls kept."""
    body = F.struct(
        F.col("account_id").cast("bigint").alias("account_id"),
        fx.round_amount(F.col("transaction_amount")).alias("transaction_amount"),
        fx.format_wire_time(F.col("transaction_time")).alias("transaction_time"),
        F.col("location").alias("location"),
        F.col("transaction_method").alias("transaction_method"),
        F.col("user_transactions_last_24h").cast("int").alias("user_transactions_last_24h"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def to_wire_messages(df: DataFrame, key_column: str = "transaction_id") -> DataFrame:
    """One unkeyed wire message per row: (key_column, payload)."""
    missing = [c for c in WIRE_FIELDS if c not in df.columns]
    if missing:
        raise ValueError(f"rows lack wire fields {missing}")
    return df.select(F.col(key_column), wire_payload(df).alias("payload"))


def publish_to_folder(messages: DataFrame, folder: str) -> None:
    """Write messages as unkeyed text lines (one JSON payload per line) to a folder."""
    messages.select("payload").write.mode("errorifexists").text(folder)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send messages unkeyed to a Kafka topic (needs the Kafka connector on the classpath)."""
    (
        messages.select(F.col("payload").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
