"""Topic messages from Kafka."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_messages(spark: SparkSession, servers: str, topic: str, *, starting_offsets: str = "earliest",
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` as a stream, with the columns of the message tables."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )
