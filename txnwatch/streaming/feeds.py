"""Streams of raw messages: payload hand-off, merged history and JSON publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnwatch.operators import feeds
from txnwatch.schemas import MESSAGE_KEY
from txnwatch.streaming.sinks import BatchTable

OFFSETS_PER_BUCKET = 1 << 20


def start_payload_stream(messages: DataFrame, output: str, checkpoint: str, *,
                         trigger: dict | None = None) -> StreamingQuery:
    """Hand on each message's payload as text to an exactly-once Parquet sink."""
    payloads = messages.select(F.col("payload").cast("string").alias("payload"))
    writer = payloads.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_publish_stream(stored: DataFrame, output: str, checkpoint: str, *,
                         trigger: dict | None = None, with_id: bool = True) -> StreamingQuery:
    """Publish stored rows as wire messages to an exactly-once sink.

    Without ``with_id`` the messages are the payloads alone, unkeyed, as the senders publish them.
    """
    messages = feeds.to_wire_messages(stored)
    messages = messages if with_id else messages.select("payload")
    writer = messages.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def _folders(touched) -> F.Column:
    """kafka_partition = p AND offset_bucket IN (...) for each touched partition p."""
    by_partition: dict = {}
    for row in touched:
        by_partition.setdefault(row[0], set()).add(row[1])
    cond = F.lit(False)
    for partition, buckets in by_partition.items():
        cond = cond | ((F.col("kafka_partition") == F.lit(partition)) & F.col("offset_bucket").isin(sorted(buckets)))
    return cond


class MergeBatches:
    """foreachBatch handler that appends positions not yet in the merged history.

    The history is partitioned by (kafka_partition, offset bucket); a batch is
    deduplicated on the position key and anti-joined against only the buckets
    it touches, so the check reads a bounded slice however far apart copies
    arrive.
    """

    def __init__(self, table: BatchTable):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.table.is_logged(spark, batch_id):
            return
        fresh = batch.dropDuplicates(MESSAGE_KEY).withColumn(
            "offset_bucket", F.floor(F.col("msg_offset") / F.lit(OFFSETS_PER_BUCKET))
        )
        history = self.table.read(spark)
        if history is not None:
            # The (partition, offset bucket) folders this batch touches; a batch
            # spans few buckets, so the list is small and prunes folders statically.
            touched = fresh.select("kafka_partition", "offset_bucket").distinct().collect()
            if touched:
                earlier = history.where((F.col("batch_id") < batch_id) & _folders(touched))
                seen = earlier.select(*MESSAGE_KEY)
                fresh = fresh.join(seen, MESSAGE_KEY, "left_anti")
        self.table.write(fresh, batch_id, partition_by=("kafka_partition", "offset_bucket"))


def start_merge_stream(feeds_stream: DataFrame, table: BatchTable, checkpoint: str, *,
                       trigger: dict | None = None) -> StreamingQuery:
    writer = feeds_stream.writeStream.foreachBatch(MergeBatches(table)).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
