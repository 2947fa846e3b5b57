"""Session helpers: shared storage folder, UTC literals and table paths."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder this session writes tables and checkpoints to.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting (a test or a laptop run) gets a fresh folder of its
    own; on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # getCheckpointDir() returns <root>/<uuid>; write beside it.
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for tables and checkpoints"
            )
        root = tempfile.mkdtemp(prefix="txnwatch-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the storage root for one run of ``job``."""
    return os.path.join(storage_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a warehouse folder laid out as ``<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def utc_timestamp(value) -> Column:
    """A timestamp literal read as UTC whatever the session time zone is.

    Accepts ``'yyyy-MM-dd HH:mm:ss'`` text (taken as UTC), an aware or naive
    (taken as UTC) ``datetime``, or a Column, which is passed through.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    text = str(value).strip()
    if not (text.endswith("Z") or "+" in text[10:] or text[10:].count("-") > 0):
        text = text + "Z"
    return F.lit(text).cast("timestamp")


def interval_seconds(lookback) -> int:
    """Normalise a lookback given as seconds, a ``timedelta`` or text like '10 minutes'."""
    if isinstance(lookback, _dt.timedelta):
        return int(lookback.total_seconds())
    if isinstance(lookback, (int, float)):
        return int(lookback)
    amount, unit = str(lookback).split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(float(amount) * scale)


def cluster_settings(input_bytes: int, *, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``cores`` executor cores.

    Shuffle partitions are sized so that each holds about ``partition_bytes``
    (at least two waves of tasks); adaptive execution then coalesces small
    partitions and splits skewed join partitions, which covers hot accounts.
    """
    partitions = max(2 * cores, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(partition_bytes, 512 << 20)),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
