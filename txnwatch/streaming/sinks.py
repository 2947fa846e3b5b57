"""Idempotent micro-batch tables.

Every attempt at a batch writes a folder of its own, and one log row names the
attempt that counts.  Readers see logged attempts only, so what a job left
behind when it stopped half way is never read, and a repeated batch is skipped.
Nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.operators import ids


def _read_or_none(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException:
        return None


class BatchTable:
    """An append-only table written once per micro-batch."""

    def __init__(self, path: str):
        self.path = path
        self.log_path = os.path.join(path, "_batches")

    def batch_path(self, batch_id: int) -> str:
        return os.path.join(self.path, f"batch_id={int(batch_id)}")

    def log(self, spark: SparkSession) -> DataFrame | None:
        return _read_or_none(spark, self.log_path)

    def is_logged(self, spark: SparkSession, batch_id: int) -> bool:
        return _read_or_none(spark, os.path.join(self.log_path, f"b={int(batch_id)}")) is not None

    def write(self, df: DataFrame, batch_id: int, *, partition_by: tuple[str, ...] = (),
              log: tuple | None = None) -> bool:
        """Write one batch once; returns False when it was already written.

        ``partition_by`` lays the batch out in sub-folders so that later reads
        filtered or joined on those columns prune whole folders.  ``log`` is
        (rows, first_id, last_id) when the caller knows them.
        """
        spark = df.sparkSession
        if self.is_logged(spark, batch_id):
            return False
        attempt = f"a{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(os.path.join(self.batch_path(batch_id), f"attempt={attempt}"))
        spark.createDataFrame(
            [(int(batch_id), attempt, *(log or (None, None, None)))],
            "batch_id bigint, attempt string, rows bigint, first_id bigint, last_id bigint",
        ).coalesce(1).write.mode("append").parquet(os.path.join(self.log_path, f"b={int(batch_id)}"))
        return True

    def last_id_before(self, spark: SparkSession, batch_id: int, base: int = 0) -> int:
        """Largest id written by batches before ``batch_id``, or ``base``."""
        log = self.log(spark)
        if log is None:
            return base
        value = log.where(F.col("batch_id") < batch_id).agg(F.max("last_id")).first()[0]
        return max(base, int(value)) if value is not None else base

    def read(self, spark: SparkSession, columns: list[str] | None = None) -> DataFrame | None:
        df, log = _read_or_none(spark, self.path), self.log(spark)
        if df is None or log is None:
            return None
        df = df.join(log.select("attempt"), "attempt", "left_semi").drop("attempt")
        return df.select(*columns) if columns else df


class IdStore(BatchTable):
    """A stored scored table fed by micro-batches, ids continuing from ``base_max_id``."""

    def __init__(self, path: str, base_max_id: int = 0):
        super().__init__(path)
        self.base_max_id = int(base_max_id)
        # (batch_id, last id) of the newest batch this process wrote; the log is
        # read only on a cold start or after a gap, not once per batch.
        self._last: tuple[int, int] | None = None

    def _start_for(self, spark: SparkSession, batch_id: int) -> int:
        if self._last is not None and self._last[0] == batch_id - 1:
            return max(self.base_max_id, self._last[1])
        return self.last_id_before(spark, batch_id, self.base_max_id)

    def write_scored(self, scored_rows: DataFrame, batch_id: int) -> bool:
        spark = scored_rows.sparkSession
        if self.is_logged(spark, batch_id):
            return False
        start = self._start_for(spark, batch_id)
        numbered = ids.number_scored_messages(scored_rows, start_after=start)
        # Ids are dense, so the batch's range follows from its row count.
        n = scored_rows.count()
        written = self.write(numbered, batch_id, log=(n, start + 1 if n else None, start + n if n else None))
        self._last = (int(batch_id), start + n)
        return written


class VersionedState(BatchTable):
    """A small state table rewritten as a new version after each batch.

    Version N is computed from an earlier version and batch N only, so a replay
    recomputes the same version; the newest logged version is the state.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self._known: dict[int, str] | None = None

    def _versions(self, spark: SparkSession) -> dict[int, str]:
        """Folder of each logged version: read from the log once, then kept in memory."""
        if self._known is None:
            log = self.log(spark)
            found = log.select("batch_id", "attempt").collect() if log is not None else []
            self._known = {v: os.path.join(self.batch_path(v), f"attempt={attempt}") for v, attempt in found}
        return self._known

    def latest_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        older = [v for v in self._versions(spark) if v < batch_id]
        return spark.read.parquet(self._known[max(older)]) if older else None

    def write(self, df: DataFrame, batch_id: int) -> bool:
        written = super().write(df, batch_id)
        self._known = None
        return written

    def current(self, spark: SparkSession) -> DataFrame | None:
        versions = self._versions(spark)
        return spark.read.parquet(versions[max(versions)]) if versions else None
