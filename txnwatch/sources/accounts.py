"""The account dimension: read once, typed, and reused for every batch."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.session import storage_root


def typed_accounts(accounts: DataFrame) -> DataFrame:
    """account_id as bigint and signup_time as timestamp; every row is kept."""
    return accounts.select(
        F.col("account_id").cast("bigint").alias("account_id"),
        F.col("signup_time").cast("timestamp").alias("signup_time"),
    )


def read_accounts_parquet(spark: SparkSession, path: str) -> DataFrame:
    return typed_accounts(spark.read.parquet(path))


def read_accounts_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    properties: dict | None = None,
    partition_column: str = "account_id",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read the account table over JDBC in ``num_partitions`` parallel key ranges.

    Spark's range split keeps rows below the lower bound in the first range and
    rows above the upper bound (and null keys) in the last, so the multiset of
    rows does not depend on the bounds or the number of ranges.  Without bounds
    they are taken from the table with one MIN/MAX query.
    """
    props = dict(properties or {})
    if lower_bound is None or upper_bound is None:
        bounds = (
            spark.read.jdbc(
                url,
                f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
                properties=props,
            )
            .first()
        )
        lower_bound = int(bounds["LO"] if "LO" in bounds else bounds[0] or 0)
        upper_bound = int(bounds["HI"] if "HI" in bounds else bounds[1] or 0)
    if upper_bound <= lower_bound:
        upper_bound = lower_bound + 1
    df = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )
    return typed_accounts(df)


class AccountSnapshot:
    """One snapshot of the accounts shared by every micro-batch.

    The snapshot is a reliable checkpoint copy (in the session's checkpoint
    folder), persisted on top.  A lost executor therefore re-reads the copy,
    not the live source, and writes to the source do not change it.
    ``refresh()`` takes a new copy, so accounts created after the job started
    can join from then on.
    """

    def __init__(self, loader, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
        self._loader = loader
        self._level = storage_level
        self._df: DataFrame | None = None
        self.rows: int | None = None
        self.refreshes = 0

    def get(self) -> DataFrame:
        """The snapshot; its row count is taken once, when it is loaded."""
        if self._df is None:
            loaded = self._loader()
            storage_root(loaded.sparkSession)
            staged = loaded.persist(self._level)
            copy = staged.checkpoint(eager=True)
            staged.unpersist()
            self._df = copy.persist(self._level)
            self.rows = self._df.count()
        return self._df

    def refresh(self) -> DataFrame:
        if self._df is not None:
            self._df.unpersist()
        self._df = None
        self.rows = None
        self.refreshes += 1
        return self.get()
