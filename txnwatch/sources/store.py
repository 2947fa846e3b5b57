"""Writing scored rows to a relational store over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnwatch.schemas import STORED_COLUMNS


def append_jdbc(scored: DataFrame, url: str, table: str, *, properties: dict | None = None,
                with_ids: bool = False, batch_size: int = 10_000) -> None:
    """Append stored rows by column name to a database table.

    Without ``with_ids`` the id column is left out so the database assigns it
    (a generated key); with it, the ids numbered here are written too.
    Text columns have no length limit.  Spark writes each partition in its own
    transaction; for exactly-once appends from a stream, write through
    ``streaming.sinks`` first or store the batch id with the rows.
    """
    cols = STORED_COLUMNS if with_ids else [c for c in STORED_COLUMNS if c != "transaction_id"]
    props = {"batchsize": str(batch_size), **(properties or {})}
    scored.select(*cols).write.jdbc(url, table, mode="append", properties=props)
