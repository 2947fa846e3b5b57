"""Score payments that arrive before their account does.

Accounts and messages come as two streams.  A payment of an unknown account waits in a table, and is scored
in the micro-batch that brings the account.  Tables only grow: a payment has left the waiting
list when its account is known, so a repeated micro-batch finds the same rows again.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.functions import features as fx
from txnwatch.operators import scoring
from txnwatch.schemas import ACCOUNT_SCHEMA, MESSAGE_SCHEMA, STORED_COLUMNS, WIRE_FIELDS
from txnwatch.streaming.sinks import BatchTable

PAYMENT_COLUMNS = ["topic", "kafka_partition", "msg_offset", *WIRE_FIELDS]
SCORED_COLUMNS = ["topic", "kafka_partition", "msg_offset", *(c for c in STORED_COLUMNS if c != "transaction_id")]


def messages_and_accounts(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Both streams as one, each row holding a ``message`` or an ``account``."""
    message = F.struct(*(f.name for f in MESSAGE_SCHEMA)).alias("message")
    account = F.struct(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in ACCOUNT_SCHEMA)).alias("account")
    return messages.select(message).unionByName(accounts.select(account), allowMissingColumns=True)


class WaitingPayments:
    """foreachBatch handler over ``messages_and_accounts`` that scores every payment once its account is known."""

    def __init__(self, root: str, as_of, scorer=None):
        self.known = BatchTable(os.path.join(root, "known_accounts"))
        self.waiting = BatchTable(os.path.join(root, "waiting"))
        self.store = BatchTable(os.path.join(root, "store"))
        self.as_of, self.scorer = as_of, scorer

    def _earlier(self, table: BatchTable, spark: SparkSession, batch_id: int, empty: DataFrame) -> DataFrame:
        rows = table.read(spark)
        return empty.limit(0) if rows is None else rows.where(F.col("batch_id") < batch_id).select(*empty.columns)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.store.is_logged(spark, batch_id):
            return
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        # An account that comes several times is one account, with any of its signup times.
        came = rows.where("account.account_id is not null").select("account.*").groupBy("account_id").agg(F.min("signup_time").alias("signup_time"))
        self.known.write(came.join(self._earlier(self.known, spark, batch_id, came), "account_id", "left_anti"), batch_id)
        # One listing of the folder serves both: Spark takes two reads of one folder for the same scan.
        known = self.known.read(spark).where(F.col("batch_id") <= batch_id)
        new, known = known.where(F.col("batch_id") == batch_id).select(*came.columns), known.select(*came.columns)
        parsed = scoring.parse_messages(rows.where("message is not null").select("message.*"), keep=("topic",))
        payments = parsed.where("account_id is not null").select(*PAYMENT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        waiting = self._earlier(self.waiting, spark, batch_id, payments)
        self.waiting.write(payments.join(known, "account_id", "left_anti").select(*PAYMENT_COLUMNS), batch_id)
        ready = payments.join(known, "account_id").unionByName(waiting.join(new, "account_id"))
        scored = scoring.score_transactions(ready, self.as_of, self.scorer)
        self.store.write(scored.withColumn("account_age", fx.stored_account_age(F.col("account_age"))).select(*SCORED_COLUMNS), batch_id)
        payments.unpersist()
        rows.unpersist()

    def still_waiting(self, spark: SparkSession) -> DataFrame:
        """Payments whose account has not come yet."""
        return self.waiting.read(spark, PAYMENT_COLUMNS).join(self.known.read(spark, ["account_id"]), "account_id", "left_anti")
