"""Continuous scoring of the payment topic.

Each micro-batch is parsed once, joined to one persisted account snapshot
(read at start; ``AccountSnapshot.refresh`` re-reads it), scored, numbered
and appended to the stored table; unscorable messages go to a quarantine
table beside it.  Both writes are idempotent by batch id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txnwatch.operators import scoring
from txnwatch.sources.accounts import AccountSnapshot
from txnwatch.streaming.sinks import BatchTable, IdStore


class ScoringBatches:
    """The foreachBatch handler of the scoring stream."""

    def __init__(self, accounts: AccountSnapshot, as_of, store: IdStore,
                 quarantine: BatchTable | None = None, scorer=None, refresh_every: int | None = None):
        self.accounts = accounts
        self.as_of = as_of
        self.store = store
        self.quarantine = quarantine
        self.scorer = scorer
        self.refresh_every = refresh_every
        self.batches = 0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.refresh_every and self.batches and self.batches % self.refresh_every == 0:
            self.accounts.refresh()
        self.batches += 1
        spark = batch.sparkSession
        done = self.store.is_logged(spark, batch_id) and (
            self.quarantine is None or self.quarantine.is_logged(spark, batch_id)
        )
        if done:
            return
        # Parse once; scoring and quarantine both read the parsed batch.
        parsed = scoring.parse_messages(batch, keep=("payload",)).persist(StorageLevel.MEMORY_AND_DISK)
        accounts = self.accounts.get()
        n = self.accounts.rows
        rows = scoring.score_parsed(parsed, accounts, self.as_of, scorer=self.scorer, accounts_rows=n)
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        self.store.write_scored(rows, batch_id)
        if self.quarantine is not None:
            self.quarantine.write(scoring.rejected_parsed(parsed, accounts, accounts_rows=n), batch_id)
        rows.unpersist()
        parsed.unpersist()


def start_scoring(messages: DataFrame, handler: ScoringBatches, checkpoint: str, *,
                  trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start the scoring stream over a streaming DataFrame of topic messages."""
    writer = messages.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
