"""Quality classifier: a factorisation machine over hashed words and structure statistics.

A text becomes a sparse vector: one entry per distinct hashed word and one per measure of its
structure (length, symbols, capitals, repetition and so on).  The machine scores the entries and all
their pairs, with the pair weights given by low-rank factors.  The sum over pairs takes linear time,
because it equals half the difference between the square of the sum and the sum of the squares.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.text import crc_remainder, lower_words
from txnwatch.session import read_table

WORD_SLOTS = 1 << 16
STRUCTURE = 10
SLOTS = WORD_SLOTS + STRUCTURE
ACCEPTED = 0.3
FOLDS = 5


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of one text.  A null text counts as empty and has its length entry only."""
    text = text or ""
    words = lower_words(text)
    n, chars = len(words), max(1, len(text))
    counts = Counter(crc32(word) % WORD_SLOTS for word in words)
    lines = text.split("\n")
    structure = [
        1.0,
        math.log1p(n) / 10,
        chars / max(1, n) / 10,
        sum(map(text.count, "#*$%&|<>{}=~^")) / max(1, n),
        sum(map(text.count, "!?")) / max(1, n),
        sum(map(str.isupper, text)) / chars,
        sum(map(str.isdigit, text)) / chars,
        1 - len(set(words)) / max(1, n),
        1 - len(set(lines)) / len(lines),
        sum(a == b for a, b in zip(words, words[1:])) / max(1, n),
    ]
    slots = np.fromiter(counts.keys(), np.int64, len(counts))
    values = np.log1p(np.fromiter(counts.values(), np.float64, len(counts)))
    if len(values):
        values /= np.sqrt(values @ values)
    return (np.concatenate([slots, np.arange(WORD_SLOTS, SLOTS)]),
            np.concatenate([values, np.minimum(structure, 3.0)]))


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray   # one weight per slot
    factors: np.ndarray  # one row of factors per slot

    def margin(self, slots: np.ndarray, values: np.ndarray) -> float:
        terms = self.factors[slots] * values[:, None]
        total = terms.sum(axis=0)
        return self.bias + self.linear[slots] @ values + 0.5 * (total @ total - (terms * terms).sum())

    def score(self, text: str | None) -> float:
        """Probability between 0 and 1 that a text is of good quality."""
        return 1 / (1 + math.exp(-min(max(self.margin(*features(text)), -30.0), 30.0)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, *, rank: int = 8, epochs: int = 6,
        step: float = 0.1, penalty: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit by logistic loss with per-weight adaptive steps, in mini-batches of 64 rows.

    With no rows, or rows of one class only, the machine scores every text by the smoothed share of
    that class.
    """
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    machine = FactorisationMachine(math.log(share / (1 - share)), np.zeros(SLOTS), rng.normal(0, 0.05, (SLOTS, rank)))
    if len(set(labels.tolist())) < 2:
        machine.factors[:] = 0
        return machine
    linear_seen, factor_seen = np.full(SLOTS, 1e-3), np.full((SLOTS, rank), 1e-3)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), 64):
            batch = order[start:start + 64]
            sizes = [len(rows[i][0]) for i in batch]
            slots, values = (np.concatenate([rows[i][k] for i in batch]) for k in (0, 1))
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            terms = machine.factors[slots] * values[:, None]
            totals = np.add.reduceat(terms, starts)
            margins = (machine.bias + np.add.reduceat(machine.linear[slots] * values, starts)
                       + 0.5 * ((totals ** 2).sum(axis=1) - np.add.reduceat((terms ** 2).sum(axis=1), starts)))
            errors = 1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[batch]
            pull = np.repeat(errors, sizes) * values
            used, at = np.unique(slots, return_inverse=True)
            linear_pull = np.bincount(at, pull, len(used)) / len(batch) + penalty * machine.linear[used]
            inner = pull[:, None] * (np.repeat(totals, sizes, axis=0) - terms)
            factor_pull = np.stack([np.bincount(at, inner[:, k], len(used)) for k in range(rank)], axis=1) / len(batch)
            factor_pull += penalty * machine.factors[used]
            linear_seen[used] += linear_pull ** 2
            factor_seen[used] += factor_pull ** 2
            machine.linear[used] -= step * linear_pull / np.sqrt(linear_seen[used])
            machine.factors[used] -= step * factor_pull / np.sqrt(factor_seen[used])
            machine.bias -= step * errors.mean()
    return machine


def train(docs: DataFrame, labels: DataFrame, *, max_rows: int = 12_000, held_out_fold: int = 0) -> FactorisationMachine:
    """Fit a machine on labelled documents outside the held-out fold.

    At most about ``max_rows`` labelled rows are used: when there are more, an even share is taken by
    a hash of ``doc_id``.  Only their sparse vectors reach the driver.  Null labels are not used.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).where(
        crc_remainder("doc_id", FOLDS) != held_out_fold).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, max_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    @F.arrow_udf("struct<slots:array<int>,values:array<float>>")
    def vector(texts: pa.Array) -> pa.Array:
        rows = [features(x.as_py()) for x in texts]
        return pa.array([{"slots": s.astype(np.int32), "values": v.astype(np.float32)} for s, v in rows],
                        pa.struct([("slots", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]))

    # The chosen labels are bounded by max_rows, so they may be broadcast.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", vector(F.col("text")).alias("v")).select("doc_id", "quality", "v.*").toArrow().sort_by("doc_id")
    rows = [(s.values.to_numpy().astype(np.int64), v.values.to_numpy().astype(np.float64))
            for s, v in zip(found["slots"], found["values"])]
    return fit(rows, (found["quality"].to_numpy() > 0).astype(np.float64))


def quality_score(machine: FactorisationMachine, text: Column) -> Column:
    """Score of a text column, 0 to 1; null and empty texts are scored as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([machine.score(x.as_py()) for x in texts], pa.float64())

    return score(text)


def quality_score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a machine that has not seen the labels of the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    machine = train(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", (crc_remainder("doc_id", FOLDS) == 0).alias("held_out"),
                         quality_score(machine, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the classifier accepts, with their columns as they are."""
    machine = train(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_score(machine, F.col("text")) >= ACCEPTED)
