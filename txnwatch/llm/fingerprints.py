"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph is hashed to a wide vector and the vectors are summed, each lane modulo a power of
two.  The sum does not depend on the order of the paragraphs, and a paragraph can be added to or taken
from a fingerprint without the rest of the text.  The first lanes are digests of whole paragraphs and
decide equality.  The others count the paragraph's short character windows with random signs, so that
the angle between two fingerprints estimates how much text the documents share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.session import read_table

EXACT_LANES = 16      # of 32 bits
LIKENESS_LANES = 128  # of 32 bits
SHINGLE = 16          # bytes in a character window


def paragraph_vector(paragraph: str) -> np.ndarray:
    """The vector of one paragraph (a line of the text)."""
    raw = paragraph.encode()
    exact = np.frombuffer(hashlib.blake2b(raw, digest_size=4 * EXACT_LANES).digest(), np.uint32)
    return np.concatenate([exact, _windows(raw)])


def _windows(raw: bytes) -> np.ndarray:
    """Signed counts of all byte windows by lane.  Windows that reach over a line end do not count."""
    text = np.frombuffer(raw, np.uint8)
    if len(text) < SHINGLE:
        return np.zeros(LIKENESS_LANES, np.uint32)
    hashes = text.astype(np.uint64) + np.uint64(1)
    width = 1
    while width < SHINGLE:  # hashes of windows twice as long, from two neighbours
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + (hashes[width:] ^ (hashes[width:] >> np.uint64(29)))
        width *= 2
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    ends = np.flatnonzero(text == 10)
    if len(ends):
        breaks = np.zeros(len(text) + 1, np.int32)
        np.add.at(breaks, np.maximum(ends - SHINGLE + 1, 0), 1)
        np.add.at(breaks, ends + 1, -1)
        hashes = hashes[np.cumsum(breaks)[:len(hashes)] == 0]
    lanes = (hashes >> np.uint64(40)).astype(np.int64) % (2 * LIKENESS_LANES)
    counts = np.bincount(lanes, minlength=2 * LIKENESS_LANES)
    return (counts[:LIKENESS_LANES] - counts[LIKENESS_LANES:]).astype(np.uint32)


def text_vector(text: str) -> np.ndarray:
    """The sum of ``paragraph_vector`` over all lines of a text; an empty text has one empty line."""
    digests = b"".join(hashlib.blake2b(line, digest_size=4 * EXACT_LANES).digest() for line in text.encode().split(b"\n"))
    exact = np.frombuffer(digests, np.uint32).reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint32)
    return np.concatenate([exact, _windows(text.encode())])


def insert(fingerprint: np.ndarray, paragraph: str) -> np.ndarray:
    return fingerprint + paragraph_vector(paragraph)


def delete(fingerprint: np.ndarray, paragraph: str) -> np.ndarray:
    return fingerprint - paragraph_vector(paragraph)


def to_text(fingerprint: np.ndarray) -> str:
    return base64.b64encode(fingerprint.astype("<u4").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common text, 0 to 1; 1 for equal fingerprints, also those of empty texts."""
    if np.array_equal(a, b):
        return 1.0
    x, y = (v[EXACT_LANES:].view(np.int32).astype(np.float64) for v in (a, b))
    norm = np.sqrt((x @ x) * (y @ y))
    return float(np.clip(x @ y / norm, 0.0, 1.0)) if norm else 0.0


def spliced(text: str, following: str) -> str:
    """The text with its second half replaced by as many first characters of the following text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


COMPARED = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next row of its block; rows come by block and falling doc_id."""
    block, waiting, out = None, None, []

    def report(doc_id, text, vector, following, next_vector):
        edited = spliced(text, following)
        edited_vector = text_vector(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), to_text(vector), to_text(edited_vector),
                likeness(vector, edited_vector), likeness(vector, next_vector))

    def packed(rows):
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [c.split()[0] for c in COMPARED.split(", ")])

    for batch in batches:
        for row_block, doc_id, text, borrowed in zip(*(batch.column(i) for i in range(4))):
            row_block, doc_id, text = row_block.as_py(), doc_id.as_py(), text.as_py()
            vector = text_vector(text)
            if waiting and row_block == block:
                out.append(report(*waiting, text, vector))
            block, waiting = row_block, None if borrowed.as_py() else (doc_id, text, vector)
            if len(out) == 1000:
                yield packed(out)
                out = []
    if out:
        yield packed(out)


def compare_with_next(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Fingerprint every document, its spliced text and the next document by falling ``doc_id``.

    The order is cut into blocks at quantiles of ``doc_id`` (one per shuffle partition by default).
    The first document of each block is also sent to the block before it, so every text moves
    once and no task needs more than its own blocks.  The last document's successor is the first.  Null texts count
    as empty.  Rows without a ``doc_id`` have no place in the order and are left out; rows that
    repeat a ``doc_id`` follow each other in order of their texts.
    """
    spark = docs.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    quantiles = F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)] or [0.5], 10 * blocks)
    cuts = sorted(set(rows.agg(quantiles.alias("cuts")).first()["cuts"] or []))
    # Blocks are numbered by falling doc_id, from 0.
    block = F.lit(len(cuts)) - F.size(F.filter(F.array(*(F.lit(c) for c in cuts)), lambda c: c < F.col("doc_id"))) if cuts else F.lit(0)
    rows = rows.withColumn("block", block)
    firsts = rows.groupBy("block").agg(F.max(F.struct("doc_id", F.xxhash64("text").alias("tie"))).alias("first")).collect()
    order = sorted(firsts, key=lambda r: r["block"])
    before = {r["first"]["doc_id"]: order[i - 1]["block"] for i, r in enumerate(order)}
    if not before:
        return spark.createDataFrame([], COMPARED)
    target = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))[F.col("doc_id")]
    heads = rows.where(F.col("doc_id").isin(*before)).groupBy("doc_id").agg(
        F.max_by("text", F.xxhash64("text")).alias("text")).withColumn("block", target)
    both = rows.withColumn("borrowed", F.lit(False)).unionByName(heads.withColumn("borrowed", F.lit(True)))
    placed = both.repartitionByRange(len(order), "block").sortWithinPartitions(
        "block", "borrowed", F.desc("doc_id"), F.desc(F.xxhash64("text")))
    return placed.select("block", "doc_id", "text", "borrowed").mapInArrow(_compare, COMPARED)


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return compare_with_next(read_table(spark, tables_dir, "documents"))
