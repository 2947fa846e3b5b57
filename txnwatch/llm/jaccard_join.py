"""Exact Jaccard join of documents on word shingles, by pivots in a metric space.

1. Documents with equal shingle sets are one class, and the join works on classes.
2. Two sets of the wanted similarity share a shingle among their rarest ones (the prefix).  Every shingle
   of a prefix opens a region that holds the classes having it.  Regions with the same members are one.
3. In each region some classes are pivots, which all other members are compared with.  Members within the radius are
   connected with the pivot.  By the triangle inequality, two members can only be within the radius of each other if their
   distances to the first pivot differ by no more than the radius.  Later pivots are therefore compared with the members in their
   window only.  Pivots leave, and the rest of the region is joined again.
4. A region ends when all its members are connected, because more links would not change the groups.  Before the first round,
   every class is compared with one pivot of all its regions, which connects most of a large group of near copies at once.

Two bounds keep sets that cannot be similar from being compared, and lose no link.  Parities (whether an odd number of shingles falls
into each of 512 buckets) bound from below how many shingles only one of two sets has; they travel with the members of a region, so
other pairs never leave the join.  Sketches hold counts by bucket and bound from above how many shingles two sets have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.text import lower_words
from txnwatch.session import read_table, run_folder

SHINGLE_WORDS = 5
PERCENT = 80
# Shingles seen again within this many are counted as common; the counts only order the shingles.
COUNTED_AT_ONCE = 1 << 22
MOST_COMMON = 1 << 18
# Ids of documents to compare are sent to all tasks up to this number (16 MB), and joined beyond it.
MOST_SENT = 2_000_000
PARITY_WORDS = 8  # of 64 buckets each
_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_sequence(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's shingles in order: five words each, or all words if there are fewer."""
    words = lower_words(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return hashes
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _BASE + hashes[i:len(words) - width + 1 + i]
    return mixed ^ (mixed >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingle_sequence(text))


def _repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several documents close to each other share, with their counts."""
    held, size = [], 0

    def counted():
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        again = counts > 2
        return pa.RecordBatch.from_arrays([values[again].view(np.int64), counts[again]], ["shingle", "n"])

    for batch in batches:
        for text in batch.column(0):
            held.append(shingles(text.as_py()))
            size += len(held[-1])
            if size >= COUNTED_AT_ONCE:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles in order, and their places from rare to common (from 1)."""
    counts = texts.select("text").mapInArrow(_repeats, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counts.orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).toArrow()
    values = found["shingle"].to_numpy().view(np.uint64)
    places = np.arange(len(values), 0, -1)
    order = np.argsort(values)
    return values[order], places[order]


def sketch(own: np.ndarray) -> np.ndarray:
    """How many shingles fall into each bucket; there are about half to one bucket a shingle, a power of two."""
    buckets = 1 << max(3, (len(own) // 2).bit_length())
    return np.bincount((own & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets).astype(np.uint8)


def parities(own: np.ndarray) -> np.ndarray:
    """One bit for each bucket: whether an odd number of shingles falls into it."""
    buckets = 64 * PARITY_WORDS
    odd = np.bincount((own >> np.uint64(40)).astype(np.int64) % buckets, minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_be_similar(n: str, other_n: str, bits: str, other_bits: str) -> Column:
    """Whether sets of these sizes and parities can be similar: each differing bit is a shingle that one of them lacks."""
    differing = sum((F.bit_count(F.col(bits)[i].bitwiseXOR(F.col(other_bits)[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return (100 + PERCENT) * differing <= (100 - PERCENT) * (F.col(n) + F.col(other_n))


def most_in_common(a: np.ndarray, b: np.ndarray) -> int:
    """The most shingles that two sets with these sketches can share."""
    while len(a) > len(b):
        a = a[:len(a) // 2] + a[len(a) // 2:]
    while len(b) > len(a):
        b = b[:len(b) // 2] + b[len(b) // 2:]
    return int(np.minimum(a, b).sum())


def _signatures(texts: DataFrame) -> DataFrame:
    """Per document: number of shingles, a digest, a sketch and the parities of the set, and the prefix of its rarest shingles."""
    common, places = common_shingles(texts)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches, bits, prefixes = [], [], [], [], []
            for text in batch.column(1):
                own = shingles(text.as_py())
                rank = np.zeros(len(own), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, own), len(common) - 1)
                    rank = np.where(common[at] == own, places[at], 0)
                needed = -(-PERCENT * len(own) // 100)  # shingles that a similar set shares at least
                sizes.append(len(own))
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                sketches.append(sketch(own).tobytes())
                bits.append(parities(own))
                prefixes.append(own[np.argsort(rank, kind="stable")][:len(own) - needed + 1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary()),
                 pa.array(bits, pa.list_(pa.int64())), pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "sketch", "bits", "prefix"])

    return texts.mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, set_key binary, sketch binary, bits array<bigint>, prefix array<bigint>")


def _sets(texts: DataFrame) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def of(column: pa.Array) -> pa.Array:
        return pa.array([shingles(x.as_py()).view(np.int64) for x in column], pa.list_(pa.int64()))

    return texts.select(F.col("doc_id").alias("id"), of(F.col("text")).alias("members"))


# Spark then removes the shuffle files of a query as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Tables:
    """Intermediate tables of one run, in its own folder under the shared one."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.count = spark, run_folder(spark, job), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        # Later steps read the table, so the shuffled rows behind it need no disk any more.
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)


def connected(tables: Tables, links: DataFrame) -> DataFrame:
    """``(id, label)`` for every id in the links ``(a, b)``; the label is the smallest id it is connected with."""
    both = tables.keep(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = tables.keep(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels.id == near.a).select("id", "label", F.least("label", "near").alias("next"))
        # A label is an id as well; following its own label halves the way to the smallest one.
        jump = labels.select(F.col("id").alias("next"), F.col("label").alias("jumped"))
        moved = tables.keep(lower.join(jump, "next", "left").select(
            "id", F.least("next", "jumped").alias("label"), (F.least("next", "jumped") < F.col("label")).alias("changed")))
        labels = moved.select("id", "label")
        if moved.where("changed").isEmpty():
            return labels


def _open_regions(members: DataFrame) -> DataFrame:
    """Regions that hold more than one group of connected classes, one of those with the same members."""
    regions = members.groupBy("region").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
    return regions.where("low < high").groupBy("size", "x", "y").agg(F.min("region").alias("region")).select("region")


def _most_in_common(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = zip(a.to_pylist(), b.to_pylist())
    return pa.array([most_in_common(np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)) for x, y in pairs], pa.int64())


def _compared(tables: Tables, pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(id, pivot_id)`` that may be similar, with the sizes of their intersection and union."""
    of_pivot = lambda sets, *columns: sets.select(F.col("id").alias("pivot_id"), *(F.col(c).alias(f"pivot_{c}") for c in columns))
    bounded = pairs.join(sketches, "id").join(of_pivot(sketches, "n", "sketch"), "pivot_id").withColumn(
        "most", F.arrow_udf(_most_in_common, "bigint")("sketch", "pivot_sketch"))
    close = tables.keep(bounded.where(100 * F.col("most") >= PERCENT * (F.col("n") + F.col("pivot_n") - F.col("most"))).select("id", "pivot_id"))
    wanted = tables.keep(close.select(F.col("id").alias("doc_id")).union(close.select("pivot_id")).distinct())
    few = wanted.count() <= MOST_SENT
    sets = tables.keep(_sets(texts.join(F.broadcast(wanted) if few else wanted, "doc_id", "left_semi")))
    common = F.size(F.array_intersect("members", "pivot_members")).cast("long")
    return tables.keep(close.join(sets, "id").join(of_pivot(sets, "members"), "pivot_id").select(
        "id", "pivot_id", common.alias("common"), (F.size("members") + F.size("pivot_members") - common).alias("either")))


def _labelled(rows: DataFrame, labels: DataFrame | None, key: str, name: str) -> DataFrame:
    """Add the label of the class in ``key``: its own id while it is connected with nothing."""
    if labels is None:
        return rows.withColumn(name, F.col(key))
    return rows.join(labels.select(F.col("id").alias(key), F.col("label").alias("_label")), key, "left").withColumn(
        name, F.coalesce("_label", key)).drop("_label")


def _pivots(regions: DataFrame, each: int) -> DataFrame:
    """``each`` pivots of every region at most: one for each share of the labels, whatever the size of their groups."""
    columns = ["id", "n", "bits", "label", "away"]
    first = F.struct(F.xxhash64("label", F.lit(each)).alias("order"), *columns)
    return regions.groupBy("region", F.pmod(F.xxhash64("label"), F.lit(each)).alias("share")).agg(F.min(first).alias("pivot")).select(
        "region", *(F.col(f"pivot.{c}").alias(f"pivot_{c}") for c in ["order", *columns]))


def _candidates(regions: DataFrame, pivots: DataFrame) -> DataFrame:
    """Members with the pivots of their regions that they may be similar to and are not connected with."""
    radius = 1 - PERCENT / 100
    near = (F.col("label") != F.col("pivot_label")) & (100 * F.least("n", "pivot_n") >= PERCENT * F.greatest("n", "pivot_n"))
    in_window = F.coalesce(F.abs(F.col("away") - F.col("pivot_away")) <= radius + 1e-9, F.lit(True))  # null where it was not measured
    return regions.join(pivots, "region").where(near & in_window & may_be_similar("n", "pivot_n", "bits", "pivot_bits")).select(
        "id", "pivot_id", "pivot_order")


def similar_classes(tables: Tables, classes: DataFrame, texts: DataFrame) -> DataFrame | None:
    """Groups of classes ``(rep, n, sketch, bits, prefix)`` connected by similar pairs, as ``(id, label)``; None without any."""
    spread = classes.select(F.explode("prefix").alias("region"), F.col("rep").alias("id"), "n", F.col("rep").alias("label"))
    shared = spread.join(tables.keep(_open_regions(spread)), "region")
    regions = tables.keep(shared.join(classes.select(F.col("rep").alias("id"), "bits"), "id").withColumn("away", F.lit(None).cast("double")))
    sketches = tables.keep(classes.select(F.col("rep").alias("id"), "n", "sketch").join(regions.select("id").distinct(), "id", "left_semi"))
    labels = None

    def connect(compared: DataFrame) -> DataFrame | None:
        found = compared.where(100 * F.col("common") >= PERCENT * F.col("either")).select(F.col("id").alias("a"), F.col("pivot_id").alias("b"))
        if found.isEmpty():
            return labels
        return connected(tables, found if labels is None else labels.select(F.col("id").alias("a"), F.col("label").alias("b")).union(found))

    def still_open(members: DataFrame) -> DataFrame:
        members = tables.keep(_labelled(members.drop("label"), labels, "id", "label").select("region", "id", "n", "bits", "label", "away"))
        return tables.keep(members.join(_open_regions(members), "region"))

    if not regions.isEmpty():
        first = _candidates(regions, _pivots(regions, 1)).groupBy("id").agg(F.min(F.struct("pivot_order", "pivot_id")).alias("pivot"))
        labels = connect(_compared(tables, tables.keep(first.select("id", "pivot.pivot_id")), sketches, texts))
        regions = still_open(regions)
    pivots_each = 1
    while not regions.isEmpty():
        pivots = tables.keep(_pivots(regions, pivots_each))
        compared = _compared(tables, tables.keep(_candidates(regions, pivots).select("id", "pivot_id").distinct()), sketches, texts)
        labels = connect(compared)
        if pivots_each == 1:
            distances = compared.select("id", "pivot_id", (1 - F.col("common") / F.col("either")).alias("away"))
            regions = regions.drop("away").join(pivots.select("region", "pivot_id"), "region").join(distances, ["id", "pivot_id"], "left").drop("pivot_id")
        regions = still_open(regions.join(pivots.select("region", F.col("pivot_id").alias("id")), ["region", "id"], "left_anti"))
        pivots_each *= 4
    return labels


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when their shingle sets have at least 80 % of their union in common, and a
    component is a set of documents connected by links, named by its smallest ``doc_id``.  Words are
    compared with A-Z in lower case.  A document without words is linked with nothing.  Rows that
    repeat a ``doc_id`` are one document, linked by any of its texts; rows without one are linked with nothing
    and have a null component.
    """
    tables = Tables(docs.sparkSession, "jaccard-join")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = tables.keep(_signatures(texts))
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    first = usable.groupBy("set_key", F.col("n_shingles").alias("n")).agg(
        F.min(F.struct("doc_id", "sketch", "bits", "prefix")).alias("first"), F.max("doc_id").alias("last"))
    classes = tables.keep(first.select("set_key", "n", F.col("first.doc_id").alias("rep"), "first.sketch", "first.bits", "first.prefix", "last"))
    labels = similar_classes(tables, classes, texts)
    # Exact copies link to their class, similar classes to each other.
    copies = usable.join(classes.where("rep < last").select("set_key", "rep"), "set_key").where("rep < doc_id").select(
        F.col("doc_id").alias("id"), F.col("rep"))
    if labels is None:
        grouped = copies.select("id", F.col("rep").alias("label"))
    else:
        followed = copies.join(labels.withColumnRenamed("id", "rep"), "rep", "left").select("id", F.coalesce("label", "rep").alias("label"))
        grouped = followed.union(labels)
    named = grouped.groupBy(F.col("id").alias("doc_id")).agg(F.min("label").alias("label"))
    return signed.select("doc_id", "n_shingles").join(named, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"))


def similar_group_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of similar documents over the whole table."""
    return similar_groups(read_table(spark, tables_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id, once."""
    others = similar_groups(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
