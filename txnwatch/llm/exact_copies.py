"""Exact deduplication of texts by recipes of content-defined chunks, with built-in functions only.

A text is cut after words whose hash falls on a boundary, so equal passages give equal chunks wherever
they stand.  A chunk is known by a 64-bit hash, and a text by the ordered list of its chunks' hashes: its
recipe.  The chunks of all texts are compared once to verify that each hash stands for a single
chunk.  From then on only recipes move, which are about a hundredth as long as the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.text import spread_join
from txnwatch.session import read_table, run_folder

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORDS_PER_CHUNK = 128  # on average


def with_chunks(docs: DataFrame, words_per_chunk: int = WORDS_PER_CHUNK) -> DataFrame:
    """``docs`` with the words of each text and its ``chunks``; joined by spaces, both give the normalised text."""
    # Each step has its own projection, so that the next one's lambdas read a finished array.
    words = docs.withColumn("words", F.split(F.coalesce("text", F.lit("")), WHITE_SPACE, -1))
    last = lambda word, i: F.when(F.pmod(F.xxhash64(word), F.lit(words_per_chunk)) == 0, i + 1)
    marks = F.filter(F.transform("words", last), F.isnotnull)
    ends = words.withColumn("ends", F.array_distinct(F.concat(marks, F.array(F.size("words")))))
    starts = ends.withColumn("starts", F.concat(F.array(F.lit(0)), F.col("ends")))
    part = lambda end, k: F.array_join(F.slice("words", F.get("starts", k) + 1, end - F.get("starts", k)), " ")
    return starts.withColumn("chunks", F.transform("ends", part)).drop("ends", "starts")


def shared_hashes(chunked: DataFrame, chunk_hash: Callable[[Column], Column]) -> DataFrame:
    """Hashes that stand for more than one chunk.  Copies of a chunk collapse before they are moved."""
    # No text is without chunks.  A plain explode would test that by cutting the texts once more.
    chunks = chunked.select(F.explode_outer("chunks").alias("chunk")).select(chunk_hash(F.col("chunk")).alias("hash"), "chunk")
    return chunks.distinct().groupBy("hash").count().where("count > 1").select("hash")


def exact_copies(docs: DataFrame, *, chunk_hash: Callable[[Column], Column] = F.xxhash64,
                 words_per_chunk: int = WORDS_PER_CHUNK) -> DataFrame:
    """Which row stays of each group of equal texts.

    Texts are equal when they are the same after every run of ASCII white space became one space; a
    null text counts as empty.  One row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.  Of rows that repeat the smallest id
    one is kept.  Rows without an id stay only in groups that have no id at all.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact-copies")
    with_chunks(docs.select("doc_id", "text"), words_per_chunk).select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(F.array_join("words", " ").cast("binary"), 256).alias("text_sha256"), "chunks",
    ).withColumn("recipe", F.transform("chunks", lambda chunk: chunk_hash(chunk))).write.parquet(f"{folder}/chunked")
    chunked = spark.read.parquet(f"{folder}/chunked")
    recipes = chunked.drop("chunks").withColumn("proof", F.lit(None).cast("string"))
    shared_hashes(chunked, chunk_hash).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    if not shared.isEmpty():
        # A recipe with such a hash proves nothing by itself; the digest of its text is compared as well.
        unclear = recipes.select("row", F.explode("recipe").alias("hash")).join(shared, "hash").select("row").distinct()
        recipes = recipes.drop("proof").join(unclear.withColumn("unclear", F.lit(True)), "row", "left").withColumn(
            "proof", F.when(F.col("unclear"), F.col("text_sha256"))).drop("unclear")
    keyed = recipes.withColumn("text_key", F.struct("recipe", "proof"))
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")).alias("first")
    groups = keyed.groupBy("text_key").agg(first, F.count("*").alias("size")).where("size > 1")
    return spread_join(keyed, groups, "text_key", "row").select(
        "doc_id", F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")


def exact_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts over the whole documents table."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
