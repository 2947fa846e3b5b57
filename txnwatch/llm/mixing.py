"""Mix sources to target weights by Poisson replication.

Every document is repeated a random number of times.  The mean is the repetition rate that brings its
source to its target share.  The number comes from inverting the Poisson distribution at a uniform
number hashed from the document's id, so it does not depend on partitioning or on retried tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.text import spread_join
from txnwatch.session import read_table

# A rate above this is split into equal parts with a uniform number each: Poisson numbers add up.
LARGEST_PART = 64.0
# The distribution table ends where the remaining probability is below the spacing of the uniform numbers.
TABLE_STEPS = 192
MOST_BROADCAST_SOURCES = 100_000


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) from a hash of the keys, with 53 random bits."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") * F.lit(2.0 ** -53)


def poisson_table(rate: Column) -> Column:
    """Distribution function of a Poisson law at 0, 1, 2, ... for a rate of at most LARGEST_PART."""
    first = F.exp(-rate)
    steps = F.aggregate(
        F.sequence(F.lit(1), F.lit(TABLE_STEPS)),
        F.struct(first.alias("p"), F.array(first).alias("below")),
        lambda acc, k: F.struct((acc["p"] * rate / k).alias("p"), F.concat(
            acc["below"], F.array(F.element_at(acc["below"], -1) + acc["p"] * rate / k)).alias("below")))
    return steps["below"]


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, *, power: float, total: int | None) -> DataFrame:
    """One row per source: ``_source`` (a struct, so that null is a source too), ``_parts`` and ``_below``."""
    counts = docs.groupBy(F.struct(F.col("source").alias("source")).alias("_source")).agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(power))
    else:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("_source.source") == source, F.lit(float(value))).otherwise(weight)
    counts = counts.withColumn("w", weight)
    sums = counts.agg(F.sum("n").alias("n"), F.sum("w").alias("w")).first()
    wanted, all_weights = total if total is not None else sums["n"] or 0, sums["w"] or 1.0
    rate = F.col("w") / F.lit(float(all_weights)) * F.lit(float(wanted)) / F.col("n")
    parts = F.greatest(F.ceil(rate / LARGEST_PART), F.lit(1)).cast("int")
    return counts.select("_source", parts.alias("_parts"), (rate / parts).alias("r")).select(
        "_source", "_parts", poisson_table(F.col("r")).alias("_below"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, *, power: float = 0.5,
                total: int | None = None, seed: int = 17) -> DataFrame:
    """Documents in random order, repeated so that each source has its target share of the rows.

    ``weights`` gives each source's share (a source that is missing there is left out).  Without it a
    source's weight is its number of documents to the given ``power``: 1 keeps the sources as they
    are, 0 makes them equal.  ``total`` is the expected number of rows, by default that of ``docs``.
    Documents without a source form a source of their own, which only ``power`` can weight.  Rows with
    equal ids are repeated equally often.  The columns are those of ``docs``.
    """
    rates = repetition_rates(docs, weights, power=power, total=total)
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), F.struct("source").alias("_source"))
    if rates.count() <= MOST_BROADCAST_SOURCES:
        rated = rows.join(F.broadcast(rates), "_source")
    else:
        rated = spread_join(rows, rates, "_source", "_id", how="inner")
    times = F.aggregate(F.sequence(F.lit(1), F.col("_parts")), F.lit(0), lambda done, part: done + F.size(
        F.filter(F.col("_below"), lambda below: below <= uniform(F.lit(seed), F.col("_id"), part))))
    copies = rated.select("_row", "_id", times.alias("_times")).where("_times > 0").select(
        "_row", "_id", F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_copy"))
    repeated = copies.select("_row", F.xxhash64(F.lit(seed + 1), "_id", "_copy").alias("_place"))
    # The partition and the place in it both come from the hash, so the order is random throughout.
    return repeated.repartition("_place").sortWithinPartitions("_place").select("_row.*")


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, mixed with each source weighted by the square root of its size."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def mix_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mix_sources(docs)
