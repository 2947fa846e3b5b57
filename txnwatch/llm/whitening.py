"""Whitening of embeddings, fitted on distinct vectors with their multiplicity as an optional weight.

Entries are stored as whole steps of 1/256, so sums are exact and equal vectors can be grouped.  Every distinct
vector is summed, multiplied into the covariance and whitened once, and its rows take the result over.
Tasks hold one block of vectors and one matrix of the size of the covariance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.text import spread_join
from txnwatch.session import read_table, run_folder

STEPS = 256
COMPONENTS = 4
# Matrices of all tasks are added up in so many tasks before the driver adds the rest.
ADDING_TASKS = 8


def quantised(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, x, key)``: whole steps of every finite vector, and a digest of them."""

    def steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists, keys = [], [], []
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                if vector.is_valid and len(vector.values) and not vector.values.null_count:
                    values = vector.values.to_numpy().astype(np.float64)
                    if np.isfinite(values).all():
                        x = np.floor(STEPS * values).astype(np.int64)
                        ids.append(vec_id)
                        lists.append(x)
                        keys.append(hashlib.blake2b(x.tobytes(), digest_size=16).digest())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lists, pa.list_(pa.int64())), pa.array(keys, pa.binary())],
                                             ["vec_id", "x", "key"])

    return embeddings.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(steps, "vec_id bigint, x array<bigint>, key binary")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def added_up(rows: DataFrame, columns: list[str], of_block: Callable[..., np.ndarray]) -> np.ndarray | None:
    """Sum of the equally large arrays that ``of_block`` gives for the Arrow columns of every block of rows."""

    def block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_block(*batch.columns)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], ["total", "type"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data, dtype in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = np.frombuffer(data, dtype)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], ["total", "type"])

    parts = rows.select(*columns).mapInArrow(block, "total binary, type string").repartition(ADDING_TASKS)
    sums = [np.frombuffer(r["total"], r["type"]) for r in parts.mapInArrow(add, "total binary, type string").collect()]
    return sum(sums[1:], sums[0]) if sums else None


def whitened_vectors(embeddings: DataFrame, *, components: int = COMPONENTS, weighted: bool = False) -> DataFrame:
    """The first ``components`` whitened coordinates of every usable row of ``(vec_id, embedding)``.

    Rows whose vector is null, empty or holds a null or non-finite entry are left out, and so are those whose
    length is not that of most distinct vectors (of the longer ones on a tie).  Each distinct vector is fitted once, or as often as it
    occurs if ``weighted``.  One row per row and component: ``vec_id``, ``component`` from 1 by falling variance, ``n``
    (weight of the fit), ``deviation`` (squared distance of n times the steps from their sum, exact; null beyond 64 bits), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the whitened covariance is from the identity).  Components
    without variance have a null ``whitened``.
    """
    spark = embeddings.sparkSession
    folder = run_folder(spark, "whitening")
    rows = quantised(embeddings)
    rows.groupBy("key", "x").agg(F.count("*").alias("times"), F.min("vec_id").alias("vec_id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    width = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if width is None:
        return spark.createDataFrame([], schema)
    d = width["width"]
    distinct = distinct.where(F.size("x") == d).withColumn("weight", F.col("times") if weighted else F.lit(1).cast("long"))

    def sums(x: pa.Array, weight: pa.Array) -> np.ndarray:
        w = weight.to_numpy()
        return np.append(w @ _matrix(x, d), w.sum())

    *total, n = added_up(distinct, ["x", "weight"], sums).tolist()
    total = np.array(total)
    mean = total / n

    def products(x: pa.Array, weight: pa.Array) -> np.ndarray:
        centred = _matrix(x, d) - mean
        return ((centred * weight.to_numpy()[:, None]).T @ centred).ravel()

    covariance = added_up(distinct, ["x", "weight"], products).reshape(d, d) / n
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
    varied = variances > max(covariance.trace(), 0) * d * np.finfo(float).eps
    project = vectors[:, varied] / np.sqrt(variances[varied])

    def whiten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), d)
            away = np.abs(n * x.astype(np.float64) - total).max(initial=0)
            if away * away * d < 2.0**62:
                deviation = ((n * x - total) ** 2).sum(axis=1).tolist()
            else:
                exact = (sum((n * v - s) ** 2 for v, s in zip(row, total.tolist())) for row in x.tolist())
                deviation = [value if value < 2**63 else None for value in exact]
            z = (x - mean) @ project
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("key", "times", "vec_id", "weight")), pa.array(deviation, pa.int64()), pa.array(list(z), pa.list_(pa.float64()))],
                ["key", "times", "vec_id", "weight", "deviation", "z"])

    distinct.mapInArrow(whiten, "key binary, times bigint, vec_id bigint, weight bigint, deviation bigint, z array<double>").write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    error, k = 0.0, int(varied.sum())
    if k:
        def moments(z: pa.Array, weight: pa.Array) -> np.ndarray:
            values, w = _matrix(z, k), weight.to_numpy()
            return np.concatenate([((values * w[:, None]).T @ values).ravel(), w @ values])

        found = added_up(whitened, ["z", "weight"], moments) / n
        error = float(np.abs(found[:k * k].reshape(k, k) - np.outer(found[k * k:], found[k * k:]) - np.eye(k)).max())
    # Only vectors that occur repeatedly need a join, with the rows of a frequent one dealt over several tasks.
    repeated = whitened.where("times > 1").select("key", "deviation", "z")
    again = spread_join(rows.select("vec_id", "key").withColumn("place", F.monotonically_increasing_id()), repeated, "key", "place", how="inner")
    each = whitened.where("times = 1").select("vec_id", "deviation", "z").union(again.select("vec_id", "deviation", "z"))
    shares = (variances / covariance.trace()).tolist() if covariance.trace() > 0 else [0.0] * len(variances)
    coordinates = F.array(*(F.struct(F.lit(i + 1).alias("component"), F.get("z", F.lit(i)).alias("whitened"), F.lit(share).alias("explained"))
                            for i, share in enumerate(shares)))
    return each.select("vec_id", "deviation", F.inline(coordinates)).select(
        "vec_id", "component", F.lit(int(n)).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of the whole embeddings table."""
    return whitened_vectors(read_table(spark, tables_dir, "embeddings"))
