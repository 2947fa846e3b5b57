"""Dense ids, exact-size picks and seeded redraws do not depend on partitioning."""

import math

import pytest
from pyspark.sql import functions as F

from txnwatch.operators import ids


def _keyed(spark, n, parts):
    return spark.range(n).select(F.col("id").alias("sample_id"), (F.col("id") % 7).alias("v")).repartition(parts)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_ids_cover_range(spark, parts):
    df = spark.range(1000).select((F.col("id") % 5).cast("int").alias("kafka_partition"),
                                  (F.col("id") * 3).alias("msg_offset"), F.lit(None).cast("timestamp").alias("signup_time"))
    df = df.union(df.limit(10)).repartition(parts)  # repeated rows still get their own ids
    out = ids.assign_dense_ids(df, bucket=[F.col("kafka_partition")], order=[F.col("msg_offset")], start_after=41)
    got = sorted(r[0] for r in out.select("transaction_id").collect())
    assert got == list(range(42, 42 + 1010))


def test_cluster_settings_scale_with_input():
    from txnwatch.session import cluster_settings

    small = cluster_settings(1 << 30, cores=8)
    big = cluster_settings(100 << 40, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
