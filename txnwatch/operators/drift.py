"""How far the values of a column have moved from those that a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.schemas import FEATURES


def feature_drift(training: DataFrame, stored: DataFrame, features: list[str] = FEATURES, ranges: int = 256) -> DataFrame:
    """Largest distance between the distributions of each feature in both tables.

    One row per feature: ``stored_values``, ``missing`` (null or NaN), ``outside_range`` of the training values and
    ``max_distance``, the largest difference between the shares of values up to any number; null when a table has no values.
    Values are counted first.  Shares add up inside ranges cut at approximate quantiles, so no task sorts a
    whole feature; the cuts do not change the result.
    """
    def values(table: DataFrame, trained: int) -> DataFrame:
        each = F.array(*(F.struct(F.lit(f).alias("feature"), F.nanvl(F.col(f).cast("double"), F.lit(None)).alias("value")) for f in features))
        return table.select(F.inline(each)).groupBy("feature", "value").agg(F.count("*").alias("n")).select(
            "feature", (F.col("value") + 0.0).alias("value"), (F.col("n") * trained).alias("trained"), (F.col("n") * (1 - trained)).alias("stored"))

    counts = values(training, 1).union(values(stored, 0)).groupBy("feature", "value").agg(
        F.sum("trained").alias("trained"), F.sum("stored").alias("stored")).persist()
    present = counts.where("value is not null")
    cuts = present.groupBy("feature").agg(F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 10_000).alias("cuts"))
    placed = present.join(F.broadcast(cuts), "feature").select(  # one row per feature
        "feature", "value", "trained", "stored", F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("range"))
    of_feature, before = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("feature", "range").agg(F.sum("trained").alias("t"), F.sum("stored").alias("s"))
    offsets = totals.select("feature", "range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "ts"),
                            *(F.sum(c).over(of_feature).alias(f"{c}_all") for c in "ts"))
    up_to = Window.partitionBy("feature", "range").orderBy("value")
    share = lambda column, c: F.try_divide((F.col(f"{c}_before") + F.sum(column).over(up_to)).cast("double"), F.col(f"{c}_all"))
    distances = placed.join(offsets, ["feature", "range"]).select("feature", F.abs(share("trained", "t") - share("stored", "s")).alias("distance"))
    limits = present.where("trained > 0").groupBy("feature").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    outside = (F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))
    numbers = counts.join(F.broadcast(limits), "feature", "left").groupBy("feature").agg(
        *(F.coalesce(F.sum(F.when(condition, F.col("stored"))), F.lit(0)).alias(name) for name, condition in [
            ("stored_values", F.col("value").isNotNull()), ("missing", F.col("value").isNull()), ("outside_range", outside)]))
    named = training.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    found = named.join(numbers, "feature", "left").join(distances.groupBy("feature").agg(F.max("distance").alias("max_distance")), "feature", "left")
    return found.select("feature", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stored_values", "missing", "outside_range")), "max_distance")
