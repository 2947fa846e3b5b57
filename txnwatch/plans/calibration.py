"""Fraud probabilities that can be taken at their word.

The forest learns from oversampled rows, so its mean tree probability is only a score.  Isotonic regression
turns it into the share of fraud to expect, learned from training rows that the forest has not seen and that
keep their natural class shares.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.operators import sampling, scoring
from txnwatch.operators.smote import smote
from txnwatch.plans import scoring_jobs as sj
from txnwatch.plans.training import NEIGHBOURS, SEED, fit_forest
from txnwatch.schemas import FEATURES
from txnwatch.session import read_table, run_folder
from txnwatch.sources.accounts import typed_accounts

CALIBRATION_SHARE = 0.2
CHECK_SHARE = 0.2
# Scores are pooled to this precision before the regression, which bounds what its last step holds.
SCORE_STEPS = 1000
REPORT_RANGES = 10


def _score() -> Column:
    return vector_to_array("probability")[1]


def train_calibrated(training: DataFrame, model_path: str, *, seed: int = SEED) -> PipelineModel:
    """Fit forest and calibration, save both as one model and report how well the probabilities hold.

    Rows with a null feature or label are left out.  A fifth of the rows serves the calibration alone and another
    fifth the report, written to ``<model_path>_calibration`` (see ``calibration_report``).
    """
    complete = training.dropna(subset=[*FEATURES, "is_fraud"])
    outer = sampling.train_test_split(complete, "sample_id", CHECK_SHARE, seed).persist()
    inner = sampling.train_test_split(outer.where("not is_test").drop("is_test"), "sample_id", CALIBRATION_SHARE / (1 - CHECK_SHARE), seed + 1).persist()
    balanced = smote(inner.where("not is_test").drop("is_test"), key="sample_id", label="is_fraud", k=NEIGHBOURS, seed=seed).persist()
    try:
        forest = fit_forest(balanced, seed=seed)
        pooled = forest.transform(inner.where("is_test")).select(_score().alias("score"), "is_fraud").groupBy(
            F.round(F.col("score") * SCORE_STEPS)).agg(
            F.avg("score").alias("score"), F.avg("is_fraud").alias("label"), F.count("*").cast("double").alias("weight"))
        isotonic = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight", predictionCol="fraud_share").fit(pooled)
        # From here on the calibration reads the forest's own output, so both are saved and loaded as one model.
        model = PipelineModel([*forest.stages, isotonic.setFeaturesCol("probability").setFeatureIndex(1)])
        model.write().save(model_path)
        calibration_report(fraud_probabilities(model, outer.where("is_test"))).write.parquet(model_path + "_calibration")
        return model
    finally:
        for rows in (balanced, inner, outer):
            rows.unpersist()


def fraud_probabilities(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``score`` and ``fraud_probability``, both null when a feature is null."""
    complete = reduce(lambda a, b: a & b, (F.col(f).isNotNull() for f in FEATURES))
    # Interpolation can exceed the next step by a rounding error, which would break the order.
    share = F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), "fraud_share")), 12)
    return model.transform(rows).select(*rows.columns, F.when(complete, _score()).alias("score"), F.when(complete, share).alias("fraud_probability"))


def calibration_report(judged: DataFrame) -> DataFrame:
    """Expected against observed share of fraud for each tenth of the probability range that holds rows."""
    part = F.least(F.floor(F.col("fraud_probability") * REPORT_RANGES), F.lit(REPORT_RANGES - 1))
    return judged.groupBy((part / REPORT_RANGES).alias("from_probability")).agg(
        F.count("*").alias("rows"), F.avg("fraud_probability").alias("expected_share"), F.avg("is_fraud").alias("observed_share"))


def fraud_probability_job(spark, tables_dir):
    """The probability that each payment of the topic is fraud, where the classifier alone says yes or no."""
    path = os.path.join(run_folder(spark, "fraud_probability"), "model")
    train_calibrated(read_table(spark, tables_dir, "training_samples"), path)
    parsed = scoring.parse_messages(read_table(spark, tables_dir, "payment_messages"), keep=("topic",))
    payments = scoring.add_features(scoring.enrich_accounts(parsed, typed_accounts(read_table(spark, tables_dir, "accounts"))), sj.SCORING_AS_OF)
    return fraud_probabilities(PipelineModel.load(path), payments.select("topic", "kafka_partition", "msg_offset", *FEATURES))
