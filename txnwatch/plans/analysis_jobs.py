"""Evaluation, sampling and history jobs over the stored and training tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnwatch.operators import evaluation as ev
from txnwatch.operators import history, sampling
from txnwatch.operators.drift import feature_drift
from txnwatch.operators.locations import repaired_locations
from txnwatch.schemas import FEATURES
from txnwatch.session import read_table


def _stored(spark, tables_dir):
    return read_table(spark, tables_dir, "scored_transactions")


def _training(spark, tables_dir):
    return read_table(spark, tables_dir, "training_samples")


def stored_label_pairs(spark, tables_dir):
    """The rule label (24-hour count >= 5) against the stored verdict."""
    st = _stored(spark, tables_dir)
    return ev.label_pairs(st, F.col("user_transactions_last_24h") >= 5, F.col("is_fraud"))


_PAIRS_SQL = """
WITH pairs AS (
  SELECT (user_transactions_last_24h >= 5)::INT AS label, is_fraud::INT AS prediction
  FROM scored_transactions WHERE user_transactions_last_24h IS NOT NULL AND is_fraud IS NOT NULL
), c AS (
  SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS n00,
         count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS n01,
         count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS n10,
         count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS n11
  FROM pairs
)
"""


def confusion_matrix_job(spark, tables_dir):
    return ev.confusion_matrix(stored_label_pairs(spark, tables_dir))


CONFUSION_MATRIX_SQL = _PAIRS_SQL + """
SELECT 0 AS label, 0 AS prediction, n00 AS n FROM c UNION ALL SELECT 0, 1, n01 FROM c
UNION ALL SELECT 1, 0, n10 FROM c UNION ALL SELECT 1, 1, n11 FROM c
"""


def classification_report_job(spark, tables_dir):
    return ev.classification_report(stored_label_pairs(spark, tables_dir))


CLASSIFICATION_REPORT_SQL = _PAIRS_SQL + """
, m AS (
  SELECT CASE WHEN n00 + n10 = 0 THEN 0.0 ELSE n00::DOUBLE / (n00 + n10) END AS p0,
         CASE WHEN n00 + n01 = 0 THEN 0.0 ELSE n00::DOUBLE / (n00 + n01) END AS r0,
         CASE WHEN n11 + n01 = 0 THEN 0.0 ELSE n11::DOUBLE / (n11 + n01) END AS p1,
         CASE WHEN n10 + n11 = 0 THEN 0.0 ELSE n11::DOUBLE / (n10 + n11) END AS r1,
         n00 + n01 AS s0, n10 + n11 AS s1, n00 + n01 + n10 + n11 AS n,
         CASE WHEN n00 + n01 + n10 + n11 = 0 THEN 0.0 ELSE (n00 + n11)::DOUBLE / (n00 + n01 + n10 + n11) END AS acc
  FROM c
), f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            CASE WHEN n = 0 THEN 0.0 ELSE s0::DOUBLE / n END AS w0,
            CASE WHEN n = 0 THEN 0.0 ELSE s1::DOUBLE / n END AS w1
  FROM m
)
SELECT '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1_score, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n::BIGINT FROM f
"""


def roc_auc_labels_job(spark, tables_dir):
    return ev.roc_auc_from_labels(stored_label_pairs(spark, tables_dir))


ROC_AUC_LABELS_SQL = _PAIRS_SQL + """
SELECT CASE WHEN n10 + n11 > 0 AND n00 + n01 > 0
            THEN (n11::DOUBLE / (n10 + n11) + n00::DOUBLE / (n00 + n01)) / 2 END AS roc_auc
FROM c
"""


def roc_auc_scores_job(spark, tables_dir):
    """AUC of the amount as a score for the stored verdict."""
    st = _stored(spark, tables_dir)
    return ev.roc_auc_from_scores(st, F.col("is_fraud"), F.col("transaction_amount"))


ROC_AUC_SCORES_SQL = """
WITH p AS (
  SELECT is_fraud::INT AS y, transaction_amount AS s FROM scored_transactions
  WHERE is_fraud IS NOT NULL AND transaction_amount IS NOT NULL
), g AS (
  SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM p GROUP BY s
), c AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM g
)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS roc_auc
FROM c
"""


def account_24h_count_job(spark, tables_dir):
    """Each stored payment's 24-hour count for its account, recomputed from history."""
    st = _stored(spark, tables_dir).select(
        "transaction_id", "account_id", "transaction_time", "user_transactions_last_24h"
    )
    counted = history.trailing_count(st, account="account_id", time="transaction_time",
                                     out="computed_24h_count")
    return counted.select(
        "transaction_id", "account_id", "transaction_time", "computed_24h_count",
        F.col("user_transactions_last_24h").alias("sender_count"),
    )


ACCOUNT_24H_COUNT_SQL = """
WITH v AS (
  SELECT transaction_id,
         count(*) OVER (PARTITION BY account_id ORDER BY transaction_time
                        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS c
  FROM scored_transactions WHERE account_id IS NOT NULL AND transaction_time IS NOT NULL
)
SELECT s.transaction_id, s.account_id, timezone('UTC', s.transaction_time) AS transaction_time,
       v.c::BIGINT AS computed_24h_count, s.user_transactions_last_24h AS sender_count
FROM scored_transactions s LEFT JOIN v USING (transaction_id)
"""


def label_exact_fraction_job(spark, tables_dir, fraction: float = 0.02, seed: int = 42):
    return sampling.label_exact_fraction(_training(spark, tables_dir), "sample_id", fraction, seed)


def train_test_split_job(spark, tables_dir, test_size: float = 0.2, seed: int = 42):
    split = sampling.train_test_split(_training(spark, tables_dir), "sample_id", test_size, seed)
    return split.select("sample_id", "is_test")


def inject_patterns_job(spark, tables_dir, seed: int = 42):
    return sampling.inject_patterns(_training(spark, tables_dir), "sample_id", seed)


def plant_known_frauds_job(spark, tables_dir, fraction: float = 0.02, seed: int = 42):
    return sampling.plant_known_frauds(_stored(spark, tables_dir), fraction, seed)


def smote_oversample_job(spark, tables_dir, seed: int = 42):
    """Balance the training table with exact-neighbour SMOTE."""
    from txnwatch.operators.smote import smote

    return smote(_training(spark, tables_dir), key="sample_id", label="is_fraud", k=5, seed=seed, exact=True)


def smote_approximate_job(spark, tables_dir, seed: int = 42):
    """Balance the training table with SMOTE on grid-approximate neighbours."""
    from txnwatch.operators.smote import smote

    return smote(_training(spark, tables_dir), key="sample_id", label="is_fraud", k=5, seed=seed, exact=False)


def training_drift_job(spark, tables_dir):
    """How far stored payments have moved from the training table, per model feature, to tell when retraining is due."""
    return feature_drift(_training(spark, tables_dir), _stored(spark, tables_dir))


_DRIFT_VALUES = " UNION ALL ".join(
    f"SELECT '{feature}' AS feature, {feature}::DOUBLE AS value, {trained} AS trained FROM {table}"
    for feature in FEATURES for table, trained in (("training_samples", 1), ("scored_transactions", 0)))

TRAINING_DRIFT_SQL = f"""
WITH v AS ({_DRIFT_VALUES}), u AS (SELECT feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, trained FROM v),
r AS (SELECT feature, min(value) AS low, max(value) AS high FROM u WHERE trained = 1 GROUP BY feature),
c AS (SELECT feature, value, sum(trained) AS t, sum(1 - trained) AS s FROM u WHERE value IS NOT NULL GROUP BY feature, value),
d AS (SELECT feature, abs(sum(t) OVER w / nullif(sum(t) OVER a, 0)::DOUBLE - sum(s) OVER w / nullif(sum(s) OVER a, 0)::DOUBLE) AS distance
      FROM c WINDOW w AS (PARTITION BY feature ORDER BY value), a AS (PARTITION BY feature)),
m AS (SELECT feature, max(distance) AS max_distance FROM d GROUP BY feature)
SELECT u.feature, count(*) FILTER (WHERE trained = 0 AND value IS NOT NULL)::BIGINT AS stored_values,
       count(*) FILTER (WHERE trained = 0 AND value IS NULL)::BIGINT AS missing,
       count(*) FILTER (WHERE trained = 0 AND (value < low OR value > high))::BIGINT AS outside_range, any_value(max_distance) AS max_distance
FROM u LEFT JOIN r ON u.feature = r.feature LEFT JOIN m ON u.feature = m.feature GROUP BY u.feature
"""


def location_repair_job(spark, tables_dir):
    """The country meant by every stored location, so that payments with a misspelt one can be placed on the map."""
    return repaired_locations(_stored(spark, tables_dir), read_table(spark, tables_dir, "country_places"))
