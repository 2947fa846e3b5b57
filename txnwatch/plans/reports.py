"""Monitoring report jobs over the stored scored table.

Reports are pinned to a fixed clock so reruns are reproducible: ``as_of`` is
the end of the reporting period and the lookback is seven days (the live
dashboard default is ten minutes, ``txnwatch.operators.metrics.DEFAULT_LOOKBACK``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.operators import metrics as m
from txnwatch.session import read_table

REPORT_AS_OF = "2024-03-31 00:00:00"
REPORT_LOOKBACK = "7 days"
# The recent-window cut of the pinned clock, as a DuckDB literal.
_RECENT = "transaction_time >= TIMESTAMPTZ '2024-03-24 00:00:00+00'"
_FLAGGED = "is_fraud IS TRUE"


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scored_transactions")


def recent_fraud_count_job(spark, tables_dir, as_of=REPORT_AS_OF, lookback=REPORT_LOOKBACK):
    return m.recent_fraud_count(_stored(spark, tables_dir), as_of, lookback)


RECENT_FRAUD_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE {_FLAGGED} AND {_RECENT})::BIGINT AS total_fraud_count
FROM scored_transactions
"""


def recent_fraud_percentage_job(spark, tables_dir, as_of=REPORT_AS_OF, lookback=REPORT_LOOKBACK):
    return m.recent_fraud_percentage(_stored(spark, tables_dir), as_of, lookback)


RECENT_FRAUD_PERCENTAGE_SQL = f"""
SELECT (count(*) FILTER (WHERE {_FLAGGED})::DOUBLE * 100.0) / nullif(count(*), 0)::DOUBLE AS fraud_percentage
FROM scored_transactions WHERE {_RECENT}
"""


def fraud_percentage_band_job(spark, tables_dir, as_of=REPORT_AS_OF, lookback=REPORT_LOOKBACK):
    return m.fraud_percentage_band(_stored(spark, tables_dir), as_of, lookback)


FRAUD_PERCENTAGE_BAND_SQL = f"""
WITH p AS ({RECENT_FRAUD_PERCENTAGE_SQL})
SELECT fraud_percentage,
       CASE WHEN fraud_percentage >= 50 THEN 'red' WHEN fraud_percentage >= 30 THEN 'amber'
            WHEN fraud_percentage IS NOT NULL THEN 'green' END AS band
FROM p
"""


def fraud_per_minute_job(spark, tables_dir):
    return m.fraud_per_minute(_stored(spark, tables_dir))


FRAUD_PER_MINUTE_SQL = f"""
SELECT make_timestamp(epoch_us(transaction_time) - (epoch_us(transaction_time) % 60000000 + 60000000) % 60000000) AS bucket_start,
       count(*)::BIGINT AS fraud_count
FROM scored_transactions WHERE {_FLAGGED}
GROUP BY 1 ORDER BY 1 DESC NULLS FIRST
"""

FRAUD_BUCKET_SECONDS = 300


def fraud_per_bucket_job(spark, tables_dir, width_seconds: int = FRAUD_BUCKET_SECONDS):
    return m.fraud_per_bucket(_stored(spark, tables_dir), width_seconds)


FRAUD_PER_BUCKET_SQL = f"""
SELECT make_timestamp((epoch_us(transaction_time) - (epoch_us(transaction_time) % 300000000 + 300000000) % 300000000)) AS bucket_start,
       count(*)::BIGINT AS fraud_count
FROM scored_transactions WHERE {_FLAGGED}
GROUP BY 1 ORDER BY 1 DESC NULLS FIRST
"""


def fraud_rate_by_method_job(spark, tables_dir, as_of=REPORT_AS_OF, lookback=REPORT_LOOKBACK):
    return m.fraud_rate_by_method(_stored(spark, tables_dir), as_of, lookback)


FRAUD_RATE_BY_METHOD_SQL = f"""
SELECT transaction_method,
       (count(*) FILTER (WHERE {_FLAGGED})::DOUBLE * 100.0) / count(*)::DOUBLE AS fraud_rate
FROM scored_transactions WHERE {_RECENT}
GROUP BY 1 ORDER BY 2 DESC
"""


def fraud_by_country_job(spark, tables_dir, as_of=REPORT_AS_OF, lookback=REPORT_LOOKBACK):
    return m.fraud_by_country(_stored(spark, tables_dir), as_of, lookback)


FRAUD_BY_COUNTRY_SQL = f"""
SELECT location AS country, count(*)::BIGINT AS fraud_count
FROM scored_transactions WHERE {_RECENT} AND {_FLAGGED}
GROUP BY 1 ORDER BY 2 DESC
"""


def fraud_by_location_job(spark, tables_dir, as_of=REPORT_AS_OF, lookback=REPORT_LOOKBACK):
    return m.fraud_by_location(_stored(spark, tables_dir), as_of, lookback)


FRAUD_BY_LOCATION_SQL = f"""
SELECT count(*)::BIGINT AS count, location
FROM scored_transactions WHERE {_RECENT} AND {_FLAGGED}
GROUP BY location
"""


def country_fraud_band_job(spark, tables_dir, as_of=REPORT_AS_OF, lookback=REPORT_LOOKBACK):
    return m.country_fraud_band(_stored(spark, tables_dir), as_of, lookback)


COUNTRY_FRAUD_BAND_SQL = f"""
WITH c AS ({FRAUD_BY_COUNTRY_SQL})
SELECT country, fraud_count,
       CASE WHEN fraud_count >= 70 THEN 'red' WHEN fraud_count >= 40 THEN 'amber' ELSE 'green' END AS band
FROM c ORDER BY fraud_count DESC
"""


def method_location_rollup_job(spark, tables_dir, as_of=REPORT_AS_OF, lookback=REPORT_LOOKBACK):
    return m.method_location_rollup(_stored(spark, tables_dir), as_of, lookback)


METHOD_LOCATION_ROLLUP_SQL = f"""
SELECT transaction_method, location, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {_FLAGGED})::BIGINT AS flagged,
       count(*) FILTER (WHERE is_fraud IS NULL)::BIGINT AS unscored
FROM scored_transactions WHERE {_RECENT}
GROUP BY 1, 2
"""


def fraud_map_points_job(spark, tables_dir, as_of=REPORT_AS_OF, lookback=REPORT_LOOKBACK):
    places = read_table(spark, tables_dir, "country_places")
    return m.fraud_map_points(_stored(spark, tables_dir), places, as_of, lookback)


FRAUD_MAP_POINTS_SQL = f"""
WITH c AS ({FRAUD_BY_COUNTRY_SQL})
SELECT c.country, c.fraud_count, p.latitude, p.longitude
FROM c LEFT JOIN country_places p ON p.country = c.country
"""


def latest_frauds_job(spark, tables_dir):
    return m.latest_frauds(_stored(spark, tables_dir))


LATEST_FRAUDS_SQL = f"""
SELECT transaction_id, transaction_amount, location, transaction_method,
       timezone('UTC', transaction_time) AS transaction_time
FROM scored_transactions WHERE {_FLAGGED}
ORDER BY transaction_id DESC LIMIT 100
"""


def unmapped_locations_job(spark, tables_dir, as_of=REPORT_AS_OF, lookback=REPORT_LOOKBACK):
    places = read_table(spark, tables_dir, "country_places")
    return m.unmapped_locations(_stored(spark, tables_dir), places, as_of, lookback)


UNMAPPED_LOCATIONS_SQL = f"""
WITH c AS ({FRAUD_BY_COUNTRY_SQL})
SELECT country, fraud_count FROM c
WHERE NOT EXISTS (SELECT 1 FROM country_places p WHERE p.country IS NOT DISTINCT FROM c.country)
ORDER BY fraud_count DESC
"""
