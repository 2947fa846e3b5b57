import pytest

from tests.helpers import duck, rows, sql_rows
from txnwatch.plans import account_jobs, analysis_jobs, scoring_jobs


@pytest.mark.parametrize("job, sql", [
    (account_jobs.flagged_incidents_job, account_jobs.FLAGGED_INCIDENTS_SQL),
    (account_jobs.account_table_load_job, account_jobs.ACCOUNT_TABLE_LOAD_SQL),
    (analysis_jobs.account_24h_count_job, analysis_jobs.ACCOUNT_24H_COUNT_SQL),
    (scoring_jobs.rejected_messages_job, scoring_jobs.REJECTED_MESSAGES_SQL),
    (scoring_jobs.scoring_counts_job, scoring_jobs.SCORING_COUNTS_SQL),
])
def test_job_equals_its_sql(spark, small_tables, job, sql):
    assert rows(job(spark, small_tables)) == sql_rows(duck(small_tables), sql)


def test_quarantined_account_rows(spark, small_tables, scratch):
    loaded = account_jobs.account_table_load_job(spark, small_tables, f"{scratch}/load")
    export = spark.read.parquet(f"{small_tables}/accounts.parquet")
    other, unnamed = (spark.read.parquet(f"{scratch}/load/{name}") for name in ("other_signup_time", "without_id"))
    assert unnamed.count() == export.where("account_id is null").count()
    same = export.join(loaded, ["account_id"]).where(export.signup_time.eqNullSafe(loaded.signup_time)).count()
    assert same + other.count() + unnamed.count() == export.count()


def test_each_payload_is_parsed_once(spark, small_tables):
    counts = scoring_jobs.scoring_counts_job(spark, small_tables)
    assert counts._jdf.queryExecution().executedPlan().toString().count("from_json") == 1
