"""Physical plans: JVM-side scoring, one parse per payload, pushed filters, no single-task windows."""

import contextlib
import io

from txnwatch.plans import analysis_jobs, reports, scoring_jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scoring_stays_in_the_jvm_and_parses_once(spark, small_tables):
    text = plan(scoring_jobs.scored_message_rows(spark, small_tables))
    assert "EvalPython" not in text
    assert text.count("from_json(") == 1
    assert "BroadcastHashJoin" in text


def test_recent_filter_reaches_the_scan(spark, small_tables):
    text = plan(reports.fraud_rate_by_method_job(spark, small_tables))
    assert "PushedFilters: [IsNotNull(transaction_time), GreaterThanOrEqual(transaction_time" in text
    assert "ReadSchema: struct<transaction_time:timestamp,transaction_method:string,is_fraud:boolean>" in text


def test_trailing_count_has_no_single_partition_step(spark, small_tables):
    text = plan(analysis_jobs.account_24h_count_job(spark, small_tables))
    assert "SinglePartition" not in text
    assert "EvalPython" not in text
    assert text.count("Exchange hashpartitioning") <= 4
