"""Checks shared by all jobs: parity with the reference SQL, query plan quality and empty input handling."""

import pytest

from paysieve.cli import find_jobs
from paysieve.sql_checks import get_reference_sql
from tests.comparing import assert_matches_sql, assert_empty_input_result

JOBS = find_jobs()
SQL_CHECKED_JOBS = [name for name, job in JOBS.items() if get_reference_sql(job)]
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "ExistingRDD",
)

CORE_JOBS = [
    name
    for name in JOBS
    if name.startswith(("anomaly_", "silver_", "gold_", "report_"))
]
# Jobs that must return rows even for empty input, or that inspect their input before proceeding.
EMPTY_INPUT_SENSITIVE_JOBS = [
    "anomaly_report",
    "approx_orphan_screen",
    "column_profile",
    "daily_volume_trend",
    "fault_detection_check",
    "hops_from_rejected_kyc",
    "load_bronze_users",
    "metrics_revalidated",
    "payment_anomaly_scores",
    "payment_communities",
    "payment_count_forecast",
    "payment_failure_model",
    "payment_network_components",
    "payment_network_rank",
    "payments_health_dashboard",
    "report_headline_figures",
    "rolling_active_users",
    "stream_user_sessions",
    "upsert_users",
    "user_segments",
    "volume_breakdown",
    "volume_reconciliation",
]


@pytest.mark.parametrize("name", SQL_CHECKED_JOBS)
def test_matches_sql_on_edge_case_tables_without_forbidden_operators(
    spark, awkward_dir, capsys, name
):
    result_df = JOBS[name](spark, awkward_dir)
    assert_matches_sql(result_df, JOBS[name], awkward_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert [operator for operator in FORBIDDEN_OPERATORS if operator in plan] == []


@pytest.mark.parametrize("name", CORE_JOBS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), JOBS[name], sample_dir)


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_JOBS)
def test_handles_empty_tables(spark, empty_dir, name):
    assert_empty_input_result(JOBS[name](spark, empty_dir), JOBS[name], empty_dir)


def test_plans_use_partial_deduplication_before_shuffle_and_pruned_scans(
    spark, sample_dir, capsys
):
    JOBS["gold_total_volume_transacted"](spark, sample_dir).explain("formatted")
    JOBS["gold_daily_active_users"](spark, sample_dir).explain("formatted")
    plans = capsys.readouterr().out
    assert "row_number(), 1, Partial" in plans
    assert "PushedFilters: [IsNotNull(transaction_id)]" in plans
    assert "ReadSchema: struct<user_id:string,signup_ts:timestamp>" in plans
    assert (
        "ReadSchema: struct<event_id:string,event_ts:timestamp,user_id:string,event_type:string>"
        in plans
    )
