"""Tests for the medallion layers and the executive report against hand-calculated results."""

from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from paysieve.cli import find_jobs
from paysieve.functions.csv_text import build_header
from paysieve.operators import cleaning
from paysieve.plans.estimates.sketches import approx_amount_quantiles
from paysieve.plans.inputs import Inputs
from paysieve.plans.maintenance.closing import CLOSED_TABLE, close_reporting_month
from paysieve.plans.medallion import gold, silver
from paysieve.plans.medallion.bronze import load_bronze_transactions
from paysieve.plans.medallion.views import GOLD_VIEWS, SILVER_VIEWS, publish_layer_views
from paysieve.plans.quality.anomalies import anomaly_report
from paysieve.plans.quality.quarantine import (
    quarantine_app_events,
    quarantine_transactions,
)
from paysieve.plans.quality.release import (
    HELD_TABLE,
    PUBLISHED_TABLE,
    gated_gold_release,
)
from paysieve.plans.reporting import dashboard, executive
from paysieve.plans.reporting.accounts import user_activity_summary
from paysieve.plans.reporting.volume import volume_breakdown
from paysieve.schemas import TRANSACTIONS
from paysieve.sources.tables import read_table
from tests.builders import to_csv_record, event, create_df, payment, user, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, rows

USER_ROWS = [
    user("u1"),
    user("u2", signup="01-10"),
    user("u3", is_deleted=True, deleted="01-15"),
    user("u4", is_deleted=None, deleted="01-15"),
    user("u5", signup=None),
    user("u6", is_deleted=True),
    user(None),
]
PAYMENT_ROWS = [
    payment("at_signup", "01-10"),
    payment("retried", "01-11 09:00", amount=99),
    payment("retried", "01-11 10:00", amount=30, currency="USD"),
    payment("retried", None, amount=7),
    payment("invalidated", "01-11 09:00", amount=5),
    payment("invalidated", "01-11 10:00", amount=-5),
    payment("at_limit", sender="u2", receiver="u1", amount=100000),
    payment("over_limit", sender="u2", receiver="u1", amount="100000.01"),
    payment("zero", amount=0),
    payment("no_amount", amount=None),
    payment("orphan", receiver="ux", amount=8),
    payment("no_receiver", receiver=None, amount=9),
    payment("early_receiver", "01-05", amount=11),
    payment("early_sender", "01-05", sender="u2", receiver="u1", amount=12),
    payment("failed", amount=40, status="failed"),
    payment("next_month", "02-02", sender="u3", receiver="u3", amount=60),
    payment("no_signup", sender="u5", receiver="u1", amount=14),
    payment("no_currency", amount=15, currency=None),
    payment("no_status", amount=16, status=None),
    payment(None, amount=17),
]
EVENT_ROWS = [
    event("twice"),
    event("twice"),
    event("at_signup", "01-10", "u2"),
    event("before_signup", "01-09 23:59", "u2"),
    event("at_deletion", "01-15", "u3"),
    event("after_deletion", "01-16", "u3"),
    event("unknown_flag", "01-16", "u4"),
    event("undated_deletion", "01-16", "u6"),
    event("orphan", user_id="ux"),
    event("no_user", user_id=None),
    event("no_signup", user_id="u5"),
    event("no_time", None),
    event("no_type", kind=None),
    event(None),
]


def write_bronze(base_dir, users=USER_ROWS):
    return write_tables(
        base_dir,
        bronze_users=users,
        bronze_transactions=PAYMENT_ROWS,
        bronze_app_events=EVENT_ROWS,
    )


@pytest.fixture
def bronze(data_dir):
    return write_bronze(data_dir)


def ids(df):
    return sorted(row[0] for row in rows(df))


def test_anomaly_report_returns_counts_in_order(spark, bronze):
    assert [row[2] for row in rows(anomaly_report(spark, bronze))] == [
        1,
        14,
        3,
        2,
        20,
        7,
    ]


def test_silver_keeps_only_valid_rows(spark, bronze):
    valid_payment_ids = ["at_limit", "at_signup", "failed", "next_month", "retried"]
    valid_event_ids = ["at_deletion", "at_signup", "twice", "twice", "undated_deletion"]
    assert ids(silver.silver_users(spark, bronze)) == ["u1", "u2", "u3", "u4", "u6"]
    assert ids(silver.silver_transactions(spark, bronze)) == valid_payment_ids
    assert ids(silver.silver_app_events(spark, bronze)) == [
        *valid_event_ids,
        "unknown_flag",
    ]
    assert ids(silver.clean_datasets_standalone(spark, bronze)) == valid_event_ids
    assert ids(spark.table("clean_users").filter("is_deleted IS NULL")) == ["u4"]


@pytest.mark.parametrize("keep_unknown_flags", [False, True])
def test_clean_events_matches_silver_event_rows_ignoring_duplicates(
    spark, awkward_dir, keep_unknown_flags
):
    inputs = Inputs(spark, awkward_dir)
    users_df = cleaning.clean_users(inputs.users, keep_unknown_flags)
    with_duplicates_df = cleaning.silver_event_rows(inputs.events, users_df)
    assert set(rows(cleaning.clean_events(inputs.events, users_df))) == set(
        rows(with_duplicates_df)
    )


def test_silver_transactions_filters_by_month_when_specified(spark, bronze):
    assert "next_month" not in ids(
        silver.silver_transactions(spark, bronze, month="2026-01")
    )
    assert ids(silver.silver_transactions(spark, bronze, month="2026-02")) == [
        "next_month"
    ]


def test_gold_metrics(spark, bronze):
    expected_dau = {date(2026, 1, 10): 2, date(2026, 1, 15): 1, date(2026, 1, 16): 2}
    assert rows(gold.gold_total_volume_transacted(spark, bronze)) == [(100100,)]
    assert rows(gold.gold_avg_transaction_size_per_user(spark, bronze)) == [(33360,)]
    assert dict(rows(gold.gold_daily_active_users(spark, bronze))) == expected_dau


def test_duplicate_user_inflates_volume_but_not_avg_transaction_size(spark, data_dir):
    bronze_dir = write_bronze(data_dir, [*USER_ROWS, user("u1")])
    assert rows(gold.gold_total_volume_transacted(spark, bronze_dir)) == [(200140,)]
    assert rows(gold.gold_avg_transaction_size_per_user(spark, bronze_dir)) == [
        (33360,)
    ]


def test_gold_counts_duplicate_user_pairs_without_join_explosion(spark, data_dir):
    write_tables(
        data_dir,
        bronze_users=[user("u1")] * 100_000,
        bronze_transactions=[payment("t", receiver="u1")],
    )
    assert rows(gold.gold_total_volume_transacted(spark, data_dir)) == [
        (10 * 100_000**2,)
    ]
    assert set(
        rows(approx_amount_quantiles(spark, data_dir), "payments", "amount")
    ) == {(100_000**2, 10)}


def test_null_timestamp_rows_count_in_headline_but_not_daily_reports(spark, bronze):
    assert rows(executive.report_headline_figures(spark, bronze)) == [
        (100297, 7, "100,297", "7")
    ]
    assert [row[1] for row in rows(executive.report_daily_volume(spark, bronze))] == [
        23,
        10,
        134,
        100063,
        60,
    ]
    assert [
        row[1] for row in rows(executive.report_raw_daily_active_users(spark, bronze))
    ] == [1, 4, 1, 3]


@pytest.mark.parametrize(
    "amounts", [[], [7, 7], [600, 700], list(range(1, 82)), [0.25, 3.5, 499, 500, 9000]]
)
def test_histogram_matches_numpy(spark, amounts):
    df = create_df(
        spark, [payment("t", amount=amount) for amount in amounts], TRANSACTIONS.schema
    )
    _, lower_edges, upper_edges, counts = zip(
        *rows(executive.build_amount_histogram(df, ceiling=500, bins=40))
    )
    expected_counts, expected_edges = np.histogram(np.minimum(amounts, 500), bins=40)
    assert list(counts) == expected_counts.tolist()
    assert [*lower_edges, upper_edges[-1]] == pytest.approx(expected_edges.tolist())


def test_quarantine_accounts_for_every_raw_row(spark, bronze, output):
    reasons = Counter(
        rows(
            quarantine_transactions(spark, bronze, output=output),
            "transaction_id",
            "reasons",
        )
    )
    assert (
        reasons["retried", "missing_field,superseded"]
        == reasons["invalidated", "invalid_amount"]
        == 1
    )
    assert (
        reasons.total(),
        spark.read.parquet(f"{output}/screened_transactions/table=accepted").count(),
    ) == (15, 5)
    rejected_count = quarantine_app_events(spark, bronze, output=output).count()
    assert (
        rejected_count,
        spark.read.parquet(f"{output}/screened_app_events/table=accepted").count(),
    ) == (8, 6)


def test_republishing_overwrites_table_and_view(spark, bronze, output):
    silver.silver_users(spark, bronze, output=output)
    silver.silver_users(
        spark, write_tables(bronze, bronze_users=[user("u7")]), output=output
    )
    assert (
        spark.table("silver_users").count()
        == read_table(spark, output, "silver_users").count()
        == 6
    )


def test_reports_match_when_reading_only_persisted_silver(spark, awkward_dir, output):
    for job in (
        silver.silver_users,
        silver.silver_transactions,
        silver.silver_app_events,
    ):
        job(spark, awkward_dir, output=output)
    reports = (user_activity_summary, volume_breakdown, close_reporting_month)
    for job in (
        gold.gold_total_volume_transacted,
        gold.gold_daily_active_users,
        gold.metrics_revalidated,
        *reports,
    ):
        assert_matches_sql(job(spark, output), job, awkward_dir)
    assert_same_rows(
        *(
            rows(approx_amount_quantiles(spark, input_dir))
            for input_dir in (output, awkward_dir)
        )
    )


def test_writing_one_month_preserves_other_months(spark, bronze, output):
    for month in ("2026-01", "2026-02", "2026-01"):
        close_reporting_month(spark, bronze, month=month, output=output)
        dashboard.payments_health_dashboard(spark, bronze, month=month, output=output)
    assert Counter(rows(read_table(spark, output, CLOSED_TABLE), "month")) == {
        ("2026-01",): 4,
        ("2026-02",): 1,
    }
    assert Counter(rows(read_table(spark, output, dashboard.TABLE), "month")) == {
        ("2026-01",): 31,
        ("2026-02",): 28,
    }


def test_catalog_views_match_job_output(spark, awkward_dir):
    publish_layer_views(spark, awkward_dir, namespace="layers")
    for name in SILVER_VIEWS + GOLD_VIEWS:
        view_df = spark.table(f"layers.{name}")
        job = find_jobs()[name]
        assert view_df.dtypes == job(spark, awkward_dir).dtypes
        assert_matches_sql(view_df, job, awkward_dir)


def test_catalog_views_reflect_appends_and_reloads_and_work_across_sessions(
    spark, bronze, tmp_path
):
    publish_layer_views(spark, bronze, namespace="live")
    publish_layer_views(spark, bronze, namespace="live").collect()
    write_tables(bronze, bronze_transactions=[payment("new", amount=1)])
    for session in (spark, spark.newSession()):
        assert rows(session.table("gold_total_volume_transacted")) == [(100101,)]

    (tmp_path / "transactions.csv").write_text(
        f"{build_header(TRANSACTIONS.schema)}\n{to_csv_record(payment('only'))}"
    )
    load_bronze_transactions(spark, str(tmp_path), output=bronze)
    assert rows(spark.table("live.gold_total_volume_transacted")) == [(10,)]


def test_revalidation_filters_invalid_silver_rows_without_modifying_files(
    spark, data_dir, tmp_path
):
    write_tables(
        data_dir,
        silver_users=[user("u1"), user("u2")],
        silver_transactions=[
            payment("t1", "01-11", amount=99),
            payment("t1"),
            payment("negative", amount=-4),
        ],
        silver_app_events=[event("e1"), event("orphan", user_id="ux")],
    )
    original_files = {path: path.read_bytes() for path in Path(data_dir).glob("*/*")}
    expected = {
        "total_volume_transacted": 10,
        "avg_transaction_size_per_user": 10,
        "dau": 1,
    }
    assert (
        dict(rows(gold.metrics_revalidated(spark, data_dir), "metric", "value"))
        == expected
    )
    from_output_df = gold.metrics_revalidated(
        spark, write_bronze(tmp_path / "bronze"), output=data_dir
    )
    assert dict(rows(from_output_df, "metric", "value")) == expected
    assert {
        path: path.read_bytes() for path in Path(data_dir).glob("*/*")
    } == original_files


def test_release_publishes_day_at_threshold_and_reclassifies_days_on_rerun(
    spark, data_dir, output
):
    def make_daily_tables(day, invalid_count):
        payments = [
            payment(f"{day}/{n}", day, amount=int(n >= invalid_count))
            for n in range(10)
        ]
        return {"bronze_transactions": payments, "bronze_app_events": [event(day, day)]}

    def run_release():
        gated_gold_release(spark, data_dir, output=output)
        dfs = (
            read_table(spark, output, name) for name in (PUBLISHED_TABLE, HELD_TABLE)
        )
        return [
            {
                dt.day: failed_checks
                for dt, failed_checks in rows(df, "day", "failed_checks")
            }
            for df in dfs
        ]

    write_tables(
        data_dir, bronze_users=[user("u1"), user("u2")], **make_daily_tables("01-05", 1)
    )
    write_tables(data_dir, **make_daily_tables("01-06", 2))
    write_tables(data_dir, bronze_transactions=[payment("alone", "01-07")] * 2)
    assert run_release() == [{5: ""}, {6: "transactions", 7: "app_events"}]
    write_tables(
        data_dir,
        bronze_app_events=[event("orphan", "01-05", "ux"), event("e7", "01-07")],
    )
    assert run_release() == [{7: ""}, {5: "app_events", 6: "transactions"}]


def test_rejects_sql_injection_in_namespace(spark, bronze):
    with pytest.raises(ValueError, match="namespace"):
        publish_layer_views(spark, bronze, namespace="a`.b")
