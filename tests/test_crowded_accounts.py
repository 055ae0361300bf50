"""Tests that hot keys (accounts with many user rows) resolved with a timeline give the same results as a join."""

import pytest
from pyspark.sql import functions as F

from paysieve.cli import find_jobs
from paysieve.operators import accounts, cleaning
from paysieve.plans.medallion.gold import total_volume
from paysieve.schemas import APP_EVENTS, TRANSACTIONS, USERS
from tests.builders import event, create_df, payment, user
from tests.comparing import assert_matches_sql, rows

HOT_KEY_ROW_COUNT = 200_000


@pytest.mark.parametrize(
    "name",
    [
        "avg_amount_per_sender",
        "volume_breakdown",
        "metrics_revalidated",
        "quarantine_app_events",
    ],
)
def test_results_match_reference_sql_when_most_ids_are_hot_keys(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(accounts, "CROWDED_ROWS", 1)
    job = find_jobs()[name]
    assert_matches_sql(job(spark, awkward_dir), job, awkward_dir)


def test_hot_key_with_many_signups_and_deletions_runs_in_linear_time(spark):
    def replicate_record(record, entity, **columns):
        return (
            create_df(spark, [record], entity.schema)
            .crossJoin(spark.range(HOT_KEY_ROW_COUNT))
            .withColumns(columns)
            .drop("id")
        )

    def make_timestamp(offset):
        return F.timestamp_seconds(F.col("id") * 10 + offset)

    users_df = replicate_record(
        user("u1", is_deleted=True),
        USERS,
        signup_ts=make_timestamp(0),
        deleted_ts=make_timestamp(4),
    )
    payments_df = replicate_record(
        payment("", receiver="u1"),
        TRANSACTIONS,
        transaction_id=F.hex("id"),
        created_ts=make_timestamp(0),
    )
    pair_count = sum(
        signup_count**2 for signup_count in range(1, HOT_KEY_ROW_COUNT + 1)
    )
    assert rows(total_volume(cleaning.counted_payments(payments_df, users_df))) == [
        (10 * pair_count,)
    ]
    events_df = replicate_record(
        event("e"), APP_EVENTS, event_ts=make_timestamp(F.col("id") % 10)
    )
    assert cleaning.clean_events(events_df, users_df).count() == HOT_KEY_ROW_COUNT // 2
