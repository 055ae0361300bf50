"""Check each approximate job against the exact result and its documented error bound."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paysieve.plans.estimates import sketches
from paysieve.plans.estimates.sampling import audit_sample, stratified_sample
from paysieve.plans.medallion.silver import silver_app_events, silver_transactions
from paysieve.schemas import TRANSACTIONS
from paysieve.sql_checks import get_reference_sql
from tests.builders import create_df, payment
from tests.comparing import connect_duckdb, rows


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_users_are_within_two_percent(spark, folder):
    exact = connect_duckdb(folder).execute(
        f"""SELECT grain, date_trunc(grain, event_ts)::DATE, count(DISTINCT user_id)
            FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({get_reference_sql(silver_app_events)}))
            GROUP BY ALL"""
    )
    expected = {row[:2]: pytest.approx(row[2], rel=0.02) for row in exact.fetchall()}
    assert {
        row[:2]: row[2] for row in rows(sketches.approx_active_users(spark, folder))
    } == expected


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    succeeded_sql = (
        f"FROM ({get_reference_sql(silver_transactions)}) WHERE status = 'succeeded'"
    )
    amounts = dict(
        connect_duckdb(folder)
        .execute(f"SELECT currency, list_sort(list(amount)) {succeeded_sql} GROUP BY 1")
        .fetchall()
    )
    actual = rows(sketches.approx_amount_quantiles(spark, folder))
    assert sorted(row[:2] for row in actual) == sorted(
        (code, p) for code in amounts for p in sketches.PERCENTILES
    )
    for currency, percentile, payment_count, amount in actual:
        min_rank = bisect_left(amounts[currency], amount) + 1
        max_rank = bisect_right(amounts[currency], amount)
        tolerance = 0.001 * payment_count + 1
        assert payment_count == len(amounts[currency])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= payment_count * percentile / 100
            <= max_rank + tolerance
        )


def assert_heavy_hitters(actual, exact_counts):
    total = exact_counts.total()
    assert {
        user_id for user_id, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[1] for row in actual}
    for _, user_id, estimate, total_rows in actual:
        assert (
            total_rows == total
            and exact_counts[user_id] >= 0.001 * total
            and abs(estimate - exact_counts[user_id]) <= 0.001 * total
        )


def test_heavy_users_are_within_error_bound_for_each_role(spark, folder):
    actual = rows(sketches.approx_heavy_users(spark, folder))
    for role, column, table in [
        ("sender", "sender_user_id", "bronze_transactions"),
        ("receiver", "receiver_user_id", "bronze_transactions"),
        ("event_user", "user_id", "bronze_app_events"),
    ]:
        counts = (
            connect_duckdb(folder)
            .execute(f"SELECT {column}, count({column}) FROM {table} GROUP BY 1")
            .fetchall()
        )
        assert_heavy_hitters(
            [row for row in actual if row[0] == role], Counter(dict(counts))
        )


def test_finds_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    bucket = F.col("id") % 2000
    user_id = (
        F.when(bucket < 400, bucket % 100)
        .when(bucket < 700, bucket)
        .otherwise(F.col("id") + 2000)
        .cast("string")
    )
    occurrences_df = spark.range(600_000, numPartitions=5).select(
        F.lit("sender").alias("role"), user_id.alias("user_id")
    )
    actual = rows(sketches.find_heavy_hitters(occurrences_df, share=0.002))
    assert len(actual) == 100
    assert_heavy_hitters(
        actual, Counter(occurrences_df.toArrow()["user_id"].to_pylist())
    )


def test_orphan_screen_has_no_false_positives_and_high_recall(spark, folder):
    orphans = (
        connect_duckdb(folder)
        .execute(
            """SELECT delivery_id, event_id, user_id
           FROM event_feed ANTI JOIN bronze_users USING (user_id) WHERE user_id IS NOT NULL"""
        )
        .fetchall()
    )
    actual = rows(sketches.approx_orphan_screen(spark, folder))
    detected_ids = {row[2] for row in actual}
    assert sorted(actual) == sorted(row for row in orphans if row[2] in detected_ids)
    assert len(detected_ids) >= 0.99 * len({row[2] for row in orphans})


def test_audit_sample_fills_every_stratum(spark, folder):
    population_sql = f"SELECT DISTINCT transaction_id, currency, status, amount FROM ({get_reference_sql(silver_transactions)})"
    population = set(connect_duckdb(folder).execute(population_sql).fetchall())
    stratum_sizes = Counter(row[1:3] for row in population)
    sampled_ids = defaultdict(set)
    for *record, size, weight in rows(audit_sample(spark, folder)):
        stratum = tuple(record[1:3])
        assert tuple(record) in population and record[0] not in sampled_ids[stratum]
        assert (size, weight) == (
            stratum_sizes[stratum],
            stratum_sizes[stratum] / min(stratum_sizes[stratum], 100),
        )
        sampled_ids[stratum].add(record[0])
    assert {stratum: len(ids) for stratum, ids in sampled_ids.items()} == {
        key: min(size, 100) for key, size in stratum_sizes.items()
    }


def test_audit_sample_is_uniform_and_depends_only_on_seed(spark):
    payments = [payment(f"t{i}", amount=i) for i in range(1, 2001)]

    def sample_amounts(records, seed):
        sample_df = stratified_sample(
            create_df(spark, records, TRANSACTIONS.schema), per_stratum=100, seed=seed
        )
        return {amount for (amount,) in rows(sample_df, "amount")}

    amounts = sample_amounts(payments, 42)
    assert amounts == sample_amounts(
        random.Random(1).sample(payments, len(payments)), 42
    )
    assert len(amounts & sample_amounts(payments, 43)) < 20
    assert 800 < sum(amounts) / 100 < 1200
