"""Tests for model accuracy on held-out data and for temporal data leakage."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from paysieve.operators import convergence
from paysieve.plans.inputs import Inputs
from paysieve.plans.medallion.silver import silver_app_events, silver_transactions
from paysieve.plans.models import classifier
from paysieve.plans.models.failures import (
    build_labeled_payments,
    build_failure_features,
    payment_failure_model,
)
from paysieve.plans.models.forecast import payment_count_forecast
from paysieve.plans.models.lapses import user_lapse_model
from paysieve.plans.models.oddness import payment_anomaly_scores
from paysieve.plans.models.segments import FEATURES, user_segments
from paysieve.plans.reporting.accounts import user_activity_summary
from paysieve.sql_checks import get_reference_sql
from tests.builders import at, event, payment, user, write_tables
from tests.comparing import connect_duckdb, records, rows

CUTOFF = at("01-25")


def table(df, index):
    return pd.DataFrame(records(df)).set_index(index).sort_index()


def run_reference_sql(job, input_dir):
    return connect_duckdb(input_dir).execute(get_reference_sql(job)).df()


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_failure_model_meets_auc_threshold_on_holdout(spark, large_sample_dir):
    scored = table(payment_failure_model(spark, large_sample_dir), "transaction_id")
    payments = (
        run_reference_sql(silver_transactions, large_sample_dir)
        .drop_duplicates()
        .set_index("transaction_id")
    )
    holdout = payments[
        (payments.created_ts >= CUTOFF) & payments.status.isin(["succeeded", "failed"])
    ]
    assert scored.failed.equals((holdout.status == "failed").sort_index())
    assert scored.failure_probability.between(0, 1).all()
    assert compute_roc_auc(scored.failed, scored.failure_probability) >= 0.68


def test_saved_failure_model_ignores_labels_after_cutoff(
    spark, awkward, awkward_dir, data_dir, output
):
    opposite_status = {"succeeded": "failed", "failed": "succeeded"}
    flipped_rows = [
        (
            (*row[:6], opposite_status.get(row[6], row[6]), row[7])
            if row[1] and row[1] >= CUTOFF
            else row
        )
        for row in awkward["bronze_transactions"]
    ]
    write_tables(
        data_dir, bronze_users=awkward["bronze_users"], bronze_transactions=flipped_rows
    )
    payment_failure_model(spark, data_dir, output=output)

    inputs = Inputs(spark, awkward_dir)
    score_col = classifier.probability(
        build_failure_features(),
        LogisticRegressionModel.load(f"{output}/payment_failure_model"),
    )
    saved_scores = dict(
        rows(
            build_labeled_payments(inputs.clean_payments, inputs.clean_users),
            "transaction_id",
            score_col,
        )
    )
    refit_scores = dict(
        rows(
            payment_failure_model(spark, awkward_dir),
            "transaction_id",
            "failure_probability",
        )
    )
    assert refit_scores and refit_scores == pytest.approx(
        {key: saved_scores[key] for key in refit_scores}
    )


def test_lapse_model_meets_auc_threshold_for_active_users(spark, large_sample_dir):
    scored = table(user_lapse_model(spark, large_sample_dir), "user_id")
    events = run_reference_sql(silver_app_events, large_sample_dir)
    active_ids = set(
        events.user_id[events.event_ts.between(at("01-11"), CUTOFF, inclusive="left")]
    )
    retained_ids = set(
        events.user_id[events.event_ts.between(CUTOFF, at("02-01"), inclusive="left")]
    )
    assert list(scored.lapsed.items()) == [
        (user_id, user_id not in retained_ids) for user_id in sorted(active_ids)
    ]
    assert scored.lapse_probability.between(0, 1).all()
    assert compute_roc_auc(scored.lapsed, scored.lapse_probability) >= 0.65


def test_lapse_predictions_ignore_events_and_deletions_after_cutoff(
    spark, awkward, awkward_dir, data_dir
):
    events = [row for row in awkward["bronze_app_events"] if row[1] and row[1] < CUTOFF]
    users = [
        (*row[:5], False, None) if row[6] and row[6] >= CUTOFF else row
        for row in awkward["bronze_users"]
    ]
    write_tables(data_dir, bronze_users=users, bronze_app_events=events)
    pre_cutoff_scores = dict(
        rows(user_lapse_model(spark, data_dir), "user_id", "lapse_probability")
    )
    full_data_scores = dict(
        rows(user_lapse_model(spark, awkward_dir), "user_id", "lapse_probability")
    )
    assert full_data_scores and full_data_scores == pytest.approx(pre_cutoff_scores)


def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, large_sample_dir
):
    users = table(user_segments(spark, large_sample_dir), "user_id")
    totals = (
        run_reference_sql(user_activity_summary, large_sample_dir)
        .set_index("user_id")
        .sort_index()[list(FEATURES.values())]
    )
    np.testing.assert_allclose(
        users[list(FEATURES)], np.log1p(totals[totals.sum(axis=1) > 0])
    )

    scaled_features = users[list(FEATURES)] / users[list(FEATURES)].std(ddof=0)
    centroids = scaled_features.groupby(users.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert squared_distances[np.arange(len(users)), users.segment].mean() <= 0.35 * len(
        FEATURES
    )


def test_segmentation_handles_fewer_distinct_users_than_segments(spark, data_dir):
    write_tables(
        data_dir,
        bronze_users=[user("u1")],
        bronze_transactions=[payment("t1", receiver="u1")],
    )
    assert rows(user_segments(spark, data_dir), "user_id", "segment") == [("u1", 0)]


@pytest.mark.parametrize("cutoff", [CUTOFF, at("01-18")], ids=str)
def test_forecast_halves_absolute_error_of_mean_baseline(
    spark, large_sample_dir, cutoff
):
    hourly = table(
        payment_count_forecast(spark, large_sample_dir, cutoff=str(cutoff.date())),
        ["channel", "hour_start"],
    )
    payments = run_reference_sql(
        silver_transactions, large_sample_dir
    ).drop_duplicates()
    counts = payments.groupby(["channel", payments.created_ts.dt.floor("h")]).size()
    assert len(hourly) == 504 and hourly.actual.tolist() == [
        counts.get(key, 0) for key in hourly.index
    ]

    history = payments[
        payments.created_ts.between(at("01-01"), cutoff, inclusive="left")
    ]
    means = history.channel.value_counts() / (
        (cutoff - at("01-01")) / timedelta(hours=1)
    )
    baseline = means[hourly.index.get_level_values("channel")].to_numpy()
    assert (hourly.forecast >= 0).all()
    assert (hourly.forecast - hourly.actual).abs().sum() <= 0.5 * (
        baseline - hourly.actual
    ).abs().sum()


def test_forecast_ignores_data_within_forecast_horizon(spark, data_dir):
    write_tables(
        data_dir,
        bronze_users=[user("u1"), user("u2")],
        bronze_transactions=[payment("only")],
    )
    pre_cutoff_result = table(
        payment_count_forecast(spark, data_dir), ["channel", "hour_start"]
    )
    write_tables(
        data_dir, bronze_transactions=[payment(f"t{n}", CUTOFF) for n in range(50)]
    )
    full_data_result = table(
        payment_count_forecast(spark, data_dir), ["channel", "hour_start"]
    )
    assert (
        full_data_result.actual.sum() == 50
        and full_data_result.forecast.between(0, 2).all()
    )
    np.testing.assert_allclose(full_data_result.forecast, pre_cutoff_result.forecast)


def test_injected_test_traffic_and_unit_errors_score_as_anomalies(spark, data_dir):
    rng = random.Random(3)
    user_ids = [f"u{n}" for n in range(300)]

    def make_random_payment(txn_id, factor=1):
        ts = at("01-05") + timedelta(days=rng.randrange(20), hours=rng.gauss(15, 3))
        return payment(
            txn_id,
            ts,
            *rng.sample(user_ids, 2),
            amount=f"{factor * rng.lognormvariate(2.8, 0.6):.2f}",
        )

    user_payments = [make_random_payment(f"usual{n}") for n in range(5000)]
    user_payments += [make_random_payment(f"cents{n}", factor=100) for n in range(15)]
    scripted_payments = [
        payment(f"script{n}", at("01-14 03:00") + timedelta(seconds=n), amount="0.01")
        for n in range(30)
    ]
    write_tables(
        data_dir,
        bronze_users=[user(user_id) for user_id in user_ids],
        bronze_transactions=user_payments + scripted_payments,
        bronze_app_events=[event(*row[:3]) for row in user_payments],
    )
    scored = table(payment_anomaly_scores(spark, data_dir), "transaction_id")
    top_anomaly_ids = scored.anomaly_score.nlargest(100).index
    assert len(scored) == 5045 and (scored.anomaly_score >= 0).all()
    assert (~top_anomaly_ids.str.startswith("usual")).sum() == 45
    assert (
        scored.main_reason[scored.index.str.startswith("cents")]
        .str.startswith("size")
        .all()
    )


def test_each_edge_case_payment_gets_one_finite_anomaly_score(spark, awkward_dir):
    scored = table(payment_anomaly_scores(spark, awkward_dir), "transaction_id")
    assert list(scored.index) == sorted(
        set(run_reference_sql(silver_transactions, awkward_dir).transaction_id)
    )
    assert np.isfinite(scored.anomaly_score).all()


@pytest.mark.parametrize(
    "job", [user_lapse_model, user_segments, payment_count_forecast]
)
def test_raises_when_model_does_not_converge(spark, sample_dir, monkeypatch, job):
    monkeypatch.setattr(convergence, "SAFETY_LIMIT", 2)
    with pytest.raises(convergence.ConvergenceError):
        job(spark, sample_dir)
