"""Tests for fault injection and repair."""

import math
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest

from paysieve.operators import cleaning
from paysieve.plans.faults import injection, stress
from paysieve.plans.faults.repairs import repair_before_signup
from paysieve.plans.inputs import Inputs
from paysieve.plans.medallion.bronze import load_entity
from paysieve.schemas import APP_EVENTS, TRANSACTIONS, USERS
from paysieve.sources.tables import read_table
from tests.builders import at, event, payment, user, write_tables
from tests.comparing import assert_same_rows, records, rows

NUM_IDS = 6000
USER_ROWS = [
    user("u1", "01-09"),
    user("u1", "01-10"),
    user("u2"),
    *(user(f"orphan_r{i}") for i in range(NUM_IDS)),
]
PAYMENT_ROWS = [payment(f"r{i % NUM_IDS}") for i in range(NUM_IDS + 900)] + [
    payment(None)
] * 300
EVENT_ROWS = [event(f"r{i % NUM_IDS}") for i in range(NUM_IDS + 900)] + [
    event(None)
] * 300
INJECTORS = {
    injection.inject_invalid_amounts: ("amount", PAYMENT_ROWS),
    injection.inject_time_drift: ("created_ts", PAYMENT_ROWS),
    injection.inject_orphan_receivers: ("receiver_user_id", PAYMENT_ROWS),
    injection.inject_orphan_event_users: ("user_id", EVENT_ROWS),
}


def write_bronze(data_dir, step=1):
    return write_tables(
        data_dir,
        bronze_users=USER_ROWS,
        bronze_transactions=PAYMENT_ROWS[::step],
        bronze_app_events=EVENT_ROWS[::step],
    )


@pytest.fixture(scope="module")
def bronze(tmp_path_factory):
    return write_bronze(tmp_path_factory.mktemp("faults"))


def is_within_binomial_tolerance(count, trials, rate):
    return abs(count - trials * rate) <= 4 * math.sqrt(trials * rate * (1 - rate))


def injected(result_df):
    """Return the (record ID, new value) pairs of rows with an injected fault."""
    return {(row[0], row[-1]) for row in rows(result_df) if row[-2]}


@pytest.mark.parametrize("job", INJECTORS)
def test_injection_samples_ids_at_given_rate_and_changes_only_their_rows(
    spark, bronze, job
):
    column, original_rows = INJECTORS[job]
    result_df = job(spark, bronze, rate=0.1)
    faults = injected(result_df)
    injected_ids = {key for key, _ in faults}
    assert (
        len(faults) == len(injected_ids)
        and None not in injected_ids
        and is_within_binomial_tolerance(len(faults), NUM_IDS, 0.1)
    )
    assert_same_rows([row[:-2] for row in rows(result_df)], original_rows)
    for key, is_injected, before, after in rows(
        result_df, result_df.columns[0], "injected", column, f"new_{column}"
    ):
        assert is_injected == (key in injected_ids) == (after != before)


@pytest.mark.parametrize("job", INJECTORS)
def test_injection_depends_on_seed_not_row_order(spark, bronze, data_dir, job):
    faults = injected(job(spark, bronze))
    assert injected(job(spark, write_bronze(data_dir, step=-1))) == faults
    assert (
        len(dict(injected(job(spark, bronze, seed=43))).keys() & dict(faults).keys())
        < len(faults) / 4
    )
    assert injected(job(spark, bronze, rate=0.0)) == set()


def test_invalid_amounts_are_split_evenly_between_zero_oversized_and_negative(
    spark, bronze
):
    amounts = [
        amount
        for _, amount in injected(
            injection.inject_invalid_amounts(spark, bronze, rate=1.0)
        )
    ]
    negative = [amount for amount in amounts if amount not in (0, 250000)]
    assert all(
        is_within_binomial_tolerance(count, NUM_IDS, 1 / 3)
        for count in (amounts.count(0), amounts.count(250000), len(negative))
    )
    assert all(
        -50 <= amount < 0 and amount % Decimal("0.01") == 0 for amount in negative
    )
    assert is_within_binomial_tolerance(
        sum(amount < -25 for amount in negative), len(negative), 0.5
    )


def test_time_drift_is_uniform_over_fourteen_offsets(spark, bronze):
    offset_counts = Counter(
        ts - at("01-12")
        for _, ts in injected(injection.inject_time_drift(spark, bronze, rate=1.0))
    )
    assert set(offset_counts) == {timedelta(days=days) for days in range(-7, 8) if days}
    assert all(
        is_within_binomial_tolerance(count, NUM_IDS, 1 / 14)
        for count in offset_counts.values()
    )


def test_orphan_ids_are_unique_and_do_not_collide_with_existing_users(spark, bronze):
    orphan_ids = {
        user_id
        for _, user_id in injected(
            injection.inject_orphan_receivers(spark, bronze, rate=1.0)
        )
    }
    assert len(orphan_ids) == NUM_IDS and not orphan_ids & {row[0] for row in USER_ROWS}


def test_rejects_out_of_range_rate(spark):
    with pytest.raises(ValueError, match="rate"):
        injection.make_time_drift_fault(seed=1, rate=1.5)


def test_repair_moves_pre_signup_payments_into_hour_after_latest_signup(
    spark, awkward, awkward_dir
):
    signups = dict(
        sorted(row[:2] for row in awkward[USERS.bronze] if None not in row[:2])
    )
    result_df = repair_before_signup(spark, awkward_dir)
    assert_same_rows(
        rows(result_df, *TRANSACTIONS.columns), awkward[TRANSACTIONS.bronze]
    )
    delays = set()
    for sender, created_ts, is_repaired, new_created_ts in rows(
        result_df, "sender_user_id", "created_ts", "repaired", "new_created_ts"
    ):
        assert is_repaired == (
            sender in signups
            and created_ts is not None
            and created_ts < signups[sender]
        )
        if is_repaired:
            delays.add((new_created_ts - signups[sender]) / timedelta(minutes=1))
        else:
            assert new_created_ts == created_ts
    assert len(delays) > 50 and delays <= set(range(1, 61))


def test_exported_faulty_dataset_matches_its_report(spark, bronze, data_dir, output):
    report_df = stress.export_faulty_dataset(spark, bronze, output=data_dir)
    changed_columns = ("created_ts", "receiver_user_id", "amount")
    exported_df = load_entity(spark, TRANSACTIONS, data_dir, output)
    reported_rows = rows(
        report_df, "transaction_id", *(f"new_{name}" for name in changed_columns)
    )
    assert_same_rows(
        rows(exported_df, "transaction_id", *changed_columns), reported_rows
    )
    assert_same_rows(rows(load_entity(spark, USERS, data_dir, output)), USER_ROWS)
    assert_same_rows(
        rows(load_entity(spark, APP_EVENTS, data_dir, output), "event_id", "user_id"),
        rows(
            injection.inject_orphan_event_users(spark, bronze),
            "event_id",
            "new_user_id",
        ),
    )
    payments = records(report_df)
    for row in payments:
        assert ("amount" in row["faults"]) == (row["new_amount"] != row["amount"])
        assert ("orphan" in row["faults"]) == (
            row["new_receiver_user_id"] != row["receiver_user_id"]
        )
        assert ("drift" in row["faults"]) == (
            row["new_created_ts"] != row["created_ts"]
        )
        assert row["new_created_ts"] >= at("01-10")
    assert {"", "amount", "orphan", "drift", "drift,repair"} <= {
        row["faults"] for row in payments
    }


def test_fault_detection_check_matches_cleaning_full_corrupted_tables(
    spark, sample_dir, output
):
    inputs = Inputs(spark, sample_dir)
    report = {
        row[0]: row[1:]
        for row in rows(stress.fault_detection_check(spark, sample_dir, output=output))
    }
    recorded_faults = rows(
        read_table(spark, output, "corrupted_ids"), "fault", "record_id"
    )
    for job, (column, original_rows) in INJECTORS.items():
        clean = (
            cleaning.silver_event_rows
            if original_rows is EVENT_ROWS
            else cleaning.silver_transaction_rows
        )
        preview_df = job(spark, sample_dir)
        ids_before, ids_after = (
            {row[0] for row in rows(clean(df, inputs.clean_users))}
            for df in (
                preview_df,
                preview_df.withColumn(column, preview_df[f"new_{column}"]),
            )
        )
        corrupted_ids = ids_before & dict(injected(preview_df)).keys()
        assert report[job.__name__] == (
            len(ids_before),
            len(corrupted_ids),
            len(corrupted_ids & ids_after),
        )
        assert {
            key for fault, key in recorded_faults if fault == job.__name__
        } == corrupted_ids
        assert bool(corrupted_ids & ids_after) == (job is injection.inject_time_drift)
