"""Merge and streaming jobs must produce the same tables regardless of batch boundaries or interruptions."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from paysieve.plans.maintenance import upserts
from paysieve.plans.maintenance.history import user_history
from paysieve.plans.maintenance.recovery import (
    recover_orphan_payments,
    get_recovered_silver_table,
)
from paysieve.plans.maintenance.refresh import daily_refresh_run
from paysieve.plans.maintenance.restatement import restate_daily_metrics
from paysieve.plans.medallion import gold
from paysieve.streaming import ingest, metrics, runner, validation
from paysieve.streaming.confirmations import stream_unpaid_confirmations
from paysieve.streaming.visits import stream_user_sessions
from tests.builders import at, make_feed_rows, event, payment, user, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, rows

# (job, incremental inputs, last table written). Interrupting that last write leaves a batch partially applied.
INCREMENTAL_JOB_CASES = [
    (upserts.upsert_transactions, ["transaction_feed"], "2026-02-01"),
    (upserts.upsert_users, ["user_feed"], "2026-02-01"),
    (
        upserts.incremental_silver_transactions,
        ["transaction_feed"],
        "silver_transactions/",
    ),
    (user_history, ["user_feed"], "user_history/"),
    (recover_orphan_payments, ["user_feed"], "changes/"),
    (restate_daily_metrics, ["transaction_feed", "event_feed"], "changes/"),
    (metrics.stream_daily_volume, ["transaction_feed"], "payment_shares/"),
    (metrics.stream_daily_active_users, ["bronze_app_events"], "daily_active_users/"),
    (metrics.stream_anomaly_rates, ["transaction_feed"], "anomaly_windows/"),
    (
        validation.stream_validate_transactions,
        ["transaction_feed"],
        "gated_deliveries/",
    ),
    (validation.stream_late_transactions, ["transaction_feed"], "timed_deliveries/"),
    (ingest.stream_dedup_events, ["event_feed"], "unique_events/"),
    (ingest.stream_silver_app_events, ["bronze_app_events"], None),
    (stream_user_sessions, ["event_feed"], "/visits/"),
    (
        stream_unpaid_confirmations,
        ["event_feed", "transaction_feed"],
        "unpaid_confirmations/",
    ),
]
ORDER_DEPENDENT_JOBS = (validation.stream_late_transactions,)


def split_into_thirds(records, in_arrival_order):
    ordered = (
        sorted(records, key=lambda row: (row[1], row[0]))
        if in_arrival_order
        else list(records)
    )
    if not in_arrival_order:
        random.Random(1).shuffle(ordered)
    return [
        ordered[len(ordered) * i // 3 : len(ordered) * (i + 1) // 3] for i in range(3)
    ]


def list_parquet_files(output):
    return set(Path(output).rglob("*.parquet"))


def test_backlog_is_processed_in_multiple_batches(
    spark, awkward, data_dir, output, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_BATCH_BYTES", 1)
    write_tables(data_dir, bronze_users=awkward["bronze_users"])
    for batch in split_into_thirds(awkward["transaction_feed"], in_arrival_order=False):
        write_tables(data_dir, transaction_feed=batch)
    rates_df = metrics.stream_anomaly_rates(spark, data_dir, output=output)
    assert_matches_sql(rates_df, metrics.stream_anomaly_rates, data_dir)
    assert len(list(Path(output, "anomaly_windows/changes").glob("batch=*"))) == 3


def test_stream_with_trigger_interval_picks_up_new_files(spark, data_dir, output):
    feed = make_feed_rows(
        ("02-01", event("e1")), ("02-02", event("e1")), ("02-02", event("e2"))
    )
    write_tables(data_dir, event_feed=feed[:1])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ingest.stream_dedup_events,
            spark,
            data_dir,
            output=output,
            interval="200 milliseconds",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            write_tables(data_dir, event_feed=feed[1:])
            # The first call may return based on a file listing that started before the new file was written.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert sorted(rows(future.result(), "delivery_id", "event_id")) == [
        (0, "e1"),
        (2, "e2"),
    ]


def test_daily_batch_contains_only_that_days_inserts_and_updates(
    spark, data_dir, output
):
    feed = make_feed_rows(
        ("02-01", payment("old", "01-11")),
        ("02-01", payment("new", "02-01")),
        ("02-02", payment("new", "02-01")),
        ("02-03", payment("old", "01-20")),
        ("02-03", payment("old", "01-21")),
        ("02-04", payment("old", "01-15")),
        ("02-04", payment("new", "02-04")),
    )
    write_tables(
        data_dir, bronze_transactions=[payment("old", "01-12")], transaction_feed=feed
    )
    upserts.upsert_transactions(spark, data_dir, output=output)
    table = upserts.get_current_payments_table(spark, output)
    assert [label[:10] for label in table.labels] == [
        "2026-02-01",
        "2026-02-02",
        "2026-02-03",
        "2026-02-04",
    ]
    expected = [
        (*payment("new", "02-01"), 0),
        (*payment("old", "01-21"), 2),
        (*payment("new", "02-04"), 3),
    ]
    assert_same_rows(rows(table.read_series(0)), expected)


def test_late_change_splits_validity_interval_and_makes_no_op_change_effective(
    spark, data_dir, output
):
    changes = [
        ("01-05", "01-05", "pending"),
        ("01-20", "01-20", "pending"),
        ("01-25", "01-10", "rejected"),
    ]
    feed = make_feed_rows(
        *(
            (arrival_ts, (at(change_ts), *user("u1", kyc=kyc)))
            for arrival_ts, change_ts, kyc in changes
        )
    )

    def update_history(deliveries):
        history_df = user_history(
            spark, write_tables(data_dir, user_feed=deliveries), output=output
        )
        return sorted(rows(history_df, "valid_from", "valid_to", "kyc_status"))

    assert update_history(feed[:2]) == [(at("01-05"), None, "pending")]
    assert update_history(feed[2:]) == [
        (at("01-05"), at("01-10"), "pending"),
        (at("01-10"), at("01-20"), "rejected"),
        (at("01-20"), None, "pending"),
    ]


def test_restatement_rewrites_only_changed_days(spark, data_dir, output):
    write_tables(
        data_dir,
        bronze_users=[user("u1"), user("u2")],
        bronze_transactions=[payment("stays", "01-05"), payment("moves", "01-06")],
        bronze_app_events=[event("e1", "01-05")],
        transaction_feed=make_feed_rows(("02-01", payment("moves", "01-07"))),
        event_feed=make_feed_rows(("02-01", event("e2", "01-05"))),
    )
    daily_metrics = sorted(rows(restate_daily_metrics(spark, data_dir, output=output)))
    assert [row[1:] for row in daily_metrics] == [
        (10, 10, 1, 1, False),
        (10, 0, 0, 0, True),
        (0, 10, 0, 0, True),
    ]
    assert {
        day.day
        for (day,) in rows(spark.read.parquet(f"{output}/daily_metrics/changes"), "day")
    } == {6, 7}


def test_reversing_only_payment_removes_its_day_from_streaming_volume(
    spark, data_dir, output
):
    feed = make_feed_rows(
        ("02-01", payment("t1", "01-05")),
        ("02-02", payment("t1", "01-06", status="reversed")),
    )
    write_tables(
        data_dir, bronze_users=[user("u1"), user("u2")], transaction_feed=feed[:1]
    )
    assert rows(
        metrics.stream_daily_volume(spark, data_dir, output=output), "volume"
    ) == [(10,)]
    write_tables(data_dir, transaction_feed=feed[1:])
    assert rows(metrics.stream_daily_volume(spark, data_dir, output=output)) == []


def test_late_event_merges_two_sessions_sharing_an_event_id(spark, data_dir, output):
    event_times = [
        ("e1", "01-10 09:00"),
        ("e1", "01-10 10:00"),
        ("e2", "01-10 10:30:00.000001"),
        ("e3", "01-10 09:30"),
    ]
    feed = make_feed_rows(
        *(("02-01", event(event_id, event_ts)) for event_id, event_ts in event_times)
    )
    write_tables(data_dir, bronze_users=[user("u1")], event_feed=feed[:3])
    assert stream_user_sessions(spark, data_dir, output=output).count() == 3
    write_tables(data_dir, event_feed=feed[3:])
    assert sorted(rows(stream_user_sessions(spark, data_dir, output=output))) == [
        ("u1", at("01-10 09:00"), at("01-10 10:00"), 2),
        ("u1", at("01-10 10:30:00.000001"), at("01-10 10:30:00.000001"), 1),
    ]


def test_dedup_breaks_ties_by_lowest_delivery_id_even_if_ingested_later(
    spark, data_dir, output
):
    feed = make_feed_rows(
        ("02-01", event("e1", page="first")), ("02-01", event("e1", page="second"))
    )
    for delivery in reversed(feed):
        deduplicated_df = ingest.stream_dedup_events(
            spark, write_tables(data_dir, event_feed=[delivery]), output=output
        )
    assert rows(deduplicated_df) == feed[:1]


def test_watermarks_are_correct_for_small_out_of_order_batches(
    spark, awkward, data_dir, output, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_BATCH_BYTES", 1)
    for batch in reversed(
        split_into_thirds(awkward["transaction_feed"], in_arrival_order=True)
    ):
        write_tables(data_dir, transaction_feed=batch)
    flagged_df = validation.stream_late_transactions(spark, data_dir, output=output)
    assert_matches_sql(flagged_df, validation.stream_late_transactions, data_dir)
    assert len(list(Path(output, "timed_deliveries").glob("batch=*"))) == 3


def test_silver_events_are_written_exactly_once_after_mid_batch_failure(
    spark, data_dir, output
):
    write_tables(
        data_dir,
        bronze_users=[user("u1")],
        bronze_app_events=[event(f"e{i}") for i in range(500)],
    )
    # A deliberately corrupt file fails the batch that also contains the valid file.
    corrupt_file = Path(data_dir, "bronze_app_events.parquet", "late.parquet")
    corrupt_file.write_bytes(b"not yet Parquet")
    with pytest.raises(Exception, match="late.parquet"):
        ingest.stream_silver_app_events(spark, data_dir, output=output)
    [replacement_file] = Path(
        write_tables(f"{data_dir}/again", bronze_app_events=[event("late")])
    ).glob("*/*.parquet")
    corrupt_file.write_bytes(replacement_file.read_bytes())
    actual = rows(
        ingest.stream_silver_app_events(spark, data_dir, output=output), "event_id"
    )
    assert sorted(actual) == sorted([("late",), *((f"e{i}",) for i in range(500))])


@pytest.mark.parametrize(
    ("job", "history"),
    [
        (ingest.stream_dedup_events, "unique_events/**/*.parquet"),
        (metrics.stream_daily_volume, "**/day=2026-01-*/*.parquet"),
        (stream_user_sessions, "**/day=2026-01-*/*.parquet"),
        (stream_unpaid_confirmations, "**/day=2026-01-*/*.parquet"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_small_batch_does_not_read_historical_files(
    spark, data_dir, output, job, history
):
    def append_to_feeds(first_id, *days):
        payments = [
            ("02-03", payment(f"t{day}", f"{day} 10:00", amount=first_id + 1))
            for day in days
        ]
        events = [
            ("02-03", event(f"e{day}", f"{day} 12:0{first_id % 7}", kind="p2p_confirm"))
            for day in days
        ]
        feeds = (
            [(first_id + offset, *rest) for offset, *rest in make_feed_rows(*feed)]
            for feed in (payments, events)
        )
        write_tables(data_dir, **dict(zip(("transaction_feed", "event_feed"), feeds)))

    write_tables(data_dir, bronze_users=[user("u1"), user("u2")])
    append_to_feeds(0, *(f"01-{day:02d}" for day in range(2, 20)), "02-02")
    job(spark, data_dir, output=output)
    original_contents = {path: path.read_bytes() for path in Path(output).glob(history)}
    assert original_contents

    # Temporarily corrupt the historical files so the next batch fails if it reads any of them.
    for path in original_contents:
        path.write_bytes(b"unreadable")
    append_to_feeds(100, "02-02", "02-03")
    job(spark, data_dir, output=output)
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert_matches_sql(job(spark, data_dir, output=output), job, data_dir)


def test_recovered_payment_is_retained_when_its_account_reaches_bronze(
    spark, data_dir, output
):
    feed = make_feed_rows(
        ("02-01", (at("01-02"), *user("late"))),
        ("02-02", (at("01-03"), *user("other"))),
    )
    payments = [payment("t1"), payment("t2", receiver="late")]
    write_tables(
        data_dir,
        bronze_users=[user("u1"), user("u2")],
        bronze_transactions=payments,
        user_feed=feed[:1],
    )
    assert rows(recover_orphan_payments(spark, data_dir, output=output)) == payments[1:]

    write_tables(
        data_dir,
        bronze_users=[user("late")],
        bronze_transactions=[payment("t3")],
        user_feed=feed[1:],
    )
    assert rows(recover_orphan_payments(spark, data_dir, output=output)) == []
    silver_df = get_recovered_silver_table(spark, output).read()
    assert sorted(rows(silver_df, "transaction_id", "recovered")) == [
        ("t1", False),
        ("t2", False),
        ("t3", False),
    ]


def test_restated_metrics_reflect_bronze_updates_without_double_counting(
    spark, data_dir, output
):
    late_payments = [payment("t2", amount=5), payment("t3", amount=1)]
    write_tables(
        data_dir,
        bronze_users=[user("u1"), user("u2")],
        bronze_transactions=[payment("t1")],
        bronze_app_events=[],
        transaction_feed=make_feed_rows(
            *(("02-01", record) for record in late_payments)
        ),
        event_feed=[],
    )
    assert rows(
        restate_daily_metrics(spark, data_dir, output=output),
        "volume_before",
        "volume_after",
    ) == [(10, 16)]
    write_tables(data_dir, bronze_transactions=late_payments[:1])
    assert rows(
        restate_daily_metrics(spark, data_dir, output=output),
        "volume_before",
        "volume_after",
    ) == [(15, 16)]
    write_tables(data_dir, bronze_transactions=[payment("t4", amount=100)])
    assert rows(
        restate_daily_metrics(spark, data_dir, output=output),
        "volume_before",
        "volume_after",
    ) == [(115, 116)]


def test_gold_reads_incrementally_maintained_silver_table(spark, data_dir, output):
    feed = make_feed_rows(
        ("02-01", payment("t1", "01-13", amount=7)),
        ("02-02", payment("t2", amount="0.5")),
    )
    write_tables(
        data_dir,
        bronze_users=[user("u1"), user("u2")],
        bronze_transactions=[payment("t1")],
        transaction_feed=feed,
    )
    upserts.incremental_silver_transactions(spark, data_dir, output=output)
    assert rows(gold.gold_total_volume_transacted(spark, output)) == [(Decimal("7.5"),)]


def test_daily_refresh_corrects_history_after_interruption_and_new_same_day_data(
    spark, data_dir, output, stopping
):
    changes = make_feed_rows(
        ("01-20", (at("01-20"), *user("late"))),
        ("02-01", (at("02-01"), *user("u2", signup="01-13"))),
        ("02-01 12:00", (at("02-01"), *user("u1", is_deleted=True, deleted="01-11"))),
    )
    payments = make_feed_rows(
        ("02-01", payment("new", "02-01", amount=1)),
        ("02-01", payment("void", "01-21", amount=0)),
    )
    events = make_feed_rows(
        ("02-01", event("e3", "02-01", "u2")),
        ("02-01 12:00", event("e3", "02-01", "u2")),
    )
    write_tables(
        data_dir,
        bronze_users=[user("u1"), user("u2")],
        bronze_transactions=[
            payment("early"),
            payment("lost", receiver="late", amount=100),
            payment("void", "01-20"),
        ],
        bronze_app_events=[
            event("e0"),
            event("e1", "01-12"),
            event("e2", user_id="late"),
        ],
        user_feed=changes[:2],
        transaction_feed=payments[:1],
        event_feed=events[:1],
    )
    with stopping("silver_app_events/changes/batch=000000001"):
        daily_refresh_run(spark, data_dir, output=output)
    write_tables(
        data_dir,
        user_feed=changes[2:],
        transaction_feed=payments[1:],
        event_feed=events[1:],
    )

    summary = dict(
        rows(daily_refresh_run(spark, data_dir, output=output), "item", "value")
    )
    assert summary == {
        "users": 3,
        "transactions": 2,
        "app_events": 4,
        "total_volume_transacted": 101,
        "avg_transaction_size_per_user": 50.5,
        "dau:2026-01-10": 2,
        "dau:2026-02-01": 1,
    }
    assert rows(gold.gold_total_volume_transacted(spark, output)) == [(101,)]
    files_before_rerun = list_parquet_files(output)
    daily_refresh_run(spark, data_dir, output=output)
    assert list_parquet_files(output) == files_before_rerun


def test_max_sentinel_timestamp_is_treated_as_regular_timestamp(spark, data_dir):
    feed = make_feed_rows(
        ("02-01", event("e1", datetime(9999, 12, 31, 23, 59, 59), kind="p2p_confirm"))
    )
    write_tables(
        data_dir, bronze_users=[user("u1")], event_feed=feed, transaction_feed=[]
    )
    assert rows(stream_unpaid_confirmations(spark, data_dir), "event_id") == [("e1",)]
    assert rows(stream_user_sessions(spark, data_dir), "event_count") == [(1,)]
