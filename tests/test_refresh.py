"""Tests that the cost of the daily refresh scales with the rows a batch affects, not with the stored history."""

from pyspark.sql import functions as F

from paysieve.plans.inputs import Inputs
from paysieve.plans.maintenance.refresh import FEEDS, MedallionStore
from tests.builders import at, make_feed_rows, event, payment, user, write_tables
from tests.comparing import rows


def test_incremental_batch_does_not_shuffle_unaffected_account_history(
    spark, data_dir, output, rows_shuffled
):
    num_users = 2000
    write_tables(
        data_dir,
        bronze_users=[user(f"u{n}") for n in range(num_users)],
        bronze_transactions=[
            payment(f"t{n}", sender=f"u{n}", receiver=f"u{(n + 1) % num_users}")
            for n in range(num_users)
        ],
        bronze_app_events=[event(f"e{n}", user_id=f"u{n}") for n in range(num_users)],
        user_feed=make_feed_rows(("02-01", (at("02-01"), *user("u7", signup="01-20")))),
        transaction_feed=make_feed_rows(("02-01", payment("new", "02-01"))),
        event_feed=make_feed_rows(*[("02-01", event("new", "02-01"))] * 2),
    )
    inputs = Inputs(spark, data_dir)
    store = MedallionStore(spark, output)
    store.create(inputs.users, inputs.transactions, inputs.events)

    assert (
        0
        < rows_shuffled(
            lambda: store.apply("day", F.lit(True), *map(inputs.table, FEEDS))
        )
        < num_users / 4
    )
    assert store.silver_payments.read().count() == num_users - 2 + 1
    assert store.silver_events.read().count() == num_users - 1 + 2
    assert rows_shuffled(lambda: rows(store.silver_events.read())) < num_users / 4
