"""Check the suspicious payment and account reports against hand-computed results."""

from paysieve.plans.quality.lifecycles import (
    account_deletion_conflicts,
    payment_status_transitions,
)
from paysieve.plans.quality.orphans import mangled_user_ids
from paysieve.plans.quality.suspects import (
    payments_of_closed_accounts,
    suspected_double_payments,
)
from tests.builders import event, payment, user, write_tables
from tests.comparing import assert_matches_sql, rows


def test_flags_double_payment_within_one_minute_of_matching_successful_payment(
    spark, data_dir
):
    payments = [
        payment("first", "01-12 10:00:00"),
        payment("second", "01-12 10:00:00"),
        payment("third", "01-12 10:01:00"),
        payment("too_late", "01-12 10:02:00.000001"),
        payment("declined", "01-12 10:00:10", status="failed"),
        payment("other_amount", "01-12 10:00:10", amount=11),
        payment("other_currency", "01-12 10:00:10", currency="EUR"),
        payment("way_back", "01-12 10:00:10", sender="u2", receiver="u1"),
        *[payment("one_id_twice", "01-13")] * 2,
    ]
    write_tables(
        data_dir,
        bronze_users=[user("u1"), user("u1"), user("u2")],
        bronze_transactions=payments,
    )
    result_df = suspected_double_payments(spark, data_dir)
    assert sorted(rows(result_df)) == [
        ("second", "first", "u1", 10, 0),
        ("third", "second", "u1", 10, 60),
    ]
    assert_matches_sql(result_df, suspected_double_payments, data_dir)


def test_mangled_id_is_matched_only_when_unambiguous(spark, data_dir):
    write_tables(
        data_dir,
        bronze_users=[user("ab-cd"), user("ab-cd"), user("x-y"), user("X-Y")],
        bronze_transactions=[
            payment("t1", sender="AB-CD", receiver=" abcd "),
            payment("t2", "01-12", "AB-CD", "xy"),
        ],
        bronze_app_events=[
            event("e1", user_id=" abcd "),
            event("e2", user_id="ab-cd"),
            event("e3", user_id="abc"),
        ],
    )
    result_df = mangled_user_ids(spark, data_dir)
    assert sorted(rows(result_df)) == [
        (" abcd ", "ab-cd", 0, 1, 1),
        ("AB-CD", "ab-cd", 2, 0, 0),
    ]


def test_closed_account_payment_is_reported_once_per_closed_party(spark, data_dir):
    deletion_fields = {"is_deleted": True, "deleted": "01-10"}
    users = [
        user("u1", **deletion_fields),
        user("u2"),
        user("back", **deletion_fields),
        user("back", signup="01-11"),
    ]
    payments = [
        payment("at_deletion", "01-10"),
        payment("after", "01-10 00:00:01"),
        payment("to_itself", receiver="u1"),
        payment("declined", status="failed"),
        payment("in_between", "01-10 12:00", "u2", "back"),
        payment("reopened", sender="back"),
    ]
    result_df = payments_of_closed_accounts(
        spark, write_tables(data_dir, bronze_users=users, bronze_transactions=payments)
    )
    expected = [
        ("after", "sender"),
        ("in_between", "receiver"),
        ("to_itself", "receiver"),
        ("to_itself", "sender"),
    ]
    assert sorted(rows(result_df, "transaction_id", "role")) == expected


def test_detects_all_deletion_conflict_types(spark, data_dir):
    users = [
        user("open"),
        user("deleted_at_signup", is_deleted=True, deleted="01-01"),
        user("undated", is_deleted=True),
        user("unsure", is_deleted=None, deleted="01-05"),
        user("both", signup="01-09", deleted="01-05"),
    ]
    result_df = account_deletion_conflicts(
        spark, write_tables(data_dir, bronze_users=users)
    )
    assert dict(rows(result_df, "user_id", "conflicts")) == {
        "undated": "flag_without_time",
        "unsure": "time_with_unknown_flag",
        "both": "time_with_false_flag,deleted_before_signup",
    }


def test_status_transitions_count_payments_with_versions_at_different_times(
    spark, data_dir
):
    versions = [
        *(payment(key, "01-12 10:00", status="failed") for key in ("quick", "slow")),
        payment("quick", "01-12 10:00:30"),
        payment("slow", "01-12 10:00:40", status="reversed"),
        payment("slow", "01-12 10:01:30"),
        payment("undone", "01-12"),
        payment("undone", "01-13", status="reversed"),
        *[payment("copied")] * 2,
        payment("copied", None, status="failed"),
    ]
    result_df = payment_status_transitions(
        spark, write_tables(data_dir, bronze_transactions=versions)
    )
    assert sorted(rows(result_df)) == [
        ("failed", "succeeded", 2, 60, 90),
        ("succeeded", "reversed", 1, 86400, 86400),
    ]
