"""Tests for key prefilters: false positives are allowed but must not affect results."""

import pytest

from paysieve.operators import cleaning, screening
from paysieve.operators.accounts import split_by_ambiguity
from paysieve.schemas import APP_EVENTS, USERS
from tests.builders import event, create_df, user
from tests.comparing import assert_same_rows, rows


@pytest.mark.parametrize("word_bits", [1, 20])
def test_key_filter_saturation_does_not_affect_results(spark, monkeypatch, word_bits):
    monkeypatch.setattr(screening, "_WORD_BITS", word_bits)
    df = create_df(spark, [(None,), *((n // 2,) for n in range(2000))], "key long")
    join_keys = [(n,) for n in range(0, 1000, 10)]
    matched_df = screening.prefiltered_semi_join(
        df, create_df(spark, [(None,), *join_keys], "key int"), "key"
    )
    assert_same_rows(rows(matched_df), join_keys * 2)

    key_filter = screening.build_key_filter(create_df(spark, join_keys, "key long"))
    splits = (
        filter_fn(df, key_filter, "key")
        for filter_fn in (screening.passing, screening.stopped)
    )
    assert_same_rows([row for split_df in splits for row in rows(split_df)], rows(df))


def test_only_facts_within_lifetime_of_unique_user_are_unambiguous(spark):
    users = [
        user("u1", "01-05", is_deleted=True, deleted="01-15"),
        user("twice"),
        user("twice"),
    ]
    unambiguous = [
        event("first", "01-05"),
        event("last", "01-15"),
        event("last", "01-15"),
    ]
    ambiguous = [
        event("early", "01-04"),
        event("late", "01-16"),
        event("undated", None),
    ]
    ambiguous += [
        event("other", user_id=user_id) for user_id in ("twice", "unknown", None)
    ]
    users_df = cleaning.clean_users(create_df(spark, users, USERS.schema))
    splits = split_by_ambiguity(
        create_df(spark, unambiguous + ambiguous, APP_EVENTS.schema),
        users_df,
        ["user_id"],
        "event_ts",
    )
    for split_df, expected in zip(splits, (unambiguous, ambiguous)):
        assert_same_rows(rows(split_df), expected)
