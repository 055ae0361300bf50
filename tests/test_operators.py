"""Tests for the generic operators against brute-force results on skewed data (one key has a third of the rows)."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from paysieve.functions.time import MINUTE
from paysieve.operators import ranking, timeline
from paysieve.operators.bloom import build_bloom_filter, filter_definitely_absent
from paysieve.operators.frames import repeat_rows
from paysieve.operators.joins import lookup_join
from tests.builders import at, create_df
from tests.comparing import assert_same_rows, rows


def make_timestamped_rows(seed, count):
    """Generate (key, timestamp, row ID) rows whose timestamps often tie or differ by a microsecond."""
    rng = random.Random(seed)

    def random_timestamp():
        offset = timedelta(days=rng.choice([0, 0, 9]), minutes=5 * rng.randrange(40))
        return at("01-05") + offset + timedelta(microseconds=rng.choice([-1, 0, 0, 1]))

    def random_key():
        return rng.choice(["hot", f"k{rng.randrange(5)}", f"k{rng.randrange(60)}"])

    return [(random_key(), random_timestamp(), row_id) for row_id in range(count)]


@pytest.fixture(autouse=True)
def many_small_ranges(settings_of):
    """Disable AQE partition coalescing so that groups span partition boundaries, as they do at scale."""
    with settings_of(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        }
    ):
        yield


def test_lookup_join_uses_skew_join_with_aggregated_dimension(
    spark, settings_of, capsys
):
    ids_df = spark.range(200_000, numPartitions=8)
    skewed_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") > 1, F.col("id") % 5000
    )
    facts_df = ids_df.select(skewed_key.alias("key"), F.xxhash64("id").alias("payload"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings_of(skew_join_conf):
        joined_df = lookup_join(
            facts_df, facts_df.groupBy("key").count(), "key", "left"
        )
        result_df = joined_df.groupBy("key").agg(F.max("payload"), F.max("count"))
        assert len(result_df.collect()) == 5001
        result_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("tolerance", [5 * MINUTE, 25 * MINUTE])
def test_join_next_within_matches_earliest_target_within_tolerance(spark, tolerance):
    probes = make_timestamped_rows(1, 400)
    targets = make_timestamped_rows(2, 300)
    joined_df = timeline.join_next_within(
        create_df(spark, probes, "key string, ts timestamp, probe int"),
        create_df(spark, targets, "key string, target_ts timestamp, target int"),
        "key",
        "ts",
        "target_ts",
        tolerance,
    )

    def find_match(key, ts):
        candidates = [
            row[1:]
            for row in targets
            if row[0] == key and ts <= row[1] <= ts + tolerance
        ]
        return min(candidates, default=(None, None))

    assert_same_rows(
        rows(joined_df),
        [(key, ts, row_id, *find_match(key, ts)) for key, ts, row_id in probes],
    )


def test_join_as_of_matches_latest_state(spark):
    probes = make_timestamped_rows(3, 400)
    states = list({row[:2]: row for row in make_timestamped_rows(4, 90)}.values())
    joined_df = timeline.join_as_of(
        create_df(spark, probes, "key string, ts timestamp, probe int"),
        create_df(spark, states, "key string, state_ts timestamp, state int"),
        "key",
        "ts",
        "state_ts",
    )

    def find_match(key, ts):
        return max(
            (row[1:] for row in states if row[0] == key and row[1] <= ts),
            default=(None, None),
        )

    assert_same_rows(
        rows(joined_df),
        [(key, ts, row_id, *find_match(key, ts)) for key, ts, row_id in probes],
    )


def test_filter_close_to_previous(spark):
    sorted_rows = sorted(make_timestamped_rows(5, 400))
    result_df = timeline.filter_close_to_previous(
        create_df(spark, sorted_rows, "key string, ts timestamp, serial int"),
        ["key"],
        "ts",
        "serial",
        5 * MINUTE,
    )
    pairs = [
        (a, b)
        for a, b in zip(sorted_rows, sorted_rows[1:])
        if a[0] == b[0] and b[1] - a[1] <= 5 * MINUTE
    ]
    assert_same_rows(
        rows(result_df), [(*current, *previous[1:]) for previous, current in pairs]
    )


def test_carry_forward_fills_across_all_null_partitions(spark):
    data = [
        (key, position, 7 if (key, position) == ("a", 3) else None)
        for key in "ab"
        for position in range(300)
    ]
    sparse_df = create_df(spark, data, "key string, place int, value int")
    filled_df = ranking.carry_forward(
        sparse_df, ["key"], [F.asc("place")], "value", "carried"
    )
    assert_same_rows(
        rows(filled_df),
        [(*row, 7 if row[0] == "a" and row[1] > 3 else None) for row in data],
    )


def test_total_as_of_accumulates_across_partitions(spark):
    probes = make_timestamped_rows(6, 300)
    changes = make_timestamped_rows(7, 300)
    totals_df = timeline.total_as_of(
        create_df(spark, probes, "key string, ts timestamp, serial int"),
        create_df(spark, changes, "key string, since timestamp, change int"),
        ["key"],
        "ts",
        "total",
    )
    expected = [
        (
            *row,
            sum(delta for key, ts, delta in changes if key == row[0] and ts <= row[1]),
        )
        for row in probes
    ]
    assert_same_rows(rows(totals_df), expected)


def test_repeat_rows_handles_small_and_large_counts(spark):
    repeat_counts = [(1,), (2,), (65_536,), (65_537,), (200_000,)]
    repeated_df = repeat_rows(
        create_df(spark, repeat_counts, "times long"), F.col("times")
    )
    assert sorted(rows(repeated_df.groupBy("times").count())) == [
        row * 2 for row in repeat_counts
    ]


def test_exact_percentiles(spark):
    rng = random.Random(6)
    data = [
        (
            key,
            rng.choice(
                [None, 0.0, 5.0, 5 + rng.random() / 1e4, rng.uniform(-1e9, 1e9)]
            ),
        )
        for key, _, _ in make_timestamped_rows(6, 900)
    ]
    percentiles = {"least": 0, "median": 50, "high": 95, "greatest": 100}
    groups = defaultdict(list)
    for key, value in sorted(row for row in data if row[1] is not None):
        groups[key].append(value)
    expected = [
        (
            key,
            len(group),
            *(
                group[max(math.ceil(len(group) * p / 100), 1) - 1]
                for p in percentiles.values()
            ),
        )
        for key, group in groups.items()
    ]
    result_df = ranking.exact_percentiles(
        create_df(spark, data, "key string, value double"),
        ["key"],
        "value",
        percentiles,
    )
    assert sorted(rows(result_df)) == expected


def test_row_numbers_are_consecutive_across_partitions(spark):
    data = make_timestamped_rows(7, 900)
    order_by = [F.asc("key"), F.desc("n")]
    numbered_df = ranking.with_row_number(
        create_df(spark, data, "key string, ts timestamp, n int"), order_by
    )
    sorted_rows = sorted(data, key=lambda row: (row[0], -row[2]))
    assert_same_rows(
        rows(numbered_df),
        [(*row, position, 900) for position, row in enumerate(sorted_rows, 1)],
    )


def test_flag_first_per_group_flags_exactly_one_row_on_ties(spark):
    data = [(key, row_id % 2) for key, _, row_id in make_timestamped_rows(8, 900)]
    repartitioned_df = create_df(spark, data, "key string, value int").repartition(7)
    flagged_rows = rows(
        ranking.flag_first_per_group(
            repartitioned_df, ["key"], [F.asc("value")], "first"
        )
    )
    assert Counter(row[:2] for row in flagged_rows) == Counter(data)
    assert sorted(row[:2] for row in flagged_rows if row[2]) == sorted(
        dict(sorted(data, reverse=True)).items()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    def make_names_df(start, stop):
        return spark.range(start, stop).select(
            F.concat(F.lit("user"), "id").alias("name")
        )

    bloom_filter = build_bloom_filter(make_names_df(0, 50_000), "name")
    assert bloom_filter.count() <= 1600
    assert (
        filter_definitely_absent(make_names_df(0, 50_000), "name", bloom_filter).count()
        == 0
    )
    assert (
        filter_definitely_absent(
            make_names_df(50_000, 100_000), "name", bloom_filter
        ).count()
        > 0.997 * 50_000
    )
