"""Tests for persisted tables and scratch directories."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from paysieve.operators.versions import VersionPolicy
from paysieve.runtime import files
from paysieve.runtime.session import DEFAULTS, configure
from paysieve.runtime.workspace import (
    discard_materialized,
    materialize,
    scratch_folder,
    scratch_scope,
)
from paysieve.schemas import LONG, STRING, build_schema
from paysieve.sources.stored import AppendTable, MergeOnReadTable
from paysieve.sources.tables import write_routed_tables
from tests.builders import create_df
from tests.comparing import assert_same_rows, rows

SCHEMA = build_schema(key=STRING, value=LONG)
BATCH_SERIES_SCHEMA = build_schema(SCHEMA, step=LONG)


def test_append_hides_uncommitted_batch_and_is_idempotent(spark, output, stopping):
    with stopping("first"):
        AppendTable(spark, output, SCHEMA).append(
            "first", create_df(spark, [("lost", 0)], SCHEMA)
        )
    assert rows(AppendTable(spark, output, SCHEMA).read()) == []
    for value in (1, 2):
        AppendTable(spark, output, SCHEMA).append(
            "first", create_df(spark, [("a", value)], SCHEMA)
        )
    assert rows(AppendTable(spark, output, SCHEMA).read()) == [("a", 1)]


@pytest.mark.parametrize(
    ("bucketed", "compact_every"), [(False, 2), (True, 2), (False, 50)]
)
def test_merge_upserts_and_deletes_all_rows_for_key(
    spark, output, bucketed, compact_every
):
    def open_table():
        return MergeOnReadTable(spark, output, SCHEMA, ["key"], bucketed, compact_every)

    open_table().create(
        create_df(
            spark, [("a", 1), ("a", 1), ("b", 1), ("c", 1), ("d", 1), (None, 1)], SCHEMA
        )
    )
    open_table().merge(
        "one",
        create_df(spark, [("a", 2)], SCHEMA),
        replacing=create_df(spark, [("a", 0), ("b", 0)], SCHEMA),
    )
    open_table().merge_series(
        ["two", "quiet", "three"],
        create_df(
            spark,
            [("c", 3, 0), ("e", 3, 0), ("e", 4, 2), ("e", 5, 2)],
            BATCH_SERIES_SCHEMA,
        ),
        replacing=create_df(spark, [("c", 0, 2)], BATCH_SERIES_SCHEMA),
    )
    open_table().merge("four", create_df(spark, [("b", 6)], SCHEMA))
    open_table().create(create_df(spark, [("ignored", 0)], SCHEMA))

    assert open_table().labels == ["one", "two", "quiet", "three", "four"]
    assert_same_rows(
        rows(open_table().read()),
        [("a", 2), ("b", 6), ("d", 1), ("e", 4), ("e", 5), (None, 1)],
    )
    assert len(list(Path(output, "snapshots").glob("batch=*"))) == (
        2 if compact_every == 2 else 1
    )
    assert open_table().read_initial().count() == 6


def test_bucketed_snapshot_avoids_shuffle_on_merge_and_read(
    spark, output, settings_of, capsys
):
    table = MergeOnReadTable(
        spark, f"{output}/with space", SCHEMA, ["key"], bucketed=True
    )
    table.create(create_df(spark, [(f"k{n}", 1) for n in range(100)], SCHEMA))
    incoming_df = create_df(
        spark, [(f"k{n}", n % 3, 0) for n in range(100)], BATCH_SERIES_SCHEMA
    )
    with settings_of(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "13",
        }
    ):
        updates_df = VersionPolicy("key", newest=("value",)).advances(
            table.read_with_outdated(), incoming_df
        )
        table.merge_series(["one"], updates_df)
        for df in (updates_df, table.read()):
            df.explain("formatted")
            assert "Bucketed: true" in capsys.readouterr().out
        assert dict(rows(table.read())) == {f"k{n}": max(1, n % 3) for n in range(100)}


def test_add_accumulates_idempotently_and_drops_zero_totals(spark, output):
    totals = MergeOnReadTable(spark, output, SCHEMA, ["key"])
    totals.add(
        "one", create_df(spark, [("a", 1), ("a", 2), ("b", 5), ("c", 1)], SCHEMA)
    )
    for _ in range(2):
        totals.add("two", create_df(spark, [("a", 1), ("b", -5)], SCHEMA))
    assert sorted(rows(totals.read())) == [("a", 4), ("c", 1)]


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_scope_removes_only_dirs_created_within_it(spark, tmp_path):
    outer_dir = scratch_folder(spark)
    with scratch_scope(spark):
        inner_dir = scratch_folder(spark)
    files.remove_temp_folder(spark, str(tmp_path))
    assert [Path(path).exists() for path in (outer_dir, inner_dir, tmp_path)] == [
        True,
        False,
        True,
    ]


def test_discard_materialized_deletes_only_materialized_files(spark, output):
    create_df(spark, [("a", 1)], SCHEMA).write.parquet(output)
    source_df = spark.read.parquet(output)
    materialized_df = materialize(source_df)
    for df in (source_df, materialized_df):
        discard_materialized(df)
    assert [
        files.exists(spark, df.inputFiles()[0]) for df in (source_df, materialized_df)
    ] == [True, False]


def test_write_routed_tables_overwrites_all_tables_including_empty_ones(spark, output):
    is_small = F.col("value") < 5
    write_routed_tables(
        create_df(spark, [("a", 1), ("b", 9)], SCHEMA),
        output,
        small=is_small,
        large=~is_small,
    )
    dfs = write_routed_tables(
        create_df(spark, [("c", 2)], SCHEMA), output, small=is_small, large=~is_small
    )
    assert [rows(df) for df in dfs] == [[("c", 2)], []]


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session)


def test_configure_preserves_deployment_overrides(spark, settings_of):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert spark.conf.get(key) == DEFAULTS[key]
    with settings_of({key: "false"}):
        assert configure(spark).conf.get(key) == "false"
