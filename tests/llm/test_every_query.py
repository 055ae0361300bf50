"""Tests for behaviour shared by all corpus jobs."""

import pytest
from pyspark.sql import functions as F

from paysieve.cli import get_module_jobs, main
from paysieve.llm import queries, side_tables
from paysieve.llm.grouping import ConnectedComponents
from paysieve.llm.side_tables import SideTable
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import load

LEADING_COLUMNS = {
    "source_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    "embedding_duplicates": "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    "language_model_scores": "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
    "base_score:double,score:double",
    "token_shards": "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    "page_texts": "page_id:bigint,url:string,text:string,n_chars:bigint",
    "archived_pages": "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint",
    "personal_data_spans": "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,"
    "spans:string",
    "near_duplicate_groups": "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    "quality_verdicts": "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    "bpe_round_trips": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
}


@pytest.mark.parametrize("name", LEADING_COLUMNS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, no_rows_dir, name):
    result = getattr(queries, name)(spark, no_rows_dir)
    assert result.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[name]}")
    assert result.collect() == []


def test_cli_exposes_every_job(spark, sample_dir, output):
    assert get_module_jobs(queries).keys() == LEADING_COLUMNS.keys()
    main(["quality_verdicts", sample_dir, "--save", output], get_module_jobs(queries))
    assert spark.read.parquet(output).count() == len(load(sample_dir, "documents"))


@pytest.mark.parametrize(
    "limit, join",
    [(side_tables.BROADCAST_BYTES, "BroadcastHashJoin"), (50, "SortMergeJoin")],
)
def test_side_table_is_broadcast_only_within_size_limit(
    spark, settings_of, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(side_tables, "BROADCAST_BYTES", limit)
    side_table = SideTable(
        spark.createDataFrame([("a", 1), (None, 2)], "key string, value long")
    )
    facts = spark.createDataFrame(
        [("a", "old"), (None, "old"), ("b", "old")], "name string, value string"
    )
    with settings_of({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = side_table.attach(facts, key=F.col("name"))
        joined.explain()
        assert_same_rows(rows(joined), [("a", 1), (None, 2), ("b", None)])
    assert join in capsys.readouterr().out


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = [(n, n + 1) for n in range(40)]
    star = [(150, n) for n in range(100, 200)]
    components = ConnectedComponents(
        spark.createDataFrame([*chain, *star, (300, 300)], "src long, dst long")
    )
    nodes = [*range(41), *range(100, 200), 300, 400]
    members = {}
    for node, component_id in rows(
        components.relabel(
            spark.createDataFrame(zip(nodes, nodes), "node long, group long"), "group"
        )
    ):
        members.setdefault(component_id, set()).add(node)
    assert sorted(map(sorted, members.values())) == [
        [*range(41)],
        [*range(100, 200)],
        [300],
        [400],
    ]
