from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paysieve.llm.mixing import mix_sources, explode_copies
from paysieve.llm.queries import MIX_CONFIG, source_mix
from tests.comparing import assert_same_rows, records, rows
from tests.llm.corpora import documents, create_df, prose, split_words


def compute_water_filling_targets(source_sizes):
    """Compute per-source targets by repeatedly redistributing the excess budget of capped sources."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, 1.5 * source_sizes.total()
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2.0 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.fixture(scope="module")
def mixed(spark, corpus):
    return records(
        mix_sources(
            create_df(spark, "documents", corpus[::-1]).repartition(5), **MIX_CONFIG
        )
    )


def test_targets_match_brute_force_and_mix_is_independent_of_row_order(
    spark, corpus, corpus_dir, mixed
):
    source_sizes = Counter()
    for row in corpus:
        source_sizes[row["source"]] += len(split_words(row["text"]))
    targets = compute_water_filling_targets(source_sizes)
    result = rows(
        source_mix(spark, corpus_dir),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    )
    expected = [
        (
            r["doc_id"],
            len(split_words(r["text"])),
            source_sizes[r["source"]],
            targets[r["source"]],
        )
        for r in corpus
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert_same_rows(
        [(row[0], row[4]) for row in result],
        [(r["doc_id"], r["copies"] * r["size"]) for r in mixed],
    )


def test_samples_full_epochs_then_prefix_closest_to_target(mixed):
    by_source = defaultdict(list)
    for row in mixed:
        by_source[row["source"]].append(row)
    for source_rows in by_source.values():
        epochs, remainder = divmod(
            source_rows[0]["target"], source_rows[0]["source_size"]
        )
        for row in source_rows:
            preceding_size = sum(
                other["size"]
                for other in source_rows
                if other["sampling_key"] < row["sampling_key"]
            )
            tied_size = sum(
                other["size"]
                for other in source_rows
                if other["sampling_key"] == row["sampling_key"]
            )
            assert (
                not row["size"]
                or row["copies"]
                == epochs + (preceding_size + tied_size / 2 <= remainder)
                <= 2
            )


def test_sampling_prefers_high_quality_documents_and_excludes_unlisted_sources(spark):
    texts = [prose(seed, 10) for seed in range(600)]
    docs = (
        documents(texts)
        + documents(texts[:200], 600, source="spam")
        + documents([None, ""], 800, source="blank")
    )
    conflicting_df = create_df(spark, "documents", docs).withColumns(
        {"size": F.lit("old"), "band": F.lit("mine")}
    )
    quality = F.when(F.col("doc_id") % 2 == 0, 5.0).when(F.col("doc_id") > 10, 1.0)
    result_df = explode_copies(
        mix_sources(
            conflicting_df, {"web": 1, "blank": 1}, budget_share=0.25, quality=quality
        )
    )
    sampled_counts = Counter(
        (row["source"], row["band"], row["doc_id"] % 2) for row in records(result_df)
    )
    assert sampled_counts.total() == 200
    assert sampled_counts["web", "mine", 0] > 2.5 * sampled_counts["web", "mine", 1] > 0
    assert len(sampled_counts) == 2


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(create_df(spark, "documents", []), [1, -1])
