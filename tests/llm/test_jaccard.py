import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.llm import side_tables
from paysieve.llm.jaccard import search, shingles
from paysieve.llm.jaccard.join import JaccardJoin
from paysieve.llm.jaccard.rtree import CountTree
from paysieve.llm.queries import near_duplicate_groups
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    create_df,
    split_lowercase_words,
    prose,
)


def make_near_duplicate_documents():
    """Build clusters near the threshold, a transitive chain, a shared passage, exact duplicates and edge cases."""
    rng = random.Random(0)
    shared_passage = prose("passage", 60)
    chain_words = prose("ribbon", 400).split()
    texts = [
        replace_words(prose(cluster, 100), seed, rng.randint(0, 5))
        for cluster in range(3)
        for seed in range(50)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{shared_passage} {prose(seed, rng.randint(1, 30))}"
        for seed in range(100, 180)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 40))) for _ in range(60)]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f g x y",
        "Copy  ME",
        *["copy me"] * 40,
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    docs = documents(texts)
    return [
        *docs,
        *docs[:20],
        docs[1] | {"text": prose("same id")},
        docs[2] | {"doc_id": None},
    ]


def brute_force_clusters(docs, width, percent):
    """Compare all pairs and return each row's shingle count, cluster (a set of row indices) and link count."""
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_lowercase_words(row["text"]) for row in docs)
    ]
    clusters = [{index} for index in range(len(docs))]
    link_counts = [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b]):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    return [len(shingle_set) for shingle_set in shingle_sets], clusters, link_counts


def first_id(docs, cluster):
    return min(
        (
            docs[member]["doc_id"]
            for member in cluster
            if docs[member]["doc_id"] is not None
        ),
        default=None,
    )


def test_near_duplicate_groups_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, corpus_dir), near_duplicate_groups, corpus_dir
    )


@pytest.mark.parametrize(
    "width, percent, tiny_limits", [(5, 75, False), (5, 75, True), (3, 90, True)]
)
def test_clusters_link_counts_and_deduplicated_rows_match_brute_force(
    spark, monkeypatch, width, percent, tiny_limits
):
    if tiny_limits:
        monkeypatch.setattr(shingles, "_BUCKET_BYTES", 20_000)
        monkeypatch.setattr(shingles, "_SAMPLE_BYTES", 15_000)
        monkeypatch.setattr(search, "_PART_KEYS", 2000)
        monkeypatch.setattr(side_tables, "BROADCAST_BYTES", 0)
    docs = make_near_duplicate_documents()
    shingle_counts, clusters, link_counts = brute_force_clusters(docs, width, percent)
    conflicting_df = (
        create_df(spark, "documents", docs)
        .repartition(3)
        .withColumns({"fingerprint": F.lit(1), "row": F.lit(2)})
    )
    join = JaccardJoin(conflicting_df, width=width, percent=percent)

    expected = zip(
        (row["doc_id"] for row in docs),
        shingle_counts,
        (first_id(docs, cluster) for cluster in clusters),
        link_counts,
    )
    assert_same_rows(rows(join.documents(count_links=True)), list(expected))
    expected_deduplicated = [
        (first_id(docs, cluster), 1, 2) for cluster in set(map(frozenset, clusters))
    ]
    assert_same_rows(
        rows(join.survivors(), "doc_id", "fingerprint", "row"), expected_deduplicated
    )


def test_count_tree_returns_all_similar_sets_and_prunes_most_others():
    rng = np.random.default_rng(0)
    originals = [rng.integers(1 << 48, size=rng.integers(20, 200)) for _ in range(40)]
    key_sets = [
        np.unique(keys[rng.random(len(keys)) < 0.9])
        for keys in originals
        for _ in range(10)
    ]
    tree = CountTree(key_sets, np.array([len(keys) for keys in key_sets]))
    for query in key_sets[::7]:
        similar = {
            i
            for i, keys in enumerate(key_sets)
            if 4 * len({*query} & {*keys}) >= 3 * len({*query, *keys})
        }
        candidates = set(tree.candidates(query, len(query), 75))
        assert similar <= candidates and len(candidates) <= 20


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        JaccardJoin(create_df(spark, "documents", []), percent=0)
