import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paysieve.llm.embeddings.dedup import RecallTooLowError, group_similar_vectors
from paysieve.llm.embeddings.graph import build_graph, find_medoids, range_search
from paysieve.llm.embeddings.shards import (
    GraphSettings,
    _search_shard,
    count_links_per_node,
)
from paysieve.llm.queries import embedding_duplicates
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import create_df, store


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_near_duplicate_vectors(seed=0):
    """Generate random vectors, pairs above and below the threshold, and a dense cluster with a third of all rows."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(1000, 64))
    perturbed = base[:400] + rng.normal(size=(400, 64)) * rng.uniform(
        0.05, 0.6, (400, 1)
    )
    dense_cluster = base[-1] + rng.normal(size=(700, 64)) * rng.uniform(
        0.05, 0.4, (700, 1)
    )
    return np.vstack([base, perturbed, dense_cluster]).astype(np.float32)


def to_embedding_rows(vectors):
    return [
        {"vec_id": n, "embedding": vector, "label": n % 3}
        for n, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize(
    "settings", [GraphSettings(), GraphSettings(shard_size=200, sample_size=500)]
)
def test_links_have_high_recall_and_no_false_positives(spark, settings):
    vectors = make_near_duplicate_vectors()
    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.9
    )
    true_links = adjacency.sum(axis=1) - 1
    true_groups = np.arange(len(vectors))
    while not np.array_equal(
        true_groups,
        min_labels := np.where(adjacency, true_groups, len(vectors)).min(axis=1),
    ):
        true_groups = min_labels

    result = group_similar_vectors(
        create_df(spark, "embeddings", to_embedding_rows(vectors)).repartition(3),
        settings=settings,
    )
    ids, links, groups, is_kept, recall = map(np.array, zip(*sorted(rows(result))))
    assert np.all(links <= true_links) and np.array_equal(
        true_groups[groups], true_groups
    )
    assert links[:999].sum() >= 0.95 * true_links[:999].sum()
    assert links.sum() >= 0.95 * true_links.sum()
    assert recall[0] == pytest.approx(links.sum() / true_links.sum(), abs=0.03)
    assert np.mean(groups == true_groups) >= 0.99 and np.array_equal(
        is_kept, groups == ids
    )


def test_invalid_vectors_have_no_links_and_duplicates_are_linked(spark, data_dir):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_vectors = [
        [1.0, 0.0],
        [1e30, 0.0],
        [1e-30, 4e-31],
        [1.0, 0.9],
        [-1.0, 0.0],
        [1.0, 0.0, 0.0],
        [2.0],
        [3.0],
    ]
    input_rows = to_embedding_rows(invalid_vectors + valid_vectors)
    store(
        data_dir,
        embeddings=[*input_rows, input_rows[16], input_rows[16] | {"vec_id": None}],
    )
    expected = [(n, 0, n, True) for n in (*range(12), 17)]
    expected += [
        (12, 2, 12, True),
        (13, 2, 12, False),
        (14, 3, 12, False),
        (15, 1, 12, False),
    ]
    expected += [
        (16, 2, 16, True),
        (16, 2, 16, True),
        (None, 2, 16, False),
        (18, 1, 18, True),
        (19, 1, 18, False),
    ]
    assert_same_rows(
        rows(embedding_duplicates(spark, data_dir).drop("recall")), expected
    )


def test_raises_when_index_recall_is_too_low(spark):
    vectors = create_df(
        spark, "embeddings", to_embedding_rows(make_near_duplicate_vectors()[:300, :16])
    ).withColumn("node", F.lit("mine"))
    with pytest.raises(RecallTooLowError):
        group_similar_vectors(
            vectors, threshold=0.3, settings=GraphSettings(overlap=1, degree=1, beam=1)
        )


def search_rare_pairs(spark, pairs, audit_size):
    """Return total ``n_links`` and reported recall for 4000 random vectors, some with a neighbour at cosine 0.905."""
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(4000, 64)))
    noise = rng.normal(size=(pairs, 64))
    noise = l2_normalize(
        noise - base[:pairs] * np.sum(noise * base[:pairs], axis=1, keepdims=True)
    )
    vectors = np.vstack(
        [base, 0.905 * base[:pairs] + math.sqrt(1 - 0.905**2) * noise]
    ).astype(np.float32)
    df = create_df(spark, "embeddings", to_embedding_rows(vectors))
    settings = GraphSettings(overlap=1, shard_size=400)
    result = group_similar_vectors(df, audit_size=audit_size, settings=settings)
    return result.select(F.sum("n_links"), F.max("recall")).first()


def test_finds_rare_pairs_and_reports_null_recall_when_audit_has_few_links(spark):
    links, recall = search_rare_pairs(spark, pairs=100, audit_size=4)
    assert 180 <= links <= 200
    assert recall is None


def test_audit_expands_to_full_table_when_sample_has_few_links(spark):
    links, recall = search_rare_pairs(spark, pairs=100, audit_size=150)
    assert recall == pytest.approx(links / 200) and recall >= 0.9


def test_recall_without_links_is_reported_only_after_full_audit(spark):
    assert search_rare_pairs(spark, pairs=0, audit_size=4) == (0, None)
    assert search_rare_pairs(spark, pairs=0, audit_size=1000) == (0, 1.0)


def test_pair_is_counted_once_whether_or_not_found_in_first_cluster(spark):
    pair = [
        {
            "node": n,
            "fingerprint": n,
            "vector": [1.0, n / 100],
            "copies": n,
            "neighbours": [3 - n],
        }
        for n in (1, 2)
    ]
    assignment = {"clusters": [4, 7], "piece": 0, "searched": 0, "asking": 0}
    shards = (
        pa.Table.from_pylist(
            [point | assignment | {"cluster": cluster} for point in pair]
        )
        for cluster in (4, 7)
    )
    first_result, second_result = (
        _search_shard(shard, 0.9, GraphSettings().beam) for shard in shards
    )
    assert second_result["root"].to_pylist() == [1, 1]
    for search_results in (
        second_result,
        pa.concat_tables([first_result, second_result]),
    ):
        assert_same_rows(
            rows(count_links_per_node(spark.createDataFrame(search_results))),
            [(1, 2), (2, 1)],
        )


def test_greedy_search_from_medoids_reaches_beyond_entry_points():
    vectors = l2_normalize(make_near_duplicate_vectors())
    points = np.vstack([vectors[:1000], vectors[1400:]])
    queries = vectors[1000:1400]
    entry_mask = np.zeros((len(queries), len(points)), bool)
    entry_mask[:, find_medoids(points)] = True
    found = range_search(
        points,
        build_graph(points, 16, 1.2),
        queries,
        entry_mask,
        0.9,
        GraphSettings().beam,
    )
    assert found[queries @ points.T >= 0.9].mean() >= 0.9
