"""Embedding deduplication by cosine similarity, using a graph index whose recall is audited on every run."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.embeddings.audit import RecallAudit
from paysieve.llm.embeddings.clusters import Codebook
from paysieve.llm.embeddings.shards import (
    GraphSettings,
    count_links_per_node,
    search_shards,
)
from paysieve.llm.grouping import ConnectedComponents
from paysieve.llm.side_tables import SideTable, releasing_shuffles
from paysieve.llm.text import fingerprint
from paysieve.operators.joins import lookup_join
from paysieve.runtime.workspace import materialize, materialize_with_metric

_MAX_ATTEMPTS = 3
_MAX_OVERLAP = 128


class RecallTooLowError(RuntimeError):
    """Raised when the index misses the recall target even after the search parameters have been increased."""


def group_similar_vectors(
    vectors_df: DataFrame,
    *,
    threshold: float = 0.9,
    min_recall: float = 0.9,
    audit_size: int = 2000,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``recall``.

    The result has one row per input row. Two rows are linked if the search finds the pair and their ``embedding``
    values have a cosine similarity of at least ``threshold`` in double precision. ``component_id`` is the smallest id
    in the connected component, and rows with that id are marked as ``kept``.

    Recall is audited by brute-force search on blocks of about ``audit_size`` distinct vectors, until a few hundred
    vectors with links have been sampled. While the lower confidence bound on recall is below ``min_recall``, the search
    is retried with double the overlap and beam width; :class:`RecallTooLowError` is raised when retries are exhausted.
    If links are too rare to estimate recall, the overlap is first increased until pairs exactly at the threshold share
    a cluster often enough. ``recall`` is null if the audit neither confirms nor contradicts ``min_recall``.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite element, are never linked. Neither
    are vectors of different dimensionality. Identical vectors are indexed once and are all linked to each other, even
    if they have the same id. Rows with a null id can be linked but are never kept. Other columns are ignored.
    """
    vector = F.col("embedding")
    fingerprint_col = F.when(
        _is_finite_nonzero(vector), fingerprint(vector.cast("string"))
    ).alias("fingerprint")
    with releasing_shuffles(vectors_df.sparkSession):
        distinct_df = (
            vectors_df.filter(_is_finite_nonzero(vector))
            .groupBy(fingerprint_col)
            .agg(
                F.first(vector).alias("vector"),
                F.count("*").alias("copies"),
                F.min("vec_id").alias("first_id"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        points_df, num_points = materialize_with_metric(distinct_df, F.count("*"))
        matches_df, recall = _search_with_recall_target(
            points_df, num_points, threshold, min_recall, audit_size, settings
        )
        components = ConnectedComponents(
            matches_df.select(F.col("node").alias("src"), F.col("root").alias("dst"))
        )
        linked_df = lookup_join(
            points_df.drop("vector"), count_links_per_node(matches_df), "node", "left"
        )
        linked_df = linked_df.withColumn(
            "n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        ).filter("n_links > 0")
        linked_df = materialize(components.relabel(linked_df, "node"))
        component_ids_df = linked_df.groupBy("node").agg(
            F.min("first_id").alias("component_id")
        )
        component_lookup = SideTable(
            lookup_join(linked_df, component_ids_df, "node").select(
                "fingerprint", "n_links", "component_id"
            )
        )

    component_id = F.coalesce("component_id", "vec_id")
    return component_lookup.attach(
        vectors_df.select("vec_id", fingerprint_col), fingerprint=F.col("fingerprint")
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
        F.lit(recall).cast("double").alias("recall"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return all_finite & F.exists(vector, lambda x: x != 0)


def _search_with_recall_target(
    points_df: DataFrame,
    num_points: int,
    threshold: float,
    min_recall: float,
    audit_size: int,
    settings: GraphSettings,
) -> tuple[DataFrame, float | None]:
    sample = _sample_vectors(points_df, num_points, settings.sample_size)
    audit = RecallAudit(points_df, num_points, threshold, audit_size)
    can_verify_recall = audit.conclusive and audit.lower_bound(1.0) >= min_recall
    if not can_verify_recall:
        settings = _tune_overlap(sample, num_points, threshold, min_recall, settings)
    for _ in range(_MAX_ATTEMPTS):
        matches_df = materialize(
            search_shards(
                points_df,
                _fit_codebook(sample, num_points, settings),
                threshold,
                settings,
            )
        )
        recall = audit.recall(matches_df)
        if audit.lower_bound(recall) >= min_recall:
            return matches_df, recall
        if not can_verify_recall and recall >= min_recall:
            return matches_df, None
        settings = settings._replace(
            overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    raise RecallTooLowError(
        f"the search found {recall:.3f} of the audited links, which shows {audit.lower_bound(recall):.3f}; "
        f"{min_recall} was asked for"
    )


def _tune_overlap(
    sample: pa.ChunkedArray,
    num_points: int,
    threshold: float,
    min_recall: float,
    settings: GraphSettings,
) -> GraphSettings:
    """Double the overlap until enough pairs at the similarity threshold share a cluster.

    More clusters split more pairs. Clustering may use half of the allowed recall loss; the rest is reserved for the
    graph search.
    """
    target_rate = (1 + min_recall) / 2
    while (
        collision_rate := _fit_codebook(sample, num_points, settings).meeting_share(
            sample, threshold, settings.overlap
        )
    ) < target_rate:
        if settings.overlap >= _MAX_OVERLAP:
            raise RecallTooLowError(
                f"{collision_rate:.3f} of the pairs at the threshold share a cluster; {target_rate} is needed"
            )
        settings = settings._replace(overlap=2 * settings.overlap)
    return settings


def _fit_codebook(
    sample: pa.ChunkedArray, num_points: int, settings: GraphSettings
) -> Codebook:
    return Codebook(
        sample, math.ceil(2 * num_points * settings.overlap / settings.shard_size)
    )


def _sample_vectors(
    points_df: DataFrame, num_points: int, sample_size: int
) -> pa.ChunkedArray:
    """Collect a hash-based sample of up to about ``sample_size`` vectors to the driver."""
    in_sample = (
        F.xxhash64(F.lit("centroids"), "fingerprint")
        % max(1, math.ceil(num_points / sample_size))
        == 0
    )
    return (
        points_df.filter(in_sample)
        .select("fingerprint", "vector")
        .toArrow()
        .sort_by("fingerprint")["vector"]
    )
