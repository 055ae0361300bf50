"""Build and search the proximity graph per shard. Links are counted within each shard and never emitted as pairs."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm import arrays
from paysieve.llm.embeddings.clusters import Codebook, normalize_vectors
from paysieve.llm.embeddings.graph import (
    build_graph,
    meets_cosine_threshold,
    find_medoids,
    range_search,
)
from paysieve.llm.side_tables import SideTable
from paysieve.llm.workers import map_column, map_groups
from paysieve.runtime.workspace import materialize


class GraphSettings(NamedTuple):
    """Settings for building and searching the sharded proximity graph.

    Each vector is assigned to its ``overlap`` nearest clusters, whose centroids are fitted on ``sample_size`` vectors.
    A shard holds up to about ``shard_size`` vectors, and the target cluster size is half of that. ``degree`` and
    ``alpha`` control the pruning of a node's edges within a shard, and ``beam`` is the width of the greedy search.
    """

    overlap: int = 4
    shard_size: int = 1500
    sample_size: int = 20_000
    degree: int = 16
    alpha: float = 1.2
    beam: int = 12


def search_shards(
    points_df: DataFrame,
    codebook: Codebook,
    threshold: float,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return the ``verified`` link count and component ``root`` for each ``node`` and shard in which it has links.

    ``links`` counts only the pairs that share no lower-numbered cluster, so summing it never double-counts a pair.

    ``points_df`` holds distinct vectors with a ``node`` id, a ``fingerprint`` and their number of ``copies``. An
    oversized cluster is hash-partitioned into several shards, each of which is queried with all the cluster's vectors.
    """
    broadcast_codebook = points_df.sparkSession.sparkContext.broadcast(codebook)

    def assign_clusters(vectors: pa.Array) -> list[pa.Array]:
        nearest = broadcast_codebook.value.nearest(vectors, settings.overlap)
        return [
            arrays.to_list_array(
                np.arange(len(nearest) + 1) * nearest.shape[1], nearest.ravel()
            )
        ]

    clustered_df = materialize(
        map_column(
            points_df,
            "clusters",
            F.col("vector"),
            assign_clusters,
            "clusters array<long>",
        )
    )
    num_shards = F.ceil(F.count("*") / settings.shard_size).alias("pieces")
    shard_counts = SideTable(
        clustered_df.select(F.explode("clusters").alias("cluster"))
        .groupBy("cluster")
        .agg(num_shards)
    )

    def assign_shards(df: DataFrame) -> DataFrame:
        exploded_df = shard_counts.attach(
            df.withColumn("cluster", F.explode("clusters")), cluster=F.col("cluster")
        )
        return exploded_df.withColumns(
            {
                "length": F.size("vector"),
                "piece": F.pmod(F.hash("fingerprint"), "pieces"),
            }
        )

    build_fn = partial(_build, settings=settings)
    edges_df = map_groups(
        assign_shards(clustered_df),
        ["length", "cluster", "piece"],
        build_fn,
        "node long, neighbours array<long>",
    )
    merged_neighbours = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("neighbours")))
    )
    graph_df = clustered_df.join(
        edges_df.groupBy("node").agg(merged_neighbours.alias("neighbours")), "node"
    )

    # Links are symmetric, so each pair of shards is searched once: one is the index and the other supplies the queries.
    shard_pairs_df = assign_shards(graph_df).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    shard_pairs_df = shard_pairs_df.withColumns(
        {"searched": F.least("piece", "other"), "asking": F.greatest("piece", "other")}
    )
    search_fn = partial(_search_shard, threshold=threshold, beam=settings.beam)
    schema = "node long, links long, verified long, root long"
    return map_groups(
        shard_pairs_df, ["length", "cluster", "searched", "asking"], search_fn, schema
    )


def count_links_per_node(search_results_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`search_shards` into the total ``links`` per ``node`` across all shards.

    The sum omits any pair missed in its lowest-numbered shared cluster, so the largest per-shard ``verified`` count is
    used as a lower bound.
    """
    return search_results_df.groupBy("node").agg(
        F.greatest(F.sum("links"), F.max("verified")).alias("links")
    )


def _build(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    shard = shard.sort_by("fingerprint")
    [(_, vectors)] = normalize_vectors(shard["vector"])
    graph = build_graph(vectors.astype(np.float32), settings.degree, settings.alpha)
    is_edge = graph != np.arange(len(graph))[:, None]
    neighbours = arrays.to_list_array(
        arrays.lengths_to_offsets(is_edge.sum(axis=1)),
        shard["node"].to_numpy()[graph[is_edge]],
    )
    return pa.table({"node": shard["node"], "neighbours": neighbours})


def _search_shard(meeting: pa.Table, threshold: float, beam: int) -> pa.Table:
    meeting = meeting.sort_by("fingerprint")
    [(_, vectors)] = normalize_vectors(meeting["vector"])
    index_rows, query_rows = (
        np.flatnonzero(pc.equal(meeting["piece"], meeting[role]))
        for role in ("searched", "asking")
    )
    left = query_rows[:0]
    right = index_rows[:0]
    in_first_cluster = np.zeros(0, bool)
    if len(index_rows) and len(query_rows):
        points = vectors[index_rows].astype(np.float32)
        is_self = query_rows[:, None] == index_rows
        entry_mask = is_self.copy()
        entry_mask[:, find_medoids(points)] = True
        graph = _build_local_graph(
            meeting.select(["node", "neighbours"]).take(index_rows)
        )
        candidates = range_search(
            points,
            graph,
            vectors[query_rows].astype(np.float32),
            entry_mask,
            threshold,
            beam,
        )
        if is_self.any():
            candidates = np.triu(candidates | candidates.T, 1)
        verified = meets_cosine_threshold(
            vectors[query_rows], vectors[index_rows], candidates, threshold
        )
        rows, columns = np.nonzero(verified)
        left = query_rows[rows]
        right = index_rows[columns]
        in_first_cluster = ~_shares_earlier_cluster(
            meeting, query_rows, index_rows, verified
        )[verified]

    nodes = meeting["node"].to_numpy()
    copies = meeting["copies"].to_numpy()
    links = _count_links(copies, left[in_first_cluster], right[in_first_cluster])
    all_links = _count_links(copies, left, right)
    roots = nodes[_find_component_roots(len(nodes), left, right)]
    return pa.table(
        {"node": nodes, "links": links, "verified": all_links, "root": roots}
    ).filter(all_links > 0)


def _count_links(copies: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return, for each node, the sum of ``copies`` over all nodes linked to it."""
    directions = (left, right), (right, left)
    return sum(
        np.bincount(src, copies[dst], len(copies)) for src, dst in directions
    ).astype(np.int64)


def _build_local_graph(shard: pa.Table) -> np.ndarray:
    """Build a neighbour matrix from the merged adjacency lists, dropping edges that leave the shard."""
    offsets, targets = arrays.from_list_array(shard["neighbours"])
    target_rows = pc.index_in(targets, shard["node"]).fill_null(-1).to_numpy()
    edges = np.sort(
        (arrays.segment_ids(offsets) * len(shard) + target_rows)[target_rows >= 0]
    )
    sources = edges // len(shard)
    offsets = arrays.lengths_to_offsets(arrays.segment_sums(target_rows >= 0, offsets))
    graph = np.repeat(
        np.arange(len(shard))[:, None], np.diff(offsets).max(initial=1), axis=1
    )
    graph[sources, arrays.segment_positions(offsets)] = edges % len(shard)
    return graph


def _shares_earlier_cluster(
    meeting: pa.Table,
    query_rows: np.ndarray,
    index_rows: np.ndarray,
    link_mask: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs that also share a lower-numbered cluster, where they are counted instead."""
    clusters = arrays.from_list_array(meeting["clusters"])[1].reshape(len(meeting), -1)
    rows = np.flatnonzero(link_mask.any(axis=1))
    columns = np.flatnonzero(link_mask.any(axis=0))
    query_clusters = clusters[query_rows[rows]]
    index_clusters = clusters[index_rows[columns]]
    shares_cluster = np.zeros_like(link_mask)
    for cluster_id in np.unique(
        query_clusters[query_clusters < meeting["cluster"][0].as_py()]
    ):
        shares_cluster[
            np.ix_(
                rows[(query_clusters == cluster_id).any(axis=1)],
                columns[(index_clusters == cluster_id).any(axis=1)],
            )
        ] = True
    return shares_cluster


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return, for each node, the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
