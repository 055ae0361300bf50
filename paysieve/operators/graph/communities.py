"""Community detection by parallel modularity optimization, based on the Louvain method (Blondel et al., 2008)."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.draws import is_sampled
from paysieve.operators.convergence import require_convergence
from paysieve.operators.graph.edges import (
    symmetrize_edges,
    hash_endpoints,
    get_node_names,
    relabel,
)
from paysieve.operators.joins import lookup_join
from paysieve.operators.ranking import with_row_number
from paysieve.runtime.workspace import (
    discard_materialized,
    materialize,
    materialize_bucketed,
    materialize_with_metric,
)

# Only a sample of nodes moves per iteration; otherwise neighbors would oscillate by swapping communities.
_MOVE_PROBABILITY = 0.6
# A level has converged when at most this fraction of its nodes prefers a different community.
_CONVERGENCE_THRESHOLD = 0.02
# On a large graph, modularity favors merging any two small adjacent communities (the resolution limit). A community
# therefore merges only into one that accounts for at least this fraction of its edge weight.
_MIN_MERGE_SHARE = 0.15
_EDGES_PER_BUCKET = 250_000
# A node with more than this fraction of one bucket's weight is a hub, whose links are salted across many tasks.
_HUB_SHARE = 0.25


def find_communities(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``name`` and opaque numeric ``community`` id for an undirected graph with edge ``weight``.

    Nodes first form small communities, which are then merged level by level until a level has no merges. Modularity
    penalizes joining a high-volume community, which prevents a hub from absorbing every node. Node ids are derived
    from a hash of the name, so the result does not depend on partitioning; a 64-bit hash collision would only put
    the two names in the same community.
    """
    names = materialize(get_node_names(edges)).withColumn("hash", F.xxhash64("name"))
    # Ranks break ties in the same order as the hashes, but compress much better in a shuffle.
    ranked_hashes = with_row_number(
        materialize(names.select("hash").distinct()), [F.col("hash")]
    )
    node_ids = materialize(
        ranked_hashes.select("hash", F.col("position").alias("node"))
    )
    pairs = _merge_parallel_edges(
        relabel(_merge_parallel_edges(hash_endpoints(edges)), node_ids)
    )
    levels = [_run_local_moving(pairs, node_ids, seed, min_share=0.0)]
    while _has_merges(levels[-1]):
        pairs = _merge_parallel_edges(relabel(pairs, levels[-1]))
        levels.append(_run_local_moving(pairs, node_ids, seed, _MIN_MERGE_SHARE))
    labels = levels.pop()
    for level in reversed(levels):
        labels = lookup_join(
            level.toDF("node", "group"), labels.toDF("group", "label"), "group"
        ).drop("group")
    return names.join(node_ids.join(labels, "node"), "hash").select(
        "name", F.col("label").alias("community")
    )


def _has_merges(level: DataFrame) -> bool:
    return level.select(F.count_distinct("label") < F.count("*")).first()[0]


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """Sum edge weights into one edge per pair of nodes, ignoring direction."""
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return materialize(edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight")))


def _run_local_moving(
    pairs: DataFrame, node_ids: DataFrame, seed: int, min_share: float
) -> DataFrame:
    """Move nodes from singleton communities until convergence, and return the community ``label`` of each ``node``."""
    directed_edges = symmetrize_edges(pairs)
    nodes = directed_edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    nodes, total_strength = materialize_with_metric(nodes, F.sum("strength"))
    num_buckets = max(
        pairs.sparkSession.sparkContext.defaultParallelism,
        pairs.count() // _EDGES_PER_BUCKET,
    )
    parts = F.when(
        F.col("strength") > float(total_strength) / num_buckets * _HUB_SHARE,
        num_buckets,
    ).otherwise(1)
    links = materialize_bucketed(
        _build_links(directed_edges, nodes, node_ids, parts),
        ["dst", "part"],
        num_buckets,
    )
    state = nodes.withColumn("label", F.col("node"))
    next_label = (
        F.when(F.col("may_move"), F.col("preferred"))
        .otherwise(F.col("current"))
        .alias("label")
    )
    is_unstable = (F.col("preferred") != F.col("current")).cast("int").alias("restless")
    for iteration in count():
        require_convergence("community detection", iteration)
        may_move = is_sampled(seed, f"move {iteration}", "hash", _MOVE_PROBABILITY)
        neighbor_labels = _get_neighbor_labels(
            links.withColumn("may_move", may_move), state, parts
        )
        next_state = _get_preferred_labels(
            neighbor_labels, parts > 1, total_strength, min_share
        ).select("node", "strength", next_label, is_unstable)
        previous_state, (state, unstable_fraction) = state, materialize_with_metric(
            next_state, F.avg("restless")
        )
        discard_materialized(previous_state)
        if unstable_fraction <= _CONVERGENCE_THRESHOLD:
            discard_materialized(links)
            discard_materialized(nodes)
            return state.select("node", "label")


def _build_links(
    directed_edges: DataFrame, nodes: DataFrame, node_ids: DataFrame, parts: Column
) -> DataFrame:
    """Return the directed edges between distinct nodes, each with a salt ``part`` for the join on ``dst``.

    Each node also gets a zero-weight self-loop, which makes its current community a candidate and carries its ``hash``
    and ``strength``. A hub carries its strength on all of its links.
    """
    # Safe to broadcast: there are at most four hubs per bucket.
    hubs = F.broadcast(nodes.filter(parts > 1))
    neighbor_links = (
        directed_edges.filter(F.col("src") != F.col("dst"))
        .join(
            hubs.select(F.col("node").alias("dst"), parts.alias("parts")), "dst", "left"
        )
        .join(hubs.withColumnRenamed("node", "src"), "src", "left")
        .select(
            "src",
            "dst",
            "weight",
            "strength",
            F.expr("int(coalesce(src % parts, 0))").alias("part"),
        )
    )
    self_loops = nodes.join(node_ids, "node").selectExpr(
        "node src", "node dst", "0 weight", "strength", "0 part", "hash"
    )
    return neighbor_links.unionByName(self_loops, allowMissingColumns=True)


def _get_neighbor_labels(
    links: DataFrame, state: DataFrame, parts: Column
) -> DataFrame:
    """Return the neighbor's community ``label`` and ``volume`` for each link of a ``node``, without shuffling links."""
    volumes = state.groupBy("label").agg(F.sum("strength").alias("volume"))
    members = lookup_join(
        state.select("node", "label", parts.alias("parts")), volumes, "label"
    )
    members = members.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    labeled_links = lookup_join(
        links, members, {"dst": "node", "part": "part"}
    ).withColumn("stays", F.col("src") == F.col("dst"))
    return labeled_links.select(
        F.col("src").alias("node"),
        "label",
        "volume",
        "weight",
        "strength",
        "stays",
        "may_move",
    )


def _get_preferred_labels(
    neighbor_labels: DataFrame, is_hub: Column, total_strength: float, min_share: float
) -> DataFrame:
    """Return each node's ``current`` community and the ``preferred`` one with the highest modularity gain.

    Non-hub nodes need a single shuffle. Hubs are aggregated in two, so that no task receives all of a hub's rows.
    """
    node_strength = F.max("strength").over(Window.partitionBy("node"))
    non_hub_candidates = _sum_weights_by_label(
        neighbor_labels.filter(~is_hub).repartition("node")
    ).withColumn("strength", node_strength)
    hub_candidates = _sum_weights_by_label(neighbor_labels.filter(is_hub))
    return _select_best_label(non_hub_candidates, total_strength, min_share).union(
        _select_best_label(hub_candidates, total_strength, min_share)
    )


def _sum_weights_by_label(neighbor_labels: DataFrame) -> DataFrame:
    attribute_aggs = (
        F.max(name).alias(name) for name in ("strength", "stays", "may_move")
    )
    return neighbor_labels.groupBy("node", "label", "volume").agg(
        F.sum("weight").alias("weight"), *attribute_aggs
    )


def _select_best_label(
    candidates: DataFrame, total_strength: float, min_share: float
) -> DataFrame:
    strength = F.col("strength")
    weight = F.col("weight")
    is_current = F.col("stays")
    gain = weight - strength / total_strength * (
        F.col("volume") - F.when(is_current, strength).otherwise(0)
    )
    return (
        candidates.filter(is_current | (weight >= strength * min_share))
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in ("strength", "may_move")),
            F.max(F.when(is_current, F.col("label"))).alias("current"),
            F.max_by("label", F.struct(gain, is_current, "label")).alias("preferred"),
        )
    )
