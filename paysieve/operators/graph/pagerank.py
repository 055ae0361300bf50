"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.money import safe_divide
from paysieve.operators.graph.edges import index_nodes
from paysieve.operators.joins import lookup_join
from paysieve.runtime.workspace import materialize, materialize_with_metric

# Iterations between checkpoints. They run as one query and reuse a single shuffle of the edges.
_CHECKPOINT_INTERVAL = 10
# Virtual node holding the total score of the dangling nodes (no outgoing edges). Real node ids are never negative.
_DANGLING_POOL_NODE = -1


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each node's ``name`` and ``score`` after a fixed number of iterations, starting from uniform scores.

    A node distributes its score in proportion to the positive ``weight`` of its edges, or uniformly if it is dangling.
    The uniform distribution is also modeled as edges, so an iteration is one join and one sum, with no driver collect.
    """
    graph = index_nodes(edges)
    initial_score = 1 / max(graph.node_count, 1)
    out_weights = graph.edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("total")
    )
    nodes, n_dangling = materialize_with_metric(
        graph.nodes.join(out_weights, "node", "left"), F.count_if(F.isnull("total"))
    )
    pool = edges.sparkSession.range(
        _DANGLING_POOL_NODE, _DANGLING_POOL_NODE + 1
    ).select("id", F.lit(n_dangling * initial_score))
    scores = nodes.select("node", F.lit(initial_score).alias("score")).union(pool)
    transitions = materialize(_build_transitions(graph.edges, nodes, scores))
    for completed in range(0, iterations, _CHECKPOINT_INTERVAL):
        for _ in range(min(_CHECKPOINT_INTERVAL, iterations - completed)):
            scores = _propagate_scores(scores, transitions, damping)
        scores = materialize(scores)
    return graph.nodes.join(scores, "node").drop("node")


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, uniform_scores: DataFrame
) -> DataFrame:
    """Build the transition matrix: the ``fraction`` of its score that ``src`` sends to ``dst``.

    Transitions from the pool node also carry the teleport probability as ``even_share``. Every transition into a
    dangling node is duplicated to the pool, which keeps the pool's score equal to the total dangling score.
    """
    normalized_edges = lookup_join(edges, nodes, {"src": "node"}).select(
        "src", "dst", safe_divide(F.col("weight"), F.col("total")).alias("fraction")
    )
    targets = F.array_compact(
        F.array("dst", F.when(F.isnull("total"), _DANGLING_POOL_NODE))
    )
    with_pool_edges = lookup_join(normalized_edges, nodes, {"dst": "node"}).select(
        "src",
        F.explode(targets).alias("dst"),
        "fraction",
        F.lit(0.0).alias("even_share"),
    )
    return with_pool_edges.union(
        uniform_scores.select(F.lit(_DANGLING_POOL_NODE), "node", "score", "score")
    )


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    contribution = F.col("score") * F.col("fraction") * damping + F.col(
        "even_share"
    ) * (1 - damping)
    by_destination = lookup_join(transitions, scores, {"src": "node"}).groupBy(
        F.col("dst").alias("node")
    )
    return by_destination.agg(F.sum(contribution).alias("score"))
