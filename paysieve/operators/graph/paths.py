"""Graph distances: multi-source shortest paths and depth from the root of a tree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.frames import explode_records, union_all
from paysieve.operators.joins import lookup_join
from paysieve.runtime.workspace import (
    discard_materialized,
    materialize,
    materialize_with_metric,
)

# BFS levels between checkpoints. They run as one query and reuse a single shuffle of the edges.
_CHECKPOINT_INTERVAL = 6
# Each pointer jump halves the distance to the root, so this covers any depth that fits in an int.
_MAX_DOUBLINGS = 30


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources`` with its minimum ``hops`` and nearest ``source`` (smallest on ties).

    Runs a multi-source breadth-first search. Edges into visited nodes are pruned at each checkpoint, so no node is
    emitted twice and the long tail of the search runs on a small edge set.
    """
    # Zero-length self-loops keep visited nodes in the result until the next checkpoint.
    edge_and_self_loop = explode_records(
        [
            {"src": F.col("src"), "dst": F.col("dst"), "length": F.lit(1)},
            {"src": F.col("dst"), "dst": F.col("dst"), "length": F.lit(0)},
        ]
    )
    active_edges = edges.select(edge_and_self_loop).distinct()
    visited = [
        materialize(
            sources.select(
                "node", F.lit(0).alias("hops"), F.col("node").alias("source")
            ).distinct()
        )
    ]
    level = max_hops = 0
    while max_hops == level:
        stale_edges = active_edges
        active_edges = materialize(
            lookup_join(active_edges, visited[-1], {"dst": "node"}, "left_anti")
        )
        discard_materialized(stale_edges)
        frontier = visited[-1].filter(F.col("hops") == level)
        for _ in range(_CHECKPOINT_INTERVAL):
            frontier = _expand_frontier(frontier, active_edges)
        frontier, max_hops = materialize_with_metric(frontier, F.max("hops"))
        visited.append(frontier)
        level += _CHECKPOINT_INTERVAL
    return union_all(visited)


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to a forest of ``node`` and ``parent`` rows, where roots have a null parent.

    Uses pointer jumping, so the number of iterations is logarithmic in the tree depth.
    """
    pending_metric = F.count_if(~F.col("at_root"))
    initial_state = parents.select(
        "node",
        "parent",
        F.coalesce("parent", "node").alias("root"),
        F.col("parent").isNotNull().cast("int").alias("depth"),
        F.col("parent").isNull().alias("at_root"),
    )
    state, n_pending = materialize_with_metric(initial_state, pending_metric)
    for _ in range(_MAX_DOUBLINGS):
        if not n_pending:
            return state.drop("at_root")
        state, n_pending = materialize_with_metric(
            state.filter("at_root").unionByName(_jump_pointers(state)), pending_metric
        )
    raise ValueError("the parent links form a cycle")


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    nearest = F.min(F.struct((F.col("hops") + F.col("length")).alias("hops"), "source"))
    by_destination = lookup_join(edges, frontier, {"src": "node"}).groupBy(
        F.col("dst").alias("node")
    )
    return by_destination.agg(nearest.alias("nearest")).select("node", "nearest.*")


def _jump_pointers(state: DataFrame) -> DataFrame:
    ancestors = state.select(
        F.col("node").alias("ancestor"),
        F.struct("root", "depth", "at_root").alias("next"),
    )
    return lookup_join(
        state.filter(~F.col("at_root")), ancestors, {"root": "ancestor"}
    ).select(
        "node",
        "parent",
        "next.root",
        (F.col("depth") + F.col("next.depth")).alias("depth"),
        "next.at_root",
    )
