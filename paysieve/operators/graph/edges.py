"""Edge list transformations."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.joins import lookup_join
from paysieve.runtime.workspace import materialize, materialize_with_metric


class IndexedGraph(NamedTuple):
    """A graph whose ``nodes`` map each ``name`` to a numeric ``node`` id and whose ``edges`` reference those ids."""

    nodes: DataFrame
    edges: DataFrame
    node_count: int


def index_nodes(edges: DataFrame) -> IndexedGraph:
    """Assign each node a unique numeric id, which makes later shuffles several times smaller than with string ids.

    The ids are materialized so that task retries cannot change them.
    """
    edges = materialize(edges)
    indexed_nodes = get_node_names(edges).withColumn(
        "node", F.monotonically_increasing_id()
    )
    nodes, node_count = materialize_with_metric(indexed_nodes, F.count("*"))
    return IndexedGraph(nodes, relabel(edges, nodes), node_count)


def get_node_names(edges: DataFrame) -> DataFrame:
    """Return the distinct ``name`` of every node that appears in an edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("name")).distinct()


def hash_endpoints(edges: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their ``xxhash64`` hashes."""
    return edges.withColumns(
        {endpoint: F.xxhash64(endpoint) for endpoint in ("src", "dst")}
    )


def relabel(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge using a two-column ``mapping`` from old to new ids."""
    for endpoint in ("src", "dst"):
        edges = (
            lookup_join(edges, mapping.toDF("old", "new"), {endpoint: "old"})
            .withColumn(endpoint, F.col("new"))
            .drop("new")
        )
    return edges


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    both_directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(
        F.inline(both_directions),
        *(name for name in edges.columns if name not in ("src", "dst"))
    )
