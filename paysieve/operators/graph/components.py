"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.graph.edges import symmetrize_edges, index_nodes, relabel
from paysieve.operators.joins import lookup_join
from paysieve.runtime.workspace import materialize, materialize_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's ``name``, its ``component`` (identified by its smallest name) and the component's ``size``.

    Each iteration maps every node to the smallest hash among itself and its neighbors. This shrinks any graph by a
    constant factor, so even a long chain needs only a logarithmic number of progressively cheaper iterations.
    ``xxhash64`` is a bijection on 64-bit integers, so the hash can serve as the id of the merged node.
    """
    graph = index_nodes(edges)
    remaining_edges, edge_count = materialize_with_metric(graph.edges, F.count("*"))
    merge_mappings = []
    while edge_count:
        min_hash = F.min(F.least(F.xxhash64("src"), F.xxhash64("dst")))
        merge_mappings.append(
            symmetrize_edges(remaining_edges)
            .groupBy(F.col("src").alias("node"))
            .agg(min_hash.alias("group"))
        )
        remaining_edges, edge_count = materialize_with_metric(
            _contract_edges(remaining_edges, merge_mappings[-1]), F.count("*")
        )

    members = materialize(
        _apply_merges(graph.nodes.withColumnRenamed("node", "group"), merge_mappings)
    )
    components = members.groupBy("group").agg(
        F.min("name").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(members, components, "group").drop("group")


def _contract_edges(edges: DataFrame, merge_mapping: DataFrame) -> DataFrame:
    """Relabel endpoints with their groups, then drop self-loops and duplicate edges."""
    canonical_edges = relabel(edges, merge_mapping).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return canonical_edges.filter(F.col("src") != F.col("dst")).distinct()


def _apply_merges(df: DataFrame, merge_mappings: list[DataFrame]) -> DataFrame:
    """Replace ``group`` with its final id after all ``merge_mappings``, joining the later, smaller mappings first."""
    if not merge_mappings:
        return df
    # A fully contracted component leaves the graph. Rehash its id once per remaining iteration so that it cannot
    # collide with the ids of the groups still in the graph.
    rehashed_group = F.col("group")
    for _ in merge_mappings:
        rehashed_group = F.xxhash64(rehashed_group)
    final_mapping = _apply_merges(merge_mappings[0], merge_mappings[1:]).select(
        F.col("node").alias("start"), F.col("group").alias("end")
    )
    joined_df = lookup_join(df, final_mapping, {"group": "start"}, "left")
    return joined_df.withColumn("group", F.coalesce("end", rehashed_group)).drop("end")
