"""Route texts to the count-vector trees that may contain a match, and search those trees in tasks of bounded size.

The search functions take distinct texts with a ``node`` ID, a ``size``, sorted shared ``keys``, a number of ``copies``
and the ``cluster`` they are already known to belong to. *Members* are the texts indexed in a tree (the build side),
and *visitors* are the texts that query it (the probe side).

Routing uses prefix filtering (Xiao et al., WWW 2008): two similar texts share a key that is among the first
``index_length`` keys of the smaller text and the first ``probe_length`` keys of the larger. Sending a text only to the
trees it shares such a key with therefore misses no links.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import from_list_array
from paysieve.llm.jaccard.rtree import CountTree, is_similar
from paysieve.llm.jaccard.shingles import HASH_BITS
from paysieve.llm.side_tables import SideTable
from paysieve.llm.workers import map_groups
from paysieve.operators.joins import lookup_join
from paysieve.runtime.workspace import materialize

# Target number of keys per task, on each of the build and probe sides. Short texts count as _MIN_WEIGHT keys.
_PART_KEYS = 1 << 18
_MIN_WEIGHT = 256


def with_prefix_lengths(texts: DataFrame, percent: int) -> DataFrame:
    """Add ``index_length`` and ``probe_length``. Both are 0 for a text with too few shared keys to have a match."""

    def prefix_length(numerator: int, denominator: int) -> Column:
        min_overlap = F.ceil(F.col("size") * numerator / denominator)
        return (
            F.when(
                F.col("size") > 0,
                F.greatest(F.size("keys") - min_overlap + 1, F.lit(0)),
            )
            .otherwise(0)
            .cast("int")
        )

    return texts.withColumns(
        {
            "index_length": prefix_length(2 * percent, 100 + percent),
            "probe_length": prefix_length(percent, 100),
        }
    )


def find_leader_links(texts: DataFrame, percent: int) -> DataFrame:
    """Link most near-duplicates cheaply by comparing each text with a single leader.

    A key's leader is the text in which it has the earliest relative position, which tends to be the original of a
    group of near-duplicates.
    """
    leader_priority = F.struct(F.col("remaining") / F.col("size"), "node")
    leaders = (
        _prefix_postings(texts, "index_length")
        .groupBy("key")
        .agg(F.max_by("node", leader_priority).alias("tree"))
    )
    key_matches = lookup_join(
        _prefix_postings(texts, "probe_length"),
        leaders,
        "key",
        where=F.col("tree") != F.col("node"),
    )
    probes = key_matches.groupBy("node", "weight").agg(F.mode("tree").alias("tree"))
    members = texts.select("node", _text_weight(), F.col("node").alias("tree"))
    return _search_trees(
        texts,
        members,
        probes,
        partial(_build_spanning_forest, percent=percent),
        "src long, dst long",
    )


def find_inter_cluster_links(texts: DataFrame, percent: int) -> DataFrame:
    """Return enough links to connect any two clusters that have a similar pair of texts between them.

    Clusters whose index prefixes extend into the same passage share a tree. A text skips keys indexed only by its own
    cluster, so a large group of near-duplicates adds no work once it is connected.
    """
    indexed = texts.filter("index_length > 0")
    rarity = F.shiftright(F.element_at("keys", F.col("index_length")), HASH_BITS)
    passage_key = F.filter(
        F.slice("keys", 1, "index_length"),
        lambda key: F.shiftright(key, HASH_BITS) == rarity,
    )[0]
    cluster_trees = SideTable(
        indexed.groupBy("cluster").agg(F.max(passage_key).alias("tree"))
    )
    members = cluster_trees.attach(indexed, cluster=F.col("cluster"))
    inverted_index = (
        _prefix_postings(members, "index_length")
        .groupBy("key", "tree")
        .agg(
            F.when(F.min("cluster") == F.max("cluster"), F.min("cluster")).alias(
                "only_cluster"
            ),
            F.min("size").alias("smallest"),
            F.max("remaining").alias("most_remaining"),
        )
    )
    size, min_size = F.col("size"), F.col("smallest")
    may_match = (min_size <= size) & is_similar(
        F.least("remaining", "most_remaining"), size, min_size, percent
    )
    should_probe = may_match & ~F.col("cluster").eqNullSafe(F.col("only_cluster"))
    key_matches = lookup_join(
        _prefix_postings(texts, "probe_length"),
        inverted_index,
        "key",
        where=should_probe,
    )
    probes = key_matches.select("node", "weight", "tree").distinct()
    assignments = members.select("node", _text_weight(), "tree")
    return _search_trees(
        texts,
        assignments,
        probes,
        partial(_build_spanning_forest, percent=percent),
        "src long, dst long",
    )


def count_intra_cluster_links(texts: DataFrame, percent: int) -> DataFrame:
    """Return ``partners`` per ``node``: the total ``copies`` of the other similar texts in its cluster."""
    assignments = texts.select("node", _text_weight(), F.col("cluster").alias("tree"))
    partial_counts = _search_trees(
        texts,
        assignments,
        assignments,
        partial(_count, percent=percent),
        "node long, partners long",
    )
    return partial_counts.groupBy("node").agg(F.sum("partners").alias("partners"))


def _text_weight() -> Column:
    return F.greatest(F.size("keys"), F.lit(_MIN_WEIGHT)).alias("weight")


def _prefix_postings(texts: DataFrame, length: str) -> DataFrame:
    """Explode each text's prefix into one row per ``key``. ``remaining`` counts that key and all later keys."""
    prefixes = texts.select(
        "*", _text_weight(), F.size("keys").alias("shared")
    ).withColumn("keys", F.slice("keys", 1, length))
    postings = prefixes.select("*", F.posexplode("keys").alias("place", "key")).drop(
        "keys"
    )
    return postings.withColumn("remaining", F.col("shared") - F.col("place"))


def _search_trees(
    texts: DataFrame,
    members: DataFrame,
    probes: DataFrame,
    search_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``search_fn`` on each ``tree`` and its probes. Large sides are split, with one task per pair of partitions."""
    indexed = F.col("indexed")
    weight = F.col("weight")
    combined = members.withColumn("indexed", F.lit(True)).unionByName(
        probes.withColumn("indexed", F.lit(False))
    )
    assignments = materialize(combined)
    partition_counts = assignments.groupBy("tree").agg(
        F.ceil(F.sum(F.when(indexed, weight)) / _PART_KEYS).alias("member_parts"),
        F.ceil(F.sum(F.when(~indexed, weight)) / _PART_KEYS).alias("visitor_parts"),
    )
    routed = SideTable(
        lookup_join(assignments, partition_counts.dropna(), "tree")
    ).attach(texts, "inner", node=F.col("node"))
    for side, is_on_side in (("member", indexed), ("visitor", ~indexed)):
        num_parts = F.col(f"{side}_parts")
        part_ids = F.when(
            is_on_side, F.array(F.pmod(F.xxhash64("node"), num_parts))
        ).otherwise(F.sequence(F.lit(0), num_parts - 1))
        routed = routed.withColumn(f"{side}_part", F.explode(part_ids))
    group_keys = ["tree", "member_part", "visitor_part"]
    return map_groups(
        routed.select(
            *group_keys, "indexed", "node", "cluster", "copies", "size", "keys"
        ),
        group_keys,
        search_fn,
        schema,
    )


class _SearchPartition:
    """The texts of one search task, split into members to index and visitors that probe the index."""

    def __init__(self, rows: pa.Table, percent: int) -> None:
        offsets, keys = from_list_array(rows["keys"])
        indexed = rows["indexed"].to_numpy()
        self._keys = np.split(keys, offsets[1:-1])
        self._sizes = rows["size"].to_numpy()
        self._percent = percent
        self._members = np.flatnonzero(indexed)
        self._visitors = np.flatnonzero(~indexed)

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe's row index with the row indices of the members that the overlap bound does not prune."""
        if len(self._members):
            tree = CountTree(
                [self._keys[member] for member in self._members],
                self._sizes[self._members],
            )
            for row in self._visitors:
                yield row, self._members[
                    tree.candidates(self._keys[row], self._sizes[row], self._percent)
                ]

    def verify(self, row: int, other: int) -> bool:
        """Return whether two rows meet the similarity threshold, using their exact overlap."""
        keys = self._keys[row]
        other_keys = self._keys[other]
        overlap = np.count_nonzero(
            keys.take(keys.searchsorted(other_keys), mode="clip") == other_keys
        )
        return is_similar(overlap, self._sizes[row], self._sizes[other], self._percent)


def _build_spanning_forest(rows: pa.Table, percent: int) -> pa.Table:
    """Return a spanning forest of the links between clusters, skipping verification of already connected pairs."""
    # Sort so that a retried task builds the same forest: downstream tasks may have read part of the first attempt.
    rows = rows.sort_by("node")
    partition = _SearchPartition(rows, percent)
    clusters = rows["cluster"].to_numpy()
    components, links = clusters.copy(), []
    for probe, candidates in partition.candidates():
        for member in candidates[components[candidates] != components[probe]]:
            if components[member] != components[probe] and partition.verify(
                probe, member
            ):
                components[components == components[probe]] = components[member]
                links.append((clusters[probe], clusters[member]))
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["src", "dst"])


def _count(rows: pa.Table, percent: int) -> pa.Table:
    partition = _SearchPartition(rows, percent)
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    match_counts = np.zeros(len(rows), np.int64)
    for probe, candidates in partition.candidates():
        others = candidates[nodes[candidates] != nodes[probe]]
        match_counts[probe] = sum(
            copies[member] for member in others if partition.verify(probe, member)
        )
    return pa.table({"node": nodes, "partners": match_counts}).filter(match_counts > 0)
