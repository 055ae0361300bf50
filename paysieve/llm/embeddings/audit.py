"""Recall estimation for approximate search, using brute-force ground truth for a sample of vectors."""

import math
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.embeddings.clusters import normalize_vectors
from paysieve.llm.embeddings.shards import count_links_per_node
from paysieve.llm.side_tables import SideTable
from paysieve.llm.workers import Batches, map_batches
from paysieve.runtime.workspace import materialize_with_metric

_MIN_LINKED_POINTS = 300
# If links are too rare to reach that minimum, stop after this many blocks or this fraction of all blocks, whichever
# is larger.
_SOFT_MAX_BLOCKS = 32
_SOFT_MAX_SHARE = 0.01
_BLOCKS_PER_PASS = 8
_COMPARISON_BATCH_ROWS = 1024
# Z-score for a one-sided 99% confidence bound.
_Z_SCORE = 2.326


class RecallAudit:
    """Ground-truth link counts for a sample of ``count`` points, drawn by hash in blocks of about ``block_size``.

    Blocks are added until the sample has enough points with links, counted in ``linked``. The audit is ``complete`` if
    it covers every block.
    """

    def __init__(
        self, points_df: DataFrame, count: int, threshold: float, block_size: int
    ) -> None:
        num_blocks = max(1, math.ceil(count / block_size))
        max_blocks = min(
            num_blocks, max(_SOFT_MAX_BLOCKS, math.ceil(_SOFT_MAX_SHARE * num_blocks))
        )
        block_id = F.pmod(F.xxhash64(F.lit("audit"), "fingerprint"), F.lit(num_blocks))
        truth_dfs, blocks_done, self.linked = [], 0, 0
        while blocks_done < max_blocks and self.linked < _MIN_LINKED_POINTS:
            end_block = min(
                max_blocks, blocks_done + _BLOCKS_PER_PASS, max(1, 4 * blocks_done)
            )
            audited = (
                points_df.filter(block_id.between(blocks_done, end_block - 1))
                .select("node", "vector")
                .toArrow()
            )
            truth_df, num_linked = _compute_true_links(points_df, audited, threshold)
            truth_dfs.append(truth_df)
            blocks_done = end_block
            self.linked = self.linked + num_linked
        self.complete = blocks_done == num_blocks
        self._truth = SideTable(reduce(DataFrame.union, truth_dfs))

    @property
    def conclusive(self) -> bool:
        """Whether the sample is large enough for a reliable recall estimate."""
        return self.complete or self.linked >= _MIN_LINKED_POINTS

    def recall(self, matches_df: DataFrame) -> float:
        """Return the lower of micro-averaged (per-link) and macro-averaged (per-vector) recall.

        Recall is 1 if the audited sample has no true links.
        """
        link_counts_df = count_links_per_node(
            self._truth.attach(matches_df, "inner", node=F.col("node"))
        )
        found_links = F.coalesce("links", F.lit(0))
        true_links = F.col("true_links")
        recalls = F.sum(found_links) / F.sum(true_links), F.avg(
            found_links / true_links
        )
        return (
            self._truth.rows.join(link_counts_df, "node", "left")
            .select(F.round(F.least(*recalls, F.lit(1.0)), 6))
            .first()[0]
        )

    def lower_bound(self, recall: float) -> float:
        """Return the Wilson score lower bound on overall recall, treating each linked vector as one trial."""
        if self.complete:
            return recall
        margin = _Z_SCORE * math.sqrt(
            self.linked * recall * (1 - recall) + _Z_SCORE**2 / 4
        )
        return (self.linked * recall + _Z_SCORE**2 / 2 - margin) / (
            self.linked + _Z_SCORE**2
        )


def _compute_true_links(
    points_df: DataFrame, audited: pa.Table, threshold: float
) -> tuple[DataFrame, int]:
    """Return the ``true_links`` count for each audited ``node`` that has links, and the number of such nodes."""
    nodes = audited["node"].to_numpy()
    queries_by_dim = {
        queries.shape[1]: (nodes[rows], queries)
        for rows, queries in normalize_vectors(audited["vector"])
    }
    broadcast_queries = points_df.sparkSession.sparkContext.broadcast(queries_by_dim)
    count_matches = partial(
        _count_exact_matches, audited=broadcast_queries, threshold=threshold
    )
    partial_counts_df = map_batches(
        points_df.select("node", "copies", "vector"),
        count_matches,
        "node long, links long",
    )
    result = materialize_with_metric(
        partial_counts_df.groupBy("node").agg(F.sum("links").alias("true_links")),
        F.count("*"),
    )
    broadcast_queries.destroy()
    return result


def _count_exact_matches(
    batches: Batches, audited: Broadcast, threshold: float
) -> Batches:
    for chunk in (
        batch[row_slice] for batch in batches for row_slice in _batch_slices(len(batch))
    ):
        nodes = chunk["node"].to_numpy()
        copies = chunk["copies"].to_numpy()
        for rows, vectors in normalize_vectors(chunk["vector"]):
            query_nodes, queries = audited.value.get(vectors.shape[1], ((), ()))
            for query_slice in _batch_slices(len(query_nodes)):
                is_match = (queries[query_slice] @ vectors.T >= threshold) & (
                    query_nodes[query_slice, None] != nodes[rows]
                )
                has_match = is_match.any(axis=1)
                yield pa.record_batch(
                    [
                        query_nodes[query_slice][has_match],
                        is_match[has_match] @ copies[rows],
                    ],
                    ["node", "links"],
                )


def _batch_slices(num_rows: int) -> list[slice]:
    return [
        slice(start, start + _COMPARISON_BATCH_ROWS)
        for start in range(0, num_rows, _COMPARISON_BATCH_ROWS)
    ]
