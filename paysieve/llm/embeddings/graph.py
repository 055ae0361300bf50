"""A flat proximity graph over one shard of unit vectors (based on Subramanya et al., "DiskANN", 2019).

A graph is stored as a matrix with one row of neighbour indices per node. Rows are padded with the node's own index.
"""

import numpy as np

_RANDOM_CANDIDATES = 16
_NUM_MEDOIDS = 8
# Also expand through nodes just below the threshold, since they may be the only path to some nodes above it.
_RANGE_MARGIN = 0.05
_MAX_GATHER_FLOATS = 1 << 22


def build_graph(points: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Select up to ``degree`` neighbours per node by robust pruning of its nearest nodes and a few random ones.

    Each step selects the nearest remaining candidate and prunes every candidate that is ``alpha`` times closer to it
    than to the node. The resulting edges point in different directions, which lets a greedy search make progress.
    """
    nodes = np.arange(len(points))[:, None]
    distances = np.maximum(2 - 2 * points @ points.T, 0)
    nearest_nodes = np.argpartition(
        distances, min(2 * degree, len(points) - 1), axis=1
    )[:, : 2 * degree + 1]
    random_nodes = np.random.default_rng(0).integers(
        len(points), size=(len(points), _RANDOM_CANDIDATES)
    )
    candidates = np.hstack([nearest_nodes, random_nodes])
    candidate_dists = np.where(
        candidates == nodes, np.inf, distances[nodes, candidates]
    )
    graph = np.empty((len(points), degree), np.int64)
    for slot in range(degree):
        best = candidate_dists.argmin(axis=1, keepdims=True)
        selected = np.where(
            np.isfinite(candidate_dists[nodes, best]), candidates[nodes, best], nodes
        )
        graph[:, slot : slot + 1] = selected
        candidate_dists[
            (candidates == selected)
            | (alpha**2 * distances[selected, candidates] <= candidate_dists)
        ] = np.inf
    return graph


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the medoids of a few well-separated regions, so that one dense region cannot trap every search."""
    seeds = []
    max_similarity = points @ points.mean(axis=0)
    for _ in range(_NUM_MEDOIDS):
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[seeds[-1]])
    regions = (points @ points[seeds].T).argmax(axis=1)
    centroids = np.stack(
        [points[regions == region].sum(axis=0) for region in np.unique(regions)]
    )
    return np.unique((centroids @ points.T).argmax(axis=1))


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_mask: np.ndarray,
    threshold: float,
    beam: int,
) -> np.ndarray:
    """Return a query-by-node mask of the nodes found with a cosine similarity near or above ``threshold``.

    A greedy beam search runs from the entry points in ``entry_mask`` to the query's neighbourhood. The search then
    expands along edges in both directions until it finds no new nodes in range, so the number of results is not capped.
    """
    radius = threshold - _RANGE_MARGIN
    chunk_size = max(1, _MAX_GATHER_FLOATS // (graph.shape[1] * points.shape[1]))
    chunks = [
        slice(start, start + chunk_size) for start in range(0, len(queries), chunk_size)
    ]
    scores = np.vstack(
        [
            _beam_search(points, graph, queries[chunk], entry_mask[chunk], beam)
            for chunk in chunks
        ]
    )
    visited = np.isfinite(scores)
    in_range = scores >= radius

    adjacency = np.zeros((len(points), len(points)), bool)
    adjacency[np.arange(len(points))[:, None], graph] = True
    adjacency |= adjacency.T
    active = np.flatnonzero(in_range.any(axis=1))
    frontier = in_range[active]
    while len(active):
        unvisited = _expand_frontier(frontier, adjacency) & ~visited[active]
        visited[active] |= unvisited
        frontier = meets_cosine_threshold(queries[active], points, unvisited, radius)
        in_range[active] |= frontier
        has_frontier = frontier.any(axis=1)
        active = active[has_frontier]
        frontier = frontier[has_frontier]
    return in_range


def meets_cosine_threshold(
    queries: np.ndarray, points: np.ndarray, pair_mask: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the pairs in ``pair_mask`` whose cosine similarity is at least ``threshold``.

    Queries with many pairs are scored in a single matrix multiplication.
    """
    matches = np.zeros_like(pair_mask)
    is_dense = np.count_nonzero(pair_mask, axis=1) * 16 > len(points)
    matches[is_dense] = pair_mask[is_dense] & (
        queries[is_dense] @ points.T >= threshold
    )
    rows, columns = np.nonzero(pair_mask & ~is_dense[:, None])
    chunk_size = max(1, _MAX_GATHER_FLOATS // points.shape[1])
    for start in range(0, len(rows), chunk_size):
        pairs = rows[start : start + chunk_size], columns[start : start + chunk_size]
        matches[pairs] = (
            np.einsum("ij,ij->i", queries[pairs[0]], points[pairs[1]]) >= threshold
        )
    return matches


def _expand_frontier(frontier: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return, for each row, a mask of the nodes adjacent to any node in its frontier."""
    neighbours = adjacency[frontier.argmax(axis=1)]
    has_multiple = np.count_nonzero(frontier, axis=1) > 1
    in_frontier = frontier[has_multiple].any(axis=0)
    neighbours[has_multiple] = (
        frontier[has_multiple][:, in_frontier].astype(np.float32)
        @ adjacency[in_frontier].astype(np.float32)
        > 0
    )
    return neighbours


def _beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_mask: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a best-first search per query and return the cosine similarity of each visited node, ``-inf`` elsewhere."""
    scores = np.full(entry_mask.shape, -np.inf, np.float32)
    active = np.arange(len(queries))
    candidates = np.argsort(~entry_mask, axis=1, kind="stable")[
        :, : entry_mask.sum(axis=1).max()
    ]
    is_valid = np.take_along_axis(entry_mask, candidates, 1)
    beam_nodes, beam_scores, pending = candidates[:, :0], scores[:, :0], is_valid[:, :0]
    while len(active):
        rows, slots = np.nonzero(is_valid)
        candidate_scores = np.full(candidates.shape, -np.inf, np.float32)
        candidate_scores[rows, slots] = np.einsum(
            "ij,ij->i", queries[active[rows]], points[candidates[rows, slots]]
        )
        scores[active[rows], candidates[rows, slots]] = candidate_scores[rows, slots]

        pool = [
            np.hstack(pair)
            for pair in (
                (beam_nodes, candidates),
                (beam_scores, candidate_scores),
                (pending, is_valid),
            )
        ]
        order = np.argsort(-pool[1], axis=1)[:, :beam]
        beam_nodes, beam_scores, pending = (
            np.take_along_axis(array, order, 1) for array in pool
        )
        has_pending = pending.any(axis=1)
        active, beam_nodes, beam_scores, pending = (
            array[has_pending] for array in (active, beam_nodes, beam_scores, pending)
        )

        to_expand = np.arange(len(active)), pending.argmax(axis=1)
        pending[to_expand] = False
        candidates = graph[beam_nodes[to_expand]]
        is_valid = np.isneginf(scores[active[:, None], candidates])
    return scores
