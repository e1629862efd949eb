"""Batched build and search of a per-shard Vamana graph index (Subramanya et al., 2019).

A graph is stored as a matrix in which each row lists a node's out-neighbours, padded with -1.
"""

from dataclasses import dataclass

import numpy as np

from gangway.llm.arrays import concat_ranges, find_run_starts

_SEARCHES_PER_BATCH = 256
_FLOATS_PER_BATCH = 2**23
_ENTRY_POINTS = 32


@dataclass(frozen=True)
class GraphSettings:
    """Build settings. A candidate is pruned if a selected neighbour is `alpha` times closer."""

    degree: int = 40
    build_beam: int = 64
    alpha: float = 1.2


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the graph by inserting distinct vectors in order, in batches of increasing size.

    A greedy search finds each new node's candidate neighbours, which are pruned and then given
    reverse edges. Distances are computed on the inverted vectors x / |x|^2, whose neighbourhoods
    guide a maximum inner product search to the high-norm vectors that score best (Zhou et al.,
    2019). The last column links the nodes in a ring, so every node stays reachable after pruning.
    """
    num_nodes, degree = len(vectors), settings.degree
    points = _scale_to_unit_ball(vectors)
    points /= np.maximum((points**2).sum(axis=1, keepdims=True), 1e-12)
    # Augment the points so that the nearest target has the largest inner product with a query.
    queries = np.pad(points, [(0, 0), (0, 1)], constant_values=1)
    targets = np.column_stack([points, (points**2).sum(axis=1) / -2])
    graph = np.full((num_nodes, degree + degree // 2), -1, np.int32)
    start = 1
    while start < num_nodes:
        batch = np.arange(
            start, min(num_nodes, start + min(1 + start // 4, _SEARCHES_PER_BATCH))
        )
        entry_points = np.arange(min(start, _ENTRY_POINTS))
        nearest = _beam_search(
            targets, graph, queries[batch], entry_points, settings.build_beam
        )
        candidates = np.hstack(
            [nearest, np.broadcast_to(entry_points, (len(batch), len(entry_points)))]
        )
        graph[batch, :degree] = _robust_prune(points, batch, candidates, settings)
        _add_reverse_edges(points, graph, batch, settings)
        start += len(batch)
    over_degree = np.flatnonzero(graph[:, degree:].max(axis=1, initial=-1) >= 0)
    graph[over_degree, :degree] = _robust_prune(
        points, over_degree, graph[over_degree], settings
    )
    return np.column_stack(
        [graph[:, :degree], np.roll(np.arange(num_nodes, dtype=np.int32), -1)]
    )


def search_graph(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return up to `beam_width` approximate maximum inner product matches for each query.

    The vectors with the largest norms are the entry points.
    """
    points = _scale_to_unit_ball(vectors)
    entry_points = np.argsort(-(points**2).sum(axis=1), kind="stable")[:beam_width]
    directions = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
        np.float32
    )
    batches = np.array_split(directions, -(-len(queries) // _SEARCHES_PER_BATCH))
    return np.vstack(
        [
            _beam_search(points, graph, batch, entry_points, beam_width)
            for batch in batches
        ]
    )


def _scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    return (scaled / np.linalg.norm(scaled, axis=1).max()).astype(np.float32)


def _beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    width: int,
) -> np.ndarray:
    """Expand each query's best unexpanded node until its top `width` nodes are all expanded.

    Each beam entry packs the negated score, the node and an expanded flag into one integer, so an
    ascending sort puts the best entry first.
    """
    sentinel = np.iinfo(np.int64).max

    def pack_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        bits = (-scores).view(np.int32)
        return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1

    # The extra last column marks the graph's -1 padding as visited.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, entry_points] = visited[:, -1] = True
    initial = pack_entries(queries @ points[entry_points].T, entry_points)
    beams = np.sort(
        np.hstack([initial, np.full((len(queries), width), sentinel)]), axis=1
    )[:, :width]
    while True:
        is_unexpanded = beams & 1 == 0
        active = np.flatnonzero(is_unexpanded.any(axis=1))
        if not len(active):
            return np.where(beams == sentinel, -1, (beams & 0xFFFFFFFF) >> 1)
        best = is_unexpanded.argmax(axis=1)[active]
        neighbours = graph[(beams[active, best] & 0xFFFFFFFF) >> 1]
        beams[active, best] |= 1

        row, column = np.nonzero(~visited[active[:, None], neighbours])
        query_ids, nodes = active[row], neighbours[row, column]
        visited[query_ids, nodes] = True
        scores = np.einsum(
            "ij,ij->i", queries.take(query_ids, axis=0), points.take(nodes, axis=0)
        )
        candidates = np.full(neighbours.shape, sentinel)
        candidates[row, column] = pack_entries(scores, nodes)
        beams[active] = np.sort(np.hstack([beams[active], candidates]), axis=1)[
            :, :width
        ]


def _robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours from its candidates using RobustPrune.

    Each step selects the nearest candidate and drops those much closer to it than to the node. A
    strict pass (alpha = 1) runs first, so that a dense cluster cannot use up all of its members'
    edges. A relaxed pass then fills the remaining slots.
    """
    selected = np.full((len(nodes), settings.degree), -1, np.int32)
    width = candidates.shape[1]
    batch_size = max(1, _FLOATS_PER_BATCH // (width * (2 * width + points.shape[1])))
    for start in range(0, len(nodes), batch_size):
        batch = nodes[start : start + batch_size]
        pool = candidates[start : start + batch_size]
        # Use offsets from the node to preserve precision when points nearly coincide.
        offsets = points[pool] - points[batch, None]
        distances = (offsets**2).sum(axis=2)
        pairwise = (
            distances[:, :, None]
            + distances[:, None]
            - 2 * offsets @ offsets.swapaxes(1, 2)
        )
        is_available = (pool >= 0) & (pool != batch[:, None])
        dist_to_selected = np.full(pool.shape, np.inf, np.float32)
        degrees = np.zeros(len(batch), np.int64)
        for factor in (1.0, settings.alpha**2):
            while True:
                is_eligible = is_available & (factor * dist_to_selected > distances)
                rows = np.flatnonzero(
                    is_eligible.any(axis=1) & (degrees < settings.degree)
                )
                if not len(rows):
                    break
                nearest = np.where(is_eligible, distances, np.inf).argmin(axis=1)[rows]
                selected[start + rows, degrees[rows]] = pool[rows, nearest]
                degrees[rows] += 1
                is_available[rows] &= pool[rows] != pool[rows, nearest, None]
                dist_to_selected[rows] = np.minimum(
                    dist_to_selected[rows], pairwise[rows, nearest]
                )
    return selected


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Add the reverse of each new edge in place, and prune nodes that exceed the row capacity."""
    rows, columns = np.nonzero(graph[new_nodes] >= 0)
    targets = graph[new_nodes[rows], columns]
    order = np.argsort(targets, kind="stable")
    run_starts = find_run_starts(targets[order])
    nodes = targets[order][run_starts]
    num_added = np.diff(run_starts, append=len(order))

    capacity = graph.shape[1]
    degrees = (graph[nodes] >= 0).sum(axis=1)
    extended = np.hstack(
        [graph[nodes], np.full((len(nodes), num_added.max()), -1, np.int32)]
    )
    extended[
        np.repeat(np.arange(len(nodes)), num_added), concat_ranges(degrees, num_added)
    ] = new_nodes[rows][order]
    graph[nodes] = extended[:, :capacity]
    over_capacity = degrees + num_added > capacity
    graph[nodes[over_capacity]] = -1
    graph[nodes[over_capacity], : settings.degree] = _robust_prune(
        points, nodes[over_capacity], extended[over_capacity], settings
    )
