"""A k-d tree, used by the nearest-neighbour join for spatial partitioning and for searching within a task.

All distances and radii in this module are squared Euclidean distances.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 64
QUERIES_PER_CHUNK = 8_192


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute the query-to-point distance matrix. Summing squared differences preserves exact ties."""
    return sum(np.subtract.outer(a, b) ** 2 for a, b in zip(queries.T, points.T))


def _find_best_split(points: np.ndarray, least: int) -> tuple[int, float] | None:
    """Return the highest-variance axis and the threshold that splits the points most evenly along it.

    Returns None if no split on that axis leaves `least` or more points on each side.
    """
    variances = np.where(np.ptp(points, axis=0) > 0, points.var(axis=0), -1.0)
    axis = int(variances.argmax())
    values = np.sort(points[:, axis])
    candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
    candidates = candidates[(candidates >= least) & (candidates <= len(values) - least)]
    if not len(candidates):
        return None
    split_index = candidates[np.abs(candidates - len(values) / 2).argmin()]
    midpoint = values[split_index - 1] / 2 + values[split_index] / 2
    return axis, midpoint if midpoint < values[split_index] else values[split_index - 1]


@dataclass
class Cuts:
    """A binary space partition, stored as arrays indexed by node ID. A node is a leaf if its `child` is 0.

    Internal nodes route points at or below `threshold` on `axis` to node `child`, and the rest to `child + 1`.
    """

    child: np.ndarray
    axis: np.ndarray
    threshold: np.ndarray

    @classmethod
    def none(cls) -> "Cuts":
        """Create a tree with a single leaf covering the entire space."""
        return cls(np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1))

    def refined(self, subtrees: Mapping[int, "Cuts"]) -> "Cuts":
        """Return a copy with the given leaves replaced by their `subtrees`."""
        child, axis, threshold = (
            column.tolist() for column in (self.child, self.axis, self.threshold)
        )
        for leaf, subtree in sorted(subtrees.items()):
            renumbered = np.where(subtree.child > 0, subtree.child + len(child) - 1, 0)
            for column, new_values in (
                (child, renumbered),
                (axis, subtree.axis),
                (threshold, subtree.threshold),
            ):
                column[leaf] = new_values[0]
                column.extend(new_values[1:])
        return Cuts(np.array(child), np.array(axis), np.array(threshold))

    def home(self, queries: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf containing each query."""
        nodes = np.zeros(len(queries), dtype=np.int64)
        while len(active := np.flatnonzero(self.child[nodes])):
            parents = nodes[active]
            nodes[active] = self.child[parents] + (
                queries[active, self.axis[parents]] > self.threshold[parents]
            )
        return nodes

    def leaves_within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, leaf) pairs where the leaf's region is within the query's search radius."""
        query_ids = np.arange(len(queries))
        nodes = np.zeros(len(queries), dtype=np.int64)
        offsets = np.zeros_like(queries)
        matches = [(query_ids[:0], nodes[:0])]
        while len(query_ids):
            is_internal = self.child[nodes] > 0
            matches.append((query_ids[~is_internal], nodes[~is_internal]))
            query_ids = query_ids[is_internal]
            nodes = nodes[is_internal]
            offsets = offsets[is_internal]
            delta = queries[query_ids, self.axis[nodes]] - self.threshold[nodes]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(nodes)), self.axis[nodes]] = delta
            crosses = np.einsum("ij,ij->i", far_offsets, far_offsets) <= radii[
                query_ids
            ] * (1 + 1e-12)
            nodes = np.concatenate(
                [
                    self.child[nodes] + (delta > 0),
                    (self.child[nodes] + (delta <= 0))[crosses],
                ]
            )
            query_ids = np.concatenate([query_ids, query_ids[crosses]])
            offsets = np.concatenate([offsets, far_offsets[crosses]])
        return tuple(map(np.concatenate, zip(*matches)))


class SpaceTree(Cuts):
    """A k-d tree that splits nodes larger than `leaf_size`, provided each child gets `least` or more points.

    A node's point indices are `order[first:end]`, and its bounding box spans `low` to `high`.
    """

    def __init__(self, points: np.ndarray, leaf_size: int, least: int = 1):
        self.points = points
        self.order = np.arange(len(points))
        unbounded = np.full(points.shape[1], np.inf)
        nodes = [(0, len(points), -unbounded, unbounded)]
        splits = []
        for first, end, low, high in nodes:
            point_ids = self.order[first:end]
            split = (
                _find_best_split(points[point_ids], least)
                if end - first > leaf_size
                else None
            )
            splits.append((len(nodes), *split) if split else (0, 0, 0.0))
            if split:
                axis, threshold = split
                is_left = points[point_ids, axis] <= threshold
                point_ids[:] = np.concatenate([point_ids[is_left], point_ids[~is_left]])
                axis_mask = np.arange(len(low)) == axis
                middle = first + int(is_left.sum())
                nodes.append((first, middle, low, np.where(axis_mask, threshold, high)))
                nodes.append((middle, end, np.where(axis_mask, threshold, low), high))
        self.first, self.end, self.low, self.high = map(np.array, zip(*nodes))
        super().__init__(*map(np.array, zip(*splits)))

    def shrink_to_points(self) -> None:
        """Shrink each bounding box to fit its points. Improves pruning, provided the tree holds all the points."""
        for node, (first, end) in enumerate(zip(self.first, self.end)):
            node_points = self.points[self.order[first:end]]
            self.low[node], self.high[node] = node_points.min(axis=0), node_points.max(
                axis=0
            )

    def sure_reach(self, queries: np.ndarray, k: int, n_tried: int) -> np.ndarray:
        """Return an upper bound on each query's k-th neighbour distance, using `n_tried` points around its leaf."""
        if len(self.points) < k:
            return np.full(len(queries), np.inf)
        width = min(max(n_tried, k), len(self.points))
        radii = np.empty(len(queries))
        for leaf, query_ids in _group_by_label(
            self.home(queries), np.arange(len(queries))
        ):
            start = min(
                max((self.first[leaf] + self.end[leaf] - width) // 2, 0),
                len(self.points) - width,
            )
            distances = squared_distances(
                queries[query_ids], self.points[self.order[start : start + width]]
            )
            radii[query_ids] = np.partition(distances, k - 1, axis=1)[:, k - 1]
        return radii

    def leaves_within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, leaf) pairs where the leaf's bounding box is within the query's search radius."""
        query_ids = np.arange(len(queries))
        nodes = np.zeros(len(queries), dtype=np.int64)
        matches = [(query_ids[:0], nodes[:0])]
        while len(query_ids):
            active_queries = queries[query_ids]
            offsets = active_queries - np.clip(
                active_queries, self.low[nodes], self.high[nodes]
            )
            in_radius = np.einsum("ij,ij->i", offsets, offsets) <= radii[query_ids] * (
                1 + 1e-12
            )
            query_ids = query_ids[in_radius]
            nodes = nodes[in_radius]
            children = self.child[nodes]
            is_internal = children > 0
            matches.append((query_ids[~is_internal], nodes[~is_internal]))
            query_ids = np.tile(query_ids[is_internal], 2)
            nodes = np.concatenate([children[is_internal], children[is_internal] + 1])
        return tuple(map(np.concatenate, zip(*matches)))


def _group_by_label(labels: np.ndarray, items: np.ndarray) -> zip:
    """Group `items` by label and return (label, items) pairs."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels, np.split(items[order], starts[1:]))


def nearest_points(
    queries: np.ndarray, points: np.ndarray, k: int, radii: np.ndarray
) -> list[np.ndarray]:
    """Find the k nearest points within each query's search radius.

    Returns arrays of query indices, distances and point indices, sorted by those keys in that order.
    """
    neighbors = [
        (np.empty(0, dtype=np.int64), np.empty(0), np.empty(0, dtype=np.int64))
    ]
    if not len(queries) or not len(points):
        return list(neighbors[0])
    tree = SpaceTree(points, LEAF_SIZE)
    tree.shrink_to_points()
    query_order = np.argsort(tree.first[tree.home(queries)])
    for chunk in np.array_split(query_order, -(-len(queries) // QUERIES_PER_CHUNK)):
        chunk_queries = queries[chunk]
        chunk_radii = np.minimum(
            radii[chunk], tree.sure_reach(chunk_queries, k, 2 * LEAF_SIZE)
        )
        matched_query_ids, leaves = tree.leaves_within(chunk_queries, chunk_radii)
        candidates = neighbors[:1]
        for leaf, query_ids in _group_by_label(leaves, matched_query_ids):
            point_ids = tree.order[tree.first[leaf] : tree.end[leaf]]
            distances = squared_distances(chunk_queries[query_ids], points[point_ids])
            rows, columns = np.nonzero(distances <= chunk_radii[query_ids, None])
            candidates.append(
                (chunk[query_ids[rows]], distances[rows, columns], point_ids[columns])
            )
        neighbors.append(_top_k_per_query(candidates, k))
    return _top_k_per_query(neighbors, k)


def _top_k_per_query(candidates: list, k: int) -> list[np.ndarray]:
    query_ids, distances, point_ids = map(np.concatenate, zip(*candidates))
    order = np.lexsort((point_ids, distances, query_ids))
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return [column[order[ranks < k]] for column in (query_ids, distances, point_ids)]
