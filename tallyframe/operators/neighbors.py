"""Multidimensional k-nearest-neighbour join that avoids a cross join.

1. Deduplicate points: each distinct query point is searched once, and each candidate point keeps its k smallest keys.
2. Partition the space into cells, level by level. Each task splits one cell of the previous level using a sample
   of its candidates. Only the splits are collected and broadcast.
3. Hash-partition cells with too many candidates, and replicate partitions that receive many queries. This bounds
   the work per task regardless of input size.
4. Search one partition of each query's home cell (the cell containing it) to bound its k-th neighbour distance.
5. Probe only the other partitions within that distance, then merge the results.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    xxhash64,
)

from tallyframe.functions.columns import nested_literal
from tallyframe.functions.randomness import uniform
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.ordering import top_n_per_group
from tallyframe.operators.space_tree import Cuts, SpaceTree, nearest_points
from tallyframe.storage import materialize

MIN_CELL_POINTS = 500
MAX_CELL_POINTS = 25_000
MIN_CELLS = 16
MAX_CELLS = 65_536
CELLS_PER_TASK = 256
SAMPLED_POINTS_PER_CELL = 32

_SPLITS_SCHEMA = (
    "cell int, child array<bigint>, axis array<bigint>, threshold array<double>"
)
_NEIGHBORS_SCHEMA = (
    "neighbors array<struct<squared_distance: double, key: bigint, target: double>>"
)


def knn_join(
    queries: DataFrame,
    candidates: DataFrame,
    features: Sequence[str],
    k: int,
    *,
    key: str,
    target: str | None = None,
    slack: float = 0.0,
) -> DataFrame:
    """Add a `neighbors` array with each query row's k nearest candidates, or all of them if there are fewer.

    Each element is a struct of `squared_distance`, the candidate's integer `key` and its numeric `target`,
    sorted by distance and then by key. Features must be finite. The result is empty if there are no candidates.

    The search is exact unless `slack` is positive, in which case it prunes cells that could reduce a neighbour's
    distance by at most a factor of 1 + slack. This avoids much of the second shuffle for high-dimensional data.
    """
    axes = [f"_axis{i}" for i in range(len(features))]
    coords = [
        col(name).cast("double").alias(axis) for name, axis in zip(features, axes)
    ]
    target_col = (col(target) if target else lit(0)).cast("double").alias("target")
    candidate_points = candidates.select(
        *coords, col(key).cast("bigint").alias("key"), target_col
    )
    # Lead with a hash so the first sort key resolves nearly all comparisons.
    deduplicated = top_n_per_group(
        candidate_points, [xxhash64(*axes), *axes], ["key"], k
    )
    points = materialize(
        deduplicated.unionByName(
            queries.select(*coords).distinct(), allowMissingColumns=True
        )
    )
    n_candidates, n_queries = points.agg(count("key"), count_if(isnull("key"))).first()

    partitioner = _CellPartitioner(points, axes, n_candidates, n_queries, k)
    home_results = materialize(partitioner.search_homes(slack))
    resolved = home_results.filter(size("visits") == 0)
    pending = home_results.filter(size("visits") > 0)
    # Each query collects at most k neighbours from each partition it probes.
    merged = (
        pending.select(*axes, "neighbors")
        .unionByName(partitioner.search_visited(pending))
        .filter(size("neighbors") > 0)
        .groupBy(*axes)
        .agg(
            F.slice(sort_array(flatten(collect_list("neighbors"))), 1, k).alias(
                "neighbors"
            )
        )
    )
    neighbors_df = (
        resolved.filter(size("neighbors") > 0)
        .select(merged.columns)
        .unionByName(merged)
    )
    return join_lookup(
        queries.select("*", *coords), neighbors_df, axes, n_queries
    ).drop(*axes)


def knn_self_join(
    df: DataFrame, features: Sequence[str], k: int, *, key: str, slack: float = 0.0
) -> DataFrame:
    """Return each row's k nearest neighbours, excluding itself, as `key`, `rank_no`, `neighbor_key` and `distance`."""
    rows = df.select(key, *features)
    neighbors_df = knn_join(rows, rows, features, k + 1, key=key, slack=slack)
    other_neighbors = F.slice(
        F.filter("neighbors", lambda neighbor: neighbor["key"] != col(key)), 1, k
    )
    return neighbors_df.select(
        key, posexplode(other_neighbors).alias("place", "neighbor")
    ).select(
        key,
        (col("place") + 1).alias("rank_no"),
        col("neighbor.key").alias("neighbor_key"),
        sqrt("neighbor.squared_distance").alias("distance"),
    )


def _shared(df: DataFrame, splits: Cuts) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        (splits.child, splits.axis, splits.threshold)
    )


def _with_cell(df: DataFrame, axes: Sequence[str], splits: Broadcast) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell",
                pa.array(
                    Cuts(*splits.value).home(_coordinate_matrix(batch, axes)),
                    pa.int32(),
                ),
            )

    single_cell = df.withColumn("cell", lit(0))
    return (
        df.mapInArrow(assign_cells, single_cell.schema.toNullable())
        if len(splits.value[0]) > 1
        else single_cell
    )


def _build_splits(
    candidates: DataFrame, axes: list[str], n_candidates: int, n_cells: int, k: int
) -> Cuts:
    """Split the space into roughly `n_cells` cells, each with at least k candidates unless there is only one cell.

    The splits depend only on the points, so an approximate search (positive `slack`) is also deterministic.
    """
    leaf_size = max(SAMPLED_POINTS_PER_CELL, 2 * k)

    def split_cell(sample: pa.Table) -> pa.Table:
        tree = SpaceTree(
            _coordinate_matrix(sample.sort_by("_draw"), axes), leaf_size, least=k
        )
        columns = {
            "child": [tree.child],
            "axis": [tree.axis],
            "threshold": [tree.threshold],
        }
        return pa.table({"cell": sample["cell"][:1], **columns})

    splits, n_leaves = Cuts.none(), 1
    points = candidates.select(
        *axes, uniform(0, "cell sample", *axes, "key").alias("_draw")
    )
    while n_leaves < n_cells:
        n_leaves = min(n_leaves * CELLS_PER_TASK, n_cells)
        sample = _with_cell(
            points.filter(col("_draw") < n_leaves * leaf_size / n_candidates),
            axes,
            _shared(points, splits),
        )
        capped_sample = top_n_per_group(
            sample, ["cell"], ["_draw"], 2 * CELLS_PER_TASK * leaf_size
        )
        subtrees = (
            capped_sample.groupBy("cell")
            .applyInArrow(split_cell, _SPLITS_SCHEMA)
            .collect()
        )
        splits = splits.refined(
            {cell: Cuts(*map(np.array, columns)) for cell, *columns in subtrees}
        )
    return splits


class _CellPartitioner:
    """Spatially partitions `points` across tasks. Candidate points have a key; query points have a null key.

    Partition IDs are consecutive across cells: a cell's IDs run from `first_part[cell]` up to, but not including,
    `first_part[cell + 1]`.
    """

    def __init__(
        self,
        points: DataFrame,
        axes: list[str],
        n_candidates: int,
        n_queries: int,
        k: int,
    ):
        self._axes, self._k = axes, k
        self._part_points = max(
            min(max(n_candidates, n_queries) // MIN_CELLS, MAX_CELL_POINTS),
            MIN_CELL_POINTS,
            2 * k,
        )
        n_cells = min(-(-n_candidates // self._part_points), MAX_CELLS)
        splits = _build_splits(
            points.filter(isnotnull("key")), axes, n_candidates, n_cells, k
        )
        self._cuts = _shared(points, splits)
        assigned_df = materialize(_with_cell(points, axes, self._cuts))
        cell_counts = (
            assigned_df.groupBy("cell")
            .agg(count("key"), count_if(isnull("key")))
            .collect()
        )

        n_parts = np.zeros(len(splits.child), np.int64)
        query_counts = np.zeros(len(splits.child))
        for cell, n_cell_candidates, n_cell_queries in cell_counts:
            n_parts[cell] = n_cell_candidates // (2 * self._part_points) + 1
            query_counts[cell] = n_cell_queries / n_parts[cell]
        self._first_part = np.concatenate([[0], np.cumsum(n_parts)])
        self._home_demand = dict(enumerate(np.repeat(query_counts, n_parts)))
        part_id = _array_lookup(self._first_part, "cell") + pmod(
            xxhash64(*axes, "key"), _array_lookup(n_parts, "cell")
        )
        assigned_df = assigned_df.withColumn("part", part_id.cast("int"))
        self._queries = assigned_df.filter(isnull("key")).select(*axes, "part")
        self._candidates = assigned_df.filter(isnotnull("key")).toDF(
            *assigned_df.columns
        )

    def search_homes(self, slack: float) -> DataFrame:
        """Search each query's home partition.

        Returns its `neighbors`, the squared search radius (`reach`) and the partitions to probe next (`visits`).
        """
        splits = self._cuts
        first_part = self._first_part
        axes = self._axes
        k = self._k

        def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return _search_home_cell(
                queries, candidates, Cuts(*splits.value), first_part, axes, k, slack
            )

        return self._meet(
            self._queries,
            self._home_demand,
            search,
            f"{_NEIGHBORS_SCHEMA}, reach double, visits array<int>",
        )

    def search_visited(self, pending_queries: DataFrame) -> DataFrame:
        """Return the neighbours within each query's search radius, with one row per probed partition."""
        axes, k = self._axes, self._k

        def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            neighbors = _search(
                _coordinate_matrix(queries, axes),
                candidates,
                axes,
                k,
                np.asarray(queries["reach"]),
            )
            return queries.select(axes).append_column("neighbors", neighbors)

        probes = pending_queries.select(*axes, "reach", explode("visits").alias("part"))
        return self._meet(
            probes,
            dict(probes.groupBy("part").count().collect()),
            search,
            _NEIGHBORS_SCHEMA,
        )

    def _meet(
        self,
        queries: DataFrame,
        query_counts: Mapping[int, float],
        search: Callable,
        extra_schema: str,
    ) -> DataFrame:
        """Cogroup queries and candidates by partition and apply `search`.

        To handle skew, queries are salted and candidates are replicated in proportion to `query_counts`.
        """
        replica_counts = [
            max(1, query_counts.get(part, 0) // self._part_points)
            for part in range(self._first_part[-1])
        ]
        n_replicas = _array_lookup(replica_counts, "part")
        salted = queries.withColumn("copy", pmod(F.hash(*self._axes), n_replicas))
        replicated = self._candidates.withColumn(
            "copy", explode(sequence(lit(0), n_replicas - 1))
        )
        cogrouped = salted.groupBy("part", "copy").cogroup(
            replicated.groupBy("part", "copy")
        )
        return cogrouped.applyInArrow(
            search, "".join(f"{axis} double, " for axis in self._axes) + extra_schema
        )


def _array_lookup(numbers: Iterable[float], index: str) -> Column:
    return get(nested_literal(list(map(int, numbers)), "array<int>"), index)


def _coordinate_matrix(
    rows: pa.Table | pa.RecordBatch, axes: Sequence[str]
) -> np.ndarray:
    return np.column_stack([np.asarray(rows[axis], dtype=np.float64) for axis in axes])


def _to_list_array(
    parent_indices: np.ndarray, values: pa.Array, n_lists: int
) -> pa.ListArray:
    """Group `values` into one list per parent index. The input must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def _search(
    spots: np.ndarray,
    candidates: pa.Table,
    axes: Sequence[str],
    k: int,
    reach: np.ndarray,
) -> pa.ListArray:
    """Return up to k nearest candidates for each query point in `spots`, within its squared radius `reach`."""
    candidates = candidates.sort_by("key")
    query_idx, distances, candidate_idx = nearest_points(
        spots, _coordinate_matrix(candidates, axes), k, reach
    )
    fields = [
        distances,
        *(
            candidates[name].combine_chunks().take(candidate_idx)
            for name in ("key", "target")
        ),
    ]
    return _to_list_array(
        query_idx,
        pa.StructArray.from_arrays(fields, ["squared_distance", "key", "target"]),
        len(spots),
    )


def _search_home_cell(
    queries: pa.Table,
    candidates: pa.Table,
    splits: Cuts,
    first_part: np.ndarray,
    axes: list[str],
    k: int,
    slack: float,
) -> pa.Table:
    query_points = _coordinate_matrix(queries, axes)
    squared_radius = np.full(len(query_points), np.inf)
    neighbors = _search(query_points, candidates, axes, k, squared_radius)
    if len(candidates) >= k:
        squared_radius = np.asarray(neighbors.values.field("squared_distance"))[
            k - 1 :: k
        ]
    query_idx, cells = splits.leaves_within(
        query_points, squared_radius / (1 + slack) ** 2
    )
    n_parts = np.diff(first_part)[cells]
    query_idx = np.repeat(query_idx, n_parts)
    part_ids = np.repeat(
        first_part[cells] - np.cumsum(n_parts) + n_parts, n_parts
    ) + np.arange(len(query_idx))
    probe_idx = np.flatnonzero(part_ids != np.asarray(queries["part"])[query_idx])
    probe_idx = probe_idx[np.argsort(query_idx[probe_idx])]
    probes = _to_list_array(
        query_idx[probe_idx],
        pa.array(part_ids[probe_idx], pa.int32()),
        len(query_points),
    )
    coords = {axis: queries[axis] for axis in axes}
    return pa.table(
        {**coords, "neighbors": neighbors, "reach": squared_radius, "visits": probes}
    )
