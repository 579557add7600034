"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Each inverted list is searched with an adaptive dimension scan. The index is a materialised table with one row per
block of a list, so a large list just spans more rows. Queries are also grouped into blocks, which are equi-joined
to the blocks of the lists they probe.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    xxhash64,
)

from tallyframe.functions.columns import nested_literal
from tallyframe.functions.numbers import is_finite
from tallyframe.llm.batches import WorkerSingleton
from tallyframe.llm.dimension_scan import (
    BLOCK_DIMENSIONS,
    Rotation,
    cosine_similarities,
    scan_candidates,
    normalize_vectors,
)
from tallyframe.llm.frames import store
from tallyframe.llm.ragged import unpack
from tallyframe.operators.sampling import simple_sample
from tallyframe.storage import inline_table, keeps_only_result, scratch_space

log = logging.getLogger(__name__)

MAX_LISTS = 2_048
# Maximum rows and values per block of vectors or queries. One pair of blocks determines a task's memory usage.
BLOCK_ROWS = 1_024
BLOCK_VALUES = 1 << 16
# A list's blocks form shards (the `shelf` column) of about this many rows. A query block is sent once per shard.
MAX_SHARD_ROWS = 16_384
KMEANS_STEPS = 8
SIGNIFICANCE = 1e-3

_BLOCK_SCHEMA = (
    "ids array<bigint>, units binary, column_blocks binary, list_id bigint, part int"
)
_PROBE_SCHEMA = (
    "list_id bigint, query_ids array<bigint>, queries binary, radii array<double>"
)
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score double, list_id bigint"


@dataclass(frozen=True)
class IndexMetadata:
    """Index metadata needed on the executors: the list centroids and the rotation."""

    centroids: np.ndarray
    rotation: Rotation

    @property
    def block_rows(self) -> int:
        return min(BLOCK_ROWS, math.ceil(BLOCK_VALUES / self.centroids.shape[1]))

    def lists_by_nearness(self, units: np.ndarray) -> np.ndarray:
        return np.argsort(-units @ self.centroids.T, axis=1, kind="stable")


@dataclass(frozen=True)
class VectorIndex:
    """Indexed vectors and the number of lists to probe per query. Create with `build_index`."""

    blocks: DataFrame
    geometry: IndexMetadata | None
    list_sizes: np.ndarray
    n_probes: int

    def search(
        self, queries: DataFrame, k: int, significance: float = SIGNIFICANCE
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

        `queries` must have `vec_id` and `embedding` columns. The score is the double-precision cosine similarity,
        with ties broken by the smaller id. A query never matches its own id, and probes additional lists if the
        nearest contain too few vectors. Queries that are not valid for indexing return no rows.
        """
        return self._hits(queries, k, significance).select(
            "query_id", "rank", "vec_id", "score"
        )

    def recall(self, queries: DataFrame, k: int) -> float:
        """Return the recall@k of `search`, using an exhaustive search as ground truth."""
        retrieved = self.search(queries, k).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        recall_at_k = try_divide(count("found"), count("*"))
        joined = self._true_hits(queries, k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return joined.agg(coalesce(recall_at_k, lit(1.0))).first()[0]

    def _true_hits(self, queries: DataFrame, k: int) -> DataFrame:
        return replace(self, n_probes=len(self.list_sizes))._hits(
            queries, k, significance=0
        )

    def _hits(self, queries: DataFrame, k: int, significance: float) -> DataFrame:
        if k < 1:
            raise ValueError("A search returns at least one neighbour.")
        if self.geometry is None:
            return _top_k_per_query(
                inline_table(queries.sparkSession, [], _HIT_SCHEMA), k
            )
        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("vector") == self.geometry.centroids.shape[1]
        )
        return _search(valid_queries, self, k, significance)


def build_index(
    vectors: DataFrame,
    k: int = 5,
    target_recall: float = 0.98,
    max_sample_values: int = 2 << 20,
    n_calibration_queries: int = 200,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over all valid `vec_id` and `embedding` rows.

    Centroids are trained on a sample of at most `max_sample_values` scalar values. The number of lists to probe is
    then tuned to `target_recall`, using the exact `k` nearest neighbours of `n_calibration_queries` rows among all rows.

    Rows with a null id are dropped, as are vectors that are null or zero, contain a null or non-finite value, or
    differ from the most common length. Duplicate ids keep the vector that sorts first. Other columns are ignored.
    Searching an empty index returns no rows.
    """
    spark = vectors.sparkSession
    valid_vectors = _filter_valid_vectors(vectors)
    most_common_size = (
        valid_vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    if most_common_size is None:
        return VectorIndex(
            inline_table(spark, [], _BLOCK_SCHEMA), None, np.zeros(0, np.int64), 0
        )
    dimensions, n_rows = most_common_size
    valid_vectors = valid_vectors.filter(F.size("vector") == dimensions)

    rng = np.random.default_rng(seed)
    sample = (
        simple_sample(
            valid_vectors, "vec_id", max(max_sample_values // dimensions, 1), seed
        )
        .toArrow()
        .sort_by("vec_id")
    )
    n_lists = min(math.isqrt(n_rows), len(sample) // 16 + 1, MAX_LISTS)
    geometry = IndexMetadata(
        _spherical_kmeans(_to_unit_matrix(sample["vector"]), n_lists, rng),
        Rotation.random(dimensions, rng),
    )
    blocks = _build_list_blocks(valid_vectors, geometry)
    index = VectorIndex(
        blocks, geometry, _count_list_sizes(blocks, F.size("ids"), n_lists), n_lists
    )

    calibration_queries = (
        simple_sample(valid_vectors, "vec_id", n_calibration_queries, seed + 1)
        .toArrow()
        .sort_by("vec_id")
    )
    with scratch_space(spark):
        ground_truth = index._true_hits(
            spark.createDataFrame(calibration_queries).withColumnRenamed(
                "vector", "embedding"
            ),
            k,
        ).toArrow()
    ranks = geometry.lists_by_nearness(
        _to_unit_matrix(calibration_queries["vector"])
    ).argsort(axis=1)
    required_probes = (
        ranks[
            np.searchsorted(calibration_queries["vec_id"], ground_truth["query_id"]),
            ground_truth["list_id"].to_numpy(),
        ]
        + 1
    )
    n_probes = (
        int(np.quantile(required_probes, target_recall, method="higher"))
        if len(required_probes)
        else n_lists
    )
    log.info(
        "Indexed %d vectors in %d lists, of which a query probes %d.",
        n_rows,
        n_lists,
        n_probes,
    )
    return replace(index, n_probes=n_probes)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    return rows.filter(
        isnotnull("vec_id")
        & forall("vector", is_finite)
        & exists("vector", lambda x: x != 0)
    )


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_vectors(
        np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)
    )


def _nearest_centroids(units: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(units, len(units) // BLOCK_ROWS + 1)
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _spherical_kmeans(
    units: np.ndarray, n_lists: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.choice(units, n_lists, replace=False)
    for _ in range(KMEANS_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(units, centroids), units)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_vectors(sums[is_nonzero])
    return centroids


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _single_row_batch(**values: object) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in values.items()})


def _count_list_sizes(rows: DataFrame, size: Column, n_lists: int) -> np.ndarray:
    sizes = dict(rows.groupBy("list_id").agg(F.sum(size)).collect())
    return np.array([sizes.get(list_id, 0) for list_id in range(n_lists)])


def _n_list_partitions(list_sizes: np.ndarray, max_rows: int) -> Column:
    """Return the partition count for a row's list, targeting at most `max_rows` or twice the mean list size each."""
    rows_per_partition = min(max_rows, 2 * math.ceil(list_sizes.mean()))
    return nested_literal(
        (-(-list_sizes // rows_per_partition)).tolist(), "array<int>"
    )[col("list_id")]


@keeps_only_result
def _build_list_blocks(vectors: DataFrame, geometry: IndexMetadata) -> DataFrame:
    shared_metadata = WorkerSingleton(vectors.sparkSession, lambda: geometry)

    def assign_nearest_list(batch: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroids(_to_unit_matrix(batch), shared_metadata.get().centroids)
        )

    def build_block(rows: pa.Table) -> pa.Table:
        units = _to_unit_matrix(rows["vector"])
        rotated = shared_metadata.get().rotation.column_blocks(units)
        block = _single_row_batch(
            ids=rows["vec_id"].to_numpy(),
            units=units.tobytes(),
            column_blocks=rotated.tobytes(),
        )
        return (
            pa.table(block)
            .append_column("list_id", rows["list_id"][:1])
            .append_column("part", rows["part"][:1])
        )

    assigned = store(
        _deduplicate_by_id(vectors).withColumn(
            "list_id", arrow_udf(assign_nearest_list, "bigint")("vector")
        )
    )
    list_sizes = _count_list_sizes(assigned, lit(1), len(geometry.centroids))
    partitioned = assigned.withColumn(
        "part",
        pmod(F.hash("vec_id"), _n_list_partitions(list_sizes, geometry.block_rows)),
    )
    blocks = partitioned.groupBy("list_id", "part").applyInArrow(
        build_block, _BLOCK_SCHEMA
    )
    return blocks.withColumn(
        "shelf", col("part") % _n_list_partitions(list_sizes, MAX_SHARD_ROWS)
    )


@keeps_only_result
def _search(
    queries: DataFrame, index: VectorIndex, k: int, significance: float
) -> DataFrame:
    """Search in two passes: hits from the nearest few lists give each query a tight pruning radius for the rest."""
    geometry = index.geometry
    shared_metadata = WorkerSingleton(queries.sparkSession, lambda: geometry)
    scan_tiles = partial(
        _scan_tiles,
        geometry=shared_metadata,
        k=k,
        share_limits=geometry.rotation.share_limits(significance),
    )
    queries = store(_deduplicate_by_id(queries).withColumnRenamed("vec_id", "query_id"))
    n_blocks = queries.count() // geometry.block_rows + 1
    queries = queries.withColumn("block", pmod(xxhash64("query_id"), lit(n_blocks)))

    def probe_lists(queries_with_radius: DataFrame, ranks: slice) -> DataFrame:
        probes = _build_probes(
            queries_with_radius,
            shared_metadata,
            index.list_sizes,
            index.n_probes,
            k,
            ranks,
        )
        return probes.join(index.blocks.hint("merge"), ["list_id", "shelf"]).mapInArrow(
            scan_tiles, _HIT_SCHEMA
        )

    n_initial_probes = index.n_probes // 16 + 1
    initial_hits = store(
        _top_k_per_query(
            probe_lists(
                queries.withColumn("radius", lit(math.inf)), slice(n_initial_probes)
            ),
            k,
        )
    )
    radii = initial_hits.filter(col("rank") == k).select(
        "query_id", (2 - 2 * col("score")).alias("radius")
    )
    remaining_hits = probe_lists(
        queries.join(radii, "query_id", "left").fillna({"radius": math.inf}),
        slice(n_initial_probes, None),
    )
    return _top_k_per_query(remaining_hits.unionByName(initial_hits.drop("rank")), k)


def _build_probes(
    queries: DataFrame,
    geometry: WorkerSingleton[IndexMetadata],
    list_sizes: np.ndarray,
    n_probes: int,
    k: int,
    ranks: slice,
) -> DataFrame:
    """Return one row per query block and list shard, holding the queries that probe the list at a rank in `ranks`."""

    def group_by_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batches:
            units = _to_unit_matrix(block["vector"])
            ids = block["query_id"].to_numpy()
            radii = block["radius"].to_numpy()
            order = geometry.get().lists_by_nearness(units)
            is_needed = (np.arange(len(list_sizes)) < n_probes) | (
                list_sizes[order].cumsum(1) - list_sizes[order] <= k
            )
            is_probed = np.zeros(order.shape, bool)
            np.put_along_axis(is_probed, order[:, ranks], is_needed[:, ranks], axis=1)
            for list_id in np.flatnonzero(is_probed.any(axis=0) & (list_sizes > 0)):
                mask = is_probed[:, list_id]
                yield _single_row_batch(
                    list_id=list_id,
                    query_ids=ids[mask],
                    queries=units[mask].tobytes(),
                    radii=radii[mask],
                )

    probes = queries.groupBy("block").applyInArrow(group_by_list, _PROBE_SCHEMA)
    return probes.withColumn(
        "shelf",
        explode(sequence(lit(0), _n_list_partitions(list_sizes, MAX_SHARD_ROWS) - 1)),
    )


def _scan_tiles(
    batches: Iterator[pa.RecordBatch],
    geometry: WorkerSingleton[IndexMetadata],
    k: int,
    share_limits: list[float],
) -> Iterator[pa.RecordBatch]:
    """Scan each pair of query and index blocks, then rerank the candidates by exact cosine similarity."""
    rotation = geometry.get().rotation
    for tile in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        query_ids, ids, radii = (
            tile[name].flatten().to_numpy() for name in ("query_ids", "ids", "radii")
        )
        queries = unpack(tile["queries"], np.float64)[0].reshape(len(query_ids), -1)
        units = unpack(tile["units"], np.float64)[0].reshape(len(ids), -1)
        column_blocks = unpack(tile["column_blocks"], np.float32)[0].reshape(
            -1, len(ids), BLOCK_DIMENSIONS
        )
        # Request k + 1 candidates, since a query may match itself.
        rows, columns = scan_candidates(
            rotation.column_blocks(queries), column_blocks, radii, k + 1, share_limits
        )
        is_not_self = query_ids[rows] != ids[columns]
        rows = rows[is_not_self]
        columns = columns[is_not_self]
        scores = cosine_similarities(queries, rows, units, columns)
        top_k = np.lexsort((ids[columns], -scores, rows))[
            np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        ]
        hits = {
            "query_id": query_ids[rows[top_k]],
            "vec_id": ids[columns[top_k]],
            "score": scores[top_k],
        }
        yield pa.record_batch(
            {**hits, "list_id": np.full(len(top_k), tile["list_id"][0].as_py())}
        )


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per query. Spark also applies the limit before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)
