"""Near-duplicate detection with MinHash LSH banding, without enumerating the candidate pairs in each bucket.

1. Sketch every text in one pass. Documents with identical shingle sets map to a single representative.
2. The smallest id in each LSH bucket of representatives is its `leader`. Buckets with the same leader form a
   candidate cluster, so a text is shuffled to its near duplicates once rather than once per band.
3. Each cluster is one tile, within which a task finds all connected documents. A large cluster is split into tiles
   that each include the leader, which connects a set of near duplicates in linear time.
4. Buckets in large clusters may still span several groups. Their documents outside the largest group are compared
   with all others, block by block, so no match is missed regardless of bucket size.
5. That comparison takes quadratic time when more than one block lies outside the largest group. A count filter first
   prunes documents with too many unique shingles to match any other, such as pages that only share boilerplate.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tallyframe.llm.batches import SLICE_BYTES, map_shards, map_slices, sanitize_text
from tallyframe.llm.components import connected_components
from tallyframe.llm.frames import (
    unique_column_name,
    skew_safe_join,
    with_join_hint,
    store,
    materialize_narrow,
)
from tallyframe.llm.minhash import MinHash, ShingleSets
from tallyframe.llm.ragged import find_runs, to_struct_array
from tallyframe.llm.repeated_rows import reduce_hot_id_rows
from tallyframe.storage import keeps_only_result

# Maximum text size per block of a cluster. Every document counts as at least 1/BLOCK_DOCUMENTS of this.
BLOCK_BYTES = 3 << 20
BLOCK_DOCUMENTS = 1_500
# Split a cluster into this many blocks before they grow to the maximum size, to spread it across tasks.
INITIAL_BLOCKS = 16


@keeps_only_result
def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the row's connected component, and `kept` marks the rows with that id.

    ASCII letters are lowercased. A text shorter than one shingle uses all its words as its only shingle. Null and
    blank texts have no shingles; like rows with a null id, they match nothing and are kept. Rows that share an id
    are treated as one document with the matches of all its texts. Long texts are not truncated, other columns are
    ignored, and empty input returns no rows.
    """
    sketch_schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    sketch = map_slices(
        partial(_compute_sketches, minhash=minhash),
        sketch_schema,
        sanitize_text("text"),
    )
    weight = greatest(octet_length("text"), lit(BLOCK_BYTES // BLOCK_DOCUMENTS)).cast(
        "bigint"
    )
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = store(
        docs.select("doc_id", weight.alias("weight"), sketch.alias("s")).select(
            "doc_id", "weight", "s.*"
        )
    )

    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    canonical_ids = _find_representatives(eligible, "digest").withColumnRenamed(
        "leader", "original"
    )
    eligible = skew_safe_join(eligible, canonical_ids, ["digest"], "left")
    representatives = eligible.filter("original IS NULL OR original = doc_id")
    bucket_entries = representatives.select(
        "doc_id", "weight", explode("buckets").alias("bucket")
    )
    members = store(
        skew_safe_join(
            bucket_entries, _find_representatives(bucket_entries, "bucket"), ["bucket"]
        )
    )

    clusters = materialize_narrow(
        members.groupBy("leader", "doc_id").agg(F.max("weight").alias("weight"))
    )
    n_blocks = _n_blocks(col("weight")).alias("n_blocks")
    large_clusters = materialize_narrow(
        clusters.groupBy("leader").agg(n_blocks).filter("n_blocks > 1")
    )
    texts = reduce_hot_id_rows(docs.filter("doc_id IS NOT NULL"))
    edges = store(
        _find_duplicate_edges(
            texts,
            _build_representative_tiles(
                skew_safe_join(clusters, large_clusters, ["leader"], "left")
            ),
            minhash,
        )
    )
    groups = connected_components(edges.union(eligible.select("doc_id", "original")))
    if large_clusters.count():
        unresolved = _find_unresolved_clusters(
            skew_safe_join(members, large_clusters, ["leader"], "left_semi"), groups
        )
        if unresolved.count():
            tiles = _build_remaining_tiles(
                _prune_large_clusters(texts, unresolved, minhash)
            )
            groups = connected_components(
                groups.union(store(_find_duplicate_edges(texts, tiles, minhash)))
            )

    grouped = _with_group_id(sketches, groups)
    return grouped.select(
        "doc_id",
        "n_shingles",
        col("group").alias("component_id"),
        equal_null("doc_id", "group").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest id in each group from `near_duplicate_groups`, with all its columns.

    If several rows share that id, keep the one whose text sorts first. Rows with a null id or no words are all kept.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, minhash)
        .filter("NOT kept")
        .select("doc_id")
        .distinct()
    )
    docs_with_id = reduce_hot_id_rows(
        docs.filter("doc_id IS NOT NULL"), _deduplicate_by_id
    )
    canonical_docs = docs_with_id.join(
        duplicate_ids.hint("merge"), "doc_id", "left_anti"
    )
    return docs.filter("doc_id IS NULL").unionByName(_deduplicate_by_id(canonical_docs))


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    rank_col = unique_column_name(docs, "place")
    ranked = docs.withColumn(
        rank_col,
        expr("row_number() OVER (PARTITION BY doc_id ORDER BY text NULLS LAST)"),
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def _compute_sketches(texts: pa.Array, minhash: MinHash) -> pa.Array:
    sets = ShingleSets.of(texts, minhash.shingle_words)
    buckets = pa.FixedSizeListArray.from_arrays(
        minhash.buckets(minhash.signatures(sets)).ravel(), minhash.n_bands
    )
    return to_struct_array(
        n_shingles=sets.sizes, digest=pa.array(sets.digests()), buckets=buckets
    )


def _find_representatives(rows: DataFrame, key: str) -> DataFrame:
    """Return the smallest id, as `leader`, for each key shared by multiple ids."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return id_ranges.filter("leader < last").drop("last")


def _n_blocks(weight: Column) -> Column:
    """Aggregate a cluster's document weights into the number of blocks needed, at most one per document."""
    block_bytes = least(
        greatest(F.sum("weight"), lit(BLOCK_BYTES)) / INITIAL_BLOCKS, lit(BLOCK_BYTES)
    )
    return least(ceil(F.sum(weight) / block_bytes), count(weight))


def _with_group_id(rows: DataFrame, groups: DataFrame) -> DataFrame:
    joined = rows.join(
        with_join_hint(groups.withColumnRenamed("node", "doc_id")), "doc_id", "left"
    )
    return joined.withColumn("group", coalesce("root", "doc_id")).drop("root")


def _build_representative_tiles(clusters: DataFrame) -> DataFrame:
    """Build one tile per block of a cluster, replicating the leader to every tile."""
    n_blocks = coalesce("n_blocks", lit(1))
    hashed_block = array(pmod(xxhash64("doc_id"), n_blocks))
    blocks = when(
        col("doc_id") == col("leader"), sequence(lit(0), n_blocks - 1)
    ).otherwise(hashed_block)
    assignments = clusters.select("leader", "doc_id", explode(blocks).alias("block"))
    return assignments.select(
        xxhash64("leader", "block").alias("key"), "doc_id", col("doc_id").alias("group")
    )


def _find_unresolved_clusters(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple groups, clustered by each bucket's smallest group (`circle`)."""
    members = store(_with_group_id(members, groups))
    group_ranges = members.groupBy("bucket").agg(
        F.min("group").alias("circle"), F.max("group").alias("last")
    )
    unresolved = skew_safe_join(
        members, group_ranges.filter("circle < last").drop("last"), ["bucket"]
    )
    clusters = materialize_narrow(
        unresolved.groupBy("circle", "doc_id", "group").agg(
            F.max("weight").alias("weight")
        )
    )
    group_weights = clusters.groupBy("circle", "group").agg(
        F.sum("weight").alias("weight")
    )
    largest_groups = group_weights.groupBy("circle").agg(
        F.max(struct("weight", "group"))["group"].alias("largest")
    )
    return skew_safe_join(clusters, largest_groups, ["circle"]).withColumn(
        "is_outside", col("group") != col("largest")
    )


def _prune_large_clusters(
    docs: DataFrame, clusters: DataFrame, minhash: MinHash
) -> DataFrame:
    """Apply `_filter_by_similarity_bound` to clusters with more than one block outside their largest group."""
    outer_weights = (
        clusters.filter("is_outside")
        .groupBy("circle")
        .agg(F.sum("weight").alias("weight"))
    )
    large_clusters = materialize_narrow(
        outer_weights.filter(col("weight") > BLOCK_BYTES).select("circle")
    )
    if not large_clusters.count():
        return clusters
    candidates = _filter_by_similarity_bound(
        docs, store(skew_safe_join(clusters, large_clusters, ["circle"])), minhash
    )
    return materialize_narrow(
        candidates.unionByName(
            skew_safe_join(clusters, large_clusters, ["circle"], "left_anti")
        )
    )


def _filter_by_similarity_bound(
    docs: DataFrame, clusters: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members whose Jaccard upper bound meets the threshold, given the shingles unique to them in the cluster."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, minhash.shingle_words)
        return pa.ListArray.from_arrays(sets.bounds, sets.hashes.view(np.int64))

    shingles = map_slices(
        compute_shingles, "array<bigint>", sanitize_text("text")
    ).alias("shingles")
    row_hash = xxhash64("doc_id", "text").alias("own")
    texts = docs.join(with_join_hint(clusters), "doc_id").select(
        "circle", "doc_id", row_hash, shingles
    )
    # Append a unique sentinel shingle so that every text appears in the counts.
    exploded = explode(array_append("shingles", col("own"))).alias("shingle")
    by_shingle = texts.select(
        "circle", "doc_id", "own", size("shingles").alias("n"), exploded
    ).groupBy("circle", "shingle")
    shingle_stats = by_shingle.agg(
        *(F.min(name).alias(name) for name in ("doc_id", "own", "n")),
        F.max("own").alias("last"),
    )
    unique_counts = materialize_narrow(
        shingle_stats.filter("own = last")
        .groupBy("circle", "doc_id", "own", "n")
        .count()
    )

    # The upper bound assumes a match that contains every shared shingle and is as small as possible.
    n_shingles = col("n").cast("bigint")
    n_shared = col("n") - col("count") + 1
    candidates = unique_counts.filter(
        minhash.reaches_threshold(n_shared, n_shingles + n_shared)
    )
    candidates = skew_safe_join(
        candidates,
        candidates.groupBy("circle").agg(F.min("n").alias("least_n")),
        ["circle"],
    )
    eligible = candidates.filter(
        minhash.reaches_threshold(n_shared, n_shingles + greatest(n_shared, "least_n"))
    )
    return clusters.join(eligible, ["circle", "doc_id"], "left_semi")


def _build_remaining_tiles(clusters: DataFrame) -> DataFrame:
    """Build two-block tiles that cover every pair of cluster members not yet in the same group."""
    is_outside = col("is_outside")
    block_counts = clusters.groupBy("circle").agg(
        _n_blocks(when(is_outside, col("weight"))).alias("n_outer"),
        _n_blocks(when(~is_outside, col("weight"))).alias("n_inner"),
    )
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    id_hash = xxhash64("doc_id")
    # Outer blocks are numbered first and pair with every block. Inner blocks need not be compared with each other.
    block = when(is_outside, pmod(id_hash, n_outer)).otherwise(
        n_outer + pmod(id_hash, n_inner)
    )
    paired_blocks = sequence(
        lit(0), when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
    )
    assignments = skew_safe_join(
        clusters, block_counts.filter("n_outer > 0"), ["circle"]
    ).withColumn("partner", explode(paired_blocks))
    key = xxhash64("circle", least(block, "partner"), greatest(block, "partner"))
    return assignments.select(key.alias("key"), "doc_id", "group")


def _find_duplicate_edges(
    docs: DataFrame, tiles: DataFrame, minhash: MinHash
) -> DataFrame:
    """Join texts to their tiles and return edges between matching groups, at most one per tile row."""

    def find_shard_edges(shard: pa.RecordBatch) -> pa.RecordBatch:
        sets = ShingleSets.of(shard["text"], minhash.shingle_words)
        old_groups = shard["group"].to_numpy()
        signatures = minhash.signatures(sets)
        tile_rows = find_runs(shard["key"].to_numpy())
        new_groups = np.concatenate(
            [
                minhash.merge_groups(sets[rows], signatures[rows], old_groups[rows])
                for rows in tile_rows
            ]
        )
        return pa.record_batch({"node": old_groups, "root": new_groups}).filter(
            old_groups != new_groups
        )

    tile_texts = docs.join(with_join_hint(materialize_narrow(tiles)), "doc_id").select(
        "key", "group", sanitize_text("text").alias("text")
    )
    return map_shards(
        tile_texts, find_shard_edges, "node bigint, root bigint", SLICE_BYTES
    )
