"""Approximate nearest neighbour search by inner product using a hierarchical k-means tree (Muja and Lowe, 2014).

The top-level tree is fitted on a bounded sample. For each oversized leaf, a task then fits a subtree
on a bounded sample of that leaf's rows, so the tree gets finer as the table grows. Every row is indexed.

Queries probe leaves in best-bin-first order. The number of leaves to probe is calibrated: ground truth
for a bounded sample of queries is computed by brute force over all rows, and the number is increased
until the target recall is reached. Adjacent leaves are grouped into shards, and a query is routed once
to each shard it probes. To bound the input of every task, leaves that remain oversized are split into
slices and the queries of hot shards are split into blocks.

Vectors are ignored if they are null or zero, contain null or non-finite components, have a null id or
differ from the most common dimensionality. Rows are deduplicated by id, keeping the lexicographically
greatest vector. A query never matches its own id. Ties are broken by the smaller id. Empty input
produces an empty result, and extra columns are never read.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.columns import hash_to_unit_interval
from candlemill.llm.kernels import kmeans_tree
from candlemill.llm.kernels.kmeans_tree import (
    Tree,
    Vectors,
    limit_duplicate_vectors,
    group_rows,
    to_matrix,
    find_top_k,
)
from candlemill.llm.skew import shuffle_partitions
from candlemill.scratch import materialize, new_scratch_path, scratch_scope

QUERY_BATCH_SIZE = 256

_CELL_KEY = ("shard", "slice", "block")
_NODE_SCHEMA = "node long, centre array<double>, spread double, first_child long, n_children long, turn long"


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters and per-process memory limits.

    The top-level tree and each subtree are fitted on at most ``max_sample`` rows, with ``leaf_rows``
    sampled rows per leaf. Subtrees target ``bin_rows`` indexed rows per leaf, or more if needed to
    keep all their centroids within ``max_subtree_bytes``. Recall is measured on at most
    ``calibration_queries`` queries. A task compares up to about ``cell_rows`` indexed rows with
    about as many queries at a time.
    """

    k: int = 20
    target_recall: float = 0.95
    branching: int = 16
    leaf_rows: int = 64
    max_sample: int = 32_768
    calibration_queries: int = 256
    cell_rows: int = 8_192
    bin_rows: int = 1_024
    max_subtree_bytes: int = 128 << 20


class VectorIndex(NamedTuple):
    """A k-means tree, the indexed ``rows`` with their assigned ``leaf``, and the row count of each node's bin."""

    tree: Tree
    rows: DataFrame
    sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.tree.centres.shape[1]


class Calibration(NamedTuple):
    """The number of leaves to probe per query and the resulting recall against brute-force search."""

    n_leaves: int
    recall: float


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    ).where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _deduplicate_by_id(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors).where(F.size("embedding") == dimensions)
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _sample_vectors(
    vectors: DataFrame, n_rows: int, limit: int, dimensions: int
) -> Vectors:
    """Sample at most ``limit`` of ``n_rows`` rows deterministically by hashing their ids."""
    sample_df = vectors.where(
        F.pmod(F.xxhash64("vec_id"), F.lit(max(n_rows, limit))) < limit
    )
    return Vectors.of(sample_df.orderBy("vec_id").limit(limit).toArrow(), dimensions)


def _with_leaf(vectors: DataFrame, tree: Tree) -> DataFrame:
    @F.arrow_udf("int")
    def assign_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.assign(to_matrix(embeddings, tree.centres.shape[1])))

    return vectors.withColumn("leaf", assign_leaf("embedding"))


def _index_with_bin_sizes(tree: Tree, indexed_df: DataFrame) -> VectorIndex:
    sizes = np.zeros(len(tree.children), np.int64)
    counts = indexed_df.groupBy("leaf").count().toArrow()
    sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return VectorIndex(tree, indexed_df, sizes)


def _fit_subtrees(top_index: VectorIndex, settings: SearchSettings) -> dict[int, Tree]:
    """Fit a subtree for each leaf large enough for multiple bins, on executors, using a sample of its rows."""
    dimensions = top_index.dimensions
    branching = settings.branching
    leaf_rows = settings.leaf_rows
    max_bins = max(
        1,
        settings.max_subtree_bytes
        // (kmeans_tree.NODES_PER_LEAF * top_index.tree.centres[0].nbytes),
    )
    n_bins = top_index.sizes // max(
        settings.bin_rows, math.ceil(top_index.sizes.sum() / max_bins)
    )
    oversized_leaves = np.flatnonzero(n_bins > 1)
    if not len(oversized_leaves):
        return {}

    def fit_subtree(key: tuple, group: pa.Table) -> pa.Table:
        sample = Vectors.of(
            group.sort_by("vec_id")[: group["quota"][0].as_py()], dimensions
        )
        nodes = kmeans_tree.build_tree(
            sample.values[limit_duplicate_vectors(sample, 1)], branching, leaf_rows
        ).to_table()
        return nodes.append_column("root", pa.repeat(key[0], len(nodes)))

    quotas = np.minimum(n_bins[oversized_leaves] * leaf_rows, settings.max_sample)
    quota_table = pa.table(
        {
            "leaf": oversized_leaves.astype(np.int32),
            "quota": quotas,
            "share": quotas / top_index.sizes[oversized_leaves],
        }
    )
    # Safe to broadcast: the top-level tree's leaf count is bounded by its sample size.
    candidates_df = top_index.rows.join(
        F.broadcast(top_index.rows.sparkSession.createDataFrame(quota_table)), "leaf"
    )
    sample_df = candidates_df.where(
        hash_to_unit_interval(F.xxhash64("leaf", "vec_id")) < F.col("share")
    )
    nodes = (
        sample_df.groupBy("leaf")
        .applyInArrow(fit_subtree, f"{_NODE_SCHEMA}, root int")
        .toArrow()
        .combine_chunks()
    )
    rows_by_root = group_rows(nodes["root"].to_numpy(), np.arange(len(nodes)))
    return {
        root: Tree.from_table(nodes.take(rows)) for root, rows in rows_by_root.items()
    }


def build_index(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> VectorIndex:
    """Build a k-means tree index over the ``embedding`` of each ``vec_id``."""
    spark = vectors.sparkSession
    length_counts_df = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimensions = (length_counts_df.orderBy(F.desc("count"), "length").first() or [1])[0]
    rows_path = new_scratch_path(spark)
    with scratch_scope(spark):
        deduplicated_df = materialize(_deduplicate_by_id(vectors, dimensions))
        sample = _sample_vectors(
            deduplicated_df, deduplicated_df.count(), settings.max_sample, dimensions
        )
        top_tree = kmeans_tree.build_tree(
            sample.values[limit_duplicate_vectors(sample, 1)],
            settings.branching,
            settings.leaf_rows,
        )
        tree = top_tree.with_subtrees(
            _fit_subtrees(
                _index_with_bin_sizes(top_tree, _with_leaf(deduplicated_df, top_tree)),
                settings,
            )
        )
        return _index_with_bin_sizes(
            tree, materialize(_with_leaf(deduplicated_df, tree), rows_path)
        )


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    window_spec = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates_df.withColumn("rank", F.row_number().over(window_spec)).where(
        F.col("rank") <= k
    )


def _find_ground_truth_leaves(
    index: VectorIndex, sample_queries: Vectors, k: int
) -> dict[int, np.ndarray]:
    """Map each sample query's id to the leaves of its exact nearest neighbours, found by a full scan."""
    dimensions = index.dimensions

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_vectors = Vectors.of(batch, dimensions)
            all_pairs = [
                (
                    np.arange(len(sample_queries.ids)),
                    limit_duplicate_vectors(indexed_vectors, k + 1),
                )
            ]
            query_idx, row_idx, scores = find_top_k(
                sample_queries, indexed_vectors, all_pairs, k
            )
            columns = [
                sample_queries.ids[query_idx],
                indexed_vectors.ids[row_idx],
                scores,
                batch["leaf"].take(row_idx),
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score", "leaf"])

    ground_truth = _top_k_per_query(
        index.rows.mapInArrow(
            search_batches, "query_id long, vec_id long, score double, leaf int"
        ),
        k,
    ).toArrow()
    return group_rows(
        ground_truth["query_id"].to_numpy(), ground_truth["leaf"].to_numpy()
    )


def calibrate(
    index: VectorIndex, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> Calibration:
    """Increase the number of leaves probed until mean sample recall minus two standard errors reaches the target."""
    queries = _deduplicate_by_id(queries, index.dimensions)
    sample_queries = _sample_vectors(
        queries, queries.count(), settings.calibration_queries, index.dimensions
    )
    ground_truth = _find_ground_truth_leaves(index, sample_queries, settings.k)
    if not ground_truth:
        return Calibration(len(index.tree.leaves), 1.0)
    leaf_ranks = [
        index.tree.turns(query, ground_truth[query_id])
        for query_id, query in zip(*sample_queries)
        if query_id in ground_truth
    ]
    n_leaves = 1
    while True:
        recalls = np.array([(ranks < n_leaves).mean() for ranks in leaf_ranks])
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
            settings.target_recall, 1
        ):
            return Calibration(n_leaves, float(recalls.mean()))
        n_leaves = min(math.ceil(1.05 * n_leaves), len(index.tree.leaves))


def _assign_shards(index: VectorIndex, cell_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's shard and each shard's slice count. Only shards holding a single oversized leaf are split."""
    # Cap the shard size so that a small index still has enough shards to use every core.
    cell_rows = min(
        cell_rows,
        1
        + index.sizes.sum()
        // (2 * index.rows.sparkSession.sparkContext.defaultParallelism),
    )
    leaf_to_shard = np.zeros(len(index.sizes), np.int32)
    shard_sizes = [0]
    for leaf in index.tree.leaves:
        if shard_sizes[-1] and shard_sizes[-1] + index.sizes[leaf] > cell_rows:
            shard_sizes.append(0)
        leaf_to_shard[leaf] = len(shard_sizes) - 1
        shard_sizes[-1] += index.sizes[leaf]
    return leaf_to_shard, np.maximum(1, -(-np.array(shard_sizes) // cell_rows))


def _route_queries(
    index: VectorIndex,
    queries: DataFrame,
    leaf_to_shard: np.ndarray,
    n_leaves: int,
    k: int,
) -> DataFrame:
    """Return one row per query and target ``shard``, with the ``leaves`` to probe in that shard."""
    tree = index.tree
    sizes = index.sizes
    dimensions = index.dimensions
    routes_type = pa.list_(
        pa.struct({"shard": pa.int32(), "leaves": pa.list_(pa.int32())})
    )

    def route_query(query: np.ndarray) -> list[tuple[int, np.ndarray]]:
        probed_leaves = tree.visit(query, n_leaves, sizes, min_rows=k + 1)
        return list(group_rows(leaf_to_shard[probed_leaves], probed_leaves).items())

    @F.arrow_udf("array<struct<shard: int, leaves: array<int>>>")
    def route_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_BATCH_SIZE):
                yield pa.array(
                    map(
                        route_query,
                        to_matrix(batch.slice(start, QUERY_BATCH_SIZE), dimensions),
                    ),
                    routes_type,
                )

    queries = queries.repartition(
        shuffle_partitions(queries.sparkSession), F.xxhash64("vec_id")
    )
    routed_df = materialize(queries.withColumn("stops", route_batches("embedding")))
    return routed_df.select("vec_id", "embedding", F.inline("stops"))


def find_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    settings: SearchSettings = SearchSettings(),
    n_leaves: int | None = None,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    The result has ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the exact inner product
    in double precision. If ``n_leaves`` is omitted, the number of leaves to probe is calibrated on
    ``queries``.
    """
    spark = queries.sparkSession
    k = settings.k
    dimensions = index.dimensions
    n_leaves = n_leaves or calibrate(index, queries, settings).n_leaves
    leaf_to_shard, slice_counts = _assign_shards(index, settings.cell_rows)
    routed_df = _route_queries(
        index, _deduplicate_by_id(queries, dimensions), leaf_to_shard, n_leaves, k
    )

    # Safe to broadcast: these tables have at most one row per tree node, and the sample size bounds the tree size.
    query_counts = routed_df.groupBy("shard").count().toArrow()
    shards = query_counts["shard"].to_numpy()
    block_counts = -(-query_counts["count"].to_numpy() // settings.cell_rows)
    shard_splits_df = F.broadcast(
        spark.createDataFrame(
            pa.table(
                {"shard": shards, "slice": slice_counts[shards], "block": block_counts}
            )
        )
    )
    leaf_shards_df = F.broadcast(
        spark.createDataFrame(
            pa.table({"leaf": np.arange(len(leaf_to_shard)), "shard": leaf_to_shard})
        )
    )

    def group_by_cell(df: DataFrame, salt_col: str, replicate_col: str) -> DataFrame:
        """Salt rows by id hash in ``salt_col``, replicate them across ``replicate_col``, and group by cell."""
        salted_df = df.join(shard_splits_df, "shard").withColumn(
            salt_col, F.pmod(F.xxhash64("vec_id"), salt_col)
        )
        replicated_df = salted_df.withColumn(
            replicate_col, F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
        )
        # Cells are compute-heavy for their size, so fix the partition count to prevent size-based coalescing.
        return replicated_df.repartition(shuffle_partitions(spark), *_CELL_KEY).groupBy(
            *_CELL_KEY
        )

    def search_cell(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        query_vectors = Vectors.of(query_table, dimensions)
        indexed_vectors = Vectors.of(index_table, dimensions)
        leaves = query_table["leaves"].combine_chunks()
        candidate_rows = limit_duplicate_vectors(indexed_vectors, k + 1)
        queries_by_leaf = group_rows(
            leaves.flatten().to_numpy(), leaves.value_parent_indices().to_numpy()
        )
        rows_by_leaf = group_rows(
            index_table["leaf"].to_numpy()[candidate_rows], candidate_rows
        )
        bins = (
            (queries_by_leaf[leaf], rows_by_leaf[leaf])
            for leaf in queries_by_leaf.keys() & rows_by_leaf
        )
        query_idx, row_idx, scores = find_top_k(query_vectors, indexed_vectors, bins, k)
        return pa.table(
            {
                "query_id": query_vectors.ids[query_idx],
                "vec_id": indexed_vectors.ids[row_idx],
                "score": scores,
            }
        )

    cells = group_by_cell(routed_df, "block", "slice").cogroup(
        group_by_cell(index.rows.join(leaf_shards_df, "leaf"), "slice", "block")
    )
    candidates_df = cells.applyInArrow(
        search_cell, "query_id long, vec_id long, score double"
    )
    return _top_k_per_query(candidates_df, k).select(
        "query_id", "rank", "vec_id", "score"
    )
