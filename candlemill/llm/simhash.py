"""Near-duplicate detection using SimHash and an exact pair search over vantage-point trees.

Fingerprints are deduplicated first, so any number of identical documents becomes a single point. The
top levels of the trees are fitted on a bounded sample and partition the points into shards that overlap
at their boundaries. Each task builds the subtree for its shard. The sample only affects shard balance:
the pairs are exact for any sample. Connected components are then computed in Spark.

Null text and text without words have fingerprint zero and are matched like any other text. Every row
gets a result, even if its ID is null or duplicated. Empty input produces empty output, and extra
columns are never read.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.columns import document_key
from candlemill.llm.components import connected_components
from candlemill.llm.kernels import vantage_tree
from candlemill.llm.kernels.texts import map_texts
from candlemill.llm.skew import (
    salted_lookup_join,
    shuffle_partitions,
    with_group_aggregates,
)
from candlemill.scratch import materialize, new_scratch_path, scratch_scope

MIN_SHARD_POINTS = 256
SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class SimHashSettings:
    """Documents match if their word-shingle fingerprints are within a Hamming distance of ``max_distance``.

    A shard holds about one shuffle partition's share of the fingerprints, capped at ``max_shard_points``.
    Shards grow beyond that if needed to fit the top tree levels on ``max_sample`` fingerprints.
    """

    shingle_words: int = 3
    max_distance: int = 3
    max_shard_points: int = 1_000_000
    max_sample: int = 1_000_000


def fingerprint(text: Column, settings: SimHashSettings = SimHashSettings()) -> Column:
    """Compute the 64-bit SimHash over all words in the text, lowercasing ASCII letters only."""
    shingle_words = settings.shingle_words

    def fingerprint_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [vantage_tree.fingerprint(text, shingle_words) for text in texts],
            pa.int64(),
        )

    return map_texts(text, fingerprint_batch, "long")


def _assign_shards(points: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``(tree, shard, cell)`` that needs it.

    A shard is a single cell unless it is a cluster too dense to split. Such a cluster is hashed into
    blocks, with one cell for each pair of blocks.
    """
    n_points = points.count()
    points_per_partition = n_points // shuffle_partitions(points.sparkSession)
    shard_size = min(
        max(points_per_partition, MIN_SHARD_POINTS), settings.max_shard_points
    )
    sample_modulus = max(
        1, shard_size // SAMPLES_PER_SHARD, -(-n_points // settings.max_sample)
    )
    sample_table = points.where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_modulus)) == 0
    ).toArrow()
    sample = np.sort(sample_table["fingerprint"].to_numpy().view(np.uint64))
    routing_trees = [
        vantage_tree.grow_top(sample, metrics, SAMPLES_PER_SHARD)
        for metrics in vantage_tree.tree_metrics(settings.max_distance)
    ]

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer the partition: fingerprints are only 8 bytes each, and one traversal is far cheaper than one per batch.
        fingerprints = np.concatenate(
            [np.empty(0, np.int64), *(batch[0].to_numpy() for batch in batches)]
        ).view(np.uint64)
        for tree, nodes in enumerate(routing_trees):
            for shard, members in vantage_tree.route(fingerprints, nodes):
                shard_columns = (
                    np.full(len(members), value, np.int32)
                    for value in (tree, shard, nodes[shard].blocks)
                )
                yield pa.record_batch(
                    [*shard_columns, members.view(np.int64)],
                    ["tree", "shard", "blocks", "fingerprint"],
                )

    sharded = points.mapInArrow(
        route_to_shards, "tree int, shard int, blocks int, fingerprint long"
    )
    block = F.pmod(F.hash("fingerprint"), "blocks")
    other_block = F.col("other_block")
    return sharded.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        "tree",
        "shard",
        (
            F.least(block, other_block) * F.col("blocks")
            + F.greatest(block, other_block)
        ).alias("cell"),
        "fingerprint",
    )


def _search_shards(
    points: DataFrame, settings: SimHashSettings, spanning: bool
) -> DataFrame:
    max_distance = settings.max_distance

    def search_shard(key: tuple, shard: pa.Table) -> pa.Table:
        members = shard["fingerprint"].to_numpy().view(np.uint64)
        pair_batches = vantage_tree.iter_close_pairs(
            members,
            vantage_tree.tree_metrics(max_distance)[key[0].as_py()],
            max_distance,
        )
        if spanning:
            pair_batches = [vantage_tree.build_spanning_forest(members, pair_batches)]
        pairs = np.vstack([np.empty((0, 2), np.uint64), *pair_batches]).view(np.int64)
        return pa.table({"low": pairs.min(axis=1), "high": pairs.max(axis=1)})

    return (
        _assign_shards(points, settings)
        .groupBy("tree", "shard", "cell")
        .applyInArrow(search_shard, "low long, high long")
    )


def find_close_pairs(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the unique ``(low, high)`` pairs of distinct ``fingerprint`` values within ``max_distance``."""
    points = materialize(fingerprints.select("fingerprint").dropna().distinct())
    return _search_shards(points, settings, spanning=False).distinct()


def _compute_fingerprints(documents: DataFrame, settings: SimHashSettings) -> DataFrame:
    key = document_key(F.col("doc_id"), F.col("text")).alias("document")
    return materialize(
        documents.select(key, fingerprint(F.col("text"), settings).alias("fingerprint"))
    )


def _assign_component_roots(
    fingerprinted: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``document`` key and its component's ``root`` fingerprint.

    Each shard emits only a spanning forest of its pairs, so the number of edges in a dense cluster
    is linear in its size.
    """
    spark = fingerprinted.sparkSession
    result_path = new_scratch_path(spark)
    with scratch_scope(spark):
        points = materialize(
            fingerprinted.groupBy("fingerprint").agg(
                F.min("document").alias("document")
            )
        )
        roots = connected_components(
            _search_shards(points.select("fingerprint"), settings, spanning=True)
        )
        points_with_roots = points.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        return materialize(
            points_with_roots.withColumn("root", F.coalesce("root", "fingerprint")),
            result_path,
        )


def _extract_doc_id(key_column: str) -> Column:
    return F.when(~F.col(key_column)["unnamed"], F.col(key_column)["doc_id"])


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in its connected component)."""
    fingerprinted = _compute_fingerprints(documents, settings)
    groups = with_group_aggregates(
        _assign_component_roots(fingerprinted, settings),
        ["root"],
        [F.min("document").alias("first")],
        spread_by=F.col("fingerprint"),
    )
    labelled = salted_lookup_join(
        fingerprinted,
        groups.select("fingerprint", "first"),
        "fingerprint",
        F.col("document"),
    )
    return labelled.select(
        _extract_doc_id("document").alias("doc_id"),
        "fingerprint",
        _extract_doc_id("first").alias("component_id"),
    )


def remove_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per connected component, choosing the smallest ID and preserving all columns.

    Null IDs sort last, and ties are broken by a hash of the text.
    """
    points_with_roots = _assign_component_roots(
        _compute_fingerprints(documents, settings), settings
    )
    representatives = points_with_roots.groupBy("root").agg(
        F.min("document").alias("document")
    )
    keyed = documents.select(
        document_key(F.col("doc_id"), F.col("text")).alias("document"),
        F.struct("*").alias("row"),
    )
    # Spark applies this row_number filter map-side, dropping duplicates within each task before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy("row.doc_id")
    )
    deduplicated = keyed.withColumn("repeat", row_number).where(F.col("repeat") == 1)
    return deduplicated.join(representatives.select("document"), "document").select(
        "row.*"
    )
