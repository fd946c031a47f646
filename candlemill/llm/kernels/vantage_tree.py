"""SimHash fingerprints and vantage-point trees for near-duplicate search.

Each node partitions its points by Hamming distance to a vantage point. By the triangle inequality,
two points within ``reach`` of each other differ in that distance by at most ``reach``. If the inner
and outer branches overlap by that width, every close pair falls together in at least one branch,
so no cross-branch comparisons are needed.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import xxhash

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 50_000
LEAF_POINTS = 128
VANTAGE_TRIALS = 4
TRIAL_POINTS = 512
# A split must save at least 10% of the comparisons to justify its overlap.
MAX_SPLIT_COST = 0.9
MAX_COMPARISONS_PER_BATCH = 1_000_000


def fingerprint(text: str, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


class Metric(NamedTuple):
    """Hamming distance over the bits in ``mask``. A tree must find all pairs within distance ``reach``."""

    mask: int
    reach: int


def tree_metrics(max_distance: int) -> list[tuple[Metric, Metric]]:
    """Return the metrics for two trees that together find every pair within ``max_distance``.

    Such a pair differs by at most ``max_distance // 2`` bits in one of its 32-bit halves. Splitting
    on that half puts less than half as many points in the branch overlap as splitting on all bits.
    """
    full_metric = Metric(2**64 - 1, max_distance)
    return [
        (Metric((2**32 - 1) << shift, max_distance // 2), full_metric)
        for shift in (0, 32)
    ]


class Split(NamedTuple):
    """A vantage-point split. The inner branch covers distances up to ``radius + reach``, the outer those above ``radius``."""

    metric: Metric
    vantage: int
    radius: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count((points ^ self.vantage) & self.metric.mask)
        return (
            points[distances <= self.radius + self.metric.reach],
            points[distances > self.radius],
        )


def choose_split(
    points: np.ndarray, metrics: Sequence[Metric], rng: np.random.Generator
) -> Split | None:
    """Try random vantage points for each metric in order; return the first split within ``MAX_SPLIT_COST``, or None."""
    sample = points[:: 1 + len(points) // TRIAL_POINTS]
    for metric in metrics:
        for vantage in points[rng.integers(len(points), size=VANTAGE_TRIALS)].tolist():
            distances = np.bitwise_count((sample ^ vantage) & metric.mask)
            cdf = np.bincount(distances, minlength=65 + metric.reach).cumsum() / len(
                sample
            )
            costs = cdf[metric.reach :] ** 2 + (1 - cdf[:65]) ** 2
            if costs.min() <= MAX_SPLIT_COST:
                return Split(metric, vantage, int(costs.argmin()))
    return None


class Node(NamedTuple):
    """A node in the tree's top levels: either a split with two children or a shard partitioned into ``blocks``."""

    split: Split | None
    first_child: int = 0
    blocks: int = 1


def grow_top(
    sample: np.ndarray, metrics: Sequence[Metric], points_per_shard: int
) -> list[Node]:
    """Build the top levels by splitting a sample into shards. Oversized shards that cannot be split get multiple blocks."""
    rng = np.random.default_rng(0)
    pending = {0: sample}
    nodes = []
    while pending:
        points = pending.pop(len(nodes))
        split = (
            choose_split(points, metrics, rng)
            if len(points) > points_per_shard
            else None
        )
        first_child = len(nodes) + len(pending) + 1
        if split:
            nodes.append(Node(split, first_child))
            pending.update(enumerate(split.branches(points), first_child))
        else:
            nodes.append(
                Node(None, blocks=max(1, math.ceil(len(points) / points_per_shard)))
            )
    return nodes


def route(
    points: np.ndarray, nodes: Sequence[Node]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard's node id and points, including those that overlap with neighbouring shards."""
    stack = [(0, points)]
    while stack:
        node_id, node_points = stack.pop()
        node = nodes[node_id]
        if node.split is None:
            yield node_id, node_points
        elif len(node_points):
            stack.extend(enumerate(node.split.branches(node_points), node.first_child))


def iter_close_pairs(
    points: np.ndarray, metrics: Sequence[Metric], max_distance: int
) -> Iterator[np.ndarray]:
    """Split a shard into leaves and yield batches of pairs within ``max_distance``, one per row. Pairs may repeat."""
    rng = np.random.default_rng(0)
    stack = [np.unique(points)]
    while stack:
        leaf = stack.pop()
        if len(leaf) > LEAF_POINTS and (split := choose_split(leaf, metrics, rng)):
            stack.extend(split.branches(leaf))
            continue
        batch_size = max(1, MAX_COMPARISONS_PER_BATCH // max(1, len(leaf)))
        for start in range(0, len(leaf), batch_size):
            batch = leaf[start : start + batch_size]
            candidates = leaf[start:]
            left_idx, right_idx = np.nonzero(
                np.bitwise_count(batch[:, None] ^ candidates) <= max_distance
            )
            if len(left_idx) > len(batch):
                yield np.column_stack([batch[left_idx], candidates[right_idx]])[
                    left_idx < right_idx
                ]


def build_spanning_forest(
    points: np.ndarray, batches: Iterator[np.ndarray]
) -> np.ndarray:
    """Use union-find to reduce the pairs in ``batches`` to at most one edge per point, preserving connected components."""
    points = np.unique(points)
    parent = np.arange(len(points))
    for pairs in batches:
        edges = np.searchsorted(points, pairs)
        while len(edges):
            roots = parent[edges]
            while (parent[roots] != roots).any():
                parent[roots] = parent[parent[roots]]
                roots = parent[roots]
            parent[edges] = roots
            edges = roots[roots[:, 0] != roots[:, 1]]
            np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return np.column_stack([points, points[parent]])[parent != np.arange(len(points))]
