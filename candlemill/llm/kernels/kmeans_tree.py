"""Hierarchical k-means tree with best-bin-first traversal and exact top-k ranking within the probed leaves."""

import heapq
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LLOYD_ROUNDS = 10
# Node budget per `leaf_rows` sample rows. Unbalanced clusters need more nodes than balanced ones.
NODES_PER_LEAF = 4
# A node's top-scoring rows are expected this many standard deviations from its centroid, in the query's direction.
REACH_DEVIATIONS = 3.0
MAX_SCORES_PER_BATCH = 2_000_000
# Well above the relative rounding error of a matrix product.
ROUNDING_TOLERANCE = 1e-11


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float64 matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _fit_kmeans(
    vectors: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = vectors[rng.choice(len(vectors), count, replace=False)]
    for _ in range(LLOYD_ROUNDS):
        labels = _nearest_centroids(vectors, centroids)
        membership = np.unique(labels)[:, None] == labels
        centroids = (
            membership.astype(np.float64)
            @ vectors
            / membership.sum(axis=1, keepdims=True)
        )
    return centroids


class Tree(NamedTuple):
    """A k-means tree indexed by node id, root first. ``children`` ids are consecutive; ``leaves`` are in depth-first order.

    ``spreads`` holds the standard deviation of each node's rows (root mean square over all dimensions).
    """

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]
    leaves: list[int]

    def to_table(self) -> pa.Table:
        """Serialize the tree to one row per node. The ``turn`` column is a leaf's depth-first position."""
        leaf_positions = {leaf: position for position, leaf in enumerate(self.leaves)}
        nodes = range(len(self.children))
        return pa.table(
            {
                "node": nodes,
                "centre": list(self.centres),
                "spread": self.spreads,
                "first_child": [child_ids.start for child_ids in self.children],
                "n_children": [len(child_ids) for child_ids in self.children],
                "turn": [leaf_positions.get(node) for node in nodes],
            }
        )

    @classmethod
    def from_table(cls, nodes: pa.Table) -> "Tree":
        """Deserialize a tree from the output of :meth:`to_table`. Rows may be in any order."""
        nodes = nodes.sort_by("node")
        spans = zip(nodes["first_child"].to_pylist(), nodes["n_children"].to_pylist())
        return cls(
            to_matrix(nodes["centre"], len(nodes["centre"][0])),
            nodes["spread"].to_numpy(),
            [range(first, first + count) for first, count in spans],
            nodes.drop_null().sort_by("turn")["node"].to_pylist(),
        )

    def with_subtrees(self, subtrees: Mapping[int, "Tree"]) -> "Tree":
        """Return a new tree in which each leaf listed in ``subtrees`` becomes the root of its subtree."""
        centroids = [self.centres]
        spreads = [self.spreads]
        children = list(self.children)
        leaves = []
        for leaf in self.leaves:
            if leaf not in subtrees or not subtrees[leaf].children[0]:
                leaves.append(leaf)
                continue
            subtree, offset = subtrees[leaf], len(children) - 1
            children[leaf], *descendant_ranges = (
                range(ids.start + offset, ids.stop + offset) for ids in subtree.children
            )
            children += descendant_ranges
            centroids.append(subtree.centres[1:])
            spreads.append(subtree.spreads[1:])
            leaves += [node + offset for node in subtree.leaves]
        return Tree(np.vstack(centroids), np.concatenate(spreads), children, leaves)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        assignments = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            assignments[rows] = node
            if (child_ids := self.children[node]) and len(rows):
                nearest = child_ids.start + _nearest_centroids(
                    vectors[rows], self.centres[child_ids.start : child_ids.stop]
                )
                stack.extend(group_rows(nearest, rows).items())
        return assignments

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, prioritizing branches by estimated maximum inner product.

        The estimate includes the spread. Otherwise a wide branch would rank below all the narrow leaves of its sibling.
        """
        queue = [(0.0, 0)]
        spread_weight = REACH_DEVIATIONS * np.linalg.norm(query)
        while queue:
            node = heapq.heappop(queue)[1]
            if child_ids := self.children[node]:
                span = slice(child_ids.start, child_ids.stop)
                estimated_scores = (
                    self.centres[span] @ query + spread_weight * self.spreads[span]
                )
                for entry in zip((-estimated_scores).tolist(), child_ids):
                    heapq.heappush(queue, entry)
            else:
                yield node

    def turns(self, query: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the zero-based rank of each of ``leaves`` in best-bin-first order."""
        targets = set(leaves.tolist())
        ranked_targets = (
            (leaf, rank)
            for rank, leaf in enumerate(self.best_bins(query))
            if leaf in targets
        )
        rank_by_leaf = dict(islice(ranked_targets, len(targets)))
        return np.array([rank_by_leaf[leaf] for leaf in leaves.tolist()])

    def visit(
        self, query: np.ndarray, n_leaves: int, sizes: np.ndarray, min_rows: int
    ) -> np.ndarray:
        """Return the leaves to probe: the best ``n_leaves``, plus any more needed to cover ``min_rows`` rows."""
        bins = self.best_bins(query)
        visited = list(islice(bins, n_leaves))
        rows_needed = min_rows - sizes[visited].sum()
        while rows_needed > 0 and (leaf := next(bins, None)) is not None:
            visited.append(leaf)
            rows_needed -= sizes[leaf]
        return np.array(visited, np.int32)


def build_tree(sample: np.ndarray, branching: int, leaf_rows: int) -> Tree:
    """Recursively cluster the sample until no leaf has more than ``leaf_rows`` distinct rows.

    Splitting stops early once the node budget is exhausted.
    """
    rng = np.random.default_rng(0)
    max_nodes = NODES_PER_LEAF * len(sample) // leaf_rows
    centroids = [np.zeros(sample.shape[1])]
    children = [range(0)]
    leaves = []
    stack = [(0, sample)]
    spreads = {}
    while stack:
        node, vectors = stack.pop()
        spreads[node] = (
            np.linalg.norm(vectors - centroids[node]) / max(vectors.size, 1) ** 0.5
        )
        n_clusters = min(
            branching, -(-len(vectors) // leaf_rows), max_nodes - len(centroids)
        )
        child_centroids = (
            _fit_kmeans(vectors, n_clusters, rng) if n_clusters > 1 else ()
        )
        labels = (
            _nearest_centroids(vectors, child_centroids)
            if len(child_centroids) > 1
            else ()
        )
        if len(np.unique(labels)) < 2:
            leaves.append(node)
            continue
        children[node] = range(len(centroids), len(centroids) + len(child_centroids))
        stack.extend(
            (child, vectors[labels == label])
            for label, child in enumerate(children[node])
        )
        centroids.extend(child_centroids)
        children.extend([range(0)] * len(child_centroids))
    return Tree(
        np.array(centroids),
        np.array([spreads[node] for node in range(len(centroids))]),
        children,
        leaves,
    )


class Vectors(NamedTuple):
    """Vector ids and a matrix with one row per id."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimensions: int) -> "Vectors":
        """Build an instance from the ``vec_id`` and ``embedding`` columns."""
        return cls(rows["vec_id"].to_numpy(), to_matrix(rows["embedding"], dimensions))


def limit_duplicate_vectors(vectors: Vectors, count: int) -> np.ndarray:
    """Return the row indices of the ``count`` smallest ids per distinct vector. Larger ids always lose the tie-break."""
    as_bytes = (
        np.ascontiguousarray(vectors.values)
        .view(f"V{vectors.values.shape[1] * 8}")
        .ravel()
    )
    group_ids = np.unique(as_bytes, return_inverse=True)[1]
    order = np.lexsort((vectors.ids, group_ids))
    return order[_rank_within_group(group_ids[order]) < count]


def _rank_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def group_rows(labels: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    """Group ``rows`` by their ``labels``."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return dict(zip(unique_labels.tolist(), np.split(rows[order], starts[1:])))


def find_top_k(
    queries: Vectors,
    stored: Vectors,
    bins: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, stored indices and scores of each query's top ``k`` matches.

    Each bin pairs the query rows that probe it with the stored rows it contains. Matrix products
    select the candidates. Because their rounding depends on row position, candidates are rescored
    by summing components in a fixed order, so that identical vectors tie exactly.
    """
    top_scores = np.full((len(queries.ids), k), -np.inf)
    max_norm = np.linalg.norm(stored.values, axis=1).max(initial=0)
    tolerance = ROUNDING_TOLERANCE * max_norm * np.linalg.norm(queries.values, axis=1)
    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for query_rows, stored_rows in bins:
        for batch in np.array_split(
            query_rows, 1 + len(query_rows) * len(stored_rows) // MAX_SCORES_PER_BATCH
        ):
            scores = queries.values[batch] @ stored.values[stored_rows].T
            scores[queries.ids[batch, None] == stored.ids[stored_rows]] = -np.inf
            top_scores[batch] = np.partition(
                np.hstack([top_scores[batch], scores]), -k, axis=1
            )[:, -k:]
            row, column = np.nonzero(
                (scores >= (top_scores[batch, 0] - tolerance[batch])[:, None])
                & (scores > -np.inf)
            )
            candidates.append((batch[row], stored_rows[column], scores[row, column]))
    query_idx, stored_idx, approx_scores = map(np.concatenate, zip(*candidates))
    meets_cutoff = approx_scores >= (top_scores[:, 0] - tolerance)[query_idx]
    query_idx = query_idx[meets_cutoff]
    stored_idx = stored_idx[meets_cutoff]
    exact_scores = np.zeros(len(query_idx))
    for query_component, stored_component in zip(queries.values.T, stored.values.T):
        exact_scores += query_component[query_idx] * stored_component[stored_idx]
    order = np.lexsort((stored.ids[stored_idx], -exact_scores, query_idx))
    order = order[_rank_within_group(query_idx[order]) < k]
    return query_idx[order], stored_idx[order], exact_scores[order]
