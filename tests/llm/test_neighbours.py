"""Tests for approximate nearest neighbour search against brute-force k-NN."""

import math
from dataclasses import replace

import numpy as np
import pytest

from candlemill.llm import queries
from candlemill.llm.kernels.kmeans_tree import Tree
from candlemill.llm.neighbours import (
    SearchSettings,
    build_index,
    calibrate,
    find_neighbours,
)
from tests.llm.corpus import make_df, with_clashing_columns

SMALL_CELL_SEARCH = SearchSettings(
    k=5,
    branching=4,
    leaf_rows=16,
    max_sample=400,
    calibration_queries=60,
    cell_rows=100,
)
COARSE_TOP_LEVEL_SEARCH = replace(
    SMALL_CELL_SEARCH, branching=16, max_sample=100, bin_rows=20
)


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    values = np.array(list(vectors.values()), np.float32).astype(float)
    neighbours = []
    for query_id in query_ids:
        scores = (values * values[ids == query_id]).cumsum(axis=1)[:, -1]
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][:k]
        neighbours += [
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly matching scores."""
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_meets_recall_target_on_sample_corpus(spark, corpus_dir):
    vectors = dict(
        queries.read(spark, corpus_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = queries.nearest_embeddings(spark, corpus_dir).collect()
    assert len(actual) == len(expected)
    assert recall(actual, expected) >= 0.9


def test_probes_few_leaves_for_clustered_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(30, 12))[rng.integers(30, size=3000)] + 0.2 * rng.normal(
        size=(3000, 12)
    )
    vectors = dict(enumerate((values * rng.uniform(0.5, 2, (3000, 1))).tolist()))
    embeddings_df = make_df(spark, "embeddings", vectors.items())
    index = build_index(embeddings_df, SMALL_CELL_SEARCH)
    query_df = embeddings_df.where("vec_id % 10 = 0")
    calibration = calibrate(index, query_df, SMALL_CELL_SEARCH)
    assert index.sizes.sum() == 3000
    assert (
        calibration.recall >= 0.95 and calibration.n_leaves < len(index.tree.leaves) / 2
    )
    actual = find_neighbours(
        index, query_df, SMALL_CELL_SEARCH, calibration.n_leaves
    ).collect()
    assert recall(actual, brute_force_knn(vectors, range(0, 3000, 10), 5)) >= 0.9


def test_expands_high_spread_branch_before_low_scoring_bins_of_sibling():
    centres = np.array([[0.0], [0.8], [0.5], [0.9], [0.7], [0.85], [0.15]])
    spreads = np.array([0, 0.1, 0.2, 0, 0, 0, 0])
    tree = Tree(
        centres,
        spreads,
        [range(1, 3), range(3, 5), range(5, 7), *[range(0)] * 4],
        [3, 4, 5, 6],
    )
    assert list(tree.best_bins(np.array([3.0]))) == [3, 5, 4, 6]


def test_subtrees_refine_top_level_within_memory_budget_and_reduce_comparisons(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(200, 12))[
        rng.integers(200, size=4000)
    ] + 0.1 * rng.normal(size=(4000, 12))
    vectors = dict(
        enumerate((values / np.linalg.norm(values, axis=1, keepdims=True)).tolist())
    )
    embeddings_df = make_df(spark, "embeddings", vectors.items())
    query_df = embeddings_df.where("vec_id % 20 = 0")
    top_only, capped, deep = (
        build_index(
            embeddings_df, replace(COARSE_TOP_LEVEL_SEARCH, max_subtree_bytes=size)
        )
        for size in (0, 20_000, 10**6)
    )

    def mean_rows_compared(index) -> float:
        n_leaves = calibrate(index, query_df, COARSE_TOP_LEVEL_SEARCH).n_leaves
        return np.mean(
            [
                index.sizes[index.tree.visit(query, n_leaves, index.sizes, 0)].sum()
                for query in values[::20]
            ]
        )

    assert len(top_only.tree.leaves) < len(capped.tree.leaves) < len(deep.tree.leaves)
    assert capped.tree.centres.nbytes - top_only.tree.centres.nbytes <= 20_000
    assert deep.sizes[deep.tree.leaves].sum() == 4000
    assert mean_rows_compared(deep) < mean_rows_compared(top_only) / 2
    actual = find_neighbours(deep, query_df, COARSE_TOP_LEVEL_SEARCH).collect()
    assert recall(actual, brute_force_knn(vectors, range(0, 4000, 20), 5)) >= 0.9


@pytest.mark.parametrize(
    "search",
    [SMALL_CELL_SEARCH, COARSE_TOP_LEVEL_SEARCH],
    ids=["top-only", "with-subtrees"],
)
def test_probing_all_leaves_matches_brute_force_with_ties(spark, search):
    values = np.random.default_rng(2).normal(size=(900, 7))
    values[::3] = values[0]
    vectors = dict(enumerate(values.tolist()))
    embeddings_df = make_df(spark, "embeddings", vectors.items())
    index = build_index(embeddings_df, search)
    neighbours_df = find_neighbours(
        index, embeddings_df.where("vec_id % 4 = 0"), search, len(index.tree.leaves)
    )
    assert sorted(neighbours_df.collect()) == brute_force_knn(
        vectors, range(0, 900, 4), 5
    )


@pytest.mark.parametrize("usable", [{}, {1: [1.0, 2.0], 2: [-1.0, 0.0], 3: [0.5, 0.5]}])
def test_excludes_invalid_vectors(spark, usable):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *usable.items(),
        *enumerate(invalid, 10),
        (None, [1.0, 1.0]),
        *[(0, [3.0, 1.0])] * 2,
        (0, [2.0, 9.0]),
    ]
    embeddings_df = with_clashing_columns(make_df(spark, "embeddings", rows))
    neighbours_df = find_neighbours(
        build_index(embeddings_df), embeddings_df, replace(SMALL_CELL_SEARCH, k=20)
    )
    assert sorted(neighbours_df.collect()) == brute_force_knn(
        {0: [3.0, 1.0], **usable}, [0, *usable], 20
    )
