"""Tests for SimHash near-duplicate grouping against brute-force pairwise fingerprint comparison."""

import random

import numpy as np
import pytest
import xxhash

from candlemill.llm import queries, simhash
from candlemill.llm.kernels import vantage_tree
from tests.llm.corpus import make_df, generate_text, with_clashing_columns, write_tables


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(
    points: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    signed = np.unique(points.view(np.int64))
    distances = np.bitwise_count((signed[:, None] ^ signed).view(np.uint64))
    return {
        tuple(signed[pair].tolist())
        for pair in np.argwhere(np.triu(distances <= max_distance, 1))
    }


def reference_connected_components(labels: dict, edges) -> dict:
    labels = dict(labels)
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Return random fingerprints, neighbours at Hamming distances 1 to 6, and a cluster too dense to split."""
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(1200)]
    bit_masks = [1 << bit for bit in range(64)]
    neighbours = [
        centre ^ sum(rng.sample(bit_masks, rng.randint(1, 6))) for centre in centres
    ]
    dense_cluster = [centres[0] ^ (i & 31) ^ (i >> 5 << 40) for i in range(1024)]
    return np.array(centres + neighbours + dense_cluster, np.uint64)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "ONE\x0btwo",
        "a b c d",
        "É \xa0 É x",
        "a " * 70_000,
        generate_text(1, 500),
    ],
    ids=len,
)
def test_fingerprint_matches_reference_simhash(text):
    assert vantage_tree.fingerprint(text, 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    "settings",
    [
        simhash.SimHashSettings(),
        simhash.SimHashSettings(max_distance=5, max_shard_points=100, max_sample=500),
    ],
)
def test_close_pairs_match_brute_force(spark, points, settings):
    fingerprints_df = spark.createDataFrame(
        [(point,) for point in points.view(np.int64).tolist()], "fingerprint long"
    )
    actual = simhash.find_close_pairs(fingerprints_df, settings).collect()
    assert sorted(actual) == sorted(
        brute_force_close_pairs(points, settings.max_distance)
    )


def test_unsplittable_shard_is_searched_in_blocks(spark, points, monkeypatch):
    monkeypatch.setattr(
        vantage_tree, "grow_top", lambda *_: [vantage_tree.Node(None, blocks=4)]
    )
    fingerprints_df = spark.createDataFrame(
        [(point,) for point in points.view(np.int64).tolist()], "fingerprint long"
    )
    assert set(
        simhash.find_close_pairs(fingerprints_df).collect()
    ) == brute_force_close_pairs(points, 3)


def test_spanning_forest_preserves_connected_components(points):
    pairs = np.array(sorted(brute_force_close_pairs(points, 2))).view(np.uint64)
    edges = vantage_tree.build_spanning_forest(
        points, iter(np.array_split(np.random.default_rng(0).permutation(pairs), 50))
    )
    roots = reference_connected_components(
        {point: point for point in points.tolist()}, pairs.tolist()
    )
    assert dict(edges.tolist()) == {
        point: root for point, root in roots.items() if point != root
    }


def test_transitive_near_duplicate_groups_match_brute_force(
    spark, corpus_dir, tmp_path
):
    texts = [row.text for row in queries.read(spark, corpus_dir, "documents").collect()]
    texts += [
        " ".join(generate_text(seed, 1200).split()[i : i + 1000])
        for seed in range(3)
        for i in range(0, 200, 3)
    ]
    random.Random(0).shuffle(texts)
    fingerprints = {
        doc_id: vantage_tree.fingerprint(text, 3) for doc_id, text in enumerate(texts)
    }
    first_ids = {
        fingerprint: doc_id for doc_id, fingerprint in reversed(fingerprints.items())
    }
    components = reference_connected_components(
        first_ids, brute_force_close_pairs(np.array(list(first_ids)), 3)
    )
    expected = [
        (doc_id, f"{value % 2**64:016x}", components[value])
        for doc_id, value in fingerprints.items()
    ]
    groups_df = queries.near_duplicates(
        spark, write_tables(tmp_path, {"documents": list(enumerate(texts))})
    )
    assert sorted(groups_df.collect()) == expected
    assert len(set(components.values())) < len(components) - 100


def test_handles_edge_case_rows_and_column_name_collisions(spark, nothing_is_small):
    long_text = generate_text(1, 20_000)
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (None, long_text.upper()),
        *[(5, generate_text(2))] * 2,
        (5, generate_text(3)),
    ]
    corpus_df = with_clashing_columns(
        make_df(
            spark, "documents", [*rows, (7, None), (8, ""), (None, generate_text(4))]
        )
    )
    groups_df = (
        simhash.near_duplicate_groups(corpus_df)
        .orderBy("doc_id", "component_id")
        .select("doc_id", "component_id")
    )
    assert groups_df.collect() == [
        (None, None),
        (None, 4),
        (4, 4),
        *[(5, 5)] * 3,
        (7, 7),
        (8, 7),
        (9, 4),
    ]
    deduplicated_df = simhash.remove_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        4,
        5,
        5,
        7,
    ]
