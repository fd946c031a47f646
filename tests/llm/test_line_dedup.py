"""Tests for line deduplication against a pure-Python sliding-window reference implementation."""

import random

import pytest

from candlemill.llm.line_dedup import (
    deduplicate_lines_and_filter,
    remove_duplicate_lines,
)
from tests.llm.corpus import make_documents, make_df, with_clashing_columns


def reference_line_dedup(texts: list[str], window_size: int) -> list[str]:
    seen, cleaned = set(), []
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            *(non_blank_indices[offset:] for offset in range(window_size))
        ):
            window = tuple(lines[i] for i in window_indices)
            duplicate_indices.update(
                range(window_indices[0], window_indices[-1] + 1)
                if window in seen
                else ()
            )
            seen.add(window)
        cleaned.append(
            "\n".join(
                line for i, line in enumerate(lines) if i not in duplicate_indices
            )
        )
    return cleaned


@pytest.mark.parametrize("size", [1, 3])
def test_matches_reference_on_random_texts(spark, nothing_is_small, size):
    rng = random.Random(size)
    lines = ["a", "b", "ab", "c", "c ", "d", "e", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(120)]
    actual = sorted(
        remove_duplicate_lines(make_documents(spark, texts), size).collect()
    )
    assert [row.text for row in actual] == reference_line_dedup(texts, size)


def test_merges_overlapping_and_adjacent_windows_into_spans(spark):
    texts = ["a b c d", "x y z", "new a b c d x y z other b c d"]
    last_row = max(
        remove_duplicate_lines(
            make_documents(spark, [text.replace(" ", "\n") for text in texts])
        ).collect()
    )
    assert (last_row.text, last_row.n_removed_lines, last_row.removed_spans) == (
        "new\nother",
        10,
        [(1, 7), (9, 11)],
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a\nb\nc\nd"),
        *[(5, "a\nb\nc")] * 2,
        *[(6, "a\nb\nc")] * 2,
        (7, None),
        (8, ""),
        (9, "a\nb"),
    ]
    corpus_df = with_clashing_columns(make_df(spark, "documents", rows))
    deduplicated_df = deduplicate_lines_and_filter(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert [
        (row.doc_id, row.text, row.spans)
        for row in deduplicated_df.orderBy("doc_id").collect()
    ] == [
        (None, "d", "mine"),
        *[(5, "a\nb\nc", "mine")] * 2,
        (7, None, "mine"),
        (8, "", "mine"),
        (9, "a\nb", "mine"),
    ]


def test_deduplicates_long_texts_without_truncation(spark):
    texts = [
        "\n".join(f"a\nb\nc\n{i}" for i in range(30_000)),
        "same\n" * 50_000 + "end",
    ]
    actual = sorted(remove_duplicate_lines(make_documents(spark, texts)).collect())
    assert [row.text for row in actual] == reference_line_dedup(texts, 3)
