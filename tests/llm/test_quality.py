"""Tests for quality metrics against a Python reference and for per-group thresholds. Low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from candlemill.llm import quality, queries
from tests.llm.corpus import (
    make_documents,
    make_df,
    generate_text,
    with_clashing_columns,
)

RULES = quality.QualityRules(min_group_size=20)


def reference_counts(text: str) -> tuple[int, ...]:
    words = re.findall(quality.WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(quality.WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def test_counts_match_reference(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "b",
        "#",
        "\U0001f600",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(150)]
    texts += [
        None,
        "a b c a b c",
        "a a a a",
        "again " * 100_000,
        generate_text(1, 50, 3000),
    ]
    actual = sorted(
        quality.compute_quality_metrics(make_documents(spark, texts))
        .select("doc_id", *quality.COUNT_COLUMNS)
        .collect()
    )
    assert [tuple(row)[1:] for row in actual] == [
        reference_counts(text or "") for text in texts
    ]


def make_symbol_heavy_text(seed: int) -> str:
    return generate_text(seed).replace(" ", "# ", 40)


@pytest.fixture
def two_kinds_of_source(spark):
    """Return a corpus where symbols are common in source "code" and language "xx" but rare overall."""
    rows = [(n, generate_text(n), "en", "web") for n in range(200)]
    rows += [(200 + n, make_symbol_heavy_text(n), "en", "code") for n in range(25)]
    rows += [(300 + n, make_symbol_heavy_text(n), "xx", f"tiny{n}") for n in range(25)]
    rows += [
        (400, make_symbol_heavy_text(0), "en", "web"),
        (401, make_symbol_heavy_text(1), "en", None),
        (402, make_symbol_heavy_text(2)),
    ]
    rows += [
        (403, generate_text(0, 49), "en", "web"),
        (404, "a b c " * 30, "en", "web"),
        (405, None, "yy", "web"),
    ]
    rows += [
        *[(406, generate_text(0, 50), None, None)] * 2,
        (None, generate_text(7), "en", None),
    ]
    return with_clashing_columns(make_df(spark, "documents", rows))


EXPECTED_REJECTIONS = {
    **dict.fromkeys([400, 401, 402], "symbols_per_word"),
    **dict.fromkeys([403, 405], "too_short"),
    404: "too_repetitive",
}


def test_thresholds_fall_back_from_source_to_language_to_corpus(two_kinds_of_source):
    results = quality.evaluate_quality(two_kinds_of_source, RULES).collect()
    assert {
        row.doc_id: row.reason for row in results if not row.kept
    } == EXPECTED_REJECTIONS
    assert {row.doc_id for row in results if row.base_failed} == {403, 404, 405}


def test_filter_preserves_passing_rows_without_broadcast_join(
    two_kinds_of_source, nothing_is_small
):
    filtered_df = quality.filter_by_quality(two_kinds_of_source, RULES)
    assert filtered_df.dtypes == two_kinds_of_source.dtypes
    expected = Counter(
        row
        for row in two_kinds_of_source.collect()
        if row.doc_id not in EXPECTED_REJECTIONS
    )
    assert Counter(filtered_df.collect()) == expected


def test_value_equal_to_threshold_passes(spark):
    texts = [generate_text(n, 100) for n in range(30)] + [
        generate_text(n, 100).replace(" ", "# ", n) for n in (12, 13)
    ]
    assert [
        row.doc_id
        for row in quality.evaluate_quality(
            make_documents(spark, texts), RULES
        ).collect()
        if not row.kept
    ] == [31]


def test_keeps_high_quality_and_drops_low_quality_sample_documents(spark, corpus_dir):
    labeled_df = queries.quality_verdicts(spark, corpus_dir).join(
        queries.read(spark, corpus_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.where(~F.col("base_failed"))
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.2
