"""Tests for mixing sources to target weights with Poisson resampling."""

import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F

from candlemill.llm.mixing import (
    MixSettings,
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
)
from tests.llm.corpus import make_df, with_clashing_columns


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["big"] * 6400 + ["middle"] * 1600 + ["small"] * 400 + [None] * 400
    return make_df(
        spark,
        "documents",
        [(n, "x" * 10, "en", source) for n, source in enumerate(sources)],
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)
            if mean
            else 0
        )

    cases = list(
        product(
            (1e-9, 0.1, 0.3678, 0.3679, 0.5, 0.9, 0.999999),
            (0.0, 1e-6, 1.0, 7.5, 5000.0),
        )
    )
    df = spark.createDataFrame(cases, "p double, mean double")
    actual = df.select(poisson_quantile(F.col("p"), F.col("mean"))).collect()
    assert actual == [(reference_quantile(*case),) for case in cases]


@pytest.mark.parametrize(
    "mix, expected",
    [
        (MixSettings(), {"big": 4400, "middle": 2200, "small": 1100, None: 1100}),
        (
            MixSettings(weights={"big": 1, "small": 2, None: 1, "absent": 5}, epochs=2),
            {"big": 4400, "small": 8800, None: 4400},
        ),
        (MixSettings(weights={}), {}),
    ],
)
def test_source_counts_match_target_weights(corpus, mix, expected):
    actual = dict(mix_sources(corpus, mix).groupBy("source").count().collect())
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[source] - mean) < 4 * math.sqrt(mean)
        for source, mean in expected.items()
    )


def test_copies_are_numbered_and_shuffled_independently_of_partitioning(
    corpus, request
):
    rows = mix_sources(corpus).collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert (
        sum(row.doc_id == next_row.doc_id for row, next_row in zip(rows, rows[1:])) < 10
    )
    copy_counts = {(row.doc_id, row.n_copies) for row in rows}
    assert sorted((row.doc_id, row.copy_no) for row in rows) == sorted(
        (doc_id, copy_no + 1)
        for doc_id, n_copies in copy_counts
        for copy_no in range(n_copies)
    )
    assert mix_sources(corpus, MixSettings(seed=1)).collect() != rows
    request.getfixturevalue("nothing_is_small")
    assert mix_sources(corpus.repartition(7)).collect() == rows


def test_upsamples_single_document_to_half_of_corpus(spark, corpus):
    single_doc_df = make_df(spark, "documents", [(-1, "x" * 10, "en", "lone")])
    copies = (
        mix_sources(
            corpus.union(single_doc_df), MixSettings(weights={"big": 1, "lone": 1})
        )
        .where("doc_id = -1")
        .collect()
    )
    assert abs(len(copies) - 4400) < 4 * math.sqrt(4400)
    assert sorted(row.copy_no for row in copies) == list(
        range(1, copies[0].n_copies + 1)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None, None, "a"),
        (2, "", None, "a"),
        (None, "x", None, "a"),
        *[(3, "y" * 200_000, None, None)] * 2,
    ]
    edge_case_df = with_clashing_columns(make_df(spark, "documents", rows))
    assert {
        row.source: row.size for row in compute_sampling_rates(edge_case_df).collect()
    } == {"a": 3, None: 400_000}
    mixed_df = mix_sources(
        edge_case_df, MixSettings(exponent=1, epochs=20), with_draws=False
    )
    assert mixed_df.dtypes == edge_case_df.dtypes
    copy_counts = Counter(mixed_df.collect())
    assert set(copy_counts) == set(edge_case_df.collect())
    assert all(
        n_copies % 2 == 0 for row, n_copies in copy_counts.items() if row.doc_id == 3
    )
    assert dict(mix_sources(edge_case_df).dtypes)["rate"] == "double"


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixSettings(weights={"a": -1})
