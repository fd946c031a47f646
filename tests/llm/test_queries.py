"""Tests for corpus queries against reference SQL and on empty and edge-case tables."""

import pytest

from candlemill.llm import queries
from tests.compare import assert_same_rows
from tests.llm.corpus import make_edge_case_tables, run_sql

ROW_PRESERVING_QUERIES = {
    queries.page_texts: "pages",
    queries.archived_captures: "pages",
    queries.license_report: "documents",
    queries.toxicity_scores: "documents",
    queries.deduplicated_lines: "documents",
    queries.quality_verdicts: "documents",
    queries.near_duplicates: "documents",
    queries.token_digests: "documents",
}


@pytest.mark.parametrize(
    "query, sql, folder",
    [
        (queries.archived_captures, "archived_captures", "corpus_dir"),
        (queries.archived_captures, "archived_captures", "awkward_corpus_dir"),
        (queries.deduplicated_lines, "deduplicated_lines", "corpus_dir"),
        (queries.license_report, "license_mentions", "corpus_dir"),
        (queries.license_report, "license_mentions", "awkward_corpus_dir"),
        (queries.quality_verdicts, "quality_counts", "corpus_dir"),
        (queries.quality_verdicts, "quality_counts", "awkward_corpus_dir"),
    ],
)
def test_query_matches_reference_sql(spark, request, query, sql, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(queries.get_sql(sql), data_dir)
    assert_same_rows(
        query(spark, data_dir).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize("query", queries.ALL)
def test_query_handles_edge_case_and_empty_tables(
    spark, awkward_corpus_dir, empty_corpus_dir, query
):
    edge_case_df = query(spark, awkward_corpus_dir)
    empty_df = query(spark, empty_corpus_dir)
    assert empty_df.collect() == []
    assert empty_df.dtypes == edge_case_df.dtypes
    n_rows = edge_case_df.toArrow().num_rows
    assert (
        n_rows == len(make_edge_case_tables()[ROW_PRESERVING_QUERIES[query]])
        if query in ROW_PRESERVING_QUERIES
        else n_rows > 0
    )


@pytest.mark.parametrize(
    "query", [queries.license_report, queries.quality_verdicts, queries.mixed_documents]
)
def test_jvm_only_query_plans_have_no_python_operators(
    spark, corpus_dir, query, capsys
):
    query(spark, corpus_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan
        for node in (
            "Python",
            "Arrow",
            "Pandas",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )
