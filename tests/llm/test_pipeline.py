"""Per-stage and end-to-end tests for the corpus pipeline. The injected bad records are synthetic."""

import pytest

import corpus_pipeline
from candlemill.scratch import materialize
from tests.llm.corpus import make_documents, generate_text, with_clashing_columns


def test_each_stage_removes_expected_bad_records(spark):
    clean = [generate_text(n, 20, 5) for n in range(40)] + [generate_text(40, 5000)]
    injected = [
        "too short",
        generate_text(50).replace(" ", " | "),
        clean[0],
        f"{generate_text(51)}\n{clean[1]}",
        clean[40] + " more",
    ]
    docs_df = with_clashing_columns(make_documents(spark, clean + injected))
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, ""))
        assert name == "bpe_tokens" or result_df.dtypes == docs_df.dtypes
        docs_df, rows_by_stage[name] = result_df, result_df.collect()

    def get_doc_ids(stage_name: str) -> list[int]:
        return sorted(row.doc_id for row in rows_by_stage[stage_name])

    assert get_doc_ids("quality_rules") == [*range(41), 43, 44, 45]
    assert get_doc_ids("line_dedup") == [*range(41), 44, 45]
    assert get_doc_ids("simhash_near_dedup") == [*range(41), 44]
    assert {(row.text, row.n_chars) for row in rows_by_stage["simhash_near_dedup"]} == {
        (t, len(t)) for t in [*clean, generate_text(51)]
    }
    assert set(rows_by_stage["mix_sources"]) < set(rows_by_stage["simhash_near_dedup"])
    assert get_doc_ids("bpe_tokens") == get_doc_ids("mix_sources")
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) > 0
        for row in rows_by_stage["bpe_tokens"]
    )


@pytest.mark.parametrize("folder", ["awkward_corpus_dir", "empty_corpus_dir"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, folder):
    rows = corpus_pipeline.run(spark, request.getfixturevalue(folder)).collect()
    assert bool(rows) == (folder == "awkward_corpus_dir")
    assert all(row.round_trips for row in rows)
