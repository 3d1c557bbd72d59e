from statistics import mean

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    ascii_lower,
    make_prose,
    read_table_rows,
    collect_sorted_tuples,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path):
    packed = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name)) for name in list(STAGES)[:3]
    ]
    assert all(
        docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for docs in stage_outputs
    )
    quality_filtered, exact_deduped, near_deduped = (
        dict(collect_sorted_tuples(docs, "doc_id", "text")) for docs in stage_outputs
    )
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    assert (
        mean((doc_id in quality_filtered) == label for doc_id, label in labels) > 0.98
    )
    assert set(exact_deduped) == set(
        {
            ascii_lower(text): doc_id
            for doc_id, text in sorted(quality_filtered.items())
        }.values()
    )
    assert set(near_deduped) < set(exact_deduped)
    assert {doc_id for (doc_id,) in collect_sorted_tuples(packed, "doc_id")} == set(
        near_deduped
    )


def test_keeps_lowest_id_among_near_duplicates(spark, sample_dir):
    passage = make_prose(1, 200)
    rows = [
        (3, passage),
        (2, passage + make_prose(2, 20)),
        (1, passage + make_prose(3, 200)),
        (0, make_prose(4, 200)),
    ]
    assert collect_sorted_tuples(
        STAGES["ngram_jaccard_join"](spark, make_df(spark, rows), sample_dir), "doc_id"
    ) == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    "name, n_rows", [("exact_dedup", 11), ("ngram_jaccard_join", 13)]
)
def test_deduplicates_edge_case_rows_and_preserves_schema(
    spark, sample_dir, name, n_rows
):
    docs = make_df(spark, EDGE_CASE_ROWS)
    deduped = STAGES[name](spark, docs, sample_dir)
    rows = collect_sorted_tuples(deduped, "doc_id", "text")
    assert (
        deduped.dtypes == docs.dtypes
        and len(set(rows) & set(EDGE_CASE_ROWS)) == len(rows) == n_rows
    )


def test_classifies_and_packs_edge_case_rows(spark, sample_dir):
    docs = make_df(spark, EDGE_CASE_ROWS)
    filtered = STAGES["quality_classifier"](spark, docs, sample_dir)
    assert filtered.dtypes == docs.dtypes and {(1, None), (2, "")} <= set(
        collect_sorted_tuples(filtered, "doc_id", "text")
    ) <= set(EDGE_CASE_ROWS)
    assert STAGES["best_fit_packing"](spark, docs, sample_dir).filter(
        "piece = 0"
    ).count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, sample_dir, name):
    assert STAGES[name](spark, make_df(spark, []), sample_dir).collect() == []
