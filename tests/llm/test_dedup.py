import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from geocensus.llm import dedup, queries
from geocensus.llm.text import lower_ascii
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    make_tokenizer_edge_cases,
    sort_rows,
    ascii_lower,
    make_prose,
    run_reference_sql,
    collect_sorted_tuples,
)

ROWS = EDGE_CASE_ROWS + [
    (20, "a. b. "),
    (21, " b.a. "),
    (22, "a. a. "),
    (23, "A. B. "),
    (24, make_prose(12, 40_000) + "!"),
]


def brute_force_dedup(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if ascii_lower(other_text) == ascii_lower(text)
        ]
        keep_id = max(
            (member_id for member_id in group_ids if member_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, sha256(
            ascii_lower(text).encode()
        ).hexdigest()


@pytest.mark.parametrize(
    "options", [{}, {"chunk_bytes": 2, "fingerprint": lambda chunk: F.crc32(chunk) % 2}]
)
def test_edge_cases_match_brute_force_despite_fingerprint_collisions(spark, options):
    result_df = dedup.find_exact_duplicates(make_df(spark, ROWS), **options).drop(
        "row_key"
    )
    assert collect_sorted_tuples(result_df, "*") == sort_rows(brute_force_dedup(ROWS))


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    text = make_prose(0, 20_000)
    chunks_df = make_df(spark, [(1, text), (2, "New. " + text)]).select(
        "doc_id", dedup.content_defined_chunks(F.col("text"))
    )
    (_, chunks), (_, edited_chunks) = collect_sorted_tuples(chunks_df, "*")
    assert "".join(chunks) == text and len(chunks) > 30
    assert len(set(chunks) - set(edited_chunks)) <= 1


@pytest.mark.parametrize(
    "letters",
    [range(0x4E00, 0x5200), range(0xE01, 0xE2F), range(0x1F600, 0x1F640), b"acgt"],
)
def test_insertion_changes_at_most_two_chunks_without_sentence_boundaries(
    spark, letters
):
    text = "".join(map(chr, random.Random(1).choices(letters, k=40_000)))
    edited_texts = [text[:pos] + "+" + text[pos:] for pos in range(0, 40_000, 4_000)]
    chunks_df = make_df(spark, list(enumerate([text, *edited_texts]))).select(
        "doc_id", dedup.content_defined_chunks(F.col("text"))
    )
    chunks, *edited_chunk_lists = (
        doc_chunks for _, doc_chunks in sorted(chunks_df.collect())
    )
    assert "".join(chunks) == text and len(chunks) > 10
    assert all(
        len(set(chunks) - set(edited_chunks)) <= 2
        for edited_chunks in edited_chunk_lists
    )


def test_input_is_scanned_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = make_df(spark, ROWS).select("doc_id", "text")
    assert (
        dedup.find_exact_duplicates(
            docs_df.mapInArrow(count_rows, docs_df.schema)
        ).count()
        == rows_read.value
        == len(ROWS)
    )


def test_lower_ascii_only_lowercases_ascii_letters(spark):
    rows = [(0, f"{text}Z{text.upper()}") for text in make_tokenizer_edge_cases(500)]
    for text, actual in (
        make_df(spark, rows).select("text", lower_ascii(F.col("text"))).collect()
    ):
        assert actual == ascii_lower(text)


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = make_df(spark, ROWS)
    deduped_df = dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == sort_rows(
        {row for row, expected in zip(ROWS, brute_force_dedup(ROWS)) if expected[3]}
    )


def test_query_matches_reference_sql_on_sample(spark, sample_dir):
    assert_same_rows(
        queries.duplicate_texts(spark, sample_dir),
        run_reference_sql("duplicate_texts", sample_dir),
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup.find_exact_duplicates(make_df(spark, [])).collect() == []
