import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from geocensus.llm import decontamination, queries
from geocensus.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from geocensus.llm.suffix_index import SuffixIndex
from geocensus.llm.suffixes import common_prefix_lengths, build_suffix_array
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    sort_rows,
    ascii_lower,
    make_prose,
    run_reference_sql,
    collect_sorted_tuples,
)

# Synthetic benchmark items: short, long, duplicated, without words, and with a null ID.
EDGE_CASE_ITEMS = [
    (10, " ".join(make_prose(8, 60).split()[5:25]).replace("ta", "TA")),
    (9, make_prose(8, 60)),
    (9, make_prose(8, 60)),
    (2, "One!"),
    (3, "é İ"),
    (4, None),
    (5, " ... "),
    (None, make_prose(11, 30)),
    (6, make_prose(12, 40_000)),
    (7, " ".join(make_prose(10, 40).split()[:9]) + " and a tenth word that differs"),
]


def make_benchmark_df(spark, items):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(docs, items, window_words):
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window_words, 0) + 1 if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window_words]), set()
            ).add(item_id)
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in docs):
        matched_positions, matched_ids = set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        span_bounds = sorted(matched_positions ^ {pos + 1 for pos in matched_positions})
        yield doc_id, len(words), len(matched_positions), list(
            zip(span_bounds[::2], span_bounds[1::2])
        ), sorted(map(str, matched_ids - {None}))


def collect_contamination(result_df):
    rows = result_df.collect()
    return sort_rows(
        (row.doc_id, row.n_words, row.n_hit, list(map(tuple, row.spans)), row.item_ids)
        for row in rows
    )


def make_overlapping_texts(seed, n_texts, max_words):
    """Generate texts from a three-word vocabulary so that they overlap heavily."""
    rng = random.Random(seed)
    return [
        (i, " ".join(rng.choices("aabc", k=rng.randint(0, max_words))))
        for i in range(n_texts)
    ]


def test_suffix_array_and_common_prefix_lengths_match_brute_force():
    rng = np.random.default_rng(1)
    for size, n_symbols in [(0, 1), (1, 1), (300, 1), (300, 2), (300, 70_000)]:
        symbols = np.append(np.tile(rng.integers(n_symbols, size=size), 2), n_symbols)
        symbol_list = symbols.tolist()
        assert build_suffix_array(symbols).tolist() == sorted(
            range(len(symbol_list)), key=lambda i: symbol_list[i:]
        )
        other_symbols = np.append(symbols[:-1], -1)
        starts, other_starts = rng.integers(len(symbol_list), size=(2, 3_000))
        expected = [
            next(
                k
                for k in range(len(symbol_list))
                if symbol_list[i + k] != other_symbols[j + k]
            )
            for i, j in zip(starts, other_starts)
        ]
        assert (
            common_prefix_lengths(symbols, starts, other_symbols, other_starts).tolist()
            == expected
        )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 200}])
def test_contamination_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    docs = make_overlapping_texts(1, 150, 60)
    items = [item for item in make_overlapping_texts(2, 24, 16) if len(item[1]) > 6]
    result_df = find_contamination(
        make_df(spark, docs), make_benchmark_df(spark, items), window_words=7, **sizes
    )
    assert collect_contamination(result_df) == sort_rows(
        brute_force_contamination(docs, items, 7)
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    result_df = find_contamination(
        make_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, EDGE_CASE_ITEMS)
    )
    assert collect_contamination(result_df) == sort_rows(
        brute_force_contamination(EDGE_CASE_ROWS, EDGE_CASE_ITEMS, 10)
    )


def test_repeated_word_does_not_cause_quadratic_blowup(spark):
    docs = [(1, "ha " * 200_000), (2, "ha " * 9)]
    items = [(1, "ha " * 2_000)]
    result_df = find_contamination(
        make_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert collect_sorted_tuples(result_df, "doc_id", "n_hit") == [(1, 200_000), (2, 0)]


def test_prefix_shared_by_all_items_is_matched_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(decontamination, "_ITEM_IDS_AT_ONCE", 5_000)
    ids = [str(i) for i in range(500)]
    instruction = make_prose(1, 40)
    items = decontamination._Items(
        pa.table({"item_id": ids, "text": [instruction + i for i in ids]})
    )
    docs = pa.record_batch(
        {
            "row_key": range(1_500),
            "text": [instruction, "clean", f"so {instruction} 7"] * 500,
        }
    )
    tracemalloc.start()
    batches = list(decontamination._find_matching_windows(10, items, [docs]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pa.concat_batches(batches)["item_ids"].to_pylist() == [ids, [], ids] * 500
    # Materializing one integer per (document, window, item) would take 124 MB.
    assert len(batches) > 50 and peak_bytes < 15_000_000


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 200}])
def test_longest_match_lengths_and_positions_match_brute_force(spark, sizes):
    docs = [
        *make_overlapping_texts(3, 40, 40),
        (None, "a b c c c c c z"),
        (-1, "a a a a"),
        (-1, "b a a a a"),
        (50, None),
    ]
    items = [*make_overlapping_texts(4, 12, 20), (20, "c c z y a"), (21, None)]
    expected = []
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in items
    ):
        for start in range(len(item_words)):
            candidates = [
                (-n, doc_id is None, doc_id, pos)
                for doc_id, words in (
                    (doc_id, split_words(text)) for doc_id, text in docs
                )
                for pos in range(len(words))
                for n in range(1, len(item_words) - start + 1)
                if words[pos : pos + n] == item_words[start : start + n]
            ]
            expected += [
                (str(item_id), start, -n, doc_id, pos)
                for n, _, doc_id, pos in sorted(candidates)[:1]
            ]
    result_df = longest_matches(
        make_df(spark, docs), make_benchmark_df(spark, items), **sizes
    )
    assert collect_sorted_tuples(result_df, *result_df.columns) == sort_rows(expected)


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs_df = make_df(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, make_prose(9, 40))])
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(
        row for row in EDGE_CASE_ROWS if row[1] != make_prose(9, 40)
    )


def test_incremental_index_is_idempotent_and_matches_full_scan(spark, tmp_path):
    index = SuffixIndex(spark, str(tmp_path / "index"))
    extra_docs = make_overlapping_texts(1, 60, 60)
    items = make_overlapping_texts(2, 9, 16) + EDGE_CASE_ITEMS
    docs = [*EDGE_CASE_ROWS, *((1_000 + i, text) for i, text in extra_docs)]
    benchmark_df = make_benchmark_df(spark, items)
    assert find_contamination(index, benchmark_df).count() == 0
    for batch in ([], EDGE_CASE_ROWS, docs, docs):
        index.add(make_df(spark, batch), shard_bytes=300)
    assert collect_contamination(find_contamination(index, benchmark_df)) == sort_rows(
        brute_force_contamination(docs, items, 10)
    )
    assert_same_rows(
        longest_matches(index, benchmark_df),
        longest_matches(make_df(spark, docs), benchmark_df),
    )


def test_drop_contaminated_is_correct_with_stale_index(spark, tmp_path):
    leaked_text = make_prose(1, 30)
    clean_text = make_prose(2, 30)
    index = SuffixIndex(spark, str(tmp_path / "index")).add(
        make_df(spark, [(1, leaked_text), (2, leaked_text), (3, clean_text)])
    )
    docs_df = make_df(
        spark,
        [
            (1, leaked_text),
            (2, clean_text),
            (3, leaked_text),
            (4, leaked_text),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, leaked_text)]), index=index
    )
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(
        [(2, clean_text), (None, None)]
    )


def test_empty_tables(spark):
    assert drop_contaminated(
        make_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        longest_matches(
            make_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
        ).count()
        == 0
    )
    for operator in (find_contamination, longest_matches):
        assert (
            operator(
                make_df(spark, []), make_benchmark_df(spark, EDGE_CASE_ITEMS[:3])
            ).count()
            == 0
        )


def test_query_matches_reference_sql_without_shuffle(spark, sample_dir):
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    expected = run_reference_sql("benchmark_overlap", sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(result_df, expected)
