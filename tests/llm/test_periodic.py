import random
import re
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest

from geocensus.llm import periodic
from geocensus.llm.periodic import (
    LongestCommonExtensionIndex,
    collapse_periodic_runs,
    find_periodic_runs,
)
from geocensus.llm.queries import summarize_runs
from geocensus.llm.suffixes import append_terminators
from geocensus.llm.words import Ragged
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    sort_rows,
    make_prose,
    collect_sorted_tuples,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_repeats(words, min_words=24, min_repeats=3):
    """Return the periodic runs and the collapsed text by testing every period at every position."""
    runs = []
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        breaks = np.flatnonzero(
            np.concatenate([[True], symbols[period:] != symbols[:-period], [True]])
        )
        lengths = np.diff(breaks) - 1 + period
        is_long = lengths >= max(min_words, min_repeats * period)
        for start, length in zip(
            breaks[:-1][is_long].tolist(), lengths[is_long].tolist()
        ):
            segment = words[start : start + length]
            if not any(
                segment[shorter_period:] == segment[:-shorter_period]
                for shorter_period in range(1, period)
            ):
                runs.append((start, length, period))
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return sorted(runs, key=lambda run: run[::2]), " ".join(
        word for i, word in enumerate(words) if i not in dropped
    )


def make_repetitive_text(rng, depth):
    """Generate a synthetic word list with nested repeats."""
    if not depth:
        return rng.choices(["a", "b", "A", "é"], k=rng.randint(1, 3))
    segment = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_repetitive_text(rng, depth - 1)
    ]
    return (segment * 9)[
        : int(len(segment) * rng.uniform(1, 6))
    ] + make_repetitive_text(rng, 0)


def assert_equals_brute_force(spark, docs, **limits):
    rows = find_periodic_runs(make_df(spark, docs), **limits).collect()
    actual = (
        (row.doc_id, row.n_words, list(map(tuple, row.runs)), row.collapsed)
        for row in rows
    )
    expected = (
        (
            doc_id,
            len(split_words(text)),
            *brute_force_repeats(split_words(text), **limits),
        )
        for doc_id, text in docs
    )
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("size", [1, 2, 56, 57, 58, 400])
def test_longest_common_extensions_of_all_pairs(size):
    symbols = np.resize(np.array([0, 1, 0, 0, 256], np.int32), size)
    symbols[size // 2 :: 170] = 2
    terminated = [*symbols.tolist(), 300]
    pairs = [(i, j) for i in range(size + 1) for j in range(size + 1) if i != j]
    leading_groups = (
        next(groupby(a == b for a, b in zip(terminated[i:], terminated[j:])))
        for i, j in pairs
    )
    expected = [sum(matches) for _, matches in leading_groups]
    assert (
        LongestCommonExtensionIndex(np.array(terminated, np.int32))
        .lengths(*np.array(pairs).T)
        .tolist()
        == expected
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"min_words": 1, "min_repeats": 2}, {"min_words": 9, "min_repeats": 4}],
)
def test_nested_and_overlapping_runs_equal_brute_force(spark, limits):
    rng = random.Random(1)
    docs = [
        (i, rng.choice([" ", "\n", " \t"]).join(make_repetitive_text(rng, i % 4)))
        for i in range(200)
    ]
    assert_equals_brute_force(spark, docs, **limits)


def test_edge_case_rows_and_run_thresholds(spark):
    edge_cases = [
        "a " * 23,
        "a " * 24,
        make_prose(1, 9) * 3,
        (make_prose(1, 9) * 3).rsplit(None, 1)[0],
        make_prose(2, 3_000) * 4,
    ]
    assert_equals_brute_force(
        spark, EDGE_CASE_ROWS + list(enumerate(edge_cases, start=20))
    )
    assert find_periodic_runs(make_df(spark, [])).count() == 0


def remove_repeats(text):
    """Remove the repeated words found by brute force, along with the whitespace preceding each."""
    runs, _ = brute_force_repeats(split_words(text))
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    spaced_words = re.findall(r"\s*\S+|\s+", text or "", re.ASCII)
    return text and "".join(
        word for i, word in enumerate(spaced_words) if i not in dropped
    )


def test_collapse_preserves_whitespace_and_all_columns(spark):
    rng = random.Random(2)
    texts = (
        "".join(
            word + rng.choice([" ", "\n\n", "\t"])
            for word in make_repetitive_text(rng, 3)
        )
        for _ in range(60)
    )
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, start=30),
        (20, "  Menu:\n" + "Home\tNews\n" * 20 + "\n  Text"),
        (21, "a"),
    ]
    collapsed = collapse_periodic_runs(make_df(spark, rows))
    assert collapsed.columns == make_df(spark, rows).columns
    actual = collect_sorted_tuples(collapsed, "doc_id", "text")
    assert actual == sort_rows((doc_id, remove_repeats(text)) for doc_id, text in rows)
    assert (20, "  Menu:\nHome\tNews\n\n  Text") in actual
    assert collapse_periodic_runs(make_df(spark, [])).collect() == []


def test_collapses_very_long_single_word_run(spark):
    (row,) = find_periodic_runs(
        make_df(spark, [(1, "start " + "ha " * 500_000 + "end")])
    ).collect()
    assert (row.runs, row.collapsed) == ([(1, 500_000, 1)], "start ha end")


def test_skips_extension_queries_for_multiples_of_known_period(monkeypatch):
    query_counts = []
    original_lengths = LongestCommonExtensionIndex.lengths
    monkeypatch.setattr(
        LongestCommonExtensionIndex,
        "lengths",
        lambda *args: query_counts.append(len(args[1])) or original_lengths(*args),
    )
    text = append_terminators(Ragged.of_lengths(np.arange(30_000) % 3, [30_000]), 3)
    assert periodic._runs(text, 24, 3).tolist() == [[0, 30_000, 3]]
    assert sum(query_counts) == 2 * (30_000 // (24 - 3))


def test_summary_reports_digests_and_first_most_repeated_run(spark):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    docs = [(1, "p q r " * 9 + "a b " * 12 + "a " + "c d e f " * 12 + "c d"), (2, None)]
    summary = summarize_runs(find_periodic_runs(make_df(spark, docs)))
    assert collect_sorted_tuples(summary, *summary.columns) == [
        (
            1,
            3,
            27,
            25,
            2,
            12_500,
            digest("0,27,3\n27,25,2\n52,50,4\n"),
            digest("p q r a b c d e f"),
        ),
        (2, 0, None, None, None, None, digest(""), digest("")),
    ]
