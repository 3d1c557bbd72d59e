import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from geocensus.llm import packing, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    make_tokenizer_edge_cases,
    sort_rows,
    read_table_rows,
    collect_sorted_tuples,
)

TOKENIZER_PATH = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def compute_expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, zlib.crc32(
                ids[start:end].tobytes()
            )


def get_fill_levels(assignments, capacity):
    fill_levels = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_tuples(assignments, "sequence_id", "offset", "length")
    ):
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
    assert max(fill_levels.values()) <= capacity
    return list(fill_levels.values())


def test_each_placement_minimizes_sum_of_squares():
    rng, capacity = random.Random(0), 12
    lengths = [rng.randint(1, capacity) for _ in range(400)]
    gaps = []

    def placement_cost(bin_index, length):
        new_gaps = [
            gap - length * (i == bin_index) for i, gap in enumerate([*gaps, capacity])
        ]
        return (
            sum(n * n for gap, n in Counter(new_gaps).items() if 0 < gap < capacity)
            if min(new_gaps) >= 0
            else 1e9
        )

    for length, chosen_bin in zip(
        lengths, packing.pack_sum_of_squares(lengths, capacity)
    ):
        assert placement_cost(chosen_bin, length) == min(
            placement_cost(i, length) for i in range(len(gaps) + 1)
        )
        gaps += [capacity] * (chosen_bin == len(gaps))
        gaps[chosen_bin] -= length


def test_edge_case_token_ids_match_tokenizer_across_many_groups(spark):
    rows = EDGE_CASE_ROWS + list(enumerate(make_tokenizer_edge_cases(3_000), 100))
    assignments = packing.assign_pieces_to_sequences(
        packing.tokenize_into_pieces(make_df(spark, rows), TOKENIZER_PATH, 32),
        32,
        pieces_per_group=500,
    )
    assert collect_sorted_tuples(assignments, *PIECE_COLUMNS) == sort_rows(
        compute_expected_pieces(rows, 32)
    )
    fill_levels = get_fill_levels(assignments, 32)
    assert sum(fill_levels) / len(fill_levels) > 0.95 * 32


def test_sample_sequence_count_is_near_lower_bound(spark, sample_dir):
    assignments = queries.packed_pieces(spark, sample_dir)
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_sorted_tuples(assignments, *PIECE_COLUMNS) == sort_rows(
        compute_expected_pieces(rows, 2048)
    )
    fill_levels = get_fill_levels(assignments, 2048)
    assert len(fill_levels) <= 1.01 * sum(fill_levels) / 2048 + 1


def test_sequences_contain_token_ids_of_their_pieces(spark):
    actual = [
        (
            piece.doc_id,
            piece.piece,
            zlib.crc32(row.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]),
        )
        for row in packing.pack_sequences(
            make_df(spark, EDGE_CASE_ROWS), TOKENIZER_PATH, 256
        ).collect()
        for piece in row.pieces
    ]
    assert sort_rows(actual) == sort_rows(
        (*piece[:2], piece[4]) for piece in compute_expected_pieces(EDGE_CASE_ROWS, 256)
    )


def test_duplicate_rows_with_null_ids_are_each_packed_once(spark):
    docs = spark.range(60_000).selectExpr("bigint(NULL) AS doc_id", "'a a a' AS text")
    ids = np.array(
        Tokenizer.from_file(TOKENIZER_PATH)
        .encode("a a a", add_special_tokens=False)
        .ids
        + [0],
        "<u4",
    )
    sequences = packing.pack_sequences(docs, TOKENIZER_PATH, 100 * len(ids))
    assert collect_sorted_tuples(sequences.groupBy("ids").count(), "ids", "count") == [
        (ids.tobytes() * 100, 600)
    ]


def test_duplicate_pieces_are_distributed_evenly_across_groups(spark):
    rows = [(None, "a a a")] * 1_450 + [(i, "b" * (i % 7)) for i in range(49)]
    assignments = packing.assign_pieces_to_sequences(
        packing.tokenize_into_pieces(make_df(spark, rows), TOKENIZER_PATH, 32),
        32,
        pieces_per_group=150,
    )
    assert collect_sorted_tuples(assignments, *PIECE_COLUMNS) == sort_rows(
        compute_expected_pieces(rows, 32)
    )
    get_fill_levels(assignments, 32)
    group_counts = Counter(
        sequence_id % 10
        for (sequence_id,) in collect_sorted_tuples(
            assignments.filter("doc_id IS NULL"), "sequence_id"
        )
    )
    assert group_counts == dict.fromkeys(range(10), 145)


def test_empty_input_returns_no_sequences(spark):
    assert packing.pack_sequences(make_df(spark, []), TOKENIZER_PATH).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize_into_pieces(
            make_df(spark, []), str(Path(TOKENIZER_PATH).with_name("word_bpe_49k.json"))
        )
