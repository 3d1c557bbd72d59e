import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from geocensus.llm import pieces, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    make_tokenizer_edge_cases,
    sort_rows,
    read_table_rows,
    collect_sorted_tuples,
)

MODEL_PATH = str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load(MODEL_PATH)


def test_encoding_of_piece_and_space_runs_matches_sentencepiece(library, model):
    rng, vocab = random.Random(0), list(model.ids)
    texts = vocab + ["".join(rng.choices(vocab, k=4)) for _ in range(10_000)]
    texts += [
        prefix + " " * n + suffix
        for n in range(70)
        for prefix in ("", "a")
        for suffix in ("", "the", "1")
    ]
    actual = pieces.Encoder(model).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual.rows()] == library.encode(texts)


def test_edge_case_round_trip_matches_sentencepiece(spark, library, model):
    rows = EDGE_CASE_ROWS + list(enumerate(make_tokenizer_edge_cases(3_000), 100))
    encoded = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    actual = pieces.encode_documents(make_df(spark, rows), model, read_back=True)
    assert collect_sorted_tuples(actual, "*") == sort_rows(
        (doc_id, ids, library.decode(ids)) for doc_id, ids in encoded
    )


def test_decoding_of_arbitrary_ids_matches_sentencepiece(spark, library, model):
    rng = random.Random(0)
    byte_ids = [model.byte_ids[byte] for byte in " a😀▁é".encode()]
    candidate_ids = [0, 1, 2, *byte_ids, *map(model.ids.get, (" ", "  ", " t", "in"))]
    rows = [
        (rng.choices(candidate_ids, k=rng.randint(0, 7)),) for _ in range(3_000)
    ] + [(None,), ([None, 272],)]
    decoded = make_df(spark, rows, given=pa.list_(pa.int32())).select(
        "given", pieces.decode_ids(F.col("given"), model)
    )
    for ids, text in decoded.collect():
        assert text == library.decode(
            [token_id for token_id in ids or [] if token_id is not None]
        ), ids


def test_sample_digests_match_sentencepiece(spark, library, sample_dir):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids = library.encode(text or "", add_eos=True)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), library.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_tuples(
        queries.piece_round_trip(spark, sample_dir), "*"
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark, model):
    assert pieces.encode_documents(make_df(spark, []), model).collect() == []
