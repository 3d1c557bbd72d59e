import math
import zlib
from statistics import mean

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from geocensus.llm import queries
from geocensus.llm.quality import BYTES_PER_EXAMPLE, fit_classifier
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    make_prose,
    read_table_rows,
    collect_sorted_tuples,
)


def labels(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


def make_low_quality_text(seed, n_words):
    # Synthetic text, deliberately corrupted for the test.
    return make_prose(seed, n_words).upper().replace(" ", "$$ ")


def scores(spark, model, texts):
    scored = make_df(spark, list(enumerate(texts))).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in sorted(scored.collect())]


def test_held_out_sample_predictions_are_accurate_and_calibrated(spark, sample_dir):
    true_labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = [
        (row, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert mean(row.predicted == label for row, label in held_out) >= 0.97
    assert mean((row.score - label) ** 2 for row, label in held_out) < 0.03


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    queries.read_table(spark, sample_dir, "documents").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = queries.read_table(spark, sample_dir, "labels")
    labels_df.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert queries.fit_quality_model(spark, str(tmp_path)) == queries.fit_quality_model(
        spark, sample_dir
    )


def test_scores_use_full_text_and_handle_edge_case_rows(spark):
    rows = [
        (i, make_low_quality_text(i, 150) if i % 4 == 0 else make_prose(i, 150))
        for i in range(100, 300)
    ]
    label_rows = [(i, int(i % 4 != 0)) for i, _ in rows] + [
        (None, 1),
        (1, 1),
        (8, 1),
        (8, 1),
        (9, None),
        (-12, 1),
        (99, 0),
    ]
    model = fit_classifier(
        make_df(spark, rows + EDGE_CASE_ROWS),
        labels(spark, label_rows),
        rows_per_label=60,
    )
    good_score, bad_score, mostly_bad_score = scores(
        spark,
        model,
        [
            make_prose(1, 40_000),
            make_low_quality_text(1, 200),
            make_prose(1, 2_000) + make_low_quality_text(1, 30_000),
        ],
    )
    assert good_score > 0.9 and max(bad_score, mostly_bad_score) < 0.2
    edge_scores = scores(spark, model, [text for _, text in EDGE_CASE_ROWS])
    assert (
        edge_scores[:2] == [model.prior] * 2
        and edge_scores[7] == edge_scores[8]
        and all(0 <= score <= 1 for score in edge_scores)
    )


@pytest.mark.parametrize("marked, prior", [([], 0.5), ([(8, 1), (9, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, marked, prior):
    model = fit_classifier(make_df(spark, EDGE_CASE_ROWS), labels(spark, marked))
    assert scores(spark, model, [None, "text"]) == pytest.approx([prior] * 2)


def test_handles_one_example_per_class_and_empty_input(spark):
    model = fit_classifier(
        make_df(spark, EDGE_CASE_ROWS), labels(spark, [(4, 0), (6, 1)])
    )
    assert 0 <= scores(spark, model, ["text"])[0] <= 1
    empty_df = make_df(spark, [])
    assert (
        collect_sorted_tuples(
            empty_df.select(
                fit_classifier(empty_df, labels(spark, [])).score(F.col("text"))
            ),
            "*",
        )
        == []
    )


@pytest.fixture(scope="module")
def model_of_long_texts(spark):
    """Fit a model whose positive examples all exceed the per-example byte limit for a compression dictionary."""
    rows = [
        (i, make_prose(i, 7_000) if i % 2 else make_low_quality_text(i, 300))
        for i in range(40)
    ]
    assert len(rows[1][1]) > BYTES_PER_EXAMPLE
    return fit_classifier(
        make_df(spark, rows), labels(spark, [(i, i % 2) for i, _ in rows])
    )


def test_learns_class_with_only_very_long_texts(spark, model_of_long_texts):
    good_score, bad_score = scores(
        spark,
        model_of_long_texts,
        [make_prose(99, 7_000), make_low_quality_text(99, 300)],
    )
    assert good_score > 0.9 and bad_score < 0.1


def test_scores_match_blockwise_compression_reference(spark, model_of_long_texts):
    def compressed_size(text, dictionary):
        options = {
            "dict_data": zstandard.ZstdCompressionDict(dictionary),
            "write_content_size": False,
        }
        compressor = zstandard.ZstdCompressor(level=3, write_dict_id=False, **options)
        return sum(
            len(compressor.compress(text[start : start + 512]))
            for start in range(0, len(text), 512)
        )

    model = model_of_long_texts
    texts = [text for _, text in EDGE_CASE_ROWS if text] + [
        make_low_quality_text(1, 900)
    ]
    expected = []
    for text in map(str.encode, texts):
        good_size = compressed_size(text, model.good)
        bad_size = compressed_size(text, model.bad)
        scale = len(text) + 512
        features = [
            1,
            100 * (bad_size - good_size) / scale,
            512 / scale,
            10 * good_size / scale,
        ]
        expected.append(
            1
            / (
                1
                + math.exp(
                    -sum(weight * x for weight, x in zip(model.weights, features))
                )
            )
        )
    assert scores(spark, model, texts) == pytest.approx(expected)
