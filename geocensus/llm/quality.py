"""Score text quality by comparing compressed sizes under dictionaries trained on good and bad examples."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocensus.llm.calibration import fit_logistic_regression, predict_probability
from geocensus.llm.text import evaluate_once, null_to_empty
from geocensus.storage import materialize

ROWS_PER_LABEL = 2_000
BYTES_PER_EXAMPLE = 32_768

_DICTIONARY_BYTES = 112_640
_COMPRESSION_LEVEL = 3
# A long text compresses mostly against its own history. Short blocks make all of it depend on the dictionary.
_BLOCK_BYTES = 512
# Smoothing constant: a text of this length carries the same weight as the prior for short texts.
_EVIDENCE_BYTES = 512
_N_FOLDS = 4


def _split_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    blocks = [block for text in texts for block in _split_blocks(text)]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few examples to train on, so fall back to using them as a raw-content dictionary.
        return b"".join(blocks)


def _compressed_sizes(dictionary: bytes, texts: Iterable[bytes]) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(len(compress(block)) for block in _split_blocks(text)) for text in texts],
        np.int64,
    )


def _build_features(text: Column, good_dict: bytes, bad_dict: bytes) -> list[Column]:
    """Return the normalized difference in compressed size, plus length and compressibility features to calibrate it.

    The difference is mostly noise for short texts and approaches zero for repetitive ones.
    """

    @F.arrow_udf("struct<good: long, bad: long>")
    def compute_sizes(texts: pa.Array) -> pa.Array:
        size_arrays = [
            _compressed_sizes(dictionary, (value.as_py() for value in texts))
            for dictionary in (good_dict, bad_dict)
        ]
        return pa.StructArray.from_arrays(size_arrays, ["good", "bad"])

    sizes = compute_sizes(null_to_empty(text).cast("binary"))
    scale = F.octet_length(text).cast("long") + _EVIDENCE_BYTES
    return [
        100 * (sizes["bad"] - sizes["good"]) / scale,
        _EVIDENCE_BYTES / scale,
        10 * sizes["good"] / scale,
    ]


@dataclass(frozen=True)
class CompressionClassifier:
    """Quality classifier with two zstandard dictionaries, calibration weights and the prior probability of a good text."""

    good: bytes
    bad: bytes
    weights: list[float]
    prior: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good. Null and empty texts fall back to the `prior`.

        The score depends only on the text, so identical texts get the same score and no shuffle is needed.
        """
        calibrated = predict_probability(
            self.weights, _build_features(text, self.good, self.bad)
        )
        return F.when(F.octet_length(text) > 0, calibrated).otherwise(self.prior)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = ROWS_PER_LABEL,
    bytes_per_example: int = BYTES_PER_EXAMPLE,
) -> CompressionClassifier:
    """Fit a classifier on the `docs` that `labels` (`doc_id`, `label`) marks as good (1) or bad (0).

    Training uses a bounded sample: up to `rows_per_label` documents per label, of any length, selected by a hash
    of their id. Each contributes up to `bytes_per_example` to the dictionaries, in evenly spaced blocks.
    Calibration scores each full example in Spark, using out-of-fold dictionaries.

    Null ids, other labels and empty texts are skipped, and duplicate labels and ids count once. Unless both
    classes have examples, every text scores the smoothed fraction of good labels, or 0.5 if there are no labels.
    Other columns are ignored, regardless of name.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    n_bad, n_good = valid_labels.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    prior = (n_good + 1) / (n_good + n_bad + 2)
    examples = materialize(_sample_examples(docs, valid_labels, rows_per_label))
    rows = sorted(
        examples.select(
            "draw", "label", "fold", _sample_excerpt(bytes_per_example).alias("text")
        ).collect()
    )
    texts = np.array([bytes(row.text) for row in rows], object)
    folds = np.array([row.fold for row in rows])
    is_good = np.array([row.label == 1 for row in rows], bool)
    if is_good.all() or not is_good.any():
        return CompressionClassifier(b"", b"", [math.log(prior / (1 - prior))], prior)

    def featurize_fold(fold: int) -> DataFrame:
        good_dict, bad_dict = (
            _train_dictionary(texts[(folds != fold) & label_mask])
            for label_mask in (is_good, ~is_good)
        )
        return examples.filter(F.col("fold") == fold).select(
            "draw", "label", *_build_features(F.col("text"), good_dict, bad_dict)
        )

    features = np.array(
        [
            row[2:]
            for row in sorted(
                reduce(DataFrame.union, map(featurize_fold, range(_N_FOLDS))).collect()
            )
        ]
    )
    weights = fit_logistic_regression(features, 1.0 * is_good, 1.0 * ~is_good)
    # Correct the intercept for the difference in class balance between the sample and the corpus.
    weights[0] += math.log(n_good / n_bad) - math.log(is_good.sum() / (~is_good).sum())
    return CompressionClassifier(
        _train_dictionary(texts[is_good]),
        _train_dictionary(texts[~is_good]),
        weights,
        prior,
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    """Return one full `text` per sampled id, with its `label`, id hash (`draw`) and a `fold` shared by duplicate texts."""
    labels = labels.withColumn("draw", F.xxhash64("doc_id"))
    samples = (
        labels.filter(F.col("label") == label).orderBy("draw").limit(rows_per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", F.col("text").cast("binary")).filter(
        F.length("text") > 0
    )
    examples = texts.join(
        F.broadcast(reduce(DataFrame.union, samples)), "doc_id"
    ).groupBy("draw", "label")
    return examples.agg(F.max("text").alias("text")).withColumn(
        "fold", F.crc32("text") % _N_FOLDS
    )


def _sample_excerpt(n_bytes: int) -> Column:
    """Return the binary `text`, downsampled to about `n_bytes` in evenly spaced blocks if it is longer than that."""
    n_blocks = max(n_bytes // _BLOCK_BYTES, 1)

    def sample_blocks(text: Column) -> Column:
        def append_block(acc: Column, i: Column) -> Column:
            start = F.floor(F.length(text) / n_blocks * i / _BLOCK_BYTES) * _BLOCK_BYTES
            return F.concat(acc, F.substring(text, start.cast("int") + 1, _BLOCK_BYTES))

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(n_blocks - 1)), F.lit(b""), append_block
        )

    return F.when(
        F.length("text") > n_bytes, evaluate_once(F.col("text"), sample_blocks)
    ).otherwise(F.col("text"))
