"""Basic text metrics used by the heuristic filters."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geocensus.llm.text import null_to_empty
from geocensus.llm.words import (
    Ragged,
    byte_class,
    dictionary_encode_words,
    rebatch_by_bytes,
)
from geocensus.operators.grouping import null_safe_join
from geocensus.storage import materialize

# Characters that are frequent in markup and rare in prose.
SYMBOLS = "#$%&*|"

_COUNTED_BYTE_CLASSES = {
    "n_capitals": byte_class(string.ascii_uppercase.encode()),
    "n_symbols": byte_class(SYMBOLS.encode()),
}
_METRICS_SCHEMA = "n_words long, n_distinct_words long, n_code_points long, n_capitals long, n_symbols long"


def _compute_batch_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        texts = Ragged.of_bytes(batch["text"])
        words, _ = dictionary_encode_words(texts)
        sorted_keys = np.sort(
            np.repeat(np.arange(batch.num_rows) << 32, words.lengths) | words.values
        )
        metrics = {
            "n_words": words.lengths,
            "n_distinct_words": _count_by_row(
                np.diff(sorted_keys, prepend=-1), words.offsets
            ),
            "n_code_points": pc.utf8_length(batch["text"]).cast(pa.int64()),
            **{
                name: _count_by_row(in_class[texts.values], texts.offsets)
                for name, in_class in _COUNTED_BYTE_CLASSES.items()
            },
        }
        yield pa.record_batch(
            {name: batch[name] for name in batch.column_names if name != "text"}
            | metrics
        )


def _count_by_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def compute_text_metrics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each row's `doc_id`, `passthrough_cols` and full-text metrics, reading the text only once.

    The metrics are `n_words` (split on ASCII whitespace), `n_distinct_words` (exact match), `n_code_points`,
    `n_capitals` (A to Z), `n_symbols` (characters in `SYMBOLS`) and `is_copy` (a row with a smaller id has the same
    text, compared by SHA-256). Null text is treated as empty. Rows that share an id, or have null ids, do not count
    as duplicates of each other. Empty input yields empty output. Columns not passed through may have any name.
    """
    texts = docs.select(
        "doc_id", *passthrough_cols, null_to_empty("text").alias("text")
    )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    schema = StructType(
        texts.drop("text").schema.fields + StructType.fromDDL(_METRICS_SCHEMA).fields
    )
    metrics = materialize(texts.mapInArrow(_compute_batch_metrics, schema))
    # Include the id in the join key to avoid skew from heavily duplicated texts.
    first_occurrences = metrics.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("is_first")
    )
    flagged = null_safe_join(metrics, first_occurrences, ["doc_id", "digest"], "left")
    return flagged.withColumn(
        "is_copy", F.expr("doc_id IS NOT NULL AND is_first IS NULL")
    ).drop("digest", "is_first")
