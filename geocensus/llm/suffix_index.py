"""Per-shard suffix arrays for a corpus, built on demand or persisted in a table.

Suffix sorting dominates the cost of a search. A `SuffixIndex` sorts each document once and reuses the result
for any number of benchmarks. As the corpus grows, only new documents are sorted.

A word is a maximal sequence of digits, letters and non-ASCII characters, with ASCII letters lowercased.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from geocensus.llm.rows import row_key
from geocensus.llm.suffixes import build_suffix_array, append_terminators
from geocensus.llm.text import null_to_empty
from geocensus.llm.words import (
    Ragged,
    byte_class,
    dictionary_encode_words,
    rebatch_by_bytes,
)
from geocensus.operators.grouping import broadcast_if_small
from geocensus.storage import Location

SHARD_BYTES = 2 << 20
ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

_SEPARATORS = byte_class(bytes(range(0x21)) + string.punctuation.encode() + b"\x7f")
_INDEX_DTYPE = np.dtype("<i4")
_ARRAY_FIELDS = ("word_lengths", "text_lengths", "symbols", "suffixes")
_INDEX_SCHEMA = f"row_keys array<{ROW_KEY_TYPE}>, vocabulary binary, " + ", ".join(
    f"{name} binary" for name in _ARRAY_FIELDS
)
# Each row is several megabytes and readers load whole row groups, so the writer must check the group size after every row.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def tokenize_lowercase(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return each text's lowercased words as vocabulary indices, along with the vocabulary."""
    return dictionary_encode_words(Ragged.of_bytes(pc.ascii_lower(texts)), _SEPARATORS)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `row_key` and `text`, replacing null text with an empty string."""
    return docs.select(row_key(), null_to_empty("text").alias("text"))


class SortedShard(NamedTuple):
    """A shard's `texts` as `vocabulary` indices, each followed by a terminator, and their suffix array `order`."""

    row_keys: pa.Array
    vocabulary: pa.Array
    texts: Ragged
    order: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "SortedShard":
        """Build a shard from a batch of `select_keyed_texts` rows, or deserialize it from one index row."""
        if "text" in batch.column_names:
            words, vocabulary = tokenize_lowercase(batch["text"])
            texts = append_terminators(words, len(vocabulary))
            return cls(
                batch["row_key"], vocabulary, texts, build_suffix_array(texts.values)
            )
        word_lengths, text_lengths, symbols, suffix_array = (
            np.frombuffer(batch[name][0].as_py(), _INDEX_DTYPE)
            for name in _ARRAY_FIELDS
        )
        vocabulary = Ragged.of_lengths(
            Ragged.of_bytes(batch["vocabulary"]).values, word_lengths
        ).to_binary()
        return cls(
            batch["row_keys"].flatten(),
            vocabulary,
            Ragged.of_lengths(symbols, text_lengths),
            np.int64(suffix_array),
        )

    def as_row(self) -> pa.RecordBatch:
        """Serialize the shard as one index row."""
        words = Ragged.of_bytes(self.vocabulary)
        named_arrays = zip(
            _ARRAY_FIELDS,
            (words.lengths, self.texts.lengths, self.texts.values, self.order),
        )
        row_keys = pa.ListArray.from_arrays([0, len(self.row_keys)], self.row_keys)
        serialized = {
            name: [values.astype(_INDEX_DTYPE).tobytes()]
            for name, values in named_arrays
        }
        return pa.record_batch(
            {"row_keys": row_keys, "vocabulary": [words.values.tobytes()]} | serialized
        )


def split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches of `select_keyed_texts` rows or index rows into one batch per shard for `SortedShard.of`."""
    for batch in batches:
        if "text" in batch.column_names:
            yield from rebatch_by_bytes([batch], shard_bytes)
        else:
            yield from (batch.slice(i, 1) for i in range(batch.num_rows))


def _build_index_rows(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        SortedShard.of(batch).as_row()
        for batch in rebatch_by_bytes(batches, shard_bytes)
    )


@dataclass(frozen=True)
class SuffixIndex:
    """An initially empty Parquet table at `path` with one row per shard: its vocabulary plus eight bytes per word."""

    spark: SparkSession
    path: str

    def shards(self) -> DataFrame:
        """Read the currently stored index rows."""
        if not Location(self.spark, self.path).exists():
            return self.spark.createDataFrame([], _INDEX_SCHEMA)
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(self.path)

    def lacking(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` and `text` of rows whose `row_key` is not indexed. Texts are not shuffled if few are new."""
        texts = select_keyed_texts(docs)
        indexed_keys = self.shards().selectExpr("explode(row_keys) AS row_key")
        if not indexed_keys.isEmpty():
            new_keys = (
                texts.select("row_key")
                .distinct()
                .join(indexed_keys.hint("merge"), "row_key", "left_anti")
            )
            texts = texts.join(broadcast_if_small(new_keys), "row_key", "left_semi")
        return texts.select("row_key.doc_id", "text")

    def add(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> "SuffixIndex":
        """Index the rows returned by `lacking`. This is idempotent, so it is safe to retry after a failure.

        Null and empty texts are indexed with no words, and a text larger than a shard is not split. Duplicate
        rows and null ids are indexed like any other row, and empty input adds nothing. The index is append-only,
        so both versions of an updated text remain searchable. Other columns are ignored, regardless of their names.
        """
        index_rows = select_keyed_texts(self.lacking(docs)).mapInArrow(
            partial(_build_index_rows, shard_bytes), _INDEX_SCHEMA
        )
        index_rows.write.options(**_WIDE_ROW_PARQUET_OPTIONS).parquet(
            self.path, mode="append", compression="none"
        )
        return self
