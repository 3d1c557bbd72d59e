"""Synthetic documents and helpers for verifying test results."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.statements import build_statement

SYLLABLES = [
    "ta",
    "ren",
    "Lo",
    "mi",
    "sha",
    "qué",
    "un",
    "ör",
    "bel",
    "di",
    "ko",
    "ast",
    "ne",
    "vi",
]
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row_key",
    "whole",
    "kept",
    "size",
    "node",
    "region",
    "score",
    "ids",
    "words",
    "shard",
    "host",
    "a.b",
]


def make_prose(seed: int, n_words: int) -> str:
    """Generate deterministic text from random pseudo-words, with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(word + rng.choice([" "] * 9 + [", ", ". ", ".\n"]) for word in words)


# Nulls, empty and very long texts, ties, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "ONE"),
    (6, "É é İ K \x00 😀 漢字"),
    (7, "é é İ K \x00 😀 漢字"),
    (8, make_prose(8, 60)),
    (8, make_prose(8, 60)),
    (9, make_prose(9, 40)),
    (9, make_prose(10, 40)),
    (None, make_prose(9, 40)),
    (None, make_prose(11, 30)),
    (None, None),
    (-12, make_prose(12, 40_000)),
    (2**62, "x" * 100_000),
]


def make_df(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a multi-partition DataFrame with `CONFLICTING_COLUMNS` added. The default schema is (doc_id, text)."""
    schema = pa.schema(column_types or {"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, ordered by `sort_rows`."""
    return sort_rows(map(tuple, rows.select(*columns).collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL statement `name` in DuckDB against the tables in `data_dir`."""
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "benchmark", "labels"):
        if (path := Path(data_dir, f"{table}.parquet")).exists():
            connection.read_parquet(str(path)).create_view(table)
    return connection.sql(build_statement(name)).to_arrow_table()


def make_tokenizer_edge_cases(n_texts: int) -> list[str]:
    """Generate random strings from characters that tokenizers often handle differently."""
    whitespace = "  \t\n\r\x85\N{NO-BREAK SPACE}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
    characters = (
        whitespace + "\x00▁'<.é漢😀𝔘\N{REPLACEMENT CHARACTER}\N{COMBINING ACUTE ACCENT}"
    )
    fragments = [*characters, " " * 9, "'s", "the", "aaa", "12", "<|endoftext|>", "<s>"]
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, 24))) for _ in range(n_texts)
    ]
