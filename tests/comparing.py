"""Run the reference SQL statements in DuckDB and compare tables regardless of row order."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from geocensus.sources.tables import SCHEMAS
from geocensus.statements import build_statement

# About 2 mm, the accuracy of the shorter series expansion used in the reference SQL.
_DEGREES_TOLERANCE = 2e-8
_RELATIVE_TOLERANCE = 1e-8


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference statement `name` against the tables in `data_dir`."""
    return _connect_duckdb(data_dir).sql(build_statement(name)).to_arrow_table()


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names and rows, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_columns = [
        name for name in actual.column_names if name not in float_columns
    ] + float_columns

    def to_sorted_rows(table: pa.Table) -> list[dict]:
        return table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()

    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        mismatched_columns = [
            name
            for name in sort_columns
            if not _values_match(name, actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def _values_match(column: str, actual, expected) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    if math.isnan(actual) or math.isnan(expected):
        return math.isnan(actual) and math.isnan(expected)
    if column.endswith(("lon", "lat")):
        return math.isclose(actual, expected, rel_tol=0, abs_tol=_DEGREES_TOLERANCE)
    return math.isclose(
        actual,
        expected,
        rel_tol=_RELATIVE_TOLERANCE,
        abs_tol=0.003 if column == "distance_m" else 0,
    )
