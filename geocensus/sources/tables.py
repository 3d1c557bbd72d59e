"""The input tables and their declared schemas."""

from collections.abc import Callable
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.functions.counts import SETTLEMENT_TYPES, age_columns, size_columns
from geocensus.functions.geometry import GEOMETRY_TYPE
from geocensus.rules import NameRules
from geocensus.storage import Location, count_input_files

SURVEY_YEARS = (*range(2009, 2018), 2019)

_MIN_BYTES_PER_TASK = 192 * 1024
_MIN_BYTES_PER_SPLIT = 4 * 1024 * 1024
_MAX_BYTES_PER_TASK = 128 * 1024 * 1024


def _columns_of_type(sql_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, sql_type)


def _build_report_schema(labels: list[str], counts: list[str]) -> dict[str, str]:
    return (
        {"file": "string", "row_no": "bigint"}
        | _columns_of_type("string", *labels)
        | _columns_of_type("bigint", "total", *counts)
    )


def _settlement_band_columns(
    band_columns: Callable[[list[str]], list[str]],
) -> list[str]:
    return [
        column
        for settlement in SETTLEMENT_TYPES
        for column in (f"{settlement}_total", *band_columns([settlement]))
    ]


# Column names and SQL types for each table. Report columns follow the column order of the source sheet.
SCHEMAS: dict[str, dict[str, str]] = {
    "national_districts": {
        **_columns_of_type(
            "string", "gid_2", "gid_1", "name_1", "name_2", "type_2", "engtype_2"
        ),
        "geometry": GEOMETRY_TYPE,
    },
    "national_wards": {
        **_columns_of_type(
            "string",
            "gid_3",
            "gid_1",
            "name_1",
            "gid_2",
            "name_2",
            "name_3",
            "type_3",
            "engtype_3",
        ),
        "geometry": GEOMETRY_TYPE,
    },
    "later_wards": {
        "fid": "bigint",
        **_columns_of_type(
            "string",
            "gid_3",
            "gid_1",
            "name_1",
            "gid_2",
            "name_2",
            "name_3",
            "type_3",
            "engtype_3",
        ),
        "issued_at": "timestamp",
        "geometry": GEOMETRY_TYPE,
    },
    "survey_districts": {
        "fid": "bigint",
        **_columns_of_type("string", "dist_name", "dist_id"),
        **_columns_of_type(
            "double", *(f"pop_{year}" for year in SURVEY_YEARS), "shape_area"
        ),
        "geometry": GEOMETRY_TYPE,
    },
    "survey_wards": {
        "fid": "bigint",
        **_columns_of_type("string", "com_name", "dist_name", "com_id", "dist_id"),
        **_columns_of_type("double", "pop_2009", "pop_2019", "shape_area"),
        "geometry": GEOMETRY_TYPE,
    },
    "census_population": _build_report_schema(
        ["city", "district", "ward"], list(SETTLEMENT_TYPES)
    ),
    "census_age": _build_report_schema(
        ["city", "district"], _settlement_band_columns(age_columns)
    ),
    "census_households": _build_report_schema(
        ["city", "district", "ward"], _settlement_band_columns(size_columns)
    ),
    "name_rules": {
        "rule_no": "bigint",
        **_columns_of_type("string", "kind", "pattern", "replacement"),
    },
    "source_files": {"path": "string", "modified_at": "timestamp", "content": "binary"},
    "store_updates": {
        **_columns_of_type("bigint", "update_id", "store_id"),
        **_columns_of_type("string", "chain", "status", "city", "district", "ward"),
        **_columns_of_type("double", "lon", "lat", "floor_sqm"),
        **_columns_of_type("timestamp", "updated_at", "received_at"),
    },
    "census_revisions": {
        "revision_id": "bigint",
        **_columns_of_type("string", "city", "district", "ward"),
        "withdrawn": "boolean",
        **_columns_of_type("bigint", "total", *SETTLEMENT_TYPES),
        **_columns_of_type("timestamp", "issued_at", "received_at"),
    },
    "reviewed_pairs": {
        "pair_id": "bigint",
        **_columns_of_type("string", "city", "district", "ward", "gid_3"),
        "same_place": "boolean",
    },
}


class MissingColumnError(ValueError):
    """Raised when an input table is missing a required column."""


class InputSource(Protocol):
    """Interface for job inputs: stored `Tables`, or a `Delivery` of raw files."""

    spark: SparkSession
    rules: NameRules
    has_copies: bool

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns of a table in `SCHEMAS`, or all columns by default."""


def to_ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


class Tables:
    """Reads the Parquet tables at `<data_dir>/<name>.parquet`, each a single file or a directory."""

    has_copies = False

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = Location(spark, data_dir)
        self._declared: dict[str, DataFrame] = {}
        self._spread_over: dict[str, int | None] = {}

    @cached_property
    def rules(self) -> NameRules:
        """The rule set loaded from the name_rules table. Assign to this property to override it."""
        return NameRules.from_table(self.read("name_rules"))

    def location(self, table: str) -> Location:
        """Return the table's storage location."""
        return self._folder / f"{table}.parquet"

    def version(self, *tables: str) -> str:
        """Return a version string that changes whenever any of the given tables is rewritten."""
        return "\n".join(self.location(table).version() for table in tables)

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns of a table with their declared types, or all declared columns by default.

        Polygons and raw files are expensive to process, so they are repartitioned first if the
        file layout would leave most cores idle.
        """
        required_columns = columns or tuple(SCHEMAS[table])
        table_df = self._open(table)
        if missing := [
            name for name in required_columns if name not in table_df.columns
        ]:
            raise MissingColumnError(
                f"{self.location(table).path} lacks the columns {', '.join(missing)}"
            )
        df = table_df.selectExpr(*required_columns)
        if "geometry" not in required_columns and "content" not in required_columns:
            return df
        if table not in self._spread_over:
            self._spread_over[table] = self._useful_spread(table)
        return (
            df.repartition(self._spread_over[table]) if self._spread_over[table] else df
        )

    def _open(self, table: str) -> DataFrame:
        """Read only the declared columns that exist in the table, as Spark would silently fill missing ones with nulls."""
        if table not in self._declared:
            path = self.location(table).path
            existing_columns = {
                name.lower() for name in self.spark.read.parquet(path).columns
            }
            read_schema = {
                name: sql_type
                for name, sql_type in SCHEMAS[table].items()
                if name in existing_columns
            }
            if not read_schema:
                raise MissingColumnError(
                    f"{path} lacks the columns {', '.join(SCHEMAS[table])}"
                )
            self._declared[table] = self.spark.read.schema(to_ddl(read_schema)).parquet(
                path
            )
        return self._declared[table]

    def _useful_spread(self, table: str) -> int | None:
        """Return the target partition count, or None if the table's files and row groups give enough parallelism."""
        n_cores = self.spark.sparkContext.defaultParallelism
        table_df = self._open(table)
        n_input_partitions = count_input_files(table_df)
        if (
            n_input_partitions >= n_cores
            or (n_bytes := self.location(table).n_bytes())
            > n_cores * _MAX_BYTES_PER_TASK
        ):
            return None
        if n_bytes > _MIN_BYTES_PER_SPLIT:
            n_input_partitions = (
                table_df.select(F.spark_partition_id()).distinct().count()
            )
        n_target_partitions = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
        return (
            n_target_partitions
            if n_target_partitions > 2 * n_input_partitions
            else None
        )
