"""Load the input tables from raw GeoJSON files, shapefiles and workbooks."""

import re
from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocensus.rules import SURVEY_EPSG, NameRules
from geocensus.session import run_concurrently
from geocensus.sources.files import OK, path_ends_with, unreadable
from geocensus.sources.geojson import decode_geojson, geojson_features
from geocensus.sources.record_ranges import SIDECAR_EXTENSIONS
from geocensus.sources.shapefile import decode_shapefiles, shapefile_records
from geocensus.sources.tables import SCHEMAS
from geocensus.sources.workbook import decode_workbooks, extract_sheet_table
from geocensus.storage import materialize

TableStore = Callable[[DataFrame, str], DataFrame]
# Filters file rows to those that belong to one table.
FileSelector = Callable[[DataFrame, str], DataFrame]

FILE_NAMES = {
    "national_districts": "districts.geojson",
    "national_wards": "wards.geojson",
    "survey_districts": "survey_districts.shp",
    "survey_wards": "survey_wards.shp",
    "census_population": "population.xlsx",
    "census_age": "age.xlsx",
    "census_households": "households.xlsx",
}
# User-facing file kind for each table.
KIND_BY_TABLE = {table: name.partition(".")[0] for table, name in FILE_NAMES.items()}


def _fields(table: str) -> dict[str, str]:
    """Return the names and types of the table's columns that are read from properties, attributes or cells."""
    return {
        name: sql_type
        for name, sql_type in SCHEMAS[table].items()
        if name not in ("file", "row_no", "fid", "geometry")
    }


def select_by_name(file_names: Mapping[str, str] | None = None) -> FileSelector:
    """Return a selector that matches files by name in any directory. `file_names` overrides the default name per kind."""
    if unknown_kinds := set(file_names or ()) - set(KIND_BY_TABLE.values()):
        raise ValueError(
            f"Unknown kinds of file: {', '.join(sorted(unknown_kinds))}; use {', '.join(KIND_BY_TABLE.values())}"
        )

    def select_files(files: DataFrame, table: str) -> DataFrame:
        suffix = "/" + (file_names or {}).get(KIND_BY_TABLE[table], FILE_NAMES[table])
        return files.filter(
            path_ends_with(
                suffix,
                *(re.sub(r"\.shp$", sidecar, suffix) for sidecar in SIDECAR_EXTENSIONS),
            )
        )

    return select_files


def select_by_manifest(manifest: DataFrame) -> FileSelector:
    """Return a selector that matches files by the `kind` listed for their `path` in the manifest."""

    def select_files(files: DataFrame, table: str) -> DataFrame:
        manifest_paths = manifest.filter(
            F.col("kind") == KIND_BY_TABLE[table]
        ).selectExpr("path AS listed")
        main_file_path = F.regexp_replace(
            "path", rf"({'|'.join(map(re.escape, SIDECAR_EXTENSIONS))})\z", ".shp"
        )
        return files.join(
            manifest_paths, main_file_path == F.col("listed"), "left_semi"
        )

    return select_files


def decode_table(
    files: DataFrame,
    table: str,
    selector: FileSelector | None = None,
    epsg: int = SURVEY_EPSG,
) -> DataFrame:
    """Decode the source files of `table`. Shapefiles must use the coordinate reference system `epsg`."""
    table_files = (selector or select_by_name())(files, table)
    if table.startswith("national"):
        return decode_geojson(table_files, [name.upper() for name in _fields(table)])
    if table.startswith("survey"):
        return decode_shapefiles(table_files, _fields(table), epsg)
    return decode_workbooks(
        table_files, header_rows=1 if table == "census_population" else 2
    )


def extract_table_rows(decoded: DataFrame, table: str) -> DataFrame:
    """Extract the rows of `table` from the output of `decode_table`."""
    if table.startswith("national"):
        return geojson_features(decoded)
    if table.startswith("survey"):
        return shapefile_records(decoded)
    return extract_sheet_table(decoded, _fields(table)).withColumnRenamed(
        "path", "file"
    )


class Delivery:
    """The input `tables` of a job, decoded once from file rows (path, content).

    Every readable upload is included, so features may be duplicated. `store` takes each decoded
    table and its name and returns the persisted table; by default, tables are checkpointed.
    """

    has_copies = True

    def __init__(
        self,
        files: DataFrame,
        rules: NameRules,
        tables: Iterable[str] = tuple(FILE_NAMES),
        selector: FileSelector | None = None,
        store: TableStore | None = None,
    ):
        self.spark = files.sparkSession
        self.rules = rules

        def decode_and_store(table: str) -> tuple[str, DataFrame]:
            decoded = decode_table(
                files.select("path", "content"), table, selector, rules.survey_epsg
            )
            return table, (
                store(decoded, f"decoded_{table}") if store else materialize(decoded)
            )

        self._decoded = dict(
            run_concurrently(
                self.spark, [partial(decode_and_store, table) for table in tables]
            )
        )

    def read(self, table: str, *columns: str) -> DataFrame:
        """Return the given columns of a decoded table, or all columns if none are given."""
        return extract_table_rows(self._decoded[table], table).select(*columns or "*")

    def unreadable(self) -> DataFrame:
        """Return the path and status of each file that was skipped as unreadable."""
        return reduce(DataFrame.unionByName, map(unreadable, self._decoded.values()))

    def absent_kinds(self) -> DataFrame:
        """Return the `kind` of each required table that has no readable file."""
        readable_counts = (
            decoded.selectExpr(
                f"'{KIND_BY_TABLE[table]}' AS kind",
                f"count_if(status = '{OK}') AS n_readable",
            )
            for table, decoded in self._decoded.items()
        )
        return (
            reduce(DataFrame.union, readable_counts)
            .filter("n_readable = 0")
            .select("kind")
        )
