"""The five published outputs: two boundary maps as GeoJSON and three census tables as CSV."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geocensus.functions.counts import (
    SETTLEMENT_TYPES,
    YOUNG_AGE_BANDS,
    sum_counts,
    age_columns,
    rounded_density,
    size_columns,
)
from geocensus.functions.geometry import GEOMETRY_TYPE, extent_columns
from geocensus.levels import DISTRICT, TITLE_COLUMNS, WARD, AdminLevel
from geocensus.operators import linkage
from geocensus.operators.cleaning import with_normalized_keys
from geocensus.plans.boundaries import as_is, build_units_with_area, build_refined_units
from geocensus.plans.census import COUNT_COLUMNS, normalize_report
from geocensus.sources.delimited import read_csv, write_csv
from geocensus.sources.delivery import (
    FileSelector,
    Delivery,
    TableStore,
    select_by_name,
)
from geocensus.sources.geojson import read_geojson, write_geojson
from geocensus.sources.tables import InputSource, Tables
from geocensus.storage import OutputFolder

# Maps each published household column to the settlement type and household sizes it aggregates.
HOUSEHOLD_BUCKETS = {
    "urban_1": ("urban", [1]),
    "urban_2": ("urban", [2]),
    "urban_3": ("urban", [3]),
    "urban_4": ("urban", [4]),
    "urban_5": ("urban", [5, 6, 7]),
    "rural_1_2": ("rural", [1, 2]),
    "rural_3": ("rural", [3]),
    "rural_4": ("rural", [4]),
    "rural_5": ("rural", [5, 6, 7]),
}
WARD_MAP_TABLES = ("national_districts", "national_wards", "survey_wards")


def link_to_boundaries(
    census_df: DataFrame,
    units_df: DataFrame,
    level: AdminLevel,
    count_cols: Sequence[str],
) -> DataFrame:
    """Add the id and `area_sqm` of every best match in `units_df` to normalized census rows.

    Tied matches repeat a row's counts under several ids, unmatched rows get a null id, and identical
    rows are deduplicated. Use the result for lookups only; use `ward_atlas` for aggregation.
    """
    label_cols = [*level.names, *(TITLE_COLUMNS[name] for name in level.names)]
    deduplicated_df = with_normalized_keys(
        census_df.select(*label_cols, *count_cols).distinct(), level.spelling
    )
    linked_df = linkage.find_all_matches(
        deduplicated_df, units_df, level, [*label_cols, *count_cols], ["area_sqm"]
    )
    return linked_df.select(level.id, *label_cols, "area_sqm", *count_cols).distinct()


def population_table(named: DataFrame, wards: DataFrame) -> DataFrame:
    """Build the published ward population table from the normalized population report."""
    return link_to_boundaries(named, wards, WARD, COUNT_COLUMNS).withColumn(
        "pop_density", rounded_density("total")
    )


def young_population_table(named: DataFrame, districts: DataFrame) -> DataFrame:
    """Build the published table of the population aged 15 to 34 from the normalized age report."""
    settlements_by_col = {
        "urban_15_34": ["urban"],
        "rural_15_34": ["rural"],
        "total_15_34": SETTLEMENT_TYPES,
    }
    totals_df = named.withColumns(
        {
            name: sum_counts(age_columns(settlements, YOUNG_AGE_BANDS))
            for name, settlements in settlements_by_col.items()
        }
    )
    linked_df = link_to_boundaries(
        totals_df, districts, DISTRICT, list(settlements_by_col)
    )
    return linked_df.withColumn("dense_15_34", rounded_density("total_15_34"))


def household_table(named: DataFrame, wards: DataFrame) -> DataFrame:
    """Build the published household table from the normalized household report. Single-size buckets preserve nulls."""
    cols_by_bucket = {
        name: size_columns([settlement], sizes)
        for name, (settlement, sizes) in HOUSEHOLD_BUCKETS.items()
    }
    bucket_exprs = {
        name: sum_counts(cols) if len(cols) > 1 else named[cols[0]]
        for name, cols in cols_by_bucket.items()
    }
    return link_to_boundaries(
        named.withColumns(bucket_exprs), wards, WARD, list(bucket_exprs)
    )


@dataclass(frozen=True)
class BoundaryOutput:
    """The refined boundaries of one administrative level, written as a directory of GeoJSON files."""

    name: str
    level: AdminLevel

    def write(self, inputs: InputSource, outputs: OutputFolder) -> None:
        """Overwrite the output with the refined boundaries built from `inputs`."""
        features_df = build_refined_units(inputs, self.level, geometry=as_is)
        write_geojson(features_df, outputs.claim(self.name).path, mode="overwrite")

    def read(self, outputs: OutputFolder, *columns: str) -> DataFrame:
        """Read the given columns of the written features, or all columns if none are given."""
        full_schema = dict.fromkeys(self.level.boundary_columns, "string") | {
            "geometry": GEOMETRY_TYPE
        }
        read_schema = {name: full_schema[name] for name in columns or full_schema}
        return read_geojson(
            outputs.root.spark, (outputs.root / self.name).path, read_schema
        )

    def publish(self, inputs: InputSource, outputs: OutputFolder) -> DataFrame:
        """Write the output and return each written feature's names and extent."""
        self.write(inputs, outputs)
        return self.read(outputs).select(
            *self.level.boundary_columns, *extent_columns("geometry")
        )


@dataclass(frozen=True)
class CensusOutput:
    """One census report linked to the boundaries of its level, written as a directory of CSV files."""

    name: str
    boundaries: BoundaryOutput
    report: str
    counts: Sequence[str]
    link: Callable[[DataFrame, DataFrame], DataFrame]

    @property
    def level(self) -> AdminLevel:
        """The administrative level of the boundaries that the report is linked to."""
        return self.boundaries.level

    def rows(self, inputs: InputSource, units_df: DataFrame) -> DataFrame:
        """Build the output rows by linking the report to `units_df`, which must include `area_sqm`."""
        return self.link(normalize_report(inputs, self.report, self.counts), units_df)

    def publish(self, inputs: InputSource, outputs: OutputFolder) -> DataFrame:
        """Write the output and return the written records."""
        path = outputs.claim(self.name).path
        output_df = self.rows(inputs, build_units_with_area(inputs, self.level))
        write_csv(output_df, path, mode="overwrite")
        return read_csv(inputs.spark, path, output_df.schema)


DISTRICT_BOUNDARIES = BoundaryOutput("district_boundaries", DISTRICT)
WARD_BOUNDARIES = BoundaryOutput("ward_boundaries", WARD)
WARD_POPULATION = CensusOutput(
    "ward_population",
    WARD_BOUNDARIES,
    "census_population",
    COUNT_COLUMNS,
    population_table,
)
DISTRICT_YOUNG_POPULATION = CensusOutput(
    "district_young_population",
    DISTRICT_BOUNDARIES,
    "census_age",
    age_columns(SETTLEMENT_TYPES, YOUNG_AGE_BANDS),
    young_population_table,
)
WARD_HOUSEHOLDS = CensusOutput(
    "ward_households",
    WARD_BOUNDARIES,
    "census_households",
    size_columns(SETTLEMENT_TYPES),
    household_table,
)


def load_delivery(
    tables: Tables,
    outputs: OutputFolder,
    required_tables: Sequence[str],
    file_selector: FileSelector | None = None,
    table_store: TableStore | None = None,
) -> Delivery:
    """Parse `required_tables` from source_files, and write the `unreadable_files` and `absent_kinds` reports."""
    delivery = Delivery(
        tables.read("source_files", "path", "content"),
        tables.rules,
        required_tables,
        file_selector,
        table_store,
    )
    outputs.write_table(delivery.unreadable(), "unreadable_files")
    for row in outputs.write_table(delivery.absent_kinds(), "absent_kinds").collect():
        logging.getLogger(__name__).warning(
            "The delivery has no readable file of the kind %s", row.kind
        )
    return delivery


def _publish(
    output: BoundaryOutput | CensusOutput,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
) -> DataFrame:
    return output.publish(
        Tables(spark, data_dir),
        OutputFolder.for_input(spark, data_dir, out_dir, output.name),
    )


def district_boundaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish district boundaries as GeoJSON, with normalized names and survey polygons for the surveyed city."""
    return _publish(DISTRICT_BOUNDARIES, spark, data_dir, out_dir)


def ward_boundaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ward boundaries as GeoJSON, with normalized names, parent units and survey polygons for the surveyed city."""
    return _publish(WARD_BOUNDARIES, spark, data_dir, out_dir)


def ward_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each census ward's population with its boundary id, area and density as CSV."""
    return _publish(WARD_POPULATION, spark, data_dir, out_dir)


def district_young_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each census district's population aged 15 to 34 with its boundary id, area and density as CSV."""
    return _publish(DISTRICT_YOUNG_POPULATION, spark, data_dir, out_dir)


def ward_households(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each census ward's urban and rural households by size with its boundary id and area as CSV."""
    return _publish(WARD_HOUSEHOLDS, spark, data_dir, out_dir)


def ward_boundaries_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish ward boundaries directly from delivered GeoJSON files and shapefiles, reporting unreadable files."""
    outputs = OutputFolder.for_input(
        spark, data_dir, out_dir, "ward_boundaries_from_files"
    )
    delivery = load_delivery(
        Tables(spark, data_dir), outputs, WARD_MAP_TABLES, select_by_name(file_names)
    )
    return WARD_BOUNDARIES.publish(delivery, outputs)


def ward_population_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the ward population directly from delivered workbooks and boundary files, reporting unreadable files."""
    outputs = OutputFolder.for_input(
        spark, data_dir, out_dir, "ward_population_from_files"
    )
    required_tables = [*WARD_MAP_TABLES, "census_population"]
    delivery = load_delivery(
        Tables(spark, data_dir), outputs, required_tables, select_by_name(file_names)
    )
    return WARD_POPULATION.publish(delivery, outputs)
