"""Read and audit delivered source files, and export tables as GeoJSON and CSV."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.functions import geometry
from geocensus.operators.grouping import null_safe_join
from geocensus.plans.atlas import ATLAS_COLUMNS, build_atlas
from geocensus.plans.boundaries import as_is
from geocensus.plans.census import COUNT_COLUMNS, flatten_report
from geocensus.sources.blocks import with_digests
from geocensus.sources.delimited import read_csv, write_csv
from geocensus.sources.delivery import decode_table, extract_table_rows
from geocensus.sources.files import OK, path_ends_with
from geocensus.sources.geojson import (
    GEOJSON_ENDINGS,
    check_geojson,
    decode_geojson,
    geojson_features,
    extract_geometry_types,
    read_feature_lines,
    read_geojson,
    write_feature_lines,
    write_geojson,
)
from geocensus.sources.shapefile import decode_shapefiles, shapefile_records
from geocensus.sources.tables import SCHEMAS, Tables
from geocensus.sources.workbook import (
    validate_workbooks,
    decode_workbooks,
    extract_sheet_cells,
)
from geocensus.storage import OutputFolder, materialize


def _read_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("source_files", "path", "content")


def _part_count_columns() -> list[Column]:
    return [
        geometry.n_polygons("geometry").alias("n_polygons"),
        geometry.n_rings("geometry").alias("n_rings"),
    ]


def scan_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features of all readable GeoJSON files, with their names, polygon and ring counts, and bounding boxes."""
    properties = ["gid_2", "gid_3", "name_1", "name_2", "name_3", "type_2", "type_3"]
    files = _read_source_files(spark, data_dir).filter(path_ends_with(".geojson"))
    features = geojson_features(
        decode_geojson(files, [name.upper() for name in properties])
    )
    return features.select(
        "path",
        "feature_no",
        *properties,
        *_part_count_columns(),
        *geometry.extent_columns("geometry"),
    )


def geometry_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and unparseable features per geometry type in each readable GeoJSON file.

    Unparseable features would be published without a geometry. `first_unread` is the zero-based index of the first one.
    """
    features = extract_geometry_types(
        decode_geojson(
            _read_source_files(spark, data_dir).filter(path_ends_with(*GEOJSON_ENDINGS))
        )
    )
    return features.groupBy("path", "geometry_type").agg(
        F.count("*").alias("n_features"),
        F.count_if("is_unread").alias("n_unread"),
        F.min(F.when(F.col("is_unread"), F.col("feature_no"))).alias("first_unread"),
    )


def scan_shapefile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records of all readable shapefiles, with attributes, geometry counts and planar area in the source CRS."""
    fields = {
        **dict.fromkeys(["com_name", "dist_name", "com_id", "dist_id"], "string"),
        "pop_2019": "double",
    }
    n_polygons = geometry.n_polygons("geometry")
    return shapefile_records(
        decode_shapefiles(_read_source_files(spark, data_dir), fields)
    ).select(
        "path",
        "record_no",
        *fields,
        n_polygons.alias("n_polygons"),
        (geometry.n_rings("geometry") - n_polygons).alias("n_holes"),
        geometry.n_vertices("geometry").alias("n_vertices"),
        geometry.planar_area("geometry").alias("area_sqm"),
    )


def scan_excel(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw rows of all readable population workbooks, numbered in sheet order."""
    decoded = decode_table(_read_source_files(spark, data_dir), "census_population")
    return extract_table_rows(decoded, "census_population").withColumnRenamed(
        "file", "path"
    )


def scan_excel_multiheader(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells of all readable age and household workbooks, with their group and band headers."""
    files = _read_source_files(spark, data_dir).filter(
        path_ends_with("/age.xlsx", "/households.xlsx")
    )
    return extract_sheet_cells(decode_workbooks(files, header_rows=2))


def source_file_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each delivered file, link duplicates to their original, and quarantine unreadable files."""
    files = with_digests(_read_source_files(spark, data_dir)).withColumn(
        "format", F.substring_index("path", ".", -1)
    )
    validation_results = [
        check_geojson(files.filter(path_ends_with(".geojson"))),
        validate_workbooks(files.filter(path_ends_with(".xlsx"))),
        decode_shapefiles(files),
    ]
    validated = materialize(reduce(DataFrame.unionByName, validation_results))
    audit_columns = ["path", "format", "n_bytes", "status"]
    outputs = OutputFolder.for_input(spark, data_dir, out_dir, "source_file_audit")
    outputs.write_table(
        validated.filter(f"status != '{OK}'").select(*audit_columns),
        "quarantined_files",
    )
    originals = (
        validated.filter(f"status = '{OK}'")
        .groupBy("status", "digest")
        .agg(F.min("path").alias("original"))
    )
    with_originals = null_safe_join(validated, originals, ["status", "digest"], "left")
    return with_originals.selectExpr(
        *audit_columns, "nullif(original, path) AS copy_of"
    )


def sink_geojson(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the national wards as GeoJSON partitioned by city, then read back and summarize each feature."""
    path = (
        OutputFolder.for_input(spark, data_dir, out_dir, "sink_geojson")
        .claim("wards_by_city")
        .path
    )
    write_geojson(
        Tables(spark, data_dir).read("national_wards"),
        path,
        mode="overwrite",
        split_by="gid_1",
    )
    return read_geojson(spark, path, SCHEMAS["national_wards"]).select(
        "gid_3",
        "gid_1",
        "name_3",
        "type_3",
        *_part_count_columns(),
        geometry.n_vertices("geometry").alias("n_vertices"),
        geometry.area_sqm("geometry").alias("area_sqm"),
    )


def export_feature_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the atlas as line-delimited GeoJSON, which other tools can load in parallel, and read it back.

    `area_sqm` is recomputed from the geometry that was read back.
    """
    path = (
        OutputFolder.for_input(spark, data_dir, out_dir, "export_feature_lines")
        .claim("atlas_features")
        .path
    )
    wards = build_atlas(Tables(spark, data_dir), geometry=as_is).select(
        *ATLAS_COLUMNS, "geometry"
    )
    write_feature_lines(wards, path, mode="overwrite")
    features = read_feature_lines(spark, path, dict(wards.drop("geometry").dtypes))
    return features.withColumn("area_sqm", geometry.area_sqm("geometry")).select(
        *ATLAS_COLUMNS
    )


def sink_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Losslessly export the flattened population report as CSV, and return the records read back."""
    path = (
        OutputFolder.for_input(spark, data_dir, out_dir, "sink_csv")
        .claim("census_rows")
        .path
    )
    census_rows = flatten_report(
        Tables(spark, data_dir), "census_population", COUNT_COLUMNS
    )
    write_csv(census_rows, path, mode="overwrite")
    return read_csv(spark, path, census_rows.schema)
