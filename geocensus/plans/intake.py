"""Ingest delivered files with any file name, WGS 84-based CRS or Windows encoding."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.functions import geometry
from geocensus.functions.names import lookup_value
from geocensus.functions.projections import from_utm_sql
from geocensus.rules import SURVEYED_CITY
from geocensus.session import arrow_batches_of
from geocensus.sources.delivery import KIND_BY_TABLE
from geocensus.sources.files import OK, path_ends_with, unreadable
from geocensus.sources.geojson import decode_geojson, read_geojson, write_geojson
from geocensus.sources.shapefile import (
    BAD_ENCODING,
    UNKNOWN_GRID,
    decode_shapefiles,
    decode_shapefiles_with_properties,
)
from geocensus.sources.sidecars import WGS84_EPSG
from geocensus.sources.tables import SCHEMAS, Tables
from geocensus.sources.workbook import decode_workbooks
from geocensus.storage import OutputFolder, materialize

UNKNOWN, ABSENT = "unknown", "absent"

_FOLDER_SQL = "regexp_extract(path, '(?s)^(.*)/', 1) AS folder"
_FILE_BYTES_PER_BATCH = 2 * 1024 * 1024


def convert_shapefiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each shapefile to GeoJSON using its declared CRS and encoding, then read back and summarize each record.

    Each shapefile is written to its own folder of `.geojson` files with all its attributes. A shapefile with an unknown
    CRS or a bad encoding yields one row with that outcome, and is listed in `unconverted_files` with the unreadable ones.
    """
    outputs = OutputFolder.for_input(spark, data_dir, out_dir, "convert_shapefiles")
    decoded = materialize(
        decode_shapefiles_with_properties(
            Tables(spark, data_dir).read("source_files", "path", "content")
        )
    )
    skipped = outputs.write_table(unreadable(decoded), "unconverted_files")

    reprojected = from_utm_sql("epsg").of_geometry("geometry")
    wgs84_geometry = F.when(F.col("epsg") == WGS84_EPSG, F.col("geometry")).otherwise(
        reprojected
    )
    features = decoded.selectExpr("path", "epsg", "inline(records)").select(
        F.expr(
            "right(regexp_replace(path, '[^A-Za-z0-9]+', '_'), 100) || '-' || left(md5(path), 16) AS shapefile"
        ),
        "properties",
        geometry.orient_rings(wgs84_geometry).alias("geometry"),
    )
    path = outputs.claim("converted_shapefiles").path
    write_geojson(
        features,
        path,
        mode="overwrite",
        split_by="shapefile",
        json_properties="properties",
    )

    lineage_fields = {
        "source_path": "string",
        "source_record": "bigint",
        "source_epsg": "int",
    }
    data_fields = {
        "com_name": "string",
        "dist_name": "string",
        "geometry": geometry.GEOMETRY_TYPE,
    }
    converted = read_geojson(spark, path, lineage_fields | data_fields).select(
        F.col("source_path").alias("path"),
        F.col("source_record").alias("record_no"),
        F.lit("converted").alias("outcome"),
        F.col("source_epsg").alias("epsg"),
        "com_name",
        "dist_name",
        geometry.n_polygons("geometry").alias("n_polygons"),
        *geometry.extent_columns("geometry"),
    )
    rejected = skipped.filter(F.col("status").isin(UNKNOWN_GRID, BAD_ENCODING)).toDF(
        "path", "outcome"
    )
    return converted.unionByName(rejected, allowMissingColumns=True)


def _classify_files_by_content(files: DataFrame) -> DataFrame:
    """Return each file's `path`, `status`, inferred `kind` (null if unrecognized) and `maps_surveyed_city` flag."""

    def any_feature_sql(condition: str) -> str:
        return f"exists(features.properties, properties -> {condition})"

    geojson_files = decode_geojson(
        files.filter(path_ends_with(".geojson")), properties=None
    ).selectExpr(
        "path",
        "status",
        f"""CASE WHEN {any_feature_sql("map_contains_key(properties, 'GID_3')")} THEN 'wards'
                 WHEN {any_feature_sql("map_contains_key(properties, 'GID_2')")} THEN 'districts' END AS kind""",
        any_feature_sql(f"try_element_at(properties, 'NAME_1') = '{SURVEYED_CITY}'")
        + " AS maps_surveyed_city",
    )
    shapefiles = decode_shapefiles(files, fields={}).selectExpr(
        "path",
        "status",
        """CASE WHEN array_contains(field_names, 'com_name') THEN 'survey_wards'
                WHEN array_contains(field_names, 'dist_name') THEN 'survey_districts' END""",
        "false",
    )
    # Classify workbooks by column count: a sheet has all of its table's columns except `file` and `row_no`.
    width_cases = (
        f"WHEN {len(SCHEMAS[table]) - 2} THEN '{kind}'"
        for table, kind in KIND_BY_TABLE.items()
        if "census" in table
    )
    workbooks = decode_workbooks(
        files.filter(path_ends_with(".xlsx")), header_rows=2
    ).selectExpr(
        "path",
        "status",
        f"CASE array_max(transform(header, cells -> size(cells))) {' '.join(width_cases)} END",
        "false",
    )
    # Large GeoJSON files are decoded in chunks; max() classifies the file as 'wards' if any chunk contains wards.
    by_file = reduce(DataFrame.union, [geojson_files, shapefiles, workbooks]).groupBy(
        "path", "status"
    )
    return by_file.agg(
        *(F.max(name).alias(name) for name in ("kind", "maps_surveyed_city"))
    )


def delivery_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Infer each file's release input kind from its content, and list the inputs missing from each folder.

    `file_names` overrides inference by assigning a kind to the readable files with the given name. Survey files
    are required only in folders with a map of the surveyed city. The written `manifest` can be passed to
    `full_release_from_files`, `unused_files` lists unclassified files, and `delivery_status` reports required
    kinds that are missing from every folder.
    """
    files = Tables(spark, data_dir).read("source_files", "path", "content")
    outputs = OutputFolder.for_input(spark, data_dir, out_dir, "delivery_manifest")
    overrides = file_names or {}
    kind_from_name = lookup_value(
        F.substring_index("path", "/", -1),
        [(name, kind) for kind, name in overrides.items()],
    )
    kind = F.coalesce(
        kind_from_name,
        F.when(~F.col("kind").isin(*overrides), F.col("kind")),
        F.lit(UNKNOWN),
    )
    with arrow_batches_of(spark, _FILE_BYTES_PER_BATCH):
        classified = _classify_files_by_content(files).withColumn(
            "kind", F.when(F.col("status") == OK, kind)
        )
        classified = materialize(classified.selectExpr("*", _FOLDER_SQL))

    folders = files.selectExpr(_FOLDER_SQL, "false AS surveyed").union(
        classified.select("folder", "maps_surveyed_city")
    )
    required = (
        folders.groupBy("folder")
        .agg(F.bool_or("surveyed").alias("surveyed"))
        .withColumn("kind", F.explode(F.lit(list(KIND_BY_TABLE.values()))))
        .filter("surveyed OR NOT startswith(kind, 'survey')")
    )
    absent = required.join(classified, ["folder", "kind"], "left_anti").selectExpr(
        "folder", "kind", "NULL", f"'{ABSENT}'"
    )
    manifest = outputs.write_table(
        classified.select("folder", "kind", "path", "status").union(absent), "manifest"
    )

    outputs.write_table(
        manifest.filter(f"kind IS NULL OR kind = '{UNKNOWN}'").select("path", "status"),
        "unused_files",
    )
    missing_kinds = (
        manifest.groupBy("kind")
        .agg(F.every(F.col("status") == ABSENT).alias("nowhere"))
        .filter("nowhere")
    )
    summary = missing_kinds.selectExpr(
        "count(*) = 0 AS complete", "sort_array(collect_list(kind)) AS missing_kinds"
    )
    outputs.write_table(summary, "delivery_status")
    return manifest
