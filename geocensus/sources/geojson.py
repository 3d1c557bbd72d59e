"""Read and write GeoJSON collections and sequences of polygon features using Spark's built-in JSON functions."""

import struct
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geocensus.functions.formulas import expand_struct
from geocensus.functions.geometry import GEOMETRY_TYPE
from geocensus.operators.grouping import broadcast_if_small
from geocensus.sources.blocks import FileBlocks, split_large_files
from geocensus.sources.feature_cuts import (
    FEATURE_SEPARATOR_PATTERN,
    compute_feature_ranges,
)
from geocensus.sources.files import DAMAGED, EMPTY, OK, path_ends_with
from geocensus.sources.tables import to_ddl
from geocensus.storage import Location, materialize

# Extensions of files whose features are delimited by newlines or by record separators (RFC 8142).
SEQUENCE_ENDINGS = (".geojsonl", ".geojsons", ".geojsonseq", ".ndjson")
GEOJSON_ENDINGS = (".geojson", *SEQUENCE_ENDINGS)

# Most readers load an entire collection into memory, so output files are kept small.
MAX_FILE_BYTES = 16 * 1024 * 1024

# A row cannot hold much more than this, so a longer range with no feature boundary is treated as damaged.
_MAX_RANGE_BYTES = 1024**3
_BLANK_CHARS = "\N{BYTE ORDER MARK}\x1e \t\r\n"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_GEOMETRY_SCHEMA = "struct<type: string, coordinates: string, geometries: string>"
_NON_POLYGON_TYPES = "array('Point', 'MultiPoint', 'LineString', 'MultiLineString')"


def decode_geojson(
    files: DataFrame, properties: Sequence[str] | None = ()
) -> DataFrame:
    """Decode each file's `content` into one or more rows of `status`, `first_feature` (start index) and `features`.

    A file is ok if it is a single complete FeatureCollection or, for `SEQUENCE_ENDINGS`, contains only complete
    features. Any other file produces one row with no features. Large files are parsed by many tasks in parallel.

    `properties` lists the string properties to read (case-sensitive). None reads all of them as a map.
    """
    small_files, blocks = split_large_files(files)
    passthrough_columns = [name for name in files.columns if name != "content"]
    is_ok = "is_sound AND type = 'FeatureCollection'"
    decoded = _parse_content(small_files, properties).selectExpr(
        *passthrough_columns,
        f"CASE WHEN is_empty THEN '{EMPTY}' WHEN {is_ok} THEN '{OK}' ELSE '{DAMAGED}' END AS status",
        "0L AS first_feature",
        f"CASE WHEN {is_ok} THEN features END AS features",
    )
    return (
        decoded.unionByName(
            blocks.with_file_columns(_decode_ranges(blocks, properties))
        )
        if blocks
        else decoded
    )


def check_geojson(files: DataFrame) -> DataFrame:
    """Validate each file, replacing its `content` with a `status`."""
    return decode_geojson(files).drop("first_feature", "features").distinct()


def _decode_ranges(blocks: FileBlocks, properties: Sequence[str] | None) -> DataFrame:
    """Parse feature-aligned splits independently, then compute the feature indexes and status for each file."""
    is_sequence = path_ends_with(*SEQUENCE_ENDINGS)
    range_sql = f"struct(path, start, if(end - start > {_MAX_RANGE_BYTES}, start, end) AS end) AS content"
    ranges = compute_feature_ranges(blocks, is_sequence).selectExpr(
        "path", "start", "is_last", range_sql
    )
    # Wrap each split of a collection so it is valid JSON. The null is a placeholder for the next split's first feature.
    needs_suffix = ~is_sequence & ~F.col("is_last")
    prefix = F.when(
        ~is_sequence & (F.col("start") > 0), F.lit(b'{"features": [')
    ).otherwise(F.lit(b""))
    suffix = F.when(needs_suffix, F.lit(b"null]}")).otherwise(F.lit(b""))
    wrapped_content = F.when(
        F.length("content") > 0, F.concat(prefix, "content", suffix)
    )
    splits = _parse_content(
        blocks.gather(ranges, "content").withColumn("content", wrapped_content),
        properties,
    )
    n_features = F.greatest(
        F.array_size("features") - needs_suffix.cast("int"), F.lit(0)
    )
    splits = materialize(
        splits.withColumn("features", F.slice("features", 1, n_features))
    )

    running_window = Window.partitionBy("path").orderBy("start")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_ok = F.every("is_sound").over(file_window) & (
        F.last("type", ignorenulls=True).over(file_window) == "FeatureCollection"
    )
    statuses = splits.selectExpr(
        "path", "start", "is_sound", "type", "size(features) AS n_features"
    ).select(
        "path",
        "start",
        F.when(is_ok, OK).otherwise(DAMAGED).alias("status"),
        F.zeroifnull(
            F.sum("n_features").over(running_window) - F.col("n_features")
        ).alias("first_feature"),
    )
    splits_with_status = splits.join(
        broadcast_if_small(statuses), ["path", "start"]
    ).filter(f"status = '{OK}' OR start = 0")
    return splits_with_status.selectExpr(
        "path",
        "status",
        "first_feature",
        f"if(status = '{OK}', features, NULL) AS features",
    )


def _feature_schema(properties: str) -> str:
    return (
        f"struct<type: string, properties: {properties}, geometry: {_GEOMETRY_SCHEMA}>"
    )


def _parse_content(files: DataFrame, properties: Sequence[str] | None) -> DataFrame:
    """Parse `content` into `is_empty`, `is_sound` (a single valid JSON object with features), `type` and `features`."""
    properties_schema = (
        "map<string, string>"
        if properties is None
        else f"struct<{to_ddl(dict.fromkeys(properties, 'string'))}>"
    )
    collection_schema = (
        f"struct<type: string, features: array<{_feature_schema(properties_schema)}>>"
    )
    schema = f"documents array<{collection_schema}>, closed boolean, malformed string"
    text = F.ltrim(
        F.try_validate_utf8(F.expr("string(content)")), F.lit("\N{BYTE ORDER MARK}")
    )
    is_sequence = path_ends_with(*SEQUENCE_ENDINGS)
    comma_separated = F.regexp_replace(
        F.trim(text, F.lit(_BLANK_CHARS)), FEATURE_SEPARATOR_PATTERN, "},"
    )
    text = F.when(
        is_sequence,
        _wrap_text(
            '{"type": "FeatureCollection", "features": [', comma_separated, "]}"
        ),
    ).otherwise(text)
    # Spark stops parsing after the first JSON value, so wrap the text in an envelope to detect trailing content.
    envelope = _wrap_text('{"documents": [', text, '], "closed": true}')
    passthrough_columns = [name for name in files.columns if name != "content"]
    parsed = files.select(
        *passthrough_columns,
        F.expr("length(content) = 0 AS is_empty"),
        expand_struct(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)),
    )
    features = F.get("documents", 0)["features"]
    is_complete = (
        F.expr("malformed IS NULL AND closed AND size(documents) = 1")
        & features.isNotNull()
    )
    is_valid = is_complete & (
        ~is_sequence | F.forall(features, lambda feature: feature["type"] == "Feature")
    )
    return parsed.select(
        *passthrough_columns,
        "is_empty",
        is_valid.eqNullSafe(True).alias("is_sound"),
        F.get("documents", 0)["type"].alias("type"),
        features.alias("features"),
    )


def _wrap_text(prefix: str, text: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), text, F.lit(suffix))


def _polygons_sql(geometry: str) -> str:
    """Build SQL that extracts the polygons of a Polygon or MultiPolygon; null for other types or invalid nesting."""
    coordinates_sql = f"""CASE {geometry}.type
                      WHEN 'MultiPolygon' THEN {geometry}.coordinates
                      WHEN 'Polygon' THEN concat('[', coalesce(nullif({geometry}.coordinates, '[]'), ''), ']')
                      END"""
    return f"from_json({coordinates_sql}, '{GEOMETRY_TYPE}')"


def _geometry_sql(geometry: str) -> str:
    """Extend `_polygons_sql` to GeometryCollections by flattening all members that are not points or lines."""
    members_sql = f"from_json({geometry}.geometries, 'array<{_GEOMETRY_SCHEMA}>')"
    polygon_members_sql = f"filter({members_sql}, member -> array_contains({_NON_POLYGON_TYPES}, member.type) IS NOT TRUE)"
    flattened_sql = f"flatten(transform({polygon_members_sql}, member -> {_polygons_sql('member')}))"
    return f"if({geometry}.type = 'GeometryCollection', {flattened_sql}, {_polygons_sql(geometry)})"


def geojson_features(decoded: DataFrame) -> DataFrame:
    """Return one row per feature with the file columns, `feature_no`, lowercase property columns and `geometry`.

    A GeometryCollection yields its polygon members. Points, lines, nested collections and incorrectly nested
    coordinates yield null, never a partial geometry; use `extract_geometry_types` to find those features.
    """
    passthrough_columns = [
        name
        for name in decoded.columns
        if name not in ("status", "first_feature", "features")
    ]
    properties = (
        decoded.schema["features"].dataType.elementType["properties"].dataType.names
    )
    return decoded.selectExpr(
        *passthrough_columns,
        "first_feature",
        "posexplode(features) AS (place, feature)",
    ).selectExpr(
        *passthrough_columns,
        "first_feature + place AS feature_no",
        *(f"feature.properties.`{name}` AS `{name.lower()}`" for name in properties),
        f"{_geometry_sql('feature.geometry')} AS geometry",
    )


def extract_geometry_types(decoded: DataFrame) -> DataFrame:
    """Return each feature's `path`, `feature_no`, `geometry_type` and `is_unread` (has a geometry that parses to null)."""
    return decoded.selectExpr(
        "path", "first_feature", "posexplode(features) AS (place, feature)"
    ).selectExpr(
        "path",
        "first_feature + place AS feature_no",
        "feature.geometry.type AS geometry_type",
        f"feature.geometry IS NOT NULL AND {_geometry_sql('feature.geometry')} IS NULL AS is_unread",
    )


def _feature_json_sql(features: DataFrame, json_properties: str | None = None) -> str:
    """Build SQL that serializes each row as a single-line GeoJSON Feature."""
    columns = ", ".join(f"`{name}`" for name in features.columns if name != "geometry")
    properties_sql = (
        f"parse_json(`{json_properties}`)" if json_properties else f"struct({columns})"
    )
    return f"""to_json(
        struct('Feature' AS type,
               {properties_sql} AS properties,
               if(geometry IS NULL, NULL, struct('MultiPolygon' AS type, geometry AS coordinates)) AS geometry),
        map('ignoreNullFields', 'false'))"""


def write_geojson(
    features: DataFrame,
    path: str,
    mode: str = "errorifexists",
    split_by: str | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
    json_properties: str | None = None,
) -> None:
    """Write a directory of UTF-8 `.geojson` files, each a complete FeatureCollection of MultiPolygons.

    All columns except `geometry` become properties, unless `json_properties` names a column holding them as JSON.
    With `split_by`, the output is partitioned by that column, and large partitions are written by multiple tasks.
    """
    # Spark writes empty strings and nulls to the same partition directory, so encode empty strings explicitly.
    partition_sql = (
        f"""if(`{split_by}` = '', '""', string(`{split_by}`))"""
        if split_by
        else "string(NULL)"
    )
    serialized = features.selectExpr(
        f"{partition_sql} AS folder",
        f"{_feature_json_sql(features, json_properties)} AS text",
    )
    if split_by:
        serialized = serialized.hint("rebalance", "folder").sortWithinPartitions(
            "folder"
        )
    collections = serialized.selectExpr("folder", "binary(text) AS text").mapInArrow(
        partial(_build_feature_collections, max_file_bytes, split_by is None),
        "folder string, text string",
    )
    if split_by:
        writer = collections.withColumnRenamed("folder", split_by).write.partitionBy(
            split_by
        )
    else:
        writer = collections.select("text").write
    writer.mode(mode).option("maxRecordsPerFile", 1).text(path)
    Location(features.sparkSession, path).rename_parts(
        ".txt", ".geojson", depth=1 if split_by else 0
    )


def _build_feature_collections(
    max_bytes: int, is_flat: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group consecutive serialized features with the same folder into FeatureCollections of about `max_bytes`."""

    def build_collection(
        folder: str | None, buffers: list[pa.Buffer]
    ) -> pa.RecordBatch:
        # Work directly on the Arrow buffers so the text is copied only once.
        fragments = [fragment for text in buffers for fragment in (b",\n", text)][1:]
        content = pa.py_buffer(
            b"".join(
                [b'{"type":"FeatureCollection","features":[\n', *fragments, b"\n]}"]
            )
        )
        text = pa.StringArray.from_buffers(
            1, pa.py_buffer(struct.pack("2i", 0, len(content))), content
        )
        return pa.record_batch(
            {"folder": pa.array([folder], pa.string()), "text": text}
        )

    rows = (
        row
        for batch in batches
        for row in zip(batch["folder"].to_pylist(), batch["text"])
    )
    buffers = []
    for folder, folder_rows in groupby(rows, key=itemgetter(0)):
        buffers, n_bytes = [], 0
        for text in (feature.as_buffer() for _, feature in folder_rows):
            if buffers and n_bytes + len(text) > max_bytes:
                yield build_collection(folder, buffers)
                buffers, n_bytes = [], 0
            buffers.append(text)
            n_bytes += len(text)
        yield build_collection(folder, buffers)
    # For unpartitioned output, the first task writes a file even with no rows, and it must still be valid GeoJSON.
    if is_flat and not buffers and TaskContext.get().partitionId() == 0:
        yield build_collection(None, [])


def read_geojson(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read `columns` (a mapping of name to SQL type) from the output of `write_geojson`.

    Those files have one feature per line, so an entire collection is never loaded into memory.
    """
    properties = {
        name: sql_type for name, sql_type in columns.items() if name != "geometry"
    }
    feature_fields = {"properties": f"struct<{to_ddl(properties)}>"}
    if "geometry" in columns:
        feature_fields["geometry"] = f"struct<coordinates: {GEOMETRY_TYPE}>"
    lines = spark.read.text(path, recursiveFileLookup=True).filter(
        F.col("value").startswith('{"type":"Feature",')
    )
    feature = F.from_json(
        F.rtrim("value", F.lit(",")), to_ddl(feature_fields), {"mode": "FAILFAST"}
    )
    select_exprs = (
        (
            f"properties.`{name}`"
            if name in properties
            else "geometry.coordinates AS geometry"
        )
        for name in columns
    )
    return lines.select(expand_struct(feature)).selectExpr(*select_exprs)


def write_feature_lines(
    features: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Write a directory of `.geojsonl` files with one Feature per line. All columns except `geometry` become properties."""
    features.selectExpr(_feature_json_sql(features)).write.mode(mode).text(path)
    Location(features.sparkSession, path).rename_parts(".txt", SEQUENCE_ENDINGS[0])


def read_feature_lines(
    spark: SparkSession, path: str, properties: dict[str, str]
) -> DataFrame:
    """Read newline-delimited GeoJSON from any tool in one pass, using Spark's native splitting and decompression.

    Returns the given `properties` with their SQL types, `geometry` as in `geojson_features`, and `damaged_line`.
    If a line is not a Feature matching that schema, `damaged_line` holds its text and the other columns are null.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.trim("value", F.lit(_BLANK_CHARS)).alias("line")
    )
    schema = f"documents array<{_feature_schema(f'struct<{to_ddl(properties)}>')}>, closed boolean, malformed string"
    envelope = _wrap_text(
        '{"documents": [', F.try_validate_utf8("line"), '], "closed": true}'
    )
    is_valid = "malformed IS NULL AND closed AND size(documents) = 1 AND get(documents, 0).type = 'Feature'"
    return (
        lines.filter("line != ''")
        .select(
            "line", expand_struct(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS))
        )
        .selectExpr("line", f"CASE WHEN {is_valid} THEN documents[0] END AS feature")
        .selectExpr(
            *(f"feature.properties.`{name}`" for name in properties),
            f"{_geometry_sql('feature.geometry')} AS geometry",
            "if(feature IS NULL, line, NULL) AS damaged_line",
        )
    )
