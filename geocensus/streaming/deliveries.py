"""Incrementally update tables as workbooks and boundary files are delivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.functions.geometry import GEOMETRY_TYPE, area_sqm, n_vertices
from geocensus.levels import WARD
from geocensus.operators.cleaning import normalize_labels
from geocensus.operators.linkage import prefilter_units
from geocensus.operators.pivots import flatten
from geocensus.plans.boundaries import build_deduplicated_units
from geocensus.plans.publish import WARD_MAP_TABLES, population_table, load_delivery
from geocensus.session import run_concurrently
from geocensus.sources.delivery import decode_table, extract_table_rows
from geocensus.sources.files import unreadable
from geocensus.sources.keyed_table import KeyedTable
from geocensus.sources.tables import Tables
from geocensus.storage import OutputFolder, materialize
from geocensus.streaming.arrivals import (
    MAX_BATCH_BYTES,
    read_table_stream,
    process_available_batches,
)

_POPULATION_COLUMNS = {
    **dict.fromkeys(
        [
            "ward_id",
            "city",
            "district",
            "ward",
            "city_title",
            "dist_title",
            "ward_title",
        ],
        "string",
    ),
    "area_sqm": "double",
    **dict.fromkeys(["total", "urban", "rural"], "bigint"),
    "pop_density": "double",
}
_EDITION_ORDER = ("modified_at", "path", "feature_no")
_EDITION_COLUMNS = {
    "modified_at": "timestamp",
    "path": "string",
    "feature_no": "bigint",
    **dict.fromkeys(["gid_2", "name_3", "type_3"], "string"),
    "geometry": GEOMETRY_TYPE,
}


def stream_census_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Upsert the rows of each incoming population workbook into a stored ward population table.

    Boundaries are decoded once, before the stream starts. Unreadable workbooks are recorded and skipped.
    """
    tables = Tables(spark, data_dir)
    outputs = OutputFolder.for_state(spark, out_dir, "stream_census_workbooks")
    wards = materialize(
        build_deduplicated_units(
            load_delivery(tables, outputs, WARD_MAP_TABLES), WARD, area_sqm=area_sqm
        )
    )
    population = KeyedTable(
        outputs.claim("live_ward_population"),
        _POPULATION_COLUMNS,
        list(_POPULATION_COLUMNS),
    )
    skipped_files = KeyedTable(
        outputs.claim("unreadable_workbooks"),
        {"path": "string", "status": "string"},
        ["path"],
    )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        decoded = materialize(decode_table(files, "census_population"))
        flattened = flatten(extract_table_rows(decoded, "census_population"), WARD)
        normalized = materialize(normalize_labels(flattened, WARD, tables.rules))
        candidates = materialize(prefilter_units(wards, normalized, WARD))
        run_concurrently(
            spark,
            [
                lambda: population.upsert(
                    population_table(normalized, candidates), batch_id
                ),
                lambda: skipped_files.upsert(unreadable(decoded), batch_id),
            ],
        )

    stream = read_table_stream(
        tables, "source_files", "modified_at", outputs, batch_bytes
    )
    process_available_batches(stream, process_batch, outputs, "census_workbooks")
    return population.read()


def stream_boundary_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Upsert the latest version of each ward feature into a stored table, and count the files containing the feature."""
    outputs = OutputFolder.for_state(spark, out_dir, "stream_boundary_files")
    columns = {"gid_3": "string", **_EDITION_COLUMNS, "n_files": "bigint"}
    features = KeyedTable(outputs.claim("live_ward_features"), columns, ["gid_3"])

    def process_batch(files: DataFrame, batch_id: int) -> None:
        latest_version = F.max_by(
            F.struct(*_EDITION_COLUMNS), F.struct(*_EDITION_ORDER)
        ).alias("newest")
        batch_features = extract_table_rows(
            decode_table(files, "national_wards"), "national_wards"
        ).filter("gid_3 IS NOT NULL")
        incoming = materialize(
            batch_features.groupBy("gid_3")
            .agg(latest_version, F.count_distinct("path").alias("n_files"))
            .select("gid_3", "newest.*", "n_files")
        )
        existing = features.read(matching=incoming.select("gid_3"), before=batch_id)
        merged = (
            incoming.unionByName(existing)
            .groupBy("gid_3")
            .agg(latest_version, F.sum("n_files").alias("n_files"))
        )
        features.upsert(merged.select("gid_3", "newest.*", "n_files"), batch_id)

    stream = read_table_stream(
        Tables(spark, data_dir), "source_files", "modified_at", outputs, batch_bytes
    )
    process_available_batches(stream, process_batch, outputs, "boundary_files")
    with_vertex_counts = features.read().withColumn(
        "n_vertices", n_vertices("geometry")
    )
    return with_vertex_counts.select(
        "gid_3",
        "path",
        "modified_at",
        "gid_2",
        "name_3",
        "type_3",
        "n_vertices",
        "n_files",
    )
