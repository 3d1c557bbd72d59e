"""Incrementally update tables as census revisions and store updates arrive.

Late data is always accepted, so there are no watermarks. Each batch rewrites only the keys it changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.functions.counts import density_per_km2
from geocensus.levels import WARD
from geocensus.operators import linkage
from geocensus.operators.cleaning import normalize_labels, with_normalized_keys
from geocensus.operators.grouping import get_latest_records
from geocensus.plans.atlas import assign_to_wards, with_place_totals
from geocensus.plans.boundaries import build_deduplicated_units, build_unique_wards
from geocensus.plans.census import COUNT_COLUMNS, PLACE_KEY
from geocensus.plans.revisions import (
    REVISION_ORDER,
    get_baseline_places,
    get_valid_revisions,
)
from geocensus.plans.stores import (
    IS_ACTIVE,
    STORE_VERSION_COLUMNS,
    build_ward_index,
    with_ward,
)
from geocensus.sources.keyed_table import KeyedTable
from geocensus.sources.tables import Tables
from geocensus.storage import OutputFolder, materialize
from geocensus.streaming.arrivals import (
    MAX_BATCH_BYTES,
    read_table_stream,
    process_available_batches,
)

_LATENESS_THRESHOLD_MICROS = 24 * 3600 * 10**6
_STORE_COLUMNS = {
    "store_id": "bigint",
    "updated_at": "timestamp",
    "update_id": "bigint",
    "active": "boolean",
    "ward_id": "string",
    "chain": "string",
}


def _apply_count_deltas(counts: KeyedTable, deltas: DataFrame, batch_id: int) -> None:
    """Add `deltas` to the counts as they were before `batch_id`, which makes retries idempotent."""
    sum_exprs = [
        F.sum(name).alias(name) for name in counts.columns if name not in counts.keys
    ]
    deltas = materialize(deltas.groupBy(*counts.keys).agg(*sum_exprs))
    previous_counts = counts.read(matching=deltas.select(*counts.keys), before=batch_id)
    counts.upsert(
        deltas.unionByName(previous_counts).groupBy(*counts.keys).agg(*sum_exprs),
        batch_id,
    )


def stream_revised_density(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain a stored table of the atlas's populations and densities as census revisions arrive."""
    tables = Tables(spark, data_dir)
    outputs = OutputFolder.for_state(spark, out_dir, "stream_revised_density")
    wards = materialize(build_unique_wards(tables))

    def compute_densities(wards_df: DataFrame, places_df: DataFrame) -> DataFrame:
        totals = with_place_totals(wards_df, places_df.filter("NOT withdrawn"))
        return totals.select(
            "ward_id",
            "n_places",
            *COUNT_COLUMNS,
            density_per_km2("total").alias("density"),
        )

    # The baseline census is batch 0 of both tables, so streaming batch IDs are offset by one.
    baseline_places = assign_to_wards(get_baseline_places(tables), wards)
    places = KeyedTable(
        outputs.claim("live_places"),
        dict(baseline_places.dtypes),
        ["ward_id", *PLACE_KEY],
        REVISION_ORDER,
    )
    places.upsert(baseline_places, 0)
    baseline_densities = compute_densities(wards, places.read(before=1))
    densities = KeyedTable(
        outputs.claim("live_ward_density"), dict(baseline_densities.dtypes), ["ward_id"]
    )
    densities.upsert(baseline_densities, 0)

    def process_batch(revisions: DataFrame, batch_id: int) -> None:
        affected_wards = materialize(
            linkage.prefilter_units(
                wards, with_normalized_keys(revisions, WARD.names), WARD
            )
        )
        places.upsert(
            assign_to_wards(
                get_latest_records(revisions, PLACE_KEY, REVISION_ORDER), affected_wards
            ),
            batch_id + 1,
        )
        densities.upsert(
            compute_densities(
                affected_wards, places.read(affected_wards.select("ward_id"))
            ),
            batch_id + 1,
        )

    stream = get_valid_revisions(
        read_table_stream(
            tables, "census_revisions", "received_at", outputs, batch_bytes
        ),
        tables.rules,
    )
    process_available_batches(stream, process_batch, outputs, "revised_density")
    return densities.read()


def stream_store_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain a stored table of active store counts per ward and chain as stores open, move and close."""
    tables = Tables(spark, data_dir)
    outputs = OutputFolder.for_state(spark, out_dir, "stream_store_counts")
    ward_index = build_ward_index(tables)
    stores = KeyedTable(
        outputs.claim("live_stores"),
        _STORE_COLUMNS,
        ["store_id"],
        STORE_VERSION_COLUMNS,
    )
    count_columns = {"ward_id": "string", "chain": "string", "n_stores": "bigint"}
    counts = KeyedTable(
        outputs.claim("live_store_counts"), count_columns, ["ward_id", "chain"]
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        latest_updates = materialize(
            get_latest_records(updates, ["store_id"], STORE_VERSION_COLUMNS)
        )
        stores.upsert(with_ward(latest_updates, ward_index), batch_id)
        updated_ids = latest_updates.select("store_id")
        decrements = stores.read(updated_ids, before=batch_id).withColumn(
            "n_stores", F.lit(-1)
        )
        increments = stores.read(updated_ids, before=batch_id + 1).withColumn(
            "n_stores", F.lit(1)
        )
        _apply_count_deltas(
            counts, decrements.union(increments).filter("active"), batch_id
        )

    stream = read_table_stream(
        tables, "store_updates", "received_at", outputs, batch_bytes
    ).selectExpr(
        "store_id",
        *STORE_VERSION_COLUMNS,
        "chain",
        "lon",
        "lat",
        f"{IS_ACTIVE} AS active",
    )
    process_available_batches(stream, process_batch, outputs, "store_counts")
    return counts.read().filter("n_stores > 0")


def stream_match_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Count total, ambiguous and late store updates per UTC day and address match tier.

    Tier 0 means no match. An update is late if it took more than 24 hours to arrive.
    """
    tables = Tables(spark, data_dir)
    outputs = OutputFolder.for_state(spark, out_dir, "stream_match_rate")
    wards = materialize(build_deduplicated_units(tables, WARD))
    columns = {
        "day": "date",
        "match_tier": "int",
        **dict.fromkeys(["n_updates", "n_ambiguous", "n_late"], "bigint"),
    }
    match_rates = KeyedTable(
        outputs.claim("daily_match_rate"), columns, ["day", "match_tier"]
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # AQE is disabled in a stateful stream's session, so stage the batch and read it back in the caller's session.
        normalized = materialize(
            normalize_labels(
                outputs.write_table(updates, "match_rate_batch"), WARD, tables.rules
            )
        )
        candidates = linkage.prefilter_units(wards, normalized, WARD)
        deltas = linkage.find_best_match(
            normalized, candidates, WARD, ["update_id", "day", "is_late"]
        ).selectExpr(
            "day",
            "coalesce(match_tier, 0) AS match_tier",
            "1 AS n_updates",
            "int(n_candidates > 1) AS n_ambiguous",
            "int(is_late) AS n_late",
        )
        _apply_count_deltas(match_rates, deltas, batch_id)

    stream = read_table_stream(
        tables, "store_updates", "received_at", outputs, batch_bytes
    ).selectExpr(
        "update_id",
        *WARD.names,
        "date_from_unix_date(int(floor(unix_seconds(updated_at) / 86400))) AS day",
        f"unix_micros(received_at) - unix_micros(updated_at) > {_LATENESS_THRESHOLD_MICROS} AS is_late",
    )
    process_available_batches(
        stream.dropDuplicates(["update_id"]), process_batch, outputs, "match_rate"
    )
    return match_rates.read()
