"""Assign retail stores to wards and analyse their population coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.functions.counts import density_per_km2
from geocensus.functions.geometry import equal_area_centroid
from geocensus.levels import WARD
from geocensus.operators import linkage, proximity
from geocensus.operators.cleaning import normalize_labels
from geocensus.operators.coverage import select_sites
from geocensus.operators.grouping import null_safe_join, get_latest_records
from geocensus.operators.ordering import ordered_scan, split_by_time
from geocensus.operators.regions import split_region
from geocensus.operators.spatial_join import PolygonIndex
from geocensus.plans.atlas import build_atlas
from geocensus.plans.boundaries import (
    as_is,
    build_deduplicated_units,
    load_national_units,
    load_survey_records,
)
from geocensus.plans.shapes import with_centroid_in_degrees
from geocensus.sources.keyed_table import KeyedTable
from geocensus.sources.tables import InputSource, Tables
from geocensus.storage import OutputFolder, materialize, materialize_all

CATCHMENT_RADIUS_M = 2_000

STORE_VERSION_COLUMNS = ("updated_at", "update_id")
IS_ACTIVE = "coalesce(status = 'open' AND abs(lon) <= 180 AND abs(lat) <= 90 AND (lon != 0 OR lat != 0), false)"

_POSITION_KEY = ["lon", "lat"]
_SITE_KEY = ["site_lon", "site_lat"]


def get_latest_store_records(tables: Tables, *extra_cols: str) -> DataFrame:
    """Return the latest record for each store, with `store_id`, `lon`, `lat`, `active` and any `extra_cols`."""
    updates_df = tables.read(
        "store_updates",
        "store_id",
        *STORE_VERSION_COLUMNS,
        "status",
        *_POSITION_KEY,
        *extra_cols,
    )
    latest_df = get_latest_records(updates_df, ["store_id"], STORE_VERSION_COLUMNS)
    return latest_df.selectExpr(
        "store_id", *_POSITION_KEY, *extra_cols, f"{IS_ACTIVE} AS active"
    )


def build_ward_index(inputs: InputSource) -> PolygonIndex:
    """Build a spatial index of the published ward polygons, each with its `lowest` ward by id and its ward count.

    Wards with the same survey key in the surveyed city share all their polygons, so those are indexed only once.
    """
    wards_df = load_national_units(inputs, WARD, geometry=as_is).withColumn(
        "lowest", F.struct("ward_id", "dist_id")
    )
    city_wards_df, other_wards_df = split_region(wards_df, inputs.rules.surveyed_city)
    ward_groups_df = city_wards_df.groupBy(*WARD.survey_keys).agg(
        F.min("lowest").alias("lowest"), F.count("*").alias("n_wards")
    )
    survey_df = load_survey_records(inputs, WARD, geometry=as_is).dropna(
        subset=list(WARD.survey_keys)
    )
    matched_df = null_safe_join(survey_df, ward_groups_df, WARD.survey_keys).select(
        "lowest", "n_wards", "geometry"
    )
    return PolygonIndex(
        matched_df.union(other_wards_df.selectExpr("lowest", "1L", "geometry")),
        ["lowest", "n_wards"],
    )


def with_ward(stores_df: DataFrame, ward_index: PolygonIndex) -> DataFrame:
    """Add the number of wards covering each active store (`n_wards`), their lowest `ward_id` and its `dist_id`.

    Coordinates are deduplicated before the point-in-polygon lookup, so each position is looked up only once.
    """
    position_wards_df = (
        ward_index.covering(
            stores_df.filter("active").select("active", *_POSITION_KEY).distinct()
        )
        .distinct()
        .groupBy("active", *_POSITION_KEY)
        .agg(F.min("lowest").alias("lowest"), F.sum("n_wards").alias("n_wards"))
        .select("active", *_POSITION_KEY, "lowest.*", "n_wards")
    )
    return null_safe_join(
        stores_df, position_wards_df, ["active", *_POSITION_KEY], "left"
    ).fillna({"n_wards": 0})


def _load_centroids_and_sites(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the centroids of atlas wards with a positive area, and the active stores. Both are checkpointed."""
    active_stores_df = get_latest_store_records(tables, "chain").filter("active")
    wards_df, stores_df = materialize_all(
        build_atlas(tables, centroid=equal_area_centroid).select(
            "ward_id", "total", "area_sqm", "centroid"
        ),
        active_stores_df.selectExpr(
            "store_id", "chain", "lon AS site_lon", "lat AS site_lat"
        ),
    )
    return with_centroid_in_degrees(wards_df.filter("area_sqm > 0")), stores_df


def current_stores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the store feed in batches into a persisted table holding the latest record for each store.

    A store is active if it is open and its coordinates are in range and not (0, 0).
    """
    columns = [
        "store_id",
        "update_id",
        "chain",
        "status",
        *_POSITION_KEY,
        "floor_sqm",
        "updated_at",
    ]
    feed_df = Tables(spark, data_dir).read("store_updates", *columns, "received_at")
    updates_df = feed_df.selectExpr("*", f"{IS_ACTIVE} AS active")
    table_dir = OutputFolder.for_state(spark, out_dir, "current_stores").claim(
        "current_stores"
    )
    target_table = KeyedTable(
        table_dir,
        dict(updates_df.drop("received_at").dtypes),
        ["store_id"],
        STORE_VERSION_COLUMNS,
    )
    for batch_df in split_by_time(updates_df, "received_at"):
        target_table.upsert(batch_df)
    return target_table.compact()


def locate_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ward that contains each active store."""
    tables = Tables(spark, data_dir)
    located_df = with_ward(
        get_latest_store_records(tables).filter("active"), build_ward_index(tables)
    )
    return located_df.select("store_id", "ward_id", "dist_id", "n_wards")


def match_store_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each store to a ward by its free-text address, and flag whether its coordinates agree with the match."""
    tables = Tables(spark, data_dir)
    stores_df, wards_df = materialize_all(
        get_latest_store_records(tables, *WARD.names),
        build_deduplicated_units(tables, WARD),
    )
    located_df = with_ward(stores_df, build_ward_index(tables)).selectExpr(
        "store_id", *WARD.names, "ward_id AS located_ward_id"
    )
    normalized_df = normalize_labels(located_df, WARD, tables.rules)
    tiered_df = linkage.with_match_tier(
        normalized_df, wards_df, WARD, "located_ward_id", "located_tier"
    )
    return linkage.find_best_match(
        tiered_df, wards_df, WARD, ["store_id", "located_ward_id", "located_tier"]
    ).selectExpr(
        "store_id",
        "ward_id",
        "match_tier",
        "n_candidates",
        "located_ward_id",
        "if(ward_id IS NULL OR located_ward_id IS NULL, NULL, located_tier <=> match_tier) AS agrees",
    )


def store_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ward's store and chain counts, stores per square kilometre and residents per store."""
    tables = Tables(spark, data_dir)
    store_counts_df = (
        with_ward(
            get_latest_store_records(tables, "chain").filter("active"),
            build_ward_index(tables),
        )
        .groupBy("ward_id")
        .agg(
            F.count("*").alias("n_stores"), F.count_distinct("chain").alias("n_chains")
        )
    )
    return (
        build_atlas(tables)
        .join(store_counts_df, "ward_id", "left")
        .fillna(0, ["n_stores", "n_chains"])
        .select(
            "ward_id",
            "total",
            "density",
            "n_stores",
            "n_chains",
            density_per_km2("n_stores").alias("stores_per_km2"),
            F.try_divide("total", "n_stores").alias("people_per_store"),
        )
    )


def store_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each active store's customers by splitting every ward's population evenly among stores within 2 km."""
    wards_df, stores_df = _load_centroids_and_sites(Tables(spark, data_dir))
    origins_df = (
        wards_df.dropna()
        .groupBy(*_POSITION_KEY)
        .agg(F.count("*").alias("n_wards"), F.sum("total").alias("residents"))
    )
    sites_df = stores_df.groupBy(*_SITE_KEY).agg(F.count("*").alias("n_stores"))
    # Joining twice allows map-side partial aggregation of both sums, so the origin-site pairs are never shuffled.
    pairs_df = proximity.within_distance(origins_df, sites_df, CATCHMENT_RADIUS_M)
    origin_store_counts_df = pairs_df.groupBy(*origins_df.columns).agg(
        F.sum("n_stores").alias("n_rivals")
    )
    catchments_df = (
        proximity.within_distance(origin_store_counts_df, sites_df, CATCHMENT_RADIUS_M)
        .groupBy(*_SITE_KEY)
        .agg(
            F.sum("n_wards").alias("n_wards"),
            F.sum("residents").alias("residents"),
            F.expr("sum(residents / n_rivals) AS customers"),
        )
    )
    return (
        null_safe_join(stores_df, catchments_df, _SITE_KEY, "left")
        .drop(*_SITE_KEY)
        .fillna(0, ["n_wards", "residents", "customers"])
    )


def nearest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest active store to each ward centroid, with no distance limit, to identify underserved wards."""
    wards_df, stores_df = _load_centroids_and_sites(Tables(spark, data_dir))
    nearest_df = proximity.join_nearest_site(
        wards_df.select(*_POSITION_KEY).dropna().distinct(),
        get_latest_records(stores_df, _SITE_KEY, ["~store_id"]),
    )
    return null_safe_join(wards_df, nearest_df, _POSITION_KEY, "left").select(
        "ward_id", "total", "store_id", "chain", "distance_m"
    )


def new_store_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ward centroids as new store sites, each covering the most unserved residents within 2 km.

    Sites are numbered in selection order and are added until every resident has a store within that radius.
    """
    wards_df, stores_df = _load_centroids_and_sites(Tables(spark, data_dir))
    # Wards with the same centroid form one site, keyed by their lowest id, and are covered together.
    centroids_df = materialize(
        wards_df.dropna()
        .groupBy(*_POSITION_KEY)
        .agg(
            F.min("ward_id").alias("ward_id"),
            F.expr("sum(greatest(total, 0)) AS weight"),
            F.expr("count_if(total > 0) AS n_served"),
        )
    )
    served_df = proximity.within_distance(
        centroids_df, stores_df.select(*_SITE_KEY).distinct(), CATCHMENT_RADIUS_M
    ).select("ward_id")
    unserved_df = centroids_df.filter("weight > 0").join(
        served_df.distinct(), "ward_id", "left_anti"
    )
    candidate_sites_df = centroids_df.select("ward_id", *_POSITION_KEY).toDF(
        "ward_id", *_SITE_KEY
    )
    coverage_df = proximity.within_distance(
        unserved_df.withColumnRenamed("ward_id", "target"),
        candidate_sites_df,
        CATCHMENT_RADIUS_M,
    )
    selected_df = select_sites(coverage_df.withColumnRenamed("ward_id", "site")).toDF(
        "ward_id", "gain", "n_wards"
    )
    new_sites_df = materialize(
        selected_df.join(centroids_df, "ward_id").withColumn("priority", -F.col("gain"))
    )
    ranked_df = ordered_scan(
        new_sites_df, [], ["priority", "ward_id"], {"n_earlier": "1L"}
    )
    return ranked_df.selectExpr(
        "ward_id", *_POSITION_KEY, "n_earlier + 1 AS site_no", "gain", "n_wards"
    )
