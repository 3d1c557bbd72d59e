"""Market analysis: sales territories, store trade areas, and cannibalisation from store openings and closures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.functions import geometry
from geocensus.operators import proximity
from geocensus.operators.grouping import null_safe_join, get_latest_records
from geocensus.operators.ordering import ordered_scan
from geocensus.operators.overlay import intersect_geometries
from geocensus.operators.spatial_join import bbox_overlap_join
from geocensus.operators.territories import divide_into_territories
from geocensus.operators.topology import shared_borders
from geocensus.operators.trade_areas import with_voronoi_cells
from geocensus.plans.atlas import build_atlas, with_young_population
from geocensus.plans.boundaries import as_is
from geocensus.plans.shapes import load_national_shapes, with_centroid_in_degrees
from geocensus.plans.stores import (
    CATCHMENT_RADIUS_M,
    IS_ACTIVE,
    STORE_VERSION_COLUMNS,
    get_latest_store_records,
)
from geocensus.sources.geojson import read_geojson, write_geojson
from geocensus.sources.tables import Tables
from geocensus.storage import OutputFolder, materialize, materialize_all

MIN_TERRITORY_RESIDENTS = 50_000

_SITE_KEY = ["site_lon", "site_lat"]
# Phase order within a timestamp: evaluate closures, apply the store network changes, then evaluate openings.
_BEFORE, _CHANGE, _AFTER = range(3)


def sales_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all wards into many contiguous sales territories of at least 50,000 residents.

    A territory is `undersized` only if it is below the minimum and has no neighbour to merge with, such as an island.
    """
    tables = Tables(spark, data_dir)
    wards = build_atlas(tables, place=geometry.z_order).selectExpr(
        "ward_id AS node", "coalesce(total, 0) AS weight", "place"
    )
    assignments = divide_into_territories(
        wards,
        shared_borders(load_national_shapes(tables), "gid_3"),
        MIN_TERRITORY_RESIDENTS,
    )
    territories = assignments.toDF(
        "ward_id", "territory_id", "territory_wards", "territory_total"
    )
    return territories.withColumn(
        "undersized", F.col("territory_total") < MIN_TERRITORY_RESIDENTS
    )


def store_trade_areas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each active store's trade area (its Voronoi cell clipped to a 2 km radius) with its estimated population.

    Population is assumed uniform within each ward. Co-located stores share one area and split its population evenly.
    """
    tables = Tables(spark, data_dir)
    active_stores = get_latest_store_records(tables, "chain").filter("active")
    wards, stores = materialize_all(
        with_young_population(build_atlas(tables, geometry=as_is), tables).select(
            "ward_id", "total", "young", "geometry"
        ),
        active_stores.selectExpr(
            "store_id", "chain", "lon AS site_lon", "lat AS site_lat"
        ),
    )
    sites = stores.groupBy(*_SITE_KEY).agg(
        F.min("store_id").alias("site_id"), F.count("*").alias("n_sharing")
    )
    areas = materialize(
        with_voronoi_cells(sites.select(*_SITE_KEY), CATCHMENT_RADIUS_M).join(
            sites, _SITE_KEY
        )
    )
    overlaps = intersect_geometries(
        materialize(bbox_overlap_join(areas, "site_id", wards, "ward_id")), areas, wards
    )
    count_columns = {"residents": "total", "young": "young"}
    site_population = (
        overlaps.join(wards.drop("geometry"), "ward_id")
        .groupBy("site_id")
        .agg(
            *(
                F.expr(f"sum({source} * common_sqm / right_sqm) AS {name}")
                for name, source in count_columns.items()
            )
        )
    )
    site_metrics = areas.join(site_population, "site_id", "left").withColumn(
        "area_sqm", geometry.area_sqm("geometry")
    )
    share_exprs = (
        f"coalesce({name} / n_sharing, 0D) AS {name}" for name in count_columns
    )
    features = null_safe_join(stores, site_metrics, _SITE_KEY).selectExpr(
        "store_id", "chain", "n_sharing", "area_sqm", *share_exprs, "geometry"
    )
    path = (
        OutputFolder.for_input(spark, data_dir, out_dir, "store_trade_areas")
        .claim("trade_areas")
        .path
    )
    write_geojson(features, path, mode="overwrite")
    return read_geojson(spark, path, dict(features.drop("geometry").dtypes))


def _build_store_events(tables: Tables) -> DataFrame:
    """Expand store updates into rows by site, chain and `moment`: a store count delta (`change`) or an `event` to evaluate."""
    updates = tables.read(
        "store_updates",
        "store_id",
        *STORE_VERSION_COLUMNS,
        "status",
        "chain",
        "lon",
        "lat",
    )
    state_sql = f"CASE WHEN {IS_ACTIVE} THEN struct(lon AS site_lon, lat AS site_lat, chain) END AS new"
    states = get_latest_records(
        updates, ["store_id", "updated_at"], ["update_id"]
    ).selectExpr("store_id", "updated_at", state_sql)
    stack_sql = f"""stack(4, if(new IS NULL, old, NULL), {_BEFORE}, 0, 'closed',
                         old, {_CHANGE}, -1, NULL,
                         new, {_CHANGE}, 1, NULL,
                         if(old IS NULL, new, NULL), {_AFTER}, 0, 'opened') AS (state, phase, change, event)"""
    return (
        ordered_scan(states, ["store_id"], ["updated_at"], {}, neighbours=["new"])
        .withColumn("old", F.col("previous.new"))
        .filter("NOT old <=> new")
        .selectExpr("store_id", "updated_at", stack_sql)
        .filter("state IS NOT NULL")
        .selectExpr(
            "store_id",
            "state.*",
            "struct(updated_at, phase) AS moment",
            "change",
            "event",
        )
    )


def store_cannibalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every opening and closure in the feed, estimate where the store's customers would otherwise go.

    `customers` is the store's share of the residents of wards within 2 km, on opening or just before closing. `sole`
    counts those in wards with no other store in range. The rest are split evenly among the ward's other stores, as
    `own_chain` or `rivals`. A running count of in-range stores per ward avoids recomputing the network for each event.
    """
    tables = Tables(spark, data_dir)
    event_keys = [*_SITE_KEY, "chain", "changed_at", "is_after"]
    wards = with_centroid_in_degrees(
        build_atlas(tables, centroid=geometry.equal_area_centroid).filter(
            "density IS NOT NULL"
        )
    )
    centroids = (
        wards.groupBy("lon", "lat").agg(F.sum("total").alias("residents")).dropna()
    )
    # Numbering wards west to east keeps most of a store's wards in one task, so its shares are pre-aggregated before the shuffle.
    origins, store_events = materialize_all(
        centroids.orderBy("lon", "lat").withColumn(
            "origin_no", F.monotonically_increasing_id()
        ),
        _build_store_events(tables),
    )
    # Running counts include all changes tied with the current row, so an opening and its delta can share one row.
    store_events = store_events.withColumns(
        {
            "changed_at": F.col("moment.updated_at"),
            "is_after": F.col("moment.phase") > _BEFORE,
        }
    )
    site_deltas = store_events.groupBy(*event_keys).agg(
        F.sum("change").alias("change"), F.expr("count(event) > 0 AS is_judged")
    )
    ward_deltas = proximity.within_distance(
        origins, materialize(site_deltas), CATCHMENT_RADIUS_M
    ).drop("lon", "lat", "distance_m")
    running_counts = ordered_scan(
        ward_deltas,
        ["origin_no"],
        ["changed_at", "is_after"],
        {"n_stores": "change", "n_in_chain": "change"},
        alike={"n_in_chain": "chain"},
        inclusive=True,
        mostly_small=True,
    )
    share_per_other_store = (
        "coalesce(try_divide(residents / n_stores, n_stores - 1), 0D)"
    )
    metric_exprs = {
        "customers": "residents / n_stores",
        "sole": "if(n_stores = 1, double(residents), 0D)",
        "own_chain": f"{share_per_other_store} * n_sisters",
        "rivals": f"{share_per_other_store} * (n_stores - 1 - n_sisters)",
    }
    event_metrics = (
        running_counts.filter("is_judged")
        .withColumn("n_sisters", F.expr("if(chain IS NULL, 0, n_in_chain - 1)"))
        .groupBy(*event_keys)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in metric_exprs.items()))
    )
    events = null_safe_join(
        store_events.filter("event IS NOT NULL"), event_metrics, event_keys, "left"
    ).fillna(0.0, list(metric_exprs))
    return events.select("store_id", "changed_at", "event", "chain", *metric_exprs)
