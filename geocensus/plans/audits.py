"""Data quality checks that reconcile the published results and the sources, and suggest corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.functions.geometry import area_sqm
from geocensus.levels import DISTRICT, WARD
from geocensus.operators.grouping import null_safe_join, get_latest_records
from geocensus.operators.overlay import intersect_geometries
from geocensus.operators.regions import split_region
from geocensus.operators.spatial_join import bbox_overlap_join
from geocensus.plans.boundaries import (
    as_is,
    build_deduplicated_units,
    load_national_units,
    load_survey_records,
    count_swap_matches,
)
from geocensus.plans.census import get_latest_places
from geocensus.plans.publish import WARD_POPULATION
from geocensus.plans.shapes import load_national_shapes
from geocensus.plans.stores import get_latest_store_records, build_ward_index, with_ward
from geocensus.sources.tables import Tables
from geocensus.storage import materialize, materialize_all


def district_swap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count join matches per surveyed district and survey record, to show what the survey swap drops or duplicates."""
    return count_swap_matches(Tables(spark, data_dir), DISTRICT)


def release_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's summed published ward population with its deduplicated census total.

    The published data double counts when same-name matches tie, a ward has several survey geometries
    or census rows conflict.
    """
    tables = Tables(spark, data_dir)
    published = WARD_POPULATION.rows(
        tables, build_deduplicated_units(tables, WARD, area_sqm=area_sqm)
    )
    published_totals = published.groupBy("city").agg(
        F.count("*").alias("n_rows"), F.sum("total").alias("published_total")
    )
    census_totals = (
        get_latest_places(tables)
        .groupBy("city")
        .agg(F.count("*").alias("n_places"), F.sum("total").alias("census_total"))
    )
    comparison = null_safe_join(
        published_totals, census_totals, ["city"], "full"
    ).fillna(0)
    return comparison.selectExpr("*", "published_total - census_total AS excess")


def pair_survey_by_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair wards dropped by the survey swap with unmatched survey records, where the overlap exceeds half of each.

    Both names are returned so that they can be used to write a name correction.
    """
    tables = Tables(spark, data_dir)
    join_keys = list(WARD.survey_keys)
    city_wards, _ = split_region(
        load_national_units(tables, WARD, geometry=as_is), tables.rules.surveyed_city
    )
    survey = load_survey_records(tables, WARD, "fid", geometry=as_is)
    unmatched_wards, unmatched_survey = materialize_all(
        city_wards.join(survey, join_keys, "left_anti"),
        survey.join(city_wards, join_keys, "left_anti"),
    )
    candidate_pairs = materialize(
        bbox_overlap_join(unmatched_wards, "ward_id", unmatched_survey, "fid")
    )
    overlaps = intersect_geometries(
        candidate_pairs, unmatched_wards, unmatched_survey
    ).selectExpr(
        "ward_id",
        "fid",
        "round(common_sqm / greatest(left_sqm, right_sqm), 6) AS common_share",
    )
    return (
        get_latest_records(
            overlaps.filter("common_share > 0.5"), ["ward_id"], ["common_share", "~fid"]
        )
        .join(unmatched_wards.select("ward_id", *join_keys), "ward_id")
        .join(
            unmatched_survey.selectExpr(
                "fid", *(f"{key} AS survey_{key}" for key in join_keys)
            ),
            "fid",
        )
        .select(
            "ward_id",
            *join_keys,
            "fid",
            "survey_dist_en",
            "survey_ward_en",
            "common_share",
        )
    )


def ward_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of overlapping national wards, with the intersection area and its share of the smaller ward."""
    wards = load_national_shapes(Tables(spark, data_dir))
    left = wards.withColumnRenamed("gid_3", "gid_a")
    right = wards.withColumnRenamed("gid_3", "gid_b")
    candidate_pairs = materialize(
        bbox_overlap_join(left, "gid_a", right, "gid_b").filter("gid_a < gid_b")
    )
    return intersect_geometries(candidate_pairs, left, right).selectExpr(
        "gid_a",
        "gid_b",
        "common_sqm",
        "least(common_sqm / least(left_sqm, right_sqm), 1D) AS smaller_share",
    )


def swapped_store_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores that fall inside a ward only when their longitude and latitude are swapped.

    Each store is returned with its corrected coordinates and the containing ward.
    """
    tables = Tables(spark, data_dir)
    candidate_positions = get_latest_store_records(tables).selectExpr(
        "store_id",
        "true AS active",
        "stack(2, false, lon, lat, true, lat, lon) AS (swapped, lon, lat)",
    )
    matched_positions = with_ward(
        candidate_positions.filter("abs(lon) <= 180 AND abs(lat) <= 90"),
        build_ward_index(tables),
    ).filter("n_wards > 0")
    preferred_positions = get_latest_records(
        matched_positions, ["store_id"], ["NOT swapped"]
    )
    return preferred_positions.filter("swapped").select(
        "store_id", "lon", "lat", "ward_id"
    )
