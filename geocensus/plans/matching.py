"""Link census records to map units, report match coverage, and suggest candidates for unmatched records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geocensus.levels import DISTRICT, WARD
from geocensus.operators import linkage
from geocensus.operators.grouping import null_safe_join
from geocensus.operators.pairing import pair_closest_first
from geocensus.operators.pivots import ROW_KEY
from geocensus.operators.similarity import edit_distance_join
from geocensus.plans.boundaries import build_deduplicated_units
from geocensus.plans.census import normalize_report
from geocensus.sources.tables import Tables
from geocensus.storage import materialize_all

MAX_SUGGESTED_EDITS = 2


def _load_spellings_and_wards(tables: Tables) -> list[DataFrame]:
    """Return the distinct census ward spellings with `n_rows` and `total`, and the map wards, both checkpointed."""
    spellings = (
        normalize_report(tables, "census_population", ["total"])
        .groupBy(*WARD.match_columns)
        .agg(F.count("*").alias("n_rows"), F.sum("total").alias("total"))
    )
    return materialize_all(spellings, build_deduplicated_units(tables, WARD))


def _find_unmatched_names(spellings: DataFrame, wards: DataFrame) -> DataFrame:
    """Return the distinct normalized keys that match no ward, even in the least strict tier."""
    return (
        spellings.select(*WARD.keys)
        .dropna()
        .distinct()
        .join(wards, list(WARD.keys), "left_anti")
    )


def _with_claimed_flag(spellings: DataFrame, wards: DataFrame) -> DataFrame:
    """Add a `claimed` flag that is true if the ward is a best-tier candidate for any census row."""
    matched_ids = linkage.find_all_matches(
        spellings, wards, WARD, WARD.spelling
    ).selectExpr("ward_id", "true AS claimed")
    return wards.join(matched_ids.distinct(), "ward_id", "left").fillna(
        {"claimed": False}
    )


def _find_unmatched_names_and_wards(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the census names with no matching ward, and the wards with no matching census row."""
    spellings, wards = _load_spellings_and_wards(tables)
    return _find_unmatched_names(spellings, wards), _with_claimed_flag(
        spellings, wards
    ).filter("NOT claimed")


def match_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each population row to its best-tier ward ids, with the tier and the number of tied candidates."""
    tables = Tables(spark, data_dir)
    return linkage.find_all_matches(
        normalize_report(tables, "census_population"),
        build_deduplicated_units(tables, WARD),
        WARD,
        ROW_KEY,
    )


def match_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each age report row to its best-tier district ids, with the tier and the number of tied candidates."""
    tables = Tables(spark, data_dir)
    return linkage.find_all_matches(
        normalize_report(tables, "census_age"),
        build_deduplicated_units(tables, DISTRICT),
        DISTRICT,
        ROW_KEY,
    )


def match_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each population row's candidates per tier independently, to show how titles and accents affect matching."""
    tables = Tables(spark, data_dir)
    return linkage.count_candidates_by_tier(
        normalize_report(tables, "census_population"),
        build_deduplicated_units(tables, WARD),
        WARD,
        ROW_KEY,
    )


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match coverage per city: census rows by match outcome, unmatched population, and unmatched wards."""
    spellings, wards = _load_spellings_and_wards(Tables(spark, data_dir))
    conditions = {
        "n_rows": "true",
        **{f"n_tier{tier}": f"match_tier = {tier}" for tier in linkage.MATCH_TIERS},
        "n_unmatched": "match_tier IS NULL",
        "n_ambiguous": "n_candidates > 1",
    }
    census_stats = (
        linkage.find_best_match(
            spellings, wards, WARD, [*WARD.spelling, "city_en", "n_rows", "total"]
        )
        .groupBy("city_en")
        .agg(
            *(
                F.expr(f"sum(n_rows) FILTER (WHERE {condition}) AS {name}")
                for name, condition in conditions.items()
            ),
            F.expr("sum(total) FILTER (WHERE match_tier IS NULL) AS unmatched_total"),
        )
    )
    map_stats = (
        _with_claimed_flag(spellings, wards)
        .groupBy("city_en")
        .agg(
            F.count("*").alias("n_wards"),
            F.expr("count_if(NOT claimed) AS n_unclaimed"),
        )
    )
    return null_safe_join(census_stats, map_stats, ["city_en"], "full").fillna(0)


def stale_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List wards and districts whose census and map titles differ, e.g. after an administrative upgrade."""
    spellings, wards = _load_spellings_and_wards(Tables(spark, data_dir))
    matched = linkage.find_best_match(
        spellings, wards, WARD, [*WARD.spelling, *WARD.title_keys, "n_rows"]
    )
    map_titles = wards.selectExpr(
        "ward_id",
        "dist_id",
        "ward_title_en AS ward_on_map",
        "dist_title_en AS dist_on_map",
    )
    return (
        matched.filter("n_candidates = 1")
        .join(map_titles, "ward_id")
        .selectExpr(
            """stack(2, 'ward', ward_id, ward_title_en, ward_on_map, 'district', dist_id, dist_title_en, dist_on_map)
               AS (level, unit_id, census_title, map_title)""",
            "n_rows",
        )
        .filter("census_title != map_title")
        .groupBy("level", "unit_id", "census_title", "map_title")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest wards in the same district within an edit distance of two from each unmatched census name.

    The distance must be less than half the name's length, to avoid false positives for short names.
    """
    spellings, wards = _load_spellings_and_wards(Tables(spark, data_dir))
    candidates = wards.selectExpr(*DISTRICT.keys, "ward_en AS map_ward_en", "ward_id")
    candidate_keys = [*DISTRICT.keys, "map_ward_en"]
    fuzzy_matches = edit_distance_join(
        _find_unmatched_names(spellings, wards),
        "ward_en",
        candidates.select(*candidate_keys).distinct(),
        "map_ward_en",
        DISTRICT.keys,
        MAX_SUGGESTED_EDITS,
    )
    return (
        fuzzy_matches.filter("2 * distance < length(ward_en)")
        .withColumn(
            "least_distance", F.min("distance").over(Window.partitionBy(*WARD.keys))
        )
        .join(candidates, candidate_keys)
        .selectExpr(
            *WARD.keys,
            "ward_id",
            "map_ward_en",
            "distance",
            "distance = least_distance AS is_best",
        )
    )


def moved_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched census wards that appear under another district on the map, where both sides are unambiguous."""
    unmatched_names, unmatched_wards = _find_unmatched_names_and_wards(
        Tables(spark, data_dir)
    )
    join_keys = ["city_en", "ward_en"]

    def select_unambiguous(df: DataFrame, **columns: str) -> DataFrame:
        agg_exprs = (F.min(source).alias(name) for name, source in columns.items())
        return (
            df.groupBy(*join_keys)
            .agg(F.count("*").alias("n"), *agg_exprs)
            .filter("n = 1")
            .drop("n")
        )

    map_wards = select_unambiguous(
        unmatched_wards, ward_id="ward_id", dist_id="dist_id", map_dist_en="dist_en"
    )
    return select_unambiguous(unmatched_names, census_dist_en="dist_en").join(
        map_wards, join_keys
    )


def pair_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily pair each district's unmatched census names and wards one-to-one, by ascending edit distance.

    There is no distance threshold, so a renamed ward can be matched by elimination.
    """
    unmatched_names, unmatched_wards = _find_unmatched_names_and_wards(
        Tables(spark, data_dir)
    )
    units = unmatched_wards.selectExpr(
        *DISTRICT.keys, "ward_id AS unit_id", "ward_en AS unit_name"
    ).dropna()
    paired = pair_closest_first(
        unmatched_names.withColumnRenamed("ward_en", "name"), units, DISTRICT.keys
    )
    return paired.withColumnsRenamed({"name": "ward_en", "unit_id": "ward_id"})
