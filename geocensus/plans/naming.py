"""Place name reports: normalized keys, titles, corrections, key collisions and fuzzy matches."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.functions import names
from geocensus.levels import WARD
from geocensus.operators.cleaning import (
    split_titles,
    with_corrections,
    with_matching_rule,
)
from geocensus.operators.rule_index import SubstringIndex
from geocensus.operators.similarity import trigram_similarity_join
from geocensus.plans.boundaries import load_national_units
from geocensus.plans.census import flatten_report, normalize_report
from geocensus.session import run_concurrently
from geocensus.sources.tables import Tables
from geocensus.storage import materialize

NAME_SIMILARITY_THRESHOLD = 0.5

_CORRECTION_KINDS = (
    "district_name",
    "ward_name",
    "ward_id",
    "census_city",
    "census_ward",
)
_NAME_FIELDS = {
    "census_population": ("city", "district", "ward"),
    "national_wards": ("name_1", "name_2", "name_3"),
    "survey_wards": ("dist_name", "com_name"),
}
# 2**14 HyperLogLog registers keep the standard error of the distinct counts under 1%.
_SKETCH_BITS = 14


def _cells(tables: Tables, table: str, *fields: str) -> DataFrame:
    """Unpivot the given columns into one (`field`, `label`) row per cell."""
    return tables.read(table, *fields).unpivot([], list(fields), "field", "label")


def ascii_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every census label and map ward name with its ASCII-folded key and occurrence count."""
    tables = Tables(spark, data_dir)
    cells = _cells(tables, "census_population", *WARD.names).union(
        _cells(tables, "national_wards", "name_3")
    )
    label_counts = (
        cells.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.count("*").alias("n_cells"))
    )
    return label_counts.select("label", names.fold("label").alias("folded"), "n_cells")


def split_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct census label into its base name and canonical title."""
    tables = Tables(spark, data_dir)
    labels = (
        _cells(tables, "census_population", *WARD.names)
        .select("label")
        .dropna()
        .distinct()
    )
    return split_titles(
        labels, tables.rules, {"bare_name": F.col("label")}, {"title": F.col("label")}
    )


def correction_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows changed by each manual correction rule, to find unused or overly broad rules."""
    tables = Tables(spark, data_dir)
    rules = tables.rules

    def match_rules(df: DataFrame, value: Column, kind: str) -> DataFrame:
        return with_matching_rule(df, value, rules, kind).select(F.array("rule_no"))

    def match_name_rules(table: str, column: str, kind: str) -> DataFrame:
        base_names = split_titles(
            tables.read(table, column),
            rules,
            {column: names.strip_qualifier(column)},
            {},
        )
        return match_rules(base_names, F.col(column), kind)

    city_corrected = with_corrections(
        flatten_report(tables, "census_population"), "city", rules
    )
    fully_corrected = with_corrections(
        city_corrected.withColumnRenamed("rule_nos", "city_rule_nos"), "ward", rules
    )
    applied_rules = [
        match_name_rules("national_districts", "name_2", "district_name"),
        match_name_rules("national_wards", "name_3", "ward_name"),
        match_rules(tables.read("national_wards", "gid_3"), F.col("gid_3"), "ward_id"),
        fully_corrected.select(F.concat("city_rule_nos", "rule_nos")),
    ]
    rule_hits = (
        reduce(DataFrame.union, applied_rules)
        .toDF("rule_nos")
        .selectExpr("explode_outer(rule_nos) AS rule_no")
    )
    return (
        tables.read("name_rules", "rule_no", "kind", "pattern")
        .filter(F.col("kind").isin(*_CORRECTION_KINDS))
        .join(rule_hits.groupBy("rule_no").count(), "rule_no", "left")
        .selectExpr("rule_no", "kind", "pattern", "coalesce(count, 0) AS n_rows")
    )


def correction_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the substring corrections applied to each label in the census and both feeds, to review a rule set.

    Each label matched by a rule is listed with its `corrected` text, the `rule_nos` in order, and `n_rows`.
    `is_stable` is true if the correction is idempotent, which matters when corrected data is reprocessed.
    """
    tables = Tables(spark, data_dir)
    fields = ["city", "ward"]
    feeds = (
        tables.read(table, *fields) for table in ("census_revisions", "store_updates")
    )
    addresses = reduce(
        DataFrame.union,
        feeds,
        flatten_report(tables, "census_population").select(*fields),
    )
    labels = materialize(
        addresses.unpivot([], fields, "field", "label")
        .groupBy("field", "label")
        .count()
    )

    def trace_field(field: str) -> DataFrame:
        index = SubstringIndex(
            tables.read("name_rules").filter(F.col("kind") == f"census_{field}")
        )
        field_labels = labels.filter(F.col("field") == field)
        first_pass = index.corrections(field_labels)
        second_pass = index.corrections(
            first_pass.selectExpr("corrected AS label")
        ).toDF("corrected", "again", "again_by")
        return field_labels.join(first_pass, "label").join(
            second_pass, "corrected", "left"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(trace_field, field) for field in fields]),
    ).selectExpr(
        "field",
        "label",
        "corrected",
        "array_join(cast(rule_nos AS array<string>), ',') AS rule_nos",
        "count AS n_rows",
        "coalesce(again = corrected, true) AS is_stable",
    )


def namesake_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find map wards whose normalized keys collide, and flag whether accents and titles fully disambiguate them."""
    spellings = (
        load_national_units(Tables(spark, data_dir), WARD)
        .groupBy(*WARD.keys, *WARD.spelling)
        .agg(F.count("*").alias("n"), F.min("ward_id").alias("first_id"))
    )
    return (
        spellings.groupBy(*WARD.keys)
        .agg(
            F.sum("n").alias("n_wards"),
            F.min("first_id").alias("first_ward_id"),
            F.count_distinct("ward").alias("n_spellings"),
            F.count_distinct("ward_title").alias("n_titles"),
            F.expr("max(n) = 1 AS separable"),
        )
        .filter("n_wards > 1")
        .dropna(subset=list(WARD.keys))
    )


def name_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's name columns: row and null counts, and approximate distinct spellings and normalized keys."""
    tables = Tables(spark, data_dir)

    def estimate_distinct(value: Column) -> Column:
        # Hash the values first, because the HLL sketch ignores empty strings.
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(
                F.when(F.isnotnull(value), F.xxhash64(value)), _SKETCH_BITS
            )
        )

    def profile_field(table: str, field: str) -> Column:
        return F.struct(
            F.lit(table).alias("source"),
            F.lit(field).alias("field"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(field)).alias("n_null"),
            estimate_distinct(F.col(field)).alias("n_spellings"),
            estimate_distinct(F.col(f"{field}_key")).alias("n_folded"),
        )

    profiles = [
        tables.read(table, *fields)
        .withColumns({f"{field}_key": names.fold(field) for field in fields})
        .agg(
            F.array(*(profile_field(table, field) for field in fields)).alias(
                "profiles"
            )
        )
        for table, fields in _NAME_FIELDS.items()
    ]
    return reduce(DataFrame.union, profiles).selectExpr("inline(profiles)")


def similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each census ward name missing from the map, find all map names nationwide with high trigram similarity."""
    tables = Tables(spark, data_dir)
    census_names = normalize_report(tables, "census_population").selectExpr(
        "ward_en AS name", "true AS is_left"
    )
    map_names = load_national_units(tables, WARD).selectExpr("ward_en", "false")
    vocabulary = materialize(
        census_names.union(map_names)
        .groupBy("name")
        .agg(F.every("is_left").alias("is_left"))
    )
    return trigram_similarity_join(vocabulary, NAME_SIMILARITY_THRESHOLD).toDF(
        "census_name", "map_name", "similarity"
    )
