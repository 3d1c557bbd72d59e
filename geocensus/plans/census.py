"""Flatten, normalize, validate and aggregate the census reports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.functions.counts import (
    AGE_BANDS,
    AGE_BAND_YEARS,
    HOUSEHOLD_SIZES,
    SETTLEMENT_TYPES,
    sum_counts,
    sum_valid_counts,
    age_columns,
    age_band_upper_bound,
    size_columns,
)
from geocensus.levels import DISTRICT, KEY_COLUMNS, WARD, AdminLevel
from geocensus.operators import cleaning, pivots
from geocensus.operators.grouping import null_safe_join, get_latest_records
from geocensus.operators.ordering import dense_ordinals
from geocensus.operators.pivots import ROW_KEY
from geocensus.rules import SUBTOTAL_MARKER
from geocensus.session import run_concurrently
from geocensus.sources.tables import InputSource, Tables
from geocensus.storage import OutputFolder, materialize

COUNT_COLUMNS = ("total", "urban", "rural")
PLACE_KEY = ("city", "district", "dist_title", "ward", "ward_title")
SIZE_GROUPS = {
    "size_1": [1],
    "size_2": [2],
    "size_3": [3],
    "size_4": [4],
    "size_5_up": [5, 6, 7],
}
AGE_GROUPS = {
    "children": AGE_BANDS[:3],
    "working_age": AGE_BANDS[3:13],
    "elderly": AGE_BANDS[13:],
}

_LEVEL_BY_TABLE: dict[str, AdminLevel] = {
    "census_population": WARD,
    "census_households": WARD,
    "census_age": DISTRICT,
}

_REJECTION_RULES = {
    "no_label": "city IS NULL OR district IS NULL OR ward IS NULL",
    "subtotal": f"contains(ward, '{SUBTOTAL_MARKER}')",
    "no_total": "total IS NULL",
    "negative": "least(total, urban, rural) < 0",
    "bad_sum": "total != coalesce(urban, 0BD) + coalesce(rural, 0BD)",
    "repeat": "struct(file, row_no) > first_row",
    "conflict": "n_variants > 1",
}


def flatten_report(
    inputs: InputSource, table: str, count_columns: Sequence[str] = ()
) -> DataFrame:
    """Return a report's detail rows with `file`, `row_no`, the forward-filled labels and `count_columns`."""
    level = _LEVEL_BY_TABLE[table]
    return pivots.flatten(
        inputs.read(table, *ROW_KEY, *level.names, *count_columns), level
    )


def normalize_report(
    inputs: InputSource, table: str, count_columns: Sequence[str] = ()
) -> DataFrame:
    """Flatten a report and derive the names, titles and normalized keys used to join it to the map."""
    return cleaning.normalize_labels(
        flatten_report(inputs, table, count_columns),
        _LEVEL_BY_TABLE[table],
        inputs.rules,
    )


def get_latest_places(
    inputs: InputSource,
    table: str = "census_population",
    count_columns: Sequence[str] = COUNT_COLUMNS,
) -> DataFrame:
    """Return the latest valid row per `PLACE_KEY`, with `count_columns` renamed to `total`, `urban` and `rural`."""
    valid_rows = (
        flatten_report(inputs, table, count_columns)
        .withColumnsRenamed(dict(zip(count_columns, COUNT_COLUMNS)))
        .dropna(subset=[*WARD.names, "total"])
        .filter(
            f"NOT ({_REJECTION_RULES['negative']} OR {_REJECTION_RULES['subtotal']})"
        )
    )
    normalized = cleaning.normalize_labels(valid_rows, WARD, inputs.rules)
    return get_latest_records(
        normalized.select(
            *PLACE_KEY,
            *ROW_KEY,
            *(sum_counts([name]).alias(name) for name in COUNT_COLUMNS),
        ),
        PLACE_KEY,
        ROW_KEY,
    )


def load_households_by_size(inputs: InputSource) -> DataFrame:
    """Load the household report with the `SIZE_GROUPS` counts, `households` and `mean_size`."""
    persons_sql = " + ".join(
        f"{size}D * coalesce({name}, 0)"
        for size in HOUSEHOLD_SIZES
        for name in size_columns(SETTLEMENT_TYPES, [size])
    )
    return (
        flatten_report(inputs, "census_households", size_columns(SETTLEMENT_TYPES))
        .withColumns(
            {
                name: sum_counts(size_columns(SETTLEMENT_TYPES, sizes))
                for name, sizes in SIZE_GROUPS.items()
            }
        )
        .withColumn("households", sum_counts(SIZE_GROUPS))
        .withColumn(
            "mean_size",
            F.expr(f"if(households > 0, ({persons_sql}) / households, NULL)"),
        )
        .select(*ROW_KEY, *WARD.names, *SIZE_GROUPS, "households", "mean_size")
    )


def flatten_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the population reports into detail rows, forward-filling labels and removing subtotals."""
    return flatten_report(Tables(spark, data_dir), "census_population", COUNT_COLUMNS)


def normalize_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each population row's labels into the names, titles and normalized join keys that the map uses."""
    return normalize_report(Tables(spark, data_dir), "census_population").select(
        *ROW_KEY, *KEY_COLUMNS, *KEY_COLUMNS.values()
    )


def group_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based dense ordinals to census districts and wards, ordered by their corrected labels."""
    tables = Tables(spark, data_dir)
    rows = materialize(
        cleaning.correct_labels(
            flatten_report(tables, "census_population"), WARD, tables.rules
        )
    )
    keys_by_id_column = {"dist_id_pop": DISTRICT.names, "ward_id_pop": WARD.names}
    ordinal_lookups = run_concurrently(
        spark,
        [
            partial(dense_ordinals, rows, keys, name)
            for name, keys in keys_by_id_column.items()
        ],
    )
    for keys, lookup in zip(keys_by_id_column.values(), ordinal_lookups):
        rows = null_safe_join(rows, lookup, keys, "left")
    return rows.select(*ROW_KEY, *keys_by_id_column)


def count_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split population rows into valid and quarantine tables, and return one row per validation failure.

    The checks cover missing labels or totals, leftover subtotals, negative counts, totals that differ
    from urban plus rural, duplicates of an earlier row, and conflicting counts for the same ward.
    """
    outputs = OutputFolder.for_input(spark, data_dir, out_dir, "count_validation")
    rows = flatten_report(Tables(spark, data_dir), "census_population", COUNT_COLUMNS)
    dedup_columns = [*WARD.names, *COUNT_COLUMNS]
    variants = (
        rows.dropna(subset=list(WARD.names))
        .groupBy(*dedup_columns)
        .agg(
            F.count("*").alias("n_copies"), F.min(F.struct(*ROW_KEY)).alias("first_row")
        )
    )
    duplicates = variants.filter("n_copies > 1")
    conflicts = (
        variants.groupBy(*WARD.names)
        .agg(F.count("first_row").alias("n_variants"))
        .filter("n_variants > 1")
    )
    checks_sql = ", ".join(
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in _REJECTION_RULES.items()
    )
    joined = null_safe_join(
        null_safe_join(rows, duplicates, dedup_columns, "left"),
        conflicts,
        WARD.names,
        "left",
    )
    validated = materialize(
        joined.selectExpr(
            *rows.columns, f"array_compact(array({checks_sql})) AS faults"
        )
    )
    quarantined, _ = run_concurrently(
        spark,
        [
            lambda: outputs.write_table(
                validated.filter("size(faults) > 0"), "quarantined_census_rows"
            ),
            lambda: outputs.write_table(
                validated.filter("size(faults) = 0").drop("faults"), "sound_census_rows"
            ),
        ],
    )
    return quarantined.selectExpr(*ROW_KEY, "explode(faults) AS fault")


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reported district subtotal with its ward rows to detect missing, duplicate and mistyped rows."""
    report = Tables(spark, data_dir).read(
        "census_population", *ROW_KEY, "district", *COUNT_COLUMNS
    )
    gap_columns = [f"{name}_gap" for name in COUNT_COLUMNS]
    totals_match_sql = " AND ".join(f"{name} = 0" for name in gap_columns)
    return pivots.reconcile_subtotals(report, "district", COUNT_COLUMNS).selectExpr(
        *ROW_KEY,
        "district",
        "n_rows",
        "stated_total",
        *gap_columns,
        f"{totals_match_sql} AS agrees",
    )


def census_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest valid population row for each ward name to avoid double counting."""
    return get_latest_places(Tables(spark, data_dir))


def population_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ward records to district, city and country totals, each with its urban share."""
    district_keys = ["city", "district", "dist_title"]
    return (
        get_latest_places(Tables(spark, data_dir))
        .groupingSets([district_keys, ["city"], []], *district_keys)
        .agg(
            F.expr(
                "array('district', 'city', 'country')[grouping(city) + grouping(district)] AS level"
            ),
            F.count("*").alias("n_wards"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        )
        .selectExpr(
            "level",
            *district_keys,
            "n_wards",
            *COUNT_COLUMNS,
            "try_divide(urban, total) AS urban_share",
        )
    )


def cross_report_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's population in the age report with the sum of its wards."""
    tables = Tables(spark, data_dir)
    keys = [*DISTRICT.keys, *DISTRICT.title_keys]
    wards = cleaning.with_normalized_keys(
        get_latest_places(tables), DISTRICT.spelling
    ).selectExpr(*keys, "total AS ward_total")
    age_rows = normalize_report(tables, "census_age", ["total"]).selectExpr(
        *keys, "struct(file, row_no, total) AS age_row"
    )
    return (
        wards.unionByName(age_rows, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count("ward_total").alias("n_wards"),
            F.sum("ward_total").alias("ward_total"),
            F.expr("max(age_row).total AS age_total"),
        )
        .dropna(subset=keys)
        .selectExpr("*", "age_total - ward_total AS gap")
    )


def unpivot_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the age report to one row per district, settlement type and age band, for summing any age range."""
    stack_rows = [
        f"'{settlement}', {band}, int({age_band_upper_bound(band) or 'NULL'}), coalesce({name}, 0L)"
        for settlement in SETTLEMENT_TYPES
        for band, name in zip(AGE_BANDS, age_columns([settlement]))
    ]
    return flatten_report(
        Tables(spark, data_dir), "census_age", age_columns(SETTLEMENT_TYPES)
    ).selectExpr(
        *ROW_KEY,
        *DISTRICT.names,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (settlement, age_from, age_to, persons)",
    )


def household_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ward's households by size, urban and rural combined, and compute the mean household size."""
    return load_households_by_size(Tables(spark, data_dir))


def age_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's broad age groups, dependency ratio and median age, interpolated within its band."""
    # Each band contributes its width in years, scaled by the fraction of its population below the median.
    median_sql = f"""aggregate(
        bands,
        struct((children + working_age + elderly) / 2D AS to_go, 0D AS age),
        (state, persons) -> struct(
            state.to_go - persons AS to_go,
            state.age + {AGE_BAND_YEARS} * if(state.to_go <= 0, 0D, least(1D, try_divide(state.to_go, persons))) AS age)
    ).age"""
    return (
        flatten_report(
            Tables(spark, data_dir), "census_age", age_columns(SETTLEMENT_TYPES)
        )
        .select(
            *ROW_KEY,
            *DISTRICT.names,
            *(
                sum_valid_counts(age_columns(SETTLEMENT_TYPES, bands)).alias(name)
                for name, bands in AGE_GROUPS.items()
            ),
            F.array(
                *(
                    sum_valid_counts(age_columns(SETTLEMENT_TYPES, [band]))
                    for band in AGE_BANDS
                )
            ).alias("bands"),
        )
        .selectExpr(
            *ROW_KEY,
            *DISTRICT.names,
            *AGE_GROUPS,
            "try_divide(children + elderly, working_age) AS dependency_ratio",
            f"if(children + working_age + elderly > 0, {median_sql}, NULL) AS median_age",
        )
    )
