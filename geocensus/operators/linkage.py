"""Link records with place names to map units, using four match tiers.

    1  exact names and titles             3  exact names
    2  normalized names and titles        4  normalized names

Titles disambiguate units with the same name but go stale, and accents are entered inconsistently,
so each record uses the strictest tier that has a candidate. Nulls never match.

Normalized keys are derived from the exact spelling, so every tier implies the fourth and a single
join on its keys finds all candidates. That join is against the map's distinct spellings rather than
its units, so a record joins each spelling once however many units share it.

Throughout, `records` and `units` must have the level's names, titles and normalized keys. Candidates
are counted as rows of `units`, so deduplicate by id first to count distinct ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocensus.levels import AdminLevel
from geocensus.operators.grouping import null_safe_join

MATCH_TIERS = {1: "exact_titled", 2: "folded_titled", 3: "exact_name", 4: "folded_name"}


def _join_candidates(
    records: DataFrame, units: DataFrame, level: AdminLevel
) -> DataFrame:
    """Left join each record to the map's spellings of its name, flagging the tiers each pair satisfies."""
    spellings = (
        units.groupBy(*level.match_columns)
        .agg(F.count("*").alias("n_units"), F.min(level.id).alias("first_id"))
        .select(
            *level.keys,
            F.struct(*level.match_columns).alias("unit"),
            "n_units",
            "first_id",
        )
    )
    return _with_match_tiers(
        null_safe_join(records, spellings, level.keys, "left"), level
    )


def _with_match_tiers(pairs: DataFrame, level: AdminLevel) -> DataFrame:
    """Compare each row's names with those in its `unit` struct, adding a flag per tier and `match_tier`."""
    tier_columns = (
        level.spelling,
        level.keys + level.title_keys,
        level.names,
        level.keys,
    )
    tier_flags = [
        " AND ".join(f"{name} = unit.{name}" for name in columns) + f" AS {tier}"
        for tier, columns in zip(MATCH_TIERS.values(), tier_columns)
    ]
    when_clauses = " ".join(
        f"WHEN {tier} THEN {number}" for number, tier in MATCH_TIERS.items()
    )
    return pairs.selectExpr("*", *tier_flags).selectExpr(
        "*", f"CASE {when_clauses} END AS match_tier"
    )


def _tier_count_columns() -> list[Column]:
    return [
        F.expr(f"sum(if({tier}, n_units, 0)) AS {tier}")
        for tier in MATCH_TIERS.values()
    ]


def count_candidates_by_tier(
    records: DataFrame, units: DataFrame, level: AdminLevel, key_columns: Sequence[str]
) -> DataFrame:
    """Count each record's candidates in each tier independently. `key_columns` must uniquely identify a record."""
    return (
        _join_candidates(records, units, level)
        .groupBy(*key_columns)
        .agg(*_tier_count_columns())
    )


def find_best_match(
    records: DataFrame, units: DataFrame, level: AdminLevel, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row per record: its unique `key_columns`, `match_tier`, `n_candidates` and the lowest candidate id.

    Unmatched records get a null tier, 0 candidates and a null id.
    """
    best = F.expr(
        "min(if(match_tier IS NULL, NULL, struct(match_tier, first_id))) AS best"
    )
    return (
        _join_candidates(records, units, level)
        .groupBy(*key_columns)
        .agg(best, *_tier_count_columns())
        .selectExpr(
            *key_columns,
            f"best.first_id AS {level.id}",
            "best.match_tier",
            f"coalesce(array({', '.join(MATCH_TIERS.values())})[best.match_tier - 1], 0) AS n_candidates",
        )
    )


def find_all_matches(
    records: DataFrame,
    units: DataFrame,
    level: AdminLevel,
    key_columns: Sequence[str],
    unit_columns: Sequence[str] = (),
) -> DataFrame:
    """Like `find_best_match`, but return one row per candidate in the best tier, with its `unit_columns`."""
    by_tier = Window.partitionBy(*key_columns).orderBy(F.asc_nulls_last("match_tier"))
    matched_spelling = ", ".join(f"unit.{name}" for name in level.spelling)
    # Salt unmatched records with join keys that match nothing, to avoid skew on a shared null key.
    unmatched_salt = (
        F.when(F.isnull("match_tier"), F.xxhash64(*key_columns).bitwiseOR(1))
        .otherwise(0)
        .alias("miss")
    )
    best_spellings = (
        _join_candidates(records, units, level)
        .select(
            *key_columns,
            "match_tier",
            F.struct(
                F.expr(f"struct({matched_spelling}) AS names"), unmatched_salt
            ).alias("spelling"),
            F.rank().over(by_tier).alias("tier_rank"),
            F.row_number().over(by_tier).alias("pair_no"),
            F.sum(F.expr("if(match_tier IS NULL, 0, n_units)"))
            .over(by_tier)
            .alias("n_candidates"),
        )
        .filter("if(match_tier IS NULL, pair_no, tier_rank) = 1")
    )
    join_key = F.struct(F.struct(*level.spelling).alias("names"), F.expr("0L AS miss"))
    keyed_units = units.select(join_key.alias("spelling"), level.id, *unit_columns)
    return best_spellings.join(keyed_units, "spelling", "left").select(
        *key_columns, level.id, "match_tier", "n_candidates", *unit_columns
    )


def with_match_tier(
    records: DataFrame,
    units: DataFrame,
    level: AdminLevel,
    id_column: str,
    output_column: str,
) -> DataFrame:
    """Add `output_column`: the strictest tier in which each record matches the unit referenced by `id_column`."""
    unit_lookup = units.select(
        F.col(level.id).alias(id_column), F.struct(*level.match_columns).alias("unit")
    )
    return _with_match_tiers(
        records.join(unit_lookup, id_column, "left"), level
    ).selectExpr(*records.columns, f"match_tier AS {output_column}")


def prefilter_units(
    units: DataFrame, records: DataFrame, level: AdminLevel
) -> DataFrame:
    """Filter `units` to those that `records` could match. For a small batch, this avoids shuffling the whole map."""
    return units.join(records.select(*level.keys), list(level.keys), "left_semi")
