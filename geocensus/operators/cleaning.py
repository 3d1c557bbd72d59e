"""Normalize place names across the map, survey and census data. Other columns pass through unchanged."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocensus.functions import names
from geocensus.levels import KEY_COLUMNS, TITLE_COLUMNS, AdminLevel
from geocensus.operators.grouping import null_safe_join, get_latest_records
from geocensus.operators.rule_index import SubstringIndex, title_splits
from geocensus.rules import NameRules
from geocensus.storage import materialize, store

# Normalized key column -> (survey column, English title used in the survey, Vietnamese title).
SURVEY_LABELS = {
    "dist_en": ("dist_name", "District", "Quan"),
    "ward_en": ("com_name", "Ward", "Phuong"),
}


def with_normalized_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a normalized key column for each of the given name and title columns."""
    return df.withColumns(
        {KEY_COLUMNS[col_name]: names.fold(col_name) for col_name in columns}
    )


def split_titles(
    df: DataFrame,
    rules: NameRules,
    name_cols: Mapping[str, Column],
    title_cols: Mapping[str, Column],
    kind: str = "title",
) -> DataFrame:
    """Set each of `name_cols` to its label without the leading title, and each of `title_cols` to its label's title."""
    if (rules_df := rules.to_join(kind)) is None:
        return df.withColumns(
            {
                col_name: names.strip_title(label, rules.patterns(kind))
                for col_name, label in name_cols.items()
            }
            | {
                col_name: names.canonical_title(label, rules.pairs(kind))
                for col_name, label in title_cols.items()
            }
        )
    df = materialize(df.withColumns({**name_cols, **title_cols}))
    splits_df = store(
        title_splits(
            df.select(F.explode(F.array(*name_cols, *title_cols)).alias("label")),
            rules_df,
        )
    )
    for col_name, part in (
        dict.fromkeys(name_cols, "bare") | dict.fromkeys(title_cols, "title")
    ).items():
        joined_df = null_safe_join(
            df,
            splits_df.select("label", part).toDF(col_name, "_part"),
            [col_name],
            "left",
        )
        df = joined_df.withColumn(col_name, F.coalesce("_part", col_name)).drop("_part")
    return df


def with_matching_rule(
    df: DataFrame, value: Column, rules: NameRules, kind: str
) -> DataFrame:
    """Add `rule_no` and `replacement` from the first rule of this `kind` whose pattern equals `value`, or nulls."""
    if (rules_df := rules.to_join(kind)) is None:
        rule_numbers = [
            (rule.pattern, str(rule.rule_no)) for rule in rules.of_kind(kind)
        ]
        rule_no = names.lookup_value(value, rule_numbers).cast("long")
        replacement = names.lookup_value(value, rules.pairs(kind))
        return df.withColumns({"rule_no": rule_no, "replacement": replacement})
    first_rules_df = get_latest_records(rules_df, ["pattern"], ["~rule_no"])
    return null_safe_join(
        df.withColumn("pattern", value), first_rules_df, ["pattern"], "left"
    ).drop("pattern")


def correct_column_by_key(
    df: DataFrame, col_name: str, key_col: str, rules: NameRules, kind: str
) -> DataFrame:
    """Overwrite `col_name` where a rule of this `kind` matches `key_col`. Replacements are not chained."""
    matched_df = with_matching_rule(df, F.col(key_col), rules, kind)
    return matched_df.withColumn(col_name, F.coalesce("replacement", col_name)).drop(
        "rule_no", "replacement"
    )


def clean_district_names(features_df: DataFrame, rules: NameRules) -> DataFrame:
    """Convert gid_2, name_1, name_2 and type_2 to a district's id, names, title and normalized keys."""
    split_df = split_titles(
        features_df,
        rules,
        {"district": names.strip_qualifier("name_2")},
        {"dist_title": F.col("type_2")},
    )
    cleaned_df = correct_column_by_key(
        split_df, "district", "district", rules, "district_name"
    )
    renamed_df = cleaned_df.withColumnsRenamed(
        {"gid_2": "dist_id", "name_1": "city"}
    ).drop("name_2", "type_2")
    return with_normalized_keys(renamed_df, ["city", "district", "dist_title"])


def clean_ward_names(
    features_df: DataFrame, districts_df: DataFrame, rules: NameRules
) -> DataFrame:
    """Convert gid_3, name_3 and type_3 to a ward's id, name, title and normalized keys.

    Wards are inner-joined to the cleaned `districts_df` on gid_2, so those without a matching district are dropped.
    """
    joined_df = features_df.withColumnRenamed("gid_2", "dist_id").join(
        districts_df, "dist_id"
    )
    split_df = split_titles(
        joined_df,
        rules,
        {"ward": names.strip_qualifier("name_3")},
        {"ward_title": F.col("type_3")},
    )
    cleaned_df = correct_column_by_key(
        correct_column_by_key(split_df, "ward", "ward", rules, "ward_name"),
        "ward",
        "gid_3",
        rules,
        "ward_id",
    )
    renamed_df = cleaned_df.withColumnRenamed("gid_3", "ward_id").drop(
        "name_3", "type_3"
    )
    return with_normalized_keys(renamed_df, ["ward", "ward_title"])


def clean_survey_names(
    survey_df: DataFrame, level: AdminLevel, rules: NameRules
) -> DataFrame:
    """Replace the survey's English labels with the normalized keys used in the map data."""
    labels = {key: SURVEY_LABELS[key] for key in level.survey_keys}
    key_cols = {key: names.translate_label(*label) for key, label in labels.items()}
    return split_titles(survey_df, rules, key_cols, {}, "survey_title").drop(
        *(column for column, _, _ in labels.values())
    )


def correct_labels(df: DataFrame, level: AdminLevel, rules: NameRules) -> DataFrame:
    """Apply the manual corrections to census labels. Some are not idempotent, so apply them only once."""
    inline_rule_cols = [
        col_name
        for col_name in level.names
        if f"census_{col_name}" not in rules.joined_kinds
    ]
    for col_name in (
        col_name for col_name in level.names if col_name not in inline_rule_cols
    ):
        df = with_corrections(df, col_name, rules).drop("rule_nos")
    corrected_cols = {
        col_name: names.replace_substrings(
            F.col(col_name), rules.pairs(f"census_{col_name}")
        )
        for col_name in inline_rule_cols
    }
    return df.withColumns(corrected_cols)


def with_corrections(df: DataFrame, col_name: str, rules: NameRules) -> DataFrame:
    """Correct the census label in `col_name` and add `rule_nos`, the rules that matched when applied in order."""
    kind = f"census_{col_name}"
    if (rules_df := rules.to_join(kind)) is None:
        rule_numbers = F.lit([rule.rule_no for rule in rules.of_kind(kind)]).cast(
            "array<long>"
        )
        applied_rules = F.transform(
            names.applied_replacements(col_name, rules.pairs(kind)),
            lambda index: F.get(rule_numbers, index),
        )
        return df.withColumns(
            {
                col_name: names.replace_substrings(F.col(col_name), rules.pairs(kind)),
                "rule_nos": applied_rules,
            }
        )
    df = materialize(df)
    corrections_df = SubstringIndex(rules_df).corrections(
        df.select(F.col(col_name).alias("label"))
    )
    joined_df = null_safe_join(
        df, corrections_df.toDF(col_name, "_corrected", "rule_nos"), [col_name], "left"
    )
    output_cols = {
        col_name: F.coalesce("_corrected", col_name),
        "rule_nos": F.coalesce("rule_nos", F.array()),
    }
    return joined_df.withColumns(output_cols).drop("_corrected")


def normalize_labels(df: DataFrame, level: AdminLevel, rules: NameRules) -> DataFrame:
    """Convert census labels to the names, titles and normalized keys used in the map data.

    "P. 01" becomes the name "1" with the title "Phường", and the keys "1" and "phuong".
    """
    name_cols = {col_name: names.remove_spaces(col_name) for col_name in level.names}
    title_cols = {
        TITLE_COLUMNS[col_name]: label for col_name, label in name_cols.items()
    }
    split_df = split_titles(
        correct_labels(df, level, rules), rules, name_cols, title_cols
    )
    normalized_df = split_df.withColumns(
        {col_name: names.canonical_number(col_name) for col_name in level.names}
    )
    return with_normalized_keys(
        normalized_df,
        [
            column
            for col_name in level.names
            for column in (col_name, TITLE_COLUMNS[col_name])
        ],
    )
