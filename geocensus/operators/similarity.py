"""Exact similarity joins on names. Only names that share a signature are compared."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocensus.functions.formulas import double
from geocensus.operators.grouping import null_safe_join, salted_join
from geocensus.storage import materialize

# Names with more trigrams than this use single trigrams as signatures, as they would produce too many pairs.
_MAX_TRIGRAMS_FOR_PAIRS = 32
_ROUNDING_TOLERANCE = double(1e-9)


def edit_distance_join(
    left: DataFrame,
    left_name: str,
    right: DataFrame,
    right_name: str,
    group_columns: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Return the distinct row pairs that match on `group_columns` and have a name `distance` of at most `max_edits`.

    If a name is split into `max_edits + 1` segments, at least one is unedited and stays close to its
    original position (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    n_segments = max_edits + 1
    start, end = (
        f"(name_length * {index}) DIV {n_segments}"
        for index in ("segment_no", "(segment_no + 1)")
    )
    offsets = range(-max_edits, max_edits + 1)
    placements = ", ".join(
        f"struct(length({left_name}) - ({length_diff}) AS name_length, {segment_no} AS segment_no, {shift} AS shift)"
        for length_diff in offsets
        for segment_no in range(n_segments)
        for shift in offsets
        if abs(shift) <= segment_no
        and abs(length_diff - shift) <= max_edits - segment_no
    )
    probes = left.selectExpr("*", f"inline(array({placements}))").selectExpr(
        "*", f"substring({left_name}, {start} + shift + 1, {end} - {start}) AS segment"
    )
    segments = right.selectExpr(
        "*",
        f"length({right_name}) AS name_length",
        f"explode(sequence(0, {max_edits})) AS segment_no",
    ).selectExpr(
        "*", f"substring({right_name}, {start} + 1, {end} - {start}) AS segment"
    )
    signature_columns = ["name_length", "segment_no", "segment"]
    return (
        salted_join(probes, segments, [*group_columns, *signature_columns])
        .drop("shift", *signature_columns)
        .withColumn("distance", F.levenshtein(left_name, right_name, max_edits))
        .filter("distance >= 0")
        .distinct()
    )


def trigram_similarity_join(names: DataFrame, threshold: float) -> DataFrame:
    """Return all (`left_name`, `right_name`, `similarity`) whose trigram Jaccard similarity is at least `threshold`.

    `names` has distinct rows (`name`, `is_left`). With trigrams sorted by ascending frequency, similar
    names share two trigrams in their prefixes, so pairs of prefix trigrams serve as signatures
    (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
    """
    threshold_sql = double(threshold)
    trigrams = names.filter("length(name) >= 3").selectExpr(
        "*",
        "explode(array_distinct(transform(sequence(1, length(name) - 2), i -> substring(name, i, 3)))) AS trigram",
    )
    sorted_trigrams = materialize(
        null_safe_join(trigrams, trigrams.groupBy("trigram").count(), ["trigram"])
        .groupBy("name", "is_left")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(count, trigram))).trigram AS trigrams"
            )
        )
        .selectExpr("*", "size(trigrams) AS n")
        .selectExpr(
            "*", f"int(n - ceil(n * {threshold_sql} - {_ROUNDING_TOLERANCE})) AS spare"
        )
    )
    # `at_most` is an upper bound on the overlap, assuming this signature is the first one the names share.
    singles = "transform(slice(trigrams, 1, spare + 1), (one, i) -> struct(one AS signature, n - i AS at_most))"
    pairs = """flatten(transform(slice(trigrams, 1, spare + 2), (second, i) ->
        transform(slice(trigrams, 1, i), one -> struct(one || second AS signature, n - i + 1 AS at_most))))"""
    needs_singles = f"n * {threshold_sql} <= 1 + {_ROUNDING_TOLERANCE} OR n > {_MAX_TRIGRAMS_FOR_PAIRS} * {threshold_sql}"
    needs_pairs = f"n <= {_MAX_TRIGRAMS_FOR_PAIRS}"
    signatures = f"concat(if({needs_singles}, {singles}, array()), if({needs_pairs}, {pairs}, array()))"
    left, right = (
        sorted_trigrams.filter(side_filter)
        .selectExpr("name", "trigrams", "n", f"inline({signatures})")
        .toDF(
            f"{side}_name",
            f"{side}_trigrams",
            f"{side}_n",
            "signature",
            f"{side}_at_most",
        )
        for side, side_filter in (("left", "is_left"), ("right", "NOT is_left"))
    )
    return (
        salted_join(left, right, ["signature"])
        .filter(
            f"least(left_at_most, right_at_most) * (1 + {threshold_sql}) >= (left_n + right_n) * {threshold_sql} - {_ROUNDING_TOLERANCE}"
        )
        .selectExpr(
            "*", "size(array_intersect(left_trigrams, right_trigrams)) AS n_common"
        )
        .selectExpr(
            "left_name",
            "right_name",
            "n_common / (left_n + right_n - n_common) AS similarity",
        )
        .filter(f"similarity >= {threshold_sql}")
        .distinct()
    )
