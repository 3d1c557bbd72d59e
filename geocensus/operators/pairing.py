"""Greedy one-to-one matching of names to units within groups, by ascending edit distance."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocensus.operators.batches import map_rows
from geocensus.operators.graphs import connected_components
from geocensus.operators.grouping import null_safe_join, salted_join
from geocensus.operators.similarity import edit_distance_join
from geocensus.storage import materialize, materialize_all, store, store_all

# One below the threshold up to which Spark applies a window's top-k limit before the shuffle.
NAMES_PER_PASS = 999

_NEAR_MAX_EDITS = 2
# Mutual-best matching of oversized groups repeats while each round matches at least this fraction of their names.
_MIN_PROGRESS_RATIO = 0.1


def pair_closest_first(
    names: DataFrame,
    units: DataFrame,
    group: Sequence[str],
    names_per_pass: int = NAMES_PER_PASS,
) -> DataFrame:
    """Greedily match names to units within each group, ordered by edit distance, `name` and `unit_id`.

    A pair is accepted only if both sides are still unmatched.
    `names` has distinct rows of the `group` columns and `name`; `units` has the `group` columns,
    `unit_id` and `unit_name`. None may be null. Returns the `group` columns, `name`, `unit_id` and `distance`.

    The result is exact for any distance and group size, yet no task processes more than
    `names_per_pass` squared pairs of a group. Each name has a lower bound on its distance.
    A pass takes the names with the lowest bounds, accepts their pairs as long as no pending
    name could rank earlier, and raises the bounds of the rest. Typical groups need one pass.
    Oversized groups first resolve their near matches with a similarity join. Remaining names and units
    that are mutual best matches are then paired in repeated bulk rounds, so the passes only have
    to resolve ties.
    """
    group_key = F.to_json(F.struct(*group)).alias("group")
    key_schema = names.select(*group).schema
    pending_names, available_units = materialize_all(
        names.select(group_key, "name", F.lit(0).alias("bound")),
        units.select(group_key, "unit_id", "unit_name"),
    )
    matched_dfs = []
    oversized_df = _filter_oversized_groups(pending_names, names_per_pass)
    while n_oversized_names := oversized_df.count():
        candidate_units = available_units.join(
            oversized_df.select("group").distinct(), "group"
        )
        if matched_dfs:
            round_result = store(
                _find_mutual_best_matches(oversized_df, candidate_units, names_per_pass)
            )
        else:
            near_matches = oversized_df.join(
                _match_near_pairs(oversized_df, candidate_units, names_per_pass**2),
                ["group", "name"],
                "left",
            )
            round_result = store(
                near_matches.drop("bound").fillna({"distance": _NEAR_MAX_EDITS + 1})
            )
        matched_dfs.append(round_result.filter("unit_id IS NOT NULL"))
        pending_names, available_units = _get_unpaired(
            pending_names, available_units, round_result
        )
        if (
            len(matched_dfs) > 1
            and matched_dfs[-1].count() < _MIN_PROGRESS_RATIO * n_oversized_names
        ):
            break
        oversized_df = _filter_oversized_groups(pending_names, names_per_pass)
    while True:
        round_result = materialize(
            _run_greedy_pass(pending_names, available_units, names_per_pass)
        )
        matched_dfs.append(
            round_result.filter("unit_id IS NOT NULL").drop("others_wait")
        )
        pending_groups = round_result.filter("others_wait").select("group").distinct()
        if pending_groups.isEmpty():
            break
        pending_names, available_units = _get_unpaired(
            *(
                df.join(pending_groups, "group", "left_semi")
                for df in (pending_names, available_units)
            ),
            round_result,
        )
    pairs = reduce(DataFrame.union, matched_dfs).withColumn(
        "group", F.from_json("group", key_schema)
    )
    return pairs.select("group.*", "name", "unit_id", "distance")


def _filter_oversized_groups(pending_names: DataFrame, max_names: int) -> DataFrame:
    """Return the names in groups that are too large for a single pass."""
    return pending_names.join(
        pending_names.groupBy("group").count().filter(F.col("count") > max_names),
        "group",
        "left_semi",
    )


def _get_unpaired(
    pending_names: DataFrame, available_units: DataFrame, round_result: DataFrame
) -> list[DataFrame]:
    """Return the names and units that `round_result` left unmatched, with the names' lower bounds updated from it."""
    unmatched_names = pending_names.join(
        round_result, ["group", "name"], "left"
    ).filter("unit_id IS NULL")
    return store_all(
        unmatched_names.selectExpr(
            "group", "name", "coalesce(distance, bound) AS bound"
        ),
        available_units.join(round_result, ["group", "unit_id"], "left_anti"),
    )


def _find_mutual_best_matches(
    names: DataFrame, units: DataFrame, units_per_task: int
) -> DataFrame:
    """Return each name's minimum `distance`, with the `unit_id` if that pair is also the unit's best match.

    No earlier pair can claim either side of a mutual best match. Pairs are reduced to their minima map-side.
    """
    pair_sql = "struct(levenshtein(name, unit_name) AS distance, name, unit_id) AS pair"
    return (
        salted_join(names, units, ["group"], units_per_task)
        .selectExpr("group", "name", "unit_id", pair_sql)
        .groupingSets(
            [["group", "name"], ["group", "unit_id"]], "group", "name", "unit_id"
        )
        .agg(F.min("pair").alias("pair"))
        .groupBy("group", "pair")
        .agg(F.max("name").alias("name"), F.max("unit_id").alias("unit_id"))
        .filter("name IS NOT NULL")
        .select("group", "name", "unit_id", "pair.distance")
    )


def _match_near_pairs(
    names: DataFrame, units: DataFrame, pairs_per_task: int
) -> DataFrame:
    """Greedily match the pairs within `_NEAR_MAX_EDITS` edits.

    These pairs rank before all others, and only those in the same connected component affect each other.
    Names in a component that is too large for one task get no `unit_id`, only their minimum distance.
    """
    near_pairs = edit_distance_join(
        names.drop("bound"), "name", units, "unit_name", ["group"], _NEAR_MAX_EDITS
    )
    near_pairs = materialize(
        near_pairs.selectExpr(
            "*", "xxhash64(group, name) AS id_a", "xxhash64(0, group, unit_id) AS id_b"
        )
    )
    labelled_pairs = near_pairs.join(
        connected_components(near_pairs).toDF("id_a", "label"), "id_a"
    )
    pairs_with_counts = materialize(
        null_safe_join(
            labelled_pairs, labelled_pairs.groupBy("label").count(), ["label"]
        )
    )
    candidates = pairs_with_counts.filter(F.col("count") <= pairs_per_task).select(
        "label", "name", "unit_id", "distance", "group"
    )
    sorted_candidates = candidates.repartition("label").sortWithinPartitions(
        "label", "distance", "name", "unit_id"
    )
    matches = map_rows(sorted_candidates, _accept_greedily, candidates.schema).select(
        "group", "name", "unit_id", "distance"
    )
    deferred = pairs_with_counts.filter(F.col("count") > pairs_per_task).groupBy(
        "group", "name"
    )
    return matches.unionByName(
        deferred.agg(F.min("distance").alias("distance")), allowMissingColumns=True
    )


def _run_greedy_pass(
    pending_names: DataFrame, available_units: DataFrame, max_names: int
) -> DataFrame:
    """Return the matched `unit_id` for each group's top names, or null and a new lower bound in `distance`."""
    priority_window = Window.partitionBy("group").orderBy("bound", "name")
    first_excluded = F.max(
        F.expr(f"if(place > {max_names}, struct(bound, name), NULL)")
    )
    top_names = (
        pending_names.withColumn("place", F.row_number().over(priority_window))
        .filter(f"place <= {max_names + 1}")
        .withColumn("horizon", first_excluded.over(Window.partitionBy("group")))
        .filter(f"place <= {max_names}")
    )
    # For pairs ranked after `horizon` (the first excluded name), only the minimum distance matters, as the name's next
    # bound. Of its other pairs, the top `max_names` suffice, since competing names in this pass claim fewer units than that.
    candidates = (
        salted_join(top_names, available_units, ["group"], max_names)
        .withColumn("distance", F.levenshtein("name", "unit_name"))
        .groupBy(
            "group",
            "name",
            F.expr(
                "if(struct(distance AS bound, name) > horizon, NULL, unit_id) AS unit_id"
            ),
            F.expr("horizon IS NOT NULL AS others_wait"),
        )
        .agg(F.min("distance").alias("distance"))
        .withColumn(
            "choice",
            F.row_number().over(
                Window.partitionBy("group", "name").orderBy("distance", "unit_id")
            ),
        )
        .filter(f"choice <= {max_names}")
        .drop("choice")
    )
    sorted_candidates = candidates.repartition("group").sortWithinPartitions(
        "group", "distance", "name", "unit_id"
    )
    return map_rows(sorted_candidates, _accept_greedily, candidates.schema.toNullable())


def _accept_greedily(choices: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each name's first candidate whose unit is null or not yet matched."""
    for _, group_choices in groupby(choices, key=itemgetter(0)):
        resolved_names, matched_units = set(), set()
        for choice in group_choices:
            _, name, unit_id, *_ = choice
            if name not in resolved_names and (
                unit_id is None or unit_id not in matched_units
            ):
                resolved_names.add(name)
                matched_units.add(unit_id)
                yield choice
