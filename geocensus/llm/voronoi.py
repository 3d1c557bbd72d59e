"""Exact Jaccard similarity self-join of sets, using recursive Voronoi partitioning.

Each member of a region is compared with a few pivots, which finds all of the pivots' matches, and is assigned
to the cell of the nearest pivot. If x in cell i and y in cell j are within distance r, the triangle
inequality gives d(x, pivot j) - d(x, pivot i) <= 2r. Members in that window are therefore replicated to
the higher-numbered cell, and each cell is joined recursively (Jacox and Samet, "Metric space similarity
joins", 2008; Silva, Reed and Tsosie, "MapReduce-based similarity join for metric spaces", 2012).

The recursion is distributed with Spark until a region fits in a single task, which then finishes it locally.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocensus.llm.words import Ragged
from geocensus.operators.grouping import broadcast_if_small, null_safe_join
from geocensus.storage import materialize, store

N_PIVOTS = 8
SETS_PER_TASK = 256

# When sizing tasks, a set with more shingles than this counts as proportionally more than one set.
_SHINGLES_PER_SET = 8_192
_EPSILON = 1e-9
_MEMBER_COLUMNS = ["region", "node", "shingles"]


def _meets_threshold(intersection_size, union_size, threshold: Fraction):
    """Check whether the Jaccard similarity is at least `threshold`. Accepts NumPy arrays or Spark columns."""
    return intersection_size * threshold.denominator >= union_size * threshold.numerator


def _can_meet_threshold(size, n_unique, min_size, threshold: Fraction):
    """Check whether a set could match another that has at least `min_size` shingles but lacks `n_unique` of its own.

    Accepts NumPy arrays or Spark columns.
    """
    return _meets_threshold(size - n_unique, size, threshold) & _meets_threshold(
        size - n_unique, min_size + n_unique, threshold
    )


def _distance_window(threshold: Fraction) -> float:
    return 2 * float(1 - threshold) + _EPSILON


def join_sets_locally(
    sets: Ragged, threshold: Fraction, spanning: bool
) -> Iterator[tuple[int, np.ndarray]]:
    """Run the recursive join within one task, yielding a set's index and the indices of its matches."""
    encoded_sets = Ragged(np.unique(sets.values, return_inverse=True)[1], sets.offsets)
    shingles_by_set = encoded_sets.rows()
    set_sizes = encoded_sets.lengths
    components = np.arange(len(set_sizes))
    regions = [np.arange(len(set_sizes))]
    while regions:
        members = regions.pop()
        if len(members) < 2 or (components[members] == components[members[0]]).all():
            continue
        sizes = set_sizes[members]
        shingles = np.concatenate([shingles_by_set[member] for member in members])
        starts = np.cumsum(sizes) - sizes
        shingle_counts = np.bincount(shingles)
        n_unique = np.add.reduceat(shingle_counts[shingles] == 1, starts)
        candidates = np.flatnonzero(
            _can_meet_threshold(sizes, n_unique, sizes.min(), threshold)
        )
        # Prefer pivots from small components, since the region is finished once a single component remains.
        component_size = np.bincount(components)[components[members]]
        pivots, non_pivots = np.split(
            candidates[np.lexsort((n_unique[candidates], component_size[candidates]))],
            [N_PIVOTS],
        )

        distances = np.empty((len(pivots), len(non_pivots)))
        for cell, pivot in enumerate(pivots):
            in_pivot = np.zeros(len(shingle_counts), bool)
            in_pivot[shingles_by_set[members[pivot]]] = True
            intersection_size = np.add.reduceat(in_pivot[shingles], starts)
            union_size = sizes + sizes[pivot] - intersection_size
            distances[cell] = 1 - (intersection_size / union_size)[non_pivots]
            is_match = _meets_threshold(intersection_size, union_size, threshold)
            is_match[pivots[: cell + 1]] = False
            matches = members[is_match]
            pivot_component = components[members[pivot]]
            if spanning:
                matched_components, first_indices = np.unique(
                    components[matches], return_index=True
                )
                matches = matches[first_indices[matched_components != pivot_component]]
                components[np.isin(components, matched_components)] = pivot_component
            yield members[pivot], matches

        if len(non_pivots):
            in_window = distances - distances.min(axis=0) <= _distance_window(threshold)
            in_cell = in_window & (
                np.arange(len(pivots))[:, None] >= distances.argmin(axis=0)
            )
            should_split = (in_cell.sum(axis=1) ** 2).sum() < len(non_pivots) ** 2
            regions += (
                [members[non_pivots[mask]] for mask in in_cell]
                if should_split
                else [members[non_pivots]]
            )


def join_regions(
    members_df: DataFrame,
    threshold: Fraction,
    spanning: bool,
    sets_per_task: int = SETS_PER_TASK,
) -> DataFrame:
    """Return the node pairs (`id_a` < `id_b`) that share a region and have Jaccard similarity >= `threshold`.

    `members_df` has long `region` and `node` columns and `shingles`, an array of distinct longs. With `spanning`,
    pairs already known to be connected are skipped, which preserves the connected components but not every
    edge. A large region whose windows overlap too much to partition is distributed as pairs of blocks instead.
    """
    weight = F.greatest(F.size("shingles") / _SHINGLES_PER_SET, F.lit(1.0))
    members_df = materialize(members_df.select(*_MEMBER_COLUMNS))
    leaf_dfs = []
    edge_dfs = []
    while True:
        sizes_df = members_df.groupBy("region").agg(
            F.count("*").alias("n_sets"),
            F.sum(weight).alias("weight"),
            F.min(F.size("shingles")).alias("smallest"),
        )
        oversized_df = broadcast_if_small(
            sizes_df.filter((F.col("weight") > sets_per_task) & (F.col("n_sets") > 2))
        )
        leaf_dfs.append(members_df.join(oversized_df, "region", "left_anti"))
        if oversized_df.isEmpty():
            break
        assigned_df = materialize(
            _assign_voronoi_cells(
                _prune_unmatchable_sets(
                    members_df.join(oversized_df, "region"), threshold
                ),
                threshold,
            )
        )
        edge_dfs.append(
            assigned_df.selectExpr(
                "node AS id_a", "explode(array_compact(linked)) AS id_b"
            )
        )
        cells_df, blocks_df = _split_regions(
            assigned_df.withColumn("weight", weight), spanning, sets_per_task
        )
        leaf_dfs.append(blocks_df)
        members_df = store(cells_df)

    def join_leaf(region: pa.Table) -> pa.Table:
        region = region.sort_by("node")
        nodes = region["node"].to_numpy()
        pairs = [np.empty((2, 0), np.int64)]
        for index, matches in join_sets_locally(
            Ragged.of_lists(region["shingles"]), threshold, spanning
        ):
            pairs.append(nodes[np.stack([np.full(len(matches), index), matches])])
        return pa.table(list(np.concatenate(pairs, axis=1)), ["id_a", "id_b"])

    leaf_regions = reduce(DataFrame.unionByName, leaf_dfs).groupBy("region")
    edge_dfs.append(leaf_regions.applyInArrow(join_leaf, "id_a long, id_b long"))
    edges_df = reduce(DataFrame.union, edge_dfs).selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b"
    )
    return edges_df.filter("id_a < id_b").distinct()


def _prune_unmatchable_sets(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Add `n_private`, the number of shingles unique to a member in its region; drop members with too many to match."""
    shingles_df = members_df.select(
        "region", "node", F.explode("shingles").alias("shingle")
    )
    frequencies_df = shingles_df.groupBy("region", "shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("n_uses")
    )
    unique_counts_df = (
        frequencies_df.filter("n_uses = 1")
        .groupBy("region", "node")
        .agg(F.count("*").alias("n_private"))
    )
    joined_df = members_df.join(unique_counts_df, ["region", "node"], "left").fillna(
        {"n_private": 0}
    )
    candidates_df = joined_df.filter(
        _can_meet_threshold(
            F.size("shingles"), F.col("n_private"), F.col("smallest"), threshold
        )
    )
    return materialize(candidates_df.select(*_MEMBER_COLUMNS, "n_private"))


def _assign_voronoi_cells(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Add `cells` (null for pivots) and `linked`, which holds each pivot's node if it matches and null otherwise."""
    # Hash members into a few buckets and use the one with the fewest unique shingles in each as a pivot.
    bucket = F.pmod(F.xxhash64("region", "node"), F.lit(N_PIVOTS))
    representative = F.min_by(
        F.struct("node", "shingles"), F.struct("n_private", F.xxhash64("node"))
    ).alias("pivot")
    pivots_df = members_df.groupBy("region", bucket).agg(representative)
    pivots_df = materialize(
        pivots_df.groupBy("region").agg(
            F.sort_array(F.collect_list("pivot")).alias("pivots")
        )
    )

    def compute_overlap(pivot: Column) -> Column:
        intersection_size = F.size(
            F.array_intersect("shingles", pivot["shingles"])
        ).cast("long")
        total_size = F.size("shingles") + F.size(pivot["shingles"])
        return F.struct(
            pivot["node"].alias("node"),
            intersection_size.alias("n_common"),
            total_size.alias("n_both"),
        )

    def union_size(overlap: Column) -> Column:
        return overlap["n_both"] - overlap["n_common"]

    def matching_node(overlap: Column) -> Column:
        return F.when(
            _meets_threshold(overlap["n_common"], union_size(overlap), threshold),
            overlap["node"],
        )

    min_distance = F.array_min("distances")
    window = _distance_window(threshold)
    nearest_cell = F.array_position("distances", min_distance) - 1
    cells = F.transform(
        "distances",
        lambda distance, cell: F.when(
            (cell >= nearest_cell) & (distance - min_distance <= window), cell
        ),
    )
    is_pivot = F.array_contains("overlaps.node", F.col("node"))
    return (
        null_safe_join(members_df, pivots_df, ["region"])
        .withColumn("overlaps", F.transform("pivots", compute_overlap))
        .withColumn(
            "distances",
            F.transform(
                "overlaps",
                lambda overlap: 1 - overlap["n_common"] / union_size(overlap),
            ),
        )
        .select(
            *_MEMBER_COLUMNS,
            F.when(~is_pivot, F.array_compact(cells)).alias("cells"),
            F.transform("overlaps", matching_node).alias("linked"),
        )
    )


def _split_regions(
    assigned_df: DataFrame, spanning: bool, sets_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Return cells for regions where splitting at least halves the comparisons, and block pairs for the rest."""
    members_df = _flag_unresolved_members(assigned_df, spanning).filter(
        "cells IS NOT NULL"
    )

    def count_comparisons(condition: Column) -> Column:
        return F.count_if(condition).cast("double") * F.count_if(
            condition & F.col("is_open")
        )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / sets_per_task
        )

    cell_comparisons = sum(
        count_comparisons(F.array_contains("cells", cell)) for cell in range(N_PIVOTS)
    )
    plans_df = members_df.groupBy("region").agg(
        (2 * cell_comparisons <= count_comparisons(F.lit(True))).alias("divides"),
        count_blocks(F.col("is_open")).alias("n_open"),
        count_blocks(~F.col("is_open")).alias("n_settled"),
    )
    planned_df = members_df.join(
        broadcast_if_small(plans_df.filter("n_open > 0")), "region"
    )
    cells_df = planned_df.filter("divides").withColumn("part", F.explode("cells"))

    # Blocks of unresolved (`is_open`) members are numbered first, and each is paired with every other block.
    block_expr = "if(is_open, pmod(xxhash64(node), n_open), n_open + pmod(xxhash64(node), n_settled)) AS block"
    other_block_expr = (
        "explode(sequence(0, n_open + if(is_open, n_settled, 0) - 1)) AS other"
    )
    paired_df = planned_df.filter("NOT divides").selectExpr(
        "*", block_expr, other_block_expr
    )
    paired_df = paired_df.filter("block != other OR n_open + n_settled = 1")
    blocks_df = paired_df.withColumn("part", F.array_sort(F.array("block", "other")))
    region = F.xxhash64("region", "part").alias("region")
    return cells_df.select(region, "node", "shingles"), blocks_df.select(
        region, "node", "shingles"
    )


def _flag_unresolved_members(assigned_df: DataFrame, spanning: bool) -> DataFrame:
    """Add `is_open`. A region's other members are already connected via pivots and need no pairwise comparison."""
    if not spanning:
        return assigned_df.withColumn("is_open", F.lit(True))
    pivot_mask = sum(
        F.get("linked", cell).isNotNull().cast("int") * (1 << cell)
        for cell in range(N_PIVOTS)
    )
    edges_df = assigned_df.select(
        "region",
        pivot_mask.alias("bits"),
        F.explode(F.array_compact("linked")).alias("pivot"),
    )
    pivots_df = edges_df.groupBy("region", "pivot").agg(
        F.count("*").alias("n_links"), F.bit_or("bits").alias("reach")
    )
    hubs_df = pivots_df.groupBy("region").agg(
        F.max(F.struct("n_links", "reach"))["reach"].alias("hub")
    )
    return assigned_df.join(broadcast_if_small(hubs_df), "region").withColumn(
        "is_open", pivot_mask.bitwiseAND(F.col("hub")) == 0
    )
