"""Count the rows each filter in a cleaning pipeline removes under every filter order, evaluating each filter once.

Each filter produces a sorted posting list of its failing rows per corpus part and row id range. The rows a
filter removes are its list minus the union of the preceding filters' lists. Tasks merge each range's lists
with galloping search (Demaine, López-Ortiz and Munro, "Adaptive set intersections, unions, and
differences", 2000), and Spark sums the counts. Only the set of preceding filters matters, so k filters need
2**k unions to cover all k! orders. If there are too many orders to enumerate, the caller specifies which to audit.
"""

import heapq
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, permutations
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocensus.operators.batches import map_rows
from geocensus.session import get_shuffle_partitions
from geocensus.storage import materialize

IDS_PER_RANGE = 1 << 14
# Filter sets are stored as bitmasks in a long.
MAX_FILTERS = 63
# The steps table is broadcast. This limit fits all permutations of seven filters.
MAX_STEPS = 40_000


def _galloping_search(ids: Sequence[int], start: int, target: int) -> int:
    """Return the first index from `start` whose id is at least `target`, in O(log distance) time."""
    stride = 1
    while start + stride < len(ids) and ids[start + stride] < target:
        start, stride = start + stride, 2 * stride
    return bisect_left(ids, target, start, min(start + stride, len(ids)))


def union(lists: Sequence[Sequence[int]]) -> list[int]:
    """Merge and deduplicate sorted lists, galloping from the smallest head to the next smallest."""
    heap = sorted((ids[0], list_idx, 0) for list_idx, ids in enumerate(lists) if ids)
    merged = []
    while heap:
        head, list_idx, start = heapq.heappop(heap)
        ids = lists[list_idx]
        end = _galloping_search(ids, start, heap[0][0] + 1) if heap else len(ids)
        merged += ids[start + 1 if merged and merged[-1] == head else start : end]
        if end < len(ids):
            heapq.heappush(heap, (ids[end], list_idx, end))
    return merged


def sorted_difference(ids: Sequence[int], excluded: Sequence[int]) -> list[int]:
    """Return the `ids` not in `excluded`, using galloping search on both lists. Both must be sorted ascending."""
    result, i, j = [], 0, 0
    while i < len(ids) and (j := _galloping_search(excluded, j, ids[i])) < len(
        excluded
    ):
        end = _galloping_search(ids, i, excluded[j])
        result += ids[i:end]
        i = end + (end < len(ids) and ids[end] == excluded[j])
    return [*result, *ids[i:]]


def build_posting_lists(
    docs: DataFrame,
    part: Column,
    conditions: Iterable[Column],
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Return `n_rows` and `lists`, one posting list of matching rows per condition, for each `part` and `id_range`.

    As in a search index, rows are assigned dense internal ids. A range therefore holds at most `ids_per_range`
    rows, regardless of the size of its part or of sparse or duplicate document ids.
    """
    conditions = list(conditions)
    evaluated = docs.select(part.alias("part"), F.array(*conditions).alias("meets"))
    # Materialize so that row ids are stable across task retries.
    with_ids = materialize(evaluated.withColumn("id", F.monotonically_increasing_id()))
    lists = (
        F.sort_array(F.collect_list(F.when(F.col("meets")[i], F.col("id"))))
        for i in range(len(conditions))
    )
    bucketed = with_ids.withColumn("id_range", F.expr(f"id DIV {ids_per_range}"))
    # Merging a range is CPU-heavy relative to its size, so these partitions must not be coalesced by size.
    ranges = bucketed.repartition(
        get_shuffle_partitions(docs), "part", "id_range"
    ).groupBy("part", "id_range")
    return ranges.agg(F.count("*").alias("n_rows"), F.array(*lists).alias("lists"))


def _count_steps_by_range(
    n_filters: int, uses: Mapping[tuple[int, int], int], ranges: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield counts per range and step. `uses` maps each step (preceding-filter mask, filter index) to its frequency."""
    for part, n_rows, lists in ranges:
        failing, tracked = lists[:n_filters], lists[n_filters:]
        n_unique = [
            len(sorted_difference(ids, union(failing[:i] + failing[i + 1 :])))
            for i, ids in enumerate(failing)
        ]
        step_counts, shapley = [], Counter()
        for mask, steps in groupby(sorted(uses), key=itemgetter(0)):
            already_removed = union(
                [ids for i, ids in enumerate(failing) if mask >> i & 1]
            )
            for _, i in steps:
                removed = sorted_difference(failing[i], already_removed)
                n_kept = n_rows - len(already_removed) - len(removed)
                n_redundant = len(failing[i]) - len(removed)
                n_lost = (
                    len(removed) - len(sorted_difference(removed, tracked_ids))
                    for tracked_ids in tracked
                )
                step_counts.append(
                    (mask, i, n_kept, len(removed), n_redundant, n_unique[i], *n_lost)
                )
                shapley[i] += uses[mask, i] * len(removed)
        yield from (
            (part, mask, i, *counts, shapley[i]) for mask, i, *counts in step_counts
        )


def _build_audit_steps(names: list[str], orders: Iterable[Sequence[str]]) -> list[dict]:
    steps = []
    for order in orders:
        if sorted(order) != sorted(names):
            raise ValueError(f"The order {list(order)} does not name each filter once")
        if len(steps) + len(names) > MAX_STEPS:
            raise ValueError(
                f"Give orders of at most {MAX_STEPS} steps in all; all can be listed for 1 to 7 filters"
            )
        preceding_mask = 0
        for step, name in enumerate(order, start=1):
            step_key = {"earlier": preceding_mask, "filter_no": names.index(name)}
            steps.append(
                step_key | {"filter_order": list(order), "step": step, "filter": name}
            )
            preceding_mask |= 1 << names.index(name)
    return steps


def audit_filters(
    docs: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    tracked: Mapping[str, Column] | None = None,
    orders: Iterable[Sequence[str]] | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Return one row per `part`, `filter_order` (an array of names) and one-based `step`, with that step's `filter`.

    `failures` maps each filter name to its failure condition. Row counts are per part: `kept` (remaining after
    the step), `removed` (dropped by the step), `redundant` (failing this filter but already removed),
    `unique_fails` (failing only this filter), `<name>_lost` (removed and matching that `tracked` condition), and
    `shapley` (the filter's `removed` summed over `orders`). `orders` defaults to all permutations and is required
    for more than seven filters. Zero counts are included.

    Null conditions are treated as false, and a null part forms its own group. Duplicate rows are each counted, and
    empty input returns no rows. Only the given expressions are read, so other columns may have any name.
    """
    names, tracked = list(failures), tracked or {}
    steps = _build_audit_steps(names, permutations(names) if orders is None else orders)
    if not steps or len(names) > MAX_FILTERS:
        raise ValueError(f"Give 1 to {MAX_FILTERS} filters and at least one order")
    count_cols = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *(f"{name}_lost" for name in tracked),
        "shapley",
    ]
    postings = build_posting_lists(
        docs, part, [*failures.values(), *tracked.values()], ids_per_range
    ).drop("id_range")
    numeric_fields = ", ".join(
        f"`{name}` long" for name in ["earlier", "filter_no", *count_cols]
    )
    schema = f"part {postings.schema['part'].dataType.simpleString()}, {numeric_fields}"
    uses = Counter((step["earlier"], step["filter_no"]) for step in steps)
    range_counts = map_rows(
        postings, partial(_count_steps_by_range, len(names), uses), schema
    )
    totals = range_counts.groupBy("part", "earlier", "filter_no").agg(
        *(F.sum(f"`{name}`").alias(name) for name in count_cols)
    )

    steps_df = F.broadcast(
        docs.sparkSession.createDataFrame(pa.Table.from_pylist(steps))
    )
    return totals.join(steps_df, ["earlier", "filter_no"]).selectExpr(
        "part",
        "filter_order",
        "int(step) AS step",
        "filter",
        *(f"`{name}`" for name in count_cols),
    )
