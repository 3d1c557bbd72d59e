"""Running totals and lag/lead values over groups of any size.

A window partition is processed by a single task. To avoid that bottleneck, the rows are range-partitioned
into buckets, each bucket gets its own window, and only boundary values are propagated between buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocensus.operators.grouping import null_safe_join
from geocensus.session import get_shuffle_partitions
from geocensus.storage import materialize

MIN_ROWS_PER_TASK = 50_000


def with_range_bucket(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `slice`, a range bucket id that increases with `order`. Rows with equal sort keys share a bucket.

    Range boundaries come from a random sample, so the result is checkpointed to keep them stable.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id())
    )


def _split_skewed_groups(
    rows: DataFrame, group: Sequence[str], max_tasks: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the rows of small groups, the rows of large groups, and the total number of tasks to use.

    A group is small if it fills at most half a task. There are therefore fewer than two large groups
    per task, regardless of the row count.
    """
    input_df = materialize(rows)
    n_rows = input_df.count()
    n_tasks = min(max_tasks, 1 + n_rows // MIN_ROWS_PER_TASK)
    group_sizes = input_df.groupBy(*group).agg(F.count("*").alias("_n_rows"))
    skewed_keys = F.broadcast(
        materialize(
            group_sizes.filter(F.col("_n_rows") > n_rows / (2 * n_tasks)).select(*group)
        )
    )
    return (
        null_safe_join(input_df, skewed_keys, group, "left_anti"),
        null_safe_join(input_df, skewed_keys, group, "left_semi"),
        n_tasks,
    )


def ordered_scan(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    prefix_sums: Mapping[str, str],
    neighbours: Sequence[str] = (),
    *,
    alike: Mapping[str, str] | None = None,
    inclusive: bool = False,
    mostly_small: bool = False,
) -> DataFrame:
    """Compute prefix sums and lag/lead values per group in ascending `order`, or globally if `group` is empty.

    `prefix_sums` maps output columns to SQL expressions, summed over the group's preceding rows. If `inclusive`, the
    sums also include the current row and its ties. `alike` maps a sum to an extra column to partition it by.
    If `neighbours` is given, the structs `previous` and `next` hold those columns of the adjacent rows.

    If `mostly_small` is set, group sizes are counted first. Only the large groups are then split into range buckets,
    and the others are shuffled once instead of twice. This affects performance only, not the result.
    """
    alike, large_df = alike or {}, rows
    if mostly_small:
        # Each column in `alike` adds another sort per task, so use proportionally more, smaller tasks.
        small_df, large_df, n_tasks = _split_skewed_groups(
            rows, group, get_shuffle_partitions(rows) * (1 + len(set(alike.values())))
        )
    bucketed_df = with_range_bucket(large_df, [*group, *order])
    bucket_keys = ["slice", *group]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*order)
    # This window sees one summary row per bucket of a group, so it stays small even when `group` is empty.
    cross_bucket_window = Window.partitionBy(*group).orderBy("slice")
    preceding_frame = (Window.unboundedPreceding, -1)

    bucket_aggs = {}
    carry_cols = {}
    output_cols = {}
    scan_df = bucketed_df
    for name, sql_expr in prefix_sums.items():
        total = F.sum(F.expr(sql_expr))
        keys = [*group, alike[name]] if name in alike else group
        bucket_offset = F.sum(name).over(
            Window.partitionBy(*keys).orderBy("slice").rowsBetween(*preceding_frame)
        )
        if name in alike:
            # The extra partition column may have high cardinality, so these offsets are not broadcast.
            offsets_df = (
                bucketed_df.groupBy("slice", *keys)
                .agg(total.alias(name))
                .withColumn(name, bucket_offset)
            )
            scan_df = null_safe_join(scan_df, offsets_df, ["slice", *keys], "left")
        else:
            bucket_aggs[name], carry_cols[name] = total, bucket_offset
        sum_window = Window.partitionBy("slice", *keys).orderBy(*order)
        sum_window = (
            sum_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
            if inclusive
            else sum_window.rowsBetween(*preceding_frame)
        )
        output_cols[name] = F.zeroifnull(total.over(sum_window)) + F.zeroifnull(
            name if name in alike else f"carried.{name}"
        )
    if neighbours:
        row = F.struct(*neighbours)
        for name, boundary_agg, shift_fn in (
            ("previous", F.max_by, F.lag),
            ("next", F.min_by, F.lead),
        ):
            bucket_aggs[name] = boundary_agg(row, F.struct(*order))
            carry_cols[name] = shift_fn(name).over(cross_bucket_window)
            output_cols[name] = F.coalesce(
                shift_fn(row).over(bucket_window), f"carried.{name}"
            )

    if bucket_aggs:
        # Only a bucket's first and last group can span other buckets, so at most two rows per bucket remain.
        carry_df = (
            bucketed_df.groupBy(*bucket_keys)
            .agg(*(column.alias(name) for name, column in bucket_aggs.items()))
            .select(
                *bucket_keys,
                F.struct(
                    *(column.alias(name) for name, column in carry_cols.items())
                ).alias("carried"),
                F.count("*").over(Window.partitionBy(*group)).alias("n_pieces"),
            )
            .filter("n_pieces > 1")
            .drop("n_pieces")
        )
        scan_df = null_safe_join(scan_df, F.broadcast(carry_df), bucket_keys, "left")
    if mostly_small:
        # A small group forms a single bucket with a null `slice`. All windows reuse this one shuffle.
        scan_df = scan_df.unionByName(
            small_df, allowMissingColumns=True
        ).repartitionByRange(n_tasks, *group, "slice")
    return scan_df.withColumns(output_cols).drop("slice", "carried")


def dense_ordinals(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return the distinct `keys` that contain no null, with a zero-based ascending index in the column `name`."""
    return ordered_scan(rows.select(*keys).dropna().distinct(), [], keys, {name: "1L"})


def split_by_time(
    rows: DataFrame, timestamp_col: str, n_batches: int = 3
) -> list[DataFrame]:
    """Split rows into batches of roughly equal size by a non-null timestamp column, earliest first."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    cutoffs = (
        rows.agg(F.percentile_approx(F.unix_micros(timestamp_col), quantiles)).first()[
            0
        ]
        or []
    )
    lower_bounds = [
        "true",
        *(f"{timestamp_col} > timestamp_micros({cutoff})" for cutoff in cutoffs),
    ]
    upper_bounds = [
        *(f"{timestamp_col} <= timestamp_micros({cutoff})" for cutoff in cutoffs),
        "true",
    ]
    return [
        rows.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]
