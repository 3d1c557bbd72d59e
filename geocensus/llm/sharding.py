"""Partition a corpus into shards of nearly equal byte size, using a k-d tree over its metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from geocensus.llm.rows import row_key
from geocensus.llm.text import null_to_empty
from geocensus.operators.grouping import broadcast_if_small
from geocensus.operators.ordering import ordered_scan
from geocensus.storage import materialize, store

# Texts or duplicate groups above this fraction of a shard are placed first in a split; smaller ones then balance it.
_LARGE_ROW_FRACTION = 0.02


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column],
    n_shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Assign each row to a shard, returning `doc_id`, `size`, `text_crc32`, `shard`, `slot` and `row_key`.

    `shard` is 0-based, and `slot` numbers a shard's rows consecutively by id. A row's size is its text's UTF-8
    byte length plus one. Pass either `target_bytes` per shard or `n_shards`. Each tree node larger than the
    target is split at the byte-weighted median of the widest of the numeric or string `dimensions`, with widths
    normalized to the whole corpus. A node with an odd number of shards is split proportionally. Texts are never
    shuffled.

    Identical texts use the minimum of their coordinates and are colocated if they fit in one shard. Larger
    groups, including fully duplicate rows, are split like any other rows. A single text larger than a shard can
    leave another shard empty. Null texts are treated as empty, null coordinates and ids sort first, and ties are
    broken by text hash. Empty input gives empty output. Columns not used by a dimension are ignored, regardless
    of their names.
    """
    if (
        (n_shards is None) == (target_bytes is None)
        or (n_shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and a positive n_shards or target_bytes but not both"
        )
    text = null_to_empty("text")
    rows = materialize(
        docs.select(
            row_key(),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.struct(
                *(column.alias(f"x{axis}") for axis, column in enumerate(dimensions))
            ).alias("point"),
            # Stable once materialized. Lets duplicates of one row be numbered across multiple tasks.
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    total_bytes = rows.agg(F.sum("size")).first()[0] or 1
    n_shards = n_shards or -(-total_bytes // target_bytes)

    rows = _with_colocation_units(rows, total_bytes / n_shards)
    units = rows.groupBy("unit").agg(
        F.sum("size").alias("size"), F.min("point").alias("point")
    )
    large_unit_size = F.when(
        F.col("size") > _LARGE_ROW_FRACTION * total_bytes / n_shards, F.col("size")
    ).otherwise(0)
    nodes = materialize(
        units.withColumns(
            {"bulk": large_unit_size, "shard": F.lit(0), "n_leaves": F.lit(n_shards)}
        )
    )
    scales = [width or 1.0 for width in nodes.agg(*_widths(nodes)).first()]
    for _ in range((n_shards - 1).bit_length()):
        nodes = store(_split_tree_level(nodes, scales))

    assignments = rows.join(nodes.select("unit", "shard"), "unit").select(
        "row_key", "row_no", "size", "text_crc32", "shard"
    )
    numbered = ordered_scan(
        assignments, ["shard"], ["row_key", "row_no"], {"slot": "1L"}
    )
    return numbered.select(
        "row_key.doc_id", "size", "text_crc32", "shard", "slot", "row_key"
    )


def _with_colocation_units(rows: DataFrame, max_unit_bytes: float) -> DataFrame:
    """Add `unit`, a key shared by rows that must be placed in the same shard."""
    text_hash = F.col("row_key.text_hash").alias("text_hash")
    group_sizes = rows.groupBy(text_hash).agg(F.sum("size").alias("size"))
    # Safe to broadcast: there are fewer oversized groups than shards.
    oversized_rows = rows.select(text_hash, "point").join(
        F.broadcast(group_sizes.filter(F.col("size") > max_unit_bytes)), "text_hash"
    )
    oversized_groups = materialize(
        oversized_rows.groupBy("text_hash").agg(F.min("point").alias("least_point"))
    )
    row_id = F.when(
        F.isnotnull("least_point"), F.struct("row_key.doc_id", "row_no")
    ).alias("row")
    joined = rows.select("*", text_hash).join(
        F.broadcast(oversized_groups), "text_hash", "left"
    )
    return joined.withColumns(
        {
            "unit": F.struct("text_hash", row_id),
            "point": F.coalesce("least_point", "point"),
        }
    )


def _widths(units: DataFrame) -> list[Column]:
    """Build a width aggregate per dimension: the finite range if numeric, else the approximate cardinality minus one."""

    def build_width_expr(field) -> Column:
        value = F.col("point")[field.name]
        if not isinstance(field.dataType, NumericType):
            return F.greatest(F.approx_count_distinct(value) - 1.0, F.lit(0.0))
        finite_value = F.when(
            F.abs(value.cast("double")) < float("inf"), value.cast("double")
        )
        return F.zeroifnull(F.max(finite_value) - F.min(finite_value))

    return [build_width_expr(field) for field in units.schema["point"].dataType]


def _split_tree_level(units: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Move every unit down one tree level. A unit's node covers the `n_leaves` shards starting at `shard`."""
    widths = F.array(*(width / scale for width, scale in zip(_widths(units), scales)))
    widest_axis = F.array_position(widths, F.array_max(widths)) - 1
    node_totals = (F.sum(name).alias(f"node_{name}") for name in ("size", "bulk"))
    nodes = units.groupBy("shard").agg(*node_totals, widest_axis.alias("axis"))
    split_coordinates = [
        F.when(F.col("axis") == axis, F.col(f"point.x{axis}")).alias(f"x{axis}")
        for axis in range(len(scales))
    ]
    projected = units.join(F.broadcast(nodes), "shard").withColumn(
        "coordinate", F.struct(*split_coordinates)
    )
    prefix_sums = ordered_scan(
        projected,
        ["shard"],
        ["coordinate", "unit"],
        {"before": "size", "bulk_before": "bulk"},
    )
    prefix_sums = materialize(prefix_sums.drop("coordinate"))

    n_left = F.expr("int(n_leaves DIV 2)")
    left_capacity = F.col("node_size") / F.col("n_leaves") * n_left
    midpoint = F.expr("before + size / 2")
    # Large units are also assigned by midpoint, unless they alone would overflow that side more than the other.
    left_overflow = F.greatest(F.expr("bulk_before + size") - left_capacity, F.lit(0))
    right_overflow = F.greatest(
        F.expr("node_bulk - bulk_before - node_size") + left_capacity, F.lit(0)
    )
    large_is_left = F.when(
        left_overflow == right_overflow, midpoint < left_capacity
    ).otherwise(left_overflow < right_overflow)
    left_large_bytes = prefix_sums.groupBy("shard").agg(
        F.sum(F.when(large_is_left, F.col("bulk")).otherwise(0)).alias("taken")
    )
    is_left = F.when(F.col("bulk") > 0, large_is_left).otherwise(
        midpoint - F.col("bulk_before") < left_capacity - F.col("taken")
    )
    return (
        prefix_sums.join(F.broadcast(left_large_bytes), "shard")
        .withColumns(
            {
                "shard": F.col("shard") + F.when(is_left, 0).otherwise(n_left),
                "n_leaves": F.when(is_left, n_left).otherwise(
                    F.col("n_leaves") - n_left
                ),
            }
        )
        .select(*units.columns)
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write each `document` to the new directory `path` as Parquet, partitioned by `shard` and sorted by `slot`.

    `assignments` is the output of `assign_shards`. Duplicate rows are matched one-to-one with their slots.
    """
    slots = assignments.select("row_key", "shard", "slot")
    keyed_docs = docs.select(row_key(), F.struct("*").alias("document"))
    duplicate_keys = broadcast_if_small(
        slots.groupBy("row_key").count().filter("count > 1").select("row_key")
    )
    sharded_docs = keyed_docs.join(duplicate_keys, "row_key", "left_anti").join(
        slots.join(duplicate_keys, "row_key", "left_anti"), "row_key"
    )
    if not duplicate_keys.isEmpty():
        duplicate_docs, duplicate_slots = (
            _number_duplicate_rows(df.join(duplicate_keys, "row_key", "left_semi"))
            for df in (keyed_docs, slots)
        )
        sharded_docs = sharded_docs.unionByName(
            duplicate_docs.join(duplicate_slots, ["row_key", "repeat"]).drop("repeat")
        )
    sharded_docs = sharded_docs.drop("row_key")
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _number_duplicate_rows(rows: DataFrame) -> DataFrame:
    materialized = materialize(
        rows.withColumn("row_no", F.monotonically_increasing_id())
    )
    return ordered_scan(materialized, ["row_key"], ["row_no"], {"repeat": "1L"}).drop(
        "row_no"
    )
