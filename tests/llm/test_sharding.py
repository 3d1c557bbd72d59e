import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geocensus.llm import queries, sharding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    sort_rows,
    read_table_rows,
    collect_sorted_tuples,
)


def shard_bytes(assignments, rows):
    """Validate document sizes and slot numbering, then return the total bytes per shard."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    expected = sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    )
    assert (
        collect_sorted_tuples(assignments, "doc_id", "size", "text_crc32") == expected
    )
    sizes, slots = Counter(), defaultdict(list)
    for shard, slot, size in collect_sorted_tuples(
        assignments, "shard", "slot", "size"
    ):
        sizes[shard] += size
        slots[shard].append(slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_partitions_grid_into_boxes_along_widest_dimension(spark):
    rows = [(8 * x + y, f"{x}{y}", x, 1000 * y) for x in range(8) for y in range(8)]
    docs = make_df(
        spark, rows, doc_id=pa.int64(), text=pa.string(), x=pa.int64(), y=pa.int64()
    )
    assignments = sharding.assign_shards(
        docs, [F.col("x"), F.col("y")], target_bytes=48
    )
    assert collect_sorted_tuples(assignments, "doc_id", "shard") == sort_rows(
        (i, x // 4 * 2 + y // 4000) for i, _, x, y in rows
    )


def test_balances_hot_text_and_single_source_across_odd_shard_count(spark):
    rows = [(i, "the same" if i % 3 == 0 else f"text {i}") for i in range(900)]
    sizes = shard_bytes(
        sharding.assign_shards(make_df(spark, rows), [F.lit("one source")], n_shards=5),
        rows,
    )
    assert (
        sorted(sizes) == [0, 1, 2, 3, 4]
        and max(sizes.values()) - min(sizes.values()) <= 18
    )


def build_reference_tree(units, n_leaves, scales, large_threshold):
    """Recursively partition `units` (point, tie-breaker, size) into an in-memory k-d tree and return its leaves."""
    if n_leaves == 1:
        return [units]
    widths = [
        (max(values) - min(values)) / scale
        for values, scale in zip(zip(*(unit[0] for unit in units)), scales)
    ]
    units = sorted(
        units, key=lambda unit: (unit[0][widths.index(max(widths))], unit[1])
    )
    total = sum(size for *_, size in units)
    left_capacity = total / n_leaves * (n_leaves // 2)
    left = []
    for i, unit in enumerate(units):
        left_overflow = max(
            sum(size for *_, size in units[: i + 1] if size > large_threshold)
            - left_capacity,
            0,
        )
        right_overflow = max(
            sum(size for *_, size in units[i:] if size > large_threshold)
            - total
            + left_capacity,
            0,
        )
        if unit[2] > large_threshold and (
            left_overflow,
            sum(size for *_, size in units[:i]) + unit[2] / 2,
        ) < (right_overflow, left_capacity):
            left.append(unit)
    for unit in (unit for unit in units if unit[2] <= large_threshold):
        if sum(size for *_, size in left) + unit[2] / 2 >= left_capacity:
            break
        left.append(unit)
    right = [unit for unit in units if unit not in left]
    return build_reference_tree(
        left, n_leaves // 2, scales, large_threshold
    ) + build_reference_tree(right, n_leaves - n_leaves // 2, scales, large_threshold)


@pytest.mark.parametrize("n_shards", [5, 8])
def test_balanced_shards_match_reference_tree_without_splitting_groups_that_fit(
    spark, n_shards
):
    rng = random.Random(n_shards)
    texts = (
        [f"{i} " * rng.randint(1, 9) for i in range(900)]
        + ["most of a shard" * 2] * 90
        + ["half"] * 350
    )
    texts += ["small"] * 80 + ["one long text " * 100]
    rows = [
        (i, text, rng.gauss(0, 1), rng.expovariate(0.1)) for i, text in enumerate(texts)
    ]
    rows = [(i, text, 0.0 if i >= 900 else x, y) for i, text, x, y in rows]
    docs = make_df(
        spark, rows, doc_id=pa.int64(), text=pa.string(), x=pa.float64(), y=pa.float64()
    )
    assignments = sharding.assign_shards(docs, [F.col("x"), F.col("y")], n_shards)
    sizes = shard_bytes(assignments, rows)
    assert all(
        abs(sizes[shard] * n_shards / sizes.total() - 1) < 0.02
        for shard in range(n_shards)
    )

    groups = defaultdict(list)
    for doc_id, text_hash in collect_sorted_tuples(assignments, "row_key.*"):
        groups[text_hash].append(rows[doc_id])
    units = [
        (
            min(row[2:] for row in group_rows),
            key,
            len(group_rows) * (len(group_rows[0][1]) + 1),
        )
        for key, group_rows in groups.items()
    ]
    scales = [max(values) - min(values) for values in zip(*(unit[0] for unit in units))]
    leaves = build_reference_tree(
        units, n_shards, scales, 0.02 * sizes.total() / n_shards
    )
    expected = [
        (row[0], shard)
        for shard, leaf in enumerate(leaves)
        for _, key, _ in leaf
        for row in groups[key]
    ]
    assert collect_sorted_tuples(assignments, "doc_id", "shard") == sort_rows(expected)


def test_heavily_duplicated_row_leaves_no_empty_shards_and_is_written_to_each_assigned_slot(
    spark, tmp_path
):
    rows = [(7, "the same") if i % 3 == 0 else (i, f"text {i}") for i in range(900)]
    assignments = sharding.assign_shards(
        make_df(spark, rows), [F.col("doc_id")], n_shards=8
    )
    sizes = shard_bytes(assignments, rows)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 18
    sharding.write_shards(make_df(spark, rows), assignments, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        written, "document.doc_id", "shard", "slot"
    ) == collect_sorted_tuples(assignments, "doc_id", "shard", "slot")


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark, as_if_large):
    rows = [(None, "the same")] * 800
    assignments = sharding.assign_shards(
        make_df(spark, rows), [F.lit("one source")], n_shards=1
    )
    assert shard_bytes(assignments, rows) == {0: 800 * 9}
    assert (
        len(
            set(
                collect_sorted_tuples(
                    assignments.withColumn("task", F.spark_partition_id()).filter(
                        "slot >= 0"
                    ),
                    "task",
                )
            )
        )
        > 1
    )


def test_writes_all_edge_case_rows(spark, tmp_path):
    docs = make_df(spark, EDGE_CASE_ROWS)
    assignments = sharding.assign_shards(
        docs, [F.col("doc_id"), F.lit(float("nan"))], n_shards=2
    )
    assert set(shard_bytes(assignments, EDGE_CASE_ROWS)) == {0, 1}
    sharding.write_shards(docs, assignments, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        written, "document.doc_id", "document.text"
    ) == sort_rows(EDGE_CASE_ROWS)


def test_sample_produces_eight_balanced_shards(spark, sample_dir):
    assignments = queries.document_shards(spark, sample_dir)
    sizes = shard_bytes(
        assignments, read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert all(abs(sizes[shard] / (sizes.total() / 8) - 1) < 0.06 for shard in range(8))
    assert (
        assignments.select("text_crc32", "shard").distinct().count()
        == assignments.select("text_crc32").distinct().count()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        sharding.assign_shards(
            make_df(spark, []), [F.col("doc_id")], n_shards=2
        ).collect()
        == []
    )
