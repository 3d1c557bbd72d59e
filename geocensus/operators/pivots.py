"""Transformations for spreadsheet pivot reports, whose rows are keyed and ordered by `file` and `row_no`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocensus.levels import AdminLevel
from geocensus.rules import SUBTOTAL_MARKER

ROW_KEY = ("file", "row_no")
GROUP_LABELS = ("city", "district")
BLOCK_ROWS = 8_192


def with_previous_non_null(
    report: DataFrame, source_cols: Mapping[str, str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add columns holding the last non-null value of their source column in the file's preceding rows.

    Each file is partitioned into blocks of row numbers, so it can be of any size. Every block is
    prefixed with a seed row holding the last non-null values from the preceding blocks.
    """
    blocks = report.withColumn("block", F.expr(f"row_no DIV {block_rows}"))
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy("file").orderBy("block").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy("file", "block")
        .orderBy(F.asc_nulls_first("row_no"))
        .rowsBetween(*preceding_frame)
    )
    block_last_values = blocks.groupBy("file", "block").agg(
        *(
            F.expr(f"max_by({name}, if({name} IS NULL, NULL, row_no)) AS {name}")
            for name in source_cols.values()
        )
    )
    seed_rows = block_last_values.select(
        "file",
        "block",
        *(
            F.last(name, ignorenulls=True).over(preceding_blocks).alias(name)
            for name in source_cols.values()
        ),
    )
    return (
        blocks.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                output_col: F.last(name, ignorenulls=True).over(preceding_rows)
                for output_col, name in source_cols.items()
            }
        )
        .filter("row_no IS NOT NULL")
        .drop("block")
    )


def forward_fill(
    report: DataFrame,
    columns: Sequence[str] = GROUP_LABELS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Forward-fill the nulls of each column independently, within each file."""
    previous_cols = {f"{name}_above": name for name in columns}
    filled_cols = {
        name: F.coalesce(name, previous_col)
        for previous_col, name in previous_cols.items()
    }
    return (
        with_previous_non_null(report, previous_cols, block_rows)
        .withColumns(filled_cols)
        .drop(*previous_cols)
    )


def drop_subtotals(
    report: DataFrame, columns: Sequence[str], marker: str = SUBTOTAL_MARKER
) -> DataFrame:
    """Drop the rows in which any of the label `columns` contains `marker`."""
    for name in columns:
        report = report.filter(
            ~F.coalesce(F.contains(name, F.lit(marker)), F.lit(False))
        )
    return report


def flatten(report: DataFrame, level: AdminLevel) -> DataFrame:
    """Flatten a pivot report at `level` into detail rows.

    Labels are forward-filled first, as a subtotal row may hold its group's only label. The last label
    column names the row itself and is never checked for the subtotal marker.
    """
    return drop_subtotals(forward_fill(report), level.names[:-1])


def reconcile_subtotals(
    report: DataFrame,
    label_col: str,
    count_cols: Sequence[str],
    marker: str = SUBTOTAL_MARKER,
) -> DataFrame:
    """Compare each subtotal row, labelled "<name> <marker>", with the sum of the rows since the previous label.

    Returns `file`, `row_no`, the name in `label_col`, `n_rows`, and `stated_<count>` and `<count>_gap` per count column.
    """
    suffix = " " + marker
    labelled = report.select(
        *ROW_KEY,
        label_col,
        *count_cols,
        F.expr(f"if({label_col} IS NULL, NULL, row_no) AS label_row"),
    )
    rows = with_previous_non_null(labelled, {"opened_at": "label_row"})
    group_totals = rows.groupBy(
        "file", F.coalesce("label_row", "opened_at").alias("opened_at")
    ).agg(
        F.count("*").alias("n_rows"),
        *(F.sum(name).alias(f"summed_{name}") for name in count_cols),
    )
    return (
        rows.filter(F.endswith(label_col, F.lit(suffix)))
        .join(group_totals, ["file", "opened_at"], "left")
        .selectExpr(
            *ROW_KEY,
            f"left({label_col}, length({label_col}) - {len(suffix)}) AS {label_col}",
            "coalesce(n_rows, 0) AS n_rows",
            *(f"coalesce({name}, 0) AS stated_{name}" for name in count_cols),
            *(
                f"coalesce({name}, 0) - coalesce(summed_{name}, 0) AS {name}_gap"
                for name in count_cols
            ),
        )
    )
