"""Spatial joins implemented as equi-joins on grid cells, for geometries in degrees.

Each bounding box is indexed in the finest grid of a hierarchy whose cells are at least as large as the box.
It therefore touches at most four cells, so tiny shapes do not overload a cell and huge ones do not span many.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocensus.functions import geometry
from geocensus.functions.formulas import double, expand_struct
from geocensus.operators.grouping import has_skewed_key, salted_join
from geocensus.session import run_concurrently
from geocensus.storage import materialize

_MIN_CELL_SIZE = double(2**-8)
_CELL_KEY = ["grid", "cell_x", "cell_y"]
_BBOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")


def _with_bbox(shapes: DataFrame) -> DataFrame:
    """Add the bounding box of `geometry` and the `cell_size` of its grid, dropping shapes with no vertices."""
    boxes = shapes.select("*", expand_struct(geometry.bounds("geometry"))).filter(
        "min_x IS NOT NULL"
    )
    extent = f"greatest(max_x - min_x, max_y - min_y, {_MIN_CELL_SIZE})"
    return boxes.withColumn(
        "cell_size",
        F.expr(f"{_MIN_CELL_SIZE} * pow(4, ceil(log(4, {extent} / {_MIN_CELL_SIZE})))"),
    )


def _checkpoint_with_cell_sizes(boxes: DataFrame) -> tuple[DataFrame, str]:
    """Return the checkpointed boxes and a SQL array of their distinct cell sizes, which are just a few powers of four."""
    checkpointed = materialize(boxes)
    cell_sizes = sorted(
        row.cell_size for row in checkpointed.select("cell_size").distinct().collect()
    )
    return (
        checkpointed,
        f"cast(array({', '.join(map(double, cell_sizes))}) AS array<double>)",
    )


def _explode_grid_cells(boxes: DataFrame) -> DataFrame:
    """Explode each box into one row per cell of size `grid` that it touches."""
    for axis in "xy":
        cells = f"sequence(floor(min_{axis} / grid), floor(max_{axis} / grid))"
        boxes = boxes.selectExpr("*", f"explode({cells}) AS cell_{axis}")
    return boxes


class PolygonIndex:
    """A reusable grid index for point-in-polygon lookups on `features`, retaining the columns in `keep`."""

    def __init__(self, features: DataFrame, keep: Sequence[str]):
        self._keep = keep
        polygons = features.select(*keep, F.explode_outer("geometry").alias("polygon"))
        boxes, self._sizes = _checkpoint_with_cell_sizes(
            _with_bbox(polygons.selectExpr(*keep, "array(polygon) AS geometry"))
        )
        self._cells = _explode_grid_cells(boxes.withColumnRenamed("cell_size", "grid"))
        self._is_stacked = has_skewed_key(self._cells, _CELL_KEY)

    def covering(self, points: DataFrame) -> DataFrame:
        """Return one row per point (`lon`, `lat`) and covering polygon, with the point's columns and those in `keep`."""
        probes = points.selectExpr("*", f"explode({self._sizes}) AS grid").selectExpr(
            "*", "floor(lon / grid) AS cell_x", "floor(lat / grid) AS cell_y"
        )
        joined = (
            salted_join(probes, self._cells, _CELL_KEY)
            if self._is_stacked
            else self._cells.join(probes, _CELL_KEY)
        )
        candidates = joined.filter(
            "lon >= min_x AND lon <= max_x AND lat >= min_y AND lat <= max_y"
        )
        is_covered = geometry.covers_point(F.get("geometry", 0), "lon", "lat")
        return candidates.filter(is_covered).select(*points.columns, *self._keep)


def bbox_overlap_join(
    left: DataFrame, left_id: str, right: DataFrame, right_id: str
) -> DataFrame:
    """Return each pair of ids whose geometries' bounding boxes intersect, exactly once."""
    (left_boxes, left_sizes), (right_boxes, right_sizes) = run_concurrently(
        left.sparkSession,
        [
            lambda: _checkpoint_with_cell_sizes(
                _with_bbox(left).select(left_id, *_BBOX_COLUMNS, "cell_size")
            ),
            lambda: _checkpoint_with_cell_sizes(
                _with_bbox(right).select(right_id, *_BBOX_COLUMNS, "cell_size")
            ),
        ],
    )

    def assign_cells(
        boxes: DataFrame, side: str, other_side: str, grids_to_probe: str
    ) -> DataFrame:
        # A pair is matched in the grid of its larger box. `host`, the side indexed in that grid, is part of
        # the join key, so two small boxes that both probe a coarse cell are not compared there.
        index_entry = f"struct('{side}' AS host, cell_size AS grid)"
        probe_entries = f"transform({grids_to_probe}, size -> struct('{other_side}' AS host, size AS grid))"
        cells = _explode_grid_cells(
            boxes.selectExpr(
                "*", f"inline(concat(array({index_entry}), {probe_entries}))"
            )
        )
        # Join on the grid's index: Spark normalises double join keys, which would cost another shuffle of both sides.
        grid_no = F.expr(
            f"array_position(concat({left_sizes}, {right_sizes}), grid) AS grid_no"
        )
        return cells.select(
            boxes.columns[0],
            F.struct(*_BBOX_COLUMNS, "grid").alias(side),
            "host",
            grid_no,
            "cell_x",
            "cell_y",
        )

    left_cells = assign_cells(
        left_boxes, "l", "r", f"filter({right_sizes}, size -> size > cell_size)"
    )
    right_cells = assign_cells(
        right_boxes, "r", "l", f"filter({left_sizes}, size -> size >= cell_size)"
    )
    return (
        salted_join(
            left_cells,
            right_cells,
            ["host", "grid_no", "cell_x", "cell_y"],
            is_stored=True,
        )
        .filter(
            """l.min_x <= r.max_x AND r.min_x <= l.max_x AND l.min_y <= r.max_y AND r.min_y <= l.max_y
               AND cell_x = floor(greatest(l.min_x, r.min_x) / l.grid)
               AND cell_y = floor(greatest(l.min_y, r.min_y) / l.grid)"""
        )
        .select(left_id, right_id)
    )
