"""Exact polygon-polygon and polygon-grid intersection areas, computed as sums over edges.

A polygon is the signed sum of the vertical strips below its edges: positive for edges that run
west, negative for those that run east. Intersection geometries therefore never have to be constructed.

Candidate pairs are sorted spatially and split into blocks. A shape is shuffled once per block that needs it rather than
once per pair, and the pairs of a very large shape or a dense area are spread across many tasks.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from geocensus.functions import geometry
from geocensus.functions.formulas import ColumnOrName, double, expand_struct
from geocensus.functions.projections import TO_EQUAL_AREA, Projection
from geocensus.operators import flat, land
from geocensus.operators.grouping import null_safe_join
from geocensus.session import get_shuffle_partitions
from geocensus.storage import materialize_all, store

PAIRS_PER_BLOCK = 4_096

_ROUNDING_TOLERANCE = double(land.EPSILON)


def compute_footprint(
    shape: ColumnOrName, projection: Projection = TO_EQUAL_AREA
) -> Column:
    """Return a struct of `land`, the shape's projected footprint as packed non-crossing rings, and its area `land_sqm`.

    Polygons are filled by the even-odd rule, so both lobes of a self-intersecting ring are covered.
    The footprint of a geometry is the union of its polygons.
    """
    return F.arrow_udf(land.pack_land, "struct<land: binary, land_sqm: double>")(
        projection.of_geometry(shape)
    )


def with_footprint(
    shapes: DataFrame, projection: Projection = TO_EQUAL_AREA
) -> DataFrame:
    """Add the fields of `compute_footprint` and replace `geometry` with its bounding box corners."""
    footprints = shapes.select(
        "*", expand_struct(compute_footprint("geometry", projection))
    )
    return footprints.withColumn("geometry", geometry.bbox_corners("geometry"))


def intersect_geometries(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    projection: Projection = TO_EQUAL_AREA,
) -> DataFrame:
    """Run `intersect_footprints` on shapes with a `geometry` in degrees."""
    footprint_dfs = (
        with_footprint(
            shapes.select(id_column, "geometry").join(pairs, id_column, "left_semi"),
            projection,
        )
        for shapes, id_column in zip((left, right), pairs.columns)
    )
    return intersect_footprints(pairs, *materialize_all(*footprint_dfs))


def intersect_footprints(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Return the id `pairs` whose shapes overlap, with the areas `common_sqm`, `left_sqm` and `right_sqm`.

    The first column of `pairs` is the id in `left` and the second is the id in `right`.
    Both `left` and `right` must come from `with_footprint`.
    """
    (left_id, right_id), n_partitions = pairs.columns, get_shuffle_partitions(pairs)
    z_order_keys = left.groupBy(left_id).agg(
        F.min(geometry.z_order("geometry")).alias("place")
    )
    sort_keys = ("place", left_id, right_id)
    sorted_pairs = (
        null_safe_join(pairs, z_order_keys, [left_id])
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # Persist the block assignments so that both sides and any retried task see the same ones.
    blocks = store(
        sorted_pairs.selectExpr(
            *pairs.columns,
            f"monotonically_increasing_id() DIV {PAIRS_PER_BLOCK} AS block",
        )
    )

    def group_by_block(
        block_members: DataFrame, shapes: DataFrame, id_column: str
    ) -> GroupedData:
        footprints = shapes.filter("land_sqm > 0").select(id_column, "land_sqm", "land")
        return (
            block_members.join(footprints, id_column)
            .repartition(n_partitions, block_members.columns[0])
            .groupBy(block_members.columns[0])
        )

    left_groups = group_by_block(
        blocks.groupBy("block", left_id).agg(
            F.collect_list(right_id).alias("partners")
        ),
        left,
        left_id,
    )
    right_groups = group_by_block(
        blocks.selectExpr("block AS right_block", right_id).distinct(), right, right_id
    )
    pair_keys = (left_id, right_id, "left_sqm", "right_sqm")
    schema = pairs.selectExpr(
        "*", "0D AS left_sqm", "0D AS right_sqm", "0D AS common_sqm"
    ).schema.toNullable()
    overlaps = left_groups.cogroup(right_groups).applyInArrow(_measure_block, schema)
    return overlaps.groupBy(*pair_keys).agg(F.sum("common_sqm").alias("common_sqm"))


def _measure_block(left: pa.Table, right: pa.Table) -> pa.Table:
    """Compute the intersection areas of left shapes with their `partners`. Each table has its ids in the first column."""
    partners = left["partners"].combine_chunks()
    unique_right_ids = right[0].unique()
    partner_codes, right_codes = (
        pc.index_in(ids, unique_right_ids).fill_null(-1).to_numpy()
        for ids in (partners.flatten(), right[0])
    )
    order = right_codes.argsort()
    pair_idx, sorted_idx = flat.ranges(
        *(
            right_codes[order].searchsorted(partner_codes, side)
            for side in ("left", "right")
        )
    )
    left_idx = np.repeat(np.arange(len(left)), partners.value_lengths().to_numpy())[
        pair_idx
    ]
    right_idx = order[sorted_idx]
    areas = land.common_sqm(
        left["land"].to_pylist(), right["land"].to_pylist(), left_idx, right_idx
    )
    left, right = (
        side.drop_columns("land").take(indices[areas > 0])
        for side, indices in ((left, left_idx), (right, right_idx))
    )
    ids = {side.column_names[0]: side[0] for side in (left, right)}
    area_cols = {
        "left_sqm": left["land_sqm"],
        "right_sqm": right["land_sqm"],
        "common_sqm": areas[areas > 0],
    }
    return pa.table(ids | area_cols)


def compute_grid_shares(
    shapes: DataFrame, keep: Sequence[str], cell_size_m: float
) -> DataFrame:
    """Apportion shapes in degrees to the cells of an equal-area grid.

    Returns the `keep` columns, which identify a shape, plus `cell_x`, `cell_y` and the `share` of the
    shape in that cell. A shape's shares sum to 1. Parts with negative area, as in a self-intersecting
    ring, get no share, and a sliver too thin to measure is apportioned along its edges.
    """
    # Mean covered height of a cell under an edge segment that rises from `low` to `high` above the cell's bottom.
    clamped_low, clamped_high = (
        f"least(greatest({height}, 0D), 1D)" for height in ("low", "high")
    )
    height_integral = f"({clamped_high} - {clamped_low}) * ({clamped_high} + {clamped_low}) / 2D + (greatest(high, 1D) - greatest(low, 1D))"
    mean_height = f"if(high = low, {clamped_low}, ({height_integral}) / (high - low))"
    cell_keys = (*keep, "cell_x", "cell_y")
    top_down_window = Window.partitionBy(*keep, "cell_x").orderBy(F.desc("cell_y"))
    # A segment contributes its full width to every cell below it. A running sum down the grid column
    # accumulates this, so rows are generated only for cells that an edge crosses or the shape covers.
    edge_cells = (
        _split_edges_by_grid_column(shapes, keep, cell_size_m)
        .selectExpr("*", "explode(sequence(floor(y_west), floor(y_east))) AS cell_y")
        .selectExpr(
            "*",
            "least(y_west, y_east) - cell_y AS low",
            "greatest(y_west, y_east) - cell_y AS high",
        )
        .groupBy(*cell_keys)
        .agg(
            F.expr(f"sum(width * {mean_height}) AS own"),
            F.expr("sum(if(low >= 0, width, 0D)) AS passed_down"),
            F.expr("sum(abs(width)) AS magnitude"),
            F.expr("count(*) AS n_edges"),
        )
        .withColumns(
            {
                "beneath": F.sum("passed_down").over(top_down_window),
                "noise": F.expr(_ROUNDING_TOLERANCE)
                * F.sum("magnitude").over(top_down_window),
                "next_y": F.lead("cell_y").over(top_down_window),
            }
        )
    )
    min_fill_y = "if(beneath > noise, coalesce(next_y + 1, cell_y), cell_y)"
    return (
        edge_cells.selectExpr("*", f"explode(sequence({min_fill_y}, cell_y)) AS y")
        .selectExpr(
            "*", "if(y = cell_y, own + beneath - passed_down, beneath) AS covered"
        )
        .selectExpr(
            *keep,
            "cell_x",
            "y AS cell_y",
            "if(covered > noise, covered, 0D) AS area",
            "if(y = cell_y, n_edges, 0) AS n_edges",
        )
        .withColumns(
            {
                f"all_{name}": F.sum(name).over(Window.partitionBy(*keep))
                for name in ("area", "n_edges")
            }
        )
        .selectExpr(
            *cell_keys,
            "coalesce(try_divide(area, all_area), try_divide(n_edges, all_n_edges)) AS share",
        )
        .filter("share > 0")
    )


def _split_edges_by_grid_column(
    shapes: DataFrame, keep: Sequence[str], cell_size_m: float
) -> DataFrame:
    """Split each edge into one segment per grid column, with coordinates in cell units."""
    cell_size_sql = double(cell_size_m)
    endpoints = {"x1": "a[0]", "y1": "a[1]", "x2": "b[0]", "y2": "b[1]"}
    return (
        shapes.select(
            *keep,
            F.explode(
                F.flatten(geometry.orient_rings(TO_EQUAL_AREA.of_geometry("geometry")))
            ).alias("ring"),
        )
        .selectExpr(
            *keep, f"inline(arrays_zip(ring, {geometry.NEXT_VERTICES_SQL})) AS (a, b)"
        )
        .selectExpr(
            *keep,
            *(
                f"{coord_m} / {cell_size_sql} AS {name}"
                for name, coord_m in endpoints.items()
            ),
        )
        .filter("x1 != x2")
        .selectExpr("*", "explode(sequence(floor(x1), floor(x2))) AS cell_x")
        .selectExpr(
            "*",
            "greatest(least(x1, x2), cell_x) AS west",
            "least(greatest(x1, x2), cell_x + 1) AS east",
        )
        .selectExpr(
            *keep,
            "cell_x",
            "sign(x1 - x2) * (east - west) AS width",
            *(
                f"y1 + (y2 - y1) * ({side} - x1) / (x2 - x1) AS y_{side}"
                for side in ("west", "east")
            ),
        )
    )
