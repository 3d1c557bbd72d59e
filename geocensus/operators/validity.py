"""Validity checks for polygons in longitude and latitude."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocensus.functions import geometry

_RING_DEFECTS = {
    "short_ring": "size(ring) < 4",
    "open_ring": "get(ring, 0) != get(ring, size(ring) - 1)",
    "repeated_vertex": "array_contains(zip_with(ring, slice(ring, 2, size(ring)), (a, b) -> a = b), true)",
    "wrong_winding": geometry.WRONG_WINDING_SQL,
    "out_of_range": "exists(ring, v -> abs(v[0]) > 180 OR abs(v[1]) > 90)",
}
_RUN_BBOXES_INTERSECT = """one.box.min_x <= other.box.max_x AND other.box.min_x <= one.box.max_x
                AND one.box.min_y <= other.box.max_y AND other.box.min_y <= one.box.max_y"""


def find_defects(features: DataFrame, id_column: str) -> DataFrame:
    """Return one row per feature and `defect` found, with the number of affected rings in `n_rings`.

    The polygons are scanned once. Every ring starts as a self-intersection candidate, and is reported
    as such only if two of its edges cross at a point interior to both.
    """
    flags = ", ".join(
        f"if({condition}, '{defect}', NULL)"
        for defect, condition in _RING_DEFECTS.items()
    )
    candidate_defects = f"if(is_missing, array('missing'), array_compact(array({flags}, 'self_crossing')))"
    edge_chunks = F.when(
        F.expr("defect = 'self_crossing'"),
        geometry.chunk_edges(F.array(F.array("ring"))),
    )
    defect_columns = (id_column, "polygon_no", "ring_no", "defect")
    return (
        features.withColumn("is_missing", geometry.n_rings("geometry") == 0)
        .selectExpr(
            id_column,
            "is_missing",
            "posexplode_outer(geometry) AS (polygon_no, polygon)",
        )
        .selectExpr(
            id_column,
            "is_missing",
            "polygon_no",
            "posexplode_outer(polygon) AS (ring_no, ring)",
        )
        .withColumn("defect", F.explode(F.expr(candidate_defects)))
        .select(*defect_columns, edge_chunks.alias("runs"))
        .selectExpr(*defect_columns, "runs", "posexplode_outer(runs) AS (i, one)")
        .selectExpr(*defect_columns, "i", "one", "posexplode_outer(runs) AS (j, other)")
        .filter(f"defect != 'self_crossing' OR (i <= j AND {_RUN_BBOXES_INTERSECT})")
        .selectExpr(*defect_columns, "other", "explode_outer(one.edges) AS e")
        .selectExpr(*defect_columns, "e", "explode_outer(other.edges) AS f")
        .filter(
            f"defect != 'self_crossing' OR ({_separates('e', 'f')} AND {_separates('f', 'e')})"
        )
        .groupBy(id_column, "defect")
        .agg(F.count_distinct("polygon_no", "ring_no").alias("n_rings"))
    )


def _separates(edge: str, other: str) -> str:
    """Build a SQL predicate that the endpoints of `other` lie strictly on opposite sides of the line through `edge`.

    The extent check prevents rounding errors from making distant, collinear edges appear to cross.
    """
    orientations = [
        f"""sign(({edge}.x2 - {edge}.x1) * ({other}.y{endpoint} - {edge}.y1)
                 - ({edge}.y2 - {edge}.y1) * ({other}.x{endpoint} - {edge}.x1))"""
        for endpoint in (1, 2)
    ]
    extent_checks = [
        f"least({edge}.{axis}1, {edge}.{axis}2) <= greatest({other}.{axis}1, {other}.{axis}2)"
        for axis in "xy"
    ]
    return " AND ".join([*extent_checks, " * ".join(orientations) + " < 0"])
