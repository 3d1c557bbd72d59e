"""Column expressions for polygon geometries.

A geometry is `array<array<array<array<double>>>>`: polygon > ring > vertex > [x, y]. A polygon's
first ring is its shell and the others are holes. Rings are implicitly closed, so repeating the
first vertex at the end is optional.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from geocensus.functions.formulas import (
    ColumnOrName,
    apply_sql_lambda,
    expand_struct,
    let_sql,
    array_sum_sql,
)
from geocensus.functions.projections import TO_EQUAL_AREA

GEOMETRY_TYPE = "array<array<array<array<double>>>>"

# The SQL fragments below expect a `ring` variable in scope; `ring_no` is its index within the polygon.
NEXT_VERTICES_SQL = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"


def map_edges_sql(edge_expr: str) -> str:
    """Build SQL that maps `edge_expr` over the edges of `ring`, each running from vertex `a` to vertex `b`."""
    return f"zip_with(ring, {NEXT_VERTICES_SQL}, (a, b) -> {edge_expr})"


# Use y offsets from the first vertex to avoid catastrophic cancellation with large coordinates.
SIGNED_AREA_SQL = (
    "("
    + array_sum_sql(
        map_edges_sql("(a[0] - b[0]) * ((a[1] - ring[0][1]) + (b[1] - ring[0][1]))")
    )
    + " / 2D)"
)
_RING_SIGN_SQL = "if(ring_no = 0, 1D, -1D)"
WRONG_WINDING_SQL = f"{_RING_SIGN_SQL} * {SIGNED_AREA_SQL} < 0"


def map_rings_sql(ring_expr: str) -> str:
    """Build SQL that maps `ring_expr` over every ring of `shape`."""
    return f"transform(shape, polygon -> transform(polygon, (ring, ring_no) -> {ring_expr}))"


def bbox_sql(vertices: str) -> str:
    """Build SQL for the bounding box of a vertex array, as a struct (min_x, min_y, max_x, max_y)."""
    bbox = "struct(array_min(xs) AS min_x, array_min(ys) AS min_y, array_max(xs) AS max_x, array_max(ys) AS max_y)"
    return let_sql(
        "xs",
        f"transform({vertices}, v -> v[0])",
        let_sql("ys", f"transform({vertices}, v -> v[1])", bbox),
    )


def _array_size_or_zero(items: ColumnOrName) -> Column:
    return F.coalesce(F.array_size(items), F.expr("0L"))


def n_polygons(geometry: ColumnOrName) -> Column:
    """Return the number of stored polygons, or 0 for a null geometry."""
    return _array_size_or_zero(geometry)


def n_rings(geometry: ColumnOrName) -> Column:
    """Return the number of stored rings, or 0 for a null geometry."""
    return _array_size_or_zero(F.flatten(geometry))


def n_vertices(geometry: ColumnOrName) -> Column:
    """Return the number of stored vertices, or 0 for a null geometry."""
    return _array_size_or_zero(F.flatten(F.flatten(geometry)))


def bounds(geometry: ColumnOrName) -> Column:
    """Return the bounding box as a struct (min_x, min_y, max_x, max_y), with null fields if there are no vertices."""
    return apply_sql_lambda(
        F.flatten(F.flatten(geometry)), f"vertices -> {bbox_sql('vertices')}"
    )


def bbox_corners(geometry: ColumnOrName) -> Column:
    """Return a two-vertex geometry with the same `bounds`, or null if there are no vertices."""
    corners = (
        "array(array(array(array(box.min_x, box.min_y), array(box.max_x, box.max_y))))"
    )
    return apply_sql_lambda(
        bounds(geometry), f"box -> if(box.min_x IS NULL, NULL, {corners})"
    )


def z_order(geometry: ColumnOrName) -> Column:
    """Return the Z-order (Morton) code of the first vertex of a geometry in degrees, for use as a spatial sort key."""
    bits = "transform(sequence(0, 49), bit -> shiftleft(shiftright(steps[bit % 2], int(bit DIV 2)) & 1, bit))"
    code = let_sql(
        "steps",
        "transform(vertex, degrees -> floor(pmod(degrees, 360D) * 65536))",
        array_sum_sql(bits, "0L"),
    )
    return apply_sql_lambda(
        F.get(F.flatten(F.flatten(geometry)), 0), f"vertex -> {code}"
    )


def extent_columns(geometry: ColumnOrName) -> list[Column]:
    """Return the columns n_vertices, min_lon, min_lat, max_lon and max_lat, for use in a `select`."""
    bbox = expand_struct(bounds(geometry)).alias(
        "min_lon", "min_lat", "max_lon", "max_lat"
    )
    return [n_vertices(geometry).alias("n_vertices"), bbox]


def shell_bounds(geometry: ColumnOrName) -> Column:
    """Return one bounding box per polygon with a non-empty shell."""
    shells = "filter(transform(shape, polygon -> get(polygon, 0)), shell -> array_size(shell) > 0)"
    return apply_sql_lambda(
        geometry, f"shape -> transform({shells}, shell -> {bbox_sql('shell')})"
    )


def planar_area(geometry: ColumnOrName) -> Column:
    """Return the area of shells minus holes in the geometry's own units, regardless of winding order."""
    ring_areas = map_rings_sql(f"{_RING_SIGN_SQL} * abs({SIGNED_AREA_SQL})")
    return apply_sql_lambda(
        geometry, "shape -> " + array_sum_sql(f"flatten({ring_areas})")
    )


def area_sqm(geometry: ColumnOrName) -> Column:
    """Return the area in square metres of a geometry in degrees, with edges straight in the equal-area projection."""
    return planar_area(TO_EQUAL_AREA.of_geometry(geometry))


def perimeter(geometry: ColumnOrName) -> Column:
    """Return the total length of all rings, including holes, in the geometry's own units."""
    ring_length = array_sum_sql(map_edges_sql("hypot(b[0] - a[0], b[1] - a[1])"))
    return apply_sql_lambda(
        geometry, "shape -> " + array_sum_sql(f"flatten({map_rings_sql(ring_length)})")
    )


def planar_centroid(geometry: ColumnOrName) -> Column:
    """Return the centroid as a struct (x, y), or null unless the area is positive."""
    # Fan-triangulate each ring from its first vertex, translated to the origin. Each triangle's area weight
    # is split equally among its three vertices. Moments are stored as [weight, weight * x, weight * y].
    translated_ring = (
        "transform(ring, v -> array(v[0] - ring[0][0], v[1] - ring[0][1]))"
    )
    vertex_weights = (
        "transform(weights, (weight, i) -> weight + coalesce(get(weights, i - 1), 0D))"
    )
    first_moments = [
        array_sum_sql(f"zip_with(ring, loads, (v, load) -> v[{axis}] * load)") + " / 3D"
        for axis in (0, 1)
    ]
    local_moments = let_sql(
        "loads",
        vertex_weights,
        f"array({array_sum_sql('weights')}, {', '.join(first_moments)})",
    )
    ring_moments = let_sql(
        "own",
        let_sql(
            "ring",
            translated_ring,
            let_sql(
                "weights", map_edges_sql("a[0] * b[1] - b[0] * a[1]"), local_moments
            ),
        ),
        f"""transform(array(own[0], own[1] + own[0] * get(ring, 0)[0], own[2] + own[0] * get(ring, 0)[1]),
                      part -> coalesce(part * sign(own[0]) * {_RING_SIGN_SQL}, 0D))""",
    )
    total_moments = f"""aggregate(flatten({map_rings_sql(ring_moments)}), array(0D, 0D, 0D),
                         (m, n) -> array(m[0] + n[0], m[1] + n[1], m[2] + n[2]))"""
    centroid = "CASE WHEN mass[0] > 0 THEN struct(mass[1] / mass[0] AS x, mass[2] / mass[0] AS y) END"
    return apply_sql_lambda(
        geometry, "shape -> " + let_sql("mass", total_moments, centroid)
    )


def equal_area_centroid(geometry: ColumnOrName) -> Column:
    """Return the centroid of a geometry in degrees, as a struct (x, y) in equal-area metres."""
    return planar_centroid(TO_EQUAL_AREA.of_geometry(geometry))


def orient_rings(geometry: ColumnOrName) -> Column:
    """Orient shells counter-clockwise and holes clockwise."""
    return apply_sql_lambda(
        geometry,
        "shape -> " + map_rings_sql(f"if({WRONG_WINDING_SQL}, reverse(ring), ring)"),
    )


def repair(geometry: ColumnOrName) -> Column:
    """Repair rings for strict GeoJSON readers without moving any vertex. Return null if no ring remains.

    Removes consecutive duplicate vertices, then closes and orients each ring. Rings with fewer than
    three distinct vertices are dropped, and dropping a shell also drops its holes.
    """
    cleaned_ring = let_sql(
        "kept",
        "filter(ring, (v, i) -> NOT v <=> get(ring, i - 1))",
        "if(get(kept, 0) <=> get(kept, size(kept) - 1), kept, concat(kept, slice(kept, 1, 1)))",
    )

    def is_valid_ring_sql(ring: str) -> str:
        return f"exists({ring}, v -> v != {ring}[0] AND v != get({ring}, 1))"

    polygons = f"filter({map_rings_sql(cleaned_ring)}, polygon -> {is_valid_ring_sql('get(polygon, 0)')})"
    valid_polygons = f"transform({polygons}, polygon -> filter(polygon, ring -> {is_valid_ring_sql('ring')}))"
    return orient_rings(
        apply_sql_lambda(
            geometry,
            "shape -> "
            + let_sql("sound", valid_polygons, "if(size(sound) > 0, sound, NULL)"),
        )
    )


def ray_crossing_sql(x: str, y: str) -> str:
    """Build SQL that is 1 if edge `a`-`b` crosses a ray east from (`x`, `y`), null if the point is on it, else 0."""
    cross_product = f"((b[0] - a[0]) * ({y} - a[1]) - ({x} - a[0]) * (b[1] - a[1]))"
    return f"""
        CASE WHEN {y} < least(a[1], b[1]) OR {y} > greatest(a[1], b[1]) THEN 0
             WHEN {cross_product} = 0 AND {x} >= least(a[0], b[0]) AND {x} <= greatest(a[0], b[0]) THEN NULL
             WHEN (a[1] > {y}) != (b[1] > {y}) AND ({cross_product} > 0) = (b[1] > a[1]) THEN 1
             ELSE 0 END"""


def covers_point(polygon: ColumnOrName, x: str, y: str) -> Column:
    """Return whether a single polygon contains the point in columns `x` and `y`, including its boundary."""
    # A point on an edge yields null, which propagates through the crossing count and is treated as covered.
    crossing = ray_crossing_sql(x, y)
    n_crossings = array_sum_sql(
        f"transform(rings, ring -> {array_sum_sql(map_edges_sql(crossing), '0')})", "0"
    )
    return apply_sql_lambda(
        polygon, f"rings -> coalesce({n_crossings} % 2 = 1, rings IS NOT NULL)"
    )


def chunk_edges(geometry: ColumnOrName) -> Column:
    """Split all rings into chunks of consecutive edges, returned as an array of structs (box, edges).

    Comparing bounding boxes first prunes most edge comparisons. A chunk size of the cube root of
    the ring's vertex count balances the two costs.
    """
    path = "slice(closed, start, step + 1)"
    edges = """zip_with(slice(path, 1, size(path) - 1), slice(path, 2, size(path)),
                        (a, b) -> struct(a[0] AS x1, a[1] AS y1, b[0] AS x2, b[1] AS y2))"""
    chunk = let_sql(
        "path", path, f"struct({bbox_sql('path')} AS box, {edges} AS edges)"
    )
    chunks = let_sql(
        "closed",
        "concat(ring, slice(ring, 1, 1))",
        let_sql(
            "step",
            "greatest(8, int(cbrt(size(ring))))",
            f"transform(sequence(1, size(ring), step), start -> {chunk})",
        ),
    )
    rings = "filter(flatten(shape), ring -> size(ring) > 0)"
    return apply_sql_lambda(
        geometry, f"shape -> flatten(transform({rings}, ring -> {chunks}))"
    )
