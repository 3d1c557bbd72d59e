"""Close the seams between two sets of polygons by aligning the coarse boundaries with the fine ones.

Spark collects each coarse shape's neighbours, and a task overlays them into faces. The shape loses every
face that a fine shape covers, however deep the overlap, and absorbs the uncovered faces between them.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, compress, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocensus.functions.formulas import expand_struct
from geocensus.functions.geometry import GEOMETRY_TYPE, bounds
from geocensus.functions.sphere import EARTH_RADIUS_M
from geocensus.operators import flat
from geocensus.operators.batches import map_rows
from geocensus.operators.faces import Face, cut_into_faces, exact, in_degrees, outline
from geocensus.operators.spatial_join import bbox_overlap_join
from geocensus.session import get_shuffle_partitions
from geocensus.storage import materialize

COARSE = "coarse"
FINE = "fine"
REPLACED = "replaced"

# Outlines up to this far apart count as the same border. Wider gaps are water, and from the strait width on, open sea.
TOLERANCE_M = 100
STRAIT_WIDTH_M = 500

_DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)
# Connectors extend past an edge by this much, in degrees, so that rounding cannot leave them short of it.
_OVERSHOOT = 1e-10
_POINTS_PER_BATCH = 64
_BBOX_CORNERS_SQL = "array(array(array(array(min_x, min_y), array(max_x, max_y))))"


def close_seams(
    shapes: DataFrame,
    tolerance_m: float = TOLERANCE_M,
    strait_m: float = STRAIT_WIDTH_M,
) -> DataFrame:
    """Align the `COARSE` shapes with the `FINE` ones, which are left unchanged.

    `shapes` has `role`, an `id` that is unique within a role, and `geometry` in degrees. `REPLACED` shapes
    are the shapes of the coarse map that the fine ones supersede. Where a coarse shape bordered one of them, it
    is extended to the fine outline at any distance. Elsewhere it is extended by at most `tolerance_m`, regardless
    of its size. Lakes and islands are preserved, and no gap is assigned to two shapes.

    Returns one row per coarse shape near a fine one: its `id`, its new `geometry` (null if unchanged), and any
    `gap` left unfilled because the coarse map had no land there. That covers water it encloses with the
    fine shapes, and strips up to `strait_m` wide where it runs alongside them.
    """
    keyed_shapes = shapes.select(F.struct("role", "id").alias("key"), "geometry")
    tolerance, strait = (
        metres * _DEGREES_PER_METRE
        for metres in (tolerance_m, max(tolerance_m, strait_m))
    )
    windows = materialize(_compute_clip_windows(shapes, keyed_shapes, strait))
    # Each collected list holds only one shape's neighbours.
    neighbours = (
        bbox_overlap_join(windows, "id", keyed_shapes, "key")
        .join(keyed_shapes, "key")
        .withColumn(
            "role",
            F.expr(f"if(key.role = '{COARSE}' AND key.id = id, 'own', key.role)"),
        )
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("role", "geometry"))).alias("around"))
        .filter(f"array_contains(around.role, '{FINE}')")
    )
    surroundings = windows.join(neighbours, "id").selectExpr(
        "id", "geometry[0][0] AS window", "around.role", "around.geometry AS shapes"
    )
    id_type = shapes.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, geometry {GEOMETRY_TYPE}, gap {GEOMETRY_TYPE}"
    repartitioned = surroundings.repartition(get_shuffle_partitions(shapes))
    redraw = partial(_redraw_coarse_shapes, tolerance, strait)
    redrawn = materialize(
        map_rows(
            repartitioned, redraw, f"{schema}, gained {GEOMETRY_TYPE}", batch_rows=256
        )
    )

    gains = redrawn.selectExpr("id", "id AS rival", "gained AS geometry")
    conflicts = (
        bbox_overlap_join(gains, "id", gains, "rival")
        .filter("rival < id")
        .join(gains.drop("id"), "rival")
    )
    claimed = conflicts.groupBy("id").agg(
        F.flatten(F.collect_list("geometry")).alias("taken")
    )
    return map_rows(
        redrawn.drop("gained").join(claimed, "id", "left"),
        _resolve_overlaps,
        schema,
        batch_rows=256,
    )


def _compute_clip_windows(
    shapes: DataFrame, keyed_shapes: DataFrame, margin: float
) -> DataFrame:
    """For each coarse shape within `margin` of a non-coarse one, return the box it may grow within as `geometry`."""
    coarse_boxes = shapes.filter(F.col("role") == COARSE).select(
        "id", expand_struct(bounds("geometry"))
    )
    sides = {
        f"{bound}_{axis}": sign
        for bound, sign in (("min", "-"), ("max", "+"))
        for axis in "xy"
    }
    buffered = materialize(
        coarse_boxes.withColumns(
            {side: F.expr(f"{side} {sign} {margin}D") for side, sign in sides.items()}
        )
    )
    non_coarse = keyed_shapes.filter(F.col("key.role") != COARSE)
    nearby_pairs = bbox_overlap_join(
        buffered.selectExpr("id", f"{_BBOX_CORNERS_SQL} AS geometry"),
        "id",
        non_coarse,
        "key",
    )
    boxes = nearby_pairs.join(
        non_coarse.select("key", bounds("geometry").alias("box")), "key"
    ).join(buffered, "id")
    envelope_aggs = (
        F.expr(
            f"{'min(least' if sign == '-' else 'max(greatest'}({side}, box.{side})) AS {side}"
        )
        for side, sign in sides.items()
    )
    return (
        boxes.groupBy("id")
        .agg(*envelope_aggs)
        .selectExpr("id", f"{_BBOX_CORNERS_SQL} AS geometry")
    )


def _redraw_coarse_shapes(
    tolerance: float, strait: float, surroundings: Iterator[tuple]
) -> Iterator[tuple]:
    for shape_id, window, roles, shapes in surroundings:
        role_polygons = [
            (role, list(filter(None, rings)))
            for role, shape in zip(roles, shapes)
            for rings in shape
        ]
        own, fine, replaced = (
            [rings for role, rings in role_polygons if role == kind]
            for kind in ("own", FINE, REPLACED)
        )
        polygons = {
            (role, i): rings
            for i, (role, rings) in enumerate(role_polygons)
            if rings and role != REPLACED
        }
        connectors, shore_points = _build_connectors(
            own, fine, replaced, tolerance, strait
        )
        polygons |= _find_lakes(polygons)
        faces = cut_into_faces(
            {
                key: [_trim_ring(ring, window) for ring in polygons[key]]
                for key in polygons
            },
            connectors,
        )

        original_faces = [face for face in faces if "own" in _get_face_roles(face)]
        retained_faces = [
            face
            for face in original_faces
            if not _get_face_roles(face) & {FINE, f"{FINE} lake"}
        ]
        border_edges = {(b, a) for face in retained_faces for a, b in face.edges}
        fine_points = {
            a for face in faces if FINE in _get_face_roles(face) for a, _ in face.edges
        }
        (west, south), (east, north) = map(exact, window)
        gained_faces, gap_faces = [], []
        for face in (face for face in faces if not face.owners):
            points = {a for a, _ in face.edges}
            in_window = all(
                west <= x <= east and south <= y <= north for x, y in points
            )
            if (
                in_window
                and points & fine_points
                and border_edges.intersection(face.edges)
            ):
                vertices = np.array([complex(*in_degrees(point)) for point in points])
                is_water = (
                    len(shore_points)
                    and np.abs(
                        _project_onto_edges(vertices, shore_points, shore_points)[0]
                        - vertices
                    ).min()
                    < _OVERSHOOT
                )
                (gap_faces if is_water else gained_faces).append(face)
        land, gap, recovered = _split_gap_by_replaced_outlines(
            outline(retained_faces + gained_faces), outline(gap_faces), role_polygons
        )
        changed = gained_faces or recovered or len(retained_faces) < len(original_faces)
        yield shape_id, land if changed else None, gap, outline(
            gained_faces
        ) + recovered


def _trim_ring(ring: list, window: list) -> list:
    """Reduce each run of vertices beyond a side of the window to its endpoints, preserving coverage inside the window."""
    for (direction, corner), axis in product(zip((-1, 1), window), (0, 1)):
        limit = direction * corner[axis]
        if any(is_outside := [direction * vertex[axis] > limit for vertex in ring]):
            with_flags = zip(
                ring,
                is_outside[-1:] + is_outside,
                is_outside,
                is_outside[1:] + is_outside[:1],
            )
            ring = [
                vertex
                for vertex, prev_out, curr_out, next_out in with_flags
                if not (prev_out and curr_out and next_out)
            ]
    return ring


def _split_gap_by_replaced_outlines(
    land: list, gap: list, role_polygons: list[tuple]
) -> tuple[list, list, list]:
    """Merge into `land` the adjacent parts of `gap` that replaced shapes covered.

    Returns the extended land, the remaining gap, and the recovered parts.
    """
    replaced = [(role, rings) for role, rings in role_polygons if role == REPLACED]
    if not gap or not replaced:
        return land, gap, []
    overlay_polygons = [
        *(("own", rings) for rings in land),
        *(("gap", rings) for rings in gap),
        *replaced,
    ]
    faces = cut_into_faces(
        {(role, i): rings for i, (role, rings) in enumerate(overlay_polygons)}
    )
    own_faces = [face for face in faces if "own" in _get_face_roles(face)]
    border_edges = {(b, a) for face in own_faces for a, b in face.edges}
    recovered, water = [], []
    for face in (
        face for face in faces if _get_face_roles(face) - {REPLACED} == {"gap"}
    ):
        (
            recovered
            if REPLACED in _get_face_roles(face)
            and border_edges.intersection(face.edges)
            else water
        ).append(face)
    return (
        (outline(own_faces + recovered), outline(water), outline(recovered))
        if recovered
        else (land, gap, [])
    )


def _get_face_roles(face: Face) -> set[str]:
    return {role for role, _ in face.owners}


def _find_lakes(polygons: dict) -> dict:
    """Return the holes of these polygons, excluding those that roughly coincide with an enclave."""
    holes = {
        (owner, hole_no): hole
        for owner, (_, *interiors) in polygons.items()
        for hole_no, hole in enumerate(interiors)
    }
    if not holes:
        return {}
    rings = [*holes.values(), *(shell for shell, *_ in polygons.values())]
    points = _get_edge_endpoints(rings)[0].view(float).reshape(-1, 2)
    offsets = np.cumsum([0, *map(len, rings[:-1])])
    lows, highs = (
        ufunc.reduceat(points, offsets) for ufunc in (np.minimum, np.maximum)
    )
    shells = slice(len(holes), None)
    areas = (highs - lows).prod(axis=1)
    lakes = {}
    for ((owner, hole_no), hole), low, high, area in zip(
        holes.items(), lows, highs, areas
    ):
        overlap_areas = np.maximum(
            np.minimum(high, highs[shells]) - np.maximum(low, lows[shells]), 0
        ).prod(axis=1)
        if set(
            compress(polygons, 4 * overlap_areas > np.maximum(area, areas[shells]))
        ) <= {owner}:
            lakes[f"{owner[0]} lake", (owner, hole_no)] = [hole]
    return lakes


def _get_edge_endpoints(rings: Iterable[list]) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end points of all edges as complex numbers."""
    rings = list(rings)
    starts = np.fromiter(chain.from_iterable(chain.from_iterable(rings)), float).view(
        complex
    )
    return (
        starts,
        starts[flat.following(np.repeat(np.arange(len(rings)), list(map(len, rings))))],
    )


def _project_onto_edges(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest point on these edges and its position: the edge index plus the fraction along it."""
    results = []
    midpoints = (starts + ends) / 2
    radii = np.abs(ends - starts) / 2
    for batch in np.array_split(points, len(points) // _POINTS_PER_BATCH + 1):
        # Consecutive points lie close together, so each batch has only a few candidates for the nearest edge.
        distances = np.abs(midpoints - batch.mean())
        batch_radius = np.abs(batch - batch.mean()).max()
        candidates = np.flatnonzero(
            distances - radii <= distances.min() + 2 * batch_radius + _OVERSHOOT
        )
        a, b = starts[candidates], ends[candidates]
        fractions = (
            (batch[:, None] - a) / np.where(a == b, math.inf, b - a)
        ).real.clip(0, 1)
        projections = np.where(fractions < 1, a + fractions * (b - a), b)
        nearest = np.arange(len(batch)), np.abs(projections - batch[:, None]).argmin(
            axis=1
        )
        results.append(
            (projections[nearest], candidates[nearest[1]] + fractions[nearest])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _build_connectors(
    own: list, fine: list, replaced: list, tolerance: float, strait: float
) -> tuple[list, np.ndarray]:
    """Return the shortest segment to the fine outline from each anchor on a border or strait, and the non-border anchors.

    Anchors are the shape's own vertices and, on edges that leave the border, the projections of the other shapes' vertices.
    """
    fine_edges = _get_edge_endpoints(chain(*fine))
    all_edges = _get_edge_endpoints(chain(*fine, *replaced))
    connectors = []
    shore_points = []

    def is_on_border(points: np.ndarray) -> np.ndarray:
        return np.abs(_project_onto_edges(points, *all_edges)[0] - points) <= tolerance

    for ring_no, ring in chain(*map(enumerate, own)):
        starts, ends = _get_edge_endpoints([ring])
        land_side = np.sign(
            ((starts - starts[0]).conj() * (ends - starts)).imag.sum()
        ) * (-1 if ring_no else 1)
        projections, positions = _project_onto_edges(all_edges[0], starts, ends)
        is_border_edge = (starts_on_border := is_on_border(starts)) & np.roll(
            starts_on_border, -1
        )
        is_anchor = (np.abs(projections - all_edges[0]) <= strait) & (positions % 1 > 0)
        is_anchor &= ~is_border_edge[positions.astype(int) % len(starts)]
        positions, unique_indices = np.unique(
            np.append(np.arange(len(starts)), positions[is_anchor]), return_index=True
        )
        anchors = np.append(starts, projections[is_anchor])[unique_indices]
        targets, target_positions = _project_onto_edges(anchors, *fine_edges)
        offsets = targets - anchors
        steps = np.roll(anchors, -1) - anchors
        is_border = is_on_border(anchors)
        # Along a strait, the offset to the fine outline points away from the land and changes little between anchors.
        on_strait = (np.abs(offsets) <= strait) & (
            land_side * (steps.conj() * offsets).imag < 0
        )
        on_strait &= 2 * np.abs(np.roll(offsets, -1) - offsets) < np.abs(steps)
        needs_connector = is_border | on_strait | np.roll(on_strait, 1)
        overshoot = _OVERSHOOT * offsets / np.maximum(np.abs(offsets), _OVERSHOOT)
        endpoints = np.column_stack(
            [
                anchors - overshoot * (positions % 1 > 0),
                targets + overshoot * (target_positions % 1 > 0),
            ]
        )
        connectors += endpoints[needs_connector].view(float).reshape(-1, 2, 2).tolist()
        shore_points.append(anchors[~is_border])
    return connectors, np.concatenate(shore_points)


def _resolve_overlaps(shapes: Iterator[tuple]) -> Iterator[tuple]:
    """Subtract from each redrawn shape the areas gained by neighbours with lower ids."""
    for shape_id, geometry, gap, claimed in shapes:
        if claimed:
            faces = cut_into_faces(dict(enumerate(geometry + claimed)))
            geometry = outline(
                face
                for face in faces
                if face.owners and max(face.owners) < len(geometry)
            )
        yield shape_id, geometry, gap
