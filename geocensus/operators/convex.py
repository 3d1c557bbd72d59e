"""Find overlapping convex polygons, even where many thin ones lie side by side.

Each polygon lies in the plane tangent to the sphere at its site (`site_lon`, `site_lat`). Its `corners` are
east + north * 1j in Earth radii, ordered anticlockwise, and stored as pairs of doubles.

A grid index cannot separate thin strips, because each cube holds too many. Polygons in a dense cube are therefore
grouped recursively into bundles of neighbours, and members are paired only if their bundles' outlines overlap.
Outlines are first clipped to remove the area that is provably nearer to another site, which also prunes
pairs of crossing strips.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocensus.functions.sphere import EARTH_RADIUS_M, haversine_distance_m
from geocensus.operators import flat, proximity
from geocensus.operators.batches import map_rows
from geocensus.operators.grouping import null_safe_join
from geocensus.operators.ordering import ordered_scan
from geocensus.session import get_shuffle_partitions
from geocensus.storage import store, store_all

BUNDLE_SIZE = 32

_SITE_COLUMNS = ["site_lon", "site_lat"]
_ORIGIN_COLUMNS = ["lon", "lat"]
_CENTRE = np.zeros(1, complex)
_CARDINAL_DIRECTIONS = np.array([1, 1j, -1, -1j])
# Outlines that overlap by less than a millimetre are treated as touching.
_TOUCH_TOLERANCE = 0.001 / EARTH_RADIUS_M
# Number of each member's longest sides whose directions are used to build the outline.
_SIDES_PER_MEMBER = 4
# Only this many of an outline's longest sides are tested as separating planes. The cap can only add false positives.
_MAX_SEPARATING_PLANES = 12
_VECTORS_TYPE = "array<array<double>>"
# One digit per halving of a degree, down to micrometres. Sites with similar keys are spatially close.
_QUADKEY_SQL = """array_join(transform(sequence(0, 39), level ->
    2 * pmod(floor(site_lon * pow(2, level)), 2) + pmod(floor(site_lat * pow(2, level)), 2)), '')"""


def _clip_to_half_plane(
    corners: np.ndarray, direction: complex, limit: float
) -> np.ndarray:
    """Clip a polygon to the half-plane that extends up to `limit` along `direction`."""
    signed_dist = (corners * direction.conjugate()).real - limit
    if signed_dist.max(initial=0) <= 0:
        return corners
    ends = np.flatnonzero(signed_dist * np.roll(signed_dist, 1) < 0)
    inside = np.flatnonzero(signed_dist <= 0)
    a = corners[ends - 1]
    b = corners[ends]
    dist_a = signed_dist[ends - 1]
    dist_b = signed_dist[ends]
    return np.insert(
        corners[inside],
        inside.searchsorted(ends),
        a + (b - a) * dist_a / (dist_a - dist_b),
    )


def _unit_direction(lon: float, lat: float, to_lon: float, to_lat: float) -> complex:
    """Return the unit vector towards another position, using a formula that is stable at very short distances."""
    d_lon, d_lat, lat1, lat2 = map(
        math.radians, (to_lon - lon, to_lat - lat, lat, to_lat)
    )
    correction = 2 * math.sin(lat1) * math.cos(lat2) * math.sin(d_lon / 2) ** 2
    vector = complex(math.cos(lat2) * math.sin(d_lon), math.sin(d_lat) + correction)
    return vector / (abs(vector) or 1)


def interleave_with_neighbours(polygons: DataFrame, pairs: DataFrame) -> DataFrame:
    """Partition by site and sort so that each polygon row precedes its `find_nearby_pairs` rows, nearest first."""
    headers = polygons.selectExpr(
        "*", "site_lon AS lon", "site_lat AS lat", "-1D AS distance_m"
    )
    combined = pairs.unionByName(headers, allowMissingColumns=True).repartition(
        get_shuffle_partitions(pairs), *_ORIGIN_COLUMNS
    )
    return combined.sortWithinPartitions(*_ORIGIN_COLUMNS, "distance_m", *_SITE_COLUMNS)


def cut_by_rivals(
    corners: np.ndarray, pairs: Iterator[tuple], spread: float = 0, margin: float = 0
) -> np.ndarray:
    """Clip off the area nearer to a neighbour than to any point within `spread` of the site, leaving a `margin`."""
    max_radius = np.abs(corners).max()
    for lon, lat, neighbour_lon, neighbour_lat, distance_m, *_ in pairs:
        angle = distance_m / EARTH_RADIUS_M
        if (
            angle
            and (
                limit := math.tan(angle / 2)
                + max_radius * spread / math.sin(angle)
                + margin
            )
            < max_radius
        ):
            if (
                clipped := _clip_to_half_plane(
                    corners,
                    _unit_direction(lon, lat, neighbour_lon, neighbour_lat),
                    limit,
                )
            ) is not corners:
                corners = clipped
                max_radius = np.abs(clipped).max(initial=0)
    return corners


def clip_all_by_neighbours(
    corners: np.ndarray, corner_site: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Clip the polygons of many sites at once. Each iteration clips each polygon by its next neighbour still in range.

    `pairs` holds the first five columns of `interleave_with_neighbours`, and `corner_site` the index of each
    corner's site among the sites in `pairs`. Returns the remaining corners and their site indices.
    """
    positions, distance_m = pairs[:-1], pairs[-1]
    site = (distance_m < 0).cumsum() - 1
    pending = np.flatnonzero(distance_m > 0)
    finished = []
    limits = np.fromiter(
        map(math.tan, (distance_m / EARTH_RADIUS_M / 2).tolist()), float
    )
    directions = np.fromiter(
        map(_unit_direction, *positions.tolist()), complex
    ).conjugate()
    while len(corners):
        max_radius = np.zeros(site[-1] + 1)
        neighbours = np.full(site[-1] + 1, -1)
        np.maximum.at(max_radius, corner_site, np.abs(corners))
        pending = pending[limits[pending] < max_radius[site[pending]]]
        is_next = np.diff(site[pending], prepend=-1) > 0
        neighbours[site[pending[is_next]]] = pending[is_next]
        pending = pending[~is_next]
        is_active = neighbours[corner_site] >= 0
        finished.append((corners[~is_active], corner_site[~is_active]))
        corners = corners[is_active]
        corner_site = corner_site[is_active]

        signed_dist = (corners * directions[neighbours][corner_site]).real - limits[
            neighbours
        ][corner_site]
        next_idx = flat.following(corner_site)
        crosses = signed_dist * signed_dist[next_idx] < 0
        a = corners[crosses]
        b = corners[next_idx[crosses]]
        dist_a = signed_dist[crosses]
        dist_b = signed_dist[next_idx[crosses]]
        crossings = a + (b - a) * dist_a / (dist_a - dist_b)
        corners, corner_site = flat.with_crossings(
            corners, corner_site, signed_dist <= 0, crosses, crossings
        )
    corners, corner_site = map(np.concatenate, zip(*finished))
    order = corner_site.argsort(kind="stable")
    return corners[order], corner_site[order]


def find_nearby_pairs(
    origins: DataFrame, others: DataFrame, reach_m: float
) -> DataFrame:
    """Pair each site in `origins` (as `lon`, `lat`) with the sites in `others` within `reach_m`, adding `distance_m`."""
    return proximity.within_distance(
        origins.select(*_SITE_COLUMNS).toDF(*_ORIGIN_COLUMNS),
        others.select(*_SITE_COLUMNS),
        reach_m,
    )


def possible_overlaps(polygons: DataFrame, reach_m: float) -> DataFrame:
    """Return candidate overlaps as a subset of `find_nearby_pairs`, for polygons with distinct sites.

    Includes every pair whose polygons overlap at a point within half of `reach_m` to which no other site is nearer.
    """
    return _find_overlap_candidates(
        polygons.withColumn("spread", F.lit(0.0)), reach_m, cube_m=2 * reach_m
    )


def _find_overlap_candidates(
    polygons: DataFrame, reach_m: float, cube_m: float
) -> DataFrame:
    # Each member is paired with a few whole bundles anyway, so bundling only pays off in cubes well over capacity.
    dense_cubes = proximity.find_dense_cubes(polygons, cube_m).filter(
        F.col("count") > 2 * proximity.SITES_PER_CUBE
    )
    if dense_cubes.isEmpty():
        return find_nearby_pairs(polygons, polygons, reach_m)
    keyed = proximity.with_cube_key(polygons, cube_m).select(
        *proximity.CUBE_KEY, *_SITE_COLUMNS, "corners", "spread"
    )
    dense, sparse = store_all(
        *(
            null_safe_join(keyed, dense_cubes, proximity.CUBE_KEY, how)
            for how in ("left_semi", "left_anti")
        )
    )
    bundles = store(_group_nearby_polygons(dense, reach_m))
    # A bundle's site is within one cube diagonal of every site it represents.
    pairs = store(_find_overlap_candidates(bundles, 4 * cube_m, cube_m))
    schema = f"site_lon double, site_lat double, members {_VECTORS_TYPE}, rays {_VECTORS_TYPE}, fences {_VECTORS_TYPE}"
    outlines = store(
        map_rows(interleave_with_neighbours(bundles, pairs), _clip_outlines, schema)
    )
    is_separated = f"{_is_separated_sql('rays', 'own_fences')} OR {_is_separated_sql('own_rays', 'fences')}"
    member_pairs = (
        pairs.join(
            outlines.toDF(*_ORIGIN_COLUMNS, "own_members", "own_rays", "own_fences"),
            _ORIGIN_COLUMNS,
        )
        .join(outlines, _SITE_COLUMNS)
        .filter(f"distance_m = 0 OR NOT ({is_separated})")
        .select("own_members", "members")
        .repartition(get_shuffle_partitions(polygons))
        .selectExpr("explode(own_members) AS one", "members")
        .selectExpr("one", "explode(members) AS other")
        .selectExpr(
            "one[0] AS lon",
            "one[1] AS lat",
            "other[0] AS site_lon",
            "other[1] AS site_lat",
        )
        .withColumn(
            "distance_m", haversine_distance_m(*_ORIGIN_COLUMNS, *_SITE_COLUMNS)
        )
        .filter(F.col("distance_m") <= reach_m)
    )
    return member_pairs.union(find_nearby_pairs(sparse, polygons, reach_m)).union(
        find_nearby_pairs(dense, sparse, reach_m)
    )


def _group_nearby_polygons(polygons: DataFrame, reach_m: float) -> DataFrame:
    """Bundle neighbours within each cube. A bundle is one polygon at its first site, with its `members` within `spread`."""
    keyed = polygons.withColumn("quadkey", F.expr(_QUADKEY_SQL))
    runs = (
        ordered_scan(
            keyed, proximity.CUBE_KEY, ["quadkey", *_SITE_COLUMNS], {"n_before": "1L"}
        )
        .withColumn("run", F.expr(f"n_before DIV {BUNDLE_SIZE}"))
        .repartition(get_shuffle_partitions(polygons), *proximity.CUBE_KEY, "run")
        .groupBy(*proximity.CUBE_KEY, "run")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(array(site_lon, site_lat) AS site, corners, spread))) AS members"
            )
        )
    )
    schema = f"site_lon double, site_lat double, corners array<double>, members {_VECTORS_TYPE}, spread double"
    build_outlines = partial(
        _build_group_outlines, math.tan(reach_m / EARTH_RADIUS_M / 2)
    )
    return map_rows(
        runs.select("members.site", "members.corners", "members.spread"),
        build_outlines,
        schema,
    )


def _build_group_outlines(radius: float, runs: Iterator[tuple]) -> Iterator[tuple]:
    """Yield a bounding outline of each run's polygons within `radius` of their sites. It fits strips and wedges tightly."""
    for sites, polygons, spreads in runs:
        points = [_CENTRE]
        directions = [_CARDINAL_DIRECTIONS]
        spread = 0.0
        for site, coords, member_spread in zip(sites, polygons, spreads):
            spread = max(
                spread,
                abs(_reproject_corners(sites[0], site, _CENTRE).item()) + member_spread,
            )
            corners = np.array(coords).view(complex)
            for direction in _CARDINAL_DIRECTIONS:
                corners = _clip_to_half_plane(corners, direction, radius)
            points.append(_reproject_corners(sites[0], site, corners))
            directions.append(_outward_normals(points[-1])[:_SIDES_PER_MEMBER])
        points = np.concatenate(points)
        outline = 2 * np.abs(points).max() * _CARDINAL_DIRECTIONS
        for direction in np.concatenate(directions):
            outline = _clip_to_half_plane(
                outline,
                direction,
                (points * direction.conjugate()).real.max() + _TOUCH_TOLERANCE / 10,
            )
        yield *sites[0], outline.view(float).tolist(), sites, spread


def _clip_outlines(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Clip each outline by its neighbours. Yield corners as `rays` from the Earth's centre and side planes as `fences`.

    The margin makes two outlines overlap, rather than just touch, where their members' shared border is still unknown.
    """
    for site, pairs in groupby(rows, key=itemgetter(0, 1)):
        *_, corners, members, spread = next(pairs)
        outline = cut_by_rivals(
            np.array(corners).view(complex), pairs, spread, margin=2 * _TOUCH_TOLERANCE
        )
        normals = _outward_normals(outline)[:_MAX_SEPARATING_PLANES]
        basis = _enu_basis(*site)
        limits = np.outer(outline, normals.conjugate()).real.max(axis=0)
        planes = (
            np.column_stack([normals.real, normals.imag, _TOUCH_TOLERANCE - limits])
            @ basis
        )
        yield *site, members, _corners_to_rays(site, outline).tolist(), planes.tolist()


def _is_separated_sql(rays_column: str, planes_column: str) -> str:
    dot_product = " + ".join(f"ray[{axis}] * fence[{axis}]" for axis in range(3))
    return f"exists({planes_column}, fence -> forall({rays_column}, ray -> {dot_product} >= 0))"


def _outward_normals(corners: np.ndarray) -> np.ndarray:
    """Return the outward unit normal of each side, longest side first."""
    sides = np.roll(corners, -1) - corners
    sides = sides[np.argsort(-np.abs(sides), kind="stable")[: np.count_nonzero(sides)]]
    return -1j * sides / np.abs(sides)


def _reproject_corners(
    target_site: list[float], source_site: list[float], corners: np.ndarray
) -> np.ndarray:
    """Reproject corners between two sites' tangent planes. Straight lines are great circles, so they stay straight."""
    east, north, up = (
        _enu_basis(*target_site) @ _corners_to_rays(source_site, corners).T
    )
    return (east + north * 1j) / up


def _corners_to_rays(site: Sequence[float], corners: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [corners.real, corners.imag, np.ones(len(corners))]
    ) @ _enu_basis(*site)


def _enu_basis(lon: float, lat: float) -> np.ndarray:
    sin_lon, cos_lon, sin_lat, cos_lat = (
        f(math.radians(angle)) for angle in (lon, lat) for f in (math.sin, math.cos)
    )
    north = [-sin_lat * cos_lon, -sin_lat * sin_lon, cos_lat]
    up = [cos_lat * cos_lon, cos_lat * sin_lon, sin_lat]
    return np.array([[-sin_lon, cos_lon, 0], north, up])
