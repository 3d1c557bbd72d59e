"""Compute the area nearest to each site, up to a radius, as Voronoi cells on the sphere.

In the tangent plane at a site, the boundary with every other site is a straight line, so a cell is a disc clipped
by half-planes. Only sites within twice the distance of its farthest vertex can clip it. Dense sites therefore need
only a small search radius, and only sites whose cell is still unresolved search farther. These need only be compared
with each other: a boundary between two distant sites is far from both, so both cells are unresolved. Sites on the
edge of a cluster are thus never compared with its interior in later passes. Both cells also still cover that boundary,
so the narrow cells of sites along a street, which are all unresolved, are compared only where they overlap.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geocensus.functions.geometry import GEOMETRY_TYPE
from geocensus.functions.sphere import EARTH_RADIUS_M
from geocensus.operators import convex, flat, proximity
from geocensus.storage import materialize, store

# A polygon with this many sides stays within 0.04% of the radius.
_CIRCLE_SEGMENTS = 96
# Up to this length, a straight line in degrees stays within centimetres of the great circle.
_MAX_EDGE_M = 1_000
_SEARCH_RADIUS_FACTOR = 4
_MIN_SEARCH_RADIUS_M = 0.001


def with_voronoi_cells(sites: DataFrame, radius_m: float) -> DataFrame:
    """Add to each distinct site (`site_lon`, `site_lat`) its Voronoi cell, limited to `radius_m`, as `geometry`."""
    sites = materialize(sites)
    search_radii = [2.01 * radius_m]
    while (
        search_radii[-1] > _MIN_SEARCH_RADIUS_M
        and not proximity.find_dense_cubes(sites, 2 * search_radii[-1]).isEmpty()
    ):
        search_radii.append(search_radii[-1] / _SEARCH_RADIUS_FACTOR)
    # Initialise `corners` as empty rather than null, as Spark is slow to transfer a long run of null lists.
    unresolved = sites.selectExpr("*", "cast(array() AS array<double>) AS corners")
    resolved_dfs = []
    schema = f"site_lon double, site_lat double, corners array<double>, geometry {GEOMETRY_TYPE}"
    for reach_m in reversed(search_radii):
        if resolved_dfs:
            neighbours = convex.possible_overlaps(unresolved, reach_m)
        else:
            neighbours = convex.find_nearby_pairs(unresolved, unresolved, reach_m)
        interleaved = convex.interleave_with_neighbours(unresolved, neighbours)
        cells = store(
            interleaved.mapInArrow(
                partial(_clip_voronoi_cells, radius_m, reach_m), schema
            )
        )
        resolved_dfs.append(cells.filter("geometry IS NOT NULL").drop("corners"))
        unresolved = cells.filter("corners IS NOT NULL").drop("geometry")
    return reduce(DataFrame.union, resolved_dfs)


def _rebatch_by_site(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the output of `interleave_with_neighbours` so that each site shares a batch with all its neighbours."""
    buffered = []
    for batch in batches:
        if len(site_starts := np.flatnonzero(batch["distance_m"].to_numpy() < 0)) and (
            buffered or site_starts[-1]
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, site_starts[-1])])
            buffered = [batch.slice(site_starts[-1])]
        elif batch.num_rows:
            buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _clip_voronoi_cells(
    radius_m: float, reach_m: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each site's final cell, or its intermediate `corners` if a site beyond `reach_m` might still clip it.

    A site's first row holds its `corners` from the previous pass. Points are encoded as east + north * 1j.
    """
    angle = 2 * math.pi / _CIRCLE_SEGMENTS
    # Scale the radius so that the polygon has the same area as the disc.
    radius = math.tan(radius_m / EARTH_RADIUS_M) * math.sqrt(angle / math.sin(angle))
    disc = radius * np.exp(1j * angle * np.arange(_CIRCLE_SEGMENTS))
    for batch in _rebatch_by_site(batches):
        pairs = np.array([column.to_numpy() for column in batch.columns[:5]])
        (lon, lat), pending_corners = pairs[:2, pairs[-1] < 0], batch["corners"].filter(
            pairs[-1] < 0
        )
        site_ids = np.arange(n_sites := len(lon))
        if not len(pending_corners.flatten()):
            corners = np.tile(disc, n_sites)
            n_corners = _CIRCLE_SEGMENTS
        else:
            corners = pending_corners.flatten().to_numpy().view(complex)
            n_corners = pending_corners.value_lengths().to_numpy() // 2
        corners, owner = convex.clip_all_by_neighbours(
            corners, site_ids.repeat(n_corners), pairs
        )

        is_unresolved = (
            np.bincount(owner, 2 * np.abs(corners) * EARTH_RADIUS_M > reach_m, n_sites)
            > 0
        )
        is_pending = is_unresolved[owner]
        empty_site_ids = np.setdiff1d(site_ids, owner)
        pending_corners = flat.nest(
            corners[is_pending].view(float), owner[is_pending].repeat(2), n_sites
        )
        insert_at = owner[~is_pending].searchsorted(empty_site_ids)
        rings = _unproject_rings(
            np.insert(corners[~is_pending], insert_at, 0),
            np.insert(owner[~is_pending], insert_at, empty_site_ids),
            lon,
            lat,
        )
        cells = flat.nest(flat.nest(rings, site_ids, n_sites), site_ids, n_sites)
        pending_corners = pending_corners.take(pa.array(site_ids, mask=~is_unresolved))
        cells = cells.take(pa.array(site_ids, mask=is_unresolved))
        yield pa.record_batch(
            {
                "site_lon": lon,
                "site_lat": lat,
                "corners": pending_corners,
                "geometry": cells,
            }
        )


def _unproject_rings(
    corners: np.ndarray, owner: np.ndarray, lon: np.ndarray, lat: np.ndarray
) -> pa.ListArray:
    """Return each site's closed ring on the sphere, using the inverse gnomonic projection."""
    edges = corners[flat.following(owner)] - corners
    n_steps = (np.abs(edges) * EARTH_RADIUS_M / _MAX_EDGE_M).astype(int) + 1
    edge_no, step = flat.ranges(0 * n_steps, n_steps)
    points, owner = flat.closed(
        corners[edge_no] + edges[edge_no] * step / n_steps[edge_no],
        owner[edge_no],
        np.ones(len(lon)),
    )
    sin_lat = np.sin(np.radians(lat))[owner]
    cos_lat = np.cos(np.radians(lat))[owner]
    radial = cos_lat - points.imag * sin_lat
    axial = sin_lat + points.imag * cos_lat
    delta_lon, vertex_lat = np.degrees(
        [
            np.arctan2(points.real, radial),
            np.arctan2(axial, np.hypot(points.real, radial)),
        ]
    )
    return flat.nest(
        flat.as_vertices(delta_lon + lon[owner] + 1j * vertex_lat), owner, len(lon)
    )
