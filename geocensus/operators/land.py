"""Executor-side steps of a polygon overlay, run on a batch of shapes or a block of pairs.

Land is stored as closed rings with the interior on their left, serialized by `flat.pack`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from geocensus.operators import flat
from geocensus.operators.faces import cut_into_faces, outline, sure_side

# Relative tolerance: a sum this small compared to its terms is rounding error and counts as zero.
EPSILON = 1e-9


def pack_land(shapes: pa.Array) -> pa.Array:
    """Return each geometry's packed `land` and `land_sqm`. Only those whose edges touch or cross are split into faces."""
    lands, areas, needs_repair = _packed(shapes, is_oriented=False)
    if len(repair_idx := np.flatnonzero(needs_repair)):
        faces_by_shape = (
            cut_into_faces(dict(enumerate(shapes[i].as_py()))) for i in repair_idx
        )
        outlines = pa.array(
            [
                outline(face for face in faces if face.owners)
                for faces in faces_by_shape
            ],
            shapes.type,
        )
        lands[repair_idx], areas[repair_idx], _ = _packed(outlines, is_oriented=True)
    columns = [pa.array(lands, pa.binary()), pa.array(areas, pa.float64())]
    return pa.StructArray.from_arrays(
        columns, ["land", "land_sqm"], mask=shapes.is_null()
    )


def _packed(
    shapes: pa.Array, is_oriented: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each geometry's packed land and area, and whether degenerate or intersecting rings make them unreliable."""
    points, ring, polygon, shape = flat.unnest(shapes)
    shape = shape[polygon]
    differs_from_next = points != points[flat.following(ring)]
    points = points[differs_from_next]
    ring = ring[differs_from_next]
    n_rings = len(polygon)
    strips = flat.strips(points, ring, n_rings)
    areas = np.bincount(ring, strips, n_rings)
    orientations = np.ones(n_rings)
    needs_repair = np.zeros(len(shapes), bool)
    if not is_oriented:
        ends = points[flat.following(ring)]
        needs_repair[
            shape[np.abs(areas) <= EPSILON * np.bincount(ring, np.abs(strips), n_rings)]
        ] = True
        needs_repair[
            shape[ring[_flag_touching_edges(points, ends, ring, shape[ring])]]
        ] = True
        orientations = np.sign(areas) * _classify_land_sides(
            points, ends, ring, polygon, shape
        )
    lands = flat.pack(*flat.closed(points, ring, orientations), shape, len(shapes))
    return (
        lands,
        np.bincount(shape, areas * orientations, len(shapes)).astype(float),
        needs_repair,
    )


def _flag_touching_edges(
    a: np.ndarray, b: np.ndarray, ring: np.ndarray, shape: np.ndarray
) -> np.ndarray:
    """Flag one edge from each pair of non-adjacent edges in a shape that may intersect."""
    wests, easts = (
        shape + 1j * bound(a.real, b.real) for bound in (np.minimum, np.maximum)
    )
    souths = np.minimum(a.imag, b.imag)
    norths = np.maximum(a.imag, b.imag)
    order = wests.argsort(kind="stable")
    next_idx = flat.following(ring)
    touches = np.zeros(len(a), bool)
    for pair_indices in flat.ranges_in_lots(
        np.arange(len(a)) + 1, wests[order].searchsorted(easts[order], "right")
    ):
        e, f = (order[idx] for idx in pair_indices)
        is_candidate = (
            (souths[e] <= norths[f])
            & (souths[f] <= norths[e])
            & (next_idx[e] != f)
            & (next_idx[f] != e)
        )
        e, f = e[is_candidate], f[is_candidate]
        sides = (
            sure_side(a[i], b[i], a[j]) * sure_side(a[i], b[i], b[j])
            for i, j in ((e, f), (f, e))
        )
        touches[e[np.maximum(*sides) <= 0]] = True
    return touches


def _classify_land_sides(
    a: np.ndarray,
    b: np.ndarray,
    ring: np.ndarray,
    polygon: np.ndarray,
    shape: np.ndarray,
) -> np.ndarray:
    """Classify non-touching rings by ray casting: 1 for land only inside, -1 for land only outside, 0 for both sides."""
    ring_starts, n_rings = np.flatnonzero(np.diff(ring, prepend=-1)), len(polygon)
    keys, end_keys = (shape[ring] + 1j * end.real for end in (a, b))
    ring_starts, crossings = ring_starts[keys[ring_starts].argsort()], [
        np.zeros(0, int)
    ]
    spans = (
        keys[ring_starts].searchsorted(bound(keys, end_keys))
        for bound in (np.minimum, np.maximum)
    )
    for e, idx in flat.ranges_in_lots(*spans):
        probe = ring_starts[idx]
        is_above = (ring[e] != ring[probe]) & (
            sure_side(a[e], b[e], a[probe]) * (b[e] - a[e]).real < 0
        )
        crossings.append((ring[probe] + n_rings * polygon[ring[e]])[is_above])
    pair_keys, counts = np.unique(np.concatenate(crossings), return_counts=True)
    enclosing_polygon, inner_ring = np.divmod(pair_keys[counts % 2 == 1], n_rings)
    sides = np.ones(n_rings)
    sides[inner_ring] = -1
    sides[inner_ring[enclosing_polygon != polygon[inner_ring]]] = 0
    return sides


class _EdgeIndex(NamedTuple):
    """The non-vertical edges of several land geometries, sorted by `keys`: the geometry's index + `west` * 1j."""

    keys: np.ndarray
    west: np.ndarray
    east: np.ndarray
    height: np.ndarray
    slope: np.ndarray
    way: np.ndarray
    starts: np.ndarray


def _build_edge_index(lands: list[bytes]) -> _EdgeIndex:
    a, b, land = flat.packed_edges(lands)
    non_vertical = np.flatnonzero(a.real != b.real)
    non_vertical = non_vertical[
        np.lexsort((np.minimum(a.real, b.real)[non_vertical], land[non_vertical]))
    ]
    a = a[non_vertical]
    b = b[non_vertical]
    land = land[non_vertical]
    west = np.minimum(a, b)
    east = np.maximum(a.real, b.real)
    delta = b - a
    starts = flat.starts_of(land, len(lands))
    return _EdgeIndex(
        land + 1j * west.real,
        west.real,
        east,
        west.imag,
        delta.imag / delta.real,
        np.sign(delta.real),
        starts,
    )


def common_sqm(
    left: list[bytes], right: list[bytes], indices: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """Return the intersection area of each pair `left[indices[i]]`, `right[others[i]]`."""
    left, right, (areas, magnitudes) = (
        _build_edge_index(left),
        _build_edge_index(right),
        np.zeros((2, len(indices))),
    )
    for args in (
        (left, indices, right, others, "left"),
        (right, others, left, indices, "right"),
    ):
        for pair, terms in _overlap_area_terms(*args):
            areas += np.bincount(pair, terms, len(indices))
            magnitudes += np.bincount(pair, np.abs(terms), len(indices))
    return np.where(areas > EPSILON * magnitudes, areas, 0)


def _overlap_area_terms(
    base: _EdgeIndex,
    indices: np.ndarray,
    other: _EdgeIndex,
    others: np.ndarray,
    tie_side: str,
) -> Iterator[tuple]:
    """Yield the pair index and area term for each edge `f` of `other` that starts within the span of a `base` edge `e`."""
    for pairs, edges in flat.ranges_in_lots(
        base.starts[indices], base.starts[indices + 1]
    ):
        range_starts = other.keys.searchsorted(
            others[pairs] + 1j * base.west[edges], tie_side
        )
        for matched, f in flat.ranges_in_lots(
            range_starts, other.keys.searchsorted(others[pairs] + 1j * base.east[edges])
        ):
            e, west = edges[matched], other.west[f]
            width = np.minimum(base.east[e], other.east[f]) - west
            gap1 = (base.height[e] - other.height[f]) + base.slope[e] * (
                west - base.west[e]
            )
            gap2 = gap1 + (base.slope[e] - other.slope[f]) * width
            # Two trapezoids intersect in the area under the lower edge: their mean area minus half the area
            # between the edges. The means cancel over a closed ring, so only the area between is needed.
            twice_mean_gap = np.abs(gap1 + gap2)
            np.divide(
                gap1 * gap1 + gap2 * gap2,
                np.abs(gap1 - gap2),
                out=twice_mean_gap,
                where=gap1 * gap2 < 0,
            )
            yield pairs[matched], base.way[e] * other.way[
                f
            ] * width * twice_mean_gap / -4
