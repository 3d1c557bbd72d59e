"""Reference geometry implementations that use different algorithms from the library, to cross-check its results."""

import math

import numpy as np


def project_equal_area(ring) -> np.ndarray:
    """Project a ring from degrees to EPSG:6933 meters."""
    lon, lat = np.radians(np.reshape(ring, (-1, 2))).T
    e2 = 0.0066943799901413165
    e = math.sqrt(e2)
    sin_lat = np.sin(lat)
    k0 = 0.8667510025721987
    q = (1 - e2) * (
        sin_lat / (1 - e2 * sin_lat * sin_lat)
        - np.log((1 - e * sin_lat) / (1 + e * sin_lat)) / (2 * e)
    )
    return np.column_stack([6378137 * k0 * lon, 6378137 * q / (2 * k0)])


def signed_area(ring) -> float:
    """Return the signed area of a ring (shoelace formula), positive if it is counter-clockwise."""
    if len(ring) < 3:
        return 0.0
    x, y = (np.array(ring, dtype=float) - ring[0]).T
    return float(np.sum(x * np.roll(y, -1) - y * np.roll(x, -1))) / 2


def clip(ring, convex_ring) -> list:
    """Clip `ring` to the counter-clockwise `convex_ring` (Sutherland-Hodgman)."""
    points = [complex(*vertex) for vertex in ring]
    clip_vertices = [complex(*vertex) for vertex in convex_ring]
    for start, end in zip(clip_vertices, clip_vertices[1:] + clip_vertices[:1]):
        sides = [((point - start) * (end - start).conjugate()).imag for point in points]
        clipped = []
        for a, b, side_a, side_b in zip(
            points, points[1:] + points[:1], sides, sides[1:] + sides[:1]
        ):
            if side_a >= 0:
                clipped.append(a)
            if side_a * side_b < 0:
                clipped.append(a + (b - a) * side_a / (side_a - side_b))
        points = clipped
    return [(point.real, point.imag) for point in points]


def area_within(geometry, convex_ring) -> float:
    """Return the intersection area in square meters of `geometry` (degrees) and `convex_ring` (equal-area meters)."""
    return sum(
        abs(signed_area(clip(project_equal_area(ring), convex_ring)))
        * (-1 if ring_index else 1)
        for polygon in geometry
        for ring_index, ring in enumerate(polygon)
    )


def contains(geometry, points: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the points inside the geometry, using winding numbers."""
    complex_points = (points[:, 0] + 1j * points[:, 1])[:, None]
    inside = np.zeros(len(points), dtype=bool)
    for polygon in geometry or ():
        winding_numbers = np.zeros(len(points))
        for ring in filter(len, polygon):
            in_bbox = (
                (points >= np.min(ring, axis=0)) & (points <= np.max(ring, axis=0))
            ).all(axis=1)
            rays = (
                np.array([complex(*vertex) for vertex in ring])
                - complex_points[in_bbox]
            )
            winding_numbers[in_bbox] += np.angle(
                np.roll(rays, -1, axis=1) * rays.conj()
            ).sum(axis=1) / (2 * math.pi)
        inside |= np.rint(winding_numbers) % 2 == 1
    return inside


def segment_distance(point, start, end) -> float:
    """Return the distance from a point to a line segment."""
    direction = end - start
    t = (
        np.clip((point - start) @ direction / (direction @ direction), 0, 1)
        if direction.any()
        else 0
    )
    return float(np.linalg.norm(point - start - t * direction))


def great_circle_m(a, b) -> float:
    """Return the distance in meters between two (lon, lat) points, from the angle between their position vectors."""
    u, v = (
        np.array(
            [
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            ]
        )
        for lon, lat in (np.radians(a), np.radians(b))
    )
    return 2 * 6_371_008.8 * math.atan2(np.linalg.norm(u - v), np.linalg.norm(u + v))
