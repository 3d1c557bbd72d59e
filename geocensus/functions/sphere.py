"""Distance calculations on a sphere with the Earth's mean radius."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8


def haversine_distance_m(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the haversine distance in metres between two points given by column names."""
    haversine = f"""
        pow(sin(radians({lat_b} - {lat_a}) / 2D), 2D)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2D), 2D)"""
    return F.expr(
        f"2D * {EARTH_RADIUS_M}D * atan2(sqrt(abs({haversine})), sqrt(abs(1D - ({haversine}))))"
    )


def position(lon: str, lat: str) -> Column:
    """Convert a point to Earth-centred Cartesian coordinates, as a struct (x, y, z) in metres.

    Euclidean distances between these positions have the same ordering as great-circle distances,
    and a 3D grid over them needs no special handling for the poles or the antimeridian.
    """
    return F.expr(
        f"""struct({EARTH_RADIUS_M}D * cos(radians({lat})) * cos(radians({lon})) AS x,
                   {EARTH_RADIUS_M}D * cos(radians({lat})) * sin(radians({lon})) AS y,
                   {EARTH_RADIUS_M}D * sin(radians({lat})) AS z)"""
    )
