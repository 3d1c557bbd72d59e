"""Tests for projections and polygon measurements against known values."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geocensus.functions import geometry
from geocensus.functions.counts import rounded_density
from geocensus.functions.projections import FROM_EQUAL_AREA, TO_EQUAL_AREA, from_utm
from geocensus.operators.validity import find_defects
from tests.country import make_square, make_star


def make_shapes_df(spark, shapes):
    float_shapes = json.loads(json.dumps(shapes), parse_int=float)
    return spark.createDataFrame(
        list(enumerate(float_shapes)), f"id long, geometry {geometry.GEOMETRY_TYPE}"
    )


def evaluate(spark, column_fn, shapes):
    return [
        row[0]
        for row in make_shapes_df(spark, shapes).select(column_fn("geometry")).collect()
    ]


def test_ellipsoidal_area_matches_known_values(spark):
    box = make_square(106, 10, 1)
    cases = [
        ([[box]], 12_108_188_648.31),
        ([[box[::-1]]], 12_108_188_648.31),
        ([[box[2:] + box[:2]]], 12_108_188_648.31),
        ([[box, make_square(106.25, 10.25, 0.5)]], 9_081_113_340.88),
        ([[box], [make_square(105, 21, 1)]], 23_581_246_120.98),
        ([[[[106, 10], [107, 10], [106, 11]]]], 6_054_094_324.15),
        ([[[[-180, -90], [180, -90], [180, 90], [-180, 90]]]], 510_065_621_724_088.5),
    ]
    shapes, expected = zip(*cases)
    assert evaluate(spark, geometry.area_sqm, shapes) == pytest.approx(
        expected, rel=1e-11
    )


def test_degenerate_shapes_have_zero_area_and_null_centroid(spark):
    a, b = [106.123456, 10.654321], [106.2, 10.7]
    shapes = [[], [[]], [[[]]], [[[a]]], [[[a, b, a]]], [[[a, a, b, b, a, b]]]]
    assert evaluate(spark, geometry.area_sqm, [*shapes, None]) == [0] * len(shapes) + [
        None
    ]
    assert evaluate(spark, geometry.planar_centroid, [*shapes, None]) == [None] * (
        len(shapes) + 1
    )


def test_centroid_and_perimeter_account_for_holes(spark):
    shape = [[make_square(0, 0, 4, clockwise=True)[:-1], make_square(0, 0, 2)], [[]]]
    assert evaluate(spark, geometry.planar_centroid, [shape]) == [
        pytest.approx((7 / 3, 7 / 3))
    ]
    assert evaluate(spark, geometry.perimeter, [shape, [], None]) == [24, 0, None]


def meridian_arc(lat: float) -> float:
    e2 = 0.0066943799901413165
    nodes, weights = np.polynomial.legendre.leggauss(40)
    half_lat_rad = math.radians(lat) / 2
    return float(
        half_lat_rad
        * weights
        @ (
            6378137
            * (1 - e2)
            / (1 - e2 * np.sin(half_lat_rad * (nodes + 1)) ** 2) ** 1.5
        )
    )


def test_from_utm_converts_known_points(spark):
    points = [[686_000, 1_192_000], [400_000, 2_300_000], [500_000, 0]]
    (converted,) = evaluate(spark, from_utm(32648).of_geometry, [[[points]]])
    expected = [[106.70112123, 10.77845714], [104.03912886, 20.797189], [105, 0]]
    np.testing.assert_allclose(converted[0][0], expected, atol=1e-8, rtol=0)


@pytest.mark.parametrize(
    ("epsg", "meridian", "sign", "false_northing"),
    [(32648, 105, 1, 0), (32701, -177, -1, 1e7)],
)
def test_from_utm_matches_meridian_arc(spark, epsg, meridian, sign, false_northing):
    latitudes = [sign * lat for lat in range(0, 81, 5)]
    points = [
        [500_000, false_northing + 0.9996 * meridian_arc(lat)] for lat in latitudes
    ]
    (converted,) = evaluate(spark, from_utm(epsg).of_geometry, [[[points]]])
    np.testing.assert_allclose(
        converted[0][0], [[meridian, lat] for lat in latitudes], atol=1e-10, rtol=0
    )


def test_from_utm_rejects_non_utm_crs():
    with pytest.raises(ValueError, match="4326"):
        from_utm(4326)


def test_equal_area_projection_round_trips(spark):
    points = [[2 * lat, lat] for lat in range(-85, 86)]
    (round_tripped,) = evaluate(
        spark,
        lambda shape: FROM_EQUAL_AREA.of_geometry(TO_EQUAL_AREA.of_geometry(shape)),
        [[[points]]],
    )
    np.testing.assert_allclose(round_tripped[0][0], points, atol=2e-10, rtol=0)


def test_repair_cleans_closes_and_orients_rings_and_is_idempotent(spark):
    shell = make_square(0, 0, 4)
    hole = make_square(1, 1, 1, clockwise=True)
    invalid_shape = [
        [shell[:2], hole],
        [],
        [[shell[0], *shell[::-1][:-1]], hole[:1] * 4, hole[::-1]],
    ]
    repaired = evaluate(
        spark, geometry.repair, [invalid_shape, [[shell[:2] * 3]], [], None]
    )
    assert repaired == [[[shell, hole]], None, None, None]
    assert evaluate(spark, geometry.repair, repaired) == repaired


def test_covers_point_includes_boundary_and_excludes_holes(spark):
    expected = {
        (3, 3): True,
        (0, 0): True,
        (4, 2): True,
        (2, 4): True,
        (1, 1.5): True,
        (0.5, 1): True,
    }
    expected |= {(1.5, 1.5): False, (5, 4): False, (-1, 0): False, (-1, 1): False}
    polygon = F.lit([make_square(0, 0, 4)[:-1], make_square(1, 1, 1)])
    points_df = spark.createDataFrame(
        [(float(x), float(y)) for x, y in expected], ["x", "y"]
    )
    result_df = points_df.select("*", geometry.covers_point(polygon, "x", "y"))
    assert {(x, y): covered for x, y, covered in result_df.collect()} == expected


def test_find_defects_flags_only_proper_self_intersections_including_in_long_rings(
    spark,
):
    long_ring = make_star(100, 10, 1, 3_000, random.Random(0))
    self_crossing_ring = [*long_ring[:700], [100, 8], *long_ring[701:]]
    self_touching_ring = [[0, 0], [4, 0], [4, 4], [2, 0], [0, 4], [0, 0]]
    spike_ring = [[0, 0], [6, 0], [4, 0], [4, 4], [0, 0]]
    shapes = [
        [[ring]]
        for ring in (
            long_ring,
            self_crossing_ring,
            self_touching_ring,
            spike_ring,
            make_square(179.5, 0, 1),
        )
    ]
    defects_df = find_defects(make_shapes_df(spark, shapes), "id")
    assert sorted(defects_df.collect()) == [
        (1, "self_crossing", 1),
        (4, "out_of_range", 1),
    ]


def test_rounded_density_rounds_half_to_even(spark):
    cases = [(1, 2e6), (3, 2e6), (-3, 2e6), (5, 0.0), (None, 1.0), (5, None)]
    df = spark.createDataFrame(cases, "n long, area_sqm double")
    assert [row[0] for row in df.select(rounded_density("n")).collect()] == [
        0,
        2,
        -2,
        None,
        None,
        None,
    ]
