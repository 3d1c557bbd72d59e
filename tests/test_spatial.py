"""Tests for spatial joins, overlays, boundaries and simplification against brute-force results."""

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geocensus.functions.geometry import GEOMETRY_TYPE
from geocensus.functions.projections import from_utm
from geocensus.operators import land, overlay, proximity
from geocensus.operators.overlay import intersect_geometries, compute_grid_shares
from geocensus.operators.spatial_join import PolygonIndex, bbox_overlap_join
from geocensus.plans import audits, shapes, stores
from geocensus.sources.tables import Tables
from tests import country, planar
from tests.comparing import run_reference_sql
from tests.country import make_square, make_star

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_geometry_df(spark, geometries, id_column="id"):
    return spark.createDataFrame(
        list(enumerate(geometries)), f"{id_column} long, geometry {GEOMETRY_TYPE}"
    )


def make_random_shapes(rng, n, radii, spread=0.05):
    """Generate jagged geometries near lon/lat (0, 0), some with reversed or unclosed rings, holes or two parts."""
    geometries = []
    for _ in range(n):
        x = rng.uniform(-spread, spread)
        y = rng.uniform(-spread, spread)
        radius = rng.choice(radii)
        shell = make_star(x, y, radius, rng.choice([7, 20, 150]), rng)
        polygon = [
            rng.choice([shell, shell[::-1], shell[:-1]]),
            make_star(x, y, radius / 4, 6, rng),
        ][: rng.choice([1, 2])]
        geometries.append(
            [polygon, [make_star(x + 3 * radius, y, radius, 8, rng)]][
                : rng.choice([1, 1, 2])
            ]
        )
    return geometries


def test_point_in_polygon_lookup_handles_mixed_polygon_sizes(spark):
    rng = random.Random(1)
    geometries = [*make_random_shapes(rng, 60, [0.001, 0.01, 0.03, 20]), None, [], [[]]]
    points = np.random.default_rng(1).uniform(-0.08, 0.08, (500, 2))
    points_by_shape = [
        points[planar.contains(shape, points)].tolist() for shape in geometries
    ]
    expected = [
        (*point, i) for i, covered in enumerate(points_by_shape) for point in covered
    ]
    index = PolygonIndex(make_geometry_df(spark, geometries), ["id"])
    actual = index.covering(spark.createDataFrame(points.tolist(), ["lon", "lat"]))
    assert sorted(actual.collect()) == sorted(expected)


def test_bbox_overlap_join_returns_each_pair_once(spark):
    rng = random.Random(2)
    left, right = (
        make_random_shapes(rng, 70, [0.0005, 0.004, 0.02, 5]) for _ in range(2)
    )

    def get_bbox(shape):
        vertices = np.concatenate([ring for polygon in shape for ring in polygon])
        return vertices.min(axis=0), vertices.max(axis=0)

    pairs = product(enumerate(map(get_bbox, left)), enumerate(map(get_bbox, right)))
    expected = [
        (i, j)
        for (i, a), (j, b) in pairs
        if (a[0] <= b[1]).all() and (b[0] <= a[1]).all()
    ]
    actual = bbox_overlap_join(
        make_geometry_df(spark, [*left, None], "i"),
        "i",
        make_geometry_df(spark, [*right, []], "j"),
        "j",
    )
    assert sorted(actual.collect()) == expected


def test_intersection_areas_match_polygon_clipping(spark):
    rng = random.Random(3)
    left = [*make_random_shapes(rng, 15, [0.01, 0.03]), [[make_square(0.5, 0.5, 0.25)]]]
    centres = [(rng.uniform(-0.05, 0.05), rng.uniform(-0.05, 0.05)) for _ in range(10)]
    convex = [
        [[x + 0.03 * math.cos(angle), y + 0.02 * math.sin(angle)] for angle in range(6)]
        for x, y in centres
    ]
    # The last left shape equals one of these squares and only touches the other.
    convex += [make_square(0.5, 0.5, 0.25)[:-1], make_square(0.75, 0.5, 0.25)[:-1]]
    areas = {
        (i, j): planar.area_within(shape, planar.project_equal_area(ring))
        for (i, shape), (j, ring) in product(enumerate(left), enumerate(convex))
    }
    dfs = make_geometry_df(spark, left, "i"), make_geometry_df(
        spark, [[[ring[::-1]]] for ring in convex], "j"
    )
    actual = intersect_geometries(bbox_overlap_join(dfs[0], "i", dfs[1], "j"), *dfs)
    expected = {pair: area for pair, area in areas.items() if area > 1e-3}
    assert {
        (row.i, row.j): row.common_sqm for row in actual.collect()
    } == pytest.approx(expected, rel=1e-6)


def test_face_splitting_is_skipped_when_edges_do_not_intersect(monkeypatch):
    comb = [
        [0, 0],
        [5, 0],
        [5, 4],
        [4, 4],
        [4, 1],
        [3, 1],
        [3, 4],
        [2, 4],
        [2, 1],
        [1, 1],
        [1, 4],
        [0, 4],
    ]
    lake = [make_square(0.0, 0.0, 9), make_square(1, 1, 7)]
    island = [make_square(3, 3, 2)]
    geometries = [
        [[comb[::-1]]],
        [lake, island],
        [lake[:1], island],
        [[make_square(0, 0, 1), make_square(5, 5, 2)]],
        [],
        None,
    ]
    monkeypatch.delattr(land, "cut_into_faces")
    actual = land.pack_land(pa.array(geometries)).to_pylist()
    assert [row and row["land_sqm"] for row in actual] == [14, 36, 81, 5, 0, None]


def test_geometry_with_many_candidate_pairs_is_split_across_blocks(spark, monkeypatch):
    original_measure_block = overlay._measure_block

    def measure_small_block(left, right):
        if len(left) != 1 or len(right) > 16:
            raise ValueError("a block is too large")
        return original_measure_block(left, right)

    monkeypatch.setattr(overlay, "PAIRS_PER_BLOCK", 16)
    monkeypatch.setattr(overlay, "_measure_block", measure_small_block)
    cells = [
        [[make_square(x / 16, y / 16, 1 / 16)]] for x, y in product(range(17), repeat=2)
    ]
    dfs = make_geometry_df(
        spark, [[[make_square(0.0, 0.0, 1.0)]]], "i"
    ), make_geometry_df(spark, cells, "j")
    actual = intersect_geometries(
        dfs[0].crossJoin(dfs[1]).select("i", "j"), *dfs
    ).collect()
    assert [row.common_sqm / row.right_sqm for row in actual] == pytest.approx(
        [1] * 16 * 16
    )


def test_grid_shares_match_polygon_clipping(spark):
    geometries = make_random_shapes(random.Random(4), 12, [0.0002, 0.008, 0.02])
    expected = {}
    for i, shape in enumerate(geometries):
        cells = (
            planar.project_equal_area(np.concatenate([polygon[0] for polygon in shape]))
            // 1000
        )
        ranges = (
            range(int(low), int(high) + 1)
            for low, high in zip(cells.min(axis=0), cells.max(axis=0))
        )
        areas = {
            (x, y): planar.area_within(
                shape, make_square(1000 * x, 1000 * y, 1000)[:-1]
            )
            for x, y in product(*ranges)
        }
        expected |= {
            (i, *cell): area / sum(areas.values())
            for cell, area in areas.items()
            if area > 1e-4
        }
    actual = compute_grid_shares(make_geometry_df(spark, geometries), ["id"], 1000)
    assert {row[:3]: row.share for row in actual.collect()} == pytest.approx(
        expected, abs=1e-8
    )


def test_sliver_polygon_grid_shares_sum_to_one(spark):
    sliver = [[[[106.0, 10.0], [106.05, 10.05], [106.05, 10.05 + 1e-13]]]]
    assert sum(
        row.share
        for row in compute_grid_shares(
            make_geometry_df(spark, [sliver]), ["id"], 1000
        ).collect()
    ) == pytest.approx(1)


def test_survey_overlay_matches_monte_carlo_estimate(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    national = dict(shapes.load_national_shapes(tables).collect())
    records = tables.read("survey_wards").filter("size(geometry) > 0")
    survey = dict(
        records.select("fid", from_utm(32648).of_geometry("geometry")).collect()
    )
    defects = run_reference_sql("geometry_validation", sample_dir).to_pylist()
    self_intersecting_ids = {
        row["gid_3"] for row in defects if row["defect"] == "self_crossing"
    }
    actual = shapes.survey_overlay(spark, sample_dir).collect()
    assert len({row.fid for row in actual}) > 0.95 * len(survey)
    for fid, shape in list(survey.items())[::8]:
        vertices = np.concatenate([polygon[0] for polygon in shape])
        points = np.random.default_rng(fid).uniform(
            vertices.min(axis=0), vertices.max(axis=0), (8_000, 2)
        )
        points = points[planar.contains(shape, points)]
        for row in actual:
            if row.fid == fid and row.gid_3 not in self_intersecting_ids:
                assert row.survey_share == pytest.approx(
                    planar.contains(national[row.gid_3], points).mean(), abs=0.03
                )


def make_random_points(rng, n):
    """Generate points clustered in a city, across the antimeridian and around a pole, plus scattered outliers."""
    clusters = [(106.7, 10.8, 0.05), (180, -16, 0.05), (0, 89.98, 0.02), (0, 0, 80)]
    points = []
    for lon, lat, spread in rng.choices(clusters, k=n):
        lon += rng.uniform(-1, 1) * (180 if lat > 89 else spread)
        points.append(((lon + 180) % 360 - 180, lat + rng.uniform(-spread, spread)))
    return points


def test_distance_join_finds_every_pair(spark):
    rng = random.Random(5)
    origins = make_random_points(rng, 150)
    sites = make_random_points(rng, 150)
    actual = proximity.within_distance(
        spark.createDataFrame(origins, ["lon", "lat"]),
        spark.createDataFrame(sites, ["site_lon", "site_lat"]),
        2_000,
    )
    expected = [
        (*a, *b)
        for a, b in product(origins, sites)
        if planar.great_circle_m(a, b) <= 2_000
    ]
    assert sorted(row[:4] for row in actual.collect()) == sorted(expected)


@pytest.mark.parametrize("n_sites", [1, 120])
def test_finds_nearest_site_at_any_distance(spark, n_sites):
    rng = random.Random(6)
    origins = make_random_points(rng, 150)
    sites = make_random_points(rng, n_sites)
    origins.append((sites[0][0] - 180, -sites[0][1]))
    actual = proximity.join_nearest_site(
        spark.createDataFrame(origins, ["lon", "lat"]),
        spark.createDataFrame(sites, ["site_lon", "site_lat"]),
    )
    expected = {
        origin: min(planar.great_circle_m(origin, site) for site in sites)
        for origin in origins
    }
    assert {
        (row.lon, row.lat): row.distance_m for row in actual.collect()
    } == pytest.approx(expected, rel=1e-7)


def test_survey_wards_with_null_names_are_matched_by_geometry(
    spark, sample_dir, tmp_path
):
    table_names = ("national_districts", "national_wards", "survey_wards", "name_rules")
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }
    for record in tables["survey_wards"]:
        record["com_name"] = None
    proposed = audits.pair_survey_by_shape(
        spark, country.write_tables(tmp_path, tables)
    ).select("ward_id", "fid")
    name_matches = run_reference_sql(
        "ward_boundaries_with_fallback", sample_dir
    ).to_pylist()
    expected = {
        (ward["ward_id"], ward["fid"])
        for ward in name_matches
        if ward["source"] == "survey"
    }
    proposed, expected_fid_by_ward = set(proposed.collect()), dict(expected)
    assert len(expected & proposed) >= 0.9 * len(expected)
    assert sum(
        expected_fid_by_ward.get(ward, fid) != fid for ward, fid in proposed
    ) <= 0.03 * len(proposed)


def test_ward_overlaps_reports_shifted_ward_but_not_neighbours_or_enclaves(
    spark, tmp_path
):
    enclave = make_star(106.1, 10.1, 0.05, 40, random.Random(8))
    wards = {
        "host": [[make_square(106, 10, 0.25), enclave]],
        "enclave": [[enclave]],
        "east": [[make_square(106.25, 10, 0.25)]],
        "shifted": [[make_square(106.4375, 10, 0.25, clockwise=True)]],
        "blank": None,
    }
    rows = [{"gid_3": name, "geometry": shape} for name, shape in wards.items()]
    actual = audits.ward_overlaps(
        spark, country.write_tables(tmp_path, {"national_wards": rows})
    )
    assert actual.drop("common_sqm").collect() == [
        ("east", "shifted", pytest.approx(0.25))
    ]


def test_ward_overlaps_detects_wards_in_both_lobes_of_bow_tie_polygon(spark, tmp_path):
    wards = {
        "bow": [[[[106.0, 10.0], [106.3, 10.2], [106.3, 9.9], [106.0, 10.1]]]],
        "in large": [[make_square(106.28, 10.05, 0.002)]],
        "in small": [[make_square(106.01, 10.05, 0.002)]],
    }
    rows = [{"gid_3": name, "geometry": shape} for name, shape in wards.items()]
    actual = audits.ward_overlaps(
        spark, country.write_tables(tmp_path, {"national_wards": rows})
    )
    assert {row.gid_b: row.smaller_share for row in actual.collect()} == pytest.approx(
        {"in large": 1, "in small": 1}
    )


def test_outlier_vertex_adds_only_grid_cells_along_its_edges(spark):
    ring = make_star(106.5, 10.5, 0.02, 40, random.Random(9))
    ring[21] = [0.0, 0.0]
    shares = compute_grid_shares(
        make_geometry_df(spark, [[[ring]]]), ["id"], 1000
    ).collect()
    assert sum(row.share for row in shares) == pytest.approx(1)
    assert 10_000 < len(shares) < 20_000


def test_dense_cluster_yields_few_candidates_and_spreads_pairs_across_partitions(spark):
    rng = np.random.default_rng(10)
    origins, sites = (
        rng.uniform([106.7, 10.8], [106.702, 10.802], (n, 2)).tolist()
        for n in (60, 3_000)
    )
    dfs = spark.createDataFrame(origins, ["lon", "lat"]), spark.createDataFrame(
        sites, ["site_lon", "site_lat"]
    )
    assert proximity.find_nearest_candidates(*dfs).count() < 60 * 100
    assert (
        proximity.within_distance(*dfs, 2_000)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )
    actual = {
        row[:2]: row.distance_m for row in proximity.join_nearest_site(*dfs).collect()
    }
    for origin in origins[:8]:
        assert actual[tuple(origin)] == pytest.approx(
            min(planar.great_circle_m(origin, site) for site in sites)
        )


def test_new_store_sites_cover_all_unserved_population(spark, sample_dir):
    sites = sorted(
        stores.new_store_sites(spark, sample_dir).collect(), key=lambda row: row.site_no
    )
    unserved_totals = [
        ward["total"]
        for ward in run_reference_sql("nearest_store", sample_dir).to_pylist()
        if ward["distance_m"] > 2_000
    ]
    assert sum(row.gain for row in sites) == sum(filter(None, unserved_totals))
    assert sum(row.n_wards for row in sites) == len(list(filter(None, unserved_totals)))
    assert sites == sorted(sites, key=lambda row: (-row.gain, row.ward_id)) and sites[
        -1
    ].site_no == len(sites)
