"""Tests for sales territories and trade areas, checked against brute-force results."""

import json
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from geocensus.operators import convex, proximity, trade_areas
from geocensus.operators.territories import divide_into_territories
from geocensus.operators.trade_areas import with_voronoi_cells
from geocensus.plans import markets
from geocensus.plans.atlas import build_atlas
from geocensus.plans.boundaries import as_is
from geocensus.sources.tables import Tables
from geocensus.storage import materialize
from tests import planar
from tests.comparing import run_reference_sql


def find_connected_components(nodes, edges) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if (
            a in component_by_node
            and b in component_by_node
            and component_by_node[a] is not component_by_node[b]
        ):
            small, large = sorted((component_by_node[a], component_by_node[b]), key=len)
            large |= small
            component_by_node.update(dict.fromkeys(small, large))
    return list(
        {id(members): members for members in component_by_node.values()}.values()
    )


def assert_valid_territories(rows, weights: dict, edges: list, min_weight: int) -> None:
    """Assert that territories are connected, meet the minimum weight, and number at least 80% of the upper bound."""
    assert sorted(row[0] for row in rows) == sorted(weights)
    members = defaultdict(set)
    components = find_connected_components(weights, edges)
    for node, *territory in rows:
        members[tuple(territory[:3])].add(node)
    for territory, nodes in members.items():
        assert territory == (min(nodes), len(nodes), sum(map(weights.get, nodes)))
        assert len(find_connected_components(nodes, edges)) == 1 and (
            territory[2] >= min_weight or nodes in components
        )
    upper_bound = sum(
        sum(min(weights[node], min_weight) for node in component) // min_weight
        for component in components
    )
    assert sum(weight >= min_weight for *_, weight in members) >= math.floor(
        0.8 * upper_bound
    )


def test_territories_span_partitions_and_are_independent_of_row_order(spark):
    rng = random.Random(1)
    weights = {node: rng.choice([0, 5, 10, 20, 30, 45, 70, 150]) for node in range(400)}
    edges = [
        (node, node + step)
        for node in weights
        for step in (1, 20)
        if step == 20 or node % 20 < 19
    ]
    # Add a long path that just meets the minimum weight, two underweight components, and a zero-weight star graph.
    weights |= (
        dict.fromkeys(range(1000, 1100), 1)
        | {2000: 99, 3000: 0, 3001: 7}
        | dict.fromkeys(range(4000, 4150), 0)
    )
    edges += [(node, node + 1) for node in [*range(1000, 1099), 3000]] + [
        (4000, node) for node in range(4001, 4150)
    ]
    nodes = [(node, weight, node) for node, weight in weights.items()]
    results = []
    for _ in range(2):
        dfs = map(
            spark.createDataFrame,
            (nodes, edges),
            (["node", "weight", "place"], ["id_a", "id_b"]),
        )
        results.append(
            sorted(
                divide_into_territories(
                    *dfs, least_weight=100, nodes_per_slice=80
                ).collect()
            )
        )
        rng.shuffle(nodes)
        rng.shuffle(edges)
    assert results[0] == results[1]
    assert_valid_territories(results[0], weights, edges, 100)


def test_sales_territories_are_valid_on_sample_data(spark, sample_dir):
    rows = markets.sales_territories(spark, sample_dir).collect()
    totals = {
        ward["ward_id"]: ward["total"] or 0
        for ward in run_reference_sql("ward_atlas", sample_dir).to_pylist()
    }
    edges = [
        (pair["gid_a"], pair["gid_b"])
        for pair in run_reference_sql("ward_adjacency", sample_dir).to_pylist()
    ]
    assert_valid_territories(rows, totals, edges, 50_000)
    assert all(row.undersized == (row.territory_total < 50_000) for row in rows)


def to_cartesian(positions) -> np.ndarray:
    lon, lat = np.radians(positions).T
    return 6_371_008.8 * np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def test_voronoi_vertices_are_at_radius_or_equidistant_to_another_site(
    spark, monkeypatch
):
    monkeypatch.setattr(proximity, "SITES_PER_CUBE", 40)
    rng = np.random.default_rng(0)
    dense_cluster, sparse_cluster = (
        rng.normal([106.7, 10.8], spread, (150, 2)) for spread in (0.002, 0.03)
    )
    remote_sites = [
        [5.0, 84.0],
        [5.1, 84.0],
        [-60.0, -30.0],
        [-60.0, -30.0 + 1e-12],
        [1.0, 1.0],
    ]
    sites = dense_cluster.tolist() + sparse_cluster.tolist() + remote_sites
    cells = with_voronoi_cells(
        spark.createDataFrame(sites, ["site_lon", "site_lat"]), 2_000
    ).collect()
    assert sorted([lon, lat] for lon, lat, _ in cells) == sorted(sites)
    for lon, lat, ((ring,),) in cells:
        boundary_points = np.concatenate([ring, (np.array(ring[1:]) + ring[:-1]) / 2])
        distances = np.linalg.norm(
            to_cartesian(boundary_points)[:, None] - to_cartesian(sites), axis=2
        )
        site_index = sites.index([lon, lat])
        expected_distances = np.minimum(
            np.delete(distances, site_index, axis=1).min(axis=1), 2_000
        )
        assert (
            np.abs(distances[:, site_index] - expected_distances).max() < 1
            and planar.signed_area(ring) > 0
        )
    near_duplicate_areas = [
        planar.signed_area(planar.project_equal_area(cell.geometry[0][0]))
        for cell in cells
        if cell.site_lon == -60
    ]
    assert near_duplicate_areas == pytest.approx([math.pi * 2_000**2 / 2] * 2, rel=0.01)


def test_cluster_boundary_sites_are_not_joined_to_interior_sites(spark, monkeypatch):
    candidate_counts = []
    within_distance = proximity.within_distance

    def spy_within_distance(origins, sites, reach_m):
        candidate_counts.append(sites.count())
        return within_distance(origins, sites, reach_m)

    monkeypatch.setattr(proximity, "within_distance", spy_within_distance)
    grid_df = spark.range(40 * 40).selectExpr(
        "1e-4 * (id % 40) AS site_lon", "1e-4 * (id DIV 40) AS site_lat"
    )
    areas = sorted(
        planar.signed_area(cell.geometry[0][0])
        for cell in with_voronoi_cells(grid_df, 300).collect()
    )
    assert (
        candidate_counts[0] == len(areas) == 40 * 40 and candidate_counts[-1] == 4 * 39
    )
    assert areas[: 38 * 38] == pytest.approx([1e-8] * 38 * 38, rel=1e-4)


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_cells_are_clipped_in_bulk_regardless_of_batch_boundaries(
    spark, monkeypatch, batch_rows
):
    grid_df = spark.range(36).selectExpr(
        "1e-3 * (id % 6) AS site_lon", "1e-3 * (id DIV 6) AS site_lat"
    )
    sites_df = grid_df.selectExpr("*", "cast(NULL AS array<double>) AS corners")
    table = convex.interleave_with_neighbours(
        sites_df, convex.find_nearby_pairs(sites_df, sites_df, 400)
    ).toArrow()
    monkeypatch.delattr(convex, "cut_by_rivals")
    cells = pa.Table.from_batches(
        trade_areas._clip_voronoi_cells(1_000, 400, table.to_batches(batch_rows))
    ).to_pylist()
    areas = [
        planar.signed_area(cell["geometry"][0][0])
        for cell in cells
        if cell["corners"] is None
    ]
    assert areas == pytest.approx([1e-6] * 16, rel=1e-4)
    assert len(cells) == 36 and sum(cell["geometry"] is None for cell in cells) == 20


def brute_force_voronoi_area(
    site: np.ndarray, sites: np.ndarray, radius_m: float
) -> float:
    """Return a cell's planar area in square metres by clipping a polygonal disc against every other site's bisector."""
    vertices = (radius_m * np.exp(2j * np.pi * np.arange(720) / 720)).tolist()
    for offset in sorted(sites[sites != site] - site, key=abs):
        signed_distances = (np.array(vertices) / offset).real - 0.5
        if signed_distances.max() > 0:
            edges, vertices = (
                zip(
                    vertices,
                    vertices[1:] + vertices[:1],
                    signed_distances,
                    np.roll(signed_distances, -1),
                ),
                [],
            )
            for a, b, dist_a, dist_b in edges:
                vertices += [a] if dist_a <= 0 else []
                vertices += (
                    [a + (b - a) * dist_a / (dist_a - dist_b)]
                    if dist_a * dist_b < 0
                    else []
                )
    return planar.signed_area(
        [[vertex.real, vertex.imag] for vertex in vertices + vertices[:1]]
    )


def test_collinear_and_cocircular_sites_produce_few_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(proximity, "SITES_PER_CUBE", 50)
    monkeypatch.setattr(convex, "BUNDLE_SIZE", 3)
    pair_counts = []
    possible_overlaps = convex.possible_overlaps

    def spy_possible_overlaps(polygons, reach_m):
        pairs_df = materialize(possible_overlaps(polygons, reach_m))
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(convex, "possible_overlaps", spy_possible_overlaps)
    crossing_lines = [
        20 + 300j + (0.4 - 0.3j) * np.arange(250),
        30 + 200j + (0.25 + 0.35j) * np.arange(250),
    ]
    circle = 6_180 + 150j + 40 * np.exp(np.arange(150) * np.pi / 75j)
    sites = np.concatenate([*crossing_lines, circle, [60 + 120j]])
    metres_per_degree = math.radians(6_371_008.8)
    positions = [
        (site.real / metres_per_degree, site.imag / metres_per_degree)
        for site in sites.tolist()
    ]
    cells = with_voronoi_cells(
        spark.createDataFrame(positions, ["site_lon", "site_lat"]), 300
    ).collect()
    areas = {
        (lon, lat): planar.signed_area(ring) * metres_per_degree**2
        for lon, lat, ((ring,),) in cells
    }
    expected = [brute_force_voronoi_area(site, sites, 300) for site in sites]
    assert [areas[position] for position in positions] == pytest.approx(
        expected, rel=0.002
    )
    assert len(cells) == len(sites) and max(pair_counts) < 50 * len(sites)


def test_trade_area_population_matches_monte_carlo_estimate(
    spark, sample_dir, tmp_path
):
    rows = {
        row.store_id: row
        for row in markets.store_trade_areas(spark, sample_dir, str(tmp_path)).collect()
    }
    parts = (
        json.loads(part.read_bytes())
        for part in (tmp_path / "trade_areas").glob("*.geojson")
    )
    geometries = {
        feature["properties"]["store_id"]: feature["geometry"]
        for part in parts
        for feature in part["features"]
    }
    stores_by_location = defaultdict(list)
    for store in (
        store
        for store in run_reference_sql("current_stores", sample_dir).to_pylist()
        if store["active"]
    ):
        stores_by_location[store["lon"], store["lat"]].append(store["store_id"])
    colocated_counts = {
        store: len(store_ids)
        for store_ids in stores_by_location.values()
        for store in store_ids
    }
    assert {store: row.n_sharing for store, row in rows.items()} == colocated_counts
    assert geometries.keys() == rows.keys()

    young_by_ward = {
        ward["ward_id"]: ward["young"] or 0
        for ward in run_reference_sql("ward_young_estimate", sample_dir).to_pylist()
    }
    rng = np.random.default_rng(0)
    expected = np.zeros((len(stores_by_location), 2))
    sites = to_cartesian(list(stores_by_location))
    for ward in (
        build_atlas(Tables(spark, sample_dir), geometry=as_is)
        .filter("total > 0 AND size(geometry) > 0")
        .collect()
    ):
        vertices = np.concatenate(
            [ring for polygon in ward.geometry for ring in polygon]
        )
        points = rng.uniform(vertices.min(axis=0), vertices.max(axis=0), (600, 2))
        samples = to_cartesian(points[planar.contains(ward.geometry, points)])
        nearest = (samples @ sites.T).argmax(axis=1)
        nearest_in_radius = nearest[
            np.linalg.norm(samples - sites[nearest], axis=1) <= 2_000
        ]
        np.add.at(
            expected,
            nearest_in_radius,
            np.array([ward.total, young_by_ward[ward.ward_id]]) / max(len(samples), 1),
        )
    actual = np.array(
        [
            [len(store_ids) * value for value in rows[store_ids[0]][-2:]]
            for store_ids in stores_by_location.values()
        ]
    )
    assert actual.sum(axis=0) == pytest.approx(expected.sum(axis=0), rel=0.005)
    assert np.abs(actual - expected).sum() < 0.06 * expected.sum()
