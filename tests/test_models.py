"""Tests for models and approximate aggregates: held-out accuracy, label leakage and determinism."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geocensus.functions.geometry import bounds
from geocensus.functions.names import fold
from geocensus.operators.clustering import k_means
from geocensus.plans.atlas import build_atlas, density_quantiles
from geocensus.plans.census import SIZE_GROUPS
from geocensus.plans.estimates import estimate_population, estimate_totals
from geocensus.plans.matcher import learned_matcher, score_pairs
from geocensus.plans.naming import name_profile
from geocensus.plans.segments import household_segments
from geocensus.sources.tables import Tables
from geocensus.storage import materialize
from tests import country
from tests.comparing import run_reference_sql


def test_matcher_is_accurate_and_its_saved_model_scores_new_pairs(
    spark, sample_dir, tmp_path
):
    scored = learned_matcher(spark, sample_dir, str(tmp_path)).collect()
    assert (
        len(scored) == pq.read_metadata(f"{sample_dir}/reviewed_pairs.parquet").num_rows
    )
    labelled = [row for row in scored if row.same_place is not None]
    positive_scores = np.array([row.score for row in labelled if row.same_place])
    negative_scores = np.array([row.score for row in labelled if not row.same_place])
    assert np.mean([row.predicted == row.same_place for row in labelled]) >= 0.95
    assert np.mean(positive_scores[:, None] > negative_scores) >= 0.95

    tables = Tables(spark, sample_dir)
    unlabelled_df = tables.read("reviewed_pairs").filter("same_place IS NULL")
    rescored_df = score_pairs(unlabelled_df, tables, str(tmp_path / "matcher_model"))
    predictions = dict(rescored_df.select("pair_id", "predicted").collect())
    assert (
        np.mean(
            [
                predictions[row.pair_id] == row.predicted
                for row in scored
                if row.same_place is None
            ]
        )
        >= 0.95
    )


def test_pair_label_does_not_leak_into_its_own_score(spark, awkward_dir, tmp_path):
    tables = country.make_edge_case_tables()
    pair = next(pair for pair in tables["reviewed_pairs"] if pair["same_place"])
    pair["same_place"] = False
    before, after = (
        dict(learned_matcher(spark, data_dir).select("pair_id", "score").collect())
        for data_dir in (awkward_dir, country.write_tables(tmp_path, tables))
    )
    assert all(0 <= score <= 1 for score in before.values())
    assert before != after and before[pair["pair_id"]] == after[pair["pair_id"]]


def test_estimates_beat_constant_baseline_without_target_leakage(spark, sample_dir):
    wards_df = materialize(build_atlas(Tables(spark, sample_dir), box=bounds))
    estimates = sorted(estimate_totals(wards_df).collect())
    assert len(estimates) == wards_df.count() and all(
        0 <= row.estimate < math.inf for row in estimates
    )
    actual, predicted = np.log1p(
        [(row.total, row.estimate) for row in estimates if row.total is not None]
    ).T
    assert (
        np.abs(actual - predicted).mean()
        <= 0.7 * np.abs(actual - np.median(actual)).mean()
    )

    target_ward = next(row for row in estimates if row.total)
    perturbed_df = wards_df.withColumn(
        "total", F.expr(f"if(ward_id = '{target_ward.ward_id}', 1000 * total, total)")
    )
    perturbed_estimates = dict(
        estimate_totals(perturbed_df.repartition(5))
        .select("ward_id", "estimate")
        .collect()
    )
    assert perturbed_estimates[target_ward.ward_id] == target_ward.estimate
    assert perturbed_estimates != {row.ward_id: row.estimate for row in estimates}


def test_every_edge_case_ward_gets_an_estimate(spark, awkward_dir):
    estimates = estimate_population(spark, awkward_dir).collect()
    assert len(estimates) == run_reference_sql("ward_atlas", awkward_dir).num_rows
    assert all(0 <= row.estimate < math.inf for row in estimates)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_segments_are_deterministic_and_close_to_best_random_restart(
    spark, request, settings, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    rows = sorted(household_segments(spark, data_dir, str(tmp_path)).collect())
    wards = run_reference_sql("household_sizes", data_dir).to_pylist()
    sizes = {
        (ward["file"], ward["row_no"]): [ward[name] for name in SIZE_GROUPS]
        for ward in wards
    }
    assert [row[:2] for row in rows] == sorted(
        key for key, counts in sizes.items() if min(counts) >= 0 < sum(counts)
    )
    proportions = np.array([np.divide(sizes[row[:2]], row.households) for row in rows])
    segments = np.array([row.segment - 1 for row in rows])

    def compute_centroids(labels):
        return np.array(
            [proportions[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_distances(centroids):
        return np.linalg.norm(proportions[:, None] - centroids, axis=2)

    assigned_distances = np.linalg.norm(
        proportions - compute_centroids(segments)[segments], axis=1
    )
    np.testing.assert_allclose(
        [row.distance for row in rows], assigned_distances, atol=1e-12
    )
    centroids_df = spark.read.parquet(str(tmp_path / "household_segment_centres"))
    np.testing.assert_allclose(
        centroids_df.orderBy("segment").drop("segment").collect(),
        compute_centroids(segments),
    )
    assert (
        len(compute_centroids(segments)) == 4
        and (np.diff(compute_centroids(segments)[:, -1]) >= 0).all()
    )
    assert (
        assigned_distances - compute_distances(compute_centroids(segments)).min(axis=1)
    ).max() <= 0.005
    for seed in range(30):
        centroids = np.random.default_rng(seed).choice(proportions, 4, replace=False)
        for _ in range(30):
            centroids = compute_centroids(compute_distances(centroids).argmin(axis=1))
        assert (
            assigned_distances @ assigned_distances
            <= 1.1 * (compute_distances(centroids).min(axis=1) ** 2).sum()
        )

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted(household_segments(spark, data_dir).collect()) == rows


@pytest.mark.parametrize("values", [[0.3], [0.1, 0.9], [0.0, 1e-4, 2e-4, 1.0]])
def test_k_means_with_at_most_k_distinct_points_gives_one_cluster_per_point(
    spark, values
):
    points_df = spark.createDataFrame(
        [(value, 1 / 3) for value in values * 3], ["x", "y"]
    )
    assert sorted(k_means(points_df, ["x", "y"], 4, tolerance=1e-3)[1][:, 0]) == values


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_quantiles_are_within_rank_error_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    densities_df = build_atlas(Tables(spark, data_dir)).filter("density IS NOT NULL")
    for city, density in densities_df.select("city", "density").collect():
        groups["city", city].append(density)
        groups["country", None].append(density)
    quantiles = density_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 6 * len(groups)
    for level, city, percent, n_wards, density in quantiles:
        ordered = sorted(groups[level, city])
        assert n_wards == len(ordered)
        assert (
            density
            in ordered[
                max((percent - 1) * n_wards // 100 - 1, 0) : math.ceil(
                    (percent + 1) * n_wards / 100
                )
            ]
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_name_profile_is_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profile = name_profile(spark, data_dir).collect()
    assert len(profile) == 8
    for source, field, n_rows, n_null, *estimates in profile:
        raw_names, keys = zip(
            *Tables(spark, data_dir)
            .read(source, field)
            .select(field, fold(field))
            .collect()
        )
        assert (n_rows, n_null) == (len(raw_names), raw_names.count(None))
        assert estimates == pytest.approx(
            [len(set(values) - {None}) for values in (raw_names, keys)], rel=0.03
        )
