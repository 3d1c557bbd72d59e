"""Tests that long-running iterative algorithms match their sequential versions and keep plan size estimates bounded."""

import random

import pytest

from geocensus import storage
from geocensus.operators import coverage, graphs, pairing
from tests.test_operators import edit_distance, words


@pytest.fixture
def estimates(monkeypatch, settings):
    """Record the number of digits in the optimizer's size estimate for each DataFrame that a loop materializes."""
    settings(
        {"spark.sql.shuffle.partitions": "2", "spark.sql.codegen.wholeStage": "false"}
    )
    digit_counts, original_store = [], storage.store

    def store_spy(df):
        digit_counts.append(
            len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        )
        return original_store(df)

    for module in (storage, coverage, graphs, pairing):
        monkeypatch.setattr(module, "store", store_spy)
    return digit_counts


def assert_estimates_bounded(estimates: list[int]) -> None:
    assert max(estimates[len(estimates) // 2 :]) <= max(
        estimates[: len(estimates) // 2]
    )


def select_sites_with_rising_weights(spark, n_sites: int, links_in_memory: int) -> None:
    """Check site selection on a chain where each site covers itself and the next.

    Weights increase along the chain, so each selection depends on the previous one.
    """
    rows = [
        (site, target, 1 + target, 1)
        for site in range(n_sites)
        for target in (site, site + 1)
    ]
    links_df = spark.createDataFrame(rows, ["site", "target", "weight", "n_served"])
    selected_df = coverage.select_sites(links_df, links_in_memory)
    assert sorted(selected_df.collect()) == [
        (site, 2 * site + 3, 2) for site in range(0, n_sites, 2)
    ]


def test_site_selection_estimates_stay_bounded_over_thirty_iterations(spark, estimates):
    select_sites_with_rising_weights(spark, 59, links_in_memory=2)
    assert len(estimates) == 2 * 30
    assert_estimates_bounded(estimates)


def test_site_selection_resolves_many_dependent_sites_per_iteration(spark, estimates):
    select_sites_with_rising_weights(spark, 2_999, links_in_memory=2_000)
    assert len(estimates) <= 2 * 4


def assert_paired_in_order(
    spark, names: list[str], unit_names: list[str], names_per_pass: int
) -> None:
    expected, matched = [], set()
    for distance, name, unit_id in sorted(
        (edit_distance(a, b), a, i) for a in names for i, b in enumerate(unit_names)
    ):
        if not matched & {name, unit_id}:
            matched |= {name, unit_id}
            expected.append((0, name, unit_id, distance))
    pairs_df = pairing.pair_closest_first(
        spark.createDataFrame([(0, name) for name in names], ["g", "name"]),
        spark.createDataFrame(
            [(0, *unit) for unit in enumerate(unit_names)],
            ["g", "unit_id", "unit_name"],
        ),
        ["g"],
        names_per_pass,
    )
    assert sorted(pairs_df.collect()) == sorted(expected)


def test_pairing_estimates_stay_bounded_over_thirty_passes_of_tied_names(
    spark, estimates
):
    assert_paired_in_order(
        spark, [f"{i:03}" for i in range(31)], ["abc"] * 31, names_per_pass=1
    )
    assert len(estimates) >= 2 * 30
    assert_estimates_bounded(estimates[6:])


def test_pairing_varied_names_converges_in_few_iterations(spark, estimates):
    rng = random.Random(1)
    assert_paired_in_order(
        spark,
        *(words(rng, 150, [7, 8, 9], "abcdef") for _ in range(2)),
        names_per_pass=5,
    )
    assert len(estimates) < 40


def test_connected_components_estimates_stay_bounded_on_path_graph(spark, estimates):
    edges_df = spark.range(400).selectExpr(
        "xxhash64(id) AS id_a", "xxhash64(id + 1) AS id_b"
    )
    assert (
        graphs.connected_components(edges_df, edges_in_memory=4)
        .select("label")
        .distinct()
        .count()
        == 1
    )
    assert len(estimates) > 6
    assert_estimates_bounded(estimates)
