"""Tests for the physical plan properties that jobs rely on to run at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from geocensus.functions.geometry import GEOMETRY_TYPE, area_sqm
from geocensus.levels import WARD
from geocensus.operators import grouping, linkage
from geocensus.operators.cleaning import with_normalized_keys
from geocensus.operators.grouping import broadcast_if_small, null_safe_join, salted_join
from geocensus.operators.spatial_join import bbox_overlap_join
from geocensus.plans import atlas, files, markets, matching, shapes
from geocensus.plans.boundaries import build_deduplicated_units, build_units_with_area
from geocensus.plans.publish import WARD_POPULATION
from geocensus.sources.tables import Tables

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    columns = set()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            columns |= set(node.schema().fieldNames())
    return columns


@pytest.fixture
def eager_skew_splitting(settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )


def test_ward_population_runs_in_jvm_without_shuffling_geometry(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    df = WARD_POPULATION.rows(
        tables, build_deduplicated_units(tables, WARD, area_sqm=area_sqm)
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Broadcast|SinglePartition",
        get_executed_plan(df),
    )
    assert "area_sqm" in get_shuffled_columns(
        df
    ) and "geometry" not in get_shuffled_columns(df)


def test_ward_population_joins_precomputed_units_with_area(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    plan = get_executed_plan(
        WARD_POPULATION.rows(tables, build_units_with_area(tables, WARD))
    )
    assert not re.search("gid_3|com_name|geometry|RoundRobin", plan)


def test_matching_prunes_geometry_and_count_columns(spark, awkward_dir):
    assert not re.search(
        "geometry|urban", get_executed_plan(matching.match_wards(spark, awkward_dir))
    )


def test_densest_wards_applies_window_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(atlas.densest_wards(spark, awkward_dir)),
    )


def test_ward_and_chain_store_counts_share_one_shuffle(spark, awkward_dir):
    plan = get_executed_plan(markets.store_cannibalisation(spark, awkward_dir))
    above_shuffle = plan[plan.index("Window") :].partition("Exchange")[0]
    assert above_shuffle.count("Window [") == 2


def test_bbox_join_shuffles_each_side_once_and_handles_null_or_duplicate_ids(spark):
    small, huge = (
        [[[[106.0, 10.0], [106.0 + size, 10.0 + size]]]] for size in (0.01, 3.0)
    )
    rows = [("a", small), ("a", small), (None, huge), ("b", None), ("c", [[[]]])]
    left, right = (
        spark.createDataFrame(rows, f"{name} string, geometry {GEOMETRY_TYPE}")
        for name in "ij"
    )
    pairs = bbox_overlap_join(left, "i", right, "j")
    assert get_executed_plan(pairs).count("Exchange hashpartitioning") == 2
    assert Counter(map(tuple, pairs.collect())) == {
        ("a", "a"): 4,
        ("a", None): 2,
        (None, "a"): 2,
        (None, None): 1,
    }


@pytest.mark.parametrize("max_keys, is_broadcast", [(3, True), (2, False)])
def test_salted_join_broadcasts_hot_keys_only_within_limit(
    spark, monkeypatch, max_keys, is_broadcast
):
    monkeypatch.setattr(grouping, "BROADCAST_KEYS", max_keys)
    left, right = (
        spark.range(30).selectExpr(f"id AS {name}", "id % 3 AS k") for name in "ij"
    )
    pairs = salted_join(left, right, ["k"], rows_per_salt=4, is_stored=True).select(
        "i", "j"
    )
    assert ("Broadcast" in get_executed_plan(pairs)) == is_broadcast
    assert sorted(pairs.collect()) == [
        (i, j) for i in range(30) for j in range(i % 3, 30, 3)
    ]


def test_expensive_expressions_are_evaluated_once(spark, awkward_dir):
    plan = get_executed_plan(files.scan_geojson(spark, awkward_dir))
    # One parse each for the file, GeometryCollection members, plain geometry coordinates and member coordinates.
    parse_counts = {
        "StructField(documents": 1,
        "ArrayType(StructType": 1,
        "ArrayType(ArrayType": 2,
    }
    assert {
        schema: plan.count(f"from_json({schema}") for schema in parse_counts
    } == parse_counts
    assert plan.count("from_json(") == sum(parse_counts.values())
    assert (
        get_executed_plan(shapes.ward_centroids(spark, awkward_dir)).count("ATANH(")
        == 1
    )


@pytest.mark.parametrize(
    "n_rows, width, is_broadcast", [(10, 5, True), (11, 5, False), (10, 500, False)]
)
def test_broadcast_if_small_respects_row_and_size_limits(
    spark, n_rows, width, is_broadcast
):
    lookup_df = broadcast_if_small(
        spark.range(n_rows).selectExpr("id", f"repeat('x', {width}) AS text"), 10, 1_000
    )
    assert (
        "Broadcast" in get_executed_plan(spark.range(99).join(lookup_df, "id"))
    ) == is_broadcast


@pytest.mark.usefixtures("eager_skew_splitting")
def test_skewed_key_is_split_when_joining_back_aggregate(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id), 1) AS k"
    )
    joined = null_safe_join(df, df.groupBy("k").count(), ["k"], "left")
    assert len(joined.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined)


@pytest.mark.usefixtures("eager_skew_splitting")
def test_name_skewed_on_both_sides_is_split_without_row_explosion(spark):
    keyed_df = with_normalized_keys(
        spark.range(0, 90_000, numPartitions=8).selectExpr(
            "id",
            *(
                f"nullif(string(if(id % 3 = 0, 0, id)), '1') AS {name}"
                for name in WARD.spelling
            ),
        ),
        WARD.spelling,
    )
    matched = linkage.find_best_match(
        keyed_df, keyed_df.withColumnRenamed("id", "ward_id"), WARD, ["id"]
    )
    candidate_counts = matched.groupBy("n_candidates").count()
    assert dict(candidate_counts.collect()) == {30_000: 30_000, 1: 59_999, 0: 1}
    assert "skew=true" in get_executed_plan(candidate_counts)
