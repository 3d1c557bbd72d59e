"""Tests for boundary changes between two synthetic ward map editions, with hand-computed expected values."""

import pytest

from geocensus.plans import editions
from tests import country
from tests.comparing import run_reference_sql


def strip(west: float, east: float) -> list:
    """Build a rectangular ward between two longitude offsets (in 0.01 degrees), with area proportional to width."""
    return [
        [
            [
                [106 + west / 100, 10],
                [106 + east / 100, 10],
                [106 + east / 100, 10.01],
                [106 + west / 100, 10.01],
            ]
        ]
    ]


def make_bow_tie(west: float, east: float) -> list:
    ((ring,),) = strip(west, east)
    return [[[ring[0], ring[2], ring[1], ring[3]]]]


def tables(directory, old_wards: dict, new_wards: list, **extra_tables) -> str:
    national_rows = [
        {"gid_3": ward_id, "gid_2": "D", "name_3": name, "geometry": shape}
        for ward_id, (name, shape) in old_wards.items()
    ]
    later_rows = [
        {"fid": fid, "name_3": name, "geometry": shape}
        for fid, (name, shape) in enumerate(new_wards)
    ]
    return country.write_tables(
        directory,
        {"national_wards": national_rows, "later_wards": later_rows, **extra_tables},
    )


def test_boundary_changes_classifies_each_change_type(spark, tmp_path):
    old_wards = {
        "a": ("XãHòaAn(cũ)", strip(0, 1)),
        "b": ("Một", strip(1, 2)),
        "c": (None, strip(2, 3)),
        "d": ("Lớn", strip(4, 6)),
        "e": ("Trái", strip(6, 7)),
        "f": ("Phải", strip(7, 8)),
        "g": ("Mất", strip(9, 10)),
        "h": ("Rỗng", strip(11, 11)),
        "i": (None, make_bow_tie(12, 14)),
    }
    new_wards = [
        ("HOA AN", strip(0, 0.995)),
        ("Hai", strip(1, 2)),
        (None, strip(2, 3.4)),
        ("Lớn", strip(4, 4.5)),
        ("Nhỏ", strip(4.5, 6)),
        ("Chung", strip(6, 8)),
        ("Mất", strip(9.6, 10.6)),
        ("Rỗng", None),
        (None, make_bow_tie(12, 14) * 2),
    ]
    changes = {
        row[:2]: row[3:]
        for row in editions.boundary_changes(
            spark, tables(tmp_path, old_wards, new_wards)
        ).collect()
    }
    unit_area = changes["b", 1][1]
    assert {
        pair: (change, overlap_area and round(overlap_area / unit_area, 3))
        for pair, (change, overlap_area) in changes.items()
    } == {
        ("a", 0): ("unchanged", 0.995),
        ("b", 1): ("renamed", 1),
        ("c", 2): ("redrawn", 1),
        ("d", 3): ("split", 0.5),
        ("d", 4): ("split", 1.5),
        ("e", 5): ("merged", 1),
        ("f", 5): ("merged", 1),
        ("g", None): ("removed", None),
        (None, 6): ("added", None),
        ("h", None): ("no_shape", None),
        (None, 7): ("no_shape", None),
        ("i", 8): ("unchanged", 1),
    }


def test_rebase_allocates_population_by_area_without_double_counting(spark, tmp_path):
    old_wards = {
        "a": ("A", strip(0, 4)),
        "b": ("B", strip(5, 6)),
        "c": ("C", None),
        "d": ("Uncounted", strip(6, 7)),
    }
    new_wards = [
        ("P", strip(0, 1)),
        ("Q", strip(1, 3)),
        ("R", strip(5, 7)),
        ("S", strip(5, 6)),
        ("T", []),
    ]
    common_fields = {"file": "f", "city": "X", "district": "Y"}
    census = [
        {
            **common_fields,
            "row_no": row_no,
            "ward": name,
            "total": total,
            "urban": total // 4,
            "rural": total - total // 4,
        }
        for row_no, (name, total) in enumerate([("A", 400), ("B", 80), ("C", 8)])
    ]
    districts = [{"gid_2": "D", "name_1": "X", "name_2": "Y"}]
    data_dir = tables(
        tmp_path / "in",
        old_wards,
        new_wards,
        census_population=census,
        national_districts=districts,
    )
    rebased_rows = editions.rebase_population(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    assert {
        row.fid: (row.total, row.urban, row.known_share) for row in rebased_rows
    } == {
        0: pytest.approx((100, 25, 1)),
        1: pytest.approx((200, 50, 1)),
        2: pytest.approx((40, 10, 0.5)),
        3: pytest.approx((40, 10, 1)),
        4: (0, 0, None),
        None: pytest.approx((108, 27, None)),
    }
    crosswalk = spark.read.parquet(str(tmp_path / "out" / "ward_crosswalk")).collect()
    expected_weights = {("a", 0): 0.25, ("a", 1): 0.5, ("b", 2): 0.5, ("b", 3): 0.5}
    assert {row[:2]: row.weight for row in crosswalk} == pytest.approx(expected_weights)


def test_rebase_preserves_total_population_on_sample_data(spark, sample_dir):
    rebased_rows = editions.rebase_population(spark, sample_dir).collect()
    total_population = sum(
        ward["total"] or 0
        for ward in run_reference_sql("ward_atlas", sample_dir).to_pylist()
    )
    assert sum(row.total for row in rebased_rows) == pytest.approx(
        total_population, rel=1e-9
    )
    assert (
        sum(row.total for row in rebased_rows if row.fid is None)
        < 0.1 * total_population
    )


def test_rebase_does_not_materialize_full_geometries(spark, monkeypatch, tmp_path):
    materialized_dfs = []
    materialize_all = editions.materialize_all

    def materialize_all_spy(*dfs):
        materialized_dfs.extend(materialize_all(*dfs))
        return materialized_dfs

    monkeypatch.setattr(editions, "materialize_all", materialize_all_spy)
    data_dir = tables(
        tmp_path,
        {"a": ("Một", strip(0, 2))},
        [("Một", strip(0, 1)), ("Hai", strip(1, 2))],
    )
    editions.rebase_population(spark, data_dir, str(tmp_path / "out"))
    max_vertices_expr = "max(array_size(flatten(flatten(geometry))))"
    _, later_df = materialized_dfs
    assert (
        later_df.selectExpr(max_vertices_expr).first()[0] == 2
        and "name_3" not in later_df.columns
    )
    assert (
        spark.read.parquet(str(tmp_path / "out/rebased_wards"))
        .selectExpr(max_vertices_expr)
        .first()[0]
        == 4
    )
