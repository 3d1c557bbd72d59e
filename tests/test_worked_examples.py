"""Test the analysis jobs against hand-calculated results for a synthetic five-ward city."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from geocensus.jobs import get_jobs
from tests import country, planar
from tests.country import make_square

# Area of each ward in square kilometres. The wards are a row of equal squares, each about 1.1 km wide.
SQUARE_AREA_KM2 = (
    planar.signed_area(planar.project_equal_area(make_square(106, 10, 0.01))) / 1e6
)


def records(columns: str, *rows: tuple, **common_fields) -> list[dict]:
    return [common_fields | dict(zip(columns.split(), row)) for row in rows]


TABLES = {
    "national_districts": records(
        "gid_2 name_2 type_2", ("N", "Bắc", "Huyện"), ("S", "Nam", "Quận"), name_1="An"
    ),
    "national_wards": [
        dict(
            gid_3=ward_id,
            gid_2=district_id,
            name_3=ward_name,
            type_3="Xã",
            geometry=[[make_square(106 + i / 100, 10, 0.01)]],
        )
        for i, (ward_id, district_id, ward_name) in enumerate(
            zip("abcde", "NNNSS", ["Một", "Hai", "Ba", "Bốn", "Năm"])
        )
    ],
    "census_population": records(
        "row_no city district ward total urban rural",
        (0, "Tỉnh An", "Huyện Bắc", "Xã Một", 100, 0, 100),
        (1, None, None, "Phường Hai", 300, 200, 100),
        (2, None, None, "Xã Bà", 200, 200, 0),
        (3, None, None, "Xã Năm", 50, 0, 50),
        (4, None, "Huyện Bắc Tổng số", None, 660, 400, 260),
        (5, None, "Quận Nam", "Xã Bốn", 400, 400, 0),
        (6, None, "Quận Nam Tổng số", None, 400, 400, None),
        file="f",
    ),
    "census_households": records(
        "row_no ward total urban_total rural_total",
        (0, "Xã Một", 50, 0, 50),
        (1, "Xã Hai", 100, 60, 40),
        file="f",
        city="Tỉnh An",
        district="Huyện Bắc",
    ),
    "census_age": records(
        "row_no city district urban_0_4 urban_20_24 rural_30_34 rural_70_74",
        (0, "An", "Huyện Bắc", 30, 10, 30, 30),
        file="f",
    ),
    "survey_districts": records(
        "fid pop_2009 pop_2011 pop_2019",
        (1, 100.0, 400.0, 102_400.0),
        (2, 100.0, 0.0, None),
    ),
    "store_updates": records(
        "update_id store_id lon lat",
        (1, 1, 106.005, 10.005),
        (2, 2, 106.025, 10.005),
        (3, 3, 10.005, 86.045),
        (4, 4, 10.005, 106.045),
        status="open",
        updated_at=country.START_TIME,
    ),
}
EXPECTED = {
    # The median age of the 100 people falls a third of the way into the 30-34 age band.
    "age_structure": [("f", 0, "An", "Huyện Bắc", 30, 40, 30, 1.5, 30 + 5 / 3)],
    "subtotal_reconciliation": [
        ("f", 4, "Huyện Bắc", 4, 660, 10, 0, 10, False),
        ("f", 6, "Quận Nam", 1, 400, 0, 0, 0, True),
    ],
    # Half the population (500 people) lives in ward d plus a third of ward b.
    "city_density": [
        (
            "An",
            4,
            1000,
            4e6 * SQUARE_AREA_KM2,
            250 / SQUARE_AREA_KM2,
            300 / SQUARE_AREA_KM2,
            1 / 3,
        )
    ],
    "density_classes": [
        *(
            (
                ward_id,
                population / SQUARE_AREA_KM2,
                density_class,
                population / SQUARE_AREA_KM2,
                population / SQUARE_AREA_KM2,
            )
            for ward_id, population, density_class in zip(
                "abcd", (100, 300, 200, 400), (1, 3, 2, 4)
            )
        ),
        ("e", None, None, None, None),
    ],
    "district_profile": [
        ("N", 3, 600, 40, 150, 40 / 600, 4),
        ("S", 2, 400, None, None, None, None),
    ],
    # Young people make up 25% of the urban population and 50% of the rural population.
    "ward_young_estimate": [
        ("a", "N", 100, 50, 50 / SQUARE_AREA_KM2),
        ("b", "N", 300, 100, 100 / SQUARE_AREA_KM2),
        ("c", "N", 200, 50, 50 / SQUARE_AREA_KM2),
        ("d", "S", 400, None, None),
        ("e", "S", None, None, None),
    ],
    "match_coverage": [("an", 5, 2, 1, 1, 0, 1, 0, 50, 5, 1)],
    "stale_titles": [("ward", "b", "phuong", "xa", 1)],
    "moved_wards": [("an", "nam", "bac", "e", "S", "nam")],
    # Store 1's catchment covers wards a and b; store 2's covers b, c and d.
    "store_customer_base": [
        (1, None, 2, 400, 250),
        (2, None, 3, 900, 750),
        (3, None, 0, 0, 0),
    ],
    "growth_trend": [(1, None, 3, 2, 100 * 2**16), (2, None, 1, None, None)],
    "release_overcount": [("An", 5, 1050, 5, 1050, 0)],
    "swapped_store_positions": [(4, 106.045, 10.005, "e")],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = country.write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    jobs = get_jobs()
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job=jobs[name]: job(spark, data_dir).collect())
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert sorted(map(tuple, results[name].result())) == [
        pytest.approx(row) for row in EXPECTED[name]
    ]


def test_two_new_sites_cover_city_with_no_existing_stores(spark, tmp_path):
    sites_df = get_jobs()["new_store_sites"](
        spark, country.write_tables(tmp_path, TABLES | {"store_updates": []})
    )
    sites = sorted(sites_df.select("site_no", "ward_id", "gain", "n_wards").collect())
    assert sites == [(1, "c", 900, 3), (2, "a", 100, 1)]
