"""Tests for resolving gaps and overlaps between ward boundaries to produce a seamless map."""

import numpy as np
import pytest

from geocensus.functions.geometry import GEOMETRY_TYPE
from geocensus.operators.seams import COARSE, FINE, REPLACED, close_seams
from tests import planar

DEGREES_PER_METRE = 1e-5


def box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north)]


def area(geometry) -> float:
    return sum(planar.signed_area(ring) for polygon in geometry for ring in polygon)


def make_offshore_scenario(distance, size):
    return [SURVEYED_WARD, (COARSE, [box(distance, 500, distance + size, 500 + size)])]


SURVEYED_WARD = (FINE, [box(-2000, 0, 0, 2000)])
JAGGED_WARD = (
    FINE,
    [[(0, 0), (1020, 0), (950, 300), (1040, 510), (1060, 800), (990, 1000), (0, 1000)]],
)
BULGING_WARD = (
    FINE,
    [
        [
            (0, 0),
            (1020, 0),
            (1010, 500),
            (1050, 470),
            (1070, 530),
            (990, 1000),
            (0, 1000),
        ]
    ],
)
TWO_WARDS = [
    (COARSE, [box(1000, 0, 2000, 500)]),
    (COARSE, [box(1000, 500, 2000, 1000)]),
]
LONG_WARD = (COARSE, [box(0, 0, 1000, 2000)])
BAY_RING = [
    (0, 0),
    (1200, 0),
    (1200, 2000),
    (0, 2000),
    (0, 1500),
    (900, 1500),
    (900, 500),
    (0, 500),
]
# Input polygons in metres, and the expected total area of the coarse polygons after closing seams.
SCENARIOS = {
    "overlap in the middle of a long edge": (
        [SURVEYED_WARD, (COARSE, [box(-20, 500, 1000, 1500)])],
        1000 * 1000,
    ),
    "gap in the middle of a long edge": (
        [SURVEYED_WARD, (COARSE, [box(20, 500, 1000, 1500)])],
        1000 * 1000,
    ),
    "deep overlap": (
        [SURVEYED_WARD, (COARSE, [box(-200, 0, 1000, 2000)])],
        1000 * 2000,
    ),
    "overlap on a narrow ward": (
        [SURVEYED_WARD, (COARSE, [box(-100, 0, 150, 2000)])],
        150 * 2000,
    ),
    "wholly covered ward": ([SURVEYED_WARD, (COARSE, [box(-500, 500, -400, 600)])], 0),
    "wide gap that the swap made": (
        [
            SURVEYED_WARD,
            (REPLACED, [box(-2000, 0, 700, 2000)]),
            (COARSE, [box(700, 500, 900, 700)]),
        ],
        900 * 200,
    ),
    "island": ([SURVEYED_WARD, (COARSE, [box(700, 500, 900, 700)])], 200 * 200),
    "lakes at the seam": (
        [
            (FINE, [*SURVEYED_WARD[1], box(-90, 100, -10, 200)]),
            (
                COARSE,
                [
                    box(-50, 0, 1000, 2000),
                    box(-20, 500, 60, 600),
                    box(10, 900, 40, 950),
                ],
            ),
        ],
        1000 * 2000 - 60 * 100 - 30 * 50,
    ),
    "enclave": (
        [
            (FINE, [*SURVEYED_WARD[1], box(-900, 500, -400, 1000)]),
            (COARSE, [box(-880, 490, -390, 970)]),
        ],
        500 * 500,
    ),
    "water between two wards": (
        [SURVEYED_WARD, (COARSE, [BAY_RING])],
        1200 * 2000 - 900 * 1000,
    ),
    "two wards at one gap": (
        [
            SURVEYED_WARD,
            (COARSE, [box(30, 0, 900, 1100)]),
            (COARSE, [box(30, 1000, 900, 2000)]),
        ],
        900 * 2000 + 870 * 100,
    ),
    "jagged border": ([JAGGED_WARD, *TWO_WARDS], 2000 * 1000 - area([JAGGED_WARD[1]])),
    "bulge at a junction": (
        [BULGING_WARD, *TWO_WARDS],
        2000 * 1000 - area([BULGING_WARD[1]]),
    ),
    "gap that the swap made along part of an edge": (
        [
            (FINE, [box(-500, 750, -20, 1250)]),
            (REPLACED, [box(-500, 750, 0, 1250)]),
            LONG_WARD,
        ],
        1000 * 2000 + 20 * 500,
    ),
    "wide gap along part of an edge": (
        [
            (FINE, [box(-990, 750, -800, 1250)]),
            (REPLACED, [box(-990, 750, 0, 1250)]),
            LONG_WARD,
        ],
        1000 * 2000 + 800 * 500,
    ),
    "narrow gap along part of an edge": (
        [(FINE, [box(-500, 750, -20, 1250)]), LONG_WARD],
        1000 * 2000 + 20 * 500,
    ),
    **{
        f"narrow gap beside a ward of {size} m": (
            make_offshore_scenario(60, size),
            (60 + size) * size,
        )
        for size in (20, 200, 1000)
    },
    **{
        f"strait beside a ward of {size} m": (
            make_offshore_scenario(200, size),
            size * size,
        )
        for size in (20, 1000)
    },
    "inlet": (
        [SURVEYED_WARD, (COARSE, [[(0, 500), (1000, 500), (1000, 1500), (300, 1500)]])],
        850 * 1000,
    ),
    "bay with a shore that the swap took": (
        [
            (FINE, [box(-2000, 0, -300, 2000)]),
            (REPLACED, SURVEYED_WARD[1]),
            (COARSE, [BAY_RING]),
        ],
        1500 * 2000 - 900 * 1000,
    ),
}
# Expected area of unfilled gaps (open water) per scenario; zero if not listed.
GAP_AREAS = {
    "water between two wards": 900 * 1000,
    "strait beside a ward of 20 m": 200 * 20,
    "strait beside a ward of 1000 m": 200 * 1000,
    "inlet": 150 * 1000,
    "bay with a shore that the swap took": 900 * 1000,
}


@pytest.fixture(scope="module")
def closed(spark):
    """Return each shape's role, final geometry in metres and gap area by scenario. Scenarios are one degree apart."""
    rows = [
        (
            f"{name}/{shape_no}",
            role,
            [
                [
                    (np.array(ring) * DEGREES_PER_METRE + [lon_offset, 10]).tolist()
                    for ring in rings
                ]
            ],
        )
        for lon_offset, (name, (shapes, _)) in enumerate(SCENARIOS.items())
        for shape_no, (role, rings) in enumerate(shapes)
    ]
    changed_rows = close_seams(
        spark.createDataFrame(rows, f"id string, role string, geometry {GEOMETRY_TYPE}")
    ).collect()
    changes = {row.id: row[1:] for row in changed_rows}
    results = {name: [] for name in SCENARIOS}
    for shape_id, role, geometry in rows:
        (adjusted, gap), name = (
            changes.get(shape_id, (None, [])),
            shape_id.partition("/")[0],
        )
        origin = [list(SCENARIOS).index(name), 10]
        final = geometry if adjusted is None else adjusted
        in_metres = [
            [(np.array(ring) - origin) / DEGREES_PER_METRE for ring in polygon]
            for polygon in final
        ]
        results[name].append((role, in_metres, area(gap) / DEGREES_PER_METRE**2))
    return results


@pytest.mark.parametrize("name", SCENARIOS)
def test_close_seams_leaves_no_overlap_and_preserves_water(closed, name):
    coarse, fine = (
        [shape for role, shape, _ in closed[name] if role == target_role]
        for target_role in (COARSE, FINE)
    )
    # Allow a wider tolerance where a slanted border meets the coast: a corner of a few square metres is open sea.
    assert sum(map(area, coarse)) == pytest.approx(
        SCENARIOS[name][1], abs=20 if TWO_WARDS[0] in SCENARIOS[name][0] else 0.01
    )
    points = np.random.default_rng(0).uniform([-1000, 0], [2000, 2000], (50_000, 2))
    assert not (
        planar.contains(sum(coarse, []), points)
        & planar.contains(sum(fine, []), points)
    ).any()
    assert sum(gap for *_, gap in closed[name]) == pytest.approx(GAP_AREAS.get(name, 0))
