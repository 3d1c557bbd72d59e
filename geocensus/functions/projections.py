"""Map projections on the WGS 84 ellipsoid.

The formulas follow Snyder, "Map Projections: A Working Manual" (1987), chapters 7 and 10, and
Karney, "Transverse Mercator with an accuracy of a few nanometers" (2011).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocensus.functions.formulas import ColumnOrName, apply_sql_lambda, double

SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257223563
_E2 = FLATTENING * (2 - FLATTENING)
_E = math.sqrt(_E2)


@dataclass(frozen=True)
class Projection:
    """A coordinate transformation defined as steps, each a pair of SQL templates for the next {x} and {y}.

    Splitting it into steps avoids re-evaluating common subexpressions.
    """

    steps: Sequence[tuple[str, str]]

    def of_geometry(self, geometry: ColumnOrName) -> Column:
        """Project every vertex of a geometry, preserving its structure."""
        vertices = "ring"
        for x, y in self.steps:
            vertex = f"array({x}, {y})".format(x="v[0]", y="v[1]")
            vertices = f"transform({vertices}, v -> {vertex})"
        return apply_sql_lambda(
            geometry,
            f"shape -> transform(shape, polygon -> transform(polygon, ring -> {vertices}))",
        )

    def of_points(
        self, df: DataFrame, source_cols: tuple[str, str], target_cols: tuple[str, str]
    ) -> DataFrame:
        """Project the coordinates in `source_cols` into `target_cols`, using expressions that support codegen."""
        x, y = source_cols
        for step in self.steps:
            df = df.withColumns(
                {
                    name: F.expr(template.format(x=x, y=y))
                    for name, template in zip(target_cols, step)
                }
            )
            x, y = target_cols
        return df


def _harmonic_series_sql(coefficients: Sequence[float], template: str) -> str:
    """Build SQL for a series whose j-th term is the j-th coefficient times `template`, with "#" replaced by 2j."""
    terms = (
        f"{double(coeff)} * {template.replace('#', f'{2 * j}D')}"
        for j, coeff in enumerate(coefficients, start=1)
    )
    return f"({' + '.join(terms)})"


def from_utm(epsg: int) -> Projection:
    """Return the projection from easting/northing in WGS 84 UTM zone `epsg` to longitude/latitude."""
    hemisphere, zone = divmod(epsg, 100)
    if hemisphere not in (326, 327) or not 1 <= zone <= 60:
        raise ValueError(f"EPSG:{epsg} is not a WGS 84 UTM zone")
    return from_utm_sql(str(epsg))


def from_utm_sql(epsg: str) -> Projection:
    """Like `from_utm`, but take the EPSG code as a SQL expression, such as a column name."""
    n = FLATTENING / (2 - FLATTENING)
    radius = double(0.9996 * SEMI_MAJOR_AXIS * (1 + n**2 / 4 + n**4 / 64) / (1 + n))
    to_sphere = (
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
        n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
        17 * n**3 / 480 - 37 * n**4 / 840,
    )
    to_geodetic = (
        2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
        7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
        56 * n**3 / 15 - 136 * n**4 / 35,
        4279 * n**4 / 630,
    )
    return Projection(
        [
            (
                f"({{x}} - 500000D) / {radius}",
                f"({{y}} - if({epsg} > 32700, 1e7, 0D)) / {radius}",
            ),
            (
                "{x} - "
                + _harmonic_series_sql(to_sphere, "cos(# * {y}) * sinh(# * {x})"),
                "{y} - "
                + _harmonic_series_sql(to_sphere, "sin(# * {y}) * cosh(# * {x})"),
            ),
            ("atan2(sinh({x}), cos({y}))", "asin(sin({y}) / cosh({x}))"),
            (
                f"double({epsg} % 100 * 6 - 183) + degrees({{x}})",
                "degrees({y} + "
                + _harmonic_series_sql(to_geodetic, "sin(# * {y})")
                + ")",
            ),
        ]
    )


# EPSG:6933, the cylindrical equal-area projection with standard parallel 30 degrees.
_K0 = math.cos(math.radians(30)) / math.sqrt(1 - _E2 / 4)
_METRES_PER_DEGREE = double(math.radians(SEMI_MAJOR_AXIS * _K0))
_NORTHING_SCALE = SEMI_MAJOR_AXIS * (1 - _E2) / (2 * _K0)
_POLE_NORTHING = _NORTHING_SCALE * (1 / (1 - _E2) + math.atanh(_E) / _E)
_AUTHALIC_TO_GEODETIC = (
    _E2 / 3 + 31 * _E2**2 / 180 + 517 * _E2**3 / 5040 + 120389 * _E2**4 / 1814400,
    23 * _E2**2 / 360 + 251 * _E2**3 / 3780 + 102287 * _E2**4 / 1814400,
    761 * _E2**3 / 45360 + 47561 * _E2**4 / 1814400,
    6059 * _E2**4 / 1209600,
)

TO_EQUAL_AREA = Projection(
    [
        (f"{{x}} * {_METRES_PER_DEGREE}", "sin(radians({y}))"),
        (
            "{x}",
            f"{double(_NORTHING_SCALE)} * "
            f"({{y}} / (1D - {double(_E2)} * {{y}} * {{y}}) + atanh({double(_E)} * {{y}}) / {double(_E)})",
        ),
    ]
)
FROM_EQUAL_AREA = Projection(
    [
        (
            f"{{x}} / {_METRES_PER_DEGREE}",
            f"asin(sign({{y}}) * least(abs({{y}}) / {double(_POLE_NORTHING)}, 1D))",
        ),
        (
            "{x}",
            "degrees({y} + "
            + _harmonic_series_sql(_AUTHALIC_TO_GEODETIC, "sin(# * {y})")
            + ")",
        ),
    ]
)

# Web Mercator, normalized to the unit square with y increasing southward.
TO_WEB_MERCATOR = Projection(
    [("({x} + 180D) / 360D", "(1D - asinh(tan(radians({y}))) / pi()) / 2D")]
)
