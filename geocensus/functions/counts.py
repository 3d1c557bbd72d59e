"""Arithmetic on census counts, where a null usually means zero."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from geocensus.functions.formulas import ColumnOrName

SETTLEMENT_TYPES = ("urban", "rural")
HOUSEHOLD_SIZES = range(1, 8)

# Age bands are identified by their lower bound; the last one is open-ended.
AGE_BAND_YEARS = 5
AGE_BANDS = range(0, 90, AGE_BAND_YEARS)
YOUNG_AGE_BANDS = range(15, 35, AGE_BAND_YEARS)

SQM_PER_KM2 = 1e6


def age_band_upper_bound(band: int) -> int | None:
    """Return the inclusive upper bound of an age band, or None for the open-ended band."""
    return None if band == AGE_BANDS[-1] else band + AGE_BAND_YEARS - 1


def age_columns(
    settlements: Iterable[str], bands: Iterable[int] = AGE_BANDS
) -> list[str]:
    """Return the age report's column names for the given settlement types and age bands."""
    return [
        f"{settlement}_{band}_{age_band_upper_bound(band) or 'up'}"
        for settlement in settlements
        for band in bands
    ]


def size_columns(
    settlements: Iterable[str], sizes: Iterable[int] = HOUSEHOLD_SIZES
) -> list[str]:
    """Return the household report's column names for the given settlement types and household sizes."""
    return [f"{settlement}_size_{size}" for settlement in settlements for size in sizes]


def sum_counts(columns: Iterable[str]) -> Column:
    """Sum count columns row-wise, treating nulls as 0."""
    return F.expr(" + ".join(f"coalesce({column}, 0L)" for column in columns))


def sum_valid_counts(columns: Iterable[str]) -> Column:
    """Sum count columns row-wise, treating nulls and negative values as 0."""
    return F.expr(" + ".join(f"greatest({column}, 0L)" for column in columns))


def density_per_km2(count: str, area_sqm: str = "area_sqm") -> Column:
    """Return the unrounded density per square kilometre, or null unless the area is positive."""
    return F.expr(
        f"CASE WHEN {area_sqm} > 0 THEN {count} / {area_sqm} * {SQM_PER_KM2}D END"
    )


def rounded_density(count: ColumnOrName, area_sqm: ColumnOrName = "area_sqm") -> Column:
    """Return persons per square kilometre, rounded half to even to a whole number, or null if the area is zero."""
    return F.rint(F.try_divide(count, area_sqm) * SQM_PER_KM2)


def positive_finite_or_null(column: str) -> Column:
    """Return the value if it is positive and finite, else null. Excludes NaN, which Spark sorts above infinity."""
    return F.expr(
        f"CASE WHEN {column} > 0 AND {column} < double('Infinity') THEN {column} END"
    )
