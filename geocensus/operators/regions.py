"""Replace one region's shapes with those from a higher-quality source, keeping its ids and names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocensus.operators.grouping import null_safe_join


def split_region(units: DataFrame, city: str) -> tuple[DataFrame, DataFrame]:
    """Split units into those in `city` and all others, including those with a null city."""
    in_city = F.col("city").eqNullSafe(city)
    return units.filter(in_city), units.filter(~in_city)


def replace_region(
    units: DataFrame, refined: DataFrame, city: str, join_keys: Sequence[str]
) -> DataFrame:
    """Overwrite the units of `city` with the non-key columns of the `refined` rows that match on `join_keys`.

    A unit in `city` yields one row per match and is dropped if it has none. Other units bypass
    the join and are returned unchanged.
    """
    region_units, other_units = split_region(units, city)
    replaced_cols = [name for name in refined.columns if name not in join_keys]
    return other_units.unionByName(
        null_safe_join(
            region_units.drop(*replaced_cols),
            refined.dropna(subset=list(join_keys)),
            join_keys,
        )
    )
