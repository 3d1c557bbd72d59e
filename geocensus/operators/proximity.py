"""Distance joins between origins (`lon`, `lat`) and sites (`site_lon`, `site_lat`) on the sphere.

Deduplicate positions on both sides first, so that any number of co-located records costs only one row.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocensus.functions.formulas import double
from geocensus.functions.sphere import haversine_distance_m, position
from geocensus.operators.grouping import salted_join
from geocensus.storage import materialize, materialize_all

SITES_PER_CUBE = 128

# Edge lengths in metres of the nested cubes, from one enclosing the whole Earth down to two millimetres.
_CUBE_SIZES_M = tuple(2.0**exponent for exponent in range(24, -10, -3))
_MIN_CUBES = 6
_CUBE_ORIGIN = double(-(2.0**23))
CUBE_KEY = ("cube_x", "cube_y", "cube_z")
_DISTANCE_TOLERANCE_M = double(0.001)


def _cube_index_sql(coordinate: str, size: float) -> str:
    return f"floor(({coordinate} - {_CUBE_ORIGIN}) / {double(size)})"


def _cube_key_sql(point: str, size: float, prefix: str = "cube") -> list[str]:
    return [
        f"{_cube_index_sql(f'{point}.{axis}', size)} AS {prefix}_{axis}"
        for axis in "xyz"
    ]


def _chord_distance_sql(point: str, other: str) -> str:
    return (
        "sqrt("
        + " + ".join(
            f"({point}.{c} - {other}.{c}) * ({point}.{c} - {other}.{c})" for c in "xyz"
        )
        + ")"
    )


def _distance_m() -> Column:
    return haversine_distance_m("lon", "lat", "site_lon", "site_lat")


def _with_site_position(sites: DataFrame) -> DataFrame:
    return sites.withColumn("site", position("site_lon", "site_lat"))


def _explode_probe_cubes(origins: DataFrame, radius_m: float) -> DataFrame:
    """Explode each origin into one row per cube it could reach within `radius_m`, using cubes of twice that size."""
    probes = origins.withColumn("origin", position("lon", "lat"))
    for axis in "xyz":
        min_index, max_index = (
            _cube_index_sql(f"origin.{axis} {sign} {double(radius_m)}", 2 * radius_m)
            for sign in "-+"
        )
        probes = probes.selectExpr(
            "*", f"explode(sequence({min_index}, {max_index})) AS cube_{axis}"
        )
    return probes


def with_cube_key(sites: DataFrame, size: float) -> DataFrame:
    """Add the 3D position `site` and the `CUBE_KEY` of the enclosing cube with edges of `size` metres."""
    return _with_site_position(sites).selectExpr("*", *_cube_key_sql("site", size))


def find_dense_cubes(sites: DataFrame, size: float) -> DataFrame:
    """Return the cubes with edges of `size` metres that hold too many sites to pair exhaustively."""
    return (
        with_cube_key(sites, size)
        .groupBy(*CUBE_KEY)
        .count()
        .filter(F.col("count") > SITES_PER_CUBE)
    )


def within_distance(origins: DataFrame, sites: DataFrame, radius_m: float) -> DataFrame:
    """Return the columns of both sides and `distance_m` for each pair at most `radius_m` apart.

    The join is salted to spread the pairs of a dense cube across tasks.
    """
    return (
        salted_join(
            _explode_probe_cubes(origins, radius_m),
            with_cube_key(sites, 2 * radius_m),
            CUBE_KEY,
            SITES_PER_CUBE,
        )
        .filter(
            f"{_chord_distance_sql('origin', 'site')} <= {double(radius_m)} + {_DISTANCE_TOLERANCE_M}"
        )
        .select(*origins.columns, *sites.columns, _distance_m().alias("distance_m"))
        .filter(f"distance_m <= {double(radius_m)}")
    )


def join_nearest_site(
    origins: DataFrame, sites: DataFrame, initial_radius_m: float = 2_000.0
) -> DataFrame:
    """Return each origin's `lon` and `lat` with the columns of its nearest site, at any distance, and `distance_m`.

    Ties are broken by the site columns in ascending order. Where sites are sparse, a distance join within
    `initial_radius_m` resolves most origins; the radius affects performance only, not the result. The remaining
    origins, remote or in dense areas, are compared only with the sites from `find_nearest_candidates`.
    """
    origins, sites = materialize_all(origins, sites)

    def select_nearest(pairs: DataFrame) -> DataFrame:
        nearest = F.min(F.struct("distance_m", *sites.columns)).alias("best")
        return pairs.groupBy("lon", "lat").agg(nearest).select("lon", "lat", "best.*")

    dense_origins = _explode_probe_cubes(origins, initial_radius_m).join(
        find_dense_cubes(sites, 2 * initial_radius_m), list(CUBE_KEY), "left_semi"
    )
    sparse_origins = origins.join(dense_origins, ["lon", "lat"], "left_anti")
    matched_df = materialize(
        select_nearest(within_distance(sparse_origins, sites, initial_radius_m))
    )
    return matched_df.unionByName(
        select_nearest(
            find_nearest_candidates(
                origins.join(matched_df, ["lon", "lat"], "left_anti"), sites
            )
        )
    )


def find_nearest_candidates(origins: DataFrame, sites: DataFrame) -> DataFrame:
    """Pair origins with every site that could be their nearest, by branch and bound over the nested cubes.

    The sites of a cube lie within `spread` of its `centre`. A cube is pruned as soon as the lower bound on its
    distance exceeds another cube's upper bound. The search stops at the first size with no dense cubes.
    """
    depth = next(
        (
            n
            for n in range(_MIN_CUBES, len(_CUBE_SIZES_M))
            if find_dense_cubes(sites, _CUBE_SIZES_M[n - 1]).isEmpty()
        ),
        None,
    )
    sizes = _CUBE_SIZES_M[:depth]
    site_positions = _with_site_position(sites)
    centre_sql = (
        "struct("
        + ", ".join(f"(min(site.{c}) + max(site.{c})) / 2D AS {c}" for c in "xyz")
        + ") AS centre"
    )
    spread_sql = (
        "sqrt("
        + " + ".join(f"pow(max(site.{c}) - min(site.{c}), 2)" for c in "xyz")
        + ") / 2D AS spread"
    )
    child_keys = [f"child_{axis}" for axis in "xyz"]
    frontier = origins.select(
        "lon", "lat", position("lon", "lat").alias("origin")
    ).selectExpr("*", *_cube_key_sql("origin", _CUBE_SIZES_M[0]))
    for size, child_size in pairwise(sizes):
        child_bounds = (
            site_positions.selectExpr(
                "site",
                *_cube_key_sql("site", size),
                *_cube_key_sql("site", child_size, "child"),
            )
            .groupBy(*CUBE_KEY, *child_keys)
            .agg(F.expr(centre_sql), F.expr(spread_sql))
        )
        frontier = (
            frontier.join(child_bounds, list(CUBE_KEY))
            .selectExpr(
                "lon",
                "lat",
                "origin",
                *child_keys,
                "spread",
                f"{_chord_distance_sql('origin', 'centre')} AS away",
            )
            .withColumn(
                "at_most",
                F.min(F.expr("away + spread")).over(Window.partitionBy("lon", "lat")),
            )
            .filter(f"away - spread <= at_most + {_DISTANCE_TOLERANCE_M}")
            .selectExpr(
                "lon",
                "lat",
                "origin",
                *(f"{child} AS {cube}" for child, cube in zip(child_keys, CUBE_KEY)),
            )
        )
    return frontier.join(with_cube_key(sites, sizes[-1]), list(CUBE_KEY)).withColumn(
        "distance_m", _distance_m()
    )
