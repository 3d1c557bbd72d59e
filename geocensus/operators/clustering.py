"""Deterministic k-means whose result does not depend on how the rows are partitioned."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocensus.functions.formulas import double

# Maximum number of cells in the grid summary used to initialize centres, regardless of the data size.
_MAX_CELLS = 250_000
_N_RESTARTS = 12
_MAX_SEEDING_STEPS = 100


def with_nearest_centre(
    points_df: DataFrame, columns: Sequence[str], centres: np.ndarray
) -> DataFrame:
    """Add `cluster`, the index of the nearest centre, and the Euclidean `distance` to it."""
    distances_sql = ", ".join(
        f"struct({euclidean_distance_sql(columns, centre)} AS distance, {i} AS cluster)"
        for i, centre in enumerate(centres)
    )
    return points_df.selectExpr(
        "*", f"inline(array(array_min(array({distances_sql}))))"
    )


def euclidean_distance_sql(columns: Sequence[str], centre: Sequence[float]) -> str:
    """Build a SQL expression for the Euclidean distance from the point in `columns` to `centre`."""
    return (
        "sqrt("
        + " + ".join(
            f"pow({name} - {double(value)}, 2)" for name, value in zip(columns, centre)
        )
        + ")"
    )


def k_means(
    points_df: DataFrame, columns: Sequence[str], k: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Partition the points into `k` clusters, or one per distinct point if there are fewer.

    Returns the centres used for the final nearest-centre assignment and the means of the resulting
    clusters. Each mean is within `tolerance` of its centre. `points_df` is scanned several times.
    """
    means = _init_centres(points_df, columns, k)
    while len(means):
        centres = means
        clusters = (
            with_nearest_centre(points_df, columns, centres)
            .groupBy("cluster")
            .agg(
                _mean_point(columns),
                F.max(F.struct("distance", F.array(*columns).alias("point"))).alias(
                    "outlier"
                ),
            )
            .collect()
        )
        clusters.sort(key=lambda row: row.cluster)
        means = np.array([row.mean for row in clusters])
        outlier = max(row.outlier for row in clusters)
        if len(means) < k and outlier.distance > 0:
            means = np.vstack([means, outlier.point])
        elif (
            len(means) == len(centres)
            and np.linalg.norm(means - centres, axis=1).max() <= tolerance
        ):
            return centres, means
    return means, means


def _mean_point(columns: Sequence[str]) -> Column:
    """Aggregate points into their `mean`. Decimal sums are exact, so the result is independent of row order."""
    mean_exprs = (
        f"if(min({name}) = max({name}), min({name}), double(sum(cast({name} AS decimal(28, 14)))) / count(*))"
        for name in columns
    )
    return F.expr(f"array({', '.join(mean_exprs)}) AS mean")


def _init_centres(points_df: DataFrame, columns: Sequence[str], k: int) -> np.ndarray:
    """Return the centres from the best of several k-means++ runs on a weighted grid summary of all points."""
    ranges = points_df.agg(
        *(
            F.struct(F.min(name).alias("low"), F.max(name).alias("high"))
            for name in columns
        )
    ).first()
    if ranges[0].low is None:
        return np.empty((0, len(columns)))
    grid_steps = int(_MAX_CELLS ** (1 / len(columns))) - 1
    cell_keys = [
        F.expr(
            f"rint(({name} - {double(low)}) / {double((high - low) or 1)} * {grid_steps})"
        )
        for name, (low, high) in zip(columns, ranges)
    ]
    summary = sorted(
        points_df.groupBy(*cell_keys)
        .agg(_mean_point(columns), F.count("*").alias("n"))
        .collect()
    )
    cells = np.array([row.mean for row in summary])
    weights = np.array([row.n for row in summary], dtype=float)
    if len(cells) <= k:
        return cells
    runs = [
        _weighted_k_means(cells, weights, k, np.random.default_rng(seed))
        for seed in range(_N_RESTARTS)
    ]
    return min(
        runs,
        key=lambda centres: weights @ _squared_distances(cells, centres).min(axis=1),
    )


def _squared_distances(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((cells[:, None] - centres) ** 2).sum(axis=2)


def _weighted_k_means(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centres, sampling_weights = cells[:0], weights
    for _ in range(k):
        centres = np.vstack(
            [centres, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(cells, centres).min(axis=1)
    for _ in range(_MAX_SEEDING_STEPS):
        assignments = _squared_distances(cells, centres).argmin(axis=1)
        cluster_masks = [assignments == i for i in np.unique(assignments)]
        new_centres = np.array(
            [
                np.average(cells[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres
