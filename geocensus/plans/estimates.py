"""Estimate the population of wards with no census match, and project future district populations."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.functions.counts import positive_finite_or_null
from geocensus.functions.geometry import bounds
from geocensus.levels import WARD
from geocensus.operators import learning
from geocensus.operators.grouping import null_safe_join
from geocensus.plans.atlas import build_atlas
from geocensus.sources.tables import SURVEY_YEARS, Tables
from geocensus.storage import materialize

PROJECTION_YEAR = 2025

# Grouping keys for the peer-group features used to estimate a ward's population.
_PEER_GROUPS = {
    "by_titles": ["dist_title_en", "ward_title_en"],
    "by_city": ["city"],
    "by_district": ["dist_id"],
    "by_district_and_title": ["dist_id", "ward_title_en"],
    "by_vicinity": ["vicinity"],
}
_VICINITY_DEGREES = 0.05
# Shrink each group's mean toward the global mean by adding this many pseudo-observations at the global mean.
_RIDGE_PENALTY = 1.0
_MAX_LOG_POPULATION = 40


def estimate_totals(wards: DataFrame) -> DataFrame:
    """Return `ward_id`, `total` and `estimate` for atlas wards, which must have a bounding `box` column.

    Fits a ridge regression of log population on log area and on the population and area of each ward's
    peer groups. To avoid target leakage, a fold's counts are excluded from both its model and its features.
    """
    grid_cell_sql = f"struct(floor(box.min_x / {_VICINITY_DEGREES}D) AS x, floor(box.min_y / {_VICINITY_DEGREES}D) AS y)"
    base_features = materialize(
        learning.with_fold(wards, "ward_id").selectExpr(
            "ward_id",
            "total",
            "fold",
            "city",
            "dist_id",
            *WARD.title_keys,
            f"{grid_cell_sql} AS vicinity",
            "log1p(total) AS label",
            "ln(area_sqm) AS log_area",
        )
    )
    examples = materialize(_with_peer_features(base_features))
    feature_columns = [name for name in examples.columns if name.startswith("feature_")]

    def fit_fold_model_sql(fold: int) -> str:
        labeled = examples.filter(
            f"held_out = {fold} AND fold != {fold} AND label IS NOT NULL"
        )
        if labeled.isEmpty():
            return "0D"
        training = labeled.select("label", learning.feature_vector(feature_columns))
        model = LinearRegression(regParam=1e-3, solver="normal").fit(training)
        return learning.linear_score_sql(model, feature_columns)

    log_estimate_sql = learning.out_of_fold_prediction_sql(examples, fit_fold_model_sql)
    return examples.filter("fold = held_out").selectExpr(
        "ward_id",
        "total",
        f"round(expm1(least(greatest({log_estimate_sql}, 0D), {_MAX_LOG_POPULATION}D)), 2) AS estimate",
    )


def _with_peer_features(wards: DataFrame) -> DataFrame:
    """Return one row per ward and `held_out` fold, with peer features that exclude that fold and the ward's own fold."""
    value_columns = ["label", "log_area"]
    with_peer_stats = wards.withColumn(
        "everyone",
        learning.aggregate_by_fold(wards, [], value_columns, "everyone").scalar(),
    )
    for group, keys in _PEER_GROUPS.items():
        with_peer_stats = null_safe_join(
            with_peer_stats,
            learning.aggregate_by_fold(wards, keys, value_columns, group),
            keys,
            "left",
        )
    out_of_fold_sums = [
        f"{learning.out_of_fold_sum_sql(group, field)} AS {group}_{field}"
        for group in ("everyone", *_PEER_GROUPS)
        for field in ("n", *value_columns)
    ]
    smoothed_deviations = [
        f"({group}_{name} - {group}_n * usual_{name}) / ({group}_n + {_RIDGE_PENALTY}D) AS feature_{group}_{name}"
        for group in _PEER_GROUPS
        for name in value_columns
    ]
    passthrough_columns = ["ward_id", "total", "fold", "held_out", "label"]
    return (
        with_peer_stats.selectExpr(
            "*", f"explode(sequence(0, {learning.N_FOLDS - 1})) AS held_out"
        )
        .selectExpr(*passthrough_columns, "log_area", *out_of_fold_sums)
        .selectExpr(
            "*",
            *(
                f"everyone_{name} / greatest(everyone_n, 1) AS usual_{name}"
                for name in value_columns
            ),
        )
        .selectExpr(
            *passthrough_columns,
            "coalesce(log_area - usual_log_area, 0) AS feature_area",
            "log_area IS NULL AS feature_no_area",
            *smoothed_deviations,
        )
    )


def estimate_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every ward's population from its area, titles and peers, without using its own counts.

    The estimate imputes wards with no matching census row and serves as a sanity check for the rest.
    """
    return estimate_totals(build_atlas(Tables(spark, data_dir), box=bounds))


def growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential growth trend to each surveyed district's yearly population, and extrapolate to 2025."""
    columns_by_year = {year: f"pop_{year}" for year in SURVEY_YEARS}
    observations = [
        F.struct(
            F.lit(year - PROJECTION_YEAR).alias("year"),
            F.ln(positive_finite_or_null(name)).alias("log_persons"),
        )
        for year, name in columns_by_year.items()
    ]
    return (
        Tables(spark, data_dir)
        .read("survey_districts", "fid", "dist_name", *columns_by_year.values())
        .select("fid", "dist_name", F.inline(F.array(*observations)))
        .groupBy("fid", "dist_name")
        .agg(
            F.expr("int(count(log_persons)) AS n_years"),
            F.expr("exp(regr_slope(log_persons, year)) AS yearly_factor"),
            F.expr(f"exp(regr_intercept(log_persons, year)) AS pop_{PROJECTION_YEAR}"),
        )
    )
