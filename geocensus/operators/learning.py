"""Cross-fitting: each row is scored by a linear model trained without that row's fold."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocensus.functions.formulas import double
from geocensus.session import run_concurrently

N_FOLDS = 5

_FIXED_POINT_SCALE = 100_000


def with_fold(df: DataFrame, *key_columns: str) -> DataFrame:
    """Add a `fold` column by hashing `key_columns`, so rows with the same key share a fold."""
    return df.withColumn(
        "fold", F.expr(f"int(pmod(xxhash64({', '.join(key_columns)}), {N_FOLDS}))")
    )


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble SQL expressions into the `features` vector column that MLlib expects."""
    doubles = ", ".join(f"double({feature})" for feature in features)
    return array_to_vector(F.expr(f"array({doubles})")).alias("features")


def linear_score_sql(model: Model, features: Sequence[str]) -> str:
    """Return SQL for a linear model's raw prediction from the given feature expressions."""
    terms = (
        f"{double(weight)} * double({feature})"
        for weight, feature in zip(model.coefficients, features)
    )
    return " + ".join([double(model.intercept), *terms])


def out_of_fold_prediction_sql(
    df: DataFrame, train_without_fold: Callable[[int], str]
) -> str:
    """Return SQL for each row's out-of-fold prediction.

    `train_without_fold` fits a model with the given fold held out and returns its prediction SQL.
    """
    predictors = run_concurrently(
        df.sparkSession, [partial(train_without_fold, fold) for fold in range(N_FOLDS)]
    )
    return (
        "CASE fold "
        + " ".join(f"WHEN {fold} THEN {sql}" for fold, sql in enumerate(predictors))
        + " END"
    )


def aggregate_by_fold(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Group by `keys` into the array `output_column`, whose entries hold the count `n` and the sums of `value_columns`.

    The array has one entry per fold, then a total for all folds. Rows with a null in `value_columns` are
    dropped. Sums use fixed point, so neither row order nor subtracting a fold introduces rounding error.
    """
    terms = {"n": "1", **{column: column for column in value_columns}}
    scaled = df.dropna(subset=list(value_columns)).selectExpr(
        *keys,
        "fold",
        *(
            f"bigint(rint({term} * {_FIXED_POINT_SCALE})) AS {field}"
            for field, term in terms.items()
        ),
    )
    entries = [
        F.struct(
            *(F.expr(f"sum(if({condition}, {field}, 0)) AS {field}") for field in terms)
        )
        for condition in (*(f"fold = {fold}" for fold in range(N_FOLDS)), "true")
    ]
    return scaled.groupBy(*keys).agg(F.array(*entries).alias(output_column))


def out_of_fold_sum_sql(sums_column: str, field: str) -> str:
    """Return SQL for one sum from `aggregate_by_fold`, excluding the folds in the `fold` and `held_out` columns."""
    total, own_fold, held_out = (
        f"get({sums_column}, {index}).{field}"
        for index in (N_FOLDS, "fold", "held_out")
    )
    return f"coalesce({total} - {own_fold} - if(fold = held_out, 0, {held_out}), 0) / {_FIXED_POINT_SCALE}"
