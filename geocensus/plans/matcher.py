"""Train a classifier on reviewed pairs to predict whether a census label and a map ward are the same place."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.levels import WARD
from geocensus.operators import learning
from geocensus.operators.cleaning import normalize_labels
from geocensus.plans.boundaries import load_national_units
from geocensus.session import run_concurrently
from geocensus.sources.tables import InputSource, Tables
from geocensus.storage import OutputFolder, materialize


def _similarity_sql(column: str) -> str:
    """Return SQL for a column's Levenshtein similarity across a pair, rounded to 0.1 to limit distinct feature vectors."""
    normalized_distance = f"levenshtein({column}, unit.{column}) / greatest(length({column}), length(unit.{column}), 1)"
    return f"coalesce(round(1 - {normalized_distance}, 1), 0)"


def _equality_sql(template: str) -> str:
    """Return SQL testing whether an expression is equal on both sides of a pair; "{}" stands for the column qualifier."""
    return f"coalesce({template.format('')} = {template.format('unit.')}, false)"


PAIR_FEATURES = {
    "ward_likeness": _similarity_sql("ward_en"),
    "accented_likeness": _similarity_sql("ward"),
    "district_likeness": _similarity_sql("dist_en"),
    "city_likeness": _similarity_sql("city_en"),
    "same_key": _equality_sql("{}ward_en"),
    "same_title": _equality_sql("{}ward_title_en"),
    "same_number": _equality_sql(
        "nullif(regexp_extract({}ward_en, '[1-9][0-9]*', 0), '')"
    ),
    "map_is_numbered": "coalesce(unit.ward_en RLIKE '[0-9]', false)",
    "name_missing": "ward_en IS NULL OR unit.ward_en IS NULL",
}


def with_pair_features(pairs: DataFrame, inputs: InputSource) -> DataFrame:
    """Add the `PAIR_FEATURES` to pairs of census labels (`city`, `district`, `ward`) and a map ward `gid_3`."""
    wards = (
        load_national_units(inputs, WARD)
        .select("ward_id", F.struct(*WARD.match_columns))
        .toDF("gid_3", "unit")
    )
    joined = normalize_labels(pairs, WARD, inputs.rules).join(wards, "gid_3", "left")
    return joined.selectExpr(
        "*", *(f"double({sql}) AS {name}" for name, sql in PAIR_FEATURES.items())
    ).drop("unit")


def score_pairs(pairs: DataFrame, inputs: InputSource, model_path: str) -> DataFrame:
    """Add `score` and `predicted` to new pairs, using the model saved by `learned_matcher`."""
    model = LogisticRegressionModel.load(model_path)
    return _with_score(
        with_pair_features(pairs, inputs),
        learning.linear_score_sql(model, PAIR_FEATURES),
    )


def _with_score(pairs: DataFrame, log_odds_sql: str) -> DataFrame:
    scored = pairs.selectExpr(
        "*", f"round(1 / (1 + exp(-({log_odds_sql}))), 6) AS score"
    )
    return scored.selectExpr("*", "score >= 0.5 AS predicted")


def learned_matcher(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the match probability of each pair of a census label and a map ward, training on the labelled pairs.

    Each pair is scored by a logistic regression trained on the other folds; duplicate pairs are
    assigned to the same fold. A final model, trained on all labelled pairs, is saved for `score_pairs`.
    """
    tables = Tables(spark, data_dir)
    featurized = learning.with_fold(
        with_pair_features(tables.read("reviewed_pairs"), tables), *WARD.keys, "gid_3"
    )
    pairs = materialize(
        featurized.select("pair_id", "same_place", "fold", *PAIR_FEATURES)
    )
    # Add one synthetic positive and one negative example outside all folds, so a model can be fit however few labels exist.
    synthetic_exprs = [f"double(id) AS {name}" for name in ("label", *PAIR_FEATURES)]
    synthetic_examples = spark.range(2).selectExpr(
        "-1 AS fold", *synthetic_exprs, "1L AS count"
    )
    # Train on the few distinct feature vectors, weighted by count and in a deterministic order.
    labelled = pairs.filter("same_place IS NOT NULL").selectExpr(
        "*", "double(same_place) AS label"
    )
    example_counts = labelled.groupBy("fold", "label", *PAIR_FEATURES).count()
    training_data = materialize(
        example_counts.union(synthetic_examples)
        .repartition(1)
        .sortWithinPartitions(*example_counts.columns)
    )

    def train(df: DataFrame) -> LogisticRegressionModel:
        examples = df.select("label", "count", learning.feature_vector(PAIR_FEATURES))
        return LogisticRegression(
            weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
        ).fit(examples)

    def holdout_log_odds_sql(fold: int) -> str:
        return learning.linear_score_sql(
            train(training_data.filter(f"fold != {fold}")), PAIR_FEATURES
        )

    model_path = (
        OutputFolder.for_input(spark, data_dir, out_dir, "learned_matcher")
        .claim("matcher_model")
        .path
    )
    log_odds_sql, _ = run_concurrently(
        spark,
        [
            lambda: learning.out_of_fold_prediction_sql(pairs, holdout_log_odds_sql),
            lambda: train(training_data).write().overwrite().save(model_path),
        ],
    )
    return _with_score(pairs, log_odds_sql).select(
        "pair_id", "same_place", "score", "predicted"
    )
