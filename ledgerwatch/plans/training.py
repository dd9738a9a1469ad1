"""Jobs that split the ledger into training and test sets, fit classifiers and save them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.models import (
    fitting,
    observed,
    promotion,
    scaling,
    selection,
    validation,
)
from ledgerwatch.models.bundles import INPUTS_COLUMN, Bundle, load_bundle
from ledgerwatch.models.fitting import DEFAULT_SETTINGS, ModelSettings
from ledgerwatch.operators import ranking, sampling
from ledgerwatch.operators.features import (
    MODEL_FEATURES,
    build_feature_matrix,
    feature_table,
    build_point_in_time_features,
)
from ledgerwatch.operators.ledger import filter_labelled
from ledgerwatch.operators.merchants import with_rating
from ledgerwatch.operators.scoring import (
    with_history_inputs,
    with_prediction,
    with_serving_inputs,
)
from ledgerwatch.plans.inputs import load_live_bundle
from ledgerwatch.plans.ledger import upsert_csv_drops
from ledgerwatch.session import create_small_table
from ledgerwatch.sources.storage import output_folder, stage, write_table
from ledgerwatch.sources.tables import MERCHANT_RATINGS, read_ledger, read_table

log = logging.getLogger(__name__)

# Time-based splits train on transactions before this timestamp and test on the rest.
TEST_PERIOD_START = "2024-10-01 00:00:00"

# Challenger models are evaluated on transactions from this timestamp onward, which arrived after the ledger cutoff.
CHALLENGE_START = "2025-01-01 00:00:00"

_COEFFICIENT = {
    "feature": "string",
    "mean": "double",
    "scale": "double",
    "weight": "double",
}


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 20% of the labelled rows for testing, using exact stratification on the fraud label."""
    ledger = read_ledger(spark, data_dir)
    return build_feature_matrix(
        ledger, names=(), split=sampling.stratified_split(ledger)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights so that the fraud and legitimate classes contribute equally to training."""
    return sampling.class_weights(
        sampling.training_labels(read_ledger(spark, data_dir))
    )


def standard_scale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_from: str = TEST_PERIOD_START,
) -> DataFrame:
    """Fit a scaler on the training period, save it as ``scaler``, and standardise the features of all labelled rows."""
    folder = output_folder(spark, output_dir, "scaling")
    features = feature_table(read_ledger(spark, data_dir))
    matrix = write_table(
        build_feature_matrix(features, split=sampling.time_split(test_from)),
        f"{folder}/matrix",
    )
    scaler = scaling.fit_scaler(matrix.filter("split = 'train'"), MODEL_FEATURES)
    write_table(scaling.scaler_to_dataframe(spark, scaler), f"{folder}/scaler")
    return matrix.select("transaction_id", "split", *scaling.scale_features(scaler))


def fit_logistic(
    spark: SparkSession, data_dir: str, *, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a logistic regression on the training set and score all labelled rows."""
    matrix = _build_split_matrix(read_ledger(spark, data_dir))
    return _predict(
        matrix, fitting.fit_logistic(selection.get_training_set(matrix), settings)
    )


def fit_random_forest(
    spark: SparkSession, data_dir: str, *, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a random forest on the training set and score all labelled rows."""
    matrix = _build_split_matrix(read_ledger(spark, data_dir))
    return _predict(
        matrix, fitting.fit_random_forest(selection.get_training_set(matrix), settings)
    )


def fit_gradient_boosting(
    spark: SparkSession, data_dir: str, *, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit gradient-boosted trees on the training set and score all labelled rows."""
    matrix = _build_split_matrix(read_ledger(spark, data_dir))
    return _predict(
        matrix,
        fitting.fit_gradient_boosting(selection.get_training_set(matrix), settings),
    )


def top_feature_importances(
    spark: SparkSession, data_dir: str, *, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top 15 features by random forest feature importance."""
    matrix = _build_split_matrix(read_ledger(spark, data_dir))
    forest = fitting.fit_random_forest(selection.get_training_set(matrix), settings)
    return selection.get_top_features(forest.importances(spark))


def logistic_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression on all labelled rows and return its scaler statistics and coefficients.

    The model is saved as ``bundle``. The result is empty unless the ledger contains both classes.
    """
    folder = output_folder(spark, output_dir, "logistic")
    matrix = write_table(
        build_feature_matrix(feature_table(read_ledger(spark, data_dir))),
        f"{folder}/matrix",
    )
    try:
        training_set = fitting.TrainingSet.of(matrix)
    except fitting.MissingClassError:
        return create_small_table(spark, [], _COEFFICIENT)
    bundle = fitting.fit_logistic(training_set)
    bundle.save(spark, f"{folder}/bundle")
    return create_small_table(spark, bundle.coefficients(), _COEFFICIENT)


def train_and_select(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train all three classifiers, compare them on the same test set, and save the best as ``bundle``."""
    folder = output_folder(spark, output_dir, "training")
    return selection.train_and_select(
        read_ledger(spark, data_dir), folder, settings
    ).comparison


def score_unlabelled_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reload the best model from storage and score unlabelled transactions using full customer history.

    ``score_before_save`` comes from the in-memory model, to verify that the save/load round trip preserves scores.
    """
    folder = output_folder(spark, output_dir, "training")
    run = selection.select_best_model(read_ledger(spark, data_dir), folder, settings)
    reloaded_bundle = load_bundle(spark, run.winner_path)
    unlabelled = with_history_inputs(run.features.filter("is_fraud IS NULL"))
    return with_prediction(
        run.winner.score(unlabelled, "score_before_save"), reloaded_bundle
    ).select(
        "transaction_id",
        F.lit(reloaded_bundle.name).alias("model_name"),
        F.lit(len(reloaded_bundle.features)).alias("n_features"),
        F.lit(int(reloaded_bundle.has_scaler)).alias("has_scaler"),
        "score",
        "score_before_save",
        "pred",
    )


def out_of_time_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_from: str = TEST_PERIOD_START,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on earlier months and score later ones, using point-in-time features; also write ``metrics``."""
    folder = output_folder(spark, output_dir, "backtest")
    features = build_point_in_time_features(read_ledger(spark, data_dir))
    matrix = write_table(
        build_feature_matrix(features, split=sampling.time_split(test_from)),
        f"{folder}/matrix",
    )
    bundles = fitting.fit_classifiers(selection.get_training_set(matrix), settings)
    scores = write_table(
        selection.score_holdout(matrix, bundles.values()), f"{folder}/test_scores"
    )
    write_table(ranking.model_metrics(scores), f"{folder}/metrics")
    return scores


def fit_serving_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit gradient-boosted trees on the streaming scorer's features (no history) and save the model as ``bundle``."""
    ledger = read_ledger(spark, data_dir)
    features = with_serving_inputs(filter_labelled(ledger)).select(
        "transaction_id", "is_fraud", f"{INPUTS_COLUMN}.*"
    )
    matrix = build_feature_matrix(features, split=sampling.stratified_split(ledger))
    bundle = fitting.fit_gradient_boosting(selection.get_training_set(matrix), settings)
    bundle.save(spark, f"{output_folder(spark, output_dir, 'serving')}/bundle")
    return _predict(matrix, bundle)


def train_on_observed_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Select and save a model trained on observed merchant types and risk team ratings, then score labelled rows."""
    rated = with_rating(
        read_ledger(spark, data_dir), read_table(spark, data_dir, MERCHANT_RATINGS)
    )
    ledger = rated.drop("is_default").withColumnRenamed(
        "merchant_risk_score", "team_rating"
    )
    run = observed.select_on_observed(
        ledger, output_folder(spark, output_dir, "observed"), settings
    )
    return observed.rescore_with_best_model(run)


def cross_validate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare the classifiers with stratified 5-fold cross-validation; also write ``fold_metrics`` and ``summary``."""
    folder = output_folder(spark, output_dir, "cross-validation")
    matrix = build_feature_matrix(feature_table(read_ledger(spark, data_dir)))
    scores = validation.out_of_fold_scores(matrix, folder, settings)
    metrics = write_table(
        ranking.model_metrics(scores, keys=["model", "fold"]), f"{folder}/fold_metrics"
    )
    for row in sorted(
        write_table(validation.fold_summary(metrics), f"{folder}/summary").collect()
    ):
        log.info(
            "%s: mean AUC %.4f, deviation %.4f%s",
            row.model,
            row.mean_auc,
            row.std_auc,
            ", best" * row.is_best,
        )
    return scores


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_from: str = CHALLENGE_START,
) -> DataFrame:
    """Retrain on the updated ledger; promote the challenger to ``in_service`` only if it outperforms the live model."""
    folder = output_folder(spark, output_dir, "retraining")
    updated_ledger = upsert_csv_drops(spark, data_dir, folder)
    return promotion.train_and_evaluate_challenger(
        updated_ledger, load_live_bundle(spark, data_dir), test_from, folder
    )


def _build_split_matrix(ledger: DataFrame) -> DataFrame:
    return stage(
        build_feature_matrix(
            feature_table(ledger), split=sampling.stratified_split(ledger)
        ),
        "matrix",
    )


def _predict(matrix: DataFrame, bundle: Bundle) -> DataFrame:
    predictions = with_prediction(with_history_inputs(matrix), bundle)
    return predictions.select("transaction_id", "label", "split", "score", "pred")
