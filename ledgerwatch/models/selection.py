"""Model selection: train the classifiers on a ledger, evaluate them on a holdout set and save the best."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.decisions import predict_label
from ledgerwatch.functions.text import quoted
from ledgerwatch.models import RANDOM_FOREST
from ledgerwatch.models.bundles import Bundle
from ledgerwatch.models.fitting import (
    DEFAULT_SETTINGS,
    MissingClassError,
    ModelSettings,
    TrainingSet,
    fit_classifiers,
)
from ledgerwatch.operators import classification, ranking
from ledgerwatch.operators.features import (
    MODEL_FEATURES,
    build_feature_matrix,
    feature_table,
)
from ledgerwatch.operators.ordering import rank_top_n
from ledgerwatch.operators.sampling import stratified_split
from ledgerwatch.operators.scoring import with_history_inputs
from ledgerwatch.sources.storage import write_table, write_tables


@dataclass(frozen=True)
class ModelSelectionResult:
    """Outputs of a training run. The DataFrames are materialised, so they are cheap to read again."""

    bundles: Mapping[str, Bundle]
    winner: Bundle
    winner_path: str
    names: Mapping[str, str]
    features: DataFrame
    matrix: DataFrame
    test_scores: DataFrame
    comparison: DataFrame


def get_training_set(
    matrix_df: DataFrame, feature_cols: Sequence[str] = MODEL_FEATURES
) -> TrainingSet:
    """Return the 'train' split of a materialised feature matrix."""
    return TrainingSet.of(matrix_df.filter("split = 'train'"), feature_cols)


def score_holdout(
    matrix_df: DataFrame,
    bundles: Iterable[Bundle],
    feature_cols: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Score the 'test' split in one pass, returning ``model``, ``transaction_id``, ``label``, ``score`` and ``pred``."""
    scored_df = with_history_inputs(matrix_df.filter("split = 'test'"), feature_cols)
    score_cols = []
    for bundle in bundles:
        scored_df = bundle.score(scored_df, bundle.name)
        score_cols.append(quoted(bundle.name))
    unpivoted_df = scored_df.unpivot(
        ["transaction_id", "label"], score_cols, "model", "score"
    )
    return unpivoted_df.select(
        "model",
        "transaction_id",
        "label",
        "score",
        predict_label(F.col("score")).alias("pred"),
    )


def get_top_features(importances_df: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` most important features, ranked from 1."""
    ranked_df = rank_top_n(
        importances_df, n, "importance_rank", [F.desc("importance"), "feature"]
    )
    return ranked_df.select("importance_rank", "feature", "importance")


def select_best_model(
    ledger: DataFrame, output_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> ModelSelectionResult:
    """Fit all models on one stratified split, and save the one with the best test AUC as ``bundle``.

    The supporting ``features``, ``test_scores`` and ``model_comparison`` tables are also written to ``output_dir``.
    """
    return select_best_model_from_features(
        feature_table(ledger),
        {name: name for name in MODEL_FEATURES},
        output_dir,
        settings,
    )


def select_best_model_from_features(
    features_df: DataFrame,
    name_mapping: Mapping[str, str],
    output_dir: str,
    settings: ModelSettings,
) -> ModelSelectionResult:
    """Run the same selection as ``select_best_model`` on any feature table.

    ``name_mapping`` maps the input columns, in order, to the feature names used in the bundles.
    """
    features_df = write_table(features_df, f"{output_dir}/features")
    feature_cols = list(name_mapping)
    matrix_df = build_feature_matrix(
        features_df, feature_cols, split=stratified_split(features_df)
    )
    training_set = get_training_set(matrix_df, feature_cols)
    bundles = fit_classifiers(training_set, settings)

    scores_df = write_table(
        score_holdout(matrix_df, bundles.values(), feature_cols),
        f"{output_dir}/test_scores",
    )
    comparison_df = write_table(
        _compare_models(scores_df, training_set.n_rows),
        f"{output_dir}/model_comparison",
    )
    best_row = comparison_df.filter("is_best = 1").first()
    if best_row is None:
        raise MissingClassError(
            "The test rows hold only one class, so the models cannot be compared."
        )
    bundles = {name: bundle.renamed(name_mapping) for name, bundle in bundles.items()}
    best_bundle = bundles[best_row.model]
    bundle_path = f"{output_dir}/bundle"
    best_bundle.save(features_df.sparkSession, bundle_path)
    return ModelSelectionResult(
        bundles,
        best_bundle,
        bundle_path,
        name_mapping,
        features_df,
        matrix_df,
        scores_df,
        comparison_df,
    )


def train_and_select(
    ledger: DataFrame, output_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> ModelSelectionResult:
    """Run ``select_best_model`` and write the evaluation reports.

    These are the ROC and precision-recall curves of all models, the best model's classification report and
    confusion matrix, and the random forest's top feature importances.
    """
    spark = ledger.sparkSession
    result = select_best_model(ledger, output_dir, settings)
    best_scores_df = result.test_scores.filter(F.col("model") == result.winner.name)
    reports = {
        "roc_curve": lambda: ranking.roc_curve(result.test_scores),
        "precision_recall_curve": lambda: ranking.precision_recall_curve(
            result.test_scores
        ),
        "classification_report": lambda: classification.classification_report(
            best_scores_df
        ),
        "confusion_matrix": lambda: classification.confusion_matrix(best_scores_df),
        "feature_importances": lambda: get_top_features(
            result.bundles[RANDOM_FOREST].importances(spark)
        ),
    }
    write_tables(spark, reports, output_dir)
    return result


def _compare_models(scores_df: DataFrame, n_train: int) -> DataFrame:
    return (
        ranking.model_comparison(scores_df)
        .join(classification.confusion_matrix(scores_df), "model")
        .select(
            "model",
            F.lit(n_train).cast("bigint").alias("n_train"),
            F.col("n").alias("n_test"),
            F.col("n_fraud").alias("test_fraud"),
            "auc",
            "avg_precision",
            "f1_fraud",
            *classification.CONFUSION_CELLS,
            "is_best",
        )
    )
