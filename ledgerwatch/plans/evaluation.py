"""Jobs that evaluate models using their logged holdout scores."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.models import calibration
from ledgerwatch.operators import classification, ranking, significance
from ledgerwatch.sources.storage import output_folder, write_table
from ledgerwatch.sources.tables import LOGGED_SCORES, read_ledger, read_table


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models by AUC, average precision and fraud-class F1, and flag the best model."""
    return ranking.model_comparison(_read_scores(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC and average precision in one scan, for frequent checks on large logs."""
    return ranking.approx_model_metrics(_read_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's true negatives, false positives, false negatives and true positives."""
    return classification.confusion_matrix(_read_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class and average precision, recall and F1."""
    return classification.classification_report(_read_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve (true positive rate against false positive rate)."""
    return ranking.roc_curve(_read_scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall curve."""
    return ranking.precision_recall_curve(_read_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's calibration curve to check how well its scores match observed fraud rates."""
    return classification.calibration_curve(_read_scores(spark, data_dir))


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest two alert thresholds per model: one that reaches 90% recall and one that maximises F1."""
    return ranking.tune_thresholds(_read_scores(spark, data_dir))


def threshold_amount_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the transaction amounts of detected fraud, missed fraud and false positives at each threshold."""
    return classification.amounts_by_threshold(
        _read_scores(spark, data_dir), read_ledger(spark, data_dir)
    )


def metrics_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by merchant type to find where it underperforms."""
    return ranking.metrics_by_merchant(
        _read_scores(spark, data_dir), read_ledger(spark, data_dir)
    )


def recalibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each model's scores to observed fraud rates with a monotonic mapping, saved as ``calibration``."""
    scores = _read_scores(spark, data_dir)
    path = f"{output_folder(spark, output_dir, 'recalibration')}/calibration"
    calibration_table = write_table(calibration.fit_calibration(scores), path)
    return calibration.apply_calibration(
        scores.select("model", "transaction_id", "label", "score").distinct(),
        calibration_table,
    )


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of models for a statistically significant AUC difference on the same transactions."""
    return significance.auc_differences(_read_scores(spark, data_dir))


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOGGED_SCORES)
