"""Isotonic calibration: fit a non-decreasing step function from model scores to observed labels."""

from collections.abc import Iterator

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.ranking import class_counts_by
from ledgerwatch.session import map_concurrently, create_small_table
from ledgerwatch.sources.storage import cached

CALIBRATION_SCHEMA = {
    "model": "string",
    "from_scores": "array<double>",
    "probabilities": "array<double>",
}

# Binary search for the last step that starts at or below the score, falling back to the first step.
_STEP_LOOKUP_SQL = """aggregate(
    sequence(int(log2(size(from_scores))), 0), 0,
    (place, bit) -> if(get(from_scores, place + shiftleft(1, bit)) <= score, place + shiftleft(1, bit), place))"""


def fit_calibration(scores: DataFrame) -> DataFrame:
    """Fit an isotonic regression for each model with labelled scores, returning one ``CALIBRATION_SCHEMA`` row each.

    Rows are pre-aggregated by score, and MLlib pools score ranges in parallel. Each step has a distinct fraud rate,
    so n rows produce at most about n ** (2 / 3) steps, and in practice about n ** (1 / 3).
    """
    spark = scores.sparkSession
    fraud_rates = class_counts_by(scores, "model", "score").selectExpr(
        "model",
        "score",
        "double(n_fraud + n_legit) AS n",
        "n_fraud / (n_fraud + n_legit) AS share",
    )

    def fit_isotonic(
        model_name: str,
    ) -> tuple[str, tuple[float, ...], tuple[float, ...]]:
        estimator = IsotonicRegression(
            featuresCol="score", labelCol="share", weightCol="n"
        )
        fitted = estimator.fit(fraud_rates.filter(F.col("model") == model_name))
        return model_name, *zip(
            *_extract_step_starts(
                fitted.boundaries.toArray().tolist(),
                fitted.predictions.toArray().tolist(),
            )
        )

    with cached(fraud_rates):
        model_names = [
            row.model
            for row in fraud_rates.select("model").dropna().distinct().collect()
        ]
        return create_small_table(
            spark,
            map_concurrently(spark, fit_isotonic, model_names),
            CALIBRATION_SCHEMA,
        )


def apply_calibration(scores: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add ``calibrated_prob``, which is null if the score is null or the model is missing from ``calibration``."""
    probability = F.expr(
        f"if(score IS NULL OR from_scores IS NULL, NULL, probabilities[{_STEP_LOOKUP_SQL}])"
    )
    return scores.join(calibration, "model", "left").select(
        *scores.columns, probability.alias("calibrated_prob")
    )


def _extract_step_starts(
    boundaries: list[float], predictions: list[float]
) -> Iterator[tuple[float, float]]:
    """Yield only the start of each step; MLlib stores both endpoints and interpolates between steps."""
    for boundary, prediction, previous in zip(
        boundaries, predictions, [None, *predictions]
    ):
        if prediction != previous:
            yield boundary, prediction
