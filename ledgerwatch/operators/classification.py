"""Threshold-based classification metrics, computed from a DataFrame of ``model``, ``label`` and ``score``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.decisions import DECISION_THRESHOLD
from ledgerwatch.operators.ranking import class_counts_by_ledger_field

# The cells of the confusion matrix as (label, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_cells(weight: str = "1") -> list[Column]:
    """Return the four confusion matrix aggregates over ``label`` and ``pred``, weighting each row by ``weight``."""
    return [
        F.expr(f"sum(if(label = {label} AND pred = {pred}, {weight}, 0)) AS {name}")
        for name, (label, pred) in CONFUSION_CELLS.items()
    ]


def confusion_matrix(
    scores_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute each model's confusion matrix. ``n_skipped`` counts the rows with a null label or score."""
    predictions_df = scores_df.withColumn(
        "pred", (F.col("score") >= threshold).cast("int")
    )
    return predictions_df.groupBy("model").agg(
        *confusion_cells(), F.expr("count(*) - count(label, pred) AS n_skipped")
    )


def classification_report(
    scores_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class, plus accuracy and macro and weighted averages.

    A class is included if it occurs in the labels or the predictions. Undefined ratios default to 0.
    """
    metrics = ("precision", "recall", "f1")
    class_metrics_df = (
        confusion_matrix(scores_df, threshold)
        .selectExpr(
            "model",
            "stack(2, '0', tn, tn + fn, tn + fp, '1', tp, tp + fp, tp + fn) AS (item, correct, predicted, support)",
        )
        .filter("predicted + support > 0")
        .selectExpr(
            "*",
            "coalesce(try_divide(correct, predicted), 0D) AS precision",
            "coalesce(try_divide(correct, support), 0D) AS recall",
            "2 * correct / (predicted + support) AS f1",
        )
    )

    def build_summary(item: str, metric_exprs: list[str]) -> Column:
        metric_cols = (
            F.expr(f"{expr} AS {metric}")
            for metric, expr in zip(metrics, metric_exprs, strict=True)
        )
        return F.struct(
            F.expr(f"'{item}' AS item"), *metric_cols, F.sum("support").alias("support")
        )

    summary_rows = F.array(
        build_summary(
            "accuracy", ["double(NULL)", "double(NULL)", "sum(correct) / sum(support)"]
        ),
        build_summary("macro avg", [f"avg({metric})" for metric in metrics]),
        build_summary(
            "weighted avg",
            [f"sum({metric} * support) / sum(support)" for metric in metrics],
        ),
    )
    class_rows = F.collect_list(F.struct("item", *metrics, "support"))
    report_df = class_metrics_df.groupBy("model").agg(
        F.concat(class_rows, summary_rows).alias("items")
    )
    return report_df.selectExpr("model", "inline(items)")


def calibration_curve(scores_df: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the mean score and observed fraud rate per model and equal-width score bin.

    The two match if the model is well calibrated. Class weights push the scores well above the observed rate.
    """
    score_bin = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    return (
        scores_df.dropna(subset=["label", "score"])
        .groupBy("model", score_bin.alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.sum("label").alias("n_fraud"),
            F.avg("score").alias("mean_score"),
        )
        .withColumn("fraud_share", F.col("n_fraud") / F.col("n"))
    )


def amounts_by_threshold(
    scores_df: DataFrame, ledger: DataFrame, step_percent: int = 5
) -> DataFrame:
    """Sum the detected fraud, missed fraud and false positive amounts per model and threshold (in percent).

    Rows are pre-aggregated by threshold bucket, so only the bucket totals are exploded across all thresholds.
    """
    thresholds = range(0, 101, step_percent)
    bucket_sql = (
        "CASE "
        + " ".join(
            f"WHEN score >= {pct / 100!r}D THEN {pct}" for pct in reversed(thresholds)
        )
        + " END"
    )
    bucket_totals_df = (
        class_counts_by_ledger_field(scores_df, ledger, "amount")
        .groupBy("model", F.expr(f"{bucket_sql} AS reached"))
        .agg(
            F.sum("n_fraud").alias("n_fraud"),
            F.sum("n_legit").alias("n_legit"),
            F.expr("sum(n_fraud * coalesce(rint(amount * 100), 0)) AS fraud_cents"),
            F.expr("sum(n_legit * coalesce(rint(amount * 100), 0)) AS legit_cents"),
        )
    )
    return (
        bucket_totals_df.withColumn("threshold_pct", F.explode(F.lit(list(thresholds))))
        .withColumn("flagged", F.expr("reached >= threshold_pct"))
        .groupBy("model", "threshold_pct")
        .agg(
            F.expr("sum(if(flagged, n_fraud, 0)) AS tp"),
            F.expr("sum(if(flagged, n_legit, 0)) AS fp"),
            F.expr("sum(if(flagged, fraud_cents, 0)) / 100 AS caught_amount"),
            F.expr("sum(if(flagged, 0, fraud_cents)) / 100 AS missed_amount"),
            F.expr("sum(if(flagged, legit_cents, 0)) / 100 AS held_amount"),
        )
    )
