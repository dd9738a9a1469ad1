"""Ranking metrics for fraud scores: exact AUC, average precision, curves and threshold tuning.

All functions take a table of ``model``, ``label`` and ``score``. Rows with a null label or score are excluded, and
duplicates are counted. Tied scores are aggregated before sorting, and rows are never compared pairwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.decisions import DECISION_THRESHOLD
from ledgerwatch.functions.numeric import to_flag
from ledgerwatch.functions.text import quoted
from ledgerwatch.models import MODEL_NAMES
from ledgerwatch.operators.ordering import (
    AggregateFunction,
    FrameEnd,
    RunningAggregate,
    with_running_aggregates,
)
from ledgerwatch.sources.storage import checkpoint, stage

# Aggregates over ``threshold_counts``. For AUC, each fraud row counts lower-scored legitimate rows as 1 and ties as 0.5.
_AUC = "try_divide(sum(n_fraud * (all_legit - fp + n_legit / 2)), double(sum(n_fraud)) * sum(n_legit))"
_AVERAGE_PRECISION = "try_divide(sum(n_fraud * (tp / (tp + fp))), sum(n_fraud))"

# At a group's highest threshold, the only predicted positives are the rows with that score.
_IS_HIGHEST_SCORE = "tp + fp = n_fraud + n_legit"

# Approximate metrics bin scores by clipped log-odds, giving at most 37,889 bins per model.
_BINS_PER_LOG_ODDS = 512
_MAX_LOG_ODDS = 37


def class_counts_by(scores: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``n_fraud`` and ``n_legit`` per group, ignoring rows with a null label or score."""
    return _filter_valid_scores(scores).groupBy(*group_cols).agg(*_class_counts())


def class_counts_by_ledger_field(
    scores: DataFrame, ledger: DataFrame, field: str
) -> DataFrame:
    """Compute class counts per model, transaction and score, and left join one ledger column (null if unmatched).

    Duplicate log rows are aggregated before the join, so a frequently logged transaction cannot cause skew.
    """
    counts = class_counts_by(scores, "model", "transaction_id", "score")
    return counts.join(ledger.select("transaction_id", field), "transaction_id", "left")


def threshold_counts(
    score_counts: DataFrame,
    keys: Sequence[str] = ("model",),
    more: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add ``tp`` and ``fp`` to class counts per group and ``score``, using each score as an inclusive threshold."""
    aggregates = {
        "fraud_below": RunningAggregate(
            AggregateFunction.SUM, F.col("n_fraud"), FrameEnd.PREVIOUS_ROW
        ),
        "legit_below": RunningAggregate(
            AggregateFunction.SUM, F.col("n_legit"), FrameEnd.PREVIOUS_ROW
        ),
        "all_fraud": RunningAggregate(
            AggregateFunction.SUM, F.col("n_fraud"), FrameEnd.LAST_ROW
        ),
        "all_legit": RunningAggregate(
            AggregateFunction.SUM, F.col("n_legit"), FrameEnd.LAST_ROW
        ),
        **(more or {}),
    }
    cumulative_counts = with_running_aggregates(
        score_counts, aggregates, keys=keys, order=["score"]
    )
    return cumulative_counts.selectExpr(
        "*", "all_fraud - fraud_below AS tp", "all_legit - legit_below AS fp"
    )


def model_metrics(
    scores: DataFrame,
    threshold: float = DECISION_THRESHOLD,
    keys: Sequence[str] = ("model",),
) -> DataFrame:
    """Compute exact ROC AUC, uninterpolated average precision and fraud-class F1 at ``threshold`` for each group."""
    tp = _flagged_count_sql("n_fraud", threshold)
    fp = _flagged_count_sql("n_legit", threshold)
    return (
        threshold_counts(class_counts_by(scores, *keys, "score"), keys)
        .groupBy(*keys)
        .agg(
            *_size_aggregates(),
            F.expr(f"{_AUC} AS auc"),
            F.expr(f"{_AVERAGE_PRECISION} AS avg_precision"),
            F.expr(
                f"coalesce(try_divide(2 * {tp}, {tp} + {fp} + sum(n_fraud)), 0D) AS f1_fraud"
            ),
        )
    )


def select_best_model(metrics: DataFrame) -> DataFrame:
    """Return the row with the highest AUC. Ties prefer the simplest built-in model, then other models by name."""
    priority = F.array_position(F.lit(list(MODEL_NAMES)), F.col("model"))
    return (
        metrics.filter("auc IS NOT NULL")
        .orderBy(F.desc("auc"), priority == 0, priority, "model")
        .limit(1)
    )


def model_comparison(
    scores: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute ``model_metrics`` and flag the best model with ``is_best``."""
    return with_best_model_flag(model_metrics(scores, threshold))


def with_best_model_flag(metrics: DataFrame) -> DataFrame:
    """Add ``is_best``, set to 1 for the model chosen by ``select_best_model``."""
    metrics = checkpoint(metrics)
    best_model = select_best_model(metrics).select("model").scalar()
    return metrics.withColumn(
        "is_best", F.col("model").eqNullSafe(best_model).cast("int")
    )


def roc_curve(scores: DataFrame) -> DataFrame:
    """Compute each model's ROC curve, including the origin and dropping intermediate points between equal steps."""
    next_lower = RunningAggregate(
        AggregateFunction.MAX,
        F.struct("score", "n_fraud", "n_legit"),
        FrameEnd.PREVIOUS_ROW,
    )
    thresholds = _model_thresholds(scores, {"next_lower": next_lower}).filter(
        f"{_IS_HIGHEST_SCORE} OR next_lower IS NULL OR next_lower.n_fraud != n_fraud OR next_lower.n_legit != n_legit"
    )
    return _curve_points(thresholds).selectExpr(
        "model",
        "threshold",
        "fp",
        "tp",
        "try_divide(fp, all_legit) AS fpr",
        "try_divide(tp, all_fraud) AS tpr",
    )


def precision_recall_curve(scores: DataFrame) -> DataFrame:
    """Compute each model's precision and recall at every distinct score, plus an endpoint at precision 1, recall 0."""
    return _curve_points(_model_thresholds(scores)).selectExpr(
        "model",
        "threshold",
        "fp",
        "tp",
        "if(threshold IS NULL, 1D, tp / (tp + fp)) AS precision",
        "if(threshold IS NULL, 0D, try_divide(tp, all_fraud)) AS recall",
    )


def tune_thresholds(scores: DataFrame, min_recall_percent: int = 90) -> DataFrame:
    """Select two thresholds per model: the highest that meets the target recall, and the one that maximizes F1."""
    candidates = (
        _model_thresholds(scores)
        .filter("all_fraud > 0")
        .selectExpr(
            "model",
            f"100 * tp >= {min_recall_percent} * all_fraud AS recalls_enough",
            """struct(score AS threshold, tp, fp, fraud_below AS fn, tp / (tp + fp) AS precision,
                      tp / all_fraud AS recall, 2 * tp / (tp + fp + all_fraud) AS f1) AS point""",
        )
    )
    operating_points = candidates.groupBy("model").agg(
        F.expr(
            f"max(point) FILTER (WHERE recalls_enough) AS recall_{min_recall_percent}"
        ),
        F.expr("max_by(point, (point.f1, point.threshold)) AS best_f1"),
    )
    return operating_points.unpivot("model", None, "goal", "point").select(
        "model", "goal", "point.*"
    )


def metrics_by_merchant(
    scores: DataFrame, ledger: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute AUC, recall and false positive rate per model and merchant type."""
    keys = ["model", "merchant_type"]
    score_counts = (
        class_counts_by_ledger_field(scores, ledger, "merchant_type")
        .filter("merchant_type IS NOT NULL")
        .groupBy(*keys, "score")
        .agg(F.sum("n_fraud").alias("n_fraud"), F.sum("n_legit").alias("n_legit"))
    )
    return (
        threshold_counts(score_counts, keys)
        .groupBy(*keys)
        .agg(
            *_size_aggregates(),
            F.expr(f"{_AUC} AS auc"),
            F.expr(
                f"try_divide({_flagged_count_sql('n_fraud', threshold)}, sum(n_fraud)) AS recall"
            ),
            F.expr(
                f"try_divide({_flagged_count_sql('n_legit', threshold)}, sum(n_legit)) AS false_alarm_rate"
            ),
        )
    )


def feature_separation(matrix: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute each feature's per-class mean and univariate AUC."""
    feature_values = matrix.select(
        "label",
        F.posexplode(F.array(*map(quoted, feature_names))).alias("place", "score"),
    )
    separation = (
        threshold_counts(class_counts_by(feature_values, "place", "score"), ["place"])
        .groupBy("place")
        .agg(
            F.expr("try_divide(sum(score * n_legit), sum(n_legit)) AS mean_legit"),
            F.expr("try_divide(sum(score * n_fraud), sum(n_fraud)) AS mean_fraud"),
            F.expr(f"{_AUC} AS auc"),
        )
    )
    features = matrix.sparkSession.tvf.posexplode(F.lit(list(feature_names))).toDF(
        "place", "feature"
    )
    return features.join(F.broadcast(separation), "place", "left").drop("place")


def approx_model_metrics(
    scores: DataFrame, auc_tolerance: float = 0.005, precision_tolerance: float = 0.01
) -> DataFrame:
    """Estimate AUC and average precision within the given absolute tolerances from a fixed-size histogram per model.

    The order within a bin is unknown, so each metric is the midpoint of its best-case and worst-case values.
    Models whose scores are concentrated in too few bins to meet the tolerances fall back to exact metrics.
    """
    pair_count_sql = "double(sum(n_fraud)) * sum(n_legit)"
    estimates = checkpoint(
        _score_bins(scores)
        .groupBy("model")
        .agg(
            *_size_aggregates(),
            F.expr(
                f"try_divide(sum(n_legit * (tp - n_fraud / 2)), {pair_count_sql}) AS auc"
            ),
            F.expr(
                "try_divide(sum(n_fraud * (best + worst) / 2), sum(n_fraud)) AS avg_precision"
            ),
            F.expr(
                f"try_divide(sum(if(mixed, n_legit * (n_fraud / 2), 0)), {pair_count_sql}) AS auc_error"
            ),
            F.expr(
                "try_divide(sum(n_fraud * (best - worst) / 2), sum(n_fraud)) AS precision_error"
            ),
        )
    )
    exceeds_tolerance = to_flag(
        (F.col("auc_error") > auc_tolerance)
        | (F.col("precision_error") > precision_tolerance)
    )
    valid_estimates = estimates.filter(exceeds_tolerance == 0).drop(
        "auc_error", "precision_error"
    )
    fallback_models = estimates.filter(exceeds_tolerance == 1).select("model")
    if fallback_models.isEmpty():
        return valid_estimates
    fallback_scores = scores.join(
        stage(fallback_models, "models"), "model", "left_semi"
    )
    return valid_estimates.unionByName(model_metrics(fallback_scores).drop("f1_fraud"))


def _score_bins(scores: DataFrame) -> DataFrame:
    """Compute class counts, cumulative ``tp`` and ``fp``, and ``best`` and ``worst`` precision per model and bin.

    A bin is ``mixed`` if it contains multiple distinct scores. Otherwise all its rows tie and its precision is exact.
    """
    log_odds = F.expr(
        f"greatest(ln(score), -{_MAX_LOG_ODDS}) - greatest(log1p(-score), -{_MAX_LOG_ODDS})"
    )
    descending_window = Window.partitionBy("model").orderBy(F.desc("bin"))
    return (
        _filter_valid_scores(scores)
        .groupBy("model", F.floor(log_odds * _BINS_PER_LOG_ODDS).alias("bin"))
        .agg(*_class_counts(), (F.min("score") < F.max("score")).alias("mixed"))
        .withColumns(
            {
                "tp": F.sum("n_fraud").over(descending_window),
                "fp": F.sum("n_legit").over(descending_window),
            }
        )
        .selectExpr(
            "*",
            "try_divide(tp, tp + fp - if(mixed, n_legit, 0)) AS best",
            "if(mixed, (tp - n_fraud + 1) / (tp - n_fraud + 1 + fp), tp / (tp + fp)) AS worst",
        )
    )


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter("label IS NOT NULL AND score IS NOT NULL")


def _class_counts() -> list[Column]:
    return [
        F.expr("count_if(label = 1) AS n_fraud"),
        F.expr("count_if(label = 0) AS n_legit"),
    ]


def _size_aggregates() -> list[Column]:
    return [F.expr("sum(n_fraud + n_legit) AS n"), F.sum("n_fraud").alias("n_fraud")]


def _flagged_count_sql(count_col: str, threshold: float) -> str:
    return f"sum(if(score >= {threshold!r}D, {count_col}, 0))"


def _model_thresholds(
    scores: DataFrame, more: Mapping[str, RunningAggregate] | None = None
) -> DataFrame:
    return threshold_counts(class_counts_by(scores, "model", "score"), more=more)


def _curve_points(thresholds: DataFrame) -> DataFrame:
    """Return one point per threshold. Each model's highest threshold also emits a point with no predicted positives."""
    point = "struct(score AS threshold, fp, tp)"
    origin = "struct(double(NULL) AS threshold, 0L AS fp, 0L AS tp)"
    points = (
        f"inline(if({_IS_HIGHEST_SCORE}, array({origin}, {point}), array({point})))"
    )
    return thresholds.selectExpr("model", "all_fraud", "all_legit", points)
