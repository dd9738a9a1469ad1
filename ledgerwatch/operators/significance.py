"""DeLong's test for a significant difference between two models' ROC AUCs on the same transactions.

A transaction's placement value is the fraction of the opposite class it is ranked correctly against. Placements are
computed from cumulative class counts over distinct scores, avoiding pairwise comparisons. They are stored as doubled
counts, so ties stay integral and differences are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.numeric import to_flag
from ledgerwatch.operators.ranking import class_counts_by, threshold_counts
from ledgerwatch.sources.storage import stage

_PAIR_KEYS = ["model_a", "model_b"]


def auc_differences(scores: DataFrame) -> DataFrame:
    """Compute each model pair's AUCs on shared labelled transactions, and the difference's standard error and z-score."""
    valid_scores = (
        scores.select("transaction_id", "label", "model", "score").dropna().distinct()
    )
    scores_a, scores_b = (
        valid_scores.toDF("transaction_id", "label", f"model_{side}", side)
        for side in "ab"
    )
    paired = (
        scores_a.join(scores_b, ["transaction_id", "label"])
        .filter("model_a < model_b")
        .drop("transaction_id")
    )
    paired = stage(paired, "shared-scores")

    score_counts = class_counts_by(
        paired.unpivot([*_PAIR_KEYS, "label"], ["a", "b"], "side", "score"),
        *_PAIR_KEYS,
        "side",
        "score",
    )
    placements = threshold_counts(score_counts, [*_PAIR_KEYS, "side"]).selectExpr(
        *_PAIR_KEYS,
        "side",
        "score",
        "array(2 * tp - n_fraud, 2 * legit_below + n_legit) AS by_label",
    )
    # Both join inputs are materialized so adaptive query execution can split partitions skewed by tied scores.
    placements = stage(placements, "placements")
    for side in "ab":
        lookup = placements.filter(F.col("side") == side).select(
            *_PAIR_KEYS, F.col("score").alias(side), "by_label"
        )
        paired = (
            paired.join(lookup, [*_PAIR_KEYS, side])
            .withColumn(side, F.expr("double(by_label[label])"))
            .drop("by_label")
        )

    pair_stats = paired.groupBy(_PAIR_KEYS).agg(
        F.expr("count_if(label = 1) AS n_fraud"),
        F.expr("count_if(label = 0) AS n_legit"),
        *(F.expr(f"avg({side}) FILTER (WHERE label = 1) AS {side}") for side in "ab"),
        _variance_of_mean_difference(1).alias("of_fraud"),
        _variance_of_mean_difference(0).alias("of_legit"),
    )
    return pair_stats.selectExpr(
        *_PAIR_KEYS,
        "n_fraud",
        "n_legit",
        *(f"try_divide({side}, 2 * n_legit) AS auc_{side}" for side in "ab"),
        "sqrt(try_divide(of_fraud, pow(2 * n_legit, 2)) + try_divide(of_legit, pow(2 * n_fraud, 2))) AS std_error",
    ).withColumn("z_score", F.expr("try_divide(auc_a - auc_b, std_error)"))


def _variance_of_mean_difference(label: int) -> Column:
    """Return the variance of a class's mean placement difference: null below two rows, exactly 0 if all are equal."""
    difference = F.when(F.col("label") == label, F.col("a") - F.col("b"))
    return F.try_divide(
        F.var_samp(difference) * to_flag(F.min(difference) < F.max(difference)),
        F.count(difference),
    )
