"""Audits of saved models: training-serving skew, recall by fraud pattern, shadow comparison and alert explanations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.decisions import DECISION_THRESHOLD
from ledgerwatch.functions.numeric import percent
from ledgerwatch.functions.temporal import add_seconds
from ledgerwatch.models.bundles import (
    LIVE_MODEL,
    Bundle,
    LogisticBundle,
    get_bundle_by_name,
)
from ledgerwatch.operators.bursts import MAX_GAP_SECONDS
from ledgerwatch.operators.features import feature_table
from ledgerwatch.operators.ledger import filter_labelled
from ledgerwatch.operators.scoring import (
    score_with_bundles,
    with_history_inputs,
    with_prediction,
    with_serving_inputs,
)


def serving_skew(ledger_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Score every transaction with and without customer history, and count each combination of predictions."""
    score_diff = F.abs(F.col("history_score") - F.col("serving_score"))
    return (
        _score_with_and_without_history(ledger_df, bundle)
        .groupBy("history_pred", "serving_pred")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
            F.count_if(F.col("is_fraud") == 0).alias("n_legit"),
            F.avg(score_diff).alias("mean_abs_gap"),
            F.max(score_diff).alias("max_abs_gap"),
        )
    )


def pattern_recall(ledger_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Compute each known fraud pattern's fraud rate, and its recall with and without customer history.

    A labelled transaction counts under every pattern it matches, or under 'none'.
    """
    patterns = {
        "high_amount": F.col("is_high_amount") == 1,
        "odd_hour": F.col("is_night") == 1,
        "foreign": F.col("is_foreign") == 1,
        "velocity": F.col("transaction_dt")
        <= add_seconds(F.col("prev_txn_dt"), MAX_GAP_SECONDS),
    }
    matched_patterns = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in patterns.items())
    )
    is_fraud = F.col("is_fraud") == 1
    return (
        filter_labelled(_score_with_and_without_history(ledger_df, bundle))
        .withColumn(
            "pattern",
            F.explode(
                F.split(
                    F.when(matched_patterns == "", "none").otherwise(matched_patterns),
                    ",",
                )
            ),
        )
        .groupBy("pattern")
        .agg(
            F.count("*").alias("n_labelled"),
            F.count_if(is_fraud).alias("n_fraud"),
            percent(F.count_if(is_fraud), F.count("*")).alias("fraud_rate"),
            F.avg(F.when(is_fraud, F.col("serving_pred"))).alias("serving_recall"),
            F.avg(F.when(is_fraud, F.col("history_pred"))).alias("history_recall"),
        )
    )


def shadow_comparison(
    messages_df: DataFrame,
    registry_df: DataFrame,
    incumbent: str = LIVE_MODEL,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Score messages with all registered bundles in one pass, counting alerts gained and lost versus the incumbent."""
    incumbent_df = get_bundle_by_name(registry_df, incumbent).score(
        with_serving_inputs(messages_df), "incumbent_score"
    )
    scores_df = score_with_bundles(incumbent_df, registry_df).select(
        "model_name", "score", "incumbent_score"
    )
    candidate_flagged = F.col("score") >= threshold
    incumbent_flagged = F.col("incumbent_score") >= threshold
    # Add a null-score row per bundle so that each appears in the output even if there are no messages.
    return (
        scores_df.unionByName(
            registry_df.select("model_name"), allowMissingColumns=True
        )
        .groupBy("model_name")
        .agg(
            F.count("score").alias("processed"),
            F.count_if(candidate_flagged).alias("flagged"),
            F.count_if(candidate_flagged & ~incumbent_flagged).alias("gained"),
            F.count_if(incumbent_flagged & ~candidate_flagged).alias("lost"),
            F.avg("score").alias("mean_prob"),
        )
    )


def alert_reasons(
    messages_df: DataFrame,
    bundle: LogisticBundle,
    n_reasons: int = 3,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return the features that most increase each flagged message's log-odds, ranked from 1, breaking ties by name."""
    inputs_df = with_serving_inputs(messages_df)
    alerts_df = with_prediction(inputs_df, bundle, threshold).filter("pred = 1")
    contributions = (
        F.struct((-F.expr(log_odds)).alias("descending"), F.lit(name).alias("feature"))
        for name, log_odds in zip(
            bundle.features, bundle.contributions(inputs_df), strict=True
        )
    )
    top_contributions = F.slice(F.sort_array(F.array(*contributions)), 1, n_reasons)
    return (
        alerts_df.select(
            "message_id",
            "transaction_id",
            F.posexplode(top_contributions).alias("place", "term"),
        )
        .selectExpr(
            "message_id",
            "transaction_id",
            "place + 1 AS reason_rank",
            "term.feature",
            "-term.descending AS log_odds",
        )
        .filter("log_odds > 0")
    )


def _score_with_and_without_history(ledger_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Return the feature table with scores and predictions from the row alone ('serving') and with its 'history'."""
    serving_df = with_prediction(with_serving_inputs(ledger_df), bundle).selectExpr(
        *ledger_df.columns, "score AS serving_score", "pred AS serving_pred"
    )
    history_df = with_prediction(with_history_inputs(feature_table(serving_df)), bundle)
    return history_df.withColumnsRenamed(
        {"score": "history_score", "pred": "history_pred"}
    )
