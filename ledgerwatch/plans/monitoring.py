"""Batch jobs that monitor the topic and the live model."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import model_audits, monitoring
from ledgerwatch.operators.scoring import score_transactions
from ledgerwatch.plans.inputs import load_live_bundle, read_topic_messages
from ledgerwatch.sources.tables import MODEL_BUNDLES, read_ledger, read_table

# Transactions before this timestamp were never published to the topic.
PUBLISHING_BEGAN = "2024-11-01 00:00:00"


def alert_totals_every_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative processed and flagged counts at every 20th scored message."""
    return monitoring.totals_every_n_messages(
        _score_topic_messages(spark, data_dir), 20
    )


def daily_review_queue(
    spark: SparkSession, data_dir: str, *, length: int = 5
) -> DataFrame:
    """Select each day's highest-risk customers for review by fraud analysts."""
    return monitoring.build_review_queue(_score_topic_messages(spark, data_dir), length)


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each alert, for analyst review."""
    return model_audits.alert_reasons(
        read_topic_messages(spark, data_dir), load_live_bundle(spark, data_dir)
    )


def fraud_pattern_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's recall by fraud pattern: high amount, unusual hour, foreign and high velocity."""
    return model_audits.pattern_recall(
        read_ledger(spark, data_dir), load_live_bundle(spark, data_dir)
    )


def serving_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew: count predictions that flip because serving uses default history features."""
    return model_audits.serving_skew(
        read_ledger(spark, data_dir), load_live_bundle(spark, data_dir)
    )


def shadow_score_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shadow-score messages with the other saved models and compare their alerts with the live model's."""
    return model_audits.shadow_comparison(
        read_topic_messages(spark, data_dir), read_table(spark, data_dir, MODEL_BUNDLES)
    )


def delivery_reconciliation(
    spark: SparkSession, data_dir: str, *, since: str = PUBLISHING_BEGAN
) -> DataFrame:
    """Find transactions that are missing from the topic, duplicated on it, or missing from the ledger."""
    return monitoring.reconcile_deliveries(
        read_ledger(spark, data_dir), read_topic_messages(spark, data_dir), since
    )


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the amount distribution between the training data and the topic."""
    return monitoring.amount_drift(
        read_ledger(spark, data_dir), read_topic_messages(spark, data_dir)
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between transaction time and arrival on the topic, per day."""
    return monitoring.delivery_lag(read_topic_messages(spark, data_dir))


def _score_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_transactions(
        read_topic_messages(spark, data_dir), load_live_bundle(spark, data_dir)
    )
