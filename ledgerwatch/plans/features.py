"""Jobs that compute customer baselines, velocity metrics and model features from the ledger."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import (
    baselines,
    bursts,
    features,
    merchants,
    ranking,
    trimming,
    unusual,
)
from ledgerwatch.operators.ledger import get_latest_versions
from ledgerwatch.operators.refresh import FeatureStore
from ledgerwatch.plans.inputs import read_validated_lines
from ledgerwatch.plans.ledger import ingest_transaction_csv
from ledgerwatch.sources.csv_lines import valid_lines
from ledgerwatch.sources.storage import checkpoint, output_folder, stage, write_table
from ledgerwatch.sources.tables import MERCHANT_RATINGS, read_ledger, read_table

log = logging.getLogger(__name__)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive time, baseline, velocity, merchant and amount features for every transaction."""
    features_df = features.feature_table(read_ledger(spark, data_dir))
    log.info(
        "Model features, in order: %s", ", ".join(features.feature_names(features_df))
    )
    return features_df


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix: the label and 24 numeric features for each labelled row."""
    return features.build_feature_matrix(feature_table(spark, data_dir))


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each individual feature separates fraud from legitimate transactions."""
    return ranking.feature_separation(
        feature_matrix(spark, data_dir), features.MODEL_FEATURES
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time history features using only prior transactions."""
    return features.build_point_in_time_features(
        read_ledger(spark, data_dir), vocabulary=()
    ).select(
        "transaction_id",
        "customer_id",
        "transaction_dt",
        "n_prior",
        "cust_mean_amount",
        "cust_std_amount",
        "amount_zscore",
        "is_high_amount",
        "hours_since_last_txn",
        "txn_count_24h",
    )


def refresh_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored feature table from the incoming CSV lines.

    The table is built from the ledger if it does not exist in ``output_dir``. After that, features are recomputed
    and rewritten only for customers whose history has changed.
    """
    folder = output_folder(spark, output_dir, "refresh")
    feature_store = FeatureStore(spark, f"{folder}/features")
    feature_store.build_if_missing(read_ledger(spark, data_dir))
    feature_store.refresh(
        stage(
            get_latest_versions(ingest_transaction_csv(spark, data_dir, folder)),
            "updates",
        )
    )
    return feature_store.read()


def trailing_velocity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's transactions in a trailing 24-hour window, separately from later ones used in training."""
    return features.trailing_velocity(read_ledger(spark, data_dir))


def top_unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 transactions furthest above their customer's spending baseline."""
    return unusual.most_unusual(read_ledger(spark, data_dir))


def velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more transactions by one customer, with gaps of at most ten minutes."""
    return bursts.velocity_bursts(read_ledger(spark, data_dir))


def customer_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's amount mean and standard deviation to ``customer_baseline`` for downstream jobs."""
    baseline = baselines.compute_customer_baseline(read_ledger(spark, data_dir))
    return write_table(
        baseline, f"{output_folder(spark, output_dir, 'baseline')}/customer_baseline"
    )


def trimmed_customer_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baselines with outliers removed, so that one extreme amount does not mask later outliers."""
    return trimming.compute_trimmed_baseline(read_ledger(spark, data_dir))


def attach_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incoming transactions with customer baselines computed from the current ledger."""
    incoming = valid_lines(read_validated_lines(spark, data_dir)).select(
        "line_id", "transaction_id", "customer_id", "amount"
    )
    return baselines.attach_baseline(
        checkpoint(incoming),
        baselines.compute_customer_baseline(read_ledger(spark, data_dir)),
    )


def merchant_risk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the risk team's rating for each transaction's merchant type, falling back to the default."""
    transactions = read_ledger(spark, data_dir).select(
        "transaction_id", "merchant_type"
    )
    return merchants.with_rating(
        transactions, read_table(spark, data_dir, MERCHANT_RATINGS)
    )


def merchant_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save ``merchant_vocabulary``, then use it to one-hot encode each transaction's merchant type."""
    ledger = read_ledger(spark, data_dir)
    path = f"{output_folder(spark, output_dir, 'vocabulary')}/merchant_vocabulary"
    encoded = merchants.one_hot(
        ledger, write_table(merchants.fit_vocabulary(ledger), path)
    )
    return encoded.select("transaction_id", "merchant_index", "feature_name", "one_hot")
