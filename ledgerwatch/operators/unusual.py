"""Find the transactions with the highest amount z-scores relative to their customer's baseline.

The result is a small subset of the feature table, computed without building the full table. Baselines identify the
candidate customers, and history is looked up only for the top N transactions. No transactions are shuffled unless
a very large number of customers tie.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import signals
from ledgerwatch.operators.baselines import baseline_aggregates
from ledgerwatch.operators.customers import join_customers
from ledgerwatch.operators.ordering import rank_top_n
from ledgerwatch.sources.storage import checkpoint


def most_unusual(ledger: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` transactions by ``amount_zscore``, with recency, trailing count and merchant risk."""
    zscore = signals.amount_zscore(
        F.col("amount"), F.col("cust_mean_amount"), F.col("cust_std_amount")
    )
    scored = join_customers(
        ledger, _get_candidate_baselines(ledger, n), "inner"
    ).withColumn("amount_zscore", zscore)
    order = [F.desc("amount_zscore"), "transaction_id"]
    outliers = rank_top_n(
        scored.filter("amount_zscore IS NOT NULL"), n, "unusual_rank", order
    ).select(
        "transaction_id",
        "unusual_rank",
        "customer_id",
        "amount",
        "amount_zscore",
        "transaction_dt",
        "merchant_type",
    )
    return (
        _with_recent_activity(checkpoint(outliers), ledger)
        .withColumn(
            "merchant_risk_score", signals.merchant_risk(F.col("merchant_type"))
        )
        .drop("transaction_dt", "merchant_type")
    )


def _get_candidate_baselines(ledger: DataFrame, n: int) -> DataFrame:
    """Return baselines for the top ``n`` customers by maximum amount z-score, including ties."""
    baselines = ledger.groupBy("customer_id").agg(
        *baseline_aggregates(), F.max("amount").alias("largest")
    )
    max_zscore = signals.amount_zscore(
        F.col("largest"), F.col("cust_mean_amount"), F.col("cust_std_amount")
    )
    scored_baselines = checkpoint(
        baselines.fillna(1.0, "cust_std_amount").withColumn("peak", max_zscore)
    )
    cutoff = (
        scored_baselines.orderBy(F.desc("peak")).limit(n).agg(F.min("peak")).first()[0]
    )
    return scored_baselines.filter(F.col("peak") >= F.lit(cutoff))


def _with_recent_activity(outliers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add recent activity by broadcasting the few outliers and aggregating their customers' history map-side."""
    lookback_windows = outliers.selectExpr(
        "unusual_rank",
        "customer_id",
        "transaction_id AS own_id",
        "transaction_dt AS now",
        "transaction_dt - INTERVAL 24 HOURS AS day_before",
    )
    activity = (
        ledger.filter(
            F.col("customer_id").isin(
                [row.customer_id for row in lookback_windows.collect()]
            )
        )
        .join(F.broadcast(lookback_windows), "customer_id")
        .filter("transaction_dt <= now")
        .groupBy("unusual_rank")
        .agg(
            F.expr(
                "max(transaction_dt) FILTER (WHERE transaction_dt < now OR transaction_id < own_id) AS previous"
            ),
            F.expr("count_if(transaction_dt > day_before) AS trailing_count"),
        )
    )
    hours_since_last = signals.hours_since(
        F.col("previous"), F.col("transaction_dt")
    ).alias("hours_since_last_txn")
    return activity.join(F.broadcast(outliers), "unusual_rank").select(
        *outliers.columns, hours_since_last, "trailing_count"
    )
