"""Build and merge per-customer spending baselines, and compare new transactions against them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import signals
from ledgerwatch.functions.numeric import to_flag, mean_amount
from ledgerwatch.operators.customers import SkewSplit


def sample_std(col_name: str) -> Column:
    """Return a sample standard deviation aggregate: null for fewer than two values, exactly 0 if all are equal."""
    return F.stddev_samp(col_name) * to_flag(F.min(col_name) < F.max(col_name))


def baseline_aggregates() -> list[Column]:
    """Return the ``cust_mean_amount`` and ``cust_std_amount`` aggregates for a customer's transactions."""
    return [
        mean_amount(F.col("amount")).alias("cust_mean_amount"),
        sample_std("amount").alias("cust_std_amount"),
    ]


def compute_customer_baseline(transactions_df: DataFrame) -> DataFrame:
    """Compute each customer's row count, and the count, mean and sample standard deviation of non-null amounts."""
    count_aggregates = [
        F.count("*").alias("n_txns"),
        F.count("amount").alias("n_amounts"),
    ]
    return transactions_df.groupBy("customer_id").agg(
        *count_aggregates, *baseline_aggregates()
    )


def merge_baselines(baselines_df: DataFrame) -> DataFrame:
    """Merge a few partial baselines per customer, built from disjoint transactions, without rescanning the source.

    The total sum of squares is the sum of the within-group and between-group sums of squares. Every column
    prefixed with ``n_`` is summed.
    """
    customer_window = Window.partitionBy("customer_id")
    n = F.col("n_amounts")
    mean = F.col("cust_mean_amount")
    reference_mean = F.col("anchor")
    # Centre on one of the means so that the pooled mean is exact when all of them are equal.
    pooled_mean = reference_mean + F.try_divide(
        F.sum(n * (mean - reference_mean)).over(customer_window),
        F.sum(n).over(customer_window),
    )
    ss_within = (n - 1) * F.pow(F.coalesce("cust_std_amount", F.lit(0.0)), 2)
    ss_between = n * F.pow(mean - F.col("pooled_mean"), 2)
    return (
        baselines_df.withColumn("anchor", F.min(mean).over(customer_window))
        .withColumn("pooled_mean", pooled_mean)
        .groupBy("customer_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in baselines_df.columns
                if name.startswith("n_")
            ),
            F.any_value("pooled_mean").alias("cust_mean_amount"),
            F.sqrt(F.try_divide(F.sum(ss_within + ss_between), F.sum(n) - 1)).alias(
                "cust_std_amount"
            ),
        )
    )


def attach_baseline(transactions_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Add the customer's baseline mean and standard deviation, the z-score and the high-amount flag to every row.

    A null standard deviation defaults to 1, which reduces the z-score to the difference from the mean.
    """
    lookup_df = baseline_df.select("customer_id", "cust_mean_amount", "cust_std_amount")
    amount = F.col("amount")
    mean = F.col("cust_mean_amount")
    std = F.expr("coalesce(cust_std_amount, 1D)")
    return (
        SkewSplit.split(transactions_df)
        .join(lookup_df)
        .rows()
        .select(
            *transactions_df.columns,
            mean,
            std.alias("cust_std_amount"),
            signals.amount_zscore(amount, mean, std).alias("amount_zscore"),
            signals.is_high_amount(amount, mean).alias("is_high_amount"),
        )
    )
