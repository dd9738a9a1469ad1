"""Amount distributions per class: exact and approximate quartiles, box plots and histograms.

Spark's exact ``percentile`` collects all of a class's amounts in one task. This module pre-aggregates by amount
instead, then ranks the distinct amounts in range buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.numeric import to_cents, round_half_even
from ledgerwatch.operators.baselines import sample_std
from ledgerwatch.operators.condensing import WEIGHT_COLUMN, pre_aggregate, count_where
from ledgerwatch.operators.ledger import filter_labelled
from ledgerwatch.operators.ordering import (
    AggregateFunction,
    FrameEnd,
    RunningAggregate,
    with_running_aggregates,
)
from ledgerwatch.sources.storage import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Box plots include only amounts below this limit. An amount within the tolerance of a fence is not an outlier.
BOX_AMOUNT_LIMIT = 5000.0
_FENCE_TOLERANCE = 1e-6


def count_by_amount(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows as ``n`` per group and non-null amount in one scan, which is enough for exact order statistics."""
    return checkpoint(
        pre_aggregate(
            df.filter("amount IS NOT NULL"), *keys, "amount"
        ).withColumnRenamed(WEIGHT_COLUMN, "n")
    )


def rank_amounts(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``n_below`` (the group's count of smaller amounts) and the group totals ``n_total`` and ``total_cents``.

    Bucket width grows with the square root of the amount. Amounts are whole cents, so both the bucket count and the
    distinct amounts per bucket are bounded by the largest amount, regardless of the row count.
    """
    amount, n = F.col("amount"), F.col("n")
    aggregates = {
        "n_below": RunningAggregate(AggregateFunction.SUM, n, FrameEnd.PREVIOUS_ROW),
        "n_total": RunningAggregate(AggregateFunction.SUM, n, FrameEnd.LAST_ROW),
        "total_cents": RunningAggregate(
            AggregateFunction.SUM, to_cents(amount) * n, FrameEnd.LAST_ROW
        ),
    }
    bucket = F.floor(F.signum(amount) * F.sqrt(F.abs(amount)))
    return with_running_aggregates(
        counts_df, aggregates, keys=keys, order=["amount"], slices=bucket
    )


def amount_at(rank: Column) -> Column:
    """Aggregate ``rank_amounts`` output to the amount at a zero-based ``rank``, which may depend on ``n_total``."""
    return F.max(F.when(F.col("n_below") <= rank, F.col("amount")))


def summarize_amounts(ledger: DataFrame, digits: int | None = None) -> DataFrame:
    """Compute per-class count, mean, sample standard deviation, min, max and exact, linearly interpolated quartiles."""
    ranked_df = rank_amounts(
        count_by_amount(filter_labelled(ledger), ["is_fraud"]), ["is_fraud"]
    )
    stats = {
        "mean_amount": F.any_value("mean"),
        "std_amount": F.expr(
            "sqrt(try_divide(sum(n * pow(amount - mean, 2)), sum(n) - 1))"
        ),
        "min_amount": F.min("amount"),
        **{name: _quantile(probability) for name, probability in QUARTILES.items()},
        "max_amount": F.max("amount"),
    }
    if digits is not None:
        stats = {name: round_half_even(stat, digits) for name, stat in stats.items()}
    return (
        ranked_df.withColumn("mean", F.expr("total_cents / n_total / 100"))
        .groupBy("is_fraud")
        .agg(F.sum("n").alias("n"), *(stat.alias(name) for name, stat in stats.items()))
    )


def approx_amount_summary(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate ``summarize_amounts`` in one pass, with a relative rank error of at most ``1 / accuracy``.

    The ledger must not be pre-aggregated.
    """
    summary_df = (
        filter_labelled(ledger)
        .filter("amount IS NOT NULL")
        .groupBy("is_fraud")
        .agg(
            F.count("amount").alias("n"),
            F.avg("amount").alias("mean_amount"),
            sample_std("amount").alias("std_amount"),
            F.min("amount").alias("min_amount"),
            F.percentile_approx("amount", list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            F.max("amount").alias("max_amount"),
        )
    )
    quartiles = (
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return summary_df.select(
        "is_fraud",
        "n",
        "mean_amount",
        "std_amount",
        "min_amount",
        *quartiles,
        "max_amount",
    )


def compute_box_plot_stats(
    ledger: DataFrame, limit: float = BOX_AMOUNT_LIMIT
) -> DataFrame:
    """Compute per-class quartiles, whiskers (the furthest amounts within 1.5 IQR of the box) and outlier counts."""
    counts_df = count_by_amount(_filter_box_plot_rows(ledger, limit), ["is_fraud"])
    return (
        _with_outlier_side(counts_df, _compute_quartiles_and_fences(counts_df))
        .groupBy("is_fraud")
        .agg(
            F.sum("n").alias("n"),
            *(F.any_value(name).alias(name) for name in QUARTILES),
            F.expr(
                "least(min(q1), min(amount) FILTER (WHERE side IS NULL)) AS whisker_low"
            ),
            F.expr(
                "greatest(max(q3), max(amount) FILTER (WHERE side IS NULL)) AS whisker_high"
            ),
            F.expr("sum(if(side = 'low', n, 0)) AS n_low"),
            F.expr("sum(if(side = 'high', n, 0)) AS n_high"),
        )
    )


def find_outliers(ledger: DataFrame, limit: float = BOX_AMOUNT_LIMIT) -> DataFrame:
    """Return transactions outside the ``compute_box_plot_stats`` whiskers, with the ``side`` and ``fence`` crossed."""
    filtered_df = _filter_box_plot_rows(ledger, limit)
    outliers_df = _with_outlier_side(
        filtered_df,
        _compute_quartiles_and_fences(count_by_amount(filtered_df, ["is_fraud"])),
    ).filter("side IS NOT NULL")
    fence_sql = "if(side = 'low', low_fence, high_fence) AS fence"
    return outliers_df.selectExpr(
        "transaction_id", "customer_id", "is_fraud", "amount", "side", fence_sql
    )


def compute_histogram(ledger: DataFrame, bins: int = 50) -> DataFrame:
    """Compute counts and densities for equal-width bins over each class's amount range, including empty bins.

    Both broadcast tables are small: one row per class, and one row per class and bin.
    """
    labelled_df = filter_labelled(ledger).filter("amount IS NOT NULL")
    min_amount = F.min("amount")
    max_amount = F.max("amount")
    padding = F.when(min_amount == max_amount, 0.5).otherwise(0.0)
    ranges_df = checkpoint(
        labelled_df.groupBy("is_fraud")
        .agg(
            (min_amount - padding).alias("lowest"),
            (max_amount + padding).alias("highest"),
            count_where(labelled_df).alias("n_total"),
        )
        .withColumn("width", F.expr("highest - lowest") / bins)
    )
    # Dividing by the width can be off by one for an amount on a bin edge, so correct the estimate against the edges.
    corrected_bin = F.expr(
        "guess - int(amount < lowest + guess * width) + int(amount >= lowest + (guess + 1) * width)"
    )
    counts_df = (
        labelled_df.join(F.broadcast(ranges_df), "is_fraud")
        .withColumn("guess", F.expr("int(try_divide(amount - lowest, width))"))
        .groupBy("is_fraud", F.least(corrected_bin, F.lit(bins - 1)).alias("bin"))
        .agg(count_where(labelled_df).alias("n"))
    )
    all_bins_df = ranges_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins_df.join(
        F.broadcast(counts_df), ["is_fraud", "bin"], "left"
    ).selectExpr(
        "is_fraud",
        "bin",
        "lowest + bin * width AS lo",
        f"if(bin = {bins - 1}, highest, lowest + (bin + 1) * width) AS hi",
        "coalesce(n, 0) AS n",
        "try_divide(coalesce(n, 0), n_total * width) AS density",
    )


def _quantile(probability: float) -> Column:
    position = (F.col("n_total") - 1) * probability
    lower = amount_at(F.floor(position))
    upper = amount_at(F.ceil(position))
    return lower + (upper - lower) * F.any_value(position - F.floor(position))


def _filter_box_plot_rows(ledger: DataFrame, limit: float) -> DataFrame:
    return filter_labelled(ledger).filter(F.col("amount") < limit)


def _compute_quartiles_and_fences(counts_df: DataFrame) -> DataFrame:
    """Compute the quartiles and Tukey fences, with one row for each of the two classes."""
    return (
        rank_amounts(counts_df, ["is_fraud"])
        .groupBy("is_fraud")
        .agg(
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            )
        )
        .selectExpr(
            "*",
            "q1 - 1.5D * (q3 - q1) AS low_fence",
            "q3 + 1.5D * (q3 - q1) AS high_fence",
        )
    )


def _with_outlier_side(df: DataFrame, fences_df: DataFrame) -> DataFrame:
    """Join each class's quartiles and fences, and add ``side``: 'low' or 'high' for outliers, otherwise null."""
    distance_below = F.expr("low_fence - amount")
    distance_above = F.expr("amount - high_fence")
    side = F.when(distance_below > _FENCE_TOLERANCE, "low").when(
        distance_above > _FENCE_TOLERANCE, "high"
    )
    return df.join(F.broadcast(fences_df), "is_fraud").withColumn("side", side)
