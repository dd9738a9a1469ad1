"""Pairwise Pearson correlations that handle nulls and constant columns.

MLlib's ``Correlation`` needs complete rows, and ``corr`` fails on a constant column in ANSI mode. Most of the ledger's
numeric columns are discrete with low cardinality, so one scan aggregates the moments of the amount for each
combination of their values, and all pairwise correlations are then computed from those groups.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import create_small_table
from ledgerwatch.sources.storage import checkpoint

DISCRETE_COLUMNS = ("hour_of_day", "day_of_week", "is_online", "is_foreign", "is_fraud")

_PAIR_KEYS = ["column_a", "column_b"]


def correlation_matrix(
    df: DataFrame,
    value_col: str = "amount",
    discrete_cols: Sequence[str] = DISCRETE_COLUMNS,
) -> DataFrame:
    """Return ``r`` per ordered column pair, over the ``n`` rows where both are non-null; null if either is constant."""
    pairs_df = (
        _compute_group_moments(df, value_col, discrete_cols)
        .select("*", F.explode("moments").alias("column_a", "a"))
        .select("n", "column_a", "a", F.explode("moments").alias("column_b", "b"))
        .filter("a.mean IS NOT NULL AND b.mean IS NOT NULL")
    )
    all_pairs_df = create_small_table(
        df.sparkSession,
        product([value_col, *discrete_cols], repeat=2),
        dict.fromkeys(_PAIR_KEYS, "string"),
    )
    return all_pairs_df.join(
        F.broadcast(_compute_pearson(pairs_df)), _PAIR_KEYS, "left"
    ).fillna(0, "n")


def _compute_group_moments(
    df: DataFrame, value_col: str, discrete_cols: Sequence[str]
) -> DataFrame:
    """Group by the discrete columns and return the row count ``n`` and a ``moments`` map keyed by column name."""

    def build_moments(
        mean: Column, variance: Column, min_value: Column, max_value: Column
    ) -> Column:
        fields = {
            "mean": mean,
            "variance": variance,
            "lowest": min_value,
            "highest": max_value,
        }
        return F.struct(
            *(value.cast("double").alias(name) for name, value in fields.items())
        )

    value_moments = build_moments(
        F.avg(value_col), F.var_pop(value_col), F.min(value_col), F.max(value_col)
    )
    discrete_moments = (
        build_moments(F.col(name), F.lit(0), F.col(name), F.col(name))
        for name in discrete_cols
    )
    moments_map = F.map_from_arrays(
        F.lit([value_col, *discrete_cols]), F.array(value_moments, *discrete_moments)
    )
    return checkpoint(
        df.groupBy(*discrete_cols, F.isnull(value_col)).agg(
            F.count("*").alias("n"), moments_map.alias("moments")
        )
    )


def _compute_pearson(pairs_df: DataFrame) -> DataFrame:
    """Compute ``r`` per pair. At most one column varies within a group, so covariance needs only the group means."""
    means_df = pairs_df.groupBy(_PAIR_KEYS).agg(
        F.expr("sum(n * a.mean) / sum(n) AS mean_a"),
        F.expr("sum(n * b.mean) / sum(n) AS mean_b"),
    )
    sums_df = (
        pairs_df.join(F.broadcast(means_df), _PAIR_KEYS)
        .groupBy(_PAIR_KEYS)
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(n * (a.mean - mean_a) * (b.mean - mean_b)) AS products"),
            F.expr("sum(n * (a.variance + pow(a.mean - mean_a, 2))) AS squares_a"),
            F.expr("sum(n * (b.variance + pow(b.mean - mean_b, 2))) AS squares_b"),
            F.expr(
                "min(a.lowest) < max(a.highest) AND min(b.lowest) < max(b.highest) AS both_vary"
            ),
        )
    )
    r = "if(column_a = column_b, 1D, try_divide(products, sqrt(squares_a * squares_b)))"
    return sums_df.selectExpr(
        *_PAIR_KEYS, "n", f"CASE WHEN both_vary THEN {r} END AS r"
    )
