"""Pre-aggregated tables, in which one weighted row represents all transactions with the same grouping key.

The profiling operators count using ``row_weight``, so they return the same result for a raw or pre-aggregated
ledger. A multi-table report can therefore scan the ledger once and derive its tables from a small aggregate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT_COLUMN = "n_copies"


def pre_aggregate(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per distinct combination of ``group_cols``, with its transaction count in ``n_copies``."""
    return df.groupBy(*group_cols).agg(F.sum(row_weight(df)).alias(WEIGHT_COLUMN))


def row_weight(df: DataFrame) -> Column:
    """Return the number of transactions each row represents: 1 unless ``df`` is pre-aggregated."""
    return F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else F.lit(1)


def count_where(df: DataFrame, condition: str = "true") -> Column:
    """Return an aggregate that counts the transactions matching the SQL ``condition``."""
    return F.coalesce(F.sum(F.when(F.expr(condition), row_weight(df))), F.lit(0))
