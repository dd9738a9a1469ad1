"""Ledger maintenance: upserting incoming transactions, ranking rows and auditing stored fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.numeric import is_finite, round_half_even
from ledgerwatch.functions.signals import is_online_merchant
from ledgerwatch.functions.temporal import format_time
from ledgerwatch.functions.text import format_id
from ledgerwatch.operators.customers import SkewSplit, HistoryAggregate
from ledgerwatch.operators.ordering import (
    AggregateFunction,
    FrameEnd,
    RunningAggregate,
    rank_top_n,
    with_running_aggregates,
)
from ledgerwatch.schemas import TRANSACTION_SCHEMA
from ledgerwatch.sources.storage import checkpoint

IS_LABELLED = "is_fraud IN (0, 1)"

_NON_KEY_FIELDS = [name for name in TRANSACTION_SCHEMA if name != "transaction_id"]


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows labelled as legitimate or fraud, excluding those still under review."""
    return df.filter(IS_LABELLED)


def get_latest_versions(incoming_df: DataFrame) -> DataFrame:
    """Deduplicate by ``transaction_id``, keeping the record with the highest ``line_id``."""
    latest = F.max_by(F.struct(*_NON_KEY_FIELDS), "line_id").alias("latest")
    return (
        incoming_df.groupBy("transaction_id")
        .agg(latest)
        .select("transaction_id", "latest.*")
    )


def upsert_transactions(ledger_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert whole transactions by id; ``outcome`` is 'inserted', 'updated' or 'unchanged'."""
    existing_df = ledger_df.select("transaction_id", _as_struct("stored"))
    incoming_df = updates_df.select("transaction_id", _as_struct("delivered"))
    merged_df = existing_df.join(incoming_df, "transaction_id", "full").selectExpr(
        "transaction_id",
        "coalesce(delivered, stored) AS merged",
        """CASE WHEN stored IS NULL THEN 'inserted'
                WHEN delivered IS NULL OR delivered <=> stored THEN 'unchanged'
                ELSE 'updated' END AS outcome""",
    )
    return merged_df.select("transaction_id", "merged.*", "outcome")


def find_changed_rows(ledger_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return new or changed rows from ``updates_df``, with the ledger row's customer as ``previous_customer_id``."""
    matched_df = ledger_df.join(updates_df, "transaction_id", "left_semi").select(
        "transaction_id", _as_struct("stored")
    )
    return (
        updates_df.join(matched_df, "transaction_id", "left")
        .filter(~F.struct(*_NON_KEY_FIELDS).eqNullSafe(F.col("stored")))
        .select(
            *TRANSACTION_SCHEMA,
            F.col("stored.customer_id").alias("previous_customer_id")
        )
    )


def get_first_transactions(ledger_df: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` transactions with the lowest ids as a deterministic test batch; ``row_pos`` is zero-based."""
    return rank_top_n(ledger_df, n, "row_pos", ["transaction_id"], first=0)


def customer_time_order(ledger_df: DataFrame) -> DataFrame:
    """Return each row's zero-based position, both globally and within its customer, ordered by customer and time.

    Only the customers are sorted globally. A row's global position is its customer's offset plus ``customer_pos``.
    """
    df = ledger_df.select("transaction_id", "customer_id", "transaction_dt", "amount")
    preceding_count = RunningAggregate(
        AggregateFunction.SUM, F.col("count"), FrameEnd.PREVIOUS_ROW
    )
    counts_df = df.groupBy("customer_id").count()
    offsets_df = checkpoint(
        with_running_aggregates(
            counts_df, {"start": preceding_count}, order=["customer_id"]
        )
    )
    ranked_split = (
        SkewSplit.split(df)
        .with_history(
            {"customer_pos": HistoryAggregate(AggregateFunction.SUM, F.lit(1))}
        )
        .join(offsets_df)
    )
    return ranked_split.rows().selectExpr(
        *df.columns, "start + customer_pos AS row_pos", "customer_pos"
    )


def audit_stored_fields(ledger_df: DataFrame) -> DataFrame:
    """Return transactions whose stored hour, weekday or online flag does not match their timestamp and merchant."""
    comparison_df = ledger_df.select(
        "transaction_id",
        "hour_of_day",
        F.hour("transaction_dt").alias("derived_hour"),
        "day_of_week",
        F.weekday("transaction_dt").alias("derived_day"),
        "is_online",
        is_online_merchant(F.col("merchant_type")).alias("derived_online"),
    )
    mismatch_count_sql = """int(hour_of_day IS DISTINCT FROM derived_hour)
        + int(day_of_week IS DISTINCT FROM derived_day)
        + int(is_online IS DISTINCT FROM derived_online)"""
    return comparison_df.withColumn("n_differences", F.expr(mismatch_count_sql)).filter(
        "n_differences > 0"
    )


def from_events(events_df: DataFrame, amount_cap: float = 3000.0) -> DataFrame:
    """Convert a generic event log to transactions with formatted ids, capped amounts and calendar fields."""
    value, event_time = F.col("value"), F.col("ts")
    return events_df.select(
        format_id("TXN", F.col("event_id"), 6).alias("transaction_id"),
        format_id("CUST", F.col("user_id"), 4).alias("customer_id"),
        format_time(event_time).alias("transaction_dt"),
        F.when(
            is_finite(value), F.least(round_half_even(value, 2), F.lit(amount_cap))
        ).alias("amount"),
        F.col("event_type").alias("merchant_type"),
        F.hour(event_time).alias("hour_of_day"),
        F.weekday(event_time).alias("day_of_week"),
    )


def _as_struct(name: str) -> Column:
    return F.struct(*_NON_KEY_FIELDS).alias(name)
