"""Velocity attack detection: sessionize transactions into runs separated by a maximum time gap.

Rows of non-skewed customers are sorted directly. Rows of skewed customers are first aggregated into time buckets as
wide as the maximum gap, so all rows in a bucket belong to one run. Only the buckets are sorted, and their number is
bounded by the time range (52,704 in a leap year) regardless of the customer's row count.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.numeric import to_flag, sum_amount
from ledgerwatch.functions.temporal import SECOND_MICROS, add_seconds, epoch_micros
from ledgerwatch.operators.customers import SkewSplit
from ledgerwatch.sources.storage import checkpoint

MAX_GAP_SECONDS = 600
MIN_BURST_TXNS = 3

# Each task sorts its rows in memory, so scale the task count with the ledger to keep partition sizes bounded.
_ROWS_PER_TASK = 500_000


def velocity_bursts(
    ledger: DataFrame, max_gap: int = MAX_GAP_SECONDS, min_txns: int = MIN_BURST_TXNS
) -> DataFrame:
    """Find each customer's runs of at least ``min_txns`` transactions with gaps of at most ``max_gap`` seconds."""
    txn_intervals_df = ledger.select(
        "customer_id",
        *_point_interval("transaction_dt"),
        F.lit(1).alias("n_txns"),
        to_flag(F.col("is_fraud") == 1).alias("n_fraud"),
        F.col("amount").alias("amount_total"),
    )
    aggregates = [
        *_interval_bounds(),
        F.sum("n_txns").alias("n_txns"),
        F.sum("n_fraud").alias("n_fraud"),
        sum_amount(F.col("amount_total")).alias("amount_total"),
    ]

    skew_split = SkewSplit.split(txn_intervals_df, _ROWS_PER_TASK)

    def sessionize(intervals_df: DataFrame) -> DataFrame:
        with_run_id_df = _with_run_id(
            intervals_df.repartition(skew_split.n_tasks, "customer_id"),
            max_gap,
            min_txns,
        )
        return with_run_id_df.groupBy("customer_id", "run").agg(*aggregates).drop("run")

    def bucket_and_sessionize(intervals_df: DataFrame) -> DataFrame:
        return sessionize(
            intervals_df.groupBy(
                "customer_id", _time_bucket(max_gap).alias("slot")
            ).agg(*aggregates)
        )

    runs_df = skew_split.route(sessionize, bucket_and_sessionize).rows()
    return runs_df.filter(F.col("n_txns") >= min_txns)


class RunChanges(NamedTuple):
    """New or extended runs, and the stored runs they replace."""

    changed: DataFrame
    replaced: DataFrame


def extend_runs(
    new_events_df: DataFrame,
    runs_df: DataFrame | None = None,
    prior_events_df: DataFrame | None = None,
    max_gap: int = MAX_GAP_SECONDS,
) -> RunChanges:
    """Merge materialised events (``customer_id``, ``transaction_id``, ``event_time``) into runs of any length.

    ``n_txns`` counts a run's distinct transaction IDs. Of the events behind ``runs_df``, ``prior_events_df`` only
    needs those whose IDs would otherwise be double-counted: IDs in ``new_events_df`` and IDs in multiple runs.
    """
    events_df = new_events_df.withColumn("is_new", F.lit(True))
    if prior_events_df is not None:
        events_df = events_df.unionByName(
            prior_events_df.withColumn("is_new", F.lit(False))
        )
    bucketed_df = events_df.select("*", *_point_interval("event_time")).withColumn(
        "slot", _time_bucket(max_gap)
    )
    bucket_keys = ["customer_id", "slot", "is_new"]
    run_keys = ["customer_id", "run"]
    intervals_df = bucketed_df.groupBy(bucket_keys).agg(
        *_interval_bounds(), F.lit(None).cast("bigint").alias("n_txns")
    )
    if runs_df is not None:
        intervals_df = intervals_df.unionByName(runs_df, allowMissingColumns=True)

    # A stored run sorts before its own buckets, so a running count of stored runs identifies each bucket's old run.
    customer_window = Window.partitionBy("customer_id").orderBy("burst_start", "is_new")
    max_prior_end = F.max("burst_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline_df = checkpoint(
        intervals_df.withColumn(
            "opens", F.col("burst_start") > add_seconds(max_prior_end, max_gap)
        )
        .withColumns(
            {
                "run": F.count_if("opens").over(customer_window),
                "old_run": F.count("n_txns").over(customer_window),
            }
        )
        .withColumn("grows", F.bool_or("is_new").over(Window.partitionBy(run_keys)))
        .filter("grows")
    )
    count_deltas_df = (
        bucketed_df.join(
            timeline_df.select(*bucket_keys, "run", "old_run"), bucket_keys
        )
        .groupBy(*run_keys, "transaction_id")
        .agg(
            (1 - F.count_distinct(F.expr("if(is_new, NULL, old_run)"))).alias("n_txns")
        )
    )
    combined_df = timeline_df.unionByName(count_deltas_df, allowMissingColumns=True)
    changed_df = (
        combined_df.groupBy(run_keys)
        .agg(*_interval_bounds(), F.sum("n_txns").alias("n_txns"))
        .drop("run")
    )
    return RunChanges(changed_df, timeline_df.filter("n_txns IS NOT NULL"))


def _point_interval(time: str) -> list[Column]:
    return [F.col(time).alias("burst_start"), F.col(time).alias("burst_end")]


def _interval_bounds() -> list[Column]:
    return [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
    ]


def _time_bucket(seconds: int) -> Column:
    micros = epoch_micros(F.col("burst_start"))
    return micros - F.pmod(micros, F.lit(seconds * SECOND_MICROS))


def _with_run_id(intervals_df: DataFrame, max_gap: int, min_txns: int) -> DataFrame:
    """Assign run IDs per customer, starting a new run when the gap between intervals exceeds ``max_gap`` seconds.

    Most intervals form a complete run of fewer than ``min_txns`` transactions. These are filtered out early, since
    each would otherwise take up an aggregation group in memory.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("burst_start")
    is_run_start = F.col("burst_start") > add_seconds(
        F.lag("burst_end").over(customer_window), max_gap
    )
    is_run_end = F.lead("burst_start").over(customer_window) > add_seconds(
        F.col("burst_end"), max_gap
    )
    is_short_run = to_flag(
        F.col("opens") & F.col("closes") & (F.col("n_txns") < min_txns)
    )
    flagged_df = intervals_df.withColumns({"opens": is_run_start, "closes": is_run_end})
    return flagged_df.filter(is_short_run == 0).withColumn(
        "run", F.count_if("opens").over(customer_window)
    )
