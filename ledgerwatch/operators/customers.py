"""Skew-aware per-customer joins and window aggregates.

Non-skewed customers use one shuffle on ``customer_id`` and standard windows. The few skewed customers are spread
across tasks: their lookups are broadcast and their histories are aggregated in slices. Both paths give the same
results, so the choice between them only affects performance and can be based on a sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerwatch.functions.temporal import HOUR_MICROS, MINUTE_MICROS, epoch_micros
from ledgerwatch.functions.text import quoted
from ledgerwatch.operators.ordering import (
    AggregateFunction,
    FrameEnd,
    RunningAggregate,
    with_running_aggregates,
)
from ledgerwatch.session import get_shuffle_partitions
from ledgerwatch.sources.storage import checkpoint

# Row count above which a customer is treated as skewed. Defaults to the average rows per shuffle partition.
SKEW_THRESHOLD_SETTING = "spark.ledgerwatch.busyCustomerRows"

# Maximum row count for broadcasting an entire per-customer table.
BROADCAST_ROWS_SETTING = "spark.ledgerwatch.broadcastCustomers"
_MAX_BROADCAST_ROWS = 200_000

# Up to this many rows, processing them in one task is faster than redistributing them.
_MIN_SKEWED_ROWS = 50_000

# Expected number of sampled rows for a key at the skew threshold, which estimates its size to within about 3%.
_SAMPLED_ROWS = 1_000


@dataclass(frozen=True)
class HistoryAggregate:
    """The aggregate ``fold(value)`` over a customer's rows at least ``min_age`` microseconds before the current row.

    A ``min_age`` of 0 includes the current row and its ties. With None, all rows sorted before it are included.
    A sum over an empty frame is 0.
    """

    fold: AggregateFunction
    value: Column
    min_age: int | None = None


def find_skewed_keys(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the ``key`` values estimated to have more than ``max_rows`` rows, with their sampled ``count``."""
    fraction = min(1.0, _SAMPLED_ROWS / max(max_rows, 1))
    sample_counts_df = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    return sample_counts_df.filter(F.col("count") > max_rows * fraction)


def max_broadcast_customers(spark: SparkSession) -> int:
    """Return the row limit for broadcasting a narrow per-customer table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, None) or _MAX_BROADCAST_ROWS)


def join_customers(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join a materialized table with one row per customer, using a broadcast if small and a skew join otherwise."""
    if lookup_df.count() <= max_broadcast_customers(df.sparkSession):
        return df.join(F.broadcast(lookup_df), "customer_id", how)
    return SkewSplit.split(df).join(lookup_df, how).rows()


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame split by ``customer_id`` into non-skewed rows and the rows of the skewed keys in ``busy_ids``."""

    ordinary: DataFrame
    busy: DataFrame | None
    busy_ids: list[str | None]
    max_task_rows: int
    n_tasks: int

    @classmethod
    def split(cls, df: DataFrame, rows_per_task: float = math.inf) -> SkewSplit:
        """Split out the skewed customers, capped at ``n_tasks`` customers regardless of table size.

        ``n_tasks`` is the shuffle partition count, raised if needed to keep the average task within ``rows_per_task``.
        ``df`` is read more than once, so pass a stored or cached table if it is expensive to compute.
        """
        spark, n_rows = df.sparkSession, df.count()
        n_tasks = max(get_shuffle_partitions(spark), math.ceil(n_rows / rows_per_task))
        threshold = int(
            spark.conf.get(SKEW_THRESHOLD_SETTING, None)
            or max(_MIN_SKEWED_ROWS, n_rows // n_tasks)
        )
        skewed_keys_df = find_skewed_keys(df, "customer_id", threshold).orderBy(
            F.desc("count")
        )
        skewed_ids = (
            [row.customer_id for row in skewed_keys_df.take(n_tasks)]
            if n_rows > threshold
            else []
        )
        if not skewed_ids:
            return cls(df, None, skewed_ids, threshold, n_tasks)
        return cls(
            df.filter(~_is_customer_in(skewed_ids)),
            df.filter(_is_customer_in(skewed_ids)),
            skewed_ids,
            threshold,
            n_tasks,
        )

    def route(
        self,
        non_skewed_fn: Callable[[DataFrame], DataFrame],
        skewed_fn: Callable[[DataFrame], DataFrame],
    ) -> SkewSplit:
        """Apply separate transformations to the non-skewed and skewed rows."""
        return replace(
            self,
            ordinary=non_skewed_fn(self.ordinary),
            busy=None if self.busy is None else skewed_fn(self.busy),
        )

    def join(self, lookup_df: DataFrame, how: str = "left") -> SkewSplit:
        """Join a table with at most one row per customer. Only its rows for the ``busy_ids`` are broadcast."""
        return self.route(
            lambda df: df.join(lookup_df, "customer_id", how),
            lambda df: df.join(
                F.broadcast(lookup_df.filter(_is_customer_in(self.busy_ids))),
                "customer_id",
                how,
            ),
        )

    def with_history(
        self,
        history_aggs: Mapping[str, HistoryAggregate],
        total_aggs: Mapping[str, Column] | None = None,
        *,
        time: str = "transaction_dt",
        tiebreak: str = "transaction_id",
    ) -> SkewSplit:
        """Add ``history_aggs`` over each row's customer history and ``total_aggs`` over all of that customer's rows."""
        time_micros = epoch_micros(F.col(time))

        def transform_non_skewed(df: DataFrame) -> DataFrame:
            return _history_by_window(
                df.withColumn("_at", time_micros),
                tiebreak,
                history_aggs,
                total_aggs or {},
            ).drop("_at")

        def transform_skewed(df: DataFrame) -> DataFrame:
            timestamped_df = df.withColumn("_at", time_micros)
            stats_df = _compute_skew_stats(timestamped_df, total_aggs or {})
            slices = _choose_time_slices(timestamped_df, stats_df, self.max_task_rows)
            history_df = _history_by_slices(
                timestamped_df, tiebreak, history_aggs, slices
            ).drop("_at")
            return (
                _with_totals(history_df, stats_df, total_aggs)
                if total_aggs
                else history_df
            )

        return self.route(transform_non_skewed, transform_skewed)

    def rows(self) -> DataFrame:
        """Return the union of the non-skewed and skewed rows."""
        return (
            self.ordinary if self.busy is None else self.ordinary.unionByName(self.busy)
        )


def _is_customer_in(customer_ids: list[str | None]) -> Column:
    """Build a null-safe membership test, so it and its negation cover all rows. Null can be a skewed key too."""
    customer_id = F.col("customer_id")
    is_listed = customer_id.isin([value for value in customer_ids if value is not None])
    return (
        (customer_id.isNull() | is_listed)
        if None in customer_ids
        else (customer_id.isNotNull() & is_listed)
    )


def _history_by_window(
    df: DataFrame,
    tiebreak: str,
    history_aggs: Mapping[str, HistoryAggregate],
    total_aggs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate with windows. All frames start at the customer's first row, so each takes one pass over one sort."""
    row_window = Window.partitionBy("customer_id").orderBy("_at", tiebreak)
    time_window = Window.partitionBy("customer_id").orderBy("_at")

    def build_frame(agg: HistoryAggregate) -> WindowSpec:
        if agg.min_age is None:
            return row_window.rowsBetween(Window.unboundedPreceding, -1)
        return time_window.rangeBetween(Window.unboundedPreceding, -agg.min_age)

    unbounded_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {name: agg.over(unbounded_window) for name, agg in total_aggs.items()}
    columns |= {
        name: agg.fold.of(agg.value).over(build_frame(agg))
        for name, agg in history_aggs.items()
    }
    return df.withColumns(columns).fillna(
        0,
        [
            name
            for name, agg in history_aggs.items()
            if agg.fold is AggregateFunction.SUM
        ],
    )


def _history_by_slices(
    df: DataFrame,
    tiebreak: str,
    history_aggs: Mapping[str, HistoryAggregate],
    slices: Column | None,
) -> DataFrame:
    """Compute time-range frames as running aggregates, which can be partitioned anywhere, even between tied rows.

    For each ``min_age``, a row emits a marker row at its timestamp plus that age, holding only the aggregate inputs.
    Markers sort before data rows with the same timestamp, so the markers before a row are exactly its frame.
    Time-based ``slices`` never split ties, so with them, frames ending at or just before a row's ties need no markers.
    """
    tie_frame_ends = (
        {} if slices is None else {0: FrameEnd.CURRENT_ROW, 1: FrameEnd.PREVIOUS_ROW}
    )
    marker_ages = {
        name: None if agg.min_age in tie_frame_ends else agg.min_age
        for name, agg in history_aggs.items()
    }

    def to_running_aggregate(name: str, agg: HistoryAggregate) -> RunningAggregate:
        frame_end = tie_frame_ends.get(agg.min_age, FrameEnd.PREVIOUS_ROW)
        return RunningAggregate(
            agg.fold, F.col(name), frame_end, whole_ties=agg.min_age in tie_frame_ends
        )

    ages = list(dict.fromkeys([None, *marker_ages.values()]))
    age = F.col("_age")
    agg_inputs = (
        F.when(age.eqNullSafe(marker_ages[name]), agg.value).alias(name)
        for name, agg in history_aggs.items()
    )
    passthrough_cols = (
        quoted(name) for name in df.columns if name not in ("customer_id", "_at")
    )
    events_df = df.withColumn(
        "_age", F.explode(F.lit(ages).cast("array<bigint>"))
    ).select(
        "customer_id",
        F.expr("_at + coalesce(_age, 0) AS _at"),
        age.isNull().alias("_is_row"),
        *agg_inputs,
        *(
            F.expr(f"if(_age IS NULL, {name}, NULL) AS {name}")
            for name in passthrough_cols
        ),
    )
    history_df = with_running_aggregates(
        events_df,
        {name: to_running_aggregate(name, agg) for name, agg in history_aggs.items()},
        keys=["customer_id"],
        order=["_at", "_is_row", tiebreak],
        slices=slices,
    )
    return history_df.filter("_is_row").drop("_is_row")


def _compute_skew_stats(
    skewed_df: DataFrame, total_aggs: Mapping[str, Column]
) -> DataFrame:
    """Compute ``total_aggs`` per skewed customer and ``_n_rows`` per hourly bucket in a single scan."""
    hourly_df = skewed_df.withColumn("_hour", F.expr(f"_at div {HOUR_MICROS}"))
    aggs = {
        "_is_hour": F.grouping("customer_id") == 1,
        "_n_rows": F.count("*"),
        **total_aggs,
    }
    grouped = hourly_df.groupingSets(
        [["customer_id"], ["_hour"]], "customer_id", "_hour"
    )
    return checkpoint(grouped.agg(*(agg.alias(name) for name, agg in aggs.items())))


def _choose_time_slices(
    df: DataFrame, stats_df: DataFrame, max_task_rows: int
) -> Column | None:
    """Return hour or minute buckets, the cheapest slices, or None if even a minute can exceed ``max_task_rows``."""
    if stats_df.filter(f"_is_hour AND _n_rows > {max_task_rows}").isEmpty():
        return F.expr(f"_at div {HOUR_MICROS}")
    minute_bucket = F.expr(f"_at div {MINUTE_MICROS}")
    return (
        minute_bucket
        if find_skewed_keys(
            df.withColumn("_slice", minute_bucket), "_slice", max_task_rows
        ).isEmpty()
        else None
    )


def _with_totals(
    history_df: DataFrame, stats_df: DataFrame, total_aggs: Mapping[str, Column]
) -> DataFrame:
    """Add each skewed customer's totals with a broadcast join."""
    totals_df = stats_df.filter("NOT _is_hour").select(
        F.col("customer_id").alias("_customer"), *total_aggs
    )
    return history_df.join(
        F.broadcast(totals_df), F.expr("customer_id <=> _customer")
    ).drop("_customer")
