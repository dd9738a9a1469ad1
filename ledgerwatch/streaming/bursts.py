"""Streaming detection of velocity attacks.

A message can arrive arbitrarily late and extend a run or merge two runs. Spark's session windows would drop it at the
watermark, so runs and transaction events are stored in sorted tables. Each micro-batch merges its events with the
stored run boundaries and adjusts the counts using earlier events with the same ids. Runs are never fully recounted.

When two runs merge, a transaction id present in both must be counted once. Such an id has multiple event times, so
these rare duplicates are also stored separately in the ``echoes`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.temporal import add_seconds
from ledgerwatch.operators.bursts import MAX_GAP_SECONDS, MIN_BURST_TXNS, extend_runs
from ledgerwatch.sources.batch_tables import AppendTable, UpsertTable
from ledgerwatch.sources.lookups import build_key_range_filter
from ledgerwatch.sources.messages import decode_messages
from ledgerwatch.sources.storage import checkpoint
from ledgerwatch.streaming.runner import StreamJob

_PAYMENT_KEYS = ["customer_id", "transaction_id"]


def read_bursts(
    spark: SparkSession, job: StreamJob, min_txns: int = MIN_BURST_TXNS
) -> DataFrame:
    """Return runs with at least ``min_txns`` transactions. Shorter runs stay stored because they may still grow."""
    return _runs_table(spark, job).read().filter(F.col("n_txns") >= min_txns)


def start_velocity_bursts(
    envelopes: DataFrame, job: StreamJob, max_gap: int = MAX_GAP_SECONDS
) -> StreamingQuery:
    """Incrementally update the runs table used by ``read_bursts``, regardless of message arrival order."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events_table = AppendTable(
            spark, job.path("sightings"), sort_by="transaction_id"
        )
        duplicates_table = AppendTable(spark, job.path("echoes"), sort_by="customer_id")
        runs_table = _runs_table(spark, job)
        new_events = events_table.append(batch.distinct(), batch_id)
        if runs_table.is_empty(batch_id):
            duplicates_table.append(
                _find_duplicates_with_different_times(new_events), batch_id
            )
            runs_table.upsert(
                extend_runs(new_events, max_gap=max_gap).changed, batch_id
            )
            return
        candidate_events = events_table.read(batch_id).filter(
            build_key_range_filter(new_events, "transaction_id")
        )
        matched_events = checkpoint(
            candidate_events.join(
                new_events.select(_PAYMENT_KEYS).distinct(), _PAYMENT_KEYS, "left_semi"
            )
        )
        duplicates_table.append(
            _find_duplicates_with_different_times(
                new_events.unionByName(matched_events)
            ).subtract(_find_duplicates_with_different_times(matched_events)),
            batch_id,
        )

        nearby_runs = checkpoint(
            _find_nearby_runs(
                runs_table.rows_for(new_events, batch_id), new_events, max_gap
            )
        )
        prior_events = matched_events.unionByName(
            _filter_cross_run_duplicates(duplicates_table.read(batch_id), nearby_runs)
        )
        changed_runs, replaced_runs = extend_runs(
            new_events, nearby_runs, prior_events, max_gap
        )
        runs_table.upsert(changed_runs, batch_id, removed=replaced_runs)

    return job.start(
        decode_messages(envelopes).select(*_PAYMENT_KEYS, "event_time").dropna(),
        process_batch,
    )


def _runs_table(spark: SparkSession, job: StreamJob) -> UpsertTable:
    return UpsertTable(
        spark, job.path("runs"), ["customer_id", "burst_start"], for_lookups=True
    )


def _find_duplicates_with_different_times(events: DataFrame) -> DataFrame:
    """Return the events of transactions that have more than one distinct event time."""
    time_conflicts = events.groupBy(_PAYMENT_KEYS).agg(
        F.expr("min(event_time) < max(event_time) AS differ")
    )
    return events.join(time_conflicts.filter("differ"), _PAYMENT_KEYS, "left_semi")


def _find_nearby_runs(
    runs: DataFrame, new_events: DataFrame, max_gap: int
) -> DataFrame:
    """Return stored runs within ``max_gap`` seconds of the time range of their customer's new events."""
    time_ranges = new_events.groupBy("customer_id").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    within_lower_bound = F.col("burst_end") >= add_seconds(F.col("first"), -max_gap)
    within_upper_bound = F.col("burst_start") <= add_seconds(F.col("last"), max_gap)
    return (
        runs.join(time_ranges, "customer_id")
        .filter(within_lower_bound & within_upper_bound)
        .select(runs.columns)
    )


def _filter_cross_run_duplicates(
    duplicates: DataFrame, nearby_runs: DataFrame
) -> DataFrame:
    """Return duplicates within the time range of a customer's nearby runs, for customers with more than one."""
    run_bounds = nearby_runs.groupBy("customer_id").agg(
        F.min("burst_start").alias("first"),
        F.max("burst_end").alias("last"),
        F.count("*").alias("n_runs"),
    )
    multi_run_bounds = run_bounds.filter("n_runs > 1")
    matched = duplicates.filter(
        build_key_range_filter(multi_run_bounds, "customer_id")
    ).join(multi_run_bounds, "customer_id")
    return matched.filter("event_time BETWEEN first AND last").select(
        duplicates.columns
    )
