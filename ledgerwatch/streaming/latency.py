"""End-to-end latency from message arrival to alert."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.numeric import percent
from ledgerwatch.functions.temporal import seconds_between, time_literal
from ledgerwatch.sources.batch_tables import AppendTable
from ledgerwatch.streaming.runner import StreamJob
from ledgerwatch.streaming.scoring import scored_table

log = logging.getLogger(__name__)

LATENCY_TARGET_SECONDS = 1.0


def latency_table(spark: SparkSession, job: StreamJob) -> AppendTable:
    """Return the table with one ``latency_summary`` per micro-batch and its output commit time, ``readable_at``."""
    return AppendTable(spark, job.path("latency"))


def latency_summary(
    records: DataFrame,
    readable_at: Column,
    goal_seconds: float = LATENCY_TARGET_SECONDS,
) -> DataFrame:
    """Summarize in one row the seconds from ``received_at`` to ``readable_at`` and how many records met the target."""
    with_latency = records.withColumn(
        "latency", seconds_between(F.col("received_at"), readable_at)
    )
    summary = with_latency.agg(
        F.count("*").alias("n_scored"),
        F.count_if(F.col("is_fraud") == 1).alias("n_alerts"),
        *(
            F.percentile_approx("latency", pct / 100).alias(f"p{pct}_seconds")
            for pct in (50, 95, 99)
        ),
        F.max("latency").alias("max_seconds"),
        F.lit(float(goal_seconds)).alias("goal_seconds"),
        F.count_if(F.col("latency") <= goal_seconds).alias("n_within_goal"),
    )
    return summary.withColumn("within_goal_pct", percent("n_within_goal", "n_scored"))


def overall_latency_summary(
    spark: SparkSession, job: StreamJob, goal_seconds: float = LATENCY_TARGET_SECONDS
) -> DataFrame:
    """Return the ``latency_summary`` of all messages processed by a monitored scorer, plus ``n_batches``."""
    batches = (
        latency_table(spark, job)
        .read_range()
        .filter("n_scored > 0")
        .select("batch_id", "readable_at")
    )
    records = scored_table(spark, job).read_range().join(batches, "batch_id")
    summary = latency_summary(records, F.col("readable_at"), goal_seconds)
    return summary.withColumn("n_batches", batches.agg(F.count("*")).scalar())


def make_latency_monitor(
    spark: SparkSession, job: StreamJob, goal_seconds: float = LATENCY_TARGET_SECONDS
) -> Callable[[int], None]:
    """Return an ``on_scored`` hook that appends a row per micro-batch to ``latency_table`` and warns of missed targets.

    The end time is taken once the records are readable, so latency includes queueing, decoding, scoring and writing.
    """

    def record_latency(batch_id: int) -> None:
        now = time_literal(spark.sql("SELECT string(localtimestamp())").first()[0])
        records = scored_table(spark, job).read_batches([batch_id])
        summary = latency_summary(records, now, goal_seconds).withColumn(
            "readable_at", now
        )
        row = latency_table(spark, job).append(summary, batch_id).first()
        log.info(
            "Batch %d: scored %d messages and flagged %d.",
            batch_id,
            row.n_scored,
            row.n_alerts,
        )
        if row.n_within_goal < row.n_scored:
            n_over_goal = row.n_scored - row.n_within_goal
            log.warning(
                "Batch %d: %d of %d messages took over %.1f s.",
                batch_id,
                n_over_goal,
                row.n_scored,
                goal_seconds,
            )

    return record_latency
