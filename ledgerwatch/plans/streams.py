"""Streaming jobs that process all available input and return a snapshot of their output table.

When rerun with the same ``output_dir``, a job processes only the input files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators.baselines import compute_customer_baseline
from ledgerwatch.operators.scoring import SCORED_RECORD_COLUMNS
from ledgerwatch.plans.inputs import load_live_bundle, read_topic_stream
from ledgerwatch.sources.lookups import write_sorted_if_absent
from ledgerwatch.sources.storage import output_folder
from ledgerwatch.sources.tables import CSV_LINES, read_ledger, stream_table
from ledgerwatch.streaming import baselines, bursts, ingest, scoring, totals, velocity
from ledgerwatch.streaming.runner import StreamJob


def stream_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every valid message on the topic as fraud or legitimate using the live model."""
    job = StreamJob(output_folder(spark, output_dir, "scorer"))
    scorer = scoring.make_message_scorer(load_live_bundle(spark, data_dir))
    scoring.start_scorer(
        read_topic_stream(spark, data_dir), scorer, job
    ).awaitTermination()
    return (
        scoring.scored_table(spark, job)
        .read()
        .select("message_id", *SCORED_RECORD_COLUMNS)
    )


def stream_score_with_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the topic and report cumulative processed and flagged counts at every 20th message."""
    job = StreamJob(output_folder(spark, output_dir, "counting-scorer"))
    raw_messages = read_topic_stream(spark, data_dir, whole_backlog=True)
    scorer = scoring.make_message_scorer(load_live_bundle(spark, data_dir))
    scoring.start_scorer(
        raw_messages, scorer, job, totals.make_totals_updater(spark, job)
    ).awaitTermination()
    running_totals = totals.running_totals_table(spark, job).read()
    return running_totals.select(
        "message_id",
        "transaction_id",
        "fraud_prob",
        "is_fraud",
        "processed",
        "flagged",
        "flagged_pct",
    )


def stream_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write messages that cannot be scored to the dead-letter table with their rejection reasons."""
    job = StreamJob(output_folder(spark, output_dir, "rejects"))
    scoring.start_dead_letter_writer(
        read_topic_stream(spark, data_dir), job
    ).awaitTermination()
    return scoring.dead_letter_table(spark, job).read()


def stream_score_once(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate by transaction and score only the first delivery, so retries do not raise duplicate alerts."""
    job = StreamJob(output_folder(spark, output_dir, "once-scorer"))
    raw_messages = read_topic_stream(spark, data_dir, whole_backlog=True)
    scoring.start_deduplicating_scorer(
        raw_messages, load_live_bundle(spark, data_dir), job
    ).awaitTermination()
    scored = scoring.scored_table(spark, job).read()
    return scored.select(
        "message_id",
        "transaction_id",
        "customer_id",
        "amount",
        "fraud_prob",
        "is_fraud",
    )


def stream_score_with_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the topic using each known customer's spending baseline instead of the new-customer default."""
    job = StreamJob(output_folder(spark, output_dir, "baseline-scorer"))
    ledger = read_ledger(spark, data_dir)
    baseline = write_sorted_if_absent(
        compute_customer_baseline(ledger), "customer_id", job.path("customer_baseline")
    )
    scorer = scoring.make_baseline_scorer(load_live_bundle(spark, data_dir), baseline)
    scoring.start_scorer(
        read_topic_stream(spark, data_dir), scorer, job
    ).awaitTermination()
    scored = scoring.scored_table(spark, job).read()
    return scored.select(
        "message_id",
        "customer_id",
        "has_baseline",
        "amount_zscore",
        "is_high_amount",
        "fraud_prob",
        "is_fraud",
    )


def stream_alert_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running totals of processed, flagged and rejected messages."""
    job = StreamJob(output_folder(spark, output_dir, "totals"))
    totals.start_alert_totals(
        read_topic_stream(spark, data_dir), load_live_bundle(spark, data_dir), job
    ).awaitTermination()
    return totals.totals_history_table(spark, job).latest()


def stream_hourly_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate alert counts and amounts by event-time hour, updating past hours when late messages arrive."""
    job = StreamJob(output_folder(spark, output_dir, "hourly"))
    totals.start_hourly_alerts(
        read_topic_stream(spark, data_dir), load_live_bundle(spark, data_dir), job
    ).awaitTermination()
    return totals.hourly_table(spark, job).read()


def stream_alert_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the live model's daily precision and recall against the ledger's labels."""
    job = StreamJob(output_folder(spark, output_dir, "outcomes"))
    ledger = read_ledger(spark, data_dir)
    bundle = load_live_bundle(spark, data_dir)
    totals.start_alert_outcomes(
        read_topic_stream(spark, data_dir), ledger, bundle, job
    ).awaitTermination()
    return totals.get_outcomes_table(spark, job).read()


def stream_velocity_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the time since the previous transaction and the 24-hour transaction count for each incoming message."""
    job = StreamJob(output_folder(spark, output_dir, "velocity"))
    raw_messages = read_topic_stream(spark, data_dir, whole_backlog=True)
    velocity.start_velocity_features(raw_messages, job).awaitTermination()
    return velocity.get_velocity_table(spark, job).read()


def stream_velocity_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect transaction bursts on the topic, handling duplicate and arbitrarily late messages."""
    job = StreamJob(output_folder(spark, output_dir, "bursts"))
    bursts.start_velocity_bursts(
        read_topic_stream(spark, data_dir), job
    ).awaitTermination()
    return bursts.read_bursts(spark, job)


def stream_customer_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ledger's customer baselines with new transactions from the topic."""
    job = StreamJob(output_folder(spark, output_dir, "baselines"))
    raw_messages = read_topic_stream(spark, data_dir, whole_backlog=True)
    baselines.start_baseline_updates(
        raw_messages, read_ledger(spark, data_dir), job
    ).awaitTermination()
    return baselines.baseline_table(spark, job).read()


def stream_ingest_csv_drops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV lines as they arrive and return per-file ingestion statistics covering every line."""
    job = StreamJob(output_folder(spark, output_dir, "csv-stream"))
    ingest.start_csv_ingest(
        stream_table(spark, data_dir, CSV_LINES), job
    ).awaitTermination()
    return ingest.read_ingest_stats(spark, job)
