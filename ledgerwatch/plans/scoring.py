"""Batch jobs that publish, decode and score transactions."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.decisions import DECISION_THRESHOLD
from ledgerwatch.models.bundles import INPUTS_COLUMN, Bundle
from ledgerwatch.operators import scoring
from ledgerwatch.operators.features import feature_table
from ledgerwatch.plans.inputs import load_live_bundle, read_topic_messages
from ledgerwatch.schemas import MESSAGE_SCHEMA, to_ddl
from ledgerwatch.sources.storage import output_folder, write_table
from ledgerwatch.sources.tables import MODEL_BUNDLES, read_ledger, read_table
from ledgerwatch.sources.topics import DEFAULT_TOPIC, FolderTopic, publish

log = logging.getLogger(__name__)


def write_scored(
    transactions: DataFrame,
    bundle: Bundle,
    path: str,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Batch-score a transaction table, write all scored records, and log the processed and flagged counts."""
    observation = Observation()
    scored = scoring.score_transactions(transactions, bundle, threshold).select(
        *scoring.SCORED_RECORD_COLUMNS
    )
    output_df = write_table(scored.observe(observation, *scoring.alert_counts()), path)
    log.info(
        "Scored %(processed)d transactions and flagged %(flagged)d", observation.get
    )
    return output_df


def publish_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ledger to a folder topic as JSON messages without labels, and read back the new messages."""
    ledger = read_ledger(spark, data_dir, spread=True)
    topic = FolderTopic(f"{output_folder(spark, output_dir, 'topics')}/{DEFAULT_TOPIC}")
    first_id = topic.resume(spark).next_id
    log.info("Published %d messages to %s", publish(ledger, topic), topic.path)
    published = topic.read(spark).filter(F.col("message_id") >= first_id)
    return published.select(
        F.inline(F.array(F.from_json("payload", to_ddl(MESSAGE_SCHEMA)))), "payload"
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's valid JSON messages into typed columns."""
    return read_topic_messages(spark, data_dir)


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24 serving features for each message, derived without customer history."""
    return scoring.with_serving_inputs(read_topic_messages(spark, data_dir)).select(
        "message_id", f"{INPUTS_COLUMN}.*"
    )


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's features aligned to each saved model's inputs, before and after scaling."""
    bundles = read_table(spark, data_dir, MODEL_BUNDLES)
    aligned = scoring.score_with_bundles(
        scoring.with_serving_inputs(read_topic_messages(spark, data_dir)), bundles
    )
    return aligned.select("message_id", "model_name", "inputs", "scaled_inputs")


def batch_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the full ledger with the same logic as the streaming scorer, and write the records to ``scored``."""
    path = f"{output_folder(spark, output_dir, 'scoring')}/scored"
    return write_scored(
        read_ledger(spark, data_dir, spread=True),
        load_live_bundle(spark, data_dir),
        path,
    )


def batch_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger rows that the live model would flag, without writing any output."""
    scored = scoring.score_transactions(
        read_ledger(spark, data_dir), load_live_bundle(spark, data_dir)
    )
    return scored.agg(*scoring.alert_counts())


def score_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ledger with the live model, using features from each customer's actual history."""
    inputs = scoring.with_history_inputs(feature_table(read_ledger(spark, data_dir)))
    scored = scoring.with_prediction(inputs, load_live_bundle(spark, data_dir))
    return scored.select("transaction_id", "customer_id", "amount", "score", "pred")
