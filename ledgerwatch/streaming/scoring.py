"""Stream scoring: valid messages produce scored records, and invalid ones go to the dead-letter table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.decisions import DECISION_THRESHOLD
from ledgerwatch.functions.signals import NEW_CUSTOMER_MEAN, NEW_CUSTOMER_STD
from ledgerwatch.models.bundles import INPUTS_COLUMN, Bundle
from ledgerwatch.operators import scoring
from ledgerwatch.operators.customers import SkewSplit, max_broadcast_customers
from ledgerwatch.sources.batch_tables import AppendTable
from ledgerwatch.sources.lookups import lookup_by_keys
from ledgerwatch.sources.messages import (
    decode_messages,
    rejected_messages,
    valid_messages,
    validate_messages,
)
from ledgerwatch.sources.storage import cached
from ledgerwatch.streaming.deduplication import start_deduplication
from ledgerwatch.streaming.runner import StreamJob

# Transforms decoded messages into scored records.
Scorer = Callable[[DataFrame], DataFrame]


def scored_table(spark: SparkSession, job: StreamJob) -> AppendTable:
    """Return the table of scored records, including those not flagged as fraud."""
    return AppendTable(spark, job.path("scored"))


def dead_letter_table(spark: SparkSession, job: StreamJob) -> AppendTable:
    """Return the table of messages that could not be scored and their rejection reasons."""
    return AppendTable(spark, job.path("dead_letters"))


def make_message_scorer(
    bundle: Bundle, threshold: float = DECISION_THRESHOLD
) -> Scorer:
    """Return a scorer that uses only each message's own fields."""

    def score(messages: DataFrame) -> DataFrame:
        scored = scoring.score_transactions(messages, bundle, threshold).withColumn(
            "model_name", F.lit(bundle.name)
        )
        return scored.select(
            "message_id", "received_at", *scoring.SCORED_RECORD_COLUMNS, "model_name"
        )

    return score


def make_baseline_scorer(
    bundle: Bundle, baseline: DataFrame, threshold: float = DECISION_THRESHOLD
) -> Scorer:
    """Return a scorer that uses the customer's baseline if its variance is positive, else new-customer defaults.

    ``baseline`` is a stored table sorted by customer. It is counted once; if it is too large to broadcast, each batch
    reads only the key ranges of its own customers.
    """
    valid_baselines = baseline.filter("cust_std_amount > 0").select(
        "customer_id", "cust_mean_amount", "cust_std_amount"
    )
    mean = F.ifnull("cust_mean_amount", F.lit(NEW_CUSTOMER_MEAN))
    std = F.ifnull("cust_std_amount", F.lit(NEW_CUSTOMER_STD))
    can_broadcast = valid_baselines.count() <= max_broadcast_customers(
        baseline.sparkSession
    )

    def score(messages: DataFrame) -> DataFrame:
        if can_broadcast:
            enriched = messages.join(
                F.broadcast(valid_baselines), "customer_id", "left"
            )
        else:
            enriched = (
                SkewSplit.split(messages)
                .join(lookup_by_keys(valid_baselines, messages, "customer_id"))
                .rows()
            )
        predictions = scoring.with_prediction(
            scoring.with_serving_inputs(enriched, mean, std), bundle, threshold
        )
        return scoring.with_record_fields(predictions).selectExpr(
            "message_id",
            *scoring.SCORED_RECORD_COLUMNS,
            "int(cust_mean_amount IS NOT NULL) AS has_baseline",
            f"{INPUTS_COLUMN}.amount_zscore",
            f"int({INPUTS_COLUMN}.is_high_amount) AS is_high_amount",
        )

    return score


def start_scorer(
    envelopes: DataFrame,
    scorer: Scorer,
    job: StreamJob,
    *on_scored: Callable[[int], None],
) -> StreamingQuery:
    """Decode the stream once, writing scored records to ``scored_table`` and rejects to ``dead_letter_table``.

    Each ``on_scored`` hook is called with the batch id as soon as the batch's scored records are readable.
    """

    def process_batch(validated: DataFrame, batch_id: int) -> None:
        spark = validated.sparkSession
        with cached(validated):
            scored_table(spark, job).append(scorer(valid_messages(validated)), batch_id)
            for hook in on_scored:
                hook(batch_id)
            dead_letter_table(spark, job).append(rejected_messages(validated), batch_id)

    return job.start(validate_messages(envelopes), process_batch)


def start_deduplicating_scorer(
    envelopes: DataFrame,
    bundle: Bundle,
    job: StreamJob,
    threshold: float = DECISION_THRESHOLD,
) -> StreamingQuery:
    """Append only the first delivery of each transaction to ``scored_table`` to avoid duplicate alerts."""
    scored = scoring.score_transactions(decode_messages(envelopes), bundle, threshold)
    columns = (
        "transaction_id",
        "received_at",
        "message_id",
        "customer_id",
        "amount",
        "fraud_prob",
        "is_fraud",
    )
    return start_deduplication(
        scored.select(*columns), job, scored_table(envelopes.sparkSession, job).append
    )


def start_dead_letter_writer(envelopes: DataFrame, job: StreamJob) -> StreamingQuery:
    """Append rejected messages to ``dead_letter_table`` without running the scorer."""
    rejected = rejected_messages(validate_messages(envelopes))
    return job.start(rejected, dead_letter_table(envelopes.sparkSession, job).append)
