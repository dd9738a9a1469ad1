"""Streaming velocity features: time since the customer's previous message and 24-hour count, by arrival time.

Keyed state would route all messages for a hot key, such as a pooled account, through one task. History is stored in
tables instead, and each micro-batch uses the same skew-resistant windows as the ledger. The ``last_seen`` table holds
each customer's latest arrival and earliest relevant batch (``first_batch``), so older output is never read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.signals import hours_since
from ledgerwatch.functions.temporal import DAY_MICROS, time_literal
from ledgerwatch.operators.customers import SkewSplit, HistoryAggregate, join_customers
from ledgerwatch.operators.ordering import AggregateFunction
from ledgerwatch.sources.batch_tables import AppendTable, UpsertTable
from ledgerwatch.sources.lookups import build_key_range_filter
from ledgerwatch.sources.messages import decode_messages
from ledgerwatch.sources.storage import cached, checkpoint
from ledgerwatch.streaming.arrival_order import report_out_of_order
from ledgerwatch.streaming.runner import StreamJob

_ARRIVAL_COLUMNS = ("message_id", "customer_id", "received_at")


def get_velocity_table(spark: SparkSession, job: StreamJob) -> AppendTable:
    """Return the table of arrival time, ``hours_since_last_txn`` and ``txn_count_24h`` per message with a customer."""
    return AppendTable(spark, job.path("velocity_features"), sort_by="customer_id")


def start_velocity_features(envelopes: DataFrame, job: StreamJob) -> StreamingQuery:
    """Append features to the velocity table and report messages that are out of order for their customer."""
    arrival_key = F.struct("received_at", "message_id")

    def process_batch(arrivals: DataFrame, batch_id: int) -> None:
        spark = arrivals.sparkSession
        output_table = get_velocity_table(spark, job)
        last_seen_table = UpsertTable(
            spark, job.path("last_seen"), ["customer_id"], for_lookups=True
        )
        with cached(arrivals):
            timeline = arrivals.withColumns(
                {"n": F.lit(1), "batch_id": F.lit(batch_id)}
            )
            state_updates = arrivals.select(
                "customer_id",
                arrival_key.alias("latest"),
                F.lit(batch_id).alias("batch_id"),
            )
            if not last_seen_table.is_empty(batch_id):
                last_seen = checkpoint(last_seen_table.rows_for(arrivals, batch_id))
                report_out_of_order(
                    join_customers(arrivals, last_seen, "inner").filter(
                        arrival_key < last_seen.latest
                    ),
                    job,
                    batch_id,
                )
                history = checkpoint(
                    _get_arrival_history(arrivals, last_seen, output_table, batch_id)
                )
                timeline = timeline.unionByName(history, allowMissingColumns=True)
                for state_rows in (
                    last_seen.select("customer_id", "latest"),
                    timeline.select("customer_id", "batch_id"),
                ):
                    state_updates = state_updates.unionByName(
                        state_rows, allowMissingColumns=True
                    )
            output_table.append(
                _compute_velocity_features(timeline).repartitionByRange(
                    "customer_id", "message_id"
                ),
                batch_id,
            )
            aggregates = [
                F.max("latest").alias("latest"),
                F.min("batch_id").alias("first_batch"),
            ]
            last_seen_table.upsert(
                state_updates.groupBy("customer_id").agg(*aggregates), batch_id
            )

    return job.start(
        decode_messages(envelopes)
        .filter("customer_id IS NOT NULL")
        .select(*_ARRIVAL_COLUMNS),
        process_batch,
    )


def _get_arrival_history(
    arrivals: DataFrame, last_seen: DataFrame, output_table: AppendTable, batch_id: int
) -> DataFrame:
    """Return a 24-hour lookback for the batch's customers, plus each one's latest arrival regardless of age.

    The latest-arrival row is only used for the time since the previous message, so it has a count of 0.
    """
    cutoff = time_literal(
        arrivals.selectExpr("string(min(received_at) - INTERVAL 24 HOURS)").first()[0]
    )
    latest = last_seen.select("customer_id", "latest.received_at", F.lit(0).alias("n"))
    first_batch = (
        last_seen.filter(F.col("latest.received_at") > cutoff)
        .agg(F.min("first_batch"))
        .first()[0]
    )
    if first_batch is None:
        return latest
    lookback_filter = (F.col("received_at") > cutoff) & build_key_range_filter(
        arrivals, "customer_id"
    )
    candidates = output_table.read_range(first_batch, batch_id).filter(lookback_filter)
    recent = join_customers(
        candidates, arrivals.select("customer_id").distinct(), "left_semi"
    )
    history = recent.select(
        "customer_id", "received_at", F.lit(1).alias("n"), "batch_id"
    )
    return history.unionByName(latest, allowMissingColumns=True)


def _compute_velocity_features(timeline: DataFrame) -> DataFrame:
    """Compute features for rows with a ``message_id``. Historical rows have a null id, so they sort first on ties."""
    aggregates = {
        "previous": HistoryAggregate(AggregateFunction.MAX, F.col("received_at")),
        "n_before": HistoryAggregate(AggregateFunction.SUM, F.col("n")),
        "n_expired": HistoryAggregate(AggregateFunction.SUM, F.col("n"), DAY_MICROS),
    }
    history = (
        SkewSplit.split(timeline)
        .with_history(aggregates, time="received_at", tiebreak="message_id")
        .rows()
    )
    return history.filter("message_id IS NOT NULL").select(
        *_ARRIVAL_COLUMNS,
        hours_since(F.col("previous"), F.col("received_at")).alias(
            "hours_since_last_txn"
        ),
        F.expr("n_before + 1 - n_expired AS txn_count_24h"),
    )
