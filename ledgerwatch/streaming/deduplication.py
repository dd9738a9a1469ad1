"""Streaming deduplication by transaction id, regardless of how often or how late a message is redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.sources.storage import cached
from ledgerwatch.streaming.arrival_order import report_out_of_order
from ledgerwatch.streaming.runner import BatchHandler, StreamJob


def start_deduplication(
    messages: DataFrame, job: StreamJob, handler: BatchHandler
) -> StreamingQuery:
    """Pass the first message for each transaction id, and all messages with a null id, to ``handler``.

    ``dropDuplicates`` keeps an arbitrary row within a micro-batch, so an aggregation selects the earliest instead,
    which also combines duplicates before the shuffle. Update mode emits an id for every batch that contains it.
    ``current_timestamp`` is fixed per batch, even on replay, so an id is new if and only if all of its messages share
    that timestamp. State holds one entry per id and never expires; messages with a null id bypass it.

    If the earliest message is consumed after a later duplicate was emitted, it is reported as out of order and dropped.
    """
    value_columns = [
        name
        for name in messages.columns
        if name not in ("transaction_id", "received_at", "message_id")
    ]
    dedup_state = (
        messages.filter("transaction_id IS NOT NULL")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("transaction_id")
        .agg(
            F.min(
                F.struct("received_at", "message_id", "batch_time", *value_columns)
            ).alias("first"),
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
    )
    first_deliveries = dedup_state.filter("first.batch_time = last_seen").selectExpr(
        "transaction_id", "first.*", "first_seen < last_seen AS overtaken"
    )
    messages_without_id = messages.filter("transaction_id IS NULL").withColumn(
        "overtaken", F.lit(False)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            handler(batch.filter("NOT overtaken").drop("overtaken"), batch_id)
            report_out_of_order(batch.filter("overtaken"), job, batch_id)

    return job.start(
        first_deliveries.drop("batch_time").unionByName(messages_without_id),
        process_batch,
        "update",
    )
