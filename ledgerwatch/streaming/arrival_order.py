"""Reporting of messages consumed out of arrival order, e.g. from a topic with multiple partitions.

Jobs that depend on arrival order cannot retract output they have already written. They process an out-of-order
message in the batch where it appears and record it so that the affected results can be audited.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.sources.batch_tables import AppendTable
from ledgerwatch.streaming.runner import StreamJob

log = logging.getLogger(__name__)


def out_of_order_table(spark: SparkSession, job: StreamJob) -> AppendTable:
    """Return the table of out-of-order messages (``message_id``, ``received_at``). Batches with none write nothing."""
    return AppendTable(spark, job.path("out_of_order"))


def report_out_of_order(messages: DataFrame, job: StreamJob, batch_id: int) -> None:
    """Append a batch's out-of-order messages, if any, to ``out_of_order_table`` and log a warning."""
    if n_out_of_order := messages.count():
        table = out_of_order_table(messages.sparkSession, job)
        table.append(messages.select("message_id", "received_at"), batch_id)
        log.warning(
            "Batch %d: %d messages came after later arrivals; see %s.",
            batch_id,
            n_out_of_order,
            table.path,
        )
