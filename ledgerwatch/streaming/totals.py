"""Running aggregates of the scorer's decisions. No watermark is used, so late messages are always counted."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.numeric import sum_amount, percent
from ledgerwatch.functions.temporal import truncate_to_hour
from ledgerwatch.models.bundles import Bundle
from ledgerwatch.operators.classification import CONFUSION_CELLS, confusion_cells
from ledgerwatch.operators.monitoring import with_running_totals
from ledgerwatch.operators.scoring import alert_counts, score_transactions
from ledgerwatch.sources.batch_tables import AppendTable, UpsertTable
from ledgerwatch.sources.lookups import lookup_by_keys, write_sorted_if_absent
from ledgerwatch.sources.messages import decode_messages, validate_messages
from ledgerwatch.streaming.arrival_order import report_out_of_order
from ledgerwatch.streaming.runner import StreamJob
from ledgerwatch.streaming.scoring import scored_table

log = logging.getLogger(__name__)

# Maximum number of progress reports logged per batch. All are stored, but only the latest are logged.
_LOGGED_REPORTS = 50


def running_totals_table(spark: SparkSession, job: StreamJob) -> AppendTable:
    """Return the table of scored records with running totals. Rows with a ``flagged_pct`` are progress reports."""
    return AppendTable(spark, job.path("scored_with_totals"))


def make_totals_updater(
    spark: SparkSession, job: StreamJob, report_every: int = 20
) -> Callable[[int], None]:
    """Return an ``on_scored`` hook that appends to ``running_totals_table`` after a batch's alerts are written."""
    batch_totals_table = AppendTable(spark, job.path("batch_totals"))
    arrival_key = F.struct("received_at", "message_id")

    def update_totals(batch_id: int) -> None:
        records = scored_table(spark, job).read_batches([batch_id]).drop("batch_id")
        with_totals = with_running_totals(records)
        previous_totals = (
            None
            if batch_totals_table.last_batch_id(batch_id) is None
            else batch_totals_table.latest(batch_id)
        )
        if previous_totals is not None:
            report_out_of_order(
                records.filter(
                    arrival_key < previous_totals.select("arrival").scalar()
                ),
                job,
                batch_id,
            )
            base_counts = (
                previous_totals.select("processed", "flagged").first().asDict()
            )
            with_totals = with_totals.withColumns(
                {
                    name: F.col(name) + (total or 0)
                    for name, total in base_counts.items()
                }
            )
        flagged_pct = F.when(
            F.col("processed") % report_every == 0, percent("flagged", "processed")
        )
        stored = running_totals_table(spark, job).append(
            with_totals.withColumn("flagged_pct", flagged_pct), batch_id
        )

        totals = stored.select("processed", "flagged", arrival_key.alias("arrival"))
        totals = totals if previous_totals is None else totals.union(previous_totals)
        batch_totals_table.append(
            totals.agg(*(F.max(name).alias(name) for name in totals.columns)), batch_id
        )
        reports = (
            stored.select("processed", "flagged", "flagged_pct")
            .dropna()
            .orderBy(F.desc("processed"))
        )
        for report in reversed(reports.take(_LOGGED_REPORTS)):
            log.info("Processed %d messages and flagged %d (%.1f%%).", *report)

    return update_totals


def totals_history_table(spark: SparkSession, job: StreamJob) -> AppendTable:
    """Return the table of cumulative totals since the job first started, with one row per micro-batch."""
    return AppendTable(spark, job.path("alert_totals"))


def hourly_table(spark: SparkSession, job: StreamJob) -> UpsertTable:
    """Return the table of hourly message counts, alert counts and flagged amounts."""
    return UpsertTable(spark, job.path("hourly_alerts"), ["hour_start"])


def get_outcomes_table(spark: SparkSession, job: StreamJob) -> UpsertTable:
    """Return the table with the confusion matrix, precision and recall for each arrival date."""
    return UpsertTable(spark, job.path("daily_outcomes"), ["received_date"])


def start_alert_totals(
    envelopes: DataFrame, bundle: Bundle, job: StreamJob
) -> StreamingQuery:
    """Count processed, flagged and rejected messages, logging and storing the totals after every micro-batch."""
    scored = score_transactions(validate_messages(envelopes), bundle)
    decisions = scored.selectExpr(
        "reason", "if(reason IS NULL, is_fraud, NULL) AS is_fraud"
    )
    totals = decisions.agg(*alert_counts(), F.count("reason").alias("rejected"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stored = totals_history_table(batch.sparkSession, job).append(batch, batch_id)
        log.info("Totals after batch %d: %s", batch_id, stored.first().asDict())

    return job.start(
        totals.select("processed", "flagged", "rejected", "flagged_pct"),
        process_batch,
        "complete",
    )


def start_hourly_alerts(
    envelopes: DataFrame, bundle: Bundle, job: StreamJob
) -> StreamingQuery:
    """Upsert hourly aggregates into ``hourly_table`` by event time, falling back to arrival time when it is null."""
    scored = score_transactions(decode_messages(envelopes), bundle)
    hourly = scored.groupBy(
        truncate_to_hour(F.coalesce("event_time", "received_at")).alias("hour_start")
    ).agg(
        *alert_counts(),
        sum_amount(F.expr("if(is_fraud = 1, amount, NULL)")).alias("flagged_amount"),
    )
    return job.start(hourly, hourly_table(envelopes.sparkSession, job).upsert, "update")


def start_alert_outcomes(
    envelopes: DataFrame, ledger: DataFrame, bundle: Bundle, job: StreamJob
) -> StreamingQuery:
    """Evaluate decisions against the ledger's labels and upsert the daily metrics (see ``get_outcomes_table``).

    The labels are sorted by id once per set of ledger files, and each batch reads only the key ranges it needs.
    """
    decisions = score_transactions(decode_messages(envelopes), bundle).selectExpr(
        "to_date(received_at) AS received_date", "transaction_id", "pred"
    )
    version = hashlib.sha256(
        "\n".join(sorted(ledger.inputFiles())).encode()
    ).hexdigest()[:16]
    labels = ledger.selectExpr("transaction_id", "is_fraud AS label").dropna()
    labels = write_sorted_if_absent(
        labels, "transaction_id", job.path(f"labels/{version}")
    )
    table = get_outcomes_table(ledger.sparkSession, job)
    decision_log = AppendTable(ledger.sparkSession, job.path("decisions"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to a few rows per id so that repeated or null ids do not skew the join.
        counts = decision_log.append(
            batch.groupBy(*batch.columns).agg(F.count("*").alias("n")), batch_id
        )
        labeled = counts.join(
            lookup_by_keys(labels, counts, "transaction_id"), "transaction_id", "left"
        )
        daily_counts = labeled.groupBy("received_date").agg(
            *confusion_cells("n"), F.expr("sum(if(label IS NULL, n, 0)) AS n_unknown")
        )
        if not table.is_empty(batch_id):
            daily_counts = daily_counts.unionByName(
                table.rows_for(counts, batch_id).select(*daily_counts.columns)
            )
        table.upsert(_aggregate_outcomes(daily_counts), batch_id)

    return job.start(decisions, process_batch)


def _aggregate_outcomes(daily_counts: DataFrame) -> DataFrame:
    totals = daily_counts.groupBy("received_date").agg(
        *(F.sum(name).alias(name) for name in [*CONFUSION_CELLS, "n_unknown"])
    )
    return totals.selectExpr(
        "*", "try_divide(tp, tp + fp) AS precision", "try_divide(tp, tp + fn) AS recall"
    )
