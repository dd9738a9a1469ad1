"""Streaming ingestion of CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.numeric import sum_amount
from ledgerwatch.sources.batch_tables import AppendTable
from ledgerwatch.sources.csv_lines import (
    number_lines,
    rejected_lines,
    valid_lines,
    validate_lines,
    with_file_metadata,
)
from ledgerwatch.sources.storage import cached
from ledgerwatch.streaming.runner import StreamJob

_STATUSES = ("skipped", "valid", "rejected")

# The high bits of a line id hold the batch id, so line ids always increase across batches.
_LINE_BITS = 40


def transactions_table(spark: SparkSession, job: StreamJob) -> AppendTable:
    """Return the table of typed transactions parsed from valid lines."""
    return AppendTable(spark, job.path("transactions"))


def quarantine_table(spark: SparkSession, job: StreamJob) -> AppendTable:
    """Return the table of rejected lines and their rejection reasons."""
    return AppendTable(spark, job.path("quarantine"))


def start_csv_ingest(lines: DataFrame, job: StreamJob) -> StreamingQuery:
    """Append valid lines to ``transactions_table`` and rejected ones to ``quarantine_table``, and record stats."""
    return job.start(
        validate_lines(lines),
        lambda validated, batch_id: _write_batch(validated, job, batch_id),
    )


def start_file_ingest(
    spark: SparkSession, input_dir: str, job: StreamJob
) -> StreamingQuery:
    """Ingest new files in ``input_dir`` as ``start_csv_ingest`` does. Files must be complete when they appear."""

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        _write_batch(
            validate_lines(number_lines(lines, after=batch_id << _LINE_BITS)),
            job,
            batch_id,
        )

    return job.start(
        with_file_metadata(spark.readStream.text(input_dir)), process_batch
    )


def read_ingest_stats(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Return per-file line counts by status, with the time range and total amount of the valid lines."""
    return _stats_per_file(_ingest_stats_table(spark, job).read())


def _write_batch(validated: DataFrame, job: StreamJob, batch_id: int) -> None:
    spark = validated.sparkSession
    with cached(validated):
        transactions_table(spark, job).append(valid_lines(validated), batch_id)
        quarantine_table(spark, job).append(rejected_lines(validated), batch_id)
        _ingest_stats_table(spark, job).append(
            _stats_per_file(_stats_per_line(validated)), batch_id
        )


def _ingest_stats_table(spark: SparkSession, job: StreamJob) -> AppendTable:
    return AppendTable(spark, job.path("load_account"))


def _stats_per_line(validated: DataFrame) -> DataFrame:
    return validated.selectExpr(
        "file_name",
        "1 AS n_lines",
        *(f"int(status = '{status}') AS n_{status}" for status in _STATUSES),
        "if(status = 'valid', transaction_dt, NULL) AS first_dt",
        "if(status = 'valid', transaction_dt, NULL) AS last_dt",
        "if(status = 'valid', amount, NULL) AS amount_total",
    )


def _stats_per_file(stats: DataFrame) -> DataFrame:
    return stats.groupBy("file_name").agg(
        *(F.sum(f"n_{name}").alias(f"n_{name}") for name in ("lines", *_STATUSES)),
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        sum_amount(F.col("amount_total")).alias("amount_total"),
    )
