"""Jobs that load, merge, export and audit transactions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import ledger, sampling
from ledgerwatch.plans.inputs import read_validated_lines
from ledgerwatch.sources import csv_dataset, csv_lines
from ledgerwatch.sources.storage import cached, output_folder, write_table
from ledgerwatch.sources.tables import EVENTS, read_ledger, read_table


def write_ingested(validated_lines: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write valid lines to ``transactions`` and rejected lines to ``quarantine``, overwriting any previous load."""
    with cached(validated_lines):
        return {
            "transactions": write_table(
                csv_lines.valid_lines(validated_lines), f"{folder}/transactions"
            ),
            "quarantine": write_table(
                csv_lines.rejected_lines(validated_lines), f"{folder}/quarantine"
            ),
        }


def ingest_transaction_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV lines into the typed ``transactions`` table, routing invalid lines to ``quarantine``."""
    return write_ingested(
        read_validated_lines(spark, data_dir),
        output_folder(spark, output_dir, "ingest"),
    )["transactions"]


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid CSV lines and their rejection reasons to ``quarantine`` for upstream producers to review."""
    rejected = csv_lines.rejected_lines(read_validated_lines(spark, data_dir))
    return write_table(
        rejected, f"{output_folder(spark, output_dir, 'ingest')}/quarantine"
    )


def upsert_csv_drops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming CSV lines into the ledger, inserting new transactions and applying corrections.

    The result is written to ``ledger`` and the source ledger is not modified, so the job is idempotent.
    """
    folder = output_folder(spark, output_dir, "upsert")
    updates = ledger.get_latest_versions(
        ingest_transaction_csv(spark, data_dir, folder)
    )
    return write_table(
        ledger.upsert_transactions(read_ledger(spark, data_dir), updates),
        f"{folder}/ledger",
    )


def build_dataset_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    only_if_missing: bool = False,
) -> DataFrame:
    """Write shuffled labelled transactions to the CSV folder ``dataset`` and read them back with row numbers."""
    path = f"{output_folder(spark, output_dir, 'dataset')}/dataset"
    shuffled = sampling.shuffle_rows(
        ledger.filter_labelled(read_ledger(spark, data_dir))
    )
    if not only_if_missing:
        csv_dataset.write_dataset(shuffled, path)
    return csv_dataset.with_file_row_number(
        csv_dataset.load_or_build(spark, path, lambda: shuffled), "shuffle_pos"
    )


def events_to_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map a generic event log to the ledger schema."""
    return ledger.from_events(read_table(spark, data_dir, EVENTS))


def stored_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose stored hour, weekday or online flag is inconsistent with their timestamp or merchant."""
    return ledger.audit_stored_fields(read_ledger(spark, data_dir))


def customer_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to transactions by customer and timestamp."""
    return ledger.customer_time_order(read_ledger(spark, data_dir))


def first_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 booked transactions as a deterministic sample batch."""
    return ledger.get_first_transactions(read_ledger(spark, data_dir))
