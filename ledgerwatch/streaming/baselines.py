"""Incremental updates of customer baselines from the transaction stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.operators.baselines import compute_customer_baseline, merge_baselines
from ledgerwatch.sources.batch_tables import INITIAL_BATCH, AppendTable, UpsertTable
from ledgerwatch.sources.lookups import lookup_by_keys, write_sorted_if_absent
from ledgerwatch.sources.messages import decode_messages
from ledgerwatch.streaming.deduplication import start_deduplication
from ledgerwatch.streaming.runner import StreamJob


def baseline_table(spark: SparkSession, job: StreamJob) -> UpsertTable:
    """Return the table of per-customer spending baselines, with the number of transactions added by the stream."""
    return UpsertTable(
        spark, job.path("customer_baseline"), ["customer_id"], for_lookups=True
    )


def start_baseline_updates(
    envelopes: DataFrame, ledger: DataFrame, job: StreamJob
) -> StreamingQuery:
    """Initialize ``baseline_table`` from the ledger, then merge in each transaction not in the ledger exactly once.

    Transactions are deduplicated to their first delivery. Each micro-batch reads only the ledger id and customer
    ranges it needs, and upserts only its own customers.
    """
    spark = ledger.sparkSession
    table = baseline_table(spark, job)
    ledger_ids = write_sorted_if_absent(
        ledger.select("transaction_id"), "transaction_id", job.path("ledger_ids")
    )
    if table.is_empty():
        table.upsert(_baseline_with_added_count(ledger, n_added="0L"), INITIAL_BATCH)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        first_deliveries = AppendTable(spark, job.path("first_deliveries")).append(
            batch, batch_id
        )
        existing_ids = lookup_by_keys(ledger_ids, first_deliveries, "transaction_id")
        new_txns = first_deliveries.filter("customer_id IS NOT NULL").join(
            existing_ids, "transaction_id", "left_anti"
        )
        increments = AppendTable(spark, job.path("additions")).append(
            _baseline_with_added_count(new_txns, "n_txns"), batch_id
        )
        table.upsert(
            merge_baselines(
                increments.unionByName(table.rows_for(increments, batch_id))
            ),
            batch_id,
        )

    messages_with_id = decode_messages(envelopes).filter("transaction_id IS NOT NULL")
    transactions = messages_with_id.select(
        "transaction_id", "received_at", "message_id", "customer_id", "amount"
    )
    return start_deduplication(transactions, job, process_batch)


def _baseline_with_added_count(transactions: DataFrame, n_added: str) -> DataFrame:
    return compute_customer_baseline(transactions).selectExpr(
        "customer_id",
        "n_txns",
        f"{n_added} AS n_added",
        "n_amounts",
        "cust_mean_amount",
        "cust_std_amount",
    )
