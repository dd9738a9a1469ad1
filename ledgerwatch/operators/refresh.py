"""Incrementally refresh a stored feature table with new, late-arriving and corrected transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.customers import join_customers
from ledgerwatch.operators.features import feature_table
from ledgerwatch.operators.ledger import find_changed_rows
from ledgerwatch.schemas import TRANSACTION_SCHEMA
from ledgerwatch.sources.batch_tables import UpsertTable
from ledgerwatch.sources.lookups import split_by_bloom_filter
from ledgerwatch.sources.storage import stage

# The only ledger column the feature table omits. Keeping it allows the ledger to be rebuilt from the stored table.
_MERCHANT = "stored_merchant_type"


class FeatureStore:
    """A directory-backed feature table. A refresh recomputes and writes only customers whose history changed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, ["customer_id"], many_rows_per_key=True)

    def build_if_missing(self, ledger: DataFrame) -> None:
        """Build and write features for the full ledger, unless the table already exists."""
        if self._table.is_empty():
            self._write(ledger)

    def refresh(self, updates: DataFrame) -> None:
        """Idempotently upsert full transaction rows. ``updates`` must be materialized and have one row per id."""
        ledger = (
            self._table.read()
            .withColumnRenamed(_MERCHANT, "merchant_type")
            .select(*TRANSACTION_SCHEMA)
        )
        # Few stored transactions are redelivered, so shuffle only the Bloom filter matches by transaction id.
        candidates, unmatched = split_by_bloom_filter(ledger, updates, "transaction_id")
        candidates = stage(candidates, "candidates")
        changes = stage(find_changed_rows(candidates, updates), "changes")
        if changes.isEmpty():
            return
        # Reassigning a transaction to another customer changes both customers' histories.
        customer_ids = changes.select(
            F.explode(F.array("customer_id", "previous_customer_id")).alias(
                "customer_id"
            )
        )
        affected_customers = stage(customer_ids.dropna().distinct(), "customers")
        unchanged = unmatched.unionByName(
            stage(candidates.join(changes, "transaction_id", "left_anti"), "unchanged")
        )
        histories = join_customers(
            unchanged, affected_customers, "left_semi"
        ).unionByName(changes.select(*TRANSACTION_SCHEMA))
        self._write(stage(histories, "histories"), removed=affected_customers)

    def read(self) -> DataFrame:
        """Return the current feature table."""
        return self._table.read().drop(_MERCHANT)

    def _write(self, histories: DataFrame, removed: DataFrame | None = None) -> None:
        features = feature_table(
            histories.select(
                *TRANSACTION_SCHEMA, F.col("merchant_type").alias(_MERCHANT)
            )
        )
        self._table.upsert(features, self._table.next_batch_id(), removed=removed)
