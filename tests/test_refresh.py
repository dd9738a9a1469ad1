"""Tests for the shuffle volume of an incremental feature table refresh."""

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators.features import feature_table
from ledgerwatch.operators.ledger import upsert_transactions
from ledgerwatch.operators.refresh import FeatureStore
from ledgerwatch.sources import batch_tables
from ledgerwatch.sources.storage import stage
from tests.comparison import assert_same_rows, collect_rows
from tests.support import configured, generate_synthetic_ledger, recorded_stages


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_refresh_of_most_customers_shuffles_the_table_less_than_twice(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(
        batch_tables, "_MAX_BROADCAST_KEYS", broadcast_keys, raising=False
    )
    ledger_df = generate_synthetic_ledger(spark, 30_000)
    feature_store = FeatureStore(spark, str(tmp_path))
    incoming_df = generate_synthetic_ledger(spark, 31_000).filter(
        "transaction_id >= 'T0029500'"
    )
    updates_df = stage(incoming_df.withColumn("amount", F.lit(7.0)), "updates")
    feature_store.build_if_missing(ledger_df)
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_stages(spark) as stages:
        feature_store.refresh(updates_df)
        refreshed_rows = collect_rows(feature_store.read())
    assert (
        0
        < sum(stage_metrics.shuffleWriteRecords() for stage_metrics in stages)
        < 2 * 30_000
    )
    assert_same_rows(
        refreshed_rows,
        collect_rows(
            feature_table(upsert_transactions(ledger_df, updates_df).drop("outcome"))
        ),
    )
