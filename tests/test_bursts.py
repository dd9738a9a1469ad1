"""Tests for the partitioning and prefiltering that limit rows per task in burst detection."""

from pyspark.sql import functions as F

from ledgerwatch.operators import bursts
from tests.comparison import assert_same_rows, collect_rows
from tests.support import generate_synthetic_ledger

SECONDS_PER_DAY = 86_400


def test_partition_count_scales_with_input_size_without_changing_bursts(
    spark, monkeypatch
):
    ledger_df = generate_synthetic_ledger(spark, 20_000)
    expected = collect_rows(bursts.velocity_bursts(ledger_df, SECONDS_PER_DAY))
    monkeypatch.setattr(bursts, "_ROWS_PER_TASK", 1000)
    result_df = bursts.velocity_bursts(ledger_df, SECONDS_PER_DAY)
    assert result_df.rdd.getNumPartitions() == 20
    assert_same_rows(collect_rows(result_df), expected)


def test_prefiltering_isolated_transactions_preserves_all_bursts(spark):
    ledger_df = generate_synthetic_ledger(spark, 20_000)
    sessions_df = bursts.velocity_bursts(ledger_df, SECONDS_PER_DAY, min_txns=1)
    assert sessions_df.agg(F.sum("n_txns"), F.max("n_txns") > 3).first() == (
        20_000,
        True,
    )
    assert_same_rows(
        collect_rows(bursts.velocity_bursts(ledger_df, SECONDS_PER_DAY)),
        collect_rows(sessions_df.filter("n_txns >= 3")),
    )
