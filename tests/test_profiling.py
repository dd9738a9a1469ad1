"""Tests for amount statistics against hand-calculated values and for the error bounds of approximate summaries."""

import math

import pytest

from ledgerwatch.operators import amounts, correlation, profiling
from ledgerwatch.plans.monitoring import approx_delivery_lag
from ledgerwatch.plans.profiling import (
    approx_amount_summary,
    approx_defrauded_customers,
    write_profile,
)
from ledgerwatch.plans.sql import definition, with_definitions
from ledgerwatch.sources.tables import read_ledger
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.support import create_ledger_df

CHART_TABLES = {
    "table_shape",
    "class_counts",
    "amount_histogram",
    "fraud_rate_by_hour",
    "fraud_rate_by_merchant",
    "amount_box_stats",
    "foreign_crosstab",
    "correlation_matrix",
}


def legit(spark, *values):
    return create_ledger_df(
        spark,
        (
            {"amount": value, "is_fraud": 0, "hour_of_day": i}
            for i, value in enumerate(values)
        ),
    )


def assert_within_rank_error(estimate, sorted_values, quantile, relative_error):
    min_rank = max(math.floor((quantile - relative_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + relative_error) * len(sorted_values)) + 1,
        len(sorted_values),
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_box_plot_whisker_never_ends_inside_the_box(spark):
    box_stats_df = amounts.compute_box_plot_stats(
        legit(spark, 1.0, 2.0, 3.0, 10.0, 5000.0)
    )
    assert collect_rows(box_stats_df) == [(0, 4, 1.75, 2.5, 4.75, 1, 4.75, 0, 1)]


def test_summary_can_be_rounded_for_display(spark):
    summary_df = amounts.summarize_amounts(legit(spark, 1.0, 2.0, 3.0, 10.0), digits=1)
    assert collect_rows(summary_df) == [(0, 4, 4.0, 4.1, 1.0, 1.8, 2.5, 4.8, 10.0)]


def test_histogram_keeps_empty_bins_and_last_bin_includes_upper_edge(spark):
    bins_df = amounts.compute_histogram(legit(spark, 1.0, 2.0, 3.0, 10.0), bins=3).drop(
        "is_fraud"
    )
    assert_same_rows(
        collect_rows(bins_df),
        [(0, 1.0, 4.0, 3, 0.25), (1, 4.0, 7.0, 0, 0.0), (2, 7.0, 10.0, 1, 1 / 12)],
    )


@pytest.mark.parametrize(
    "values",
    [[7.0, 7.0], [n / 100 for n in range(1, 352)]],
    ids=["constant", "on the edges"],
)
def test_histogram_counts_are_consistent_with_bin_edges(spark, values):
    bins = amounts.compute_histogram(legit(spark, *values)).collect()
    assert sum(row.n for row in bins) == len(values)
    assert sum(row.density * (row.hi - row.lo) for row in bins) == pytest.approx(1)
    for row in bins:
        assert row.n == sum(
            row.lo <= value < row.hi or (row.bin, value) == (49, row.hi)
            for value in values
        )


def test_correlation_is_null_for_constant_columns(spark):
    correlations = correlation.correlation_matrix(
        legit(spark, *[0.1] * 30).repartition(7)
    ).collect()
    assert len(correlations) == 36
    assert [tuple(row) for row in correlations if row.r is not None] == [
        ("hour_of_day", "hour_of_day", 30, 1.0)
    ]


def test_segments_exclude_rows_with_null_filter_column(spark):
    ledger_df = create_ledger_df(
        spark, ({"hour_of_day": hour} for hour in (-1, 4, 5, None))
    )
    assert [
        profiling.segment(ledger_df, name).count() for name in ("all", "night", "day")
    ] == [4, 2, 1]


def test_write_profile_overwrites_previous_output(spark, tmp_path):
    for values in ([1.0, 2.0, 3.0], [5.0]):
        write_profile(legit(spark, *values), str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == {"figures", *CHART_TABLES}
    assert collect_rows(spark.read.parquet(str(tmp_path / "class_counts"))) == [(0, 1)]


def test_profile_tables_from_preaggregated_ledger_match_reference_sql(
    spark, awkward_dir, tmp_path
):
    profile = write_profile(read_ledger(spark, awkward_dir), str(tmp_path))
    for name in CHART_TABLES:
        assert_matches_sql(profile[name], awkward_dir, definition(name))


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
class TestApproximations:
    def test_quartiles_are_within_rank_error_bound(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        query = """SELECT is_fraud, list(amount ORDER BY amount) FROM bank_transactions
                       WHERE amount IS NOT NULL AND is_fraud IS NOT NULL GROUP BY ALL"""
        amounts_by_label = dict(fetch_sql_rows(data_dir, query))
        for row in approx_amount_summary(spark, data_dir).collect():
            values = amounts_by_label.pop(row.is_fraud)
            assert (row.n, row.min_amount, row.max_amount) == (
                len(values),
                values[0],
                values[-1],
            )
            assert row.mean_amount == pytest.approx(sum(values) / len(values))
            for name, quantile in amounts.QUARTILES.items():
                assert_within_rank_error(row[name], values, quantile, 0.001)
        assert not amounts_by_label

    def test_distinct_customer_counts_are_within_five_percent(
        self, spark, request, tables
    ):
        data_dir = request.getfixturevalue(tables)
        query = """SELECT date_trunc('month', transaction_dt)::DATE, merchant_type, count(*),
                           count(DISTINCT customer_id), count(DISTINCT customer_id) FILTER (is_fraud = 1)
                       FROM bank_transactions WHERE merchant_type IS NOT NULL GROUP BY ALL"""
        estimates = sorted(collect_rows(approx_defrauded_customers(spark, data_dir)))
        for estimate, exact in zip(
            estimates, sorted(fetch_sql_rows(data_dir, query)), strict=True
        ):
            assert estimate[:3] == exact[:3]
            assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)

    def test_lag_percentiles_are_within_rank_error_bound(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        query = """-- uses: decode_messages
            SELECT received_at::DATE, list_sort(list((epoch_us(received_at) - epoch_us(event_time)) / 1e6))
            FROM decode_messages WHERE event_time IS NOT NULL GROUP BY ALL"""
        lags_by_date = dict(fetch_sql_rows(data_dir, with_definitions(query)))
        for row in approx_delivery_lag(spark, data_dir).collect():
            lags = lags_by_date.pop(row.received_date)
            assert (row.n, row.max_lag) == (len(lags), lags[-1])
            for percentile in (50, 95, 99):
                assert_within_rank_error(
                    row[f"p{percentile}_lag"], lags, percentile / 100, 0.005
                )
        assert not lags_by_date


def test_high_cardinality_customer_estimates_are_accurate_and_ignore_duplicates(spark):
    def estimate_customer_counts(n_rows, n_partitions):
        ledger_df = spark.range(0, n_rows, 1, n_partitions).selectExpr(
            "'C' || id % 100000 AS customer_id",
            "TIMESTAMP_NTZ '2024-01-01' AS transaction_dt",
            "'Pharmacy' AS merchant_type",
            "0 AS is_fraud",
        )
        return profiling.approx_defrauded_customers(ledger_df).first()[3:]

    assert (
        estimate_customer_counts(100_000, 1)
        == estimate_customer_counts(350_000, 7)
        == pytest.approx((100_000, 0), rel=0.05)
    )
