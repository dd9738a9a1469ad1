"""Tests for the physical plan properties that determine whether jobs scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import features, ledger, ranking
from ledgerwatch.operators.baselines import attach_baseline, compute_customer_baseline
from ledgerwatch.operators.customers import SKEW_THRESHOLD_SETTING, SkewSplit
from ledgerwatch.plans.catalog import discover_jobs
from ledgerwatch.sources.storage import stage
from tests.comparison import assert_same_rows, collect_rows
from tests.support import (
    configured,
    simulate_executor_storage_loss,
    generate_synthetic_ledger,
)

# Disable coalescing and auto-broadcast to mimic full scale, so each output partition reflects one task's workload.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def get_max_partition_fraction(df):
    partition_sizes = [
        n
        for _, n in df.groupBy(F.spark_partition_id())
        .agg(F.count(F.to_json(F.struct("*"))))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(
    scope="module",
    params=["transaction_dt", "TIMESTAMP_NTZ '2024-06-01'"],
    ids=["all year", "one second"],
)
def skewed_ledger(request, spark):
    """Return a ledger in which one customer ID (the hot key) accounts for a third of the rows."""
    hot_key_condition = "pmod(hash(transaction_id), 3) = 0"
    overrides = {"customer_id": "'POOL'", "transaction_dt": request.param}
    ledger_df = generate_synthetic_ledger(spark, 180_000)
    skewed_df = ledger_df.withColumns(
        {
            name: F.expr(f"if({hot_key_condition}, {override}, {name})")
            for name, override in overrides.items()
        }
    )
    return stage(skewed_df, "skewed")


def test_hot_key_is_split_across_tasks_without_changing_features(spark, skewed_ledger):
    assert SkewSplit.split(skewed_ledger).busy_ids == ["POOL"]
    comparison_cols = [
        "transaction_id",
        "cust_mean_amount",
        "amount_zscore",
        "prev_txn_dt",
        "txn_count_24h",
    ]
    comparison_cols.append(F.round("cust_std_amount", 6))
    with configured(spark, FORCE_SHUFFLE_CONF):
        actual_df = features.feature_table(skewed_ledger).select(comparison_cols)
        assert get_max_partition_fraction(actual_df) < 0.15
    with configured(spark, {SKEW_THRESHOLD_SETTING: "1000000"}):
        expected_df = features.feature_table(skewed_ledger).select(comparison_cols)
    assert (
        actual_df.toArrow().sort_by("transaction_id").columns
        == expected_df.toArrow().sort_by("transaction_id").columns
    )


def test_baseline_join_spreads_hot_key_across_partitions(spark, skewed_ledger):
    with configured(spark, FORCE_SHUFFLE_CONF):
        assert (
            get_max_partition_fraction(
                attach_baseline(skewed_ledger, compute_customer_baseline(skewed_ledger))
            )
            < 0.15
        )


def test_scans_and_shuffles_are_bounded_with_hot_key_and_no_broadcast(
    spark, skewed_ledger
):
    def assert_plan_within_limits(df, max_scans, max_shuffles):
        assert 0 < get_query_plan(df).count(") Scan parquet") <= max_scans
        assert get_plan_operators(df).count("Exchange") <= max_shuffles

    updates_df = ledger.get_latest_versions(
        skewed_ledger.withColumn("line_id", F.xxhash64("amount"))
    )
    with configured(spark, FORCE_SHUFFLE_CONF):
        assert_plan_within_limits(
            ledger.upsert_transactions(skewed_ledger, updates_df), 2, 2
        )
        assert_plan_within_limits(ledger.customer_time_order(skewed_ledger), 3, 5)
        assert_plan_within_limits(features.feature_table(skewed_ledger), 3, 4)


def test_dataset_row_numbering_avoids_second_shuffle(spark, small_dir):
    plan = get_query_plan(discover_jobs()["build_dataset_files"](spark, small_dir))
    assert not re.search("(hash|range)partitioning|shufflepartitionid", plan)


def test_ranking_spreads_clustered_scores_of_single_model_across_partitions(spark):
    scores_df = spark.range(80_000).selectExpr(
        "'m' AS model", "int(id % 30 = 0) AS label", "0.5 + id / 1e12 AS score"
    )
    with configured(spark, FORCE_SHUFFLE_CONF):
        assert (
            get_max_partition_fraction(ranking.precision_recall_curve(scores_df)) < 0.2
        )


@pytest.mark.parametrize(
    "name", ["roc_curve", "customer_time_order", "alert_totals_every_20"]
)
def test_result_can_be_recomputed_after_executor_storage_loss(spark, small_dir, name):
    result_df = discover_jobs()[name](spark, small_dir)
    expected_rows = collect_rows(result_df)
    simulate_executor_storage_loss(spark)
    assert_same_rows(collect_rows(result_df), expected_rows)


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("feature_table", 1),
        ("point_in_time_features", 1),
        ("trimmed_customer_baseline", 1),
        ("velocity_bursts", 1),
        ("serving_skew_audit", 2),
        ("alert_reasons", 0),
        ("classification_report", 1),
    ],
)
def test_job_has_single_scan_expected_shuffles_and_no_python_udfs_or_joins(
    spark, small_dir, name, n_shuffles
):
    operators = get_plan_operators(discover_jobs()[name](spark, small_dir))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, n_shuffles)
    assert not [
        operator
        for operator in operators
        if re.search("Python|Pandas|Arrow|Join|Cartesian", operator)
    ]


@pytest.mark.parametrize(
    ("name", "n_shuffles"), [("align_features", 0), ("shadow_score_bundles", 1)]
)
def test_bundles_are_applied_in_single_message_scan(spark, small_dir, name, n_shuffles):
    result_df = discover_jobs()[name](spark, small_dir)
    assert (
        get_query_plan(result_df).count("payload:string>"),
        get_plan_operators(result_df).count("Exchange"),
    ) == (1, n_shuffles)
    assert not re.search("Python|Pandas|Arrow|Cartesian", get_query_plan(result_df))


def test_messages_are_parsed_once_despite_downstream_filters(spark, small_dir):
    plan = get_query_plan(discover_jobs()["daily_review_queue"](spark, small_dir))
    assert plan.count("StructField(amount,DoubleType") == 1
    assert plan.count(") WindowGroupLimit") == 2


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_query_plan(discover_jobs()["fraud_rate_by_hour"](spark, small_dir))
    assert "ReadSchema: struct<hour_of_day:int,is_fraud:int>" in plan
    assert "In(is_fraud, [0,1])" in plan
