"""Tests for customer features against hand-computed and row-by-row reference values, with and without skew handling."""

import random
import statistics
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import baselines, features, merchants
from ledgerwatch.operators.bursts import velocity_bursts
from ledgerwatch.operators.customers import SKEW_THRESHOLD_SETTING
from ledgerwatch.operators.refresh import FeatureStore
from ledgerwatch.operators.trimming import compute_trimmed_baseline
from ledgerwatch.operators.unusual import most_unusual
from ledgerwatch.plans.features import refresh_feature_table
from ledgerwatch.plans.sql import definition
from ledgerwatch.sources.tables import CSV_LINES, LEDGER
from tests import awkward
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.support import (
    append_rows,
    parse_timestamp,
    configured,
    create_ledger_df,
    recorded_stages,
    write_tables,
)

DAY = timedelta(days=1)


def create_payments_df(spark, *rows):
    return create_ledger_df(
        spark,
        (
            {
                "customer_id": customer_id,
                "transaction_dt": parse_timestamp(ts),
                "amount": amount,
            }
            for customer_id, ts, amount in rows
        ),
    )


def create_spending_df(spark, amounts_by_customer):
    rows = (
        {"customer_id": customer_id, "amount": amount}
        for customer_id, amounts in amounts_by_customer.items()
        for amount in amounts
    )
    return create_ledger_df(spark, rows)


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize(
    ("trailing", "counts"),
    [(False, [4, 4, 3, 1, 1, 2, 2]), (True, [1, 2, 2, 1, 1, 2, 2])],
)
def test_features_match_hand_computed_values(spark, trailing, counts):
    ledger_df = create_payments_df(
        spark,
        ("A", "2024-01-01 00:00:00", 10.0),
        ("A", "2024-01-01 00:07:30", 10.0),
        ("A", "2024-01-02 00:00:00", 10.0),
        ("A", "2024-01-06 00:00:00", 210.0),
        ("B", "2024-01-03 12:00:00", 50.0),
        ("C", "2024-01-04 09:00:00", 20.0),
        ("C", "2024-01-04 09:00:00", 20.0),
    )
    actual = (
        features.feature_table(ledger_df, trailing=trailing)
        .toArrow()
        .sort_by("transaction_id")
        .to_pydict()
    )
    assert actual["amount_zscore"] == [-0.5, -0.5, -0.5, 1.5, 0.0, None, None]
    assert actual["hours_since_last_txn"] == [24.0, 0.12, 23.88, 96.0, 24.0, 24.0, 0.0]
    assert actual["is_high_amount"] == [0, 0, 0, 1, 0, 0, 0]
    assert actual["txn_count_24h"] == counts


@pytest.mark.usefixtures("either_route")
def test_point_in_time_baseline_matches_scan_of_prior_rows(spark):
    large_amount_rows = [
        {
            "transaction_id": f"BIG{n}",
            "customer_id": "BIG",
            "transaction_dt": parse_timestamp("2024-01-01") + n * DAY,
            "amount": x,
        }
        for n, x in enumerate([1e10, 1e10 + 0.01, 1e10 + 0.02, 3e10 + 0.03] * 10)
    ]
    rows = awkward.generate_tables()[LEDGER] + [
        row | {"amount": round(row["amount"], 2)} for row in large_amount_rows
    ]

    def compute_expected(row):
        event_time = row["transaction_dt"]
        amount = row["amount"]
        customer_rows = [
            other for other in rows if other["customer_id"] == row["customer_id"]
        ]
        prior_amounts = [
            Fraction(str(x["amount"]))
            for x in customer_rows
            if x["transaction_dt"] < event_time and x["amount"] is not None
        ]
        mean, std = (
            (statistics.mean(prior_amounts), statistics.stdev(prior_amounts))
            if len(set(prior_amounts)) > 1
            else (500, 400)
        )
        is_high = amount is not None and Fraction(str(amount)) > 3 * mean
        txn_count_24h = sum(
            event_time - DAY < other["transaction_dt"] <= event_time
            for other in customer_rows
        )
        return (
            row["transaction_id"],
            len(prior_amounts),
            float(mean),
            float(std),
            int(is_high),
            txn_count_24h,
        )

    features_df = features.build_point_in_time_features(create_ledger_df(spark, rows))
    columns = [
        "transaction_id",
        "n_prior",
        "cust_mean_amount",
        "cust_std_amount",
        "is_high_amount",
        "txn_count_24h",
    ]
    assert_same_rows(
        collect_rows(features_df.select(columns)), map(compute_expected, rows)
    )


@pytest.mark.parametrize("max_array_size", [0, 50, 50_000])
def test_trimmed_baseline_matches_exact_arithmetic(spark, max_array_size):
    rng = random.Random(11)
    amounts = {
        f"C{n}": [round(rng.lognormvariate(4, 1.2), 2) for _ in range(5 * n + 1)]
        for n in range(20)
    }
    amounts |= {
        "flat": [0.1] * 300,
        "on the limit": [0.3] * 170 + [0.1, 0.5] * 10 + [0.3],
        "exactly three deviations": [0.3] * 17 + [0.1, 0.5],
        "one by one": [5.0] * 200 + [-1e9, 1e7, 1e5, 1e3],
    }

    def compute_expected(customer_id):
        remaining, n_passes = [
            Fraction(str(amount)) for amount in amounts[customer_id]
        ], 0
        while len(remaining) > 1:
            mean, variance = statistics.mean(remaining), statistics.variance(remaining)
            inliers = [
                amount for amount in remaining if (amount - mean) ** 2 <= 9 * variance
            ]
            if inliers == remaining:
                break
            remaining, n_passes = inliers, n_passes + 1
        std = statistics.stdev(remaining) if len(remaining) > 1 else None
        return (
            customer_id,
            len(remaining),
            len(amounts[customer_id]) - len(remaining),
            n_passes,
            float(statistics.mean(remaining)),
            std,
        )

    trimmed_df = compute_trimmed_baseline(
        create_spending_df(spark, amounts | {"blank": [None]}),
        max_array_size=max_array_size,
    )
    assert_same_rows(collect_rows(trimmed_df), map(compute_expected, amounts))


def test_most_unusual_matches_feature_table_top_k_with_ties(spark):
    amounts = {f"C{n}": [1.0 + n, 9.0 + n] for n in range(40)}
    ledger_df = create_spending_df(
        spark,
        amounts
        | {"spiky": [1.0] * 20 + [90.0] * 3, "flat": [2.0, 2.0], "blank": [None]},
    )
    ranked_df = features.feature_table(ledger_df, trailing=True).orderBy(
        F.desc("amount_zscore"), "transaction_id"
    )
    columns = ["transaction_id", "amount_zscore", "hours_since_last_txn"]
    result_df = (
        most_unusual(ledger_df, 7)
        .orderBy("unusual_rank")
        .select(*columns, "trailing_count")
    )
    assert (
        collect_rows(result_df)
        == collect_rows(ranked_df.select(*columns, "txn_count_24h"))[:7]
    )


def test_merged_baselines_match_full_recompute(spark):
    first_df = create_spending_df(
        spark,
        {
            "flat": [0.1] * 3,
            "grows": [5.0],
            "blank": [None],
            "late": [None],
            "mixed": [1.0, 9.5],
        },
    )
    second_df = create_spending_df(
        spark,
        {
            "flat": [0.1] * 4,
            "grows": [7.0],
            "blank": [None],
            "late": [2.0],
            "mixed": [-4.0, 3.0],
        },
    )
    merged_df = baselines.merge_baselines(
        baselines.compute_customer_baseline(first_df).union(
            baselines.compute_customer_baseline(second_df)
        )
    )
    assert_same_rows(
        collect_rows(merged_df),
        collect_rows(baselines.compute_customer_baseline(first_df.union(second_df))),
    )
    assert merged_df.filter("customer_id = 'flat'").first().cust_std_amount == 0


def test_burst_continues_at_exactly_ten_minutes_and_across_midnight(spark):
    times = [
        "01 23:45:00",
        "01 23:55:00",
        "02 00:05:00",
        "02 00:05:00",
        "02 00:15:01",
        "02 00:16:00",
    ]
    ledger_df = create_payments_df(
        spark,
        *(("A", f"2024-01-{time}", 0.1) for time in times),
        ("B", "2024-01-02 00:10:00", 1.0),
    )
    assert collect_rows(velocity_bursts(ledger_df)) == [
        (
            "A",
            parse_timestamp("2024-01-01 23:45"),
            parse_timestamp("2024-01-02 00:05"),
            4,
            0,
            0.4,
        )
    ]


def test_one_hot_features_match_vocabulary(spark):
    ledger_df = create_ledger_df(
        spark,
        ({"merchant_type": name, "is_fraud": 0} for name in ["b`.c", "B", None, " a"]),
    )
    assert features.feature_names(features.feature_table(ledger_df)) == list(
        features.MODEL_FEATURES
    )

    vocabulary_df = merchants.fit_vocabulary(ledger_df)
    features_df = features.feature_table(
        ledger_df, vocabulary=merchants.collect_vocabulary(vocabulary_df)
    )
    one_hot_columns = features.feature_names(features_df)[14:]
    assert one_hot_columns == ["merch_ a", "merch_B", "merch_b`.c"]
    encoded = [
        row[2:]
        for row in sorted(
            collect_rows(features.build_feature_matrix(features_df, one_hot_columns))
        )
    ]
    assert encoded == [(0, 0, 1), (0, 1, 0), (0, 0, 0), (1, 0, 0)]


def test_vocabulary_supports_high_cardinality(spark):
    names = [f"shop {n:04}" for n in range(1500)]
    vocabulary_df = merchants.fit_vocabulary(
        create_ledger_df(spark, ({"merchant_type": name} for name in reversed(names)))
    )
    assert merchants.collect_vocabulary(vocabulary_df) == names


@pytest.mark.usefixtures("either_route")
def test_refresh_recomputes_only_changed_customers_and_is_idempotent(spark, tmp_path):
    def create_ledger_for(*customer_ids):
        return create_ledger_df(
            spark, ({"customer_id": customer_id} for customer_id in customer_ids)
        )

    store = FeatureStore(spark, str(tmp_path))
    store.build_if_missing(
        create_ledger_for("resent", "leaves", "loses", "loses", "gains", "untouched")
    )
    for _ in range(2):
        store.refresh(create_ledger_for("resent", "gains", "gains"))
    expected_df = features.feature_table(
        create_ledger_for("resent", "gains", "gains", "loses", "gains", "untouched")
    )
    assert_same_rows(collect_rows(store.read()), collect_rows(expected_df))
    rewritten_df = spark.read.parquet(*map(str, tmp_path.glob("changes/*/rows")))
    assert sorted(row.customer_id for row in rewritten_df.collect()) == [
        "gains",
        "gains",
        "gains",
        "loses",
    ]


def test_incremental_refresh_matches_sql_after_each_batch(spark, tmp_path):
    tables = awkward.generate_tables()
    data_dir = write_tables(tmp_path / "data", **{LEDGER: tables[LEDGER]})
    for lines in (tables[CSV_LINES][:50], tables[CSV_LINES][50:]):
        append_rows(tmp_path / "data", CSV_LINES, lines)
        refreshed_df = refresh_feature_table(spark, data_dir, str(tmp_path / "output"))
        assert_matches_sql(refreshed_df, data_dir, definition("refresh_feature_table"))


@pytest.mark.usefixtures("either_route")
def test_point_in_time_baselines_handle_extreme_amounts(spark):
    amounts = {
        "one": [5.0, 1e16, 7.0],
        "close": [1e16, 1e16 + 2],
        "vast": [1e300, -1e299, 3.0],
        "flat": [1e17] * 3,
    }
    rows = (
        {
            "customer_id": customer_id,
            "amount": amount,
            "transaction_dt": parse_timestamp(f"2024-01-0{day}"),
        }
        for customer_id, history in amounts.items()
        for day, amount in enumerate([*history, None], 1)
    )
    latest_df = features.build_point_in_time_features(
        create_ledger_df(spark, rows)
    ).filter("amount IS NULL")
    expected = {
        customer_id: (statistics.mean(history), statistics.stdev(history))
        for customer_id, history in amounts.items()
    }
    assert_same_rows(
        collect_rows(
            latest_df.select(
                "customer_id", "n_prior", "cust_mean_amount", "cust_std_amount"
            )
        ),
        (
            (customer_id, len(amounts[customer_id]), *baseline)
            for customer_id, baseline in (expected | {"flat": (500.0, 400.0)}).items()
        ),
    )


def test_point_in_time_features_for_skewed_customer_shuffle_one_marker_per_row(spark):
    ledger_df = create_payments_df(
        spark,
        *(
            ("A", f"2024-01-0{1 + n % 3} 0{n % 7}:00:0{n % 5}", float(n))
            for n in range(600)
        ),
    )
    window_path_rows = features.build_point_in_time_features(ledger_df).collect()
    with configured(spark, {SKEW_THRESHOLD_SETTING: "100"}), recorded_stages(
        spark
    ) as stages:
        skew_path_rows = features.build_point_in_time_features(ledger_df).collect()
    assert sorted(skew_path_rows) == sorted(window_path_rows)
    assert 2 * 600 <= max(stage.shuffleWriteRecords() for stage in stages) < 3 * 600
