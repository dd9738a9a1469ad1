"""Tests of jobs against hand-computed results on a small synthetic dataset with ties, boundary values and nulls."""

import json
import math

import pytest

from ledgerwatch.plans.catalog import discover_jobs
from ledgerwatch.sources.tables import LEDGER, LOGGED_SCORES, MESSAGES, MODEL_BUNDLES
from tests.comparison import assert_same_rows, collect_rows
from tests.support import parse_timestamp, run_selected_concurrently, write_tables

# (transaction_id, customer_id, transaction_dt, amount, merchant_type, stored hour_of_day, is_foreign, is_fraud)
TRANSACTIONS = [
    ("T1", "A", "2024-10-31 23:59:59", 10.0, "X", 4, 0, 1),
    ("T2", "A", "2024-11-01 00:00:00", 10.0, "X", 0, 0, 0),
    ("T3", "A", "2024-11-01 00:10:00", 200.0, "X", 5, 1, 1),
    ("T4", "A", "2024-11-01 00:20:01", -30.0, "x", 5, 1, 0),
    ("T5", "B", "2024-11-02 00:00:00", None, None, None, None, 1),
    ("T6", "C", "2024-10-01 00:00:00", 50.0, "X", 4, 0, None),
]
# (received_at, transaction_id, transaction_dt, amount). The live model flags amounts of 100 or more.
DELIVERIES = [
    ("2024-11-01 10:00:00", "T1", "2024-11-01 09:59:59", 10.0),
    ("2024-11-01 10:00:00", "T3", "2024-11-01 10:00:00", 200.0),
    ("2024-11-01 10:00:00", "T3", "2024-11-01 10:00:00", 150.0),
    ("2024-11-01 23:59:59.999", "T4", "never", 100.0),
    ("2024-11-02 00:00:00", "T9", "2024-11-01 09:00:00", None),
    ("2024-11-02 00:00:00", None, None, 10.0),
    ("2024-11-02 00:00:00", None, None, 10.0),
]
# (transaction_id, label, score from model "m", score from model "n")
SCORES = [
    ("T1", 1, 0.4, 0.1),
    ("T2", 0, 0.4, 0.2),
    ("T3", 1, 1.0, 0.9),
    ("T4", 0, 0.0, 0.2),
    ("T5", 1, 0.1, None),
    ("T6", None, 0.9, 0.9),
]

# Job name -> (filter selecting the rows to compare, expected rows).
EXPECTED = {
    "tune_threshold": (
        "true",
        [
            ("m", "recall_90", 0.1, 3, 1, 0, 3 / 4, 1.0, 6 / 7),
            ("m", "best_f1", 0.1, 3, 1, 0, 3 / 4, 1.0, 6 / 7),
            ("n", "recall_90", 0.1, 2, 2, 0, 0.5, 1.0, 2 / 3),
            ("n", "best_f1", 0.9, 1, 0, 1, 1.0, 0.5, 2 / 3),
        ],
    ),
    "threshold_amount_sweep": (
        "model = 'm' AND threshold_pct IN (0, 40, 45, 100)",
        [
            ("m", 0, 3, 2, 210.0, 0.0, -20.0),
            ("m", 40, 2, 1, 210.0, 0.0, 10.0),
            ("m", 45, 1, 0, 200.0, 10.0, 0.0),
            ("m", 100, 1, 0, 200.0, 10.0, 0.0),
        ],
    ),
    "metrics_by_merchant": (
        "model = 'm'",
        [("m", "X", 3, 2, 0.75, 1.0, 1.0), ("m", "x", 1, 0, None, None, 0.0)],
    ),
    "score_calibration": (
        "model = 'm'",
        [
            ("m", 0, 1, 0, 0.0, 0.0),
            ("m", 1, 1, 1, 0.1, 1.0),
            ("m", 4, 2, 1, 0.4, 0.5),
            ("m", 9, 1, 1, 1.0, 1.0),
        ],
    ),
    # The DeLong placement values differ by 0.75 and 0 for fraud rows, and by 0.25 and 0.5 for legitimate rows.
    "auc_difference_test": (
        "true",
        [("m", "n", 2, 2, 0.875, 0.5, (10 / 64) ** 0.5, 0.375 / (10 / 64) ** 0.5)],
    ),
    "feature_separation": (
        "feature IN ('amount', 'is_online')",
        [("amount", -10.0, 70.0, 4.5 / 6), ("is_online", 0.0, 0.0, 0.5)],
    ),
    "risk_segments": (
        "true",
        [
            ("X", 1, 0, 2, 1, 50.0, 1.0),
            ("X", 0, 1, 1, 1, 100.0, 2.0),
            ("x", 0, 1, 1, 0, 0.0, 0.0),
        ],
    ),
    # The bin edges are -30, -30, 10, 10, 10, 10, 50, 50 and 200.
    "amount_drift": (
        "n_ledger + n_topic > 0",
        [
            (0, 1, 0, None),
            (2, 2, 3, 0.1 * math.log(1.25)),
            (6, 1, 0, None),
            (8, 1, 3, 0.3 * math.log(2.5)),
        ],
    ),
    "delivery_reconciliation": (
        "true",
        [
            ("T1", 1, parse_timestamp("2024-11-01 10:00"), "delivered", 0),
            ("T2", 0, None, "lost", 0),
            ("T3", 2, parse_timestamp("2024-11-01 10:00"), "repeated", 1),
            ("T4", 1, parse_timestamp("2024-11-01 23:59:59.999"), "delivered", 1),
            ("T5", 0, None, "lost", 0),
            ("T9", 1, parse_timestamp("2024-11-02"), "unbooked", 0),
        ],
    ),
    "fraud_pattern_recall": (
        "true",
        [
            ("high_amount", 1, 1, 100.0, 1.0, 1.0),
            ("odd_hour", 2, 1, 50.0, 0.0, 0.0),
            ("foreign", 2, 1, 50.0, 1.0, 1.0),
            ("velocity", 2, 1, 50.0, 1.0, 1.0),
            ("none", 1, 1, 100.0, 0.0, 0.0),
        ],
    ),
    "stream_score_once": (
        "true",
        [
            (0, "T1", None, 10.0, 0.0, 0),
            (1, "T3", None, 200.0, 1.0, 1),
            (3, "T4", None, 100.0, 0.5, 1),
            (4, "T9", None, None, 0.0, 0),
            (5, None, None, 10.0, 0.0, 0),
            (6, None, None, 10.0, 0.0, 0),
        ],
    ),
    "stream_hourly_alerts": (
        "true",
        [
            (parse_timestamp("2024-11-01 09:00"), 2, 0, 0.0, 0.0),
            (parse_timestamp("2024-11-01 10:00"), 2, 2, 100.0, 350.0),
            (parse_timestamp("2024-11-01 23:00"), 1, 1, 100.0, 100.0),
            (parse_timestamp("2024-11-02 00:00"), 2, 0, 0.0, 0.0),
        ],
    ),
    "stream_alert_outcomes": (
        "true",
        [
            (parse_timestamp("2024-11-01").date(), 0, 1, 1, 2, 0, 2 / 3, 2 / 3),
            (parse_timestamp("2024-11-02").date(), 0, 0, 0, 0, 3, None, None),
        ],
    ),
}


def build_tables():
    ledger_fields = (
        "transaction_id",
        "customer_id",
        "transaction_dt",
        "amount",
        "merchant_type",
        "hour_of_day",
        "is_foreign",
    )
    payload_fields = ("transaction_id", "transaction_dt", "amount")
    return {
        LEDGER: [
            dict(
                zip((*ledger_fields, "is_fraud"), row),
                transaction_dt=parse_timestamp(row[2]),
            )
            for row in TRANSACTIONS
        ],
        MESSAGES: [
            {
                "message_id": n,
                "received_at": parse_timestamp(received_at),
                "payload": json.dumps(dict(zip(payload_fields, values))),
            }
            for n, (received_at, *values) in enumerate(DELIVERIES)
        ],
        LOGGED_SCORES: [
            {
                "transaction_id": transaction_id,
                "model": model,
                "label": label,
                "score": score,
            }
            for transaction_id, label, *scores in SCORES
            for model, score in zip("mn", scores)
        ],
        MODEL_BUNDLES: [
            {
                "model_name": "live",
                "intercept": -100.0,
                "features": [{"name": "amount", "weight": 1.0}],
            }
        ],
    }


@pytest.fixture(scope="module")
def worked(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **build_tables())

    def check_job(name):
        row_filter, expected = EXPECTED[name]
        assert_same_rows(
            collect_rows(discover_jobs()[name](spark, data_dir).filter(row_filter)),
            expected,
        )

    return run_selected_concurrently(request, check_job)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_result(worked, name):
    worked[name].result()
