"""Tests for row-level and batch scoring."""

import logging
import math

import pytest

from ledgerwatch.functions.decisions import ALERT_TEXT, CLEAR_TEXT
from ledgerwatch.functions.numeric import mean_amount, sum_amount
from ledgerwatch.models.bundles import (
    INPUTS_COLUMN,
    LogisticBundle,
    Term,
    get_bundle_by_name,
)
from ledgerwatch.operators.model_audits import alert_reasons
from ledgerwatch.operators.scoring import score_transactions, with_serving_inputs
from ledgerwatch.plans.monitoring import shadow_score_bundles
from ledgerwatch.plans.scoring import align_features, batch_score
from ledgerwatch.plans.sql import definition, with_definitions
from ledgerwatch.sources.tables import MESSAGES, MODEL_BUNDLES, read_table
from tests import awkward
from tests.comparison import assert_matches_sql, collect_rows
from tests.support import create_ledger_df, write_tables


def test_missing_fields_use_default_values(spark):
    inputs = (
        with_serving_inputs(create_ledger_df(spark, [{}]))
        .first()[INPUTS_COLUMN]
        .asDict()
    )
    assert {name: value for name, value in inputs.items() if value != 0} == {
        "hour_of_day": 12,
        "day_of_week": 1,
        "is_business_hour": 1,
        "amount_zscore": -1.25,
        "hours_since_last_txn": 6,
        "txn_count_24h": 1,
        "merchant_risk_score": 0.3,
    }


def test_is_high_amount_requires_amount_strictly_above_1500(spark):
    inputs_df = with_serving_inputs(
        create_ledger_df(
            spark, [{"amount": 1500.0}, {"amount": math.nextafter(1500.0, 2000.0)}]
        )
    )
    assert [row[INPUTS_COLUMN].is_high_amount for row in inputs_df.collect()] == [0, 1]


def test_amount_aggregates_are_exact_and_do_not_overflow(spark):
    amounts = {"small": [0.1] * 7, "absurd": [1.7e308]}
    ledger_df = create_ledger_df(
        spark,
        ({"customer_id": name, "amount": x} for name in amounts for x in amounts[name]),
    )
    totals_df = ledger_df.groupBy("customer_id").agg(
        sum_amount(ledger_df.amount), mean_amount(ledger_df.amount)
    )
    assert sorted(collect_rows(totals_df)) == [
        ("absurd", 1.7e308, 1.7e308),
        ("small", 0.7, 0.1),
    ]


def test_decision_uses_unrounded_probability_and_output_preserves_nulls(spark):
    log_odds = [math.log(p / (1 - p)) for p in (0.39996, 0.40001)]
    ledger_df = create_ledger_df(
        spark, ({"amount": amount} for amount in [*log_odds, None])
    )
    scored_df = score_transactions(
        ledger_df, LogisticBundle("identity", 0.0, [Term("amount", 1.0)])
    )
    assert collect_rows(
        scored_df.select("amount", "fraud_prob", "is_fraud", "alert")
    ) == [
        (log_odds[0], 0.4, 0, CLEAR_TEXT),
        (log_odds[1], 0.4, 1, ALERT_TEXT),
        (None, 0.5, 1, ALERT_TEXT),
    ]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_batch_score_writes_all_records_and_logs_counts(spark, request, caplog, tables):
    data_dir = request.getfixturevalue(tables)
    with caplog.at_level(logging.INFO, "ledgerwatch"):
        scored_df = batch_score(spark, data_dir).drop("scored_at")
    expected_sql = with_definitions(
        f"-- uses: scored_ledger\nSELECT {', '.join(scored_df.columns)} FROM scored_ledger"
    )
    assert_matches_sql(scored_df, data_dir, expected_sql)
    assert (
        f"Scored {scored_df.count()} transactions and flagged {scored_df.filter('is_fraud = 1').count()}"
        in caplog.messages
    )


def test_alert_reasons_rank_top_positive_contributions_and_break_ties_by_name(spark):
    weights = {
        "is_online": 1.0,
        "amount": 0.01,
        "is_foreign": 1.0,
        "hour_of_day": -0.01,
        "is_night": 0.5,
    }
    bundle = LogisticBundle(
        "additive", -2.0, [Term(name, weight) for name, weight in weights.items()]
    )
    rows = [
        {"amount": 300.0, "is_online": 1, "is_foreign": 1, "hour_of_day": 2},
        {"amount": 500.0},
        {"amount": 1.0},
    ]
    messages_df = create_ledger_df(spark, rows).selectExpr(
        "*", "bigint(amount) AS message_id"
    )
    assert sorted(
        collect_rows(alert_reasons(messages_df, bundle).drop("transaction_id"))
    ) == [
        (300, 1, "amount", 3.0),
        (300, 2, "is_foreign", 1.0),
        (300, 3, "is_online", 1.0),
        (500, 1, "amount", 5.0),
    ]


def test_unknown_model_name_raises_lookup_error(spark, small_dir):
    with pytest.raises(LookupError, match="retired"):
        get_bundle_by_name(read_table(spark, small_dir, MODEL_BUNDLES), "retired")


@pytest.mark.parametrize("job", [align_features, shadow_score_bundles])
def test_job_applies_hundreds_of_bundles(spark, tmp_path, job):
    tables = awkward.generate_tables()
    bundles = tables[MODEL_BUNDLES] + [
        {
            "model_name": f"m{n}",
            "intercept": -1.0,
            "features": [{"name": "amount", "weight": n / 1e4}],
        }
        for n in range(250)
    ]
    data_dir = write_tables(
        tmp_path, **{MESSAGES: tables[MESSAGES][:20], MODEL_BUNDLES: bundles}
    )
    result_df = job(spark, data_dir)
    assert result_df.select("model_name").distinct().count() == len(bundles)
    assert_matches_sql(result_df, data_dir, definition(job.__name__))
