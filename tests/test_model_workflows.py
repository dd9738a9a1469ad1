"""Tests for cross-validation, training on observed features, model promotion and calibration."""

import random
import statistics
from fractions import Fraction
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ledgerwatch.models import MODEL_NAMES, fitting, observed, promotion, selection
from ledgerwatch.models.bundles import LogisticBundle, Term, load_bundle
from ledgerwatch.operators.features import MODEL_FEATURES
from ledgerwatch.plans import training
from ledgerwatch.plans.evaluation import recalibrate_scores
from ledgerwatch.plans.features import (
    feature_matrix,
    merchant_one_hot,
    merchant_risk_lookup,
)
from ledgerwatch.sources.tables import LEDGER, LOGGED_SCORES
from tests import awkward
from tests.comparison import assert_same_rows, compute_pairwise_auc, collect_rows
from tests.support import SMALL_MODEL_SETTINGS, generate_synthetic_ledger, write_tables


def test_each_fold_is_scored_by_models_trained_on_remaining_folds(
    spark, small_dir, tmp_path
):
    scores_df = training.cross_validate_models(
        spark, small_dir, str(tmp_path), settings=SMALL_MODEL_SETTINGS
    )
    table_names = ("folds", "fold_metrics", "summary")
    folds_df, metrics_df, summary_df = (
        spark.read.parquet(str(tmp_path / name)) for name in table_names
    )
    fold_cols = ["transaction_id", "label", "fold"]
    assert_same_rows(
        collect_rows(folds_df.drop("fold")),
        collect_rows(feature_matrix(spark, small_dir)),
    )
    assert_same_rows(
        collect_rows(scores_df.select(fold_cols)),
        collect_rows(folds_df.select(fold_cols)) * 3,
    )

    fold_models = fitting.fit_classifiers(
        fitting.TrainingSet.of(folds_df.filter("fold != 2")), SMALL_MODEL_SETTINGS
    )
    expected = selection.score_holdout(
        folds_df.withColumn("split", F.expr("if(fold = 2, 'test', '')")),
        fold_models.values(),
    )
    assert_same_rows(
        collect_rows(scores_df.filter("fold = 2").drop("fold")),
        collect_rows(expected.drop("pred")),
    )

    aucs_by_model = {
        name: [row.auc for row in metrics_df.collect() if row.model == name]
        for name in MODEL_NAMES
    }
    best_model = max(aucs_by_model, key=lambda name: sum(aucs_by_model[name]))
    expected = [
        (name, statistics.mean(aucs), statistics.stdev(aucs), int(name == best_model))
        for name, aucs in aucs_by_model.items()
    ]
    assert_same_rows(collect_rows(summary_df), expected)
    assert all(
        len(aucs) == 5 and statistics.mean(aucs) > 0.7
        for aucs in aucs_by_model.values()
    )


def test_cross_validation_requires_five_rows_per_class(spark, tmp_path):
    rows = [
        row | {"is_fraud": int(i < 4)}
        for i, row in enumerate(awkward.generate_tables()[LEDGER])
    ]
    with pytest.raises(fitting.MissingClassError, match="at least 5 rows"):
        training.cross_validate_models(spark, write_tables(tmp_path, **{LEDGER: rows}))


def test_observed_inputs_combine_features_risk_rating_and_one_hot_merchant_type(
    spark, small_dir, tmp_path
):
    scored_df = training.train_on_observed_features(
        spark, small_dir, str(tmp_path), settings=SMALL_MODEL_SETTINGS
    )
    ratings_df = merchant_risk_lookup(spark, small_dir).selectExpr(
        "transaction_id", "merchant_risk_score AS team_rating"
    )
    encoded_df = merchant_one_hot(spark, small_dir)
    base_features = [*MODEL_FEATURES[:5], "team_rating", *MODEL_FEATURES[5:14]]
    joined_df = (
        feature_matrix(spark, small_dir)
        .join(ratings_df, "transaction_id")
        .join(encoded_df, "transaction_id")
    )
    expected_df = joined_df.select(
        "transaction_id", "label", F.concat(F.array(*base_features), "one_hot")
    )
    assert_same_rows(
        collect_rows(scored_df.select("transaction_id", "label", "inputs")),
        collect_rows(expected_df),
    )

    one_hot_features = sorted(
        {name for (name,) in collect_rows(encoded_df.select("feature_name").dropna())}
    )
    assert (
        load_bundle(spark, str(tmp_path / "bundle")).features
        == base_features + one_hot_features
    )
    assert compute_pairwise_auc(scored_df.filter("split = 'test'")) > 0.7


def test_case_sensitive_merchant_types_and_extra_numeric_columns_become_features(
    spark, tmp_path
):
    columns = {
        "merchant_type": F.expr("if(is_fraud = 1, 'Shop', 'shop')"),
        "a.b": F.lit(1),
        "note": F.lit("text"),
    }
    ledger_df = generate_synthetic_ledger(spark, 500).withColumns(
        columns | {"amount": F.lit(5.0)}
    )
    run = observed.select_on_observed(ledger_df, str(tmp_path), SMALL_MODEL_SETTINGS)
    assert [name for name in run.winner.features if name not in MODEL_FEATURES] == [
        "a.b",
        "merch_Shop",
        "merch_shop",
    ]
    assert compute_pairwise_auc(observed.rescore_with_best_model(run)) == 1


def test_challenger_is_evaluated_on_latest_rows_and_better_model_is_served(
    spark, medium_dir, tmp_path
):
    scores_df = training.retrain_and_promote(spark, medium_dir, str(tmp_path))
    holdout_df = spark.read.parquet(str(tmp_path / "ledger")).filter(
        "transaction_dt >= '2025-01-01' AND is_fraud IN (0, 1)"
    )
    assert_same_rows(
        (row[:2] for row in collect_rows(scores_df)),
        collect_rows(holdout_df.select("transaction_id", "is_fraud")),
    )
    live_auc, challenger_auc = (
        compute_pairwise_auc(scores_df.withColumnRenamed(name, "score"))
        for name in scores_df.columns[2:4]
    )
    assert challenger_auc >= 0.85
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "decision"))),
        [(live_auc, challenger_auc, challenger_auc > live_auc)],
    )
    assert collect_rows(scores_df.select("promoted").distinct()) == [
        (challenger_auc > live_auc,)
    ]
    assert load_bundle(spark, str(tmp_path / "in_service")).name == (
        "challenger" if challenger_auc > live_auc else "live"
    )


def test_promotion_requires_completed_run_and_higher_auc(spark, tmp_path, monkeypatch):
    ledger_df = generate_synthetic_ledger(spark, 500)
    live_bundle = LogisticBundle("live", 0.0, [Term("amount", -0.01)])

    def retrain_and_load_serving_model(test_start):
        promotion.train_and_evaluate_challenger(
            ledger_df, live_bundle, test_start, str(tmp_path)
        )
        return load_bundle(spark, str(tmp_path / "in_service"))

    assert retrain_and_load_serving_model("2030-01-01") == live_bundle
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            "ledgerwatch.models.bundles.put_marker",
            Mock(side_effect=OSError("simulated stop")),
        )
        retrain_and_load_serving_model("2024-09-01")
    assert load_bundle(spark, str(tmp_path / "in_service")) == live_bundle
    assert retrain_and_load_serving_model("2024-09-01").name == "challenger"


def test_calibration_matches_isotonic_max_min_formula(spark, tmp_path):
    rng = random.Random(1)
    sampled_scores = [
        (model, rng.randrange(2, 30) / 32) for model in ("m", "M") for _ in range(150)
    ]
    logged_scores = [
        (model, int(rng.random() < score), score) for model, score in sampled_scores
    ]
    logged_scores += [
        ("m", None, 0.0),
        ("m", None, 0.51),
        ("m", None, 1.0),
        ("m", 1, None),
    ]
    logged_scores += [("new", None, 0.5), ("one", 1, 0.2)]
    rows = [
        (model, f"T{i}", label, score)
        for i, (model, label, score) in enumerate(logged_scores)
    ]
    rows_with_duplicates = rows + rows[:40]

    def compute_calibrated_score(model, score):
        samples = [
            (raw_score, label)
            for name, _, label, raw_score in rows_with_duplicates
            if name == model and None not in (label, raw_score)
        ]
        if score is None or not samples:
            return None
        levels = sorted({raw_score for raw_score, _ in samples})
        floor_level = max(
            (level for level in levels if level <= score), default=levels[0]
        )

        def compute_fraud_rate(low, high):
            labels = [label for raw_score, label in samples if low <= raw_score <= high]
            return Fraction(sum(labels), len(labels))

        return float(
            max(
                min(
                    compute_fraud_rate(low, high)
                    for high in levels
                    if high >= floor_level
                )
                for low in levels
                if low <= floor_level
            )
        )

    records = [
        dict(zip(("model", "transaction_id", "label", "score"), row))
        for row in rows_with_duplicates
    ]
    result_df = recalibrate_scores(
        spark,
        write_tables(tmp_path / "data", **{LOGGED_SCORES: records}),
        str(tmp_path),
    )
    assert_same_rows(
        collect_rows(result_df),
        [(*row, compute_calibrated_score(row[0], row[3])) for row in rows],
    )
    assert spark.read.parquet(str(tmp_path / "calibration")).count() == 3
    assert (
        recalibrate_scores(
            spark, write_tables(tmp_path / "empty", **{LOGGED_SCORES: []})
        ).collect()
        == []
    )
