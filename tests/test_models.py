"""Tests for fitting, selecting, saving and reloading the classifiers."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerwatch.models import (
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    MODEL_NAMES,
    RANDOM_FOREST,
    fitting,
    scaling,
    selection,
)
from ledgerwatch.models.bundles import load_bundle, get_bundle_by_name
from ledgerwatch.operators.features import MODEL_FEATURES
from ledgerwatch.operators.scoring import score_transactions, with_history_inputs
from ledgerwatch.plans import training
from ledgerwatch.plans.features import feature_matrix
from ledgerwatch.sources.storage import checkpoint
from ledgerwatch.sources.tables import LEDGER, read_ledger
from tests import awkward
from tests.comparison import assert_same_rows, compute_pairwise_auc, collect_rows
from tests.support import (
    SMALL_MODEL_SETTINGS,
    parse_timestamp,
    configured,
    recorded_stages,
    write_tables,
)


@pytest.fixture(scope="module")
def matrix(spark, small_dir):
    return checkpoint(feature_matrix(spark, small_dir))


@pytest.fixture(scope="module")
def bundles(matrix):
    return fitting.fit_classifiers(fitting.TrainingSet.of(matrix), SMALL_MODEL_SETTINGS)


def test_default_models_meet_holdout_auc_threshold_and_best_is_saved(spark, full_size):
    result_df, output_dir = full_size[training.train_and_select].result()
    metrics_by_model = {row.model: row for row in result_df.collect()}
    output_tables = {
        path.name: spark.read.parquet(str(path)) for path in output_dir.iterdir()
    }
    assert set(metrics_by_model) == set(MODEL_NAMES)
    for name, row in metrics_by_model.items():
        assert row.test_fraud == row.fn + row.tp >= 100
        assert (
            row.n_test
            == row.tn + row.fp + row.fn + row.tp
            == -(-(row.n_train + row.n_test) // 5)
        )
        assert row.auc >= 0.85
        assert row.auc == pytest.approx(
            compute_pairwise_auc(
                output_tables["test_scores"].where(F.col("model") == name)
            )
        )

    best = max(metrics_by_model.values(), key=lambda row: row.auc)
    assert [row.model for row in metrics_by_model.values() if row.is_best] == [
        best.model
    ]
    assert load_bundle(spark, str(output_dir / "bundle")).name == best.model
    assert collect_rows(output_tables["confusion_matrix"]) == [
        (best.model, best.tn, best.fp, best.fn, best.tp, 0)
    ]
    assert output_tables["classification_report"].count() == 5
    for curve in ("roc_curve", "precision_recall_curve"):
        assert output_tables[curve].select("model").distinct().count() == 3

    ranks, names, importances = zip(
        *sorted(collect_rows(output_tables["feature_importances"]))
    )
    assert ranks == tuple(range(1, 16)) and list(importances) == sorted(
        importances, reverse=True
    )
    assert {"amount_zscore", "merchant_risk_score"} <= set(names) and 0.625 <= sum(
        importances
    ) <= 1


def test_logistic_weights_reach_the_minimum_found_by_newtons_method(
    spark, small_dir, matrix, tmp_path
):
    coefficients = {
        row.feature: row
        for row in training.logistic_coefficients(
            spark, small_dir, str(tmp_path)
        ).collect()
    }
    matrix_pdf = matrix.toPandas()
    x_raw = matrix_pdf[list(MODEL_FEATURES)].to_numpy()
    labels = matrix_pdf.label.to_numpy()
    assert [coefficients[name].mean for name in MODEL_FEATURES] == pytest.approx(
        x_raw.mean(axis=0)
    )
    assert [coefficients[name].scale for name in MODEL_FEATURES] == pytest.approx(
        x_raw.std(axis=0)
    )

    x = np.column_stack(
        [(x_raw - x_raw.mean(axis=0)) / x_raw.std(axis=0), np.ones(len(x_raw))]
    )
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty_mask = np.array([1.0] * len(MODEL_FEATURES) + [0.0])

    def objective(weights):
        return (
            sample_weights @ (np.logaddexp(0, x @ weights) - labels * (x @ weights))
            + penalty_mask @ weights**2 / 2
        )

    newton_weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ newton_weights))
        hessian = x.T * (sample_weights * p * (1 - p)) @ x + np.diag(penalty_mask)
        newton_weights -= np.linalg.solve(
            hessian,
            x.T @ (sample_weights * (p - labels)) + penalty_mask * newton_weights,
        )
    weights = np.array(
        [coefficients[name].weight for name in (*MODEL_FEATURES, "intercept")]
    )
    assert objective(weights) == pytest.approx(objective(newton_weights), rel=1e-4)

    saved_bundle = get_bundle_by_name(
        spark.read.parquet(str(tmp_path / "bundle")), LOGISTIC_REGRESSION
    )
    scores = saved_bundle.score(with_history_inputs(matrix)).toPandas().score
    assert scores.tolist() == pytest.approx(1 / (1 + np.exp(-x @ weights)))


def test_each_bundle_type_overwrites_previous_save_and_scores_match_after_reload(
    spark, matrix, bundles, tmp_path
):
    for name in reversed(MODEL_NAMES):
        bundles[name].save(spark, str(tmp_path))
        reloaded = load_bundle(spark, str(tmp_path))
        assert (reloaded.name, reloaded.features) == (name, list(MODEL_FEATURES))
        assert reloaded.has_scaler == (name == LOGISTIC_REGRESSION)
        scored_df = reloaded.score(
            bundles[name].score(with_history_inputs(matrix), "original")
        )
        assert scored_df.where(
            "NOT (score <=> original AND score BETWEEN 0 AND 1)"
        ).isEmpty()
    assert not any(path.is_dir() for path in tmp_path.iterdir())


def test_random_forest_is_independent_of_training_row_order(spark, matrix, bundles):
    refitted = fitting.fit_random_forest(
        fitting.TrainingSet.of(matrix.repartition(5, "amount")), SMALL_MODEL_SETTINGS
    )
    assert_same_rows(
        collect_rows(refitted.importances(spark)),
        collect_rows(bundles[refitted.name].importances(spark)),
    )


def test_seeded_models_are_independent_of_parallelism(spark, medium_dir):
    matrix_df = checkpoint(feature_matrix(spark, medium_dir))
    spark_conf = spark.sparkContext._jsc.sc().conf()

    def fit_and_score(parallelism):
        spark_conf.set("spark.default.parallelism", str(parallelism))
        try:
            assert spark.sparkContext.defaultParallelism == parallelism
            with configured(spark, {"spark.sql.shuffle.partitions": str(parallelism)}):
                models = fitting.fit_classifiers(
                    fitting.TrainingSet.of(matrix_df), SMALL_MODEL_SETTINGS
                )
        finally:
            spark_conf.remove("spark.default.parallelism")
        return collect_rows(
            selection.score_holdout(
                matrix_df.withColumn("split", F.lit("test")), models.values()
            )
        )

    assert_same_rows(fit_and_score(2), fit_and_score(16))


def test_default_ensembles_have_expected_tree_count_and_depth(spark, matrix, full_size):
    rf_model = fitting.fit_random_forest(fitting.TrainingSet.of(matrix)).model.stages[0]
    _, output_dir = full_size[training.fit_serving_model].result()
    gbt_model = load_bundle(spark, str(output_dir / "bundle")).model.stages[0]
    assert (rf_model.getNumTrees, max(tree.depth for tree in rf_model.trees)) == (
        100,
        12,
    )
    assert (gbt_model.treeWeights, max(tree.depth for tree in gbt_model.trees)) == (
        [1.0] + [0.1] * 99,
        4,
    )


def test_all_models_except_gradient_boosting_balance_classes(spark):
    train_df = spark.range(4000).selectExpr(
        "id AS transaction_id", "int(id < 400) AS label", "double(id % 2) AS amount"
    )
    models = fitting.fit_classifiers(
        fitting.TrainingSet.of(train_df, ["amount"]), SMALL_MODEL_SETTINGS
    )
    inputs_df = with_history_inputs(train_df, ["amount"])
    scores = {
        name: bundle.score(inputs_df).first().score for name, bundle in models.items()
    }
    assert scores == pytest.approx(
        {LOGISTIC_REGRESSION: 0.5, RANDOM_FOREST: 0.5, GRADIENT_BOOSTING: 0.1}, abs=0.07
    )


def test_random_forest_scores_after_session_uses_observation(spark, matrix, bundles):
    spark.range(1).observe(Observation(), F.count("id")).collect()
    assert (
        0
        <= bundles[RANDOM_FOREST].score(with_history_inputs(matrix)).first().score
        <= 1
    )


@pytest.mark.parametrize(
    "job",
    [training.fit_logistic, training.fit_random_forest, training.fit_gradient_boosting],
)
def test_single_model_jobs_score_every_labelled_row_of_edge_case_ledger(
    spark, awkward_dir, job
):
    scored_df = job(spark, awkward_dir, settings=SMALL_MODEL_SETTINGS)
    predictions = scored_df.collect()
    assert_same_rows(
        (row[:3] for row in predictions),
        collect_rows(training.stratified_split(spark, awkward_dir)),
    )
    assert all(
        0 <= row.score <= 1 and row.pred == (row.score >= 0.4) for row in predictions
    )
    assert compute_pairwise_auc(scored_df.where("split = 'train'")) > 0.6


def test_top_features_are_limited_to_fifteen_with_ties_broken_by_name(spark):
    importances_df = spark.range(20).selectExpr(
        "chr(90 - id) AS feature", "if(id = 0, 1D, 0D) AS importance"
    )
    assert (
        "".join(
            row.feature
            for row in sorted(selection.get_top_features(importances_df).collect())
        )
        == "ZGHIJKLMNOPQRST"
    )


def test_perfect_predictor_has_highest_importance(spark, tmp_path):
    rows = [
        row | {"is_fraud": int(row["is_foreign"] == 1)}
        for row in awkward.generate_tables()[LEDGER]
    ]
    ranked_df = training.top_feature_importances(
        spark, write_tables(tmp_path, **{LEDGER: rows})
    )
    assert ranked_df.where("importance_rank = 1").first().feature == "is_foreign"


def test_serving_scores_match_training_scores(spark, medium_dir, full_size):
    training_scores_df, output_dir = full_size[training.fit_serving_model].result()
    assert compute_pairwise_auc(training_scores_df.where("split = 'test'")) >= 0.85
    serving_scores_df = score_transactions(
        read_ledger(spark, medium_dir), load_bundle(spark, str(output_dir / "bundle"))
    )
    columns = ["transaction_id", "score"]
    assert set(collect_rows(training_scores_df.select(columns))) <= set(
        collect_rows(serving_scores_df.select(columns))
    )


def test_backlog_scores_match_before_and_after_saving_model(spark, awkward_dir):
    scored_rows = training.score_unlabelled_backlog(
        spark, awkward_dir, settings=SMALL_MODEL_SETTINGS
    ).collect()
    backlog_ids = [
        row["transaction_id"]
        for row in awkward.generate_tables()[LEDGER]
        if row["is_fraud"] is None
    ]
    assert sorted(row.transaction_id for row in scored_rows) == sorted(backlog_ids)
    for row in scored_rows:
        assert (row.score, row.n_features) == (row.score_before_save, 24)
        assert row.has_scaler == (row.model_name == LOGISTIC_REGRESSION)


def test_backtest_models_meet_auc_threshold_and_metrics_are_written(spark, full_size):
    scores_df, output_dir = full_size[training.out_of_time_backtest].result()
    metrics = spark.read.parquet(str(output_dir / "metrics")).collect()
    assert {row.model for row in metrics} == set(MODEL_NAMES)
    for row in metrics:
        assert row.auc >= 0.85
        assert row.auc == pytest.approx(
            compute_pairwise_auc(scores_df.where(F.col("model") == row.model))
        )


def test_backtest_does_not_leak_test_labels_or_future_transactions(
    spark, awkward_dir, tmp_path
):
    def get_backtest_scores(data_dir):
        backtest_df = training.out_of_time_backtest(
            spark, data_dir, settings=SMALL_MODEL_SETTINGS
        )
        return {
            (row.model, row.transaction_id): row.score for row in backtest_df.collect()
        }

    test_start = parse_timestamp(training.TEST_PERIOD_START)
    modified_rows = [
        (
            row | {"is_fraud": 1}
            if row["transaction_dt"] >= test_start and row["is_fraud"] == 0
            else row
        )
        for row in awkward.generate_tables()[LEDGER]
        if row["transaction_dt"] < parse_timestamp("2024-11-01")
    ]
    original_scores = get_backtest_scores(awkward_dir)
    modified_scores = get_backtest_scores(
        write_tables(tmp_path, **{LEDGER: modified_rows})
    )
    assert 0 < len(modified_scores) < len(original_scores)
    assert modified_scores == pytest.approx(
        {key: original_scores[key] for key in modified_scores}, abs=1e-9
    )


def test_training_requires_both_classes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **{
            LEDGER: [row | {"is_fraud": 0} for row in awkward.generate_tables()[LEDGER]]
        },
    )
    with pytest.raises(fitting.MissingClassError, match="both legitimate and fraud"):
        training.train_and_select(spark, data_dir)
    assert training.logistic_coefficients(spark, data_dir).collect() == []


def test_model_selection_requires_fraud_in_test_set(spark, tmp_path):
    rows = [
        row | {"is_fraud": int(i == 0)}
        for i, row in enumerate(awkward.generate_tables()[LEDGER])
    ]
    with pytest.raises(fitting.MissingClassError, match="cannot be compared"):
        training.train_and_select(
            spark,
            write_tables(tmp_path, **{LEDGER: rows}),
            settings=SMALL_MODEL_SETTINGS,
        )


def test_scaler_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = spark.range(3).selectExpr("double(id) AS varied", "0.1D AS constant")
    scaled_rows = df.select(
        scaling.scale_features(scaling.fit_scaler(df, df.columns))
    ).collect()
    assert [row.varied for row in scaled_rows] == pytest.approx(
        [-(1.5**0.5), 0, 1.5**0.5]
    )
    assert [row.constant for row in scaled_rows] == [0, 0, 0]


def test_training_does_not_shuffle_or_rewrite_input_rows(spark):
    train_df = spark.range(20_000).selectExpr(
        "id AS transaction_id", "int(id % 7 = 0) AS label", "double(id) AS amount"
    )
    with recorded_stages(spark) as stages:
        fitting.fit_random_forest(
            fitting.TrainingSet.of(train_df, ["amount"]), SMALL_MODEL_SETTINGS
        )
    assert (
        stages
        and sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)
        < 2_000
    )
