"""Tests for ranking and classification metrics against hand-computed values and MLlib."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from ledgerwatch.operators import classification, ranking
from ledgerwatch.schemas import LOGGED_SCORE_SCHEMA
from ledgerwatch.sources.tables import LOGGED_SCORES, read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.support import create_df

EXAMPLE_SCORES = [
    (0.9, 1),
    (0.8, 0),
    (0.8, 1),
    (0.4, 1),
    (0.4, 0),
    (0.39996, 0),
    (0.2, 1),
    (0.1, 0),
    (None, 1),
    (0.5, None),
]


def create_scores_df(spark, score_label_pairs, models=("m",)):
    rows = (
        {"model": model, "score": score, "label": label}
        for model in models
        for score, label in score_label_pairs
    )
    return create_df(spark, rows, LOGGED_SCORE_SCHEMA)


def assert_estimates_are_close(scores_df):
    exact_metrics = sorted(ranking.model_metrics(scores_df).collect())
    for estimate, exact in zip(
        sorted(ranking.approx_model_metrics(scores_df).collect()),
        exact_metrics,
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert estimate.auc == pytest.approx(exact.auc, abs=0.005)
        assert estimate.avg_precision == pytest.approx(exact.avg_precision, abs=0.01)


def test_metrics_match_hand_computed_values(spark):
    scores_df = create_scores_df(spark, EXAMPLE_SCORES)
    average_precision = (1 + 2 / 3 + 3 / 5 + 4 / 7) / 4
    assert_same_rows(
        collect_rows(ranking.model_metrics(scores_df)),
        [("m", 8, 4, 11 / 16, average_precision, 2 / 3)],
    )
    assert collect_rows(classification.confusion_matrix(scores_df)) == [
        ("m", 2, 2, 1, 3, 2)
    ]
    report = {
        row.item: row[2:]
        for row in classification.classification_report(scores_df).collect()
    }
    assert report["1"] == pytest.approx((0.6, 0.75, 2 / 3, 4))
    assert report["accuracy"] == (None, None, 0.625, 8)


def test_roc_curve_drops_intermediate_collinear_points(spark):
    curve_df = ranking.roc_curve(
        create_scores_df(
            spark, [(0.9, 1), (0.8, 1), (0.7, 1), (0.3, 0), (0.2, 0), (0.1, 0)]
        )
    )
    points = sorted(collect_rows(curve_df.select("fp", "tp", "threshold")))
    assert points == [(0, 0, None), (0, 1, 0.9), (0, 3, 0.7), (3, 3, 0.1)]


@pytest.mark.parametrize(
    ("models", "winner"),
    [
        (["A", "Gradient Boosting", "Random Forest"], "Random Forest"),
        (["b", "B", "a"], "B"),
    ],
)
def test_best_model_tie_breaking(spark, models, winner):
    comparison_df = ranking.model_comparison(
        create_scores_df(spark, EXAMPLE_SCORES, models)
    )
    assert collect_rows(comparison_df.filter("is_best = 1").select("model")) == [
        (winner,)
    ]


def test_auc_matches_mllib_without_binning(spark, medium_dir):
    scores_df = (
        read_table(spark, medium_dir, LOGGED_SCORES)
        .filter("model = 'Gradient Boosting'")
        .dropna()
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert ranking.model_metrics(scores_df).first().auc == pytest.approx(
        evaluator.evaluate(scores_df), abs=1e-12
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_metrics_are_within_tolerance(spark, request, tables):
    assert_estimates_are_close(
        read_table(spark, request.getfixturevalue(tables), LOGGED_SCORES)
    )


def test_approx_metrics_are_within_tolerance_when_scores_share_one_bin(spark):
    assert_estimates_are_close(
        create_scores_df(spark, [(0.6 + n * 1e-9, int(n > 80)) for n in range(100)])
    )
