"""Tests for tree ensembles: scoring parity with MLlib and feature transfer through Arrow."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from ledgerwatch.models import fitting
from ledgerwatch.models.bundles import load_bundle
from ledgerwatch.models.fitting import ModelSettings, TrainingSet
from ledgerwatch.models.trees.voting import ForestScorer
from ledgerwatch.operators.scoring import with_history_inputs
from tests.support import SMALL_MODEL_SETTINGS


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(3000).selectExpr(
        "id AS transaction_id",
        "pmod(hash(id, 1), 100000) / 100 AS amount",
        "double(pmod(hash(id, 2), 24)) AS hour",
        "double(pmod(hash(id, 3), 2)) AS online",
        "1D AS constant",
    )
    risk_expr = "amount / 25 + if(hour < 6, 25, 0) + 15 * online"
    return features_df.selectExpr(
        "*", f"int(pmod(hash(transaction_id, 4), 100) < {risk_expr}) AS label"
    )


def predict_probabilities(model, training_set):
    scored_df = model.transform(training_set.examples()).orderBy(
        vector_to_array("features")
    )
    return [
        score
        for (score,) in scored_df.select(vector_to_array("probability")[1]).collect()
    ]


def test_vectorized_forest_scores_match_mllib(rows):
    training_set = TrainingSet.of(rows, ["amount", "hour", "online"])
    bundle = fitting.fit_random_forest(training_set, SMALL_MODEL_SETTINGS)
    with_nans_df = rows.withColumn(
        "amount", F.expr("if(transaction_id % 9 = 0, double('NaN'), amount)")
    )
    scored_df = bundle.score(with_history_inputs(with_nans_df, bundle.features))
    comparison_df = bundle.model.transform(
        scored_df.withColumn("features", array_to_vector(F.array(*bundle.features)))
    )
    vectorized_scores, mllib_scores = zip(
        *comparison_df.select("score", vector_to_array("probability")[1]).collect()
    )
    assert bundle.votes is not None and vectorized_scores == pytest.approx(
        mllib_scores, abs=1e-12
    )


def test_tree_traversal_goes_left_at_or_below_threshold_and_stops_at_leaf():
    scorer = ForestScorer(
        roots=np.array([0, 5]),
        feature=np.array([1, 1, 0, 0, 0, 0]),
        threshold=np.array([2.0, 0.0, 0.0, 0.0, 0.0, 0.0]),
        children=np.array([[4, 1], [3, 2], [2, 2], [3, 3], [4, 4], [5, 5]]),
        fraud_share=np.array([0.0, 0.0, 0.0, 0.5, 1.0, 0.5]),
    )
    values = [-np.inf, -0.0, 0.0, 5e-324, 2.0, np.nextafter(2.0, 3.0), np.inf, np.nan]
    probabilities = scorer._voter()(
        np.column_stack([np.full(len(values), 9.0), values])
    )
    assert probabilities.tolist() == [0.25, 0.25, 0.25, 0.5, 0.5, 0.75, 0.75, 0.75]


@pytest.mark.parametrize("depth", [4, 9])
def test_vectorized_boosted_tree_scores_match_mllib_after_reload(
    spark, rows, tmp_path, depth
):
    training_set = TrainingSet.of(rows, ["amount", "hour", "online"])
    settings = ModelSettings(boosting_stages=3, boosting_depth=depth)
    fitting.fit_gradient_boosting(training_set, settings).save(spark, str(tmp_path))
    bundle = load_bundle(spark, str(tmp_path))
    with_nans_df = rows.withColumn(
        "amount", F.expr("if(transaction_id % 9 = 0, double('NaN'), amount)")
    )
    scored_df = bundle.score(
        with_history_inputs(
            with_nans_df.withColumn("hour", F.expr("hour + 0.5")), bundle.features
        )
    )
    comparison_df = bundle.model.transform(
        scored_df.withColumn("features", array_to_vector(F.array(*bundle.features)))
    )
    vectorized_scores, mllib_scores = zip(
        *comparison_df.select("score", vector_to_array("probability")[1]).collect()
    )
    assert bundle.votes is not None and vectorized_scores == pytest.approx(
        mllib_scores, abs=1e-12
    )


@pytest.mark.parametrize(
    "fit", [fitting.fit_random_forest, fitting.fit_gradient_boosting]
)
def test_features_are_passed_to_python_as_single_array_column(rows, monkeypatch, fit):
    map_in_arrow = type(rows).mapInArrow
    input_schemas = []

    def spy_map_in_arrow(df, *args):
        input_schemas.append(df.dtypes)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(rows), "mapInArrow", spy_map_in_arrow)
    fit(
        TrainingSet.of(rows, ["amount", "hour", "online", "constant"]),
        SMALL_MODEL_SETTINGS,
    )
    assert input_schemas[0] == [
        ("label", "int"),
        ("draw", "bigint"),
        ("features", "array<double>"),
    ]


def test_fit_classifiers_transfers_features_once_and_matches_standalone_fits(
    rows, monkeypatch
):
    training_set = TrainingSet.of(rows, ["amount", "hour", "online"])
    map_in_arrow = type(rows).mapInArrow
    input_columns = []

    def spy_map_in_arrow(df, *args):
        input_columns.extend(df.columns)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(rows), "mapInArrow", spy_map_in_arrow)
    bundles = fitting.fit_classifiers(training_set, SMALL_MODEL_SETTINGS)
    assert input_columns.count("features") == 1
    for fit in (fitting.fit_random_forest, fitting.fit_gradient_boosting):
        standalone_bundle = fit(training_set, SMALL_MODEL_SETTINGS)
        assert all(
            map(
                np.array_equal,
                standalone_bundle.votes,
                bundles[standalone_bundle.name].votes,
            )
        )
