"""Tests for logistic regression, using MLlib as the reference implementation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F
from ledgerwatch.models.fitting import ModelSettings, TrainingSet, fit_logistic
from ledgerwatch.models.scaling import fit_scaler, scale_features
from tests.support import SMALL_MODEL_SETTINGS, recorded_stages


@pytest.fixture(scope="module")
def training(spark):
    features_df = spark.range(0, 3000, 1, 3).selectExpr(
        "id AS transaction_id",
        "pmod(hash(id, 1), 100000) / 100 AS amount",
        "double(pmod(hash(id, 2), 24) - 1) AS hour",
        "double(pmod(hash(id, 3), 2)) AS online",
        "double(id div 20) AS payments",
        "0.1D AS constant",
    )
    risk_expr = "amount / 25 + if(hour < 6, 25, 0) + 15 * online"
    labelled_df = features_df.selectExpr(
        "*", f"int(pmod(hash(transaction_id, 4), 100) < {risk_expr}) AS label"
    )
    return TrainingSet.of(labelled_df, features_df.columns[1:])


@pytest.mark.parametrize("n_steps", [3, 1000])
def test_fit_matches_mllib(training, n_steps):
    scaled_df = training.rows.select(
        "label", *scale_features(fit_scaler(training.rows, training.features))
    )
    estimator = LogisticRegression(
        maxIter=n_steps, regParam=1 / 3000, standardization=False, weightCol="weight"
    )
    mllib_model = estimator.fit(replace(training, rows=scaled_df).examples())
    model = fit_logistic(training, ModelSettings(logistic_iterations=n_steps))
    assert [term.weight for term in model.terms] == pytest.approx(
        mllib_model.coefficients.toArray(), abs=1e-9
    )
    assert model.intercept == pytest.approx(mllib_model.intercept, abs=1e-9)


def test_fit_does_not_shuffle_or_rewrite_training_rows(spark, training):
    with recorded_stages(spark) as stages:
        fit_logistic(training, SMALL_MODEL_SETTINGS)
    assert (
        stages
        and sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)
        < 100
    )


@pytest.mark.parametrize("value", ["NaN", "Infinity"])
def test_features_must_be_finite(training, value):
    invalid_df = training.rows.withColumn(
        "amount", F.expr(f"if(payments = 7, double('{value}'), amount)")
    )
    with pytest.raises(Exception, match="NaN or infinite"):
        fit_logistic(replace(training, rows=invalid_df), SMALL_MODEL_SETTINGS)


def test_scaler_is_fitted_from_cache_and_matches_dataframe_scaler(training):
    shifted_training = replace(
        training, rows=training.rows.withColumn("amount", F.expr("amount + 1e7"))
    )
    expected = fit_scaler(shifted_training.rows, training.features)
    with shifted_training.columns(SMALL_MODEL_SETTINGS.seed) as columns:
        cache_only_training = replace(
            training,
            rows=training.rows.limit(0),
            cached={SMALL_MODEL_SETTINGS.seed: columns},
        )
        terms = fit_logistic(cache_only_training, SMALL_MODEL_SETTINGS).terms
    for term, scaling in zip(terms, expected.values(), strict=True):
        assert (term.scaling.mean, term.scaling.scale) == pytest.approx(
            (scaling.mean, scaling.scale), rel=1e-10
        )
