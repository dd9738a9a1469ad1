"""Fit the logistic regression, random forest and gradient boosting classifiers."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.draws import SEED, seeded_hash
from ledgerwatch.functions.text import quoted
from ledgerwatch.models import GRADIENT_BOOSTING, LOGISTIC_REGRESSION, RANDOM_FOREST
from ledgerwatch.models.bundles import Bundle, LogisticBundle, Term, TreeBundle
from ledgerwatch.models.columns import cached_columns
from ledgerwatch.models.logistic import fit_coefficients
from ledgerwatch.models.scaling import fit_block_scaler
from ledgerwatch.models.trees.boosting import boost_trees
from ledgerwatch.models.trees.forest import grow_forest
from ledgerwatch.operators.features import MODEL_FEATURES
from ledgerwatch.operators.sampling import class_weights
from ledgerwatch.session import map_concurrently

# Training runs many short stages, so each task needs enough rows to amortize its scheduling overhead.
_MIN_TASK_ROWS = 6_000


@dataclass(frozen=True)
class ModelSettings:
    """Classifier hyperparameters. The ``*_bins`` fields set how many quantiles per feature are split candidates."""

    logistic_iterations: int = 1000
    forest_trees: int = 100
    forest_depth: int = 12
    forest_bins: int = 32
    boosting_stages: int = 100
    boosting_rate: float = 0.1
    boosting_depth: int = 4
    boosting_bins: int = 128
    seed: int = SEED


DEFAULT_SETTINGS = ModelSettings()


class MissingClassError(ValueError):
    """The training or test rows are not a mix of legitimate and fraud transactions."""


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with balanced class weights. ``cached`` maps each seed to the blocks shared across fits."""

    rows: DataFrame
    features: Sequence[str]
    n_rows: int
    weights: Mapping[int, float]
    cached: Mapping[int, RDD] = field(default_factory=dict)

    @classmethod
    def of(
        cls, training: DataFrame, features: Sequence[str] = MODEL_FEATURES
    ) -> TrainingSet:
        """Build a training set from rows of a stored feature matrix.

        Each row's random values are derived from ``_key``, a hash of its ID. This makes training reproducible on any
        cluster, even if an executor is lost mid-fit, apart from floating-point rounding in the logistic model's sums.
        """
        class_stats = class_weights(training).collect()
        if [row.label for row in class_stats] != [0, 1]:
            counts = {row.label: row.n_train for row in class_stats}
            raise MissingClassError(
                f"Training needs both legitimate and fraud rows; rows per label: {counts}."
            )
        n_rows = sum(row.n_train for row in class_stats)
        keyed_df = training.select(
            "label", F.xxhash64("transaction_id").alias("_key"), *map(quoted, features)
        )
        return cls(
            keyed_df,
            list(features),
            n_rows,
            {row.label: row.weight for row in class_stats},
        )

    def examples(self) -> DataFrame:
        """Return ``label``, class ``weight`` and an unscaled ``features`` vector, as MLlib estimators expect."""
        vector = array_to_vector(F.array(*map(quoted, self.features)))
        weight = F.when(F.col("label") == 1, self.weights[1]).otherwise(self.weights[0])
        return self.rows.select(
            "label", weight.alias("weight"), vector.alias("features")
        )

    @contextmanager
    def columns(self, seed: int) -> Iterator[RDD]:
        """Yield cached columnar blocks of unscaled features, labels and seeded row hashes for training."""
        if seed in self.cached:
            yield self.cached[seed]
            return
        features = F.array(
            *(F.col(quoted(name)).cast("double") for name in self.features)
        )
        df = self.rows.select(
            "label",
            seeded_hash("_key", seed, "trees").alias("draw"),
            features.alias("features"),
        )
        with cached_columns(
            df.coalesce(math.ceil(self.n_rows / _MIN_TASK_ROWS))
        ) as blocks:
            yield blocks


def fit_logistic(
    training: TrainingSet, settings: ModelSettings = DEFAULT_SETTINGS
) -> LogisticBundle:
    """Fit a class-balanced logistic regression on standardized features.

    The objective is the weighted sum of log losses plus an L2 penalty of half the sum of squared coefficients.
    """
    with training.columns(settings.seed) as blocks:
        scaler = fit_block_scaler(blocks, training.features)
        intercept, weights = fit_coefficients(
            blocks,
            training.n_rows,
            training.weights,
            list(scaler.values()),
            settings.logistic_iterations,
        )
    terms = [
        Term(name, weight, scaler[name])
        for name, weight in zip(training.features, weights, strict=True)
    ]
    return LogisticBundle(LOGISTIC_REGRESSION, intercept, terms)


def fit_random_forest(
    training: TrainingSet, settings: ModelSettings = DEFAULT_SETTINGS
) -> TreeBundle:
    """Fit a class-balanced random forest on bootstrap samples."""
    with training.columns(settings.seed) as blocks:
        model, scorer = grow_forest(
            training.rows.sparkSession,
            blocks,
            training.n_rows,
            training.weights,
            n_trees=settings.forest_trees,
            depth=settings.forest_depth,
            max_bins=settings.forest_bins,
            seed=settings.seed,
        )
    return TreeBundle(RANDOM_FOREST, training.features, PipelineModel([model]), scorer)


def fit_gradient_boosting(
    training: TrainingSet, settings: ModelSettings = DEFAULT_SETTINGS
) -> TreeBundle:
    """Fit gradient-boosted trees with log loss and no class weights."""
    with training.columns(settings.seed) as blocks:
        model, scorer = boost_trees(
            training.rows.sparkSession,
            blocks,
            training.n_rows,
            n_stages=settings.boosting_stages,
            rate=settings.boosting_rate,
            depth=settings.boosting_depth,
            max_bins=settings.boosting_bins,
        )
    return TreeBundle(
        GRADIENT_BOOSTING, training.features, PipelineModel([model]), scorer
    )


def fit_classifiers(
    training: TrainingSet, settings: ModelSettings = DEFAULT_SETTINGS
) -> dict[str, Bundle]:
    """Fit all three classifiers concurrently, sharing a single scan of the training data."""
    fit_functions = (fit_logistic, fit_random_forest, fit_gradient_boosting)
    with training.columns(settings.seed) as blocks:
        cached_set = replace(training, cached={settings.seed: blocks})
        bundles = map_concurrently(
            training.rows.sparkSession,
            lambda fit: fit(cached_set, settings),
            fit_functions,
        )
    return {bundle.name: bundle for bundle in bundles}
