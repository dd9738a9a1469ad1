"""Feature standardisation using statistics fitted on the training set.

MLlib's ``StandardScaler`` uses the sample standard deviation and operates on vectors. This scaler uses the population
standard deviation and plain column expressions, so a saved scaler is a few numbers that any engine can apply.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.text import quoted
from ledgerwatch.models.columns import get_block_features
from ledgerwatch.session import create_small_table


@dataclass(frozen=True)
class ScalingParams:
    """Scaling parameters for one feature. A missing mean defaults to 0, and a missing or zero scale to 1."""

    mean: float | None = None
    scale: float | None = None

    def sql(self, expr: str) -> str:
        """Return SQL that standardises the SQL expression ``expr``."""
        return f"(({expr} - {self.mean or 0.0!r}D) / {self.scale or 1.0!r}D)"


def fit_scaler(
    train_df: DataFrame, feature_names: Sequence[str]
) -> dict[str, ScalingParams]:
    """Compute each feature's mean and population standard deviation in one pass. Constant features get a scale of 1."""
    vector = array_to_vector(F.array(*map(quoted, feature_names)))
    summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
        vector
    )
    # Group by a constant so that empty input returns no rows; a global Summarizer aggregate would fail.
    stats = (
        train_df.groupBy(F.lit(True))
        .agg(summary.alias("summary"))
        .select("summary.*")
        .first()
    )
    if stats is None:
        return dict.fromkeys(feature_names, ScalingParams(0.0, 1.0))

    def get_scaling_params(index: int) -> ScalingParams:
        mean, variance, min_value, max_value = (
            float(stats[name][index]) for name in ("mean", "variance", "min", "max")
        )
        return _scaling_from_stats(
            mean, variance * (stats["count"] - 1) / stats["count"], min_value, max_value
        )

    return {name: get_scaling_params(index) for index, name in enumerate(feature_names)}


def fit_block_scaler(
    blocks: RDD, feature_names: Sequence[str]
) -> dict[str, ScalingParams]:
    """Fit the same scaler as ``fit_scaler`` from cached columnar ``blocks``, avoiding a table scan."""

    def summarize_block(block: tuple) -> tuple:
        features = get_block_features(block)
        n, mean = features.shape[1], features.mean(axis=1)
        return (
            n,
            mean,
            np.square(features - mean[:, None]).sum(axis=1),
            features.min(axis=1),
            features.max(axis=1),
        )

    def merge_stats(left: tuple, right: tuple) -> tuple:
        (n, m), means, sum_squares, mins, maxes = zip(left, right)
        delta, weight = means[1] - means[0], m / (n + m)
        sum_squares = sum(sum_squares) + delta * delta * n * weight
        return (
            n + m,
            means[0] + delta * weight,
            sum_squares,
            np.minimum(*mins),
            np.maximum(*maxes),
        )

    n_rows, means, sum_squares, mins, maxes = blocks.map(summarize_block).reduce(
        merge_stats
    )
    feature_stats = np.column_stack([means, sum_squares / n_rows, mins, maxes]).tolist()
    return {
        name: _scaling_from_stats(*stats)
        for name, stats in zip(feature_names, feature_stats, strict=True)
    }


def scale_features(scaler: Mapping[str, ScalingParams]) -> list[Column]:
    """Return the standardised feature columns, aliased to their original names."""
    return [
        F.expr(f"{params.sql(quoted(name))} AS {quoted(name)}")
        for name, params in scaler.items()
    ]


def scaler_to_dataframe(
    spark: SparkSession, scaler: Mapping[str, ScalingParams]
) -> DataFrame:
    """Convert a scaler to a DataFrame with one row per feature, for saving."""
    rows = [(name, params.mean, params.scale) for name, params in scaler.items()]
    return create_small_table(
        spark, rows, {"feature": "string", "mean": "double", "scale": "double"}
    )


def _scaling_from_stats(
    mean: float, variance: float, min_value: float, max_value: float
) -> ScalingParams:
    return (
        ScalingParams(min_value, 1.0)
        if min_value == max_value
        else ScalingParams(mean, math.sqrt(variance))
    )
