"""Batch scoring for tree ensembles. Each batch is scored one tree at a time to keep that tree in the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.models.trees.tree import take_flat

_RANK_BITS = 32


class ForestScorer(NamedTuple):
    """A random forest as flat node arrays. ``children`` holds (right, left) for each node; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    fraud_share: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, model_dir: str) -> ForestScorer:
        """Load a random forest saved in MLlib format."""
        fraud_rate_sql = "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0D)"
        return cls(*_load_nodes(spark, model_dir, fraud_rate_sql))

    def probability(self, features_col: Column) -> Column:
        """Return the fraud probability for a feature array column: the mean fraud rate of the leaves reached."""
        return _score_in_batches(self._voter(), features_col)

    def _voter(self) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function that maps a feature matrix to each row's mean leaf fraud rate.

        Each value is ranked once among its feature's thresholds. A node's transition packs its left child into the
        high bits and an offset into the low bits. Adding a rank above the node's threshold carries into the high
        bits, which selects the right child.
        """
        levels = [self.roots]
        while len(splits := levels[-1][self.children[levels[-1], 0] != levels[-1]]):
            levels.append(self.children[splits, ::-1].ravel())
        order = np.concatenate(levels)
        n_trees = len(self.roots)
        depth = len(levels) - 1
        feature = self.feature[order]
        threshold = self.threshold[order]
        fraud_rate = self.fraud_share[order]
        is_split = self.children[order, 0] != order
        feature_thresholds = []
        transitions = (
            np.where(
                is_split, n_trees + 2 * (is_split.cumsum() - 1), np.arange(len(order))
            )
            << _RANK_BITS
        )
        for feature_idx in range(feature.max() + 1):
            uses_feature = is_split & (feature == feature_idx)
            values, ranks = np.unique(threshold[uses_feature], return_inverse=True)
            transitions[uses_feature] += 2**_RANK_BITS - 1 - ranks
            feature_thresholds.append(values)
        rank_dtype = np.min_scalar_type(max(map(len, feature_thresholds)))

        def predict_proba(inputs: np.ndarray) -> np.ndarray:
            row_indices = np.arange(len(inputs))
            total = np.zeros(len(inputs))
            input_ranks = np.array(
                list(map(np.searchsorted, feature_thresholds, inputs.T)), rank_dtype
            )
            column_offsets = feature.astype(np.intp) * len(inputs)
            for root in range(n_trees):
                nodes = (
                    transitions[root] + input_ranks[feature[root]].astype(np.int64)
                ) >> _RANK_BITS
                for _ in range(1, depth):
                    flat_indices = take_flat(column_offsets, nodes)
                    flat_indices += row_indices
                    nodes = take_flat(transitions, nodes)
                    nodes += take_flat(input_ranks, flat_indices)
                    nodes >>= _RANK_BITS
                total += take_flat(fraud_rate, nodes)
            return total / n_trees

        return predict_proba


class BoostedTreesScorer(NamedTuple):
    """Boosted trees in the same layout as ``ForestScorer``. Each leaf adds its ``step`` to the margin of its rows."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    step: np.ndarray

    @classmethod
    def read(
        cls, spark: SparkSession, model_dir: str, weights: Sequence[float]
    ) -> BoostedTreesScorer:
        """Load boosted trees saved in MLlib format, scaling each tree's predictions by its weight."""
        roots, *splits, prediction = _load_nodes(spark, model_dir, "prediction")
        return cls(
            roots,
            *splits,
            prediction * np.repeat(weights, np.diff(roots, append=len(prediction))),
        )

    def probability(self, features_col: Column) -> Column:
        """Return the fraud probability for a feature array column: ``sigmoid(2 * margin)``."""
        return _score_in_batches(self._voter(), features_col)

    def _voter(self) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function that maps a feature matrix to each row's probability.

        The trees are shallow and share many splits, so evaluating every split on all rows is faster than per-row
        traversal.
        """
        roots, feature, threshold, children = (field.tolist() for field in self[:-1])
        leaf_values = self.step
        node_dtype = np.min_scalar_type(np.diff(roots, append=len(feature)).max())

        def predict_proba(inputs: np.ndarray) -> np.ndarray:
            goes_left = cache(
                lambda feature_idx, split_value: (
                    inputs[:, feature_idx] <= split_value
                ).view(np.uint8)
            )
            margins = np.zeros(len(inputs))
            for root, end in zip(roots, [*roots[1:], len(leaf_values)]):
                leaves = dict(
                    enumerate(np.arange(end - root, dtype=node_dtype)[:, None], root)
                )
                # Children are stored after their parent. The unsigned subtraction may wrap, but the addition undoes it.
                for node in reversed(range(root, end)):
                    if children[node][0] != node:
                        right, left = map(leaves.pop, children[node])
                        leaves[node] = right + goes_left(
                            feature[node], threshold[node]
                        ) * (left - right)
                margins += take_flat(leaf_values[root:end], leaves[root])
            with np.errstate(over="ignore"):
                return 1 - 1 / (1 + np.exp(2 * margins))

        return predict_proba


def _load_nodes(
    spark: SparkSession, model_dir: str, leaf_value_sql: str
) -> tuple[np.ndarray, ...]:
    """Load the root indices and each node's feature, threshold, children and value of ``leaf_value_sql``."""
    saved_df = spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*")
    nodes_df = saved_df.selectExpr(
        "treeID",
        "id",
        "if(leftChild < 0, 0, rightChild - id) AS to_right",
        "if(leftChild < 0, 0, leftChild - id) AS to_left",
        "greatest(split.featureIndex, 0) AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        f"{leaf_value_sql} AS value",
    )
    sorted_nodes = nodes_df.toArrow().sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )
    _, ids, right_offset, left_offset, feature, threshold, value = (
        column.to_numpy() for column in sorted_nodes.columns
    )
    children = np.arange(len(ids))[:, None] + np.column_stack(
        [right_offset, left_offset]
    )
    return np.flatnonzero(ids == 0), feature, threshold, children, value


def _score_in_batches(
    predict_fn: Callable[[np.ndarray], np.ndarray], features_col: Column
) -> Column:
    """Apply ``predict_fn`` to a feature array column in an Arrow UDF, passing each batch as a column-major matrix."""

    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            predict_fn(
                np.asfortranarray(batch.flatten().to_numpy().reshape(len(batch), -1))
            )
        )

    return F.arrow_udf(score_batch, "double")(features_col)
