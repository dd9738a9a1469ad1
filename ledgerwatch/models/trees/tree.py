"""A growing tree, and its hand-over to MLlib for scoring and saving."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.sql import SparkSession

from ledgerwatch.models.trees.binning import MAX_BINS, Binning
from ledgerwatch.session import create_small_table
from ledgerwatch.sources.storage import output_folder

_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""
_TREE_METADATA_SCHEMA = {"treeID": "int", "metadata": "string", "weights": "double"}
_TREE_CLASSES = {
    "RandomForestClassificationModel": "classification.DecisionTreeClassificationModel",
    "GBTClassificationModel": "regression.DecisionTreeRegressionModel",
}


def take_flat(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values.flat[places]``, by the fastest of NumPy's ways. The places must exist."""
    return values.take(places, mode="wrap")


class Tree(NamedTuple):
    """Nodes in level order. A row goes to node ``left``, or to the next one if its bin of ``feature`` is over ``cut``.

    A leaf leads to itself. ``totals`` holds two sums over each node's rows, and ``growing`` the leaves to split next.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    totals: np.ndarray
    growing: np.ndarray

    @classmethod
    def leaves(cls, totals: np.ndarray, first: int = 0) -> Tree:
        """A leaf for each pair of ``totals``, numbered from ``first``."""
        n = len(totals)
        ids = np.arange(first, first + n)
        return cls(
            np.zeros(n, np.intp),
            np.full(n, MAX_BINS - 1, np.uint8),
            ids,
            np.zeros(n),
            totals,
            ids,
        )

    @classmethod
    def root(cls) -> Tree:
        """A tree that has seen no rows."""
        return cls.leaves(np.zeros((1, 2)))

    def nodes_of(
        self, bins: Callable[[int], np.ndarray], n_rows: int, depth: int
    ) -> np.ndarray:
        """Where rows are after ``depth`` steps. Each split takes a pass over them, which suits the top few levels."""
        nodes, level = np.zeros(n_rows, np.min_scalar_type(2 ** (depth + 1) - 1)), [0]
        for _ in range(depth):
            splits = [
                (node, int(self.left[node]))
                for node in level
                if self.left[node] != node
            ]
            for node, left in splits:
                goes_right = bins(self.feature[node]) > self.cut[node]
                nodes += (nodes == node).view(np.uint8) * (
                    goes_right.view(np.uint8) + nodes.dtype.type(left - node)
                )
            level = [left + side for _, left in splits for side in (0, 1)]
        return nodes

    def members(
        self,
        leaves: np.ndarray,
        everyone: np.ndarray,
        over: Callable[[int, int], np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Each of ``leaves`` with a bitmap of its rows, given the bitmaps of the rows ``over`` a feature's cut."""
        is_split = self.left != np.arange(len(self.left))
        on_the_way = np.zeros(len(self.left), bool)
        parents = np.append(0, np.flatnonzero(is_split).repeat(2))
        reached = leaves
        while not on_the_way[reached].all():
            on_the_way[reached], reached = True, parents[reached]
        features, cuts, lefts, wanted = (
            field.tolist() for field in (self.feature, self.cut, self.left, on_the_way)
        )
        waiting = [(0, everyone)]
        while waiting:
            node, rows = waiting.pop()
            if (left := lefts[node]) == node:
                yield node, rows
                continue
            right_rows = rows & over(features[node], cuts[node])
            if wanted[left + 1]:
                waiting.append((left + 1, right_rows))
            if wanted[left]:
                waiting.append((left, rows ^ right_rows))

    def split(
        self, histograms: np.ndarray, features: np.ndarray, gain_of: Callable
    ) -> Tree:
        """Split each growing leaf where that gains most, given its totals by (leaf, tried feature, bin)."""
        below = histograms.cumsum(axis=2, dtype=float)
        above = below[:, :, -1:] - below
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = np.nan_to_num(gain_of(below, above)).reshape(len(histograms), -1)
        leaf = np.flatnonzero(gains.max(axis=1) > 0)
        tried, cut = np.divmod(gains.argmax(axis=1)[leaf], histograms.shape[2])
        sides = np.stack([below[leaf, tried, cut], above[leaf, tried, cut]], axis=1)
        children = Tree.leaves(sides.reshape(-1, 2), len(self.left))
        parents = self.growing[leaf]
        tree = Tree(*map(np.concatenate, zip(self, children)))._replace(
            growing=children.growing
        )
        tree.totals[self.growing] = below[:, 0, -1]
        tree.feature[parents], tree.cut[parents] = features[leaf, tried], cut
        tree.left[parents], tree.gain[parents] = children.left[::2], gains[leaf].max(
            axis=1
        )
        return tree


def save_trees(
    spark: SparkSession,
    kind: type[Model],
    params: dict,
    trees: Sequence[Tree],
    weights: Sequence[float],
    binning: Binning,
    describe: Callable[[float, float], tuple],
) -> str:
    """Store the trees as MLlib stores a model of ``kind``, and return the folder.

    ``describe`` turns a node's totals into its prediction, impurity, impurity statistics and number of rows.
    """

    def node_rows(numbered: tuple[int, Tree]) -> Iterator[tuple]:
        number, tree = numbered
        reached = [0]
        for place, node in enumerate(reached):
            left = int(tree.left[node])
            feature = int(tree.feature[node])
            split = (-1.0, -1, -1, (-1, [], -1))
            if left != node:
                threshold = float(binning.edges[feature][tree.cut[node]])
                split = (
                    float(tree.gain[node]),
                    len(reached),
                    len(reached) + 1,
                    (feature, [threshold], -1),
                )
                reached += [left, left + 1]
            yield number, (place, *describe(*tree.totals[node].tolist()), *split)

    def metadata(saved_class: str, uid: str, params: dict, **sizes: int) -> str:
        origin = {
            "class": f"org.apache.spark.ml.{saved_class}",
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        return json.dumps(
            {**origin, "uid": uid, "paramMap": params, "defaultParamMap": {}, **sizes}
        )

    name = kind.__name__
    sizes = {"numFeatures": len(binning.edges), "numClasses": 2, "numTrees": len(trees)}
    folder = output_folder(spark, None, "trees")
    nodes = spark.sparkContext.parallelize(list(enumerate(trees))).flatMap(node_rows)
    spark.createDataFrame(nodes, _NODE_SCHEMA, verifySchema=False).write.parquet(
        f"{folder}/data"
    )
    members = [
        (n, metadata(_TREE_CLASSES[name], f"tree_{n}", {}), weight)
        for n, weight in enumerate(weights)
    ]
    create_small_table(spark, members, _TREE_METADATA_SCHEMA).write.parquet(
        f"{folder}/treesMetadata"
    )
    whole = metadata(f"classification.{name}", name, params, **sizes)
    create_small_table(spark, [(whole,)], {"value": "string"}).write.text(
        f"{folder}/metadata"
    )
    return folder
