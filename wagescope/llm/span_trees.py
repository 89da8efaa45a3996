"""Boosted trees that are fitted on a small sample, and applied to the items of an array by a native expression."""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, from_json, lit

from wagescope.llm.calibration import sigmoid

TREES = 60
DEPTH = 4
LEARNING_RATE = 0.3

_TREES_TYPE = (
    "array<struct<feature: array<int>, threshold: array<double>, leaf: array<double>>>"
)


@dataclass(frozen=True)
class Tree:
    """A complete tree. Node ``n`` sends a row to ``2n + 1``, or to ``2n + 2`` if its feature exceeds the threshold."""

    feature: list[int]
    threshold: list[float]
    leaf: list[float]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The leaf value of each row."""
        feature = np.array(self.feature)
        threshold = np.array(self.threshold)
        node = np.zeros(len(rows), np.int64)
        for _ in range(DEPTH):
            node = (
                2 * node
                + 1
                + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
            )
        return np.array(self.leaf)[node - len(feature)]


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> list[Tree]:
    """Second-order boosting of the log loss, with exact splits."""
    values, ranks = zip(*(np.unique(column, return_inverse=True) for column in rows.T))
    trees, margins = [], np.zeros(len(rows))
    for _ in range(TREES):
        predicted = sigmoid(margins)
        trees.append(
            _grow_tree(
                values, np.array(ranks), labels - predicted, predicted * (1 - predicted)
            )
        )
        margins += trees[-1].predict(rows)
    return trees


def margin(trees: list[Tree], features: Column) -> Column:
    """The sum of the trees' leaves for an array of features. The trees are one constant, so the plan stays small."""

    def add_leaf(total: Column, tree: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            return (
                2 * node
                + 1
                + (features[tree["feature"][node]] > tree["threshold"][node]).cast(
                    "int"
                )
            )

        return (
            total
            + tree["leaf"][
                aggregate(array_repeat(lit(0), DEPTH), lit(0), descend) - (2**DEPTH - 1)
            ]
        )

    return aggregate(
        from_json(lit(json.dumps(list(map(asdict, trees)))), _TREES_TYPE),
        lit(0.0),
        add_leaf,
    )


def _grow_tree(
    values: tuple[np.ndarray, ...],
    ranks: np.ndarray,
    residuals: np.ndarray,
    curvatures: np.ndarray,
) -> Tree:
    """Grow level by level. ``ranks`` holds, by feature and row, the position of the row's value in ``values``."""
    width = ranks.max() + 1
    features = np.arange(len(ranks))[:, None]
    node = np.zeros(ranks.shape[1], np.int64)
    chosen = []
    thresholds = []
    for level in range(DEPTH):
        shape = (2**level, len(ranks), width)
        cells = np.ravel_multi_index((node, features, ranks), shape).ravel()
        pull, weight = (
            np.bincount(cells, np.tile(measure, len(ranks)), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for measure in (residuals, curvatures)
        )
        gain = pull**2 / (weight + 1) + (pull[..., -1:] - pull) ** 2 / (
            weight[..., -1:] - weight + 1
        )
        feature, rank = np.divmod(gain.reshape(2**level, -1).argmax(axis=1), width)
        chosen += feature.tolist()
        thresholds += [
            float(values[number][place : place + 2].mean())
            for number, place in zip(feature, rank)
        ]
        node = 2 * node + (ranks[feature[node], np.arange(len(node))] > rank[node])
    leaves = np.bincount(node, residuals, 2**DEPTH) / (
        np.bincount(node, curvatures, 2**DEPTH) + 1
    )
    return Tree(chosen, thresholds, (LEARNING_RATE * leaves).tolist())
