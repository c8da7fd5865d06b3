"""A small decision tree classifier that is evaluated as a Spark expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """An internal node that routes rows with ``feature <= threshold`` to ``low`` and all others to ``high``."""

    feature: str
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the Gini impurity and threshold of the best split. The impurity is infinite if no split is valid."""
    order = np.argsort(values, kind="stable")
    values, sizes, positives = (
        values[order],
        np.arange(1, len(values)),
        np.cumsum(labels[order])[:-1],
    )
    branch_counts = (
        (sizes, positives),
        (len(values) - sizes, labels.sum() - positives),
    )
    impurity = sum(
        num_positive * (size - num_positive) / size
        for size, num_positive in branch_counts
    )
    is_valid = (values[1:] > values[:-1]) & (
        np.minimum(sizes, len(values) - sizes) >= min_leaf
    )
    impurity = np.where(is_valid, impurity.round(9), np.inf)
    best_idx = impurity.argmin()
    return impurity[best_idx], float(values[best_idx] + values[best_idx + 1]) / 2


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Tree:
    """Fit a CART tree to boolean labels. Tied splits use the first feature; tied or empty leaves predict False."""
    majority = bool(2 * labels.sum() > len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority
    splits = {
        name: _find_best_split(values, labels, min_leaf)
        for name, values in features.items()
    }
    name = min(splits, key=lambda feature: splits[feature][0])
    impurity, threshold = splits[name]
    if impurity == np.inf:
        return majority
    low, high = (
        fit_tree(
            {feature: values[mask] for feature, values in features.items()},
            labels[mask],
            max_depth - 1,
            min_leaf,
        )
        for mask in (features[name] <= threshold, features[name] > threshold)
    )
    return low if low == high else Split(name, threshold, low, high)


def predict_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as nested CASE expressions."""
    if not isinstance(tree, Split):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, predict_tree(tree.low, features)).otherwise(
        predict_tree(tree.high, features)
    )
