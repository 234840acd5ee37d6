"""Exact Shapley values of a forest's predictions.

A tree's value with only some features known follows the line at splits on known
features and averages both branches, by training weight, at the others.  Each
leaf's part of that value is a product with one factor for each feature on its
path: a known feature leads the line towards the leaf or not, an unknown one
contributes the share of weight that its splits send there.  A feature's effect
on the part therefore depends only on which features lead there, and is worked
out once for every such set.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import factorial
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from costforest.operators.forest import forest_of


def leaf_effects(value: float, shares: Sequence[float]) -> np.ndarray:
    """Effect of each feature on a leaf's part, by the set of features (as bits) that lead to the leaf."""
    m = len(shares)
    leads = (np.arange(1 << m)[:, None] >> np.arange(m) & 1).astype(float)
    weights = np.array([factorial(k) * factorial(m - 1 - k) / factorial(m) for k in range(m)])
    effects = np.empty((1 << m, m))
    for f in range(m):
        # Column k sums the products over all sets of k other features that are known.
        sums = np.ones((1 << m, 1))
        for g in set(range(m)) - {f}:
            sums = np.pad(sums * shares[g], ((0, 0), (0, 1))) + np.pad(sums * leads[:, [g]], ((0, 0), (1, 0)))
        effects[:, f] = value * (leads[:, f] - shares[f]) * (sums @ weights)
    return effects


class Leaf(NamedTuple):
    """``tests`` holds, per feature, the splits on it and the side that leads to the leaf."""

    features: list[int]
    tests: list[list[tuple[int, bool]]]
    effects: np.ndarray


class ForestEffects:
    """A forest prepared for explaining lines; its size is that of the forest."""

    def __init__(self, trees: Sequence[dict]):
        """``trees`` map node numbers to nodes as a saved forest holds them; node 0 is the root."""
        self.base, self.trees = 0.0, []
        for nodes in trees:
            leaves: list[Leaf] = []
            self._collect(nodes, 0, {}, leaves)
            self.trees.append(({i: n["split"] for i, n in nodes.items() if n["leftChild"] >= 0}, leaves))
        self.base /= len(trees)

    def _collect(self, nodes: dict, at: int, path: dict[int, tuple[float, list]], leaves: list[Leaf]) -> None:
        node = nodes[at]
        if node["leftChild"] < 0:
            shares = [share for share, _ in path.values()]
            self.base += node["prediction"] * np.prod(shares)
            leaves.append(Leaf(list(path), [tests for _, tests in path.values()], leaf_effects(node["prediction"], shares)))
            return
        children = [nodes[node["leftChild"]], nodes[node["rightChild"]]]
        weights = [c["impurityStats"][0] for c in children]
        feature = node["split"]["featureIndex"]
        share, tests = path.get(feature, (1.0, []))
        for child, weight, is_left in zip(children, weights, (True, False)):
            self._collect(nodes, child["id"], path | {feature: (share * weight / sum(weights), [*tests, (at, is_left)])}, leaves)

    def explain(self, features: np.ndarray) -> np.ndarray:
        """Effect of each feature (column) on the prediction for each line (row)."""
        out = np.zeros(features.shape)
        for splits, leaves in self.trees:
            left = {}
            for i, s in splits.items():
                x, limits = features[:, s["featureIndex"]], s["leftCategoriesOrThreshold"]
                left[i] = x <= limits[0] if s["numCategories"] < 0 else np.isin(x, limits)
            for leaf in leaves:
                leads = np.zeros(len(features), np.int64)
                for bit, tests in enumerate(leaf.tests):
                    leads |= np.logical_and.reduce([left[i] == side for i, side in tests]).astype(np.int64) << bit
                if leaf.features:
                    out[:, leaf.features] += leaf.effects[leads]
        return out / len(self.trees)


def forest_effects(spark: SparkSession, model, path: str) -> ForestEffects:
    """Prepare the forest of a pipeline model saved at ``path``; its nodes are model metadata, not data."""
    trees: dict[int, dict] = {}
    for tree, node in spark.read.parquet(f"{path}/stages/*_{forest_of(model).uid}/data").select("treeID", "nodeData").collect():
        trees.setdefault(tree, {})[node["id"]] = node.asDict(recursive=True)
    return ForestEffects(list(trees.values()))
