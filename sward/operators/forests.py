"""Random forests as rows of a table.

Spark ML fits a forest; its trees are then kept as short arrays in one row, next to the means and
deviations that standardise its inputs. Any number of forests can so be stored, joined to the rows they
should score, and evaluated with built-in functions in one pass, without loading a model for each.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A tree of depth d has 2^d - 1 tests in level order and 2^d values; shorter branches are filled up.
FOREST_COLUMNS = ("max_depth int, means array<double>, deviations array<double>, "
                  "trees array<struct<feature: array<int>, threshold: array<double>, value: array<double>>>")

# Fewest rows a forest bags with. Spark draws Poisson(1) row weights per tree, so a tree of an n-row fit
# sees no rows with probability e^-n and then predicts 0; below this size every tree trains on all rows
# instead (e^-30 is about 1e-13).
MIN_BAGGED_ROWS = 30
# Memory for split statistics per task. Shallow trees over 65 inputs need far less; a small bound lets
# many fits share an executor.
FOREST_TASK_MEMORY_MB = 32
# Predictions that one task makes. A few rows scored by many forests are small to read but long to score.
SCORES_PER_TASK = 20_000

_TEST = re.compile(r"\s*If \(feature (\d+) <= (.+)\)$")
_LEAF = re.compile(r"\s*Predict: (.+)$")


def compact_trees(model: RandomForestRegressionModel, depth: int) -> list[tuple[list[int], list[float], list[float]]]:
    """(features, thresholds, values) of every tree, read from the model's printed form.

    Nodes are printed before their branches, smaller values first, with all digits.
    """
    lines = iter(line for line in model.toDebugString.splitlines() if _TEST.match(line) or _LEAF.match(line))
    trees = []
    for _ in range(model.getNumTrees):
        tests = 2**depth - 1
        feature, threshold, value = [0] * tests, [0.0] * tests, [0.0] * (tests + 1)

        def read(node: int, level: int) -> None:
            line = next(lines)
            if leaf := _LEAF.match(line):
                span = 2 ** (depth - level)
                first = (node + 1) * span - 2**depth
                value[first : first + span] = [float(leaf[1])] * span
                return
            feature[node], threshold[node] = int(_TEST.match(line)[1]), float(_TEST.match(line)[2])
            read(2 * node + 1, level + 1)
            read(2 * node + 2, level + 1)

        read(0, 0)
        trees.append((feature, threshold, value))
    return trees


def shallower(model: RandomForestRegressionModel, trees: list[tuple], depth: int) -> list[tuple[list[int], list[float], list[float]]]:
    """The same trees cut at ``depth``: trees grow level by level, so a forest fitted with that depth is equal."""

    def values(node, levels: int) -> list[float]:
        if not levels or not node.subtreeDepth():
            return [node.prediction()] * 2**levels
        return values(node.leftChild(), levels - 1) + values(node.rightChild(), levels - 1)

    tests = 2**depth - 1
    roots = [tree._java_obj.rootNode() for tree in model.trees]
    return [(feature[:tests], threshold[:tests], values(root, depth)) for (feature, threshold, _), root in zip(trees, roots, strict=True)]


def standardised(x: Column, means: Column, deviations: Column) -> Column:
    return F.zip_with(F.zip_with(x, means, lambda v, m: v - m), deviations, lambda v, d: v / d)


def fit_forests(rows: DataFrame, label: str, n: int, means: list[float], deviations: list[float], n_trees: int, depths: list[int],
                seed: int) -> list[tuple]:
    """Forests of several depths from one fit to the array column ``x`` of about ``n`` rows, as rows of FOREST_COLUMNS."""
    deepest = max(depths)
    forest = RandomForestRegressor(
        labelCol=label, numTrees=n_trees, maxDepth=deepest, featureSubsetStrategy="all", seed=seed,
        maxMemoryInMB=FOREST_TASK_MEMORY_MB, bootstrap=n >= MIN_BAGGED_ROWS,
    )
    features = array_to_vector(standardised(F.col("x"), F.lit(means), F.lit(deviations)))
    model = forest.fit(rows.select(features.alias("features"), label))
    trees = compact_trees(model, deepest)
    return [(d, means, deviations, trees if d == deepest else shallower(model, trees, d)) for d in depths]


def fit_forest(rows: DataFrame, label: str, n: int, means: list[float], deviations: list[float], n_trees: int, max_depth: int,
               seed: int) -> tuple:
    """One forest as a row of FOREST_COLUMNS."""
    return fit_forests(rows, label, n, means, deviations, n_trees, [max_depth], seed)[0]


def dealt(rows: DataFrame, scores: int) -> DataFrame:
    """``rows`` dealt evenly over enough tasks to make ``scores`` predictions from them."""
    tasks = math.ceil(scores / SCORES_PER_TASK)
    return rows.repartition(tasks) if tasks > 1 else rows


def tree_values(x: str = "x") -> Column:
    """What each tree of the row's forest predicts for the row's inputs, as an array."""
    inputs, means, deviations = F.col(x), F.col("means"), F.col("deviations")

    def value(tree: Column) -> Column:
        def branch(node: Column, _: Column) -> Column:
            i = F.get(tree["feature"], node)
            scaled = (F.get(inputs, i) - F.get(means, i)) / F.get(deviations, i)
            return node * 2 + 1 + (scaled > F.get(tree["threshold"], node)).cast("int")

        leaf = F.aggregate(F.sequence(F.lit(1), F.col("max_depth")), F.lit(0), branch)
        return F.get(tree["value"], leaf - F.size(tree["feature"]))

    return F.transform("trees", value)


def mean_of(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / F.size(values)


def prediction(x: str = "x") -> Column:
    """The forest's prediction: the mean of its trees; NULL without a forest or with a NULL input."""
    return F.when(F.col("trees").isNotNull() & ~F.exists(x, lambda v: v.isNull()), mean_of(tree_values(x)))
