"""Gradient-boosted trees for binary labels, fitted in one task on a bounded sample.

Boosting is a long chain of small steps: on a training set that fits one task,
running each step as a distributed job costs far more than the step.  So each
fit is a single task, and many fits (trials and folds of a search) run side by
side on the cluster.  Predictions are distributed over all rows.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows that one fit learns from; of larger sets it takes a sample of this size by row key.
SAMPLE_ROWS = 200_000

#: Values that splits of a feature choose from, and penalty and least curvature of a leaf.
CUTS, PENALTY, LEAST = 63, 1.0, 1.0

_LEAF_CUT = float(np.finfo(float).max)


def looked_up(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]`` for places that are all valid; not checking them takes half the time."""
    return values.take(places, mode="wrap")


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """What each cut of a feature gains, from the running sums of slope and curvature over its bins."""
    (g, g_all), (h, h_all) = ((s[..., :-1], s[..., -1:]) for s in (g, h))
    gain = g ** 2 / (h + PENALTY) + (g_all - g) ** 2 / (h_all - h + PENALTY) - g_all ** 2 / (h_all + PENALTY)
    return np.where((h >= LEAST) & (h_all - h >= LEAST), gain, 0)


def _grown(codes: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int, leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """One tree as rows (feature, cut, left child, value), and the leaf of each sample row.

    Grows level by level; where the leaf limit allows only some splits of a
    level, those with the highest gain are made.  The right child follows the
    left one; a leaf is its own left child.  Rows are set aside once their
    leaf is not split.
    """
    width = CUTS + 1
    leaf, flat = np.zeros(len(slope), np.int64), codes.T.astype(np.uint8, order="C").ravel()
    tree = [[0, -1, 0, slope.sum() / (curve.sum() + PENALTY)]]
    level, free = np.array([0]), leaves - 1
    # The rows still to be split: their numbers, places in the level, bins, slopes and curvatures.
    rows, place = np.arange(len(slope)), np.zeros(len(slope), np.int64)
    for _ in range(depth):
        at = place * width
        gains = []
        for column in codes:
            bins = at + column
            gains.append(_gain(*(np.bincount(bins, v, len(level) * width).reshape(-1, width).cumsum(axis=1)
                                 for v in (slope, curve))))
        table = np.concatenate(gains, axis=1)
        best, top = table.argmax(axis=1), table.max(axis=1)
        chosen = [i for i in np.argsort(-top, kind="stable")[:free] if top[i] > 1e-9]
        if not chosen:
            break
        free -= len(chosen)
        following = []
        left = np.full(len(level), -1)
        for i in chosen:
            left[i] = len(following)
            tree[level[i]][:3] = [*divmod(int(best[i]), CUTS), len(tree)]
            following += [len(tree), len(tree) + 1]
            tree += [[0, -1, len(tree), 0.0], [0, -1, len(tree) + 1, 0.0]]
        if len(chosen) < len(level):
            kept = np.flatnonzero(looked_up(left, place) >= 0)
            rows, place, slope, curve = (looked_up(v, kept) for v in (rows, place, slope, curve))
            codes = codes.take(kept, axis=1)
        feature, cut = np.divmod(best, CUTS)
        above = looked_up(flat, rows * len(codes) + looked_up(feature, place)) > looked_up(cut, place)
        place = looked_up(left, place) + above
        level = np.array(following)
        leaf[rows] = looked_up(level, place)
        for node, g, h in zip(following, *(np.bincount(place, v, len(level)) for v in (slope, curve)), strict=True):
            tree[node][3] = g / (h + PENALTY)
    return np.array(tree), leaf


def _grown_by_gain(codes: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int, leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """One tree as ``_grown`` gives it, where the leaf with the highest gain of all is split next.

    So a leaf limit is spent where it helps most, however deep that is.  Of two
    children only the smaller one is summed up; the other has what is left.
    """
    def summed(rows: np.ndarray) -> np.ndarray:
        bins = [looked_up(column, rows) for column in codes]
        return np.array([[np.bincount(b, v, CUTS + 1) for b in bins] for v in (looked_up(slope, rows), looked_up(curve, rows))])

    tree: list[list] = []
    leaf = np.zeros(len(slope), np.int64)
    queue: list[tuple] = []

    def add(rows: np.ndarray, sums: np.ndarray, level: int) -> None:
        node = len(tree)
        tree.append([0, -1, node, looked_up(slope, rows).sum() / (looked_up(curve, rows).sum() + PENALTY)])
        leaf[rows] = node
        gain = _gain(*sums.cumsum(axis=2))
        if level < depth and gain.max() > 1e-9:
            heapq.heappush(queue, (-gain.max(), node, int(gain.argmax()), level, rows, sums))

    everything = np.arange(len(slope))
    add(everything, summed(everything), 0)
    while queue and len(tree) < 2 * leaves - 1:
        _, node, best, level, rows, sums = heapq.heappop(queue)
        feature, cut = divmod(best, CUTS)
        above = looked_up(codes[feature], rows) > cut
        left, right = rows.compress(~above), rows.compress(above)
        tree[node][:3] = [feature, cut, len(tree)]
        part = summed(min(left, right, key=len))
        sides = (part, sums - part) if len(left) <= len(right) else (sums - part, part)
        add(left, sides[0], level + 1)
        add(right, sides[1], level + 1)
    return np.array(tree), leaf


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int, rate: float, depth: int, leaves: int) -> dict[str, list]:
    """Boosted trees under the logistic loss; the order of the rows has no effect."""
    order = np.lexsort([*x.T, y])
    x, y = x[order], y[order].astype(float)
    steps = np.linspace(0, 1, CUTS + 2)[1:-1]
    cuts = [np.quantile(column, steps, method="lower") for column in x.T]
    codes = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)])
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    bias = float(np.log(share / (1 - share)))
    # Without a leaf limit both ways give the same tree, and whole levels are faster.
    grow = _grown_by_gain if leaves < 1 << depth else _grown
    score, trees, roots, size = np.full(len(y), bias), [], [], 0
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        tree, leaf = grow(codes, y - p, p * (1 - p), depth, leaves)
        tree[:, 3] *= rate
        score += tree[leaf, 3]
        tree[:, 2] += size
        roots.append(size)
        trees.append(tree)
        size += len(tree)
    feature, cut, left, value = np.concatenate(trees).T
    feature, cut = feature.astype(int), cut.astype(int)
    values = np.where(cut < 0, _LEAF_CUT, np.array(cuts)[feature, cut])
    return {"bias": bias, "roots": roots, "feature": feature.tolist(), "cut": values.tolist(),
            "left": left.astype(int).tolist(), "value": value.tolist()}


def tree_probability(trees: dict[str, list], x: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each row."""
    feature, cut, left, value = (np.array(trees[k]) for k in ("feature", "cut", "left", "value"))
    flat, start, score = x.ravel(), np.arange(len(x)) * x.shape[1], np.full(len(x), trees["bias"])
    for root in trees["roots"]:
        node, split = np.full(len(x), root), np.array([root])
        while len(split := split[left[split] != split]):
            above = looked_up(flat, start + looked_up(feature, node)) > looked_up(cut, node)
            node = looked_up(left, node)
            node += above
            split = np.concatenate([left[split], left[split] + 1])
        score += looked_up(value, node)
    return 1 / (1 + np.exp(-score))


def with_probability(dataset: DataFrame, probability: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Adds the ``probability`` of labels 0 and 1 and the ``prediction``, from that of label 1 for an array of rows."""
    @F.pandas_udf("double")
    def passing(features: pd.Series) -> pd.Series:
        return pd.Series(probability(np.stack(features)) if len(features) else [], dtype=float)

    return dataset.withColumn("_p", passing(vector_to_array("features"))).withColumns({
        "probability": array_to_vector(F.array(1 - F.col("_p"), F.col("_p"))),
        "prediction": (F.col("_p") > 0.5).cast("double")}).drop("_p")


class BoostedTrees(Estimator):
    """Fits ``features`` and ``label`` columns; ``key`` names the column that rows are sampled by."""

    def __init__(self, rounds: int, rate: float, depth: int, leaves: int, key: str, label: str = "label"):
        super().__init__()
        self.rounds, self.rate, self.depth, self.leaves, self.key, self.label = rounds, rate, depth, leaves, key, label

    def _fit(self, dataset):
        rounds, rate, depth, leaves = self.rounds, self.rate, self.depth, self.leaves
        share = min(1.0, SAMPLE_ROWS / max(1, dataset.count()))
        sample = dataset.where(F.pmod(F.xxhash64(self.key), F.lit(1 << 30)) < int(share * (1 << 30)))

        def fit(rows: pd.DataFrame) -> pd.DataFrame:
            trees = fit_trees(np.stack(rows["x"]), rows["y"].to_numpy(), rounds, rate, depth, leaves)
            return pd.DataFrame({"trees": [json.dumps(trees)]})

        fitted = sample.select(vector_to_array("features").alias("x"), F.col(self.label).alias("y")) \
            .groupBy().applyInPandas(fit, "trees string").first()
        if fitted is None:
            raise ValueError("boosted trees need at least one labelled row")
        return BoostedTreesModel(fitted["trees"])


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability`` (of labels 0 and 1) and ``prediction`` to rows with ``features``."""

    trees = Param(Params._dummy(), "trees", "the fitted trees as JSON", TypeConverters.toString)

    def __init__(self, trees: str | None = None):
        super().__init__()
        if trees is not None:
            self._set(trees=trees)

    def _transform(self, dataset):
        trees = json.loads(self.getOrDefault(self.trees))
        return with_probability(dataset, lambda x: tree_probability(trees, x))
