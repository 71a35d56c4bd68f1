"""Random forests for binary labels, grown level by level on all rows.

The rows are kept as small blocks of bin numbers.  For each level, one job counts
the labels per tree, node, feature and bin, block by block, and adds the counts
up per tree; only the chosen splits come back.  So the work is spread over blocks
and trees, no task holds more than a block, and small data uses all cores too.
"""

from __future__ import annotations

import base64
import json
import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import functions as F

from passcast.modeling.boosting import looked_up, with_probability

#: Bins of a feature, and the rows that the bounds between them are chosen from.  All rows are then counted.
BINS, BOUND_ROWS = 32, 10_000

#: Partitions of rows in a block, and trees that one task counts for.
BLOCK_PARTITIONS, TASK_TREES = 4, 16

# How often a row is drawn with replacement, for each 16-bit random number (Poisson distribution of mean 1).
_DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])),
                         (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)

# Rows that are counted at a time, so that the numbers made for them stay in the processor's cache.
_CHUNK = 1 << 16


def bounds(column: np.ndarray) -> np.ndarray:
    """The values that a split may send to the left with all lower ones."""
    values = np.unique(column)
    if len(values) <= BINS:
        return values[:-1]
    return np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower"))


def binned(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1).astype(np.uint8)


def _tried(seed: int, tree: int, level: int, features: int) -> np.ndarray:
    """The features that each node of a level may be split by: the square root of their number."""
    order = np.random.default_rng([seed, tree, level]).random((1 << level, features)).argsort(axis=1)
    return order[:, :int(np.ceil(np.sqrt(features)))]


def _nodes(codes: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches; the children of node i are 2i + 1 and 2i + 2."""
    flat, start = codes.ravel(), np.arange(len(codes)) * codes.shape[1]
    node = np.zeros(len(codes), np.int64)
    for _ in range(levels):
        above = looked_up(flat, start + looked_up(feature, node)) > looked_up(cut, node)
        node += node
        node += 1
        node += above
    return node


def label_counts(rows: np.ndarray, block: int, tree: int, level: int, splits: tuple, seed: int) -> np.ndarray:
    """Drawn rows of a block per node, tried feature, bin and label; the last column of ``rows`` is the label."""
    random = np.frombuffer(np.random.default_rng([seed, tree, block]).bytes(2 * len(rows)), np.uint16)
    width = rows.shape[1]
    tried = np.ascontiguousarray(_tried(seed, tree, level, width - 1).T)
    counts = np.zeros((len(tried), (1 << level) * BINS * 2))
    for first in range(0, len(rows), _CHUNK):
        drawn = looked_up(_DRAWS, random[first:first + _CHUNK])
        chosen = np.flatnonzero(drawn)
        some, weight = rows[first:first + _CHUNK].take(chosen, axis=0), looked_up(drawn, chosen).astype(float)
        node = _nodes(some, *splits, level) - ((1 << level) - 1)
        flat, start, place = some.ravel(), np.arange(len(some)) * width, node * (BINS * 2) + some[:, -1]
        for total, column in zip(counts, tried, strict=True):
            code = looked_up(flat, start + looked_up(column, node)).astype(np.int64)
            total += np.bincount(place + 2 * code, weight, len(total))
    return counts.astype(np.uint32)


def best_splits(counts: np.ndarray, tried: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per node: feature, bin, decrease of Gini impurity times rows, and the share of label 1 on both sides.

    A node without a split that helps sends all its rows to the left.
    """
    left = counts.reshape(len(counts), -1, BINS, 2).astype(float).cumsum(axis=2)
    total = left[:, :, -1:]

    def purity(side: np.ndarray) -> np.ndarray:
        return (side ** 2).sum(axis=-1) / np.maximum(side.sum(axis=-1), 1)

    gain = purity(left) + purity(total - left) - purity(total)
    gain = gain.transpose(1, 0, 2).reshape(len(tried), -1)
    best, every = gain.argmax(axis=1), np.arange(len(tried))
    place, cut = np.divmod(best, BINS)
    top, whole = gain[every, best], total[0, :, 0]
    splits = top > 1e-9
    below = np.where(splits[:, None], left[place, every, cut], whole)
    above = np.where(splits[:, None], whole - below, whole)
    shares = np.stack([side[:, 1] / np.maximum(side.sum(axis=1), 1) for side in (below, above)], axis=1)
    return (np.where(splits, tried[every, place], 0).astype(np.uint8), np.where(splits, cut, BINS).astype(np.uint8),
            np.where(splits, top, 0.0), shares.astype(np.float32))


class Forest(Estimator):
    """Fits ``features`` and ``label`` columns; the same rows in the same partitions give the same forest."""

    def __init__(self, trees: int, depth: int, seed: int, label: str = "label"):
        super().__init__()
        self.trees, self.depth, self.seed, self.label = trees, depth, seed, label

    def _blocks(self, rows, cuts):
        """Blocks of bin numbers and labels, once for each group of trees."""
        def packed(batches):
            place = TaskContext.get().partitionId()
            for part, batch in enumerate(batches):
                if len(batch):
                    codes = np.column_stack([binned(np.stack(batch["x"]), cuts), batch["y"].to_numpy(np.uint8)])
                    yield pd.DataFrame({"place": [place], "part": [part], "codes": [codes.tobytes()]})

        groups = range(0, self.trees, TASK_TREES)
        blocks = rows.mapInPandas(packed, "place int, part int, codes binary") \
            .groupBy(F.floor(F.col("place") / BLOCK_PARTITIONS).cast("int").alias("block")) \
            .agg(F.array_sort(F.collect_list(F.struct("place", "part", "codes"))).alias("parts")) \
            .select("block", F.col("parts.codes").alias("codes"))
        n_blocks = -(-rows.rdd.getNumPartitions() // BLOCK_PARTITIONS)
        return blocks.withColumn("first", F.explode(F.array(*[F.lit(g) for g in groups]))) \
            .repartition(n_blocks * len(groups)).checkpoint()

    def _splits(self, blocks, width: int, level: int, feature: np.ndarray, cut: np.ndarray):
        """The splits of one level of every tree, below the splits known so far."""
        trees, seed = self.trees, self.seed

        def counted(batches):
            for batch in batches:
                for block, codes, first in zip(batch["block"], batch["codes"], batch["first"], strict=True):
                    data = np.frombuffer(b"".join(codes), np.uint8).reshape(-1, width)
                    for tree in range(first, min(first + TASK_TREES, trees)):
                        counts = label_counts(data, block, tree, level, (feature[tree], cut[tree]), seed)
                        yield pd.DataFrame({"tree": [tree], "counts": [counts.tobytes()]})

        def split(key, parts):
            tried = _tried(seed, key[0], level, width - 1)
            counts = sum(np.frombuffer(c, np.uint32).astype(np.int64) for c in parts["counts"])
            found = best_splits(counts.reshape(tried.shape[1], -1), tried)
            return pd.DataFrame([[key[0], *(a.tobytes() for a in found)]], columns=["tree", "feature", "cut", "gain", "shares"])

        return blocks.mapInPandas(counted, "tree int, counts binary").groupBy("tree").applyInPandas(
            split, "tree int, feature binary, cut binary, gain binary, shares binary")

    def _fit(self, dataset):
        trees, seed = self.trees, self.seed
        rows = dataset.select(vector_to_array("features").alias("x"), F.col(self.label).cast("double").alias("y"))
        share = BOUND_ROWS / max(1, rows.count())
        some = (rows if share >= 1 else rows.where(F.rand(seed) < share)).select("x").toPandas()["x"]
        if not len(some):
            raise ValueError("a forest needs at least one labelled row")
        cuts = [bounds(column) for column in np.stack(some).T]
        width = len(cuts) + 1
        blocks = self._blocks(rows, cuts)
        feature, cut = (np.zeros((trees, (1 << self.depth) - 1), np.uint8) for _ in range(2))
        gains = np.zeros((trees, len(cuts)))
        shares = np.zeros((trees, 1 << self.depth), np.float32)
        for level in range(self.depth):
            known = (1 << level) - 1
            found = self._splits(blocks, width, level, feature[:, :known].copy(), cut[:, :known].copy())
            for r in found.collect():
                here = slice(known, 2 * known + 1)
                feature[r.tree, here], cut[r.tree, here] = (np.frombuffer(v, np.uint8) for v in (r.feature, r.cut))
                np.add.at(gains[r.tree], feature[r.tree, here], np.frombuffer(r.gain))
                if level == self.depth - 1:
                    shares[r.tree] = np.frombuffer(r.shares, np.float32)
        per_tree = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
        importances = per_tree.sum(axis=0) / max(per_tree.sum(), 1e-300)
        arrays = {"feature": feature, "cut": cut, "shares": shares}
        return ForestModel(json.dumps({
            "trees": trees, "cuts": [c.tolist() for c in cuts], "importances": importances.tolist(),
            **{k: base64.b64encode(zlib.compress(v.tobytes())).decode() for k, v in arrays.items()}}))


class ForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability`` (of labels 0 and 1) and ``prediction`` to rows with ``features``."""

    forest = Param(Params._dummy(), "forest", "the fitted trees as JSON", TypeConverters.toString)

    def __init__(self, forest: str | None = None):
        super().__init__()
        if forest is not None:
            self._set(forest=forest)

    @property
    def importances(self) -> list[float]:
        """Mean decrease of Gini impurity per feature; they sum to 1 unless no tree has a split."""
        return json.loads(self.getOrDefault(self.forest))["importances"]

    def _transform(self, dataset):
        stored = json.loads(self.getOrDefault(self.forest))
        cuts = [np.array(c) for c in stored["cuts"]]
        feature, cut, shares = (np.frombuffer(zlib.decompress(base64.b64decode(stored[k])), kind).reshape(stored["trees"], -1)
                                for k, kind in (("feature", np.uint8), ("cut", np.uint8), ("shares", np.float32)))
        levels = shares.shape[1].bit_length() - 1

        def passing(x: np.ndarray) -> np.ndarray:
            codes = binned(x, cuts)
            return sum(s[_nodes(codes, f, c, levels) - len(f)].astype(float)
                       for f, c, s in zip(feature, cut, shares, strict=True)) / len(shares)

        return with_probability(dataset, passing)
