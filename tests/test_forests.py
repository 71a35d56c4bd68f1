"""Random forests: grown on all rows, with the work spread over blocks of rows and groups of trees."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from passcast.modeling import forests


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up features: the label follows the first two with some noise, the third is noise, the fourth constant.
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 12, 4000), rng.exponential(40, 4000), rng.normal(size=4000), np.ones(4000)])
    y = ((x[:, 0] > 5) ^ (rng.random(4000) < 0.05)) & (x[:, 1] > 5)
    table = [([float(v) for v in r], float(label)) for r, label in zip(x, y, strict=True)]
    return spark.createDataFrame(table, "x array<double>, label double").select(
        array_to_vector("x").alias("features"), "label").repartition(9, "features").checkpoint()


def test_a_forest_learns_and_weighs_its_features(rows):
    model = forests.Forest(40, 5, 1).fit(rows)
    right = model.transform(rows).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert right > 0.9
    first, second, noise, constant = model.importances
    assert first > second > noise > constant == 0 and abs(sum(model.importances) - 1) < 1e-9


def test_every_row_is_counted_in_tasks_for_few_trees_and_one_block(rows):
    x = np.array([r.features.toArray() for r in rows.collect()])
    cuts = [forests.bounds(column) for column in x.T]
    forest = forests.Forest(40, 5, 1)
    blocks = forest._blocks(rows.select(F.expr("array(1D, 2D, 3D, 4D)").alias("x"), F.col("label").alias("y")), cuts)
    held = blocks.select("block", "first", F.expr("aggregate(codes, 0, (n, c) -> n + length(c))").alias("bytes")).collect()
    assert len(held) == len({(r.block, r.first) for r in held}) == 3 * 3
    for first in (0, 16, 32):
        assert sum(r.bytes for r in held if r["first"] == first) == 4000 * 5
    assert blocks.rdd.getNumPartitions() == 9


def test_counts_and_splits_match_brute_force():
    rng = np.random.default_rng(5)
    data = np.column_stack([rng.integers(0, 32, (600, 4)), rng.integers(0, 2, 600)]).astype(np.uint8)
    drawn = forests._DRAWS[np.frombuffer(np.random.default_rng([7, 3, 0]).bytes(1200), np.uint16)]
    splits = np.array([2], np.uint8), np.array([11], np.uint8)
    tried = forests._tried(7, 3, 1, 4)
    feature, cut, gain, shares = forests.best_splits(forests.label_counts(data, 0, 3, 1, splits, 7), tried)

    def impurity(part):
        share = part[:, -1].mean() if len(part) else 0
        return len(part) * 2 * share * (1 - share)

    sample = np.repeat(data, drawn, axis=0)
    for node, part in enumerate((sample[sample[:, 2] <= 11], sample[sample[:, 2] > 11])):
        gains = {(f, c): impurity(part) - impurity(part[part[:, f] <= c]) - impurity(part[part[:, f] > c])
                 for f in tried[node] for c in range(31)}
        assert np.isclose(gain[node], max(gains.values())) and np.isclose(gains[feature[node], cut[node]], gain[node])
        left = part[:, feature[node]] <= cut[node]
        assert np.allclose(shares[node], [part[left, -1].mean(), part[~left, -1].mean()])


def test_one_label_gives_no_split(spark):
    rows = spark.createDataFrame([([1.0, 2.0], 1.0), ([3.0, 1.0], 1.0)] * 10, "x array<double>, label double").select(
        array_to_vector("x").alias("features"), "label")
    model = forests.Forest(10, 3, 1).fit(rows)
    assert model.importances == [0, 0]
    assert {r.prediction for r in model.transform(rows).collect()} == {1.0}
    with pytest.raises(ValueError, match="labelled row"):
        forests.Forest(10, 3, 1).fit(rows.where("label = 0"))
