import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from passcast.modeling import boosting, candidates
from passcast.operators.split import stratified_folds, stratified_split
from passcast.plans import marts, training


@pytest.fixture(scope="module")
def frame(spark, data_root):
    return training.training_frame(marts.feature_table(spark, f"{data_root}/odd")).cache()


def test_split_is_exact_and_stratified(frame):
    out = training.split_frame(frame).collect()
    n = len(out)
    assert sum(r.split == "test" for r in out) == math.ceil(0.2 * n)
    for c in (0.0, 1.0):
        n_c = sum(r.label == c for r in out)
        t_c = sum(r.label == c and r.split == "test" for r in out)
        assert math.floor(0.2 * n_c) <= t_c <= math.ceil(0.2 * n_c)


def test_split_ignores_partitioning_and_order(frame):
    def key(rows):
        return sorted((tuple(r), ) for r in rows)

    a = training.split_frame(frame).collect()
    b = training.split_frame(frame.repartition(7).orderBy(F.rand(3))).collect()
    assert key(a) == key(b)


def test_split_of_repeated_rows(spark):
    # Made-up rows: one row repeated 40 times, plus a few distinct ones.
    rows = [("a", 1.0, 1.0)] * 40 + [(f"b{i}", float(i), 0.0) for i in range(11)]
    df = spark.createDataFrame(rows, "id string, x double, label double")
    out = stratified_split(df, "label", 0.2, 42).collect()
    assert len(out) == 51
    assert sum(r.split == "test" for r in out) == math.ceil(0.2 * 51)
    assert sum(r.split == "test" and r.id == "a" for r in out) in (8, 9)


def test_folds_are_balanced(frame):
    out = stratified_folds(frame, "label", 3, 42).collect()
    sizes = [sum(r.fold == f for r in out) for f in (1, 2, 3)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(out)
    for c in (0.0, 1.0):
        per = [sum(r.fold == f and r.label == c for r in out) for f in (1, 2, 3)]
        assert max(per) - min(per) <= 1


def test_impute_mean_uses_training_rows_only(spark):
    # Made-up rows: the test row's values must not reach the means.
    rows = [("t1", 1.0, None, None, None, None, None, 0.0, "train"),
            ("t2", 3.0, 2.0, 2.0, 2.0, 2.0, 2.0, 1.0, "train"),
            ("s1", None, 100.0, 100.0, 100.0, 100.0, 100.0, 1.0, "test")]
    cols = ["student_presentation_id", *candidates.MODEL_FEATURES, "label", "split"]
    df = spark.createDataFrame(rows, cols)
    out = {r.student_presentation_id: r for r in training.impute_mean(df).collect()}
    assert out["s1"].n_assessments_submitted == 2.0
    assert out["t1"].n_active_days == 2.0
    assert out["s1"].n_active_days == 100.0


def newton_logistic(x, y, c):
    """Minimise sum log-loss + ||w||^2/(2C), intercept unpenalised, by Newton steps."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1]) / c
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (p - y) + pen @ beta
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_train_logistic_matches_newton_solution(spark, data_root):
    base = f"{data_root}/sf0.001"
    got = {r.term: r.coefficient for r in training.run_train_logistic(spark, base).collect()}
    pdf = training.training_frame(marts.feature_table(spark, base)).toPandas()
    x = pdf[candidates.MODEL_FEATURES].astype(float)
    x = x.fillna(x.mean()).to_numpy()
    beta = newton_logistic(x, pdf["label"].to_numpy(), 1.0)
    expect = dict(zip(["intercept", *candidates.MODEL_FEATURES], beta))
    for term, value in expect.items():
        assert math.isclose(got[term], value, rel_tol=1e-4, abs_tol=1e-5), (term, got[term], value)


def test_search_draws_are_seeded_and_in_range():
    a, b = candidates.draw_trials(20, 42), candidates.draw_trials(20, 42)
    assert a == b and len(a) == 20
    for _, family, p in a:
        assert family in candidates.FAMILIES
        if family == "logistic":
            assert 0.001 <= p["C"] <= 10
        else:
            assert 50 <= p["n_estimators"] <= 300
        if family == "forest":
            assert 3 <= p["max_depth"] <= 15
        if family == "boosted_depth":
            assert 3 <= p["max_depth"] <= 10 and 0.001 <= p["learning_rate"] <= 0.3
        if family == "boosted_leaves":
            assert 20 <= p["num_leaves"] <= 150 and 0.001 <= p["learning_rate"] <= 0.3


def test_a_search_reads_its_rows_from_a_cache_and_frees_it(spark, monkeypatch):
    rows = spark.range(12).select(F.col("id").cast("string").alias(training.ID), (F.col("id") % 3 + 1).cast("int").alias("fold"))
    cached = []

    def fit(folded, sizes, family, params, fold):
        cached.append(folded.storageLevel.useMemory)
        return fold, 8, sizes[fold], 0.25 * fold

    monkeypatch.setattr(training, "_fold_fit", fit)
    found = training.model_search(rows, n_trials=4)
    assert cached == [True] * 12 and [r[3] for r in found] == [0.5] * 4
    assert not rows.storageLevel.useMemory


def test_tree_probabilities_match_a_walk_row_by_row():
    x, y = _made_up_rows()
    trees = boosting.fit_trees(x, y, 5, 0.3, 19, 20)

    def walked(row):
        score = trees["bias"]
        for node in trees["roots"]:
            while trees["left"][node] != node:
                node = trees["left"][node] + int(row[trees["feature"][node]] > trees["cut"][node])
            score += trees["value"][node]
        return 1 / (1 + math.exp(-score))

    assert np.allclose(boosting.tree_probability(trees, x), [walked(row) for row in x])


def _made_up_rows(n=3000):
    # Made-up features; the label follows the first two with some noise.
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 12, n), rng.exponential(40, n), rng.normal(size=n)]).astype(float)
    return x, ((x[:, 0] > 5) ^ (x[:, 1] > 60) ^ (rng.random(n) < 0.05)).astype(float)


@pytest.mark.parametrize("depth,leaves", [(3, 8), (19, 20), (30, 31)])
def test_boosted_trees_keep_their_limits_and_learn(depth, leaves):
    x, y = _made_up_rows()
    trees = boosting.fit_trees(x, y, 30, 0.2, depth, leaves)
    ends = [*trees["roots"][1:], len(trees["left"])]
    for root, end in zip(trees["roots"], ends, strict=True):
        assert sum(trees["left"][i] == i for i in range(root, end)) <= leaves
    new_x, new_y = _made_up_rows(5000)
    right = ((boosting.tree_probability(trees, new_x) > 0.5) == new_y).mean()
    assert right > 0.9 > max(new_y.mean(), 1 - new_y.mean())


def test_the_leaf_with_the_highest_gain_is_split_next():
    # Worked by hand: 0 and 1 part from the rest first, then 45, then 20 from 30.  Between 0 and 1 there is least to gain.
    codes = np.repeat(np.arange(5), 10)[None]
    slope = np.repeat([0.0, 1, 20, 30, 45], 10) - 19.2
    tree, leaf = boosting._grown_by_gain(codes, slope, np.ones(50), 10, 4)
    assert [tuple(node) for node in tree[:, 1:3].astype(int)] == [(1, 1), (-1, 1), (3, 3), (2, 5), (-1, 4), (-1, 5), (-1, 6)]
    assert leaf[::10].tolist() == [1, 1, 5, 6, 4]
    by_gain, by_level = (grow(codes, slope, np.ones(50), 3, 8) for grow in (boosting._grown_by_gain, boosting._grown))
    assert len(by_gain[0]) == len(by_level[0]) and np.allclose(by_gain[0][by_gain[1], 3], by_level[0][by_level[1], 3])


def test_boosted_trees_do_not_depend_on_row_order():
    x, y = _made_up_rows(500)
    order = np.random.default_rng(1).permutation(len(y))
    assert boosting.fit_trees(x, y, 10, 0.1, 4, 16) == boosting.fit_trees(x[order], y[order], 10, 0.1, 4, 16)


def test_boosted_trees_of_one_label_or_equal_rows_are_single_leaves():
    trees = boosting.fit_trees(np.zeros((4, 2)), np.ones(4), 3, 0.1, 4, 16)
    assert len(trees["left"]) == 3 and (boosting.tree_probability(trees, np.zeros((1, 2))) > 0.99).all()


@pytest.mark.parametrize("family", ["forest", "boosted_leaves"])
def test_fits_are_repeatable_under_another_partitioning(spark, data_root, family):
    frame = training.training_frame(marts.feature_table(spark, f"{data_root}/sf0.001")).checkpoint()
    params = {"n_estimators": 15, "max_depth": 5, "num_leaves": 20, "learning_rate": 0.1}
    scores = []
    for rows in (frame, frame.repartition(5)):
        scored = training.fit(family, params, rows).transform(frame)
        scores.append({r[0]: tuple(r[1]) for r in scored.select(training.ID, "probability").collect()})
    assert scores[0] == scores[1]


def test_missing_model_is_a_clear_error(spark):
    import tempfile

    from passcast.modeling.registry import ModelNotFoundError, load_model
    empty = tempfile.mkdtemp(prefix="passcast-nomodel-")
    with pytest.raises(ModelNotFoundError, match=empty):
        load_model(spark, empty)
    with pytest.raises(ModelNotFoundError, match="version=missing"):
        load_model(spark, f"{empty}/version=missing")


def test_saved_model_predicts_the_same_after_reload(spark, data_root):
    import tempfile

    from passcast.modeling.registry import load_model, save_model
    frame = training.training_frame(marts.feature_table(spark, f"{data_root}/sf0.001"))
    model = training.fit("forest", {"n_estimators": 20, "max_depth": 4}, frame)
    root = tempfile.mkdtemp(prefix="passcast-model-")
    path = save_model(spark, model, root)
    again = load_model(spark, root)
    a = [r.prediction for r in model.transform(frame).collect()]
    b = [r.prediction for r in again.transform(frame).collect()]
    assert a == b and path.startswith(root)


def test_copy_numbers_for_a_hot_row(spark, monkeypatch):
    from passcast.operators import split
    monkeypatch.setattr(split, "COPY_CHUNK", 7)
    rows = [("hot", 1)] * 30 + [("cold", 2)] * 3 + [("one", 3)]
    out = split.number_copies(spark.createDataFrame(rows, "k string, v int")).collect()
    got = {}
    for r in out:
        got.setdefault(r.k, []).append(r._copy)
    assert sorted(got["hot"]) == list(range(30))
    assert sorted(got["cold"]) == [0, 1, 2] and got["one"] == [0]
