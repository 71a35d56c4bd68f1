"""Candidate classifier families and the seeded parameter search space.

Every candidate is a Spark ML ``Pipeline``: mean imputation learned on the rows
it is fitted on, feature assembly, then the classifier.  Saving the pipeline
model therefore saves the imputation with it.

* ``logistic``: L2 logistic regression with penalty ||w||^2 / (2C) on the
  *summed* log-loss and an unpenalised intercept, on unscaled features.
  MLlib averages the loss, so ``regParam = 1 / (n C)`` with standardisation
  off gives the same objective.
* ``forest``: random forest, square-root feature sampling per split.
* ``boosted_depth``: gradient-boosted trees limited by depth.
* ``boosted_leaves``: gradient-boosted trees limited by leaves.

Boosted trees are fitted by ``passcast.modeling.boosting``, forests by
``passcast.modeling.forests``, logistic regressions by MLlib.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler

from passcast.modeling.boosting import BoostedTrees
from passcast.modeling.forests import Forest

MODEL_FEATURES = ["n_assessments_submitted", "n_active_days", "total_clicks",
                  "weighted_avg_score", "avg_score", "n_late_submissions"]
ROW_KEY = "student_presentation_id"
FAMILIES = ["logistic", "forest", "boosted_depth", "boosted_leaves"]
SEED = 42

# Parameter ranges of the search.
C_RANGE = (0.001, 10.0)
TREES_RANGE = (50, 300)
FOREST_DEPTH_RANGE = (3, 15)
BOOSTED_DEPTH_RANGE = (3, 10)
LEAVES_RANGE = (20, 150)
RATE_RANGE = (0.001, 0.3)

DEFAULTS = {
    "logistic": {"C": 1.0},
    "forest": {"n_estimators": 100, "max_depth": 10},
    "boosted_depth": {"n_estimators": 100, "max_depth": 6, "learning_rate": 0.1},
    "boosted_leaves": {"n_estimators": 100, "num_leaves": 31, "learning_rate": 0.1},
}


def classifier(family: str, params: dict, n_rows: int, seed: int = SEED, label: str = "label"):
    """The estimator of one family; ``n_rows`` is the fitting size (logistic only)."""
    if family == "logistic":
        return LogisticRegression(maxIter=1000, regParam=1.0 / (n_rows * float(params["C"])),
                                  elasticNetParam=0.0, standardization=False, tol=1e-10, labelCol=label)
    if family == "forest":
        return Forest(int(params["n_estimators"]), int(params["max_depth"]), seed, label)
    if family == "boosted_depth":
        depth = int(params["max_depth"])
        return BoostedTrees(int(params["n_estimators"]), float(params["learning_rate"]),
                            depth, 2 ** depth, ROW_KEY, label)
    if family == "boosted_leaves":
        leaves = int(params["num_leaves"])
        return BoostedTrees(int(params["n_estimators"]), float(params["learning_rate"]),
                            leaves - 1, leaves, ROW_KEY, label)
    raise ValueError(f"unknown model family: {family}")


def pipeline(family: str, params: dict, n_rows: int, features=MODEL_FEATURES,
             label: str = "label", seed: int = SEED) -> Pipeline:
    imputed = [f"{f}__imputed" for f in features]
    return Pipeline(stages=[
        Imputer(strategy="mean", inputCols=list(features), outputCols=imputed),
        VectorAssembler(inputCols=imputed, outputCol="features"),
        classifier(family, params, n_rows, seed, label),
    ])


def _log_uniform(rng: random.Random, lo: float, hi: float) -> float:
    return math.exp(rng.uniform(math.log(lo), math.log(hi)))


def draw_trials(n_trials: int = 20, seed: int = SEED) -> list[tuple[int, str, dict]]:
    """Seeded draws of (trial, family, params); the same seed gives the same trials."""
    rng = random.Random(seed)
    trials = []
    for t in range(n_trials):
        family = rng.choice(FAMILIES)
        if family == "logistic":
            params = {"C": _log_uniform(rng, *C_RANGE)}
        elif family == "forest":
            params = {"n_estimators": rng.randint(*TREES_RANGE),
                      "max_depth": rng.randint(*FOREST_DEPTH_RANGE)}
        elif family == "boosted_depth":
            params = {"n_estimators": rng.randint(*TREES_RANGE),
                      "max_depth": rng.randint(*BOOSTED_DEPTH_RANGE),
                      "learning_rate": _log_uniform(rng, *RATE_RANGE)}
        else:
            params = {"n_estimators": rng.randint(*TREES_RANGE),
                      "num_leaves": rng.randint(*LEAVES_RANGE),
                      "learning_rate": _log_uniform(rng, *RATE_RANGE)}
        trials.append((t, family, params))
    return trials


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)
