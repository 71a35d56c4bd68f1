"""Training the pass/fail classifier.

Labelled feature rows are split 80/20 with exact class shares; a seeded
search draws 20 candidates over four model families and scores each by
three-fold stratified cross-validation (imputation refitted inside every
fold); the best candidate is refitted on the training split, evaluated on
the held-out split, logged, and saved as a versioned pipeline model.

Search trials are independent Spark jobs, so they are submitted from a small
thread pool and share the cluster; each fit is itself distributed.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast import storage
from passcast.modeling import candidates
from passcast.modeling.candidates import MODEL_FEATURES, SEED
from passcast.modeling.registry import load_model, save_model
from passcast.operators import metrics
from passcast.operators.split import stratified_folds, stratified_split
from passcast.plans import marts
from passcast.session import workspace
from passcast.sources.tables import inputs_digest

LABEL = "label"
ID = "student_presentation_id"
FRAME_COLUMNS = [ID, *MODEL_FEATURES, LABEL]

TRIALS_SCHEMA = "trial int, model_type string, params string, cv_accuracy double"
LOG_SCHEMA = ("run_id string, parent_run_id string, kind string, params map<string,string>, "
              "metrics map<string,double>, tags map<string,string>, logged_at timestamp")


def training_frame(mart: DataFrame) -> DataFrame:
    """Labelled rows: the six model features and the label, as doubles."""
    return mart.where(F.col("label_pass").isNotNull()).select(
        ID, *[F.col(f).cast("double").alias(f) for f in MODEL_FEATURES],
        F.col("label_pass").cast("double").alias(LABEL))


def split_frame(frame: DataFrame, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """The training frame with ``split`` = 'train' / 'test', exactly stratified."""
    return stratified_split(frame, LABEL, test_fraction, seed)


def impute_mean(split: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """NULL features replaced by their mean over 'train' rows, on both splits."""
    means = split.where(F.col("split") == "train").agg(
        *[F.avg(f).alias(f"_mu{i}") for i, f in enumerate(features)])
    return split.crossJoin(F.broadcast(means)).select(
        ID, "split", LABEL,
        *[F.coalesce(F.col(f), F.col(f"_mu{i}")).alias(f) for i, f in enumerate(features)])


def fit(family: str, params: dict, rows: DataFrame, n_rows: int | None = None) -> PipelineModel:
    """A fitted candidate; ``n_rows`` is given for rows that are placed by ``sized`` already."""
    if n_rows is None:
        n_rows = rows.count()
        rows = sized(rows, n_rows).checkpoint()
    return candidates.pipeline(family, params, n_rows).fit(rows)


def accuracy_of(model: PipelineModel, rows: DataFrame) -> float:
    pred = model.transform(rows)
    return pred.agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))).first()[0]


ROWS_PER_PARTITION = 100_000


def sized(df: DataFrame, n_rows: int) -> DataFrame:
    """One partition per ``ROWS_PER_PARTITION`` rows, in an order that only the rows decide.

    Model fitting runs many small jobs per iteration; on a small training set
    extra partitions only add scheduling, on a large one this keeps tasks
    to a bounded size.  Forests draw their samples by partition and place, so
    a fixed placement makes them repeatable.
    """
    return df.repartition(max(1, -(-n_rows // ROWS_PER_PARTITION)), *df.columns).sortWithinPartitions(*df.columns)


def add_folds(train_rows: DataFrame, k: int = 3, seed: int = SEED) -> DataFrame:
    """Training rows with a stratified ``fold`` column, materialised once."""
    folded = stratified_folds(train_rows.select(*FRAME_COLUMNS), LABEL, k, seed).checkpoint()
    return sized(folded, folded.count()).checkpoint()


def _fold_fit(folded: DataFrame, sizes: dict, family: str, params: dict, f: int) -> tuple:
    total = sum(sizes.values())
    n_train = total - sizes.get(f, 0)
    model = fit(family, params, folded.where(F.col("fold") != f), n_train)
    return (f, n_train, sizes.get(f, 0), accuracy_of(model, folded.where(F.col("fold") == f)))


def cross_validate(folded: DataFrame, family: str, params: dict, k: int = 3,
                   parallelism: int = 3) -> list[tuple]:
    """Per fold: (fold, n_train, n_test, accuracy) with imputation refitted on the other folds."""
    sizes = {r["fold"]: r["count"] for r in folded.groupBy("fold").count().collect()}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda f: _fold_fit(folded, sizes, family, params, f),
                             range(1, k + 1)))


def _cost(family: str, params: dict) -> float:
    """Rough relative fitting cost, to start the longest fits first."""
    if family == "logistic":
        return 1.0
    depth = params.get("max_depth") or max(1, int(params.get("num_leaves", 2)).bit_length() - 1)
    return params.get("n_estimators", 1) * depth / 10.0


def search_parallelism(spark: SparkSession) -> int:
    """Concurrent fits: one per available core, between 4 and 16."""
    return max(4, min(16, spark.sparkContext.defaultParallelism))


def model_search(folded: DataFrame, n_trials: int = 20, seed: int = SEED,
                 parallelism: int | None = None, k: int = 3) -> list[tuple]:
    """(trial, family, params_json, cv_accuracy) for each seeded draw.

    Every (trial, fold) fit is an independent task of one pool, longest first.
    All of them read the same rows many times, so these are cached by column.
    """
    if parallelism is None:
        parallelism = search_parallelism(folded.sparkSession)
    trials = candidates.draw_trials(n_trials, seed)
    folded.persist()
    sizes = {r["fold"]: r["count"] for r in folded.groupBy("fold").count().collect()}
    tasks = sorted(((t, fam, p, f) for t, fam, p in trials for f in range(1, k + 1)),
                   key=lambda x: -_cost(x[1], x[2]))
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            done = list(pool.map(lambda x: (x[0], _fold_fit(folded, sizes, x[1], x[2], x[3])), tasks))
    finally:
        folded.unpersist()
    acc: dict[int, list[float]] = {}
    for t, (_, _, _, a) in done:
        acc.setdefault(t, []).append(a)
    return sorted((t, fam, candidates.params_json(p), float(sum(acc[t]) / len(acc[t])))
                  for t, fam, p in trials)


def best_trial(trials: list[tuple]) -> tuple:
    """Highest cross-validated accuracy; ties go to the lowest trial number."""
    return sorted(trials, key=lambda r: (-r[3], r[0]))[0]


@dataclass
class TrainingRun:
    run_id: str
    run_dir: str
    model_path: str
    model: PipelineModel | None = None


def _log_records(spark: SparkSession, run_id: str, trials: list[tuple], best: tuple,
                 test_accuracy: float, report_rows: list) -> DataFrame:
    now = dt.datetime.now(dt.timezone.utc)
    records = []
    for t, family, params, cv in trials:
        records.append((f"{run_id}-trial-{t:02d}", run_id, "trial",
                        {k: str(v) for k, v in json.loads(params).items()},
                        {"cv_accuracy": float(cv)},
                        {"model_type": family, "trial": str(t)}, now))
    final_metrics = {"test_accuracy": float(test_accuracy), "cv_accuracy": float(best[3])}
    for r in report_rows:
        if r["row_label"] in ("0", "1"):
            for m in ("precision", "recall", "f1"):
                final_metrics[f"{m}_{r['row_label']}"] = float(r[m])
    records.append((run_id, None, "final",
                    {k: str(v) for k, v in json.loads(best[2]).items()}, final_metrics,
                    {"model_type": best[1], "trial": str(best[0])}, now))
    return spark.createDataFrame(records, LOG_SCHEMA)


def train_and_select(spark: SparkSession, mart: DataFrame, root: str, n_trials: int = 20,
                     seed: int = SEED, parallelism: int | None = None, inputs: str | None = None) -> TrainingRun:
    """The whole training job; every result is written under ``root``, with ``inputs`` as what it was made from."""
    run_id = f"run-{storage.new_version_id()}"
    run_dir = f"{root}/runs/{run_id}"
    frame = training_frame(mart).checkpoint()
    split = split_frame(frame, 0.2, seed)
    split.write.parquet(f"{run_dir}/split")
    split = spark.read.parquet(f"{run_dir}/split")
    train = split.where(F.col("split") == "train").select(*FRAME_COLUMNS)
    test = split.where(F.col("split") == "test").select(*FRAME_COLUMNS)

    trials = model_search(add_folds(train, 3, seed), n_trials, seed, parallelism)
    spark.createDataFrame(trials, TRIALS_SCHEMA).coalesce(1).write.parquet(f"{run_dir}/trials")

    best = best_trial(trials)
    model = fit(best[1], json.loads(best[2]), train)
    model_path = save_model(spark, model, f"{root}/models/pass_classifier")
    scored = model.transform(test).select(F.col(LABEL).cast("int").alias("label"),
                                          F.col("prediction").cast("int").alias("prediction"))
    report = metrics.classification_report(scored, "label", "prediction")
    report.coalesce(1).write.parquet(f"{run_dir}/test_report")
    report_rows = spark.read.parquet(f"{run_dir}/test_report").collect()
    test_accuracy = next(r["f1"] for r in report_rows if r["row_label"] == "accuracy")
    spark.createDataFrame(
        [(best[0], best[1], best[2], best[3], float(test_accuracy), model_path)],
        "trial int, model_type string, params string, cv_accuracy double, "
        "test_accuracy double, model_path string").coalesce(1).write.parquet(f"{run_dir}/refit")

    _log_records(spark, run_id, trials, best, test_accuracy, report_rows).coalesce(1) \
        .write.mode("append").parquet(f"{root}/experiment_log")
    storage.publish(spark, f"{root}/runs", run_dir, inputs)
    return TrainingRun(run_id, run_dir, model_path, model)


def training_root(spark: SparkSession, base_dir: str) -> str:
    return workspace(spark, base_dir, "training")


def train_on_tables(spark: SparkSession, base_dir: str) -> TrainingRun:
    """Train on the current tables and note which files they were."""
    inputs = inputs_digest(spark, base_dir, marts.MART_SOURCES)
    return train_and_select(spark, marts.stored_feature_table(spark, base_dir), training_root(spark, base_dir), inputs=inputs)


def latest_run(spark: SparkSession, base_dir: str) -> TrainingRun:
    """The latest published run; trains one if there is none or the files of a table have changed.

    Files are compared by name, size and time, so scoring reads no raw table.
    """
    inputs = inputs_digest(spark, base_dir, marts.MART_SOURCES)
    run_dir = storage.current_version(spark, f"{training_root(spark, base_dir)}/runs", inputs)
    if run_dir is None:
        return train_on_tables(spark, base_dir)
    model_path = spark.read.parquet(f"{run_dir}/refit").first()["model_path"]
    return TrainingRun(run_dir.rstrip("/").split("/")[-1], run_dir, model_path)


def run_model(spark: SparkSession, run: TrainingRun) -> PipelineModel:
    return run.model if run.model is not None else load_model(spark, run.model_path)


# Queries.

def run_training_frame(spark, base_dir):
    """Labelled rows with the six model features."""
    return training_frame(marts.feature_table(spark, base_dir))


def run_stratified_split(spark, base_dir):
    """Seeded, exactly stratified 80/20 split."""
    return split_frame(training_frame(marts.stored_feature_table(spark, base_dir))).select(
        ID, LABEL, "split")


def run_impute_mean(spark, base_dir):
    """Features filled with means learned on the training split."""
    return impute_mean(_split_rows(spark, base_dir))


def _split_rows(spark, base_dir) -> DataFrame:
    mart = marts.stored_feature_table(spark, base_dir)
    return split_frame(training_frame(mart)).checkpoint()


def run_train_logistic(spark, base_dir, c: float = 1.0):
    """Logistic-regression coefficients on all labelled rows, mean-imputed, unscaled."""
    frame = training_frame(marts.stored_feature_table(spark, base_dir))
    means = frame.agg(*[F.avg(f).alias(f) for f in MODEL_FEATURES])
    filled = frame.crossJoin(F.broadcast(means.select(
        *[F.col(f).alias(f"_mu_{f}") for f in MODEL_FEATURES]))).select(
        *[F.coalesce(F.col(f), F.col(f"_mu_{f}")).alias(f) for f in MODEL_FEATURES], LABEL)
    model = fit("logistic", {"C": c}, filled)
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [
        (f, float(v)) for f, v in zip(MODEL_FEATURES, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _train_accuracy(spark, base_dir, family: str, params: dict) -> DataFrame:
    train = _split_rows(spark, base_dir).where(F.col("split") == "train").select(*FRAME_COLUMNS)
    filled = impute_mean(train.withColumn("split", F.lit("train"))).select(*FRAME_COLUMNS)
    n = filled.count()
    acc = accuracy_of(fit(family, params, filled), filled)
    return spark.createDataFrame([(n, float(acc))], "n_rows bigint, accuracy double")


def run_train_forest(spark, base_dir):
    """Random-forest candidate, training accuracy."""
    return _train_accuracy(spark, base_dir, "forest", candidates.DEFAULTS["forest"])


def run_train_boosted_depth(spark, base_dir):
    """Depth-limited boosted-trees candidate, training accuracy."""
    return _train_accuracy(spark, base_dir, "boosted_depth", candidates.DEFAULTS["boosted_depth"])


def run_train_boosted_leaves(spark, base_dir):
    """Leaf-limited boosted-trees candidate, training accuracy."""
    return _train_accuracy(spark, base_dir, "boosted_leaves", candidates.DEFAULTS["boosted_leaves"])


def run_cross_validate(spark, base_dir, family: str = "logistic", params: dict | None = None):
    """Three-fold stratified cross-validation of one candidate."""
    train = _split_rows(spark, base_dir).where(F.col("split") == "train").select(*FRAME_COLUMNS)
    rows = cross_validate(add_folds(train), family, params or candidates.DEFAULTS[family])
    return spark.createDataFrame(rows, "fold int, n_train bigint, n_test bigint, accuracy double")


def run_model_search(spark, base_dir):
    """The seeded 20-trial search of the latest training run."""
    return spark.read.parquet(f"{latest_run(spark, base_dir).run_dir}/trials")


def run_refit_best(spark, base_dir):
    """The best trial refitted on the training split, with its held-out accuracy."""
    return spark.read.parquet(f"{latest_run(spark, base_dir).run_dir}/refit").drop("model_path")


def run_experiment_log(spark, base_dir):
    """The experiment records of the latest training run."""
    run = latest_run(spark, base_dir)
    log = spark.read.parquet(f"{training_root(spark, base_dir)}/experiment_log")
    return log.where((F.col("run_id") == run.run_id) | (F.col("parent_run_id") == run.run_id)) \
        .drop("logged_at")


def run_model_roundtrip(spark, base_dir):
    """Save the trained model as a new version, reload it, compare predictions row by row."""
    run = latest_run(spark, base_dir)
    model = run_model(spark, run)
    path = save_model(spark, model, f"{training_root(spark, base_dir)}/models/pass_classifier")
    reloaded = load_model(spark, path)
    frame = training_frame(marts.stored_feature_table(spark, base_dir))
    before = model.transform(frame).select(*FRAME_COLUMNS, F.col("prediction").cast("int")
                                           .alias("prediction_before"))
    after = reloaded.transform(before).select(
        ID, "prediction_before", F.col("prediction").cast("int").alias("prediction_after"))
    return after


def run_train_and_select_model(spark, base_dir):
    """Run the training job; returns the held-out classification report per class."""
    run = train_on_tables(spark, base_dir)
    report = spark.read.parquet(f"{run.run_dir}/test_report")
    return report.where(F.col("row_label").isin("0", "1")).select(
        F.col("row_label").cast("int").alias("label"), "precision", "recall", "f1", "support")


# Reference SQL (DuckDB) for the training rows.
TRAINING_FRAME_SQL = marts.with_mart(
    "SELECT student_presentation_id, "
    + ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in MODEL_FEATURES)
    + ", CAST(label_pass AS DOUBLE) AS label FROM student_success_features WHERE label_pass IS NOT NULL")
