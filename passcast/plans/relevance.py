"""Feature statistics and relevance ranking over the feature table.

The ten numeric features are described, median-imputed (over rows with a
known label), standardised, and scored four ways against the pass label:
Pearson and Spearman correlation, nearest-neighbour mutual information and
random-forest impurity importance.  The four scores are min-max scaled on
their absolute values and averaged into one ranking.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast import storage
from passcast.modeling.forests import Forest
from passcast.operators import stats
from passcast.operators.mutual_info import mutual_information
from passcast.plans import audits, marts, report
from passcast.plans.staging import ENROLMENT_KEY
from passcast.plans.training import sized
from passcast.session import workspace
from passcast.sources.schemas import RAW_TABLES
from passcast.sources.tables import read_table

NUMERIC_FEATURES = ["num_of_prev_attempts", "studied_credits", "n_assessments_submitted",
                    "weighted_avg_score", "avg_score", "n_late_submissions",
                    "n_banked_assessments", "n_active_days", "total_clicks",
                    "n_distinct_materials_accessed"]
KEEP = ["student_presentation_id", "label_pass"]


def describe_features(mart: DataFrame) -> DataFrame:
    return stats.describe(mart, NUMERIC_FEATURES)


def impute_median(mart: DataFrame) -> DataFrame:
    """Analysis rows (known label) with each feature's NULLs set to its exact median."""
    return stats.impute_median(mart.where(F.col("label_pass").isNotNull()),
                               NUMERIC_FEATURES, KEEP)


def standardize_features(imputed: DataFrame) -> DataFrame:
    return stats.standardize(imputed, NUMERIC_FEATURES, KEEP)


def pearson_with_label(imputed: DataFrame) -> DataFrame:
    return stats.pearson_with(imputed, NUMERIC_FEATURES, "label_pass")


def spearman_with_label(imputed: DataFrame) -> DataFrame:
    return stats.spearman_with_binary(imputed, NUMERIC_FEATURES, "label_pass")


def mutual_info_with_label(standardized: DataFrame) -> DataFrame:
    return mutual_information(standardized, NUMERIC_FEATURES, "label_pass", k=3, seed=42)


def _assembled(df: DataFrame) -> DataFrame:
    vec = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="features")
    return vec.transform(df.withColumn("label", F.col("label_pass").cast("double")))


def logistic_baseline(standardized: DataFrame, c: float = 1.0) -> DataFrame:
    """L2 logistic regression (penalty 1/(2C) on the summed log-loss), in-sample accuracy.

    MLlib averages the loss, so the same objective is ``regParam = 1 / (n C)``
    with standardisation off (the features are already z-scores).
    """
    data = _assembled(standardized).select("features", "label")
    n = data.count()
    lr = LogisticRegression(maxIter=1000, regParam=1.0 / (n * c), elasticNetParam=0.0,
                            standardization=False, tol=1e-9)
    model = lr.fit(data)
    pred = model.transform(data)
    out = pred.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    return out


def forest_importance(imputed: DataFrame, trees: int = 300, depth: int = 6,
                      seed: int = 42) -> DataFrame:
    """Mean decrease in Gini impurity per feature, normalised to sum to 1."""
    rows = imputed.select(*NUMERIC_FEATURES, "label_pass").checkpoint()
    data = _assembled(sized(rows, rows.count()).checkpoint()).select("features", "label")
    imp = Forest(trees, depth, seed).fit(data).importances
    spark = imputed.sparkSession
    return spark.createDataFrame([(f, float(v)) for f, v in zip(NUMERIC_FEATURES, imp)],
                                 "feature string, importance double")


def combined_ranking(pearson: DataFrame, spearman: DataFrame, mutual: DataFrame,
                     forest: DataFrame) -> DataFrame:
    """Mean of the four min-max scaled |scores|; rank 1 is the most relevant."""
    t = (pearson.join(spearman, "feature", "full").join(mutual, "feature", "full")
         .join(forest.withColumnRenamed("importance", "forest_importance"), "feature", "full"))
    for s in ["pearson", "spearman", "mutual_info", "forest_importance"]:
        t = stats.normalize_abs(t, s, f"_n_{s}")
    norms = [F.col(f"_n_{s}") for s in ["pearson", "spearman", "mutual_info", "forest_importance"]]
    t = t.withColumn("combined_score", sum(norms) / 4.0)
    return stats.rank_features(t, "combined_score").select(
        "feature", "pearson", "spearman", "mutual_info", "forest_importance", "combined_score",
        "rank")


def feature_quantiles_approx(mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p25, median and p75 of the ten features (values that occur)."""
    return stats.approx_quantiles(mart, NUMERIC_FEATURES, [0.25, 0.5, 0.75],
                                  ["p25", "median", "p75"], accuracy)


def run_describe_features(spark, base_dir):
    """Descriptive statistics of the ten numeric features."""
    return describe_features(marts.stored_feature_table(spark, base_dir))


def run_impute_median(spark, base_dir):
    """Median-imputed analysis rows."""
    return impute_median(marts.stored_feature_table(spark, base_dir))


def run_standardize_features(spark, base_dir):
    """Z-scores of the median-imputed features."""
    return standardize_features(impute_median(marts.stored_feature_table(spark, base_dir)))


def run_pearson_with_label(spark, base_dir):
    """Pearson correlation of each imputed feature with the label."""
    return pearson_with_label(impute_median(marts.stored_feature_table(spark, base_dir)))


def run_spearman_with_label(spark, base_dir):
    """Spearman rank correlation of each imputed feature with the label."""
    return spearman_with_label(impute_median(marts.stored_feature_table(spark, base_dir)))


def _imputed(spark, base_dir) -> DataFrame:
    """Imputed analysis rows from the stored feature table, cut from its lineage."""
    return impute_median(marts.stored_feature_table(spark, base_dir)).checkpoint()


def run_mutual_information(spark, base_dir):
    """Mutual information of each standardised feature with the label."""
    return mutual_info_with_label(standardize_features(_imputed(spark, base_dir)))


def run_logistic_baseline(spark, base_dir):
    """Baseline logistic regression on z-scores, in-sample accuracy."""
    return logistic_baseline(standardize_features(_imputed(spark, base_dir)))


def run_forest_importance(spark, base_dir):
    """Impurity importances of a 300-tree, depth-6 forest."""
    return forest_importance(_imputed(spark, base_dir))


def ranking_from(imputed: DataFrame) -> DataFrame:
    z = standardize_features(imputed)
    return combined_ranking(pearson_with_label(imputed), spearman_with_label(imputed),
                            mutual_info_with_label(z), forest_importance(imputed))


def run_combined_ranking(spark, base_dir):
    """The ten features ranked by their mean normalised relevance."""
    return ranking_from(_imputed(spark, base_dir))


def run_feature_quantiles_approx(spark, base_dir):
    """Approximate quartiles of the ten features."""
    return feature_quantiles_approx(marts.feature_table(spark, base_dir))


def analysis_report(spark: SparkSession, base_dir: str, out_root: str) -> DataFrame:
    """Audit, rebuild, reconcile, describe and rank; every step's result is written.

    Returns the combined ranking.  Each step is a small table stored under
    ``out_root/<step>`` in one versioned run folder.
    """
    raw = {n: read_table(spark, base_dir, n) for n in RAW_TABLES}
    mart = marts.stored_feature_table(spark, base_dir)
    steps = {
        "table_shapes": audits.table_shapes(raw),
        "sentinel_audit": audits.sentinel_audit(raw),
        "duplicate_rows": audits.duplicate_rows(raw),
        "orphan_rows": audits.orphan_rows(raw["student_assessment"], raw["assessments"]),
        "null_profile": audits.null_profile(raw),
    }
    run = f"{out_root}/run={storage.new_version_id()}"
    for name, df in steps.items():
        df.coalesce(1).write.parquet(f"{run}/{name}")
    rebuild = report.build_report_features(spark, base_dir)
    rebuild.write.parquet(f"{run}/report_features")
    rebuild = spark.read.parquet(f"{run}/report_features")
    report.reconcile(rebuild, mart, ENROLMENT_KEY, report.RECONCILED).coalesce(1).write.parquet(
        f"{run}/reconcile_builds")
    describe_features(mart).coalesce(1).write.parquet(f"{run}/describe_features")
    imputed = impute_median(mart).checkpoint()
    ranking_from(imputed).coalesce(1).write.parquet(f"{run}/combined_ranking")
    return spark.read.parquet(f"{run}/combined_ranking")


def run_analysis_report(spark, base_dir):
    """The data audit and feature-relevance report; returns the combined ranking."""
    return analysis_report(spark, base_dir, workspace(spark, base_dir, "analysis_report"))


# Reference SQL (DuckDB).  DuckDB's skewness and kurtosis are bias-corrected;
# the population forms are rebuilt from them.

def _describe_sql(f: str) -> str:
    x = f"CAST({f} AS DOUBLE)"
    n = f"count({x})"
    return (f"SELECT '{f}' AS feature, avg({x}) AS mean, median({x}) AS median, "
            f"stddev_samp({x}) AS std, min({x}) AS min, max({x}) AS max, "
            f"CASE WHEN stddev_pop({x}) > 0 THEN "
            f"avg(power({x} - m_{f}, 3)) / power(stddev_pop({x}), 3) END AS skewness, "
            f"CASE WHEN stddev_pop({x}) > 0 THEN "
            f"avg(power({x} - m_{f}, 4)) / power(stddev_pop({x}), 4) - 3 END AS kurtosis "
            f"FROM student_success_features, "
            f"(SELECT avg(CAST({f} AS DOUBLE)) AS m_{f} FROM student_success_features)")


DESCRIBE_FEATURES_SQL = marts.with_mart("\nUNION ALL\n".join(_describe_sql(f) for f in NUMERIC_FEATURES))

_IMPUTED_CTE = (", analysis AS (SELECT * FROM student_success_features WHERE label_pass IS NOT NULL),\n"
                "med AS (SELECT " + ", ".join(f"median(CAST({f} AS DOUBLE)) AS m_{f}"
                                              for f in NUMERIC_FEATURES) + " FROM analysis),\n"
                "imputed AS (SELECT student_presentation_id, label_pass, "
                + ", ".join(f"coalesce(CAST({f} AS DOUBLE), m_{f}) AS {f}" for f in NUMERIC_FEATURES)
                + " FROM analysis, med)\n")

IMPUTE_MEDIAN_SQL = marts.with_mart(_IMPUTED_CTE + "SELECT * FROM imputed")

STANDARDIZE_FEATURES_SQL = marts.with_mart(
    _IMPUTED_CTE + ", mom AS (SELECT "
    + ", ".join(f"avg({f}) AS mu_{f}, stddev_pop({f}) AS sd_{f}" for f in NUMERIC_FEATURES)
    + " FROM imputed)\nSELECT student_presentation_id, label_pass, "
    + ", ".join(f"CASE WHEN sd_{f} = 0 THEN 0.0 ELSE ({f} - mu_{f}) / sd_{f} END AS {f}"
                for f in NUMERIC_FEATURES) + " FROM imputed, mom")

PEARSON_WITH_LABEL_SQL = marts.with_mart(_IMPUTED_CTE + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, CASE WHEN stddev_pop({f}) > 0 AND stddev_pop(label_pass) > 0 "
    f"THEN covar_pop({f}, label_pass) / (stddev_pop({f}) * stddev_pop(label_pass)) END AS pearson "
    f"FROM imputed" for f in NUMERIC_FEATURES))

SPEARMAN_WITH_LABEL_SQL = marts.with_mart(_IMPUTED_CTE + ", ranks AS (SELECT "
    + ", ".join(f"rank() OVER (ORDER BY {f}) + (count(*) OVER (PARTITION BY {f}) - 1) / 2.0 AS r_{f}"
                for f in NUMERIC_FEATURES)
    + ", rank() OVER (ORDER BY label_pass) + (count(*) OVER (PARTITION BY label_pass) - 1) / 2.0 AS r_y"
    + " FROM imputed)\n" + "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, CASE WHEN stddev_pop(r_{f}) > 0 AND stddev_pop(r_y) > 0 "
        f"THEN covar_pop(r_{f}, r_y) / (stddev_pop(r_{f}) * stddev_pop(r_y)) END AS spearman FROM ranks"
        for f in NUMERIC_FEATURES))
