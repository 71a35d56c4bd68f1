"""Marts: the course dimension and the student success feature table.

The feature table has one row per cleaned enrolment row.  The course
dimension joins on the course run; registration and both rollups join on the
enrolment's text key.  The rollups are already one row per enrolment, so the
left joins cannot fan out except where the sources repeat a key (which the
data checks report).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast import storage
from passcast.functions import pass_label, surrogate_key, zero_if_null
from passcast.operators.stats import median_row
from passcast.plans import intermediate, staging
from passcast.session import workspace
from passcast.sources.tables import inputs_digest, read_table

FEATURE_COLUMNS = [
    "student_presentation_id", "code_module", "code_presentation", "id_student", "gender",
    "region", "highest_education", "imd_band", "age_band", "disability",
    "num_of_prev_attempts", "studied_credits", "course_length_days", "date_registration",
    "registered_before_course_start", "is_unregistered", "n_assessments_submitted",
    "weighted_avg_score", "avg_score", "n_late_submissions", "n_banked_assessments",
    "n_active_days", "total_clicks", "n_distinct_materials_accessed", "final_result",
    "label_pass",
]

# Counts that mean "none" when an enrolment has no submissions or clicks.
ZERO_FILLED = ["n_assessments_submitted", "n_late_submissions", "n_banked_assessments",
               "n_active_days", "total_clicks", "n_distinct_materials_accessed"]

MART_SOURCES = ["courses", "assessments", "student_info", "student_registration",
                "student_assessment", "student_vle"]


def dim_courses(stg_courses: DataFrame) -> DataFrame:
    return stg_courses.select(
        "code_module", "code_presentation",
        surrogate_key("code_module", "code_presentation").alias("course_presentation_id"),
        "course_length_days")


def student_success_features(stg_info: DataFrame, dim: DataFrame, registration: DataFrame,
                             assessments: DataFrame, engagement: DataFrame) -> DataFrame:
    """The modelling table: enrolment, course, registration, assessment, engagement, label."""
    i, c = stg_info.alias("i"), dim.alias("c")
    r, a, e = registration.alias("r"), assessments.alias("a"), engagement.alias("e")
    key = F.col("i.student_presentation_id")
    joined = (i.join(c, (F.col("i.code_module") == F.col("c.code_module"))
                     & (F.col("i.code_presentation") == F.col("c.code_presentation")), "left")
              .join(r, key == F.col("r.student_presentation_id"), "left")
              .join(a, key == F.col("a.student_presentation_id"), "left")
              .join(e, key == F.col("e.student_presentation_id"), "left"))
    return joined.select(
        key.alias("student_presentation_id"),
        *[F.col(f"i.{c}") for c in ["code_module", "code_presentation", "id_student", "gender",
                                     "region", "highest_education", "imd_band", "age_band",
                                     "disability", "num_of_prev_attempts", "studied_credits"]],
        F.col("c.course_length_days"),
        F.col("r.date_registration"), F.col("r.registered_before_course_start"),
        F.col("r.is_unregistered"),
        zero_if_null(F.col("a.n_assessments_submitted")).alias("n_assessments_submitted"),
        F.col("a.weighted_avg_score"), F.col("a.avg_score"),
        zero_if_null(F.col("a.n_late_submissions")).alias("n_late_submissions"),
        zero_if_null(F.col("a.n_banked_assessments")).alias("n_banked_assessments"),
        zero_if_null(F.col("e.n_active_days")).alias("n_active_days"),
        zero_if_null(F.col("e.total_clicks")).alias("total_clicks"),
        zero_if_null(F.col("e.n_distinct_materials_accessed"))
        .alias("n_distinct_materials_accessed"),
        F.col("i.final_result"),
        pass_label(F.col("i.final_result")).alias("label_pass"))


def build_marts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every staging, intermediate and mart model from the raw tables, lazily."""
    m: dict[str, DataFrame] = {}
    for model, (source, fn) in staging.STAGING.items():
        if source in tables:
            m[model] = fn(tables[source])
    m["int_student_registration_clean"] = intermediate.registration_clean(
        m["stg_student_registration"])
    m["int_student_assessment_joined"] = intermediate.assessment_joined(
        m["stg_student_assessment"], m["stg_assessments"])
    m["int_student_assessment_agg"] = intermediate.assessment_rollup(
        m["int_student_assessment_joined"])
    m["int_student_vle_agg"] = intermediate.engagement_rollup(m["stg_student_vle"])
    m["dim_courses"] = dim_courses(m["stg_courses"])
    m["student_success_features"] = student_success_features(
        m["stg_student_info"], m["dim_courses"], m["int_student_registration_clean"],
        m["int_student_assessment_agg"], m["int_student_vle_agg"])
    return m


MARTS = ("dim_courses", "student_success_features")
ROLLUPS = ("int_student_assessment_agg", "int_student_vle_agg")


def _write_all(spark: SparkSession, models: dict[str, DataFrame], names, folder: str) -> dict[str, str]:
    """Write models as new versions and read them back; they are submitted together to share the cluster."""
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        paths = dict(zip(names, pool.map(
            lambda n: storage.write_version(models[n], f"{folder}/{n}"), names)))
    models.update({n: spark.read.parquet(p) for n, p in paths.items()})
    return paths


def stored_models(spark: SparkSession, raw: dict[str, DataFrame],
                  root: str) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Every model, with rollups and marts written (not yet published), and the written paths.

    The rollups feed the feature table and several checks, so storing them
    first means that each fact table is aggregated once.
    """
    models = build_marts(raw)
    paths = _write_all(spark, models, ROLLUPS, f"{root}/intermediate")
    models["student_success_features"] = student_success_features(
        models["stg_student_info"], models["dim_courses"], models["int_student_registration_clean"],
        models["int_student_assessment_agg"], models["int_student_vle_agg"])
    return models, paths | _write_all(spark, models, MARTS, f"{root}/marts")


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table built lazily from the raw tables of ``base_dir``."""
    tables = {n: read_table(spark, base_dir, n) for n in MART_SOURCES}
    return build_marts(tables)["student_success_features"]


def stored_feature_table(spark: SparkSession, base_dir: str, rebuild: bool = False) -> DataFrame:
    """The feature table of the current raw tables, from storage.

    It is built and written when there is none yet, when a raw table's files have
    changed since, or on ``rebuild``.  So the clickstream is aggregated once for
    all jobs over the same tables, and repeated jobs store nothing new.
    """
    root = workspace(spark, base_dir, "marts/student_success_features")
    inputs = inputs_digest(spark, base_dir, MART_SOURCES)
    path = None if rebuild else storage.current_version(spark, root, inputs)
    if path is None:
        path = storage.write_and_publish(spark, feature_table(spark, base_dir), root, inputs=inputs)
    return spark.read.parquet(path)


def run_dim_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the course dimension."""
    dim = dim_courses(staging.staged(spark, base_dir, "stg_courses"))
    root = workspace(spark, base_dir, "marts/dim_courses")
    return spark.read.parquet(storage.write_and_publish(spark, dim, root))


def run_student_success_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the student success feature table."""
    return stored_feature_table(spark, base_dir, rebuild=True)


# Columns the documents add next to the feature table (kept out of it so the
# table keeps its 26 columns).

def completer_label(mart: DataFrame) -> DataFrame:
    """Pass label for completers only: withdrawn enrolments become unknown."""
    return mart.select(
        "student_presentation_id", "final_result", "label_pass",
        F.when(F.col("final_result") == "Withdrawn", F.lit(None).cast("int"))
        .otherwise(F.col("label_pass")).alias("label_pass_excl_withdrawn"))


def has_scored_assessment(mart: DataFrame) -> DataFrame:
    return mart.select(
        "student_presentation_id", "avg_score", "weighted_avg_score",
        F.col("avg_score").isNotNull().cast("int").alias("has_scored_assessment"))


def impute_weighted_score(mart: DataFrame) -> DataFrame:
    """Weighted score filled by the exact median, or by the plain average then the median.

    The one-row median is joined to every row (a single-row side is always broadcast).
    """
    med = median_row(mart, ["weighted_avg_score"]).withColumnRenamed("_m0", "_m")
    w, a = F.col("weighted_avg_score"), F.col("avg_score")
    return mart.crossJoin(F.broadcast(med)).select(
        "student_presentation_id", "weighted_avg_score", "avg_score",
        F.coalesce(w, F.col("_m")).alias("weighted_score_median"),
        F.coalesce(w, a, F.col("_m")).alias("weighted_score_fallback"),
        a.isNotNull().cast("int").alias("has_scored_assessment"))


def course_run_outcomes(mart: DataFrame) -> DataFrame:
    """Per course run: enrolments, outcome counts, pass rate and mean engagement.

    One grouped aggregate (partial, then final) over the feature table; a
    course run holding a large share of enrolments is pre-aggregated in
    every task before the shuffle.
    """
    lab = F.col("label_pass")
    return mart.groupBy("code_module", "code_presentation").agg(
        F.count(F.lit(1)).alias("n_enrolments"),
        F.count_if(lab == 1).alias("n_pass"),
        F.count_if((lab == 0) & (F.col("final_result") != "Withdrawn")).alias("n_fail"),
        F.count_if((lab == 0) & (F.col("final_result") == "Withdrawn")).alias("n_withdrawn"),
        F.count_if(lab.isNull()).alias("n_unknown_outcome"),
        F.avg(lab.cast("double")).alias("pass_rate"),
        F.avg(F.col("total_clicks").cast("double")).alias("mean_total_clicks"),
        F.avg(F.col("n_active_days").cast("double")).alias("mean_active_days"),
        F.avg("avg_score").alias("mean_avg_score"))


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """First ``n`` rows by ``order_by`` ascending, NULLs last (a top-k, not a sort)."""
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)


def distinct_labels(mart: DataFrame, col: str = "label_pass") -> DataFrame:
    return mart.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))


def run_completer_label(spark, base_dir):
    """Completer-only pass label next to the pass label."""
    return completer_label(feature_table(spark, base_dir))


def run_has_scored_assessment(spark, base_dir):
    """Indicator of at least one scored assessment."""
    return has_scored_assessment(feature_table(spark, base_dir))


def run_impute_weighted_score(spark, base_dir):
    """Weighted score filled two documented ways, never with 0."""
    return impute_weighted_score(stored_feature_table(spark, base_dir))


def run_course_run_outcomes(spark, base_dir):
    """Outcome and engagement summary per course run."""
    return course_run_outcomes(feature_table(spark, base_dir))


def run_mart_preview(spark, base_dir):
    """First five feature rows in key order."""
    return preview(feature_table(spark, base_dir), "student_presentation_id", 5)


def run_distinct_labels(spark, base_dir):
    """Distinct label values with their row counts."""
    return distinct_labels(feature_table(spark, base_dir))


# Reference SQL (DuckDB).

DIM_COURSES_SQL = """
SELECT code_module, code_presentation, code_module || '-' || code_presentation AS course_presentation_id,
       course_length_days
FROM stg_courses"""

STUDENT_SUCCESS_FEATURES_SQL = """
SELECT i.student_presentation_id, i.code_module, i.code_presentation, i.id_student, i.gender, i.region,
       i.highest_education, i.imd_band, i.age_band, i.disability, i.num_of_prev_attempts, i.studied_credits,
       c.course_length_days, r.date_registration, r.registered_before_course_start, r.is_unregistered,
       coalesce(a.n_assessments_submitted, 0) AS n_assessments_submitted,
       a.weighted_avg_score, a.avg_score,
       coalesce(a.n_late_submissions, 0) AS n_late_submissions,
       coalesce(a.n_banked_assessments, 0) AS n_banked_assessments,
       coalesce(e.n_active_days, 0) AS n_active_days,
       coalesce(e.total_clicks, 0) AS total_clicks,
       coalesce(e.n_distinct_materials_accessed, 0) AS n_distinct_materials_accessed,
       i.final_result,
       CASE WHEN i.final_result IN ('Pass', 'Distinction') THEN 1
            WHEN i.final_result IN ('Fail', 'Withdrawn') THEN 0 END AS label_pass
FROM stg_student_info i
LEFT JOIN dim_courses c ON i.code_module = c.code_module AND i.code_presentation = c.code_presentation
LEFT JOIN int_student_registration_clean r ON i.student_presentation_id = r.student_presentation_id
LEFT JOIN int_student_assessment_agg a ON i.student_presentation_id = a.student_presentation_id
LEFT JOIN int_student_vle_agg e ON i.student_presentation_id = e.student_presentation_id"""

_MART_MODELS = ("stg_student_info", "stg_courses", "int_student_registration_clean",
                "int_student_assessment_agg", "int_student_vle_agg")


def with_mart(select_sql: str) -> str:
    """Reference SQL over ``student_success_features`` built from the raw tables."""
    return (f"WITH {intermediate.model_ctes(*_MART_MODELS)},\n"
            f"dim_courses AS ({DIM_COURSES_SQL}),\n"
            f"student_success_features AS ({STUDENT_SUCCESS_FEATURES_SQL})\n{select_sql}")


DIM_COURSES_QUERY_SQL = f"WITH {staging.staging_ctes('stg_courses')}\n{DIM_COURSES_SQL}"
STUDENT_SUCCESS_FEATURES_QUERY_SQL = with_mart("SELECT * FROM student_success_features")
COMPLETER_LABEL_SQL = with_mart("""
SELECT student_presentation_id, final_result, label_pass,
       CASE WHEN final_result = 'Withdrawn' THEN NULL ELSE label_pass END AS label_pass_excl_withdrawn
FROM student_success_features""")
HAS_SCORED_ASSESSMENT_SQL = with_mart("""
SELECT student_presentation_id, avg_score, weighted_avg_score,
       CASE WHEN avg_score IS NOT NULL THEN 1 ELSE 0 END AS has_scored_assessment
FROM student_success_features""")
IMPUTE_WEIGHTED_SCORE_SQL = with_mart("""
, m AS (SELECT median(weighted_avg_score) AS med FROM student_success_features)
SELECT student_presentation_id, weighted_avg_score, avg_score,
       coalesce(weighted_avg_score, med) AS weighted_score_median,
       coalesce(weighted_avg_score, avg_score, med) AS weighted_score_fallback,
       CASE WHEN avg_score IS NOT NULL THEN 1 ELSE 0 END AS has_scored_assessment
FROM student_success_features, m""")
DISTINCT_LABELS_SQL = with_mart("""
SELECT label_pass, count(*) AS n_rows FROM student_success_features GROUP BY label_pass""")
MART_PREVIEW_SQL = with_mart("""
SELECT * FROM student_success_features ORDER BY student_presentation_id ASC NULLS LAST LIMIT 5""")
COURSE_RUN_OUTCOMES_SQL = with_mart("""
SELECT code_module, code_presentation, count(*) AS n_enrolments,
       count(*) FILTER (WHERE label_pass = 1) AS n_pass,
       count(*) FILTER (WHERE label_pass = 0 AND final_result <> 'Withdrawn') AS n_fail,
       count(*) FILTER (WHERE label_pass = 0 AND final_result = 'Withdrawn') AS n_withdrawn,
       count(*) FILTER (WHERE label_pass IS NULL) AS n_unknown_outcome,
       avg(CAST(label_pass AS DOUBLE)) AS pass_rate,
       avg(CAST(total_clicks AS DOUBLE)) AS mean_total_clicks,
       avg(CAST(n_active_days AS DOUBLE)) AS mean_active_days,
       avg(avg_score) AS mean_avg_score
FROM student_success_features GROUP BY code_module, code_presentation""")
