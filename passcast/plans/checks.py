"""The 38 declared data checks of the student pipeline, and the documented
acceptance rules on the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passcast.operators import quality as q
from passcast.plans import intermediate, marts, staging
from passcast.session import workspace
from passcast.sources.schemas import RAW_TABLES
from passcast.sources.tables import read_table

# Outcome values a cleaned enrolment may carry, and the label values.
FINAL_RESULTS = ("Pass", "Fail", "Withdrawn", "Distinction")
ASSESSMENT_TYPES = ("TMA", "CMA", "Exam")
KEY = "student_presentation_id"

STAGING_CHECKS = [
    q.not_null("stg_courses", "code_module"),
    q.not_null("stg_courses", "code_presentation"),
    q.not_null("stg_courses", "course_length_days"),
    q.not_null("stg_assessments", "id_assessment"),
    q.unique("stg_assessments", "id_assessment"),
    q.not_null("stg_assessments", "code_module"),
    q.accepted_values("stg_assessments", "assessment_type", ASSESSMENT_TYPES),
    q.not_null("stg_student_info", KEY),
    q.unique("stg_student_info", KEY),
    q.not_null("stg_student_info", "id_student"),
    q.not_null("stg_student_info", "final_result"),
    q.accepted_values("stg_student_info", "final_result", FINAL_RESULTS),
    q.not_null("stg_student_registration", KEY),
    q.unique("stg_student_registration", KEY),
    q.not_null("stg_student_assessment", "id_assessment"),
    q.relationships("stg_student_assessment", "id_assessment", "stg_assessments", "id_assessment"),
    q.not_null("stg_student_assessment", "id_student"),
    q.not_null("stg_vle", "id_site"),
    q.unique("stg_vle", "id_site"),
    q.not_null("stg_student_vle", "id_student"),
    q.not_null("stg_student_vle", "sum_click"),
]

MODEL_CHECKS = [
    q.not_null("int_student_assessment_joined", "id_assessment"),
    q.not_null("int_student_assessment_joined", "id_student"),
    q.not_null("int_student_assessment_agg", KEY),
    q.unique("int_student_assessment_agg", KEY),
    q.not_null("int_student_vle_agg", KEY),
    q.unique("int_student_vle_agg", KEY),
    q.not_null("int_student_registration_clean", KEY),
    q.unique("int_student_registration_clean", KEY),
    q.not_null("dim_courses", "course_presentation_id"),
    q.unique("dim_courses", "course_presentation_id"),
    q.not_null("student_success_features", KEY),
    q.unique("student_success_features", KEY),
    q.not_null("student_success_features", "id_student"),
    q.not_null("student_success_features", "final_result"),
    q.not_null("student_success_features", "label_pass"),
    q.accepted_values("student_success_features", "final_result", FINAL_RESULTS),
    q.accepted_values("student_success_features", "label_pass", (0, 1)),
]

ALL_CHECKS = STAGING_CHECKS + MODEL_CHECKS


def staging_checks(models: dict[str, DataFrame]) -> DataFrame:
    return q.run_checks(models, STAGING_CHECKS)


def model_checks(models: dict[str, DataFrame]) -> DataFrame:
    return q.run_checks(models, MODEL_CHECKS)


def quality_suite(models: dict[str, DataFrame]) -> DataFrame:
    return q.run_checks(models, ALL_CHECKS)


def acceptance_checks(models: dict[str, DataFrame]) -> DataFrame:
    """No '?' survives cleaning; every known deprivation band ends in '%'."""
    counts = []
    for name in staging.STAGING:
        df = models[name]
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if text_cols:
            counts.append(df.agg(sum(
                (F.count_if(F.col(c) == F.lit("?")) for c in text_cols), F.lit(0)
            ).alias("n")))
    placeholders = counts[0]
    for c in counts[1:]:
        placeholders = placeholders.unionByName(c)
    band = models["stg_student_info"].agg(
        F.count_if(F.col("imd_band").isNotNull() & ~F.col("imd_band").endswith("%")).alias("n"))
    rows = (placeholders.agg(F.sum("n").alias("n")).select(F.lit("no_placeholder").alias("c"), "n")
            .unionByName(band.select(F.lit("imd_band_percent").alias("c"), "n")))
    return rows.select(
        F.col("c").alias("check_name"), F.col("n").cast("bigint").alias("failures"),
        F.when(F.col("n") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))


def models_from(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return marts.build_marts({n: read_table(spark, base_dir, n) for n in RAW_TABLES})


def stored_models_from(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All models, with rollups and marts stored first because several checks read them."""
    raw = {n: read_table(spark, base_dir, n) for n in RAW_TABLES}
    return marts.stored_models(spark, raw, workspace(spark, base_dir, "checked_models"))[0]


def run_staging_checks(spark, base_dir):
    """The 21 checks on the cleaned staging tables."""
    return staging_checks(models_from(spark, base_dir))


def run_model_checks(spark, base_dir):
    """The 17 checks on intermediate models, the course dimension and the feature table."""
    return model_checks(stored_models_from(spark, base_dir))


def run_failing_values(spark, base_dir):
    """For each failed check, the values that made it fail."""
    return q.failing_values(stored_models_from(spark, base_dir), ALL_CHECKS)


def run_quality_suite(spark, base_dir):
    """All 38 checks; the results are stored with the build they describe."""
    from passcast.plans import jobs
    return jobs.check_build(spark, base_dir)


def run_acceptance_checks(spark, base_dir):
    """Documented acceptance rules on the cleaned tables."""
    return acceptance_checks(models_from(spark, base_dir))


# Reference SQL (DuckDB) for the checks.

def _check_sql(c: q.Check) -> str:
    label = f"'{c.model}' AS model, '{c.column}' AS column_name, '{c.kind}' AS check_name"
    if c.kind == "not_null":
        body = f"SELECT count(*) FILTER (WHERE {c.column} IS NULL) AS failures FROM {c.model}"
    elif c.kind == "unique":
        body = (f"SELECT count(*) AS failures FROM (SELECT {c.column} FROM {c.model} "
                f"WHERE {c.column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")
    elif c.kind == "accepted_values":
        vals = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in c.values)
        body = (f"SELECT count(DISTINCT {c.column}) AS failures FROM {c.model} "
                f"WHERE {c.column} IS NOT NULL AND {c.column} NOT IN ({vals})")
    else:
        body = (f"SELECT count(*) AS failures FROM {c.model} WHERE {c.column} IS NOT NULL "
                f"AND {c.column} NOT IN (SELECT {c.parent_column} FROM {c.parent} "
                f"WHERE {c.parent_column} IS NOT NULL)")
    return (f"SELECT {label}, CAST(failures AS BIGINT) AS failures, "
            f"CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({body})")


def _failing_sql(c: q.Check) -> str:
    """The values behind one check's failures."""
    where = {"not_null": f"{c.column} IS NULL", "unique": f"{c.column} IS NOT NULL"}.get(c.kind)
    if c.kind == "accepted_values":
        vals = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in c.values)
        where = f"{c.column} NOT IN ({vals})"
    elif c.kind == "relationships":
        where = f"{c.column} NOT IN (SELECT {c.parent_column} FROM {c.parent} WHERE {c.parent_column} IS NOT NULL)"
    having = "HAVING count(*) > 1" if c.kind == "unique" else ""
    return (f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, '{c.kind}' AS check_name, "
            f"CAST({c.column} AS VARCHAR) AS value, count(*) AS n_rows "
            f"FROM {c.model} WHERE {where} GROUP BY {c.column} {having}")


_ALL_MODELS = ("stg_courses", "stg_assessments", "stg_student_info", "stg_student_registration",
               "stg_student_assessment", "stg_vle", "stg_student_vle",
               "int_student_registration_clean", "int_student_assessment_joined",
               "int_student_assessment_agg", "int_student_vle_agg")


def _with_all_models(select_sql: str) -> str:
    return (f"WITH {intermediate.model_ctes(*_ALL_MODELS)},\n"
            f"dim_courses AS ({marts.DIM_COURSES_SQL}),\n"
            f"student_success_features AS ({marts.STUDENT_SUCCESS_FEATURES_SQL})\n{select_sql}")


STAGING_CHECKS_SQL = _with_all_models("\nUNION ALL\n".join(_check_sql(c) for c in STAGING_CHECKS))
MODEL_CHECKS_SQL = _with_all_models("\nUNION ALL\n".join(_check_sql(c) for c in MODEL_CHECKS))
FAILING_VALUES_SQL = _with_all_models("\nUNION ALL\n".join(_failing_sql(c) for c in ALL_CHECKS))
QUALITY_SUITE_SQL = _with_all_models("\nUNION ALL\n".join(_check_sql(c) for c in ALL_CHECKS))

ACCEPTANCE_CHECKS_SQL = _with_all_models("""
, counts AS (
  SELECT 'no_placeholder' AS check_name, CAST((
      (SELECT count(*) FILTER (WHERE code_module = '?') + count(*) FILTER (WHERE code_presentation = '?') FROM stg_courses)
    + (SELECT count(*) FILTER (WHERE code_module = '?') + count(*) FILTER (WHERE code_presentation = '?')
            + count(*) FILTER (WHERE assessment_type = '?') FROM stg_assessments)
    + (SELECT count(*) FILTER (WHERE code_module = '?') + count(*) FILTER (WHERE code_presentation = '?')
            + count(*) FILTER (WHERE student_presentation_id = '?') + count(*) FILTER (WHERE gender = '?')
            + count(*) FILTER (WHERE region = '?') + count(*) FILTER (WHERE highest_education = '?')
            + count(*) FILTER (WHERE imd_band = '?') + count(*) FILTER (WHERE age_band = '?')
            + count(*) FILTER (WHERE disability = '?') + count(*) FILTER (WHERE final_result = '?')
       FROM stg_student_info)
    + (SELECT count(*) FILTER (WHERE code_module = '?') + count(*) FILTER (WHERE code_presentation = '?')
            + count(*) FILTER (WHERE student_presentation_id = '?') FROM stg_student_registration)
    + (SELECT count(*) FILTER (WHERE code_module = '?') + count(*) FILTER (WHERE code_presentation = '?')
            + count(*) FILTER (WHERE activity_type = '?') FROM stg_vle)
    + (SELECT count(*) FILTER (WHERE code_module = '?') + count(*) FILTER (WHERE code_presentation = '?')
       FROM stg_student_vle)) AS BIGINT) AS failures
  UNION ALL
  SELECT 'imd_band_percent', CAST(count(*) FILTER (WHERE imd_band IS NOT NULL AND NOT ends_with(imd_band, '%')) AS BIGINT)
  FROM stg_student_info)
SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts""")
