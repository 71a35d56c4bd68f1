"""Staging: one cleaned row per raw row, nothing dropped or de-duplicated.

Each function maps a raw table to its cleaned form with a single projection,
so Catalyst fuses it into the scan (column pruning reaches the Parquet
reader) and later joins and aggregates read only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.functions import lenient_int, normalize_band, sentinel_to_null, surrogate_key
from passcast.sources.tables import read_table

ENROLMENT_KEY = ["code_module", "code_presentation", "id_student"]


def stg_courses(courses: DataFrame) -> DataFrame:
    return courses.select(
        "code_module", "code_presentation",
        F.col("module_presentation_length").alias("course_length_days"))


def stg_assessments(assessments: DataFrame) -> DataFrame:
    return assessments.select(
        "id_assessment", "code_module", "code_presentation", "assessment_type",
        lenient_int("date").alias("assessment_day"),
        F.col("weight").alias("assessment_weight"))


def stg_student_info(info: DataFrame) -> DataFrame:
    return info.select(
        "code_module", "code_presentation", "id_student",
        surrogate_key(*ENROLMENT_KEY).alias("student_presentation_id"),
        sentinel_to_null("gender").alias("gender"),
        sentinel_to_null("region").alias("region"),
        sentinel_to_null("highest_education").alias("highest_education"),
        normalize_band("imd_band").alias("imd_band"),
        sentinel_to_null("age_band").alias("age_band"),
        "num_of_prev_attempts", "studied_credits",
        sentinel_to_null("disability").alias("disability"),
        "final_result")


def stg_student_registration(registration: DataFrame) -> DataFrame:
    return registration.select(
        "code_module", "code_presentation", "id_student",
        surrogate_key(*ENROLMENT_KEY).alias("student_presentation_id"),
        lenient_int("date_registration").alias("date_registration"),
        lenient_int("date_unregistration").alias("date_unregistration"))


def stg_student_assessment(submissions: DataFrame) -> DataFrame:
    return submissions.select(
        "id_assessment", "id_student", "date_submitted", "is_banked",
        lenient_int("score").alias("score"))


def stg_vle(vle: DataFrame) -> DataFrame:
    return vle.select(
        "id_site", "code_module", "code_presentation", "activity_type",
        lenient_int("week_from").alias("week_from"),
        lenient_int("week_to").alias("week_to"))


def stg_student_vle(clicks: DataFrame) -> DataFrame:
    return clicks.select(
        "code_module", "code_presentation", "id_student", "id_site",
        F.col("date").alias("interaction_day"), "sum_click")


STAGING = {
    "stg_courses": ("courses", stg_courses),
    "stg_assessments": ("assessments", stg_assessments),
    "stg_student_info": ("student_info", stg_student_info),
    "stg_student_registration": ("student_registration", stg_student_registration),
    "stg_student_assessment": ("student_assessment", stg_student_assessment),
    "stg_vle": ("vle", stg_vle),
    "stg_student_vle": ("student_vle", stg_student_vle),
}


def staged(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    source, fn = STAGING[model]
    return fn(read_table(spark, base_dir, source))


def run_stg_courses(spark, base_dir):
    """Cleaned course runs."""
    return staged(spark, base_dir, "stg_courses")


def run_stg_assessments(spark, base_dir):
    """Cleaned assessment plan."""
    return staged(spark, base_dir, "stg_assessments")


def run_stg_student_info(spark, base_dir):
    """Cleaned enrolment records."""
    return staged(spark, base_dir, "stg_student_info")


def run_stg_student_registration(spark, base_dir):
    """Cleaned registrations."""
    return staged(spark, base_dir, "stg_student_registration")


def run_stg_student_assessment(spark, base_dir):
    """Cleaned submissions."""
    return staged(spark, base_dir, "stg_student_assessment")


def run_stg_vle(spark, base_dir):
    """Cleaned learning-site catalogue."""
    return staged(spark, base_dir, "stg_vle")


def run_stg_student_vle(spark, base_dir):
    """Cleaned clickstream."""
    return staged(spark, base_dir, "stg_student_vle")


# Reference SQL (DuckDB dialect) for the staging tables, over the raw tables
# registered as views under their own names.  Used by tests as an oracle.


def _lenient_int_sql(col: str) -> str:
    return f"TRY_CAST(round(TRY_CAST(trim({col}) AS DOUBLE)) AS INTEGER)"


def _placeholder_sql(col: str) -> str:
    return f"CASE WHEN {col} = '?' THEN NULL ELSE {col} END"


STG_COURSES_SQL = """
SELECT code_module, code_presentation, module_presentation_length AS course_length_days
FROM courses"""

STG_ASSESSMENTS_SQL = f"""
SELECT id_assessment, code_module, code_presentation, assessment_type,
       {_lenient_int_sql('date')} AS assessment_day, weight AS assessment_weight
FROM assessments"""

STG_STUDENT_INFO_SQL = f"""
SELECT code_module, code_presentation, id_student,
       code_module || '-' || code_presentation || '-' || CAST(id_student AS VARCHAR) AS student_presentation_id,
       {_placeholder_sql('gender')} AS gender,
       {_placeholder_sql('region')} AS region,
       {_placeholder_sql('highest_education')} AS highest_education,
       CASE WHEN imd_band IS NULL OR imd_band = '?' THEN NULL
            WHEN ends_with(imd_band, '%') THEN imd_band ELSE imd_band || '%' END AS imd_band,
       {_placeholder_sql('age_band')} AS age_band,
       num_of_prev_attempts, studied_credits,
       {_placeholder_sql('disability')} AS disability,
       final_result
FROM student_info"""

STG_STUDENT_REGISTRATION_SQL = f"""
SELECT code_module, code_presentation, id_student,
       code_module || '-' || code_presentation || '-' || CAST(id_student AS VARCHAR) AS student_presentation_id,
       {_lenient_int_sql('date_registration')} AS date_registration,
       {_lenient_int_sql('date_unregistration')} AS date_unregistration
FROM student_registration"""

STG_STUDENT_ASSESSMENT_SQL = f"""
SELECT id_assessment, id_student, date_submitted, is_banked,
       {_lenient_int_sql('score')} AS score
FROM student_assessment"""

STG_VLE_SQL = f"""
SELECT id_site, code_module, code_presentation, activity_type,
       {_lenient_int_sql('week_from')} AS week_from,
       {_lenient_int_sql('week_to')} AS week_to
FROM vle"""

STG_STUDENT_VLE_SQL = """
SELECT code_module, code_presentation, id_student, id_site,
       date AS interaction_day, sum_click
FROM student_vle"""

STAGING_SQL = {
    "stg_courses": STG_COURSES_SQL,
    "stg_assessments": STG_ASSESSMENTS_SQL,
    "stg_student_info": STG_STUDENT_INFO_SQL,
    "stg_student_registration": STG_STUDENT_REGISTRATION_SQL,
    "stg_student_assessment": STG_STUDENT_ASSESSMENT_SQL,
    "stg_vle": STG_VLE_SQL,
    "stg_student_vle": STG_STUDENT_VLE_SQL,
}


def staging_ctes(*models: str) -> str:
    """``WITH``-clause body defining the named staging models for other SQL."""
    return ",\n".join(f"{m} AS ({STAGING_SQL[m]})" for m in models)
