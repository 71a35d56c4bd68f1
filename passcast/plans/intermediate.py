"""Intermediate models: registration flags, submissions with their assessment,
and the two per-enrolment rollups of the fact tables.

Both fact tables are reduced to one row per enrolment *before* any join with
the enrolment table: the aggregates run partial (map-side) then final, so the
shuffle carries at most one partial row per enrolment per task, and a hot
course run or a hot enrolment cannot fan out a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.functions import late_flag, round_half_up, surrogate_key
from passcast.plans import staging
from passcast.plans.staging import ENROLMENT_KEY
from passcast.sources.tables import read_table


def registration_clean(stg_registration: DataFrame) -> DataFrame:
    """Cleaned registrations plus 'withdrew' and 'registered before start' flags."""
    return stg_registration.select(
        "*",
        F.when(F.col("date_unregistration").isNotNull(), 1).otherwise(0).alias("is_unregistered"),
        F.when(F.col("date_registration") < 0, 1).otherwise(0)
        .alias("registered_before_course_start"))


def assessment_joined(stg_submissions: DataFrame, stg_assessments: DataFrame) -> DataFrame:
    """Submissions joined to their assessment (orphans dropped) with a late flag.

    The assessment plan is a small catalogue; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    a = stg_assessments.alias("a")
    s = stg_submissions.alias("s")
    return s.join(a, F.col("s.id_assessment") == F.col("a.id_assessment"), "inner").select(
        F.col("s.id_student"), F.col("a.code_module"), F.col("a.code_presentation"),
        F.col("a.id_assessment"), F.col("a.assessment_type"), F.col("a.assessment_day"),
        F.col("a.assessment_weight"), F.col("s.date_submitted"), F.col("s.score"),
        F.col("s.is_banked"),
        late_flag(F.col("s.date_submitted"), F.col("a.assessment_day")).alias("is_late_submission"))


def weighted_average(value: str, weight: str):
    """Sum of value*weight over rows where both are known, over the sum of those
    weights; NULL when there is no such row or the weights sum to 0."""
    both = F.col(value).isNotNull() & F.col(weight).isNotNull()
    num = F.sum(F.when(both, F.col(value) * F.col(weight)))
    den = F.sum(F.when(both, F.col(weight)))
    return F.when(den != 0, num / den)


def assessment_rollup(joined: DataFrame) -> DataFrame:
    """Per enrolment: submission counts, lateness, banked work and average scores."""
    agg = joined.groupBy(*ENROLMENT_KEY).agg(
        F.count(F.lit(1)).alias("n_assessments_submitted"),
        F.count_if(F.col("score").isNull()).alias("n_assessments_missing_score"),
        F.sum("is_late_submission").cast("bigint").alias("n_late_submissions"),
        F.sum("is_banked").cast("bigint").alias("n_banked_assessments"),
        weighted_average("score", "assessment_weight").alias("weighted_avg_score"),
        F.avg("score").alias("avg_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"))
    return agg.select(
        *ENROLMENT_KEY,
        surrogate_key(*ENROLMENT_KEY).alias("student_presentation_id"),
        "n_assessments_submitted", "n_assessments_missing_score", "n_late_submissions",
        "n_banked_assessments",
        round_half_up("weighted_avg_score", 2).alias("weighted_avg_score"),
        round_half_up("avg_score", 2).alias("avg_score"),
        "min_score", "max_score")


def engagement_rollup(stg_clicks: DataFrame) -> DataFrame:
    """Per enrolment: exact distinct materials and active days, clicks, first/last day.

    ``size(collect_set(..))`` keeps both exact distinct counts in one
    hash aggregate with map-side de-duplication; two ``count(DISTINCT ..)``
    would plan an Expand that triples the rows and adds a second shuffle.
    Each set is bounded by the course's catalogue and length.
    """
    agg = stg_clicks.groupBy(*ENROLMENT_KEY).agg(
        F.size(F.collect_set("id_site")).cast("bigint").alias("n_distinct_materials_accessed"),
        F.size(F.collect_set("interaction_day")).cast("bigint").alias("n_active_days"),
        F.sum("sum_click").alias("total_clicks"),
        F.min("interaction_day").alias("first_interaction_day"),
        F.max("interaction_day").alias("last_interaction_day"))
    return with_enrolment_key(agg)


def engagement_rollup_approx(stg_clicks: DataFrame, log2_registers: int = 12) -> DataFrame:
    """Engagement rollup with HyperLogLog estimates of the two distinct counts.

    Clicks, first and last day stay exact.  A sketch starts as a short list of
    hashes and never grows beyond ``2 ** log2_registers`` registers, so memory
    per group is bounded however many distinct values it has.
    """
    def distinct(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, log2_registers))

    agg = stg_clicks.groupBy(*ENROLMENT_KEY).agg(
        distinct("id_site").alias("n_distinct_materials_accessed"),
        distinct("interaction_day").alias("n_active_days"),
        F.sum("sum_click").alias("total_clicks"),
        F.min("interaction_day").alias("first_interaction_day"),
        F.max("interaction_day").alias("last_interaction_day"))
    return with_enrolment_key(agg)


def with_enrolment_key(agg: DataFrame) -> DataFrame:
    return agg.select(
        *ENROLMENT_KEY, surrogate_key(*ENROLMENT_KEY).alias("student_presentation_id"),
        "n_distinct_materials_accessed", "n_active_days", "total_clicks",
        "first_interaction_day", "last_interaction_day")


def run_registration_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations with withdrawal and early-registration flags."""
    return registration_clean(staging.staged(spark, base_dir, "stg_student_registration"))


def run_assessment_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions with their assessment and a late flag; orphans dropped."""
    return assessment_joined(staging.staged(spark, base_dir, "stg_student_assessment"),
                             staging.staged(spark, base_dir, "stg_assessments"))


def run_assessment_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-enrolment assessment aggregates."""
    return assessment_rollup(run_assessment_joined(spark, base_dir))


def run_engagement_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-enrolment clickstream engagement, exact."""
    return engagement_rollup(staging.stg_student_vle(read_table(spark, base_dir, "student_vle")))


def run_engagement_rollup_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-enrolment clickstream engagement with estimated distinct counts."""
    return engagement_rollup_approx(
        staging.stg_student_vle(read_table(spark, base_dir, "student_vle")))


# Reference SQL (DuckDB) for the intermediate models.

_KEY_SQL = ("code_module || '-' || code_presentation || '-' || CAST(id_student AS VARCHAR)"
            " AS student_presentation_id")

REGISTRATION_CLEAN_SQL = """
SELECT *, CASE WHEN date_unregistration IS NOT NULL THEN 1 ELSE 0 END AS is_unregistered,
       CASE WHEN date_registration < 0 THEN 1 ELSE 0 END AS registered_before_course_start
FROM stg_student_registration"""

ASSESSMENT_JOINED_SQL = """
SELECT s.id_student, a.code_module, a.code_presentation, a.id_assessment, a.assessment_type,
       a.assessment_day, a.assessment_weight, s.date_submitted, s.score, s.is_banked,
       CASE WHEN s.date_submitted > a.assessment_day THEN 1 ELSE 0 END AS is_late_submission
FROM stg_student_assessment s JOIN stg_assessments a ON s.id_assessment = a.id_assessment"""

ASSESSMENT_ROLLUP_SQL = f"""
SELECT code_module, code_presentation, id_student, {_KEY_SQL},
       count(*) AS n_assessments_submitted,
       count(*) FILTER (WHERE score IS NULL) AS n_assessments_missing_score,
       CAST(sum(is_late_submission) AS BIGINT) AS n_late_submissions,
       CAST(sum(is_banked) AS BIGINT) AS n_banked_assessments,
       round(sum(score * assessment_weight) FILTER (WHERE score IS NOT NULL AND assessment_weight IS NOT NULL)
             / nullif(sum(assessment_weight) FILTER (WHERE score IS NOT NULL AND assessment_weight IS NOT NULL), 0), 2)
         AS weighted_avg_score,
       round(avg(score), 2) AS avg_score,
       min(score) AS min_score, max(score) AS max_score
FROM int_student_assessment_joined
GROUP BY code_module, code_presentation, id_student"""

ENGAGEMENT_ROLLUP_SQL = f"""
SELECT code_module, code_presentation, id_student, {_KEY_SQL},
       count(DISTINCT id_site) AS n_distinct_materials_accessed,
       count(DISTINCT interaction_day) AS n_active_days,
       CAST(sum(sum_click) AS BIGINT) AS total_clicks,
       min(interaction_day) AS first_interaction_day,
       max(interaction_day) AS last_interaction_day
FROM stg_student_vle
GROUP BY code_module, code_presentation, id_student"""

INTERMEDIATE_SQL = {
    "int_student_registration_clean": REGISTRATION_CLEAN_SQL,
    "int_student_assessment_joined": ASSESSMENT_JOINED_SQL,
    "int_student_assessment_agg": ASSESSMENT_ROLLUP_SQL,
    "int_student_vle_agg": ENGAGEMENT_ROLLUP_SQL,
}

# Staging models each intermediate model needs, in definition order.
_INTERMEDIATE_DEPS = {
    "int_student_registration_clean": ["stg_student_registration"],
    "int_student_assessment_joined": ["stg_student_assessment", "stg_assessments"],
    "int_student_assessment_agg": ["stg_student_assessment", "stg_assessments",
                                   "int_student_assessment_joined"],
    "int_student_vle_agg": ["stg_student_vle"],
}


def model_ctes(*models: str) -> str:
    """``WITH``-clause body defining staging and intermediate models (and deps)."""
    order: list[str] = []
    for m in models:
        for dep in _INTERMEDIATE_DEPS.get(m, []) + [m]:
            if dep not in order:
                order.append(dep)
    parts = []
    for m in order:
        body = staging.STAGING_SQL.get(m) or INTERMEDIATE_SQL[m]
        parts.append(f"{m} AS ({body})")
    return ",\n".join(parts)


def with_models(select_sql: str, *models: str) -> str:
    return f"WITH {model_ctes(*models)}\n{select_sql}"


REGISTRATION_CLEAN_QUERY_SQL = with_models(
    "SELECT * FROM int_student_registration_clean", "int_student_registration_clean")
ASSESSMENT_JOINED_QUERY_SQL = with_models(
    "SELECT * FROM int_student_assessment_joined", "int_student_assessment_joined")
ASSESSMENT_ROLLUP_QUERY_SQL = with_models(
    "SELECT * FROM int_student_assessment_agg", "int_student_assessment_agg")
ENGAGEMENT_ROLLUP_QUERY_SQL = with_models(
    "SELECT * FROM int_student_vle_agg", "int_student_vle_agg")
