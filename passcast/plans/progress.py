"""How students work through a course run: weekly engagement, use of materials,
missed assessments, and the model features as they stood on given days.

The clickstream is always aggregated before it is joined, so a popular site or
a large course run reaches a join as a few rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.functions import round_half_up, zero_if_null
from passcast.plans import intermediate, staging
from passcast.plans.staging import ENROLMENT_KEY

RUN = ["code_module", "code_presentation"]
CUTOFF_DAYS = (28, 56, 84, 112)


def course_week(day: str) -> Column:
    """Days 0 to 6 are week 0, days -7 to -1 week -1."""
    return F.floor(F.col(day) / 7).cast("int")


def engagement_by_week(stg_clicks: DataFrame) -> DataFrame:
    """Clicks and active students per course run and week.

    Reducing to one row per student and week first makes the distinct count a
    plain count, and spreads a large course run over all tasks.
    """
    per_student = stg_clicks.groupBy(*RUN, course_week("interaction_day").alias("course_week"), "id_student").agg(
        F.sum("sum_click").alias("clicks"))
    return per_student.groupBy(*RUN, "course_week").agg(
        F.sum("clicks").alias("total_clicks"), F.count("id_student").alias("n_active_students"))


def material_use(stg_sites: DataFrame, stg_clicks: DataFrame) -> DataFrame:
    """Per course run and kind of material: sites, used sites, students, and clicks in the planned weeks.

    Clicks on sites outside the run's catalogue form a kind of their own (NULL).
    """
    site = [*RUN, "id_site"]
    weekly = stg_clicks.groupBy(*site, course_week("interaction_day").alias("week")).agg(
        F.sum("sum_click").alias("clicks"))
    planned = F.col("week_from").isNotNull() & F.col("week_to").isNotNull()
    clicks = weekly.join(stg_sites, site, "left").groupBy(*RUN, "activity_type").agg(
        F.sum("clicks").alias("total_clicks"),
        F.sum(F.when(planned, F.col("clicks"))).alias("planned_clicks"),
        F.sum(F.when(F.col("week").between(F.col("week_from"), F.col("week_to")), F.col("clicks")))
        .alias("on_plan_clicks"))
    students = (stg_clicks.select(*site, "id_student").distinct().join(stg_sites, site, "left")
                .select(*RUN, "activity_type", "id_student").distinct()
                .groupBy(*RUN, "activity_type").agg(F.count("id_student").alias("n_students")))
    used = weekly.select(*site).distinct().withColumn("used", F.lit(True))
    sites = stg_sites.join(used, site, "left").groupBy(*RUN, "activity_type").agg(
        F.count(F.lit(1)).alias("n_sites"), F.count("used").alias("n_sites_used"))
    measures = ["n_sites", "n_sites_used", "n_students", "total_clicks", "planned_clicks", "on_plan_clicks"]
    # Grouping matches the NULL kind of the three tables, which a join on equality would not.
    parts = sites.unionByName(students, allowMissingColumns=True).unionByName(clicks, allowMissingColumns=True)
    return parts.groupBy(*RUN, "activity_type").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])


def missed_assessments(stg_info: DataFrame, stg_registration: DataFrame, stg_assessments: DataFrame,
                       stg_submissions: DataFrame) -> DataFrame:
    """Assessments that fell due while a student was enrolled and that the student never submitted."""
    left = stg_registration.groupBy(*ENROLMENT_KEY).agg(F.min("date_unregistration").alias("left_on"))
    enrolled = stg_info.select(*ENROLMENT_KEY).distinct().join(left, ENROLMENT_KEY, "left")
    due = stg_assessments.where(F.col("assessment_day").isNotNull()).distinct()
    handed_in = stg_submissions.select("id_assessment", "id_student").distinct()
    return (enrolled.join(due, RUN)
            .where(F.col("left_on").isNull() | (F.col("left_on") > F.col("assessment_day")))
            .join(handed_in, ["id_assessment", "id_student"], "left_anti")
            .select(*ENROLMENT_KEY, "id_assessment", "assessment_type", "assessment_day", "assessment_weight"))


def _first_cutoff(day: str, cutoffs: tuple[int, ...]) -> Column:
    """The earliest cut-off day that counts a row of ``day``; NULL after the last."""
    return F.array_min(F.filter(F.array(*[F.lit(d) for d in cutoffs]), lambda d: d >= F.col(day)))


def _up_to(parts: DataFrame, cutoffs: tuple[int, ...], sums: list[str]) -> DataFrame:
    """Sums of the periods ending at each cut-off day or before it."""
    later = F.filter(F.array(*[F.lit(d) for d in cutoffs]), lambda d: d >= F.col("first_cutoff"))
    return parts.withColumn("cutoff_day", F.explode(later)).groupBy(*ENROLMENT_KEY, "cutoff_day").agg(
        *[F.sum(c).alias(c) for c in sums])


def progress_snapshots(stg_info: DataFrame, stg_registration: DataFrame, joined: DataFrame,
                       stg_clicks: DataFrame, cutoffs: tuple[int, ...] = CUTOFF_DAYS) -> DataFrame:
    """The six model features of every enrolment as they stood at the end of each cut-off day.

    Each fact row is counted once, in the period between two cut-off days that
    it falls in; the periods are then added up.  A day lies in one period
    only, so distinct days add up too.
    """
    periods = stg_clicks.withColumn("first_cutoff", _first_cutoff("interaction_day", cutoffs)).where(
        F.col("first_cutoff").isNotNull()).groupBy(*ENROLMENT_KEY, "first_cutoff").agg(
        F.size(F.collect_set("interaction_day")).alias("n_active_days"), F.sum("sum_click").alias("total_clicks"))
    engagement = _up_to(periods, cutoffs, ["n_active_days", "total_clicks"])

    weighted = F.col("score").isNotNull() & F.col("assessment_weight").isNotNull()
    periods = joined.withColumn("first_cutoff", _first_cutoff("date_submitted", cutoffs)).where(
        F.col("first_cutoff").isNotNull()).groupBy(*ENROLMENT_KEY, "first_cutoff").agg(
        F.count(F.lit(1)).alias("n_assessments_submitted"), F.sum("is_late_submission").alias("n_late_submissions"),
        F.sum("score").alias("scores"), F.count("score").alias("scored"),
        F.sum(F.when(weighted, F.col("score") * F.col("assessment_weight"))).alias("weighted_scores"),
        F.sum(F.when(weighted, F.col("assessment_weight"))).alias("weights"))
    work = _up_to(periods, cutoffs, ["n_assessments_submitted", "n_late_submissions", "scores", "scored",
                                     "weighted_scores", "weights"])

    left = stg_registration.groupBy(*ENROLMENT_KEY).agg(F.min("date_unregistration").alias("left_on"))
    key = [*ENROLMENT_KEY, "cutoff_day"]
    rows = stg_info.select(*ENROLMENT_KEY).distinct().join(left, ENROLMENT_KEY, "left").withColumn(
        "cutoff_day", F.explode(F.array(*[F.lit(d) for d in cutoffs])))

    def count(c):
        return zero_if_null(c).cast("bigint").alias(c)

    return rows.join(work, key, "left").join(engagement, key, "left").select(
        *key, count("n_assessments_submitted"), count("n_active_days"), count("total_clicks"),
        round_half_up(F.when(F.col("weights") != 0, F.col("weighted_scores") / F.col("weights")), 2)
        .alias("weighted_avg_score"),
        round_half_up(F.when(F.col("scored") > 0, F.col("scores") / F.col("scored")), 2).alias("avg_score"),
        count("n_late_submissions"),
        F.when(F.col("left_on") <= F.col("cutoff_day"), 1).otherwise(0).alias("is_unregistered"))


def run_engagement_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and active students per course run and course week."""
    return engagement_by_week(staging.staged(spark, base_dir, "stg_student_vle"))


def run_material_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Use of each kind of learning material per course run, and how much of it as planned."""
    return material_use(staging.staged(spark, base_dir, "stg_vle"),
                        staging.staged(spark, base_dir, "stg_student_vle"))


def run_missed_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow-up list for tutors: due work that enrolled students never submitted."""
    return missed_assessments(*[staging.staged(spark, base_dir, m) for m in (
        "stg_student_info", "stg_student_registration", "stg_assessments", "stg_student_assessment")])


def run_progress_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features of every enrolment at four days of the course."""
    return progress_snapshots(
        staging.staged(spark, base_dir, "stg_student_info"),
        staging.staged(spark, base_dir, "stg_student_registration"),
        intermediate.run_assessment_joined(spark, base_dir),
        staging.staged(spark, base_dir, "stg_student_vle"))


# Reference SQL (DuckDB).

ENGAGEMENT_BY_WEEK_SQL = """
SELECT code_module, code_presentation, CAST(floor(date / 7) AS INTEGER) AS course_week,
       CAST(sum(sum_click) AS BIGINT) AS total_clicks, count(DISTINCT id_student) AS n_active_students
FROM student_vle GROUP BY ALL"""

MATERIAL_USE_SQL = intermediate.with_models("""
, c AS (SELECT k.code_module, k.code_presentation, s.activity_type, s.id_site, k.id_student, k.sum_click,
               floor(k.interaction_day / 7) AS week, s.week_from, s.week_to
        FROM stg_student_vle k LEFT JOIN stg_vle s USING (id_site, code_module, code_presentation)),
kinds AS (SELECT DISTINCT code_module, code_presentation, activity_type FROM c
          UNION SELECT code_module, code_presentation, activity_type FROM stg_vle)
SELECT k.*,
  (SELECT count(*) FROM stg_vle v WHERE v.code_module = k.code_module
     AND v.code_presentation = k.code_presentation AND v.activity_type IS NOT DISTINCT FROM k.activity_type) AS n_sites,
  coalesce(u.n_sites_used, 0) AS n_sites_used, coalesce(u.n_students, 0) AS n_students,
  coalesce(u.total_clicks, 0) AS total_clicks, coalesce(u.planned_clicks, 0) AS planned_clicks,
  coalesce(u.on_plan_clicks, 0) AS on_plan_clicks
FROM kinds k LEFT JOIN (
  SELECT code_module, code_presentation, activity_type, count(DISTINCT id_site) AS n_sites_used,
         count(DISTINCT id_student) AS n_students, CAST(sum(sum_click) AS BIGINT) AS total_clicks,
         CAST(sum(sum_click) FILTER (WHERE week_from IS NOT NULL AND week_to IS NOT NULL) AS BIGINT) AS planned_clicks,
         CAST(sum(sum_click) FILTER (WHERE week BETWEEN week_from AND week_to) AS BIGINT) AS on_plan_clicks
  FROM c GROUP BY ALL) u
ON u.code_module = k.code_module AND u.code_presentation = k.code_presentation
   AND u.activity_type IS NOT DISTINCT FROM k.activity_type""", "stg_vle", "stg_student_vle")

MISSED_ASSESSMENTS_SQL = intermediate.with_models("""
SELECT i.code_module, i.code_presentation, i.id_student, a.id_assessment, a.assessment_type, a.assessment_day,
       a.assessment_weight
FROM (SELECT DISTINCT code_module, code_presentation, id_student FROM stg_student_info) i
JOIN (SELECT DISTINCT * FROM stg_assessments WHERE assessment_day IS NOT NULL) a
  ON a.code_module = i.code_module AND a.code_presentation = i.code_presentation
WHERE NOT EXISTS (SELECT 1 FROM stg_student_assessment s
                  WHERE s.id_assessment = a.id_assessment AND s.id_student = i.id_student)
  AND NOT EXISTS (SELECT 1 FROM stg_student_registration r
                  WHERE r.code_module = i.code_module AND r.code_presentation = i.code_presentation
                    AND r.id_student = i.id_student AND r.date_unregistration <= a.assessment_day)""",
    "stg_student_info", "stg_assessments", "stg_student_assessment", "stg_student_registration")

PROGRESS_SNAPSHOTS_SQL = intermediate.with_models("""
, d AS (SELECT unnest([28, 56, 84, 112]) AS cutoff_day),
e AS (SELECT DISTINCT code_module, code_presentation, id_student, cutoff_day FROM stg_student_info, d),
k AS (SELECT code_module, code_presentation, id_student, cutoff_day, count(DISTINCT interaction_day) AS days,
             CAST(sum(sum_click) AS BIGINT) AS clicks
      FROM stg_student_vle, d WHERE interaction_day <= cutoff_day GROUP BY ALL),
w AS (SELECT code_module, code_presentation, id_student, cutoff_day, count(*) AS n,
             CAST(sum(is_late_submission) AS BIGINT) AS late, avg(score) AS mean,
             sum(score * assessment_weight) FILTER (WHERE score IS NOT NULL AND assessment_weight IS NOT NULL)
             / nullif(sum(assessment_weight) FILTER (WHERE score IS NOT NULL AND assessment_weight IS NOT NULL), 0) AS wm
      FROM int_student_assessment_joined, d WHERE date_submitted <= cutoff_day GROUP BY ALL)
SELECT code_module, code_presentation, id_student, cutoff_day, coalesce(w.n, 0) AS n_assessments_submitted,
       coalesce(k.days, 0) AS n_active_days, coalesce(k.clicks, 0) AS total_clicks,
       round(w.wm, 2) AS weighted_avg_score, round(w.mean, 2) AS avg_score, coalesce(w.late, 0) AS n_late_submissions,
       CASE WHEN EXISTS (SELECT 1 FROM stg_student_registration r WHERE r.code_module = e.code_module
              AND r.code_presentation = e.code_presentation AND r.id_student = e.id_student
              AND r.date_unregistration <= e.cutoff_day) THEN 1 ELSE 0 END AS is_unregistered
FROM e LEFT JOIN w USING (code_module, code_presentation, id_student, cutoff_day)
LEFT JOIN k USING (code_module, code_presentation, id_student, cutoff_day)""",
    "stg_student_info", "stg_student_registration", "int_student_assessment_joined", "stg_student_vle")
