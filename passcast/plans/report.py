"""The analysis report's independent rebuild of the feature table and its
reconciliation with the canonical build.

The rebuild deliberately follows different rules from the canonical build
(only scored submissions count, means are not rounded, unknown outcomes get
label 0, rows with a NULL key part are dropped) so that the reconciliation
compares two independent computations and shows where they disagree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.functions import late_flag, pass_label, round_half_even, sentinel_to_null
from passcast.plans import marts
from passcast.plans.audits import report_clean
from passcast.plans.staging import ENROLMENT_KEY
from passcast.sources.tables import read_table

INFO_COLUMNS = ["code_module", "code_presentation", "id_student", "gender", "region",
                "highest_education", "imd_band", "age_band", "num_of_prev_attempts",
                "studied_credits", "disability", "final_result"]
RECONCILED = ["n_assessments_submitted", "avg_score", "weighted_avg_score",
              "n_late_submissions", "n_banked_assessments", "label_pass"]


def submissions_enriched(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Every cleaned submission with its assessment (orphans kept) and a late flag."""
    s, a = submissions.alias("s"), assessments.alias("a")
    return s.join(a, F.col("s.id_assessment") == F.col("a.id_assessment"), "left").select(
        F.col("s.id_assessment"), F.col("s.id_student"), F.col("s.date_submitted"),
        F.col("s.is_banked"), F.col("s.score"), F.col("a.code_module"),
        F.col("a.code_presentation"), F.col("a.assessment_type"), F.col("a.date"),
        F.col("a.weight"),
        late_flag(F.col("s.date_submitted"), F.col("a.date")).alias("is_late"))


def of_scored_submissions(value: Column) -> Column:
    """The value where the submission carries a score, so that an aggregate skips the others."""
    return F.when(F.col("score").isNotNull(), value)


def report_rollup(enriched: DataFrame) -> DataFrame:
    """Per enrolment: scored submissions, unrounded means, late and banked counts."""
    keyed = enriched.where(F.col("code_module").isNotNull()
                           & F.col("code_presentation").isNotNull()
                           & F.col("id_student").isNotNull())
    num = F.sum(of_scored_submissions(F.col("score") * F.col("weight")))
    den = F.sum(of_scored_submissions(F.col("weight")))
    return keyed.groupBy(*ENROLMENT_KEY).agg(
        F.count("score").alias("n_assessments_submitted"),
        F.avg("score").alias("avg_score"),
        F.sum("is_late").cast("bigint").alias("n_late_submissions"),
        F.coalesce(F.sum("is_banked"), F.lit(0)).cast("bigint").alias("n_banked_assessments"),
        F.when(den > 0, num / den).alias("weighted_avg_score"))


def report_features(info: DataFrame, rollup: DataFrame, courses: DataFrame) -> DataFrame:
    """The report's rebuild of the modelling table from enrolments, rollup and courses."""
    i = info.withColumn("imd_band", sentinel_to_null("imd_band")).alias("i")
    r, c = rollup.alias("r"), courses.alias("c")
    on_key = reduce(lambda x, y: x & y, [F.col(f"i.{k}") == F.col(f"r.{k}") for k in ENROLMENT_KEY])
    on_course = ((F.col("i.code_module") == F.col("c.code_module"))
                 & (F.col("i.code_presentation") == F.col("c.code_presentation")))
    return i.join(r, on_key, "left").join(c, on_course, "left").select(
        *[F.col(f"i.{k}") for k in INFO_COLUMNS],
        F.coalesce(F.col("r.n_assessments_submitted"), F.lit(0)).alias("n_assessments_submitted"),
        F.col("r.avg_score"),
        F.coalesce(F.col("r.n_late_submissions"), F.lit(0)).alias("n_late_submissions"),
        F.coalesce(F.col("r.n_banked_assessments"), F.lit(0)).alias("n_banked_assessments"),
        F.col("r.weighted_avg_score"),
        F.col("c.module_presentation_length").alias("course_length_days"),
        pass_label(F.col("i.final_result"), unknown_as_zero=True).alias("label_pass"))


def report_engagement(clicks: DataFrame) -> DataFrame:
    """Engagement measures over clickstream rows whose key parts are all known."""
    keyed = clicks.where(F.col("code_module").isNotNull() & F.col("code_presentation").isNotNull()
                         & F.col("id_student").isNotNull())
    return keyed.groupBy(*ENROLMENT_KEY).agg(
        F.size(F.collect_set("date")).cast("bigint").alias("n_active_days"),
        F.coalesce(F.sum("sum_click"), F.lit(0)).cast("bigint").alias("total_clicks"),
        F.size(F.collect_set("id_site")).cast("bigint").alias("n_distinct_materials_accessed"))


def report_features_full(features: DataFrame, registration: DataFrame,
                         clicks: DataFrame) -> DataFrame:
    """The rebuild plus raw registration days and three engagement measures."""
    f, r, e = features.alias("f"), registration.alias("r"), report_engagement(clicks).alias("e")

    def on(other):
        return reduce(lambda x, y: x & y,
                      [F.col(f"f.{k}") == F.col(f"{other}.{k}") for k in ENROLMENT_KEY])

    return f.join(r, on("r"), "left").join(e, on("e"), "left").select(
        "f.*", F.col("r.date_registration"), F.col("r.date_unregistration"),
        F.col("e.n_active_days"), F.col("e.total_clicks"), F.col("e.n_distinct_materials_accessed"))


def reconcile(left: DataFrame, right: DataFrame, keys: list[str], columns: list[str],
              digits: int = 1) -> DataFrame:
    """Per column, the % of joined pairs equal after half-even rounding (both NULL matches).

    One aggregate computes every column's match count over the inner join.
    """
    l, r = left.alias("l"), right.alias("r")
    cond = reduce(lambda x, y: x & y, [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys])
    pairs = l.join(r, cond, "inner")
    aggs = [F.count(F.lit(1)).alias("n_pairs")]
    for i, c in enumerate(columns):
        a = round_half_even(F.col(f"l.{c}").cast("double"), digits)
        b = round_half_even(F.col(f"r.{c}").cast("double"), digits)
        aggs.append(F.count_if(a.eqNullSafe(b)).alias(f"m{i}"))
    row = pairs.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("m"))
                                for i, c in enumerate(columns)]))
    return row.select(stack.alias("s"), "n_pairs").select(
        F.col("s.column_name"),
        F.when(F.col("n_pairs") > 0, F.col("s.m") * 100.0 / F.col("n_pairs")).alias("match_pct"),
        F.col("n_pairs"))


def _raw(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def build_report_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _raw(spark, base_dir, "student_info", "student_assessment", "assessments", "courses")
    clean = report_clean(t)
    rollup = report_rollup(submissions_enriched(clean["student_assessment"], clean["assessments"]))
    return report_features(t["student_info"], rollup, t["courses"])


def run_submissions_enriched(spark, base_dir):
    """Every cleaned submission with its assessment and a late flag, orphans kept."""
    clean = report_clean(_raw(spark, base_dir, "student_assessment", "assessments"))
    return submissions_enriched(clean["student_assessment"], clean["assessments"])


def run_report_rollup(spark, base_dir):
    """The report's own per-enrolment assessment aggregates."""
    return report_rollup(run_submissions_enriched(spark, base_dir))


def run_report_features(spark, base_dir):
    """The report's independent rebuild of the modelling table."""
    return build_report_features(spark, base_dir)


def run_report_features_full(spark, base_dir):
    """The rebuild with registration days and engagement measures added."""
    t = _raw(spark, base_dir, "student_registration", "student_vle")
    return report_features_full(build_report_features(spark, base_dir),
                                t["student_registration"], t["student_vle"])


def run_reconcile_builds(spark, base_dir):
    """Share of enrolments on which the rebuild and the feature table agree."""
    return reconcile(build_report_features(spark, base_dir), marts.feature_table(spark, base_dir),
                     ENROLMENT_KEY, RECONCILED)


# Reference SQL (DuckDB).

_REPORT_CLEAN = """
sa AS (SELECT id_assessment, id_student, date_submitted, is_banked,
              CAST(CASE WHEN score = '?' THEN NULL ELSE score END AS DOUBLE) AS score FROM student_assessment),
aa AS (SELECT code_module, code_presentation, id_assessment, assessment_type,
              CAST(CASE WHEN date = '?' THEN NULL ELSE date END AS DOUBLE) AS date, weight FROM assessments),
submissions_enriched AS (
  SELECT s.id_assessment, s.id_student, s.date_submitted, s.is_banked, s.score, a.code_module,
         a.code_presentation, a.assessment_type, a.date, a.weight,
         CASE WHEN s.date_submitted > a.date THEN 1 ELSE 0 END AS is_late
  FROM sa s LEFT JOIN aa a ON s.id_assessment = a.id_assessment),
report_rollup AS (
  SELECT code_module, code_presentation, id_student,
         count(score) AS n_assessments_submitted, avg(score) AS avg_score,
         CAST(sum(is_late) AS BIGINT) AS n_late_submissions,
         CAST(coalesce(sum(is_banked), 0) AS BIGINT) AS n_banked_assessments,
         CASE WHEN sum(weight) FILTER (WHERE score IS NOT NULL) > 0
              THEN sum(score * weight) FILTER (WHERE score IS NOT NULL)
                   / sum(weight) FILTER (WHERE score IS NOT NULL) END AS weighted_avg_score
  FROM submissions_enriched
  WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_student IS NOT NULL
  GROUP BY code_module, code_presentation, id_student),
report_features AS (
  SELECT i.code_module, i.code_presentation, i.id_student, i.gender, i.region, i.highest_education,
         CASE WHEN i.imd_band = '?' THEN NULL ELSE i.imd_band END AS imd_band, i.age_band,
         i.num_of_prev_attempts, i.studied_credits, i.disability, i.final_result,
         coalesce(r.n_assessments_submitted, 0) AS n_assessments_submitted, r.avg_score,
         coalesce(r.n_late_submissions, 0) AS n_late_submissions,
         coalesce(r.n_banked_assessments, 0) AS n_banked_assessments, r.weighted_avg_score,
         c.module_presentation_length AS course_length_days,
         CASE WHEN i.final_result IN ('Pass', 'Distinction') THEN 1 ELSE 0 END AS label_pass
  FROM student_info i
  LEFT JOIN report_rollup r ON i.code_module = r.code_module AND i.code_presentation = r.code_presentation
                           AND i.id_student = r.id_student
  LEFT JOIN courses c ON i.code_module = c.code_module AND i.code_presentation = c.code_presentation)"""

SUBMISSIONS_ENRICHED_SQL = f"WITH {_REPORT_CLEAN}\nSELECT * FROM submissions_enriched"
REPORT_ROLLUP_SQL = f"WITH {_REPORT_CLEAN}\nSELECT * FROM report_rollup"
REPORT_FEATURES_SQL = f"WITH {_REPORT_CLEAN}\nSELECT * FROM report_features"
REPORT_FEATURES_FULL_SQL = f"""WITH {_REPORT_CLEAN},
eng AS (SELECT code_module, code_presentation, id_student, count(DISTINCT date) AS n_active_days,
               CAST(coalesce(sum(sum_click), 0) AS BIGINT) AS total_clicks,
               count(DISTINCT id_site) AS n_distinct_materials_accessed
        FROM student_vle
        WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_student IS NOT NULL
        GROUP BY 1, 2, 3)
SELECT f.*, r.date_registration, r.date_unregistration, e.n_active_days, e.total_clicks,
       e.n_distinct_materials_accessed
FROM report_features f
LEFT JOIN student_registration r ON f.code_module = r.code_module
     AND f.code_presentation = r.code_presentation AND f.id_student = r.id_student
LEFT JOIN eng e ON f.code_module = e.code_module AND f.code_presentation = e.code_presentation
     AND f.id_student = e.id_student"""


def _match(c: str) -> str:
    a = f"round_even(CAST(l.{c} AS DOUBLE) * 10, 0) / 10"
    b = f"round_even(CAST(r.{c} AS DOUBLE) * 10, 0) / 10"
    return f"count(*) FILTER (WHERE ({a}) IS NOT DISTINCT FROM ({b}))"


RECONCILE_BUILDS_SQL = marts.with_mart(f""", {_REPORT_CLEAN.strip()},
pairs AS (
  SELECT {', '.join(_match(c) + f' AS m_{c}' for c in RECONCILED)}, count(*) AS n_pairs
  FROM report_features l JOIN student_success_features r
    ON l.code_module = r.code_module AND l.code_presentation = r.code_presentation
   AND l.id_student = r.id_student)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CASE WHEN n_pairs > 0 THEN m_{c} * 100.0 / n_pairs END AS match_pct, "
    f"n_pairs FROM pairs" for c in RECONCILED))
