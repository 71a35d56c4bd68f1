import pytest

from passcast.plans import intermediate, marts, staging
from tests.helpers import assert_same_rows, duck_rows

CASES = {
    "stg_courses": (staging.run_stg_courses, staging.STAGING_SQL["stg_courses"]),
    "stg_assessments": (staging.run_stg_assessments, staging.STAGING_SQL["stg_assessments"]),
    "stg_student_info": (staging.run_stg_student_info, staging.STAGING_SQL["stg_student_info"]),
    "stg_student_registration": (staging.run_stg_student_registration,
                                 staging.STAGING_SQL["stg_student_registration"]),
    "stg_student_assessment": (staging.run_stg_student_assessment,
                               staging.STAGING_SQL["stg_student_assessment"]),
    "stg_vle": (staging.run_stg_vle, staging.STAGING_SQL["stg_vle"]),
    "stg_student_vle": (staging.run_stg_student_vle, staging.STAGING_SQL["stg_student_vle"]),
    "registration_clean": (intermediate.run_registration_clean,
                           intermediate.REGISTRATION_CLEAN_QUERY_SQL),
    "assessment_joined": (intermediate.run_assessment_joined,
                          intermediate.ASSESSMENT_JOINED_QUERY_SQL),
    "assessment_rollup": (intermediate.run_assessment_rollup,
                          intermediate.ASSESSMENT_ROLLUP_QUERY_SQL),
    "engagement_rollup": (intermediate.run_engagement_rollup,
                          intermediate.ENGAGEMENT_ROLLUP_QUERY_SQL),
    "dim_courses": (marts.run_dim_courses, marts.DIM_COURSES_QUERY_SQL),
    "student_success_features": (marts.run_student_success_features,
                                 marts.STUDENT_SUCCESS_FEATURES_QUERY_SQL),
    "completer_label": (marts.run_completer_label, marts.COMPLETER_LABEL_SQL),
    "has_scored_assessment": (marts.run_has_scored_assessment, marts.HAS_SCORED_ASSESSMENT_SQL),
    "impute_weighted_score": (marts.run_impute_weighted_score, marts.IMPUTE_WEIGHTED_SCORE_SQL),
    "distinct_labels": (marts.run_distinct_labels, marts.DISTINCT_LABELS_SQL),
    "mart_preview": (marts.run_mart_preview, marts.MART_PREVIEW_SQL),
    "course_run_outcomes": (marts.run_course_run_outcomes, marts.COURSE_RUN_OUTCOMES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    fn, sql = CASES[name]
    cols, rows = duck_rows(base, sql)
    assert_same_rows(fn(spark, base), rows, cols)


def test_approximate_rollup_within_bounds(spark, data_root):
    from pyspark.sql import functions as F
    base = f"{data_root}/odd"
    key = ["code_module", "code_presentation", "id_student"]
    e = intermediate.run_engagement_rollup(spark, base).alias("e")
    a = intermediate.run_engagement_rollup_approx(spark, base).alias("a")
    j = e.join(a, [e[k].eqNullSafe(a[k]) for k in key])
    assert j.count() == e.count() == a.count()
    for c in ["n_distinct_materials_accessed", "n_active_days"]:
        ex, ap = F.col(f"e.{c}"), F.col(f"a.{c}")
        tight = F.when(ex <= 20, ap == ex).otherwise(F.abs(ap - ex) <= 0.05 * ex)
        loose = F.abs(ap - ex) <= 0.15 * ex
        r = j.agg(F.count(F.lit(1)).alias("n"), F.count_if(~tight).alias("t"),
                  F.count_if(~loose).alias("l"), F.count_if((ex == 0) != (ap == 0)).alias("z")).first()
        assert r.t <= 0.01 * r.n and r.l == 0 and r.z == 0
    same = ["total_clicks", "first_interaction_day", "last_interaction_day"]
    assert j.where(" OR ".join(f"NOT (e.{c} <=> a.{c})" for c in same)).count() == 0
