"""A five-student fixture whose expected values were worked out by hand."""

import pytest

from passcast.plans import checks, marts, report
from passcast.plans.staging import ENROLMENT_KEY
from passcast.sources.schemas import RAW_SCHEMAS

M, P = "AAA", "2013J"


@pytest.fixture(scope="module")
def raw(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    return {
        "courses": df("courses", [(M, P, 268)]),
        "assessments": df("assessments", [
            (M, P, 1, "TMA", "10", 10.0), (M, P, 2, "TMA", "20", 30.0),
            (M, P, 3, "CMA", "30", 0.0), (M, P, 4, "Exam", "?", 100.0)]),
        "vle": df("vle", [(100, M, P, "resource", "?", "?"), (101, M, P, "quiz", "1", "2")]),
        "student_info": df("student_info", [
            (M, P, 1, "M", "East", "HE", "10-20", "0-35", 0, 60, "N", "Pass"),
            (M, P, 2, "F", "East", "HE", "0-10%", "0-35", 0, 60, "N", "Distinction"),
            (M, P, 3, "F", "East", "HE", "?", "0-35", 0, 60, "N", "Fail"),
            (M, P, 4, "M", "East", "HE", None, "0-35", 0, 60, "N", "Withdrawn"),
            ("ZZZ", P, 5, "M", "East", "HE", "90-100%", "0-35", 0, 60, "N", "Deferred")]),
        "student_registration": df("student_registration", [
            (M, P, 1, "-30", "?"), (M, P, 2, "0", "?"), (M, P, 3, "?", "?"), (M, P, 4, "5", "12")]),
        "student_assessment": df("student_assessment", [
            (1, 1, 10, 0, "80"), (2, 1, 21, 0, "61"), (4, 1, 250, 0, "?"),
            (3, 2, 29, 1, "90"), (1, 3, 15, 0, "?"), (99, 4, 5, 0, "50")]),
        "student_vle": df("student_vle", [
            (M, P, 1, 100, -2, 3), (M, P, 1, 100, -2, 3), (M, P, 1, 101, -2, 1),
            (M, P, 1, 100, 5, 4), (M, P, 2, 101, 0, 2)]),
    }


@pytest.fixture(scope="module")
def models(raw):
    return marts.build_marts(raw)


def by_student(df, col):
    return {r.id_student: r[col] for r in df.collect()}


EXPECTED = {
    "imd_band": ["10-20%", "0-10%", None, None, "90-100%"],
    "course_length_days": [268, 268, 268, 268, None],
    "date_registration": [-30, 0, None, 5, None],
    "registered_before_course_start": [1, 0, 0, 0, None],
    "is_unregistered": [0, 0, 0, 1, None],
    "n_assessments_submitted": [3, 1, 1, 0, 0],
    "weighted_avg_score": [65.75, None, None, None, None],
    "avg_score": [70.5, 90.0, None, None, None],
    "n_late_submissions": [1, 0, 1, 0, 0],
    "n_banked_assessments": [0, 1, 0, 0, 0],
    "n_active_days": [2, 1, 0, 0, 0],
    "total_clicks": [11, 2, 0, 0, 0],
    "n_distinct_materials_accessed": [2, 1, 0, 0, 0],
    "label_pass": [1, 1, 0, 0, None],
}


@pytest.mark.parametrize("column", sorted(EXPECTED))
def test_feature_table(models, column):
    got = by_student(models["student_success_features"], column)
    assert [got[i] for i in range(1, 6)] == EXPECTED[column]


def test_feature_table_shape(models):
    mart = models["student_success_features"]
    assert mart.columns == marts.FEATURE_COLUMNS
    assert mart.count() == 5


def test_quality_suite_fails_exactly_four(models):
    rows = checks.quality_suite(models).collect()
    assert len(rows) == 38
    failed = sorted((r.model, r.column_name, r.check_name, r.failures)
                    for r in rows if r.status == "fail")
    assert failed == [
        ("stg_student_assessment", "id_assessment", "relationships", 1),
        ("stg_student_info", "final_result", "accepted_values", 1),
        ("student_success_features", "final_result", "accepted_values", 1),
        ("student_success_features", "label_pass", "not_null", 1),
    ]


def test_report_rebuild_and_reconciliation(spark, raw, models):
    from passcast.plans.audits import report_clean
    clean = report_clean(raw)
    rollup = report.report_rollup(report.submissions_enriched(
        clean["student_assessment"], clean["assessments"]))
    rebuild = report.report_features(raw["student_info"], rollup, raw["courses"])
    assert [by_student(rebuild, "n_assessments_submitted")[i] for i in range(1, 6)] == [2, 1, 0, 0, 0]
    assert by_student(rebuild, "label_pass")[5] == 0
    pct = {r.column_name: r.match_pct for r in report.reconcile(
        rebuild, models["student_success_features"], ENROLMENT_KEY, report.RECONCILED).collect()}
    assert pct == {"n_assessments_submitted": 60.0, "label_pass": 80.0, "avg_score": 100.0,
                   "weighted_avg_score": 100.0, "n_late_submissions": 100.0,
                   "n_banked_assessments": 100.0}


def test_documented_extra_columns(models):
    mart = models["student_success_features"]

    def ordered(df, col):
        got = {r.student_presentation_id.split("-")[-1]: r[col] for r in df.collect()}
        return [got[str(i)] for i in range(1, 6)]

    assert ordered(marts.completer_label(mart), "label_pass_excl_withdrawn") == [1, 1, 0, None, None]
    assert ordered(marts.has_scored_assessment(mart), "has_scored_assessment") == [1, 1, 0, 0, 0]
    imputed = marts.impute_weighted_score(mart)
    assert ordered(imputed, "weighted_score_median") == [65.75] * 5
    assert ordered(imputed, "weighted_score_fallback") == [65.75, 90.0, 65.75, 65.75, 65.75]
