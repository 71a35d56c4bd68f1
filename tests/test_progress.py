import pytest

from passcast.plans import checks, intermediate, marts, progress, staging
from tests.helpers import assert_same_rows, duck_rows

CASES = {
    "engagement_by_week": (progress.run_engagement_by_week, progress.ENGAGEMENT_BY_WEEK_SQL),
    "material_use": (progress.run_material_use, progress.MATERIAL_USE_SQL),
    "missed_assessments": (progress.run_missed_assessments, progress.MISSED_ASSESSMENTS_SQL),
    "progress_snapshots": (progress.run_progress_snapshots, progress.PROGRESS_SNAPSHOTS_SQL),
    "failing_values": (checks.run_failing_values, checks.FAILING_VALUES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_reference_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    fn, sql = CASES[name]
    cols, rows = duck_rows(base, sql)
    assert_same_rows(fn(spark, base), rows, cols)


def test_snapshots_after_the_last_day_equal_the_feature_table(spark, data_root):
    base = f"{data_root}/sf0.001"
    snapshots = progress.progress_snapshots(
        staging.staged(spark, base, "stg_student_info"), staging.staged(spark, base, "stg_student_registration"),
        intermediate.run_assessment_joined(spark, base), staging.staged(spark, base, "stg_student_vle"), (10_000,))
    columns = snapshots.drop("cutoff_day", "is_unregistered").columns
    expected = marts.feature_table(spark, base).select(*columns).distinct()
    assert_same_rows(snapshots.select(*columns), [tuple(r) for r in expected.collect()], columns)


def test_failing_values_add_up_to_the_suite(spark, data_root):
    base = f"{data_root}/odd"
    suite = {(r.model, r.column_name, r.check_name): r.failures
             for r in checks.quality_suite(checks.stored_models_from(spark, base)).where("failures > 0").collect()}
    found: dict = {}
    for r in checks.run_failing_values(spark, base).collect():
        key = (r.model, r.column_name, r.check_name)
        found[key] = found.get(key, 0) + (r.n_rows if r.check_name in ("not_null", "relationships") else 1)
    assert found == suite
