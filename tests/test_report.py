import pytest

from passcast.plans import report
from tests.helpers import assert_same_rows, duck_rows

CASES = {
    "submissions_enriched": (report.run_submissions_enriched, report.SUBMISSIONS_ENRICHED_SQL),
    "report_rollup": (report.run_report_rollup, report.REPORT_ROLLUP_SQL),
    "report_features": (report.run_report_features, report.REPORT_FEATURES_SQL),
    "report_features_full": (report.run_report_features_full, report.REPORT_FEATURES_FULL_SQL),
    "reconcile_builds": (report.run_reconcile_builds, report.RECONCILE_BUILDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    fn, sql = CASES[name]
    cols, rows = duck_rows(base, sql)
    assert_same_rows(fn(spark, base), rows, cols)
