import pytest

from passcast.plans import audits, checks
from tests.helpers import assert_same_rows, duck_rows

CASES = {
    "staging_checks": (checks.run_staging_checks, checks.STAGING_CHECKS_SQL),
    "model_checks": (checks.run_model_checks, checks.MODEL_CHECKS_SQL),
    "acceptance_checks": (checks.run_acceptance_checks, checks.ACCEPTANCE_CHECKS_SQL),
    "table_shapes": (audits.run_table_shapes, audits.TABLE_SHAPES_SQL),
    "sentinel_audit": (audits.run_sentinel_audit, audits.SENTINEL_AUDIT_SQL),
    "duplicate_rows": (audits.run_duplicate_rows, audits.DUPLICATE_ROWS_SQL),
    "orphan_rows": (audits.run_orphan_rows, audits.ORPHAN_ROWS_SQL),
    "null_profile": (audits.run_null_profile, audits.NULL_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    fn, sql = CASES[name]
    cols, rows = duck_rows(base, sql)
    assert_same_rows(fn(spark, base), rows, cols)


def test_check_counts(spark, data_root):
    assert len(checks.STAGING_CHECKS) == 21
    assert len(checks.MODEL_CHECKS) == 17
