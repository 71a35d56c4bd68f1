"""Physical-plan properties: built-in expressions only, pruned scans, partitioned windows."""

import re

import pytest

from passcast.plans import audits, checks, intermediate, marts, relevance, report


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = {
    "student_success_features": marts.run_completer_label,
    "engagement_rollup": intermediate.run_engagement_rollup,
    "quality_checks": checks.run_staging_checks,
    "reconcile_builds": report.run_reconcile_builds,
    "spearman_with_label": relevance.run_spearman_with_label,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_evaluation(spark, data_root, name):
    plan = plan_text(QUERIES[name](spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_placeholder_audit_reads_only_audited_columns(spark, data_root):
    plan = plan_text(audits.run_sentinel_audit(spark, f"{data_root}/sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    for s in schemas:
        assert len(s.split(",")) == 1, s


def test_windows_are_partitioned(spark, data_root):
    plan = plan_text(relevance.run_spearman_with_label(spark, f"{data_root}/sf0.001"))
    for line in plan.splitlines():
        if "Window [" in line and "_bounds" not in line:
            # Every window over data rows names a partition key.
            assert re.search(r"\], \[[^\]]+\], \[", line), line
