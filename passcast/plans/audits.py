"""The data audit that opens the analysis report: shapes, placeholders,
repeated rows, orphan submissions and the missing-value profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.functions import sentinel_to_null, strict_double
from passcast.operators import audit
from passcast.sources.schemas import RAW_TABLES
from passcast.sources.tables import read_table

# Raw columns known to carry the '?' placeholder, audited in this order.
PLACEHOLDER_COLUMNS = [("assessments", "date"), ("student_assessment", "score"),
                       ("student_info", "imd_band"), ("vle", "week_from")]
DUPLICATE_TABLES = ["student_info", "student_assessment"]


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    return audit.table_shapes({n: tables[n] for n in RAW_TABLES})


def sentinel_audit(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [audit.placeholder_counts(tables[t], t, [c]) for t, c in PLACEHOLDER_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [audit.duplicate_count(tables[t]).select(F.lit(t).alias("table_name"), "n_duplicates")
             for t in DUPLICATE_TABLES]
    return parts[0].unionByName(parts[1])


def orphan_rows(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    return audit.orphan_count(submissions, "id_assessment", assessments, "id_assessment")


def report_clean(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The report's cleaning: '?' becomes missing, then date and score must parse as numbers.

    Unlike staging, junk text here is an error that fails the job.
    """
    out = {}
    if "assessments" in tables:
        out["assessments"] = tables["assessments"].withColumn("date", strict_double("date"))
    if "student_assessment" in tables:
        out["student_assessment"] = tables["student_assessment"].withColumn(
            "score", strict_double("score"))
    if "student_info" in tables:
        out["student_info"] = tables["student_info"].withColumn(
            "imd_band", sentinel_to_null("imd_band"))
    return out


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    c = report_clean(tables)
    return (audit.missing_profile(c["assessments"], "assessments", ["date"])
            .unionByName(audit.missing_profile(c["student_assessment"], "student_assessment",
                                               ["score"]))
            .unionByName(audit.missing_profile(c["student_info"], "student_info", ["imd_band"])))


def _tables(spark: SparkSession, base_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def run_table_shapes(spark, base_dir):
    """Row and column counts of each raw table."""
    return table_shapes(_tables(spark, base_dir))


def run_sentinel_audit(spark, base_dir):
    """'?' placeholder counts in the raw columns that carry them."""
    return sentinel_audit(_tables(spark, base_dir, ["assessments", "student_assessment",
                                                     "student_info", "vle"]))


def run_duplicate_rows(spark, base_dir):
    """Exact repeated rows in the enrolment and submission sources."""
    return duplicate_rows(_tables(spark, base_dir, DUPLICATE_TABLES))


def run_orphan_rows(spark, base_dir):
    """Submissions pointing to no known assessment."""
    t = _tables(spark, base_dir, ["student_assessment", "assessments"])
    return orphan_rows(t["student_assessment"], t["assessments"])


def run_null_profile(spark, base_dir):
    """Missing values per cleaned column after the report's cleaning."""
    return null_profile(_tables(spark, base_dir, ["assessments", "student_assessment",
                                                   "student_info"]))


# Reference SQL (DuckDB).

TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS n_columns FROM {t}"
    for t in RAW_TABLES)

SENTINEL_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE CAST({c} AS VARCHAR) = '?') AS n_placeholders, count(*) AS n_rows "
    f"FROM {t}" for t, c in PLACEHOLDER_COLUMNS)

DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT)"
    f" AS n_duplicates" for t in DUPLICATE_TABLES)

ORPHAN_ROWS_SQL = """
SELECT CAST(count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM assessments a WHERE a.id_assessment IS NOT DISTINCT FROM s.id_assessment))
       AS BIGINT) AS n_orphans,
       count(*) AS n_rows
FROM student_assessment s"""

NULL_PROFILE_SQL = """
SELECT 'assessments' AS table_name, 'date' AS column_name,
       count(*) FILTER (WHERE date IS NULL OR date = '?') AS n_missing, count(*) AS n_rows FROM assessments
UNION ALL
SELECT 'student_assessment', 'score', count(*) FILTER (WHERE score IS NULL OR score = '?'), count(*)
FROM student_assessment
UNION ALL
SELECT 'student_info', 'imd_band', count(*) FILTER (WHERE imd_band IS NULL OR imd_band = '?'), count(*)
FROM student_info"""
