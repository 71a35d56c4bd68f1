"""Declarative data checks that count failures.

The four check kinds follow the usual warehouse-test semantics:

* ``not_null``: rows where the column is NULL;
* ``unique``: distinct non-NULL values that occur more than once;
* ``accepted_values``: distinct non-NULL values outside the list (exact text);
* ``relationships``: child rows whose non-NULL value has no parent row.

Checks are fused per model: every ``not_null`` and ``accepted_values`` check
of a model is one aggregate over that model, so a model is scanned once for
them; each ``unique`` check is one grouped count and each relationship one
anti join against the parent's distinct keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = "model string, column_name string, check_name string, failures bigint"


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # not_null | unique | accepted_values | relationships
    values: tuple = field(default=())
    parent: str | None = None
    parent_column: str | None = None


def not_null(model, column):
    return Check(model, column, "not_null")


def unique(model, column):
    return Check(model, column, "unique")


def accepted_values(model, column, values):
    return Check(model, column, "accepted_values", tuple(values))


def relationships(model, column, parent, parent_column):
    return Check(model, column, "relationships", parent=parent, parent_column=parent_column)


def _label(model, column, kind):
    return [F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.lit(kind).alias("check_name")]


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of distinct non-NULL values seen more than once."""
    dup = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .where(F.col("count") > 1))
    return dup.agg(F.count(F.lit(1)).alias("failures"))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows with a non-NULL value that the parent does not hold."""
    keys = parent.select(F.col(parent_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_k"), "left_anti")


def relationship_failures(child: DataFrame, column: str, parent: DataFrame,
                          parent_column: str) -> DataFrame:
    """One row: the number of child rows without a parent."""
    return orphans(child, column, parent, parent_column).agg(F.count(F.lit(1)).alias("failures"))


def _fused_checks(model: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """All not_null and accepted_values checks of one model in one aggregate."""
    aggs = []
    for i, c in enumerate(checks):
        if c.kind == "not_null":
            aggs.append(F.count_if(F.col(c.column).isNull()).alias(f"c{i}"))
        else:
            outside = F.when(F.col(c.column).isNotNull()
                             & ~F.col(c.column).isin(list(c.values)), F.col(c.column))
            aggs.append(F.count_distinct(outside).alias(f"c{i}"))
    row = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check_name"),
                 F.col(f"c{i}").cast("bigint").alias("failures"))
        for i, c in enumerate(checks)]))
    return row.select(stack.alias("r")).select(
        F.lit(model).alias("model"), "r.column_name", "r.check_name", "r.failures")


def run_checks(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One row per check: model, column_name, check_name, failures, status."""
    parts: list[DataFrame] = []
    fused: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in ("not_null", "accepted_values"):
            fused.setdefault(c.model, []).append(c)
    for model, group in fused.items():
        parts.append(_fused_checks(model, models[model], group))
    for c in checks:
        if c.kind == "unique":
            res = unique_failures(models[c.model], c.column)
        elif c.kind == "relationships":
            res = relationship_failures(models[c.model], c.column, models[c.parent],
                                        c.parent_column)
        else:
            continue
        parts.append(res.select(*_label(c.model, c.column, c.kind),
                                F.col("failures").cast("bigint")))
    result = reduce(DataFrame.unionByName, parts)
    return result.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def failing_values(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One row per failed check and offending value: model, column_name, check_name, value, n_rows.

    Per model, ``not_null`` and ``accepted_values`` share one scan; only
    offending rows reach the shuffle.
    """
    parts = []
    for model in dict.fromkeys(c.model for c in checks):
        df, own = models[model], [c for c in checks if c.model == model]
        found = []
        for c in own:
            col = F.col(c.column)
            if c.kind == "not_null":
                bad = col.isNull()
            elif c.kind == "accepted_values":
                bad = col.isNotNull() & ~col.isin(list(c.values))
            else:
                continue
            found.append(F.when(bad, F.struct(
                F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check_name"),
                col.cast("string").alias("value"))))
        if found:
            rows = df.select(F.explode(F.array_compact(F.array(*found))).alias("r")).select("r.*")
            parts.append(rows.groupBy("column_name", "check_name", "value").agg(
                F.count(F.lit(1)).alias("n_rows")).select(F.lit(model).alias("model"), "*"))
        for c in own:
            if c.kind == "unique":
                values = df.where(F.col(c.column).isNotNull()).groupBy(c.column).agg(
                    F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
            elif c.kind == "relationships":
                values = orphans(df, c.column, models[c.parent], c.parent_column).groupBy(
                    c.column).agg(F.count(F.lit(1)).alias("n_rows"))
            else:
                continue
            parts.append(values.select(*_label(model, c.column, c.kind),
                                       F.col(c.column).cast("string").alias("value"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)
