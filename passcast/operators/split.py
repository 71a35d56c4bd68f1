"""Seeded, exactly stratified splits and folds.

``randomSplit`` and ``sampleBy`` give only approximate shares.  Here every row
gets a seeded 64-bit hash of its content and copy number; within each class,
exact positions in hash order (partitioned running counts, no single-partition
window) decide membership: the first ``quota`` positions of a class form the
test split, and folds deal positions round-robin.  The assignment depends
only on the seed and the row multiset, not on partitioning or row order.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passcast.operators.ranking import running_sum_before

COPY_CHUNK = 100_000


def number_copies(df: DataFrame, out: str = "_copy") -> DataFrame:
    """Each row once per copy, with a copy number 0..c-1 among identical rows.

    Identical rows are counted with a (partially aggregated) group-by and
    re-expanded.  A row repeated more than ``COPY_CHUNK`` times is first cut
    into chunks that are spread over tasks, so even a row holding a third of
    the table is expanded in parallel.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    small = counted.where(F.col("_c") <= COPY_CHUNK).select(
        *cols, F.explode(F.sequence(F.lit(0), F.col("_c") - 1)).alias(out))
    chunks = counted.where(F.col("_c") > COPY_CHUNK).select(
        *cols, "_c",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_c") - 1) / COPY_CHUNK))).alias("_chunk"))
    chunks = chunks.repartition(F.col("_chunk"), *cols)
    start = F.col("_chunk") * COPY_CHUNK
    end = F.least(F.col("_c"), start + COPY_CHUNK) - 1
    large = chunks.select(*cols, F.explode(F.sequence(start, end)).alias(out))
    return small.unionByName(large)


def seeded_hash(cols: list[str], seed: int, copy_col: str = "_copy"):
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col(copy_col))


def stratified_split(df: DataFrame, label: str, test_fraction: float = 0.2, seed: int = 42,
                     id_cols: list[str] | None = None) -> DataFrame:
    """Adds ``split`` ('train' / 'test').

    Exactly ceil(f * n) rows are test; class c gets floor(f * n_c) or one more,
    the extra rows going to the classes with the largest remainders.
    """
    cols = df.columns
    rows = number_copies(df)
    rows = rows.withColumn("_h", seeded_hash(id_cols or cols, seed))
    ranked = running_sum_before(rows, [label], ["_h", *cols, "_copy"], out="_pos")
    quotas = class_quotas(df, label, test_fraction)
    out = ranked.join(F.broadcast(quotas), [label], "left")
    return out.select(*cols, F.when(F.col("_pos") < F.col("_quota"), F.lit("test"))
                      .otherwise(F.lit("train")).alias("split"))


def class_quotas(df: DataFrame, label: str, fraction: float) -> DataFrame:
    """Per class, the number of test rows (a table with one row per class).

    The fraction is applied in exact integer arithmetic (0.2 is 1/5).
    """
    frac = Fraction(fraction).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    scaled = F.col("_n") * F.lit(num)
    everything = Window.partitionBy()
    t = counts.select(label, F.floor(scaled / F.lit(den)).alias("_base"),
                      F.pmod(scaled, F.lit(den)).alias("_rem"), "_n")
    total = F.ceil(F.sum("_n").over(everything) * F.lit(num) / F.lit(den))
    t = t.withColumn("_extra", total - F.sum("_base").over(everything))
    order = Window.partitionBy().orderBy(F.desc("_rem"), F.asc(label))
    t = t.withColumn("_rk", F.row_number().over(order))
    return t.select(label, (F.col("_base") + F.when(F.col("_rk") <= F.col("_extra"), 1)
                            .otherwise(0)).cast("long").alias("_quota"))


def stratified_folds(df: DataFrame, label: str, k: int = 3, seed: int = 42,
                     id_cols: list[str] | None = None) -> DataFrame:
    """Adds ``fold`` (1..k): class counts per fold and fold sizes differ by at most one."""
    cols = df.columns
    rows = number_copies(df)
    rows = rows.withColumn("_h", seeded_hash(id_cols or cols, seed + 1))
    ranked = running_sum_before(rows, [label], ["_h", *cols, "_copy"], out="_pos")
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    prev = Window.partitionBy().orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, F.coalesce(F.sum("_n").over(prev), F.lit(0)).alias("_off"))
    out = ranked.join(F.broadcast(offsets), [label], "left")
    return out.select(*cols, (F.pmod(F.col("_pos") + F.col("_off"), F.lit(k)) + 1)
                      .cast("int").alias("fold"))
