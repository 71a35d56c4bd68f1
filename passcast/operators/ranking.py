"""Exact running counts over a sorted order, without a single-partition window.

A window ordered over a whole group runs in one task.  Here Spark range-partitions
the rows on the complete sort order, so even a group of equal values is cut; a
table with one row per partition and group gives each part's exact offset, and a
window *within* each part finishes the count.  The result is exact: the
partition bounds only decide where the work is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passcast.session import shared_dir


def running_sum_before(df: DataFrame, group_cols: list[str], order_cols: list[str],
                       weight: Column | None = None, out: str = "_before",
                       partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the sum of ``weight`` (default 1) over rows of the same group
    that sort strictly before this row by ``order_cols``.

    ``order_cols`` must order rows totally within a group.  ``partitions``
    defaults to ``spark.sql.shuffle.partitions``.  The placed rows are
    checkpointed, because range bounds are sampled anew by every computation.
    """
    shared_dir(df.sparkSession)
    order = [*group_cols, *order_cols]
    weighted = df.withColumn("_w", weight if weight is not None else F.lit(1))
    ranged = (weighted.repartitionByRange(partitions, *order) if partitions
              else weighted.repartitionByRange(*order))
    placed = ranged.withColumn("_part", F.spark_partition_id()).checkpoint()

    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*group_cols, "_part").agg(F.sum("_w").alias("_total")).select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)], F.col("_part").alias("_p"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_part", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    counted = placed.withColumn("_in", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    same = F.col("_part") == F.col("_p")
    for i, c in enumerate(group_cols):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return counted.join(offsets, same).select(*df.columns, (F.col("_off") + F.col("_in")).alias(out))
