"""Mutual information between continuous features and a discrete label.

Nearest-neighbour estimate (Ross, 2014, PLoS ONE 9(2): e87357), in nats:

    I = psi(N) + mean psi(k) - mean psi(N_c) - mean psi(m)

where N_c is the size of the row's class, k = min(3, N_c - 1), and m counts
rows of any class (the row itself included) strictly closer than the row's
k-th nearest same-class neighbour.  One-row classes are left out; a negative
estimate becomes 0.

In one dimension the k nearest same-class neighbours lie among the k rows on
either side in sorted order, and m is a difference of two running counts.
Both are computed with exact positions from partitioned running counts, so no
window ever spans a whole feature: rows are cut into blocks of consecutive
positions, each block also sees k rows of each neighbouring block, and
lag/lead windows run inside blocks.  Ties are broken by a negligible seeded
Gaussian jitter, as is usual for this estimator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passcast.functions.cleaning import digamma_int
from passcast.operators.ranking import running_sum_before
from passcast.operators.stats import long_format

BLOCK = 4096


def mutual_information(df: DataFrame, features: list[str], label: str, k: int = 3,
                       seed: int = 42, jitter: float = 1e-10, block: int = BLOCK,
                       partitions: int | None = None) -> DataFrame:
    """One row per feature: ``feature``, ``mutual_info`` (nats, never negative)."""
    spark = df.sparkSession
    rows = df.where(F.col(label).isNotNull()).withColumn("_rid", F.monotonically_increasing_id())
    longf = long_format(rows, features, ["_rid", label]).where(F.col("value").isNotNull())
    scale = longf.groupBy("feature").agg(
        F.greatest(F.lit(1.0), F.avg(F.abs("value"))).alias("_scale"))
    longf = (longf.join(F.broadcast(scale), "feature")
             .withColumn("x", F.col("value") + F.lit(jitter) * F.col("_scale") * F.randn(seed))
             .select("_rid", "feature", F.col(label).alias("y"), "x"))
    # Positions are used by several later stages: fix ids and jitter once.
    longf = longf.checkpoint()

    sizes = longf.groupBy("feature", "y").agg(F.count(F.lit(1)).alias("n_c"))
    # One row per feature and class: small whatever the number of rows.
    kept = (longf.join(F.broadcast(sizes), ["feature", "y"])
            .where(F.col("n_c") > 1)
            .withColumn("k_eff", F.least(F.lit(k), F.col("n_c") - 1)))
    ranked = running_sum_before(kept, ["feature", "y"], ["x", "_rid"], out="pos",
                                partitions=partitions)

    # k-th nearest same-class neighbour: blocks of consecutive positions plus
    # k halo rows from each neighbouring block.
    blocks = ranked.withColumn("blk", F.floor(F.col("pos") / block)).withColumn(
        "off", F.col("pos") - F.col("blk") * block)
    home = blocks.withColumn("home", F.lit(True))
    below = (blocks.where(F.col("off") < k).withColumn("blk", F.col("blk") - 1)
             .withColumn("home", F.lit(False)))
    above = (blocks.where(F.col("off") >= block - k).withColumn("blk", F.col("blk") + 1)
             .withColumn("home", F.lit(False)))
    framed = home.unionByName(below).unionByName(above)
    w = Window.partitionBy("feature", "y", "blk").orderBy("pos")
    gaps = [F.abs(F.col("x") - F.lag("x", j).over(w)) for j in range(1, k + 1)] + \
           [F.abs(F.col("x") - F.lead("x", j).over(w)) for j in range(1, k + 1)]
    near = framed.select(
        "_rid", "feature", "y", "x", "n_c", "k_eff", "home",
        F.array_sort(F.array_compact(F.array(*gaps))).alias("_d"))
    radius = near.where("home").select(
        "_rid", "feature", "x", "n_c", "k_eff",
        F.element_at("_d", F.col("k_eff").cast("int")).alias("r"))
    radius = radius.checkpoint()

    # m = #(x_j < x + r) - #(x_j <= x - r) over kept rows of every class.
    # Query points sort before equal data for "<" and after them for "<=".
    # x + r can round past the neighbour that defines r, so the radius is
    # shrunk by a relative 1e-12 to keep that neighbour out.
    radius = radius.withColumn("r", F.col("r") * (1.0 - 1e-12))
    data = kept.select("feature", "x", F.lit(0).alias("t"), F.col("_rid"),
                       F.lit(1).alias("wt"), F.lit(None).cast("long").alias("q"))
    upper = radius.select("feature", (F.col("x") + F.col("r")).alias("x"), F.lit(-1).alias("t"),
                          F.col("_rid"), F.lit(0).alias("wt"), F.col("_rid").alias("q"))
    lower = radius.select("feature", (F.col("x") - F.col("r")).alias("x"), F.lit(1).alias("t"),
                          F.col("_rid"), F.lit(0).alias("wt"), F.col("_rid").alias("q"))
    events = running_sum_before(data.unionByName(upper).unionByName(lower), ["feature"],
                                ["x", "t", "_rid"], weight=F.col("wt"), out="cnt",
                                partitions=partitions)
    m = (events.where(F.col("q").isNotNull())
         .groupBy("feature", "q")
         .agg(F.sum(F.when(F.col("t") == -1, F.col("cnt")).otherwise(-F.col("cnt"))).alias("m"))
         .withColumnRenamed("q", "_rid"))

    per_row = radius.join(m, ["feature", "_rid"]).select(
        "feature", F.col("k_eff"), F.col("n_c"), F.greatest(F.col("m"), F.lit(1)).alias("m"))
    est = per_row.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(digamma_int("k_eff")).alias("pk"),
        F.avg(digamma_int("n_c")).alias("pn"),
        F.avg(digamma_int("m")).alias("pm"))
    mi = est.select("feature", F.greatest(
        F.lit(0.0), digamma_int("n") + F.col("pk") - F.col("pn") - F.col("pm")).alias("mutual_info"))
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    return names.join(mi, "feature", "left")
