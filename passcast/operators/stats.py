"""Column statistics as single aggregates: descriptive statistics, median
imputation, z-scores, Pearson and Spearman correlation with a label.

Per-column results are aggregated in one pass over the wide table and then
unpivoted to one row per feature; only these small results are joined back
to rows, and as a one-row broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passcast.operators.ranking import running_sum_before


def _unpivot(row: DataFrame, features: list[str], stats: list[str]) -> DataFrame:
    """One-row table with columns ``{stat}__{i}`` → one row per feature."""
    items = [F.struct(F.lit(f).alias("feature"),
                      *[F.col(f"{s}__{i}").cast("double").alias(s) for s in stats])
             for i, f in enumerate(features)]
    return row.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def exact_medians(df: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature with known values: ``feature``, ``median``.

    A global ``median`` keeps every distinct value in one task.  Here values
    are counted first, and running counts over the sorted values find the one
    or two in the middle.
    """
    counted = long_format(df, features, []).where(F.col("value").isNotNull()).groupBy(
        "feature", "value").agg(F.count(F.lit(1)).alias("n_v"))
    below = running_sum_before(counted, ["feature"], ["value"], weight=F.col("n_v"), out="below")
    totals = below.groupBy("feature").agg(F.sum("n_v").alias("n"))
    lower, upper = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    end = F.col("below") + F.col("n_v")
    # One row per feature: small whatever the number of rows.
    middle = below.join(F.broadcast(totals), "feature").where((end > lower) & (F.col("below") <= upper))
    return middle.groupBy("feature").agg(((F.min("value") + F.max("value")) / 2).alias("median"))


def median_row(df: DataFrame, features: list[str]) -> DataFrame:
    """The exact medians as one row of columns ``_m0``, ``_m1``, ... in the order of ``features``."""
    return exact_medians(df, features).agg(*[
        F.max(F.when(F.col("feature") == f, F.col("median"))).alias(f"_m{i}")
        for i, f in enumerate(features)])


def describe(df: DataFrame, features: list[str]) -> DataFrame:
    """Mean, exact median, sample std, min, max, population skewness and excess kurtosis."""
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"mean__{i}"), F.stddev_samp(x).alias(f"std__{i}"), F.min(x).alias(f"min__{i}"),
                 F.max(x).alias(f"max__{i}"), F.stddev_pop(x).alias(f"sdp__{i}"),
                 F.skewness(x).alias(f"skew__{i}"), F.kurtosis(x).alias(f"kurt__{i}")]
    row = df.agg(*aggs)
    for i in range(len(features)):
        row = (row.withColumn(f"skewness__{i}", F.when(F.col(f"sdp__{i}") > 0, F.col(f"skew__{i}")))
               .withColumn(f"kurtosis__{i}", F.when(F.col(f"sdp__{i}") > 0, F.col(f"kurt__{i}"))))
    moments = _unpivot(row, features, ["mean", "std", "min", "max", "skewness", "kurtosis"])
    return moments.join(exact_medians(df, features), "feature", "left").select(
        "feature", "mean", "median", "std", "min", "max", "skewness", "kurtosis")


def impute_median(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Features as doubles with NULLs replaced by the exact column median."""
    return df.crossJoin(F.broadcast(median_row(df, features))).select(
        *keep, *[F.coalesce(F.col(f).cast("double"), F.col(f"_m{i}")).alias(f)
                 for i, f in enumerate(features)])


def standardize(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """(x - mean) / population std; a constant column becomes 0."""
    moments = df.agg(*[F.avg(f).alias(f"_mu{i}") for i, f in enumerate(features)],
                     *[F.stddev_pop(f).alias(f"_sd{i}") for i, f in enumerate(features)])
    cols = []
    for i, f in enumerate(features):
        sd, mu = F.col(f"_sd{i}"), F.col(f"_mu{i}")
        cols.append(F.when(sd == 0, F.when(F.col(f).isNotNull(), F.lit(0.0)))
                    .otherwise((F.col(f) - mu) / sd).alias(f))
    return df.crossJoin(F.broadcast(moments)).select(*keep, *cols)


def _corr(x: Column, y: Column) -> Column:
    """Pearson r; NULL (not an error) when either side is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def pearson_with(df: DataFrame, features: list[str], label: str) -> DataFrame:
    y = F.col(label).cast("double")
    row = df.agg(*[_corr(F.col(f).cast("double"), y).alias(f"pearson__{i}")
                   for i, f in enumerate(features)])
    return _unpivot(row, features, ["pearson"])


def long_format(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Wide features → rows of (keep..., feature, value)."""
    items = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
             for f in features]
    return df.select(*keep, F.explode(F.array(*items)).alias("_fv")).select(
        *keep, "_fv.feature", "_fv.value")


def spearman_with_binary(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Spearman correlation of each feature with a 0/1 label, ties sharing average ranks.

    Rows are reduced to one row per (feature, value) with its total and
    positive-label counts; average ranks come from exact running counts over
    that table, and the rank correlation from sums over it -- no per-row
    rank is ever joined back.
    """
    longf = long_format(df.where(F.col(label).isNotNull()), features, [label])
    per_value = longf.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n_v"),
        F.count_if(F.col(label) == 1).alias("n1_v"))
    ranked = running_sum_before(per_value, ["feature"], ["value"], weight=F.col("n_v"),
                                out="below")
    ranked = ranked.withColumn("r", F.col("below") + (F.col("n_v") + 1) / 2.0)
    sums = ranked.groupBy("feature").agg(
        F.sum("n_v").alias("n"), F.sum("n1_v").alias("n1"),
        F.sum(F.col("n_v") * F.col("r")).alias("sx"),
        F.sum(F.col("n_v") * F.col("r") * F.col("r")).alias("sxx"),
        F.sum(F.col("n1_v") * F.col("r")).alias("sx1"))
    n, n1 = F.col("n").cast("double"), F.col("n1").cast("double")
    n0 = n - n1
    ry0, ry1 = (n0 + 1) / 2.0, n0 + (n1 + 1) / 2.0
    sy = n0 * ry0 + n1 * ry1
    syy = n0 * ry0 * ry0 + n1 * ry1 * ry1
    sxy = (F.col("sx") - F.col("sx1")) * ry0 + F.col("sx1") * ry1
    cov = sxy / n - (F.col("sx") / n) * (sy / n)
    vx = F.col("sxx") / n - (F.col("sx") / n) ** 2
    vy = syy / n - (sy / n) ** 2
    rho = F.when((vx > 1e-12 * F.col("sxx") / n) & (n1 > 0) & (n0 > 0),
                 cov / F.sqrt(vx * vy))
    out = sums.select("feature", rho.alias("spearman"))
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(out, "feature", "left")


def approx_quantiles(df: DataFrame, features: list[str], probs: list[float],
                     names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per feature, ``percentile_approx`` at ``probs`` (values that occur in the column)."""
    row = df.agg(*[F.percentile_approx(F.col(f).cast("double"), probs, accuracy).alias(f"q__{i}")
                   for i, f in enumerate(features)])
    items = [F.struct(F.lit(f).alias("feature"),
                      *[F.col(f"q__{i}")[j].alias(n) for j, n in enumerate(names)])
             for i, f in enumerate(features)]
    return row.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def normalize_abs(scores: DataFrame, col: str, out: str) -> DataFrame:
    """(|s| - min|s|) / (max|s| - min|s|) over the rows; NULL if all equal or s is NULL.

    The input is a per-feature table (a handful of rows), so a global window is fine.
    """
    from pyspark.sql import Window
    w = Window.partitionBy()
    a = F.abs(F.col(col))
    lo, hi = F.min(a).over(w), F.max(a).over(w)
    return scores.withColumn(out, F.when(hi > lo, (a - lo) / (hi - lo)))


def rank_features(scores: DataFrame, by: str, ascending: bool = False,
                  name: str = "feature") -> DataFrame:
    """Adds ``rank`` (1, 2, ...) by ``by``; ties by feature name, NULL scores last.

    For per-feature tables (a handful of rows), so a global window is fine.
    """
    from pyspark.sql import Window
    key = F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()
    return scores.withColumn("rank", F.row_number().over(
        Window.partitionBy().orderBy(key, F.col(name).asc())).cast("int"))


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
