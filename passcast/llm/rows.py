"""Row identity, stored intermediate tables and exact ranks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passcast.session import shared_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed(docs: DataFrame) -> DataFrame:
    """All columns of a row in one struct column named ``document``."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"))


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, written to the shared checkpoint folder and read from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows as a compressed table in the shared folder, for tables that hold texts.

    Row numbers made by ``monotonically_increasing_id`` are fixed once written,
    also when an executor is lost later.
    """
    path = f"{shared_dir(df.sparkSession)}/passcast/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked(df: DataFrame, key: str, rank: str = "rank") -> DataFrame:
    """Number the rows of each key from 0 without gaps, in no particular order.

    Rows are numbered within the partitions in which they lie and then shifted
    by the counts of earlier partitions.  No task gets more rows of a key than
    one partition holds, however frequent the key is.
    """
    held = checkpointed(df.withColumn("_part", F.spark_partition_id())
                        .withColumn("_place", F.monotonically_increasing_id()))
    counts = held.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = counts.select(key, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(key, "_part").orderBy("_place")
    return (held.withColumn("_row", F.row_number().over(within) - 1)
            .join(shift, [key, "_part"])
            .withColumn(rank, (F.col("_row") + F.col("_shift")).cast("long"))
            .drop("_part", "_place", "_row", "_shift"))


def followed(df: DataFrame, *order: str) -> DataFrame:
    """Add to each row the one that follows it, as a struct column ``next``; the first row follows the last.

    Rows are dealt into ranges of ``order``, and each range also gets the first
    row of the one after it, so rows move once and no task holds more than a
    range.  A missing value comes first.  Among rows equal in all columns of
    ``order`` the next one is any of them.
    """
    key = F.struct(*order)
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lows = checkpointed(df.select(key.alias("key")).repartitionByRange(ranges, "key")
                        .groupBy(F.spark_partition_id()).agg(F.min("key").alias("low"))
                        .agg(F.sort_array(F.collect_list("low")).alias("lows")))
    held = df.select(F.struct(*df.columns).alias("row"), key.alias("key")).crossJoin(F.broadcast(lows))
    # The last range that starts at the row or before it, found by halving steps.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(ranges.bit_length()))])
    at = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get("lows", at + step) <= F.col("key"), at + step).otherwise(at))
    held = held.withColumn("range", at)
    own = F.struct("range", F.lit(False).alias("copy"))
    before = F.struct(F.pmod(F.col("range") - 1, F.size("lows")).alias("range"), F.lit(True).alias("copy"))
    first = F.get("lows", F.col("range")) == F.col("key")
    dealt = held.select("row", "key", F.explode(F.when(first, F.array(own, before)).otherwise(F.array(own))).alias("at"))
    order_in_range = Window.partitionBy("at.range").orderBy("at.copy", "key")
    return dealt.withColumn("next", F.lead("row").over(order_in_range)).where("not at.copy").select("row.*", "next")
