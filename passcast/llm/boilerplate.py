"""Removing lines that many sites share.

A HyperLogLog sketch for each line estimates on how many sites it stands.
Lines far above the threshold go, lines far below it stay, and those near it
are counted exactly first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.llm.rows import checkpointed, documents, packed, stored

#: Sites from which a line is boilerplate.
SITES = 10

#: Relative error of a sketch, and how far from the threshold an estimate is trusted.
SKETCH_ERROR, TRUSTED = 0.1, 2.0


def without_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", sites: int = SITES) -> DataFrame:
    """Remove from every text the lines that stand on at least ``sites`` sites.

    Returns ``document``, ``clean_text``, ``n_lines`` and ``removed_lines``
    (places from 0, in order), one row for each input row.  Blank lines stay
    and are not counted as shared.  A missing text stays missing and has no
    lines.  A missing site counts for nothing.
    """
    rows = stored(packed(docs).select(F.monotonically_increasing_id().alias("row_id"), "document"), "lines")
    lines = F.split(F.col(f"document.{text}"), "\n")
    placed = rows.select("row_id", F.col(f"document.{site}").alias("site"), F.posexplode(lines).alias("place", "line"))
    placed = placed.where(F.col("line").rlike(r"\S")).select("row_id", "site", "place", F.xxhash64("line").alias("line"))
    spread = placed.groupBy("line").agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("about"))
    spread = checkpointed(spread.where(F.col("about") >= sites / TRUSTED))
    near = F.col("about") < sites * TRUSTED
    exact = (placed.join(spread.where(near), "line").groupBy("line", "site").count()
             .groupBy("line").agg(F.count("site").alias("exact")).where(F.col("exact") >= sites))
    shared = spread.where(~near).select("line").union(exact.select("line"))
    removed = placed.join(shared, "line").groupBy("row_id").agg(F.array_sort(F.collect_list("place")).alias("removed_lines"))
    found = rows.join(removed, "row_id", "left").select(
        "document", lines.alias("lines"), F.coalesce("removed_lines", F.expr("cast(array() as array<int>)")).alias("removed_lines"))
    kept = F.array_except(F.expr("if(size(lines) > 0, sequence(0, size(lines) - 1), cast(array() as array<int>))"), "removed_lines")
    clean = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    return found.select("document", F.when(F.col("lines").isNotNull(), clean).alias("clean_text"),
                        F.greatest(F.size("lines"), F.lit(0)).alias("n_lines"), "removed_lines")


def shared_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand on ten or more sites."""
    docs = documents(spark, folder).select("doc_id", "text", "source")
    return without_boilerplate(docs).select("document.doc_id", "n_lines", "removed_lines", "clean_text")
