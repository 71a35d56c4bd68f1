"""Exact duplicates by distributed most-significant-digit radix partitioning.

Texts are compared without their white space.  Groups of documents are split
by successive stretches of bytes until a group holds one document or its texts
have ended.  What is left in a group at its end is equal byte by byte; no
digest takes part in the comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.llm.rows import checkpointed, documents, packed, stored

WHITE_SPACE = " \t\n\x0b\f\r"

#: Bytes of the first stretch; each later one is this many times longer, up to LONGEST.
FIRST, FACTOR, LONGEST = 64, 16, 1 << 20


def normalized(text):
    """The text without white space; a missing text is empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Group documents with equal texts and choose the one that stays.

    Returns ``document``, ``keep_id``, ``group_size`` and ``kept``, one row for
    each input row.  The row with the most characters in its original text
    stays, then the one with the smallest id; a missing id comes last, and of
    fully repeated rows any one stays.  A missing text counts as empty, and
    empty texts are equal to each other.  An empty table gives an empty table.
    """
    body = F.col(f"document.{text}")
    rows = packed(docs).select(
        "document", F.octet_length(normalized(body)).alias("size"),
        F.substring(normalized(body).cast("binary"), 1, FIRST).alias("head"))
    met = rows.groupBy("size", "head").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    met = checkpointed(met)
    alone = rows.join(met, ["size", "head"], "left_anti").select(
        "document", F.col(f"document.{doc_id}").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    shared = stored(rows.join(met, ["size", "head"], "left_semi")
                    .select(F.monotonically_increasing_id().alias("row_id"), "document", "size", "head"),
                    "copies")
    groups = _split(shared, body)
    best = groups.join(
        shared.select("row_id", F.struct(
            (-F.coalesce(F.char_length(body), F.lit(0))).alias("most"),
            F.col(f"document.{doc_id}").isNull().alias("no_id"),
            F.col(f"document.{doc_id}").alias("id"), F.col("row_id").alias("row")).alias("order")), "row_id")
    best = best.groupBy("group").agg(F.min("order").alias("best"), F.count(F.lit(1)).alias("group_size"))
    chosen = groups.join(best, "group")
    together = shared.join(chosen, "row_id").select(
        "document", F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("best.row")).alias("kept"))
    return alone.unionByName(together)


def _split(shared: DataFrame, body) -> DataFrame:
    """(row_id, group) after all splits; rows of one group have equal texts.

    A group is named by its smallest row.  Rows whose group is single or whose
    texts have ended leave; only the others are looked at again.
    """
    first = shared.groupBy("size", "head").agg(F.min("row_id").alias("group"))
    open_rows = checkpointed(shared.join(first, ["size", "head"]).select("row_id", "group", "size"))
    done = open_rows.where(F.col("size") <= FIRST).select("row_id", "group")
    open_rows = open_rows.where(F.col("size") > FIRST)
    start, width = FIRST, FIRST * FACTOR
    texts = shared.select("row_id", normalized(body).cast("binary").alias("bytes"))
    while not open_rows.isEmpty():
        parts = open_rows.join(texts, "row_id").select(
            "row_id", "group", "size", F.substring("bytes", start + 1, width).alias("part"))
        named = parts.groupBy("group", "part").agg(F.min("row_id").alias("name"), F.count(F.lit(1)).alias("n"))
        split = checkpointed(parts.join(named, ["group", "part"]).select(
            "row_id", F.col("name").alias("group"), "size", "n"))
        start += width
        width = min(width * FACTOR, LONGEST)
        ended = (F.col("size") <= start) | (F.col("n") == 1)
        done = done.union(split.where(ended).select("row_id", "group"))
        open_rows = split.where(~ended).drop("n")
    return done


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: which one of its equal texts stays, and the digest of its text."""
    # The digest is made while a text is read, so that texts need not move for it.
    docs = documents(spark, folder).select(
        "doc_id", "text", F.sha2(normalized(F.col("text")).cast("binary"), 256).alias("text_sha256"))
    return exact_copies(docs).select("document.doc_id", "keep_id", "group_size", "kept", "document.text_sha256")
