"""Dealing documents into shards of equal size that keep linked documents together.

Balanced label propagation: in every round the members of a link look at the
shards of their neighbours and move to the most common ones that have room.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passcast.llm.rows import checkpointed, documents, packed, ranked

SHARDS = 24

#: The share of rows that must be free to give way; with fewer unlinked rows, shards may overflow while rows move.
SLACK = 0.05


def balanced_shards(rows: DataFrame, link: str = "link", shards: int = SHARDS) -> DataFrame:
    """``document``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) for each row.

    Rounds go on as long as fewer links are cut.  Rows with the same ``link`` are neighbours; a null link has none.  Counts
    of any two shards differ by one at most.  A link with more rows than a
    shard holds is spread over few shards.  An empty table gives no rows.
    """
    row_id = F.monotonically_increasing_id()
    all_rows = checkpointed(packed(rows).select("document", F.col(f"document.{link}").alias("link"), row_id.alias("_id"), F.lit(0).alias("_all")))
    link = "link"
    total = all_rows.count()
    size = [total // shards + (s < total % shards) for s in range(shards)]
    numbers = lambda values: F.array(*[F.lit(int(v)) for v in values])
    linked = all_rows.where(F.col(link).isNotNull()).groupBy(link).count().where("count > 1").select(link)
    members = ranked(all_rows.join(linked, link).select("_id", link), link, "place")
    state = checkpointed(members.withColumn("shard", F.pmod(F.col("_id") + F.shiftright("_id", 33), F.lit(shards)).cast("int")))
    slack = max(0.0, SLACK - 1 + state.count() / max(1, total))
    popular = Window.partitionBy(link).orderBy(F.desc("count"), F.xxhash64(link, "shard"))
    joined, best = -1, state
    while True:
        votes = checkpointed(state.groupBy(link, "shard").count())
        # Pairs of linked rows in one shard, each counted twice, and the rows themselves.
        together = votes.agg(F.sum(F.col("count").cast("decimal(19,0)") * F.col("count"))).first()[0] or 0
        if together <= joined:
            break
        joined, best = together, state
        loads = dict(votes.groupBy("shard").agg(F.sum("count")).collect())
        room = [max(0, int(n * (1 + slack)) - loads.get(s, 0)) for s, n in enumerate(size)]
        # Neighbours that stay in a shard take no new room there.
        votes = votes.withColumn("free", F.get(numbers(room), F.col("shard")) + F.col("count"))
        wanted = votes.select(F.col(link).alias("_link"), F.col("shard").alias("to"),
                              F.sum("free").over(popular).alias("until"), "free")
        wish = state.join(wanted, (F.col(link) == F.col("_link")) & (F.col("place") < F.col("until"))
                          & (F.col("place") >= F.col("until") - F.col("free"))).where("shard <> to")
        moved = checkpointed(ranked(wish.select("_id", "to"), "to")
                             .where(F.col("rank") < F.get(numbers(room), F.col("to"))).select("_id", "to"))
        if moved.isEmpty():
            break
        state = checkpointed(state.join(moved, "_id", "left").select(
            "_id", link, "place", F.coalesce("to", "shard").alias("shard")))
    settled = checkpointed(ranked(best, "shard").where(F.col("rank") < F.get(numbers(size), F.col("shard")))
                           .select("_id", "shard"))
    loads = dict(settled.groupBy("shard").count().collect())
    # All other rows fill the shards, in order of their numbers.
    filled = [sum(size[i] - loads.get(i, 0) for i in range(s + 1)) for s in range(shards)]
    others = ranked(all_rows.join(settled, "_id", "left_anti").select("_id", "_all"), "_all").select(
        "_id", F.size(F.filter(numbers(filled), lambda n: n <= F.col("rank"))).alias("shard"))
    return ranked(all_rows.join(settled.union(others), "_id").select("document", "shard"), "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards with equal numbers of rows; equal texts lie together."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("link"))
    return balanced_shards(rows).select(
        "document.doc_id", "document.size", "document.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
