"""Merkle manifests of a dataset, with a proof for every row.

Rows are leaves of one tree for each group, and the groups' roots are leaves
of the top tree.  Only every few levels of nodes are stored.  A proof needs the
nodes between two stored levels as well: they are computed again from the
stored ones of the same aligned subtree, give their siblings, and are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passcast.llm.rows import checkpointed

#: Two to this power neighbouring nodes have one parent.
FAN_BITS = 3

#: Levels from one stored level to the next.  A subtree between them has 512 nodes at most.
LEVELS = 3

FAN = 1 << FAN_BITS
_PATH = "array<struct<left: string, right: string>>"


def row_digest(*columns):
    """The digest of a row's values: each as its byte count, a colon and the value, or ``-`` where it is missing."""
    values = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf, siblings):
    """The root that a leaf and the siblings of its proof lead to."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(siblings):
    """The digest of all siblings of a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _numbered(nodes: DataFrame) -> DataFrame:
    """Add to each node its ``place`` in its group, from 0, and the number ``n`` of the group's nodes.

    Places count on from one range of nodes to the next, so no task needs all nodes of a group.
    """
    order = ["group", "order", "digest"]
    held = checkpointed(nodes.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    ranges = held.groupBy("group", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("held"))
    group = Window.partitionBy("group")
    earlier = F.sum("held").over(group.orderBy("part")) - F.col("held")
    ranges = ranges.select("group", "part", (earlier - F.col("first")).alias("shift"), F.sum("held").over(group).alias("n"))
    return held.join(ranges, ["group", "part"]).select(
        "group", "n", (F.col("row") + F.col("shift")).alias("place"), "digest", "document")


def _parents(level):
    run = lambda i: F.sha2(F.array_join(F.slice(level, i * FAN + 1, F.lit(FAN)), ""), 256)
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FAN).cast("int")), run)


def _subtrees(stored: DataFrame) -> DataFrame:
    """Add the levels above the stored nodes of each subtree, and how many of them the group has."""
    levels = stored.withColumn("level0", F.col("nodes.digest"))
    for i in range(1, LEVELS + 1):
        levels = levels.withColumn(f"level{i}", _parents(F.col(f"level{i - 1}")))
    return levels.withColumn("height", sum((F.col("n") > FAN ** i).cast("int") for i in range(LEVELS)))


def _stored_levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Every stored level of the groups' trees, from the leaves upwards, and the root of each group."""
    levels = []
    while True:
        subtree = F.shiftright("place", FAN_BITS * LEVELS)
        held = checkpointed(nodes.groupBy("group", "n", subtree.alias("subtree")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest", "document"))).alias("nodes")))
        levels.append(held)
        tops = F.array(*[F.get(f"level{i}", F.lit(0)) for i in range(LEVELS + 1)])
        nodes = _subtrees(held).select(
            "group", F.ceil(F.col("n") / FAN ** LEVELS).alias("n"), F.col("subtree").alias("place"),
            F.get(tops, F.col("height")).alias("digest"), F.lit(None).cast("string").alias("document"))
        if (held.agg(F.max("n")).first()[0] or 0) <= FAN ** LEVELS:
            return levels, nodes


def _siblings(place):
    """For each level of a subtree: what is hashed before and after the node that holds the leaf at ``place``."""
    found = []
    for i in range(LEVELS):
        at = F.shiftright(place, FAN_BITS * i)
        own = F.pmod(at, F.lit(FAN))
        level = F.col(f"level{i}")
        found.append(F.struct(F.array_join(F.slice(level, at - own + 1, own), "").alias("left"),
                              F.array_join(F.slice(level, at + 2, FAN - 1 - own), "").alias("right")))
    return F.slice(F.array(*found), F.lit(1), F.col("height"))


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Extend the proofs of the groups' roots (group, path, top) down to each leaf."""
    above = above.withColumn("subtree", F.lit(0).cast("long"))
    for stored in reversed(levels):
        nodes = F.transform("nodes", lambda node, i: F.struct(node.alias("node"), _siblings(i).alias("path")))
        below = _subtrees(stored).select("group", "subtree", F.explode(nodes).alias("leaf"))
        above = below.join(above, ["group", "subtree"]).select(
            "group", F.col("leaf.node.place").alias("subtree"), "leaf.node.digest", "leaf.node.document",
            F.concat("leaf.path", "path").alias("path"), "top")
    return above


def proven_rows(docs: DataFrame, digest: str, group: str, order: str, carried: tuple[str, ...]) -> DataFrame:
    """Build the manifest of all rows and prove each one.

    ``digest`` names the column with a row's digest (see ``row_digest``).  Leaves
    of a group ascend by ``order``, then by digest; a missing order comes first.
    Groups ascend by the bytes of their names; rows without a group form the
    first one.  Returns ``document`` (the ``carried`` columns), ``leaf``,
    ``subroot`` (the root of the group), ``root``, and ``siblings``: for each
    level, from the leaf upwards, the digests that stand left and right of the
    row's node.  Of a single node no parent is made.  Fully repeated rows are
    leaves of their own.  An empty table gives no rows.
    """
    # A mark before each name sets an empty one apart from a missing one.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = checkpointed(docs.select(name.alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"),
                                      F.struct(*carried).alias("document")))
    levels, subroots = _stored_levels(_numbered(leaves))
    groups = subroots.select(F.lit("").alias("group"), F.col("group").alias("order"), "digest", F.col("group").alias("document"))
    top_levels, root = _stored_levels(_numbered(groups))
    start = root.select("group", F.expr(f"cast(array() as {_PATH})").alias("path"), F.col("digest").alias("top"))
    proven = _proofs(top_levels, start).select(
        F.col("document").alias("group"), "path", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return _proofs(levels, checkpointed(proven)).select(
        "document", F.col("digest").alias("leaf"), "top.subroot", "top.root", F.col("path").alias("siblings"))
