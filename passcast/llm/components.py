"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passcast.llm.rows import checkpointed

#: Edges that one task joins up at a time.
TASK_EDGES = 1 << 20


def joined_up(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each node to the smallest one that these edges connect it with."""
    nodes, code = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = code[: len(a)], code[len(a):]
    low = np.arange(len(nodes))
    while len(left):
        least = np.minimum(low[left], low[right])
        np.minimum.at(low, low[left], least)
        np.minimum.at(low, low[right], least)
        while (low[low] != low).any():
            low = low[low]
        apart = low[left] != low[right]
        left, right = left[apart], right[apart]
    moved = np.flatnonzero(low != np.arange(len(nodes)))
    return nodes[moved], nodes[low[moved]]


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def joined() -> tuple[np.ndarray, np.ndarray]:
        return joined_up(*(np.concatenate(x) for x in zip(*held, strict=True)))

    for batch in batches:
        held.append(tuple(batch.column(c).to_numpy() for c in ("a", "b")))
        size += len(batch)
        if size >= TASK_EDGES:
            held = [joined()]
            size = len(held[0][0])
            if size > TASK_EDGES // 2:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], ["a", "b"])
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in joined()], ["a", "b"])


def _in_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, or only links from larger ones."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e")).select("e.*")
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the smallest node.

    Each task first joins up the edges that it holds, which is all there is to do
    for a graph that one task can hold.  Otherwise two steps alternate until
    only stars are left: every node links its larger neighbours to its smallest
    neighbour, then its smaller neighbours.  The number of edges never grows,
    and a node with very many neighbours only needs its minimum, which Spark
    aggregates before the shuffle.
    """
    schema = "a long, b long"
    links = checkpointed(edges.where("a <> b").select("a", "b").mapInArrow(_joined_up, schema))
    while True:
        tasks = -(-links.count() // TASK_EDGES)
        links = checkpointed(links.coalesce(max(1, tasks)).mapInArrow(_joined_up, schema))
        if tasks <= 1 or _in_stars(links):
            break
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (both.where("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        links = checkpointed(small)
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
