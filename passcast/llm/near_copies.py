"""Near duplicates by min-max hashing.

Every permutation of the shingles gives two signature values, the smallest and
the largest, so half as many hashes are computed as with minima alone.  Bands
of the signature propose clusters; links are then confirmed on the full
shingle sets, and documents that links connect form a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passcast.llm.components import connected_components
from passcast.llm.rows import checkpointed, documents, packed, stored

#: Words of a shingle, and the similarity from which two documents are linked, in percent.
WORDS, PERCENT = 5, 75

#: A pair at 75 % similarity shares no band with a chance of (1 - 0.75 ** 5) ** 48, about 2 in a million.
BANDS, BAND_VALUES = 48, 5

#: Shingles that one comparing task holds; larger clusters are compared in several blocks.
BLOCK_SHINGLES = 1 << 18

#: A-Z in lower case; white space as blanks.
FOLDED = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(1 << 20, 1 << 32, BANDS * BAND_VALUES // 2, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * BAND_VALUES // 2, dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_runs(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """64-bit hashes of the runs of ``words`` words, in order; a shorter text is one run."""
    found = (text or b"").translate(FOLDED).split()
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    runs = hashes[: len(hashes) - words + 1].copy()
    for i in range(1, words):
        runs *= _MIX
        runs ^= runs >> np.uint64(29)
        runs += hashes[i: len(hashes) - words + 1 + i]
    runs *= _MIX
    runs ^= runs >> np.uint64(32)
    return runs


def shingle_set(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """The distinct hashes of the text's runs of words, sorted."""
    return np.unique(shingle_runs(text, words))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the min-max signature."""
    small = (shingles >> np.uint64(16)).astype(np.uint32)
    low = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    high = np.zeros(len(_FACTORS), np.uint32)
    for i in range(0, len(small), 1024):
        values = np.multiply.outer(_FACTORS, small[i: i + 1024])
        values += _SHIFTS[:, None]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    # Values of one band come from different permutations.
    table = np.concatenate([low, high]).reshape(BAND_VALUES, BANDS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in table:
        keys = (keys ^ row) * _MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {"n_shingles": [], "content": [], "bands": []}
        for text in batch.column("text").cast(pa.binary()):
            shingles = shingle_set(text.as_py())
            out["n_shingles"].append(len(shingles))
            out["content"].append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            out["bands"].append(band_keys(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_id"), pa.array(out["n_shingles"], pa.int64()), pa.array(out["content"], pa.binary()),
             pa.array(out["bands"], pa.list_(pa.int64()))], ["row_id", "n_shingles", "content", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(x.as_py()).tobytes() for x in batch.column("text").cast(pa.binary())]
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sets, pa.binary())], [*kept, "shingles"])


def links_in_block(sets: list[np.ndarray], other: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets of the block that chains of similar pairs connect.

    ``other`` marks the sets that must meet all others; pairs without a marked
    set are left out.  Pairs that are already connected add no further link.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    members, starts = owner[order], np.concatenate([[0], np.cumsum(np.bincount(code))])
    label, links = np.arange(len(sets)), []
    begins = np.concatenate([[0], np.cumsum(sizes)])
    for i in range(len(sets)):
        if other is not None and not other[i]:
            continue
        own = code[begins[i]: begins[i + 1]]
        lengths = starts[own + 1] - starts[own]
        places = np.arange(lengths.sum()) + np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths)
        common = np.bincount(members[places], minlength=len(sets))
        near = (100 + PERCENT) * common >= PERCENT * (sizes + sizes[i])
        near &= (common > 0) & (label != label[i])
        for root, j in zip(*np.unique(label[near], return_index=True), strict=True):
            links.append((i, int(np.flatnonzero(near)[j])))
            label[label == root] = label[i]
    return links


def _linked(group: pd.DataFrame) -> pd.DataFrame:
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    links = links_in_block(sets, None if group["all"].all() else group["guest"].to_numpy())
    ids = group["row_id"].to_numpy()
    return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype="int64")


def near_copy_groups(rows: DataFrame) -> DataFrame:
    """(row_id, n_shingles, group) for rows (row_id, text); group is the smallest row of the group."""
    signed = checkpointed(rows.mapInArrow(
        _signatures, "row_id long, n_shingles long, content binary, bands array<long>"))
    # Rows with the same set form one class, for which its smallest row stands.
    classes = checkpointed(signed.where("n_shingles > 0").groupBy("content").agg(
        F.min_by("bands", "row_id").alias("bands"), F.min("row_id").alias("a")))
    # Nearly every key is of one class only, so the keys move once and are not counted first.
    keys = classes.select("a", F.explode("bands").alias("key"))
    clusters = connected_components(keys.select("a", F.min("a").over(Window.partitionBy("key")).alias("b")))
    links = _links(rows, clusters, signed)
    groups = connected_components(links).select(F.col("node").alias("class"), "component")
    member = signed.join(classes.select("content", F.col("a").alias("class")), "content", "left")
    return member.join(groups, "class", "left").select(
        "row_id", "n_shingles", F.coalesce("component", "class", "row_id").alias("group"))


def _links(rows: DataFrame, clusters: DataFrame, signed: DataFrame) -> DataFrame:
    """Links (a, b) that connect what pairs at the similarity connect, compared cluster by cluster.

    A cluster that one task can hold is compared there.  A larger one is dealt
    into blocks twice, in two ways, which connects most of it.  Then the rows
    outside its largest group are dealt into blocks of their own, and each of
    them meets every block in the rows that share a band, so no pair between
    groups is left out and no task holds more than two blocks.
    """
    members = clusters.select(F.col("node").alias("row_id"), F.col("component").alias("cluster"))
    members = checkpointed(members.join(signed.select("row_id", "n_shingles"), "row_id"))
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    # As a stored table its size is known, so the texts stay in place where Spark can broadcast it.
    members = stored(members.join(sizes, "cluster"), "candidates")
    sets = stored(rows.join(members, "row_id").select(*members.columns, "text").mapInArrow(
        _sets, members.schema.add("shingles", "binary")), "shingles")

    def compared(blocks: DataFrame, every: bool) -> DataFrame:
        return blocks.withColumn("all", F.lit(every)).groupBy("cluster", "block").applyInPandas(
            _linked, "a long, b long")

    def dealt(df: DataFrame, seed: int) -> DataFrame:
        return df.withColumn("guest", F.lit(False)).withColumn(
            "block", F.pmod(F.xxhash64("row_id", F.lit(seed)), F.col("blocks")).cast("int"))

    links = checkpointed(compared(dealt(sets, 1), True))
    large = sets.where("blocks > 1")
    if large.isEmpty():
        return links
    links = checkpointed(links.union(compared(dealt(large, 2), True)))
    groups = connected_components(links).select(F.col("node").alias("row_id"), "component")
    named = large.select("row_id", "cluster").join(groups, "row_id", "left").select(
        "row_id", "cluster", F.coalesce("component", "row_id").alias("component"))
    largest = named.groupBy("cluster", "component").count().groupBy("cluster").agg(
        F.max_by("component", "count").alias("component"))
    outside = checkpointed(named.join(largest, ["cluster", "component"], "left_anti").select("row_id"))
    parts = large.select("row_id", "cluster", "n_shingles").join(
        outside.withColumn("out", F.lit(True)), "row_id", "left").withColumn("guest", F.coalesce("out", F.lit(False)))
    counts = parts.groupBy("cluster", "guest").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    # Blocks of guests have odd numbers.
    parts = parts.join(counts, ["cluster", "guest"]).select("row_id", "cluster", "guest", (
        2 * F.pmod(F.xxhash64("row_id", F.lit(3)), F.col("parts")) + F.col("guest").cast("long")).alias("part"))
    keys = checkpointed(parts.join(signed.select("row_id", F.explode("bands").alias("key")), "row_id"))
    held = keys.select("cluster", "key", F.col("part").alias("other"), F.col("guest").alias("met")).distinct()
    meetings = keys.join(held, ["cluster", "key"]).where("guest or met").select("row_id", "guest", (
        F.shiftleft(F.least("part", "other"), 32) + F.greatest("part", "other")).alias("block")).distinct()
    return checkpointed(links.union(compared(large.select("row_id", "cluster", "shingles").join(meetings, "row_id"), False)))


def _decided(docs: DataFrame, text: str, doc_id: str) -> tuple[DataFrame, DataFrame]:
    """The stored rows, and for each of them its number of shingles, the id of its group and whether it stays."""
    rows = stored(packed(docs).select(F.monotonically_increasing_id().alias("row_id"), "document"), "documents")
    grouped = checkpointed(near_copy_groups(rows.select("row_id", F.col(f"document.{text}").alias("text"))))
    ids = rows.select("row_id", F.col(f"document.{doc_id}").alias("id"))
    first = grouped.join(ids, "row_id").groupBy("group").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_id")).alias("first"))
    return rows, grouped.join(first, "group").select(
        "row_id", "n_shingles", F.col("first.id").alias("component_id"), (F.col("row_id") == F.col("first.row_id")).alias("kept"))


def without_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents that ``near_copies`` keeps, with their own columns.

    Only the rows to drop are looked up, so that texts need not move while those are few.
    """
    rows, decided = _decided(docs, text, doc_id)
    dropped = stored(decided.where(~F.col("kept")).select("row_id"), "dropped")
    return rows.join(dropped, "row_id", "left_anti").select("document.*")


def near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Group documents that chains of near duplicates connect, and choose one of each group.

    Returns ``document``, ``n_shingles``, ``component_id`` (the smallest id in
    the group) and ``kept``, one row for each input row.  The row with the
    smallest id stays; a missing id comes last, and of fully repeated rows any
    one stays.  Texts without words are linked with nothing and stay.  An empty
    table gives an empty table.
    """
    rows, decided = _decided(docs, text, doc_id)
    return rows.join(decided, "row_id").select("document", "n_shingles", "component_id", "kept")


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its number of shingles and its group of near duplicates."""
    return near_copies(documents(spark, folder).select("doc_id", "text")).select(
        "document.doc_id", "n_shingles", "component_id", "kept")
