"""Encoding documents with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from passcast.llm.rows import checkpointed, documents

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary for two libraries, in the folder that TOKENIZER_DIR names.
RANKS, MODEL = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"

#: The faster library fails on runs of white space, or of anything else, that are ten times as long as this.
LONG_RUN = 100_000

#: Added tokens, which stand for themselves wherever a text holds them.
ADDED = {"<|endoftext|>": 50256}

_long_run = re.compile(rf"\s{{{LONG_RUN}}}|\S{{{LONG_RUN}}}")
_loaded: dict[tuple[bytes, bytes], Callable[[str], np.ndarray]] = {}


def vocabulary(folder: str | None = None) -> tuple[bytes, bytes]:
    """The bytes of both vocabulary files, read where the job is planned and sent to its tasks (under 3 MB)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return tuple(Path(folder, name).read_bytes() for name in (RANKS, MODEL))


def _encoder(ranks: bytes, model: bytes) -> Callable[[str], np.ndarray]:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    fast = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens=ADDED)
    slow: list[Tokenizer] = []

    def encode(text: str) -> np.ndarray:
        if len(text) < LONG_RUN or not _long_run.search(text):
            return np.array(fast.encode(text, allowed_special="all"), np.uint32)
        if not slow:
            slow.append(Tokenizer.from_str(model.decode()))
        return np.array(slow[0].encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def encoder(files: tuple[bytes, bytes]) -> Callable[[str], np.ndarray]:
    """A function from text to token ids.  An added token in a text gives its one id."""
    if files not in _loaded:
        _loaded[files] = _encoder(*files)
    return _loaded[files]


def token_lengths(docs: DataFrame, text: str = "text", folder: str | None = None) -> DataFrame:
    """One row ``length`` for each document; a missing text has no tokens."""
    files = vocabulary(folder)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(files)
        for batch in batches:
            counts = [len(encode(x.as_py() or "")) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["length"])

    return docs.select(F.col(text).alias("text")).mapInArrow(lengths, "length long")


#: Lengths that share a bucket when suffix sums are made in two steps.
BUCKET = 1024


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Exact totals for every context limit that is the length of some document.

    One row for each distinct length: ``documents`` and ``tokens`` of that
    length, ``documents_longer`` and ``tokens_longer`` beyond it,
    ``total_tokens``, ``truncated_tokens`` (all tokens if every document were
    cut at this length) and ``quantile`` (the share of documents that fit).
    For a limit between two lengths, take the next smaller row and add one
    token per longer document for each step beyond it.  A limit below the
    shortest length cuts every document at the limit.  An empty table gives no
    rows.
    """
    counts = checkpointed(lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents")))
    counts = counts.withColumn("tokens", F.col("length") * F.col("documents")).withColumn(
        "bucket", F.floor(F.col("length") / BUCKET))
    longer = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    buckets = counts.groupBy("bucket").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "bucket", *[F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"{c}_beyond") for c in "dt"],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in "dt"])
    inside = Window.partitionBy("bucket").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    above = lambda c, b: (F.coalesce(F.sum(c).over(inside), F.lit(0)) + F.col(b)).alias(f"{c}_longer")
    summed = counts.join(buckets, "bucket").select(
        "length", "documents", "tokens", above("documents", "d_beyond"), above("tokens", "t_beyond"), "d_all", "t_all")
    return summed.select(
        "length", "documents", "tokens", "documents_longer", "tokens_longer", F.col("t_all").alias("total_tokens"),
        (F.col("t_all") - F.col("tokens_longer") + F.col("length") * F.col("documents_longer")).alias("truncated_tokens"),
        (1 - F.col("documents_longer") / F.col("d_all")).alias("quantile"))


def token_length_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    return length_histogram(token_lengths(documents(spark, folder)))
