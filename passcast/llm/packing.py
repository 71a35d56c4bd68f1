"""Packing documents into token sequences of fixed length by best fit.

Pieces of one length are alike, and so are sequences with one gap.  Spark counts
and numbers the pieces of each length; the driver matches lengths with gaps,
longest pieces first, each with the smallest gap that holds it; and the tasks
look up where each piece goes.  The driver's work depends on the sequence
length, never on the number of documents.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.llm.rows import documents, ranked
from passcast.llm.tokens import encoder, vocabulary

#: Tokens of a sequence, and the id that ends a document.
SEQUENCE, END = 1024, 2


def token_pieces(docs: DataFrame, text: str = "text", folder: str | None = None, size: int = SEQUENCE,
                 end: int = END) -> DataFrame:
    """(document, piece, start, length, tokens) for each piece of each encoded document.

    ``document`` holds the input columns other than the text; there must be one.
    ``tokens`` holds little-endian 32-bit ids.  A document with more tokens
    than a sequence is cut into full sequences; what is over comes first.  A
    missing or empty text is only the end token.
    """
    files = vocabulary(folder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(files)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                row, piece, start, length, tokens = [], [], [], [], []
                for i, text in enumerate(part.column("text")):
                    ids = np.append(encode(text.as_py() or ""), np.uint32(end))
                    cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        row.append(i), piece.append(k), start.append(a), length.append(b - a)
                        tokens.append(ids[a:b].astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("document").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(tokens, pa.binary())],
                    ["document", "piece", "start", "length", "tokens"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*kept).alias("document"), F.col(text).alias("text"))
    schema = (rows.select("document").schema.add("piece", "integer").add("start", "long").add("length", "long")
              .add("tokens", "binary"))
    return rows.mapInArrow(cut, schema)


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, pieces, first sequence, offset).

    Piece number ``first rank + i`` goes to sequence ``first sequence + i``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, number)
    order: list[int] = []  # gaps that some sequence has, in order
    opened, placed = 0, []

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(order, gap)
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(order, length)
            if at < len(order):
                gap = order[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], order[at]
            else:
                gap, first, number = size, opened, -(-left // (size // length))
                opened += number
            # Best fit fills a sequence with as many of these as it holds before it takes the next.
            each = min(gap // length, left)
            full = min(number, left // each)
            for k in range(each):
                placed.append((length, rank + k * full, full, first, size - gap + k * length))
            rank, left = rank + each * full, left - each * full
            leave(gap - each * length, first, full)
            leave(gap, first + full, number - full)
    return placed


def packed_sequences(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``size``."""
    numbered = ranked(pieces, "length", "rank")
    counts = {length: number for length, number in numbered.groupBy("length").count().collect()}
    table = np.array(sorted(best_fit(counts, size)), np.int64).reshape(-1, 5)
    lengths = np.searchsorted(table[:, 0], np.arange(size + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.empty(len(rank), np.int64)
            for n in np.unique(length):
                own = length == n
                at[own] = lengths[n] + np.searchsorted(table[lengths[n]: lengths[n + 1], 1], rank[own], "right") - 1
            sequence = table[at, 3] + rank - table[at, 1]
            columns = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sequence), pa.array(table[at, 4])],
                [*columns, "sequence_id", "offset"])

    schema = numbered.drop("rank").withColumns(
        {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return numbered.mapInArrow(place, schema)


def packed_documents(docs: DataFrame) -> DataFrame:
    """Where every piece of every document lies: ``doc_id`` to ``ids_crc32``, ``sequence_id``, ``offset``.

    The checksum is over the piece's little-endian 32-bit token ids.
    """
    pieces = token_pieces(docs.select("doc_id", "text")).select(
        "document.doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packed_sequences(pieces).select(*pieces.columns, "sequence_id", "offset")


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences of at most 1,024 tokens as best fit can."""
    return packed_documents(documents(spark, folder))
