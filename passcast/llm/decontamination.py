"""Finding benchmark text in training documents with an FM-index per shard.

The words of a shard of documents are indexed once; all test phrases are then
searched backwards together, through the ranks of a wavelet matrix, and their
occurrences are located by sampled suffix positions.  Overlapping occurrences
merge into spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.llm.rows import documents, packed

#: Words of a test phrase; an item with fewer words is one phrase.
PHRASE = 10

#: Item words that one search takes at a time; more items are searched in further passes.
BLOCK_WORDS = 1 << 20

#: Words that one index holds, and the distance of sampled suffix positions.
SHARD_WORDS, SAMPLE = 1 << 21, 8

#: Lower-case letters and digits, and all bytes of characters beyond ASCII, make words.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

SPANS = "array<struct<first_word:int, end_word:int, start:int, end:int>>"


class FMIndex:
    """Counts and locates runs of words in a sequence of word numbers; 0 separates texts."""

    def __init__(self, words: np.ndarray, largest: int):
        n = len(words)
        last = self._suffixes(words)
        before = np.where(last > 0, words[last - 1], 0)
        self.levels = []
        self.size = n
        column = before
        for bit in range(int(largest).bit_length() - 1, -1, -1):
            ones = (column >> bit) & 1
            ranks = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, ranks, n - int(ranks[-1])))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=largest + 1))])
        self.before = before
        # A suffix is sampled at every SAMPLE-th position and where a text begins.
        marked = (last % SAMPLE == 0) | (before == 0)
        self.position = np.where(marked, last, -1)

    @staticmethod
    def _suffixes(words: np.ndarray) -> np.ndarray:
        """Suffixes in order, by doubling; every separator is a symbol of its own."""
        n = len(words)
        ends = words == 0
        rank = np.where(ends, np.cumsum(ends) - 1, words.astype(np.int64) + n)
        _, rank = np.unique(rank, return_inverse=True)
        step = 1
        while rank.max() < n - 1:
            following = np.zeros(n, np.int64)
            following[:-step] = rank[step:] + 1
            _, rank = np.unique(rank * np.int64(n + 1) + following, return_inverse=True)
            step *= 2
        order = np.empty(n, np.int64)
        order[rank] = np.arange(n)
        return order

    def rank(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each word stands before each place of the transformed sequence."""
        low, high = np.zeros_like(places), places
        for bit, ranks, zeros in self.levels:
            one = (words >> bit) & 1 == 1
            low = np.where(one, zeros + ranks[low], low - ranks[low])
            high = np.where(one, zeros + ranks[high], high - ranks[high])
        return high - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; phrases are rows of one length."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        for column in phrases.T[::-1]:
            low = self.smaller[column] + self.rank(column, low)
            high = self.smaller[column] + self.rank(column, high)
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Positions of suffixes: each steps back until a sampled one is met."""
        places, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        away = np.flatnonzero(self.position[places] < 0)
        while len(away):
            word = self.before[places[away]]
            places[away] = self.smaller[word] + self.rank(word, places[away])
            steps[away] += 1
            away = away[self.position[places[away]] < 0]
        return self.position[places] + steps


class Phrases:
    """The test phrases of some items, as rows of word numbers, grouped by length."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        self.number: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        found: dict[int, tuple[list, list]] = {}
        for item, (_, text) in enumerate(items):
            words = [self.number.setdefault(w, len(self.number) + 1) for w in text.translate(FOLDED).split()]
            length = min(PHRASE, len(words))
            if length:
                rows, owners = found.setdefault(length, ([], []))
                rows += [words[i: i + length] for i in range(len(words) - length + 1)]
                owners += [item] * (len(words) - length + 1)
        self.by_length = {n: (np.array(rows, np.int64), np.array(owners)) for n, (rows, owners) in found.items()}
        self.shortest = min(self.by_length, default=PHRASE)

    def occurrences(self, texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
        """(text, word, item, length) of every occurrence in texts given as word numbers."""
        sizes = np.array([len(t) + 1 for t in texts])
        words = np.concatenate([part for t in texts for part in (t, [0])]).astype(np.int64)
        text = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # Words that no item has are 0 and end a run; a run shorter than every phrase can't hold one.
        edges = np.flatnonzero(words == 0)
        runs = np.diff(edges, prepend=-1) - 1
        kept = np.repeat(runs >= self.shortest, runs + 1)
        words, text, place = words[kept], text[kept], place[kept]
        if not len(words):
            return
        index = FMIndex(words, len(self.number))
        for length, (phrases, owners) in self.by_length.items():
            low, high = index.search(phrases)
            count = np.maximum(high - low, 0)
            suffixes = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = index.locate(suffixes)
            yield text[at], place[at], np.repeat(owners, count), length


def _merged(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Spans (first word, end word, start, end) in order, joined where they touch or overlap."""
    out: list[list[int]] = []
    for first, end_word, start, end in sorted(spans):
        if out and first <= out[-1][1]:
            if end_word > out[-1][1]:
                out[-1][1], out[-1][3] = end_word, end
        else:
            out.append([first, end_word, start, end])
    return [tuple(x) for x in out]


def _spans(text: bytes, first: np.ndarray, length: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Occurrences as merged spans of words and of characters."""
    words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(FOLDED))]
    merged = _merged([(int(a), int(a + n), 0, 0) for a, n in set(zip(first.tolist(), length.tolist(), strict=True))])
    chars = lambda byte: len(text[:byte].decode("utf-8", "replace"))
    return [(a, b, chars(words[a][0]), chars(words[b - 1][1])) for a, b, _, _ in merged]


def _searcher(phrases, text: str):
    """A function for mapInArrow that adds what these phrases hit to rows (document, text, n_words, spans, items)."""

    def hits(texts: list[bytes]) -> tuple[list[int], list[list], list[list]]:
        wanted = phrases.value
        number = wanted.number.get
        counts, spans, items = [], [[] for _ in texts], [[] for _ in texts]
        shard: list[np.ndarray] = []

        def search() -> None:
            base = len(counts) - len(shard)
            found = list(wanted.occurrences(shard)) if shard else []
            if found:
                text, word, item = (np.concatenate([f[i] for f in found]) for i in range(3))
                length = np.concatenate([np.full(len(f[0]), f[3]) for f in found])
                order = np.argsort(text, kind="stable")
                starts = np.flatnonzero(np.diff(text[order], prepend=-1))
                for own in np.split(order, starts[1:]) if len(order) else []:
                    at = base + int(text[own[0]])
                    spans[at] = _spans(texts[at], word[own], length[own])
                    items[at] = sorted({wanted.names[i] for i in np.unique(item[own])} - {None})
            shard.clear()

        held = 0
        for text in texts:
            words = text.translate(FOLDED).split()
            counts.append(len(words))
            shard.append(np.fromiter((number(w, 0) for w in words), np.int32, len(words)))
            held += len(words)
            if held >= SHARD_WORDS:
                search()
                held = 0
        search()
        return counts, spans, items

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() or b"" for x in batch.column("document").field(text).cast(pa.binary())]
            counts, spans, items = hits(texts)
            spans = [_merged([*map(lambda s: tuple(s.values()), a or []), *b])
                     for a, b in zip(batch.column("spans").to_pylist(), spans, strict=True)]
            items = [sorted({*(a or []), *b}) for a, b in zip(batch.column("items").to_pylist(), items, strict=True)]
            kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("first_word", "end_word", "start", "end")]))
            spans = [[dict(zip(("first_word", "end_word", "start", "end"), s, strict=True)) for s in x] for x in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(counts, pa.int64()), pa.array(spans, kind),
                 pa.array(items, pa.list_(pa.string()))], ["document", "n_words", "spans", "items"])

    return run


def benchmark_hits(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text") -> DataFrame:
    """Mark in every document the words that lie inside a phrase of a benchmark item.

    Returns ``document``, ``n_words``, ``spans`` (merged; in words and in
    characters, for removal) and ``items`` (the ids, as sorted strings), one
    row for each input row.  Missing and empty texts have no words and no
    spans.  Items without words match nothing; an item without an id still
    marks words but is not named.  The items are a fixed set of questions:
    they are read in blocks of bounded size, and each block is searched in all
    documents.
    """
    spark = docs.sparkSession
    found = packed(docs).select(
        "document", F.lit(0).cast("long").alias("n_words"),
        F.expr(f"cast(array() as {SPANS})").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"))
    schema = found.schema
    block: list[tuple[str | None, bytes]] = []
    held = 0

    def searched(df: DataFrame) -> DataFrame:
        return df.mapInArrow(_searcher(spark.sparkContext.broadcast(Phrases(block)), text), schema)

    for row in items.select(F.col(item_id).cast("string"), F.col(item_text)).toLocalIterator():
        block.append((row[0], (row[1] or "").encode()))
        held += len(block[-1][1]) // 4
        if held >= BLOCK_WORDS:
            found, block, held = searched(found), [], 0
    return searched(found)


def without_spans(text, spans):
    """The text without its marked spans."""
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length(text)))
    return F.array_join(F.zip_with(ends, starts, lambda a, b: F.substring(text, a + 1, b - a)), "")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, those inside benchmark phrases, and the items they come from."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select("document.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
