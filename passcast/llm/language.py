"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams.  The model is trained
with follow-the-regularised-leader under elastic-net penalties, then its
confidence is calibrated with one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.llm.rows import documents, packed

#: The label of a text that is missing or has no letter.
UNKNOWN = "und"

#: Hashed n-grams (a power of 2), the longest n-gram, and characters that are hashed at a time.
FEATURES, LONGEST, STRETCH = 1 << 16, 3, 1 << 20

_MULTIPLIERS = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of 1 to LONGEST characters, of every stretch of the text."""
    for start in range(0, len(text), STRETCH):
        codes = np.frombuffer(text[start: start + STRETCH].lower().encode("utf-32-le", "replace"), np.uint32)
        hashed = np.zeros(len(codes), np.uint32)
        for n, multiplier in enumerate(_MULTIPLIERS[:LONGEST]):
            if len(codes) <= n:
                break
            hashed = (hashed[: len(codes) - n] ^ codes[n:]) * multiplier
            hashed ^= hashed >> np.uint32(15)
            yield hashed & np.uint32(FEATURES - 1)


def counted(text: str) -> np.ndarray:
    """How often each feature occurs in the text."""
    return sum((np.bincount(part, minlength=FEATURES) for part in ngrams(text)), np.zeros(FEATURES, np.int64))


@dataclass
class LanguageModel:
    """Weights (features x languages) on relative n-gram frequencies; IDF and temperature are folded in."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its calibrated probability."""
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        total, number = np.zeros(len(self.languages)), 0
        for part in ngrams(text):
            total += self.weights.take(part, axis=0).sum(axis=0, dtype=np.float64)
            number += len(part)
        odds = _softmax(total / number + self.bias)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 4, alpha: float = 0.5,
               beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias from rows (features, values, class); feature 0 of the state is the bias."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            features, values, label = rows[i]
            at, x = np.append(features + 1, 0), np.append(values, 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            step = x[:, None] * error
            grown = n[at] + step ** 2
            z[at] += step - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    final = weights(slice(None))
    return final[1:], final[0]


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the scores' probabilities fit the labels best.

    A label counts as right with (n + 1) / (n + 2) for n rows, so that rows
    without any error don't make the model certain.
    """
    choices, doubt = np.geomspace(0.05, 20, 200), 1 / (len(labels) + 2)

    def loss(t: float) -> float:
        odds = np.log(_softmax(scores / t) + 1e-12)
        right = odds[np.arange(len(labels)), labels]
        return -((1 - doubt) * right + doubt * (odds.sum(axis=1) - right) / max(1, scores.shape[1] - 1)).mean()

    losses = [loss(t) for t in choices]
    return float(choices[int(np.argmin(losses))])


def _present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents each feature occurs."""
    seen, total = np.full(FEATURES, -1, np.int64), np.zeros(FEATURES, np.int64)
    number = 0
    for batch in batches:
        for text in batch.column("text"):
            for part in ngrams(text.as_py()):
                seen[part] = number
            total += seen == number
            number += 1
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["feature", "documents"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [counted(text.as_py()) for text in batch.column("text")]
        at = [np.flatnonzero(c) for c in counts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array([a.astype(np.int32) for a in at], pa.list_(pa.int32())),
             pa.array([c[a].astype(np.int32) for c, a in zip(counts, at, strict=True)], pa.list_(pa.int32()))],
            ["lang", "features", "counts"])


def fit_language_model(labelled: DataFrame, per_language: int = 600) -> LanguageModel:
    """Fit on labelled rows (key, text, lang); rows without text or label are left out.

    Document frequencies come from all rows.  The regression is fitted on about
    ``per_language`` documents of each language, chosen by a hash of ``key``; a
    fifth of them is set aside for the temperature.  Without rows the model
    knows no language and answers ``und``.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    found = (labelled.select("text").mapInArrow(_present, "feature long, documents long")
             .groupBy("feature").agg(F.sum("documents")).collect())
    present = np.zeros(FEATURES)
    for feature, number in found:
        present[feature] = number
    idf = np.log((1 + sum(sizes.values())) / (1 + present)) + 1
    share = F.element_at(F.create_map(*[F.lit(x) for name in languages
                                        for x in (name, min(1.0, per_language / sizes[name]))]), F.col("lang"))
    chosen = labelled.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30))
    rows = []
    for lang, features, counts in sorted(chosen.select("text", "lang").mapInArrow(
            _features, "lang string, features array<int>, counts array<int>").collect()):
        features, counts = np.array(features, np.int64), np.array(counts, float)
        if len(features):
            rows.append((features, 100 * counts / counts.sum() * idf[features], languages.index(lang)))
    aside = rows[::5]
    weights, bias = train_ftrl([r for i, r in enumerate(rows) if i % 5], len(languages))
    heat = temperature(np.array([x @ weights[at] + bias for at, x, _ in aside]), np.array([c for *_, c in aside])) if aside else 1.0
    return LanguageModel(languages, (100 * idf[:, None] * weights / heat).astype(np.float32), bias / heat)


def predicted_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``document``, ``lang_pred`` and ``score`` for every row, from its whole text alone.

    A missing text and a text without letters get ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(x.as_py()) for x in batch.column("document").field(text)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], ["document", "lang_pred", "score"])

    rows = packed(docs)
    return rows.mapInArrow(predict, rows.select("document").schema.add("lang_pred", "string").add("score", "double"))


def held_out(doc_id="doc_id"):
    """A fixed third of the documents that no model learns from."""
    return F.crc32(F.encode(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), "UTF-8")) % 3 == 1


def model_of(docs: DataFrame) -> LanguageModel:
    """The model that the labelled documents outside the held-out third give."""
    return fit_language_model(docs.where(~held_out()).select(F.col("doc_id").alias("key"), "text", "lang"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = documents(spark, folder)
    return predicted_languages(docs.select("doc_id", "text"), model_of(docs)).select(
        "document.doc_id", held_out("document.doc_id").alias("held_out"), "lang_pred", "score")
