"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns what the next one works on.
``run`` writes every stage's rows to the shared folder and reads them again,
so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.llm.decontamination import benchmark_hits
from passcast.llm.exact_copies import exact_copies
from passcast.llm.language import UNKNOWN, model_of, predicted_languages
from passcast.llm.near_copies import without_near_copies
from passcast.llm.packing import packed_documents
from passcast.llm.rows import documents, stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: missing texts and texts without letters."""
    model = model_of(docs)
    if not model.languages:  # without labels no language can be told, but letters can
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predicted_languages(docs, model)
    return found.where(F.col("lang_pred") != UNKNOWN).select("document.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents whose texts are equal without white space."""
    return exact_copies(docs).where("kept").select("document.*")


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a phrase of a benchmark item."""
    found = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("spans") == 0).select("document.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each remaining document lies in the training sequences."""
    return packed_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("benchmark text", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
