import re

from pyspark.sql import functions as F

from passcast.llm import fingerprints
from passcast.llm.rows import followed
from tests.llm.helpers import SCHEMA, odd_rows, prose, shingles


def test_likeness_is_close_to_the_share_of_common_runs(spark, data_root):
    texts = [r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").orderBy("doc_id").collect()]
    pairs = []
    for i, (own, other) in enumerate(zip(texts, texts[1:] + texts[:1], strict=True)):
        cut = len(own) * (i % 11) // 20
        pairs.append((i, own, own[: len(own) - cut] + other[:cut]))
    docs = spark.createDataFrame(pairs, "i long, a string, b string")
    prints = docs.select("i", fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    errors = []
    for r in prints.select("i", fingerprints.likeness(F.col("a"), F.col("b")).alias("likeness")).collect():
        a, b = (shingles(x) for x in pairs[r.i][1:])
        errors.append(r.likeness - (len(a & b) / len(a | b) if a | b else 1))
    assert len(errors) == len(pairs)
    assert abs(sum(errors) / len(errors)) < 0.005
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.03
    assert max(map(abs, errors)) < 0.15


def test_odd_texts(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA).withColumn("fingerprint", F.lit("clash"))
    found = fingerprints.fingerprints(docs).select("document.text", fingerprints.fingerprint_text("fingerprint").alias("f")).collect()
    assert len(found) == len(odd_rows())
    by_words = {}
    for r in found:
        by_words.setdefault(tuple(re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())), set()).add(r.f)
        assert len(r.f) == (128 * 4 if (r.text or "").strip() else 0)
    assert all(len(prints) == 1 for prints in by_words.values())
    # Only a few words more at the end of a very long text need not show.
    short = [prints for words, prints in by_words.items() if len(words) < 1000]
    assert len(set().union(*short)) == len(short)
    assert fingerprints.fingerprints(docs.limit(0)).count() == 0


def test_texts_without_words_are_alike_and_differ_from_others(spark):
    pairs = [("", None), (" \n", ""), ("", "word"), ("word", "word"), ("one two", "one  TWO"), (prose(1, 300), prose(2, 300))]
    docs = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    near = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    found = [r.near for r in docs.select("i", near.alias("near")).orderBy("i").collect()]
    assert found[:5] == [1, 1, 0, 1, 1] and found[5] < 0.1


def test_each_row_meets_the_one_after_it(spark):
    for size in (0, 1, 2, 3000):
        rows = [((i * 7919) % 3001 if i else None, f"t{i}") for i in range(size)] + [(5, "tie")] * 2 * (size > 2)
        found = followed(spark.createDataFrame(rows, "k long, t string").repartition(5), "k", "t").collect()
        order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        expected = [(*own, *after) for own, after in zip(order, order[1:] + order[:1], strict=True)]
        assert sorted(map(str, expected)) == sorted(str((r.k, r.t, r.next.k, r.next.t)) for r in found)
