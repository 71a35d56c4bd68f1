import pytest
from pyspark.sql import functions as F

from passcast.llm import merkle
from tests.llm.helpers import SCHEMA, digest, odd_rows


def plain_leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes, fan):
    """The root of the nodes, and the siblings of each one as pairs of texts, level by level."""
    paths, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fan, len(nodes))) for i in range(0, len(nodes), fan)]
        for run in runs:
            for i in run:
                for leaf in held[i]:
                    paths[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        held = [[leaf for i in run for leaf in held[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def plain_manifest(rows, fan=8):
    """(order, group, leaf) rows in; for each: order, leaf, root of the group, root, siblings."""
    groups = {}
    for order, group, leaf in rows:
        groups.setdefault(b"" if group is None else b"=" + group.encode(), []).append((order is not None, order or 0, leaf, order))
    names = sorted(groups)
    trees = {g: plain_tree([r[2] for r in sorted(groups[g])], fan) for g in names}
    root, above = plain_tree([trees[g][0] for g in names], fan)
    return [(r[3], r[2], trees[g][0], root, path + above[i]) for i, g in enumerate(names)
            for r, path in zip(sorted(groups[g]), trees[g][1], strict=True)]


def found_rows(proven):
    return [(r[0], r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in proven.select(
        "document.doc_id", "leaf", "subroot", "root", "siblings").collect()]


def by_text(rows):
    return sorted(rows, key=str)


def test_manifest_of_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = docs.collect()
    docs = docs.withColumn("digest", merkle.row_digest("doc_id", "source", "lang", "n_chars", "text"))
    proven = merkle.proven_rows(docs, "digest", "lang", "doc_id", ("doc_id",))
    expected = plain_manifest([(r.doc_id, r.lang, plain_leaf(r.doc_id, r.source, r.lang, r.n_chars, r.text)) for r in rows])
    assert by_text(found_rows(proven)) == by_text(expected)


@pytest.mark.parametrize("size", [0, 1, 2, 8, 9, 64, 65, 512, 513, 5000])
def test_trees_of_all_heights(spark, size):
    docs = spark.range(size).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 > 0, F.lit("a")).alias("g"),
                                    F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proven = merkle.proven_rows(docs, "leaf", "g", "doc_id", ("doc_id",))
    expected = plain_manifest([(i, "a" if i % 7 else None, digest(str(i))) for i in range(size)]) if size else []
    assert by_text(found_rows(proven)) == by_text(expected)


def test_changed_rows_do_not_verify(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA).withColumn("digest", merkle.row_digest("doc_id", "text", "group"))
    docs = docs.withColumn("changed", F.when(F.col("doc_id") == 5, merkle.row_digest("doc_id", F.lit("other"), "group")).otherwise(F.col("digest")))
    proven = merkle.proven_rows(docs, "digest", "source", "doc_id", ("doc_id", "changed"))
    fits = merkle.folded(F.col("document.changed"), F.col("siblings")) == F.col("root")
    found = proven.select("document.doc_id", fits.alias("fits"), merkle.proof_digest(F.col("siblings")).alias("proof"), "siblings").collect()
    assert len(found) == len(odd_rows())
    for r in found:
        assert r.fits == (r.doc_id != 5)
        assert r.proof == digest("".join(left + right for left, right in r.siblings))
    # Rows without a source form a group apart from an empty name.
    assert len({(r.leaf, r.subroot) for r in proven.where("document.doc_id is null").collect()}) == 1
