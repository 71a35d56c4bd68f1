import random
import re
from collections import defaultdict

import pytest

from passcast.llm import boilerplate, exact_copies, near_copies
from tests.llm.helpers import SCHEMA, components, digest, folded, odd_rows, prose, shingles


def plain_exact(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {i: (min(g)[1], len(g), min(g)[1] == i, digest(k)) for k, g in groups.items() for _, i in g}


def plain_near(rows):
    sets = {i: shingles(text) for i, text in rows}
    ids = sorted(sets)
    links = [(a, b) for n, a in enumerate(ids) for b in ids[n + 1:] if sets[a] and min(len(sets[a]), len(sets[b])) * 4 >= 3 * max(len(sets[a]), len(sets[b]))
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = components(links, ids)
    return {i: (len(sets[i]), found[i], found[i] == i) for i in ids}


def test_exact_copies_match_a_plain_version(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = {r[0]: tuple(r)[1:] for r in exact_copies.exact_copy_groups(spark, folder).collect()}
    assert found == plain_exact(rows)


def test_near_copies_match_a_plain_version(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = {r[0]: tuple(r)[1:] for r in near_copies.near_copy_components(spark, folder).collect()}
    assert found == plain_near(rows)


def test_odd_rows_are_grouped_as_documented(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    unique = {r[0]: r[1] for r in rows if r[0] is not None}
    exact = exact_copies.exact_copies(docs).collect()
    assert sorted(map(str, (tuple(r.document) for r in exact))) == sorted(map(str, rows))
    expected = plain_exact(unique.items())
    assert {r.document.doc_id: r.keep_id for r in exact if r.document.doc_id is not None} == {i: v[0] for i, v in expected.items()}
    texts = {re.sub(r"[\x20\x09-\x0D]", "", r[1] or "") for r in rows}
    assert sum(r.kept for r in exact) == len(texts)
    near = near_copies.near_copies(docs).collect()
    assert sorted(map(str, (tuple(r.document) for r in near))) == sorted(map(str, rows))
    expected = plain_near(unique.items())
    assert {r.document.doc_id: (r.n_shingles, r.component_id) for r in near if r.document.doc_id is not None} == {
        i: v[:2] for i, v in expected.items()}
    assert next(r for r in near if r.document.doc_id is None).kept


def test_a_cluster_that_needs_several_blocks_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 500)
    base = prose(9, 100).split()
    # Each text differs from the next by a few words, so the ends of the chain are linked only through it.
    rows = [(i, " ".join([f"w{i + k}" if k < 9 else word for k, word in enumerate(base)])) for i in range(60)]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.document.doc_id: r.component_id for r in found} == {i: v[1] for i, v in plain_near(rows).items()}


def test_no_task_holds_a_whole_cluster_of_unlike_texts(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 1000)
    linked = near_copies._linked

    def bounded(group):
        assert group["shingles"].map(len).sum() / 8 <= 4000
        return linked(group)

    monkeypatch.setattr(near_copies, "_linked", bounded)
    # All texts share half of their words; every tenth has a near copy.
    rows = [(i, f"{prose(50, 60)} {prose(800 + i, 50)}") for i in range(100)]
    rows += [(100 + i, f"{rows[i][1]} more") for i in range(0, 100, 10)]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.document.doc_id: r.component_id for r in found} == {i: v[1] for i, v in plain_near(rows).items()}


def windows(text):
    words = text.split()
    return [{tuple(words[k: k + 5]) for k in range(i, i + 46)} for i in range(len(words) - 49)]


def test_lines_on_many_sites_are_removed(spark):
    lines = {"Accept all cookies": 30, "Ten sites say this": 10, "Nine sites say this": 9}
    rows = [(i, "\n".join([line for line, sites in lines.items() if i < sites] + ["", "\t", "\r", f"own {i}", f"own {i}"]), f"site{i}") for i in range(40)]
    rows += [(100 + i, "One site says this often", "site1") for i in range(50)] + [(200, None, "a"), (201, "", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, line int")
    found = {r.document.doc_id: r for r in boilerplate.without_boilerplate(docs).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        kept = None if text is None else "\n".join(x for x in text.split("\n") if lines.get(x, 0) < 10)
        assert (found[i].clean_text, found[i].n_lines) == (kept, 0 if text is None else text.count("\n") + 1)
    assert found[0].removed_lines == [0, 1] and found[200].removed_lines == []


@pytest.mark.parametrize("job", [exact_copies.exact_copies, near_copies.near_copies,
                                 boilerplate.without_boilerplate])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
