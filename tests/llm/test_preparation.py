import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from passcast.llm import chat, decontamination, language, packing, sharding, tokens
from tests.llm.helpers import SCHEMA, digest, folded, odd_rows, prose


def plain_hits(rows, items):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i: i + 10])].add(item)
    out = {}
    for doc_id, text in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i: i + n])):
                    hit.update(range(i, i + n))
                    found |= own
        names = ",".join(sorted(str(x) for x in found if x is not None))
        out[doc_id] = (len(w), len(hit), len(found - {None}), digest(names), bool(hit))
    return out


def test_benchmark_hits_match_a_plain_version(spark, data_root):
    folder = f"{data_root}/sf0.001"
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]
    found = {r[0]: tuple(r)[1:] for r in decontamination.benchmark_contamination(spark, folder).collect()}
    assert found == plain_hits(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))


def test_odd_benchmark_items(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 4)
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 50)
    question = prose(31, 25)
    items = [("q1", question), ("q2", None), ("q3", ""), ("q4", "Short one"), (None, "nameless item"), ("q1", question), ("q5", "...")]
    rows = [(1, f"{prose(32, 90)} {question} tail"), (2, "a SHORT, one! short one"), (3, "the nameless item"), (4, None), (5, ""),
            (6, "short"), (7, question.replace(" ", "  \n").upper()), (7, "again short one"), (8, "😀 short one é")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    found = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert len(found) == len(rows)
    expected = {text: plain_hits([(0, text)], items)[0] for _, text in rows}
    for r in found:
        hit = sum(s.end_word - s.first_word for s in r["spans"])
        assert (r.n_words, hit, len(r["items"])) == expected[r.document.text][:3]
        for s in r["spans"]:
            assert not (r.document.text[s.start] + r.document.text[s.end - 1]).isspace()
    cut = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string")).where("document.doc_id = 8")
    assert cut.select(decontamination.without_spans(cut["document.text"], cut["spans"])).first()[0] == "😀  é"
    assert decontamination.benchmark_hits(docs.limit(0), docs.selectExpr("'a' item_id", "text")).count() == 0


def expected_ids(texts):
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [e.ids for e in encode.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_added_tokens_in_a_text_have_one_id():
    # Made-up texts that hold the name of the added token.
    texts = ["<|endoftext|>", "one <|endoftext|> two<|endoftext|><|endoftext|>\n", "<|endoftext |>"]
    encode = tokens.encoder(tokens.vocabulary())
    assert [encode(t).tolist() for t in texts] == expected_ids(texts)


def test_very_long_runs_of_one_character():
    # Made-up texts: runs that a backtracking pattern can't hold.
    texts = [2_000_000 * c + end for c in (" ", "\n", "a", "-") for end in ("", "b")] + ["x y" + 300_000 * "\t" + "<|endoftext|>"]
    encode = tokens.encoder(tokens.vocabulary())
    for text in texts:
        assert encode(text).tolist() == expected_ids([text])[0]


def check_packing(rows, found):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for (doc_id, _), ids in zip(rows, expected_ids([t for _, t in rows]), strict=True):
        ids, at = [*ids, 2], 0
        own = sorted(pieces.pop(doc_id), key=lambda r: r.piece)
        for i, r in enumerate(own):
            cut = ids[at: at + r.length]
            assert (r.piece, r.start, r.ids_crc32) == (i, at, zlib.crc32(b"".join(x.to_bytes(4, "little") for x in cut)))
            assert r.length == 1024 or i == 0
            at += r.length
        assert at == len(ids)
    assert not pieces
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    total = sum(r.length for r in found)
    return len(sequences), -(-total // 1024)


def test_packing_keeps_every_token_and_fills_sequences(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    used, least = check_packing(rows, packing.packing_plan(spark, folder).collect())
    assert used <= 1.03 * least + 1


def test_packing_of_odd_rows(spark):
    rows = {r[0]: r for r in odd_rows() if r[0] is not None}.values()
    found = packing.packed_documents(spark.createDataFrame(list(rows), SCHEMA)).collect()
    check_packing([r[:2] for r in rows], found)
    assert packing.packed_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_best_fit_takes_the_smallest_gap_that_holds():
    placed = packing.best_fit({7: 1, 6: 1, 3: 1, 4: 1}, 10)
    assert {length: (first, offset) for length, _, _, first, offset in placed} == {7: (0, 0), 6: (1, 0), 4: (1, 6), 3: (0, 7)}


def test_token_totals_for_every_limit(spark):
    counts = [3, 3, 0, 1024, 5000, 7, 3, 2048]
    found = {r.length: r for r in tokens.length_histogram(spark.createDataFrame([(c,) for c in counts], "length long")).collect()}
    assert set(found) == set(counts)
    for limit, r in found.items():
        longer = [c for c in counts if c > limit]
        assert (r.documents, r.tokens) == (counts.count(limit), counts.count(limit) * limit)
        assert (r.documents_longer, r.tokens_longer, r.total_tokens) == (len(longer), sum(longer), sum(counts))
        assert r.truncated_tokens == sum(min(c, limit) for c in counts)
        assert r["quantile"] == pytest.approx(1 - len(longer) / len(counts))
    lengths = tokens.token_lengths(spark.createDataFrame(odd_rows(), SCHEMA))
    assert Counter(r.length for r in lengths.collect()) == Counter(map(len, expected_ids([r[1] for r in odd_rows()])))
    assert tokens.length_histogram(lengths.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()}
    found = language.document_languages(spark, folder).collect()
    assert len(found) == len(truth)
    right = []
    for r in found:
        text, lang = truth[r.doc_id].text, truth[r.doc_id].lang
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1
        if not any(c.isalpha() for c in text or ""):
            assert r.lang_pred == "und"
        elif r.held_out and lang is not None:
            right.append(r.lang_pred == lang)
    assert sum(right) > 0.97 * len(right)


def test_language_of_odd_rows(spark):
    # Made-up words in two alphabets stand for two languages.
    learned = [(i, f"{'abc' if i % 2 else 'где'}{i} word{i}"[: 6], "aa" if i % 2 else "bb") for i in range(60)] + [(99, None, "aa"), (98, "x", None)]
    model = language.fit_language_model(spark.createDataFrame(learned, "key long, text string, lang string"))
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "12 ...", 0.5), (4, "abc abc", 0.5), (5, "где", 0.5), (5, "где", 0.5)],
                                 "doc_id long, text string, score double")
    found = language.predicted_languages(docs, model).collect()
    assert Counter((r.document.doc_id, r.lang_pred) for r in found) == Counter(
        [(1, "und"), (2, "und"), (3, "und"), (4, "aa"), (5, "bb"), (5, "bb")])
    nothing = language.fit_language_model(spark.createDataFrame([], "key long, text string, lang string"))
    assert {r.lang_pred for r in language.predicted_languages(docs, nothing).collect()} == {"und"}


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, None), (2, ""), (3, "12 ..."), (4, "some words"), (5, "где")]
    docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {4, 5}


def test_shards_are_even_and_keep_linked_rows_together(spark):
    links = [f"g{i // 7}" for i in range(700)] + ["hot"] * 900 + [None] * 1100
    rows = spark.createDataFrame([(i, link, 1, 2) for i, link in enumerate(links)], "doc_id long, link string, slot int, shard int")
    found = sharding.balanced_shards(rows, shards=9).select("document.doc_id", "document.link", "shard", "slot").collect()
    assert sorted(r.doc_id for r in found) == list(range(len(links)))
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r.slot)
    sizes = [len(shards[s]) for s in range(9)]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in shards.values())
    spread = defaultdict(set)
    for r in found:
        if r.link:
            spread[r.link].add(r.shard)
    assert sum(len(s) == 1 for link, s in spread.items() if link != "hot") >= 90
    assert sharding.balanced_shards(rows.limit(0)).count() == 0


def test_a_few_linked_rows_in_a_large_table_lie_together(spark):
    rows = spark.range(6000).selectExpr("id doc_id", "if(id < 6, concat('g', id div 2), null) link")
    found = sharding.balanced_shards(rows.coalesce(1), shards=9).select("document.link", "shard").where("link is not null").collect()
    assert len(found) == 6 and len({(r.link, r.shard) for r in found}) == 3


def test_all_documents_have_a_shard(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = sharding.document_shards(spark, folder).collect()
    for r in found:
        data = (texts.pop(r.doc_id) or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "rows", None)
    sizes = Counter(r.shard for r in found)
    assert not texts and max(sizes.values()) - min(sizes[s] for s in range(24)) <= 1


def test_formatted_chats_read_back(spark):
    # Made-up turns, some of which hold the template's own marks.
    talks = {1: [("user", "hi"), ("assistant", "<|end|> \\ <\\|turn|>")], 2: [("assistant", "first")], 3: [("user", None), ("assistant", "")],
             4: [("system", "s\n"), ("user", "<|"), ("assistant", "<|text|>"), ("user", "x<")], 5: [(None, None)], 6: [("user", "<"), ("assistant", "|<\\\\|")]}
    rows = [(c, i, role, text, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    plain = {r.conv_id: r for r in chat.formatting_digests(df).collect()}
    formatted = {r.conv_id: r for r in chat.formatted_conversations(df).collect()}
    for c, turns in talks.items():
        told = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        r = plain[c]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(turns), digest(told), len(learned), digest(learned))
        assert formatted[c].formatted.count("<|end|>") == len(turns) and r.formatted_chars == len(formatted[c].formatted)
    assert {c: (r.valid, r.invalid_turn) for c, r in formatted.items()} == {
        1: (True, None), 2: (False, 0), 3: (True, None), 4: (False, None), 5: (False, 0), 6: (True, None)}
    assert chat.formatting_digests(df.limit(0)).count() == 0
