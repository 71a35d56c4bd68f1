"""Rows made up for the tests, and plain versions of the jobs that compare everything with everything."""

import hashlib
import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, row_id string, `group` int, key string, n long"


def prose(seed, words, start=0):
    # Made-up words, so that two seeds share next to nothing.
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(400)}x{seed}" for _ in range(start + words))


def odd_rows():
    """Nulls, empty and long texts, ties, repeated rows, and extra columns whose names the jobs use themselves."""
    long = prose(1, 30_000)
    near = prose(2, 120).split()
    texts = [None, None, "", " \t\n", "one", "One", "one two three", "ONE  two\nthree", "...", "ÀÉ ß 漢字 🙂", long, long + " ",
             long + " and then some", " ".join(near), " ".join(near[:60] + ["changed"] + near[61:]), " ".join(near[5:]),
             prose(3, 60), prose(3, 60).upper(), prose(4, 5), prose(4, 5), "a\x00b\x1fc\x0bd", "a\x00b\x1fcd"]
    texts += [prose(5, 40)] * 40
    rows = [(i, text, "en", f"s{i % 4}", "x", i, None, 1) for i, text in enumerate(texts)]
    return [*rows, rows[3], rows[16], rows[16], (None, "no id", None, None, None, None, None, None)]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def components(links, nodes):
    low = {n: n for n in nodes}

    def root(n):
        while low[n] != n:
            low[n] = low[low[n]]
            n = low[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        low[b] = a
    return {n: root(n) for n in nodes}


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, n=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", folded(text))
    return {tuple(words[i: i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
