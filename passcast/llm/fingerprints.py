"""Short fingerprints of texts, for estimating how alike two texts are.

One-permutation MinHash: every run of five words is hashed once, the hash
picks a bin, and each bin keeps its smallest hash.  Empty bins borrow from
full ones in an order that only the bin decides (optimal densification), so two
texts borrow alike.  Of each bin a few low bits are stored; the estimate
corrects for bits that agree by chance.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passcast.llm.rows import packed

WHITE_SPACE = " \t\n\x0b\f\r"

#: Words of a run that is hashed.
WORDS = 5

#: Two to this power bins, and the bits stored of each.  The standard error of an estimate is about 0.02.
BIN_BITS, BITS = 9, 4

#: Bins that an empty bin tries by one rule before it ranks all full ones.
PROBES = 16

BINS, PER_LONG = 1 << BIN_BITS, 64 // BITS
_REST = 64 - BIN_BITS
_MARK = (1 << _REST) - 1
#: The largest hash of each bin, in the order of signed numbers; it stands for an empty bin.
_MARKS = [(b << _REST) + _MARK for b in range(-BINS // 2, BINS // 2)]
_LOW_BITS = sum(1 << (BITS * i) for i in range(PER_LONG))

#: For each probe, the bin that an empty bin looks at, as SQL.
_TRIED = [f"array({', '.join(map(str, row))})" for row in np.random.default_rng(20240613).integers(0, BINS, (PROBES, BINS)).tolist()]


def _let(value, use):
    """``use`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _bin(value):
    return F.shiftright(value, _REST) + BINS // 2


def _runs(text):
    """The hashes of all runs of words; a text with fewer words is one run."""
    words = F.transform(F.split(F.lower(F.btrim(text, F.lit(WHITE_SPACE))), f"[{WHITE_SPACE}]+"), lambda w: F.xxhash64(w))
    # Places after the end are null, which the hash passes over.
    return _let(words, lambda w: F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - WORDS, F.lit(0))),
                                             lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WORDS)])))


def _smallest(runs):
    """For each bin its smallest hash, null where it is empty."""
    marked = F.sort_array(F.concat(runs, F.array(*[F.lit(m) for m in _MARKS])))
    first = _let(marked, lambda m: F.filter(m, lambda v, i: (i == 0) | (F.shiftright(v.bitwiseXOR(F.get(m, i - 1)), _REST) != 0)))
    return F.transform(first, lambda v: F.when(v.bitwiseAND(_MARK) != _MARK, v))


def _densified(bins):
    """Fill empty bins; each tries other bins in an order of its own and takes the first full one."""
    def filled(held, full):
        tried = lambda i: [F.get(held, F.get(F.expr(row), i)) for row in _TRIED]
        ranked = lambda i: F.array_min(F.transform(full, lambda v: F.struct(F.xxhash64(i, _bin(v)).alias("rank"), v.alias("value"))))["value"]
        return F.transform(held, lambda v, i: F.coalesce(v, *tried(i), ranked(i)))

    return _let(bins, lambda held: _let(F.array_compact(held), lambda full: filled(held, full)))


def _packed_bits(values):
    """A few bits from the lower half of each value, side by side in longs.

    Bins take them from different places: a short text fills many bins with one
    value, which must not agree with another text's value in all of them by chance.
    """
    low = lambda v, i, k: F.shiftleft(F.call_function("shiftright", F.get(v, i * PER_LONG + k), F.shiftright(i, 1) + k)
                                      .bitwiseAND((1 << BITS) - 1), BITS * k)
    joined = lambda v, i: reduce(lambda a, b: a.bitwiseOR(b), [low(v, i, k) for k in range(PER_LONG)])
    return _let(values, lambda v: F.transform(F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)), lambda i: joined(v, i)))


def fingerprint(text):
    """The fingerprint of a text as an array of longs, empty for a text without words."""
    text = F.coalesce(text, F.lit(""))
    found = _packed_bits(_densified(_smallest(_runs(text))))
    return F.when(F.btrim(text, F.lit(WHITE_SPACE)) == "", F.expr("cast(array() as array<long>)")).otherwise(found)


def fingerprint_text(value):
    """A fingerprint as lowercase hexadecimal digits."""
    return F.lower(F.array_join(F.transform(value, lambda v: F.lpad(F.hex(v), 16, "0")), ""))


def likeness(a, b):
    """The estimated share of word runs that two texts have in common, from 0 to 1.

    Texts without words are fully alike, and have nothing in common with others.
    """
    def differing(x, y):
        bits = reduce(lambda p, q: p.bitwiseOR(q), [F.shiftright(x.bitwiseXOR(y), k) for k in range(BITS)])
        return F.bit_count(bits.bitwiseAND(_LOW_BITS))

    agreeing = 1 - F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n) / BINS
    chance = 1 / (1 << BITS)
    return (F.when((F.size(a) > 0) & (F.size(b) > 0), F.greatest((agreeing - chance) / (1 - chance), F.lit(0.0)))
            .otherwise((F.size(a) == F.size(b)).cast("double")))


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``document`` and ``fingerprint`` for each input row.

    Upper and lower case are alike, and so is any white space between words.  A
    missing text has the fingerprint of an empty one.  Equal texts have equal
    fingerprints.  An empty table gives an empty table.
    """
    return packed(docs).select("document", fingerprint(F.col(f"document.{text}")).alias("fingerprint"))
