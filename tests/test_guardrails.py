"""Word lists, patterns and phrase lists against plain versions of themselves."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablework.functions.pii import custom_flags
from tablework.operators.phrases import find_phrases
from tablework.plans.common import table


def words(text):
    keep = lambda c: unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd"
    return "".join(c if keep(c) else " " for c in (text or "").lower()).split()


def plain_mentions(texts, phrases):
    """(id, phrase) -> places, by trying every length at every word."""
    listed = {tuple(words(p)) for p in phrases} - {()}
    lengths, found = {len(p) for p in listed}, Counter()
    for i, text in texts:
        said = words(text)
        for n in lengths:
            for at in range(len(said) - n + 1):
                if tuple(said[at:at + n]) in listed:
                    found[i, " ".join(said[at:at + n])] += 1
    return found


def test_many_phrases(spark):
    rng = random.Random(1)
    vocab = ["".join(rng.choice("abé日ß1") for _ in range(rng.randint(1, 3))) for _ in range(60)]
    say = lambda n: rng.choice([" ", ", ", "—"]).join(rng.choice(vocab) for _ in range(n))
    phrases = [say(rng.choice([1, 2, 2, 3, 4, 9])) for _ in range(20_000)] + [None, "", "..", "a A a", "x" * 9000]
    texts = [(i, say(rng.choice([0, 1, 30, 300]))) for i in range(200)]
    texts += [(500, None), (501, "a a A a a"), (502, "x" * 9000 + "!"), (503, "x" * 8999)]
    got = find_phrases(spark.createDataFrame(texts, "id int, t string"),
                       spark.createDataFrame([(p,) for p in phrases], "p string"), "id", "t")
    assert {(r.id, r.phrase): r.mentions for r in got.collect()} == plain_mentions(texts, phrases)
    none = spark.createDataFrame([], "p string")
    assert find_phrases(spark.createDataFrame(texts, "id int, t string"), none, "id", "t").count() == 0


def test_custom_flags(spark):
    # Made-up messages and rules
    rows = [(None,), ("",), ("unBROKENly a.b",), ("axb",), ("say foo\nbar",), ("foo bar ÉTÉ",)]
    flags = custom_flags(F.col("t"), ["broken", "a.b", "été"], ["foo.bar", "^un|(?:x)b", "a very long pattern indeed"])
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(flags).collect()]
    assert got == ["", "", "profanity,custom:^un|(?:x)b", "custom:^un|(?:x)b", "", "profanity,custom:foo.bar"]
    with pytest.raises(ValueError, match=r"invalid pattern '\(oops'"):
        custom_flags(F.col("t"), [], ["(oops"])
