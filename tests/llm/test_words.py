"""Word-based operators against plain versions of themselves, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablework.llm import periodic_runs, target_resampling, toxicity, word_features

PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, score int, rank string, key int"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, repeated, long and unbroken texts; null and repeated ids; clashing columns."""
    rng = random.Random(4)
    vocab = ["".join(rng.choice("abcdeéßñ日1") for _ in range(rng.randint(1, 6))) for _ in range(200)]
    texts = [None, "", " \n", "One TWO one", "x" * 5000, "ab-" * 900]
    texts += [" ".join(rng.choice(vocab) for _ in range(rng.choice([5, 25, 60, 900]))) for _ in range(250)]
    rows = [(i, t, 7, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *[rows[50]] * 40, (None, texts[60], 0, "", 2), (3, texts[70], 0, "", 2)], DOCS)


def test_slices_of_a_long_text_give_the_same_grams():
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["a", "bc", "q" * 90, "é日"]) for _ in range(n)) for n in (0, 1, 50, 700)]
    want = Counter()
    for i, text in enumerate(texts):
        words = text.split()
        want.update((i, zlib.crc32(" ".join(words[k:k + n]).encode()))
                    for n in (1, 2, 3) for k in range(len(words) - n + 1))
    for size in (16, 100, 1 << 20):
        got = Counter()
        for words in word_features.word_slices(pa.array(texts), word_features.NOT_SPACE, 2, size):
            for row, crc in word_features.gram_crcs(words, 3):
                got.update(zip(row.tolist(), crc.tolist(), strict=True))
        assert got == want


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_the_rule(spark, docs, longest):
    goal = [None, "b c d 日 ab", "ONE two " * 5]
    target = spark.createDataFrame([(t,) for t in goal], "text string")

    def buckets(text):
        words = PLAIN_WORD.findall(lower(text))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 100
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    rows = [(r.doc_id, *buckets(r.text)) for r in docs.collect()]
    raw, wanted = Counter(b for *_, f in rows for b in f), Counter(b for t in goal for b in buckets(t)[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (raw.total() + 100)
                                       / ((raw[b] + 1) * (wanted.total() + 100)))) for b in range(100)]
    scored = []
    for i, n_words, found in rows:
        h = int(hashlib.sha256(f"9:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((n_words >= 20, i, len(found), weight, weight + noise))
    able = sorted((r for r in scored if r[0]), key=lambda r: (-r[4], r[1] is None, r[1]))
    k = 30 * len(able) // 100
    want = Counter((*r[1:], n + 1 if n < k else None) for n, r in enumerate(able))
    want += Counter((*r[1:], None) for r in scored if not r[0])
    got = target_resampling.draw_like(docs, target, 30, 20, longest, 100, 9)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == want


def test_quickselect_finds_every_rank(spark):
    rng = random.Random(2)
    values = sorted([(rng.randint(0, 9), rng.randint(0, 30)) for _ in range(300)] + [(4, 4)] * 150)
    rows = spark.createDataFrame(values, "a long, b long")
    for k in (1, 2, 200, 449, 450):
        assert target_resampling.kth_key(rows, ["a", "b"], k, pivots=3) == values[k - 1]
    assert target_resampling.kth_key(rows, ["a", "b"], 451) is None
    assert target_resampling.kth_key(rows, ["a", "b"], 0) is None


def test_toxic_words_are_learned(spark):
    """The texts and the insults are made up for the test."""
    rng = random.Random(3)
    vocab = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(2000)]
    rows, marks = [], []
    for i in range(3000):
        words = rng.choices(vocab, k=rng.choice([10, 80, 400]))
        if i % 6 == 0:
            words[rng.randrange(len(words))] = rng.choice(["Zonk!", "wretched-zonk", "glorp,"])
        rows.append((i, " ".join(words), 5))
        marks.append((i, int(i % 6 == 0), 0.5))
    odd = [(None, "a glorp", 1), (-1, None, 1), (-2, "", 1), rows[6], rows[7]]
    texts = spark.createDataFrame(rows + odd, "doc_id long, text string, predicted int")
    labels = spark.createDataFrame([*marks, (7, None, 0.0), (None, 1, 0.0)],
                                   "doc_id long, toxic int, score double")
    got = toxicity.toxicity(texts, labels).collect()
    assert len(got) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in got}
    for i, toxic, _ in marks:
        assert by_id[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
    held = [(by_id[i].predicted, toxic) for i, toxic, _ in marks if by_id[i].held_out]
    assert sum(p == t for p, t in held) >= 0.98 * len(held)
    assert by_id[None].predicted == 1 and by_id[-1].predicted == by_id[-2].predicted == 0
    assert all((r.score >= 0.5) == r.predicted and 0 <= r.score <= 1 for r in got)

    # held-out labels, other columns and the ids themselves change nothing
    lies = labels.withColumn("toxic", F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, 1)
                             .otherwise(F.col("toxic")))
    again = {r.doc_id: r.score for r in toxicity.toxicity(texts.drop("predicted"), lies).collect()}
    assert again == {i: r.score for i, r in by_id.items()}


def plain_runs(words):
    runs = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                runs.setdefault((start, i - start + q), q)
            i += i == start
    runs = [(s, n, q) for s, q, n in sorted((s, q, n) for (s, n), q in runs.items())]
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_brute_force():
    rng = random.Random(5)
    texts = [None, "", " \t", "a", "a " * 5, "a " * 6, "b " + "a " * 7 + "c", "\n x" * 3000, "é日 b " * 4,
             "1 - - - - - - - 2 - - - - - - - 3 - - - - - -"]
    for _ in range(1500):
        words = []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice("abcd"[:rng.randint(2, 4)]) for _ in range(rng.randint(1, 7))]
            words += unit * rng.choice([1, 1, 2, 4, 5, 9])
        texts.append(rng.choice([" ", "\t\n "]).join(words))
    got = [row for block in periodic_runs.collapse(pa.array(texts))
           for row in zip(*(c.to_pylist() for c in block), strict=True)]
    assert len(got) == len(texts)
    for text, (n, runs, kept) in zip(texts, got, strict=True):
        found = n, [(r["start"], r["length"], r["period"]) for r in runs], kept
        assert found == plain_runs(SPACED_WORD.findall(text or "")), text


def test_run_report(spark, docs):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    extra = spark.createDataFrame([(900, "so " + "very very much " * 6, 0, "", 0)], DOCS)
    want = Counter()
    for r in docs.union(extra).collect():
        _, runs, kept = plain_runs(SPACED_WORD.findall(r.text or ""))
        start, length, period = min(runs, key=lambda x: (-x[1], x[0], x[2])) if runs else (None,) * 3
        want[r.doc_id, len(runs), start, length, period, 1000 * length // period if runs else None,
             sha("".join(f"{s},{n},{q}\n" for s, n, q in runs)), sha(kept)] += 1
    assert Counter(map(tuple, periodic_runs.run_report(docs.union(extra)).collect())) == want


def test_empty_tables(docs):
    none = docs.where("false")
    labels = none.select("doc_id", F.col("key").alias("toxic"))
    assert target_resampling.draw_like(none, none).count() == 0
    assert toxicity.toxicity(none, labels).count() == 0
    assert periodic_runs.run_report(none).count() == 0
    assert {r.score for r in toxicity.toxicity(docs, labels).select("score").distinct().collect()} == {0.0}
    assert np.isfinite(target_resampling.bucket_gains(np.zeros(3, int), np.zeros(3, int))).all()
