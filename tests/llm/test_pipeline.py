"""The corpus pipeline on made-up documents, with columns that clash with those of its stages."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, key string, copies int, "
           "n_replaced string, row int, copy int, component_id string, kept int")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """2,000 clean texts, of which every 10th is a near copy of the one before; junk; odd rows."""
    rng, out = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    vocab = ["".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    say = lambda n: " ".join(rng.choice(vocab) for _ in range(n))
    rows, labels = [], []
    for i in range(2000):
        text = say(60) + (f" mail ann{i}@mail.example.com" if i % 7 == 0 else "")
        if i % 10 == 9:
            text = rows[-1][1] + " end"
        elif i % 20 == 3:
            text += " zzkrk!! blarg!!" * 20
        rows.append((i, text, "en", "a" if i % 3 else "b"))
        labels.append((i, int(i % 20 != 3), 0))
    rows += [(3000, None, None, None), (3001, "", "en", "b"), rows[0], (None, say(70), "de", None)]
    full = [(*r, len(r[1] or ""), f"k{r[0]}", 5, "many", 1, 2, "c", 3) for r in rows]
    spark.createDataFrame(full, COLUMNS).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame(labels[::3], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{out}/labels.parquet")
    return out


def test_documents_pass_through_all_stages(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    whole = {r.key: r for r in docs.collect()}
    kept = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        rows = docs.collect()
        kept.append(Counter(r.key for r in rows))
        for r in rows:  # only texts change, and only where personal data is replaced
            before = whole[r.key].asDict() | ({"text": r.text, "n_chars": r.n_chars} if len(kept) > 2 else {})
            assert r.asDict() == before
            if len(kept) > 2 and r.text:
                assert r.n_chars == len(r.text) and f"ann{r.doc_id}@" not in r.text
                assert "@" in r.text or r.text == whole[r.key].text
    good, distinct, anonymous, mixed = kept
    junk = {f"k{i}" for i in range(3, 2000, 20)}
    clean = {k for k in whole if k not in junk}
    assert len(junk & set(good)) <= 3 and len(clean - set(good)) <= 10 and {"k3000", "k3001", "kNone"} <= set(good)
    pairs = [(f"k{i - 1}", f"k{i}") for i in range(9, 2000, 10)]
    pairs = [(a, b) for a, b in pairs if a in good and b in good]
    assert all((a in distinct) + (b in distinct) == 1 for a, b in pairs) and len(pairs) > 190
    assert distinct["k0"] == 1 and len(distinct) == len(good) - len(pairs)
    assert anonymous == distinct
    assert not {"k3000", "k3001"} & set(mixed) and max(mixed.values()) <= 3
    words = Counter()
    for k, n in mixed.items():
        words[whole[k].source] += n * len(whole[k].text.split())
    assert 1.8 < words["b"] / words["a"] < 2.2  # weights 1 and 2


def test_run_packs_what_is_left(spark, folder):
    assert "TOKENIZER_DIR" in os.environ
    pieces = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "start", "length", "sequence_id", "offset"} <= set(pieces.columns)
    ids = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert len(ids) > 1000 and not ids & {3000, 3001}
