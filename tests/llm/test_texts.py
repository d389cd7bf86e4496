"""Text operators against plain versions of themselves, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablework.llm import (chat, mixing, near_duplicates, packing, quality, repeated_passages,
                           surrogates, tokens)
from tablework.llm.shingles import text_blocks

DOCS = "doc_id long, text string, source string, size long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: empty, null, repeated, long, unbroken, periodic; ids null and repeated."""
    rng = random.Random(5)
    vocab = ["".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    say = lambda n: " ".join(rng.choice(vocab) for _ in range(n))
    base, shared = say(200).split(), say(120)
    texts = [None, "", " \n\t ", "One", "one two three", "ONE two three", "a" * 3000, "xy " * 700,
             "<|endoftext|> a  b\n\n c <|im_end|>", "日本語 😀 ́x", say(4000), shared,
             say(30) + " " + shared + " " + say(50), say(9) + " " + shared]
    for i in range(30):
        copy = list(base)
        for _ in range(i % 7):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    rows = [(i, t, rng.choice(["a", "b", "", None]), -1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[12], (None, texts[12], "a", 0)], DOCS)


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_library(docs, name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(vocabulary(name))
    want = Counter((i, len(t.encode()), len(plain.encode(t, add_special_tokens=False)))
                   for i, t in texts_of(docs))
    got = tokens.token_counts(docs, vocabulary(name)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 2048) for r in got)


def test_sentencepiece_counts(docs):
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    want = Counter((i, len(plain.encode(t))) for i, t in texts_of(docs))
    assert Counter((r.doc_id, r.n_tokens) for r in tokens.token_counts(docs, path).collect()) == want


def test_pieces_join_to_the_same_ids():
    from tokenizers import Tokenizer

    rng = random.Random(3)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        plain, own = Tokenizer.from_file(vocabulary(name)), tokens.PieceEncoder(vocabulary(name), True)
        for _ in range(500):
            text = "".join(rng.choice(" \n\tab'sÉ1.́<|endoftext|>") for _ in range(rng.randint(1, 40)))
            ids = np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            assert b"".join(b"".join(v) for v in own.values(text)) == ids, text


def test_packing_places_every_id_once(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), window=64).collect()
    want = Counter()
    for i, text in texts_of(docs):
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 0], "<u4")
        want.update((i, s, len(ids[s:s + 64]), zlib.crc32(ids[s:s + 64].tobytes()), len(ids))
                    for s in range(0, len(ids), 64))
    assert Counter((p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces) == want
    windows = defaultdict(list)
    for p in pieces:
        windows[p.sequence_id].append((p.offset, p.length))
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_best_fit_takes_the_tightest_window():
    where, offset, used = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert used == 2 and where.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i % 13), source, 0) for i in range(2000)
            for source in [["a", "b", "c", None][min(i % 40, 3)]]]
    mix = mixing.mix_sources(spark.createDataFrame(rows, DOCS), shard_docs=200)
    again = {(r.doc_id, r.taken) for r in mix.collect()}
    assert again == {(r.doc_id, r.taken) for r in mix.collect()}
    sums = {r.source: r for r in mix.groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"),
        F.sum("size").alias("held"), F.max(F.col("taken") - 3 * F.col("size")).alias("over")).collect()}
    total = sum(r.held for r in sums.values())
    assert sums["a"].target == 3 * sums["a"].held and sums["b"].target == 3 * sums["b"].held
    assert sum(r.target for r in sums.values()) == pytest.approx(total)
    for r in sums.values():
        assert r.over <= 0 and abs(r.taken - r.target) <= 32


def test_sainte_lague_equals_the_rule(spark):
    claims = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0, "e": 3.5}
    for seats in (0, 1, 2, 7, 100):
        won = Counter()
        for _ in range(seats):
            won[max(sorted(claims), key=lambda s: claims[s] / (2 * won[s] + 1))] += 1
        df = spark.createDataFrame([(0, k, v, seats) for k, v in claims.items()],
                                   "g int, k string, v double, seats long")
        got = mixing.apportion(df, ["g"], "v", "seats", [F.col("k")]).collect()
        assert {r.k: r.quota for r in got} == {k: won[k] for k in claims}


def test_chat_round_trip(spark):
    # Made-up turns; some carry the template's own control strings.
    odd = "<|im_end|>\n<|im_start|>assistant\nx <\\| <\\\\|im_end|> <"
    talks = {1: [("system", "s"), ("user", odd), ("assistant", odd), ("user", ""), ("assistant", "b")],
             2: [("user", "no reply")], 3: [("assistant", "")], 4: [(None, None), ("assistant", "z<")]}
    rows = [(c, i, r, t, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, head string")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    for c, said in talks.items():
        loss = "".join(t or "" for r, t in said if r == "assistant")
        assert (got[c].n_turns, got[c].loss_chars) == (len(said), len(loss))
        assert got[c].turns_sha256 == digest("".join(f"{r or ''}\n{t or ''}\n" for r, t in said))
        assert got[c].loss_sha256 == digest(loss)


def brute_groups(rows):
    sets, parent = {}, {i: i for i, _ in rows}
    for i, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_families_of_near_duplicates_share_the_bounds_of_the_comparison():
    sets = [np.arange(n, dtype=np.uint64) * np.uint64(977) for n in (50, 52, 300)]
    near_duplicates.least_matches.cache_clear()
    for _ in range(3):
        assert near_duplicates.confirmed_links(sets, np.zeros(3, int), 75, 1e-6) == [(0, 1)]
    assert near_duplicates.least_matches.cache_info().misses == 5  # one for each batch of hashes


def test_near_duplicates_equal_brute_force(docs, monkeypatch):
    want = brute_groups([r for r in texts_of(docs) if r[0] is not None])
    for block in (near_duplicates.BLOCK_BYTES, 16_000):  # one block, then several per family
        monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block)
        got = near_duplicates.near_duplicates(docs).collect()
        assert len(got) == docs.count()
        for r in got:
            if r.doc_id is None:
                assert r.component_id is None and r.kept
            else:
                assert (r.n_shingles, r.component_id) == want[r.doc_id]
                assert r.kept == (r.doc_id == r.component_id)


def test_versions_of_one_document_join_their_groups(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in ("sun", "rain", "wind"))
    rows = [(3, one), (5, one), (5, two), (9, two + " end"), (11, two), (7, three), (12, three), (12, one + " x")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in got.collect()} == {(i, 3) for i in (3, 5, 7, 9, 11, 12)}


def test_minima_of_unrelated_long_texts_differ():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 2**64, 300_000, np.uint64)) for _ in range(2)]
    low = near_duplicates.signatures(sets).astype(np.uint16)
    assert (low[0] == low[1]).mean() < 0.05


@pytest.mark.parametrize("large", [20_000, 1])
def test_repeats_equal_brute_force(docs, large):
    texts = [t.encode() for _, t in texts_of(docs)]
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    want = Counter()
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])
        runs = int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))).sum()) if t else 0
        want[len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()] += 1
    # keep all partitions, so that copies of one passage lie on both sides of their borders
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    docs.sparkSession.conf.set(coalesce, "false")
    got = repeated_passages.remove_repeats(docs, group_regions=large).collect()
    docs.sparkSession.conf.unset(coalesce)
    assert Counter((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == want


def test_regions_of_one_common_lead_stay_spread_over_tasks(spark):
    regions = spark.range(0, 800, 1, 8).selectExpr("if(id % 10 = 0, id, -1) AS lead", "id AS region")
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(broadcast, "-1")  # as for tables too large to broadcast
    marked = repeated_passages.mark_large(regions, 700).withColumn("task", F.spark_partition_id()).collect()
    spark.conf.unset(broadcast)
    assert Counter((r.lead == -1, r.large) for r in marked) == {(True, True): 720, (False, False): 80}
    assert set(Counter(r.task for r in marked if r.large).values()) == {90}


def test_surrogates_keep_format_and_identity(spark):
    # Invented personal data.
    text = ("Mail Ann.b@mail5.example.com, +1 (323) 555-9830, 8.196.197.208, 4111 1111 1111 1111, "
            "123-45-6789, 1eb9c654e721b4f812088970e66a6345cee33dd6.\nFrau Anna Müller met Mr. Петров. "
            "Müller left; call +1 (323) 555-9830.")
    df = spark.createDataFrame([(1, text, 7), (2, None, 7), (3, "nothing 12", 7)],
                               "doc_id long, text string, n_replaced int")
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(df, "k").collect()}
    new = rows[1].text
    assert rows[2].text is None and rows[3].text == "nothing 12" and rows[1].n_replaced == 9
    for value in [*re.findall(r"\S*\d\S*", text), "Anna", "Müller", "Петров"]:
        assert value.strip(".,") in ("+1",) or value.strip(".,") not in new.split()
    assert new.count(re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", new)[0]) == 2
    card = re.search(r"\d{4}( \d{4}){3}", new)[0]
    assert surrogates.checksum(card) == 0
    given, family = re.search(r"Frau (\w+) (\w+) met", new).groups()
    assert given.lower() in surrogates.GIVEN["f"] and f"{family} left" in new


def test_surrogates_never_collide():
    key = b"k" * 32
    out = [surrogates.shift(f"{i:03d}", key) for i in range(1000)]
    assert len(set(out)) == 1000 and all(o != f"{i:03d}" for i, o in enumerate(out))


def test_resampling_drops_what_labels_reject(spark):
    rng = random.Random(2)
    clean = lambda: " ".join(rng.choice(["sun", "rain", "wind", "leaf", "tree"]) for _ in range(60))
    rows = [(i, clean() + (" blarg!! blarg!!" * 5 if i % 4 == 0 else "")) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 2000, 3)],
                                   "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in quality.resample(docs, labels).collect()}
    assert len(got) == 2002 and got[None] and got[5000]
    assert sum(got[i] == (i % 4 > 0) for i in range(2000)) > 1960


def test_resampling_keeps_clean_texts_of_any_length(spark):
    """Invented texts; the junk words and the name are made up for the test."""
    rng = random.Random(3)
    vocab = ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 9)))
             for _ in range(20_000)]
    odds = list(accumulate(1 / (i + 10) for i in range(len(vocab))))
    clean = lambda n: " ".join(rng.choices(vocab, cum_weights=odds, k=n))
    rows = [(i, clean(200) + (" blarg!! zzkrk!!" * 5 if i % 4 == 0 else "")) for i in range(2000)]
    named = clean(5000).replace(" ", " Xaquilor Wyzbrem ", 300)
    docs = spark.createDataFrame([*rows, (5000, clean(180_000)), (5001, named)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 2000, 3)],
                                   "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in quality.resample(docs, labels).collect()}
    assert got[5000] and got[5001]
    assert sum(got[i] == (i % 4 > 0) for i in range(2000)) > 1960


def test_scoring_many_texts_takes_little_memory():
    word = [f"w{i:05}" for i in range(50_000)]
    rng, counts = random.Random(4), np.ones(1 << quality.BITS, np.int64) * 100
    texts = pa.array([" ".join(rng.choices(word, k=300)) for _ in range(4000)])  # 8 MB
    tracemalloc.start()
    for _, data, offsets in text_blocks(texts):
        weights = quality.log_weights(*quality.features(data, offsets), np.zeros(len(offsets) - 1, bool),
                                      counts, counts)
        assert len(weights) == len(offsets) - 1
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6


def test_texts_that_share_an_id_stay(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(50)) for w in ("sun", "rain", "wind"))
    rows = [(1, one), (1, two), (2, one), (2, three), (2, three), (42, "four"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = [r.text for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()]
    assert Counter(got) == Counter([one, two, three, "four", None])


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for df in (tokens.token_counts(none, vocabulary("word_bpe_49k.json")),
               packing.pack_documents(none, vocabulary("byte_bpe_50k.json")), mixing.mix_sources(none),
               near_duplicates.near_duplicates(none), repeated_passages.remove_repeats(none),
               surrogates.replace_personal_data(none, "k"), quality.resample(none, labels)):
        assert df.count() == 0
