"""Toxicity scores from a sparse linear model over hashed words, word pairs and skip-pairs.

The model is a logistic regression fitted by FTRL-proximal steps: every coordinate has its own
learning rate, and an L1 penalty keeps all but a few hundred weights at zero. Labelled texts lie
in shards. In each epoch every shard learns on its own from the common state, and a
coordinate's new state is the mean over the shards that changed it. Scoring sends only the
non-zero weights to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.shingles import mix, prefix_hash, window_hash
from tablework.llm.staging import staged
from tablework.llm.word_features import ALPHANUMERIC, Words, word_slices
from tablework.session import ship_package

BITS, STEM_BYTES, SLICE_BYTES = 20, 4, 1 << 20
#: Feature of every text; its weight is the model's intercept.
ALWAYS = 1 << BITS
SHARDS, EPOCHS = 16, 8
RATE, L1 = 1.0, 5.0
#: Toxic texts are rare; a missed one counts as much as so many false alarms.
TOXIC_WEIGHT = 3.0
_KINDS = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of each word, its first bytes, each word pair and each pair around a word.

    The first bytes let the forms of one word share what is known of them.
    """
    prefix = prefix_hash(words.data)
    word = window_hash(prefix, words.start, words.end)
    stem = window_hash(prefix, words.start, np.minimum(words.end, words.start + STEM_BYTES))
    rows, hashes = [words.row, words.row], [mix(word + _KINDS[0]), mix(stem + _KINDS[1])]
    for gap in (1, 2):
        i = np.arange(max(len(word) - gap, 0))
        i = i[words.row[i] == words.row[i + gap]]
        rows.append(words.row[i])
        hashes.append(mix(word[i] * _KINDS[0] + word[i + gap] * _KINDS[1] + _KINDS[gap]))
    return (np.concatenate(rows),
            (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64))


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, feature) pairs of a text column, sorted."""
    found = [np.arange(len(column)) << (BITS + 1) | ALWAYS]
    for words in word_slices(column, ALPHANUMERIC, 2, SLICE_BYTES):
        row, feature = features(words)
        found.append(np.unique(row << (BITS + 1) | feature))
    pairs = np.unique(np.concatenate(found))
    return pairs >> (BITS + 1), pairs & ((2 << BITS) - 1)


def coordinate_weights(feature: np.ndarray, z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """FTRL-proximal weights for gradient sums ``z`` and square sums ``n``; the intercept is free."""
    penalty = np.where(feature == ALWAYS, 0.0, L1)
    return np.where(np.abs(z) > penalty, (np.sign(z) * penalty - z) * RATE / (1 + np.sqrt(n)), 0.0)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def learn(texts: list[np.ndarray], toxic: list[int], z: np.ndarray, n: np.ndarray) -> None:
    """One pass over texts, given by their features; changes ``z`` and ``n``."""
    for feature, label in zip(texts, toxic, strict=True):
        old_z, old_n = z[feature], n[feature]
        weight = coordinate_weights(feature, old_z, old_n)
        slope = float(sigmoid(weight.sum())) - label
        slope *= TOXIC_WEIGHT if label else 1
        new_n = old_n + slope * slope
        z[feature] = old_z + slope - (np.sqrt(new_n) - np.sqrt(old_n)) / RATE * weight
        n[feature] = new_n


def telling(feature: np.ndarray, n: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features whose share of toxic texts differs from that of all texts, and the intercept.

    For each feature this sums the first steps of a model that knows only the overall share.
    What stays within twice the L1 penalty would hardly ever get a weight.
    """
    everywhere = feature == ALWAYS
    bad, good = toxic[everywhere].sum() * TOXIC_WEIGHT, (n - toxic)[everywhere].sum()
    guess = bad / max(bad + good, 1)
    pull = TOXIC_WEIGHT * (1 - guess) * toxic - guess * (n - toxic)
    return feature[everywhere | (np.abs(pull) > 2 * L1)]


def labelled_shards(docs: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    """One row per shard: ``toxic`` and ``size`` per text, and the ``features`` of all in turn.

    Takes at most ``max_labels`` labelled ids, drawn by a hash of the id.
    """
    known = (labels.where("doc_id is not null and toxic is not null")
             .groupBy(F.col("doc_id").cast("long").alias("labelled"))
             .agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("labelled"), "labelled").limit(max_labels))
    shard = F.pmod(F.xxhash64("labelled", F.lit(1)), F.lit(SHARDS)).cast("int")
    texts = docs.join(F.broadcast(known), F.col("doc_id") == F.col("labelled")) \
        .select(shard.alias("shard"), F.xxhash64("labelled", "text").alias("place"), "toxic", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                row, feature = text_features(part.column(3))
                ends = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(feature, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], lists],
                                                 ["shard", "place", "toxic", "features"])

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        lists = rows["features"].combine_chunks()
        return pa.table({
            "toxic": pa.array([rows["toxic"].to_pylist()], pa.list_(pa.int32())),
            "size": pa.array([lists.value_lengths().to_pylist()], pa.list_(pa.int32())),
            "features": pa.array([lists.flatten().to_numpy()], pa.list_(pa.int32()))})

    return staged(texts.mapInArrow(extract, "shard int, place long, toxic int, features array<int>")
                  .groupBy("shard")
                  .applyInArrow(pack, "toxic array<int>, size array<int>, features array<int>"),
                  "labelled-texts")


def fit(docs: DataFrame, labels: DataFrame, max_labels: int = 40_000
        ) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero (features, weights) of a model fitted to at most ``max_labels`` labelled texts."""
    spark = docs.sparkSession
    shards = labelled_shards(docs, labels, max_labels)

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, bad = np.zeros(ALWAYS + 1, np.int64), np.zeros(ALWAYS + 1, np.int64)
        for batch in batches:
            for i in range(len(batch)):
                toxic, size, feature = (c[i].values.to_numpy() for c in batch.columns)
                total += np.bincount(feature, minlength=len(total))
                bad += np.bincount(feature[np.repeat(toxic, size) == 1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int32)) for c in (
            seen, total[seen], bad[seen])], ["feature", "n", "toxic"])

    counts = (shards.mapInArrow(presence, "feature int, n int, toxic int").groupBy("feature")
              .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).toArrow())  # <= 2**BITS + 1
    usable = np.zeros(ALWAYS + 1, bool)
    usable[telling(*(c.to_numpy() for c in counts.columns))] = True
    usable = spark.sparkContext.broadcast(usable)
    z, n = np.zeros(ALWAYS + 1), np.zeros(ALWAYS + 1)
    for epoch in range(EPOCHS):
        state = spark.sparkContext.broadcast((z, n))

        def step(batches: Iterator[pa.RecordBatch], epoch: int = epoch, state=state
                 ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    toxic, size, feature = (c[i].values.to_numpy() for c in batch.columns)
                    text = np.repeat(np.arange(len(size)), size)[usable.value[feature]]
                    feature = feature[usable.value[feature]]
                    texts = np.split(feature, np.searchsorted(text, np.arange(1, len(size))))
                    order = np.random.default_rng(epoch).permutation(len(size))
                    own_z, own_n = (part.copy() for part in state.value)
                    learn([texts[k] for k in order], toxic[order].tolist(), own_z, own_n)
                    moved = np.flatnonzero(own_n != state.value[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(moved), pa.array(own_z[moved]), pa.array(own_n[moved])],
                        ["feature", "z", "n"])

        # sums of whole numbers do not depend on the order in which shards arrive
        mean = lambda c: (F.sum(F.round(F.col(c) * (1 << 24)).cast("long"))
                          / F.count("*") / (1 << 24)).alias(c)
        moved = (shards.mapInArrow(step, "feature long, z double, n double")
                 .groupBy("feature").agg(mean("z"), mean("n")).toArrow())
        at = moved["feature"].to_numpy()
        z, n = z.copy(), n.copy()
        z[at], n[at] = moved["z"].to_numpy(), moved["n"].to_numpy()
        state.unpersist()
    weight = coordinate_weights(np.arange(len(z)), z, n)
    used = np.flatnonzero(weight)
    return used, weight[used]


def toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 40_000) -> DataFrame:
    """Score every text between 0 and 1; from 0.5 it is predicted to be toxic.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0/1). A fifth
    of all ids, those whose CRC-32 is divisible by 5, is held out: their labels are never used.
    Returns one row per input row: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    Only words count, never the id or another column. Null and empty texts have the score of a
    text without known words. Repeated rows score alike; where labels disagree, toxic counts.
    Rows without an id are held out. Without any usable label every score is 0.
    """
    ship_package(docs.sparkSession)
    held = lambda c: F.coalesce(F.crc32(F.col(c).cast("string")) % 5 == 0, F.lit(True))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = docs.sparkSession.sparkContext.broadcast(
        fit(texts, labels.where(~held("doc_id")), max_labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, values = model.value
        weight = np.zeros(ALWAYS + 1)
        weight[used] = values
        for batch in batches:
            hits = [np.arange(len(batch)) << (BITS + 1) | ALWAYS]
            for words in word_slices(batch.column(2), ALPHANUMERIC, 2, SLICE_BYTES):
                row, feature = features(words)
                known = weight[feature] != 0
                hits.append(row[known] << (BITS + 1) | feature[known])
            hits = np.unique(np.concatenate(hits))
            total = np.bincount(hits >> (BITS + 1), weight[hits & ((2 << BITS) - 1)],
                                minlength=len(batch))
            chance = sigmoid(total) if len(used) else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return texts.select("doc_id", held("doc_id").alias("held_out"), "text").mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int")
