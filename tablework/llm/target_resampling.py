"""Draw the documents that resemble a target text collection.

1. Word n-grams of both collections are counted in a fixed number of buckets. A bucket's
   gain is the log of how much more common it is in the target.
2. A document's weight is the sum of the gains of its n-grams, read from one small array.
   Seeded Gumbel noise turns "the k highest scores" into a draw without replacement.
3. The k-th best key is found by distributed quickselect: a few random keys are pivots, one
   pass counts the rows between and at them, and the search goes on between two of them.
   Only the documents drawn are sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.staging import staged
from tablework.llm.word_features import ALPHANUMERIC, gram_crcs, word_slices
from tablework.session import ship_package

PIVOTS = 32


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word n-grams of a one-column table of texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for words in word_slices(batch.column(0), ALPHANUMERIC, longest - 1):
                for _, crc in gram_crcs(words, longest):
                    total += np.bincount(crc % np.uint32(buckets), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in (texts.mapInArrow(count, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):  # at most `buckets` rows
        out[bucket] = n
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 ln(p / q)) per bucket, with one count added to every bucket of both sides."""
    size, raw_sum, target_sum = len(raw), float(raw.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log(
        (t + 1.0) * (raw_sum + size) / ((s + 1.0) * (target_sum + size))))
        for s, t in zip(raw.tolist(), target.tolist(), strict=True)], np.int64)


def gumbel(doc_id: int | None, seed: int) -> int:
    """Noise in thousandths that depends on the seed and the id alone."""
    text = f"{seed}:{'' if doc_id is None else doc_id}"
    h = int(hashlib.sha256(text.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """Features, words, weight and score of every row; ``docs`` has doc_id, print and text."""
    table = docs.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = table.value
        for batch in batches:
            n = len(batch)
            features, n_words, weight = (np.zeros(n, np.int64) for _ in range(3))
            for words in word_slices(batch.column(2), ALPHANUMERIC, longest - 1):
                n_words += np.bincount(words.row[words.seen:], minlength=n)
                for row, crc in gram_crcs(words, longest):
                    features += np.bincount(row, minlength=n)
                    np.add.at(weight, row, gain[crc % np.uint32(len(gain))])
            noise = np.array([gumbel(i, seed) for i in batch.column(0).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *map(pa.array, (features, n_words, weight, weight + noise))],
                ["doc_id", "print", "n_features", "n_words", "weight", "score"])

    return docs.mapInArrow(score, "doc_id long, print long, n_features long, n_words long, "
                                  "weight long, score long")


def kth_key(rows: DataFrame, key: list[str], k: int, pivots: int = PIVOTS) -> tuple | None:
    """The k-th smallest key of a stored table, by quickselect; None if there is none.

    ``key`` names columns without nulls. Each turn draws random pivots between the bounds
    known so far and counts exactly how many rows lie before, at and after each. Rows with
    equal keys share one pivot, so any number of copies is passed in one step.
    """
    def compared(values: tuple) -> tuple[Column, Column]:
        """Whether a row's key comes after these values, and whether it equals them."""
        after, same = F.lit(False), F.lit(True)
        for name, value in zip(key, values, strict=True):
            after = after | (same & (F.col(name) > F.lit(value)))
            same = same & (F.col(name) == F.lit(value))
        return after, same

    turn, inside = 0, rows.select(*key)
    while 1 <= k:
        drawn = inside.orderBy(F.xxhash64(*key, F.lit(turn)), *key).limit(pivots).collect()
        chosen = sorted({tuple(r) for r in drawn})
        if not chosen:
            return None
        # twice the number of pivots before the row's key, plus one at a pivot
        place = F.lit(0)
        for values in chosen:
            after, same = compared(values)
            place = place + F.when(after, 2).when(same, 1).otherwise(0)
        for at, n in sorted(inside.groupBy(place.alias("at")).count().collect()):
            if n >= k:
                break
            k -= n
        else:
            return None
        if at % 2:
            return chosen[at // 2]
        if at:
            inside = inside.where(compared(chosen[at // 2 - 1])[0])
        if at // 2 < len(chosen):
            after, same = compared(chosen[at // 2])
            inside = inside.where(~after & ~same)
        turn += 1
    return None


def ranked(rows: DataFrame, key: list[str], name: str) -> DataFrame:
    """Number rows 1, 2, 3... in the order of ``key`` without bringing them together.

    Sorted ranges number their own rows; the sizes of the ranges before are added.
    """
    placed = staged(rows.orderBy(*key).withColumn("_at", F.monotonically_increasing_id()), "ranks")
    part = F.shiftright("_at", 33)
    sizes = sorted(placed.groupBy(part).count().collect())  # one row per range
    before, offsets = 0, []
    for number, n in sizes:
        offsets.append((number, before))
        before += n
    starts = placed.sparkSession.createDataFrame(offsets, "_part long, _before long")
    return (placed.join(F.broadcast(starts), part == F.col("_part"))
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1)
            .drop("_at", "_part", "_before"))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
              longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, by importance.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. Words are runs of letters
    (A-Z as a-z), digits and characters beyond ASCII; features are all runs of 1 to
    ``longest`` words. Returns one row per input row: ``doc_id``, ``n_features``, ``weight``
    (thousandths of the log ratio), ``score`` (weight plus noise) and ``rank`` (1 is the
    highest score, ties to the smaller id; null if not drawn).

    A null text has no words and weight 0. Repeated rows are counted, scored and drawn each;
    rows that share id and score are ordered by a hash of their texts. A missing id comes after all
    others. An empty target prefers rare words. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.xxhash64("text").alias("print"), "text")
    gains = bucket_gains(bucket_counts(docs.select("text"), longest, buckets),
                         bucket_counts(target.select("text"), longest, buckets))
    scored = staged(
        score_documents(texts, gains, longest, seed).withColumns({
            "_down": -F.col("score"), "_missing": F.isnull("doc_id").cast("int"),
            "_id": F.coalesce("doc_id", F.lit(0))}), "scores")
    key = ["_down", "_missing", "_id", "print"]
    able = F.col("n_words") >= min_words
    k = scored.where(able).count() * percent // 100
    last = kth_key(scored.where(able), key, k)
    columns = ["doc_id", "n_features", "weight", "score"]
    rank = F.lit(None).cast("long").alias("rank")
    if last is None:
        return scored.select(*columns, rank)
    wins = able & (F.struct(*key) <= F.struct(*[F.lit(v).cast(scored.schema[c].dataType)
                                               for c, v in zip(key, last, strict=True)]))
    # copies of the last row drawn may be more than there is room for
    drawn = ranked(scored.where(wins), key, "place").select(
        *columns, F.when(F.col("place") <= k, F.col("place")).alias("rank"))
    return drawn.union(scored.where(~wins).select(*columns, rank))
