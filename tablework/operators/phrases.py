"""Find every phrase of a list in texts, word for word, however many phrases there are.

A phrase is found by the hash of its words. All phrases set bits of one bitmap of fixed size, which
every task gets; a place in a text whose words hit the bitmap becomes a candidate for each
length of phrase. Candidates are counted per text and joined with the phrases themselves, so a
chance hit of the bitmap is never reported. The texts are read once and never meet in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.session import ship_package

BITS = 24
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters, marks and decimal digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


class PhraseHash:
    """Hashes of word sequences within one batch of word lists."""

    def __init__(self, lists: pa.Array):
        self.ends = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())))
        self.words = lists.flatten().dictionary_encode()
        known = np.array([int.from_bytes(blake2b(w.encode(), digest_size=8).digest(), "little")
                          for w in self.words.dictionary.to_pylist()], np.uint64)
        code = self.words.indices.to_numpy()
        values = known[code] if len(code) else np.zeros(0, np.uint64)
        self.prefix = np.concatenate((np.zeros(1, np.uint64),
                                      np.cumsum(values * powers(_BASE, len(values)), dtype=np.uint64)))
        self.back = powers(_BACK, len(values) + 1)

    def places(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Bit of the bitmap for each sequence of ``length`` words."""
        value = (self.prefix[start + length] - self.prefix[start]) * self.back[start]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (value >> np.uint64(64 - BITS)).astype(np.int64)


def find_phrases(texts: DataFrame, phrases: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Count where each phrase begins in each text.

    ``phrases`` has one column of text. Texts and phrases are compared as words: case, and what
    separates words, do not matter; parts of words do not count; overlapping places do. Returns
    one row per text and phrase found in it: ``id_col``, ``phrase`` (its words joined by one
    space) and ``mentions``. Equal phrases count once; phrases and texts that are null or hold no
    word match nothing. Rows that share an id are counted together.
    """
    spark = texts.sparkSession
    ship_package(spark)
    listed = (phrases.select(words_of(phrases[phrases.columns[0]]).alias("words")).where("size(words) > 0")
              .select(F.array_join("words", " ").alias("phrase"), "words").dropDuplicates(["phrase"]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = PhraseHash(batch.column(0))
            bit = lists.places(lists.ends[:-1], np.diff(lists.ends))
            mask = np.left_shift(np.uint64(1), (bit & 63).astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bit >> 6), pa.array(mask), pa.array(np.diff(lists.ends))], ["at", "mask", "n"])

    placed = listed.select("words").mapInArrow(place, "at long, mask long, n long")
    marks = placed.groupBy("at").agg(F.bit_or("mask").alias("mask"),
                                     F.collect_set("n").alias("lengths")).toArrow()  # <= 2**18 rows
    bitmap = np.zeros(1 << (BITS - 6), np.uint64)
    bitmap[marks["at"].to_numpy()] = marks["mask"].to_numpy().view(np.uint64)
    lengths = sorted({n for found in marks["lengths"].to_pylist() for n in found})
    known = spark.sparkContext.broadcast(bitmap)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, found = PhraseHash(batch.column(1)), Counter()
            total = len(lists.words)
            text = np.repeat(np.arange(len(batch)), np.diff(lists.ends))
            for n in lengths:
                start = np.arange(max(total - n + 1, 0))
                start = start[text[start] == text[start + n - 1]]
                bit = lists.places(start, n)
                hit = known.value[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1)
                for i in start[hit == 1].tolist():
                    found[text[i], " ".join(lists.words[i:i + n].to_pylist())] += 1
            row = pa.array([i for i, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), pa.array([p for _, p in found], pa.string()),
                 pa.array(list(found.values()), pa.int64())], [id_col, "found", "n"])

    kind = texts.schema[id_col].dataType.simpleString()
    candidates = texts.select(id_col, words_of(F.col(text_col)).alias("words")).mapInArrow(
        scan, f"`{id_col}` {kind}, found string, n long")
    return (candidates.join(listed, F.col("found") == F.col("phrase"))
            .groupBy(id_col, "phrase").agg(F.sum("n").alias("mentions")))
