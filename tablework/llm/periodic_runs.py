"""Find and collapse runs: stretches of a text where a sequence of words repeats back to back.

A run of period p that is four periods long or more starts at a word i from which the text
agrees with the text from i + p for at least three periods, while the words before the two
places differ. So runs are exactly the maximal pairs of equal word sequences that lie close
together, and need no extending:

1. All places are sorted by the words that follow them (suffix order, by prefix doubling), and
   the length that neighbours share is measured. A place whose first words occur once, or only
   too far away, takes no further part.
2. Places that share a prefix form an interval of that order. The tree of intervals is built
   bottom-up. Every interval lists its places by the word before them. Where two intervals
   meet, each place of the smaller looks for places of the larger within a third of the shared
   length that have another word before them.

Texts are worked on whole, many short ones at a time; a long one takes about 200 bytes a word.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.shingles import mix, prefix_hash, text_blocks, window_hash
from tablework.llm.word_features import NOT_SPACE, spans
from tablework.session import ship_package

LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Equal words that the two places of any run have in common at least (period 1).
LEAST_SHARED = LEAST_WORDS - 1


def group_starts(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: where each one's group starts, and whether the group has several."""
    new = np.concatenate(([True], key[1:] != key[:-1]))
    several = ~(new & np.concatenate((new[1:], [True])))
    return np.maximum.accumulate(np.where(new, np.arange(len(key)), 0)), several


def repeated_places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose first four words occur more than once, in suffix order.

    Returns (place, group); places of one group share those four words. The last word must
    occur once.
    """
    order = np.argsort(words, kind="stable")
    start, several = group_starts(words[order])
    rank = np.empty(len(words), np.int64)
    rank[order] = start
    slot, width = np.flatnonzero(several), 1
    kept, group = slot, start[slot]
    while len(slot):
        # places of one group agree for `width` words; what follows those is ranked already
        place = order[slot]
        key = rank[place] * len(words) + rank[place + width]
        by_key = np.argsort(key, kind="stable")
        order[slot] = place = place[by_key]
        start, several = group_starts(key[by_key])
        rank[place] = slot[start]
        slot, start, width = slot[several], slot[start[several]], width * 2
        if width <= 4:
            kept, group = slot, start
    return order[kept], group


def shared_lengths(prefix: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many words the text has in common from each pair of places on."""
    low = np.zeros(len(one), np.int64)
    high = len(prefix) - 1 - np.maximum(one, two)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = window_hash(prefix, one, one + middle) == window_hash(prefix, two, two + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def close_places(words: np.ndarray) -> tuple[list[int], list[int]]:
    """Places that may belong to a run, in suffix order, and what each shares with the next."""
    place, group = repeated_places(words)
    if not len(place):
        return [], []
    shared = np.zeros(len(place) + 1, np.int64)
    inside = np.flatnonzero(group[1:] == group[:-1])
    shared[inside + 1] = shared_lengths(prefix_hash(words), place[inside], place[inside + 1])
    best = np.maximum(shared[:-1], shared[1:])
    by_place = np.lexsort((place, group))
    gap = np.where(np.diff(group[by_place]) == 0, np.diff(place[by_place]), len(words))
    gap = np.concatenate(([len(words)], gap, [len(words)]))
    nearest = np.empty(len(place), np.int64)
    nearest[by_place] = np.minimum(gap[:-1], gap[1:])
    take = np.flatnonzero((best >= LEAST_SHARED) & (nearest * (LEAST_PERIODS - 1) <= best))
    if not len(take):
        return [], []
    # between two places that stay, the least length shared on the way counts
    return place[take].tolist(), np.minimum.reduceat(shared, take + 1).tolist()


class Interval:
    """Places that share a prefix: all in text order, and by the word before them."""

    __slots__ = ("places", "classes")

    def __init__(self, place: int, before: int) -> None:
        self.places, self.classes = [place], {before: [place]}


def insert(places: list[int], more: list[int]) -> None:
    """Merge sorted lists; one that follows the other is appended."""
    apart = places[-1] < more[0]
    places.extend(more)
    if not apart:
        places.sort()


def maximal_pairs(small: Interval, large: Interval, reach: int, before: list[int]
                  ) -> Iterator[tuple[int, int]]:
    """Pairs across two intervals at most ``reach`` apart with different words before them.

    Places so close repeat with one period, so only the first of them can have another word
    before it: the first and the next one show all classes that are within reach.
    """
    if len(small.classes) == 1 and small.classes.keys() == large.classes.keys():
        return
    everywhere = large.places
    for word, places in small.classes.items():
        for place in places:
            first = bisect_left(everywhere, place - reach)
            if first == len(everywhere) or everywhere[first] > place + reach:
                continue
            after = min(bisect_left(everywhere, place, first), len(everywhere) - 1)
            for other in {before[everywhere[first]], before[everywhere[after]]} - {word}:
                near = large.classes[other]
                for i in range(bisect_left(near, place - reach), bisect_right(near, place + reach)):
                    yield place, near[i]


def find_runs(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in a sequence of word numbers, by start and period.

    The first and the last word, and any other that separates texts, must occur once.
    """
    places, shared = close_places(words)
    before = np.roll(words, 1).tolist() if places else []
    periods: dict[tuple[int, int], int] = {}
    open_intervals: list[tuple[int, int | Interval]] = []  # a single place is kept as it is
    grown = lambda x: Interval(x, before[x]) if isinstance(x, int) else x
    for interval, ahead in zip(places, shared, strict=True):
        while open_intervals and open_intervals[-1][0] >= ahead:
            length, other = open_intervals.pop()
            if length < LEAST_SHARED:
                continue
            small, large = sorted((grown(interval), grown(other)), key=lambda x: len(x.places))
            for one, two in maximal_pairs(small, large, length // (LEAST_PERIODS - 1), before):
                period = abs(one - two)
                if length + period >= LEAST_WORDS:
                    # a stretch also repeats with multiples of its period
                    run = min(one, two), length + period
                    periods[run] = min(period, periods.get(run, period))
            insert(large.places, small.places)
            for word, same in small.classes.items():
                if word in large.classes:
                    insert(large.classes[word], same)
                else:
                    large.classes[word] = same
            interval = large
        open_intervals.append((ahead, interval))
    runs = sorted((start, period, length) for (start, length), period in periods.items())
    return np.array(runs, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def collapse(column: pa.Array) -> Iterator[tuple[pa.Array, ...]]:
    """Number of words, runs, and the text without the repeats, for blocks of a text column."""
    for _, data, offsets in text_blocks(column):
        texts = len(offsets) - 1
        start, end = spans(NOT_SPACE[data], offsets)
        text = np.searchsorted(offsets, start, "right") - 1
        bounds = np.searchsorted(text, np.arange(texts + 1))
        # number the words so that texts share none, with a word of its own around each text
        value = mix(window_hash(prefix_hash(data), start, end)
                    + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, number = np.unique(value, return_inverse=True)
        words = np.full(len(start) + texts + 1, -1, np.int64)
        at = np.arange(len(start)) + text + 1
        words[at] = number
        words[words < 0] = len(start) + np.arange(texts + 1)
        runs = find_runs(words)
        owner = np.searchsorted(bounds + np.arange(texts + 1), runs[:, 0], "right") - 1
        runs[:, 0] -= bounds[owner] + owner + 1
        first = bounds[owner] + runs[:, 0]
        change = np.zeros(len(start) + 1, np.int64)
        np.add.at(change, first + runs[:, 2], 1)
        np.add.at(change, first + runs[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        yield (pa.array(np.diff(bounds)),
               pa.ListArray.from_arrays(
                   pa.array(np.searchsorted(owner, np.arange(texts + 1)), pa.int32()),
                   pa.StructArray.from_arrays([pa.array(c) for c in runs.T],
                                              ["start", "length", "period"])),
               joined(data, start[kept], end[kept], np.searchsorted(text[kept], np.arange(texts + 1))))


def joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts made of words[bounds[i]:bounds[i + 1]], with one space between words."""
    size = end - start + 1
    stop = np.cumsum(size)
    source = np.arange(stop[-1] if len(stop) else 0) + np.repeat(start - (stop - size), size)
    out = np.append(data, np.uint8(0x20))[source]
    out[stop - 1] = 0x20
    last = np.zeros(len(out), bool)
    last[stop[bounds[1:][np.diff(bounds) > 0] - 1] - 1] = True  # no space after the last word
    ends = np.concatenate(([0], stop))[bounds]
    ends -= np.cumsum(np.concatenate(([0], np.diff(bounds) > 0)))
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out[~last])]).cast(pa.string())


RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Reduce every run of repeated words to its first period.

    ``docs`` has ``doc_id`` and ``text``. Words are separated by spaces, tabs and line breaks and
    compared exactly. A run is a stretch of at least 6 words and 4 periods that cannot be
    extended; its period is the smallest. Returns one row per input row: ``doc_id``, ``n_words``,
    ``runs`` (start, length and period in words, by start and period) and ``text``: the words that
    no run repeats, joined by one space.

    Null and empty texts have no words and come back empty. Repeated rows are treated alike. Other
    columns are ignored.
    """
    ship_package(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for columns in collapse(batch.column(1)):
                ids = batch.column(0).slice(done, len(columns[0]))
                done += len(ids)
                yield pa.RecordBatch.from_arrays([ids, *columns],
                                                 ["doc_id", "n_words", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        work, f"doc_id long, n_words long, runs {RUNS}, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and digests of all runs and of the collapsed text."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("down"), r["start"].alias("start"), r["period"].alias("period"))))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start",
        (-F.col("longest.down")).alias("length"), "longest.period",
        F.floor(-1000 * F.col("longest.down") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""),
               256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
