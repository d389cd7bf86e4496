"""Document quality by importance resampling over hashed n-grams.

Two generative models count hashed n-grams: one over labelled documents of the wanted
kind, one over the whole corpus. The mean ratio of the two over a document's n-grams gives
its importance weight, whatever its length, and documents are drawn without replacement in
proportion to it: a Gumbel draw is added to each log weight and the k largest sums stay.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.shingles import prefix_hash, text_blocks, window_hash, words
from tablework.llm.staging import staged
from tablework.session import ship_package

BITS, GRAM_BYTES = 20, 4
#: Feature of a word that repeats the one before it.
REPEAT = 0


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every byte n-gram of a block and of every word said twice in a row."""
    prefix = prefix_hash(data)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.arange(max(len(data) - GRAM_BYTES + 1, 0))
    start = start[text[start] == text[start + GRAM_BYTES - 1]]
    gram = (window_hash(prefix, start, start + GRAM_BYTES) >> np.uint64(64 - BITS)).astype(np.int64)
    at, end, _ = words(data, offsets)
    word = window_hash(prefix, at, end)
    again = at[1:][(word[1:] == word[:-1]) & (text[at[1:]] == text[at[:-1]])]
    return (np.concatenate([text[start], text[again]]),
            np.concatenate([gram, np.full(len(again), REPEAT)]))


def log_weights(text: np.ndarray, feature: np.ndarray, teaches: np.ndarray, wanted: np.ndarray,
                corpus: np.ndarray, prior: float = 3.0, margin: float = 2.0) -> np.ndarray:
    """Log importance weight of each text of a block, per 1,000 of its features.

    A feature counts with the log of its probability in wanted text over that in the corpus;
    ``prior`` counts are added to both. The text's own features are taken out of both
    models, the first only if it ``teaches`` there, so that a word does not speak against
    the text that repeats it. Ratios closer to 1 than exp(``margin``), and all above it,
    count as 1: most of them only tell how common the text's language or subject is.
    """
    pair, n = np.unique(text << BITS | feature, return_counts=True)
    text, feature = pair >> BITS, pair & ((1 << BITS) - 1)
    size = np.bincount(text, n, minlength=len(teaches))
    share = (wanted.sum() - size * teaches) / np.maximum(corpus.sum() - size, 1)
    ratio = np.log((wanted[feature] - n * teaches[text] + prior)
                   / ((corpus[feature] - n) * share[text] + prior))
    total = np.bincount(text, n * np.minimum(ratio + margin, 0.0), minlength=len(teaches))
    return 1000 * total / np.maximum(size, 1)


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """Log weight that separates held-out good from bad documents with the fewest errors."""
    good, bad = np.sort(good), np.sort(bad)
    if not len(good) or not len(bad):
        return -math.inf
    levels = np.unique(np.concatenate([good, bad]))
    lost = np.searchsorted(good, levels) / len(good)
    passed = 1 - np.searchsorted(bad, levels) / len(bad)
    i = int(np.argmin(lost + passed))
    return float(levels[i] + levels[max(i - 1, 0)]) / 2


def score_documents(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000
                    ) -> tuple[DataFrame, float]:
    """Log importance weight of every document, and the weight that divides good from bad.

    The wanted model and the dividing weight come from two halves of at most
    ``max_labels`` labelled documents, drawn by a hash of their ids; the corpus model
    counts all documents.
    """
    ship_package(docs.sparkSession)
    good = (F.coalesce("quality", F.lit(0)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    sample = (labels.where("doc_id is not null").groupBy("doc_id").agg(F.min(good).alias("good"))
              .orderBy(F.xxhash64("doc_id")).limit(max_labels)
              .select(F.col("doc_id").alias("labelled"), "good",
                      (F.xxhash64("doc_id", F.lit(1)) % 2 == 0).alias("held_out")))
    sample = staged(sample, "quality-labels")
    teaches = F.coalesce(F.col("good") & ~F.col("held_out"), F.lit(False))
    known = docs.select(F.col("doc_id"), "text").join(  # at most max_labels rows of 10 bytes
        F.broadcast(sample), F.col("doc_id") == F.col("labelled"), "left"
    ).withColumn("teaches", teaches)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, wanted = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
        for batch in batches:
            teach = batch.column(1).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_blocks(batch.column(0)):
                text, feature = features(data, offsets)
                corpus += np.bincount(feature, minlength=1 << BITS)
                wanted += np.bincount(feature[teach[text + first]], minlength=1 << BITS)
        seen = np.flatnonzero(corpus)
        for part in np.array_split(seen, max(1, len(seen) // 100_000)):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(corpus[part]),
                                              pa.array(wanted[part])], ["feature", "n", "wanted"])

    counts = (known.select("text", "teaches")
              .mapInArrow(count, "feature long, n long, wanted long")
              .groupBy("feature").agg(F.sum("n"), F.sum("wanted")).toArrow())  # <= 2**BITS rows
    feature, n, wanted = (c.to_numpy() for c in counts.columns)
    table = np.zeros((2, 1 << BITS), np.int64)
    table[:, feature] = wanted, n
    models = docs.sparkSession.sparkContext.broadcast(table)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = np.zeros(len(batch))
            teach = batch.column(4).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_blocks(batch.column(3)):
                last = first + len(offsets) - 1
                weight[first:last] = log_weights(*features(data, offsets), teach[first:last],
                                                 *models.value)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weight)],
                                             ["doc_id", "good", "held_out", "log_weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = staged(known.select("doc_id", "good", "held_out", "text", "teaches").mapInArrow(
        score, f"doc_id {kind}, good boolean, held_out boolean, log_weight double"), "quality")
    held = scored.where("held_out").select("good", "log_weight").toArrow()  # <= max_labels ids
    is_good, weight = held.column(0).to_numpy(), held.column(1).to_numpy()
    cut = best_cut(weight[is_good.astype(bool)], weight[~is_good.astype(bool)])
    return scored.select("doc_id", "log_weight"), cut


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The exact k-th largest value of a column, from a few histograms of it."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / bins
        if low + width <= low or high - width >= high:
            break
        inside = rows.where(F.col(column).between(low, high))
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        above = 0
        for _, n, least, most in sorted(inside.groupBy(place.alias("bin")).agg(
                F.count("*"), F.min(column), F.max(column)).collect(), reverse=True):
            if above + n >= k:
                break
            above += n
        low, high, k = least, most, k - above
    return high


def resample(docs: DataFrame, labels: DataFrame, temperature: float = 0.1, seed: int = 11,
             max_labels: int = 20_000) -> DataFrame:
    """Draw the documents that resemble labelled good ones.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic`` (0/1; wanted is quality 1 and toxic 0). As many documents stay as reach the
    weight that best divides held-out labelled ones. A lower ``temperature`` makes the
    draw follow the weights more closely.

    Returns one row per input row: ``doc_id``, ``log_weight`` (per 1,000 n-grams; 0: nothing
    speaks against it), ``draw`` and ``kept``. Null and empty texts have weight 0. Repeated rows draw
    alike. Without labels of both kinds all documents stay. Other columns are ignored.
    """
    scored, cut = score_documents(docs, labels, max_labels)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / (1 << 40)
    drawn = scored.withColumn("draw", F.col("log_weight") / temperature - F.log(-F.log(uniform)))
    k = drawn.where(F.col("log_weight") >= cut).count()
    least = kth_largest(drawn, "draw", k) if k else math.inf
    return drawn.withColumn("kept", F.col("draw") >= least)
