"""MinHash near-duplicate groups with sequential Bayesian verification.

1. Every text becomes a set of 5-word shingles and a MinHash signature. Equal sets are one
   class from here on, however many copies it has.
2. Signatures are cut into bands. Classes that share a band are candidates; each points at
   the smallest class of its bucket, so a bucket of n classes gives n - 1 links, not n^2.
   The connected candidates form a family.
3. Within a family, pairs that no confirmed link connects yet are compared batch by batch
   of their signatures. A pair is dropped as soon as the posterior probability that its
   similarity reaches the threshold falls below the chosen miss probability.
4. The pairs left are confirmed on the full sets. Components of confirmed links are the
   groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.components import connected_components
from tablework.llm.shingles import mix, shingle_sets
from tablework.llm.staging import staged
from tablework.session import ship_package

BANDS, BAND_ROWS = 40, 5
SIGNATURE = BANDS * BAND_ROWS
#: Bytes of shingle sets that a comparison task holds from each of its two blocks.
BLOCK_BYTES = 32 << 20
_FACTORS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures of non-empty sets, one row each."""
    values = np.concatenate(sets)
    at = np.cumsum([0, *(len(s) for s in sets[:-1])])
    return np.stack([np.minimum.reduceat(values * f, at) for f in _FACTORS], axis=1)


@cache  # every family of candidates needs the same few values
def least_matches(hashes: int, percent: int, miss: float) -> int:
    """Fewest equal hashes of ``hashes`` with which a pair may still reach the threshold.

    With a uniform prior, the similarity given m equal of n hashes follows
    Beta(m + 1, n - m + 1); below the returned m, less than ``miss`` of it lies at or
    above ``percent``.
    """
    similarity = (np.arange(4000) + 0.5) / 4000
    equal = np.arange(hashes + 1)[:, None]
    log = equal * np.log(similarity) + (hashes - equal) * np.log1p(-similarity)
    density = np.exp(log - log.max(axis=1, keepdims=True))
    above = density[:, similarity >= percent / 100].sum(axis=1) / density.sum(axis=1)
    return int(np.argmax(above >= miss))


def confirmed_links(sets: list[np.ndarray], block: np.ndarray, percent: int, miss: float,
                    batch: int = BAND_ROWS * 8) -> list[tuple[int, int]]:
    """Links that connect all sets with a similarity of ``percent`` or more.

    Compares pairs of different blocks, or all pairs if there is one block. Pairs that
    confirmed links already connect are skipped: they cannot change a component.
    """
    minima = signatures(sets).astype(np.uint16)  # the low bits: high ones of minima are mostly 0
    size = np.array([len(s) for s in sets])
    bounds = [least_matches(n, percent, miss) for n in range(batch, SIGNATURE + 1, batch)]
    group, links = np.arange(len(sets)), []
    across = len(np.unique(block)) > 1
    for i in range(1, len(sets)):
        fits = (group[:i] != group[i]) & (100 * np.minimum(size[:i], size[i])
                                          >= percent * np.maximum(size[:i], size[i]))
        if across:
            fits &= block[:i] != block[i]
        left = np.flatnonzero(fits)
        equal = np.zeros(len(left), np.int64)
        for k, bound in enumerate(bounds):
            part = slice(k * batch, (k + 1) * batch)
            equal = equal + (minima[left, part] == minima[i, part]).sum(axis=1)
            left, equal = left[equal >= bound], equal[equal >= bound]
            if not len(left):
                break
        for j in left[np.argsort(-equal, kind="stable")]:
            if group[j] == group[i]:
                continue
            at = np.searchsorted(sets[j], sets[i])
            common = int((sets[j][np.minimum(at, size[j] - 1)] == sets[i]).sum())
            if 100 * common >= percent * (size[i] + size[j] - common):
                links.append((int(j), i))
                group[group == group[i]] = group[j]
    return links


def near_duplicates(docs: DataFrame, percent: int = 75, miss: float = 1e-6,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity >= ``percent``.

    A-Z count as a-z; a text of fewer than five words is one shingle. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links
    reach, its own included) and ``kept`` (whether it is that id).

    Null texts and texts without words have no shingles and are linked with nothing. Rows
    without an id are linked with nothing, have no component and are kept. Rows that
    repeat an id are versions of one document and share its component. Other columns are
    ignored. ``miss`` bounds the chance that sampling noise drops a true pair in one batch.
    """
    ship_package(docs.sparkSession)
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                sets = list(shingle_sets(part.column(1)))
                full = np.flatnonzero([len(s) > 0 for s in sets])
                bands = np.zeros((len(sets), BANDS), np.uint64)
                prints = np.zeros((len(sets), 2), np.uint64)
                if len(full):
                    minima = signatures([sets[i] for i in full])
                    key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), 1))
                    for row in range(BAND_ROWS):
                        key = mix(key + minima[:, row::BAND_ROWS])
                    bands[full] = key
                    prints[full] = [(mix(s).sum(), (s * _FACTORS[0]).sum() ^ s[0]) for s in
                                    (sets[i] for i in full)]
                flat = pa.array(bands[full].view(np.int64).ravel())
                ends = np.cumsum([0, *(BANDS * (len(s) > 0) for s in sets)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     *(pa.array(np.ascontiguousarray(c).view(np.int64)) for c in prints.T),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                    names=["doc_id", "n_shingles", "print_a", "print_b", "bands"])

    described = staged(slim.mapInArrow(
        describe, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"),
        "shingle-signatures")
    usable = described.where("doc_id is not null and n_shingles > 0")
    classes = staged(usable.groupBy("print_a", "print_b", "n_shingles").agg(
        F.min(F.struct("doc_id", "bands")).alias("first"), F.count("*").alias("copies"))
        .select("print_a", "print_b", "n_shingles", "copies", "first.doc_id", "first.bands"),
        "shingle-classes")

    entries = classes.select("doc_id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("doc_id").alias("first"),
                                          F.max("doc_id").alias("last")).where("first <> last")
    candidates = (entries.join(buckets, "band").where("doc_id <> first")
                  .select("doc_id", "first").distinct())
    families = connected_components(candidates, "doc_id", "first")
    families = families.union(families.select("component", "component").distinct())

    members = families.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    volume = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") * 8 / BLOCK_BYTES).cast("int").alias("blocks"))
    placed = (members.join(volume, "component").groupBy("component", "node", "blocks").count()
              .select("component", F.col("node").alias("doc_id"), "blocks",
                      F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                sets = [s.view(np.int64) for s in shingle_sets(part.column(4))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:4], pa.array(sets, pa.list_(pa.int64()))],
                    names=["component", "doc_id", "blocks", "block", "shingles"])

    schema = "component long, doc_id long, blocks int, block int, shingles array<long>"
    with_sets = (slim.join(placed, "doc_id")
                 .select("component", "doc_id", "blocks", "block", "text")
                 .mapInArrow(to_sets, schema).where("size(shingles) > 0"))
    # a block meets every block of its family once; each meeting is a task of bounded size
    meetings = with_sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("component", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"), "doc_id", "block", "shingles")

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        column = group.column("shingles").combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        ends, flat = column.offsets.to_numpy(), column.values.to_numpy().view(np.uint64)
        sets = [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        found = confirmed_links(sets, group.column("block").to_numpy(), percent, miss)
        found = np.array([(ids[a], ids[b]) for a, b in found], np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    links = meetings.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")
    # texts of one id belong together, and so do the classes that hold them
    several = usable.groupBy("doc_id").count().where("count > 1").select("doc_id")
    versions = (usable.join(several, "doc_id").select(F.col("doc_id").alias("id"), "print_a", "print_b")
                .join(classes.select("print_a", "print_b", "doc_id"), ["print_a", "print_b"]))
    first = versions.groupBy("id").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    bridges = versions.join(first.where("a <> b"), "id").where("doc_id <> a").select("a", F.col("doc_id").alias("b"))
    groups = connected_components(links.union(bridges), "a", "b")
    # classes of one row outside all links keep their own id and need no entry
    named = (classes.join(groups, classes["doc_id"] == groups["node"], "left")
             .where("copies > 1 or node is not null")
             .select("print_a", "print_b", F.coalesce("component", "doc_id").alias("component")))
    return (described.drop("bands").join(named, ["print_a", "print_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
