"""Removal of passages that occur more than once, from a sparse suffix array.

A suffix array of every byte would take many times the corpus. But two equal strings of
``MATCH`` bytes contain the same ``LEAD``-byte strings, so both pick the same one of them:
the one with the smallest hash. It is enough to sort the suffixes that start at such
anchors, about one in a hundred.

1. Each anchor stands for a run of start positions. Anchors are range-partitioned by the
   fingerprints of their leading bytes and region, with splitters that Spark samples, and
   sorted. A passage with very many copies spreads over several partitions.
2. Sorted neighbours are compared, also across the borders of partitions. If the whole region of an anchor occurs twice, all its
   starts are repeats. If only the leading bytes do, a repeat may begin or end there.
3. Those few regions are fetched from the texts and their starts compared one by one.
4. The spans found are cut out of each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablework.llm.shingles import prefix_hash, text_blocks, window_hash
from tablework.llm.staging import staged
from tablework.session import ship_package

MATCH, LEAD = 400, 200
#: Different regions with the same leading bytes that one task compares at once.
GROUP_REGIONS = 20_000
_PLACE_BITS = 28


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in every window of ``width`` values."""
    bits = np.uint64(max(_PLACE_BITS, len(values).bit_length()))
    packed = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    packed[:len(values)] = (values >> bits << bits) | np.arange(len(values), dtype=np.uint64)
    grid = packed.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    least = np.minimum(back[:n], ahead[width - 1:width - 1 + n])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of match starts that share an anchor.

    Returns the text, first and last start (in the text) of each run, and fingerprints of
    the anchor's leading bytes and of the region [first, last + MATCH).
    """
    if len(data) < MATCH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    prefix = prefix_hash(data)
    at = np.arange(len(data) - LEAD + 1)
    lead = window_hash(prefix, at, at + LEAD)
    anchor = leftmost_minimum(lead, MATCH - LEAD + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:len(anchor)] == text[MATCH - 1:]
    run = np.where(inside, anchor, -1)
    edge = np.concatenate(([True], (run[1:] != run[:-1])
                           | (text[1:len(run)] != text[:len(run) - 1]), [True]))
    cuts = np.flatnonzero(edge)
    first, last = cuts[:-1], cuts[1:] - 1
    first, last = first[inside[first]], last[inside[first]]
    base = offsets[text[first]]
    return (text[first], first - base, last - base, lead[anchor[first]],
            window_hash(prefix, first, last + MATCH))


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each anchor of a sorted partition with the ones before and after it.

    Adds ``repeated`` (a neighbour has the same region), ``varied`` (a neighbour has the
    same leading bytes but another region) and ``edge`` (first or last of the partition).
    Keeps the rows for which any of them holds. Holds one batch and the row before it.
    """
    def flagged(rows: pa.Table, before: tuple[bool, bool] | None, last: bool) -> pa.Table:
        lead, region = rows["lead"].to_numpy(), rows["region"].to_numpy()
        near = lead[1:] == lead[:-1]
        alike = near & (region[1:] == region[:-1])
        marks = []
        for i, pair in enumerate((alike, near & ~alike)):
            first = before[i] if before else False
            marks.append(np.concatenate(([first], pair)) | np.concatenate((pair, [False])))
        edge = np.zeros(len(lead), bool)
        edge[0] = before is None
        edge[-1] |= last
        for name, mark in zip(("repeated", "varied", "edge"), (*marks, edge), strict=True):
            rows = rows.append_column(name, pa.array(mark))
        return rows

    held, before = None, None  # the last row seen, and how it compares with the one before
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        marked = flagged(rows, before, False)
        if len(rows) > 1:
            out = marked.slice(0, len(rows) - 1)
            yield from out.filter(pc.or_(pc.or_(out["repeated"], out["varied"]), out["edge"])) \
                .combine_chunks().to_batches()
            before = marked["repeated"][-1].as_py(), marked["varied"][-1].as_py()
        held = rows.slice(len(rows) - 1)
    if held is not None:
        yield from flagged(held, before, True).combine_chunks().to_batches()


def start_hashes(regions: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(region, start in it, fingerprint) of every match-long string in the regions."""
    found = []
    for row, data, offsets in text_blocks(regions):
        length = np.diff(offsets) - MATCH + 1
        region = np.repeat(np.arange(len(length)), length)
        start = np.arange(len(region)) - np.repeat(np.cumsum(length) - length, length)
        at = offsets[region] + start
        found.append((region + row, start, window_hash(prefix_hash(data), at, at + MATCH)))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def repeated_starts(group: np.ndarray, regions: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs (region, first, last) of starts whose string occurs twice within a group.

    Sorts the strings by group and fingerprint and compares neighbours.
    """
    region, start, value = start_hashes(regions)
    order = np.lexsort((value, group[region]))
    same = (value[order][1:] == value[order][:-1]) & \
        (group[region[order]][1:] == group[region[order]][:-1])
    repeat = np.zeros(len(region), bool)
    repeat[order[1:][same]] = True
    repeat[order[:-1][same]] = True
    region, start = region[repeat], start[repeat]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(region) != 0) | (np.diff(start) != 1)))) \
        if len(region) else np.zeros(0, np.int64)
    last = np.append(new[1:], len(region)) - 1 if len(region) else new
    return region[new], start[new], start[last]


def mark_large(regions: DataFrame, group_regions: int) -> DataFrame:
    """Add ``large``: more than ``group_regions`` rows have the same leading bytes.

    Only the few leads that common are sent to the rows, which stay where they are: no task
    gets all regions of one lead.
    """
    common = regions.groupBy("lead").count().where(F.col("count") > group_regions) \
        .select("lead", F.lit(True).alias("large"))
    return regions.join(F.broadcast(common), "lead", "left").fillna(False, "large")


def find_repeats(docs: DataFrame, group_regions: int = GROUP_REGIONS) -> DataFrame:
    """Spans [low, high) of repeated text per document; ``docs`` has doc_id, print, text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(2)):
                text, first, last, lead, region = anchors(data, offsets)
                take = pa.array(text + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take),
                     pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                     pa.array(lead.view(np.int64)), pa.array(region.view(np.int64))],
                    names=["doc_id", "print", "first", "last", "lead", "region"])

    spot = "doc_id long, print long, first int, last int"
    found = staged(docs.mapInArrow(scan, f"{spot}, lead long, region long"), "anchors")
    flags = "repeated boolean, varied boolean, edge boolean"
    compared = staged(
        found.repartitionByRange("lead", "region", "doc_id", "first")
        .sortWithinPartitions("lead", "region")
        .mapInArrow(compare_neighbours, f"{spot}, lead long, region long, {flags}"),
        "repeated-anchors")
    # two rows per partition: the neighbours across the borders of the sorted partitions
    across = Window.orderBy("lead", "region")
    beside = lambda test: test(F.lag) | test(F.lead)
    same = lambda c, to: F.coalesce(F.col(c) == to(c).over(across), F.lit(False))
    edges = compared.where("edge").withColumns({
        "repeated": F.col("repeated") | beside(lambda to: same("lead", to) & same("region", to)),
        "varied": F.col("varied") | beside(lambda to: same("lead", to) & ~same("region", to))})
    compared = compared.where("not edge").union(edges)
    whole = compared.where("repeated").select(
        "doc_id", "print", F.col("first").alias("low"), (F.col("last") + MATCH).alias("high"))

    open_regions = compared.where("varied")  # one or two rows per different region
    begin, length = F.col("first") + 1, F.col("last") - F.col("first") + MATCH
    fetched = staged(
        mark_large(open_regions, group_regions).join(docs.withColumnRenamed("doc_id", "id"), (
            F.col("id").eqNullSafe(F.col("doc_id"))) & (docs["print"] == open_regions["print"]))
        .select("lead", "large", "doc_id", open_regions["print"].alias("print"), "first",
                F.substring(F.col("text").cast("binary"), begin, length).alias("bytes")), "regions")
    shape = "doc_id long, print long, low int, high int"

    def spans(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        region, first, last = repeated_starts(rows["lead"].to_numpy(), rows["bytes"].combine_chunks())
        base = rows["first"].to_numpy()[region]
        rows = rows.take(pa.array(region))
        return pa.table({"doc_id": rows["doc_id"], "print": rows["print"],
                         "low": pa.array(base + first, pa.int32()),
                         "high": pa.array(base + last + MATCH, pa.int32())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # whole groups, and the rows of one not yet complete
        for batch in batches:
            lead = batch.column(0).to_numpy()
            cut = int(np.searchsorted(lead, lead[-1]))
            if cut or (held and held[-1].column(0)[-1].as_py() != lead[0]):
                yield from spans(pa.Table.from_batches([*held, batch.slice(0, cut)])).to_batches()
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from spans(pa.Table.from_batches(held)).to_batches()

    small = (fetched.where("not large").drop("large").repartitionByRange("lead")
             .sortWithinPartitions("lead").mapInArrow(compare, shape))

    # A string common enough to open a very large group is counted by Spark instead
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                region, start, value = start_hashes(batch.column(3))
                rows = batch.take(pa.array(region))
                low = rows.column(2).to_numpy() + start
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(low, pa.int32()),
                     pa.array(value.view(np.int64))], names=["doc_id", "print", "low", "value"])

    starts = (fetched.where("large").select("doc_id", "print", "first", "bytes")
              .mapInArrow(hashes, "doc_id long, print long, low int, value long"))
    twice = starts.groupBy("value").count().where("count > 1").select("value")
    large = starts.join(twice, "value").select("doc_id", "print", "low",
                                               (F.col("low") + MATCH).alias("high"))
    return whole.union(small).union(large)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   group_regions: int = GROUP_REGIONS) -> DataFrame:
    """Cut every byte that lies in a 400-byte string which also starts anywhere else.

    Texts are compared as UTF-8 bytes, within and across documents; overlapping repeats
    count, and all strings are judged on the input. Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs removed), ``kept``
    (the remaining bytes joined) and ``kept_sha256``.

    A null text counts as empty. Repeated rows repeat each other and lose all text of 400
    bytes or more. Ids may be null or repeated. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.xxhash64(text).alias("print"), text.alias("text"))
    spans = find_repeats(keyed, group_regions).groupBy("doc_id", "print").agg(
        F.collect_set(F.struct("low", "high")).alias("spans")) \
        .select(F.col("doc_id").alias("id"), F.col("print").alias("mark"), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, found in zip(batch.column(1).cast(pa.large_binary()).to_pylist(),
                                   batch.column(2).to_pylist(), strict=True):
                kept, at, removed, runs = [], 0, 0, 0
                low = high = 0
                for span in [*sorted((s["low"], s["high"]) for s in found or ()), (len(data) + 1, 0)]:
                    if span[0] <= high and runs:
                        high = max(high, span[1])
                        continue
                    if runs:
                        kept.append(data[at:low])
                        at, removed = high, removed + high - low
                    if span[0] <= len(data):
                        (low, high), runs = span, runs + 1
                kept.append(data[at:])
                kept = b"".join(kept)
                rows.append((len(data), removed, runs, kept, hashlib.sha256(kept).hexdigest()))
            types = pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] \
                if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[
                "doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return (keyed.join(spans, F.col("doc_id").eqNullSafe(F.col("id"))
                       & (F.col("print") == F.col("mark")), "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                             "kept binary, kept_sha256 string"))
