"""Search a set of query vectors against all vectors, one bounded block after another."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.session import ship_package

#: From a block's ids and vectors, a function (query ids, query vectors) -> (row of the query,
#: vec_id, score) of the block's best candidates for each query.
Search = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) of rows with an id and only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vector = F.col(vector_col)
    return (vectors.where(F.col(id_col).isNotNull() & (F.size(vector) > 0)
                          & F.forall(vector, finite))
            .select(F.col(id_col).cast("long").alias("vec_id"),
                    vector.cast("array<double>").alias("vector")))


def once(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row per id; of several, the one with the smallest vector."""
    order = np.argsort(ids, kind="stable")
    first = np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))
    if len(first) == len(ids):
        return ids, vectors
    take = [min(order[a:b], key=lambda i: vectors[i].tolist()) if b - a > 1 else order[a]
            for a, b in zip(first, [*first[1:], len(ids)], strict=True)]
    return ids[take], vectors[take]


def top_by_blocks(vectors: DataFrame, is_query: Column, k: int, block_rows: int,
                  build: Callable[[np.ndarray, np.ndarray], Search], score: str) -> DataFrame:
    """The ``k`` best candidates of every query over all blocks.

    Vectors are spread by id over blocks of about ``block_rows`` rows and every query goes
    to every block. A task holds one block and streams the queries past it, so its memory
    does not depend on the number of either. Vectors meet only those of equal length. Each id
    counts once, with its smallest vector.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of type ``score``.
    """
    ship_package(vectors.sparkSession)
    blocks = max(1, -(-vectors.count() // block_rows))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = (vectors.select(own.alias("block"), F.lit(False).alias("asks"), "vec_id", "vector")
            .union(vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
                   .select(everywhere.alias("block"), F.lit(True), "vec_id", "vector")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, searches = -1, {}, {}
        for batch in batches:
            at, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            sizes = batch.column(3).value_lengths().to_numpy()
            change = (np.diff(at) != 0) | (np.diff(asks) != 0) | (np.diff(sizes) != 0)
            cuts = [0, *(np.flatnonzero(change) + 1), len(batch)]
            for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
                if at[lo] != block:
                    block, held, searches = at[lo], {}, {}
                size, part = int(sizes[lo]), batch.slice(lo, hi - lo)
                ids = part.column(2).to_numpy()
                matrix = part.column(3).flatten().to_numpy().reshape(-1, size)
                if not asks[lo]:
                    held.setdefault(size, []).append((ids, matrix))
                    continue
                if size in held:
                    searches[size] = build(*once(*map(np.concatenate, zip(*held.pop(size), strict=True))))
                if size in searches:
                    row, found, value = searches[size](ids, matrix)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[row]), pa.array(found), pa.array(value)],
                        names=["query_id", "vec_id", "score"])

    found = (rows.repartitionById(blocks, "block").sortWithinPartitions("block", "asks", F.size("vector"))
             .mapInArrow(run, f"query_id long, vec_id long, score {score}"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
