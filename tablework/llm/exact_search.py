"""Exact top-k inner products by columnar branch and bound over integer vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from tablework.llm.vector_blocks import Search, top_by_blocks, usable_vectors

def masses(columns: np.ndarray, step: int) -> np.ndarray:
    """Norms of each column from row 0, ``step``, 2 ``step``... on, and 0 for the end."""
    peak = np.maximum(np.abs(columns).max(axis=0, initial=0), 1)
    left = np.sqrt(np.cumsum(np.square(columns / peak)[::-1], axis=0)[::-1]) * peak
    return np.concatenate([left[::step], np.zeros((1, columns.shape[1]))])


def best_whole(ids: np.ndarray, query: np.ndarray, vectors: np.ndarray, k: int
               ) -> tuple[list[int], list[int]]:
    """Places and scores of the best vectors, computed with integers of any size."""
    numbers = [int(x) for x in query]
    score = [sum(a * int(b) for a, b in zip(numbers, v, strict=True)) for v in vectors]
    best = sorted(range(len(score)), key=lambda j: (-score[j], ids[j]))[:k]
    if any(abs(score[j]) >= 1 << 63 for j in best):
        raise OverflowError("an inner product exceeds 64 bits")
    return best, [score[j] for j in best]


def columnar_search(ids: np.ndarray, vectors: np.ndarray, k: int, scale: int,
                    step: int = 8) -> Search:
    """Search one block of vectors held column by column.

    Scores build up over ``step`` dimensions at a time. What the other dimensions can still
    add lies within plus or minus the product of the remaining norms (Cauchy-Schwarz).
    Candidates whose upper bound falls below the k-th best lower bound are dropped, and
    the columns read next are those of the survivors only.

    Doubles add up whole numbers exactly below 2**53. Where a query and the block may exceed
    that, the bounds leave room for rounding and the survivors are scored again exactly.
    """
    columns = np.floor(vectors * scale).T.copy()
    left, largest = masses(columns, step), float(np.abs(columns).max(initial=0))

    def search(query_ids: np.ndarray, queries: np.ndarray):
        rows, found, scores = [], [], []
        for i, query in enumerate(np.floor(queries * scale)):
            rest = masses(query[:, None], step)[:, 0]
            exact = float(np.abs(query).max(initial=0)) * largest * len(columns) < 2.0 ** 53
            blur = 1 + (0 if exact else rest[0] * left[0] * len(columns) * 2.0 ** -51)
            blur = np.broadcast_to(blur, len(ids))
            alive = np.flatnonzero(ids != query_ids[i])
            score = np.zeros(len(alive))
            for n, start in enumerate(range(0, len(columns), step)):
                if not np.isfinite(blur).all():  # too long to bound: all are scored exactly
                    break
                part = columns[start:start + step]
                part = part if len(alive) == len(ids) else part[:, alive]
                score = score + query[start:start + step] @ part
                if len(alive) > k:
                    slack = rest[n + 1] * left[n + 1, alive] * (1 + 1e-9) + blur[alive]
                    floor = np.partition(score - slack, -k)[-k]
                    keep = score + slack >= floor
                    alive, score = alive[keep], score[keep]
            if exact:
                best = np.lexsort((ids[alive], -score))[:k]
                score = score[best]
            else:
                best, score = best_whole(ids[alive], query, columns[:, alive].T, k)
            rows.append(np.full(len(best), i))
            found.append(ids[alive[best]])
            scores.append(np.array(score, np.int64))
        return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)

    return search


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                block_rows: int = 16_384, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    Components x count as floor(scale * x). ``is_query`` selects the queries by
    ``vec_id``. Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (long);
    ties go to the smaller id. Rows without id, null vectors, and vectors that are empty
    or hold null or non-finite components take no part; vectors of different length never
    meet. Fewer candidates than ``k`` are all returned. Rows with the query's own id are
    no candidates. Of rows that repeat an id, the one with the smallest vector counts. Other
    columns are ignored. A score beyond 64 bits among the best is an error.
    """
    return top_by_blocks(usable_vectors(vectors, id_col, vector_col), is_query, k, block_rows,
                         lambda ids, matrix: columnar_search(ids, matrix, k, scale), "long")
