"""Approximate nearest neighbours with a robust-pruned directed graph per shard."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.vector_blocks import Search, top_by_blocks, usable_vectors

DEGREE, BEAM, SLACK, EXPAND = 32, 64, 1.2, 4
#: The longest vector of a graph is at most this many times as long as its shortest.
NORM_RATIO = 8


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of each point to its own row of others; all have length 1."""
    return 2 - 2 * np.matmul(others, points[:, :, None])[..., 0]


class PrunedGraph:
    """A navigable graph over one shard's unit vectors, built by inserting growing batches."""

    def __init__(self, points: np.ndarray, seed: int = 7):
        self.points = points.astype(np.float32)
        self.edges = np.full((len(points), DEGREE), -1, np.int64)
        order = np.random.default_rng(seed).permutation(len(points))
        middle = self.points.mean(axis=0)
        self.entry = int(np.square(self.points - middle).sum(axis=1).argmin())
        order = order[order != self.entry]
        done = 0
        while done < len(order):
            batch = order[done:done + min(max(done, 1), 512)]
            self._insert(batch)
            done += len(batch)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Greedy beam search of many queries at once: nodes (-1: none) and distances."""
        n = len(queries)
        every = np.arange(n)[:, None]
        nodes = np.full((n, beam), -1, np.int64)
        gaps = np.full((n, beam), np.inf, np.float32)
        nodes[:, 0] = self.entry
        gaps[:, 0] = np.square(queries - self.points[self.entry]).sum(axis=1)
        open_ = nodes >= 0
        seen = np.zeros((n, len(self.points)), bool)
        seen[:, self.entry] = True
        while open_.any():
            # the closest nodes of each beam whose edges have not been followed
            pick = np.argsort(~open_, axis=1, kind="stable")[:, :EXPAND]
            taken = np.where(open_[every, pick], nodes[every, pick], -1)
            open_[every, pick] = False
            near = np.where(taken[..., None] >= 0, self.edges[taken], -1).reshape(n, -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[every, near]] = -1
            row, col = np.nonzero(near >= 0)
            seen[row, near[row, col]] = True
            far = np.full(near.shape, np.inf, np.float32)
            far[row, col] = 2 - 2 * np.einsum("nd,nd->n", self.points[near[row, col]],
                                              queries[row])
            nodes, gaps = np.hstack([nodes, near]), np.hstack([gaps, far])
            open_ = np.hstack([open_, near >= 0])
            best = np.argsort(gaps, axis=1, kind="stable")[:, :beam]
            nodes, gaps, open_ = nodes[every, best], gaps[every, best], open_[every, best]
        return nodes, gaps

    def _insert(self, batch: np.ndarray) -> None:
        nodes, gaps = self.search(self.points[batch], BEAM)
        self.edges[batch] = self._prune(batch, nodes, gaps)
        # edges back: a target keeps what pruning leaves of its old and new neighbours
        source, slot = np.nonzero(self.edges[batch] >= 0)
        target, source = self.edges[batch][source, slot], batch[source]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        where, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
        added = np.full((len(where), int(place.max(initial=0)) + 1), -1, np.int64)
        added[np.searchsorted(where, target), place] = source
        for lo in range(0, len(where), 512):
            part = where[lo:lo + 512]
            nodes = np.hstack([self.edges[part], added[lo:lo + 512]])
            gaps = np.where(nodes >= 0, distances(self.points[part], self.points[nodes]), np.inf)
            self.edges[part] = self._prune(part, nodes, gaps)

    def _prune(self, owners: np.ndarray, nodes: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """Keep near neighbours in different directions.

        Takes the closest candidate, drops those that lie ``SLACK`` times closer to it
        than to the owner, and repeats until ``DEGREE`` are kept.
        """
        every = np.arange(len(owners))
        order = np.argsort(gaps, axis=1, kind="stable")
        nodes, gaps = nodes[every[:, None], order], gaps[every[:, None], order]
        alive = (nodes >= 0) & (nodes != owners[:, None])
        kept = np.full((len(owners), DEGREE), -1, np.int64)
        few = alive.sum(axis=1) <= DEGREE // 2  # all of a few candidates are useful
        row, col = np.nonzero(alive & few[:, None])
        kept[row, (np.cumsum(alive, axis=1) - 1)[row, col]] = nodes[row, col]
        many = np.flatnonzero(~few)
        if len(many) < len(owners):
            if len(many):
                kept[many] = self._prune(owners[many], nodes[many], gaps[many])
            return kept
        spots = self.points[nodes]
        for i in range(DEGREE):
            pick = alive.argmax(axis=1)
            there = alive[every, pick]
            if not there.any():
                break
            kept[:, i] = np.where(there, nodes[every, pick], -1)
            alive &= SLACK ** 2 * distances(spots[every, pick], spots) > gaps
            alive[every, pick] = False
        return kept


def distinct_vectors(ids: np.ndarray, vectors: np.ndarray, most: int
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct vectors, the ``most`` smallest ids of each in order, and which are filled."""
    rows = np.ascontiguousarray(vectors + 0.0)  # -0.0 becomes 0.0
    _, one, group = np.unique(rows.view(f"V{rows.itemsize * rows.shape[1]}")[:, 0],
                              return_index=True, return_inverse=True)
    order = np.lexsort((ids, group))
    ids, group = ids[order], group[order]
    fresh = np.append(True, (np.diff(group) != 0) | (np.diff(ids) != 0))  # not a repeated row
    ids, group = ids[fresh], group[fresh]
    place = np.arange(len(ids)) - np.searchsorted(group, group)
    members = np.zeros((len(one), min(most, int(place.max()) + 1)), ids.dtype)
    filled = np.zeros(members.shape, bool)
    few = place < most
    members[group[few], place[few]] = ids[few]
    filled[group[few], place[few]] = True
    return vectors[one], members, filled


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean norms, without squares that overflow."""
    peak = np.abs(vectors).max(axis=1)
    return np.linalg.norm(vectors / peak[:, None], axis=1) * peak


def graph_search(ids: np.ndarray, vectors: np.ndarray, k: int, beam: int) -> Search:
    """Index vectors of similar length and search them for the largest inner products.

    One more coordinate gives all vectors the same length; the nearest point is then the
    one with the largest inner product. Scores are taken from the original vectors.

    Equal vectors are one node of the graph, since pruning would cut off all copies but
    one; a found node stands for its k + 1 smallest ids, one of which may be the query's.
    """
    vectors, members, filled = distinct_vectors(ids, vectors, k + 1)
    norms = lengths(vectors)
    scale = norms.max()
    lift = lambda m, last: np.column_stack([m, last]).astype(np.float32)
    graph = PrunedGraph(lift(vectors / scale, np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))))

    def search(query_ids: np.ndarray, queries: np.ndarray):
        rows, found, scores = [], [], []
        unit = queries / lengths(queries)[:, None]
        for lo in range(0, len(queries), 512):
            nodes, _ = graph.search(lift(unit[lo:lo + 512], np.zeros(len(unit[lo:lo + 512]))), beam)
            score = np.einsum("qd,qnd->qn", queries[lo:lo + 512], vectors[nodes])
            score = np.where(nodes >= 0, score, -np.inf)
            # each node but the query's own gives an id, so k + 1 nodes are enough
            best = np.lexsort((members[nodes, 0], -score), axis=1)[:, :k + 1]
            nodes, score = (np.take_along_axis(m, best, axis=1) for m in (nodes, score))
            near = members[nodes]
            usable = ((nodes >= 0)[..., None] & filled[nodes]
                      & (near != query_ids[lo:lo + 512, None, None]))
            score = np.where(usable, score[..., None], -np.inf).reshape(len(nodes), -1)
            near, usable = near.reshape(score.shape), usable.reshape(score.shape)
            best = np.lexsort((near, -score), axis=1)[:, :k]
            row, col = np.nonzero(np.take_along_axis(usable, best, axis=1))
            rows.append(row + lo)
            found.append(near[row, best[row, col]])
            scores.append(score[row, best[row, col]])
        return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)

    return search


def search_by_length(ids: np.ndarray, vectors: np.ndarray, k: int, beam: int) -> Search:
    """Index one shard by a graph for each range of vector lengths and search them all.

    Next to a far longer vector, single precision could not tell the others apart.
    """
    norms = lengths(vectors)
    rest, searches = np.arange(len(ids)), []
    while len(rest):
        near = norms[rest] >= norms[rest].max() / NORM_RATIO
        searches.append(graph_search(ids[rest[near]], vectors[rest[near]], k, beam))
        rest = rest[~near]

    def search(query_ids: np.ndarray, queries: np.ndarray):
        found = [one(query_ids, queries) for one in searches]
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, beam: int = 128,
                       shard_rows: int = 16_384, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products found for each query among all other vectors.

    ``is_query`` selects the queries by ``vec_id``. Returns ``query_id``, ``rank`` (from
    1), ``vec_id``, ``score`` (the inner product in double precision); ties go to the
    smaller id. A larger ``beam`` finds more of the true neighbours and takes longer.

    Rows without id, null vectors, and vectors that are empty, zero or hold null or
    non-finite components take no part; vectors of different length never meet. Of rows that
    repeat an id, the one with the smallest vector counts. Other columns are ignored.
    """
    usable = usable_vectors(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    return top_by_blocks(usable, is_query, k, shard_rows,
                         lambda ids, matrix: search_by_length(ids, matrix, k, beam), "double")
