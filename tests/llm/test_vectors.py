"""Vector searches against a full comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablework.llm.exact_search import exact_top_k
from tablework.llm.graph_search import nearest_neighbours


def vectors(spark, n=3000):
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(n, 24)) + rng.normal(size=(10, 24))[rng.integers(0, 10, n)]).round(3)
    points[10] = points[11]
    odd = [(9000, None), (9001, []), (9002, [None] * 24), (9003, [float("nan")] * 24),
           (9004, [1.0, 2.0]), (None, points[0].tolist())]
    rows = [*((i, p.tolist()) for i, p in enumerate(points)), *odd]
    return points, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_exact_search(spark):
    points, df = vectors(spark)
    whole = np.floor(points * 1024).astype(int)
    got = exact_top_k(df, F.col("vec_id") % 100 == 0, k=10, block_rows=700)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got.collect()}
    for q in range(0, len(points), 100):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(points)), -score)) if i != q][:10]
        assert [found[q, r + 1] for r in range(10)] == [(i, score[i]) for i in order]


def test_exact_search_of_long_vectors(spark):
    """Long queries against short vectors, components beyond 2**18, and repeated rows."""
    rng = np.random.default_rng(6)
    points = rng.normal(size=(400, 12)) * 10.0 ** rng.integers(-2, 5, size=(400, 1))
    points[:3, 0] = 300_000, 400_000, 1e7
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [rows[20]] * 12 + [(40, [9e9] * 12), (41, [-0.5] + [0.0] * 11)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    kept = {}
    for i, p in rows:
        kept[i] = min(p, kept.get(i, p))
    whole = {i: [math.floor(1024 * x) for x in p] for i, p in kept.items()}
    want = set()
    for q in range(0, 400, 20):
        score = {i: sum(a * b for a, b in zip(whole[q], v, strict=True)) for i, v in whole.items() if i != q}
        best = sorted(score, key=lambda i: (-score[i], i))[:10]
        want |= {(q, n + 1, i, score[i]) for n, i in enumerate(best)}
    got = exact_top_k(df, F.col("vec_id") % 20 == 0, k=10, block_rows=150)
    assert {tuple(r) for r in got.collect()} == want
    too_long = spark.createDataFrame([(i, [1e9, 1.0]) for i in (1, 2)], df.schema)
    with pytest.raises(Exception, match="exceeds 64 bits"):
        exact_top_k(too_long, F.lit(True)).collect()


def test_graph_search_recall(spark):
    points, df = vectors(spark)
    got = nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=20, shard_rows=1000).collect()
    found = {}
    for r in got:
        assert abs(r.score - points[r.query_id] @ points[r.vec_id]) < 1e-9
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q, near in found.items():
        score = points @ points[q]
        score[q] = -np.inf
        hits += len(near & set(np.argsort(-score)[:20]))
    assert len(found) == 150 and hits / (20 * len(found)) >= 0.9


def recall(points, df, **options):
    """Share of the true 20 neighbours found, ties going to the smaller id."""
    got = nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=20, **options).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    hits = 0
    for q in range(0, len(points), 20):
        score = (points @ points[q]).round(9)
        score[q] = -np.inf
        hits += sum((q, i) in found for i in np.lexsort((np.arange(len(points)), -score))[:20])
    return hits / len(range(0, len(points), 20)) / 20


def test_graph_search_finds_copies(spark):
    points, _ = vectors(spark)
    points[::3] = points[0]
    points[1:400:3] = points[1]
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)],
                               "vec_id long, embedding array<double>")
    assert recall(points, df, shard_rows=1000) >= 0.95


def test_graph_search_beside_a_very_long_vector(spark):
    points, _ = vectors(spark)
    points[7] *= 10_000
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)],
                               "vec_id long, embedding array<double>")
    assert recall(points, df) >= 0.9


def test_graph_search_of_huge_and_repeated_vectors(spark):
    points, _ = vectors(spark)
    points[np.arange(len(points)) % 20 > 0] *= 1e170  # the queries stay short
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows + rows[:60], "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=20, shard_rows=1000).collect()
    assert len({(r.query_id, r.vec_id) for r in got}) == len(got) == 150 * 20
    hits = sum((points @ points[r.query_id] > r.score * (1 + 1e-9)).sum() < 20 for r in got)
    assert hits / len(got) >= 0.9


def test_no_vectors(spark):
    _, df = vectors(spark, 20)
    assert exact_top_k(df.where("vec_id = 9000"), F.lit(True)).count() == 0
    assert nearest_neighbours(df.where("vec_id in (1, 9003)"), F.lit(True)).count() == 0
