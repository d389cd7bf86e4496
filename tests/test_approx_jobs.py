"""Queries with tolerances: samples and approximate counts against exact brute force."""

from __future__ import annotations

import math
from collections import Counter

from tablework.plans import orders, runs
from tablework.plans.common import table
from tests.compare import duck


def test_random_sample_exact_size_sub_multiset_reproducible(spark, sf_dir):
    src = Counter(tuple(r) for r in table(spark, sf_dir, "shop_orders").collect())
    a = [tuple(r) for r in orders.random_sample(spark, sf_dir, 1000, 7).collect()]
    b = [tuple(r) for r in orders.random_sample(spark, sf_dir, 1000, 7).collect()]
    assert len(a) == 1000 and Counter(a) == Counter(b)
    assert not (Counter(a) - src)


def test_percent_sample_within_bound(spark, sf_dir):
    n = table(spark, sf_dir, "shop_orders").count()
    k = orders.percent_sample(spark, sf_dir, 0.01, 11).count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_approx_distinct_customers_error_bound(spark, sf_dir):
    got = {(r.month, r.region): (r.rows, r.approx_customers)
           for r in orders.approx_distinct_customers(spark, sf_dir).collect()}
    exact = duck(sf_dir).execute("""
        SELECT CAST(date_trunc('month', created_at) AS DATE), lower(trim(region)), count(*),
               count(DISTINCT upper(trim(customer_id)))
        FROM shop_orders GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(got)
    for month, region, rows, cust in exact:
        g_rows, est = got[(month, region)]
        assert g_rows == rows and abs(est - cust) <= max(0.05 * cust, 2)


def test_duration_percentiles_rank_bound(spark, sf_dir):
    got = {r.workflow_id: r for r in runs.run_duration_percentiles_approx(spark, sf_dir).collect()}
    vals = duck(sf_dir).execute("""
        SELECT workflow_id, list(duration_ms ORDER BY duration_ms) FROM (
          SELECT DISTINCT ON (execution_id) * FROM executions)
        WHERE lower(status) = 'success' AND duration_ms IS NOT NULL GROUP BY 1""").fetchall()
    assert len(vals) == len(got)
    for wf, xs in vals:
        n = len(xs)
        assert got[wf].runs == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[wf].p50_ms), (0.95, got[wf].p95_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(r - target) <= slack for r in ranks), (wf, q)
