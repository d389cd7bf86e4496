"""Column profile and metadata against per-column DuckDB statistics."""

from __future__ import annotations

import math

import pytest

from tablework.operators.profile import profile
from tablework.plans.common import table
from tests.compare import duck


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_profile_matches_per_column_stats(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    got = {r.column_name: r for r in profile(table(spark, d, "shop_orders")).collect()}
    con = duck(d)
    n = con.execute("SELECT count(*) FROM shop_orders").fetchone()[0]
    for col in ("order_id", "customer_id", "quantity", "price", "region", "notes", "created_at"):
        r = got[col]
        nulls, distinct = con.execute(
            f"SELECT count(*) - count({col}), count(DISTINCT {col}) FROM shop_orders").fetchone()
        assert (r.row_count, r.null_count, r.distinct_count) == (n, nulls, distinct), col
        top, top_n = con.execute(
            f"SELECT {col}, count(*) FROM shop_orders WHERE {col} IS NOT NULL GROUP BY 1 "
            f"ORDER BY 2 DESC, 1 LIMIT 1").fetchone()
        assert r.top_count == top_n, col
        if col in ("order_id", "quantity", "price"):
            mean, med, sd = con.execute(
                f"SELECT avg({col}), median({col}), stddev_pop({col}) FROM shop_orders").fetchone()
            assert math.isclose(r.mean, mean, rel_tol=1e-9) and math.isclose(r.median, med, rel_tol=1e-9)
            assert math.isclose(r.stddev, sd, rel_tol=1e-9, abs_tol=1e-9)
            assert float(r.top_value) == float(top)
        if col in ("customer_id", "region", "notes"):
            avg_len, max_len, lo, hi = con.execute(
                f"SELECT round(avg(length({col})), 2), max(length({col})), min({col}), max({col}) "
                f"FROM shop_orders").fetchone()
            assert (r.avg_length, r.max_length, r.min_value, r.max_value, r.top_value) == \
                (avg_len, max_len, lo, hi, top), col
