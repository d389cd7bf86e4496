"""First later rows with a lower value, with groups that spread over several partitions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tablework.operators.later_rows import first_lower_later
from tablework.plans import orders
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_price_protection(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(orders.price_protection(spark, d), duck(d), orders.PRICE_PROTECTION_SQL)


@pytest.mark.parametrize("trend", [-1, 0, 1])
def test_a_hot_group_equals_brute_force(spark, trend):
    rng, start = random.Random(trend), dt.datetime(2026, 1, 1)
    rows = []
    for i in range(3000):
        minute = rng.randrange(2000)
        rows.append((i, rng.choice(["hot"] * 8 + ["a", 'b","', None]), start + dt.timedelta(minutes=minute),
                     float(rng.randint(1, 60) + trend * minute // 20)))
    rows += [(-1, "hot", None, 1.0), (-2, "hot", start, None), (-3, "hot", start, float("nan")), (None, "hot", start, 1.0)]
    want = set()
    for i, g, t, v in rows[:3000]:
        later = [(u, w, j) for j, h, u, w in rows[:3000] if g is not None and h == g and u > t and w < v]
        if later:
            u, w, j = min(later)
            want.add((g, i, t, v, j, u, w))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # keep all partitions, so that the hot group fills most of them
    df = spark.createDataFrame(rows, "id long, g string, t timestamp_ntz, v double")
    got = first_lower_later(df, ["g"], "id", "t", "v").collect()
    spark.conf.unset(coalesce)
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_no_rows(spark):
    none = spark.createDataFrame([], "id long, g string, t timestamp_ntz, v double")
    assert first_lower_later(none, ["g"], "id", "t", "v").count() == 0
