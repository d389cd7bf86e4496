"""Backfill windows of every length, and backfills that stop and resume."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tablework.operators.incremental import assign_window, backfill_windows
from tablework.plans import backfills
from tablework.plans.common import table
from tablework.sources.tables import ManagedTable
from tests.compare import assert_same, duck

SIZES = ["hourly", "daily", "weekly", "monthly", dt.timedelta(hours=36), dt.timedelta(minutes=7)]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_usage_windows(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(backfills.usage_windows(spark, d), duck(d), backfills.USAGE_WINDOWS_SQL)


@pytest.mark.parametrize("size", SIZES, ids=str)
def test_every_row_has_one_window(spark, size):
    windows = backfill_windows(dt.date(2026, 1, 30), dt.date(2026, 3, 2), size)
    assert all(a[1] == b[0] for a, b in zip(windows, windows[1:], strict=False))
    assert windows[-1][0] < dt.datetime(2026, 3, 3) <= windows[-1][1]
    rng, first, last = random.Random(1), windows[0][0], windows[-1][1]
    times = [first, last, first - dt.timedelta(microseconds=1), last - dt.timedelta(microseconds=1), None]
    times += [first + rng.random() * (last - first) for _ in range(500)]
    got = {r.i: (r.window_start, r.window_end) for r in assign_window(
        spark.createDataFrame(list(enumerate(times)), "i int, t timestamp_ntz"), "t", windows).collect()}
    want = {i: w for i, t in enumerate(times) for w in windows if t is not None and w[0] <= t < w[1]}
    assert got == want and len(got) == 502


def test_windows_refuse_a_reversed_range():
    with pytest.raises(ValueError, match="before it starts"):
        backfill_windows(dt.date(2026, 2, 2), dt.date(2026, 2, 1))


def test_stopped_backfill_resumes_at_the_first_unfinished_part(spark, sf_dir, tmp_path, monkeypatch):
    events = table(spark, sf_dir, "run_events")
    state, out = ManagedTable(spark, f"{tmp_path}/state"), f"{tmp_path}/usage"
    sizes = {"weekly": "weekly", "monthly": "monthly"}
    run = lambda rows=events: backfills.run_usage_backfill(
        rows, dt.date(2026, 1, 1), dt.date(2026, 3, 31), sizes, out, state, windows_per_job=5)
    whole, calls = backfills.usage_by_window, []

    def stops(rows, windows):
        calls.append(windows)
        if len(calls) == 3:
            raise RuntimeError("lost connection")
        return whole(rows, windows)

    monkeypatch.setattr(backfills, "usage_by_window", stops)
    with pytest.raises(RuntimeError):
        run()
    status = {(r.window_size, r.part): (r.status, r.error) for r in state.read().collect()}
    assert status == {("weekly", 0): ("done", None), ("weekly", 1): ("done", None),
                      ("weekly", 2): ("failed", "lost connection"), ("monthly", 0): ("pending", None)}
    # what is done is not computed again, not even from other rows
    assert run(events.where(F.col("started_at") >= "2026-03-12")) == 3 + 3
    got = {(r.window_size, r.window_start): r.events for r in spark.read.parquet(out).collect()}
    every = {r.window_start: r.events for r in whole(
        events, backfill_windows(dt.date(2026, 1, 1), dt.date(2026, 3, 31), "weekly")).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "weekly"} == every
    assert got["monthly", dt.datetime(2026, 1, 1)] == 0 and run() == 0
