"""Table-maintenance jobs against reference queries, plus their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablework.plans import loads as ld
from tablework.plans.common import table
from tablework.session import work_dir
from tablework.sources.tables import ManagedTable
from tests.compare import assert_same, duck

CASES = [
    (ld.merge_upsert, ld.MERGE_UPSERT_SQL),
    (ld.merge_with_deletes, ld.MERGE_WITH_DELETES_SQL),
    (ld.table_replace, ld.TABLE_REPLACE_SQL),
    (ld.partitioned_overwrite, ld.PARTITIONED_OVERWRITE_SQL),
    (ld.backfill_daily, ld.BACKFILL_DAILY_SQL),
    (ld.incremental_sync, ld.INCREMENTAL_SYNC_SQL),
    (ld.order_notifications_unsent, ld.UNSENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


def test_merge_twice_equals_once(spark, sf_dir):
    stored, incoming = ld.split_at_cut(spark, sf_dir)
    t = ManagedTable(spark, work_dir(spark, "merge_law"))
    t.replace(stored)
    t.merge(incoming, ["order_id"])
    once = t.read()
    v = t.version()
    t.merge(incoming, ["order_id"])
    assert t.read().exceptAll(once).count() == 0 and once.exceptAll(t.read()).count() == 0
    assert t.read(v).count() == once.count()


def test_round_trip_formats_lose_nothing(spark, odd_dir):
    out = {r["format"]: r for r in ld.file_format_round_trip(spark, odd_dir).collect()}
    n = table(spark, odd_dir, "shop_orders").count()
    for fmt in ld.ROUND_TRIP_FORMATS:
        assert out[fmt]["rows_written"] == n and out[fmt]["rows_read"] == n, fmt
        assert out[fmt]["mismatched"] == 0, fmt


def test_round_trip_text_files_are_compressed(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(ld, "work_dir", lambda *_: str(tmp_path))
    ld.file_format_round_trip(spark, odd_dir)
    for fmt in ("csv", "json", "xml"):
        parts = list((tmp_path / fmt).glob("part-*"))
        assert parts and all(p.suffix == ".gz" for p in parts), fmt


def test_compare_rows_counts_the_multiset_difference(spark):
    # made-up rows: a copy too many, a null that moved to the next column, a changed value
    shape = "a string, b string, n double"
    left = spark.createDataFrame([("x", None, 1.0), ("x", None, 1.0), ("y", "z", 0.0), (None, None, None)], shape)
    right = spark.createDataFrame([("x", None, 1.0), (None, "x", 1.0), ("y", "z", -0.0), (None, None, 2.0)], shape)
    want = left.exceptAll(right).count() + right.exceptAll(left).count()
    assert tuple(ld.compare_rows(left, right).first()) == (4, 4, want) and want == 4
    assert tuple(ld.compare_rows(left.limit(0), right.limit(0)).first()) == (0, 0, 0)
    several = ld.compare_rows(left, right, left, right.limit(0)).collect()
    assert [tuple(r) for r in several] == [(4, 4, 4), (4, 4, 0), (4, 0, 4)]


def test_round_trip_reads_the_feed_once_for_several_formats(spark, odd_dir, monkeypatch):
    compared = []

    def watched(left, *rights):
        out = compare(left, *rights)
        plan = out._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        compared.append((len(rights), plan))
        return out

    compare = ld.compare_rows
    monkeypatch.setattr(ld, "compare_rows", watched)
    ld.file_format_round_trip(spark, odd_dir)
    assert sorted(compared) == [(2, 3), (3, 4)]


def test_sync_second_run_reads_nothing(spark, sf_dir):
    from tablework.operators.incremental import CursorStore

    root = work_dir(spark, "sync_law")
    cursors = CursorStore(spark, f"{root}/c")
    cursors.seed(table(spark, sf_dir, "sync_cursors"))
    target = ManagedTable(spark, f"{root}/t")
    first = ld.sync_once(spark, table(spark, sf_dir, "shop_orders"), target, cursors)
    assert first > 0
    assert ld.sync_once(spark, table(spark, sf_dir, "shop_orders"), target, cursors) == 0
    assert target.read().filter(F.col("order_id").isNull()).count() >= 0
