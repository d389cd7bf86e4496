"""Edge cases of single operators, each with a result that is easy to state."""

from __future__ import annotations

import json
import statistics
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablework.operators import joins, nested, ordering, quality
from tablework.operators.profile import profile
from tablework.plans import adhoc, orders
from tablework.plans.common import latest_orders
from tablework.sources.tables import ManagedTable


def test_encoded_messages_keep_every_value(spark, sf_dir):
    source = latest_orders(spark, sf_dir)
    message = orders.kafka_encode(spark, sf_dir)
    back = message.select(F.from_json("value", source.schema, {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("r")).select("r.*")
    assert source.exceptAll(back).count() == 0 and back.exceptAll(source).count() == 0


def test_profile_median_is_exact(spark):
    values = [(i * 7919 % 5003) / 7 for i in range(5000)] + [1e12, -1e12]
    df = spark.createDataFrame([(v, 3) for v in values] + [(None, 4)], "v double, w int")
    got = {r.column_name: r.median for r in profile(df).collect()}
    assert got == {"v": pytest.approx(statistics.median(values), rel=1e-12), "w": 3.0}


def test_sort_rules(spark):
    df = spark.createDataFrame([(1, 3), (1, None), (1, 5)], "k int, v int")
    order = lambda rule: [r.v for r in ordering.sort(df, [rule]).collect()]
    assert order("v DESC NULLS FIRST") == [None, 5, 3] and order("v") == [3, 5, None]
    assert ordering.dedupe(df, ["k"], [F.col("v")], "keep_last").first().v == 5
    with pytest.raises(ValueError):
        ordering.order_column("v sideways")


def test_first_merge_keeps_rows_without_a_verdict(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, True), (3, False)], "id int, gone boolean")
    target = ManagedTable(spark, str(tmp_path / "t"))
    target.merge(df, ["id"], F.col("gone"))
    assert {r.id for r in target.read().collect()} == {1, 3}


def test_ranges_that_end_early_contain_nothing(spark):
    at = lambda h: f"timestamp_ntz'2026-01-01 {h:02d}:00:00'"
    points = spark.sql(f"select {at(5)} as t")
    ranges = spark.sql(f"select {at(9)} as a, {at(3)} as b union all select {at(4)}, {at(6)}")
    assert joins.active_counts(points, "t", ranges, "a", "b").first().active == 1


def test_melt_keeps_items_that_do_not_cast(spark):
    df = spark.createDataFrame([(1, {"item_1_qty": "abc", "item_2_qty": None})], "id int, m map<string,string>")
    rows = nested.melt_repeating(df, ["id"], F.col("m"), fields={"qty": "int"}).collect()
    assert [(r.item_no, r.qty) for r in rows] == [(1, None)]


def test_decimal_text_needs_digits_around_the_point(spark):
    df = spark.createDataFrame([(t,) for t in ("5", "-5.25", ".5", "5.", "")], "t string")
    assert [r[0] for r in df.select(F.col("t").rlike(quality.DECIMAL_TEXT)).collect()] == \
        [True, True, False, False, False]


def test_read_only_sql_keeps_literals(spark):
    sql = "SELECT replace(a, 'x', 'y') AS a FROM t WHERE a = 'x--y' -- note\n AND b = 1"
    df = spark.createDataFrame([("x--y", 1), ("x--y", 2)], "a string, b int")
    assert [r.a for r in adhoc.sql_over_tables(spark, {"t": df}, sql).collect()] == ["y--y"]
    for bad in ("DROP TABLE t", "SELECT 1; SELECT 2", "WITH a AS (SELECT 1) INSERT INTO t SELECT 1"):
        with pytest.raises(adhoc.ReadOnlyError):
            adhoc.check_read_only(bad)
