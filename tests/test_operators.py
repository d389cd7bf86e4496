"""Operator edge cases on small rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablework.functions.columns import is_truthy
from tablework.operators import aggregate as agg
from tablework.operators import history, nested, ordering, project, quality, routing
from tablework.operators.joins import asof_join, join, lookup, range_join
from tablework.operators.schema import SchemaPolicyError, apply_policy, schema_drift
from tablework.session import work_dir
from tablework.sources.tables import ManagedTable


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_join_merges_key_and_suffixes_clashes(spark):
    left = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (None, "n", "z")], "k int, name string, v string")
    right = spark.createDataFrame([(1, "A"), (3, "C"), (None, "N")], "k int, name string")
    out = join(left, right, ["k"], "full")
    assert out.columns == ["k", "name", "v", "name_right"]
    got = sorted(out.collect(), key=lambda r: (r.k is None, r.k or 0, r.name or ""))
    assert [(r.k, r.name, r.name_right) for r in got] == [
        (1, "a", "A"), (2, "b", None), (3, None, "C"), (None, None, "N"), (None, "n", None)]


def test_lookup_keep_drop_first(spark):
    main = spark.createDataFrame([(1, "c1", 10.0), (2, "c999", 5.0)], "order_id int, customer_id string, amount double")
    ref = spark.createDataFrame([("c1", "Ann", "NO", 2), ("c1", "Ann2", "SE", 1)],
                                "customer_id string, customer_name string, country string, pri int")
    keep = lookup(main, ref, "customer_id", "customer_id", ["customer_name"], "keep", "first", ["pri"])
    assert rows(keep) == [(1, "c1", 10.0, "Ann2"), (2, "c999", 5.0, None)]
    drop = lookup(main, ref, "customer_id", "customer_id", ["customer_name"], "drop")
    assert drop.count() == 2 and set(drop.columns) == {"order_id", "customer_id", "amount", "customer_name"}


def test_sort_nulls_last_both_ways(spark):
    df = spark.createDataFrame([(100, "a"), (None, "b"), (100, "c"), (50, "d")], "amount int, name string")
    asc = [r.name for r in ordering.sort(df, ["amount", "name"]).collect()]
    desc = [r.name for r in ordering.sort(df, ["amount DESC", "name"]).collect()]
    assert asc == ["d", "a", "c", "b"] and desc == ["a", "c", "d", "b"]
    with pytest.raises(ValueError):
        ordering.sort(df, ["amount", "amount DESC"])


def test_dedupe_keep_first_and_last(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 3), "c"), (1, dt.date(2024, 1, 1), "a"),
                                (1, dt.date(2024, 1, 2), "b"), (2, dt.date(2024, 1, 1), "z")],
                               "id int, created_at date, tag string")
    first = ordering.dedupe(df, ["id"], ["created_at"], "keep_first")
    last = ordering.dedupe(df, ["id"], ["created_at"], "keep_last")
    assert {r.id: r.tag for r in first.collect()} == {1: "a", 2: "z"}
    assert {r.id: r.tag for r in last.collect()} == {1: "c", 2: "z"}


def test_explode_keep_empty_and_index(spark):
    df = spark.createDataFrame([(1, ["x", "y"]), (2, []), (3, None)], "order_id int, items array<string>")
    inner = nested.explode_column(df, "items", "item", index_col="idx")
    outer = nested.explode_column(df, "items", "item", keep_empty=True, index_col="idx")
    assert rows(inner) == [(1, "x", 1), (1, "y", 2)]
    assert rows(outer.fillna({"idx": 0})) == [(1, "x", 1), (1, "y", 2), (2, None, 0), (3, None, 0)]


def test_union_variants(spark):
    a = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    b = spark.createDataFrame([(2, "b")], "id int, name string")
    c = spark.createDataFrame([(3, "c", "NO")], "id int, name string, country string")
    assert a.unionAll(b).count() == 3 and a.union(b).distinct().count() == 2
    by_name = a.unionByName(c, allowMissingColumns=True)
    assert rows(by_name.fillna("")) == [(1, "a", ""), (2, "b", ""), (3, "c", "NO")]
    twice = a.unionAll(a)
    assert rows(a.intersect(b)) == [(2, "b")] and rows(twice.intersectAll(a)) == [(1, "a"), (2, "b")]
    assert rows(a.subtract(b)) == [(1, "a")] and rows(twice.exceptAll(a)) == [(1, "a"), (2, "b")]


def test_pivot_ignores_null_category_and_fills(spark):
    df = spark.createDataFrame([("m1", "A", 1.0), ("m1", None, 5.0), ("m2", "B", 2.0), ("m3", None, 9.0)],
                               "month string, category string, amount double")
    out = agg.pivot(df, ["month"], "category", "amount", "sum", ["A", "B"], fill_value=0)
    assert out.columns == ["month", "A", "B"]
    assert rows(out) == [("m1", 1.0, 0.0), ("m2", 0.0, 2.0), ("m3", 0.0, 0.0)]


def test_unpivot_drops_nulls_unless_asked(spark):
    df = spark.createDataFrame([(1, 10, None)], "id int, q1 int, q2 int")
    assert agg.unpivot(df, ["id"], ["q1", "q2"], "quarter", "v").count() == 1
    assert agg.unpivot(df, ["id"], ["q1", "q2"], "quarter", "v", include_nulls=True).count() == 2


def test_cast_rounds_half_even_from_float(spark):
    df = spark.createDataFrame([(1.5,), (2.5,), (-0.5,)], "x double")
    got = [r.x for r in project.cast_columns(df, {"x": "int"}).collect()]
    assert got == [2, 2, 0]


def test_filter_rules_literal_percent_and_underscore(spark):
    df = spark.createDataFrame([("50%_off",), ("50 off",), (None,)], "note string")
    out = project.filter_rules(df, [[{"column": "note", "op": "contains", "value": "%_"}]])
    assert [r.note for r in out.collect()] == ["50%_off"]


def test_delete_rows_drops_unknown(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, -1)], "id int, q int")
    assert [r.id for r in project.delete_rows(df, "q <= 0").collect()] == [1]


def test_replace_values_later_rules_win_on_original(spark):
    df = spark.createDataFrame([("A",), ("B",), (None,)], "s string")
    out = project.replace_values(df, [{"column": "s", "find": "A", "replace": "B"},
                                      {"column": "s", "find": "B", "replace": "C"},
                                      {"column": "s", "find": None, "replace": "X"}])
    assert [r.s for r in out.collect()] == ["B", "C", None]


def test_split_routes_partition_the_rows(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 50)], "id int, v int")
    parts = routing.split_routes(df, [("big", F.col("v") > 10), ("small", F.col("v") <= 10)], "none")
    got = {k: sorted(r.id for r in v.collect()) for k, v in parts.items()}
    assert got == {"big": [3], "small": [2], "none": [1]}


def test_tombstone_texts(spark):
    vals = [None, "", "false", "0", "no", "N", "f", " FALSE ", "true", "1", "yes", "Y", "deleted",
            "2026-01-01T00:00:00Z"]
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    got = [r[0] for r in df.select(is_truthy("d")).collect()]
    assert got == [False] * 8 + [True] * 6


def test_dq_modes_and_gate(spark):
    df = spark.createDataFrame([(1, "a@x"), (2, None), (3, "bad")], "id int, email string")
    rules = [quality.rule("email_present", "email", "not_null"),
             quality.rule("email_shape", "email", "regex", "@")]
    parts = quality.dq_split(df, rules)
    assert [r.id for r in parts["pass"].collect()] == [1]
    assert sorted((r.id, r.failed_rules) for r in parts["reject"].collect()) == [
        (2, "email_present,email_shape"), (3, "email_shape")]
    with pytest.raises(quality.DataQualityError) as err:
        quality.enforce_gate(quality.dq_report(df, rules))
    assert err.value.failed == ["email_present", "email_shape"]


def test_merge_null_safe_and_twice_is_once(spark):
    t = spark.createDataFrame([(None, "old-null"), (1, "old1"), (2, "old2")], "k int, v string")
    inc = spark.createDataFrame([(None, "new-null"), (2, "new2"), (3, "new3")], "k int, v string")
    once = history.merge_by_key(t, inc, ["k"])
    twice = history.merge_by_key(once, inc, ["k"])
    want = [(1, "old1"), (2, "new2"), (3, "new3"), (None, "new-null")]

    def key(r):
        return (r[0] is None, r[0] or 0)

    assert sorted(map(tuple, once.collect()), key=key) == want
    assert sorted(map(tuple, twice.collect()), key=key) == want


def test_managed_table_versions_and_policy(spark):
    t = ManagedTable(spark, work_dir(spark, "table_unit"))
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    t.append(a)
    t.append(spark.createDataFrame([(2, "y", "web")], "id int, name string, channel string"))
    assert rows(t.read().fillna("-")) == [(1, "x", "-"), (2, "y", "web")]
    with pytest.raises(SchemaPolicyError):
        t.append(spark.createDataFrame([(3,)], "id int"))
    with pytest.raises(SchemaPolicyError):
        apply_policy(t.schema(), spark.createDataFrame([("3", "z", None)], "id string, name string, channel string"),
                     "add_columns")
    assert t.version() == 2 and t.read(1).count() == 1


def test_schema_drift_nested(spark):
    import pyspark.sql.types as T

    old = T.StructType([T.StructField("a", T.IntegerType(), False),
                        T.StructField("c", T.StructType([T.StructField("x", T.StringType())]))])
    new = T.StructType([T.StructField("a", T.LongType(), True),
                        T.StructField("c", T.StructType([T.StructField("y", T.StringType())]))])
    got = {(p, ch) for p, ch, *_ in schema_drift(old, new)}
    assert got == {("a", "PARAMS_WIDENED"), ("a", "NULLABILITY_CHANGED"), ("c.x", "REMOVED"), ("c.y", "ADDED")}


def test_range_and_asof_join(spark):
    pts = spark.createDataFrame([(1, dt.datetime(2026, 1, 1, 10)), (2, dt.datetime(2026, 1, 1, 23, 59))],
                                "pid int, t timestamp_ntz")
    rng = spark.createDataFrame([(10, dt.datetime(2026, 1, 1, 9), dt.datetime(2026, 1, 2, 1)),
                                 (11, dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 1, 10))],
                                "rid int, s timestamp_ntz, e timestamp_ntz")
    pairs = range_join(pts, rng, "t", "s", "e", bin_seconds=3600)
    assert sorted((r.pid, r.rid) for r in pairs.collect()) == [(1, 10), (1, 11), (2, 10)]
    left = spark.createDataFrame([(1, "k", dt.datetime(2026, 1, 5)), (2, "k", dt.datetime(2026, 1, 1)),
                                  (3, None, dt.datetime(2026, 1, 5)), (4, "k", dt.datetime(2026, 1, 3))],
                                 "mid int, key string, t timestamp_ntz")
    right = spark.createDataFrame([("k", 100, dt.datetime(2026, 1, 2)), ("k", 101, dt.datetime(2026, 1, 2)),
                                   ("k", 102, dt.datetime(2026, 1, 4))],
                                  "key2 string, oid int, t2 timestamp_ntz")
    got = {r.mid: r.oid for r in asof_join(left, right, "key", "key2", "t", "t2", ["oid", "t2"],
                                            right_tiebreak="oid").collect()}
    assert got == {1: 102, 2: None, 3: None, 4: 101}


def test_batch_rows_total_order(spark):
    df = spark.range(0, 2500, 1, 7).withColumn("k", (F.col("id") * 7919) % 2500)
    out = ordering.batch_rows(df, ["k"], 1000).collect()
    by_k = {r.k: r._batch_index for r in out}
    assert all(by_k[k] == k // 1000 for k in by_k) and {r._batch_total for r in out} == {3}


def test_wrangle_names_failing_step(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(project.RecipeStepError) as err:
        project.wrangle(df, [{"op": "derive", "columns": [{"name": "b", "expression": "a + 1"}]},
                             {"op": "select", "columns": ["nope"]}])
    assert "step 2 (select)" in str(err.value)


def test_write_branches_one_pass_two_tables(spark):
    from tablework.sources.tables import write_branches

    df = spark.createDataFrame([(1, "ok", None), (2, "bad", "r1"), (3, "ok", None)],
                               "id int, tag string, why string")
    root = work_dir(spark, "branches_unit")
    good, bad = ManagedTable(spark, f"{root}/good"), ManagedTable(spark, f"{root}/bad")
    targets = {"ok": (good, ["id"]), "bad": (bad, ["id", "why"]), "none": (ManagedTable(spark, f"{root}/none"), ["id"])}
    write_branches(df, "tag", targets)
    write_branches(df, "tag", targets)
    assert rows(good.read()) == [(1,), (1,), (3,), (3,)]
    assert rows(bad.read()) == [(2, "r1"), (2, "r1")]
    assert targets["none"][0].read().count() == 0
