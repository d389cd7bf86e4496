"""Window, JSON-path, column-map, SQL-transform and small helper operators (rows made up here)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablework.operators import aggregate as agg
from tablework.operators import nested, project
from tablework.operators.windows import lag_diff, parse_frame, running_total, window_functions


def test_window_functions_with_frame(spark):
    df = spark.createDataFrame([("g", 100), ("g", 300), ("g", 200), ("h", 5)], "grp string, amount int")
    out = window_functions(df, ["grp"], ["amount DESC"], [
        {"func": "row_number", "alias": "rn"}, {"func": "rank", "alias": "rk"},
        {"func": "sum", "column": "amount", "alias": "run"},
        {"func": "lag", "column": "amount", "alias": "prev"},
        {"func": "ntile", "n": 2, "alias": "half"}],
        frame="ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")
    got = sorted((r.grp, r.amount, r.rn, r.run, r.prev, r.half) for r in out.collect())
    assert got == [("g", 100, 3, 600, 200, 2), ("g", 200, 2, 500, 300, 1), ("g", 300, 1, 300, None, 1),
                   ("h", 5, 1, 5, None, 1)]
    assert parse_frame("rows between 2 preceding and 1 following") == ("ROWS", -2, 1)
    with pytest.raises(ValueError):
        window_functions(df, ["grp"], [], [{"func": "rank"}])
    rt = running_total(df, "amount", ["grp"], ["amount"])
    ld = lag_diff(df, "amount", ["grp"], ["amount"])
    assert sorted(r.running_total for r in rt.filter("grp = 'g'").collect()) == [100, 300, 600]
    assert sorted((r.diff_prev or 0) for r in ld.collect()) == [0, 0, 100, 100]


def test_json_records_paths_defaults_coercions(spark):
    # made-up JSON records for the test
    df = spark.createDataFrame([('{"a": {"b": [{"c": "1"}, {"c": "x"}]}, "n": "yes", "t": "2026-01-02T03:04:05Z"}',),
                                ('{"a": null}',)], "j string").select(F.try_parse_json("j").alias("v"))
    out = nested.json_records(df, "v", {"first": "a.b[0].c", "second": "a.b[1].c", "all": "a.b[*].c",
                                        "flag": "n", "missing": "zz|default=none", "t": "t"},
                              {"first": "int", "second": "int", "flag": "bool", "t": "iso_datetime"})
    r = out.collect()
    assert (r[0].first, r[0].second, list(r[0].all), r[0].flag, r[0].missing) == (1, None, ["1", "x"], True, "none")
    assert r[0].t.isoformat() == "2026-01-02T03:04:05" and r[1].first is None and r[1].missing == "none"


def test_map_columns_and_sql_transform(spark):
    df = spark.createDataFrame([(1, "a", "x")], "ID int, Name string, junk string")
    out = project.map_columns(df, {"id": "order_id"}, ["JUNK"])
    assert out.columns == ["order_id", "Name"]
    with pytest.raises(ValueError):
        project.map_columns(df, {}, ["id", "name", "junk"])
    got = project.sql_transform(spark, "SELECT count(*) AS n FROM {src} WHERE ID = 1", {"src": df})
    assert got.first().n == 1


def test_lookup_row(spark):
    from tablework.operators.routing import lookup_row

    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c")], "id int, v string")
    cap = lookup_row(df, "id >= 2", ["v"], max_rows=2)
    assert cap["firstRow"] == {"id": 2, "v": "a"} and cap["count"] == 2 and not cap["isEmpty"]
    with pytest.raises(LookupError):
        lookup_row(df, "id > 9", fail_on_empty=True)


def test_detect_types_classes(spark):
    from tablework.operators.quality import detect_types

    # made-up text columns for the test
    data = [("1", "1.5", "2024-01-02", "yes", "a"), ("2", "2", "2024-01-03", "0", "b"),
            ("3", "2e3", "2024-02-30", "no", "c"), ("4", "n/a", "2024-01-05", "TRUE", "1"),
            ("5", "3.25", "2024-01-06", "1", "d")]
    df = spark.createDataFrame(data, "a string, b string, c string, d string, e string")
    got = {r.column_name: (r.detected_type, r.date_format) for r in detect_types(df).collect()}
    assert got["a"][0] == "integer" and got["b"][0] == "float" and got["d"][0] == "boolean"
    assert got["c"] == ("date", "YYYY-MM-DD") and got["e"][0] == "string"


def test_row_level_table_tests_share_one_scan(spark, odd_dir):
    from tablework.operators.quality import run_table_tests
    from tablework.plans.common import table

    tests = [{"id": "a", "type": "not_null", "columns": ["order_id", "price"]},
             {"id": "b", "type": "accepted_values", "column": "currency", "values": ["USD"]},
             {"id": "c", "type": "freshness", "column": "ingested_at", "max_age_minutes": 5,
              "now": "2030-01-01 00:00:00"},
             {"id": "d", "type": "row_count_anomaly", "min": 1, "max": 2}]
    orders = table(spark, odd_dir, "shop_orders")
    out = run_table_tests(orders, tests)
    assert out._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    found = {r.test_id: r.violations for r in out.collect()}
    assert found == {"a": orders.where("order_id IS NULL OR price IS NULL").count(),
                     "b": orders.where("currency <> 'USD'").count(), "c": 1, "d": 1}


def test_full_join_keeps_unmatched_and_null_keys_of_both_sides(spark):
    from tablework.operators.joins import join

    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    right = spark.createDataFrame([(1, "x"), (3, "y"), (None, "z")], "k int, v string")
    got = {tuple(r) for r in join(left, right, ["k"], "full").collect()}
    assert got == {(1, "a", "x"), (1, "b", "x"), (2, "c", None), (None, "d", None),
                   (3, None, "y"), (None, None, "z")}
