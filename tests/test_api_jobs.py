"""API-body jobs against reference queries, plus the jobs without a fixed output."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablework.operators import nested
from tablework.plans import api
from tests.compare import assert_same, duck

CASES = [
    (api.invoice_records, api.INVOICE_RECORDS_SQL),
    (api.invoice_lines, api.INVOICE_LINES_SQL),
    (api.fx_rates, api.FX_RATES_SQL),
    (api.readings_zip, api.READINGS_SQL),
    (api.legacy_melt, api.LEGACY_MELT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


def test_top_level_keys(spark, sf_dir):
    import json

    from tablework.plans.common import table

    got = {(r.response_id, r.key): r.value_text for r in api.top_level_keys(spark, sf_dir).collect()}
    rows = table(spark, sf_dir, "api_responses").select("response_id", "endpoint", "body").collect()
    keys: dict[str, set] = {}
    objs = {}
    for r in rows:
        try:
            b = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(b, dict):
            objs[r.response_id] = (r.endpoint, b)
            keys.setdefault(r.endpoint, set()).update(b)
    expect = 0
    for rid, (ep, b) in objs.items():
        for k in sorted(keys[ep])[:50]:
            expect += 1
            v = got[(rid, k)]
            if k not in b or b[k] is None:
                assert v is None
            elif isinstance(b[k], str):
                assert v == b[k]
            else:
                assert json.loads(v) == b[k]
    assert expect == len(got)


def test_unfixed_outputs_run(spark, sf_dir):
    t = {r.table_name: r.rows for r in api.normalize_tables(spark, sf_dir).collect()}
    assert t["invoice"] > 0 and t["invoice_lines"] > 0
    s = {r.column_name: r for r in api.schema_suggest(spark, sf_dir).collect()}
    assert s["id"].data_type == "string" and s["number"].data_type in ("int", "bigint")


def responses(spark, folder, rows):
    """A table of made-up API responses: (month, body)."""
    spark.createDataFrame(
        [(i, "/v2/invoices", 200, f"{month}-05 00:00:00", body) for i, (month, body) in enumerate(rows)],
        "response_id long, endpoint string, http_status int, fetched_at string, body string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz")) \
        .write.parquet(f"{folder}/api_responses.parquet")
    return str(folder)


def invoices(*items):
    return json.dumps({"data": {"items": list(items)}, "meta": {"page": 1}})


def test_drift_inside_arrays(spark, tmp_path):
    line = {"sku": "a", "qty": 1, "discount": 0.5, "tags": [{"k": "x"}]}
    old = {"id": "1", "customer": {"name": "A"}, "lines": [line, line], "total": 5}
    new = {"id": "2", "customer": {"name": None}, "total": "5", "note": "n",
           "lines": [line, {**line, "discount": None, "tags": [{"k": "x"}, {}]}, {"sku": "b", "discount": 1.5, "tags": []}]}
    folder = responses(spark, tmp_path, [("2026-01", invoices(old, {**old, "lines": []})), ("2026-06", invoices(old, new))])
    got = {(r.path, r.change): (r.severity, r.new_type) for r in api.schema_drift_by_month(spark, folder).collect()}
    became = ("warning", "nullable")
    assert {k: v for k, v in got.items() if k[1] == "NULLABILITY_CHANGED"} == {
        (p, "NULLABILITY_CHANGED"): became for p in (
            "customer.name", "lines[].discount", "lines[].qty", "lines[].tags[].k")}
    assert got["note", "ADDED"] == ("info", "string") and got["total", "TYPE_CHANGED"][0] == "breaking"


def test_top_level_keys_need_whole_objects(spark, tmp_path):
    bodies = ['{"a": 1} x', '\n{"b": 2}', "[1]", '"c"', "", '{"a": {"d": [1]}, "e": null}', '{"f": 1']
    folder = responses(spark, tmp_path, [("2026-01", b) for b in bodies])
    got = {(r.response_id, r.key): r.value_text for r in api.top_level_keys(spark, folder).collect()}
    assert got.pop((5, "a")).replace(" ", "") == '{"d":[1]}'
    assert got == {(1, "a"): None, (1, "b"): "2", (1, "e"): None, (5, "b"): None, (5, "e"): None}


def test_normalized_tables_are_linked(spark, sf_dir):
    tables = nested.normalize_json(api.invoice_items(spark, sf_dir), "item", ["response_id", "item_index"], name="invoice")
    parent, lines = tables["invoice"], tables["invoice_lines"]
    assert parent.count() == parent.select("_row_id").distinct().count() == api.invoice_items(spark, sf_dir).count()
    assert lines.count() == lines.select("_row_id").distinct().count()
    linked = lines.join(parent.select(F.col("_row_id").alias("_parent_id"), "response_id", "item_index"), "_parent_id")
    got = Counter((r.response_id, r.item_index, r.sku) for r in linked.collect())
    want = Counter()
    for r in api.invoice_items(spark, sf_dir).select("response_id", "item_index", F.to_json("item").alias("j")).collect():
        want.update((r.response_id, r.item_index, line.get("sku")) for line in json.loads(r.j).get("lines") or [])
    assert got == want and len(got) > 0
