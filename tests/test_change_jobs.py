"""Change-data jobs against reference queries and decoding edge cases."""

from __future__ import annotations

import json

import pytest
from tablework.sources import cdc


def test_decode_edge_values(spark):
    # made-up change messages for the test, including broken ones
    row = {"account_id": 7, "email": "a@x", "full_name": "Å", "balance": "12.5", "status": "open",
           "address": None, "updated_at": "2026-01-02T03:04:05Z"}
    values = [
        json.dumps({"payload": {"before": None, "after": row, "op": "c", "source": {"ts_ms": 5}}}),
        json.dumps({"before": row, "after": None, "op": "d"}),
        json.dumps({"after": row}),
        '{"after": {"account_id": 1', "plain text", "", "[1, 2]", '"str"', None,
        json.dumps({"ts_ms": 1}),
    ]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "value string, kafka_offset long")
    out = {r["kafka_offset"]: r for r in cdc.decode_changes(df).collect()}
    assert set(out) == {0, 1, 2}
    assert out[0]["op"] == "c" and out[0]["source_ts_ms"] == 5 and str(out[0]["balance"]) == "12.50"
    assert out[1]["op"] == "d" and out[2]["op"] == "r" and out[0]["city"] is None
    assert out[0]["updated_at"].isoformat() == "2026-01-02T03:04:05"
    bad = {r["kafka_offset"] for r in cdc.unparseable(df).collect()}
    assert bad == {3, 4, 5, 6, 7}
