"""Audited publishing, schema policies before a write, and gates with thresholds."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql import functions as F

from tablework.operators import quality
from tablework.operators.schema import SchemaPolicyError, write_under_policy
from tablework.plans import publishing
from tablework.plans.common import table
from tablework.sources.tables import ManagedTable, conform
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_audit(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(publishing.audited_publish(spark, d), duck(d), publishing.AUDITED_PUBLISH_SQL)


def test_held_days_stay_apart(spark, sf_dir, tmp_path, caplog):
    orders = table(spark, sf_dir, "shop_orders")
    published, held = (ManagedTable(spark, f"{tmp_path}/{n}") for n in ("published", "held"))
    with pytest.raises(quality.RowAssertionError, match=r"^\[day_held\] 2026-\d\d-\d\d: \S+ \(pass rate"):
        publishing.publish_days(orders, published, held, stop=True)
    assert not published.exists() and not held.exists()
    for _ in range(2):  # a rerun changes nothing
        with caplog.at_level(logging.WARNING):
            audit = publishing.publish_days(orders, published, held)
        days = {r.landing_day for r in audit.where("published").collect()}
        tagged = orders.withColumn("ok", F.to_date("ingested_at").isin(list(days)))
        for store, ok in ((published, True), (held, False)):
            want, got = tagged.where(F.col("ok") == ok).drop("ok"), store.read()
            assert want.exceptAll(got).count() == got.exceptAll(want).count() == 0 < got.count()
    assert len(caplog.messages) == 2 * audit.where("not published").count() > 0


def test_policy_preview(spark, sf_dir):
    got = publishing.policy_preview(spark, sf_dir).collect()
    actions = {(r.policy, r.column_name, r.change): (r.action, r.severity) for r in got}
    assert {r.policy: r.accepted for r in got} == {
        "strict": False, "add_columns": False, "compatible": False, "allow_all_with_warning": True}
    for policy, price, quantity, coupon in [
            ("strict", ("reject", "critical"), ("reject", "critical"), ("reject", "critical")),
            ("add_columns", ("reject", "critical"), ("reject", "critical"), ("reject", "critical")),
            ("compatible", ("apply_widen", "info"), ("reject", "critical"), ("reject", "critical")),
            ("allow_all_with_warning", ("apply_widen", "warning"), ("apply_force", "warning"), ("apply_force", "warning"))]:
        assert actions[policy, "price", "type_changed"] == price
        assert actions[policy, "quantity", "type_changed"] == quantity
        assert actions[policy, "coupon", "dropped"] == coupon
    # only customer_id is declared not null and yet holds nulls
    assert {c for _, c, change in actions if change == "nullable_changed"} == {"customer_id"}
    assert actions["strict", "customer_id", "nullable_changed"] == ("reject", "warning")
    assert actions["strict", "region", "added"] == ("reject", "critical")


def test_write_under_policy(spark, sf_dir, tmp_path, caplog):
    orders, stored = table(spark, sf_dir, "shop_orders"), ManagedTable(spark, str(tmp_path))
    stored.replace(conform(orders.limit(3), publishing.STORED_ORDERS))
    with pytest.raises(SchemaPolicyError, match="quantity type_changed; coupon dropped"):
        write_under_policy(stored, orders, "compatible")
    assert stored.version() == 1 and stored.read().count() == 3
    with caplog.at_level(logging.WARNING):
        write_under_policy(stored, orders, "allow_all_with_warning")
    assert stored.read().count() == 3 + orders.count() and len(caplog.messages) == 4
    assert stored.read().where("coupon is not null").count() == 0


def test_gates_with_thresholds(spark):
    df = spark.createDataFrame([(i, i if i else None) for i in range(10)], "a int, b int")
    report = quality.dq_report(df, [("small", F.col("a") < 9), ("known", F.col("b") > 0)])
    assert len(quality.enforce_gate(report, 0.9)) == 2
    with pytest.raises(quality.DataQualityError, match="small, known"):
        quality.enforce_gate(report, 0.95)
    with pytest.raises(quality.DataQualityError, match="failed: small$"):
        quality.enforce_gate(report)
    with pytest.raises(quality.RowAssertionError, match=r"^\[low\] a is 0, b is None$"):
        quality.assert_rows(df, F.col("b") > 3, "low", "a is {a}, b is {b}", ["a"])
    assert quality.assert_rows(df, F.col("a") >= 0, "low", "") is df
    tests = [{"id": str(p), "type": "row_count_anomaly", "prior": p, "max_drift_pct": 25} for p in (8, 7, 13, 14, 0)]
    assert {r.test_id: r.ok for r in quality.run_table_tests(df, tests).collect()} == {
        "8": True, "7": False, "13": True, "14": False, "0": True}
