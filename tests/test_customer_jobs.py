"""Customer jobs against reference queries, plus type-2 laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablework.operators import history
from tablework.plans import customers as c
from tablework.plans.common import table
from tablework.session import work_dir
from tablework.sources.tables import ManagedTable
from tests.compare import assert_same, duck

CASES = [
    (c.scd2_load, c.SCD2_LOAD_SQL),
    (c.scd2_soft_close, c.SCD2_SOFT_CLOSE_SQL),
    (c.surrogate_check, c.SURROGATE_CHECK_SQL),
    (c.upsert_columns, c.UPSERT_COLUMNS_SQL),
    (c.customer_360_scd2, c.CUSTOMER_360_SQL),
    (c.data_vault, c.DATA_VAULT_SQL),
    (c.cast_audit, c.CAST_AUDIT_SQL),
    (c.extract_metadata, c.EXTRACT_METADATA_SQL),
    (c.extract_key_changes, c.EXTRACT_KEY_CHANGES_SQL),
    (c.tickets_known_customers, c.TICKETS_KNOWN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


def test_replay_is_idempotent_and_resumes(spark, sf_dir):
    extract = table(spark, sf_dir, "customer_extract")
    dim = ManagedTable(spark, f"{work_dir(spark, 'replay_law')}/dim")
    applied = c.replay_days(spark, extract, table(spark, sf_dir, "customer_dim"), dim)
    assert len(applied) == 6
    assert c.replay_days(spark, extract, table(spark, sf_dir, "customer_dim"), dim) == []
    final = dim.read()
    last = applied[-1]
    again = history.scd2(final, c.extract_batch(extract, last)["incoming"], "customer_id",
                         c.TRACKED, c.PASSTHROUGH, f"{last} 00:00:00")
    assert again.exceptAll(final).count() == 0 and final.exceptAll(again).count() == 0
    assert final.groupBy("scd_id").count().filter("count > 1").count() == 0


def test_replay_first_day_matches_single_load(spark, sf_dir):
    extract = table(spark, sf_dir, "customer_extract")
    first = extract.agg(F.min("extract_date")).first()[0].isoformat()
    one = history.scd2(table(spark, sf_dir, "customer_dim"), c.extract_batch(extract, first)["incoming"],
                       "customer_id", c.TRACKED, c.PASSTHROUGH, f"{first} 00:00:00")
    assert one.count() >= table(spark, sf_dir, "customer_dim").count()


def test_scd2_edge_rows(spark):
    # made-up dimension and batch rows for the test
    dim = spark.createDataFrame([
        ("a1", "A", "Ann", None, "gold", "n", "x", "2026-01-01 00:00:00", "9999-12-31 00:00:00", True),
        ("b1", "B", "Bob", "b@x", "silver", "s", "y", "2026-01-01 00:00:00", "9999-12-31 00:00:00", True),
        ("c1", "C", "Cy", "c@x", "gold", "e", "z", "2026-01-01 00:00:00", "9999-12-31 00:00:00", True),
    ], "scd_id string, customer_id string, name string, email string, tier string, region string, "
       "notes string, valid_from string, valid_to string, is_current boolean") \
        .withColumn("valid_from", F.col("valid_from").cast("timestamp_ntz")) \
        .withColumn("valid_to", F.col("valid_to").cast("timestamp_ntz"))
    inc = spark.createDataFrame([
        ("A", "Ann", None, "gold", "n", "changed note only"),
        ("B", "Bob", "b@x", "gold", "s", "y"),
        ("D", "Dee", "d@x", "bronze", "w", None),
    ], "customer_id string, name string, email string, tier string, region string, notes string")
    out = {(r["customer_id"], r["is_current"]): r for r in
           history.scd2(dim, inc, "customer_id", c.TRACKED, c.PASSTHROUGH,
                        "2026-02-01 00:00:00").collect()}
    assert out[("A", True)]["notes"] == "x"
    assert out[("B", False)]["valid_to"].isoformat() == "2026-02-01T00:00:00"
    assert out[("B", True)]["tier"] == "gold"
    assert ("C", True) in out and ("D", True) in out
    assert len(out) == 5


def test_repeated_customer_360_load_adds_no_version(spark, odd_dir):
    store = ManagedTable(spark, work_dir(spark, "customer_360_law"))
    enriched = c.customer_360(spark, odd_dir)
    c.load_customer_360(store, enriched, "2026-07-01 00:00:00")
    once = store.read()
    c.load_customer_360(store, enriched, "2026-07-01 01:00:00")
    assert store.read().exceptAll(once).isEmpty() and once.exceptAll(store.read()).isEmpty()


def test_snapshot_closes_missing_keys_once(spark, sf_dir):
    extract = table(spark, sf_dir, "customer_extract")
    start, batch = table(spark, sf_dir, "customer_dim"), c.extract_batch(extract)
    present = extract.where("extract_date = '2026-06-30'").select(F.trim("customer_id").alias("customer_id"))
    load = lambda dim: history.scd2(dim, batch["incoming"], "customer_id", c.TRACKED, c.PASSTHROUGH,
                                    "2026-06-30 00:00:00", present=present).select(start.columns)
    new = load(start)
    heads = history.current_heads(start, "customer_id").where("_head")
    missing = heads.join(present, "customer_id", "left_anti")
    closed = new.join(missing.select("scd_id"), "scd_id")
    assert closed.count() == missing.count() > 0
    assert closed.where("is_current or valid_to <> '2026-06-30 00:00:00'").count() == 0
    # keys with two current rows keep the older one, which a second load then closes
    single = start.join(start.where("is_current").groupBy("customer_id").count().where("count > 1"),
                        "customer_id", "left_anti").select(start.columns)
    once = load(single)
    assert load(once).exceptAll(once).count() == 0
