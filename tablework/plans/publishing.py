"""Checks between landing and use: audit every landing day before it is published, and show
what a write would do to a table's schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.operators.quality import assert_rows, drift_percent, passed
from tablework.operators.schema import preview_policies
from tablework.plans.common import table
from tablework.session import work_dir
from tablework.sources.tables import ManagedTable, write_branches

LOG = logging.getLogger(__name__)
MIN_PASS_RATE, MAX_DRIFT = 95, 25


def audit_days(orders: DataFrame) -> DataFrame:
    """Row count, pass rate and drift against the day before, for every landing day."""
    good = F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & (F.col("price") > 0)
    days = orders.groupBy(F.to_date("ingested_at").alias("landing_day")).agg(
        F.count("*").alias("row_count"), (100.0 * F.count_if(passed(good)) / F.count("*")).alias("pass_rate"))
    before = F.lag("row_count").over(Window.orderBy("landing_day"))  # one row per day
    days = days.withColumn("prior_rows", before).withColumn(
        "drift_pct", drift_percent(F.col("row_count"), F.col("prior_rows")))
    problems = F.concat_ws(",", F.when(F.col("pass_rate") < MIN_PASS_RATE, "pass_rate"),
                           F.when(F.col("drift_pct") > MAX_DRIFT, "row_count"))
    return days.withColumn("problems", problems).withColumn("published", F.col("problems") == "")


def publish_days(orders: DataFrame, published: ManagedTable, held: ManagedTable,
                 stop: bool = False) -> DataFrame:
    """Write the days that pass their audit to ``published`` and the others to ``held``.

    Returns the audit. Every held day is logged as a warning; with ``stop`` the first one ends
    the run before anything is written."""
    audit = audit_days(orders)
    rows = audit.orderBy("landing_day").collect()  # one row per day
    audit = orders.sparkSession.createDataFrame(rows, audit.schema)
    if stop:
        assert_rows(audit, F.col("published"), "day_held",
                    "{landing_day}: {problems} (pass rate {pass_rate:.1f}, {row_count} rows)", ["landing_day"])
    for r in rows:
        if not r.published:
            LOG.warning("landing day %s held back: %s", r.landing_day, r.problems)
    state = F.when(F.col("published"), "published").otherwise("held").alias("_state")
    tagged = orders.join(F.broadcast(audit.select(F.col("landing_day").alias("_day"), state)),
                         F.to_date("ingested_at") == F.col("_day")).drop("_day")
    write_branches(tagged, "_state", {"published": (published, orders.columns),
                                      "held": (held, orders.columns)}, mode="replace")
    return audit


def audited_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of every landing day of the order feed; days that pass are published."""
    root = work_dir(spark, "orders_audit")
    return publish_days(table(spark, data_dir, "shop_orders"), ManagedTable(spark, f"{root}/published"),
                        ManagedTable(spark, f"{root}/held"))


AUDITED_PUBLISH_SQL = f"""
WITH d AS (SELECT CAST(ingested_at AS DATE) AS landing_day, count(*) AS row_count,
                  100.0 * count(*) FILTER (WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0)
                  / count(*) AS pass_rate FROM shop_orders GROUP BY 1),
p AS (SELECT *, lag(row_count) OVER (ORDER BY landing_day) AS prior_rows FROM d),
q AS (SELECT *, 100.0 * abs(row_count - prior_rows) / prior_rows AS drift_pct FROM p),
r AS (SELECT *, concat_ws(',', CASE WHEN pass_rate < {MIN_PASS_RATE} THEN 'pass_rate' END,
                          CASE WHEN drift_pct > {MAX_DRIFT} THEN 'row_count' END) AS problems FROM q)
SELECT *, problems = '' AS published FROM r"""

#: Schema of an older orders table, as a write of today's feed would meet it.
STORED_ORDERS = (T.StructType().add("order_id", "integer").add("customer_id", "string", False)
                 .add("quantity", "long").add("price", "float").add("currency", "string", False)
                 .add("status", "string", False).add("coupon", "string"))


def policy_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each schema policy would do with a write of the order feed to an older table."""
    return spark.createDataFrame(
        preview_policies(STORED_ORDERS, table(spark, data_dir, "shop_orders")),
        "policy string, column_name string, change string, action string, severity string, accepted boolean")
