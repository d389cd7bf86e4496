"""Order-feed jobs against their DuckDB reference queries, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from tablework.plans import orders as o
from tests.compare import assert_same, duck

CASES = [
    (o.dedupe_latest, o.DEDUPE_LATEST_SQL),
    (o.find_duplicates, o.FIND_DUPLICATES_SQL),
    (o.dedupe_split, o.DEDUPE_SPLIT_SQL),
    (o.delete_rows, o.DELETE_ROWS_SQL),
    (o.filter_rules, o.FILTER_RULES_SQL),
    (o.replace_fill, o.REPLACE_FILL_SQL),
    (o.schema_map, o.SCHEMA_MAP_SQL),
    (o.split_routes, o.SPLIT_ROUTES_SQL),
    (o.dq_score, o.DQ_SCORE_SQL),
    (o.dq_gate_report, o.DQ_GATE_SQL),
    (o.dead_letter_load, o.DEAD_LETTER_SQL),
    (o.lookup_catalog, o.LOOKUP_CATALOG_SQL),
    (o.join_customers, o.JOIN_CUSTOMERS_SQL),
    (o.customers_without_orders, o.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (o.product_stats, o.PRODUCT_STATS_SQL),
    (o.rollup_cube, o.ROLLUP_CUBE_SQL),
    (o.month_region_pivot, o.MONTH_REGION_PIVOT_SQL),
    (o.unpivot_measures, o.UNPIVOT_MEASURES_SQL),
    (o.customer_windows, o.CUSTOMER_WINDOWS_SQL),
    (o.region_daily_running_revenue, o.REGION_DAILY_RUNNING_REVENUE_SQL),
    (o.top_customers_by_revenue, o.TOP_CUSTOMERS_SQL),
    (o.batch_rows, o.BATCH_ROWS_SQL),
    (o.source_file_split, o.SOURCE_FILE_SPLIT_SQL),
    (o.region_fanout_union, o.REGION_FANOUT_SQL),
    (o.wrangle_recipe, o.WRANGLE_RECIPE_SQL),
    (o.sales_pivot_trend, o.SALES_PIVOT_TREND_SQL),
    (o.medallion, o.MEDALLION_SQL),
    (o.star_schema, o.STAR_SCHEMA_SQL),
    (o.wide_table, o.WIDE_TABLE_SQL),
    (o.table_tests, o.TABLE_TESTS_SQL),
    (o.late_arrivals, o.LATE_ARRIVALS_SQL),
    (o.seven_day_spend, o.SEVEN_DAY_SPEND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


def test_product_stats_of_empty_values_from_one_price_histogram(spark, tmp_path):
    # made-up orders: a product without price, customer and region, a null product, repeated rows
    day = "timestamp_ntz '2026-01-0"
    spark.sql(f"""
        SELECT * FROM VALUES
          (1L, 'a', 'c1', 1, 10.0D, ' North', {day}1', {day}1'), (1L, 'a', 'c1', 1, 10.0D, ' North', {day}1', {day}1'),
          (2L, 'a', ' C1', 2, 20.0D, 'south', {day}2', {day}2'), (3L, 'a', 'c2', 4, NULL, 'NORTH', {day}3', {day}3'),
          (4L, 'b', NULL, NULL, NULL, NULL, {day}4', {day}4'), (5L, NULL, 'c1', 3, 5.0D, '', {day}5', {day}5')
        AS t(order_id, sku, customer_id, quantity, price, region, created_at, updated_at)
    """).write.parquet(f"{tmp_path}/shop_orders.parquet")
    out = o.product_stats(spark, str(tmp_path))
    got = {r["sku"]: (r["orders"], r["customers"], r["qty_sum"], r["price_median"], r["price_p90"],
                      r["qty_p50_disc"], r["regions"]) for r in out.collect()}
    assert got == {"a": (3, 2, 7, 15.0, 19.0, 2, "north|south"), "b": (1, 0, None, None, None, None, ""),
                   None: (1, 1, 3, 5.0, 5.0, 3, "")}
    plan = out._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert next(line for line in plan if "Aggregate(" in line).count("percentile(price#") == 1
