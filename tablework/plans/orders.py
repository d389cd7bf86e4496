"""Jobs over the raw order feed: cleaning, filtering, routing, quality, reshaping,
windows and analytics. Each job reads ``shop_orders`` (and reference tables)
from ``data_dir`` and returns a DataFrame; the SQL constants beside a job state
the same result in DuckDB SQL and serve as its reference query in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.columns import (is_truthy, line_amount, lower_trim, money, month_start,
                                         sum_money, upper_key)
from tablework.functions.hashing import sha256_hex
from tablework.operators import aggregate as agg
from tablework.operators import ordering, project, quality, routing
from tablework.operators.joins import join, lookup
from tablework.operators.later_rows import first_lower_later
from tablework.operators.profile import profile
from tablework.operators.schema import contract_check
from tablework.operators.windows import moving_totals
from tablework.plans.common import (AMOUNT_SQL, LATEST_ORDERS_SQL, PRICE_DEC_SQL, TRUTHY_SQL,
                                    latest_orders, table)
from tablework.session import work_dir
from tablework.sources.tables import ManagedTable, write_branches

# -- de-duplication -------------------------------------------------------------


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the feed to the most recently updated version of each order."""
    return latest_orders(spark, data_dir)


DEDUPE_LATEST_SQL = f"WITH {LATEST_ORDERS_SQL} SELECT * FROM latest"


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order versions (order_id, updated_at) delivered more than once, with copy counts."""
    return ordering.find_duplicates(table(spark, data_dir, "shop_orders"),
                                    ["order_id", "updated_at"], "copies")


FIND_DUPLICATES_SQL = """
SELECT order_id, updated_at, count(*) AS copies FROM shop_orders
GROUP BY order_id, updated_at HAVING count(*) > 1"""


def dedupe_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of each order (by ingested_at, updated_at) vs later duplicates.

    The unique branch is written as a table; the duplicate branch is returned
    with each row's position (2, 3, ...) in arrival order.
    """
    parts = ordering.dedupe_split(table(spark, data_dir, "shop_orders"), ["order_id"],
                                  ["ingested_at", "updated_at"], "keep_first", "dup_rank")
    ManagedTable(spark, work_dir(spark, "orders_unique")).replace(parts["unique"])
    return parts["duplicate"].withColumn("dup_rank", F.col("dup_rank").cast("int"))


DEDUPE_SPLIT_SQL = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, updated_at)
                 AS INTEGER) AS dup_rank
  FROM shop_orders) WHERE dup_rank > 1"""


# -- predicates ---------------------------------------------------------------------


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows where ``price < 0 OR quantity <= 0`` is true or unknown."""
    return project.delete_rows(table(spark, data_dir, "shop_orders"),
                               "price < 0 OR quantity <= 0")


DELETE_ROWS_SQL = "SELECT * FROM shop_orders WHERE NOT (price < 0 OR quantity <= 0)"

FILTER_GROUPS = [
    [{"column": "region", "op": "in", "value": ["North", "South"]},
     {"column": "quantity", "op": "between", "value": [5, 10]}],
    [{"column": "status", "op": "starts_with", "value": "ship"},
     {"column": "price", "op": ">=", "value": 100}],
    [{"column": "product", "op": "contains", "value": "Café"}],
]


def filter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped filter rules (AND inside a group, OR across groups), literal text tests."""
    return project.filter_rules(table(spark, data_dir, "shop_orders"), FILTER_GROUPS)


FILTER_RULES_SQL = """
SELECT * FROM shop_orders
WHERE (region IN ('North', 'South') AND quantity BETWEEN 5 AND 10)
   OR (starts_with(status, 'ship') AND price >= 100)
   OR (contains(product, 'Café'))"""

REPLACE_RULES = [
    {"column": "status", "find": "PENDING", "replace": "pending"},
    {"column": "status", "find": "ACTIVE", "replace": "active"},
    {"column": "status", "find": "SHIPPED", "replace": "shipped"},
    {"column": "currency", "find": "usd", "replace": "USD"},
]


def replace_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing region, quantity and currency, then apply exact replacements."""
    df = project.fill_nulls(table(spark, data_dir, "shop_orders"),
                            {"region": "unknown", "quantity": 0, "currency": "USD"})
    return project.replace_values(df, REPLACE_RULES)


REPLACE_FILL_SQL = """
WITH f AS (
  SELECT * REPLACE (coalesce(region, 'unknown') AS region, coalesce(quantity, 0) AS quantity,
                    coalesce(currency, 'USD') AS currency)
  FROM shop_orders)
SELECT * REPLACE (
  CASE WHEN status = 'SHIPPED' THEN 'shipped' WHEN status = 'ACTIVE' THEN 'active'
       WHEN status = 'PENDING' THEN 'pending' ELSE status END AS status,
  CASE WHEN currency = 'usd' THEN 'USD' ELSE currency END AS currency)
FROM f"""

SCHEMA_MAPPING = [
    {"target": "order_id", "source": "order_id", "type": "long"},
    {"target": "customer_key", "source": "customer_id", "type": "string", "default": "UNKNOWN"},
    {"target": "qty", "source": "quantity", "type": "int", "default": 0},
    {"target": "unit_price", "source": "price", "type": "decimal(12,2)"},
    {"target": "created_date", "source": "created_at", "type": "date"},
    {"target": "channel", "source": "channel", "type": "string", "default": "web"},
]


def schema_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map order columns to a target schema with renames, casts and defaults."""
    return project.schema_map(table(spark, data_dir, "shop_orders"), SCHEMA_MAPPING)


SCHEMA_MAP_SQL = f"""
SELECT CAST(order_id AS BIGINT) AS order_id,
       CAST(coalesce(customer_id, 'UNKNOWN') AS VARCHAR) AS customer_key,
       CAST(coalesce(quantity, 0) AS INTEGER) AS qty,
       {PRICE_DEC_SQL} AS unit_price,
       CAST(created_at AS DATE) AS created_date,
       'web' AS channel
FROM shop_orders"""


def order_routes():
    amount = F.col("quantity") * F.col("price")
    return [("refund", lower_trim("status").isin("cancelled", "returned")),
            ("priority", amount >= 1000),
            ("review", F.col("customer_id").isNull())]


def split_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every row to the first matching branch (refund, priority, review, standard)
    and write the branches in one job, one folder per branch (``route=<name>``)."""
    tagged = routing.route_first_match(table(spark, data_dir, "shop_orders"), order_routes(),
                                       default="standard")
    store = ManagedTable(spark, work_dir(spark, "order_routes"))
    store.replace(tagged, partition_by=["route"])
    return store.read()


SPLIT_ROUTES_SQL = """
SELECT *, CASE WHEN lower(trim(status)) IN ('cancelled', 'returned') THEN 'refund'
               WHEN quantity * price >= 1000 THEN 'priority'
               WHEN customer_id IS NULL THEN 'review'
               ELSE 'standard' END AS route
FROM shop_orders"""


# -- quality -----------------------------------------------------------------------


def score_rules():
    return [("customer_id_not_null", F.col("customer_id").isNotNull()),
            ("quantity_positive", F.col("quantity") > 0),
            ("price_positive", F.col("price") > 0),
            ("currency_known", F.col("currency").isin("USD", "EUR", "GBP"))]


def dq_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every row with its pass flag (three-valued) and the share of rules it passes."""
    return quality.dq_tag(table(spark, data_dir, "shop_orders"), score_rules())


DQ_SCORE_SQL = """
SELECT *, (customer_id IS NOT NULL) AND (quantity > 0) AND (price > 0)
          AND (currency IN ('USD', 'EUR', 'GBP')) AS dq_passed,
       CAST(round(100.0 * (CAST(coalesce(customer_id IS NOT NULL, false) AS INT)
                  + CAST(coalesce(quantity > 0, false) AS INT)
                  + CAST(coalesce(price > 0, false) AS INT)
                  + CAST(coalesce(currency IN ('USD', 'EUR', 'GBP'), false) AS INT)) / 4, 1)
            AS DOUBLE) AS dq_score
FROM shop_orders"""


def dq_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-rule passed, failed and unknown counts with the pass rate, from one pass."""
    return quality.dq_report(table(spark, data_dir, "shop_orders"), score_rules())


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality gate: write the per-rule report, then fail the run naming the rules
    that have failed rows (unknown rows never fail the gate)."""
    report = dq_gate_report(spark, data_dir)
    store = ManagedTable(spark, work_dir(spark, "orders_dq_report"))
    store.replace(report)
    quality.enforce_gate(store.read())
    return store.read()


DQ_GATE_SQL = """
WITH r AS (
  SELECT 'customer_id_not_null' AS rule, customer_id IS NOT NULL AS ok FROM shop_orders
  UNION ALL SELECT 'quantity_positive', quantity > 0 FROM shop_orders
  UNION ALL SELECT 'price_positive', price > 0 FROM shop_orders
  UNION ALL SELECT 'currency_known', currency IN ('USD', 'EUR', 'GBP') FROM shop_orders)
SELECT rule, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE ok IS NULL) AS BIGINT) AS unknown,
       round(count(*) FILTER (WHERE ok) / count(*), 4) AS pass_rate
FROM r GROUP BY rule"""

KNOWN_CURRENCIES = ["USD", "EUR", "GBP"]
KNOWN_STATUSES = ["pending", "active", "shipped", "delivered", "cancelled", "returned"]


def load_rules():
    return [("customer_id_present", F.col("customer_id").isNotNull() & (F.trim("customer_id") != "")),
            ("quantity_positive", F.col("quantity") > 0),
            ("price_positive", F.col("price") > 0),
            ("currency_known", upper_key("currency").isin(KNOWN_CURRENCIES)),
            ("status_known", lower_trim("status").isin(KNOWN_STATUSES))]


def dead_letter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append passing rows to the orders table and failing rows, with the names of
    the rules they failed, to a dead-letter table; return the dead letters.

    Pass and reject are two filters of one rule evaluation, so every row lands
    in exactly one of them.
    """
    raw = table(spark, data_dir, "shop_orders")
    rules = load_rules()
    root = work_dir(spark, "orders_load")
    good, dead = ManagedTable(spark, f"{root}/orders"), ManagedTable(spark, f"{root}/dead_letter")
    tagged = raw.withColumn("failed_rules", quality.failed_rule_names(rules)).withColumn(
        "_outcome", F.when(quality.passed(quality.all_true(rules)), "pass").otherwise("reject"))
    write_branches(tagged, "_outcome", {"pass": (good, raw.columns),
                                        "reject": (dead, [*raw.columns, "failed_rules"])})
    return dead.read()


LOAD_RULES_SQL = """(customer_id IS NOT NULL AND trim(customer_id) <> '')
  AND coalesce(quantity > 0, false) AND coalesce(price > 0, false)
  AND coalesce(upper(trim(currency)) IN ('USD', 'EUR', 'GBP'), false)
  AND coalesce(lower(trim(status)) IN ('pending', 'active', 'shipped', 'delivered', 'cancelled',
                                        'returned'), false)"""

DEAD_LETTER_SQL = f"""
SELECT *, concat_ws(',',
  CASE WHEN NOT (customer_id IS NOT NULL AND trim(customer_id) <> '') THEN 'customer_id_present' END,
  CASE WHEN NOT coalesce(quantity > 0, false) THEN 'quantity_positive' END,
  CASE WHEN NOT coalesce(price > 0, false) THEN 'price_positive' END,
  CASE WHEN NOT coalesce(upper(trim(currency)) IN ('USD', 'EUR', 'GBP'), false)
       THEN 'currency_known' END,
  CASE WHEN NOT coalesce(lower(trim(status)) IN ('pending', 'active', 'shipped', 'delivered',
                                                  'cancelled', 'returned'), false)
       THEN 'status_known' END) AS failed_rules
FROM shop_orders WHERE NOT ({LOAD_RULES_SQL})"""


# -- joins -------------------------------------------------------------------------


def lookup_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row with product name, category and list price from the catalog."""
    return lookup(table(spark, data_dir, "shop_orders"), table(spark, data_dir, "product_catalog"),
                  "sku", "sku", ["product_name", "category", "list_price"], no_match="keep")


LOOKUP_CATALOG_SQL = """
SELECT o.*, c.product_name, c.category, c.list_price
FROM shop_orders o LEFT JOIN product_catalog c ON o.sku = c.sku"""


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "customer_dim").filter(F.col("is_current"))


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of latest orders with current customers on customer_id;
    one merged key column and the clashing right column suffixed ``_right``."""
    left = latest_orders(spark, data_dir).select("customer_id", "order_id", "region", "status")
    right = current_customers(spark, data_dir).select("customer_id", "name", "region", "tier")
    return join(left, right, ["customer_id"], "full")


JOIN_CUSTOMERS_SQL = f"""
WITH {LATEST_ORDERS_SQL},
c AS (SELECT customer_id, name, region, tier FROM customer_dim WHERE is_current)
SELECT coalesce(l.customer_id, c.customer_id) AS customer_id, l.order_id, l.region, l.status,
       c.name, c.region AS region_right, c.tier
FROM latest l FULL OUTER JOIN c ON l.customer_id = c.customer_id"""


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers with no order in the feed (anti join on the normalised key)."""
    keys = (table(spark, data_dir, "shop_orders").select(upper_key("customer_id").alias("k"))
            .filter(F.col("k").isNotNull()).distinct())
    cur = current_customers(spark, data_dir)
    return (cur.join(keys, cur["customer_id"] == keys["k"], "left_anti")
            .select("scd_id", "customer_id", "name", "tier", "valid_from"))


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT scd_id, customer_id, name, tier, valid_from FROM customer_dim d
WHERE is_current AND NOT EXISTS (
  SELECT 1 FROM shop_orders o WHERE upper(trim(o.customer_id)) = d.customer_id)"""


# -- aggregation and reshaping ------------------------------------------------------


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sku: orders, customers, quantity sum, price statistics and percentiles,
    discrete quantity median, first/last order time and the regions sold in."""
    df = latest_orders(spark, data_dir)
    prices = F.percentile("price", [0.5, 0.9])  # one histogram for both
    return df.groupBy("sku").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct(upper_key("customer_id")).alias("customers"),
        F.sum("quantity").cast("long").alias("qty_sum"),
        F.avg("price").alias("price_avg"),
        prices[0].alias("price_median"),
        prices[1].alias("price_p90"),
        F.stddev_samp("price").alias("price_stddev"),
        F.var_pop("price").alias("price_var_pop"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY quantity)").cast("int").alias("qty_p50_disc"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.array_join(F.array_sort(F.collect_set(lower_trim("region"))), "|").alias("regions"))


PRODUCT_STATS_SQL = f"""
WITH {LATEST_ORDERS_SQL}
SELECT sku, count(*) AS orders, count(DISTINCT upper(trim(customer_id))) AS customers,
       CAST(sum(quantity) AS BIGINT) AS qty_sum, avg(price) AS price_avg,
       median(price) AS price_median, quantile_cont(price, 0.9) AS price_p90,
       stddev_samp(price) AS price_stddev, var_pop(price) AS price_var_pop,
       (SELECT CAST(min(q) AS INTEGER) FROM (
          SELECT quantity AS q, cume_dist() OVER (ORDER BY quantity) AS cd
          FROM latest l2 WHERE l2.sku IS NOT DISTINCT FROM latest.sku AND quantity IS NOT NULL)
        WHERE cd >= 0.5) AS qty_p50_disc,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at,
       coalesce(array_to_string(list_sort(list_distinct(list(lower(trim(region))))), '|'), '')
         AS regions
FROM latest GROUP BY sku"""


def rollup_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue by region x status with every subtotal and a grouping id."""
    df = latest_orders(spark, data_dir)
    out = agg.cube_with_id(
        df.withColumn("_amount", line_amount("quantity", "price")),
        [("region", lower_trim("region")), ("status", lower_trim("status"))],
        [F.count(F.lit(1)).alias("orders"), sum_money("_amount").alias("revenue")])
    return out.select("region", "status", "grouping_id", "orders", "revenue")


ROLLUP_CUBE_SQL = f"""
WITH {LATEST_ORDERS_SQL},
b AS (SELECT lower(trim(region)) AS r, lower(trim(status)) AS s, {AMOUNT_SQL} AS amount FROM latest)
SELECT r AS region, s AS status, CAST(grouping(r, s) AS INTEGER) AS grouping_id,
       count(*) AS orders, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM b GROUP BY CUBE (r, s)"""

PIVOT_REGIONS = ["north", "south", "east", "west", "central"]


def month_region_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly quantity pivoted into one column per region of a fixed list, zeros filled."""
    df = latest_orders(spark, data_dir).select(
        month_start("created_at").alias("month"), lower_trim("region").alias("region"), "quantity")
    out = agg.pivot(df, ["month"], "region", "quantity", "sum", PIVOT_REGIONS, fill_value=0)
    return out.select("month", *[F.col(r).cast("long").alias(r) for r in PIVOT_REGIONS])


MONTH_REGION_PIVOT_SQL = f"""
WITH {LATEST_ORDERS_SQL},
b AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
             lower(trim(region)) AS region, quantity FROM latest)
SELECT month,
  CAST(coalesce(sum(quantity) FILTER (WHERE region = 'north'), 0) AS BIGINT) AS north,
  CAST(coalesce(sum(quantity) FILTER (WHERE region = 'south'), 0) AS BIGINT) AS south,
  CAST(coalesce(sum(quantity) FILTER (WHERE region = 'east'), 0) AS BIGINT) AS east,
  CAST(coalesce(sum(quantity) FILTER (WHERE region = 'west'), 0) AS BIGINT) AS west,
  CAST(coalesce(sum(quantity) FILTER (WHERE region = 'central'), 0) AS BIGINT) AS central
FROM b GROUP BY month"""


def unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and price of latest orders as (measure, value) rows, nulls dropped."""
    df = latest_orders(spark, data_dir)
    return agg.unpivot(df, ["order_id", "created_at"], ["quantity", "price"], "measure", "value",
                       value_type="double")


UNPIVOT_MEASURES_SQL = f"""
WITH {LATEST_ORDERS_SQL}
SELECT order_id, created_at, 'quantity' AS measure, CAST(quantity AS DOUBLE) AS value
FROM latest WHERE quantity IS NOT NULL
UNION ALL
SELECT order_id, created_at, 'price', price FROM latest WHERE price IS NOT NULL"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct customers per month and region.

    The sketch keeps a fixed few kilobytes per group whatever the data size,
    and its relative standard deviation is set to 1 %, well inside a 5 % bound.
    """
    df = table(spark, data_dir, "shop_orders")
    return (df.groupBy(month_start("created_at").alias("month"), lower_trim("region").alias("region"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(upper_key("customer_id"), 0.01).alias("approx_customers")))


# -- windows -----------------------------------------------------------------------


def customer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer's latest orders in time order: sequence, price ranks, previous
    price, next order time, running quantity, first order, quartile, percent rank.

    Skew-safe plan (one customer may hold a large share of all orders): the
    time-ordered windows run per (customer, day), and a compact table with one
    row per customer-day carries row offsets, running quantity and the
    neighbouring rows across days. Price ranks come from a per-customer price
    histogram, whose size is bounded by distinct prices, not by orders.
    """
    from tablework.functions.columns import epoch_ntz

    df = (latest_orders(spark, data_dir).filter(F.col("customer_id").isNotNull())
          .select(upper_key("customer_id").alias("customer_key"), "order_id", "created_at",
                  "price", "quantity")
          .withColumn("_day", F.timestamp_diff("DAY", epoch_ntz(), F.col("created_at"))))
    key = ["customer_key", "_day"]
    by_time = Window.partitionBy(*key).orderBy("created_at", "order_id")
    local = df.select(
        "customer_key", "_day", "order_id", "price",
        F.row_number().over(by_time).alias("_seq"),
        F.sum("quantity").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_run"),
        F.lag("price").over(by_time).alias("_prev"),
        F.lead("created_at").over(by_time).alias("_next"))
    order_key = F.struct("created_at", "order_id")
    days = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum("quantity").alias("_qty"),
        F.min_by("order_id", order_key).alias("_first_id"), F.max_by("price", order_key).alias("_last_price"),
        F.min("created_at").alias("_first_at"))
    per_key = Window.partitionBy("customer_key").orderBy("_day")
    before = per_key.rowsBetween(Window.unboundedPreceding, -1)
    carry = days.select(
        *key, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_qty").over(before).alias("_qty_off"),
        F.lag("_last_price").over(per_key).alias("_prev_day_price"),
        F.lead("_first_at").over(per_key).alias("_next_day_at"),
        F.first("_first_id").over(per_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("first_order_id"),
        F.sum("_cnt").over(Window.partitionBy("customer_key")).alias("_n"))
    hist = df.groupBy("customer_key", "price").agg(F.count(F.lit(1)).alias("_c"))
    by_price = Window.partitionBy("customer_key").orderBy(F.col("price").desc_nulls_last())
    ranks = hist.select(
        F.col("customer_key").alias("_rk"), F.col("price").alias("_rp"),
        (F.coalesce(F.sum("_c").over(by_price.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int").alias("price_rank"),
        F.dense_rank().over(by_price).alias("price_dense_rank"))
    j = (local.join(carry, key)
         .join(ranks, (F.col("customer_key") == F.col("_rk")) & F.col("price").eqNullSafe(F.col("_rp"))))
    seq = F.col("_off") + F.col("_seq")
    n = F.col("_n")
    q, r = F.floor(n / 4), n % 4
    big = r * (q + 1)
    quartile = (F.when(q == 0, seq)
                .when(seq <= big, F.floor((seq - 1) / (q + 1)) + 1)
                .otherwise(r + F.floor((seq - big - 1) / q) + 1))
    run = (F.when(F.col("_qty_off").isNull(), F.col("_run"))
           .when(F.col("_run").isNull(), F.col("_qty_off"))
           .otherwise(F.col("_qty_off") + F.col("_run")))
    return j.select(
        "customer_key", "order_id", seq.cast("int").alias("seq"), "price_rank", "price_dense_rank",
        F.when(F.col("_seq") == 1, F.col("_prev_day_price")).otherwise(F.col("_prev")).alias("prev_price"),
        F.coalesce(F.col("_next"), F.col("_next_day_at")).alias("next_created_at"),
        run.cast("long").alias("running_qty"), "first_order_id", quartile.cast("int").alias("quartile"),
        F.when(n > 1, (seq - 1) / (n - 1)).otherwise(F.lit(0.0)).cast("double").alias("pct_rank"))


CUSTOMER_WINDOWS_SQL = f"""
WITH {LATEST_ORDERS_SQL},
b AS (SELECT *, upper(trim(customer_id)) AS k FROM latest WHERE customer_id IS NOT NULL)
SELECT k AS customer_key, order_id,
  CAST(row_number() OVER t AS INTEGER) AS seq,
  CAST(rank() OVER (PARTITION BY k ORDER BY price DESC NULLS LAST) AS INTEGER) AS price_rank,
  CAST(dense_rank() OVER (PARTITION BY k ORDER BY price DESC NULLS LAST) AS INTEGER)
    AS price_dense_rank,
  lag(price) OVER t AS prev_price, lead(created_at) OVER t AS next_created_at,
  CAST(sum(quantity) OVER (t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS running_qty,
  first_value(order_id) OVER t AS first_order_id,
  CAST(ntile(4) OVER t AS INTEGER) AS quartile, percent_rank() OVER t AS pct_rank
FROM b WINDOW t AS (PARTITION BY k ORDER BY created_at, order_id)"""


def daily_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    df = latest_orders(spark, data_dir)
    return (df.groupBy(lower_trim("region").alias("region"), F.to_date("created_at").alias("day"))
            .agg(sum_money(line_amount("quantity", "price")).alias("revenue")))


def region_daily_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per region with running total and change from the previous active day.

    The window runs over the daily aggregate (regions x days rows), not over orders.
    """
    daily = daily_region_revenue(spark, data_dir)
    w = Window.partitionBy("region").orderBy("day")
    return daily.select(
        "region", "day", "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("decimal(18,2)").alias("running_revenue"),
        (F.col("revenue") - F.lag("revenue").over(w)).cast("decimal(18,2)").alias("diff_prev"))


REGION_DAILY_RUNNING_REVENUE_SQL = f"""
WITH {LATEST_ORDERS_SQL},
d AS (SELECT lower(trim(region)) AS region, CAST(created_at AS DATE) AS day,
             CAST(sum({AMOUNT_SQL}) AS DECIMAL(18,2)) AS revenue
      FROM latest GROUP BY 1, 2)
SELECT region, day, revenue,
  CAST(sum(revenue) OVER (PARTITION BY region ORDER BY day
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_revenue,
  CAST(revenue - lag(revenue) OVER (PARTITION BY region ORDER BY day) AS DECIMAL(18,2))
    AS diff_prev
FROM d"""


def top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue; a bounded top-k, no full sort."""
    df = latest_orders(spark, data_dir).filter(F.col("customer_id").isNotNull())
    per = (df.groupBy(upper_key("customer_id").alias("customer_key"))
           .agg(sum_money(line_amount("quantity", "price")).alias("revenue"),
                F.count(F.lit(1)).alias("orders")))
    top = ordering.top_k(per, [("revenue", "desc"), ("customer_key", "asc")], k)
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_key").asc())
    return top.select(F.row_number().over(w).alias("rank"), "customer_key", "revenue", "orders")


TOP_CUSTOMERS_SQL = f"""
WITH {LATEST_ORDERS_SQL},
p AS (SELECT upper(trim(customer_id)) AS customer_key,
             CAST(sum({AMOUNT_SQL}) AS DECIMAL(18,2)) AS revenue, count(*) AS orders
      FROM latest WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_key) AS INTEGER) AS rank,
       customer_key, revenue, orders
FROM p ORDER BY revenue DESC NULLS LAST, customer_key LIMIT 10"""


# -- sampling and batching -----------------------------------------------------------


def random_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows, uniform without replacement, reproducible by seed."""
    return ordering.sample_exact(table(spark, data_dir, "shop_orders"), n, seed)


def percent_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                   seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (Bernoulli)."""
    return ordering.sample_percent(table(spark, data_dir, "shop_orders"), fraction, seed)


def batch_rows(spark: SparkSession, data_dir: str, batch_size: int = 10000) -> DataFrame:
    """All rows numbered in (ingested_at, order_id, updated_at) order and cut into batches."""
    return ordering.batch_rows(table(spark, data_dir, "shop_orders"),
                               ["ingested_at", "order_id", "updated_at"], batch_size)


BATCH_ROWS_SQL = """
SELECT *, CAST(floor((row_number() OVER (ORDER BY ingested_at, order_id, updated_at) - 1) / 10000)
               AS BIGINT) AS _batch_index,
       CAST(ceil(count(*) OVER () / 10000) AS BIGINT) AS _batch_total
FROM shop_orders"""


def source_file_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing paths split into parts, with rows and distinct orders per file."""
    df = table(spark, data_dir, "shop_orders")
    per = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_distinct("order_id").alias("orders"))
    parts = project.split_column(per, "source_file", "/", ["part_1", "part_2", "part_3", "part_4"])
    landing = F.try_to_date(F.regexp_extract(F.col("part_3"), r"^dt=(.*)$", 1), "yyyy-MM-dd")
    return parts.select("source_file", "part_1", "part_2", "part_3", "part_4",
                        landing.alias("landing_date"), "rows", "orders")


SOURCE_FILE_SPLIT_SQL = """
SELECT source_file, split_part(source_file, '/', 1) AS part_1, split_part(source_file, '/', 2) AS part_2,
       split_part(source_file, '/', 3) AS part_3, split_part(source_file, '/', 4) AS part_4,
       TRY_CAST(regexp_extract(split_part(source_file, '/', 3), '^dt=(.*)$', 1) AS DATE) AS landing_date,
       count(*) AS rows, count(DISTINCT order_id) AS orders
FROM shop_orders GROUP BY source_file"""


def region_fanout_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed volume per region branch and status.

    Splitting into branches, aggregating each and unioning the results equals
    one aggregate grouped by (branch tag, status); that form scans the feed
    once instead of once per branch.
    """
    r = lower_trim("region")
    tagged = routing.route_first_match(
        table(spark, data_dir, "shop_orders"),
        [(b, r == b) for b in ("north", "south", "east", "west")], default="other", route_col="branch")
    return (tagged.groupBy("branch", lower_trim("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("quantity").cast("long").alias("quantity_sum"),
                 F.avg("price").alias("price_avg")))


REGION_FANOUT_SQL = """
SELECT CASE WHEN lower(trim(region)) IN ('north', 'south', 'east', 'west')
            THEN lower(trim(region)) ELSE 'other' END AS branch,
       lower(trim(status)) AS status, count(*) AS row_count,
       CAST(sum(quantity) AS BIGINT) AS quantity_sum, avg(price) AS price_avg
FROM shop_orders GROUP BY 1, 2"""

WRANGLE_RECIPE = [
    {"op": "filter", "condition": "quantity IS NOT NULL AND price IS NOT NULL"},
    {"op": "derive", "columns": [
        {"name": "status_norm", "expression": "lower(trim(status))"},
        {"name": "amount", "expression": "CAST(CAST(quantity AS DECIMAL(10,0)) * "
                                         "try_cast(price AS DECIMAL(12,2)) AS DECIMAL(18,2))"}]},
    {"op": "fill_nulls", "fills": {"region": "unknown"}},
    {"op": "replace_values", "rules": [{"column": "status_norm", "find": "active",
                                        "replace": "pending"}]},
    {"op": "dedupe", "keys": ["order_id"], "order_by": ["updated_at"], "strategy": "keep_last"},
    {"op": "group_by", "by": ["region", "status_norm"], "aggs": [
        {"func": "count_all", "alias": "orders"},
        {"func": "custom", "expression": "CAST(sum(amount) AS DECIMAL(18,2))", "alias": "amount"}]},
    {"op": "sort", "by": ["amount DESC"]},
]


def wrangle_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seven-step cleaning recipe folded into one lazy plan."""
    return project.wrangle(table(spark, data_dir, "shop_orders"), WRANGLE_RECIPE)


WRANGLE_RECIPE_SQL = f"""
WITH s AS (
  SELECT *, lower(trim(status)) AS status_norm0, {AMOUNT_SQL} AS amount,
         coalesce(region, 'unknown') AS region_f
  FROM shop_orders WHERE quantity IS NOT NULL AND price IS NOT NULL),
r AS (SELECT *, CASE WHEN status_norm0 = 'active' THEN 'pending' ELSE status_norm0 END AS status_norm
      FROM s),
d AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT region_f AS region, status_norm, count(*) AS orders,
       CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM d GROUP BY 1, 2"""


def sales_pivot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per region pivoted to columns, day-over-day change per region,
    then unpivoted back to one row per day and region.

    The day-order window runs over the pivoted frame, one row per day.
    """
    df = (latest_orders(spark, data_dir).withColumn("region", lower_trim("region"))
          .filter(F.col("region").isin(PIVOT_REGIONS))
          .withColumn("amount", line_amount("quantity", "price"))
          .withColumn("day", F.to_date("created_at")))
    wide = agg.pivot(df, ["day"], "region", "amount", "sum", PIVOT_REGIONS)
    wide = wide.select("day", *[F.coalesce(F.col(r), F.lit(0)).cast("decimal(18,2)").alias(r)
                                for r in PIVOT_REGIONS])
    w = Window.orderBy("day")
    trend = wide.select("day", *PIVOT_REGIONS, *[
        (F.col(r) - F.lag(r).over(w)).cast("decimal(18,2)").alias(f"{r}__dod") for r in PIVOT_REGIONS])
    rows = F.array(*[F.struct(F.lit(r).alias("region"), F.col(r).alias("revenue"),
                              F.col(f"{r}__dod").alias("dod_change")) for r in PIVOT_REGIONS])
    return trend.select("day", F.inline(rows))


SALES_PIVOT_TREND_SQL = f"""
WITH {LATEST_ORDERS_SQL},
b AS (SELECT CAST(created_at AS DATE) AS day, lower(trim(region)) AS region, {AMOUNT_SQL} AS amount
      FROM latest WHERE lower(trim(region)) IN ('north', 'south', 'east', 'west', 'central')),
days AS (SELECT DISTINCT day FROM b),
regions AS (SELECT unnest(['north', 'south', 'east', 'west', 'central']) AS region),
cells AS (
  SELECT d.day, r.region,
         CAST(coalesce((SELECT sum(amount) FROM b WHERE b.day = d.day AND b.region = r.region), 0)
              AS DECIMAL(18,2)) AS revenue
  FROM days d CROSS JOIN regions r)
SELECT day, region, revenue,
       CAST(revenue - lag(revenue) OVER (PARTITION BY region ORDER BY day) AS DECIMAL(18,2))
         AS dod_change
FROM cells"""


# -- composed jobs -------------------------------------------------------------------


def silver_rules():
    return [("customer_id_not_null", F.col("customer_id").isNotNull()),
            ("quantity_positive", F.col("quantity") > 0),
            ("price_positive", F.col("price") > 0),
            ("not_deleted", ~is_truthy("is_deleted"))]


def medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze (raw rows) -> silver (latest versions passing the rules, rejects aside)
    -> gold (monthly metrics per region). Each layer is a written table and the
    next layer reads the stored one, so lineage is cut at every layer."""
    root = work_dir(spark, "orders_medallion")
    bronze = ManagedTable(spark, f"{root}/bronze")
    bronze.replace(table(spark, data_dir, "shop_orders"))
    latest_rows = ordering.latest(bronze.read(), ["order_id"], "updated_at")
    rules = silver_rules()
    silver, rejects = ManagedTable(spark, f"{root}/silver"), ManagedTable(spark, f"{root}/rejects")
    tagged = latest_rows.withColumn("failed_rules", quality.failed_rule_names(rules)).withColumn(
        "_outcome", F.when(quality.passed(quality.all_true(rules)), "pass").otherwise("reject"))
    write_branches(tagged, "_outcome", {"pass": (silver, latest_rows.columns),
                                        "reject": (rejects, [*latest_rows.columns, "failed_rules"])},
                   mode="replace")
    s = silver.read()
    gold_df = (s.groupBy(month_start("created_at").alias("month"), lower_trim("region").alias("region"))
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.count_distinct(upper_key("customer_id")).alias("customers"),
                    F.sum("quantity").cast("long").alias("quantity"),
                    sum_money(line_amount("quantity", "price")).alias("revenue"))
               .withColumn("avg_order_value",
                           F.round(F.col("revenue") / F.col("orders"), 2).cast("decimal(18,2)")))
    gold = ManagedTable(spark, f"{root}/gold")
    gold.replace(gold_df)
    return gold.read()


MEDALLION_SQL = f"""
WITH {LATEST_ORDERS_SQL},
s AS (SELECT * FROM latest WHERE customer_id IS NOT NULL AND coalesce(quantity > 0, false)
      AND coalesce(price > 0, false) AND NOT {TRUTHY_SQL}),
g AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, lower(trim(region)) AS region,
             count(*) AS orders, count(DISTINCT upper(trim(customer_id))) AS customers,
             CAST(sum(quantity) AS BIGINT) AS quantity,
             CAST(sum({AMOUNT_SQL}) AS DECIMAL(18,2)) AS revenue
      FROM s GROUP BY 1, 2)
SELECT *, CAST(round(revenue / orders, 2) AS DECIMAL(18,2)) AS avg_order_value FROM g"""


def hash_key(c: str):
    """Dimension hash key: sha256 of the normalised business key, null for null."""
    return F.when(F.col(c).isNotNull(), sha256_hex(upper_key(c)))


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and product dimensions with hash keys and the order fact referencing them.

    Hash keys replace numbered surrogate keys: they need no global row
    numbering and the fact can compute them without joining the dimensions.
    """
    root = work_dir(spark, "orders_star")
    cur = ordering.dedupe(current_customers(spark, data_dir), ["customer_id"],
                          [("valid_from", "desc")])
    cust_dim = cur.select(hash_key("customer_id").alias("customer_key"), "customer_id", "name",
                          "email", "tier", "region")
    prod_dim = table(spark, data_dir, "product_catalog").select(
        hash_key("sku").alias("product_key"), "sku", "product_name", "category", "list_price")
    fact = (latest_orders(spark, data_dir).filter(~is_truthy("is_deleted"))
            .select("order_id", hash_key("customer_id").alias("customer_key"),
                    hash_key("sku").alias("product_key"),
                    F.date_format("created_at", "yyyyMMdd").cast("int").alias("date_key"),
                    "quantity", "price", line_amount("quantity", "price").alias("amount")))
    ManagedTable(spark, f"{root}/dim_customer").replace(cust_dim)
    ManagedTable(spark, f"{root}/dim_product").replace(prod_dim)
    fact_table = ManagedTable(spark, f"{root}/fact_orders")
    fact_table.replace(fact)
    return fact_table.read()


STAR_SCHEMA_SQL = f"""
WITH {LATEST_ORDERS_SQL}
SELECT order_id,
  CASE WHEN customer_id IS NOT NULL THEN sha256(upper(trim(customer_id))) END AS customer_key,
  CASE WHEN sku IS NOT NULL THEN sha256(upper(trim(sku))) END AS product_key,
  CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS date_key, quantity, price,
  {AMOUNT_SQL} AS amount
FROM latest WHERE NOT {TRUTHY_SQL}"""


def wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest orders joined to current customer and catalog attributes, tombstones flagged."""
    cur = ordering.dedupe(current_customers(spark, data_dir), ["customer_id"],
                          [("valid_from", "desc")]).select(
        F.col("customer_id").alias("_ck"), F.col("name").alias("customer_name"),
        F.col("tier").alias("customer_tier"), F.col("region").alias("customer_region"))
    cat = table(spark, data_dir, "product_catalog").select(
        F.col("sku").alias("_sku"), "product_name", "category", "list_price")
    o = latest_orders(spark, data_dir).select(
        "order_id", upper_key("customer_id").alias("customer_id"),
        lower_trim("status").alias("status"), lower_trim("region").alias("region"),
        "created_at", "quantity", "price", line_amount("quantity", "price").alias("amount"),
        F.col("sku").alias("_order_sku"), is_truthy("is_deleted").alias("is_deleted_flag"))
    out = (o.join(cur, o["customer_id"] == cur["_ck"], "left")
           .join(cat, F.col("_order_sku") == cat["_sku"], "left")
           .select("order_id", "customer_id", "status", "region", "created_at", "quantity", "price",
                   "amount", "customer_name", "customer_tier", "customer_region", "product_name",
                   "category", "list_price", "is_deleted_flag"))
    store = ManagedTable(spark, work_dir(spark, "orders_wide"))
    store.replace(out)
    return store.read()


WIDE_TABLE_SQL = f"""
WITH {LATEST_ORDERS_SQL},
c AS (SELECT * FROM customer_dim WHERE is_current
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1)
SELECT o.order_id, upper(trim(o.customer_id)) AS customer_id, lower(trim(o.status)) AS status,
       lower(trim(o.region)) AS region, o.created_at, o.quantity, o.price,
       CAST(CAST(o.quantity AS DECIMAL(10,0)) * CAST(CAST(o.price AS VARCHAR) AS DECIMAL(12,2))
            AS DECIMAL(18,2)) AS amount,
       c.name AS customer_name, c.tier AS customer_tier, c.region AS customer_region,
       p.product_name, p.category, p.list_price,
       (o.is_deleted IS NOT NULL AND lower(trim(o.is_deleted)) NOT IN
         ('', 'false', 'f', 'no', 'n', '0')) AS is_deleted_flag
FROM latest o LEFT JOIN c ON upper(trim(o.customer_id)) = c.customer_id
LEFT JOIN product_catalog p ON o.sku = p.sku"""

TABLE_TESTS = [
    {"id": "t1", "type": "not_null", "columns": ["order_id", "customer_id", "price"], "severity": "fail"},
    {"id": "t2", "type": "unique", "columns": ["order_id", "updated_at"], "severity": "fail"},
    {"id": "t3", "type": "accepted_values", "column": "currency", "values": KNOWN_CURRENCIES,
     "severity": "warn"},
    {"id": "t4", "type": "relationships", "column": "sku", "to": "product_catalog",
     "to_column": "sku", "severity": "warn"},
    {"id": "t5", "type": "freshness", "column": "ingested_at", "max_age_minutes": 1440,
     "now": "2026-07-01 00:00:00", "severity": "warn"},
    {"id": "t6", "type": "row_count_anomaly", "min": 1, "severity": "fail"},
]


def table_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """A declared suite of table tests over the feed; one result row per test."""
    return quality.run_table_tests(table(spark, data_dir, "shop_orders"), TABLE_TESTS,
                                   {"product_catalog": table(spark, data_dir, "product_catalog")})


TABLE_TESTS_SQL = """
SELECT *, violations = 0 AS ok FROM (
SELECT 't1' AS test_id, 'not_null' AS test_type, 'fail' AS severity,
       CAST(count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR price IS NULL) AS BIGINT)
         AS violations FROM shop_orders
UNION ALL
SELECT 't2', 'unique', 'fail', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM shop_orders GROUP BY order_id, updated_at HAVING count(*) > 1)
UNION ALL
SELECT 't3', 'accepted_values', 'warn',
       count(*) FILTER (WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'GBP'))
FROM shop_orders
UNION ALL
SELECT 't4', 'relationships', 'warn', count(*) FROM shop_orders o
WHERE o.sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.sku = o.sku)
UNION ALL
SELECT 't5', 'freshness', 'warn',
       CASE WHEN greatest(date_diff('minute', max(ingested_at), TIMESTAMP '2026-07-01 00:00:00'), 0)
                 > 1440 THEN 1 ELSE 0 END
FROM shop_orders
UNION ALL
SELECT 't6', 'row_count_anomaly', 'fail', CASE WHEN count(*) < 1 THEN 1 ELSE 0 END FROM shop_orders)"""


def orders_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw feed."""
    return profile(table(spark, data_dir, "shop_orders"))


ORDER_CONTRACT = [
    ("order_id", "bigint", False), ("customer_id", "string", False),
    ("quantity", "int", True), ("price", "decimal(12,2)", True),
    ("status", "string", False), ("created_at", "timestamp_ntz", False),
    ("discount", "double", True),
]


def orders_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed against the declared order contract; findings with severities."""
    return contract_check(table(spark, data_dir, "shop_orders"), ORDER_CONTRACT)


def kafka_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest orders as Kafka messages: key = order_id text, value = JSON of all columns."""
    from tablework.sources.kafka import encode_messages

    return encode_messages(latest_orders(spark, data_dir), "order_id")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: rows landed, rows that arrived more than a day after their
    version time, the share of late rows and the longest delay in hours."""
    df = table(spark, data_dir, "shop_orders")
    delay_h = F.timestamp_diff("SECOND", F.col("updated_at"), F.col("ingested_at")) / 3600.0
    late = F.col("ingested_at") > F.col("updated_at") + F.expr("INTERVAL 1 DAY")
    return (df.groupBy(F.to_date("ingested_at").alias("landing_day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
                 F.round(F.max(delay_h), 2).alias("max_delay_hours"))
            .withColumn("late_pct", F.round(F.col("late_rows") * 100.0 / F.col("rows"), 2)))


LATE_ARRIVALS_SQL = """
SELECT CAST(ingested_at AS DATE) AS landing_day, count(*) AS rows,
       count(*) FILTER (WHERE ingested_at > updated_at + INTERVAL 1 DAY) AS late_rows,
       round(max(date_diff('microsecond', updated_at, ingested_at)) / 3600000000.0, 2) AS max_delay_hours,
       round(100.0 * count(*) FILTER (WHERE ingested_at > updated_at + INTERVAL 1 DAY) / count(*), 2)
         AS late_pct
FROM shop_orders GROUP BY 1"""


def price_protection(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order, the first later order of the same product and currency at a lower price."""
    price = F.col("price")
    sold = latest_orders(spark, data_dir).where((price > 0) & (price < float("inf"))).select(
        "order_id", "sku", upper_key("currency").alias("currency"), "created_at", "price")
    return first_lower_later(sold, ["sku", "currency"], "order_id", "created_at", "price").select(
        "order_id", "sku", "currency", "price", "later_order_id", "later_created_at", "later_price")


PRICE_PROTECTION_SQL = f"""
WITH {LATEST_ORDERS_SQL},
o AS (SELECT order_id, sku, upper(trim(currency)) AS currency, created_at, price FROM latest
      WHERE sku IS NOT NULL AND currency IS NOT NULL AND price > 0 AND isfinite(price))
SELECT a.order_id, a.sku, a.currency, a.price, b.order_id AS later_order_id,
       b.created_at AS later_created_at, b.price AS later_price
FROM o a JOIN o b ON a.sku = b.sku AND a.currency = b.currency AND b.created_at > a.created_at
                 AND b.price < a.price
QUALIFY row_number() OVER (PARTITION BY a.order_id ORDER BY b.created_at, b.price, b.order_id) = 1"""


def seven_day_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order, the number and value of the customer's orders in the seven days up to it."""
    value = F.col("quantity").cast("decimal(10,0)") * money("price")
    orders = latest_orders(spark, data_dir).withColumn("customer_key", upper_key("customer_id"))
    totals = moving_totals(orders, "customer_key", "created_at", "order_id",
                           {"orders_7d": F.lit(1), "spend_7d": value}, "7 days")
    return totals.withColumn("spend_7d", F.col("spend_7d").cast("decimal(38,2)"))


SEVEN_DAY_SPEND_SQL = f"""
WITH {LATEST_ORDERS_SQL},
o AS (SELECT order_id, upper(trim(customer_id)) AS customer_key, created_at,
             coalesce(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(12,2)), 0) AS v
      FROM latest WHERE customer_id IS NOT NULL)
SELECT order_id, customer_key, created_at, count(*) OVER w AS orders_7d,
       CAST(sum(v) OVER w AS DECIMAL(38,2)) AS spend_7d
FROM o WINDOW w AS (PARTITION BY customer_key ORDER BY created_at
                    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW)"""
