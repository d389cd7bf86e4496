"""Customer jobs: type-2 dimension loads and replays, surrogate-key checks, column
upserts, customer 360 history, a data vault, and audits of the raw CRM extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.columns import is_truthy, line_amount, sum_money, upper_key
from tablework.functions.hashing import md5_hex, scd_surrogate_key
from tablework.operators import history, ordering, quality
from tablework.operators.profile import column_metadata
from tablework.plans.common import AMOUNT_SQL, LATEST_ORDERS_SQL, TRUTHY_SQL, latest_orders, table
from tablework.session import work_dir
from tablework.sources.tables import ManagedTable

TRACKED = ["name", "email", "tier", "region"]
PASSTHROUGH = ["notes"]
DIM_COLUMNS = ["scd_id", "customer_id", *TRACKED, *PASSTHROUGH, "valid_from", "valid_to",
               "is_current"]
RUN_TIME = "2026-07-01 00:00:00"


def extract_batch(extract: DataFrame, day: DataFrame | str | None = None) -> dict[str, DataFrame]:
    """Incoming rows of one extract day keyed by trim(customer_id).

    Exact duplicate rows count once; a key with several distinct rows that day
    is a conflict: it goes to ``quarantine`` and is not applied. ``day`` is a
    date text, or None for the newest extract day.
    """
    if day is None:
        newest = extract.agg(F.max("extract_date").alias("extract_date"))
        rows = extract.join(newest, "extract_date", "left_semi")
    else:
        rows = extract.filter(F.col("extract_date") == F.lit(day).cast("date"))
    rows = rows.distinct().withColumn("_key", F.trim("customer_id"))
    counted = rows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("_key")))
    good = (counted.filter(F.col("_n") == 1)
            .select(F.col("_key").alias("customer_id"), *TRACKED, *PASSTHROUGH))
    return {"incoming": good, "quarantine": counted.filter(F.col("_n") > 1).drop("_n", "_key")}


def scd2_load(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Apply the newest customer extract to the stored dimension and replace the
    dimension table atomically; conflicting keys are quarantined."""
    batch = extract_batch(table(spark, data_dir, "customer_extract"))
    root = work_dir(spark, "customer_scd2")
    ManagedTable(spark, f"{root}/quarantine").replace(batch["quarantine"])
    dim = ManagedTable(spark, f"{root}/customer_dim")
    dim.replace(table(spark, data_dir, "customer_dim").select(*DIM_COLUMNS))
    new = history.scd2(dim.read(), batch["incoming"], "customer_id", TRACKED, PASSTHROUGH, run_time)
    dim.replace(new.select(*DIM_COLUMNS))
    return dim.read()


def scd2_load_sql(run_time: str = RUN_TIME) -> str:
    iso = run_time.replace(" ", "T")
    same = " AND ".join(f"h.{c} IS NOT DISTINCT FROM i.{c}" for c in TRACKED)
    return f"""
WITH d AS (SELECT DISTINCT * FROM customer_extract
           WHERE extract_date = (SELECT max(extract_date) FROM customer_extract)),
i0 AS (SELECT trim(customer_id) AS k, name, email, tier, region, notes,
              count(*) OVER (PARTITION BY trim(customer_id)) AS n FROM d),
i AS (SELECT * FROM i0 WHERE n = 1),
h AS (SELECT * FROM customer_dim WHERE is_current
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1),
changed AS (SELECT h.scd_id FROM h JOIN i ON h.customer_id = i.k WHERE NOT ({same})),
opened AS (SELECT i.* FROM i LEFT JOIN h ON h.customer_id = i.k
           WHERE h.scd_id IS NULL OR h.scd_id IN (SELECT scd_id FROM changed))
SELECT scd_id, customer_id, name, email, tier, region, notes, valid_from,
       CASE WHEN scd_id IN (SELECT scd_id FROM changed) THEN TIMESTAMP '{run_time}'
            ELSE valid_to END AS valid_to,
       CASE WHEN scd_id IN (SELECT scd_id FROM changed) THEN false ELSE is_current END AS is_current
FROM customer_dim
UNION ALL
SELECT sha256(k || chr(0) || '{iso}'), k, name, email, tier, region, notes,
       TIMESTAMP '{run_time}', TIMESTAMP '9999-12-31 00:00:00', true
FROM opened"""


SCD2_LOAD_SQL = scd2_load_sql()


def scd2_soft_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest extract as a full snapshot: customers missing from it are closed.

    Conflicting keys are quarantined; they are present, so they are neither applied nor closed."""
    extract = table(spark, data_dir, "customer_extract").withColumn("customer_id", F.trim("customer_id"))
    batch, day = extract_batch(extract), extract.agg(F.max("extract_date")).first()[0]
    root = work_dir(spark, "customer_snapshot")
    ManagedTable(spark, f"{root}/quarantine").replace(batch["quarantine"])
    dim = ManagedTable(spark, f"{root}/customer_dim")
    dim.replace(table(spark, data_dir, "customer_dim").select(*DIM_COLUMNS))
    present = batch["incoming"].select("customer_id").union(batch["quarantine"].select("customer_id"))
    new = history.scd2(dim.read(), batch["incoming"], "customer_id", TRACKED, PASSTHROUGH,
                       f"{day} 00:00:00", present=present)
    dim.replace(new.select(*DIM_COLUMNS))
    return dim.read()


SCD2_SOFT_CLOSE_SQL = """
WITH d AS (SELECT DISTINCT trim(customer_id) AS k, name, email, tier, region, phone, signup_date,
                  credit_limit, active, notes, extract_date FROM customer_extract
           WHERE extract_date = (SELECT max(extract_date) FROM customer_extract)),
i AS (SELECT *, CAST(extract_date AS TIMESTAMP) AS r FROM d QUALIFY count(*) OVER (PARTITION BY k) = 1),
h AS (SELECT * FROM customer_dim WHERE is_current
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, scd_id DESC) = 1),
kept AS (SELECT h.scd_id FROM h JOIN i ON h.customer_id = i.k
         WHERE (h.name, h.email, h.tier, h.region) IS NOT DISTINCT FROM (i.name, i.email, i.tier, i.region)
         UNION ALL SELECT h.scd_id FROM h WHERE customer_id IN (SELECT k FROM d)
                                            AND customer_id NOT IN (SELECT k FROM i)),
closed AS (SELECT scd_id FROM h WHERE scd_id NOT IN (SELECT scd_id FROM kept))
SELECT scd_id, customer_id, name, email, tier, region, notes, valid_from,
       CASE WHEN scd_id IN (SELECT scd_id FROM closed)
            THEN (SELECT CAST(max(extract_date) AS TIMESTAMP) FROM customer_extract) ELSE valid_to END AS valid_to,
       is_current AND scd_id NOT IN (SELECT scd_id FROM closed) AS is_current
FROM customer_dim
UNION ALL
SELECT sha256(k || chr(0) || strftime(r, '%Y-%m-%dT%H:%M:%S')), k, i.name, i.email, i.tier, i.region,
       i.notes, r, TIMESTAMP '9999-12-31 00:00:00', true
FROM i LEFT JOIN h ON h.customer_id = i.k WHERE h.scd_id IS NULL OR h.scd_id IN (SELECT scd_id FROM closed)"""


def scd2_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild history by applying every extract day in date order, one type-2 run per
    day at that day's midnight. The dimension is written after each day with the
    day recorded in its manifest, so a stopped replay resumes at the first day
    not yet applied and each day's plan starts from stored data."""
    extract = table(spark, data_dir, "customer_extract")
    dim = ManagedTable(spark, f"{work_dir(spark, 'customer_replay')}/customer_dim")
    replay_days(spark, extract, table(spark, data_dir, "customer_dim"), dim)
    return dim.read()


def replay_days(spark: SparkSession, extract: DataFrame, start_dim: DataFrame,
                dim: ManagedTable) -> list[str]:
    days = [r[0].isoformat() for r in
            extract.select("extract_date").distinct().orderBy("extract_date").collect()]
    if not dim.exists():
        dim.replace(start_dim.select(*DIM_COLUMNS), info={"applied": None})
    done = dim.manifest().get("applied")
    applied = []
    for day in days:
        if done is not None and day <= done:
            continue
        batch = extract_batch(extract, day)
        new = history.scd2(dim.read(), batch["incoming"], "customer_id", TRACKED, PASSTHROUGH,
                           f"{day} 00:00:00")
        dim.replace(new.select(*DIM_COLUMNS), info={"applied": day})
        applied.append(day)
    return applied


def surrogate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored row's surrogate key; flag mismatches and keys with
    several current rows."""
    dim = table(spark, data_dir, "customer_dim")
    currents = (dim.filter(F.col("is_current")).groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("_cur")))
    return (dim.join(currents, "customer_id", "left")
            .select("scd_id", "customer_id",
                    scd_surrogate_key("customer_id", "valid_from").alias("expected_scd_id"),
                    (scd_surrogate_key("customer_id", "valid_from") == F.col("scd_id")).alias("matches"),
                    (F.col("is_current") & (F.coalesce(F.col("_cur"), F.lit(0)) > 1)).alias("multi_current")))


SURROGATE_CHECK_SQL = """
WITH e AS (SELECT *, sha256(coalesce(customer_id, '') || chr(0) ||
                            coalesce(strftime(valid_from, '%Y-%m-%dT%H:%M:%S'), '')) AS x,
                  count(*) FILTER (WHERE is_current) OVER (PARTITION BY customer_id) AS cur
           FROM customer_dim)
SELECT scd_id, customer_id, x AS expected_scd_id, x = scd_id AS matches,
       is_current AND cur > 1 AS multi_current
FROM e"""


def current_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per customer_id (greatest valid_from when several)."""
    cur = table(spark, data_dir, "customer_dim").filter(F.col("is_current"))
    return ordering.dedupe(cur, ["customer_id"], [("valid_from", "desc")])


def upsert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newest extract into current customers: existing keys take only the
    new email and tier, new keys are inserted whole."""
    target = current_heads(spark, data_dir).select("customer_id", *TRACKED, *PASSTHROUGH)
    source = extract_batch(table(spark, data_dir, "customer_extract"))["incoming"]
    return history.upsert_columns(target, source, ["customer_id"], ["email", "tier"])


UPSERT_COLUMNS_SQL = """
WITH t AS (SELECT customer_id, name, email, tier, region, notes FROM customer_dim WHERE is_current
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1),
d AS (SELECT DISTINCT * FROM customer_extract
      WHERE extract_date = (SELECT max(extract_date) FROM customer_extract)),
s0 AS (SELECT trim(customer_id) AS customer_id, name, email, tier, region, notes,
              count(*) OVER (PARTITION BY trim(customer_id)) AS n FROM d),
s AS (SELECT * EXCLUDE (n) FROM s0 WHERE n = 1)
SELECT t.customer_id, t.name, s.email, s.tier, t.region, t.notes
FROM t JOIN s ON t.customer_id = s.customer_id
UNION ALL SELECT * FROM t WHERE customer_id NOT IN (SELECT customer_id FROM s)
UNION ALL SELECT * FROM s WHERE customer_id NOT IN (SELECT customer_id FROM t)"""


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer key: order statistics over live latest orders, current profile
    name and email, and a value tier."""
    o = (latest_orders(spark, data_dir).filter(~is_truthy("is_deleted"))
         .filter(F.col("customer_id").isNotNull()))
    stats = (o.groupBy(upper_key("customer_id").alias("customer_id"))
             .agg(F.count(F.lit(1)).alias("order_count"),
                  sum_money(line_amount("quantity", "price")).alias("revenue"),
                  F.max("created_at").alias("last_order_at")))
    prof = current_heads(spark, data_dir).select(F.col("customer_id").alias("_k"), "name", "email")
    tier = (F.when(F.col("revenue") >= 10000, "gold").when(F.col("revenue") >= 1000, "silver")
            .otherwise("bronze"))
    return (stats.join(prof, stats["customer_id"] == prof["_k"], "left")
            .select("customer_id", "name", "email", tier.alias("value_tier"), "order_count",
                    "revenue", "last_order_at"))


C360_COLUMNS = ["scd_id", "customer_id", "name", "email", "value_tier", "order_count", "revenue",
                "last_order_at", "valid_from", "valid_to", "is_current"]


def customer_360_scd2(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Load customer 360 rows as type-2 history (tracked: name, email, value_tier)."""
    enriched = customer_360(spark, data_dir)
    store = ManagedTable(spark, work_dir(spark, "customer_360_history"))
    load_customer_360(store, enriched, run_time)
    return store.read()


def load_customer_360(store: ManagedTable, enriched: DataFrame, run_time: str) -> None:
    """One load; customers whose tracked values stay the same get no new version."""
    empty = enriched.sparkSession.createDataFrame([], enriched.select(
        F.lit("").alias("scd_id"), *enriched.columns, F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(True).alias("is_current")).schema)
    stored = store.read() if store.exists() else empty.select(*C360_COLUMNS)
    tracked, passthrough = ["name", "email", "value_tier"], ["order_count", "revenue", "last_order_at"]
    new = history.scd2(stored, enriched, "customer_id", tracked, passthrough, run_time)
    store.replace(new.select(*C360_COLUMNS))


CUSTOMER_360_SQL = f"""
WITH {LATEST_ORDERS_SQL},
o AS (SELECT upper(trim(customer_id)) AS customer_id, count(*) AS order_count,
             CAST(sum({AMOUNT_SQL}) AS DECIMAL(18,2)) AS revenue, max(created_at) AS last_order_at
      FROM latest WHERE NOT {TRUTHY_SQL} AND customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT * FROM customer_dim WHERE is_current
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1)
SELECT sha256(o.customer_id || chr(0) || '{RUN_TIME.replace(' ', 'T')}') AS scd_id, o.customer_id,
       c.name, c.email,
       CASE WHEN revenue >= 10000 THEN 'gold' WHEN revenue >= 1000 THEN 'silver' ELSE 'bronze' END
         AS value_tier,
       order_count, revenue, last_order_at, TIMESTAMP '{RUN_TIME}' AS valid_from,
       TIMESTAMP '9999-12-31 00:00:00' AS valid_to, true AS is_current
FROM o LEFT JOIN c ON o.customer_id = c.customer_id"""


def data_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and order hubs, the customer-order link and a change-only customer
    satellite, all keyed by md5 of normalised business keys; returns the customer hub."""
    orders = table(spark, data_dir, "shop_orders")
    extract = table(spark, data_dir, "customer_extract")
    root = work_dir(spark, "customer_vault")
    sightings = (orders.select(upper_key("customer_id").alias("bk"), F.col("ingested_at").alias("ts"),
                               F.lit("shop_orders").alias("src"), F.lit(0).alias("rank"))
                 .unionByName(extract.select(
                     upper_key("customer_id").alias("bk"),
                     F.col("extract_date").cast("timestamp_ntz").alias("ts"),
                     F.lit("customer_extract").alias("src"), F.lit(1).alias("rank")))
                 .filter(F.col("bk").isNotNull()))
    hub = (sightings.groupBy("bk")
           .agg(F.min_by("src", F.struct("ts", "rank")).alias("record_source"),
                F.min("ts").alias("load_ts"))
           .select(F.md5("bk").alias("hub_customer_hk"), F.col("bk").alias("customer_bk"),
                   "load_ts", "record_source"))
    order_hub = (orders.groupBy(F.col("order_id").cast("string").alias("order_bk"))
                 .agg(F.min("ingested_at").alias("load_ts"))
                 .select(F.md5("order_bk").alias("hub_order_hk"), "order_bk", "load_ts",
                         F.lit("shop_orders").alias("record_source")))
    pairs = (orders.filter(F.col("customer_id").isNotNull())
             .groupBy(upper_key("customer_id").alias("cbk"), F.col("order_id").cast("string").alias("obk"))
             .agg(F.min("ingested_at").alias("load_ts")))
    link = pairs.select(md5_hex("cbk", "obk").alias("link_hk"), F.md5("cbk").alias("hub_customer_hk"),
                        F.md5("obk").alias("hub_order_hk"), "load_ts")
    per_day = (extract.filter(F.col("customer_id").isNotNull())
               .select(upper_key("customer_id").alias("bk"), "extract_date", "name", "email", "tier",
                       "region")
               .withColumn("hash_diff", md5_hex("name", "email", "tier", "region"))
               .groupBy("bk", "extract_date")
               .agg(F.min_by(F.struct("name", "email", "tier", "region", "hash_diff"), "hash_diff").alias("r")))
    w = Window.partitionBy("bk").orderBy("extract_date")
    sat = (per_day.withColumn("_prev", F.lag("r.hash_diff").over(w))
           .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("r.hash_diff")))
           .select(F.md5("bk").alias("hub_customer_hk"),
                   F.col("extract_date").cast("timestamp_ntz").alias("load_ts"), "r.*"))
    for name, df in (("order_hub", order_hub), ("customer_order_link", link),
                     ("customer_satellite", sat)):
        ManagedTable(spark, f"{root}/{name}").replace(df)
    hub_table = ManagedTable(spark, f"{root}/customer_hub")
    hub_table.replace(hub)
    return hub_table.read()


DATA_VAULT_SQL = """
WITH s AS (
  SELECT upper(trim(customer_id)) AS bk, ingested_at AS ts, 'shop_orders' AS src, 0 AS rnk
  FROM shop_orders
  UNION ALL
  SELECT upper(trim(customer_id)), CAST(extract_date AS TIMESTAMP), 'customer_extract', 1
  FROM customer_extract)
SELECT md5(bk) AS hub_customer_hk, bk AS customer_bk, min(ts) AS load_ts,
       arg_min(src, (ts, rnk)) AS record_source
FROM s WHERE bk IS NOT NULL GROUP BY bk"""


def cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extract values that would fail or lose information when cast."""
    return quality.cast_audit(table(spark, data_dir, "customer_extract"),
                              [("signup_date", "date"), ("credit_limit", "decimal(18,2)"),
                               ("active", "boolean")])


CAST_AUDIT_SQL = """
WITH v AS (SELECT trim(signup_date) AS sd, trim(credit_limit) AS cl, trim(active) AS ac
           FROM customer_extract),
c AS (
  SELECT 'signup_date' AS column_name, 'date' AS target_type, count(sd) AS non_null,
    count(*) FILTER (WHERE sd IS NOT NULL AND NOT coalesce(
      regexp_full_match(substr(sd, 1, 10), '\\d{4}-\\d{2}-\\d{2}')
      AND strftime(TRY_CAST(substr(sd, 1, 10) AS DATE), '%Y-%m-%d') = substr(sd, 1, 10)
      AND (length(sd) = 10 OR substr(sd, 11, 1) IN ('T', ' ')), false)) AS failed,
    0 AS lossy FROM v
  UNION ALL
  SELECT 'credit_limit', 'decimal(18,2)', count(cl),
    count(*) FILTER (WHERE cl IS NOT NULL AND NOT regexp_full_match(cl, '[+-]?(\\d+\\.?\\d*|\\.\\d+)')),
    count(*) FILTER (WHERE cl IS NOT NULL AND regexp_full_match(cl, '[+-]?(\\d+\\.?\\d*|\\.\\d+)')
                     AND length(regexp_extract(cl, '\\.(\\d*)$', 1)) > 2) FROM v
  UNION ALL
  SELECT 'active', 'boolean', count(ac),
    count(*) FILTER (WHERE ac IS NOT NULL AND lower(ac) NOT IN
      ('true', 'false', 't', 'f', 'yes', 'no', 'y', 'n', '1', '0')), 0 FROM v)
SELECT column_name, target_type, CAST(non_null AS BIGINT) AS non_null, CAST(failed AS BIGINT) AS failed,
       CAST(lossy AS BIGINT) AS lossy,
       CASE WHEN non_null > 0 THEN round(100.0 * failed / non_null, 2) END AS fail_pct
FROM c"""


def extract_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, nulls, exact distinct count, min, max and total rows of each extract column."""
    return column_metadata(table(spark, data_dir, "customer_extract"))


def _metadata_sql(columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, typ in columns:
        text = f"strftime({name}, '%Y-%m-%d')" if typ == "date" else name
        parts.append(
            f"SELECT '{name}' AS column_name, '{typ}' AS data_type, count(*) > count({name}) AS has_nulls, "
            f"count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count, "
            f"min({text}) AS min_value, max({text}) AS max_value, count(*) AS total_rows "
            f"FROM customer_extract")
    return "\nUNION ALL\n".join(parts)


EXTRACT_METADATA_SQL = _metadata_sql(
    [("customer_id", "string"), ("extract_date", "date"), ("name", "string"), ("email", "string"),
     ("phone", "string"), ("tier", "string"), ("region", "string"), ("signup_date", "string"),
     ("credit_limit", "string"), ("active", "string"), ("notes", "string")])


def extract_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that appeared or disappeared between consecutive extract days (set
    differences of trimmed keys), from anti joins on (day, key)."""
    keys = (table(spark, data_dir, "customer_extract")
            .select("extract_date", F.trim("customer_id").alias("customer_id")).distinct())
    days = keys.select("extract_date").distinct()
    prev = days.withColumn("prev_date", F.lag("extract_date").over(Window.orderBy("extract_date"))) \
        .filter(F.col("prev_date").isNotNull())
    cur_keys = keys.join(prev, "extract_date")
    prev_keys = keys.select(F.col("extract_date").alias("prev_date"), "customer_id")
    added = (cur_keys.join(prev_keys, ["prev_date", "customer_id"], "left_anti")
             .select("extract_date", "customer_id", F.lit("added").alias("change")))
    removed = (prev_keys.join(prev, "prev_date")
               .join(keys, ["extract_date", "customer_id"], "left_anti")
               .select("extract_date", "customer_id", F.lit("removed").alias("change")))
    return added.unionByName(removed)


EXTRACT_KEY_CHANGES_SQL = """
WITH k AS (SELECT DISTINCT extract_date, trim(customer_id) AS customer_id FROM customer_extract),
d AS (SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS prev_date
      FROM (SELECT DISTINCT extract_date FROM k))
SELECT d.extract_date, k.customer_id, 'added' AS change FROM d JOIN k ON k.extract_date = d.extract_date
WHERE d.prev_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM k p WHERE p.extract_date = d.prev_date AND p.customer_id = k.customer_id)
UNION ALL
SELECT d.extract_date, p.customer_id, 'removed' FROM d JOIN k p ON p.extract_date = d.prev_date
WHERE NOT EXISTS (SELECT 1 FROM k c WHERE c.extract_date = d.extract_date AND c.customer_id = p.customer_id)"""


def extract_type_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant type and date layout of each text column of the extract."""
    return quality.detect_types(table(spark, data_dir, "customer_extract"))


def tickets_known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support messages whose customer_id exists in the dimension (each message once)."""
    msgs = table(spark, data_dir, "ticket_messages")
    known = table(spark, data_dir, "customer_dim").select("customer_id")
    return (msgs.join(known, "customer_id", "left_semi")
            .select("message_id", "ticket_id", "customer_id", "created_at"))


TICKETS_KNOWN_SQL = """
SELECT message_id, ticket_id, customer_id, created_at FROM ticket_messages m
WHERE EXISTS (SELECT 1 FROM customer_dim d WHERE d.customer_id = m.customer_id)"""
