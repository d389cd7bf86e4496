"""Table-maintenance jobs: keyed merges, deletes by tombstone, truncate-and-insert,
partition overwrites, backfills, incremental syncs, send-once sinks and file
format round trips. State lives in managed tables under the session's shared
checkpoint folder; each run of a job gets its own folder."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.functions.columns import is_truthy
from tablework.functions.hashing import row_fingerprint
from tablework.operators import incremental, ordering
from tablework.plans.common import LATEST_ORDERS_SQL, ORDER_COLUMNS, TRUTHY_SQL, table
from tablework.session import work_dir
from tablework.sources import files
from tablework.sources.tables import ManagedTable

CUT = "2026-04-01 00:00:00"


def _cut():
    return F.lit(CUT).cast("timestamp_ntz")


def split_at_cut(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(stored, incoming): latest version per order among rows ingested before / at or
    after the cut."""
    raw = table(spark, data_dir, "shop_orders")
    before = ordering.latest(raw.filter(F.col("ingested_at") < _cut()), ["order_id"], "updated_at")
    after = ordering.latest(raw.filter(F.col("ingested_at") >= _cut()), ["order_id"], "updated_at")
    return before, after


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming order versions into the stored table by order_id (null-safe).

    The merged table is staged as a new segment and swapped in by publishing
    a manifest, so the old version stays readable until the swap. Merging the
    same batch again leaves the table as it is.
    """
    stored, incoming = split_at_cut(spark, data_dir)
    t = ManagedTable(spark, work_dir(spark, "orders_current"))
    t.replace(stored)
    t.merge(incoming, ["order_id"])
    return t.read()


MERGE_BASE_SQL = f"""
pre AS (SELECT * FROM shop_orders WHERE ingested_at < TIMESTAMP '{CUT}'
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
inc AS (SELECT * FROM shop_orders WHERE ingested_at >= TIMESTAMP '{CUT}'
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)"""

MERGE_UPSERT_SQL = f"""
WITH {MERGE_BASE_SQL}
SELECT * FROM pre WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.order_id IS NOT DISTINCT FROM pre.order_id)
UNION ALL SELECT * FROM inc"""


def merge_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming versions; an incoming version with a truthy is_deleted removes its key."""
    stored, incoming = split_at_cut(spark, data_dir)
    t = ManagedTable(spark, work_dir(spark, "orders_current"))
    t.replace(stored)
    t.merge(incoming, ["order_id"], delete_when=is_truthy("is_deleted"))
    return t.read()


MERGE_WITH_DELETES_SQL = f"""
WITH {MERGE_BASE_SQL}
SELECT * FROM pre WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.order_id IS NOT DISTINCT FROM pre.order_id)
UNION ALL SELECT * FROM inc WHERE NOT {TRUTHY_SQL}"""


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate-and-insert the latest order versions into a table that already holds
    rows, cast to its stored schema; readers see the old or the new version only."""
    raw = table(spark, data_dir, "shop_orders")
    t = ManagedTable(spark, work_dir(spark, "orders_current"))
    t.replace(raw)
    t.replace(ordering.latest(raw, ["order_id"], "updated_at"), keep_schema=True)
    return t.read()


TABLE_REPLACE_SQL = f"WITH {LATEST_ORDERS_SQL} SELECT * FROM latest"


def partitioned_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a dt-partitioned folder of current orders; correct late data by
    overwriting only the day partitions that late rows touch.

    Dynamic partition overwrite replaces exactly the partitions present in the
    correction, so running the correction again is a no-op in effect.
    """
    raw = table(spark, data_dir, "shop_orders")
    path = work_dir(spark, "orders_by_dt")

    def with_dt(df: DataFrame) -> DataFrame:
        return df.withColumn("dt", F.to_date("created_at"))

    first = ordering.latest(raw.filter(F.col("ingested_at") < _cut()), ["order_id"], "updated_at")
    files.write_partitioned(with_dt(first), path, ["dt"], mode="overwrite")
    touched = (raw.filter(F.col("ingested_at") >= _cut())
               .select(F.to_date("created_at").alias("dt")).distinct())
    fix = with_dt(ordering.latest(raw, ["order_id"], "updated_at")).join(touched, "dt", "left_semi")
    files.write_partitioned(fix, path, ["dt"], mode="overwrite_partitions")
    return spark.read.parquet(path).select(*ORDER_COLUMNS, "dt")


PARTITIONED_OVERWRITE_SQL = f"""
WITH {MERGE_BASE_SQL},
alll AS (SELECT * FROM shop_orders
         QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
touched AS (SELECT DISTINCT CAST(created_at AS DATE) AS dt FROM shop_orders
            WHERE ingested_at >= TIMESTAMP '{CUT}')
SELECT *, CAST(created_at AS DATE) AS dt FROM pre
WHERE CAST(created_at AS DATE) NOT IN (SELECT dt FROM touched)
UNION ALL
SELECT *, CAST(created_at AS DATE) AS dt FROM alll
WHERE CAST(created_at AS DATE) IN (SELECT dt FROM touched)"""


def daily_feed_metrics(raw: DataFrame, windows: DataFrame) -> DataFrame:
    """Four day-window counts from one scan: each row contributes a created, a landed
    and an updated event, tagged with the day it falls in. Events are first reduced to
    distinct (day, order, version), then counted per day."""
    late = (F.col("ingested_at") - F.col("updated_at")) > F.expr("INTERVAL 1 DAY")
    no_order, no_version = F.lit(None).cast("long"), F.lit(None).cast("timestamp_ntz")

    def event(kind, ts, order, version, is_late):
        return F.struct(F.lit(kind).alias("kind"), F.to_date(ts).alias("day"), order.alias("order_id"),
                        version.alias("version"), is_late.alias("late"))

    events = raw.select(F.inline(F.array(
        event("created", "created_at", F.col("order_id"), no_version, F.lit(False)),
        event("landed", "ingested_at", no_order, no_version, F.coalesce(late, F.lit(False))),
        event("updated", "updated_at", F.col("order_id"), F.col("updated_at"), F.lit(False)))))
    days = windows.select(F.to_date("window_start").alias("day"))
    distinct = (events.join(days, "day", "left_semi").groupBy("kind", "day", "order_id", "version")
                .agg(F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late")))
    landed = F.col("kind") == "landed"
    per_day = distinct.groupBy("day").agg(
        F.count_if((F.col("kind") == "created") & F.col("order_id").isNotNull()).alias("orders_created"),
        F.sum(F.when(landed, F.col("rows"))).alias("rows_landed"),
        F.sum(F.when(landed, F.col("late"))).alias("late_rows"),
        F.count_if(F.col("kind") == "updated").alias("versions_changed"))
    out = windows.join(per_day, F.to_date(windows["window_start"]) == per_day["day"], "left")
    return out.select("window_start", "window_end",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("orders_created", "rows_landed", "late_rows", "versions_changed")])


def backfill_daily(spark: SparkSession, data_dir: str, start: str = "2026-01-01",
                   end: str = "2026-07-31", chunk_days: int = 366) -> DataFrame:
    """Recompute daily feed metrics for [start, end], a chunk of windows per job.

    Each chunk overwrites only its own day partitions and then records its
    windows as done, so a stopped backfill resumes at the first unfinished
    window and a rerun rewrites identical partitions.
    """
    root = work_dir(spark, "orders_backfill")
    out_path, done = f"{root}/metrics", ManagedTable(spark, f"{root}/_done")
    run_backfill(spark, table(spark, data_dir, "shop_orders"), out_path, done, start, end,
                 chunk_days)
    return (spark.read.parquet(out_path)
            .select("window_start", "window_end", "orders_created", "rows_landed", "late_rows",
                    "versions_changed"))


def run_backfill(spark: SparkSession, raw: DataFrame, out_path: str, done: ManagedTable,
                 start: str, end: str, chunk_days: int) -> int:
    all_windows = incremental.backfill_windows(dt.datetime.fromisoformat(start),
                                               dt.datetime.fromisoformat(end), "daily")
    finished = set()
    if done.exists():
        finished = {r["window_start"] for r in done.read().collect()}
    todo = [w for w in all_windows if w[0] not in finished]
    schema = "window_start timestamp_ntz, window_end timestamp_ntz"
    for part in incremental.chunks(todo, chunk_days):
        windows = spark.createDataFrame(list(part), schema)
        lo = F.lit(part[0][0].isoformat(sep=" ")).cast("timestamp_ntz")
        hi = F.lit(part[-1][1].isoformat(sep=" ")).cast("timestamp_ntz")
        in_chunk = None
        for c in ("created_at", "ingested_at", "updated_at"):
            x = (F.col(c) >= lo) & (F.col(c) < hi)
            in_chunk = x if in_chunk is None else in_chunk | x
        metrics = daily_feed_metrics(raw.filter(in_chunk), windows).withColumn("dt", F.to_date("window_start"))
        files.write_partitioned(metrics, out_path, ["dt"], mode="overwrite_partitions")
        done.append(windows.select("window_start"))
    return len(todo)


BACKFILL_DAILY_SQL = """
WITH w AS (SELECT CAST(d AS TIMESTAMP) AS window_start, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY AS window_end
           FROM generate_series(DATE '2026-01-01', DATE '2026-07-31', INTERVAL 1 DAY) t(d))
SELECT window_start, window_end,
  (SELECT count(DISTINCT order_id) FROM shop_orders WHERE created_at >= window_start AND created_at < window_end) AS orders_created,
  (SELECT count(*) FROM shop_orders WHERE ingested_at >= window_start AND ingested_at < window_end) AS rows_landed,
  (SELECT count(*) FROM shop_orders WHERE ingested_at >= window_start AND ingested_at < window_end
     AND ingested_at - updated_at > INTERVAL 1 DAY) AS late_rows,
  (SELECT count(DISTINCT (order_id, updated_at)) FROM shop_orders
     WHERE updated_at >= window_start AND updated_at < window_end) AS versions_changed
FROM w"""


SYNC_WORKFLOW, SYNC_STEP = "wf-000000", "stp-src_orders"


def incremental_sync(spark: SparkSession, data_dir: str, lookback_seconds: float = 0) -> DataFrame:
    """Copy orders changed after the saved cursor into a table by upsert on order_id,
    then advance the cursor."""
    root = work_dir(spark, "orders_sync")
    cursors = incremental.CursorStore(spark, f"{root}/_cursors")
    cursors.seed(table(spark, data_dir, "sync_cursors"))
    target = ManagedTable(spark, f"{root}/orders")
    sync_once(spark, table(spark, data_dir, "shop_orders"), target, cursors, lookback_seconds)
    return target.read()


def sync_once(spark: SparkSession, source: DataFrame, target: ManagedTable,
              cursors: incremental.CursorStore, lookback_seconds: float = 0) -> int:
    """One incremental run: read past the cursor, upsert, then save the new cursor.

    The rows read are counted and their greatest updated_at taken by an
    observation on the same pass that writes the target (no second scan).
    The cursor is saved only after the target version is published.
    """
    state = cursors.get(SYNC_WORKFLOW, SYNC_STEP)
    column = state["cursor_column"] if state else "updated_at"
    last = incremental.parse_cursor(state["last_value"] if state else None)
    since = incremental.lookback(last, lookback_seconds)
    obs = Observation("sync")
    read = incremental.after_cursor(source, column, since).observe(
        obs, F.count(F.lit(1)).alias("rows"), F.max(column).alias("high"))
    incoming = ordering.latest(read, ["order_id"], "updated_at")
    target.merge(incoming, ["order_id"])
    got = obs.get
    if got["rows"]:
        cursors.save(SYNC_WORKFLOW, SYNC_STEP, column, got["high"], got["rows"],
                     dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return int(got["rows"] or 0)


INCREMENTAL_SYNC_SQL = f"""
SELECT * FROM shop_orders
WHERE updated_at > (SELECT CAST(last_value AS TIMESTAMP) FROM sync_cursors
                    WHERE workflow_id = '{SYNC_WORKFLOW}' AND step_id = '{SYNC_STEP}')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1"""

UNSENT_PIPELINE, UNSENT_SINK = "wf-000000", "stp-sink-webhook"
UNSENT_NOW, UNSENT_TTL_DAYS = "2026-07-01 00:00:00", 30


def unsent_rows(orders: DataFrame, sent: DataFrame, pipeline: str, sink: str, now: str,
                key_template: str = "{order_id}:{status}") -> DataFrame:
    """Rows whose hashed key is not live in the sent-key index (one row per key: the
    greatest updated_at), with the key hash. Expired keys count as unsent."""
    from tablework.functions.hashing import template_key

    keyed = orders.withColumn("key_hash", template_key(key_template, orders.columns))
    n = F.lit(now).cast("timestamp_ntz")
    live = sent.filter((F.col("pipeline_id") == pipeline) & (F.col("sink_id") == sink)
                       & (F.col("expires_at").isNull() | (F.col("expires_at") > n))) \
        .select("key_hash")
    fresh = keyed.join(live, "key_hash", "left_anti")
    return ordering.latest(fresh, ["key_hash"], "updated_at").select(*orders.columns, "key_hash")


def order_notifications_unsent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select order rows not yet sent by the webhook sink, then record their keys with
    created_at = now and expires_at = now + ttl (after the send, at-least-once)."""
    sent_store = ManagedTable(spark, work_dir(spark, "sent_keys"))
    sent_store.replace(table(spark, data_dir, "sent_keys"))
    out = unsent_rows(table(spark, data_dir, "shop_orders"), sent_store.read(), UNSENT_PIPELINE,
                      UNSENT_SINK, UNSENT_NOW)
    batch = ManagedTable(spark, work_dir(spark, "order_notifications"))
    batch.replace(out)
    sent = batch.read()
    n = F.lit(UNSENT_NOW).cast("timestamp_ntz")
    sent_store.append(sent.select(
        F.lit(UNSENT_PIPELINE).alias("pipeline_id"), F.lit(UNSENT_SINK).alias("sink_id"),
        "key_hash", n.alias("created_at"),
        (n + F.expr(f"INTERVAL {UNSENT_TTL_DAYS} DAYS")).alias("expires_at")))
    return sent


UNSENT_SQL = f"""
WITH k AS (SELECT *, sha256(CAST(order_id AS VARCHAR) || ':' || coalesce(status, '')) AS key_hash
           FROM shop_orders),
live AS (SELECT key_hash FROM sent_keys WHERE pipeline_id = '{UNSENT_PIPELINE}'
         AND sink_id = '{UNSENT_SINK}'
         AND (expires_at IS NULL OR expires_at > TIMESTAMP '{UNSENT_NOW}'))
SELECT * FROM k WHERE key_hash NOT IN (SELECT key_hash FROM live)
QUALIFY row_number() OVER (PARTITION BY key_hash ORDER BY updated_at DESC) = 1"""


ROUND_TRIP_FORMATS = ("csv", "json", "parquet", "orc", "xml")


def compare_rows(left: DataFrame, *rights: DataFrame) -> DataFrame:
    """One row for each of ``rights``, in their order: the number of rows on each side (``left``,
    ``right``) and ``mismatched``, the size of the multiset difference in both directions.
    Columns are compared by position. Every side is read once, ``left`` too."""
    sides = [df.select(row_fingerprint(df.columns).alias("row"), F.lit(i).alias("side")).select("row.*", "side")
             for i, df in enumerate((left, *rights))]
    counts = reduce(DataFrame.union, sides).groupBy("a", "b").agg(
        *[F.count_if(F.col("side") == i).alias(f"n{i}") for i in range(len(sides))])

    def total(count):
        return F.coalesce(F.sum(count), F.lit(0))

    return counts.agg(F.array(*[
        F.struct(total(F.col("n0")).alias("left"), total(F.col(f"n{i}")).alias("right"),
                 total(F.abs(F.col("n0") - F.col(f"n{i}"))).alias("mismatched"))
        for i in range(1, len(sides))]).alias("found")).select(F.inline("found"))


def file_format_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed in each file format, read it back with the declared schema and
    count rows that do not survive (multiset difference in both directions).
    Text formats are written with gzip, which makes them about a tenth as large."""
    raw = table(spark, data_dir, "shop_orders")
    schema = raw.schema
    root = work_dir(spark, "orders_formats")
    exact, blanks_lost = {}, {}
    for fmt in ROUND_TRIP_FORMATS:
        path = f"{root}/{fmt}"
        text = fmt in ("csv", "json", "xml")
        files.write_file(raw, path, fmt, row_tag="order", compression="gzip" if text else None)
        back = files.read_file(spark, path, fmt, schema=schema, row_tag="order")
        if fmt in ("csv", "xml"):
            blanks_lost[fmt] = files.blank_as_null(back)
        else:
            exact[fmt] = back
    found = {}
    for original, backs in ((raw, exact), (files.blank_as_null(raw), blanks_lost)):
        found.update(zip(backs, compare_rows(original, *backs.values()).collect(), strict=True))
    rows = [(fmt, *found[fmt]) for fmt in ROUND_TRIP_FORMATS]
    return spark.createDataFrame(
        rows, T.StructType([T.StructField("format", T.StringType()),
                            T.StructField("rows_written", T.LongType()),
                            T.StructField("rows_read", T.LongType()),
                            T.StructField("mismatched", T.LongType())]))
