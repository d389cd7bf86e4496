"""Backfills of run-log statistics over windows of any length, resumable after a stop."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.incremental import Span, assign_window, backfill_windows, chunks
from tablework.plans.common import table
from tablework.session import work_dir
from tablework.sources import files
from tablework.sources.tables import ManagedTable

SIZES = {"hourly": "hourly", "weekly": "weekly", "monthly": "monthly",
         "custom": dt.timedelta(hours=36)}
STATE = "window_size string, part int, windows int, status string, error string"


def usage_by_window(events: DataFrame, windows: list[Span]) -> DataFrame:
    """Events, runs and rows moved per window; windows without events have zeros."""
    span = (F.col("started_at") >= F.lit(windows[0][0])) & (F.col("started_at") < F.lit(windows[-1][1]))
    held = assign_window(events.where(span).select("event_id", "run_id", "started_at", "rows_read",
                                                   "rows_written"), "started_at", windows)
    # runs are counted as groups, so that no set of them meets in one task
    sums = [F.sum(c).alias(c) for c in ("rows_read", "rows_written")]
    found = (held.dropDuplicates(["event_id"]).groupBy("window_start", "run_id")
             .agg(F.count("*").alias("events"), *sums)
             .groupBy("window_start").agg(F.sum("events").alias("events"),
                                          F.count("*").alias("runs"), *sums))
    every = events.sparkSession.createDataFrame(
        windows, "window_start timestamp_ntz, window_end timestamp_ntz")
    return every.join(found, "window_start", "left").select(
        "window_start", "window_end", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                        for c in ("events", "runs", "rows_read", "rows_written")])


def run_usage_backfill(events: DataFrame, start: dt.date, end: dt.date,
                       sizes: Mapping[str, str | dt.timedelta], out_path: str,
                       state: ManagedTable, windows_per_job: int = 5000) -> int:
    """Compute every window that has not succeeded yet; return how many were computed.

    Windows are worked on in fixed parts, in order. A part replaces its own stored results
    only, and is marked ``done`` or ``failed`` afterwards. So a new run begins at the first part
    that did not succeed, and repeating a part changes nothing.
    """
    parts = {(size, n): part for size, length in sizes.items() for n, part in enumerate(
        chunks(backfill_windows(start, end, length), windows_per_job))}
    done = {(r.window_size, r.part) for r in state.read().where("status = 'done'").collect()} \
        if state.exists() else set()
    spark, computed = events.sparkSession, 0

    def mark(status: str, error: str | None, *keys: tuple[str, int]) -> None:
        rows = [(size, n, len(parts[size, n]), status, error) for size, n in keys]
        state.merge(spark.createDataFrame(rows, STATE), ["window_size", "part"])

    todo = [key for key in parts if key not in done]
    if todo:
        mark("pending", None, *todo)
    for size, n in todo:
        try:
            result = usage_by_window(events, parts[size, n])
            files.write_partitioned(result.withColumns({"window_size": F.lit(size), "part": F.lit(n)}),
                                    out_path, ["window_size", "part"], mode="overwrite_partitions")
        except Exception as error:
            mark("failed", str(error)[:500], (size, n))
            raise
        mark("done", None, (size, n))
        computed += len(parts[size, n])
    return computed


def usage_windows(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2026, 1, 15),
                  end: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Movement statistics of the run log per hour, week, month and 36 hours."""
    root = work_dir(spark, "usage-backfill")
    run_usage_backfill(table(spark, data_dir, "run_events"), start, end, SIZES,
                       f"{root}/usage", ManagedTable(spark, f"{root}/state"))
    return spark.read.parquet(f"{root}/usage").select(
        "window_size", "window_start", "window_end", "events", "runs", "rows_read", "rows_written")


USAGE_WINDOWS_SQL = """
WITH steps(window_size, first, step) AS (VALUES
  ('hourly', TIMESTAMP '2026-01-15', INTERVAL 1 HOUR), ('weekly', TIMESTAMP '2026-01-15', INTERVAL 7 DAY),
  ('monthly', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH), ('custom', TIMESTAMP '2026-01-15', INTERVAL 36 HOUR)),
w AS (SELECT window_size, s AS window_start, s + step AS window_end
      FROM (SELECT *, unnest(generate_series(first, TIMESTAMP '2026-06-30 23:59:59', step)) AS s FROM steps)),
e AS (SELECT DISTINCT ON (event_id) * FROM run_events)
SELECT window_size, window_start, window_end, count(event_id) AS events, count(DISTINCT run_id) AS runs,
       CAST(coalesce(sum(rows_read), 0) AS BIGINT) AS rows_read,
       CAST(coalesce(sum(rows_written), 0) AS BIGINT) AS rows_written
FROM w LEFT JOIN e ON started_at >= window_start AND started_at < window_end
GROUP BY ALL"""
