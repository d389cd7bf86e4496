"""Incremental reads with saved cursors, cursor lookback, and backfill windows."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.sources.tables import ManagedTable

_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:?\d{2})?$")


def parse_cursor(value: Any) -> Any:
    """Saved cursor text -> datetime (ISO text, zone dropped after conversion to UTC),
    number, or None for a missing or unreadable value."""
    if value is None:
        return None
    if isinstance(value, (int, float, dt.datetime)):
        return value
    text = str(value).strip()
    if _ISO.match(text):
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        if t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return t
    try:
        return int(text)
    except ValueError:
        pass
    try:
        return float(text)
    except ValueError:
        return None


def lookback(cursor: Any, seconds: float) -> Any:
    """Move a cursor back: numbers by ``seconds`` (floored at 0), times by that many
    seconds; anything else is returned unchanged."""
    if cursor is None or not seconds:
        return cursor
    if isinstance(cursor, dt.datetime):
        return cursor - dt.timedelta(seconds=seconds)
    if isinstance(cursor, (int, float)):
        return max(type(cursor)(0), cursor - type(cursor)(seconds))
    return cursor


def after_cursor(df: DataFrame, column: str, cursor: Any) -> DataFrame:
    """Rows strictly after the cursor (all rows when there is none). The predicate is
    a plain comparison, so it is pushed down to the scan."""
    if cursor is None:
        return df
    lit = F.lit(cursor)
    if isinstance(cursor, dt.datetime):
        lit = F.lit(cursor.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return df.filter(F.col(column) > lit)


class CursorStore:
    """Saved cursors, one row per (workflow_id, step_id), in a managed table.

    A new cursor is published only after the caller's write has committed,
    so a failed run leaves the previous cursor in place and simply re-reads.
    """

    SCHEMA = ("workflow_id string, step_id string, cursor_column string, last_value string, "
              "rows_synced long, updated_at timestamp_ntz")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = ManagedTable(spark, path)

    def seed(self, rows: DataFrame) -> None:
        self.table.replace(rows.select(*[c.split()[0] for c in self.SCHEMA.split(", ")]))

    def get(self, workflow_id: str, step_id: str) -> dict | None:
        if not self.table.exists():
            return None
        row = (self.table.read().filter((F.col("workflow_id") == workflow_id)
                                        & (F.col("step_id") == step_id)).first())
        return row.asDict() if row else None

    def save(self, workflow_id: str, step_id: str, column: str, value: Any, rows: int,
             now: dt.datetime) -> None:
        text = value.isoformat() if isinstance(value, dt.datetime) else str(value)
        new = self.spark.createDataFrame(
            [(workflow_id, step_id, column, text, int(rows), now)], self.SCHEMA)
        if self.table.exists():
            keep = self.table.read().filter(~((F.col("workflow_id") == workflow_id)
                                              & (F.col("step_id") == step_id)))
            new = keep.unionByName(new)
        self.table.replace(new)


Span = tuple[dt.datetime, dt.datetime]


def backfill_windows(start: dt.date, end: dt.date, size: str | dt.timedelta = "daily") -> list[Span]:
    """Windows [begin, end) without gaps that cover all days from ``start`` to ``end``.

    ``size`` is hourly, daily, weekly, monthly (calendar months) or any length. The first window
    begins at midnight of ``start``, for months on the first of its month; the last is the
    first to reach the end of ``end`` and is never cut short.
    """
    if end < start:
        raise ValueError(f"backfill ends ({end}) before it starts ({start})")
    lengths = {"hourly": dt.timedelta(hours=1), "daily": dt.timedelta(days=1),
               "weekly": dt.timedelta(days=7), "monthly": None}
    length = size if isinstance(size, dt.timedelta) else lengths[size]
    at = dt.datetime(start.year, start.month, start.day if length else 1)
    stop = dt.datetime(end.year, end.month, end.day) + dt.timedelta(days=1)
    out = []
    while at < stop:
        after = at + length if length else (at + dt.timedelta(days=31)).replace(day=1)
        out.append((at, after))
        at = after
    return out


def assign_window(df: DataFrame, ts: str, windows: Sequence[Span]) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the window that holds ``ts``.

    Windows must not overlap. Rows outside all of them are left out. Time is cut into slots as long
    as the shortest window; a row meets only the few windows of its slot, in a join with a
    table that is no larger than the list of windows.
    """
    from tablework.functions.columns import epoch_ntz

    epoch = dt.datetime(1970, 1, 1)
    slot = max(1, int(min((end - begin for begin, end in windows), default=dt.timedelta(1))
                      .total_seconds()))
    seconds = lambda t: (t - epoch).total_seconds()
    slots = [(n, begin, end) for begin, end in windows
             for n in range(int(seconds(begin) // slot), int(-(-seconds(end) // slot)))]
    table = df.sparkSession.createDataFrame(
        slots, "_slot long, window_start timestamp_ntz, window_end timestamp_ntz")
    own = F.floor(F.timestamp_diff("SECOND", epoch_ntz(), F.col(ts)) / slot)
    return (df.withColumn("_own", own).join(F.broadcast(table), (F.col("_own") == F.col("_slot"))
                                            & (F.col(ts) >= F.col("window_start"))
                                            & (F.col(ts) < F.col("window_end")))
            .drop("_own", "_slot"))


def chunks(items: Sequence[Any], size: int) -> list[Sequence[Any]]:
    return [items[i:i + size] for i in range(0, len(items), size)]
