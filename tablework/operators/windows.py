"""Window functions over one partition/order spec, with frame text, plus the running
total and previous-row difference templates."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablework.operators.ordering import OrderSpec, order_column

RANKING = {"row_number", "rank", "dense_rank", "cume_dist", "percent_rank", "ntile"}


def parse_frame(text: str) -> tuple[str, int, int]:
    """``ROWS|RANGE BETWEEN <bound> AND <bound>`` -> (kind, start, end) in Spark's terms."""
    m = re.match(r"\s*(ROWS|RANGE)\s+BETWEEN\s+(.+?)\s+AND\s+(.+?)\s*$", text, re.I)
    if not m:
        raise ValueError(f"cannot read window frame {text!r}")

    def bound(b: str) -> int:
        w = " ".join(b.upper().split())
        if w == "UNBOUNDED PRECEDING":
            return Window.unboundedPreceding
        if w == "UNBOUNDED FOLLOWING":
            return Window.unboundedFollowing
        if w == "CURRENT ROW":
            return Window.currentRow
        n = re.fullmatch(r"(\d+) (PRECEDING|FOLLOWING)", w)
        if not n:
            raise ValueError(f"bad frame bound {b!r}")
        return -int(n.group(1)) if n.group(2) == "PRECEDING" else int(n.group(1))

    return m.group(1).upper(), bound(m.group(2)), bound(m.group(3))


def window_functions(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[OrderSpec],
                     functions: Sequence[Mapping[str, Any]], frame: str | None = None) -> DataFrame:
    """Add window columns computed over one spec.

    Each function is ``{"func", "column"?, "alias"?, "n"?, "offset"?, "expression"?}``:
    row_number rank dense_rank cume_dist percent_rank ntile(n, default 4) lag lead
    (offset, default 1) first_value last_value nth_value(n) sum avg min max count,
    or custom (SQL text). The frame applies to aggregate and value functions only;
    ranking functions need an order.
    """
    base: WindowSpec = Window.partitionBy(*partition_by)
    ordered = base.orderBy(*[order_column(o) for o in order_by]) if order_by else base
    framed = ordered
    if frame:
        kind, lo, hi = parse_frame(frame)
        framed = ordered.rowsBetween(lo, hi) if kind == "ROWS" else ordered.rangeBetween(lo, hi)
    cols: dict[str, Column] = {}
    for spec in functions:
        fn = spec["func"].lower()
        c = spec.get("column")
        alias = spec.get("alias") or (f"{fn}_{c}" if c else fn)
        if fn in RANKING and not order_by:
            raise ValueError(f"{fn} needs an order")
        if fn == "row_number":
            e = F.row_number().over(ordered)
        elif fn == "rank":
            e = F.rank().over(ordered)
        elif fn == "dense_rank":
            e = F.dense_rank().over(ordered)
        elif fn == "cume_dist":
            e = F.cume_dist().over(ordered)
        elif fn == "percent_rank":
            e = F.percent_rank().over(ordered)
        elif fn == "ntile":
            e = F.ntile(int(spec.get("n", 4))).over(ordered)
        elif fn == "lag":
            e = F.lag(c, int(spec.get("offset", 1))).over(ordered)
        elif fn == "lead":
            e = F.lead(c, int(spec.get("offset", 1))).over(ordered)
        elif fn == "first_value":
            e = F.first(c).over(framed)
        elif fn == "last_value":
            e = F.last(c).over(framed)
        elif fn == "nth_value":
            e = F.nth_value(c, int(spec.get("n", 1))).over(framed)
        elif fn in ("sum", "avg", "min", "max", "count"):
            e = getattr(F, fn)(c).over(framed)
        elif fn == "custom":
            e = F.expr(spec["expression"]).over(framed)
        else:
            raise ValueError(f"unknown window function {fn!r}")
        cols[alias] = e
    return df.withColumns(cols)


def running_total(df: DataFrame, value: str, partition_by: Sequence[str],
                  order_by: Sequence[OrderSpec], alias: str = "running_total") -> DataFrame:
    w = (Window.partitionBy(*partition_by).orderBy(*[order_column(o) for o in order_by])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(alias, F.sum(value).over(w))


def lag_diff(df: DataFrame, value: str, partition_by: Sequence[str],
             order_by: Sequence[OrderSpec], alias: str = "diff_prev") -> DataFrame:
    w = Window.partitionBy(*partition_by).orderBy(*[order_column(o) for o in order_by])
    return df.withColumn(alias, F.col(value) - F.lag(value).over(w))


def moving_totals(df: DataFrame, group: str, time: str, row_id: str, values: Mapping[str, Column],
                  span: str, chunk: str = "HOUR") -> DataFrame:
    """For each row, sums over the rows of its group from ``span`` before it up to its own time.

    Both ends count, and so do all rows of the same moment. A sum over a range is the running
    total at its end less the one just before its start. Running totals are computed per group
    and ``chunk`` of time and carried on through one row per chunk, so a hot group spreads
    over as many tasks as it has chunks, and no row is copied to the frames that hold it.

    Returns ``row_id``, ``group``, ``time`` and one column per entry of ``values``. ``row_id`` must be
    unique. Rows without group or time are left out; null values count as nothing.
    """
    from tablework.functions.columns import epoch_ntz

    def mark(at: Column, sign: int) -> Column:
        """Rows add to the total at their own time; the mark before the frame only reads it."""
        own = sign > 0
        return F.struct(at.alias("_t"), F.lit(own).alias("_adds"),
                        *[F.when(F.lit(own), v).alias(c) for c, v in values.items()])

    marks = df.where(F.col(group).isNotNull() & F.col(time).isNotNull()).select(
        F.col(row_id), F.col(group), F.inline(F.array(
            mark(F.col(time), 1), mark(F.col(time) - F.expr(f"INTERVAL {span}"), -1))))
    marks = marks.withColumn("_chunk", F.timestamp_diff(chunk, epoch_ntz(), F.col("_t")))
    # at equal times a frame begins before the rows are added
    so_far = Window.partitionBy(group, "_chunk").orderBy("_t", "_adds").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    zero = lambda c: F.coalesce(c, F.lit(0))
    carried = (marks.groupBy(group, "_chunk").agg(*[F.sum(c).alias(c) for c in values])
               .select(group, "_chunk", *[F.sum(c).over(before).alias(f"_{c}") for c in values]))
    running = (marks.withColumns({c: F.sum(c).over(so_far) for c in values})
               .join(carried, [group, "_chunk"]))
    total = {c: zero(F.col(c)) + zero(F.col(f"_{c}")) for c in values}
    return running.groupBy(row_id, group).agg(
        F.max(F.when(F.col("_adds"), F.col("_t"))).alias(time),
        *[F.sum(F.when(F.col("_adds"), t).otherwise(-t)).alias(c) for c, t in total.items()])
