"""Joins with collision-safe projections, lookups, range (interval) and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOW = {"inner": "inner", "left": "left", "right": "right", "full": "full_outer",
       "full_outer": "full_outer", "outer": "full_outer", "semi": "left_semi",
       "anti": "left_anti", "left_semi": "left_semi", "left_anti": "left_anti"}


def _suffixed(name: str, taken: set[str], suffix: str) -> str:
    cand, i = f"{name}{suffix}", 2
    while cand.lower() in taken:
        cand, i = f"{name}{suffix}{i}", i + 1
    return cand


def join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
         suffix: str = "_right") -> DataFrame:
    """Equi-join on same-named keys with one merged key column per key.

    The key is the left value, else the right one (so outer joins keep a
    key on both sides). Right columns that clash with a left column get
    ``suffix`` (then ``suffix2``...). Null keys never match. Semi and anti
    joins return left rows only. The physical strategy (broadcast when a side
    is measured small, else sort-merge) is the planner's choice.
    """
    how = HOW[how.lower()]
    if how in ("left_semi", "left_anti"):
        cond = _key_cond(left, right, keys)
        return left.join(right.select(*keys), cond, how)
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}") == F.col(f"_r.{k}")
        cond = c if cond is None else cond & c
    if how == "full_outer":
        # Spark splits a hot key of the left side in a left join, but not in a full one;
        # so the right rows without a partner are added on their own
        seen = left.select(*keys).distinct().alias("_l")
        alone = l.where(F.lit(False)).join(r.join(seen, cond, "left_anti"), F.lit(True), "right")
        parts = [l.join(r, cond, "left"), alone]
    else:
        parts = [l.join(r, cond, how)]
    out: list[Column] = []
    taken = {c.lower() for c in left.columns}
    for c in left.columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"_l.{c}"), F.col(f"_r.{c}")).alias(c))
        else:
            out.append(F.col(f"_l.{c}").alias(c))
    for c in right.columns:
        if c in keys:
            continue
        name = c if c.lower() not in taken else _suffixed(c, taken, suffix)
        taken.add(name.lower())
        out.append(F.col(f"_r.{c}").alias(name))
    joined = [p.select(*out) for p in parts]
    return joined[0].union(joined[1]) if len(joined) > 1 else joined[0]


def _key_cond(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def join_on(left: DataFrame, right: DataFrame, on: str | Column, how: str = "inner",
            suffix: str = "_right") -> DataFrame:
    """Join on a free condition (SQL text over aliases ``l`` and ``r``, or a Column)."""
    how = HOW[how.lower()]
    l, r = left.alias("l"), right.alias("r")
    cond = F.expr(on) if isinstance(on, str) else on
    j = l.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return j
    taken = {c.lower() for c in left.columns}
    out = [F.col(f"l.{c}").alias(c) for c in left.columns]
    for c in right.columns:
        name = c if c.lower() not in taken else _suffixed(c, taken, suffix)
        taken.add(name.lower())
        out.append(F.col(f"r.{c}").alias(name))
    return j.select(*out)


def lookup(main: DataFrame, ref: DataFrame, main_key: str, ref_key: str,
           return_columns: Sequence[str] | None = None, no_match: str = "keep",
           multiple_match: str = "all", order_by: Sequence[str] | None = None,
           suffix: str = "_lookup") -> DataFrame:
    """Enrich ``main`` with columns of ``ref`` matched on one key.

    ``no_match`` keep (left join) or drop (inner). ``multiple_match`` first
    keeps one reference row per key by ``order_by`` (required, so the choice is
    defined). The reference key itself is not returned. A small reference side
    is broadcast by the planner's size check; a large one is shuffled.
    """
    cols = list(return_columns) if return_columns else [c for c in ref.columns if c != ref_key]
    if multiple_match == "first":
        if not order_by:
            raise ValueError("multiple_match='first' needs order_by")
        w = Window.partitionBy(ref_key).orderBy(*[F.col(o).asc_nulls_last() for o in order_by])
        ref = ref.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    taken = {c.lower() for c in main.columns}
    sel = [F.col(ref_key).alias("_lookup_key")]
    for c in cols:
        name = c if c.lower() not in taken else _suffixed(c, taken, suffix)
        taken.add(name.lower())
        sel.append(F.col(c).alias(name))
    r = ref.select(*sel)
    how = "left" if no_match == "keep" else "inner"
    return main.join(r, main[main_key] == r["_lookup_key"], how).drop("_lookup_key")


def _epoch_seconds(c: Column) -> Column:
    """Seconds since epoch for a timestamp, date or number, independent of the zone."""
    from tablework.functions.columns import epoch_ntz

    return F.timestamp_diff("SECOND", epoch_ntz(), c.cast("timestamp_ntz"))


def range_join(points: DataFrame, ranges: DataFrame, point_col: str, start_col: str,
               end_col: str, bin_seconds: int = 3600, how: str = "inner",
               extra: Column | None = None) -> DataFrame:
    """Pair each point with every range ``[start, end]`` (inclusive) containing it.

    Instead of a nested-loop join, each range is expanded into the fixed-width
    time bins it overlaps and joined to points on (bin) with the exact
    interval test as a residual filter. Work grows with points + ranges x bins
    per range, so ``bin_seconds`` should be near a typical range length.
    Columns of ``ranges`` must not clash with those of ``points``.
    """
    r = ranges.withColumn("_bins", F.sequence(
        F.floor(_epoch_seconds(F.col(start_col)) / bin_seconds),
        F.floor(_epoch_seconds(F.col(end_col)) / bin_seconds)))
    r = r.withColumn("_bin", F.explode("_bins")).drop("_bins")
    p = points.withColumn("_bin", F.floor(_epoch_seconds(F.col(point_col)) / bin_seconds))
    cond = ((p["_bin"] == r["_bin"]) & (r[start_col] <= p[point_col])
            & (p[point_col] <= r[end_col]))
    if extra is not None:
        cond = cond & extra
    return p.join(r, cond, HOW[how]).drop(p["_bin"]).drop(r["_bin"])


def asof_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              left_ts: str, right_ts: str, right_cols: Sequence[str],
              right_tiebreak: str | None = None, chunk: str = "DAY") -> DataFrame:
    """For each left row, the right row of the same key with the greatest
    ``right_ts <= left_ts`` (ties to the greatest ``right_tiebreak``).

    Skew-safe plan: rows are grouped by (key, time chunk) instead of by key
    alone, so one hot key is spread over many tasks. Inside a chunk a window
    carries the last right row forward; across chunks, a compact table of the
    last right row per (key, chunk) supplies what came before the chunk. Left
    rows without a match get nulls. Each output row is one left row.
    """
    order_tb = right_tiebreak or right_ts
    payload = F.struct(*[F.col(c).alias(c) for c in right_cols])
    lrow = F.struct(*[F.col(c).alias(c) for c in left.columns])
    p_type = right.select(payload.alias("p")).schema["p"].dataType
    l_type = left.select(lrow.alias("l")).schema["l"].dataType
    l_side = left.select(
        F.col(left_key).alias("_k"), F.col(left_ts).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_tb"), lrow.alias("_lrow"),
        F.lit(None).cast(p_type).alias("_p"))
    r_side = right.select(
        F.col(right_key).alias("_k"), F.col(right_ts).alias("_t"), F.lit(0).alias("_kind"),
        F.col(order_tb).cast("long").alias("_tb"), F.lit(None).cast(l_type).alias("_lrow"),
        payload.alias("_p")).filter(F.col("_k").isNotNull())
    from tablework.functions.columns import epoch_ntz

    # chunk id = whole ``chunk`` units since the epoch (independent of the session zone)
    u = l_side.unionByName(r_side).withColumn(
        "_chunk", F.timestamp_diff(chunk, epoch_ntz(), F.col("_t").cast("timestamp_ntz")))
    w_local = (Window.partitionBy("_k", "_chunk")
               .orderBy("_t", "_kind", "_tb")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (u.withColumn("_m", F.last("_p", ignorenulls=True).over(w_local))
             .filter(F.col("_kind") == 1))
    last_in_chunk = (u.filter(F.col("_kind") == 0).groupBy("_k", "_chunk")
                     .agg(F.max_by("_p", F.struct("_t", "_tb")).alias("_last")))
    chunks = u.filter(F.col("_kind") == 1).select("_k", "_chunk").distinct()
    w_carry = (Window.partitionBy("_k").orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (chunks.join(last_in_chunk, ["_k", "_chunk"], "full_outer")
             .withColumn("_carry", F.last("_last", ignorenulls=True).over(w_carry))
             .select("_k", "_chunk", "_carry"))
    matched = local.join(carry, ["_k", "_chunk"], "left").withColumn(
        "_match", F.coalesce("_m", "_carry"))
    return matched.select(*[F.col(f"_lrow.{c}").alias(c) for c in left.columns],
                          *[F.col(f"_match.{c}").alias(c) for c in right_cols])


def active_counts(points: DataFrame, point_col: str, ranges: DataFrame, start_col: str,
                  end_col: str, group_cols: Sequence[str] = (), out_col: str = "active",
                  chunk: str = "HOUR") -> DataFrame:
    """For each point, the number of ranges ``[start, end]`` (both ends inclusive) that
    contain it, optionally only ranges with the point's ``group_cols`` values.

    A sweep instead of a join: range starts add one, range ends subtract one,
    and a point reads the running sum at its time (starts sort before points,
    points before ends at equal times). Running sums are computed per
    (group, time chunk) and carried across chunks through one row per
    (group, chunk), so no point-range pairs are produced and a busy group or
    hour is split by chunk. Every point row is returned once with the count. Ranges that
    end before they start contain nothing.
    """
    from tablework.functions.columns import epoch_ntz

    g = list(group_cols)
    ranges = ranges.where(F.col(start_col) <= F.col(end_col))
    row = F.struct(*[F.col(c).alias(c) for c in points.columns])
    row_type = points.select(row.alias("r")).schema["r"].dataType
    ev_pts = points.select(*g, F.col(point_col).alias("_t"), F.lit(1).alias("_kind"),
                           F.lit(0).alias("_d"), row.alias("_row"))
    starts = ranges.select(*g, F.col(start_col).alias("_t"), F.lit(0).alias("_kind"),
                           F.lit(1).alias("_d"), F.lit(None).cast(row_type).alias("_row"))
    ends = ranges.select(*g, F.col(end_col).alias("_t"), F.lit(2).alias("_kind"),
                         F.lit(-1).alias("_d"), F.lit(None).cast(row_type).alias("_row"))
    ev = (ev_pts.unionByName(starts).unionByName(ends)
          .withColumn("_chunk", F.timestamp_diff(chunk, epoch_ntz(), F.col("_t").cast("timestamp_ntz"))))
    local_w = (Window.partitionBy(*g, "_chunk").orderBy("_t", "_kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ev.withColumn("_run", F.sum("_d").over(local_w)).filter(F.col("_kind") == 1)
    totals = ev.groupBy(*g, "_chunk").agg(F.sum("_d").alias("_tot"))
    carry_w = Window.partitionBy(*g).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*g, "_chunk", F.coalesce(F.sum("_tot").over(carry_w), F.lit(0)).alias("_carry"))
    return (local.join(carry, [*g, "_chunk"])
            .select(*[F.col(f"_row.{c}").alias(c) for c in points.columns],
                    (F.col("_carry") + F.col("_run")).cast("long").alias(out_col)))
