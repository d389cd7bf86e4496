"""Keyed merges, column upserts and type-2 slowly changing dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.functions.columns import end_of_time
from tablework.functions.hashing import scd_surrogate_key


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_by_key(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                 delete_when: Column | None = None) -> DataFrame:
    """Stored rows whose key is absent from ``incoming`` plus the incoming rows.

    Keys match null-safely (null equals null). Incoming rows for which
    ``delete_when`` is true are tombstones: their keys disappear from the
    result. Incoming keys are expected to be unique (run a latest-version
    step first); the anti join itself never multiplies rows.
    """
    inc_keys = incoming.select(*keys)
    kept = target.join(inc_keys, null_safe_on(target, inc_keys, keys), "left_anti")
    live = incoming if delete_when is None else incoming.filter(~F.coalesce(delete_when, F.lit(False)))
    return kept.unionByName(live.select(*[c for c in live.columns]), allowMissingColumns=True)


def upsert_columns(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   update_cols: Sequence[str]) -> DataFrame:
    """Insert new keys; for existing keys overwrite only ``update_cols``.

    One full outer join on the key decides per row: matched rows take the
    listed columns from the source (nulls included) and keep every other
    stored value; unmatched rows of either side pass through whole.
    """
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in source.columns:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return j.select(*out)


def current_heads(dim: DataFrame, key: str, current_col: str = "is_current",
                  from_col: str = "valid_from") -> DataFrame:
    """Flag ``_head``: the current row with the greatest valid_from per key.

    Other current rows (a known defect of stored dimensions) are left as they
    are and never chosen as the version to close.
    """
    w = Window.partitionBy(key).orderBy(F.col(current_col).desc(), F.col(from_col).desc())
    return dim.withColumn(
        "_head", F.col(current_col) & (F.row_number().over(w) == 1))


def scd2(dim: DataFrame, incoming: DataFrame, key: str, tracked: Sequence[str],
         passthrough: Sequence[str], run_time: str, sk_col: str = "scd_id",
         from_col: str = "valid_from", to_col: str = "valid_to",
         current_col: str = "is_current", present: DataFrame | None = None) -> DataFrame:
    """Apply one batch of incoming rows to a type-2 dimension; return the new dimension.

    ``incoming`` must hold one row per key (quarantine conflicting keys
    first). Per key, against its head (current row with greatest valid_from):
    no head -> a new current row; tracked values equal (null equals null) ->
    unchanged, stored passthrough values kept; tracked values differ -> head
    closed at ``run_time`` plus a new current row. Keys missing from incoming
    and all non-head rows are unchanged, unless ``present`` gives all keys of a full
    snapshot (applied or not): then heads of other keys are closed. The whole step is one full outer
    join of heads with incoming plus a union with the untouched history, so
    it runs distributed with no per-key driver work.
    """
    R = F.lit(run_time).cast("timestamp_ntz")
    cols = [sk_col, key, *tracked, *passthrough, from_col, to_col, current_col]
    flagged = current_heads(dim.select(*cols), key, current_col, from_col)
    history = flagged.filter(~F.col("_head")).drop("_head")
    heads = flagged.filter(F.col("_head")).drop("_head")

    inc = incoming.select(key, *tracked, *passthrough)
    if present is not None:
        inc = inc.withColumn("_applied", F.lit(True)).join(
            present.select(key).where(F.col(key).isNotNull()).distinct(), key, "full_outer")
    h, i = heads.alias("h"), inc.alias("i")
    j = h.join(i, F.col(f"h.{key}") == F.col(f"i.{key}"), "full_outer")
    has_head = F.col(f"h.{sk_col}").isNotNull()
    has_inc = F.col(f"i.{key}").isNotNull()
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"h.{c}").eqNullSafe(F.col(f"i.{c}"))
    gone = F.lit(False)
    if present is not None:
        gone = has_head & ~has_inc
        has_inc = has_inc & F.coalesce(F.col("i._applied"), F.lit(False))
    changed = (has_head & has_inc & ~same) | gone
    opens = has_inc & (~has_head | ~same)

    stored_row = F.struct(
        F.col(f"h.{sk_col}").alias(sk_col), F.col(f"h.{key}").alias(key),
        *[F.col(f"h.{c}").alias(c) for c in (*tracked, *passthrough)],
        F.col(f"h.{from_col}").alias(from_col),
        F.when(changed, R).otherwise(F.col(f"h.{to_col}")).alias(to_col),
        F.when(changed, F.lit(False)).otherwise(F.col(f"h.{current_col}")).alias(current_col))
    new_row = F.struct(
        scd_surrogate_key(F.col(f"i.{key}"), R).alias(sk_col), F.col(f"i.{key}").alias(key),
        *[F.col(f"i.{c}").alias(c) for c in (*tracked, *passthrough)],
        R.alias(from_col), end_of_time().alias(to_col), F.lit(True).alias(current_col))
    rows = F.filter(
        F.array(F.when(has_head, stored_row), F.when(opens, new_row)),
        lambda r: r.isNotNull())
    applied = j.select(F.explode(rows).alias("r")).select("r.*")
    return history.unionByName(applied)


def cache_point(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise a result that several branches reuse.

    With ``path`` the rows are written to the shared folder and read back (lineage
    is cut and the snapshot survives lost executors); without it the frame is
    checkpointed reliably into the session's checkpoint folder.
    """
    if path:
        df.write.mode("errorifexists").parquet(path)
        return df.sparkSession.read.parquet(path)
    from tablework.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
