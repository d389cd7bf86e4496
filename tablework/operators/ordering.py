"""Sorting, top-k, sampling, de-duplication and batch numbering."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = str | Column | tuple[str, str]


def order_column(spec: OrderSpec, reverse: bool = False) -> Column:
    """``"col"``, ``"col DESC NULLS FIRST"``, ``("col", "desc")`` or a Column -> sort Column.

    Nulls sort last in both directions unless the rule says ``NULLS FIRST``. ``reverse``
    flips the direction (used by keep_last de-duplication); a plain Column sorts
    ascending, and one that already carries a direction cannot be reversed.
    """
    if isinstance(spec, Column):
        if not reverse:
            return spec
        if re.search(r" (ASC|DESC) NULLS (FIRST|LAST)", str(spec)):
            raise ValueError("pass the column and its direction as a tuple to reverse them")
        return spec.desc_nulls_last()
    name, *words = spec if isinstance(spec, tuple) else spec.split()
    rule = " ".join(words).lower()
    if not re.fullmatch(r"(asc|desc)?(ending)? ?(nulls (first|last))?", rule):
        raise ValueError(f"unknown sort rule: {spec}")
    kind = "desc" if rule.startswith("desc") != reverse else "asc"
    place = "first" if rule.endswith("first") else "last"
    return getattr(F.col(name), f"{kind}_nulls_{place}")()


def sort(df: DataFrame, rules: Sequence[OrderSpec]) -> DataFrame:
    names = [r if isinstance(r, str) else r[0] for r in rules if not isinstance(r, Column)]
    bare = [n.split()[0].lower() for n in names]
    if len(set(bare)) != len(bare):
        raise ValueError(f"column repeated in sort rules: {names}")
    missing = [n for n in bare if n not in {c.lower() for c in df.columns}]
    if missing:
        raise ValueError(f"unknown sort columns: {missing}")
    return df.orderBy(*[order_column(r) for r in rules])


def top_k(df: DataFrame, rules: Sequence[OrderSpec], k: int) -> DataFrame:
    """Sort + limit; planned as a per-partition top-k merge, not a full sort."""
    return df.orderBy(*[order_column(r) for r in rules]).limit(k)


def sample_percent(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample: every row kept independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Uniform sample of exactly ``min(n, rows)`` rows without replacement.

    Each row draws a seeded random key and the n smallest keys win; Spark plans
    this as a bounded top-n per partition, so no partition holds more than n rows.
    """
    return df.withColumn("_draw", F.rand(seed)).orderBy("_draw").limit(n).drop("_draw")


def row_numbered(df: DataFrame, keys: Sequence[str], order: Sequence[OrderSpec],
                 name: str = "_rn", reverse: bool = False) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*[order_column(o, reverse) for o in order])
    return df.withColumn(name, F.row_number().over(w))


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence[OrderSpec],
           strategy: str = "keep_first") -> DataFrame:
    """One row per key: the first in ``order`` (keep_first) or the last (keep_last).

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most one row per key.
    """
    if not order:
        raise ValueError("dedupe needs an explicit order; a constant order is arbitrary")
    _check_columns(df, keys)
    numbered = row_numbered(df, keys, order, reverse=(strategy == "keep_last"))
    return numbered.filter(F.col("_rn") == 1).drop("_rn")


def dedupe_split(df: DataFrame, keys: Sequence[str], order: Sequence[OrderSpec],
                 strategy: str = "keep_first", rank_col: str = "dup_rank") -> dict[str, DataFrame]:
    """Tag every row with its rank inside its key; rank 1 is unique, others duplicates."""
    _check_columns(df, keys)
    numbered = row_numbered(df, keys, order, name=rank_col,
                            reverse=(strategy == "keep_last"))
    return {"unique": numbered.filter(F.col(rank_col) == 1).drop(rank_col),
            "duplicate": numbered.filter(F.col(rank_col) > 1)}


def latest(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Latest version per key (greatest ``version_col``); ties are exact copies."""
    return dedupe(df, keys, [(version_col, "asc")], strategy="keep_last")


def find_duplicates(df: DataFrame, keys: Sequence[str], count_col: str = "copies") -> DataFrame:
    """Key values that occur in more than one row, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .filter(F.col(count_col) > 1))


def batch_rows(df: DataFrame, order: Sequence[OrderSpec], batch_size: int) -> DataFrame:
    """Number rows 0.. in a total order and tag ``_batch_index`` / ``_batch_total``.

    A global row number without a single-partition window: range-sort the rows,
    freeze that layout with a reliable checkpoint, count rows per partition
    (one small row per partition), and add each partition's offset to the
    position inside it.
    """
    spark = df.sparkSession
    from tablework.session import checkpoint_root

    checkpoint_root(spark)
    ordered = df.orderBy(*[order_column(o) for o in order]).checkpoint(eager=True)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    counts = dict(tagged.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid in range(max(counts) + 1 if counts else 0):
        offsets.append(total)
        total += counts.get(pid, 0)
    offset_col = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]),
                              F.col("_pid") + 1)
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    index = (offset_col + local).cast("long")
    n_batches = -(-total // batch_size)
    return (tagged.withColumn("_batch_index", F.floor(index / batch_size).cast("long"))
            .withColumn("_batch_total", F.lit(n_batches).cast("long"))
            .drop("_pid", "_pos"))


def _check_columns(df: DataFrame, cols: Sequence[str]) -> None:
    have = {c.lower() for c in df.columns}
    missing = [c for c in cols if c.lower() not in have]
    if missing:
        raise ValueError(f"unknown columns: {missing}")


def sample_first(df: DataFrame, n: int | None = None, percent: float | None = None) -> DataFrame:
    """The first rows: ``n`` of them, or ``percent`` of the row count rounded (at least 1)."""
    if n is None:
        if percent is None:
            raise ValueError("give n or percent")
        total = df.count()
        n = max(1, round(total * percent / 100.0))
    return df.limit(n)


def cap_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Row cap for development runs and guard rails (a plain limit)."""
    return df.limit(max_rows)
