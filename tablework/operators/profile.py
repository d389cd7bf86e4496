"""Column profiling and column metadata.

Two passes over the data, whatever the column count: one wide aggregate for
per-column counts, ranges, moments and lengths, and one value-frequency
aggregate over an unpivoted (column, value) frame that yields exact distinct
counts and the most frequent value together. Both are partial+final hash
aggregates, so a hot value is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.functions.columns import epoch_ntz

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
           T.DoubleType, T.DecimalType)


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC)


def _as_text(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def _order_key(c: Column, dt: T.DataType) -> Column:
    """A double that sorts like the column (null for text, which sorts by itself)."""
    if _is_numeric(dt):
        return c.cast("double")
    if isinstance(dt, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return F.timestamp_diff("MICROSECOND", epoch_ntz(), c.cast("timestamp_ntz")).cast("double")
    if isinstance(dt, T.BooleanType):
        return c.cast("int").cast("double")
    return F.lit(None).cast("double")


def _frequencies(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """(column_name, value text, order key, n) for every non-null value of every column."""
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                               _as_text(F.col(f.name), f.dataType).alias("value"),
                               _order_key(F.col(f.name), f.dataType).alias("okey"))
                      for f in fields])
    long = df.select(F.inline(cells)).filter(F.col("value").isNotNull())
    return long.groupBy("column_name", "value", "okey").agg(F.count(F.lit(1)).alias("n"))


def _value_stats(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    freq = _frequencies(df, fields)
    return freq.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_count"),
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("nn"), "okey", "value"))
        .alias("top"))


def _medians(freq: DataFrame, columns: Sequence[str], bins: int = 500) -> dict[str, float]:
    """Exact interpolated median per column from (column_name, okey, n).

    The one or two middle ranks of every column are found together: a histogram of the
    range that holds a rank shows which bin it lies in, and that bin is the next range.
    Only histograms reach the driver, however many distinct values there are.
    """
    state = freq.groupBy("column_name").agg(F.sum("n"), F.min("okey"), F.max("okey")).collect()
    found: dict[str, list[float]] = {}
    open_ = [(name, low, high, rank) for name, n, low, high in state if name in columns
             for rank in ((n + 1) // 2, n // 2 + 1)]
    while open_:
        for name, low, _, _ in [t for t in open_ if not t[1] < t[2]]:
            found.setdefault(name, []).append(low)
        open_ = [t for t in open_ if t[1] < t[2]]
        if not open_:
            break
        spots = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(name).alias("name"), F.lit(low).alias("low"),
                                   F.lit(high).alias("high"))
                          for i, (name, low, high, _) in enumerate(open_)])
        near = freq.select("column_name", "okey", "n", F.inline(spots)).where(
            "column_name = name and okey between low and high")
        place = F.floor((F.col("okey") / 2 - F.col("low") / 2)
                        / (F.col("high") / 2 - F.col("low") / 2) * bins)
        seen: dict[int, list] = {}
        for i, *row in sorted(near.groupBy("i", place.alias("bin")).agg(
                F.sum("n"), F.min("okey"), F.max("okey")).collect()):
            seen.setdefault(i, []).append(row)
        following = []
        for i, (name, _, _, rank) in enumerate(open_):
            for _, n, low, high in seen[i]:
                if rank <= n:
                    following.append((name, low, high, rank))
                    break
                rank -= n
        open_ = following
    return {name: sum(values) / len(values) for name, values in found.items()}


def profile(df: DataFrame, include: Sequence[str] | None = None,
            exclude: Sequence[str] = ()) -> DataFrame:
    """One row per column: type, counts, null and distinct shares, min/max in the
    column's own order, top value (ties to the smallest) and its count, mean /
    median / population stddev for numbers, average and max length for text.
    """
    fields = [f for f in df.schema.fields
              if (include is None or f.name in include) and f.name not in exclude]
    vs = _value_stats(df, fields).cache()
    numeric = [f.name for f in fields if _is_numeric(f.dataType)]
    counts = _frequencies(df.select(*numeric), [f for f in fields if f.name in numeric]).cache() \
        if numeric else None
    medians = _medians(counts, numeric) if numeric else {}
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [F.count_if(c.isNull()).alias(f"nul{i}"), F.min(c).alias(f"min{i}"),
                 F.max(c).alias(f"max{i}")]
        if _is_numeric(f.dataType):
            x = c.cast("double")
            aggs += [F.avg(x).alias(f"avg{i}"), F.stddev_pop(x).alias(f"sd{i}")]
        if isinstance(f.dataType, T.StringType):
            aggs += [F.avg(F.char_length(c)).alias(f"al{i}"),
                     F.max(F.char_length(c)).alias(f"ml{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        num = _is_numeric(f.dataType)
        txt = isinstance(f.dataType, T.StringType)
        nul = F.col(f"nul{i}")
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").cast("long").alias("row_count"),
            nul.cast("long").alias("null_count"),
            _as_text(F.col(f"min{i}"), f.dataType).alias("min_value"),
            _as_text(F.col(f"max{i}"), f.dataType).alias("max_value"),
            (F.col(f"avg{i}") if num else F.lit(None).cast("double")).alias("mean"),
            F.lit(medians.get(f.name)).cast("double").alias("median"),
            (F.col(f"sd{i}") if num else F.lit(None).cast("double")).alias("stddev"),
            (F.round(F.col(f"al{i}"), 2) if txt else F.lit(None).cast("double")).alias("avg_length"),
            (F.col(f"ml{i}").cast("long") if txt else F.lit(None).cast("long")).alias("max_length")))
    per_col = wide.select(F.inline(F.array(*rows)))
    out = per_col.join(vs, "column_name", "left")
    non_null = F.col("row_count") - F.col("null_count")
    return out.select(
        "column_name", "data_type", "row_count", "null_count",
        F.round(F.try_divide(F.col("null_count") * 100.0, F.col("row_count")), 2).alias("null_pct"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
        F.round(F.try_divide(F.col("distinct_count") * 100.0, non_null), 2).alias("distinct_pct"),
        "min_value", "max_value", F.col("top.value").alias("top_value"),
        F.col("top.n").cast("long").alias("top_count"),
        "mean", "median", "stddev", "avg_length", "max_length")


def column_metadata(df: DataFrame) -> DataFrame:
    """Per column: type, has_nulls, null and exact distinct counts, min, max, total rows."""
    fields = list(df.schema.fields)
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [F.count_if(c.isNull()).alias(f"nul{i}"), F.min(c).alias(f"min{i}"),
                 F.max(c).alias(f"max{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     (F.col(f"nul{i}") > 0).alias("has_nulls"),
                     F.col(f"nul{i}").cast("long").alias("null_count"),
                     _as_text(F.col(f"min{i}"), f.dataType).alias("min_value"),
                     _as_text(F.col(f"max{i}"), f.dataType).alias("max_value"),
                     F.col("_rows").cast("long").alias("total_rows"))
            for i, f in enumerate(fields)]
    per_col = wide.select(F.inline(F.array(*rows)))
    distinct = (_frequencies(df, fields).groupBy("column_name")
                .agg(F.count(F.lit(1)).alias("distinct_count")))
    return (per_col.join(distinct, "column_name", "left")
            .select("column_name", "data_type", "has_nulls", "null_count",
                    F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
                    "min_value", "max_value", "total_rows"))
