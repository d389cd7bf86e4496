"""Grouped aggregation, grouping sets, pivot and unpivot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def agg_column(spec: Mapping[str, Any] | Column) -> Column:
    """``{"func", "column", "alias", ...}`` -> aggregate Column.

    Functions: count, count_all, sum, avg, min, max, count_distinct,
    approx_count_distinct, median, percentile_cont, percentile_disc,
    percentile_approx, stddev, stddev_pop, variance, var_pop, first, last
    (both need ``order_by``), string_agg (ordered), array_agg (keeps nulls),
    custom (SQL text).
    """
    if isinstance(spec, Column):
        return spec
    func = spec["func"].lower()
    col = spec.get("column")
    alias = spec.get("alias") or f"{func}_{col or 'all'}"
    c = F.col(col) if isinstance(col, str) else col
    if func in ("count_all", "count(*)") or (func == "count" and col is None):
        out = F.count(F.lit(1))
    elif func == "count":
        out = F.count(c)
    elif func == "sum":
        out = F.sum(c)
    elif func in ("avg", "mean"):
        out = F.avg(c)
    elif func == "min":
        out = F.min(c)
    elif func == "max":
        out = F.max(c)
    elif func == "count_distinct":
        out = F.count_distinct(c)
    elif func == "approx_count_distinct":
        out = F.approx_count_distinct(c, spec.get("rsd", 0.05))
    elif func == "median":
        out = F.median(c)
    elif func == "percentile_cont":
        out = F.percentile(c, F.lit(spec["p"]))
    elif func == "percentile_disc":
        out = F.expr(f"percentile_disc({spec['p']}) WITHIN GROUP (ORDER BY `{col}`)")
    elif func == "percentile_approx":
        out = F.percentile_approx(c, spec["p"], spec.get("accuracy", 10000))
    elif func in ("stddev", "stddev_samp"):
        out = F.stddev_samp(c)
    elif func == "stddev_pop":
        out = F.stddev_pop(c)
    elif func in ("variance", "var_samp"):
        out = F.var_samp(c)
    elif func == "var_pop":
        out = F.var_pop(c)
    elif func in ("first", "last"):
        order = spec.get("order_by")
        if not order:
            raise ValueError(f"{func} needs order_by; input order is not defined")
        key = F.struct(*[F.col(o) for o in order])
        out = F.min_by(c, key) if func == "first" else F.max_by(c, key)
    elif func == "string_agg":
        order = spec.get("order_by") or [col]
        sep = spec.get("sep", ",")
        out = F.expr(f"listagg(`{col}`, '{sep}') WITHIN GROUP (ORDER BY "
                     + ", ".join(f"`{o}`" for o in order) + ")")
    elif func == "array_agg":
        order = spec.get("order_by") or [col]
        items = F.sort_array(F.collect_list(F.struct(*[F.col(o) for o in order], c.alias("_v"))))
        out = F.transform(items, lambda x: x["_v"])
    elif func == "custom":
        out = F.expr(spec["expression"])
    else:
        raise ValueError(f"unknown aggregate function {func!r}")
    return out.alias(alias)


def aggregate(df: DataFrame, group_by: Sequence[str | Column],
              functions: Sequence[Mapping[str, Any] | Column] = (),
              having: str | Column | None = None) -> DataFrame:
    """Group and aggregate; no keys = one global row, no functions = count of rows.

    Runs as a partial (map-side) plus final hash aggregate, so a hot key is
    reduced inside each task before the shuffle.
    """
    aggs = [agg_column(s) for s in functions] or [F.count(F.lit(1)).alias("count")]
    out = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    if having is not None:
        out = out.filter(F.expr(having) if isinstance(having, str) else having)
    return out


def cube_with_id(df: DataFrame, dims: Sequence[tuple[str, Column]],
                 aggs: Sequence[Column], id_col: str = "grouping_id") -> DataFrame:
    """CUBE over named dimension expressions with a grouping id (bit set = totalled)."""
    names = [n for n, _ in dims]
    base = df.select(*[c.alias(n) for n, c in dims], *[F.col(c) for c in df.columns if c not in names])
    return base.cube(*names).agg(*aggs, F.grouping_id(*names).cast("int").alias(id_col))


def rollup_with_id(df: DataFrame, dims: Sequence[tuple[str, Column]],
                   aggs: Sequence[Column], id_col: str = "grouping_id") -> DataFrame:
    names = [n for n, _ in dims]
    base = df.select(*[c.alias(n) for n, c in dims], *[F.col(c) for c in df.columns if c not in names])
    return base.rollup(*names).agg(*aggs, F.grouping_id(*names).cast("int").alias(id_col))


def pivot(df: DataFrame, group_by: Sequence[str], pivot_col: str, value_col: str,
          agg: str = "sum", values: Sequence[Any] | None = None,
          fill_value: Any = None, names: Mapping[Any, str] | None = None) -> DataFrame:
    """One column per pivot value. A frozen value list avoids an extra pass to find
    the values; null pivot values are not pivoted but their group rows are kept."""
    if values is None:
        values = sorted(r[0] for r in df.select(pivot_col).distinct()
                        .filter(F.col(pivot_col).isNotNull()).collect())
    fn = {"sum": F.sum, "count": F.count, "avg": F.avg, "min": F.min, "max": F.max}[agg]
    out = df.groupBy(*group_by).pivot(pivot_col, list(values)).agg(fn(F.col(value_col)))
    renames = {str(v): (names or {}).get(v, str(v)) for v in values}
    out = out.withColumnsRenamed({k: v for k, v in renames.items() if k != v})
    if fill_value is not None:
        out = out.fillna({renames[str(v)]: fill_value for v in values})
    return out


def unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
            name_col: str = "name", value_col: str = "value",
            value_type: str | None = None, include_nulls: bool = False) -> DataFrame:
    """Columns to (name, value) rows; null values dropped unless asked for."""
    src = df if value_type is None else df.withColumns(
        {c: F.col(c).cast(value_type) for c in columns})
    out = src.unpivot(list(ids), list(columns), name_col, value_col)
    return out if include_nulls else out.filter(F.col(value_col).isNotNull())


def percentile_by_group(df: DataFrame, keys: Sequence[str], column: str, p: float,
                        alias: str | None = None) -> DataFrame:
    """Interpolated percentile of ``column`` per group."""
    return df.groupBy(*keys).agg(F.percentile(F.col(column), F.lit(p)).alias(alias or f"p{int(p * 100)}_{column}"))


def date_bucket(df: DataFrame, ts: str, unit: str = "day", alias: str = "bucket") -> DataFrame:
    """Truncate a timestamp to hour, day, week, month, quarter or year."""
    return df.withColumn(alias, F.date_trunc(unit, F.col(ts)).cast("timestamp_ntz"))
