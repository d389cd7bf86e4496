"""Branching: conditional splits and first-match routing.

Branches are filters over one shared parent DataFrame, so no row is copied
until a branch is written; the tag column makes the partition into branches
explicit and testable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_if(df: DataFrame, condition: str | Column) -> dict[str, DataFrame]:
    """{"true": rows where the condition is true, "false": the rest (unknown included)}."""
    cond = F.coalesce(F.expr(condition) if isinstance(condition, str) else condition, F.lit(False))
    return {"true": df.filter(cond), "false": df.filter(~cond)}


def route_first_match(df: DataFrame, routes: Sequence[tuple[str, str | Column]],
                      default: str = "default", route_col: str = "route") -> DataFrame:
    """Tag each row with the first route whose condition is true.

    An unknown condition is not true, so the next route is tried and every row
    lands in exactly one route (the default when none matches).
    """
    tag = None
    for name, cond in routes:
        c = F.expr(cond) if isinstance(cond, str) else cond
        tag = F.when(c, F.lit(name)) if tag is None else tag.when(c, F.lit(name))
    tag = F.lit(default) if tag is None else tag.otherwise(F.lit(default))
    return df.withColumn(route_col, tag)


def split_routes(df: DataFrame, routes: Sequence[tuple[str, str | Column]],
                 default: str = "default", route_col: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per route name (plus the default), from one tagged parent."""
    tagged = route_first_match(df, routes, default, route_col)
    names = [n for n, _ in routes] + [default]
    return {n: tagged.filter(F.col(route_col) == n) for n in names}


def switch(df: DataFrame, column: str, case_value: object) -> DataFrame:
    """Rows whose column equals one case value."""
    return df.filter(F.col(column) == F.lit(case_value))


def lookup_row(df: DataFrame, condition: str | Column | None = None,
               order_by: Sequence[str | Column] = (), max_rows: int = 1,
               fail_on_empty: bool = False) -> dict:
    """Capture a small result for later steps: the first row (or up to ``max_rows``
    rows) matching ``condition`` in ``order_by`` order, with count and emptiness.

    Only ``max_rows`` rows ever reach the driver (a bounded top-n); the count
    is a separate aggregate.
    """
    from tablework.operators.ordering import order_column

    sel = df if condition is None else df.filter(
        F.expr(condition) if isinstance(condition, str) else condition)
    ordered = sel.orderBy(*[order_column(o) for o in order_by]) if order_by else sel
    rows = [r.asDict() for r in ordered.limit(max_rows).collect()]
    if fail_on_empty and not rows:
        raise LookupError("lookup returned no rows")
    return {"firstRow": rows[0] if rows else None, "rows": rows,
            "count": sel.count(), "isEmpty": not rows}
