"""Row filters, projections, casts, derived columns, fills, replacements and recipes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Data types a recipe or schema map may name, with friendly aliases.
TYPE_ALIASES = {
    "int": "int", "integer": "int", "bigint": "bigint", "long": "bigint",
    "double": "double", "float": "double", "real": "float", "varchar": "string",
    "text": "string", "string": "string", "boolean": "boolean", "bool": "boolean",
    "date": "date", "timestamp": "timestamp_ntz", "datetime": "timestamp_ntz",
    "blob": "binary", "decimal": "decimal(38,9)",
}


def spark_type(name: str) -> str:
    key = name.strip().lower()
    return TYPE_ALIASES.get(key, key)


# -- filters -----------------------------------------------------------------

def filter_expr(df: DataFrame, condition: str | Column | None) -> DataFrame:
    """Keep rows where the SQL predicate is true; an empty condition passes all rows."""
    if condition is None or (isinstance(condition, str) and condition.strip().upper() in ("", "TRUE")):
        return df
    return df.filter(F.expr(condition) if isinstance(condition, str) else condition)


def rule_predicate(column: str, op: str, value: Any = None) -> Column:
    """One filter rule as a Column. Text tests are literal (``%`` and ``_`` are
    ordinary characters), case-sensitive, and unknown on null input."""
    c = F.col(column)
    op = op.strip().lower()
    if op in ("=", "==", "eq"):
        return c == F.lit(value)
    if op in ("!=", "<>", "ne"):
        return c != F.lit(value)
    if op in (">", "gt"):
        return c > F.lit(value)
    if op in (">=", "gte"):
        return c >= F.lit(value)
    if op in ("<", "lt"):
        return c < F.lit(value)
    if op in ("<=", "lte"):
        return c <= F.lit(value)
    if op == "contains":
        return c.contains(F.lit(value))
    if op == "not_contains":
        return ~c.contains(F.lit(value))
    if op == "starts_with":
        return c.startswith(F.lit(value))
    if op == "ends_with":
        return c.endswith(F.lit(value))
    if op == "is_null":
        return c.isNull()
    if op == "is_not_null":
        return c.isNotNull()
    if op == "in":
        return c.isin(list(value))
    if op == "not_in":
        return ~c.isin(list(value))
    if op == "between":
        lo, hi = value
        return c.between(F.lit(lo), F.lit(hi))
    raise ValueError(f"unknown filter operator {op!r}")


def filter_rules(df: DataFrame, groups: Sequence[Sequence[Mapping[str, Any]]],
                 combinator: str = "and", group_combinator: str = "or") -> DataFrame:
    """Rules combined inside each group, groups combined with each other.

    A row is kept only when the whole predicate is true (unknown drops it).
    """
    def fold(cols: list[Column], how: str) -> Column:
        out = cols[0]
        for c in cols[1:]:
            out = (out & c) if how == "and" else (out | c)
        return out

    group_preds = [fold([rule_predicate(r["column"], r["op"], r.get("value")) for r in g],
                        combinator.lower()) for g in groups if g]
    if not group_preds:
        return df
    return df.filter(fold(group_preds, group_combinator.lower()))


def delete_rows(df: DataFrame, condition: str | Column) -> DataFrame:
    """Remove rows where the condition is true *or unknown*; keep only false."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return df.filter(~cond)


# -- projections and casts ---------------------------------------------------

def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename some columns, keeping every column."""
    return df.withColumnsRenamed(dict(mapping))


def rename_select(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep only the mapped columns, under their new names."""
    return df.select(*[F.col(s).alias(t) for s, t in mapping.items()])


def cast_columns(df: DataFrame, types: Mapping[str, str], safe: bool = False) -> DataFrame:
    """Cast columns; floating values going to integers are rounded half to even first.

    ``safe`` turns failures into nulls instead of errors.
    """
    out = {}
    for name, typ in types.items():
        t = spark_type(typ)
        c = F.col(name)
        src = df.schema[name].dataType.simpleString()
        if t in ("int", "bigint", "smallint", "tinyint") and src in ("double", "float"):
            c = F.bround(c, 0)
        out[name] = c.try_cast(t) if safe else c.cast(t)
    return df.withColumns(out)


def schema_map(df: DataFrame, mappings: Sequence[Mapping[str, Any]],
               keep_unmapped: bool = False) -> DataFrame:
    """Map columns to a target schema in one projection.

    Each mapping has ``target``, optional ``source``, ``type`` and ``default``.
    The default replaces null before the cast; a missing source column gives
    the typed default (or a typed null).
    """
    have = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    used: set[str] = set()
    for m in mappings:
        target, typ = m["target"], spark_type(m.get("type", "string"))
        src = m.get("source")
        default = m.get("default")
        if src is not None and src.lower() in have:
            c = F.col(have[src.lower()])
            used.add(have[src.lower()])
            if default is not None:
                c = F.coalesce(c, F.lit(default))
        else:
            c = F.lit(default)
        cols.append(c.cast(typ).alias(target))
    if keep_unmapped:
        cols.extend(F.col(c) for c in df.columns if c not in used)
    return df.select(*cols)


def derive(df: DataFrame, columns: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Add computed columns; every expression sees the input columns.

    A name that already exists is an error unless ``replace`` is set. An
    optional ``window`` dict (partition_by, order_by) evaluates the expression
    over that window.
    """
    existing = {c.lower() for c in df.columns}
    new: dict[str, Column] = {}
    for spec in columns:
        name = spec["name"]
        if name.lower() in existing and not spec.get("replace"):
            raise ValueError(f"derived column {name} already exists")
        e = spec["expression"]
        c = F.expr(e) if isinstance(e, str) else e
        if spec.get("window"):
            from tablework.operators.ordering import order_column

            w = spec["window"]
            ws = Window.partitionBy(*w.get("partition_by", []))
            if w.get("order_by"):
                ws = ws.orderBy(*[order_column(o) for o in w["order_by"]])
            c = c.over(ws)
        new[name] = c
    return df.withColumns(new)


def fill_nulls(df: DataFrame, fills: Mapping[str, Any]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in fills.items()})


def replace_values(df: DataFrame, rules: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Exact-value replacements; every rule tests the original value and later rules win."""
    by_col: dict[str, list[Mapping[str, Any]]] = {}
    for r in rules:
        by_col.setdefault(r["column"], []).append(r)
    out = {}
    for name, rs in by_col.items():
        orig = F.col(name)
        c: Column = orig
        for r in rs:
            if r.get("find") is None:
                continue
            c = F.when(orig == F.lit(r["find"]), F.lit(r["replace"])).otherwise(c)
        out[name] = c
    return df.withColumns(out)


def split_column(df: DataFrame, column: str, delimiter: str, into: Sequence[str]) -> DataFrame:
    """Part i of the literal-delimiter split goes to column i; out of range gives ""."""
    return df.withColumns({name: F.split_part(F.col(column), F.lit(delimiter), F.lit(i + 1))
                           for i, name in enumerate(into)})


# -- recipes -----------------------------------------------------------------

def _group_step(df: DataFrame, p: Mapping[str, Any]) -> DataFrame:
    from tablework.operators.aggregate import aggregate

    return aggregate(df, p.get("by", []), p.get("aggs", []))


def _dedupe_step(df: DataFrame, p: Mapping[str, Any]) -> DataFrame:
    from tablework.operators.ordering import dedupe

    return dedupe(df, p["keys"], p["order_by"], p.get("strategy", "keep_first"))


def _sort_step(df: DataFrame, p: Mapping[str, Any]) -> DataFrame:
    from tablework.operators.ordering import sort

    return sort(df, p["by"])


def _sample_step(df: DataFrame, p: Mapping[str, Any]) -> DataFrame:
    from tablework.operators.ordering import sample_exact, sample_percent

    if "fraction" in p:
        return sample_percent(df, p["fraction"], p.get("seed", 0))
    return sample_exact(df, p["n"], p.get("seed", 0))


def _flatten_step(df: DataFrame, p: Mapping[str, Any]) -> DataFrame:
    from tablework.operators.nested import flatten_struct

    return flatten_struct(df, p["column"], p.get("prefix"), p.get("keep_original", False))


RECIPE_STEPS: dict[str, Callable[[DataFrame, Mapping[str, Any]], DataFrame]] = {
    "filter": lambda df, p: filter_expr(df, p.get("condition")),
    "select": lambda df, p: select_columns(df, p["columns"]),
    "rename": lambda df, p: rename(df, p["mapping"]),
    "cast": lambda df, p: cast_columns(df, p["types"], p.get("safe", False)),
    "derive": lambda df, p: derive(df, p["columns"]),
    "fill_nulls": lambda df, p: fill_nulls(df, p["fills"]),
    "replace_values": lambda df, p: replace_values(df, p["rules"]),
    "split_column": lambda df, p: split_column(df, p["column"], p["delimiter"], p["into"]),
    "dedupe": _dedupe_step,
    "group_by": _group_step,
    "sort": _sort_step,
    "sample": _sample_step,
    "flatten": _flatten_step,
}


class RecipeStepError(ValueError):
    """A recipe step failed to analyse; the message names the step."""


def wrangle(df: DataFrame, steps: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Fold an ordered list of steps over one lazy DataFrame.

    Disabled steps are skipped and unknown step types are errors. Each step is
    analysed as it is added (``.schema`` is eager), so a broken step is named
    without running a query; Catalyst fuses the whole chain into one plan.
    """
    out = df
    for i, step in enumerate(steps, start=1):
        if step.get("enabled", True) is False:
            continue
        op = step["op"]
        fn = RECIPE_STEPS.get(op)
        if fn is None:
            raise RecipeStepError(f"step {i} ({op}): unknown step type")
        try:
            out = fn(out, step)
            out.schema
        except RecipeStepError:
            raise
        except Exception as exc:  # the analyser error, re-labelled with the step
            raise RecipeStepError(f"step {i} ({op}) failed: {exc}") from exc
    return out


def wrangle_preview(df: DataFrame, steps: Sequence[Mapping[str, Any]],
                    sample_rows: int = 1000) -> list[dict[str, Any]]:
    """Per-step row count and schema changes of a recipe run on a small sample."""
    sample = df.limit(sample_rows).cache()
    prev = sample
    report = []
    for i in range(len(steps)):
        cur = wrangle(sample, steps[: i + 1])
        a = {f.name: f.dataType.simpleString() for f in prev.schema.fields}
        b = {f.name: f.dataType.simpleString() for f in cur.schema.fields}
        report.append({
            "step": i + 1, "op": steps[i]["op"], "rows": cur.count(),
            "added": [c for c in b if c not in a], "removed": [c for c in a if c not in b],
            "retyped": [c for c in b if c in a and a[c] != b[c]]})
        prev = cur
    sample.unpersist()
    return report


def map_columns(df: DataFrame, mappings: Mapping[str, str],
                skipped: Sequence[str] = ()) -> DataFrame:
    """Rename columns for a sink and drop skipped ones (matched ignoring case).

    Unmapped, unskipped columns keep their names; skipping every column is an error.
    """
    skip = {s.lower() for s in skipped}
    keep = [c for c in df.columns if c.lower() not in skip]
    if not keep:
        raise ValueError("every column is skipped; nothing would be written")
    lower = {k.lower(): v for k, v in mappings.items()}
    return df.select(*[F.col(c).alias(lower.get(c.lower(), c)) for c in keep])


def sql_transform(spark, sql: str, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """User SQL over named inputs written as ``{name}`` placeholders.

    Inputs are bound to this one query (no session-wide temporary views), so
    only the wired inputs are visible and names never collide between queries.
    """
    return spark.sql(sql, **dict(inputs))
