"""Schema policies for writes, data contracts and schema drift between snapshots.

These compare ``StructType`` metadata on the driver (a handful of fields);
anything that needs the data itself (null counts) is one Spark aggregate.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

if TYPE_CHECKING:
    from tablework.sources.tables import ManagedTable

LOG = logging.getLogger(__name__)
POLICIES = ("strict", "add_columns", "compatible", "allow_all_with_warning")

_INT_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


class SchemaPolicyError(ValueError):
    """An incoming schema broke the table's write policy; nothing was written."""


def widens(src: T.DataType, dst: T.DataType) -> bool:
    """True when every value of ``src`` fits ``dst`` without loss."""
    if src == dst:
        return True
    s, d = type(src), type(dst)
    if s in _INT_RANK and d in _INT_RANK:
        return _INT_RANK[s] <= _INT_RANK[d]
    if s in _INT_RANK and d is T.DoubleType:
        return True
    if s is T.FloatType and d is T.DoubleType:
        return True
    if isinstance(src, T.DecimalType) and isinstance(dst, T.DecimalType):
        return (dst.precision - dst.scale >= src.precision - src.scale) and dst.scale >= src.scale
    if s in _INT_RANK and isinstance(dst, T.DecimalType):
        digits = {1: 3, 2: 5, 3: 10, 4: 20}[_INT_RANK[s]]
        return dst.precision - dst.scale >= digits
    if s is T.DateType and d in (T.TimestampType, T.TimestampNTZType):
        return True
    return False


@dataclass
class SchemaChange:
    column: str
    kind: str  # added | dropped | type_changed | nullable_changed
    old: str | None
    new: str | None


def diff_schemas(stored: T.StructType, incoming: T.StructType) -> list[SchemaChange]:
    """Top-level changes from ``stored`` to ``incoming``; names match ignoring case."""
    old = {f.name.lower(): f for f in stored.fields}
    new = {f.name.lower(): f for f in incoming.fields}
    out: list[SchemaChange] = []
    for k, f in old.items():
        if k not in new:
            out.append(SchemaChange(f.name, "dropped", f.dataType.simpleString(), None))
        elif new[k].dataType != f.dataType:
            out.append(SchemaChange(f.name, "type_changed", f.dataType.simpleString(),
                                    new[k].dataType.simpleString()))
    for k, f in new.items():
        if k not in old:
            out.append(SchemaChange(f.name, "added", None, f.dataType.simpleString()))
    return out


def apply_policy(stored: T.StructType, df: DataFrame,
                 policy: str = "add_columns") -> tuple[T.StructType, DataFrame]:
    """Check an append against the stored schema; return the table schema after it
    and the rows conformed to that schema.

    strict: any difference rejects. add_columns: new columns are added (older
    rows read them as null); a dropped column or a type the stored one cannot
    hold rejects. compatible: additionally lets the stored type widen.
    allow_all_with_warning: anything goes; dropped columns are filled with null
    and changed types are cast to the stored type.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown schema policy {policy!r}")
    changes = diff_schemas(stored, df.schema)
    new_fields = {f.name.lower(): f for f in df.schema.fields}
    fields: list[T.StructField] = []
    problems: list[str] = []
    for f in stored.fields:
        inc = new_fields.get(f.name.lower())
        if inc is None:
            if policy != "allow_all_with_warning":
                problems.append(f"column {f.name} dropped")
            fields.append(f)
        elif inc.dataType == f.dataType or widens(inc.dataType, f.dataType):
            fields.append(f)
        elif policy in ("compatible", "allow_all_with_warning") and widens(f.dataType, inc.dataType):
            fields.append(T.StructField(f.name, inc.dataType, True))
        elif policy == "allow_all_with_warning":
            fields.append(f)
        else:
            problems.append(f"column {f.name} {f.dataType.simpleString()} -> "
                            f"{inc.dataType.simpleString()}")
    added = [c for c in changes if c.kind == "added"]
    if added and policy == "strict":
        problems.append("columns added: " + ", ".join(c.column for c in added))
    if problems:
        raise SchemaPolicyError(f"schema policy {policy} rejected the write: " + "; ".join(problems))
    for c in added:
        f = new_fields[c.column.lower()]
        fields.append(T.StructField(f.name, f.dataType, True))
    schema = T.StructType(fields)
    from tablework.sources.tables import conform

    return schema, conform(df, schema)


# What each policy does with a change: (action, severity).
REJECT, IGNORE = ("reject", "critical"), ("ignore", "info")
PREVIEW = {
    "strict": {"added": REJECT, "dropped": REJECT, "widened": REJECT, "retyped": REJECT,
               "nullable_changed": ("reject", "warning")},
    "add_columns": {"added": ("apply_add", "info"), "dropped": REJECT, "widened": REJECT,
                    "retyped": REJECT, "nullable_changed": IGNORE},
    "compatible": {"added": ("apply_add", "info"), "dropped": REJECT,
                   "widened": ("apply_widen", "info"), "retyped": REJECT, "nullable_changed": IGNORE},
    "allow_all_with_warning": {"added": ("apply_add", "info"), "dropped": ("apply_force", "warning"),
                               "widened": ("apply_widen", "warning"),
                               "retyped": ("apply_force", "warning"), "nullable_changed": IGNORE},
}
WIDENINGS = {(T.IntegerType, T.LongType), (T.FloatType, T.DoubleType)}


def preview_policies(stored: T.StructType, df: DataFrame, policies: Sequence[str] = POLICIES
                     ) -> list[tuple[str, str, str, str, str, bool]]:
    """What a write of ``df`` to a table with schema ``stored`` would do under each policy.

    One entry per policy and change: policy, column, change, action, severity, and whether the
    policy accepts the write as a whole. A column that may not be null in the table changes its
    nullability if the rows hold nulls; those columns are counted in one pass."""
    changes = diff_schemas(stored, df.schema)
    old = {f.name.lower(): f for f in stored.fields}
    new = {f.name.lower(): f for f in df.schema.fields}
    required = [f.name for k, f in old.items() if not f.nullable and k in new]
    if required:
        nulls = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in required]).first()
        changes += [SchemaChange(c, "nullable_changed", "not null", "null") for c in required if nulls[c]]
    out = []
    for policy in policies:
        steps = []
        for change in changes:
            key, kind = change.column.lower(), change.kind
            if kind == "type_changed":
                pair = type(old[key].dataType), type(new[key].dataType)
                kind = "widened" if pair in WIDENINGS else "retyped"
            steps.append((change.column, change.kind, *PREVIEW[policy][kind]))
        accepted = all(action != "reject" for _, _, action, _ in steps)
        out += [(policy, *step, accepted) for step in steps]
    return out


def write_under_policy(table: ManagedTable, df: DataFrame, policy: str) -> int:
    """Append to a managed table if the policy accepts every change; log its warnings.

    A rejected write raises ``SchemaPolicyError`` before anything is written."""
    steps = preview_policies(table.schema(), df, [policy])
    refused = [f"{column} {change}" for _, column, change, action, _, _ in steps if action == "reject"]
    if refused:
        raise SchemaPolicyError(f"schema policy {policy} rejected the write: " + "; ".join(refused))
    for _, column, change, action, severity, _ in steps:
        if severity == "warning":
            LOG.warning("%s: column %s %s, %s", table.path, column, change, action)
    return table.append(df, "allow_all_with_warning")


def contract_check(df: DataFrame, expected: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """Compare a DataFrame with a declared contract of (name, type, nullable).

    Findings: column_removed and type_changed are breaking, nullable_violated
    (declared not nullable, nulls found in the data) is a warning with the
    null row count, column_added is info. Null counts of all declared
    non-nullable columns come from one aggregate pass.
    """
    spark = df.sparkSession
    actual = {f.name.lower(): f for f in df.schema.fields}
    exp_names = {n.lower() for n, _, _ in expected}
    rows: list[tuple] = []
    to_count: list[tuple[str, str]] = []
    for name, typ, nullable in expected:
        want = T._parse_datatype_string(typ) if isinstance(typ, str) else typ
        f = actual.get(name.lower())
        if f is None:
            rows.append((name, "column_removed", "breaking", want.simpleString(), None, None))
            continue
        if f.dataType != want:
            rows.append((name, "type_changed", "breaking", want.simpleString(),
                         f.dataType.simpleString(), None))
        if not nullable:
            to_count.append((name, f.name))
    counts = {}
    if to_count:
        agg = df.agg(*[F.count_if(F.col(actual_name).isNull()).alias(f"n{i}")
                       for i, (_, actual_name) in enumerate(to_count)]).first()
        counts = {name: agg[f"n{i}"] for i, (name, _) in enumerate(to_count)}
    by_name = {n.lower(): (n, t) for n, t, _ in expected}
    for name, n in counts.items():
        if n and n > 0:
            want = by_name[name.lower()][1]
            want = T._parse_datatype_string(want) if isinstance(want, str) else want
            rows.append((name, "nullable_violated", "warning", want.simpleString(),
                         actual[name.lower()].dataType.simpleString(), int(n)))
    for k, f in actual.items():
        if k not in exp_names:
            rows.append((f.name, "column_added", "info", None, f.dataType.simpleString(), None))
    schema = ("column_name string, change string, severity string, expected_type string, "
              "actual_type string, null_rows long")
    return spark.createDataFrame(rows, schema)


def flatten_paths(dt: T.DataType, prefix: str = "") -> dict[str, tuple[str, bool]]:
    """Dotted path -> (type name, nullable) for every nested field; arrays use ``[]``."""
    out: dict[str, tuple[str, bool]] = {}
    if isinstance(dt, T.StructType):
        for f in dt.fields:
            p = f"{prefix}.{f.name}" if prefix else f.name
            out[p] = (_kind(f.dataType), f.nullable)
            out.update(flatten_paths(f.dataType, p))
    elif isinstance(dt, T.ArrayType):
        p = f"{prefix}[]"
        out.update(flatten_paths(dt.elementType, p))
    return out


def _kind(dt: T.DataType) -> str:
    if isinstance(dt, T.StructType):
        return "struct"
    if isinstance(dt, T.ArrayType):
        return f"array<{_kind(dt.elementType)}>"
    return dt.simpleString()


def schema_drift(old: T.StructType, new: T.StructType) -> list[tuple[str, str, str, str | None, str | None]]:
    """Changes by nested path: (path, change, severity, old, new).

    ADDED (info), REMOVED (breaking), TYPE_CHANGED (breaking unless a widening,
    then PARAMS_WIDENED info), NULLABILITY_CHANGED (warning when a field became
    nullable, info otherwise).
    """
    a, b = flatten_paths(old), flatten_paths(new)
    out = []
    for p in sorted(set(a) | set(b)):
        if p not in b:
            out.append((p, "REMOVED", "breaking", a[p][0], None))
        elif p not in a:
            out.append((p, "ADDED", "info", None, b[p][0]))
        else:
            (ta, na), (tb, nb) = a[p], b[p]
            if ta != tb:
                try:
                    wider = widens(T._parse_datatype_string(ta), T._parse_datatype_string(tb))
                except Exception:
                    wider = False
                out.append((p, "PARAMS_WIDENED" if wider else "TYPE_CHANGED",
                            "info" if wider else "breaking", ta, tb))
            if na != nb:
                out.append((p, "NULLABILITY_CHANGED", "warning" if nb else "info",
                            "nullable" if na else "not null", "nullable" if nb else "not null"))
    return out
