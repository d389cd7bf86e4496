"""Nested data: flatten structs, explode arrays and maps, zip parallel arrays, melt
numbered column groups, discover JSON keys and normalise nested JSON into
parent/child tables. All of it is Column and generator expressions, so it runs
per row inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_struct(df: DataFrame, column: str, prefix: str | None = None,
                   keep_original: bool = False) -> DataFrame:
    """Struct fields to top-level columns named ``{prefix}_{field}`` (prefix defaults
    to the column name)."""
    dt = df.schema[column].dataType
    if not isinstance(dt, T.StructType):
        raise ValueError(f"{column} is not a struct")
    p = prefix if prefix is not None else column
    new = [F.col(f"{column}.{f.name}").alias(f"{p}_{f.name}" if p else f.name) for f in dt.fields]
    keep = [F.col(c) for c in df.columns if keep_original or c != column]
    return df.select(*keep, *new)


def explode_column(df: DataFrame, column: str, alias: str | None = None, keep_empty: bool = False,
                   index_col: str | None = None) -> DataFrame:
    """One row per array element (``a.b`` paths allowed); other columns kept.

    ``keep_empty`` keeps rows whose array is empty or null (outer explode);
    ``index_col`` adds the 1-based position. Exploding a struct is an error.
    """
    c = F.col(column)
    dt = df.select(c.alias("x")).schema["x"].dataType
    if isinstance(dt, T.StructType):
        raise ValueError(f"{column} is a struct; flatten it instead of exploding")
    name = alias or column.split(".")[-1]
    gen = F.posexplode_outer(c) if keep_empty else F.posexplode(c)
    rest = [F.col(x) for x in df.columns if x not in (name, column)]
    out = df.select(*rest, gen.alias("_pos", name))
    if index_col:
        out = out.withColumn(index_col, (F.col("_pos") + 1).cast("int"))
    return out.drop("_pos")


def explode_zip(df: DataFrame, arrays: dict[str, Column], index_col: str = "idx") -> DataFrame:
    """Combine parallel arrays by position, one row per position up to the longest
    array (shorter arrays give null), with a 1-based index."""
    keep = [F.col(c) for c in df.columns]
    zipped = F.arrays_zip(*[a.alias(n) for n, a in arrays.items()])
    out = df.select(*keep, F.posexplode(zipped).alias("_pos", "_z"))
    return out.select(*keep, (F.col("_pos") + 1).cast("int").alias(index_col),
                      *[F.col(f"_z.{n}").alias(n) for n in arrays])


def explode_map(df: DataFrame, column: str, key: str = "key", value: str = "value") -> DataFrame:
    """One row per map entry: key and value columns next to the other columns."""
    rest = [F.col(c) for c in df.columns if c != column]
    return df.select(*rest, F.explode(F.col(column)).alias(key, value))


def melt_repeating(df: DataFrame, ids: Sequence[str], members: Column,
                   pattern: str = r"^item_(\d+)_(.+)$", fields: dict[str, str] | None = None,
                   index_col: str = "item_no") -> DataFrame:
    """Melt numbered column groups (``item_1_sku, item_1_qty, item_2_sku...``) into one
    row per group index.

    ``members`` is a ``map<string, string>`` of a record's members (so the set of
    indices need not be known in advance); ``fields`` maps member suffix ->
    output type. Groups whose members are all missing or null give no row.
    """
    fields = fields or {}
    ex = df.select(*[F.col(i) for i in ids], F.explode(members).alias("_k", "_v"))
    ex = ex.withColumn("_n", F.regexp_extract("_k", pattern, 1)) \
        .withColumn("_f", F.regexp_extract("_k", pattern, 2)).filter(F.col("_n") != "")
    aggs = [F.max(F.when(F.col("_f") == f, F.col("_v"))).try_cast(t).alias(f)
            for f, t in fields.items()]
    if fields:  # a member counts as present by its text, even if that does not cast
        ex = ex.filter(F.col("_f").isin(list(fields)) & F.col("_v").isNotNull())
    return ex.groupBy(*ids, F.col("_n").cast("int").alias(index_col)).agg(*aggs)


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else; never null.

    Spark's parser stops after the first value. Put inside another object, a value followed by
    anything else breaks that object or adds keys to it."""
    inside = F.concat(F.lit('{"v":'), text, F.lit(',"end":1}'))
    keys = F.array_sort(F.json_object_keys(inside))
    value = F.schema_of_variant(F.try_variant_get(F.try_parse_json(inside), "$.v", "variant"))
    return F.coalesce((keys == F.array(F.lit("end"), F.lit("v"))) & value.startswith("OBJECT"), F.lit(False))


def json_top_level_keys(df: DataFrame, json_col: str, group_col: str,
                        max_keys: int = 50) -> DataFrame:
    """Distinct top-level member names of JSON object texts per group, the first
    ``max_keys`` in ascending order."""
    keys = (df.select(group_col, F.explode(F.json_object_keys(F.col(json_col))).alias("key"))
            .distinct())
    w = Window.partitionBy(group_col).orderBy("key")
    return keys.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max_keys).drop("_r")


def variant_schema(df: DataFrame, column: str) -> T.DataType:
    """Merged schema of a Variant column over all rows, as a Spark data type.

    ``schema_of_variant_agg`` is an ordinary aggregate, so inference is one
    distributed pass; mixed-type fields stay VARIANT.
    """
    ddl = df.agg(F.schema_of_variant_agg(column)).first()[0]
    return T._parse_datatype_string(re.sub(r"\bOBJECT<", "STRUCT<", ddl))


def paths_with_nulls(df: DataFrame, column: str, schema: T.StructType) -> set[str]:
    """Nested paths of a Variant column that are missing or null in some row.

    Paths are dotted; ``[]`` stands for the elements of an array, which count one by one. An empty
    array has none, so its fields lack nothing. A field of a missing object is missing. All
    paths are counted in one pass, without exploding rows."""
    def texts(kind: T.DataType) -> T.DataType:
        if isinstance(kind, T.StructType):
            return T.StructType([T.StructField(f.name, texts(f.dataType)) for f in kind.fields])
        return T.ArrayType(texts(kind.elementType)) if isinstance(kind, T.ArrayType) else T.StringType()

    field = lambda name: lambda x: x[name]
    missing: dict[str, Column] = {}

    def walk(values: Column, kind: T.DataType, path: str) -> None:
        """``values`` is an array of everything that stands at ``path`` in one row."""
        if isinstance(kind, T.ArrayType):
            walk(F.flatten(F.filter(values, lambda x: x.isNotNull())), kind.elementType, f"{path}[]")
        elif isinstance(kind, T.StructType):
            for f in kind.fields:
                inner = F.transform(values, field(f.name))
                at = f"{path}.{f.name}" if path else f.name
                missing[at] = F.size(F.filter(inner, lambda x: x.isNull()))
                walk(inner, f.dataType, at)

    typed = df.select(F.array(F.try_variant_get(column, "$", texts(schema).simpleString())).alias("v"))
    walk(F.col("v"), schema, "")
    if not missing:
        return set()
    counts = typed.agg(*[F.sum(c) for c in missing.values()]).first()
    return {path for path, n in zip(missing, counts, strict=True) if n}


def normalize_json(df: DataFrame, column: str, id_cols: Sequence[str], name: str = "root",
                   schema: T.DataType | None = None) -> dict[str, DataFrame]:
    """Normalise a Variant column of JSON objects into linked tables.

    The parent table holds scalar fields, with nested object fields flattened
    as ``parent_child`` and scalar arrays joined by ","; every array of objects
    becomes a child table keyed by ``_row_id`` (hash of the parent id and the
    position) with ``_parent_id`` pointing at its parent row. Child tables are
    normalised the same way, recursively.
    """
    st = schema or variant_schema(df, column)
    if not isinstance(st, T.StructType):
        raise ValueError("normalize_json needs JSON objects")
    typed = df.select(*[F.col(c) for c in id_cols],
                      F.try_variant_get(F.col(column), "$", st.simpleString()).alias("_obj"))
    row_id = F.sha2(F.concat_ws("\u0000", *[F.col(c).cast("string") for c in id_cols]), 256)
    base = typed.withColumn("_row_id", row_id)
    tables: dict[str, DataFrame] = {}
    _normalize(base, "_obj", st, name, tables, parent_cols=[*id_cols])
    return tables


def _normalize(df: DataFrame, col: str, st: T.StructType, name: str,
               tables: dict[str, DataFrame], parent_cols: Sequence[str]) -> None:
    scalars: list[Column] = []
    children: list[tuple[str, str, T.StructType]] = []

    def walk(prefix: str, path: str, t: T.StructType) -> None:
        for f in t.fields:
            p, fp = f"{prefix}{f.name}", f"{path}.`{f.name}`"
            if isinstance(f.dataType, T.StructType):
                walk(f"{p}_", fp, f.dataType)
            elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
                children.append((fp, f"{name}_{p}", f.dataType.elementType))
            elif isinstance(f.dataType, T.ArrayType):
                scalars.append(F.array_join(F.col(fp).cast("array<string>"), ",").alias(p))
            elif isinstance(f.dataType, T.VariantType):
                from tablework.sources.kafka import variant_text

                scalars.append(variant_text(F.col(fp)).alias(p))
            else:
                scalars.append(F.col(fp).alias(p))

    walk("", col, st)
    tables[name] = df.select("_row_id", *[F.col(c) for c in parent_cols if c != "_row_id"], *scalars)
    for path, child_name, et in children:
        ex = df.select(F.col("_row_id").alias("_parent_id"),
                       F.posexplode(F.col(path)).alias("_pos", "_el"))
        ex = ex.withColumn("_row_id", F.sha2(F.concat_ws("\u0000", "_parent_id",
                                                          F.col("_pos").cast("string")), 256))
        _normalize(ex, "_el", et, child_name, tables, parent_cols=["_parent_id"])


def _variant_path(path: str) -> tuple[str, bool]:
    """``a.b[0].c`` / ``a.b[*].c`` -> (JSON path, is_wildcard)."""
    p = path.strip()
    wild = "[*]" in p
    return "$." + p if not p.startswith("$") else p, wild


def _element_getter(sub: str):
    def get(x: Column) -> Column:
        return F.try_variant_get(x, sub, "string")
    return get


def json_records(df: DataFrame, column: str, mapping: dict[str, str],
                 coercions: dict[str, str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Project nested JSON (a Variant column) to flat columns through a path map.

    Paths use dots and ``[i]`` indexes; ``[*]`` collects every element into an
    array; ``path|default=v`` supplies a value for missing or null. Coercions
    (int, float, bool, str, iso_datetime, lower, upper) never fail: a value that
    does not convert becomes null.
    """
    from tablework.functions.columns import iso_to_ntz

    coercions = coercions or {}
    out = [F.col(c) for c in keep]
    for name, spec in mapping.items():
        path, _, default = spec.partition("|default=")
        jp, wild = _variant_path(path)
        if wild:
            head, tail = jp.split("[*]", 1)
            arr = F.try_variant_get(F.col(column), head, "array<variant>")
            sub = "$" + tail if tail else "$"
            val = F.transform(arr, _element_getter(sub))
        else:
            val = F.try_variant_get(F.col(column), jp, "string")
        if default:
            val = F.coalesce(val, F.lit(default)) if not wild else val
        kind = coercions.get(name)
        if kind and not wild:
            val = {"int": lambda v: v.try_cast("bigint"), "float": lambda v: v.try_cast("double"),
                   "bool": lambda v: F.when(F.lower(v).isin("true", "1", "yes", "y", "t"), True)
                   .when(F.lower(v).isin("false", "0", "no", "n", "f"), False),
                   "str": lambda v: v, "iso_datetime": iso_to_ntz,
                   "lower": F.lower, "upper": F.upper}[kind](val)
        out.append(val.alias(name))
    return df.select(*out)
