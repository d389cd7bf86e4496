"""Jobs over raw REST API pulls: project, explode, zip, melt and normalise nested
JSON bodies; discover keys; infer, compare and suggest schemas.

Bodies are parsed once into Variant values; paths that are missing or of an
unexpected type give null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.functions.columns import iso_to_ntz, seconds_to_ntz
from tablework.operators import nested
from tablework.operators.schema import schema_drift
from tablework.plans.common import table
from tablework.session import work_dir
from tablework.sources.kafka import variant_text
from tablework.sources.tables import ManagedTable

INVOICES, READINGS, FX, LEGACY = "/v2/invoices", "/v1/meter-readings", "/v1/fx/daily", "/v1/legacy/invoices"


def responses(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    """Successful responses of one endpoint with the parsed body in ``v``."""
    return (table(spark, data_dir, "api_responses")
            .filter((F.col("endpoint") == endpoint) & (F.col("http_status") == 200))
            .withColumn("v", F.try_parse_json("body")))


def invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of data.items: response_id, fetched_at, 1-based item_index, item."""
    r = responses(spark, data_dir, INVOICES)
    return r.select("response_id", "fetched_at", F.posexplode(
        F.try_variant_get("v", "$.data.items", "array<variant>")).alias("_pos", "item")) \
        .withColumn("item_index", (F.col("_pos") + 1).cast("int")).drop("_pos")


def _get(path: str, typ: str = "string", col: str = "item") -> Column:
    return F.try_variant_get(F.col(col), path, typ)


def epoch_or_iso(text: Column) -> Column:
    """Epoch seconds or ISO-8601 text as a UTC timestamp."""
    return F.when(text.rlike(r"^-?\d+(\.\d+)?$"), seconds_to_ntz(text.cast("double")))\
        .otherwise(iso_to_ntz(text))


def invoice_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice items projected through a path mapping with non-failing coercions."""
    it = invoice_items(spark, data_dir)
    tags = _get("$.tags", "array<string>")
    return it.select(
        "response_id", "item_index",
        _get("$.id").alias("invoice_id"),
        _get("$.number", "long").alias("invoice_number"),
        _get("$.customer.id").alias("customer_id"),
        F.lower(_get("$.customer.email")).alias("customer_email"),
        F.lower(_get("$.status")).alias("status"),
        F.upper(_get("$.currency")).alias("currency"),
        epoch_or_iso(_get("$.issued_at")).alias("issued_at"),
        F.trim(_get("$.total")).try_cast("decimal(18,2)").alias("total"),
        F.when(_get("$.lines", "array<variant>").isNotNull(),
               F.size(_get("$.lines", "array<variant>"))).cast("int").alias("line_count"),
        _get("$.lines[0].sku").alias("first_sku"),
        F.when(tags.isNotNull(), F.array_join(tags, ",")).alias("tags"))


ITEMS_SQL = f"""
r AS (SELECT response_id, CAST(body AS JSON) AS j FROM api_responses
      WHERE endpoint = '{INVOICES}' AND http_status = 200 AND json_valid(body)),
i AS (SELECT response_id, unnest(CAST(json_extract(j, '$.data.items') AS JSON[])) AS item,
             unnest(generate_series(1, CAST(json_array_length(json_extract(j, '$.data.items')) AS BIGINT))) AS item_index
      FROM r WHERE json_type(j, '$.data.items') = 'ARRAY')"""

INVOICE_RECORDS_SQL = f"""
WITH {ITEMS_SQL}
SELECT response_id, CAST(item_index AS INTEGER) AS item_index, item->>'$.id' AS invoice_id,
  TRY_CAST(item->>'$.number' AS BIGINT) AS invoice_number, item->>'$.customer.id' AS customer_id,
  lower(item->>'$.customer.email') AS customer_email, lower(item->>'$.status') AS status,
  upper(item->>'$.currency') AS currency,
  CASE WHEN json_type(item, '$.issued_at') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN make_timestamp(CAST(CAST(item->>'$.issued_at' AS DOUBLE) * 1000000 AS BIGINT))
       ELSE TRY_CAST(regexp_replace(item->>'$.issued_at', 'Z$', '') AS TIMESTAMP) END AS issued_at,
  TRY_CAST(trim(item->>'$.total') AS DECIMAL(18,2)) AS total,
  CAST(json_array_length(item, '$.lines') AS INTEGER) AS line_count,
  item->>'$.lines[0].sku' AS first_sku,
  CASE WHEN json_type(item, '$.tags') = 'ARRAY'
       THEN array_to_string(CAST(json_extract(item, '$.tags') AS VARCHAR[]), ',') END AS tags
FROM i"""


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines, one row each with a 1-based position; invoices without lines keep
    one row of nulls (outer explode)."""
    it = invoice_items(spark, data_dir)
    ex = it.select("response_id", _get("$.id").alias("invoice_id"),
                   F.posexplode_outer(_get("$.lines", "array<variant>")).alias("_pos", "line"))
    return ex.select(
        "response_id", "invoice_id", (F.col("_pos") + 1).cast("int").alias("line_no"),
        _get("$.sku", col="line").alias("sku"), _get("$.qty", "int", "line").alias("qty"),
        _get("$.unit_price", "double", "line").alias("unit_price"),
        _get("$.discount", "double", "line").alias("discount"))


INVOICE_LINES_SQL = f"""
WITH {ITEMS_SQL},
l AS (SELECT response_id, item->>'$.id' AS invoice_id, item,
             CASE WHEN json_array_length(item, '$.lines') > 0
                  THEN CAST(json_extract(item, '$.lines') AS JSON[]) END AS lines FROM i),
x AS (SELECT response_id, invoice_id, unnest(lines) AS line,
             unnest(generate_series(1, CAST(len(lines) AS BIGINT))) AS line_no FROM l WHERE lines IS NOT NULL)
SELECT response_id, invoice_id, CAST(line_no AS INTEGER) AS line_no, line->>'$.sku' AS sku,
       TRY_CAST(line->>'$.qty' AS INTEGER) AS qty, TRY_CAST(line->>'$.unit_price' AS DOUBLE) AS unit_price,
       TRY_CAST(line->>'$.discount' AS DOUBLE) AS discount
FROM x
UNION ALL
SELECT response_id, invoice_id, NULL, NULL, NULL, NULL, NULL FROM l WHERE lines IS NULL"""


def fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily exchange-rate maps exploded into one row per currency and date."""
    r = responses(spark, data_dir, FX).select(
        "response_id", _get("$.base", col="v").alias("base"),
        F.try_to_date(_get("$.date", col="v"), "yyyy-MM-dd").alias("rate_date"),
        _get("$.rates", "map<string,double>", "v").alias("rates"))
    return nested.explode_map(r, "rates", "currency", "rate")


FX_RATES_SQL = f"""
WITH r AS (SELECT response_id, CAST(body AS JSON) AS j FROM api_responses
           WHERE endpoint = '{FX}' AND http_status = 200 AND json_valid(body)),
k AS (SELECT response_id, j, unnest(json_keys(j, '$.rates')) AS currency FROM r)
SELECT response_id, j->>'$.base' AS base, TRY_CAST(j->>'$.date' AS DATE) AS rate_date, currency,
       CAST(json_extract_string(json_extract(j, '$.rates'), '$."' || currency || '"') AS DOUBLE) AS rate
FROM k"""


def readings_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parallel hourly arrays zipped into one row per hour and station."""
    r = responses(spark, data_dir, READINGS).select(
        "response_id", _get("$.station", col="v").alias("station"),
        _get("$.hourly.time", "array<string>", "v").alias("t"),
        _get("$.hourly.temp_c", "array<double>", "v").alias("temp"),
        _get("$.hourly.humidity", "array<int>", "v").alias("hum"))
    z = nested.explode_zip(r.select("response_id", "station", "t", "temp", "hum"),
                           {"time": F.col("t"), "temp_c": F.col("temp"), "humidity": F.col("hum")})
    return z.select("response_id", "station", "idx",
                    F.try_to_timestamp(F.col("time"), F.lit("yyyy-MM-dd'T'HH:mm"))
                    .cast("timestamp_ntz").alias("reading_time"),
                    "temp_c", "humidity")


READINGS_SQL = f"""
WITH r AS (SELECT response_id, CAST(body AS JSON) AS j FROM api_responses
           WHERE endpoint = '{READINGS}' AND http_status = 200 AND json_valid(body)),
a AS (SELECT response_id, j->>'$.station' AS station,
             CAST(json_extract(j, '$.hourly.time') AS VARCHAR[]) AS t,
             CAST(json_extract(j, '$.hourly.temp_c') AS DOUBLE[]) AS temp,
             CAST(json_extract(j, '$.hourly.humidity') AS INTEGER[]) AS hum FROM r),
n AS (SELECT *, unnest(generate_series(1, CAST(greatest(len(t), len(temp), len(hum)) AS BIGINT))) AS idx FROM a)
SELECT response_id, station, CAST(idx AS INTEGER) AS idx,
       TRY_CAST(strptime(t[idx], '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS reading_time,
       temp[idx] AS temp_c, hum[idx] AS humidity
FROM n"""


def legacy_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered item_N_* members of legacy invoice records melted to one row per item."""
    recs = responses(spark, data_dir, LEGACY).select(
        "response_id", F.posexplode(_get("$.records", "array<variant>", "v")).alias("_rec", "r"))
    recs = recs.select("response_id", "_rec", _get("$.invoice", col="r").alias("invoice"),
                       _get("$", "map<string,string>", "r").alias("m"))
    out = nested.melt_repeating(recs, ["response_id", "_rec", "invoice"], F.col("m"),
                                fields={"sku": "string", "qty": "int", "price": "double"})
    return out.select("response_id", "invoice", "item_no", "sku", "qty", "price")


LEGACY_MELT_SQL = f"""
WITH r AS (SELECT response_id, CAST(body AS JSON) AS j FROM api_responses
           WHERE endpoint = '{LEGACY}' AND http_status = 200 AND json_valid(body)),
rec AS (SELECT response_id, unnest(CAST(json_extract(j, '$.records') AS JSON[])) AS rec FROM r),
k AS (SELECT response_id, rec, unnest(json_keys(rec)) AS key FROM rec),
m AS (SELECT response_id, rec->>'$.invoice' AS invoice,
             CAST(regexp_extract(key, '^item_(\\d+)_(.+)$', 1) AS INTEGER) AS item_no,
             regexp_extract(key, '^item_(\\d+)_(.+)$', 2) AS f,
             json_extract_string(rec, '$."' || key || '"') AS v
      FROM k WHERE regexp_matches(key, '^item_(\\d+)_(.+)$'))
SELECT * FROM (
  SELECT response_id, invoice, item_no, max(v) FILTER (WHERE f = 'sku') AS sku,
         TRY_CAST(max(v) FILTER (WHERE f = 'qty') AS INTEGER) AS qty,
         TRY_CAST(max(v) FILTER (WHERE f = 'price') AS DOUBLE) AS price
  FROM m GROUP BY response_id, invoice, item_no)
WHERE sku IS NOT NULL OR qty IS NOT NULL OR price IS NOT NULL"""


def top_level_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys of object bodies per endpoint, each extracted as text (long form)."""
    r = (table(spark, data_dir, "api_responses")
         .filter(nested.is_json_object(F.col("body")))
         .withColumn("m", F.from_json("body", "map<string,string>")))
    keys = nested.json_top_level_keys(r, "body", "endpoint", 50)
    # at most 50 keys per endpoint, so the key list is small by construction
    return (r.join(F.broadcast(keys), "endpoint")
            .select("response_id", "endpoint", "key", F.element_at("m", F.col("key")).alias("value_text")))


def normalize_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise invoice items into linked tables (items, item lines, ...); each is
    written as a table and the returned frame lists them with row counts."""
    items = invoice_items(spark, data_dir)
    tables = nested.normalize_json(items, "item", ["response_id", "item_index"], name="invoice")
    root = work_dir(spark, "invoice_tables")
    rows = []
    for name, df in tables.items():
        t = ManagedTable(spark, f"{root}/{name}")
        t.replace(df)
        rows.append((name, t.read().count(), ",".join(df.columns)))
    return spark.createDataFrame(rows, "table_name string, rows long, columns string")


def schema_drift_by_month(spark: SparkSession, data_dir: str, old_month: str = "2026-01",
                          new_month: str = "2026-06") -> DataFrame:
    """Schema of invoice items inferred for two fetch months and compared by nested
    path: added, removed, retyped (or widened) and nullability changes."""
    items = invoice_items(spark, data_dir).withColumn("_m", F.date_format("fetched_at", "yyyy-MM"))
    old = _inferred(items.filter(F.col("_m") == old_month))
    new = _inferred(items.filter(F.col("_m") == new_month))
    rows = schema_drift(old, new)
    return spark.createDataFrame(rows, "path string, change string, severity string, "
                                       "old_type string, new_type string")


def _inferred(items: DataFrame) -> T.StructType:
    """Inferred item schema with nullability measured: a field is nullable when some
    item, or some element of an array, lacks it or holds null."""
    st = nested.variant_schema(items, "item")
    if not isinstance(st, T.StructType):
        return T.StructType([])
    return _with_nullability(st, "", nested.paths_with_nulls(items, "item", st))


def _with_nullability(kind: T.DataType, path: str, nullable: set[str]) -> T.DataType:
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_nullability(kind.elementType, f"{path}[]", nullable))
    if not isinstance(kind, T.StructType):
        return kind
    fields = []
    for f in kind.fields:
        at = f"{path}.{f.name}" if path else f.name
        fields.append(T.StructField(f.name, _with_nullability(f.dataType, at, nullable), at in nullable))
    return T.StructType(fields)


def schema_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested table schema for invoice items: type per top-level field (integers as
    INT or BIGINT by range), nullability (missing or null anywhere) and text length
    rounded up to a power of two."""
    items = invoice_items(spark, data_dir)
    st = nested.variant_schema(items, "item")
    aggs, meta = [], []
    for i, f in enumerate(st.fields):
        x = F.try_variant_get("item", f"$['{f.name}']", "variant")
        text = variant_text(x)
        aggs += [F.count_if(x.isNull() | (F.schema_of_variant(x) == "VOID")).alias(f"n{i}"),
                 F.max(F.char_length(text)).alias(f"l{i}")]
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            aggs += [F.min(x.try_cast("long")).alias(f"lo{i}"), F.max(x.try_cast("long")).alias(f"hi{i}")]
        meta.append(f)
    one = items.agg(*aggs).first()
    rows = []
    for i, f in enumerate(meta):
        typ = f.dataType.simpleString()
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            lo, hi = one[f"lo{i}"], one[f"hi{i}"]
            typ = "int" if lo is not None and -2**31 <= lo and hi < 2**31 else "bigint"
        length = one[f"l{i}"]
        pow2 = 1 << (int(length) - 1).bit_length() if length else None
        rows.append((f.name, typ, bool(one[f"n{i}"] > 0),
                     int(length) if length is not None else None,
                     pow2 if isinstance(f.dataType, T.StringType) else None))
    return spark.createDataFrame(rows, "column_name string, data_type string, nullable boolean, "
                                       "max_text_length long, suggested_length long")
