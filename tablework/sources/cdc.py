"""Change-data envelopes: decode Debezium-style messages into one row per change.

Values are parsed once into Spark's Variant type; a value that is not a JSON
object (null, empty, truncated, plain text, array, heartbeat without a row)
decodes to no change instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.columns import iso_to_ntz


def _is_object(x: Column) -> Column:
    return F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False))


def parse_value(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_v`` (parsed variant) and ``_is_object`` for a text message value."""
    raw = F.col(value_col)
    v = F.try_parse_json(raw)
    return df.withColumn("_v", v).withColumn(
        "_is_object", _is_object(v))


def decode_changes(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Per message: envelope = payload when it is an object, else the value; row =
    after when an object, else before; op defaults to "r". Messages without a row
    are dropped. Adds the account columns, op and source_ts_ms; keeps the
    input columns (Kafka coordinates)."""
    p = parse_value(df, value_col).filter(F.col("_is_object"))
    payload = F.try_variant_get(F.col("_v"), "$.payload", "variant")
    env = p.withColumn("_env", F.when(_is_object(payload), payload).otherwise(F.col("_v")))
    after = F.try_variant_get(F.col("_env"), "$.after", "variant")
    before = F.try_variant_get(F.col("_env"), "$.before", "variant")
    rows = env.withColumn("_row", F.when(_is_object(after), after)
                          .when(_is_object(before), before)).filter(F.col("_row").isNotNull())

    def field(path: str, typ: str = "string") -> Column:
        return F.try_variant_get(F.col("_row"), path, typ)

    return rows.select(
        *[F.col(c) for c in df.columns],
        field("$.account_id", "long").alias("account_id"),
        field("$.email").alias("email"),
        field("$.full_name").alias("full_name"),
        field("$.status").alias("status"),
        field("$.balance").try_cast("decimal(18,2)").alias("balance"),
        field("$.address.city").alias("city"),
        field("$.address.zip").alias("zip"),
        iso_to_ntz(field("$.updated_at")).alias("updated_at"),
        F.coalesce(F.try_variant_get(F.col("_env"), "$.op", "string"), F.lit("r")).alias("op"),
        F.try_variant_get(F.col("_env"), "$.source.ts_ms", "long").alias("source_ts_ms"))


def unparseable(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages whose non-null value is not a JSON object (for a quarantine table)."""
    return (parse_value(df, value_col)
            .filter(F.col(value_col).isNotNull() & ~F.col("_is_object"))
            .drop("_v", "_is_object"))


def latest_change(changes: DataFrame, key: str = "account_id",
                  order: tuple[str, ...] = ("source_ts_ms", "kafka_offset", "kafka_partition")
                  ) -> DataFrame:
    """The last change per key by (source time, offset). A max_by aggregate, so a hot
    key is reduced inside each task before the shuffle."""
    cols = [c for c in changes.columns if c != key]
    return (changes.groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"))
            .select(key, "_last.*"))
