"""Shared inputs of the jobs: table loading and the latest-version order frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablework.operators.ordering import latest

ORDER_COLUMNS = ["order_id", "customer_id", "sku", "product", "quantity", "price", "currency",
                 "region", "status", "created_at", "updated_at", "is_deleted", "notes",
                 "source_file", "ingested_at"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of each order_id (greatest updated_at; copies are one row)."""
    return latest(table(spark, data_dir, "shop_orders"), ["order_id"], "updated_at")


# DuckDB forms of the shared steps, used by the reference queries of the jobs.
LATEST_ORDERS_SQL = """
latest AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)"""

# price as decimal(12,2), rounded half up from its shortest decimal text
PRICE_DEC_SQL = "CAST(CAST(price AS VARCHAR) AS DECIMAL(12,2))"
AMOUNT_SQL = f"CAST(CAST(quantity AS DECIMAL(10,0)) * {PRICE_DEC_SQL} AS DECIMAL(18,2))"
TRUTHY_SQL = ("(is_deleted IS NOT NULL AND lower(trim(is_deleted)) NOT IN "
              "('', 'false', 'f', 'no', 'n', '0'))")
