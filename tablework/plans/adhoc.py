"""User-supplied work: a pandas function over row batches, and read-only SQL over
managed tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tablework.plans.common import table
from tablework.session import ship_package


def code_step(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a caller's pandas function to Arrow batches of rows with a declared
    output schema. Runs in Python workers, one batch at a time per task."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def order_amounts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Example user step: normalised status and rounded line amount per order row."""
    amount = (pdf["quantity"].astype("float64") * pdf["price"]).round(2)
    return pd.DataFrame({"order_id": pdf["order_id"],
                         "status_norm": pdf["status"].str.strip().str.lower(),
                         "amount": amount})


def custom_code_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example user step over every order row."""
    return code_step(table(spark, data_dir, "shop_orders"), order_amounts,
                     "order_id long, status_norm string, amount double")


class ReadOnlyError(ValueError):
    """The statement is not a single read-only SELECT / WITH query."""


_FORBIDDEN = re.compile(
    r"\b(insert|update|delete|merge|drop|create|alter|truncate|replace(?!\s*\()|grant|revoke|"
    r"refresh|cache|uncache|add|set|reset|load|msck|analyze|use|call|export|import)\b", re.I)


def check_read_only(sql: str) -> str:
    """Strip comments and string literals, then require one statement starting with
    SELECT or WITH and no data- or session-changing keyword."""
    quoted = r"'(?:[^'\\]|\\.|'')*'|\"(?:[^\"\\]|\\.|\"\")*\"|`[^`]*`"
    # one pass over both, so that a comment sign inside a literal stays text
    body = re.sub(rf"({quoted})|--[^\n]*|/\*.*?\*/", lambda m: m[1] or " ", sql, flags=re.S)
    body = body.strip().rstrip(";").strip()
    bare = re.sub(quoted, "''", body, flags=re.S)
    if ";" in bare:
        raise ReadOnlyError("only one statement is allowed")
    first = bare.split(None, 1)[0].lower() if bare else ""
    if first not in ("select", "with"):
        raise ReadOnlyError("the statement must start with SELECT or WITH")
    bad = _FORBIDDEN.search(bare)
    if bad:
        raise ReadOnlyError(f"keyword {bad.group(1).upper()} is not allowed")
    return body


def sql_over_tables(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str,
                    limit: int = 5000) -> DataFrame:
    """Run a read-only query over named tables (as session views) with a row cap."""
    body = check_read_only(sql)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(body).limit(limit)


EXAMPLE_QUERY = """
WITH cur AS (SELECT customer_id, tier FROM customer_dim WHERE is_current)
SELECT coalesce(c.tier, 'unknown') AS tier, p.category, count(*) AS order_rows,
       count(DISTINCT o.order_id) AS orders
FROM shop_orders o
LEFT JOIN cur c ON upper(trim(o.customer_id)) = c.customer_id
LEFT JOIN product_catalog p ON p.sku = o.sku
GROUP BY coalesce(c.tier, 'unknown'), p.category"""


def sql_over_managed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example read-only query over the order, customer and catalog tables."""
    names = ("shop_orders", "customer_dim", "product_catalog")
    return sql_over_tables(spark, {n: table(spark, data_dir, n) for n in names}, EXAMPLE_QUERY)
