"""Relational databases over JDBC: parallel range reads, batched writes with typed
DDL, and a staged merge (bulk load to a staging table, then one MERGE).

Reads split a numeric or date column into ``num_partitions`` ranges read by
separate tasks; writes go out per partition in batches. The one statement that
is not data movement (the MERGE and the staging DROP) runs from the driver over
a single connection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower: object = None, upper: object = None,
              num_partitions: int = 8, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a table or query; with ``partition_column`` the range [lower, upper] is
    split into ``num_partitions`` parallel reads (rows outside fall in the end ranges)."""
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if query is not None:
        r = r.option("query", query)
    else:
        r = r.option("dbtable", table)
    if partition_column:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", str(lower))
             .option("upperBound", str(upper)).option("numPartitions", num_partitions))
    return r.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               column_types: Mapping[str, str] | None = None, batch_size: int = 10000,
               properties: Mapping[str, str] | None = None) -> None:
    """Write rows in parallel batches. ``create`` replaces the table (typed DDL from
    ``column_types``); ``truncate`` empties it keeping its definition; ``append`` adds."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    if column_types:
        w = w.option("createTableColumnTypes", ", ".join(f"{c} {t}" for c, t in column_types.items()))
    if mode == "create":
        w.mode("overwrite").save()
    elif mode == "truncate":
        w.mode("overwrite").option("truncate", "true").save()
    else:
        w.mode("append").save()


def execute(spark: SparkSession, url: str, statements: Sequence[str],
            properties: Mapping[str, str] | None = None) -> None:
    """Run statements on one driver-side connection, in one transaction."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    if "driver" in (properties or {}):
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        for s in statements:
            st.execute(s)
        conn.commit()
    finally:
        conn.close()


def merge_statement(target: str, staging: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """Standard SQL MERGE of the staging table into the target on the key columns."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def stage_merge(df: DataFrame, url: str, target: str, keys: Sequence[str],
                column_types: Mapping[str, str] | None = None,
                properties: Mapping[str, str] | None = None) -> None:
    """Bulk-load ``df`` into a staging table in parallel, merge it into ``target`` on
    ``keys`` in one statement, then drop the staging table. Running the same merge
    twice leaves the target unchanged."""
    staging = f"{target}_stage"
    write_jdbc(df, url, staging, "create", column_types, properties=properties)
    execute(df.sparkSession, url,
            [merge_statement(target, staging, keys, df.columns), f"DROP TABLE {staging}"],
            properties)
