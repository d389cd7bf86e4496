"""Intermediate results kept as tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablework.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    Later steps then start from the stored rows: nothing before them runs again, and a
    lost executor costs only the tasks it held. The folder lies under
    ``spark.checkpoint.dir`` and is as long-lived as other checkpoints there.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
