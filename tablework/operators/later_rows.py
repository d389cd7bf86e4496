"""For every row, the first later row of its group with a lower value.

A join on ``later.time > time and later.value < value`` would compare every pair of a group. Here
all rows are sorted by group and time across partitions, and one pass keeps a stack of rows
that still wait for a lower value. A group of any size may spread over many partitions: what
still waits at the end of one looks up, in one number per partition, which later partition is the
first to go low enough.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.session import ship_package, work_dir

MATCHED, WAITING, LOWEST = 0, 1, 2
_COLUMNS = ["kind", "part", "group", "id", "time", "value", "later_id", "later_time", "later_value"]


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass over a partition sorted by group, time, value and id.

    Yields matched rows, the rows of the last group that still wait, and the rows of the first group
    that are lower than all before them, for the partitions before this one.
    """
    part = TaskContext.get().partitionId()
    waiting: list[tuple] = []  # values rise from the bottom to the top
    group = first = lowest = None
    for batch in batches:
        out = []
        numbers = [c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c for c in batch.columns]
        for row in zip(*(c.to_pylist() for c in numbers), strict=True):
            if row[0] != group:
                group, waiting = row[0], []
                first = group if first is None else first
            while waiting and waiting[-1][3] > row[3]:
                out.append((MATCHED, part, *waiting.pop(), *row[1:]))
            waiting.append(row)
            if group == first and (lowest is None or row[3] < lowest):
                lowest = row[3]
                out.append((LOWEST, part, *row, None, None, None))
        yield from table_of(out, batch.schema)
        schema = batch.schema
    for n in range(0, len(waiting), 10_000):
        yield from table_of([(WAITING, part, *row, None, None, None) for row in waiting[n:n + 10_000]],
                            schema)


def table_of(rows: list[tuple], schema: pa.Schema) -> list[pa.RecordBatch]:
    types = [pa.int32(), pa.int32(), *schema.types, *schema.types[1:]]
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return [pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                       _COLUMNS)]


def first_lower_later(df: DataFrame, groups: Sequence[str], row_id: str, time: str, value: str
                      ) -> DataFrame:
    """Match each row with the earliest row of its group that is later and has a lower value.

    Of several equally early ones the lowest value counts, then the smallest id. Returns the group
    columns, ``row_id``, ``time``, ``value`` and the match as ``later_<name>`` of those three; rows
    without a match give none. Group columns are text. Rows with a null in any of these columns,
    or without a number as value, take no part.
    """
    spark = df.sparkSession
    ship_package(spark)
    used = df.select(F.to_json(F.array(*groups)).alias("group"), F.col(row_id).cast("long").alias("id"),
                     F.col(time).alias("time"), F.col(value).cast("double").alias("value"),
                     *groups).dropna().where("not isnan(value)").drop(*groups)
    clock = used.schema["time"].dataType.simpleString()
    path = f"{work_dir(spark, 'later-rows')}/scanned"
    (used.repartitionByRange("group", "time").sortWithinPartitions("group", "time", "value", "id")
     .mapInArrow(scan, f"kind int, part int, group string, id long, time {clock}, value double, "
                       f"later_id long, later_time {clock}, later_value double")
     .write.partitionBy("kind").parquet(path))
    scanned = spark.read.schema(
        f"part int, group string, id long, time {clock}, value double, later_id long, "
        f"later_time {clock}, later_value double, kind int").parquet(path)

    # one row per partition: its first group, and every new low of it in order of time
    lows = scanned.where(F.col("kind") == LOWEST).groupBy("part").agg(
        F.first("group").alias("group"), F.min("value").alias("low"),
        F.array_sort(F.collect_list(F.struct("time", "value", "id"))).alias("steps"))
    ahead: dict[str, tuple[list[int], list[float]]] = {}
    for part, group, low in lows.select("part", "group", "low").orderBy("part").collect():
        parts, values = ahead.setdefault(group, ([], []))
        parts.append(part)
        values.append(low)

    def look_ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, value = batch.column(0).to_numpy(), batch.column(4).to_numpy()
            target = np.full(len(batch), -1, np.int32)
            for own in np.unique(part):  # rows that wait in one partition are of one group
                rows = np.flatnonzero(part == own)
                parts, values = map(np.array, ahead.get(batch.column(1)[rows[0]].as_py(), ([], [])))
                after = parts > own
                falling = np.minimum.accumulate(values[after])
                place = np.searchsorted(-falling, -value[rows], side="right")
                found = place < len(falling)
                target[rows[found]] = parts[after][place[found]]
            yield pa.RecordBatch.from_arrays([pa.array(target), *batch.columns[1:]],
                                             ["target", "group", "id", "time", "value"])

    waiting = (scanned.where(F.col("kind") == WAITING).select("part", "group", "id", "time", "value")
               .mapInArrow(look_ahead, f"target int, group string, id long, time {clock}, value double")
               .where("target >= 0"))
    step = F.filter("steps", lambda s: s["value"] < F.col("value"))[0]
    late = (waiting.join(lows.select("part", "steps"), F.col("target") == F.col("part"))
            .select(waiting["group"], "id", "time", "value", step.alias("step"))
            .select("group", "id", "time", "value", "step.id", "step.time", "step.value"))
    matched = scanned.where(F.col("kind") == MATCHED).select(
        "group", "id", "time", "value", "later_id", "later_time", "later_value").union(late)
    names = F.from_json("group", "array<string>")
    return matched.select(
        *[names[i].alias(g) for i, g in enumerate(groups)], F.col("id").alias(row_id),
        F.col("time").alias(time), F.col("value").alias(value), F.col("later_id").alias(f"later_{row_id}"),
        F.col("later_time").alias(f"later_{time}"), F.col("later_value").alias(f"later_{value}"))
