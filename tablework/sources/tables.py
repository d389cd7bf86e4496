"""Managed tables: Parquet segments plus a versioned manifest.

A table folder holds immutable segment folders (``seg-<id>/part-*.parquet``)
and a ``_manifest/`` folder of numbered JSON files. Each manifest lists the
segments that make up one version of the table and its schema. Writers first
write a complete new segment, then publish the next manifest with a single
create-and-rename; readers resolve the newest manifest. So a replace or merge
never overwrites a path that a reader may be scanning, and a reader sees the
old or the new version, never a mix. A crash before the manifest is published
leaves an unreferenced segment and the previous version intact.

Writes are single-writer per table: two concurrent publishers of the same
version number are detected and the second fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_DIR = "_manifest"


class TableConflict(RuntimeError):
    """Another writer published the same table version first."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_text_atomic(spark: SparkSession, path: str, text: str,
                      overwrite: bool = False) -> None:
    """Write a small file under a temporary name, then rename it into place."""
    fs, final = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{final.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(final):
        if not overwrite:
            fs.delete(tmp, False)
            raise TableConflict(f"{path} already exists")
        fs.delete(final, False)
    if not fs.rename(tmp, final):
        fs.delete(tmp, False)
        raise TableConflict(f"could not publish {path}")


class ManagedTable:
    """A named table in a folder, read and written only through its manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # -- manifest -----------------------------------------------------------
    def _manifests(self) -> list[str]:
        return [n for n in list_names(self.spark, f"{self.path}/{MANIFEST_DIR}")
                if n.endswith(".json")]

    def version(self) -> int:
        names = self._manifests()
        return int(names[-1].split(".")[0]) if names else 0

    def exists(self) -> bool:
        return self.version() > 0

    def manifest(self, version: int | None = None) -> dict:
        v = self.version() if version is None else version
        if v == 0:
            return {"version": 0, "segments": [], "schema": None}
        return json.loads(read_text(self.spark, f"{self.path}/{MANIFEST_DIR}/{v:09d}.json"))

    def schema(self) -> T.StructType | None:
        m = self.manifest()
        return T.StructType.fromJson(json.loads(m["schema"])) if m["schema"] else None

    def _publish(self, segments: list[str], schema: T.StructType, base_version: int,
                 info: dict | None = None) -> int:
        v = base_version + 1
        body = {"version": v, "segments": segments, "schema": schema.json(), **(info or {})}
        write_text_atomic(self.spark, f"{self.path}/{MANIFEST_DIR}/{v:09d}.json",
                          json.dumps(body))
        return v

    def _write_segment(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        seg = f"seg-{uuid.uuid4().hex}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{self.path}/{seg}")
        return seg

    def _segment_path(self, seg: str) -> str:
        """Segments are folders of this table, or full paths of shared branch folders."""
        return seg if (":" in seg or seg.startswith("/")) else f"{self.path}/{seg}"

    # -- reading ------------------------------------------------------------
    def read(self, version: int | None = None) -> DataFrame:
        """The table at its newest (or a given) version; union by column name."""
        m = self.manifest(version)
        if m["schema"] is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = T.StructType.fromJson(json.loads(m["schema"]))
        if not m["segments"]:
            return self.spark.createDataFrame([], schema)
        paths = [self._segment_path(s) for s in m["segments"]]
        # The manifest holds the table schema, so no footer-merging pass is needed:
        # a column a segment lacks (added later by a policy) reads as null.
        df = self.spark.read.schema(schema).parquet(*paths)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    # -- writing ------------------------------------------------------------
    def replace(self, df: DataFrame, keep_schema: bool = False, info: dict | None = None,
                partition_by: Sequence[str] = ()) -> int:
        """Truncate-and-insert as one new version.

        With ``keep_schema`` the rows are cast to the stored column types
        (missing columns become typed nulls) before they are written.
        ``partition_by`` writes one folder per value (``col=value``), e.g. one
        folder per branch of a split, in a single job.
        """
        base = self.version()
        if keep_schema and base:
            df = conform(df, self.schema())
        seg = self._write_segment(df, partition_by)
        return self._publish([seg], df.schema, base,
                             {"op": "replace", "partition_by": list(partition_by), **(info or {})})

    def partition_path(self, **values: str) -> str:
        """Folder of one partition of the current version (for tables written with
        ``partition_by``), readable as a table of its own."""
        m = self.manifest()
        parts = "/".join(f"{k}={v}" for k, v in values.items())
        return f"{self.path}/{m['segments'][0]}/{parts}"

    def recorded(self, name: str) -> list:
        """All entries that appends recorded under ``name`` in their ``info`` lists."""
        return [x for v in range(1, self.version() + 1) for x in self.manifest(v).get(name, ())]

    def append(self, df: DataFrame, policy: str = "add_columns", info: dict | None = None) -> int:
        """Add rows as a new segment after checking the schema policy.

        The policy is evaluated before any byte is written; a rejected append
        leaves the table untouched. ``info`` (a batch id, the files read) is published
        in the same step as the rows, so a job that stops in between can neither lose
        nor repeat them.
        """
        from tablework.operators.schema import apply_policy

        base = self.version()
        if base == 0:
            seg = self._write_segment(df)
            return self._publish([seg], df.schema, 0, {"op": "append", **(info or {})})
        stored = self.schema()
        new_schema, df = apply_policy(stored, df, policy)
        seg = self._write_segment(df)
        m = self.manifest(base)
        return self._publish(m["segments"] + [seg], new_schema, base,
                             {"op": "append", **(info or {})})

    def merge(self, incoming: DataFrame, keys: Sequence[str],
              delete_when: Column | None = None) -> int:
        """Upsert by key with null-safe key match, optionally deleting tombstoned keys.

        Result = stored rows whose key is absent from ``incoming`` plus the
        incoming rows that are not tombstones. The merged table is staged as a
        new segment and swapped in by the manifest, so the old version stays
        readable throughout.
        """
        from tablework.operators.history import merge_by_key

        base = self.version()
        if base == 0:
            body = incoming if delete_when is None else incoming.filter(
                ~F.coalesce(delete_when, F.lit(False)))
            seg = self._write_segment(body)
            return self._publish([seg], body.schema, 0, {"op": "merge"})
        merged = merge_by_key(self.read(base), incoming, keys, delete_when)
        seg = self._write_segment(merged)
        return self._publish([seg], merged.schema, base, {"op": "merge"})


def write_branches(df: DataFrame, tag_col: str,
                   targets: dict[str, tuple[ManagedTable, Sequence[str]]],
                   mode: str = "append") -> dict[str, int]:
    """Write the branches of a split in one pass and publish each to its table.

    ``targets`` maps a tag value to (table, columns). The rows are written once,
    partitioned by ``tag_col``; each table's next manifest then points at its
    branch folder (``tag_col=value``), with its own column list. So a split into
    pass and reject tables scans and evaluates the source once, not once per
    branch. ``mode`` is append (add the folder as a segment) or replace.
    """
    first = next(iter(targets.values()))[0]
    seg = f"{first.path}/seg-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(tag_col).parquet(seg)
    versions = {}
    for value, (table, columns) in targets.items():
        folder = f"{seg}/{tag_col}={value}"
        schema = T.StructType([df.schema[c] for c in columns])
        if not path_exists(table.spark, folder):
            table.spark.createDataFrame([], schema).write.parquet(folder)
        base = table.version()
        segments = [folder]
        if mode == "append" and base:
            segments = table.manifest(base)["segments"] + [folder]
        versions[value] = table._publish(segments, schema, base, {"op": mode})
    return versions


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` cast to its types; absent ones as null."""
    present = {c.lower(): c for c in df.columns}
    return df.select(*[
        (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None))
        .cast(f.dataType).alias(f.name) for f in schema.fields])
