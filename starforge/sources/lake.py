"""Stored layers: Parquet tables under one root folder, one folder per layer.

Each table is replaced whole (or, when partitioned, partition by partition)
with schema merging: columns of the stored table that new rows lack are kept
as NULL, new columns are appended, and a type change is an error. Parquet
overwrites are not atomic; a table counts as complete only when Spark's commit
marker ``_SUCCESS`` is present, which is what restarts check.
"""

from __future__ import annotations

import hashlib
import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.session import run_dir, shared_dir

_SCHEMA_FILE = "_schema.json"
_RUN_FILE = "_run.json"


def evolve_schema(df: DataFrame, existing: StructType) -> DataFrame:
    """Stored columns first, in their order (NULL where ``df`` lacks them), then new ones.

    A column present in both with a different type raises ``TypeError``.
    """
    new = {f.name: f for f in df.schema.fields}
    old_names = {f.name for f in existing.fields}
    for field in existing.fields:
        if field.name in new and new[field.name].dataType != field.dataType:
            raise TypeError(f"column {field.name!r} changes type from "
                            f"{field.dataType.simpleString()} to "
                            f"{new[field.name].dataType.simpleString()}")
    cols = [df[f.name] if f.name in new else F.lit(None).cast(f.dataType).alias(f.name)
            for f in existing.fields]
    cols += [df[name] for name in df.columns if name not in old_names]
    return df.select(*cols)


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Gather each partition value's rows before a partitioned write.

    Without it every task writes a file into every partition value it holds
    (tasks x values small files). A rebalance lets adaptive execution size the
    output: small values share a task and a value too large for one task is
    split across several, so one hot value does not become one huge task.
    """
    return df.hint("rebalance", *partition_by)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every file under ``paths``: name, length and modification time.

    Equal digests mean the inputs were not changed, added to or removed from.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm = spark.sparkContext._jvm
    digest = hashlib.sha1()
    for path in sorted(paths):
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        entries = []
        if fs.exists(hpath):
            files = fs.listFiles(hpath, True)
            while files.hasNext():
                st = files.next()
                entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        digest.update(repr((path, sorted(entries))).encode("utf-8"))
    return digest.hexdigest()


def _published_marker(spark: SparkSession, key: str) -> str:
    return f"{shared_dir(spark)}/starforge/published/{key}.json"


def _run_marker(spark: SparkSession, job: str, inputs: str) -> str:
    return f"{shared_dir(spark)}/starforge/runs/{job}-{inputs}.json"


class Lake:
    """Bronze, silver and gold tables stored as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> "Lake":
        """A fresh lake in a new folder under the cluster's shared folder."""
        return cls(spark, run_dir(spark, label))

    @classmethod
    def lasting(cls, spark: SparkSession, label: str, source: str) -> "Lake":
        """The one lake for ``label`` and what is read from ``source``, found again by every run."""
        digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
        return cls(spark, f"{shared_dir(spark)}/starforge/lasting/{label}-{digest}")

    # -- file-system helpers (Hadoop FileSystem, so any cluster store works) --
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return self._path(path).getFileSystem(conf)

    def _exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def _write_text(self, path: str, text: str) -> None:
        stream = self._fs(path).create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def _read_text(self, path: str) -> str:
        jvm = self.spark.sparkContext._jvm
        stream = self._fs(path).open(self._path(path))
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    # -- tables --
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        """True when the table was completely written: rows committed, then the schema stored."""
        table = self.path(layer, name)
        return self._exists(f"{table}/_SUCCESS") and self._exists(f"{table}/{_SCHEMA_FILE}")

    def has_partitions(self, layer: str, name: str) -> bool:
        """True once partitions of the table were stored; overwriting them leaves no commit marker for ``exists``."""
        return self._exists(f"{self.path(layer, name)}/{_SCHEMA_FILE}")

    def schema(self, layer: str, name: str) -> StructType:
        text = self._read_text(f"{self.path(layer, name)}/{_SCHEMA_FILE}")
        return StructType.fromJson(json.loads(text))

    def read(self, layer: str, name: str) -> DataFrame:
        """The stored table, with its columns in their written order and types."""
        schema = self.schema(layer, name)
        return self.spark.read.schema(schema).parquet(self.path(layer, name)).select(
            *[F.col(f"`{f.name}`") for f in schema.fields])

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None,
              merge_schema: bool = True) -> DataFrame:
        """Replace the table's rows with ``df``; return the stored table read back."""
        if merge_schema and self._exists(f"{self.path(layer, name)}/{_SCHEMA_FILE}"):
            df = evolve_schema(df, self.schema(layer, name))
        if partition_by:
            df = clustered(df, partition_by)
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
        writer.save(self.path(layer, name))
        self._write_text(f"{self.path(layer, name)}/{_SCHEMA_FILE}", df.schema.json())
        return self.read(layer, name)

    def overwrite_partitions(self, df: DataFrame, layer: str, name: str,
                             partition_by: list[str]) -> DataFrame:
        """Replace only the partitions that ``df`` has rows for; keep all others."""
        if self._exists(f"{self.path(layer, name)}/{_SCHEMA_FILE}"):
            df = evolve_schema(df, self.schema(layer, name))
        (clustered(df, partition_by).write.mode("overwrite").format("parquet")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
         .save(self.path(layer, name)))
        self._write_text(f"{self.path(layer, name)}/{_SCHEMA_FILE}", df.schema.json())
        return self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        if self._exists(f"{self.path(layer, name)}/{_SCHEMA_FILE}"):
            df = evolve_schema(df, self.schema(layer, name))
        df.write.mode("append").format("parquet").save(self.path(layer, name))
        self._write_text(f"{self.path(layer, name)}/{_SCHEMA_FILE}", df.schema.json())

    def write_sql(self, sql: str, layer: str, name: str, **frames: DataFrame) -> DataFrame:
        """Replace a table with the result of a SQL query over named frames.

        The frames are bound as query parameters (``{name}`` in the text), so
        no session-wide view is created and concurrent jobs cannot clash.
        """
        return self.write(self.spark.sql(sql, **frames), layer, name)

    # -- publishing a finished lake for readers --
    def publish(self, key: str) -> None:
        """Record this lake as the finished one for inputs with fingerprint ``key``."""
        self._write_text(_published_marker(self.spark, key), json.dumps({"root": self.root}))

    @classmethod
    def published(cls, spark: SparkSession, key: str) -> "Lake | None":
        """The lake last published for fingerprint ``key``, if any."""
        probe = cls(spark, shared_dir(spark))
        marker = _published_marker(spark, key)
        if not probe._exists(marker):
            return None
        try:
            return cls(spark, json.loads(probe._read_text(marker))["root"])
        except (ValueError, KeyError):
            return None

    # -- runs --
    @classmethod
    def open_run(cls, spark: SparkSession, job: str, inputs: str) -> "Lake":
        """The lake of the last run of ``job`` if that run was stopped, else one in a new folder.

        ``inputs`` is a fingerprint of what the job reads: after a change the
        job starts anew. Finished lakes are never written again, so readers of
        an earlier run are not disturbed. Runs of one job on the same inputs
        must not overlap.
        """
        probe, marker = cls(spark, shared_dir(spark)), _run_marker(spark, job, inputs)
        if probe._exists(marker):
            last = json.loads(probe._read_text(marker) or "{}")
            if last.get("finished") is False:
                return cls(spark, last["root"])
        lake = cls.for_run(spark, job)
        lake._write_text(marker, json.dumps({"root": lake.root, "finished": False}))
        return lake

    def close_run(self, job: str, inputs: str) -> None:
        """Record that all tables of the run are stored."""
        self._write_text(_run_marker(self.spark, job, inputs), json.dumps({"root": self.root, "finished": True}))

    def start_run(self, as_of: datetime | None = None) -> datetime:
        """The run's shared load time; a restarted run gets back the time it started with."""
        marker = f"{self.root}/{_RUN_FILE}"
        if self._exists(marker):
            return datetime.fromisoformat(json.loads(self._read_text(marker))["as_of"])
        as_of = as_of or datetime.now(timezone.utc)
        self._write_text(marker, json.dumps({"as_of": as_of.isoformat()}))
        return as_of
