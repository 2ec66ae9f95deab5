"""Tables that keep their names while their rows are replaced.

A table is a name in the session catalog over a folder that is never written
twice. A new set of rows goes to a new folder, and one catalog command then
points the name at it. Whoever reads by name sees either the last finished rows
or the new ones; a run stopped before that command changes nothing, and frames
already reading the old folder are not disturbed.

With a shared metastore (``spark.sql.catalogImplementation=hive``) names outlive
the application; the default catalog keeps them as long as the session lives.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from starforge.session import shared_dir
from starforge.sources.lake import evolve_schema

log = logging.getLogger(__name__)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class NamedTables:
    """Named tables, one database per layer; ``area`` sets the databases of one use apart from others."""

    def __init__(self, spark: SparkSession, area: str = "starforge"):
        self.spark = spark
        self.area = area
        self._folders: dict[str, list[str]] = {}  # what this object wrote, oldest first

    def name(self, layer: str, name: str) -> str:
        """The name by which SQL finds the table."""
        return f"{self.area}_{layer}.{name}"

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        """The rows that the name stands for now; later replacements do not change this frame."""
        return self.spark.table(self.name(layer, name))

    def write(self, df: DataFrame, layer: str, name: str, merge_schema: bool = True) -> DataFrame:
        """Replace the table's rows with ``df``, which may read the table itself; return them read back.

        Columns of the stored table that ``df`` lacks stay, as NULL; new ones are
        added behind them. A changed type is an error and leaves the table as it
        was. Without ``merge_schema`` the table gets just the columns of ``df``.
        """
        table = self.name(layer, name)
        known = self.exists(layer, name)
        if known and merge_schema:
            df = evolve_schema(df, self.read(layer, name).schema)
        folder = f"{shared_dir(self.spark)}/starforge/tables/{table}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        if known and not merge_schema:
            self.spark.sql(f"DROP TABLE {table}")  # the files stay
            known = False
        if known:
            old = set(self.read(layer, name).columns)
            added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in old)
            if added:
                self.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({added})")
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_quoted(folder)}")
        else:
            database = table.split(".")[0]
            home = f"{shared_dir(self.spark)}/starforge/databases/{database}"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quoted(home)}")
            self.spark.catalog.createTable(table, path=folder, source="parquet", schema=df.schema)
        self._folders.setdefault(table, []).append(folder)
        stored = self.read(layer, name)
        if log.isEnabledFor(logging.INFO):  # counting reads the table again
            log.info("%s now has %d rows in %s", table, stored.count(), folder)
        return stored

    def write_sql(self, sql: str, layer: str, name: str) -> DataFrame:
        """Replace the table with the result of a query, which may name any stored table."""
        return self.write(self.spark.sql(sql), layer, name)

    def remove_old_versions(self, layer: str, name: str) -> None:
        """Delete the earlier rows of a table that this object has written.

        Folders of other runs are left to whoever keeps the store: they may have readers.
        """
        folders = self._folders.get(self.name(layer, name), [])
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        while len(folders) > 1:
            path = jvm.org.apache.hadoop.fs.Path(folders.pop(0))
            path.getFileSystem(conf).delete(path, True)
