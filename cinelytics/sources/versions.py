"""Stored tables that readers find by name, always in one complete version.

Publishing writes the new contents to folders of their own and then adds one file to a small
log, which names the folders of every table's versions. The newest entry counts, so all tables
of a delivery switch in that one step, readers never see half of it, and a delivery that fails
leaves the earlier version in place. Earlier versions stay on disk until someone removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.schema import TABLE_COLUMNS, schema_of

LOG_SCHEMA = "table_name string, version bigint, published_at timestamp, paths array<string>"


class TableStore:
    """The stored tables under one folder, e.g. all those of one service."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _current(self) -> dict[str, tuple[int, list[str]]]:
        """Number and paths of every table's current version; of two published at once the later one counts."""
        newest = self._log().groupBy("table_name").agg(F.max(F.struct("version", "published_at", "paths")).alias("now"))
        return {r.table_name: (r.now.version, list(r.now.paths)) for r in newest.collect()}

    def all_paths(self) -> dict[str, list[str]]:
        """The folders and files that make up the current version of every table."""
        return {name: paths for name, (_, paths) in self._current().items()}

    def paths(self, name: str) -> list[str] | None:
        """Those of one table, or None if it was never published."""
        return self.all_paths().get(name)

    def read(self, name: str) -> DataFrame:
        """The table's current version."""
        paths = self.paths(name)
        if paths is None:
            raise KeyError(name)
        reader = self.spark.read.schema(schema_of(name)) if name in TABLE_COLUMNS else self.spark.read
        return reader.parquet(*paths)

    def new_folder(self, name: str) -> str:
        """A folder for contents of the table that no one reads yet."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def publish(self, frames: Mapping[str, DataFrame]) -> None:
        """Store whole new contents of tables and make all of them current at once."""
        stored = {}
        for name, df in frames.items():
            stored[name] = [self.new_folder(name)]
            df.write.parquet(stored[name][0])
        self.switch(stored)

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table, which may be new; what it holds already is not written again."""
        folder = self.new_folder(name)
        rows.write.parquet(folder)
        self.switch({name: [*(self.paths(name) or []), folder]})

    def switch(self, paths: Mapping[str, list[str]]) -> None:
        """Make these folders and files, completely written, the current versions of their tables."""
        now = self._current()
        rows = [(name, now.get(name, (0, []))[0] + 1, list(own)) for name, own in paths.items()]
        entries = self.spark.createDataFrame(rows, "table_name string, version bigint, paths array<string>")
        entries = entries.select("table_name", "version", F.current_timestamp().alias("published_at"), "paths")
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
