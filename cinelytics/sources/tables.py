"""Lazy bundle of the service's tables, read with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.schema import ROW_KEY, TABLE_COLUMNS, TABLE_NAMES, schema_of


def scan_table(
    spark: SparkSession, root: str, name: str, columns: list[str] | None = None, suffix: str = ".parquet",
    where: str | Column | None = None,
) -> DataFrame:
    """Typed scan of one table stored as `<root>/<name><suffix>`, optionally filtered and projected.

    `where` is a SQL predicate or a Column (comparisons, AND/OR, inclusive BETWEEN, IN,
    NOT IN, LIKE, IS [NOT] NULL); it is applied before the projection, so it may use columns
    that are not kept, and Spark pushes it into the Parquet reader.
    """
    df = spark.read.schema(schema_of(name)).parquet(f"{root.rstrip('/')}/{name}{suffix}")
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df


def once(df: DataFrame, name: str, *columns: str, where: Column | None = None) -> DataFrame:
    """Drop identical repeated rows of a delivered table.

    `where` is applied first, so that it reaches the scan. With `columns`, only those and the
    row key are read, and copies collapse in a hash aggregate. Where rows equal in the row key
    are copies, deduplicating on that one key is the same as a whole-row distinct and shuffles
    a single column's hash.
    """
    if where is not None:
        df = df.where(where)
    key = ROW_KEY.get(name)
    if key and columns:
        return df.select(*dict.fromkeys([key, *columns])).distinct()
    return df.dropDuplicates([key]) if key else df.dropDuplicates()


def only_ids(df: DataFrame, key: str, ids: list[int] | DataFrame | None) -> DataFrame:
    """The rows whose `key` is in `ids`: a short list, which reaches the scan, or a frame with that column; None keeps all."""
    if ids is None:
        return df
    return df.join(ids, key, "left_semi") if isinstance(ids, DataFrame) else df.where(F.col(key).isin(ids))


class Tables:
    """The tables of one data set, read lazily from Parquet.

    `tables.plays` is the table as stored; `tables.once("plays")` has each delivered row once.
    A bundle of tables known to hold no repeated rows (`unique_rows=True`) returns them as
    stored from `once`, so no report shuffles a large fact only to drop copies.
    A bundle can also be built from DataFrames, e.g. the outputs of a change job.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, frames: dict[str, DataFrame] | None = None,
        suffix: str = ".parquet", unique_rows: bool = False, paths: dict[str, list[str]] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.suffix = suffix
        self.unique_rows = unique_rows
        self._given = dict(frames or {})
        self._frames = dict(self._given)
        self._paths = dict(paths or {})

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Tables":
        """Raw files: `<root>/<name>.parquet`."""
        return cls(spark, root)

    @classmethod
    def load_stored(cls, spark: SparkSession, folder: str, unique_rows: bool = False) -> "Tables":
        """Tables written by the jobs: one folder per table, `<folder>/<name>`.

        `unique_rows=True` promises that no table holds a delivered row twice (as the loader
        writes them), so reports skip the deduplicating shuffle of the large facts.
        """
        return cls(spark, folder, suffix="", unique_rows=unique_rows)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            paths = self.paths_of(name)
            if paths is None:
                raise KeyError(name)
            self._frames[name] = self.spark.read.schema(schema_of(name)).parquet(*paths)
        return self._frames[name]

    def paths_of(self, name: str) -> list[str] | None:
        """The stored folders and files that hold the whole table, or None if it is computed."""
        if name in self._given:
            return None
        return self._paths.get(name) or (self.root and [f"{self.root.rstrip('/')}/{name}{self.suffix}"])

    def once(self, name: str, *columns: str, where: Column | None = None) -> DataFrame:
        """The table's rows that meet `where`, each delivered row once; as stored when the bundle promises unique rows."""
        if self.unique_rows:
            return self.table(name) if where is None else self.table(name).where(where)
        return once(self.table(name), name, *columns, where=where)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A bundle where the given tables replace these; it keeps this bundle's unique-rows
        promise, which the given tables must then keep too."""
        paths = {n: p for n, p in self._paths.items() if n not in frames}
        return Tables(self.spark, self.root, self._given | frames, self.suffix, self.unique_rows, paths)

    def with_paths(self, paths: dict[str, list[str]]) -> "Tables":
        """A bundle where these folders and files hold the given tables; the promise of unique rows stays."""
        given = {n: df for n, df in self._given.items() if n not in paths}
        return Tables(self.spark, self.root, given, self.suffix, self.unique_rows, self._paths | paths)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_COLUMNS:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return TABLE_NAMES
