"""Intermediate tables that several later steps read, in the folder that all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinelytics.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder and read it back: it is computed once, and lost executors don't matter."""
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
