"""Stored tables: typed loads, the year-partitioned play store, clustered layouts and summaries.

Writers take an output folder that must not exist yet (appends excepted) and never delete
anything. Jobs write each run to a fresh folder (see `cinelytics.session.new_run_dir`), so a
failed run never leaves a half written input behind and a repeated load simply makes a new
version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.exprs import as_ts
from cinelytics.schema import PLAY_BUCKETS, TABLE_NAMES, schema_of
from cinelytics.session import checkpoint_dir
from cinelytics.sources.tables import Tables, scan_table


class SchemaMismatch(ValueError):
    """A raw file's columns or types differ from the declared schema."""


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail when the file's own schema differs from the declared one (names and types, in order)."""
    found = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").schema
    declared = schema_of(name)
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: expected {want}, found {got}")


def reload_tables(frames: dict[str, DataFrame], path: str) -> Tables:
    """Store whole new contents of tables under `path` (one folder per table) and return them as a bundle.

    `path` must be a fresh folder: repeating a load writes a new version beside the old one
    instead of changing data that other readers may still use.
    """
    spark = next(iter(frames.values())).sparkSession
    for name, df in frames.items():
        df.select(*schema_of(name).fieldNames()).write.mode("errorifexists").parquet(f"{path}/{name}")
    return Tables.load_stored(spark, path)


def load_raw_tables(spark: SparkSession, raw_root: str, out_root: str, names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Read each raw table with its declared schema, drop identical repeated rows and store it typed.

    Returns one report row per table: rows read, rows kept and repeats dropped. Nothing else
    is changed: dirty values and unknown ids are kept as delivered.
    """
    report = []
    for name in names:
        check_schema(spark, raw_root, name)
        raw = scan_table(spark, raw_root, name)
        rows_read = raw.count()
        raw.dropDuplicates().write.mode("errorifexists").parquet(f"{out_root}/{name}")
        rows_kept = spark.read.parquet(f"{out_root}/{name}").count()
        report.append((name, rows_read, rows_kept, rows_read - rows_kept))
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_kept bigint, repeats_dropped bigint"
    )


def range_bucket(value: Column, buckets: tuple[tuple[str, str | None], ...]) -> Column:
    """Name of the first bucket whose exclusive upper bound exceeds `value`; the last bound is
    None (open). A NULL value falls in the last bucket."""
    expr = None
    for name, bound in buckets:
        if bound is None:
            expr = expr.otherwise(F.lit(name)) if expr is not None else F.lit(name)
        else:
            cond = value < F.lit(bound).cast("timestamp_ntz")
            expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def bucket_of(started_at: Column) -> Column:
    """Range bucket of a play's start time: before 2025, 2025, 2026, later."""
    return range_bucket(started_at, PLAY_BUCKETS)


def write_range_partitioned(
    df: DataFrame, column: str, buckets: tuple[tuple[str, str | None], ...], path: str, name: str = "bucket"
) -> None:
    """Store `df` in one folder per range bucket of `column` (Hive-style `<name>=<bucket>`).

    Readers that filter on `name` touch only the matching folders. Each task writes its rows
    to the buckets they fall in, so no bucket has to fit in a single task.
    """
    df.withColumn(name, range_bucket(F.col(column), buckets)).write.mode("errorifexists").partitionBy(name).parquet(path)


def write_plays_by_year(plays: DataFrame, path: str) -> None:
    """Store plays partitioned by start-time bucket into the new folder `path`."""
    write_range_partitioned(plays, "started_at", PLAY_BUCKETS, path)


def read_play_store(spark: SparkSession, path: str) -> DataFrame:
    schema = schema_of("plays").add("bucket", "string")
    return spark.read.schema(schema).parquet(path)


def bucket_bounds(spark: SparkSession) -> DataFrame:
    """The four buckets with their exclusive upper bounds (NULL for the open last one)."""
    return spark.createDataFrame(list(PLAY_BUCKETS), "bucket string, bound string").select(
        "bucket", F.col("bound").cast("timestamp_ntz").alias("upper_bound")
    )


def partition_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows and upper bound per stored bucket, empty buckets included."""
    counts = read_play_store(spark, path).groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    return bucket_bounds(spark).join(counts, "bucket", "left").select(
        "bucket", "upper_bound", F.coalesce("rows", F.lit(0)).alias("rows")
    )


def buckets_overlapping(start: str, end: str) -> list[str]:
    """Buckets whose time span meets the half-open range [start, end)."""
    out, lower = [], None
    for name, bound in PLAY_BUCKETS:
        if (bound is None or start < bound) and (lower is None or end > lower):
            out.append(name)
        lower = bound
    return out


def scan_time_range(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Plays, distinct profiles and first/last start in [start, end), reading only overlapping buckets."""
    store = read_play_store(spark, path)
    rows = store.where(
        F.col("bucket").isin(buckets_overlapping(start, end))
        & (F.col("started_at") >= as_ts(start))
        & (F.col("started_at") < as_ts(end))
    )
    return rows.agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("profile_id").alias("profiles"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
    )


def merge_late_plays(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Insert batch plays not yet stored into the bucket of their start time.

    Only the buckets the batch touches are read for the existence check and only their
    folders receive new files; a rerun inserts nothing. The rows to insert are checkpointed
    to reliable storage first, so a lost executor cannot make the write see a changed store.
    Returns rows before, inserted and after per bucket.
    """
    checkpoint_dir(spark)
    before = {r.bucket: r.rows for r in partition_row_counts(spark, path).collect()}
    incoming = batch.dropDuplicates(["play_id"]).withColumn("bucket", bucket_of(F.col("started_at")))
    touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
    stored = read_play_store(spark, path).where(F.col("bucket").isin(touched)).select("play_id", "bucket")
    new_rows = incoming.join(stored, ["play_id", "bucket"], "left_anti").checkpoint(eager=True)
    inserted = {r.bucket: r.n for r in new_rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).collect()}
    new_rows.select(*schema_of("plays").fieldNames(), "bucket").write.mode("append").partitionBy("bucket").parquet(path)
    rows = [(b, before[b], inserted.get(b, 0), before[b] + inserted.get(b, 0)) for b, _ in PLAY_BUCKETS]
    return spark.createDataFrame(rows, "bucket string, rows_before bigint, rows_inserted bigint, rows_after bigint")


# Lookup layouts: a table is range-partitioned and sorted on these keys so that Parquet
# min/max statistics let a lookup on the leading key skip most files.
CLUSTER_KEYS = {
    "plays": ["profile_id", "started_at"],
    "users": ["city", "plan_id", "status"],
    "content": ["category_id", "release_year"],
    "payments": ["user_id", "status", "period_year"],
}


def write_clustered(df: DataFrame, keys: list[str], path: str, files: int | None = None) -> None:
    """Write `df` range-partitioned and sorted by `keys` into the new folder `path`.

    Without `files`, adaptive execution sizes the range partitions from the data, so each
    output file holds a contiguous key range of about the advisory partition size at any scale.
    """
    ranged = df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    ranged.sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)


def refresh_summary(summary: DataFrame, path: str) -> DataFrame:
    """Store a summary recomputed in full into the new folder `path` and read it back."""
    summary.write.mode("errorifexists").parquet(path)
    return summary.sparkSession.read.parquet(path)


def summary_freshness(summaries: dict[str, DataFrame]) -> DataFrame:
    """Row count and latest computation time of each stored summary."""
    out = None
    for name, summary in summaries.items():
        one = summary.agg(
            F.count(F.lit(1)).alias("rows"), F.max("computed_at").alias("computed_at")
        ).select(F.lit(name).alias("summary_name"), "rows", "computed_at")
        out = one if out is None else out.unionByName(one)
    return out


# Statements that state the stored results directly from the raw tables.
PLAY_BUCKET_SQL = (
    "CASE WHEN started_at < TIMESTAMP '2025-01-01 00:00:00' THEN 'before_2025' "
    "WHEN started_at < TIMESTAMP '2026-01-01 00:00:00' THEN 'y2025' "
    "WHEN started_at < TIMESTAMP '2027-01-01 00:00:00' THEN 'y2026' ELSE 'later' END"
)

PARTITION_ROW_COUNTS_SQL = f"""
WITH b(bucket, upper_bound) AS (VALUES ('before_2025', TIMESTAMP '2025-01-01 00:00:00'),
  ('y2025', TIMESTAMP '2026-01-01 00:00:00'), ('y2026', TIMESTAMP '2027-01-01 00:00:00'), ('later', NULL)),
c AS (SELECT {PLAY_BUCKET_SQL} AS bucket, count(*) AS n FROM (SELECT DISTINCT * FROM plays) GROUP BY 1)
SELECT b.bucket, b.upper_bound, coalesce(c.n, 0) AS rows FROM b LEFT JOIN c USING (bucket)
"""

SCAN_TIME_RANGE_SQL = """
SELECT count(*) AS plays, count(DISTINCT profile_id) AS profiles, min(started_at) AS first_started_at,
       max(started_at) AS last_started_at
FROM (SELECT DISTINCT * FROM plays)
WHERE started_at >= TIMESTAMP '2025-03-01 00:00:00' AND started_at < TIMESTAMP '2025-09-01 00:00:00'
"""

CLUSTERED_PLAYS_SQL = "SELECT DISTINCT * FROM plays"

LOAD_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS rows_kept, "
    f"(SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS repeats_dropped"
    for n in TABLE_NAMES
)
