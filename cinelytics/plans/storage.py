"""Storage jobs: `job(spark, root)` keeps stored tables of the raw ones under `root`.

Loads and refreshes replace the current version of a table in one step. Jobs that only read a
stored table find it by name and build it first if no one has. Other jobs write to a fresh run
folder and return what they stored, read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators import catalog, quality, revenue
from cinelytics.schema import TABLE_NAMES
from cinelytics.session import new_run_dir, service_folder
from cinelytics.sources import linked, store
from cinelytics.sources.tables import Tables, scan_table
from cinelytics.sources.versions import TableStore


PLAYS, POPULARITY, REVENUE = "plays_by_year", "content_popularity", "monthly_revenue"


def service_tables(spark: SparkSession, root: str) -> TableStore:
    """The stored tables that belong to the raw ones under `root`."""
    return TableStore(spark, service_folder(spark, root))


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    tables, folder = service_tables(spark, root), new_run_dir(spark, "tables")
    report = store.load_raw_tables(spark, root, folder)
    tables.switch({name: [f"{folder}/{name}"] for name in TABLE_NAMES})
    return report


def load_linked_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load seasons, episodes, title links, complaints and plays; return the rows set aside."""
    folders, aside = linked.load_linked_tables(Tables.load(spark, root), new_run_dir(spark, "linked"))
    service_tables(spark, root).switch(folders)
    return aside


def _store_plays(spark: SparkSession, root: str) -> str:
    tables = service_tables(spark, root)
    path = tables.new_folder(PLAYS)
    store.write_plays_by_year(Tables.load(spark, root).once("plays"), path)
    tables.switch({PLAYS: [path]})
    return path


def _stored_plays(spark: SparkSession, root: str) -> str:
    paths = service_tables(spark, root).paths(PLAYS)
    return paths[0] if paths else _store_plays(spark, root)


def partition_plays_by_year(spark: SparkSession, root: str) -> DataFrame:
    return store.partition_row_counts(spark, _store_plays(spark, root))


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return store.partition_row_counts(spark, _stored_plays(spark, root))


def scan_time_range(spark: SparkSession, root: str) -> DataFrame:
    return store.scan_time_range(spark, _stored_plays(spark, root), "2025-03-01 00:00:00", "2025-09-01 00:00:00")


def write_clustered_plays(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.load(spark, root)
    base = new_run_dir(spark, "clustered")
    for name, keys in store.CLUSTER_KEYS.items():
        df = t.once("plays") if name == "plays" else scan_table(spark, root, name)
        store.write_clustered(df, keys, f"{base}/{name}")
    return spark.read.parquet(f"{base}/plays")


def refresh_content_popularity(spark: SparkSession, root: str) -> DataFrame:
    tables = service_tables(spark, root)
    tables.publish({POPULARITY: catalog.content_popularity(Tables.load(spark, root))})
    return tables.read(POPULARITY)


def refresh_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    tables = service_tables(spark, root)
    tables.publish({REVENUE: revenue.monthly_revenue(Tables.load(spark, root))})
    return tables.read(REVENUE)


def _summary(spark: SparkSession, root: str, name: str) -> DataFrame:
    paths = service_tables(spark, root).paths(name)
    if paths:
        return spark.read.parquet(*paths)
    return {POPULARITY: refresh_content_popularity, REVENUE: refresh_monthly_revenue}[name](spark, root)


def summary_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return revenue.summary_revenue_rollup(_summary(spark, root, REVENUE))


def summary_freshness(spark: SparkSession, root: str) -> DataFrame:
    return store.summary_freshness({name: _summary(spark, root, name) for name in (POPULARITY, REVENUE)})


SUMMARY_FRESHNESS_SQL = f"""
SELECT 'content_popularity' AS summary_name, count(*) AS rows, TIMESTAMP '2026-07-01 00:00:00' AS computed_at
FROM content
UNION ALL
SELECT 'monthly_revenue', count(*), TIMESTAMP '2026-07-01 00:00:00' FROM ({revenue.MONTHLY_REVENUE_SQL})
"""


def data_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Run every check, store the violation rows, and split each table into clean and quarantined rows.

    Each table is written once, partitioned by a `quarantined` flag, with the failed checks of
    quarantined rows in `reasons`. No violation fails the job.
    """
    t = Tables.load(spark, root)
    base = new_run_dir(spark, "audit")
    quality.violations(t).write.mode("errorifexists").parquet(f"{base}/violations")
    for table in quality.AUDITED_TABLES:
        checked = quality.quarantine_reasons(t, table).withColumn("quarantined", F.size("reasons") > 0)
        checked.write.mode("errorifexists").partitionBy("quarantined").parquet(f"{base}/checked/{table}")
    return quality.audit_summary(spark.read.parquet(f"{base}/violations"))
