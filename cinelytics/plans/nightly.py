"""The scheduled nightly run: load, audit, apply requests, gate arrivals, renew, refresh summaries.

Each step writes its tables to the run folder and the next step reads them back, so every
step starts from stored data (short lineage, restartable from the last finished step) and
no input is ever overwritten. The result is a log with one row per step and figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.exprs import as_ts
from cinelytics.operators import catalog, gates, lifecycle, quality, queue, revenue
from cinelytics.schema import ROW_KEY
from cinelytics.session import new_run_dir
from cinelytics.sources import store
from cinelytics.sources.tables import Tables
from cinelytics.sources.versions import TableStore


def _changed(t: Tables, change: lifecycle.Change, folder: str) -> Tables:
    """Store a change under `folder` and return the tables as they are after it."""
    lifecycle.write_change(change, folder, t)
    return t.with_paths(TableStore(t.spark, folder).all_paths())


def _new_profiles(t: Tables, since: Column) -> DataFrame:
    """Profiles created from `since` on, judged against what their accounts held before."""
    new = F.coalesce(F.col("created_at") >= since, F.lit(False))
    held = t.profiles.where(~new).groupBy("user_id").agg(F.count(F.lit(1)).alias("held"))
    return gates.gate_profiles(t.profiles.where(new), t.users, t.plans, held)


def _gated(t: Tables, name: str, judged: DataFrame, base: str, log: list) -> Tables:
    """Store the judged arrivals of one table, drop the rejected ones from it and log both counts."""
    folder, key = f"{base}/gates/{name}", ROW_KEY[name]
    judged.write.mode("errorifexists").partitionBy("accepted").parquet(folder)
    verdicts = t.spark.read.schema(judged.schema).parquet(folder)
    counts = verdicts.agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")).first()
    log += [("gates", f"{name}.accepted", counts.yes), ("gates", f"{name}.rejected", counts.no)]
    if not counts.no:
        return t
    rejected = verdicts.where(~F.col("accepted")).select(key)
    kept = {name: t.table(name).join(rejected, key, "left_anti")}
    return _changed(t, lifecycle.Change(kept, rejected, removed={name: (key, rejected)}), f"{base}/gated/{name}")


def nightly_batch(spark: SparkSession, root: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Run the whole night in order and return the step log (step, figure, value)."""
    base = new_run_dir(spark, "nightly")
    log = []

    loaded = store.load_raw_tables(spark, root, f"{base}/loaded")
    log += [("load", f"{r.table_name}.repeats_dropped", r.repeats_dropped) for r in loaded.collect()]
    # The load drops repeated rows, and every later step adds rows with new ids or removes
    # rows, so the bundle keeps no copies and reports need not deduplicate again.
    t = Tables.load_stored(spark, f"{base}/loaded", unique_rows=True)

    violations = quality.violations(t)
    violations.write.mode("errorifexists").parquet(f"{base}/audit/violations")
    summary = quality.audit_summary(spark.read.parquet(f"{base}/audit/violations"))
    log += [("audit", f"{r.check_name}.{r.table_name}.{r.rule}", r.violations) for r in summary.collect()]

    requests = queue.apply_account_requests(t, as_of)
    t = _changed(t, requests, f"{base}/requests")
    outcomes = spark.read.parquet(f"{base}/requests/outcomes")
    log += [("requests", f"{r.kind}.{'accepted' if r.accepted else 'rejected'}", r.n)
            for r in outcomes.groupBy("kind", "accepted").agg(F.count(F.lit(1)).alias("n")).collect()]

    since = as_ts(as_of) - F.expr("INTERVAL 1 DAY")
    t = _gated(t, "profiles", _new_profiles(t, since), base, log)
    t = _gated(t, "plays", gates.gate_plays(t.plays.where(F.col("ingested_at") >= since), t.profiles, t.users), base, log)
    t = _gated(t, "ratings", gates.gate_ratings(t.ratings.where(F.col("rated_at") >= since), t.plays, t.content), base, log)

    renewal = lifecycle.renew_subscriptions(t, as_of)
    t = _changed(t, renewal, f"{base}/renewal")
    totals = spark.read.parquet(f"{base}/renewal/totals").first()
    log += [("renewal", "succeeded", totals.succeeded), ("renewal", "failed", totals.failed)]

    popularity = store.refresh_summary(catalog.content_popularity(t, as_of), f"{base}/summaries/content_popularity")
    monthly = store.refresh_summary(revenue.monthly_revenue(t, as_of), f"{base}/summaries/monthly_revenue")
    log += [("summaries", "content_popularity.rows", popularity.count()), ("summaries", "monthly_revenue.rows", monthly.count())]
    return spark.createDataFrame(log, "step string, figure string, value bigint")
