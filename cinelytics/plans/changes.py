"""Change jobs: `job(spark, root)` applies a batch to the tables under `root` and stores the result.

The new tables and the per-request outcomes go to a fresh run folder under the session's
store; each job returns its report read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators import billing, cascade, exports, gates, lifecycle, merging, queue, spelling
from cinelytics.plans.storage import service_tables
from cinelytics.session import new_run_dir
from cinelytics.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables.load(spark, root)


def _outcomes(t: Tables, job: str, change: lifecycle.Change) -> DataFrame:
    return lifecycle.write_change(change, new_run_dir(t.spark, job), t)


def _extra(t: Tables, job: str, change: lifecycle.Change, name: str) -> DataFrame:
    base = new_run_dir(t.spark, job)
    lifecycle.write_change(change, base, t)
    return t.spark.read.parquet(f"{base}/{name}")


def register_users(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _outcomes(t, "register_users", lifecycle.register_users(t))


def change_plans(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _outcomes(t, "change_plans", lifecycle.change_plans(t))


def renew_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _extra(t, "renew_subscriptions", lifecycle.renew_subscriptions(t), "totals")


def erase_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _extra(t, "erase_accounts", lifecycle.erase_accounts(t), "removed")


def update_popularity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _outcomes(t, "update_popularity", lifecycle.update_popularity(t))


def reactivate_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _outcomes(t, "reactivate_accounts", lifecycle.reactivate_accounts(t))


def cascade_delete_suspended(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _outcomes(t, "cascade_delete_suspended", cascade.cascade_delete_suspended(t))


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Delete podcasts, fifth and later seasons and accounts that never paid, as far as nothing else points at them."""
    t = _t(spark, root)
    podcasts = t.content.join(t.categories.where("category_name = 'Podcast'"), "category_id", "left_semi")
    keys = {"content": podcasts, "seasons": t.seasons.where("season_number >= 5"), "users": t.users.where("last_paid_at is null")}
    return _outcomes(t, "cascade_delete", cascade.delete_with_children(t, keys))


def merge_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _outcomes(t, "merge_accounts", merging.merge_duplicate_accounts(t))


def settle_billing_periods(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _outcomes(t, "settle_billing_periods", billing.settle_billing_periods(t))


def standardize_cities(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _outcomes(t, "standardize_cities", spelling.standardize_cities(t))


def export_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Write a document for each account whose erasure is asked for, and list the records in them."""
    t = _t(spark, root)
    base = new_run_dir(spark, "export_accounts")
    exports.account_records(t, t.account_requests.where("kind = 'ERASE'")).write.parquet(f"{base}/records")
    records = spark.read.parquet(f"{base}/records")
    exports.write_documents(records, f"{base}/documents")
    return records.drop("record")


def update_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    users = lifecycle.update_rows(t.users, lifecycle.user_fixes(t.users), "user_id")
    base = new_run_dir(spark, "update_rows")
    users.write.mode("errorifexists").parquet(f"{base}/users")
    return spark.read.parquet(f"{base}/users").select("user_id", "status", "phone")


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    batch = t.account_requests.where(F.col("kind") == "REGISTER").select("seq", "user_id")
    return lifecycle.assign_ids(batch, t.users, "user_id").select("seq", "user_id")


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    batch = t.account_requests.where(F.col("kind") == "REGISTER").select(
        "seq", "user_id", "user_name", "email", "phone", "birth_date", "city", "plan_id", "referrer_id"
    )
    numbered = lifecycle.assign_ids(batch, t.users, "user_id")
    appended = lifecycle.append_rows(t.users, numbered, lifecycle.user_defaults())
    base = new_run_dir(spark, "append_rows")
    t.users.write.mode("errorifexists").parquet(f"{base}/users")
    appended.write.mode("append").parquet(f"{base}/users")
    stored = spark.read.parquet(f"{base}/users")
    return stored.where(F.col("user_id") > t.users.agg(F.max("user_id")).scalar())


def _gate(spark: SparkSession, job: str, judged: DataFrame, key: str, keep: list[str]) -> DataFrame:
    """Store accepted and rejected rows apart (one write, split by the flag) and return the outcomes."""
    base = new_run_dir(spark, job)
    judged.write.mode("errorifexists").partitionBy("accepted").parquet(f"{base}/rows")
    stored = spark.read.parquet(f"{base}/rows")
    return stored.select(key, F.col("accepted").cast("boolean").alias("accepted"), "error_code", *keep)


def gate_plays(spark: SparkSession, root: str) -> DataFrame:
    """Judge arriving plays: accepted ones that the stored plays lack become part of them, rejected ones are kept apart."""
    t = _t(spark, root)
    judged = gates.gate_plays(t.once("plays"), t.profiles, t.users)
    tables, base = service_tables(spark, root), new_run_dir(spark, "gate_plays")
    known = tables.paths("plays")
    if known:
        stored = tables.read("plays").select("play_id", F.lit(True).alias("stored"))
        judged = judged.join(stored, "play_id", "left")
    judged = judged.withColumn("is_new", F.col("accepted") & (F.col("stored").isNull() if known else F.lit(True))).drop("stored")
    judged.write.mode("errorifexists").partitionBy("accepted", "is_new").parquet(base)
    rows = spark.read.schema(judged.schema).parquet(base)
    if not rows.where("accepted and is_new").isEmpty():
        tables.switch({"plays": [*(known or []), f"{base}/accepted=true/is_new=true"]})
    return rows.select("play_id", "accepted", "error_code")


def gate_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    judged = gates.gate_profiles(t.profiles, t.users, t.plans)
    return _gate(spark, "gate_profiles", judged, "profile_id", [])


def gate_ratings(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    judged = gates.gate_ratings(t.once("ratings"), t.plays, t.content)
    return _gate(spark, "gate_ratings", judged, "rating_id", ["best_progress"])


def apply_account_requests(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _outcomes(t, "account_requests", queue.apply_account_requests(t))
