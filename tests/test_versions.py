"""Stored tables keep one complete current version, and changes store no more than what changed."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cinelytics.operators import lifecycle
from cinelytics.plans import changes, storage
from cinelytics.sources.tables import Tables
from cinelytics.sources.versions import TableStore


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_readers_find_the_last_complete_delivery(spark, odd):
    t, store = Tables.load(spark, odd), TableStore(spark, new_folder())
    with pytest.raises(KeyError):
        store.read("plays")
    store.publish({"plays": t.plays.limit(10), "plans": t.plans})
    earlier = store.read("plays")
    broken = t.plays.withColumn("device", F.when(F.col("device") == "tv", F.raise_error(F.lit("made up"))).otherwise(F.col("device")))
    with pytest.raises(Exception, match="made up"):
        store.publish({"plans": t.plans.limit(1), "plays": broken})
    assert (store.read("plays").count(), store.read("plans").count()) == (10, t.plans.count())
    store.publish({"plays": t.plays})
    assert store.read("plays").count() == t.plays.count() and earlier.count() == 10
    store.append("plays", t.plays.limit(5))
    assert store.read("plays").count() == t.plays.count() + 5


def test_reading_jobs_write_nothing_once_tables_are_stored(spark, small):
    stored = storage.service_tables(spark, small)
    first = [sorted(map(str, job(spark, small).collect())) for job in READERS]
    before = stored._log().count()
    assert [sorted(map(str, job(spark, small).collect())) for job in READERS] == first
    assert stored._log().count() == before


READERS = [storage.partition_row_counts, storage.scan_time_range, storage.summary_freshness, storage.summary_revenue_rollup]


def test_registration_writes_only_new_payments(spark, small):
    t, base = Tables.load(spark, small), new_folder()
    accepted = lifecycle.write_change(lifecycle.register_users(t), base, t).where("accepted").count()
    assert spark.read.parquet(f"{base}/payments").count() == accepted > 0
    after = t.with_paths(TableStore(spark, base).all_paths())
    assert after.payments.count() == t.payments.count() + accepted
    assert after.users.count() == t.users.count() + accepted


def test_erasure_writes_only_files_that_held_removed_rows(spark, small):
    folder, base = new_folder(), new_folder()
    raw = Tables.load(spark, small)
    raw.plays.repartitionByRange(8, "profile_id").write.parquet(f"{folder}/plays.parquet")
    t = raw.with_paths({"plays": [f"{folder}/plays.parquet"]})
    # One made-up request for an account whose profiles lie in few of the files.
    someone = t.users.join(t.profiles.join(t.plays, "profile_id"), "user_id").orderBy("user_id").select("email").limit(1)
    requests = someone.select(F.lit(1).cast("bigint").alias("seq"), "email")
    change = lifecycle.erase_accounts(t, requests)
    lifecycle.write_change(change, base, t)
    paths = TableStore(spark, base).all_paths()
    left = t.with_paths(paths)
    assert sum(f"{folder}/plays.parquet" in p for p in paths["plays"]) >= 5
    assert 0 < spark.read.parquet(f"{base}/plays").count() < t.plays.count() / 2
    assert sorted(map(str, left.plays.collect())) == sorted(map(str, change.tables["plays"].collect()))
    assert left.plays.count() < t.plays.count()


def test_gated_plays_join_the_stored_plays_once(spark, odd):
    storage.load_raw_tables(spark, odd)
    stored = storage.service_tables(spark, odd)
    loaded = stored.read("plays").count()
    accepted = changes.gate_plays(spark, odd).where("accepted").count()
    assert accepted and stored.read("plays").count() == loaded
    stored.publish({"plays": stored.read("plays").limit(0)})
    for _ in range(2):
        changes.gate_plays(spark, odd)
        assert stored.read("plays").count() == accepted
