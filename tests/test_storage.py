"""Stored tables: typed loads, the year-partitioned play store, layouts and summaries."""

import datetime as dt
import tempfile

import pytest
from conftest import assert_same, duck
from pyspark.sql import functions as F

from cinelytics.operators import catalog, revenue
from cinelytics.plans import storage
from cinelytics.sources import store
from cinelytics.sources.tables import Tables


@pytest.mark.parametrize("root_name", ["small", "odd"])
def test_load_raw_tables(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(storage.load_raw_tables(spark, root), duck(root), store.LOAD_RAW_TABLES_SQL)


def test_load_rejects_mismatched_schema(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{small}/plans.parquet").withColumn("plan_id", F.col("plan_id").cast("string")).write.parquet(
        f"{folder}/plans.parquet"
    )
    with pytest.raises(store.SchemaMismatch):
        store.load_raw_tables(spark, folder, f"{folder}/out", names=("plans",))


@pytest.mark.parametrize("root_name", ["small", "odd"])
def test_partition_counts_and_scan(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    con = duck(root)
    assert_same(storage.partition_plays_by_year(spark, root), con, store.PARTITION_ROW_COUNTS_SQL)
    assert_same(storage.scan_time_range(spark, root), con, store.SCAN_TIME_RANGE_SQL)


def test_range_scan_prunes_buckets(spark, small):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/plays"
    store.write_plays_by_year(Tables.load(spark, small).once("plays"), path)
    plan = store.scan_time_range(spark, path, "2025-03-01 00:00:00", "2025-09-01 00:00:00")._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "PartitionFilters" in text and "y2025" in text
    assert store.buckets_overlapping("2025-03-01 00:00:00", "2025-09-01 00:00:00") == ["y2025"]
    assert store.buckets_overlapping("2024-12-31 00:00:00", "2026-01-02 00:00:00") == ["before_2025", "y2025", "y2026"]


def test_merge_is_idempotent(spark, small):
    t = Tables.load(spark, small)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/plays"
    cutoff = F.lit("2026-06-01 00:00:00").cast("timestamp_ntz")
    store.write_plays_by_year(t.once("plays").where(F.col("ingested_at") < cutoff), path)
    batch = t.plays.where(F.col("ingested_at") >= cutoff)
    first = {r.bucket: r for r in store.merge_late_plays(spark, path, batch).collect()}
    again = {r.bucket: r for r in store.merge_late_plays(spark, path, batch).collect()}
    assert sum(r.rows_after for r in first.values()) == t.once("plays").count()
    assert all(r.rows_inserted == 0 for r in again.values())
    assert {b: r.rows_after for b, r in first.items()} == {b: r.rows_before for b, r in again.items()}


def test_clustered_layout_keeps_rows(spark, small):
    out = storage.write_clustered_plays(spark, small)
    assert_same(out, duck(small), store.CLUSTERED_PLAYS_SQL)


def test_summaries(spark, small):
    con = duck(small)
    assert_same(storage.refresh_content_popularity(spark, small), con, catalog.REFRESH_CONTENT_POPULARITY_SQL)
    assert_same(storage.refresh_monthly_revenue(spark, small), con, revenue.MONTHLY_REVENUE_SQL)
    assert_same(storage.summary_revenue_rollup(spark, small), con, revenue.SUMMARY_REVENUE_ROLLUP_SQL)
    fresh = {r.summary_name: r for r in storage.summary_freshness(spark, small).collect()}
    assert fresh["content_popularity"].rows == con.execute("SELECT count(*) FROM content").fetchall()[0][0]
    assert str(fresh["monthly_revenue"].computed_at) == "2026-07-01 00:00:00"


def test_audit_splits_every_row(spark, odd):
    from cinelytics.operators import quality

    assert_same(storage.data_quality_audit(spark, odd), duck(odd), quality.DATA_QUALITY_AUDIT_SQL)
    t = Tables.load(spark, odd)
    for table in ("users", "plays"):
        checked = quality.quarantine_reasons(t, table)
        assert checked.count() == t.table(table).count()
        bad = checked.where(F.size("reasons") > 0).count()
        assert 0 < bad < checked.count()


def test_scan_table_pushes_predicate_and_prunes(spark, small):
    from cinelytics.sources.tables import scan_table

    df = scan_table(spark, small, "plays", ["profile_id"], where="device IN ('tv', 'phone') AND progress_pct BETWEEN 50 AND 100")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "In(device" in plan
    assert "ReadSchema: struct<profile_id:bigint,device:string,progress_pct:decimal(5,2)>" in plan
    want = spark.read.parquet(f"{small}/plays.parquet").where(
        "device IN ('tv', 'phone') AND progress_pct >= 50 AND progress_pct <= 100"
    ).count()
    assert df.count() == want


def test_loaded_bundle_skips_deduplication_with_same_reports(spark, odd):
    import uuid

    from cinelytics.session import store_root

    folder = f"{store_root(spark)}/test-load-{uuid.uuid4().hex}"
    store.load_raw_tables(spark, odd, folder).collect()
    loaded = Tables.load_stored(spark, folder, unique_rows=True)
    raw = Tables.load(spark, odd)
    plan = loaded.once("plays")._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
    for report in (catalog.content_popularity, revenue.monthly_revenue):
        got = sorted(map(tuple, report(loaded).drop("computed_at").collect()), key=repr)
        want = sorted(map(tuple, report(raw).drop("computed_at").collect()), key=repr)
        assert got == want


def test_reload_tables_round_trip(spark, odd):
    import uuid

    from cinelytics.session import store_root

    raw = Tables.load(spark, odd)
    folder = f"{store_root(spark)}/test-reload-{uuid.uuid4().hex}"
    frames = {"plans": raw.plans, "payments": raw.payments}
    stored = store.reload_tables(frames, folder)
    for name, df in frames.items():
        assert sorted(map(tuple, stored.table(name).collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    again = store.reload_tables({"plans": raw.plans.limit(1)}, f"{folder}-v2")
    assert again.plans.count() == 1 and stored.plans.count() == raw.plans.count()


def test_write_range_partitioned_routes_by_bound(spark, odd):
    import uuid

    from cinelytics.session import store_root

    payments = Tables.load(spark, odd).payments
    buckets = (("h1", "2026-04-01 00:00:00"), ("h2", "2026-07-01 00:00:00"), ("rest", None))
    path = f"{store_root(spark)}/test-ranges-{uuid.uuid4().hex}"
    store.write_range_partitioned(payments, "paid_at", buckets, path, name="half")
    got = {r.half: r.n for r in spark.read.parquet(path).groupBy("half").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = payments.select("paid_at").collect()
    want = {}
    for (paid_at,) in rows:
        label = "h1" if paid_at < dt.datetime(2026, 4, 1) else "h2" if paid_at < dt.datetime(2026, 7, 1) else "rest"
        want[label] = want.get(label, 0) + 1
    assert got == want
