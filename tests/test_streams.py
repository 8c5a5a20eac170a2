"""State of the streaming jobs, over rows made up for these tests."""

import datetime as dt
from decimal import Decimal

from cinelytics.schema import schema_of
from cinelytics.streaming import jobs

SHUFFLE = "spark.sql.shuffle.partitions"


def _play(spark, play_id, day, progress):
    start = dt.datetime(2025, 3, day, 20)
    row = {
        "play_id": play_id, "profile_id": 1, "content_id": 1, "started_at": start, "device": "tv",
        "progress_pct": None if progress is None else Decimal(progress), "ingested_at": start,
    }
    schema = schema_of("plays")
    return spark.createDataFrame([tuple(row.get(name) for name in spark.createDataFrame([], schema).columns)], schema)


def _started(spark, start):
    """Run a query in a session with many shuffle partitions; its progress, and what the session has afterwards."""
    before = spark.conf.get(SHUFFLE)
    spark.conf.set(SHUFFLE, "37")
    try:
        query = start()
        query.awaitTermination()
        return query.recentProgress, spark.conf.get(SHUFFLE)
    finally:
        spark.conf.set(SHUFFLE, before)


def test_daily_counts_keep_only_ids_as_state(spark, tmp_path):
    source, sink, ckpt = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))
    for play_id, day, progress in ((1, 1, 95), (2, 1, None), (1, 1, 95), (3, 2, 40)):
        _play(spark, play_id, day, progress).coalesce(1).write.mode("append").parquet(source)
    progress, _ = _started(spark, lambda: jobs.stream_daily_plays_by_device(spark, source, sink, ckpt))
    assert {len(p.stateOperators) for p in progress} == {1}
    got = {(r.play_day.day, r.plays, r.complete_plays, r.avg_progress) for r in jobs.daily_plays_by_device(spark, sink).collect()}
    assert got == {(1, 2, 1, 95.0), (2, 1, 0, 40.0)}


def test_state_has_one_partition_per_core(spark, tmp_path):
    source, sink, ckpt = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))
    _play(spark, 1, 1, 95).write.parquet(source)
    progress, after = _started(spark, lambda: jobs.stream_play_dedup(spark, source, sink, ckpt))
    assert {s.numShufflePartitions for p in progress for s in p.stateOperators} == {spark.sparkContext.defaultParallelism}
    assert after == "37"
