"""Structured Streaming jobs over arriving plays, ratings, profiles and payments.

Sources are folders of Parquet files read with the declared schema. Every query keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off without losing
or repeating rows:

- file sinks commit each micro-batch exactly once;
- `foreachBatch` sinks write each batch to a folder named by its batch id and overwrite it
  on replay, so a re-run batch replaces its own output instead of adding to it;
- stateful gates keep their per-key state in the checkpointed state store.

Most jobs drop redelivered copies by their ids, which stay in the state store on disk, so that
copies count once however late they come. The daily counts forget ids and days beyond their
watermark. Watermarks need a time-zone-aware timestamp, so the event columns are cast under the
session's UTC zone.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cinelytics.operators import gates
from cinelytics.schema import COMPLETE_PCT, ERR_NO_DATA, ERR_PROFILE_QUOTA, schema_of
from cinelytics.session import checkpoint_dir
from cinelytics.sources.tables import Tables

# The profile quota runs per account in Python workers; shipping this module's code with the
# task lets executors run it without the package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Ids that are kept for good outgrow the memory of executors, so RocksDB keeps them on disk.
_STORE = "spark.sql.streaming.stateStore"
IDS_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
}


def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """Files arriving in `source`, read with the declared schema of `table`, a few files per micro-batch."""
    return spark.readStream.schema(schema_of(table)).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def once_per_key(stream: DataFrame, key: str) -> DataFrame:
    """Drop redelivered copies of a row (same `key`), however late they or the first delivery arrive.

    The state holds one id per row for good; start such a query with `IDS_ON_DISK`.
    """
    return stream.dropDuplicates([key])


def _start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, available_now: bool, settings: dict[str, str] | None = None
) -> StreamingQuery:
    """Start a query with `settings` and as many shuffle partitions as the cluster has cores: each
    partition saves state files of its own in every micro-batch, and a checkpoint keeps their number.

    A query copies the session's settings when it starts, so the session gets its own back afterwards.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    settings = {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism), **(settings or {})}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stream_play_dedup(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Store each arriving play once (append-only file sink)."""
    plays = once_per_key(read_stream(spark, source, "plays", files_per_batch), "play_id")
    return _start(spark, plays.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, available_now, IDS_ON_DISK)


def stream_gated_plays(
    spark: SparkSession, source: str, profiles: DataFrame, users: DataFrame, sink: str, checkpoint: str,
    files_per_batch: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Gate arriving plays against static profiles and users; accepted and rejected rows land in
    separate folders (`accepted=true` / `accepted=false`) of one exactly-once file sink.

    The owners of profiles are looked up once, when the query starts, and checkpointed. Accounts
    that change later count once the query is restarted."""
    checkpoint_dir(spark)
    owners = gates.profile_owners(profiles, users).checkpoint()
    plays = once_per_key(read_stream(spark, source, "plays", files_per_batch), "play_id")
    judged = gates.gate_plays(plays, profiles, users, owners=owners)
    writer = judged.writeStream.format("parquet").option("path", sink).partitionBy("accepted").outputMode("append")
    return _start(spark, writer, checkpoint, available_now, IDS_ON_DISK)


def stream_gated_ratings(
    spark: SparkSession, source: str, plays: DataFrame, content: DataFrame, sink: str, checkpoint: str,
    files_per_batch: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Gate arriving ratings against the stored plays.

    The best progress per (profile, title) is aggregated from the plays once, when the query
    starts, and checkpointed; a lazy aggregate on the static side of the join would re-read
    and re-aggregate every play in each micro-batch. Plays stored after the start count once
    the query is restarted.
    """
    checkpoint_dir(spark)
    best = gates.best_progress(plays).checkpoint()
    ratings = once_per_key(read_stream(spark, source, "ratings", files_per_batch), "rating_id")
    judged = gates.gate_ratings(ratings, plays, content, best=best)
    writer = judged.writeStream.format("parquet").option("path", sink).partitionBy("accepted").outputMode("append")
    return _start(spark, writer, checkpoint, available_now, IDS_ON_DISK)


def gate_outcomes(spark: SparkSession, sink: str, key: str) -> DataFrame:
    """(key, accepted, error_code) from a gate's sink."""
    stored = spark.read.parquet(sink)
    return stored.select(key, F.col("accepted").cast("boolean").alias("accepted"), "error_code")


def _batch_path(sink: str, batch_id: int) -> str:
    return f"{sink}/batch={batch_id}"


PROFILE_OUT = "profile_id bigint, user_id bigint, accepted boolean, error_code int"
PROFILE_STATE = "accounts binary, admitted binary"
# Accounts share the state of their group, since calling Python once per account costs far more
# than judging its profiles. A checkpoint keeps the number it was started with.
ACCOUNT_GROUPS = 256


def _admit_in_order(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Arrivals of one group of accounts in a micro-batch: admit each account's profiles in
    profile_id order while it is below its limit. The state keeps the number of profiles
    admitted so far per account, as two packed arrays."""
    rows = pd.concat(list(chunks), ignore_index=True).drop_duplicates("profile_id").sort_values("profile_id")
    known = rows["max_profiles"].notna().to_numpy()
    accepted = np.zeros(len(rows), dtype=bool)
    if known.any():
        judged = rows[known]
        accounts, admitted = (np.frombuffer(x, dtype=np.int64) for x in state.get) if state.exists else (np.empty(0, np.int64),) * 2
        before = pd.Series(admitted, index=accounts)
        place = judged.groupby("user_id").cumcount().to_numpy() + before.reindex(judged["user_id"], fill_value=0).to_numpy()
        accepted[known] = place < judged["max_profiles"].to_numpy()
        after = before.add(rows["user_id"][accepted].astype("int64").value_counts(), fill_value=0).astype("int64")
        state.update((after.index.to_numpy(dtype=np.int64).tobytes(), after.to_numpy().tobytes()))
    error = np.where(known, ERR_PROFILE_QUOTA, ERR_NO_DATA)
    yield pd.DataFrame({
        "profile_id": rows["profile_id"].to_numpy(),
        "user_id": rows["user_id"].astype("Int64").array,
        "accepted": accepted,
        "error_code": pd.arrays.IntegerArray(error.astype("int32"), accepted.copy()),
    })


def stream_gated_profiles(
    spark: SparkSession, source: str, users: DataFrame, plans: DataFrame, sink: str, checkpoint: str,
    files_per_batch: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Admit arriving profiles in profile_id order until each account reaches its plan's limit.

    Profiles of unknown accounts or plans are rejected. The number of admitted profiles per
    account lives in the query's state store, so the quota holds across micro-batches and
    restarts. Accepted and rejected rows land in separate folders of one exactly-once file sink.
    """
    limits = users.select("user_id", "plan_id").join(plans.select("plan_id", "max_profiles"), "plan_id").select(
        "user_id", "max_profiles"
    )
    profiles = once_per_key(read_stream(spark, source, "profiles", files_per_batch), "profile_id")
    arriving = profiles.select("profile_id", "user_id").join(limits, "user_id", "left")
    # Profiles without a limit need no common state, so many of one unknown account are spread.
    together = F.when(F.col("max_profiles").isNull(), F.col("profile_id")).otherwise(F.col("user_id"))
    grouped = arriving.withColumn("accounts", F.pmod(F.xxhash64(together), F.lit(ACCOUNT_GROUPS)))
    judged = grouped.groupBy("accounts").applyInPandasWithState(
        _admit_in_order, PROFILE_OUT, PROFILE_STATE, "append", GroupStateTimeout.NoTimeout
    )
    # A computed column makes Spark copy the Python operator's Arrow rows into its own row
    # format, which the partitioned file sink sorts.
    out = judged.withColumn("accepted", F.coalesce("accepted", F.lit(False)))
    writer = out.writeStream.format("parquet").option("path", sink).partitionBy("accepted").outputMode("append")
    return _start(spark, writer, checkpoint, available_now, IDS_ON_DISK)


def stream_gated_ingest(
    spark: SparkSession, table: str, source: str, tables: Tables, sink: str, checkpoint: str,
    files_per_batch: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Apply the admission gate of `table` (plays, ratings or profiles) to its rows arriving in
    `source`, against the stored `tables`; accepted and rejected rows are written apart."""
    how = {"files_per_batch": files_per_batch, "available_now": available_now}
    if table == "plays":
        return stream_gated_plays(spark, source, tables.profiles, tables.users, sink, checkpoint, **how)
    if table == "ratings":
        return stream_gated_ratings(spark, source, tables.plays, tables.content, sink, checkpoint, **how)
    if table == "profiles":
        return stream_gated_profiles(spark, source, tables.users, tables.plans, sink, checkpoint, **how)
    raise ValueError(f"no admission gate for {table}")


REACTIVATION_OUT = "user_id bigint, day date, first_paid_at timestamp_ntz"


def stream_reactivations(
    spark: SparkSession, source: str, users: DataFrame, sink: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Reactivations of non-active accounts, by day, as successful payments arrive in any order.

    The payment's own time stands in for now. Each micro-batch writes its earliest payment per
    account and day, without reading what others wrote; `reactivations` combines them.
    """
    lapsed = users.where(~F.coalesce(F.col("status") == "ACTIVE", F.lit(False))).select("user_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        paid = batch.where(F.col("status") == "SUCCESS").join(lapsed, "user_id", "left_semi")
        first = paid.groupBy("user_id", F.to_date("paid_at").alias("day")).agg(F.min("paid_at").alias("first_paid_at"))
        first.write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    stream = read_stream(spark, source, "payments", files_per_batch)
    return _start(spark, stream.writeStream.foreachBatch(apply), checkpoint, available_now)


def reactivations(spark: SparkSession, sink: str) -> DataFrame:
    """One row per account and day that `stream_reactivations` has seen so far, with the day's earliest payment."""
    return spark.read.schema(REACTIVATION_OUT).parquet(sink).groupBy("user_id", "day").agg(F.min("first_paid_at").alias("first_paid_at"))


DAILY_OUT = (
    "play_day date, device string, plays bigint, complete_plays bigint, progress_sum decimal(15,2), progress_count bigint"
)


def stream_daily_plays_by_device(
    spark: SparkSession, source: str, sink: str, checkpoint: str, lateness: str = "21 days", files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Running plays per start day and device, counting rows up to `lateness` late.

    A watermark of `lateness` on the start time bounds the state, which holds the ids of plays
    that may still be delivered again. Each micro-batch writes what it adds to the day windows,
    without reading what others wrote; `daily_plays_by_device` adds these up.
    """
    plays = read_stream(spark, source, "plays", files_per_batch).withColumn("_start", F.col("started_at").cast("timestamp"))
    plays = plays.select("play_id", "_start", "device", "progress_pct")
    plays = plays.withWatermark("_start", lateness).dropDuplicatesWithinWatermark(["play_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("_start", "1 day").alias("w"), "device").agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_if(F.col("progress_pct") >= COMPLETE_PCT).alias("complete_plays"),
            F.sum("progress_pct").alias("progress_sum"),
            F.count("progress_pct").alias("progress_count"),
        )
        added = counts.withColumn("play_day", F.to_date("w.start")).drop("w")
        added.write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    return _start(spark, plays.writeStream.foreachBatch(apply), checkpoint, available_now)


def daily_plays_by_device(spark: SparkSession, sink: str) -> DataFrame:
    """Plays, complete plays and mean progress per day and device that `stream_daily_plays_by_device` has seen so far."""
    totals = spark.read.schema(DAILY_OUT).parquet(sink).groupBy("play_day", "device").agg(
        F.sum("plays").alias("plays"),
        F.sum("complete_plays").alias("complete_plays"),
        F.sum("progress_sum").alias("_sum"),
        F.sum("progress_count").alias("_n"),
    )
    return totals.withColumn("avg_progress", F.col("_sum").cast("double") / F.col("_n")).drop("_sum", "_n")


TITLE_OUT = "content_id bigint, plays bigint, complete_plays bigint, last_started_at timestamp_ntz"


def stream_title_play_counts(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Keep a table of plays, complete plays and latest start per title, upserted each micro-batch.

    The running counts live in the query's checkpointed state. Each batch merges its changed
    titles into the previous version of the table and writes version N; a replayed batch
    rebuilds version N from version N - 1, so nothing is counted twice.
    """
    plays = once_per_key(read_stream(spark, source, "plays", files_per_batch), "play_id")
    counts = plays.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("progress_pct") >= COMPLETE_PCT).alias("complete_plays"),
        F.max("started_at").alias("last_started_at"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        previous = _earlier_version(spark, table, batch_id)
        merged = previous.join(batch.select("content_id"), "content_id", "left_anti").unionByName(batch)
        merged.write.mode("overwrite").parquet(f"{table}/v={batch_id}")

    return _start(spark, counts.writeStream.outputMode("update").foreachBatch(apply), checkpoint, available_now, IDS_ON_DISK)


def _earlier_version(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    if batch_id == 0:
        return spark.createDataFrame([], TITLE_OUT)
    return spark.read.schema(TITLE_OUT).parquet(f"{table}/v={batch_id - 1}")


def title_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of the per-title table."""
    versions = spark.read.schema(f"{TITLE_OUT}, v bigint").parquet(table)
    last = versions.agg(F.max("v")).first()[0]
    return versions.where(F.col("v") == last).drop("v")
