"""Reactivations from payments that arrive in another order than they were made."""

import datetime as dt

from pyspark.sql import functions as F

from cinelytics.sources.tables import Tables
from cinelytics.streaming import jobs


def test_later_files_can_hold_earlier_payments(spark, small, tmp_path):
    t = Tables.load(spark, small)
    user = t.users.where("status <> 'ACTIVE'").agg(F.min("user_id")).first()[0]
    source, sink, state = (str(tmp_path / name) for name in ("source", "sink", "state"))
    # One payment of the table, made to be paid by this account at three times.
    payment = t.payments.limit(1).withColumn("user_id", F.lit(user).cast(t.payments.schema["user_id"].dataType))
    for hour in (15, 9, 20):
        paid = payment.withColumn("status", F.lit("SUCCESS")).withColumn("paid_at", F.lit(f"2026-03-01 {hour:02}:00:00").cast("timestamp_ntz"))
        paid.coalesce(1).write.mode("append").parquet(source)
        jobs.stream_reactivations(spark, source, t.users, sink, state).awaitTermination()
    got = [tuple(r) for r in jobs.reactivations(spark, sink).collect()]
    assert got == [(user, dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 9))]
