from pyspark.sql import functions as F

from cinelytics.operators import gates, queue
from cinelytics.plans import nightly
from cinelytics.sources.tables import Tables, once


def test_nightly_runs_every_step(spark, small):
    log = {(r.step, r.figure): r.value for r in nightly.nightly_batch(spark, small).collect()}
    assert {step for step, _ in log} == {"load", "audit", "requests", "gates", "renewal", "summaries"}
    assert all(v is not None and v >= 0 for v in log.values())

    # The same figures from the single jobs.
    raw = Tables.load(spark, small)
    t = Tables(spark, None, {n: once(raw.table(n), n) for n in raw.names})
    change = queue.apply_account_requests(t, "2026-07-01 00:00:00")
    assert log["requests", "REGISTER.accepted"] == change.outcomes.where("kind = 'REGISTER' and accepted").count()
    after = t.with_tables(**change.tables)
    recent = F.lit("2026-06-30 00:00:00").cast("timestamp_ntz")
    plays = gates.gate_plays(after.plays.where(F.col("ingested_at") >= recent), after.profiles, after.users)
    assert log["gates", "plays.rejected"] == plays.where("not accepted").count()
    new = after.profiles.where(F.col("created_at") >= recent).count()
    assert log["gates", "profiles.accepted"] + log["gates", "profiles.rejected"] == new
    assert ("gates", "ratings.rejected") in log
