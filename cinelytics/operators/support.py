"""Reports that watch over accounts: screens in use, retention, complaints, and briefings for support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.exprs import as_ts, exact_ratio
from cinelytics.functions.sqltext import round_pct
from cinelytics.operators.accounts import NEXT_CHARGE_SQL, next_charge
from cinelytics.operators.numbering import scan_within
from cinelytics.operators.recommend import RECOMMEND_CONTENT_SQL, recommend_content
from cinelytics.sources.tables import Tables


def screen_limit_check(t: Tables) -> DataFrame:
    """Per account, the most plays that ran at the same time, and when they first exceeded its plan's screens.

    A play runs from its start up to, not including, its end; plays without a later end don't
    count. Starts and ends are summed per account and instant, then added up in order over
    chunks with carries, so an account with very many plays spreads over tasks.
    """
    limits = t.users.select("user_id", "plan_id").join(t.plans.select("plan_id", "max_screens"), "plan_id").select("user_id", "max_screens")
    plays = t.once("plays", "profile_id", "started_at", "ended_at", where=F.col("ended_at") > F.col("started_at"))
    owned = plays.join(t.profiles.select("profile_id", "user_id"), "profile_id").join(limits.select("user_id"), "user_id", "left_semi")
    turns = F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias("by")), F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("by")))
    changes = owned.select("user_id", F.inline(turns)).groupBy("user_id", "at").agg(F.sum("by").alias("by"))
    running = scan_within(changes, "user_id", "at", sums={"before": F.col("by")}).withColumn("now", F.col("before") + F.col("by"))
    return running.join(limits, "user_id").groupBy("user_id", "max_screens").agg(
        F.max("now").alias("peak_screens"), F.min(F.when(F.col("now") > F.col("max_screens"), F.col("at"))).alias("first_over_at")
    )


SCREEN_LIMIT_CHECK_SQL = """
WITH p AS (SELECT DISTINCT play_id, user_id, max_screens, started_at, ended_at
           FROM plays JOIN profiles USING (profile_id) JOIN users USING (user_id) JOIN plans USING (plan_id) WHERE ended_at > started_at),
n AS (SELECT a.user_id, a.max_screens, a.started_at AS moment, count(DISTINCT b.play_id) AS running
      FROM p a JOIN p b ON b.user_id = a.user_id AND b.started_at <= a.started_at AND b.ended_at > a.started_at GROUP BY ALL)
SELECT user_id, max_screens, max(running) AS peak_screens, min(moment) FILTER (WHERE running > max_screens) AS first_over_at
FROM n GROUP BY ALL
"""


def viewing_retention(t: Tables, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Per month of registration and month since, the share of the month's new accounts that played anything.

    All months up to the last full one before `as_of` appear, also those without any viewing.
    Plays shrink to distinct accounts and months before they are counted.
    """
    month = lambda c: F.trunc(F.to_date(c), "month")
    index = lambda c: F.year(c) * 12 + F.month(c)
    last = F.add_months(month(as_ts(as_of)), -1)
    cohorts = t.users.where(F.col("registered_at") < as_ts(as_of)).select("user_id", month(F.col("registered_at")).alias("cohort_month")).distinct()
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("accounts"))
    grid = sizes.withColumn("months_since", F.explode(F.sequence(F.lit(0), index(last) - index("cohort_month"))))
    played = t.plays.select("profile_id", month(F.col("started_at")).alias("month")).distinct()
    active = played.join(t.profiles.select("profile_id", "user_id"), "profile_id").select("user_id", "month").distinct().join(cohorts, "user_id")
    watching = active.groupBy("cohort_month", (index("month") - index("cohort_month")).alias("months_since")).agg(F.count(F.lit(1)).alias("watching"))
    joined = grid.join(watching, ["cohort_month", "months_since"], "left").fillna(0, ["watching"])
    return joined.select("cohort_month", "months_since", "accounts", "watching", exact_ratio(F.col("watching"), F.col("accounts"), 1, 4).alias("retention_pct"))


VIEWING_RETENTION_SQL = f"""
WITH c AS (SELECT DISTINCT user_id, CAST(date_trunc('month', registered_at) AS DATE) AS m FROM users WHERE registered_at < TIMESTAMP '2026-07-01 00:00:00'),
s AS (SELECT m, count(*) AS accounts FROM c GROUP BY m),
g AS (SELECT s.*, unnest(range(CAST(datediff('month', m, DATE '2026-06-01') AS BIGINT) + 1)) AS k FROM s),
w AS (SELECT m, datediff('month', m, CAST(started_at AS DATE)) AS k, count(DISTINCT c.user_id) AS watching
      FROM plays JOIN profiles USING (profile_id) JOIN c USING (user_id) GROUP BY ALL)
SELECT g.m AS cohort_month, CAST(g.k AS INT) AS months_since, accounts, coalesce(watching, 0) AS watching,
  {round_pct("coalesce(watching, 0)", "accounts", 1)} AS retention_pct
FROM g LEFT JOIN w ON w.m = g.m AND w.k = g.k
"""


def moderation_report(t: Tables) -> DataFrame:
    """Per moderator, complaints by outcome, hours taken, own cases, and whether the account may moderate; null: no moderator yet."""
    status, judged = F.col("status"), F.col("status").isin("RESOLVED", "DISMISSED") & (F.col("resolved_at") >= F.col("reported_at"))
    hours = F.timestamp_diff("MICROSECOND", F.col("reported_at"), F.col("resolved_at")) / 3_600_000_000
    cases = t.once("reports", "moderator_id", "reporter_id", "status", "reported_at", "resolved_at").groupBy("moderator_id").agg(
        F.count(F.lit(1)).alias("complaints"), F.count_if(status.isin("PENDING", "IN_REVIEW")).alias("open_cases"),
        F.count_if(status == "RESOLVED").alias("resolved"), F.count_if(status == "DISMISSED").alias("dismissed"),
        F.count_if(F.col("reporter_id") == F.col("moderator_id")).alias("own_cases"), F.avg(F.when(judged, hours)).alias("avg_hours"),
    )
    allowed = t.users.select(F.col("user_id").alias("moderator_id"), "is_moderator")
    may = F.when(F.col("moderator_id").isNotNull(), F.coalesce("is_moderator", F.lit(False)))
    counts = ("complaints", "open_cases", "resolved", "dismissed", "own_cases")
    return cases.join(allowed, "moderator_id", "left").select("moderator_id", *counts, may.alias("may_moderate"), "avg_hours")


MODERATION_REPORT_SQL = """
SELECT moderator_id, count(*) AS complaints, count(*) FILTER (WHERE r.status IN ('PENDING', 'IN_REVIEW')) AS open_cases,
  count(*) FILTER (WHERE r.status = 'RESOLVED') AS resolved, count(*) FILTER (WHERE r.status = 'DISMISSED') AS dismissed,
  count(*) FILTER (WHERE reporter_id = moderator_id) AS own_cases,
  CASE WHEN moderator_id IS NOT NULL THEN coalesce(any_value(is_moderator), false) END AS may_moderate,
  avg(epoch_us(resolved_at) - epoch_us(reported_at)) FILTER (WHERE r.status IN ('RESOLVED', 'DISMISSED') AND resolved_at >= reported_at) / 3.6e9 AS avg_hours
FROM (SELECT DISTINCT * FROM reports) r LEFT JOIN users ON user_id = moderator_id GROUP BY moderator_id
"""


def account_briefing(t: Tables, accounts: DataFrame) -> DataFrame:
    """State, next charge and a recommended title per profile for the given accounts (column `user_id`).

    The rules still see everybody: referrals by other accounts and ratings by other profiles
    count. Only plays of the given accounts' profiles are aggregated. An account without profiles
    and an unknown id have one row.
    """
    named = accounts.where("user_id is not null").select("user_id").distinct()
    owned = t.profiles.select("user_id", "profile_id").join(named, "user_id", "left_semi")
    picks = recommend_content(t, owned.select("profile_id")).select("profile_id", F.col("content_id").alias("recommended_id"))
    charges = next_charge(t, user_ids=named).select("user_id", "amount")
    state = t.users.select("user_id", "status", "last_paid_at")
    briefed = named.join(state, "user_id", "left").join(charges, "user_id", "left").join(owned.join(picks, "profile_id", "left"), "user_id", "left")
    unknown = F.lit(-1).cast("decimal(10,0)")
    return briefed.select("user_id", "status", "last_paid_at", F.coalesce("amount", unknown).alias("next_charge"), "profile_id", "recommended_id")


ACCOUNT_BRIEFING_SQL = f"""
WITH n AS (SELECT DISTINCT user_id FROM account_requests WHERE user_id IS NOT NULL)
SELECT n.user_id, u.status, u.last_paid_at, coalesce(c.amount, -1) AS next_charge, p.profile_id, r.content_id AS recommended_id
FROM n LEFT JOIN users u USING (user_id) LEFT JOIN ({NEXT_CHARGE_SQL}) c USING (user_id)
LEFT JOIN profiles p USING (user_id) LEFT JOIN ({RECOMMEND_CONTENT_SQL}) r USING (profile_id)
"""
