"""Admission gates for arriving plays, profiles and ratings.

Each gate returns every arriving row with `accepted` and `error_code`; rejected rows are
kept with their code, never dropped silently. The streaming jobs apply the same functions
to each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators.lifecycle import first_error
from cinelytics.schema import ERR_ACCOUNT_NOT_ACTIVE, ERR_NO_DATA, ERR_NOT_WATCHED, ERR_PROFILE_QUOTA, RATING_GATE_PCT


def profile_owners(profiles: DataFrame, users: DataFrame) -> DataFrame:
    """The account of each profile and its status."""
    return profiles.select("profile_id", "user_id").join(
        users.select("user_id", F.col("status").alias("_status")), "user_id"
    )


def gate_plays(batch: DataFrame, profiles: DataFrame, users: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """Plays with accepted/error_code: the profile and its account must exist and the account be ACTIVE.

    `owners` may carry what `profile_owners` returns, for example when plays arrive as a stream.
    """
    df = batch.join(profile_owners(profiles, users) if owners is None else owners, "profile_id", "left")
    code = first_error(
        [
            (F.col("user_id").isNull(), ERR_NO_DATA),
            (~F.coalesce(F.col("_status") == "ACTIVE", F.lit(False)), ERR_ACCOUNT_NOT_ACTIVE),
        ]
    )
    return df.select(*batch.columns, code.alias("error_code")).withColumn(
        "accepted", F.col("error_code").isNull()
    )


GATE_PLAYS_SQL = f"""
SELECT p.play_id, coalesce(u.user_id IS NOT NULL AND u.status = 'ACTIVE', false) AS accepted,
       CAST(CASE WHEN u.user_id IS NULL THEN {ERR_NO_DATA} WHEN u.status IS DISTINCT FROM 'ACTIVE'
                 THEN {ERR_ACCOUNT_NOT_ACTIVE} END AS INT) AS error_code
FROM (SELECT DISTINCT play_id, profile_id FROM plays) p
LEFT JOIN profiles pr ON pr.profile_id = p.profile_id LEFT JOIN users u ON u.user_id = pr.user_id
"""


def gate_profiles(batch: DataFrame, users: DataFrame, plans: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Profiles admitted in profile_id order until each account holds its plan's limit.

    `held` gives accepted profiles already stored per account (`user_id`, `held`); rejected
    profiles use no quota, so an account admits exactly max_profiles - held of its arrivals.

    No account admits more than the largest plan limit, so only that many of an account's
    arrivals are ranked: Spark then keeps just those per account on the map side before the
    shuffle, and an account with a huge number of arrivals never reaches one task whole.
    """
    limits = users.select("user_id", "plan_id").join(plans.select("plan_id", "max_profiles"), "plan_id")
    df = batch.join(limits.select("user_id", "max_profiles"), "user_id", "left")
    if held is not None:
        df = df.join(held, "user_id", "left")
    else:
        df = df.withColumn("held", F.lit(0))
    known = F.col("max_profiles").isNotNull()
    # The plan table is a small dimension: its largest limit is one value.
    cap = plans.agg(F.coalesce(F.max("max_profiles"), F.lit(0))).first()[0]
    order = Window.partitionBy("user_id").orderBy("profile_id")
    # Only known accounts compete for quota; the rank is taken among them alone.
    front = (
        df.where(known).select("user_id", "profile_id").dropDuplicates(["profile_id"])
        .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= cap)
        .select("profile_id", "_n")
    )
    ranked = df.join(front, "profile_id", "left")
    code = first_error(
        [
            (~known, ERR_NO_DATA),
            (
                F.col("_n").isNull() | (F.col("_n") + F.coalesce(F.col("held"), F.lit(0)) > F.col("max_profiles")),
                ERR_PROFILE_QUOTA,
            ),
        ]
    )
    return ranked.select(*batch.columns, code.alias("error_code")).withColumn("accepted", F.col("error_code").isNull())


GATE_PROFILES_SQL = f"""
WITH k AS (SELECT p.profile_id, p.user_id, pl.max_profiles FROM profiles p
           LEFT JOIN users u ON u.user_id = p.user_id LEFT JOIN plans pl ON pl.plan_id = u.plan_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, max_profiles IS NOT NULL ORDER BY profile_id) AS n FROM k)
SELECT profile_id,
       max_profiles IS NOT NULL AND n <= max_profiles AS accepted,
       CAST(CASE WHEN max_profiles IS NULL THEN {ERR_NO_DATA} WHEN n > max_profiles THEN {ERR_PROFILE_QUOTA} END AS INT)
         AS error_code
FROM r
"""


def best_progress(plays: DataFrame) -> DataFrame:
    """Largest non-null progress per (profile, title)."""
    return plays.groupBy("profile_id", "content_id").agg(F.max("progress_pct").alias("best_progress"))


def gate_ratings(
    batch: DataFrame, plays: DataFrame, content: DataFrame, min_pct: int = RATING_GATE_PCT, best: DataFrame | None = None
) -> DataFrame:
    """Ratings admitted only when the profile's best single play of the title reached `min_pct`.

    `best` may carry precomputed best progress per pair (as `best_progress` returns), for
    example when ratings arrive as a stream against stored plays.
    """
    titles = content.select("content_id", F.lit(True).alias("_title_ok"))
    if best is None:
        pairs = batch.select("profile_id", "content_id").distinct()
        best = best_progress(plays.join(pairs, ["profile_id", "content_id"], "left_semi"))
    df = batch.join(titles, "content_id", "left").join(best, ["profile_id", "content_id"], "left")
    code = first_error(
        [
            (F.col("_title_ok").isNull(), ERR_NO_DATA),
            (F.coalesce(F.col("best_progress") < min_pct, F.lit(True)), ERR_NOT_WATCHED),
        ]
    )
    return df.select(*batch.columns, "best_progress", code.alias("error_code")).withColumn(
        "accepted", F.col("error_code").isNull()
    )


GATE_RATINGS_SQL = f"""
WITH b AS (SELECT profile_id, content_id, max(progress_pct) AS best_progress FROM plays GROUP BY 1, 2),
r AS (SELECT DISTINCT rating_id, profile_id, content_id FROM ratings)
SELECT r.rating_id,
       coalesce(c.content_id IS NOT NULL AND b.best_progress >= 50, false) AS accepted,
       CAST(CASE WHEN c.content_id IS NULL THEN {ERR_NO_DATA}
                 WHEN b.best_progress IS NULL OR b.best_progress < 50 THEN {ERR_NOT_WATCHED} END AS INT) AS error_code,
       b.best_progress
FROM r LEFT JOIN content c ON c.content_id = r.content_id
LEFT JOIN b ON b.profile_id = r.profile_id AND b.content_id = r.content_id
"""
