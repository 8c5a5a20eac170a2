"""Viewing reports over the plays fact.

Every report counts each delivered play once. Joins to the dimensions are inner joins, so
plays of unknown profiles, accounts, plans or titles drop out unless a report says otherwise.
Aggregations are partial (map-side) before their shuffle, which keeps the blockbuster title
and the largest city from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.exprs import as_ts, exact_mean, play_minutes, raw_minutes
from cinelytics.functions.sqltext import PLAYS_ONCE, round_mean_hundredths, round_ratio
from cinelytics.schema import COMPLETE_PCT, DEVICES, FULL_PCT
from cinelytics.sources.tables import Tables


def _progress_mean(scale: int = 1, precision: int = 4):
    return exact_mean(F.sum("progress_pct"), F.count("progress_pct"), scale, precision)


def play_profile_user(t: Tables) -> DataFrame:
    """Plays once each, with the profile's fields and its account's fields (inner joins)."""
    profiles = t.profiles.select("profile_id", "user_id", "profile_name", "profile_type")
    users = t.users.select("user_id", "user_name", "city", "plan_id")
    plays = t.once("plays", "profile_id", "content_id", "device", "progress_pct", "started_at")
    return plays.join(profiles, "profile_id").join(users, "user_id")


def with_title(df: DataFrame, t: Tables) -> DataFrame:
    """Attach title, duration and category name (inner joins to content and categories)."""
    content = t.content.select("content_id", "title", "duration_min", "category_id")
    categories = t.categories.select("category_id", "category_name")
    return df.join(content, "content_id").join(categories, "category_id")


def play_facts(t: Tables) -> DataFrame:
    """Every play joined to profile, account, plan, title and category, with date parts and minutes."""
    plans = t.plans.select("plan_id", "plan_name")
    df = with_title(play_profile_user(t).join(plans, "plan_id"), t)
    return df.select(
        "play_id",
        "user_name",
        "city",
        "plan_name",
        "profile_name",
        "profile_type",
        "title",
        "category_name",
        "device",
        "progress_pct",
        F.to_date("started_at").alias("play_date"),
        F.year("started_at").alias("play_year"),
        F.month("started_at").alias("play_month"),
        play_minutes(F.col("duration_min"), F.col("progress_pct")).alias("minutes"),
        F.when(F.col("progress_pct") >= COMPLETE_PCT, "complete").otherwise("partial").alias("play_kind"),
    )


PLAY_FACTS_BASE_SQL = f"""
  SELECT p.play_id, u.user_name, u.city, pl.plan_name, pr.profile_name, pr.profile_type, c.title,
         ca.category_name, p.device, p.progress_pct, CAST(p.started_at AS DATE) AS play_date,
         CAST(year(p.started_at) AS INT) AS play_year, CAST(month(p.started_at) AS INT) AS play_month,
         CAST(round(c.duration_min * p.progress_pct / 100) AS BIGINT) AS minutes,
         CASE WHEN p.progress_pct >= 90 THEN 'complete' ELSE 'partial' END AS play_kind
  FROM {PLAYS_ONCE} p
  JOIN profiles pr ON pr.profile_id = p.profile_id
  JOIN users u ON u.user_id = pr.user_id
  JOIN plans pl ON pl.plan_id = u.plan_id
  JOIN content c ON c.content_id = p.content_id
  JOIN categories ca ON ca.category_id = c.category_id
"""

PLAY_FACTS_SQL = PLAY_FACTS_BASE_SQL


def profile_history(t: Tables, profile_ids: list[int] | None = None) -> DataFrame:
    """Each play with title, category, device, progress and times, newest first within a profile.

    Rows are partitioned by ranges of profile and time, so a profile with very many plays
    spreads over several tasks and still reads in order.
    """
    wanted = None if profile_ids is None else F.col("profile_id").isin(profile_ids)
    plays = t.once("plays", "profile_id", "content_id", "device", "progress_pct", "started_at", "ended_at", where=wanted)
    df = with_title(plays, t).select(
        "profile_id", "play_id", "title", "category_name", "device", "progress_pct", "started_at", "ended_at"
    )
    newest = [F.col("profile_id").asc(), F.col("started_at").desc()]
    return df.repartitionByRange(*newest).sortWithinPartitions(*newest)


PROFILE_HISTORY_SQL = f"""
SELECT p.profile_id, p.play_id, c.title, ca.category_name, p.device, p.progress_pct, p.started_at, p.ended_at
FROM {PLAYS_ONCE} p JOIN content c USING (content_id) JOIN categories ca USING (category_id)
"""


def consumption_by_city_category(t: Tables) -> DataFrame:
    """Plays and per-play rounded minutes per city and category."""
    return (
        play_facts(t)
        .groupBy("city", "category_name")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("minutes").cast("bigint").alias("minutes"))
    )


CONSUMPTION_BY_CITY_CATEGORY_SQL = f"""
SELECT city, category_name, count(*) AS plays, CAST(sum(minutes) AS BIGINT) AS minutes
FROM ({PLAY_FACTS_BASE_SQL}) f GROUP BY city, category_name
"""


def plays_by_year_device(t: Tables) -> DataFrame:
    """Plays and mean progress per start year and device, unknown profiles included."""
    return (
        t.once("plays", "started_at", "device", "progress_pct")
        .groupBy(F.year("started_at").alias("play_year"), "device")
        .agg(F.count(F.lit(1)).alias("plays"), _progress_mean().alias("avg_progress"))
    )


PLAYS_BY_YEAR_DEVICE_SQL = f"""
SELECT CAST(year(started_at) AS INT) AS play_year, device, count(*) AS plays,
       {round_mean_hundredths('progress_pct', 1)} AS avg_progress
FROM {PLAYS_ONCE} p GROUP BY 1, 2
"""


def _consumption_groups(t: Tables, start_day: str, end_day: str, user_ids: list[int] | None) -> DataFrame:
    """Per user, profile name and type, and category over inclusive calendar days."""
    days = (F.col("started_at") >= as_ts(f"{start_day} 00:00:00")) & (
        F.col("started_at") < F.date_add(F.lit(end_day).cast("date"), 1).cast("timestamp_ntz")
    )
    plays = t.once("plays", "profile_id", "content_id", "progress_pct", where=days)
    profiles = t.profiles.select("profile_id", "user_id", "profile_name", "profile_type")
    users = t.users.select("user_id", "plan_id").join(t.plans.select("plan_id"), "plan_id")
    if user_ids is not None:
        users = users.where(F.col("user_id").isin(user_ids))
    df = with_title(plays.join(profiles, "profile_id").join(users.select("user_id"), "user_id"), t)
    return df.groupBy("user_id", "profile_name", "profile_type", "category_name").agg(
        F.count(F.lit(1)).alias("plays"),
        F.round(F.sum(raw_minutes(F.col("duration_min"), F.col("progress_pct"))), 0).cast("bigint").alias("minutes"),
        _progress_mean().alias("avg_progress"),
    )


def consumption_report(
    t: Tables, start_day: str = "2026-01-01", end_day: str = "2026-03-31", user_ids: list[int] | None = None
) -> DataFrame:
    """Plays, minutes (rounded once after summing) and mean progress per account, profile and category."""
    return _consumption_groups(t, start_day, end_day, user_ids)


_CONSUMPTION_GROUPS_SQL = f"""
SELECT pr.user_id, pr.profile_name, pr.profile_type, ca.category_name, count(*) AS plays,
       CAST(round(sum(c.duration_min * p.progress_pct) / 100) AS BIGINT) AS minutes,
       {round_mean_hundredths('p.progress_pct', 1)} AS avg_progress
FROM {PLAYS_ONCE} p
JOIN profiles pr ON pr.profile_id = p.profile_id
JOIN users u ON u.user_id = pr.user_id
JOIN plans pl ON pl.plan_id = u.plan_id
JOIN content c ON c.content_id = p.content_id
JOIN categories ca ON ca.category_id = c.category_id
WHERE p.started_at >= TIMESTAMP '2026-01-01 00:00:00' AND p.started_at < TIMESTAMP '2026-04-01 00:00:00'
GROUP BY 1, 2, 3, 4
"""

CONSUMPTION_REPORT_SQL = _CONSUMPTION_GROUPS_SQL


def consumption_totals(
    t: Tables, start_day: str = "2026-01-01", end_day: str = "2026-03-31", user_ids: list[int] | None = None
) -> DataFrame:
    """Per account with a known plan: plays, minutes and hours over the range; zeros without plays."""
    groups = _consumption_groups(t, start_day, end_day, user_ids)
    per_user = groups.groupBy("user_id").agg(
        F.sum("plays").alias("plays"), F.sum("minutes").alias("minutes")
    )
    users = t.users.select("user_id", "user_name", "plan_id")
    if user_ids is not None:
        users = users.where(F.col("user_id").isin(user_ids))
    base = users.join(t.plans.select("plan_id", "plan_name"), "plan_id")
    out = base.join(per_user, "user_id", "left").select(
        "user_id",
        "user_name",
        "plan_name",
        F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce("minutes", F.lit(0)).cast("bigint").alias("minutes"),
    )
    return out.withColumn("hours", exact_mean(F.col("minutes"), F.lit(60), 1, 12))


CONSUMPTION_TOTALS_SQL = f"""
WITH g AS ({_CONSUMPTION_GROUPS_SQL}),
per AS (SELECT user_id, sum(plays) AS plays, sum(minutes) AS minutes FROM g GROUP BY user_id)
SELECT u.user_id, u.user_name, pl.plan_name, CAST(coalesce(per.plays, 0) AS BIGINT) AS plays,
       CAST(coalesce(per.minutes, 0) AS BIGINT) AS minutes,
       {round_ratio('coalesce(per.minutes, 0)', '60', 1)} AS hours
FROM users u JOIN plans pl ON pl.plan_id = u.plan_id LEFT JOIN per ON per.user_id = u.user_id
"""


def completion_counts(t: Tables, complete_pct: int = COMPLETE_PCT) -> DataFrame:
    """Complete and total plays per title; zeros for unplayed titles."""
    per_title = t.once("plays").groupBy("content_id").agg(
        F.count_if(F.col("progress_pct") >= complete_pct).alias("complete_plays"),
        F.count(F.lit(1)).alias("total_plays"),
    )
    return (
        t.content.select("content_id", "title")
        .join(per_title, "content_id", "left")
        .select(
            "content_id",
            "title",
            F.coalesce("complete_plays", F.lit(0)).alias("complete_plays"),
            F.coalesce("total_plays", F.lit(0)).alias("total_plays"),
        )
    )


COMPLETION_COUNTS_SQL = f"""
SELECT c.content_id, c.title,
       count(p.play_id) FILTER (WHERE p.progress_pct >= 90) AS complete_plays, count(p.play_id) AS total_plays
FROM content c LEFT JOIN {PLAYS_ONCE} p ON p.content_id = c.content_id
GROUP BY c.content_id, c.title
"""


def plays_cube(t: Tables, full_pct: int = FULL_PCT) -> DataFrame:
    """CUBE(category, device): plays, mean progress and plays at exactly `full_pct`."""
    df = with_title(t.once("plays"), t)
    return df.cube("category_name", "device").agg(
        F.grouping("category_name").cast("int").alias("g_category"),
        F.grouping("device").cast("int").alias("g_device"),
        F.count(F.lit(1)).alias("plays"),
        _progress_mean().alias("avg_progress"),
        F.count_if(F.col("progress_pct") == full_pct).alias("full_plays"),
    ).select("category_name", "device", "g_category", "g_device", "plays", "avg_progress", "full_plays")


PLAYS_CUBE_SQL = f"""
SELECT ca.category_name, p.device, CAST(grouping(ca.category_name) AS INT) AS g_category,
       CAST(grouping(p.device) AS INT) AS g_device, count(*) AS plays,
       {round_mean_hundredths('p.progress_pct', 1)} AS avg_progress,
       count(*) FILTER (WHERE p.progress_pct = 100) AS full_plays
FROM {PLAYS_ONCE} p JOIN content c USING (content_id) JOIN categories ca USING (category_id)
GROUP BY CUBE (ca.category_name, p.device)
"""


def plays_grouping_sets(t: Tables) -> DataFrame:
    """Totals per category and per city only (no grand total), with distinct profiles."""
    df = with_title(play_profile_user(t), t)
    return df.groupingSets([["category_name"], ["city"]], "category_name", "city").agg(
        (F.grouping("city") == 0).alias("is_city_row"),
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("profile_id").alias("profiles"),
        _progress_mean().alias("avg_progress"),
    ).select("category_name", "city", "is_city_row", "plays", "profiles", "avg_progress")


PLAYS_GROUPING_SETS_SQL = f"""
SELECT ca.category_name, u.city, grouping(u.city) = 0 AS is_city_row, count(*) AS plays,
       count(DISTINCT p.profile_id) AS profiles, {round_mean_hundredths('p.progress_pct', 1)} AS avg_progress
FROM {PLAYS_ONCE} p JOIN profiles pr USING (profile_id) JOIN users u ON u.user_id = pr.user_id
JOIN content c ON c.content_id = p.content_id JOIN categories ca ON ca.category_id = c.category_id
GROUP BY GROUPING SETS ((ca.category_name), (u.city))
"""


def pivot_plays_by_device(t: Tables, devices: tuple[str, ...] = DEVICES) -> DataFrame:
    """A row per category, a column per device, and a row total of those columns."""
    df = with_title(t.once("plays"), t)
    wide = df.groupBy("category_name").pivot("device", list(devices)).count().fillna(0, list(devices))
    total = sum((F.col(d) for d in devices[1:]), F.col(devices[0]))
    return wide.select("category_name", *[F.col(d).cast("bigint") for d in devices], total.cast("bigint").alias("total"))


PIVOT_PLAYS_BY_DEVICE_SQL = f"""
SELECT ca.category_name,
       count(*) FILTER (WHERE device = 'phone') AS phone, count(*) FILTER (WHERE device = 'tablet') AS tablet,
       count(*) FILTER (WHERE device = 'tv') AS tv, count(*) FILTER (WHERE device = 'computer') AS computer,
       count(*) FILTER (WHERE device IN ('phone', 'tablet', 'tv', 'computer')) AS total
FROM {PLAYS_ONCE} p JOIN content c USING (content_id) JOIN categories ca USING (category_id)
GROUP BY ca.category_name
"""


def top_content_by_city(t: Tables, city: str = "Bogotá", k: int = 10) -> DataFrame:
    """The k most played (title, category) among one city's accounts, with mean progress and viewers."""
    profiles = t.profiles.select("profile_id", "user_id")
    users = t.users.where(F.col("city") == city).select("user_id")
    df = with_title(t.once("plays", "profile_id", "content_id", "progress_pct").join(profiles, "profile_id").join(users, "user_id"), t)
    grouped = df.groupBy("title", "category_name").agg(
        F.count(F.lit(1)).alias("plays"),
        _progress_mean().alias("avg_progress"),
        F.countDistinct("profile_id").alias("profiles"),
    )
    order = [F.col("plays").desc(), F.col("title").asc(), F.col("category_name").asc()]
    top = grouped.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "title", "category_name", "plays", "avg_progress", "profiles",
    )


TOP_CONTENT_BY_CITY_SQL = f"""
WITH g AS (
  SELECT c.title, ca.category_name, count(*) AS plays,
         {round_mean_hundredths('p.progress_pct', 1)} AS avg_progress, count(DISTINCT p.profile_id) AS profiles
  FROM {PLAYS_ONCE} p JOIN profiles pr ON pr.profile_id = p.profile_id
  JOIN users u ON u.user_id = pr.user_id
  JOIN content c ON c.content_id = p.content_id JOIN categories ca ON ca.category_id = c.category_id
  WHERE u.city = 'Bogotá'
  GROUP BY c.title, ca.category_name)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, title, category_name) AS INT) AS rank, *
FROM g ORDER BY rank LIMIT 10
"""


def top_profiles(t: Tables, k: int = 10) -> DataFrame:
    """The k most active (account name, profile name, plan) by plays, with per-play rounded minutes."""
    grouped = play_facts(t).groupBy("user_name", "profile_name", "plan_name").agg(
        F.count(F.lit(1)).alias("plays"), F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("minutes")
    )
    order = [F.col("plays").desc(), F.col("user_name"), F.col("profile_name"), F.col("plan_name")]
    return grouped.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_name", "profile_name", "plan_name", "plays", "minutes",
    )


TOP_PROFILES_SQL = f"""
WITH g AS (SELECT user_name, profile_name, plan_name, count(*) AS plays,
                  CAST(coalesce(sum(minutes), 0) AS BIGINT) AS minutes
           FROM ({PLAY_FACTS_BASE_SQL}) f GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, user_name, profile_name, plan_name) AS INT) AS rank, *
FROM g ORDER BY rank LIMIT 10
"""
