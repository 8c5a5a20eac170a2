"""Reports over the episodes of series and podcasts, in the order in which they are watched.

Episodes follow one another by season number, then episode number; ids settle ties. A play
counts if its profile and episode are known and the episode belongs to the play's title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.schema import COMPLETE_PCT
from cinelytics.sources.tables import Tables

ORDER = ("season_number", "season_id", "episode_number", "episode_id")


def episodes_in_order(t: Tables, last_year: int | None = None) -> DataFrame:
    """(content_id, episode_id, position, next_episode_id) for the episodes of known seasons.

    Seasons announced for after `last_year` are left out; a season without year is out already.
    A window holds the episodes of one title, which its plays don't multiply.
    """
    seasons = t.seasons if last_year is None else t.seasons.where(F.coalesce(F.col("season_year") <= last_year, F.lit(True)))
    follow = Window.partitionBy("content_id").orderBy(*ORDER)
    episodes = t.episodes.select("episode_id", "season_id", "episode_number")
    return seasons.select("season_id", "content_id", "season_number").join(episodes, "season_id").select(
        "content_id", "episode_id", F.row_number().over(follow).alias("position"), F.lead("episode_id").over(follow).alias("next_episode_id")
    )


def continue_watching(t: Tables, last_year: int = 2026) -> DataFrame:
    """Per profile and title, the episode to offer next: the one of the latest play if that is unfinished, else its successor."""
    plays = t.plays.where("episode_id is not null").select("profile_id", "content_id", "episode_id", "started_at", "play_id", "progress_pct")
    plays = plays.join(t.profiles.select("profile_id"), "profile_id", "left_semi")
    known = plays.join(episodes_in_order(t, last_year), ["content_id", "episode_id"])
    latest = known.groupBy("profile_id", "content_id").agg(
        F.max_by(F.struct("episode_id", "started_at", "progress_pct", "next_episode_id"), F.struct("started_at", "play_id")).alias("last")
    )
    resume = F.coalesce(F.col("last.progress_pct") < COMPLETE_PCT, F.lit(True))
    return latest.select(
        "profile_id", "content_id", F.col("last.episode_id").alias("last_episode_id"), F.col("last.started_at").alias("last_started_at"),
        resume.alias("resume"), F.when(resume, F.col("last.episode_id")).otherwise(F.col("last.next_episode_id")).alias("next_episode_id"),
    )


_EPISODES_SQL = """
e AS (SELECT s.content_id, e.episode_id,
        row_number() OVER w AS position, lead(e.episode_id) OVER w AS next_episode_id
      FROM seasons s JOIN episodes e USING (season_id) {where}
      WINDOW w AS (PARTITION BY s.content_id ORDER BY s.season_number, s.season_id, e.episode_number, e.episode_id)),
p AS (SELECT x.*, e.position, e.next_episode_id FROM plays x JOIN e USING (content_id, episode_id)
      WHERE profile_id IN (SELECT profile_id FROM profiles))
"""

CONTINUE_WATCHING_SQL = f"""
WITH {_EPISODES_SQL.format(where="WHERE s.season_year IS NULL OR s.season_year <= 2026")},
l AS (SELECT DISTINCT * FROM p QUALIFY rank() OVER (PARTITION BY profile_id, content_id ORDER BY started_at DESC, play_id DESC) = 1)
SELECT profile_id, content_id, episode_id AS last_episode_id, started_at AS last_started_at,
  progress_pct IS NULL OR progress_pct < 90 AS resume,
  CASE WHEN progress_pct IS NULL OR progress_pct < 90 THEN episode_id ELSE next_episode_id END AS next_episode_id
FROM l
"""


def episode_dropoff(t: Tables) -> DataFrame:
    """Per episode, its viewers, the profiles that got this far in the title or further, and those that stopped here."""
    episodes = episodes_in_order(t).select("content_id", "episode_id", "position")
    plays = t.plays.where("episode_id is not null").select("profile_id", "content_id", "episode_id")
    seen = plays.join(t.profiles.select("profile_id"), "profile_id", "left_semi").distinct().join(episodes, ["content_id", "episode_id"])
    viewers = seen.groupBy("content_id", "position").agg(F.count(F.lit(1)).alias("viewers"))
    furthest = seen.groupBy("profile_id", "content_id").agg(F.max("position").alias("position"))
    stopped = furthest.groupBy("content_id", "position").agg(F.count(F.lit(1)).alias("stopped"))
    onwards = Window.partitionBy("content_id").orderBy(F.desc("position"))
    counted = episodes.join(viewers, ["content_id", "position"], "left").join(stopped, ["content_id", "position"], "left")
    return counted.fillna(0, ["viewers", "stopped"]).select(
        "content_id", "episode_id", "position", "viewers", F.sum("stopped").over(onwards).alias("reached"), "stopped"
    )


EPISODE_DROPOFF_SQL = f"""
WITH {_EPISODES_SQL.format(where="")},
f AS (SELECT profile_id, content_id, max(position) AS position FROM p GROUP BY ALL)
SELECT content_id, episode_id, CAST(position AS INT) AS position,
  (SELECT count(DISTINCT profile_id) FROM p WHERE p.episode_id = e.episode_id) AS viewers,
  (SELECT count(*) FROM f WHERE f.content_id = e.content_id AND f.position >= e.position) AS reached,
  (SELECT count(*) FROM f WHERE f.content_id = e.content_id AND f.position = e.position) AS stopped
FROM e
"""
