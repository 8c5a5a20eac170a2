"""Stories told in several titles: which title comes before which, and what a viewer skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.schema import KIDS_AGE_RATINGS
from cinelytics.session import checkpoint_dir
from cinelytics.sources.tables import Tables


def titles_before(links: DataFrame, content: DataFrame) -> DataFrame:
    """(earlier_id, later_id): every title that comes before another, directly or through titles in between.

    Each round joins the known pairs with themselves, so a story of n parts takes log2(n) rounds.
    In a loop each title comes before all others.
    """
    checkpoint_dir(links.sparkSession)
    sequel = F.col("link_type") == "sequel"
    steps = links.where("link_type in ('sequel', 'prequel') and source_id <> target_id").select(
        F.when(sequel, F.col("target_id")).otherwise(F.col("source_id")).alias("earlier_id"),
        F.when(sequel, F.col("source_id")).otherwise(F.col("target_id")).alias("later_id"),
    )
    for end in steps.columns:
        steps = steps.join(content.select(F.col("content_id").alias(end)), end, "left_semi")
    pairs = steps.select("earlier_id", "later_id").distinct().checkpoint()
    known, count = 0, pairs.count()
    while count > known:
        onwards = pairs.select(F.col("earlier_id").alias("later_id"), F.col("later_id").alias("_end"))
        further = pairs.join(onwards, "later_id").where("earlier_id <> _end").select("earlier_id", F.col("_end").alias("later_id"))
        pairs = pairs.unionByName(further).distinct().checkpoint()
        known, count = count, pairs.count()
    return pairs


def missed_parts(t: Tables) -> DataFrame:
    """Per profile, the titles it never played that come before titles it played, and how many those are.

    Kids profiles are only told of titles for their age.
    """
    pairs = titles_before(t.content_links, t.content)
    ages = t.content.select(F.col("content_id").alias("earlier_id"), F.col("age_rating").isin(*KIDS_AGE_RATINGS).alias("_for_kids"))
    kids = t.profiles.select("profile_id", F.coalesce(F.col("profile_type") == "kids", F.lit(False)).alias("_kids"))
    parts = pairs.select(F.col("earlier_id").alias("content_id")).union(pairs.select("later_id")).distinct()
    # Only plays of titles that belong to a story matter; most plays go before the first shuffle.
    seen = t.plays.select("profile_id", "content_id").join(parts, "content_id", "left_semi").distinct().join(kids, "profile_id")
    before = seen.withColumnRenamed("content_id", "later_id").join(pairs.join(ages, "earlier_id"), "later_id").where("not _kids or _for_kids")
    missed = before.select("profile_id", F.col("earlier_id").alias("content_id")).join(
        seen.select("profile_id", "content_id"), ["profile_id", "content_id"], "left_anti"
    )
    return missed.groupBy("profile_id", "content_id").agg(F.count(F.lit(1)).alias("later_played"))


MISSED_PARTS_SQL = """
WITH RECURSIVE s AS (
  SELECT CASE link_type WHEN 'sequel' THEN target_id ELSE source_id END AS a, CASE link_type WHEN 'sequel' THEN source_id ELSE target_id END AS b
  FROM content_links WHERE link_type IN ('sequel', 'prequel') AND source_id IN (SELECT content_id FROM content)
    AND target_id IN (SELECT content_id FROM content)),
c AS (SELECT a, b FROM s UNION SELECT c.a, s.b FROM c JOIN s ON s.a = c.b),
p AS (SELECT DISTINCT profile_id, profile_type, content_id FROM plays JOIN profiles USING (profile_id))
SELECT p.profile_id, c.a AS content_id, count(*) AS later_played
FROM p JOIN c ON c.b = p.content_id JOIN content t ON t.content_id = c.a
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.profile_id = p.profile_id AND q.content_id = c.a)
  AND (p.profile_type IS DISTINCT FROM 'kids' OR t.age_rating IN ('ALL', '+7', '+13'))
GROUP BY ALL
"""
