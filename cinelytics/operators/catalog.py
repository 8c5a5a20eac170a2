"""Catalog listings, rating statistics and per-title popularity.

Facts are aggregated per title before they meet each other, so a title's plays, ratings
and favorites are never multiplied by a join. The `_fanout` variants reproduce the
inflated counts of joining the three facts on title alone, by formula.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.exprs import as_ts, exact_mean, exact_ratio
from cinelytics.functions.sqltext import (
    FAVORITES_ONCE,
    PLAYS_ONCE,
    RATINGS_ONCE,
    round_mean_int,
    round_pct,
    round_ratio,
)
from cinelytics.operators.numbering import positions
from cinelytics.schema import COMPLETE_PCT, RATING_GATE_PCT
from cinelytics.sources.tables import Tables


def title_genres(t: Tables) -> DataFrame:
    """Per title, its genre names sorted by code point and joined with ' / ' (titles with genres only)."""
    names = t.content_genres.join(t.genres.select("genre_id", "genre_name"), "genre_id")
    return names.groupBy("content_id").agg(
        F.array_join(F.array_sort(F.collect_list("genre_name")), " / ").alias("genres")
    )


def catalog(t: Tables) -> DataFrame:
    """One row per title with category, origin label, genres and stored popularity."""
    content = t.content.join(t.categories.select("category_id", "category_name"), "category_id")
    return content.join(title_genres(t), "content_id", "left").select(
        "content_id",
        "title",
        "category_name",
        "release_year",
        "duration_min",
        "age_rating",
        F.when(F.col("is_original"), "Original").otherwise("External").alias("origin"),
        "genres",
        "owner_id",
        "added_at",
        "popularity",
    )


CATALOG_SQL = """
SELECT c.content_id, c.title, ca.category_name, c.release_year, c.duration_min, c.age_rating,
       CASE WHEN c.is_original THEN 'Original' ELSE 'External' END AS origin,
       (SELECT string_agg(g.genre_name, ' / ' ORDER BY g.genre_name)
        FROM content_genres cg JOIN genres g ON g.genre_id = cg.genre_id WHERE cg.content_id = c.content_id) AS genres,
       c.owner_id, c.added_at, c.popularity
FROM content c JOIN categories ca ON ca.category_id = c.category_id
"""


def original_titles(t: Tables) -> DataFrame:
    """In-house productions, newest release first."""
    return (
        catalog(t)
        .where(F.col("origin") == "Original")
        .select("content_id", "title", "category_name", "release_year", "genres")
        .orderBy(F.col("release_year").desc())
    )


ORIGINAL_TITLES_SQL = f"""
SELECT content_id, title, category_name, release_year, genres FROM ({CATALOG_SQL}) WHERE origin = 'Original'
"""


def titles_in_category(t: Tables, category: str = "Documentary") -> DataFrame:
    """Titles of one category with genres, duration and owner, by title."""
    return (
        catalog(t)
        .where(F.col("category_name") == category)
        .select("content_id", "title", "genres", "duration_min", "owner_id")
        .orderBy("title")
    )


TITLES_IN_CATEGORY_SQL = f"""
SELECT content_id, title, genres, duration_min, owner_id FROM ({CATALOG_SQL}) WHERE category_name = 'Documentary'
"""


def catalog_by_popularity(t: Tables) -> DataFrame:
    """The whole catalog ranked by stored popularity, highest first, unknown last, ties by id."""
    df = catalog(t).select("content_id", "title", "category_name", "popularity")
    ranked = positions(df, [F.col("popularity").desc_nulls_last(), F.col("content_id").asc()])
    return ranked.select("position", "content_id", "title", "category_name", "popularity")


CATALOG_BY_POPULARITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, content_id) AS BIGINT) AS position,
       content_id, title, category_name, popularity FROM ({CATALOG_SQL})
"""


def genre_ratings(t: Tables, genre: str = "Drama") -> DataFrame:
    """For one genre, per category: rated titles, ratings, mean, min and max stars, ratings of 4 or more."""
    titles = t.content_genres.join(t.genres.where(F.col("genre_name") == genre).select("genre_id"), "genre_id")
    content = t.content.select("content_id", "category_id").join(
        t.categories.select("category_id", "category_name"), "category_id"
    )
    df = t.once("ratings").join(titles.select("content_id"), "content_id").join(content, "content_id")
    return df.groupBy("category_name").agg(
        F.countDistinct("content_id").alias("rated_titles"),
        F.count(F.lit(1)).alias("ratings"),
        exact_mean(F.sum("stars"), F.count("stars"), 2, 3).alias("avg_stars"),
        F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"),
        F.count_if(F.col("stars") >= 4).alias("high_ratings"),
    )


GENRE_RATINGS_SQL = f"""
SELECT ca.category_name, count(DISTINCT r.content_id) AS rated_titles, count(*) AS ratings,
       {round_mean_int('r.stars', 2)} AS avg_stars, min(r.stars) AS min_stars, max(r.stars) AS max_stars,
       count(*) FILTER (WHERE r.stars >= 4) AS high_ratings
FROM {RATINGS_ONCE} r
JOIN content_genres cg ON cg.content_id = r.content_id
JOIN genres g ON g.genre_id = cg.genre_id AND g.genre_name = 'Drama'
JOIN content c ON c.content_id = r.content_id JOIN categories ca ON ca.category_id = c.category_id
GROUP BY ca.category_name
"""


def title_facts(t: Tables, complete_pct: int = COMPLETE_PCT) -> DataFrame:
    """Per title present in content: play, rating and favorite aggregates (nulls where absent)."""
    plays = t.once("plays").groupBy("content_id").agg(
        F.count(F.lit(1)).alias("p"),
        F.countDistinct("profile_id").alias("viewers"),
        F.count_if(F.col("progress_pct") >= complete_pct).alias("c"),
    )
    ratings = t.once("ratings").groupBy("content_id").agg(
        F.count(F.lit(1)).alias("r"), F.sum("stars").alias("s")
    )
    favorites = t.once("favorites").groupBy("content_id").agg(
        F.count(F.lit(1)).alias("f"), F.countDistinct("profile_id").alias("favorites")
    )
    content = t.content.select("content_id", "title", "category_id").join(
        t.categories.select("category_id", "category_name"), "category_id", "left"
    )
    return (
        content.join(plays, "content_id", "left")
        .join(ratings, "content_id", "left")
        .join(favorites, "content_id", "left")
        .fillna(0, ["p", "viewers", "c", "r", "s", "f", "favorites"])
    )


def content_popularity(t: Tables, as_of: str = "2026-07-01 00:00:00", fanout: bool = False) -> DataFrame:
    """Per title, unplayed included: plays, viewers, complete plays, completion %, mean stars, ratings, favorites.

    With `fanout=True` plays and complete plays are multiplied by max(ratings, 1) * max(favorite rows, 1),
    the counts a join of the three facts on title alone would report.
    """
    df = title_facts(t)
    factor = F.greatest(F.col("r"), F.lit(1)) * F.greatest(F.col("f"), F.lit(1)) if fanout else F.lit(1)
    out = df.select(
        "content_id",
        "title",
        "category_name",
        (F.col("p") * factor).cast("bigint").alias("plays"),
        F.col("viewers").cast("bigint").alias("viewers"),
        (F.col("c") * factor).cast("bigint").alias("complete_plays"),
        exact_ratio(F.col("c"), F.col("p"), 1, 4).alias("completion_pct"),
        exact_mean(F.col("s"), F.col("r"), 2, 3).alias("avg_stars"),
        F.col("r").cast("bigint").alias("ratings"),
        F.col("favorites").cast("bigint").alias("favorites"),
    )
    if fanout:
        return out.drop("title", "category_name")
    return out.withColumn("computed_at", as_ts(as_of))


_TITLE_FACTS_SQL = f"""
WITH p AS (SELECT content_id, count(*) AS p, count(DISTINCT profile_id) AS viewers,
                  count(*) FILTER (WHERE progress_pct >= 90) AS c FROM {PLAYS_ONCE} GROUP BY content_id),
r AS (SELECT content_id, count(*) AS r, sum(stars) AS s FROM {RATINGS_ONCE} GROUP BY content_id),
f AS (SELECT content_id, count(*) AS f, count(DISTINCT profile_id) AS favorites FROM {FAVORITES_ONCE}
      GROUP BY content_id),
tf AS (SELECT c.content_id, c.title, ca.category_name, coalesce(p.p, 0) AS p, coalesce(p.viewers, 0) AS viewers,
              coalesce(p.c, 0) AS c, coalesce(r.r, 0) AS r, coalesce(r.s, 0) AS s, coalesce(f.f, 0) AS f,
              coalesce(f.favorites, 0) AS favorites
       FROM content c LEFT JOIN categories ca ON ca.category_id = c.category_id
       LEFT JOIN p ON p.content_id = c.content_id LEFT JOIN r ON r.content_id = c.content_id
       LEFT JOIN f ON f.content_id = c.content_id)
"""

REFRESH_CONTENT_POPULARITY_SQL = f"""
{_TITLE_FACTS_SQL}
SELECT content_id, title, category_name, p AS plays, viewers, c AS complete_plays,
       {round_pct('c', 'p', 1)} AS completion_pct, {round_ratio('s', 'r', 2)} AS avg_stars,
       r AS ratings, favorites, TIMESTAMP '2026-07-01 00:00:00' AS computed_at
FROM tf
"""

CONTENT_POPULARITY_FANOUT_SQL = f"""
{_TITLE_FACTS_SQL}
SELECT content_id, p * greatest(r, 1) * greatest(f, 1) AS plays, viewers,
       c * greatest(r, 1) * greatest(f, 1) AS complete_plays,
       {round_pct('c', 'p', 1)} AS completion_pct, {round_ratio('s', 'r', 2)} AS avg_stars,
       r AS ratings, favorites
FROM tf
"""


def content_popularity_fanout(t: Tables) -> DataFrame:
    return content_popularity(t, fanout=True)


def top_popular_content(t: Tables, k: int = 10, popularity: DataFrame | None = None) -> DataFrame:
    """The k most played titles, ties by mean stars with unrated titles first, then by id."""
    pop = popularity if popularity is not None else content_popularity(t)
    order = [F.col("plays").desc(), F.col("avg_stars").desc_nulls_first(), F.col("content_id").asc()]
    top = pop.where(F.col("plays") > 0).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "content_id", "title", "category_name", "plays", "avg_stars", "completion_pct",
    )


TOP_POPULAR_CONTENT_SQL = f"""
WITH pop AS ({REFRESH_CONTENT_POPULARITY_SQL})
SELECT CAST(row_number() OVER (ORDER BY plays DESC, avg_stars DESC NULLS FIRST, content_id) AS INT) AS rank,
       content_id, title, category_name, plays, avg_stars, completion_pct
FROM pop WHERE plays > 0 ORDER BY rank LIMIT 10
"""


def title_rollup(t: Tables, fanout: bool = False) -> DataFrame:
    """ROLLUP(category, title): plays and mean stars; details only for played titles.

    Subtotals and the grand total include the ratings of unplayed titles. With `fanout=True`
    plays count p * max(r, 1) per title and stars are weighted by max(p, 1).
    """
    plays = t.once("plays").groupBy("content_id").agg(F.count(F.lit(1)).alias("p"))
    ratings = t.once("ratings").groupBy("content_id").agg(F.count(F.lit(1)).alias("r"), F.sum("stars").alias("s"))
    titles = (
        t.content.select("content_id", "title", "category_id")
        .join(t.categories.select("category_id", "category_name"), "category_id")
        .join(plays, "content_id", "left")
        .join(ratings, "content_id", "left")
        .fillna(0, ["p", "r", "s"])
    )
    if fanout:
        weight = F.greatest(F.col("p"), F.lit(1))
        titles = titles.select(
            "category_name", "title",
            (F.col("p") * F.greatest(F.col("r"), F.lit(1))).alias("p"),
            (F.col("r") * weight).alias("r"),
            (F.col("s") * weight).alias("s"),
            F.col("p").alias("p_true"),
        )
    else:
        titles = titles.withColumn("p_true", F.col("p"))
    rolled = titles.rollup("category_name", "title").agg(
        F.grouping_id("category_name", "title").cast("int").alias("level"),
        F.sum("p").cast("bigint").alias("plays"),
        F.sum("p_true").alias("p_true"),
        exact_mean(F.sum("s"), F.sum("r"), 2, 3).alias("avg_stars"),
    )
    return rolled.where((F.col("level") != 0) | (F.col("p_true") > 0)).select(
        "category_name", "title", "level", "plays", "avg_stars"
    )


def title_rollup_fanout(t: Tables) -> DataFrame:
    return title_rollup(t, fanout=True)


_TITLE_ROLLUP_BASE_SQL = f"""
WITH p AS (SELECT content_id, count(*) AS p FROM {PLAYS_ONCE} GROUP BY content_id),
r AS (SELECT content_id, count(*) AS r, sum(stars) AS s FROM {RATINGS_ONCE} GROUP BY content_id),
tt AS (SELECT ca.category_name, c.title, coalesce(p.p, 0) AS p, coalesce(r.r, 0) AS r, coalesce(r.s, 0) AS s
       FROM content c JOIN categories ca ON ca.category_id = c.category_id
       LEFT JOIN p ON p.content_id = c.content_id LEFT JOIN r ON r.content_id = c.content_id)
"""

TITLE_ROLLUP_SQL = f"""
{_TITLE_ROLLUP_BASE_SQL}
SELECT * FROM (
  SELECT category_name, title, CAST(grouping(category_name, title) AS INT) AS level, sum(p) AS plays,
         {round_ratio('sum(s)', 'sum(r)', 2)} AS avg_stars
  FROM tt GROUP BY ROLLUP (category_name, title) HAVING grouping(category_name, title) <> 0 OR sum(p) > 0)
"""

TITLE_ROLLUP_FANOUT_SQL = f"""
{_TITLE_ROLLUP_BASE_SQL}
SELECT * FROM (
  SELECT category_name, title, CAST(grouping(category_name, title) AS INT) AS level,
         sum(p * greatest(r, 1)) AS plays,
         {round_ratio('sum(s * greatest(p, 1))', 'sum(r * greatest(p, 1))', 2)} AS avg_stars
  FROM tt GROUP BY ROLLUP (category_name, title) HAVING grouping(category_name, title) <> 0 OR sum(p) > 0)
"""


def rating_histogram(t: Tables) -> DataFrame:
    """Ratings per star value, out-of-range values included."""
    return t.once("ratings").groupBy("stars").agg(F.count(F.lit(1)).alias("ratings"))


RATING_HISTOGRAM_SQL = f"SELECT stars, count(*) AS ratings FROM {RATINGS_ONCE} GROUP BY stars"


def rating_eligible_pairs(t: Tables, limit: int = 1000, excluded_profiles: list[int] | None = None) -> DataFrame:
    """Distinct (profile, title) pairs watched to at least half, numbered in key order; the first `limit` kept."""
    pairs = t.plays.where(F.col("progress_pct") >= RATING_GATE_PCT).select("profile_id", "content_id").distinct()
    if excluded_profiles:
        pairs = pairs.where(~F.col("profile_id").isin(excluded_profiles))
    order = [F.col("profile_id").asc(), F.col("content_id").asc()]
    top = pairs.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), "profile_id", "content_id"
    )


RATING_ELIGIBLE_PAIRS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY profile_id, content_id) AS BIGINT) AS position, profile_id, content_id
FROM (SELECT DISTINCT profile_id, content_id FROM plays WHERE progress_pct >= 50)
ORDER BY position LIMIT 1000
"""
