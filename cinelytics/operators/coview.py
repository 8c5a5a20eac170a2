"""Titles watched by the same profiles.

Most profiles watch a handful of titles, so their pairs of titles are simply listed and
counted. A profile with very many titles would list a pair per two titles; those profiles go
through a blocked matrix product instead. With A their profile-by-title matrix of watched
pairs, the number of them sharing titles a and b is entry (a, b) of A^T A. Titles are hashed
into blocks of about `block` titles and profiles into groups; one task per (profile group,
title block i, title block j >= i) multiplies two dense 0/1 matrices with numpy. Both counts
are summed by one ordinary aggregation, and each title keeps its `k` best neighbours.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.schema import RATING_GATE_PCT
from cinelytics.session import checkpoint_dir
from cinelytics.sources.tables import Tables

PARTIAL = "a bigint, b bigint, shared bigint"

# The block product runs in Python workers; shipping this module's code with the task lets
# executors run it without the package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def watched_pairs(t: Tables, min_pct: int = RATING_GATE_PCT) -> DataFrame:
    """Distinct (profile, title) pairs with a play of at least `min_pct`, known profiles only."""
    plays = t.plays.where(F.col("progress_pct") >= min_pct).select("profile_id", "content_id")
    return plays.join(t.profiles.select("profile_id"), "profile_id", "left_semi").distinct()


def _incidence(rows: pd.DataFrame, people: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """The titles of `rows` and the 0/1 matrix of people by those titles."""
    titles, col = np.unique(rows["content_id"].to_numpy(), return_inverse=True)
    matrix = np.zeros((len(people), len(titles)), dtype=np.float32)
    matrix[people.get_indexer(rows["profile_id"]), col] = 1.0
    return titles, matrix


def _block_product(rows: pd.DataFrame) -> pd.DataFrame:
    """Partial A_i^T A_j for one profile group: pairs a < b of the titles of blocks `bi` and `bj`."""
    people = pd.Index(pd.unique(rows["profile_id"]))
    left, x = _incidence(rows[rows["blk"] == rows["bi"]], people)
    right, y = _incidence(rows[rows["blk"] == rows["bj"]], people)
    counts = np.rint(x.T @ y).astype(np.int64)
    if rows["bi"].iloc[0] == rows["bj"].iloc[0]:
        counts = np.triu(counts, 1)
    i, j = np.nonzero(counts)
    return pd.DataFrame({"a": np.minimum(left[i], right[j]), "b": np.maximum(left[i], right[j]), "shared": counts[i, j]})


def _listed_pairs(seen: DataFrame) -> DataFrame:
    """A row per profile and two of its titles, a < b; `titles` is sorted."""
    firsts = seen.select("titles", F.posexplode("titles").alias("i", "a"))
    later = F.slice("titles", F.col("i") + 2, F.size("titles"))
    return firsts.select("a", F.explode(later).alias("b"), F.lit(1).cast("bigint").alias("shared"))


def _multiplied_pairs(seen: DataFrame, block: int, pairs_per_group: int) -> DataFrame | None:
    """Pairs a < b with the number of profiles sharing them, per profile group; None without profiles."""
    cells = seen.select("profile_id", F.explode("titles").alias("content_id"))
    n, titles = cells.agg(F.count(F.lit(1)), F.count_distinct("content_id")).first()
    if not n:
        return None
    blocks = -(-titles // block)
    groups = -(-n // (pairs_per_group * blocks))
    cells = cells.select(
        "profile_id", "content_id",
        F.pmod(F.xxhash64("content_id"), F.lit(blocks)).cast("int").alias("blk"),
        F.pmod(F.xxhash64("profile_id"), F.lit(groups)).cast("int").alias("g"),
    )
    # These profiles have titles in nearly every block, so each cell meets all of them.
    met = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = met.select("*", F.least("blk", "other").alias("bi"), F.greatest("blk", "other").alias("bj"))
    return met.groupBy("g", "bi", "bj").applyInPandas(_block_product, PARTIAL)


def co_viewed_titles(
    t: Tables, k: int = 10, min_shared: int = 2, block: int = 512, pairs_per_group: int = 200_000, most_listed: int = 2_000
) -> DataFrame:
    """For each title, its `k` neighbours with the most profiles in common (at least `min_shared`),
    ties by smaller neighbour id, ranked 1..k.

    Profiles with more than `most_listed` titles are counted by block products, in tasks of about
    `pairs_per_group` watched pairs a block.
    """
    checkpoint_dir(t.spark)
    seen = watched_pairs(t).groupBy("profile_id").agg(F.sort_array(F.collect_list("content_id")).alias("titles"))
    seen = seen.where(F.size("titles") > 1).checkpoint()
    pairs = _listed_pairs(seen.where(F.size("titles") <= most_listed))
    multiplied = _multiplied_pairs(seen.where(F.size("titles") > most_listed), block, pairs_per_group)
    if multiplied is not None:
        pairs = pairs.unionByName(multiplied)
    totals = pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= min_shared)
    ways = F.array(
        F.struct(F.col("a").alias("content_id"), F.col("b").alias("neighbor_id")),
        F.struct(F.col("b").alias("content_id"), F.col("a").alias("neighbor_id")),
    )
    both = totals.select(F.inline(ways), "shared")
    order = Window.partitionBy("content_id").orderBy(F.col("shared").desc(), F.col("neighbor_id").asc())
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("content_id", "neighbor_id", "shared", F.col("rank").cast("int"))


CO_VIEWED_TITLES_SQL = """
WITH w AS (SELECT DISTINCT p.profile_id, p.content_id FROM plays p
           WHERE p.progress_pct >= 50 AND p.profile_id IN (SELECT profile_id FROM profiles)),
s AS (SELECT x.content_id, y.content_id AS neighbor_id, count(*) AS shared
      FROM w x JOIN w y ON x.profile_id = y.profile_id AND x.content_id <> y.content_id
      GROUP BY 1, 2 HAVING count(*) >= 2),
r AS (SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY shared DESC, neighbor_id) AS rank FROM s)
SELECT content_id, neighbor_id, shared, CAST(rank AS INT) AS rank FROM r WHERE rank <= 10
"""
