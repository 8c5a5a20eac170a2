"""Deleting rows of any table together with everything that cascades from them.

Deleting a parent row removes the child rows of its cascading foreign keys, and theirs in
turn. Other foreign keys do not cascade: while a surviving row points at a row by such a key,
that row stays, and so do all roots that it hangs under. Refusing one root can keep rows alive
that block another (an account referred by a refused account), so what each root depends on is
gathered in one pass over the tables, and the decision is then repeated on that alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.lifecycle import Change
from cinelytics.operators.quality import FOREIGN_KEYS, LINKED_KEYS, first_column
from cinelytics.schema import TABLE_NAMES
from cinelytics.session import checkpoint_dir
from cinelytics.sources.tables import Tables

# Foreign keys (child table, child column) whose parent's deletion removes the child row.
CASCADING = frozenset(
    {
        ("profiles", "user_id"),
        ("content_genres", "content_id"),
        ("plays", "profile_id"),
        ("ratings", "profile_id"),
        ("ratings", "content_id"),
        ("favorites", "profile_id"),
        ("favorites", "content_id"),
        ("seasons", "content_id"),
        ("episodes", "season_id"),
        ("content_links", "source_id"),
    }
)
ALL_KEYS = FOREIGN_KEYS + LINKED_KEYS

# Parents before children, so one pass down this order follows every cascading key.
TABLE_ORDER = (
    "plans", "categories", "genres", "users", "content", "seasons", "episodes", "profiles",
    "content_genres", "content_links", "plays", "ratings", "favorites", "payments", "reports",
)


def _marked(t: Tables, roots: dict[str, DataFrame], tables: tuple[str, ...]) -> dict[str, DataFrame]:
    """Every table that deleting `roots` reaches, each row with `_roots`: the roots it would go with, none if it stays.

    `roots` holds (table_name, row_id) per table. A row hangs under few roots: one for each way
    up through its cascading keys.
    """
    marked, above = {}, {}
    nothing = F.array().cast("array<struct<table_name: string, row_id: bigint>>")
    for name in (n for n in TABLE_ORDER if n in tables):
        key = first_column(name)
        hits = []
        if name in roots:
            hits.append((key, roots[name].select(F.col("row_id").alias(key), F.array(F.struct("table_name", "row_id")).alias("_hit"))))
        hits += [
            (col, above[parent].withColumnRenamed("_key", col)) for child, col, parent, _ in ALL_KEYS
            if child == name and (child, col) in CASCADING and parent in above
        ]
        if not hits:
            continue
        df, columns = t.table(name), t.table(name).columns
        for i, (col, hit) in enumerate(hits):
            df = df.join(hit.withColumnRenamed("_hit", f"_hit{i}"), col, "left")
        found = F.array_distinct(F.concat(*[F.coalesce(f"_hit{i}", nothing) for i in range(len(hits))]))
        marked[name] = df.select(*columns, found.alias("_roots"))
        if any(parent == name for _, _, parent, _ in ALL_KEYS):
            gone = marked[name].where("size(_roots) > 0").select(F.col(key).alias("_key"), "_roots")
            above[name] = gone.groupBy("_key").agg(F.array_distinct(F.flatten(F.collect_set("_roots"))).alias("_hit"))
    return marked


def _conditions(t: Tables, marked: dict[str, DataFrame], tables: tuple[str, ...]) -> DataFrame:
    """(_root, _needs): what must go for a root to go.

    A row that points at one of the root's rows by a key that does not cascade must be deleted
    too, and so at least one of the roots that it hangs under; an empty list means that it stays
    whatever happens. Pointers shrink to one per target and list before they meet their target,
    so a title with very many plays is no hot key.
    """
    found = []
    for child, col, parent, parent_column in ALL_KEYS:
        if (child, col) in CASCADING or parent not in marked or child not in tables:
            continue
        targets = marked[parent].select(F.col(parent_column).alias("_ref"), F.explode("_roots").alias("_root")).distinct()
        rows = marked[child] if child in marked else t.table(child).withColumn("_roots", F.array().cast(marked[parent].schema["_roots"].dataType))
        pointers = rows.where(F.col(col).isNotNull()).select(F.col(col).alias("_ref"), F.col("_roots").alias("_needs")).distinct()
        found.append(pointers.join(targets, "_ref").where("not array_contains(_needs, _root)").select("_root", "_needs"))
    return reduce(DataFrame.unionByName, found).distinct()


def _refused(conditions: DataFrame) -> DataFrame:
    """The roots (_root) that can't go: one of their conditions needs only refused roots.

    Works on the conditions alone; the tables are not read again however long the chains are.
    """
    conditions = conditions.withColumn("_condition", F.monotonically_increasing_id()).checkpoint()
    refused = new = conditions.where("size(_needs) = 0").select("_root").distinct().checkpoint()
    needs = conditions.select("_condition", "_root", F.size("_needs").alias("_of"), F.explode("_needs").alias("_need"))
    while not new.isEmpty():
        lost = needs.join(refused.withColumnRenamed("_root", "_need"), "_need").groupBy("_condition", "_root", "_of").count()
        new = lost.where("count = _of").select("_root").distinct().join(refused, "_root", "left_anti").checkpoint()
        refused = refused.unionByName(new).checkpoint()
    return refused


def delete_with_children(t: Tables, keys: dict[str, DataFrame], tables: tuple[str, ...] = TABLE_ORDER) -> Change:
    """Delete rows of several tables at once, each with its cascading children.

    `keys` gives, per table, the keys (its first column) of the rows to delete. The largest set
    of these roots is deleted that leaves no row pointing at a deleted one; the others are
    refused and take nothing with them. Only `tables` are looked at.

    Returns the affected tables without the deleted rows, one outcome per root that exists
    (`table_name`, `row_id`, `deleted`, `rows_removed`: the root and all rows below it, also
    those that another root removes too) and, in `extra["removed"]`, the rows removed per table.
    """
    checkpoint_dir(t.spark)

    def existing(name: str) -> DataFrame:
        key = first_column(name)
        rows = t.table(name).select(key).join(keys[name].select(key), key, "left_semi").distinct()
        return rows.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"))

    candidates = reduce(DataFrame.unionByName, [existing(name) for name in keys]).checkpoint()
    of_table = lambda roots: {name: roots.where(F.col("table_name") == name) for name in keys}
    refused = _refused(_conditions(t, _marked(t, of_table(candidates), tables), tables)).select("_root.*")
    accepted = candidates.join(refused, ["table_name", "row_id"], "left_anti").checkpoint()
    marked = _marked(t, of_table(accepted), tables)
    below = [df.select(F.explode("_roots").alias("_root")).groupBy("_root").agg(F.count(F.lit(1)).alias("_n")) for df in marked.values()]
    per_root = reduce(DataFrame.unionByName, below).groupBy("_root.table_name", "_root.row_id").agg(F.sum("_n").alias("rows_removed"))
    outcomes = candidates.join(per_root, ["table_name", "row_id"], "left").select(
        "table_name", "row_id", F.col("rows_removed").isNotNull().alias("deleted"), F.coalesce("rows_removed", F.lit(0)).alias("rows_removed")
    )
    removed = [df.agg(F.count_if(F.size("_roots") > 0).alias("rows_removed")).select(F.lit(n).alias("table_name"), "rows_removed") for n, df in marked.items()]
    kept = {name: df.where("size(_roots) = 0").drop("_roots") for name, df in marked.items()}
    return Change(kept, outcomes, {"removed": reduce(DataFrame.unionByName, removed)})


def cascade_delete(t: Tables, table: str, keys: DataFrame) -> Change:
    """Delete rows of one table with their children, looking only at the tables that are loaded together.

    As `delete_with_children`, with one outcome (`root_id`, `deleted`, `rows_removed`) per root.
    """
    change = delete_with_children(t, {table: keys}, TABLE_NAMES)
    outcomes = change.outcomes.select(F.col("row_id").alias("root_id"), "deleted", "rows_removed")
    return Change(change.tables, outcomes, change.extra)


def cascade_delete_suspended(t: Tables) -> Change:
    """Delete suspended accounts with their profiles and the profiles' plays, ratings and favorites.

    An account with payments, or referred to by an account that stays, is refused and keeps
    every row; so is then the account that referred it. One outcome per suspended account.
    """
    roots = t.users.where(F.col("status") == "SUSPENDED").select("user_id")
    change = cascade_delete(t, "users", roots)
    decided = change.outcomes.select(F.col("root_id").alias("user_id"), "deleted")
    owners = t.profiles.select("profile_id", "user_id").join(decided.where("deleted"), "user_id", "left_semi")
    profiles = owners.groupBy("user_id").agg(F.count(F.lit(1)).alias("profiles_removed"))
    plays = t.plays.select("profile_id").join(owners, "profile_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("plays_removed"))
    outcomes = decided.join(profiles, "user_id", "left").join(plays, "user_id", "left")
    return Change(change.tables, outcomes.fillna(0, ["profiles_removed", "plays_removed"]))


CASCADE_DELETE_SUSPENDED_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT user_id FROM users WHERE status = 'SUSPENDED'),
refused AS (
  SELECT user_id FROM r
  WHERE user_id IN (SELECT user_id FROM payments WHERE user_id IS NOT NULL)
     OR user_id IN (SELECT referrer_id FROM users WHERE referrer_id IS NOT NULL AND status IS DISTINCT FROM 'SUSPENDED')
  UNION
  SELECT r.user_id FROM refused f JOIN users u ON u.user_id = f.user_id JOIN r ON r.user_id = u.referrer_id),
d AS (SELECT user_id, user_id NOT IN (SELECT user_id FROM refused) AS deleted FROM r)
SELECT d.user_id, d.deleted,
  CASE WHEN d.deleted THEN (SELECT count(*) FROM profiles p WHERE p.user_id = d.user_id) ELSE 0 END AS profiles_removed,
  CASE WHEN d.deleted THEN (SELECT count(*) FROM plays x JOIN profiles p USING (profile_id) WHERE p.user_id = d.user_id)
       ELSE 0 END AS plays_removed
FROM d
"""


# Roots: podcasts, fifth and later seasons, accounts that never paid. No row hangs under two
# roots of which one could be needed and the other not, so refusals spread along single links.
CASCADE_DELETE_SQL = """
WITH RECURSIVE
c AS (SELECT content_id AS id FROM content JOIN categories USING (category_id) WHERE category_name = 'Podcast'),
s AS (SELECT season_id AS id FROM seasons WHERE season_number >= 5),
u AS (SELECT user_id AS id FROM users WHERE last_paid_at IS NULL),
roots AS (SELECT DISTINCT 'content' AS t, id FROM c UNION ALL SELECT DISTINCT 'seasons', id FROM s UNION ALL SELECT DISTINCT 'users', id FROM u),
season_roots AS (SELECT season_id, 'seasons' AS t, season_id AS id FROM seasons WHERE season_id IN (FROM s)
  UNION SELECT season_id, 'content', content_id FROM seasons WHERE content_id IN (FROM c)),
episode_roots AS (SELECT DISTINCT episode_id, t, id FROM episodes JOIN season_roots USING (season_id)),
profile_roots AS (SELECT DISTINCT profile_id, user_id FROM profiles WHERE user_id IN (FROM u)),
-- A root (t, id) stays while the row named by (need_t, need) stays; rows under no root have no need.
links AS (
  SELECT 'content' AS t, x.content_id AS id, 'users' AS need_t, p.user_id AS need FROM plays x LEFT JOIN profile_roots p USING (profile_id)
  UNION SELECT e.t, e.id, 'users', p.user_id FROM plays x JOIN episode_roots e USING (episode_id) LEFT JOIN profile_roots p USING (profile_id)
  UNION SELECT 'content', target_id, 'content', c.id FROM content_links LEFT JOIN c ON c.id = source_id
  UNION SELECT 'content', content_id, NULL, NULL FROM reports
  UNION SELECT 'users', reporter_id, NULL, NULL FROM reports
  UNION SELECT 'users', moderator_id, NULL, NULL FROM reports
  UNION SELECT 'users', user_id, NULL, NULL FROM payments
  UNION SELECT 'users', referrer_id, 'users', u.id FROM users LEFT JOIN u ON u.id = user_id),
refused AS (
  SELECT roots.t, roots.id FROM roots JOIN links ON links.t = roots.t AND links.id = roots.id AND links.need IS NULL
  UNION
  SELECT links.t, links.id FROM refused JOIN links ON links.need_t = refused.t AND links.need = refused.id
  JOIN roots ON roots.t = links.t AND roots.id = links.id),
below AS (
  SELECT * FROM roots
  UNION ALL SELECT 'content', content_id FROM content_genres UNION ALL SELECT 'content', source_id FROM content_links
  UNION ALL SELECT 'content', content_id FROM ratings UNION ALL SELECT 'content', content_id FROM favorites
  UNION ALL SELECT 'content', content_id FROM seasons
  UNION ALL SELECT r.t, r.id FROM episodes JOIN season_roots r USING (season_id)
  UNION ALL SELECT 'users', user_id FROM profiles
  UNION ALL SELECT 'users', p.user_id FROM plays JOIN profile_roots p USING (profile_id)
  UNION ALL SELECT 'users', p.user_id FROM ratings JOIN profile_roots p USING (profile_id)
  UNION ALL SELECT 'users', p.user_id FROM favorites JOIN profile_roots p USING (profile_id)),
n AS (SELECT t, id, count(*) AS n FROM below GROUP BY t, id)
SELECT r.t AS table_name, r.id AS row_id, f.id IS NULL AS deleted, CASE WHEN f.id IS NULL THEN n.n ELSE 0 END AS rows_removed
FROM roots r LEFT JOIN refused f ON f.t = r.t AND f.id = r.id JOIN n ON n.t = r.t AND n.id = r.id
"""
