"""Loading of tables that hang on each other: each one's rows are judged against what was stored before it."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.schema import ROW_KEY, schema_of
from cinelytics.sources.tables import Tables


@dataclass(frozen=True)
class Rules:
    """What a table's rows must keep: references (column to table), a condition on values, and a unique key."""

    references: dict[str, str]
    values: str = "true"
    unique: tuple[str, ...] = ()


# In loading order: a table comes after those that it refers to.
LINKED_RULES = {
    "seasons": Rules({"content_id": "content"}, "season_number > 0", ("content_id", "season_number")),
    "episodes": Rules({"season_id": "seasons"}, "duration_min > 0", ("season_id", "episode_number")),
    "content_links": Rules(
        {"source_id": "content", "target_id": "content"},
        "source_id <> target_id and link_type in ('sequel', 'prequel', 'remake', 'spin-off', 'extended', 'related')",
    ),
    "reports": Rules(
        {"reporter_id": "users", "moderator_id": "users", "content_id": "content"}, "status in ('PENDING', 'IN_REVIEW', 'RESOLVED', 'DISMISSED')"
    ),
    "plays": Rules({"episode_id": "episodes"}),
}


def judge(rows: DataFrame, key: str, rules: Rules, stored: Tables) -> DataFrame:
    """`rows` with `fault`: null for rows to store, else 'reference', 'rule' or 'repeated', the first that applies.

    A null id refers to nothing and passes, as does a value rule that a null leaves open. Of
    the rows that pass both and share a unique key, the one with the smallest `key` is stored.
    """
    judged, missing = rows, F.lit(False)
    for i, (column, table) in enumerate(rules.references.items()):
        ids = stored.table(table).select(F.col(ROW_KEY[table]).alias(column), F.lit(True).alias(f"_known{i}")).distinct()
        judged = judged.join(ids, column, "left")
        missing = missing | (F.col(column).isNotNull() & F.col(f"_known{i}").isNull())
    broken = ~F.coalesce(F.expr(rules.values), F.lit(True))
    judged = judged.withColumn("fault", F.when(missing, "reference").when(broken, "rule")).select(*rows.columns, "fault")
    if rules.unique:
        first = judged.where("fault is null").groupBy(*rules.unique).agg(F.min(key).alias("_first"))
        later = F.col("fault").isNull() & (F.col("_first") < F.col(key))
        judged = judged.join(first, list(rules.unique), "left").withColumn("fault", F.when(later, "repeated").otherwise(F.col("fault")))
    return judged.select(*rows.columns, "fault")


def load_linked_tables(t: Tables, path: str) -> tuple[dict[str, list[str]], DataFrame]:
    """Store the rows of the linked tables that keep `LINKED_RULES` under the new folder `path`, the others apart with their reason.

    Returns the folder of each stored table and the rows set aside: table_name, row_id (the
    first column), target_id (of title links), reason. Copies of a row count once. Stored rows
    refer to stored rows only, so what hangs on a row set aside is set aside too.
    """
    folders, aside = {}, []
    for name, rules in LINKED_RULES.items():
        schema = schema_of(name)
        key = schema.fieldNames()[0]
        judged = judge(t.once(name), key, rules, t).withColumn("stored", F.col("fault").isNull())
        judged.write.partitionBy("stored").parquet(f"{path}/{name}")
        rows = t.spark.read.schema(judged.schema).parquet(f"{path}/{name}")
        folders[name] = [f"{path}/{name}/stored=true"]
        if rows.where("stored").isEmpty():
            folders[name] = [f"{path}/{name}_empty"]
            t.spark.createDataFrame([], schema).write.parquet(*folders[name])
        t = t.with_paths({name: folders[name]})
        target = F.col("target_id") if "target_id" in schema.fieldNames() else F.lit(None).cast("bigint")
        aside.append(rows.where("not stored").select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_id"), target.alias("target_id"), F.col("fault").alias("reason")
        ))
    return folders, reduce(DataFrame.unionByName, aside)


LOAD_LINKED_TABLES_SQL = """
WITH s AS (SELECT DISTINCT season_id, content_id, season_number,
             CASE WHEN content_id NOT IN (SELECT content_id FROM content) THEN 'reference' WHEN season_number <= 0 THEN 'rule' END AS reason
           FROM seasons),
s2 AS (SELECT * REPLACE (CASE WHEN reason IS NULL AND row_number() OVER (PARTITION BY content_id, season_number, reason ORDER BY season_id) > 1
                         THEN 'repeated' ELSE reason END AS reason) FROM s),
e AS (SELECT DISTINCT episode_id, season_id, episode_number,
        CASE WHEN season_id NOT IN (SELECT season_id FROM s2 WHERE reason IS NULL) THEN 'reference' WHEN duration_min <= 0 THEN 'rule' END AS reason
      FROM episodes),
e2 AS (SELECT * REPLACE (CASE WHEN reason IS NULL AND row_number() OVER (PARTITION BY season_id, episode_number, reason ORDER BY episode_id) > 1
                         THEN 'repeated' ELSE reason END AS reason) FROM e),
a AS (
  SELECT 'seasons' AS table_name, season_id AS row_id, CAST(NULL AS BIGINT) AS target_id, reason FROM s2
  UNION ALL SELECT 'episodes', episode_id, NULL, reason FROM e2
  UNION ALL SELECT 'content_links', source_id, target_id,
    CASE WHEN source_id NOT IN (SELECT content_id FROM content) OR target_id NOT IN (SELECT content_id FROM content) THEN 'reference'
         WHEN source_id = target_id OR link_type NOT IN ('sequel', 'prequel', 'remake', 'spin-off', 'extended', 'related') THEN 'rule' END
  FROM (SELECT DISTINCT * FROM content_links)
  UNION ALL SELECT 'reports', report_id, NULL,
    CASE WHEN reporter_id NOT IN (SELECT user_id FROM users) OR moderator_id NOT IN (SELECT user_id FROM users)
           OR content_id NOT IN (SELECT content_id FROM content) THEN 'reference'
         WHEN status NOT IN ('PENDING', 'IN_REVIEW', 'RESOLVED', 'DISMISSED') THEN 'rule' END
  FROM (SELECT DISTINCT * FROM reports)
  UNION ALL SELECT 'plays', play_id, NULL, CASE WHEN episode_id NOT IN (SELECT episode_id FROM e2 WHERE reason IS NULL) THEN 'reference' END
  FROM (SELECT DISTINCT * FROM plays))
SELECT * FROM a WHERE reason IS NOT NULL
"""
