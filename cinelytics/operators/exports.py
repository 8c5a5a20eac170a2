"""Copies of everything stored about an account, for the person it belongs to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.lifecycle import erasure_targets
from cinelytics.session import checkpoint_dir
from cinelytics.sources.tables import Tables

# Per table: the column that names a record, the time it tells of, and the column that names its owner.
RECORDS = {
    "users": ("user_id", "registered_at", "user_id"),
    "profiles": ("profile_id", "created_at", "user_id"),
    "payments": ("payment_id", "paid_at", "user_id"),
    "reports": ("report_id", "reported_at", "reporter_id"),
    "plays": ("play_id", "started_at", "profile_id"),
    "ratings": ("rating_id", "rated_at", "profile_id"),
    "favorites": ("content_id", "added_at", "profile_id"),
}


def account_records(t: Tables, emails: DataFrame) -> DataFrame:
    """All records of the accounts that `emails` name: user_id, table_name, record_id, profile_id, happened_at, record.

    An address names an account if only that one has it, to the letter. `record` holds every
    stored column as JSON, nulls included. Complaints belong to the person who filed them.
    """
    checkpoint_dir(t.spark)
    named = erasure_targets(t, emails).select("user_id").distinct().checkpoint()
    profiles = t.profiles.join(named, "user_id", "left_semi").select("user_id", "profile_id").distinct().checkpoint()
    found = []
    for name, (key, time, owner) in RECORDS.items():
        rows = t.table(name)
        owners = profiles if owner == "profile_id" else named.select("user_id", F.col("user_id").alias("_owner"))
        owners = owners.withColumnRenamed("profile_id", "_owner").withColumnRenamed("user_id", "_account")
        profile = F.col("profile_id") if "profile_id" in rows.columns else F.lit(None).cast("bigint")
        record = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
        found.append(rows.join(owners, F.col(owner) == F.col("_owner")).select(
            F.col("_account").alias("user_id"), F.lit(name).alias("table_name"), F.col(key).alias("record_id"), profile.alias("profile_id"),
            F.col(time).alias("happened_at"), record.alias("record"),
        ).distinct())
    return reduce(DataFrame.unionByName, found)


def write_documents(records: DataFrame, path: str) -> None:
    """One document per account: the folder `user_id=...` under `path`, with a line of JSON per record.

    An account's records stay together where they are few; those of a very large account spread
    over several files of its folder.
    """
    line = F.concat(F.lit('{"table":"'), "table_name", F.lit('","record":'), "record", F.lit("}"))
    records.select("user_id", line.alias("value")).hint("rebalance", "user_id").write.partitionBy("user_id").text(path)


EXPORT_ACCOUNTS_SQL = """
WITH u AS (SELECT min(user_id) AS user_id FROM users WHERE email IN (SELECT email FROM account_requests WHERE kind = 'ERASE')
           GROUP BY email HAVING count(*) = 1),
f AS (SELECT DISTINCT user_id, profile_id FROM profiles WHERE user_id IN (SELECT user_id FROM u))
SELECT user_id, 'users' AS table_name, user_id AS record_id, CAST(NULL AS BIGINT) AS profile_id, registered_at AS happened_at
FROM users WHERE user_id IN (SELECT user_id FROM u)
UNION ALL SELECT user_id, 'profiles', profile_id, profile_id, created_at FROM profiles WHERE user_id IN (SELECT user_id FROM u)
UNION ALL SELECT user_id, 'payments', payment_id, NULL, paid_at FROM (SELECT DISTINCT * FROM payments) WHERE user_id IN (SELECT user_id FROM u)
UNION ALL SELECT reporter_id, 'reports', report_id, NULL, reported_at FROM (SELECT DISTINCT * FROM reports)
  WHERE reporter_id IN (SELECT user_id FROM u)
UNION ALL SELECT user_id, 'plays', play_id, profile_id, started_at FROM (SELECT DISTINCT * FROM plays) JOIN f USING (profile_id)
UNION ALL SELECT user_id, 'ratings', rating_id, profile_id, rated_at FROM (SELECT DISTINCT * FROM ratings) JOIN f USING (profile_id)
UNION ALL SELECT user_id, 'favorites', content_id, profile_id, added_at FROM (SELECT DISTINCT * FROM favorites) JOIN f USING (profile_id)
"""
