"""Merging accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.lifecycle import Change
from cinelytics.session import checkpoint_dir
from cinelytics.sources.tables import Tables

# Columns that name an account, by table.
ACCOUNT_COLUMNS = {
    "users": ["referrer_id"], "profiles": ["user_id"], "payments": ["user_id"], "account_requests": ["user_id", "referrer_id"],
    "reports": ["reporter_id", "moderator_id"],
}


def address(email: Column) -> Column:
    """An email address without white space around it, in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", "")), F.lit(""))


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """(user_id, kept_id): accounts that share their address with one of a smaller id, and the smallest such id."""
    addresses = users.select("user_id", address(F.col("email")).alias("address")).where("address is not null")
    shared = addresses.groupBy("address").agg(F.min("user_id").alias("kept_id"), F.max("user_id").alias("_last")).where("kept_id < _last")
    return addresses.join(shared.drop("_last"), "address").where("user_id <> kept_id").select("user_id", "kept_id").distinct()


def merge_duplicate_accounts(t: Tables) -> Change:
    """Keep the smallest id of all accounts with one address; whatever named the others names it instead.

    One mapping of removed to kept ids is applied to every column that names an account. An
    account that would thereby be its own referrer has none. One outcome per removed account,
    with the profiles and payments that moved.
    """
    checkpoint_dir(t.spark)
    merged = duplicate_accounts(t.users).checkpoint()
    tables = {}
    for name, columns in ACCOUNT_COLUMNS.items():
        df = t.table(name)
        for column in columns:
            moved = merged.select(F.col("user_id").alias(column), F.col("kept_id").alias("_kept"))
            now = F.coalesce("_kept", column)
            if (name, column) == ("users", "referrer_id"):
                now = F.when(F.col("_kept") == F.col("user_id"), F.lit(None)).otherwise(now)
            df = df.join(moved, column, "left").withColumn(column, now).drop("_kept")
        tables[name] = df.select(*t.table(name).columns)
    tables["users"] = tables["users"].join(merged.select("user_id"), "user_id", "left_anti").select(*t.users.columns)
    count = lambda df, name: df.join(merged, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias(name))
    profiles = count(t.profiles.select("user_id"), "profiles_moved")
    payments = count(t.payments.select("user_id", "payment_id").distinct(), "payments_moved")
    outcomes = merged.join(profiles, "user_id", "left").join(payments, "user_id", "left").fillna(0, ["profiles_moved", "payments_moved"])
    return Change(tables, outcomes)


MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH a AS (SELECT user_id, lower(trim(email)) AS address FROM users WHERE trim(email) <> ''),
m AS (SELECT DISTINCT user_id, min(user_id) OVER (PARTITION BY address) AS kept_id FROM a)
SELECT user_id, kept_id, (SELECT count(*) FROM profiles p WHERE p.user_id = m.user_id) AS profiles_moved,
  (SELECT count(DISTINCT payment_id) FROM payments p WHERE p.user_id = m.user_id) AS payments_moved
FROM m WHERE user_id <> kept_id
"""
