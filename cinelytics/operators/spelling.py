"""One spelling for city names that people typed in many."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.lifecycle import Change, columns_of
from cinelytics.session import checkpoint_dir
from cinelytics.sources.tables import Tables


def tidied(text: Column) -> Column:
    """Text without white space at its ends and with single blanks inside."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def without_accents(text: Column) -> Column:
    """Text in one case and without accents, whether these are stored with their letter or as marks of their own."""

    # Spark has no Unicode decomposition. The function is defined here so that it travels with the task.
    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        import unicodedata

        letters = lambda s: "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
        return texts.map(lambda s: letters(letters(s).casefold()), na_action="ignore")

    return plain(text)


def city_spellings(users: DataFrame) -> DataFrame:
    """(city, standard_city, accounts) per stored city: the spelling that most accounts have among those that differ
    in white space, case and accents only; of equally frequent ones the smallest. Blank cities have no row.

    Accounts are counted per stored city first; all that follows handles distinct cities.
    """
    cities = users.groupBy("city").agg(F.count(F.lit(1)).alias("accounts")).withColumn("tidy", tidied(F.col("city"))).where("tidy <> ''")
    cities = cities.withColumn("name", without_accents(F.col("tidy")))
    spellings = cities.groupBy("name", "tidy").agg(F.sum("accounts").alias("n"))
    standard = spellings.groupBy("name").agg(F.min(F.struct(-F.col("n"), F.col("tidy").alias("standard_city"))).alias("best"))
    return cities.join(standard, "name").select("city", "best.standard_city", "accounts")


def standardize_cities(t: Tables) -> Change:
    """Give every city one spelling in all accounts; a rerun changes nothing."""
    checkpoint_dir(t.spark)
    outcomes = city_spellings(t.users).checkpoint()
    users = t.users.join(outcomes.select("city", "standard_city"), "city", "left").withColumn("city", F.coalesce("standard_city", "city"))
    return Change({"users": users.select(*columns_of("users"))}, outcomes)


STANDARDIZE_CITIES_SQL = r"""
WITH c AS (SELECT city, trim(regexp_replace(city, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS tidy, count(*) AS accounts FROM users GROUP BY ALL),
n AS (SELECT lower(strip_accents(tidy)) AS name, tidy, sum(accounts) AS n FROM c WHERE tidy <> '' GROUP BY ALL),
s AS (SELECT name, tidy AS standard_city FROM n QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, tidy) = 1)
SELECT city, standard_city, accounts FROM c JOIN s ON s.name = lower(strip_accents(c.tidy)) WHERE tidy <> ''
"""
