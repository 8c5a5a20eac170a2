"""SQL access: the tables and main reports as temporary views, run-time parameters, and SQL functions.

`register_views` exposes every table and the main reports under their names, so analysts
can compose them with `WITH` and inline views. `run_sql` binds named parameters (`:name`)
at run time; values never enter the text. `register_functions` adds three SQL functions:

- `charge_for(user_id)`: the account's next monthly charge;
- `recommendation_for(profile_id)`: the recommended title for a profile;
- `consumption(start_day, end_day)`: a table function with the consumption report for a range.

Scalar functions are correlated subqueries over report views, which Spark rewrites into
joins, so calling them on every row of a large table stays a distributed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelytics.operators import accounts, recommend, viewing
from cinelytics.schema import TABLE_NAMES
from cinelytics.sources.tables import Tables


def register_views(t: Tables) -> None:
    """Each raw table, and the play facts, public users and next charges, as temporary views.

    These views are lazy: registering them runs nothing until a query reads them.
    """
    for name in TABLE_NAMES:
        t.table(name).createOrReplaceTempView(name)
    viewing.play_facts(t).createOrReplaceTempView("play_facts")
    accounts.public_users(t).createOrReplaceTempView("public_users")
    accounts.next_charge(t).createOrReplaceTempView("next_charges")


def register_recommendations(t: Tables) -> None:
    """The recommendation per profile as the view `recommendations`.

    Building it aggregates and checkpoints the plays, so it is registered only where it is used.
    """
    recommend.recommend_content(t).createOrReplaceTempView("recommendations")


def run_sql(spark: SparkSession, t: Tables, text: str, **params) -> DataFrame:
    """Run `text` over the registered views with named parameters bound at run time."""
    register_views(t)
    return spark.sql(text, args=params)


def register_functions(spark: SparkSession, t: Tables) -> None:
    """Register charge_for, recommendation_for and consumption as temporary SQL functions."""
    register_views(t)
    register_recommendations(t)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION charge_for(uid BIGINT) RETURNS DECIMAL(10,0) "
        "RETURN SELECT max(amount) FROM next_charges WHERE user_id = uid"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION recommendation_for(pid BIGINT) RETURNS STRING "
        "RETURN SELECT max(title) FROM recommendations WHERE profile_id = pid"
    )
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY FUNCTION consumption(start_day DATE, end_day DATE)
        RETURNS TABLE (user_id BIGINT, profile_name STRING, profile_type STRING, category_name STRING,
                       plays BIGINT, minutes BIGINT, avg_progress DECIMAL(4,1))
        RETURN
          SELECT pr.user_id, pr.profile_name, pr.profile_type, ca.category_name, count(*) AS plays,
                 CAST(round(sum(c.duration_min * p.progress_pct / 100), 0) AS BIGINT) AS minutes,
                 CAST(round(try_divide(sum(p.progress_pct), CAST(count(p.progress_pct) AS DECIMAL(20,0))), 1)
                      AS DECIMAL(4,1)) AS avg_progress
          FROM (SELECT DISTINCT * FROM plays) p
          JOIN profiles pr ON pr.profile_id = p.profile_id
          JOIN users u ON u.user_id = pr.user_id
          JOIN plans pl ON pl.plan_id = u.plan_id
          JOIN content c ON c.content_id = p.content_id
          JOIN categories ca ON ca.category_id = c.category_id
          WHERE p.started_at >= CAST(start_day AS TIMESTAMP_NTZ)
            AND p.started_at < CAST(date_add(end_day, 1) AS TIMESTAMP_NTZ)
          GROUP BY pr.user_id, pr.profile_name, pr.profile_type, ca.category_name
        """
    )


# City activity for one year: plays by the city's accounts and their successful revenue.
CITY_YEAR_SQL = """
WITH p AS (SELECT city, count(*) AS plays FROM play_facts WHERE play_year = :year GROUP BY city),
r AS (SELECT u.city, sum(pa.amount) AS revenue
      FROM (SELECT DISTINCT * FROM payments) pa JOIN users u ON u.user_id = pa.user_id
      WHERE pa.status = 'SUCCESS' AND pa.period_year = :year GROUP BY u.city)
SELECT coalesce(p.city, r.city) AS city, coalesce(p.plays, 0) AS plays, coalesce(r.revenue, 0) AS revenue
FROM p FULL OUTER JOIN r ON p.city <=> r.city
WHERE coalesce(p.plays, 0) >= :min_plays
"""


def parameterized_sql(spark: SparkSession, root: str) -> DataFrame:
    """City plays and revenue for 2025, for cities with at least 100 plays, as a parameterized query."""
    return run_sql(spark, Tables.load(spark, root), CITY_YEAR_SQL, year=2025, min_plays=100)


# Per account: next charge, minutes watched in the first quarter of 2026, and one recommendation.
ACCOUNT_SUMMARY_SQL = """
SELECT u.user_id, charge_for(u.user_id) AS next_charge,
       coalesce(q.minutes, 0) AS q1_minutes,
       recommendation_for(fp.profile_id) AS first_profile_pick
FROM users u
LEFT JOIN (SELECT user_id, sum(minutes) AS minutes
           FROM consumption(DATE '2026-01-01', DATE '2026-03-31') GROUP BY user_id) q ON q.user_id = u.user_id
LEFT JOIN (SELECT user_id, min(profile_id) AS profile_id FROM profiles GROUP BY user_id) fp ON fp.user_id = u.user_id
"""


def sql_functions(spark: SparkSession, root: str) -> DataFrame:
    """Account summary computed through the registered SQL functions."""
    register_functions(spark, Tables.load(spark, root))
    return spark.sql(ACCOUNT_SUMMARY_SQL)
