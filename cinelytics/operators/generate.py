"""Deterministic row generators for back-fills and load tests, driven by modular rules.

Every generator derives its rows from the given tables with Spark: counts come from
`explode(sequence(...))` or `spark.range`, and rows meet their parents through equi-joins on
1-based positions, never through a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.exprs import as_ts
from cinelytics.operators.catalog import rating_eligible_pairs
from cinelytics.operators.numbering import positions
from cinelytics.schema import PAYMENT_METHODS
from cinelytics.sources.tables import Tables

# Devices in the order the play generator cycles through them.
GENERATED_DEVICES = ("phone", "tablet", "tv", "computer")
SERIAL_CATEGORIES = ("Series", "Podcast")


def generate_payments(t: Tables, anchor: str = "2026-07-10 00:00:00") -> DataFrame:
    """Two or three monthly payments per account before `anchor`, status and method by modular rules."""
    base = t.users.select("user_id", "status", "plan_id").join(t.plans.select("plan_id", "monthly_price"), "plan_id")
    months = F.sequence(F.lit(1), F.when(F.col("user_id") % 3 == 0, 2).otherwise(3))
    rows = base.select("user_id", "status", "monthly_price", F.explode(months).alias("m"))
    k = F.col("user_id") + F.col("m")
    status = (
        F.when((F.col("status") == "INACTIVE") & (F.col("m") == 1), "FAILED")
        .when(k % 10 == 0, "REFUNDED")
        .when(k % 7 == 0, "FAILED")
        .when(k % 15 == 0, "PENDING")
        .otherwise("SUCCESS")
    )
    methods = F.array(*[F.lit(m) for m in PAYMENT_METHODS])
    paid_at = F.add_months(F.to_date(as_ts(anchor)), -F.col("m")).cast("timestamp_ntz")
    out = rows.select(
        "user_id", "m",
        paid_at.alias("paid_at"),
        F.col("monthly_price").alias("amount"),
        F.element_at(methods, (k % len(PAYMENT_METHODS) + 1).cast("int")).alias("method"),
        status.alias("status"),
    ).withColumn("period_month", F.month("paid_at")).withColumn("period_year", F.year("paid_at"))
    numbered = positions(out, [F.col("user_id").asc(), F.col("m").asc()], name="payment_id")
    return numbered.select("payment_id", "user_id", "paid_at", "amount", "method", "status", "period_month", "period_year")


GENERATE_PAYMENTS_SQL = """
WITH b AS (SELECT u.user_id, u.status, p.monthly_price, m.m
           FROM users u JOIN plans p ON p.plan_id = u.plan_id,
           LATERAL (SELECT unnest(range(1, CASE WHEN u.user_id % 3 = 0 THEN 3 ELSE 4 END)) AS m) m)
SELECT CAST(row_number() OVER (ORDER BY user_id, m) AS BIGINT) AS payment_id, user_id,
       CAST(TIMESTAMP '2026-07-10 00:00:00' - to_months(m) AS TIMESTAMP) AS paid_at, monthly_price AS amount,
       ['credit_card', 'debit_card', 'PSE', 'Nequi', 'Daviplata'][(user_id + m) % 5 + 1] AS method,
       CASE WHEN status = 'INACTIVE' AND m = 1 THEN 'FAILED' WHEN (user_id + m) % 10 = 0 THEN 'REFUNDED'
            WHEN (user_id + m) % 7 = 0 THEN 'FAILED' WHEN (user_id + m) % 15 = 0 THEN 'PENDING' ELSE 'SUCCESS' END
         AS status,
       CAST(month(TIMESTAMP '2026-07-10 00:00:00' - to_months(m)) AS INT) AS period_month,
       CAST(year(TIMESTAMP '2026-07-10 00:00:00' - to_months(m)) AS INT) AS period_year
FROM b
"""


def generate_ratings(t: Tables, n: int = 1000, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """One rating for each of the first `n` eligible (profile, title) pairs; stars = position mod 5 + 1.

    The rating time is `position` minutes before as_of.
    """
    pairs = rating_eligible_pairs(t, limit=n)
    return pairs.select(
        F.col("position").alias("rating_id"), "profile_id", "content_id",
        (F.col("position") % 5 + 1).cast("int").alias("stars"),
        (as_ts(as_of) - F.make_dt_interval(mins=F.col("position").cast("int"))).alias("rated_at"),
    )


GENERATE_RATINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY profile_id, content_id) AS BIGINT) AS rating_id, profile_id, content_id,
       CAST(row_number() OVER (ORDER BY profile_id, content_id) % 5 + 1 AS INT) AS stars,
       TIMESTAMP '2026-07-01 00:00:00' - to_minutes(row_number() OVER (ORDER BY profile_id, content_id)) AS rated_at
FROM (SELECT DISTINCT profile_id, content_id FROM plays WHERE progress_pct >= 50)
ORDER BY rating_id LIMIT 1000
"""


def generate_plays(t: Tables, per_profile: int = 5, start: str = "2024-01-01 00:00:00", days: int = 1096) -> DataFrame:
    """`per_profile` plays for every profile, spread over `days` days from `start`, the same in every run.

    A profile's plays are equally far apart, in the evening, and begin on a day of its own. It
    has a usual device and takes the next one for every third play. Each play continues through
    the catalog from a title of its own; two of three are watched to the end, the others to
    anywhere below it. Serial titles (series, podcasts) get an episode id.
    """
    spark = t.spark
    profiles = positions(t.profiles.select("profile_id"), [F.col("profile_id").asc()], name="viewer", start=0)
    content = t.content.select("content_id", "duration_min", "category_id").join(
        t.categories.select("category_id", "category_name"), "category_id", "left"
    )
    content = positions(content, [F.col("content_id").asc()], name="title", start=0)
    titles = max(content.count(), 1)
    gap = max(days // per_profile, 1)
    viewer, turn = F.col("viewer"), F.col("turn")
    day = (viewer % gap + turn * gap) % days
    evening = 18 * 60 + (viewer + turn * 50) % 300
    plays = profiles.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(per_profile - 1)))).select(
        (viewer * per_profile + turn + 1).alias("play_id"),
        "profile_id",
        ((viewer + turn * (titles // per_profile + 1)) % titles).alias("title"),
        F.get(F.array(*[F.lit(d) for d in GENERATED_DEVICES]), ((viewer + F.floor(turn / 3)) % len(GENERATED_DEVICES)).cast("int")).alias("device"),
        F.when((viewer + turn) % 3 < 2, 100).otherwise((viewer + turn * 20) % 100).cast("decimal(5,2)").alias("progress_pct"),
        (as_ts(start) + F.make_dt_interval(days=day.cast("int"), mins=evening.cast("int"))).alias("started_at"),
    )
    df = plays.join(content, "title")
    watched = F.round(F.col("duration_min") * F.col("progress_pct") / 100, 0).cast("int")
    serial = F.col("category_name").isin(list(SERIAL_CATEGORIES))
    return df.select(
        "play_id", "profile_id", "content_id",
        F.when(serial, F.col("content_id") * 1000 + F.col("play_id") % 8).cast("bigint").alias("episode_id"),
        "started_at",
        (F.col("started_at") + F.make_dt_interval(mins=watched)).alias("ended_at"),
        "device", "progress_pct",
        F.col("started_at").alias("ingested_at"),
    )
