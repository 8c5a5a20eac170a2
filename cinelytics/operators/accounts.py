"""Account reports: payment standing, arrears, tenure, referrals, prices and plan mixes.

`as_of` stands in for the current time, so every report is repeatable. Statuses and
cities are compared exactly as stored: spelling variants form their own groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.exprs import as_ts, months_since, whole_days
from cinelytics.functions.sqltext import AS_OF, months_between
from cinelytics.functions.sqltext import whole_days as sql_whole_days
from cinelytics.schema import OVERDUE_DAYS, PLAN_NAMES, TABLE_NAMES
from cinelytics.sources.tables import Tables, only_ids

AS_OF_DEFAULT = "2026-07-01 00:00:00"


def public_users(t: Tables, as_of: str = AS_OF_DEFAULT, overdue_days: int = OVERDUE_DAYS) -> DataFrame:
    """Accounts with plan details, without personal fields, with days unpaid and an overdue label."""
    plans = t.plans.select("plan_id", "plan_name", "monthly_price", "video_quality")
    df = t.users.join(plans, "plan_id").withColumn("days_unpaid", whole_days(F.col("last_paid_at"), as_ts(as_of)))
    return df.select(
        "user_id", "user_name", "email", "city", "registered_at", "status", "last_paid_at",
        "plan_name", "monthly_price", "video_quality", "days_unpaid",
        F.when(F.col("days_unpaid") > overdue_days, "OVERDUE").otherwise("UP_TO_DATE").alias("payment_state"),
    )


PUBLIC_USERS_SQL = f"""
SELECT u.user_id, u.user_name, u.email, u.city, u.registered_at, u.status, u.last_paid_at, p.plan_name,
       p.monthly_price, p.video_quality, {sql_whole_days('u.last_paid_at', AS_OF)} AS days_unpaid,
       CASE WHEN {sql_whole_days('u.last_paid_at', AS_OF)} > 30 THEN 'OVERDUE' ELSE 'UP_TO_DATE' END AS payment_state
FROM users u JOIN plans p ON p.plan_id = u.plan_id
"""


def overdue_users(t: Tables, as_of: str = AS_OF_DEFAULT, overdue_days: int = OVERDUE_DAYS) -> DataFrame:
    """Accounts of any status more than `overdue_days` whole days past their last payment."""
    return (
        public_users(t, as_of, overdue_days)
        .where(F.col("days_unpaid") > overdue_days)
        .select("user_id", "user_name", "city", "plan_name", "days_unpaid")
    )


OVERDUE_USERS_SQL = f"""
SELECT user_id, user_name, city, plan_name, days_unpaid FROM ({PUBLIC_USERS_SQL}) WHERE days_unpaid > 30
"""


def inactive_users(t: Tables, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Inactive accounts with whole days since their last payment (NULL if never paid)."""
    return t.users.where(F.col("status") == "INACTIVE").select(
        "user_id", "user_name", "city", "last_paid_at",
        whole_days(F.col("last_paid_at"), as_ts(as_of)).alias("days_unpaid"),
    )


INACTIVE_USERS_SQL = f"""
SELECT user_id, user_name, city, last_paid_at, {sql_whole_days('last_paid_at', AS_OF)} AS days_unpaid
FROM users WHERE status = 'INACTIVE'
"""


def arrears_report(t: Tables, as_of: str = AS_OF_DEFAULT, overdue_days: int = OVERDUE_DAYS) -> DataFrame:
    """Inactive accounts more than `overdue_days` unpaid, debt one month at list price, longest first."""
    plans = t.plans.select("plan_id", "plan_name", "monthly_price")
    df = (
        t.users.where(F.col("status") == "INACTIVE")
        .join(plans, "plan_id")
        .withColumn("days_overdue", whole_days(F.col("last_paid_at"), as_ts(as_of)))
        .where(F.col("days_overdue") > overdue_days)
    )
    return df.select(
        "user_id", "user_name", "email", "plan_name", "last_paid_at", "days_overdue",
        F.col("monthly_price").alias("debt"),
    ).orderBy(F.col("days_overdue").desc(), "user_id")


ARREARS_REPORT_SQL = f"""
SELECT u.user_id, u.user_name, u.email, p.plan_name, u.last_paid_at,
       {sql_whole_days('u.last_paid_at', AS_OF)} AS days_overdue, p.monthly_price AS debt
FROM users u JOIN plans p ON p.plan_id = u.plan_id
WHERE u.status = 'INACTIVE' AND {sql_whole_days('u.last_paid_at', AS_OF)} > 30
"""


def arrears_totals(t: Tables, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Number of accounts in arrears and their total debt; zeros when there are none."""
    return arrears_report(t, as_of).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("debt"), F.lit(0)).cast("decimal(18,2)").alias("total_debt"),
    )


ARREARS_TOTALS_SQL = f"""
SELECT count(*) AS accounts, CAST(coalesce(sum(debt), 0) AS DECIMAL(18,2)) AS total_debt FROM ({ARREARS_REPORT_SQL})
"""


def lookup_users(t: Tables, emails: DataFrame | None = None, user_ids: list[int] | None = None) -> DataFrame:
    """Current state of the accounts with these ids, or else of those holding each looked-up email, matched exactly."""
    if user_ids is not None:
        found = t.users.where(F.col("user_id").isin(user_ids))
    else:
        keys = emails if emails is not None else t.account_requests.select("email")
        found = t.users.join(keys.where(F.col("email").isNotNull()).distinct(), "email", "left_semi")
    return found.select(
        "email", "user_id", "user_name", "status", "plan_id", "last_paid_at"
    )


LOOKUP_USERS_SQL = """
SELECT email, user_id, user_name, status, plan_id, last_paid_at FROM users
WHERE email IN (SELECT email FROM account_requests WHERE email IS NOT NULL)
"""


def profile_counts(t: Tables) -> DataFrame:
    return t.profiles.groupBy("user_id").agg(F.count(F.lit(1)).alias("profiles"))


def active_accounts(t: Tables, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Active accounts with profile count, plan limit, rounded tenure and loyalty tier."""
    plans = t.plans.select("plan_id", "plan_name", "max_profiles")
    df = (
        t.users.where(F.col("status") == "ACTIVE")
        .join(plans, "plan_id")
        .join(profile_counts(t), "user_id", "left")
        .withColumn("_m", months_since(F.col("registered_at"), as_ts(as_of)))
    )
    return df.select(
        "user_id", "user_name", "email", "city", "registered_at", "last_paid_at", "plan_name", "max_profiles",
        F.coalesce("profiles", F.lit(0)).cast("bigint").alias("profiles"),
        F.round("_m", 0).cast("int").alias("tenure_months"),
        F.when(F.col("_m") > 24, "15%").when(F.col("_m") > 12, "10%").otherwise("none").alias("loyalty_tier"),
    )


_M_SQL = months_between(AS_OF, "u.registered_at")

ACTIVE_ACCOUNTS_SQL = f"""
SELECT u.user_id, u.user_name, u.email, u.city, u.registered_at, u.last_paid_at, p.plan_name, p.max_profiles,
       coalesce(pc.n, 0) AS profiles, CAST(round({_M_SQL}) AS INT) AS tenure_months,
       CASE WHEN {_M_SQL} > 24 THEN '15%' WHEN {_M_SQL} > 12 THEN '10%' ELSE 'none' END AS loyalty_tier
FROM users u JOIN plans p ON p.plan_id = u.plan_id
LEFT JOIN (SELECT user_id, count(*) AS n FROM profiles GROUP BY user_id) pc ON pc.user_id = u.user_id
WHERE u.status = 'ACTIVE'
"""


def loyal_accounts(t: Tables, plan_name: str = "Premium", min_months: int = 12, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Active accounts on one plan whose rounded tenure exceeds `min_months`, longest first."""
    return (
        active_accounts(t, as_of)
        .where((F.col("plan_name") == plan_name) & (F.col("tenure_months") > min_months))
        .select("user_id", "user_name", "email", "city", "tenure_months")
        .orderBy(F.col("tenure_months").desc())
    )


LOYAL_ACCOUNTS_SQL = f"""
SELECT user_id, user_name, email, city, tenure_months FROM ({ACTIVE_ACCOUNTS_SQL})
WHERE plan_name = 'Premium' AND tenure_months > 12
"""


def active_referral_counts(t: Tables) -> DataFrame:
    """Per referrer id, the number of active accounts naming it (only ids that refer someone active)."""
    return (
        t.users.where((F.col("status") == "ACTIVE") & F.col("referrer_id").isNotNull())
        .groupBy(F.col("referrer_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("active_referrals"))
    )


def active_referrals(t: Tables) -> DataFrame:
    """For each account, the number of active accounts it referred (0 if none)."""
    return t.users.select("user_id").join(active_referral_counts(t), "user_id", "left").select(
        "user_id", F.coalesce("active_referrals", F.lit(0)).alias("active_referrals")
    )


ACTIVE_REFERRALS_SQL = """
SELECT u.user_id, (SELECT count(*) FROM users r WHERE r.referrer_id = u.user_id AND r.status = 'ACTIVE')
       AS active_referrals
FROM users u
"""


def users_paid_on(t: Tables, day: str = "2026-06-15") -> DataFrame:
    """Accounts with at least one successful payment on a calendar day."""
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    paid = t.payments.where(
        (F.col("status") == "SUCCESS") & (F.col("paid_at") >= start) & (F.col("paid_at") < start + F.expr("INTERVAL 1 DAY"))
    ).select("user_id")
    return t.users.join(paid, "user_id", "left_semi").select("user_id", "status")


USERS_PAID_ON_SQL = """
SELECT user_id, status FROM users u WHERE EXISTS (
  SELECT 1 FROM payments p WHERE p.user_id = u.user_id AND p.status = 'SUCCESS'
  AND p.paid_at >= TIMESTAMP '2026-06-15 00:00:00' AND p.paid_at < TIMESTAMP '2026-06-16 00:00:00')
"""


def next_charge(t: Tables, as_of: str = AS_OF_DEFAULT, user_ids: list[int] | DataFrame | None = None) -> DataFrame:
    """Each account's next monthly charge: price less 15% (> 24 months), 10% (> 12), else 5% for a referrer
    of an active account; discounts never stack. Unknown plan: amount -1 and no discount.
    `user_ids`, a list or a frame with that column, limits the report to some accounts."""
    plans = t.plans.select("plan_id", "monthly_price")
    referrers = active_referral_counts(t).select("user_id", F.lit(True).alias("_refers"))
    users = only_ids(t.users, "user_id", user_ids)
    df = (
        users.select("user_id", "registered_at", "plan_id")
        .join(plans, "plan_id", "left")
        .join(referrers, "user_id", "left")
        .withColumn("_m", months_since(F.col("registered_at"), as_ts(as_of)))
    )
    discount = (
        F.when(F.col("_m") > 24, 15).when(F.col("_m") > 12, 10).when(F.col("_refers"), 5).otherwise(0)
    )
    known = F.col("monthly_price").isNotNull()
    df = df.withColumn("discount_pct", F.when(known, discount).cast("int"))
    amount = F.round(F.col("monthly_price") * (F.lit(100) - F.col("discount_pct")) / F.lit(100), 0)
    return df.select(
        "user_id",
        "discount_pct",
        F.when(known, amount).otherwise(F.lit(-1)).cast("decimal(10,0)").alias("amount"),
    )


_NC_M = months_between(AS_OF, "u.registered_at")

NEXT_CHARGE_SQL = f"""
WITH d AS (
  SELECT u.user_id, p.monthly_price,
         CASE WHEN p.plan_id IS NULL THEN NULL
              WHEN {_NC_M} > 24 THEN 15 WHEN {_NC_M} > 12 THEN 10
              WHEN EXISTS (SELECT 1 FROM users r WHERE r.referrer_id = u.user_id AND r.status = 'ACTIVE') THEN 5
              ELSE 0 END AS discount_pct
  FROM users u LEFT JOIN plans p ON p.plan_id = u.plan_id)
SELECT user_id, CAST(discount_pct AS INT) AS discount_pct,
       CASE WHEN monthly_price IS NULL THEN CAST(-1 AS DECIMAL(10,0))
            ELSE CAST(round(monthly_price * (100 - discount_pct) / 100) AS DECIMAL(10,0)) END AS amount
FROM d
"""


def users_by_city_plan(t: Tables) -> DataFrame:
    """Accounts of any status per city and plan."""
    return (
        t.users.join(t.plans.select("plan_id", "plan_name"), "plan_id")
        .groupBy("city", "plan_name")
        .agg(F.count(F.lit(1)).alias("users"))
    )


USERS_BY_CITY_PLAN_SQL = """
SELECT u.city, p.plan_name, count(*) AS users FROM users u JOIN plans p ON p.plan_id = u.plan_id GROUP BY 1, 2
"""


def pivot_users_by_plan(t: Tables, plan_names: tuple[str, ...] = PLAN_NAMES) -> DataFrame:
    """Active accounts: a row per city, a column per plan (lower-case name), and a row total."""
    active = t.users.where(F.col("status") == "ACTIVE").join(t.plans.select("plan_id", "plan_name"), "plan_id")
    wide = active.groupBy("city").pivot("plan_name", list(plan_names)).count().fillna(0, list(plan_names))
    cols = [F.col(p).cast("bigint").alias(p.lower()) for p in plan_names]
    total = sum((F.col(p) for p in plan_names[1:]), F.col(plan_names[0]))
    return wide.select("city", *cols, total.cast("bigint").alias("total"))


PIVOT_USERS_BY_PLAN_SQL = """
SELECT u.city, count(*) FILTER (WHERE p.plan_name = 'Basic') AS basic,
       count(*) FILTER (WHERE p.plan_name = 'Standard') AS standard,
       count(*) FILTER (WHERE p.plan_name = 'Premium') AS premium,
       count(*) FILTER (WHERE p.plan_name IN ('Basic', 'Standard', 'Premium')) AS total
FROM users u JOIN plans p ON p.plan_id = u.plan_id WHERE u.status = 'ACTIVE' GROUP BY u.city
"""


def unpivot_users_by_plan(t: Tables, plan_names: tuple[str, ...] = PLAN_NAMES) -> DataFrame:
    """The city-by-plan table back to (city, plan, users) rows with counts above zero."""
    wide = pivot_users_by_plan(t, plan_names)
    long = wide.unpivot("city", [p.lower() for p in plan_names], "plan", "users")
    return long.where(F.col("users") > 0)


UNPIVOT_USERS_BY_PLAN_SQL = f"""
SELECT city, plan, users FROM (UNPIVOT ({PIVOT_USERS_BY_PLAN_SQL}) ON basic, standard, premium
                               INTO NAME plan VALUE users) WHERE users > 0
"""


def account_activity(t: Tables, user_ids: DataFrame | None = None) -> DataFrame:
    """Rows of plays, ratings and favorites that belong to the profiles of the given accounts.

    Without `user_ids`, the accounts are the suspended ones. Every account gets all three rows.
    """
    accounts = user_ids if user_ids is not None else t.users.where(F.col("status") == "SUSPENDED").select("user_id")
    owners = t.profiles.select("profile_id", "user_id").join(accounts, "user_id", "left_semi")
    counts = None
    for name in ("plays", "ratings", "favorites"):
        c = (
            t.table(name).select("profile_id").join(owners, "profile_id")
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("table_name", F.lit(name))
        )
        counts = c if counts is None else counts.unionByName(c)
    grid = accounts.select("user_id", F.explode(F.array(*[F.lit(n) for n in ("plays", "ratings", "favorites")])).alias("table_name"))
    return grid.join(counts, ["user_id", "table_name"], "left").select(
        "user_id", "table_name", F.coalesce("rows", F.lit(0)).alias("rows")
    )


ACCOUNT_ACTIVITY_SQL = """
WITH a AS (SELECT user_id FROM users WHERE status = 'SUSPENDED'),
o AS (SELECT pr.profile_id, pr.user_id FROM profiles pr JOIN a USING (user_id))
SELECT a.user_id, 'plays' AS table_name, (SELECT count(*) FROM plays x JOIN o USING (profile_id) WHERE o.user_id = a.user_id) AS rows FROM a
UNION ALL
SELECT a.user_id, 'ratings', (SELECT count(*) FROM ratings x JOIN o USING (profile_id) WHERE o.user_id = a.user_id) FROM a
UNION ALL
SELECT a.user_id, 'favorites', (SELECT count(*) FROM favorites x JOIN o USING (profile_id) WHERE o.user_id = a.user_id) FROM a
"""


PRIMARY_KEYS = {"users": "user_id", "plays": "play_id", "profiles": "profile_id", "content": "content_id",
                "payments": "payment_id", "ratings": "rating_id", "plans": "plan_id", "categories": "category_id",
                "genres": "genre_id", "account_requests": "seq"}


def preview(t: Tables, table: str = "users", n: int = 5) -> DataFrame:
    """The first n rows of a table in primary key order, numbered from 1."""
    key = PRIMARY_KEYS[table]
    df = t.table(table)
    top = df.orderBy(key).limit(n)
    return top.select(F.row_number().over(Window.orderBy(key)).cast("int").alias("position"), *df.columns)


PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_id) AS INT) AS position, * FROM users ORDER BY user_id LIMIT 5
"""


def table_row_counts(t: Tables, names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """One (table_name, row_count) line per table, repeats included."""
    out = None
    for name in names:
        c = t.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in TABLE_NAMES)


def profile_table(df: DataFrame) -> DataFrame:
    """Rows, and per column nulls, exact distinct values, minimum and maximum shown as text.

    Distinct values are counted in two steps, first per column and value, then per column, so
    copies of a value shrink to one before anything is shuffled.
    """
    def text(c, dtype: str):
        if dtype.startswith("timestamp"):
            return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        return c.cast("string")

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, dtype in df.dtypes:
        aggs += [
            F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"),
            text(F.min(name), dtype).alias(f"{name}__min"),
            text(F.max(name), dtype).alias(f"{name}__max"),
        ]
    rows = [
        F.struct(
            F.lit(name).alias("column_name"), F.col("_rows").alias("row_count"), F.col(f"{name}__nulls").alias("null_count"),
            F.col(f"{name}__min").alias("min_value"), F.col(f"{name}__max").alias("max_value"),
        )
        for name, _ in df.dtypes
    ]
    ranges = df.agg(*aggs).select(F.inline(F.array(*rows)))
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")) for name in df.columns])
    values = df.select(F.inline(cells)).where("value is not null").distinct()
    distinct = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return ranges.join(distinct, "column_name", "left").select(
        "column_name", "row_count", "null_count", F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"), "min_value", "max_value"
    )


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        fmt = (lambda e: f"strftime({e}, '%Y-%m-%d %H:%M:%S')") if kind == "ts" else (lambda e: f"CAST({e} AS VARCHAR)")
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count, "
            f"count(DISTINCT {name}) AS distinct_count, {fmt(f'min({name})')} AS min_value, "
            f"{fmt(f'max({name})')} AS max_value FROM {table}"
        )
    return " UNION ALL ".join(parts)


PROFILE_TABLE_SQL = _profile_sql(
    "plays",
    [("play_id", "n"), ("profile_id", "n"), ("content_id", "n"), ("episode_id", "n"), ("started_at", "ts"),
     ("ended_at", "ts"), ("device", "s"), ("progress_pct", "n"), ("ingested_at", "ts")],
)
