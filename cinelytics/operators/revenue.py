"""Revenue reports over payments.

Payments store no plan or city, so each payment takes its account's current ones. The
billing period is the stored period, never derived from the payment time. Revenue is the
sum of successful amounts and lost revenue that of failed ones; refunded and pending
payments count in neither. Money stays in decimal throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.exprs import as_ts, exact_mean, exact_ratio
from cinelytics.functions.sqltext import PAYMENTS_ONCE, round_ratio

# English month names, January first, for the billing-period label.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def _success() -> F.Column:
    return F.col("status") == "SUCCESS"


def _failed() -> F.Column:
    return F.col("status") == "FAILED"


def _money_sum(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)).cast("decimal(18,2)")


def paid_by_plan(t, where: Column | None = None) -> DataFrame:
    """Payments that meet `where`, once each, with the account's current city and plan (inner joins)."""
    pays = t.once("payments", "user_id", "amount", "status", "period_month", "period_year", where=where)
    users = t.users.select("user_id", "city", "plan_id")
    plans = t.plans.select("plan_id", "plan_name", "monthly_price")
    return pays.join(users, "user_id").join(plans, "plan_id")


def _outcome_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("payments"),
        F.count_if(_success()).alias("successful"),
        F.count_if(_failed()).alias("failed"),
        F.count_if(F.col("status") == "REFUNDED").alias("refunded"),
        _money_sum(_success()).alias("revenue"),
    ]


def _success_mean() -> F.Column:
    return exact_mean(F.sum(F.when(_success(), F.col("amount"))), F.count_if(_success()), 2, 10)


def revenue_by_plan(t, period_month: int = 6, period_year: int = 2026) -> DataFrame:
    """For one billing period, per plan and price: outcome counts, revenue, mean successful amount."""
    df = paid_by_plan(t, (F.col("period_month") == period_month) & (F.col("period_year") == period_year))
    return df.groupBy("plan_name", "monthly_price").agg(
        *_outcome_aggs(), _success_mean().alias("avg_success_amount")
    ).orderBy(F.col("revenue").desc())


_PAID_SQL = f"""
(SELECT p.*, u.city, pl.plan_name, pl.monthly_price FROM {PAYMENTS_ONCE} p
 JOIN users u ON u.user_id = p.user_id JOIN plans pl ON pl.plan_id = u.plan_id)
"""

_OUTCOMES_SQL = """count(*) AS payments, count(*) FILTER (WHERE status = 'SUCCESS') AS successful,
       count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status = 'REFUNDED') AS refunded,
       coalesce(sum(amount) FILTER (WHERE status = 'SUCCESS'), 0) AS revenue"""

_SUCCESS_MEAN_SQL = round_ratio(
    "sum(CAST(round(amount * 100) AS HUGEINT)) FILTER (WHERE status = 'SUCCESS')",
    "count(*) FILTER (WHERE status = 'SUCCESS')", 2, 2,
)

REVENUE_BY_PLAN_SQL = f"""
SELECT plan_name, monthly_price, {_OUTCOMES_SQL}, {_SUCCESS_MEAN_SQL} AS avg_success_amount
FROM {_PAID_SQL} WHERE period_month = 6 AND period_year = 2026 GROUP BY plan_name, monthly_price
"""


def financial_report(t, year: int | None = None) -> DataFrame:
    """Per city, plan and billing period: outcome counts, revenue, lost revenue and success %."""
    df = paid_by_plan(t, None if year is None else F.col("period_year") == year)
    out = df.groupBy("city", "plan_name", "period_year", "period_month").agg(
        *_outcome_aggs(), _money_sum(_failed()).alias("lost_revenue")
    )
    return out.withColumn("success_pct", exact_ratio(F.col("successful"), F.col("payments"), 1, 4))


FINANCIAL_REPORT_SQL = f"""
SELECT city, plan_name, period_year, period_month, {_OUTCOMES_SQL},
       coalesce(sum(amount) FILTER (WHERE status = 'FAILED'), 0) AS lost_revenue,
       {round_ratio("100 * count(*) FILTER (WHERE status = 'SUCCESS')", 'count(*)', 1)} AS success_pct
FROM {_PAID_SQL} GROUP BY city, plan_name, period_year, period_month
"""


def plan_revenue_totals(t) -> DataFrame:
    """Per plan over all periods and cities: revenue, successful and failed payments."""
    return paid_by_plan(t).groupBy("plan_name").agg(
        _money_sum(_success()).alias("revenue"),
        F.count_if(_success()).alias("successful"),
        F.count_if(_failed()).alias("failed"),
    ).orderBy(F.col("revenue").desc())


PLAN_REVENUE_TOTALS_SQL = f"""
SELECT plan_name, coalesce(sum(amount) FILTER (WHERE status = 'SUCCESS'), 0) AS revenue,
       count(*) FILTER (WHERE status = 'SUCCESS') AS successful, count(*) FILTER (WHERE status = 'FAILED') AS failed
FROM {_PAID_SQL} GROUP BY plan_name
"""


def city_collection_efficiency(t) -> DataFrame:
    """Per city: revenue and the unweighted mean of its rows' already-rounded success percentages."""
    rows = financial_report(t)
    return rows.groupBy("city").agg(
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        exact_mean(F.sum("success_pct"), F.count("success_pct"), 1, 4).alias("efficiency_pct"),
    )


CITY_COLLECTION_EFFICIENCY_SQL = f"""
SELECT city, sum(revenue) AS revenue,
       {round_ratio('sum(CAST(round(success_pct * 10) AS HUGEINT))', 'count(success_pct)', 1, 1)} AS efficiency_pct
FROM (SELECT city, revenue, CAST({round_ratio("1000 * successful", 'payments', 0)} AS HUGEINT) / 10.0 AS success_pct
      FROM ({FINANCIAL_REPORT_SQL}))
GROUP BY city
"""


def daily_revenue_by_plan(t, day: str = "2026-06-15") -> DataFrame:
    """Count and sum of successful payments dated one calendar day, per plan."""
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    that_day = _success() & (F.col("paid_at") >= start) & (F.col("paid_at") < start + F.expr("INTERVAL 1 DAY"))
    return paid_by_plan(t, that_day).groupBy("plan_name").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("revenue")
    ).orderBy(F.col("revenue").desc())


DAILY_REVENUE_BY_PLAN_SQL = f"""
SELECT plan_name, count(*) AS payments, sum(amount) AS revenue FROM {_PAID_SQL}
WHERE status = 'SUCCESS' AND paid_at >= TIMESTAMP '2026-06-15 00:00:00' AND paid_at < TIMESTAMP '2026-06-16 00:00:00'
GROUP BY plan_name
"""


def revenue_rollup(t) -> DataFrame:
    """ROLLUP(city, plan): payments, successes and revenue with grouping flags."""
    return paid_by_plan(t).rollup("city", "plan_name").agg(
        F.grouping("city").cast("int").alias("g_city"),
        F.grouping("plan_name").cast("int").alias("g_plan"),
        F.count(F.lit(1)).alias("payments"),
        F.count_if(_success()).alias("successful"),
        _money_sum(_success()).alias("revenue"),
    ).select("city", "plan_name", "g_city", "g_plan", "payments", "successful", "revenue")


REVENUE_ROLLUP_SQL = f"""
SELECT city, plan_name, CAST(grouping(city) AS INT) AS g_city, CAST(grouping(plan_name) AS INT) AS g_plan,
       count(*) AS payments, count(*) FILTER (WHERE status = 'SUCCESS') AS successful,
       coalesce(sum(amount) FILTER (WHERE status = 'SUCCESS'), 0) AS revenue
FROM {_PAID_SQL} GROUP BY ROLLUP (city, plan_name) HAVING count(*) > 0
"""


def month_name(month: F.Column) -> F.Column:
    """English month name; NULL outside 1-12."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when((month >= 1) & (month <= 12), F.try_element_at(names, month.cast("int")))


def monthly_revenue(t, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Per city, plan and billing period: outcome counts, revenue, lost revenue, mean successful amount."""
    out = paid_by_plan(t).groupBy("city", "plan_name", "period_year", "period_month").agg(
        *_outcome_aggs(), _money_sum(_failed()).alias("lost_revenue"), _success_mean().alias("avg_success_amount")
    )
    return out.select(
        "city", "plan_name", "period_year", "period_month", month_name(F.col("period_month")).alias("month_name"),
        "payments", "successful", "failed", "refunded", "revenue", "lost_revenue", "avg_success_amount",
        as_ts(as_of).alias("computed_at"),
    )


_MONTH_CASE = "CASE period_month " + " ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(MONTH_NAMES, 1)) + " END"

MONTHLY_REVENUE_SQL = f"""
SELECT city, plan_name, period_year, period_month, {_MONTH_CASE} AS month_name, {_OUTCOMES_SQL},
       coalesce(sum(amount) FILTER (WHERE status = 'FAILED'), 0) AS lost_revenue,
       {_SUCCESS_MEAN_SQL} AS avg_success_amount, TIMESTAMP '2026-07-01 00:00:00' AS computed_at
FROM {_PAID_SQL} GROUP BY city, plan_name, period_year, period_month
"""


def summary_revenue_rollup(summary: DataFrame) -> DataFrame:
    """ROLLUP(city, plan) of a stored monthly revenue summary: revenue, successes, failures."""
    return summary.rollup("city", "plan_name").agg(
        F.grouping("city").cast("int").alias("g_city"),
        F.grouping("plan_name").cast("int").alias("g_plan"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.sum("successful").cast("bigint").alias("successful"),
        F.sum("failed").cast("bigint").alias("failed"),
    ).select("city", "plan_name", "g_city", "g_plan", "revenue", "successful", "failed")


SUMMARY_REVENUE_ROLLUP_SQL = f"""
SELECT city, plan_name, CAST(grouping(city) AS INT) AS g_city, CAST(grouping(plan_name) AS INT) AS g_plan,
       coalesce(sum(amount) FILTER (WHERE status = 'SUCCESS'), 0) AS revenue,
       count(*) FILTER (WHERE status = 'SUCCESS') AS successful, count(*) FILTER (WHERE status = 'FAILED') AS failed
FROM {_PAID_SQL} GROUP BY ROLLUP (city, plan_name) HAVING count(*) > 0
"""


def unpivot_monthly_revenue(t, year: int = 2026, months: tuple[int, ...] = (1, 2, 3, 4, 5, 6)) -> DataFrame:
    """Successful revenue per plan pivoted by month, then unpivoted keeping empty months as 0.

    A plan appears when it has a successful payment for that year in any month.
    """
    success = paid_by_plan(t, _success() & (F.col("period_year") == year))
    wide = success.groupBy("plan_name").pivot("period_month", list(months)).agg(F.sum("amount"))
    names = [str(m) for m in months]
    long = wide.unpivot("plan_name", names, "period_month", "revenue")
    return long.select(
        "plan_name",
        F.col("period_month").cast("int").alias("period_month"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


UNPIVOT_MONTHLY_REVENUE_SQL = f"""
WITH s AS (SELECT * FROM {_PAID_SQL} WHERE status = 'SUCCESS' AND period_year = 2026),
plans_with AS (SELECT DISTINCT plan_name FROM s),
m AS (SELECT unnest(range(1, 7)) AS period_month)
SELECT pw.plan_name, CAST(m.period_month AS INT) AS period_month,
       coalesce((SELECT sum(amount) FROM s WHERE s.plan_name = pw.plan_name AND s.period_month = m.period_month), 0)
       AS revenue
FROM plans_with pw, m
"""
