"""Payments set against billing periods: settling failed and double charges, and sharing revenue among titles.

A billing period is an account's `period_year` and `period_month` as stored; it says nothing of
the day on which a payment was made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.exprs import as_ts
from cinelytics.operators.lifecycle import AS_OF, Change, columns_of, next_ids
from cinelytics.operators.numbering import positions
from cinelytics.schema import ERR_BAD_AMOUNT
from cinelytics.session import checkpoint_dir
from cinelytics.sources.tables import Tables, only_ids

PERIOD = ["user_id", "period_year", "period_month"]


def unsettled_periods(t: Tables, user_ids: list[int] | DataFrame | None = None) -> DataFrame:
    """Periods to charge again or to refund: PERIOD, action, amount, refunds, and `kept_id`, the successful payment that stays.

    An active account whose payments for a period all failed owes the last one's amount. Of
    several successful payments all but the first are to be refunded, whatever the account's status.
    """
    paid = only_ids(t.payments, "user_id", user_ids).where("period_month between 1 and 12")
    paid = paid.select("payment_id", *PERIOD, "paid_at", "status", "amount").distinct()
    success, row = F.col("status") == "SUCCESS", F.struct("paid_at", "payment_id", "amount")
    periods = paid.groupBy(*PERIOD).agg(
        F.every(F.col("status") == "FAILED").alias("failed"), F.count_if(success).alias("successes"),
        F.sum(F.when(success, F.col("amount"))).alias("total"), F.min(F.when(success, row)).alias("first"), F.max(row).alias("last"),
    ).where("failed or successes > 1")
    owners = t.users.select("user_id", F.coalesce(F.col("status") == "ACTIVE", F.lit(False)).alias("active"))
    return periods.join(owners, "user_id").where("active or not failed").select(
        *PERIOD, F.when(F.col("failed"), "charge").otherwise("refund").alias("action"),
        F.when(F.col("failed"), F.col("last.amount")).otherwise(F.col("total") - F.col("first.amount")).cast("decimal(18,2)").alias("amount"),
        F.when(~F.col("failed"), F.col("successes") - 1).alias("refunds"), F.col("first.payment_id").alias("kept_id"),
    )


def settle_billing_periods(t: Tables, as_of: str = AS_OF, user_ids: list[int] | DataFrame | None = None) -> Change:
    """Bring accounts, all or those of `user_ids`, to one successful payment per billing period.

    Failed periods get a new successful payment, paid twice ones keep their first. An amount of 0
    or less can't be charged (-20020). One outcome per period; a rerun finds nothing to do.
    """
    checkpoint_dir(t.spark)
    now = as_ts(as_of)
    bad = (F.col("action") == "charge") & (F.col("amount") <= 0)
    decided = unsettled_periods(t, user_ids).withColumn("error_code", F.when(bad, ERR_BAD_AMOUNT).cast("int")).checkpoint()
    charged = decided.where("action = 'charge' and error_code is null")
    numbered = positions(charged, [F.col(c).asc() for c in PERIOD], name="_pos")
    new = numbered.select(
        (next_ids(t.payments, "payment_id") + F.col("_pos")).alias("payment_id"), "user_id", now.alias("paid_at"),
        F.col("amount").cast("decimal(8,2)").alias("amount"), F.lit("credit_card").alias("method"), F.lit("SUCCESS").alias("status"),
        "period_month", "period_year",
    )
    twice = decided.where("action = 'refund'").select(*PERIOD, "kept_id")
    extra = t.payments.where("status = 'SUCCESS'").join(twice, PERIOD).where("payment_id <> kept_id").dropDuplicates(["payment_id"])
    refunded = extra.withColumn("status", F.lit("REFUNDED")).select(*columns_of("payments")).checkpoint()
    gone, added = refunded.select("payment_id"), refunded.unionByName(new)
    payments = t.payments.join(gone, "payment_id", "left_anti").select(*columns_of("payments")).unionByName(added)
    payers = charged.select("user_id", F.lit(True).alias("_paid")).distinct()
    users = t.users.join(payers, "user_id", "left").withColumn("last_paid_at", F.when(F.col("_paid"), now).otherwise(F.col("last_paid_at")))
    outcomes = decided.select(
        *PERIOD, "action", F.when(F.col("error_code").isNotNull(), 0).otherwise(F.coalesce("refunds", F.lit(1))).cast("bigint").alias("payments"),
        "amount", "error_code",
    )
    return Change(
        {"users": users.select(*columns_of("users")), "payments": payments}, outcomes,
        added={"payments": added}, removed={"payments": ("payment_id", gone)},
    )


SETTLE_BILLING_PERIODS_SQL = f"""
WITH p AS (SELECT DISTINCT payment_id, user_id, period_year, period_month, paid_at, status, amount FROM payments
           WHERE period_month BETWEEN 1 AND 12 AND user_id IN (SELECT user_id FROM users)),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id, period_year, period_month, status ORDER BY paid_at, payment_id) AS place,
      row_number() OVER (PARTITION BY user_id, period_year, period_month ORDER BY paid_at DESC, payment_id DESC) AS from_end FROM p)
SELECT user_id, period_year, period_month, 'refund' AS action, count(*) AS payments, sum(amount) AS amount, CAST(NULL AS INT) AS error_code
FROM o WHERE status = 'SUCCESS' AND place > 1 GROUP BY ALL
UNION ALL
SELECT user_id, period_year, period_month, 'charge', CASE WHEN amount > 0 THEN 1 ELSE 0 END, amount,
  CASE WHEN amount <= 0 THEN {ERR_BAD_AMOUNT} END
FROM o WHERE from_end = 1 AND user_id IN (SELECT user_id FROM users WHERE status = 'ACTIVE')
  AND NOT EXISTS (SELECT 1 FROM p WHERE status <> 'FAILED' AND p.user_id = o.user_id AND p.period_year = o.period_year
                  AND p.period_month = o.period_month)
"""


def revenue_by_title(t: Tables) -> DataFrame:
    """Each account's monthly revenue, shared among the titles it watched that month by minutes watched.

    Revenue of months without viewing has no title. Plays are summed per account, month and
    title first, so the window over an account's month holds one row per title.
    """
    month = ["user_id", "period_year", "period_month"]
    paid = t.once("payments", "user_id", "period_year", "period_month", "amount", where=F.col("status") == "SUCCESS")
    revenue = paid.groupBy(*month).agg(F.sum("amount").cast("double").alias("revenue"))
    plays = t.once("plays", "profile_id", "content_id", "started_at", "progress_pct", where=F.col("progress_pct") > 0)
    watched = plays.join(t.profiles.select("profile_id", "user_id"), "profile_id").join(
        t.content.where("duration_min > 0").select("content_id", "duration_min"), "content_id"
    ).groupBy(
        "user_id", F.year("started_at").alias("period_year"), F.month("started_at").alias("period_month"), "content_id"
    ).agg(F.sum(F.col("duration_min") * F.col("progress_pct")).cast("double").alias("minutes"))
    shares = watched.withColumn("share", F.col("minutes") / F.sum("minutes").over(Window.partitionBy(*month)))
    shared = revenue.join(shares, month, "left").withColumn("revenue", F.col("revenue") * F.coalesce("share", F.lit(1.0)))
    per_account = shared.groupBy("content_id", "user_id").agg(F.sum("revenue").alias("revenue"))
    return per_account.groupBy("content_id").agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("accounts"))


REVENUE_BY_TITLE_SQL = """
WITH r AS (SELECT user_id, period_year AS y, period_month AS m, sum(amount) AS revenue
           FROM (SELECT DISTINCT * FROM payments) WHERE status = 'SUCCESS' GROUP BY ALL),
w AS (SELECT f.user_id, year(p.started_at) AS y, month(p.started_at) AS m, p.content_id, sum(c.duration_min * p.progress_pct / 100) AS minutes
      FROM (SELECT DISTINCT * FROM plays) p JOIN profiles f USING (profile_id) JOIN content c USING (content_id)
      WHERE c.duration_min * p.progress_pct > 0 GROUP BY ALL),
s AS (SELECT user_id, y, m, sum(minutes) AS total FROM w GROUP BY ALL)
SELECT w.content_id, sum(CASE WHEN s.total IS NULL THEN r.revenue ELSE r.revenue * w.minutes / s.total END)::DOUBLE AS revenue,
  count(DISTINCT r.user_id) AS accounts
FROM r LEFT JOIN s USING (user_id, y, m) LEFT JOIN w USING (user_id, y, m) GROUP BY w.content_id
"""
