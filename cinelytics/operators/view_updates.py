"""Updates of accounts through a view, with the view's check option.

A change names a view, an account and one column with its new value. It is refused when it
names no existing account (views take no inserts), when the account is not visible in the
view, when the column is not a base column the view shows, and when the changed row would no
longer satisfy the view (it would leave it). Accepted changes are applied to the users
table; the last change of a column wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.exprs import as_ts, months_since
from cinelytics.operators.lifecycle import columns_of
from cinelytics.sources.tables import Tables

AS_OF = "2026-07-01 00:00:00"

# A view's row predicate, given the account's status and registration time (the columns a
# change may alter) and the joined plan fields `_plan_ok` and `_plan_name`.
Predicate = Callable[[Column, Column], Column]


def view_specs(as_of: str = AS_OF) -> dict[str, tuple[tuple[str, ...], Predicate]]:
    """Per view: the users columns it shows and its row predicate."""

    def public(status: Column, registered: Column) -> Column:
        return F.col("_plan_ok")

    def active(status: Column, registered: Column) -> Column:
        return (status == "ACTIVE") & F.col("_plan_ok")

    def loyal(status: Column, registered: Column) -> Column:
        tenure = F.round(months_since(registered, as_ts(as_of)), 0)
        return active(status, registered) & (F.col("_plan_name") == "Premium") & (tenure > 12)

    return {
        "public_users": (("user_name", "email", "city", "registered_at", "status", "last_paid_at"), public),
        "active_accounts": (("user_name", "email", "city", "registered_at", "last_paid_at"), active),
        "loyal_accounts": (("user_name", "email", "city", "registered_at"), loyal),
    }


def update_through_view(t: Tables, changes: DataFrame, as_of: str = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Apply (change_id, view, user_id, column, value) changes; return (outcomes, new users table)."""
    specs = view_specs(as_of)
    types = dict(t.users.dtypes)
    plans = t.plans.select("plan_id", F.lit(True).alias("_plan_ok"), F.col("plan_name").alias("_plan_name"))
    base = t.users.withColumn("_exists", F.lit(True)).join(plans, "plan_id", "left").withColumn(
        "_plan_ok", F.coalesce("_plan_ok", F.lit(False))
    )
    joined = changes.join(base, "user_id", "left")
    status, registered = F.col("status"), F.col("registered_at")
    new_status = F.when(F.col("column") == "status", F.col("value")).otherwise(status)
    new_registered = F.when(
        F.col("column") == "registered_at", F.col("value").cast(types["registered_at"])
    ).otherwise(registered)
    visible = shown = stays = F.lit(None).cast("boolean")
    for view, (cols, predicate) in specs.items():
        is_view = F.col("view") == view
        visible = F.when(is_view, predicate(status, registered)).otherwise(visible)
        shown = F.when(is_view, F.col("column").isin(list(cols))).otherwise(shown)
        stays = F.when(is_view, predicate(new_status, new_registered)).otherwise(stays)
    reason = (
        F.when(F.col("_exists").isNull(), "insert")
        .when(~F.col("view").isin(list(specs)), "unknown view")
        .when(~F.coalesce(visible, F.lit(False)), "not visible")
        .when(~F.coalesce(shown, F.lit(False)), "column not in view")
        .when(~F.coalesce(stays, F.lit(False)), "leaves view")
    )
    outcomes = joined.select(
        "change_id", "view", "user_id", "column", reason.isNull().alias("accepted"), reason.alias("reason")
    )
    accepted = changes.join(outcomes.where("accepted").select("change_id"), "change_id", "left_semi")
    latest = accepted.groupBy("user_id", "column").agg(F.max_by(F.struct("value"), "change_id").alias("value"))
    editable = sorted({c for cols, _ in specs.values() for c in cols})
    wide = latest.groupBy("user_id").pivot("column", editable).agg(F.first("value"))
    renamed = wide.select("user_id", *[F.col(c).alias(f"_new_{c}") for c in editable])
    users = t.users.join(renamed, "user_id", "left").select(
        *[F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}.value").cast(types[c])).otherwise(F.col(c)).alias(c)
          if c in editable else F.col(c) for c in columns_of("users")]
    )
    return outcomes, users
