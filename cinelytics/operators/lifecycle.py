"""Account changes applied in bulk: registrations, plan changes, renewals, erasures, reactivations.

Parquet tables take no UPDATE or DELETE, and a whole batch must behave as if its requests ran
one at a time in `seq` order. So each job first decides every request's outcome with joins
and aggregations, then derives each new table from the accepted requests only: a request
changes all of its rows or none. A job returns a `Change`: the new tables and one outcome row
per request. `write_change` stores both in a fresh folder, of large tables only what changed;
inputs are never overwritten.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.exprs import as_ts
from cinelytics.operators.accounts import NEXT_CHARGE_SQL, next_charge
from cinelytics.operators.numbering import positions
from cinelytics.operators.quality import EMAIL_PATTERN
from cinelytics.schema import (
    COMPLETE_PCT,
    ERR_BAD_AMOUNT,
    ERR_CHECK,
    ERR_CHILD_FOUND,
    ERR_EMAIL_TAKEN,
    ERR_NO_DATA,
    ERR_PARENT_MISSING,
    ERR_REQUIRED,
    ERR_TOO_LONG,
    ERR_TOO_MANY_PROFILES,
    ERR_UNKNOWN_PLAN,
    TABLE_COLUMNS,
)
from cinelytics.session import checkpoint_dir
from cinelytics.sources.tables import Tables, only_ids
from cinelytics.sources.versions import TableStore

AS_OF = "2026-07-01 00:00:00"


@dataclass
class Change:
    """New versions of the changed tables, and one outcome row per request.

    `added` and `removed` say how little of a table differs: it only gains these rows, or loses
    those whose column (first) holds one of these values (second, a column of that name), or
    both; replaced rows are removed and added.
    """

    tables: dict[str, DataFrame]
    outcomes: DataFrame
    extra: dict[str, DataFrame] = field(default_factory=dict)
    added: dict[str, DataFrame] = field(default_factory=dict)
    removed: dict[str, tuple[str, DataFrame]] = field(default_factory=dict)


def _without(table: DataFrame, key: str, victims: DataFrame, folder: str) -> list[str]:
    """Write the files of `table` that hold victims again without them; return all files of the new version."""
    hit = table.select("_metadata.file_path", key).join(victims, key, "left_semi").select("file_path").distinct()
    # Spark names local files with one slash here and three there.
    files = {re.sub("^file:/+", "file:/", f) for f in table.inputFiles()}
    touched = {re.sub("^file:/+", "file:/", r.file_path) for r in hit.collect()}
    if not touched:
        return sorted(files)
    if not touched <= files:
        touched = files
    rest = table.sparkSession.read.schema(table.schema).parquet(*sorted(touched))
    rest.join(victims, key, "left_anti").select(*table.columns).write.parquet(folder)
    return [*sorted(files - touched), folder]


def write_change(change: Change, base: str, before: Tables | None = None) -> DataFrame:
    """Store every changed table, the outcomes and any extra frames under `base`; return the outcomes read back.

    Where `before`, the tables that were changed, are stored themselves, their files become part
    of the new version: only new rows are written, and files that held removed ones. The new
    versions are found by name in the `TableStore` of `base`.
    """
    versions = {}
    for name, df in change.tables.items():
        folder, old = f"{base}/{name}", before.paths_of(name) if before else None
        if old and name in change.removed:
            versions[name] = _without(before.table(name), *change.removed[name], folder)
            if name in change.added:
                versions[name].append(f"{folder}_added")
                change.added[name].write.parquet(versions[name][-1])
            continue
        versions[name] = [*old, folder] if old and name in change.added else [folder]
        (change.added[name] if len(versions[name]) > 1 else df).write.mode("errorifexists").parquet(folder)
    if versions:
        TableStore(change.outcomes.sparkSession, base).switch(versions)
    for name, df in change.extra.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
    change.outcomes.write.mode("errorifexists").parquet(f"{base}/outcomes")
    return change.outcomes.sparkSession.read.parquet(f"{base}/outcomes")


def columns_of(name: str) -> list[str]:
    return [c for c, _ in TABLE_COLUMNS[name]]


def first_error(checks: list[tuple[Column, int]]) -> Column:
    """The code of the first check that fails (a NULL condition counts as passing)."""
    expr = None
    for failed, code in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def next_ids(existing: DataFrame, key: str) -> Column:
    """Largest id in use (0 when the table is empty), as a scalar subquery that Spark runs once."""
    return existing.agg(F.coalesce(F.max(key), F.lit(0))).scalar()


def with_new_ids(accepted: DataFrame, targets: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Number accepted rows in `seq` order once, and for each (existing table, key, new column)
    add the table's largest `key` to that number."""
    numbered = positions(accepted, [F.col("seq").asc()], name="_pos")
    for existing, key, new_key in targets:
        numbered = numbered.withColumn(new_key, next_ids(existing, key) + F.col("_pos"))
    return numbered.drop("_pos")


def _with_new_ids(accepted: DataFrame, existing: DataFrame, key: str, new_key: str) -> DataFrame:
    """Number accepted rows in `seq` order after the table's largest `key`."""
    return with_new_ids(accepted, [(existing, key, new_key)])


# Reactivation ---------------------------------------------------------------------------------


def reactivations(users: DataFrame, payments: DataFrame, as_of: str) -> DataFrame:
    """Non-active accounts with a successful payment on as_of's calendar day: (user_id, previous_status)."""
    day = F.to_date(as_ts(as_of)).cast("timestamp_ntz")
    paid = payments.where(
        (F.col("status") == "SUCCESS") & (F.col("paid_at") >= day) & (F.col("paid_at") < day + F.expr("INTERVAL 1 DAY"))
    ).select("user_id")
    lapsed = users.where(~F.coalesce(F.col("status") == "ACTIVE", F.lit(False)))
    return lapsed.join(paid, "user_id", "left_semi").select("user_id", F.col("status").alias("previous_status"))


def apply_reactivations(users: DataFrame, payments: DataFrame, as_of: str) -> DataFrame:
    """Users with every reactivated account made ACTIVE and last paid at as_of; others untouched."""
    hit = reactivations(users, payments, as_of).select("user_id", F.lit(True).alias("_re"))
    out = users.join(hit, "user_id", "left")
    re = F.coalesce(F.col("_re"), F.lit(False))
    return out.select(
        *[
            F.when(re, F.lit("ACTIVE")).otherwise(F.col(c)).alias(c) if c == "status"
            else F.when(re, as_ts(as_of)).otherwise(F.col(c)).alias(c) if c == "last_paid_at"
            else F.col(c)
            for c in columns_of("users")
        ]
    )


def reactivate_accounts(t: Tables, as_of: str = "2026-06-30 12:00:00") -> Change:
    """Make ACTIVE every non-active account with a successful payment on as_of's day."""
    outcomes = reactivations(t.users, t.payments, as_of)
    return Change({"users": apply_reactivations(t.users, t.payments, as_of)}, outcomes)


REACTIVATE_ACCOUNTS_SQL = """
SELECT u.user_id, u.status AS previous_status FROM users u
WHERE u.status IS DISTINCT FROM 'ACTIVE' AND EXISTS (
  SELECT 1 FROM payments p WHERE p.user_id = u.user_id AND p.status = 'SUCCESS'
  AND p.paid_at >= TIMESTAMP '2026-06-30 00:00:00' AND p.paid_at < TIMESTAMP '2026-07-01 00:00:00')
"""


# Registration ---------------------------------------------------------------------------------


def registration_checks(req: DataFrame, t: Tables, lives: DataFrame | None = None) -> DataFrame:
    """Order-free checks of each REGISTER request, as `_other` (first failing code after the email check).

    A referrer must be an existing account or, with `lives` (user_id, born, died), an account
    that is alive at the request's `seq`.
    """
    plans = t.plans.select(F.col("plan_id"), F.lit(True).alias("_plan_ok"))
    always = t.users.select("user_id", F.lit(None).cast("bigint").alias("born"), F.lit(None).cast("bigint").alias("died"))
    refs = (always if lives is None else lives).select(F.col("user_id").alias("referrer_id"), "born", "died", F.lit(True).alias("_known"))
    alive = F.col("_known") & (F.col("born").isNull() | (F.col("born") < F.col("seq"))) & (F.col("died").isNull() | (F.col("died") > F.col("seq")))
    df = req.join(plans, "plan_id", "left").join(refs, "referrer_id", "left")
    df = df.withColumn("_ref_ok", F.when(alive, True)).drop("born", "died", "_known")
    other = first_error(
        [
            (F.col("_plan_ok").isNull(), ERR_UNKNOWN_PLAN),
            (
                F.col("user_name").isNull() | F.col("email").isNull() | F.col("birth_date").isNull()
                | F.col("city").isNull(),
                ERR_REQUIRED,
            ),
            (
                (F.length("user_name") > 50) | (F.length("phone") > 20) | (F.length("city") > 50),
                ERR_TOO_LONG,
            ),
            (~F.col("email").rlike(EMAIL_PATTERN), ERR_CHECK),
            (F.col("referrer_id").isNotNull() & F.col("_ref_ok").isNull(), ERR_PARENT_MISSING),
        ]
    )
    return df.withColumn("_other", other).drop("_plan_ok", "_ref_ok")


def register_outcomes(t: Tables, requests: DataFrame) -> DataFrame:
    """Outcome of each registration: a known email, or that of an earlier accepted request, loses.

    Only the first otherwise valid request of an unused email is accepted, so the email check
    is a per-email minimum over valid requests: no request waits for the one before it.
    """
    req = registration_checks(requests, t)
    taken = t.users.select("email").distinct().select("email", F.lit(True).alias("_taken"))
    first_valid = (
        req.where(F.col("_other").isNull() & F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.min("seq").alias("_first"))
    )
    df = req.join(taken, "email", "left").join(first_valid, "email", "left")
    email_err = F.coalesce(F.col("_taken"), F.lit(False)) | (F.col("_first") < F.col("seq"))
    code = F.when(email_err, F.lit(ERR_EMAIL_TAKEN)).otherwise(F.col("_other")).cast("int")
    return df.withColumn("error_code", code).withColumn("accepted", F.col("error_code").isNull())


def register_users(t: Tables, as_of: str = AS_OF, requests: DataFrame | None = None) -> Change:
    """Apply REGISTER requests: an ACTIVE user, an adult profile of the same name and a first payment."""
    reqs = requests if requests is not None else t.account_requests.where(F.col("kind") == "REGISTER")
    decided = register_outcomes(t, reqs)
    # One numbering gives all three ids; the numbered rows feed four outputs, so they are
    # checkpointed once instead of rescanning the tables for their largest ids each time.
    accepted = with_new_ids(
        decided.where("accepted"),
        [(t.users, "user_id", "new_user_id"), (t.profiles, "profile_id", "new_profile_id"),
         (t.payments, "payment_id", "new_payment_id")],
    ).checkpoint()
    now = as_ts(as_of)
    new_users = accepted.select(
        F.col("new_user_id").alias("user_id"), "user_name", "email", "phone", "birth_date", "city",
        now.alias("registered_at"), F.lit("ACTIVE").alias("status"), now.alias("last_paid_at"), "plan_id",
        "referrer_id", F.lit(False).alias("is_moderator"),
    )
    new_profiles = accepted.select(
        F.col("new_profile_id").alias("profile_id"), F.col("new_user_id").alias("user_id"),
        F.col("user_name").alias("profile_name"), F.lit(None).cast("string").alias("avatar"),
        F.lit("adult").alias("profile_type"), now.alias("created_at"),
    )
    prices = t.plans.select("plan_id", "monthly_price")
    new_payments = accepted.join(prices, "plan_id").select(
        F.col("new_payment_id").alias("payment_id"), F.col("new_user_id").alias("user_id"), now.alias("paid_at"),
        F.col("monthly_price").alias("amount"), F.lit("PSE").alias("method"), F.lit("SUCCESS").alias("status"),
        F.month(now).alias("period_month"), F.year(now).alias("period_year"),
    )
    payments = t.payments.unionByName(new_payments)
    users = apply_reactivations(t.users.unionByName(new_users), payments, as_of)
    outcomes = decided.join(accepted.select("seq", "new_user_id"), "seq", "left").select(
        "seq", "accepted", "error_code", F.col("new_user_id").alias("user_id")
    )
    return Change(
        {"users": users, "profiles": t.profiles.unionByName(new_profiles), "payments": payments}, outcomes,
        added={"profiles": new_profiles, "payments": new_payments},
    )


REGISTER_USERS_SQL = f"""
WITH r AS (
  SELECT a.*,
    CASE WHEN a.plan_id NOT IN (SELECT plan_id FROM plans) OR a.plan_id IS NULL THEN {ERR_UNKNOWN_PLAN}
         WHEN a.user_name IS NULL OR a.email IS NULL OR a.birth_date IS NULL OR a.city IS NULL THEN {ERR_REQUIRED}
         WHEN length(a.user_name) > 50 OR length(a.phone) > 20 OR length(a.city) > 50 THEN {ERR_TOO_LONG}
         WHEN NOT regexp_matches(a.email, '{EMAIL_PATTERN}') THEN {ERR_CHECK}
         WHEN a.referrer_id IS NOT NULL AND a.referrer_id NOT IN (SELECT user_id FROM users) THEN {ERR_PARENT_MISSING}
    END AS other
  FROM account_requests a WHERE a.kind = 'REGISTER'),
f AS (SELECT email, min(seq) AS first_seq FROM r WHERE other IS NULL AND email IS NOT NULL GROUP BY email),
d AS (
  SELECT r.seq,
    CASE WHEN r.email IN (SELECT email FROM users) OR f.first_seq < r.seq THEN {ERR_EMAIL_TAKEN} ELSE r.other END
    AS error_code
  FROM r LEFT JOIN f ON f.email = r.email)
SELECT seq, error_code IS NULL AS accepted, CAST(error_code AS INT) AS error_code,
  CASE WHEN error_code IS NULL THEN (SELECT max(user_id) FROM users)
       + row_number() OVER (PARTITION BY error_code IS NULL ORDER BY seq) END AS user_id
FROM d
"""


# Plan changes ---------------------------------------------------------------------------------


def change_plans(t: Tables, as_of: str = AS_OF, requests: DataFrame | None = None) -> Change:
    """Apply CHANGE_PLAN requests: the last accepted plan wins; each accepted one adds a pending charge
    for the month after as_of. A plan that allows fewer profiles than the account holds is refused."""
    reqs = requests if requests is not None else t.account_requests.where(F.col("kind") == "CHANGE_PLAN")
    counts = t.profiles.groupBy("user_id").agg(F.count(F.lit(1)).alias("_profiles"))
    known = t.users.select("user_id", F.lit(True).alias("_user_ok")).join(counts, "user_id", "left")
    plans = t.plans.select("plan_id", "max_profiles", "monthly_price")
    df = reqs.select("seq", "user_id", "plan_id").join(known, "user_id", "left").join(plans, "plan_id", "left")
    profiles = F.coalesce(F.col("_profiles"), F.lit(0))
    code = first_error(
        [
            (F.col("_user_ok").isNull(), ERR_NO_DATA),
            (F.col("max_profiles").isNull(), ERR_NO_DATA),
            (profiles > F.col("max_profiles"), ERR_TOO_MANY_PROFILES),
        ]
    )
    decided = df.withColumn("error_code", code).withColumn("accepted", F.col("error_code").isNull()).withColumn(
        "excess_profiles",
        F.when(F.col("error_code") == ERR_TOO_MANY_PROFILES, profiles - F.col("max_profiles")).cast("int"),
    )
    accepted = decided.where("accepted")
    final_plan = accepted.groupBy("user_id").agg(F.max_by("plan_id", "seq").alias("_new_plan"))
    users = t.users.join(final_plan, "user_id", "left").select(
        *[F.coalesce("_new_plan", "plan_id").alias(c) if c == "plan_id" else F.col(c) for c in columns_of("users")]
    )
    now = as_ts(as_of)
    next_month = F.add_months(F.to_date(now), 1)
    numbered = _with_new_ids(accepted, t.payments, "payment_id", "new_payment_id")
    new_payments = numbered.select(
        F.col("new_payment_id").alias("payment_id"), "user_id", now.alias("paid_at"),
        F.col("monthly_price").alias("amount"), F.lit("credit_card").alias("method"), F.lit("PENDING").alias("status"),
        F.month(next_month).alias("period_month"), F.year(next_month).alias("period_year"),
    )
    payments = t.payments.unionByName(new_payments)
    users = apply_reactivations(users, payments, as_of)
    outcomes = decided.select("seq", "accepted", "error_code", "excess_profiles")
    return Change({"users": users, "payments": payments}, outcomes, added={"payments": new_payments})


CHANGE_PLANS_SQL = f"""
WITH r AS (
  SELECT a.seq, a.user_id, a.plan_id, p.max_profiles, (SELECT count(*) FROM profiles x WHERE x.user_id = a.user_id) AS n,
         EXISTS (SELECT 1 FROM users u WHERE u.user_id = a.user_id) AS known
  FROM account_requests a LEFT JOIN plans p ON p.plan_id = a.plan_id WHERE a.kind = 'CHANGE_PLAN')
SELECT seq,
  known AND max_profiles IS NOT NULL AND n <= max_profiles AS accepted,
  CAST(CASE WHEN NOT known THEN {ERR_NO_DATA} WHEN max_profiles IS NULL THEN {ERR_NO_DATA}
            WHEN n > max_profiles THEN {ERR_TOO_MANY_PROFILES} END AS INT) AS error_code,
  CAST(CASE WHEN known AND max_profiles IS NOT NULL AND n > max_profiles THEN n - max_profiles END AS INT)
    AS excess_profiles
FROM r
"""


# Renewal --------------------------------------------------------------------------------------


def renew_subscriptions(
    t: Tables, as_of: str = AS_OF, user_ids: list[int] | DataFrame | None = None, skip_paid: bool = False
) -> Change:
    """Charge every active account with a known plan its next monthly amount as a successful payment.

    `user_ids`, a list or a frame with that column, limits the run to some accounts. An amount of
    0 or less fails that account alone (-20020). Running twice charges twice, unless `skip_paid`
    leaves out accounts that have a successful payment for the month of `as_of`.
    `extra["totals"]` holds processed, succeeded, failed and revenue.
    """
    plans = t.plans.select("plan_id")
    active = only_ids(t.users.where(F.col("status") == "ACTIVE"), "user_id", user_ids).join(plans, "plan_id", "left_semi").select("user_id")
    if skip_paid:
        this_month = (F.col("period_year") == F.year(as_ts(as_of))) & (F.col("period_month") == F.month(as_ts(as_of)))
        active = active.join(t.payments.where(this_month & (F.col("status") == "SUCCESS")), "user_id", "left_anti")
    charged = active.join(next_charge(t, as_of, user_ids), "user_id")
    # Users, payments, outcomes and totals all read the decision; checkpointing it once keeps
    # the tenure and referral computation from running four times.
    checkpoint_dir(t.spark)
    decided = charged.withColumn(
        "error_code", F.when(F.col("amount") <= 0, F.lit(ERR_BAD_AMOUNT)).cast("int")
    ).withColumn("accepted", F.col("error_code").isNull()).checkpoint()
    ok = decided.where("accepted").withColumn("seq", F.col("user_id"))
    numbered = _with_new_ids(ok, t.payments, "payment_id", "new_payment_id")
    now = as_ts(as_of)
    new_payments = numbered.select(
        F.col("new_payment_id").alias("payment_id"), "user_id", now.alias("paid_at"),
        F.col("amount").cast("decimal(8,2)").alias("amount"), F.lit("credit_card").alias("method"),
        F.lit("SUCCESS").alias("status"), F.month(now).alias("period_month"), F.year(now).alias("period_year"),
    )
    paid = ok.select("user_id", F.lit(True).alias("_paid"))
    users = t.users.join(paid, "user_id", "left").select(
        *[F.when(F.col("_paid"), now).otherwise(F.col(c)).alias(c) if c == "last_paid_at" else F.col(c)
          for c in columns_of("users")]
    )
    payments = t.payments.unionByName(new_payments)
    users = apply_reactivations(users, payments, as_of)
    outcomes = decided.select("user_id", "accepted", "error_code", "amount")
    totals = decided.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("accepted")).alias("succeeded"),
        F.count_if(~F.col("accepted")).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )
    return Change({"users": users, "payments": payments}, outcomes, {"totals": totals}, {"payments": new_payments})


# Erasure --------------------------------------------------------------------------------------


def erasure_targets(t: Tables, emails: DataFrame) -> DataFrame:
    """Per requested email: the one user holding it exactly, or none when zero or several do."""
    holders = t.users.join(emails.select("email").distinct(), "email", "left_semi")
    single = holders.groupBy("email").agg(F.count(F.lit(1)).alias("_n"), F.min("user_id").alias("user_id"))
    return single.where(F.col("_n") == 1).select("email", "user_id")


def erase_users(t: Tables, doomed: DataFrame, complaints: bool = False) -> tuple[dict[str, DataFrame], DataFrame, dict[str, tuple[str, DataFrame]]]:
    """Remove the given users (column `user_id`) with everything that belongs to them, filed complaints if asked to.

    Returns the new tables, the removed-row counts per table, plus `referrer_links`: the
    remaining users whose referrer was cleared, and what was removed (see `Change`).
    """
    # Both frames are as small as the set of erased accounts; checkpointing them once keeps every
    # table's split from rescanning users and profiles and lets Spark broadcast them by their real size.
    checkpoint_dir(t.spark)
    doomed = doomed.select("user_id").distinct().checkpoint()
    gone_profiles = t.profiles.join(doomed, "user_id", "left_semi").select("profile_id").checkpoint()
    victims = dict.fromkeys(("plays", "ratings", "favorites"), ("profile_id", gone_profiles))
    victims |= dict.fromkeys(("profiles", "payments", "users"), ("user_id", doomed))
    if complaints:
        victims["reports"] = ("reporter_id", doomed.withColumnRenamed("user_id", "reporter_id"))
    kept, removed = {}, []
    for name, (key, gone) in victims.items():
        kept[name] = t.table(name).join(gone, key, "left_anti").select(*t.table(name).columns)
        lost = t.table(name).select(key).join(gone, key, "left_semi").agg(F.count(F.lit(1)).alias("rows_removed"))
        removed.append(lost.select(F.lit(name).alias("table_name"), "rows_removed"))
    cleared = doomed.select(F.col("user_id").alias("referrer_id"), F.lit(True).alias("_clear"))
    users = kept["users"].join(cleared, "referrer_id", "left")
    clear = F.coalesce(F.col("_clear"), F.lit(False))
    removed.append(users.agg(F.count_if(clear).alias("rows_removed")).select(F.lit("referrer_links").alias("table_name"), "rows_removed"))
    kept["users"] = users.select(
        *[F.when(clear, F.lit(None).cast("bigint")).otherwise(F.col(c)).alias(c) if c == "referrer_id" else F.col(c)
          for c in columns_of("users")]
    )
    del victims["users"]  # other accounts lose their referrer
    return kept, reduce(DataFrame.unionByName, removed), victims


def erase_accounts(t: Tables, requests: DataFrame | None = None, complaints: bool = False) -> Change:
    """Apply ERASE requests by exact email; an address held by no user or by several changes nothing.

    With `complaints`, the complaints that an account filed go with it, and an account that
    handles a complaint of somebody else is refused: that complaint isn't its own to remove.
    """
    reqs = requests if requests is not None else t.account_requests.where(F.col("kind") == "ERASE")
    found = erasure_targets(t, reqs).withColumn("_held", F.lit(False))
    if complaints:
        others = t.reports.where("moderator_id is not null and reporter_id <> moderator_id")
        held = others.select(F.col("moderator_id").alias("user_id"), F.lit(True).alias("_handles")).distinct()
        found = found.join(held, "user_id", "left").withColumn("_held", F.coalesce("_handles", F.lit(False))).drop("_handles")
    tables, removed, victims = erase_users(t, found.where("not _held"), complaints)
    code = F.when(F.col("user_id").isNull(), ERR_NO_DATA).when(F.col("_held"), ERR_CHILD_FOUND).cast("int")
    outcomes = reqs.select("seq", "email").join(found, "email", "left").withColumn("error_code", code).select(
        "seq", F.col("error_code").isNull().alias("accepted"), "error_code",
        F.when(F.col("error_code").isNull(), F.col("user_id")).alias("user_id"),
    )
    return Change(tables, outcomes, {"removed": removed}, removed=victims)


ERASE_ACCOUNTS_SQL = """
WITH e AS (SELECT DISTINCT email FROM account_requests WHERE kind = 'ERASE' AND email IS NOT NULL),
h AS (SELECT u.email, min(u.user_id) AS user_id, count(*) AS n FROM users u JOIN e USING (email) GROUP BY u.email),
d AS (SELECT user_id FROM h WHERE n = 1),
p AS (SELECT profile_id FROM profiles WHERE user_id IN (SELECT user_id FROM d))
SELECT 'users' AS table_name, (SELECT count(*) FROM users WHERE user_id IN (SELECT user_id FROM d)) AS rows_removed
UNION ALL SELECT 'profiles', (SELECT count(*) FROM profiles WHERE user_id IN (SELECT user_id FROM d))
UNION ALL SELECT 'plays', (SELECT count(*) FROM plays WHERE profile_id IN (SELECT profile_id FROM p))
UNION ALL SELECT 'ratings', (SELECT count(*) FROM ratings WHERE profile_id IN (SELECT profile_id FROM p))
UNION ALL SELECT 'favorites', (SELECT count(*) FROM favorites WHERE profile_id IN (SELECT profile_id FROM p))
UNION ALL SELECT 'payments', (SELECT count(*) FROM payments WHERE user_id IN (SELECT user_id FROM d))
UNION ALL SELECT 'referrer_links', (SELECT count(*) FROM users WHERE referrer_id IN (SELECT user_id FROM d)
                                    AND user_id NOT IN (SELECT user_id FROM d))
"""


# Popularity -----------------------------------------------------------------------------------


def update_popularity(t: Tables, complete_pct: int = COMPLETE_PCT) -> Change:
    """Set every title's stored popularity to its complete plays (0 if none)."""
    per_title = t.once("plays").groupBy("content_id").agg(
        F.count_if(F.col("progress_pct") >= complete_pct).alias("_complete"), F.lit(True).alias("_played")
    )
    df = t.content.join(per_title, "content_id", "left")
    content = df.select(
        *[F.coalesce("_complete", F.lit(0)).cast("int").alias(c) if c == "popularity" else F.col(c)
          for c in columns_of("content")]
    )
    totals = df.agg(
        F.count(F.lit(1)).alias("titles_updated"), F.count_if(F.col("_played").isNotNull()).alias("titles_with_plays")
    )
    return Change({"content": content}, totals)


UPDATE_POPULARITY_SQL = """
SELECT count(*) AS titles_updated, count(*) FILTER (WHERE content_id IN (SELECT content_id FROM plays)) AS titles_with_plays
FROM content
"""


# Generic row changes --------------------------------------------------------------------------


def update_rows(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Set columns of keyed rows from a change batch, NULLs included; rows without a change keep theirs.

    `changes` holds the key and, per changed column c, `c` and a flag `set_c`.
    """
    flags = [c[4:] for c in changes.columns if c.startswith("set_")]
    renamed = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in flags], *[F.col(f"set_{c}").alias(f"_set_{c}") for c in flags])
    joined = table.join(renamed, key, "left")
    return joined.select(
        *[
            F.when(F.coalesce(F.col(f"_set_{c}"), F.lit(False)), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            if c in flags else F.col(c)
            for c in table.columns
        ]
    )


def user_fixes(users: DataFrame) -> DataFrame:
    """The standard clean-up batch: 'active' becomes 'ACTIVE'; phones of every tenth account are cleared."""
    fix_status = F.col("status") == "active"
    clear_phone = (F.col("user_id") % 10 == 0) & F.col("phone").isNotNull()
    return users.where(fix_status | clear_phone).select(
        "user_id",
        F.lit("ACTIVE").alias("status"), fix_status.alias("set_status"),
        F.lit(None).cast("string").alias("phone"), clear_phone.alias("set_phone"),
    )


UPDATE_ROWS_SQL = """
SELECT user_id, CASE WHEN status = 'active' THEN 'ACTIVE' ELSE status END AS status,
       CASE WHEN user_id % 10 = 0 THEN NULL ELSE phone END AS phone
FROM users
"""


def assign_ids(batch: DataFrame, existing: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """Keep supplied ids; number rows without one after the largest existing id, in `order`."""
    missing = batch.where(F.col(key).isNull()) if key in batch.columns else batch
    numbered = positions(missing, [F.col(order).asc()], name="_pos")
    numbered = numbered.withColumn(key, next_ids(existing, key) + F.col("_pos")).drop("_pos")
    if key in batch.columns:
        return batch.where(F.col(key).isNotNull()).unionByName(numbered)
    return numbered


ASSIGN_IDS_SQL = """
SELECT seq, (SELECT max(user_id) FROM users) + row_number() OVER (ORDER BY seq) AS user_id
FROM account_requests WHERE kind = 'REGISTER'
"""


def append_rows(table: DataFrame, batch: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """The batch as rows of `table`: omitted columns take their default (or NULL), explicit NULLs stay."""
    cols = []
    for name, dtype in table.dtypes:
        if name in batch.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        elif name in defaults:
            cols.append(defaults[name].cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return batch.select(*cols)


def user_defaults(as_of: str = AS_OF) -> dict[str, Column]:
    return {"registered_at": as_ts(as_of), "status": F.lit("ACTIVE"), "is_moderator": F.lit(False)}


APPEND_ROWS_SQL = """
SELECT (SELECT max(user_id) FROM users) + row_number() OVER (ORDER BY seq) AS user_id, user_name, email, phone,
       birth_date, city, TIMESTAMP '2026-07-01 00:00:00' AS registered_at, 'ACTIVE' AS status,
       CAST(NULL AS TIMESTAMP) AS last_paid_at, plan_id, referrer_id, false AS is_moderator
FROM account_requests WHERE kind = 'REGISTER'
"""


RENEW_SUBSCRIPTIONS_SQL = f"""
WITH n AS ({NEXT_CHARGE_SQL})
SELECT count(*) AS processed, count(*) FILTER (WHERE n.amount > 0) AS succeeded,
       count(*) FILTER (WHERE n.amount <= 0) AS failed,
       CAST(coalesce(sum(n.amount) FILTER (WHERE n.amount > 0), 0) AS DECIMAL(18,2)) AS revenue
FROM users u JOIN n ON n.user_id = u.user_id
WHERE u.status = 'ACTIVE' AND u.plan_id IN (SELECT plan_id FROM plans)
"""
