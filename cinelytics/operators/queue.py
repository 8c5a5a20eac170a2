"""Drain the whole account-request queue in `seq` order: registrations, plan changes and erasures.

Requests interact through two keys. Registrations and erasures meet on the exact email: an
address is held by at most one account at a time (a second holder can only come from the
existing table, and then nothing changes for that address). Per address the holder state
flips between free and held, so, over the address's registrations that pass their other
checks (R) and its erasures (E) in seq order, the accepted requests are exactly the starts of
runs of equal kind, after skipping a first run of the kind the initial state does not wait
for. Running values over each address find those run starts without replaying requests
one by one; they are computed in range chunks when one address is very large. Plan changes
then check, per account id, whether the account exists at their seq: it was registered
before and not erased before.

Referrers must be alive too when a registration names them. An existing account dies at the
first erasure of its address, whatever else the queue holds. Accounts that the queue itself
creates are refined in rounds, only if any registration names one: each round settles at
least the earliest request that the last one got wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.exprs import as_ts
from cinelytics.operators.lifecycle import (
    AS_OF,
    Change,
    _with_new_ids,
    with_new_ids,
    apply_reactivations,
    columns_of,
    erase_users,
    first_error,
    registration_checks,
)
from cinelytics.operators.numbering import scan_within
from cinelytics.schema import ERR_EMAIL_TAKEN, ERR_NO_DATA, ERR_TOO_MANY_PROFILES
from cinelytics.sources.tables import Tables


def existing_lives(t: Tables, requests: DataFrame) -> DataFrame:
    """(user_id, born, died) of the accounts before the queue; `died` is the seq that erases them, if any."""
    sole = t.users.groupBy("email").agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("user_id")).where("n = 1")
    erased = requests.where("kind = 'ERASE'").groupBy("email").agg(F.min("seq").cast("bigint").alias("died"))
    deaths = sole.join(erased, "email").select("user_id", "died")
    return t.users.select("user_id", F.lit(None).cast("bigint").alias("born")).join(deaths, "user_id", "left")


def email_timeline(t: Tables, requests: DataFrame, lives: DataFrame | None = None) -> DataFrame:
    """Outcome of every REGISTER and ERASE request that names an email.

    Columns: seq, kind, email, accepted, error_code, and for accepted erasures `erases_seq`
    (the registration whose account is erased) or `erases_user` (an existing account).
    The running values per address come from `scan_within`, so that one address
    with very many requests spreads over several tasks.
    `lives` (user_id, born, died) tells when referrers exist; by default, those of `existing_lives`.
    """
    lives = existing_lives(t, requests) if lives is None else lives
    regs = registration_checks(requests.where(F.col("kind") == "REGISTER"), t, lives).select(
        "seq", "kind", "email", "_other"
    )
    erases = requests.where(F.col("kind") == "ERASE").select("seq", "kind", "email", F.lit(None).cast("int").alias("_other"))
    events = regs.unionByName(erases).where(F.col("email").isNotNull())
    holders = t.users.groupBy("email").agg(F.count(F.lit(1)).alias("n0"), F.min("user_id").alias("holder"))
    ev = events.join(holders, "email", "left").withColumn("n0", F.coalesce("n0", F.lit(0)))
    relevant = (F.col("kind") == "ERASE") | F.col("_other").isNull()
    ev = ev.withColumn("_rel", relevant & (F.col("n0") <= 1))
    # The kind of the previous relevant request of the address (kinds are never null).
    rel = scan_within(ev.where("_rel"), "email", "seq", lasts={"_prev": F.col("kind")})
    rel = rel.withColumn("_run_start", F.col("_prev").isNull() | (F.col("_prev") != F.col("kind")))
    rel = scan_within(rel, "email", "seq", sums={"_starts_before": F.col("_run_start").cast("int")})
    rel = rel.withColumn("_run", F.col("_starts_before") + F.col("_run_start").cast("int"))
    awaited = F.when(F.col("n0") == 0, "REGISTER").otherwise("ERASE")
    rel = rel.withColumn("_toggle", F.col("_run_start") & ((F.col("_run") > 1) | (F.col("kind") == awaited)))
    toggles = rel.select("email", "seq", "_toggle")
    ev = ev.join(toggles, ["email", "seq"], "left").withColumn("_toggle", F.coalesce("_toggle", F.lit(False)))
    ev = scan_within(
        ev, "email", "seq",
        sums={"_toggles_before": F.col("_toggle").cast("int")},
        lasts={"_last_toggle": F.when(F.col("_toggle"), F.col("seq"))},
    )
    before = F.col("_toggles_before")
    ev = ev.withColumn("_held_before", F.when(F.col("n0") >= 2, True).otherwise(((F.col("n0") + before) % 2) == 1))
    is_reg = F.col("kind") == "REGISTER"
    code = F.when(
        is_reg, F.when(F.col("_held_before"), F.lit(ERR_EMAIL_TAKEN)).otherwise(F.col("_other"))
    ).otherwise(F.when(~F.col("_toggle"), F.lit(ERR_NO_DATA)))
    erase_hit = ~is_reg & F.col("_toggle")
    return ev.select(
        "seq", "kind", "email",
        code.cast("int").alias("error_code"),
        F.when(erase_hit & F.col("_last_toggle").isNotNull(), F.col("_last_toggle")).alias("erases_seq"),
        F.when(erase_hit & F.col("_last_toggle").isNull(), F.col("holder")).alias("erases_user"),
    ).withColumn("accepted", F.col("error_code").isNull())


def _decided(t: Tables, reqs: DataFrame, lives: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Outcomes of registrations and erasures when referrers live as `lives` says, the accepted
    registrations with their new ids, and the seq at which new accounts are erased again."""
    timeline = email_timeline(t, reqs, lives=lives)
    no_email = registration_checks(reqs.where((F.col("kind") == "REGISTER") & F.col("email").isNull()), t, lives).select(
        "seq", "kind", "email", F.col("_other").alias("error_code"),
        F.lit(None).cast("bigint").alias("erases_seq"), F.lit(None).cast("bigint").alias("erases_user"),
    ).withColumn("accepted", F.col("error_code").isNull())
    no_email_erase = reqs.where((F.col("kind") == "ERASE") & F.col("email").isNull()).select(
        "seq", "kind", "email", F.lit(ERR_NO_DATA).alias("error_code"),
        F.lit(None).cast("bigint").alias("erases_seq"), F.lit(None).cast("bigint").alias("erases_user"),
        F.lit(False).alias("accepted"),
    )
    decided = timeline.unionByName(no_email).unionByName(no_email_erase).cache()

    # New accounts, numbered in seq order after every existing id.
    regs = reqs.where(F.col("kind") == "REGISTER").join(
        decided.where((F.col("kind") == "REGISTER") & F.col("accepted")).select("seq"), "seq", "left_semi"
    )
    regs = with_new_ids(
        regs.drop("user_id"), [(t.users, "user_id", "new_user_id"), (t.profiles, "profile_id", "new_profile_id")]
    )
    regs = regs.cache()

    erased_new = decided.where(F.col("erases_seq").isNotNull()).join(
        regs.select(F.col("seq").alias("erases_seq"), "new_user_id"), "erases_seq"
    ).select(F.col("new_user_id").alias("user_id"), F.col("seq").alias("died"))
    return decided, regs, erased_new


def apply_account_requests(t: Tables, as_of: str = AS_OF) -> Change:
    """Apply the whole queue as if one request ran at a time in seq order."""
    reqs = t.account_requests
    before = existing_lives(t, reqs)
    decided, regs, erased_new = _decided(t, reqs, before)
    newest = F.coalesce(t.users.agg(F.max("user_id")).scalar(), F.lit(0))
    if not reqs.where((F.col("kind") == "REGISTER") & (F.col("referrer_id") > newest)).isEmpty():
        born = None
        while True:
            deaths = erased_new.select(F.col("user_id").alias("new_user_id"), F.col("died").cast("bigint").alias("died"))
            lives = regs.select("new_user_id", F.col("seq").cast("bigint").alias("born")).join(deaths, "new_user_id", "left")
            lives = lives.withColumnRenamed("new_user_id", "user_id").checkpoint()
            if born is not None and lives.exceptAll(born).isEmpty() and born.exceptAll(lives).isEmpty():
                break
            born = lives
            decided, regs, erased_new = _decided(t, reqs, before.unionByName(born))

    erased_old = decided.where(F.col("erases_user").isNotNull()).select(
        F.col("erases_user").alias("user_id"), F.col("seq").alias("died")
    )
    # Lifetimes: existing accounts are born before the queue, new ones at their registration.
    deaths = erased_new.unionByName(erased_old)
    profiles_now = t.profiles.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_profiles"))
    born_old = t.users.select("user_id", "plan_id", F.lit(0).cast("bigint").alias("born")).join(
        profiles_now, "user_id", "left"
    ).fillna(0, ["n_profiles"])
    born_new = regs.select(
        F.col("new_user_id").alias("user_id"), "plan_id", F.col("seq").alias("born"), F.lit(1).cast("bigint").alias("n_profiles")
    )
    lives = born_old.unionByName(born_new).join(deaths, "user_id", "left")

    # Plan changes against the account as it stands at their seq.
    changes = reqs.where(F.col("kind") == "CHANGE_PLAN").select("seq", "kind", "user_id", F.col("plan_id").alias("new_plan"))
    plans = t.plans.select(F.col("plan_id").alias("new_plan"), "max_profiles", "monthly_price")
    life = lives.select("user_id", "born", "died", "n_profiles")
    cp = changes.join(life, "user_id", "left").join(plans, "new_plan", "left")
    alive = F.col("born").isNotNull() & (F.col("born") < F.col("seq")) & (F.col("died").isNull() | (F.col("died") > F.col("seq")))
    cp_code = first_error(
        [
            (~alive, ERR_NO_DATA),
            (F.col("max_profiles").isNull(), ERR_NO_DATA),
            (F.col("n_profiles") > F.col("max_profiles"), ERR_TOO_MANY_PROFILES),
        ]
    )
    cp = cp.withColumn("error_code", cp_code).withColumn("accepted", F.col("error_code").isNull())
    accepted_cp = cp.where("accepted")
    final_plan = accepted_cp.groupBy("user_id").agg(F.max_by("new_plan", "seq").alias("_final_plan"))

    now = as_ts(as_of)
    next_month = F.add_months(F.to_date(now), 1)
    new_users = regs.select(
        F.col("new_user_id").alias("user_id"), "user_name", "email", "phone", "birth_date", "city",
        now.alias("registered_at"), F.lit("ACTIVE").alias("status"), now.alias("last_paid_at"), "plan_id",
        "referrer_id", F.lit(False).alias("is_moderator"),
    )
    users = t.users.unionByName(new_users).join(final_plan, "user_id", "left").select(
        *[F.coalesce("_final_plan", "plan_id").alias(c) if c == "plan_id" else F.col(c) for c in columns_of("users")]
    )
    new_profiles = regs.select(
        F.col("new_profile_id").alias("profile_id"), F.col("new_user_id").alias("user_id"),
        F.col("user_name").alias("profile_name"), F.lit(None).cast("string").alias("avatar"),
        F.lit("adult").alias("profile_type"), now.alias("created_at"),
    )
    prices = t.plans.select("plan_id", "monthly_price")
    reg_pay = regs.join(prices, "plan_id").select(
        "seq", F.col("new_user_id").alias("user_id"), F.col("monthly_price").alias("amount"),
        F.lit("PSE").alias("method"), F.lit("SUCCESS").alias("status"),
        F.month(now).alias("period_month"), F.year(now).alias("period_year"),
    )
    cp_pay = accepted_cp.select(
        "seq", "user_id", F.col("monthly_price").alias("amount"), F.lit("credit_card").alias("method"),
        F.lit("PENDING").alias("status"), F.month(next_month).alias("period_month"), F.year(next_month).alias("period_year"),
    )
    new_pay = _with_new_ids(reg_pay.unionByName(cp_pay), t.payments, "payment_id", "payment_id_new").select(
        F.col("payment_id_new").alias("payment_id"), "user_id", now.alias("paid_at"), "amount", "method", "status",
        "period_month", "period_year",
    )
    grown = t.with_tables(
        users=users, profiles=t.profiles.unionByName(new_profiles), payments=t.payments.unionByName(new_pay)
    )
    tables, *_ = erase_users(grown, deaths.select("user_id"))
    tables["users"] = apply_reactivations(tables["users"], tables["payments"], as_of)

    reg_ids = regs.select("seq", F.col("new_user_id").alias("_new"))
    out_email = decided.join(reg_ids, "seq", "left").select(
        "seq", "kind", "accepted", "error_code",
        F.coalesce("_new", "erases_user", F.lit(None).cast("bigint")).alias("user_id"),
        "erases_seq",
    )
    erased_ids = erased_new.select(F.col("died").alias("seq"), F.col("user_id").alias("_erased"))
    out_email = out_email.join(erased_ids, "seq", "left").select(
        "seq", "kind", "accepted", "error_code", F.coalesce("user_id", "_erased").alias("user_id")
    )
    out_cp = cp.select("seq", "kind", "accepted", "error_code", "user_id")
    return Change(tables, out_email.unionByName(out_cp))
