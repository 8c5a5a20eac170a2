"""Bulk account changes equal their DuckDB statements and keep their laws."""

import pytest
from conftest import assert_same, duck
from pyspark.sql import functions as F

from cinelytics.operators import billing, cascade, exports, gates, lifecycle, merging, spelling
from cinelytics.plans import changes
from cinelytics.sources.tables import Tables

CASES = [
    ("register_users", lifecycle.REGISTER_USERS_SQL),
    ("change_plans", lifecycle.CHANGE_PLANS_SQL),
    ("erase_accounts", lifecycle.ERASE_ACCOUNTS_SQL),
    ("update_popularity", lifecycle.UPDATE_POPULARITY_SQL),
    ("reactivate_accounts", lifecycle.REACTIVATE_ACCOUNTS_SQL),
    ("cascade_delete_suspended", cascade.CASCADE_DELETE_SUSPENDED_SQL),
    ("merge_duplicate_accounts", merging.MERGE_DUPLICATE_ACCOUNTS_SQL),
    ("settle_billing_periods", billing.SETTLE_BILLING_PERIODS_SQL),
    ("standardize_cities", spelling.STANDARDIZE_CITIES_SQL),
    ("export_accounts", exports.EXPORT_ACCOUNTS_SQL),
    ("cascade_delete", cascade.CASCADE_DELETE_SQL),
    ("update_rows", lifecycle.UPDATE_ROWS_SQL),
    ("assign_ids", lifecycle.ASSIGN_IDS_SQL),
    ("append_rows", lifecycle.APPEND_ROWS_SQL),
    ("renew_subscriptions", lifecycle.RENEW_SUBSCRIPTIONS_SQL),
    ("gate_plays", gates.GATE_PLAYS_SQL),
    ("gate_profiles", gates.GATE_PROFILES_SQL),
    ("gate_ratings", gates.GATE_RATINGS_SQL),
]


@pytest.mark.parametrize("root_name", ["small", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, root_name, name, sql):
    root = request.getfixturevalue(root_name)
    assert_same(getattr(changes, name)(spark, root), duck(root), sql)


def test_register_adds_three_rows_per_accepted(spark, odd):
    t = Tables.load(spark, odd)
    change = lifecycle.register_users(t)
    accepted = change.outcomes.where("accepted").count()
    assert accepted > 0
    assert change.tables["users"].count() == t.users.count() + accepted
    assert change.tables["profiles"].count() == t.profiles.count() + accepted
    assert change.tables["payments"].count() == t.payments.count() + accepted
    new_ids = [r.user_id for r in change.outcomes.where("accepted").collect()]
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > t.users.agg(F.max("user_id")).first()[0]


def test_erasure_leaves_no_orphans_and_reruns_clean(spark, odd):
    t = Tables.load(spark, odd)
    change = lifecycle.erase_accounts(t)
    after = t.with_tables(**change.tables)
    again = lifecycle.erase_accounts(after)
    assert sum(r.rows_removed for r in again.extra["removed"].collect()) == 0
    gone = change.outcomes.where("accepted").select("user_id")
    assert after.users.join(gone, "user_id", "left_semi").count() == 0
    assert after.profiles.join(gone, "user_id", "left_semi").count() == 0


def test_erasure_with_complaints(spark, small):
    t = Tables.load(spark, small)
    a, b, c = t.users.join(t.users.groupBy("email").count().where("count = 1"), "email").orderBy("user_id").select("user_id", "email").take(3)
    # Made-up complaints: a filed one that b handles; c handles only its own.
    cases = [(1, a.user_id, b.user_id), (2, a.user_id, None), (3, c.user_id, c.user_id), (4, b.user_id, None)]
    reports = t.reports.limit(0).unionByName(spark.createDataFrame(cases, "report_id long, reporter_id long, moderator_id long"), allowMissingColumns=True)
    t = t.with_tables(reports=reports)
    requests = lambda *rows: spark.createDataFrame([(i, r.email) for i, r in enumerate(rows)], "seq long, email string")
    change = lifecycle.erase_accounts(t, requests(b, c), complaints=True)
    assert {r.seq: (r.accepted, r.error_code, r.user_id) for r in change.outcomes.collect()} == {0: (False, -2292, None), 1: (True, None, c.user_id)}
    assert {r.report_id for r in change.tables["reports"].collect()} == {1, 2, 4}
    after = lifecycle.erase_accounts(t, requests(a), complaints=True)
    assert {r.report_id for r in after.tables["reports"].collect()} == {3, 4}


def test_renewal_totals(spark, small):
    t = Tables.load(spark, small)
    change = lifecycle.renew_subscriptions(t)
    totals = change.extra["totals"].first()
    assert totals.processed == totals.succeeded + totals.failed
    assert change.tables["payments"].count() == t.payments.count() + totals.succeeded


def test_renewal_of_named_accounts(spark, small):
    t = Tables.load(spark, small)
    everyone = {r.user_id: r.amount for r in lifecycle.renew_subscriptions(t).outcomes.collect()}
    some = sorted(everyone)[:3]
    change = lifecycle.renew_subscriptions(t, user_ids=[*some, -1])
    assert {r.user_id: r.amount for r in change.outcomes.collect()} == {u: everyone[u] for u in some}
    assert change.added["payments"].count() == 3
    after = t.with_tables(**change.tables)
    again = lifecycle.renew_subscriptions(after, user_ids=spark.createDataFrame([(u,) for u in some], "user_id long"), skip_paid=True)
    assert again.outcomes.isEmpty()


def test_profile_gate_respects_quota(spark, odd):
    t = Tables.load(spark, odd)
    judged = gates.gate_profiles(t.profiles, t.users, t.plans)
    per_user = judged.where("accepted").groupBy("user_id").count().join(
        t.users.select("user_id", "plan_id").join(t.plans, "plan_id"), "user_id"
    )
    assert per_user.where("count > max_profiles").count() == 0
    assert judged.count() == t.profiles.count()
