"""Each report equals an independent DuckDB statement over the same files."""

import pytest
from conftest import assert_same, duck

from cinelytics.operators import accounts, catalog, generate, quality, revenue, series, stories, support, viewing
from cinelytics.sources.tables import Tables

CASES = [
    (viewing.play_facts, viewing.PLAY_FACTS_SQL),
    (viewing.profile_history, viewing.PROFILE_HISTORY_SQL),
    (viewing.consumption_by_city_category, viewing.CONSUMPTION_BY_CITY_CATEGORY_SQL),
    (viewing.plays_by_year_device, viewing.PLAYS_BY_YEAR_DEVICE_SQL),
    (viewing.consumption_report, viewing.CONSUMPTION_REPORT_SQL),
    (viewing.consumption_totals, viewing.CONSUMPTION_TOTALS_SQL),
    (viewing.completion_counts, viewing.COMPLETION_COUNTS_SQL),
    (viewing.plays_cube, viewing.PLAYS_CUBE_SQL),
    (viewing.plays_grouping_sets, viewing.PLAYS_GROUPING_SETS_SQL),
    (viewing.pivot_plays_by_device, viewing.PIVOT_PLAYS_BY_DEVICE_SQL),
    (viewing.top_content_by_city, viewing.TOP_CONTENT_BY_CITY_SQL),
    (viewing.top_profiles, viewing.TOP_PROFILES_SQL),
    (catalog.catalog, catalog.CATALOG_SQL),
    (catalog.original_titles, catalog.ORIGINAL_TITLES_SQL),
    (catalog.titles_in_category, catalog.TITLES_IN_CATEGORY_SQL),
    (catalog.catalog_by_popularity, catalog.CATALOG_BY_POPULARITY_SQL),
    (catalog.genre_ratings, catalog.GENRE_RATINGS_SQL),
    (catalog.content_popularity, catalog.REFRESH_CONTENT_POPULARITY_SQL),
    (catalog.content_popularity_fanout, catalog.CONTENT_POPULARITY_FANOUT_SQL),
    (catalog.top_popular_content, catalog.TOP_POPULAR_CONTENT_SQL),
    (catalog.title_rollup, catalog.TITLE_ROLLUP_SQL),
    (catalog.title_rollup_fanout, catalog.TITLE_ROLLUP_FANOUT_SQL),
    (catalog.rating_histogram, catalog.RATING_HISTOGRAM_SQL),
    (catalog.rating_eligible_pairs, catalog.RATING_ELIGIBLE_PAIRS_SQL),
    (accounts.public_users, accounts.PUBLIC_USERS_SQL),
    (accounts.overdue_users, accounts.OVERDUE_USERS_SQL),
    (accounts.inactive_users, accounts.INACTIVE_USERS_SQL),
    (accounts.arrears_report, accounts.ARREARS_REPORT_SQL),
    (accounts.arrears_totals, accounts.ARREARS_TOTALS_SQL),
    (accounts.lookup_users, accounts.LOOKUP_USERS_SQL),
    (accounts.active_accounts, accounts.ACTIVE_ACCOUNTS_SQL),
    (accounts.loyal_accounts, accounts.LOYAL_ACCOUNTS_SQL),
    (accounts.active_referrals, accounts.ACTIVE_REFERRALS_SQL),
    (accounts.users_paid_on, accounts.USERS_PAID_ON_SQL),
    (accounts.next_charge, accounts.NEXT_CHARGE_SQL),
    (accounts.users_by_city_plan, accounts.USERS_BY_CITY_PLAN_SQL),
    (accounts.pivot_users_by_plan, accounts.PIVOT_USERS_BY_PLAN_SQL),
    (accounts.unpivot_users_by_plan, accounts.UNPIVOT_USERS_BY_PLAN_SQL),
    (accounts.account_activity, accounts.ACCOUNT_ACTIVITY_SQL),
    (accounts.preview, accounts.PREVIEW_SQL),
    (accounts.table_row_counts, accounts.TABLE_ROW_COUNTS_SQL),
    (lambda t: accounts.profile_table(t.plays), accounts.PROFILE_TABLE_SQL),
    (revenue.revenue_by_plan, revenue.REVENUE_BY_PLAN_SQL),
    (revenue.financial_report, revenue.FINANCIAL_REPORT_SQL),
    (revenue.plan_revenue_totals, revenue.PLAN_REVENUE_TOTALS_SQL),
    (revenue.city_collection_efficiency, revenue.CITY_COLLECTION_EFFICIENCY_SQL),
    (revenue.daily_revenue_by_plan, revenue.DAILY_REVENUE_BY_PLAN_SQL),
    (revenue.revenue_rollup, revenue.REVENUE_ROLLUP_SQL),
    (revenue.monthly_revenue, revenue.MONTHLY_REVENUE_SQL),
    (lambda t: revenue.summary_revenue_rollup(revenue.monthly_revenue(t)), revenue.SUMMARY_REVENUE_ROLLUP_SQL),
    (revenue.unpivot_monthly_revenue, revenue.UNPIVOT_MONTHLY_REVENUE_SQL),
    (quality.check_required, quality.CHECK_REQUIRED_SQL),
    (quality.check_widths, quality.CHECK_WIDTHS_SQL),
    (quality.check_rules, quality.CHECK_RULES_SQL),
    (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    (quality.check_references, quality.CHECK_REFERENCES_SQL),
    (lambda t: quality.audit_summary(quality.violations(t)), quality.DATA_QUALITY_AUDIT_SQL),
    (support.screen_limit_check, support.SCREEN_LIMIT_CHECK_SQL),
    (support.viewing_retention, support.VIEWING_RETENTION_SQL),
    (support.moderation_report, support.MODERATION_REPORT_SQL),
    (lambda t: support.account_briefing(t, t.account_requests), support.ACCOUNT_BRIEFING_SQL),
    (series.continue_watching, series.CONTINUE_WATCHING_SQL),
    (series.episode_dropoff, series.EPISODE_DROPOFF_SQL),
    (stories.missed_parts, stories.MISSED_PARTS_SQL),
    (generate.generate_payments, generate.GENERATE_PAYMENTS_SQL),
    (generate.generate_ratings, generate.GENERATE_RATINGS_SQL),
]


@pytest.mark.parametrize("root_name", ["small", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[1][:0] + c[0].__name__ + str(i) for i, c in enumerate(CASES)])
def test_matches_sql(spark, request, root_name, fn, sql):
    root = request.getfixturevalue(root_name)
    assert_same(fn(Tables.load(spark, root)), duck(root), sql)


def test_generated_plays_follow_rules(spark, small):
    from pyspark.sql import functions as F

    t = Tables.load(spark, small)
    plays = generate.generate_plays(t).cache()
    assert plays.count() == 5 * t.profiles.count()
    assert plays.select("play_id").distinct().count() == plays.count()
    assert plays.join(t.profiles, "profile_id", "left_anti").count() == 0
    assert plays.join(t.content, "content_id", "left_anti").count() == 0
    finished, devices, years, bad = plays.selectExpr(
        "avg(int(progress_pct = 100))", "count(distinct device)", "count(distinct year(started_at))",
        "count_if(progress_pct not between 0 and 100)",
    ).first()
    assert 0.6 < finished < 0.75 and (devices, years, bad) == (4, 3, 0)
    assert plays.where(F.col("ended_at") < F.col("started_at")).count() == 0
