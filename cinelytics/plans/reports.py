"""Report jobs: `job(spark, root)` reads the raw tables under `root` and returns the report.

Each job applies its report's standard parameters; call the operator functions directly
for other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelytics.operators import accounts, billing, coview, generate, graph, models, quality, recommend, revenue, series, sketches, stories, support, viewing
from cinelytics.operators import catalog as titles
from cinelytics.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables.load(spark, root)


def play_facts(spark: SparkSession, root: str) -> DataFrame:
    return viewing.play_facts(_t(spark, root))


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    return viewing.profile_history(_t(spark, root))


def consumption_by_city_category(spark: SparkSession, root: str) -> DataFrame:
    return viewing.consumption_by_city_category(_t(spark, root))


def plays_by_year_device(spark: SparkSession, root: str) -> DataFrame:
    return viewing.plays_by_year_device(_t(spark, root))


def consumption_report(spark: SparkSession, root: str) -> DataFrame:
    return viewing.consumption_report(_t(spark, root))


def consumption_totals(spark: SparkSession, root: str) -> DataFrame:
    return viewing.consumption_totals(_t(spark, root))


def completion_counts(spark: SparkSession, root: str) -> DataFrame:
    return viewing.completion_counts(_t(spark, root))


def plays_cube(spark: SparkSession, root: str) -> DataFrame:
    return viewing.plays_cube(_t(spark, root))


def plays_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    return viewing.plays_grouping_sets(_t(spark, root))


def pivot_plays_by_device(spark: SparkSession, root: str) -> DataFrame:
    return viewing.pivot_plays_by_device(_t(spark, root))


def top_content_by_city(spark: SparkSession, root: str) -> DataFrame:
    return viewing.top_content_by_city(_t(spark, root))


def top_profiles(spark: SparkSession, root: str) -> DataFrame:
    return viewing.top_profiles(_t(spark, root))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return titles.catalog(_t(spark, root))


def original_titles(spark: SparkSession, root: str) -> DataFrame:
    return titles.original_titles(_t(spark, root))


def titles_in_category(spark: SparkSession, root: str) -> DataFrame:
    return titles.titles_in_category(_t(spark, root))


def catalog_by_popularity(spark: SparkSession, root: str) -> DataFrame:
    return titles.catalog_by_popularity(_t(spark, root))


def genre_ratings(spark: SparkSession, root: str) -> DataFrame:
    return titles.genre_ratings(_t(spark, root))


def content_popularity_fanout(spark: SparkSession, root: str) -> DataFrame:
    return titles.content_popularity_fanout(_t(spark, root))


def top_popular_content(spark: SparkSession, root: str) -> DataFrame:
    return titles.top_popular_content(_t(spark, root))


def title_rollup(spark: SparkSession, root: str) -> DataFrame:
    return titles.title_rollup(_t(spark, root))


def title_rollup_fanout(spark: SparkSession, root: str) -> DataFrame:
    return titles.title_rollup_fanout(_t(spark, root))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    return titles.rating_histogram(_t(spark, root))


def rating_eligible_pairs(spark: SparkSession, root: str) -> DataFrame:
    return titles.rating_eligible_pairs(_t(spark, root))


def public_users(spark: SparkSession, root: str) -> DataFrame:
    return accounts.public_users(_t(spark, root))


def overdue_users(spark: SparkSession, root: str) -> DataFrame:
    return accounts.overdue_users(_t(spark, root))


def inactive_users(spark: SparkSession, root: str) -> DataFrame:
    return accounts.inactive_users(_t(spark, root))


def arrears_report(spark: SparkSession, root: str) -> DataFrame:
    return accounts.arrears_report(_t(spark, root))


def arrears_totals(spark: SparkSession, root: str) -> DataFrame:
    return accounts.arrears_totals(_t(spark, root))


def lookup_users(spark: SparkSession, root: str) -> DataFrame:
    return accounts.lookup_users(_t(spark, root))


def active_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.active_accounts(_t(spark, root))


def loyal_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.loyal_accounts(_t(spark, root))


def active_referrals(spark: SparkSession, root: str) -> DataFrame:
    return accounts.active_referrals(_t(spark, root))


def users_paid_on(spark: SparkSession, root: str) -> DataFrame:
    return accounts.users_paid_on(_t(spark, root))


def next_charge(spark: SparkSession, root: str) -> DataFrame:
    return accounts.next_charge(_t(spark, root))


def users_by_city_plan(spark: SparkSession, root: str) -> DataFrame:
    return accounts.users_by_city_plan(_t(spark, root))


def pivot_users_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return accounts.pivot_users_by_plan(_t(spark, root))


def unpivot_users_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return accounts.unpivot_users_by_plan(_t(spark, root))


def account_activity(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_activity(_t(spark, root))


def preview(spark: SparkSession, root: str) -> DataFrame:
    return accounts.preview(_t(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.table_row_counts(_t(spark, root))


def revenue_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_plan(_t(spark, root))


def financial_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.financial_report(_t(spark, root))


def plan_revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    return revenue.plan_revenue_totals(_t(spark, root))


def city_collection_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return revenue.city_collection_efficiency(_t(spark, root))


def daily_revenue_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return revenue.daily_revenue_by_plan(_t(spark, root))


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_rollup(_t(spark, root))


def unpivot_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.unpivot_monthly_revenue(_t(spark, root))


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    return accounts.profile_table(_t(spark, root).plays)


def check_required(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_required(_t(spark, root))


def check_widths(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_widths(_t(spark, root))


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_rules(_t(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_t(spark, root))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_references(_t(spark, root))


def favorite_genre(spark: SparkSession, root: str) -> DataFrame:
    return recommend.favorite_genre(_t(spark, root))


def unseen_titles(spark: SparkSession, root: str) -> DataFrame:
    return recommend.unseen_titles(_t(spark, root))


def recommend_content(spark: SparkSession, root: str) -> DataFrame:
    return recommend.recommend_content(_t(spark, root))


def approx_viewers_by_title(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_viewers_by_title(_t(spark, root))


def approx_progress_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_progress_quantiles(_t(spark, root))


def approx_top_titles_by_month(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_titles_by_month(_t(spark, root))


def referral_networks(spark: SparkSession, root: str) -> DataFrame:
    return graph.referral_networks(_t(spark, root).users)


def rating_model(spark: SparkSession, root: str) -> DataFrame:
    return models.rating_model(_t(spark, root))


def churn_model(spark: SparkSession, root: str) -> DataFrame:
    return models.churn_model(_t(spark, root))


def generate_payments(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_payments(_t(spark, root))


def generate_ratings(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_ratings(_t(spark, root))


def generate_plays(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_plays(_t(spark, root))


def co_viewed_titles(spark: SparkSession, root: str) -> DataFrame:
    return coview.co_viewed_titles(_t(spark, root))


def account_briefing(spark: SparkSession, root: str) -> DataFrame:
    """Briefings on the accounts that the waiting requests name."""
    t = _t(spark, root)
    return support.account_briefing(t, t.account_requests)


def screen_limit_check(spark: SparkSession, root: str) -> DataFrame:
    return support.screen_limit_check(_t(spark, root))


def viewing_retention(spark: SparkSession, root: str) -> DataFrame:
    return support.viewing_retention(_t(spark, root))


def moderation_report(spark: SparkSession, root: str) -> DataFrame:
    return support.moderation_report(_t(spark, root))


def continue_watching(spark: SparkSession, root: str) -> DataFrame:
    return series.continue_watching(_t(spark, root))


def episode_dropoff(spark: SparkSession, root: str) -> DataFrame:
    return series.episode_dropoff(_t(spark, root))


def missed_parts(spark: SparkSession, root: str) -> DataFrame:
    return stories.missed_parts(_t(spark, root))


def revenue_by_title(spark: SparkSession, root: str) -> DataFrame:
    return billing.revenue_by_title(_t(spark, root))
