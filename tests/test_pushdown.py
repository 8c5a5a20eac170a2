"""Filters of the fact reports reach the Parquet scan, below the removal of repeated rows."""

import re

import pytest

from cinelytics.operators import revenue, viewing
from cinelytics.sources.tables import Tables

CASES = {
    "started_at": viewing.consumption_report,
    "paid_at": revenue.daily_revenue_by_plan,
    "period_month": revenue.revenue_by_plan,
    "period_year": revenue.unpivot_monthly_revenue,
    "profile_id": lambda t: viewing.profile_history(t, [7]),
}


@pytest.mark.parametrize("column", CASES)
def test_filter_reaches_the_scan(spark, small, column):
    plan = CASES[column](Tables.load(spark, small))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert any(re.search(rf"(GreaterThan\w*|EqualTo|In)\({column},", p) for p in pushed), pushed
