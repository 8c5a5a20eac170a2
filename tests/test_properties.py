"""Subtotals equal the sums of their details, whatever the data holds (nulls included)."""

from collections import defaultdict

import pytest

from cinelytics.operators import revenue
from cinelytics.sources.tables import Tables


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_revenue_rollup_subtotals_add_up(spark, request, scale):
    rows = revenue.revenue_rollup(Tables.load(spark, request.getfixturevalue(scale))).collect()
    details = [r for r in rows if (r.g_city, r.g_plan) == (0, 0)]
    subtotals = {r.city: r for r in rows if (r.g_city, r.g_plan) == (0, 1)}
    grand = [r for r in rows if (r.g_city, r.g_plan) == (1, 1)]
    assert len(grand) == 1
    per_city = defaultdict(lambda: [0, 0, 0])
    for r in details:
        acc = per_city[r.city]
        acc[0] += r.payments
        acc[1] += r.successful
        acc[2] += r.revenue
    assert set(per_city) == set(subtotals)
    for city, (payments, successful, money) in per_city.items():
        sub = subtotals[city]
        assert (sub.payments, sub.successful, sub.revenue) == (payments, successful, money)
    total = grand[0]
    assert total.payments == sum(r.payments for r in details)
    assert total.successful == sum(r.successful for r in details)
    assert total.revenue == sum(r.revenue for r in details)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_gates_judge_every_arriving_row_once(spark, request, scale):
    from cinelytics.operators import gates

    t = Tables.load(spark, request.getfixturevalue(scale))
    cases = [
        (t.once("plays"), gates.gate_plays(t.once("plays"), t.profiles, t.users)),
        (t.profiles, gates.gate_profiles(t.profiles, t.users, t.plans)),
        (t.once("ratings"), gates.gate_ratings(t.once("ratings"), t.plays, t.content)),
    ]
    for batch, judged in cases:
        rows = judged.select("accepted", "error_code").collect()
        assert len(rows) == batch.count()
        assert all((r.error_code is None) == r.accepted for r in rows)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_plays_cube_margins_add_up(spark, request, scale):
    from cinelytics.operators import viewing

    rows = viewing.plays_cube(Tables.load(spark, request.getfixturevalue(scale))).collect()
    details = [r for r in rows if (r.g_category, r.g_device) == (0, 0)]
    for flags, key in (((0, 1), "category_name"), ((1, 0), "device")):
        margins = {getattr(r, key): r for r in rows if (r.g_category, r.g_device) == flags}
        sums = defaultdict(lambda: [0, 0])
        for r in details:
            sums[getattr(r, key)][0] += r.plays
            sums[getattr(r, key)][1] += r.full_plays
        assert {k: (m.plays, m.full_plays) for k, m in margins.items()} == {k: tuple(v) for k, v in sums.items()}
    (total,) = [r for r in rows if (r.g_category, r.g_device) == (1, 1)]
    assert (total.plays, total.full_plays) == (sum(r.plays for r in details), sum(r.full_plays for r in details))
