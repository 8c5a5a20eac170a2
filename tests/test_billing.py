"""Settled billing periods and revenue by title. All payments and plays written here are made up."""

import datetime as dt

import pytest
from conftest import data_dir, duck

from cinelytics.operators import billing, lifecycle
from cinelytics.schema import schema_of
from cinelytics.sources.tables import Tables
from cinelytics.sources.versions import TableStore

DAY = dt.datetime(2026, 3, 1)


def payments(spark, *rows):
    """Payments from (payment_id, user_id, amount, status, period_month), a day apart."""
    full = [(i, u, DAY + dt.timedelta(days=n), a, "PSE", s, m, 2026) for n, (i, u, a, s, m) in enumerate(rows)]
    return spark.createDataFrame(full, "payment_id long, user_id long, paid_at timestamp_ntz, amount int, method string, status string, "
                                 "period_month int, period_year int").selectExpr(
        *[f"cast({f.name} as {f.dataType.simpleString()}) {f.name}" for f in schema_of("payments")])


def test_settling_periods(spark, small):
    t = Tables.load(spark, small)
    active = [r.user_id for r in t.users.where("status = 'ACTIVE'").orderBy("user_id").take(2)]
    idle = t.users.where("status <> 'ACTIVE'").first().user_id
    a, b = active
    t = t.with_tables(payments=payments(
        spark, (1, a, 10, "FAILED", 1), (2, a, 12, "FAILED", 1), (3, a, 5, "FAILED", 2), (4, a, 5, "PENDING", 2), (5, b, 7, "SUCCESS", 1),
        (6, b, 8, "SUCCESS", 1), (7, b, 9, "SUCCESS", 1), (8, b, 0, "FAILED", 3), (9, idle, 4, "FAILED", 1), (10, idle, 4, "SUCCESS", 2),
        (11, idle, 6, "SUCCESS", 2), (12, -5, 6, "FAILED", 2), (13, a, 6, "FAILED", 13),
    ).union(payments(spark, (1, a, 10, "FAILED", 1))))
    change = billing.settle_billing_periods(t)
    found = {(r.user_id, r.period_month): (r.action, r.payments, int(r.amount), r.error_code) for r in change.outcomes.collect()}
    assert found == {
        (a, 1): ("charge", 1, 12, None), (b, 1): ("refund", 2, 17, None), (b, 3): ("charge", 0, 0, -20020), (idle, 2): ("refund", 1, 6, None),
    }
    after = {r.payment_id: (r.user_id, r.status, int(r.amount)) for r in change.tables["payments"].collect()}
    assert len(after) == 14 and after[14] == (a, "SUCCESS", 12)
    assert {i for i, row in after.items() if row[1] == "REFUNDED"} == {6, 7, 11}
    paid = {r.user_id for r in change.tables["users"].where("last_paid_at = timestamp_ntz'2026-07-01 00:00:00'").collect()}
    assert a in paid and b not in paid
    assert [r.user_id for r in billing.settle_billing_periods(t, user_ids=[b, idle]).outcomes.where("error_code is null").distinct().orderBy("user_id").collect()] == sorted([b, idle])


def test_settling_twice_changes_nothing_more(spark, odd, tmp_path):
    """Stored payments: untouched files stay part of the new version, and a rerun only repeats what can't be charged."""
    t = Tables.load(spark, odd)
    t.payments.repartitionByRange(4, "payment_id").write.parquet(f"{tmp_path}/before/payments")
    t = t.with_paths({"payments": [f"{tmp_path}/before/payments"]})
    lifecycle.write_change(billing.settle_billing_periods(t), f"{tmp_path}/after", t)
    stored = TableStore(spark, f"{tmp_path}/after")
    again = billing.settle_billing_periods(t.with_paths({n: stored.paths(n) for n in ("users", "payments")}))
    assert again.outcomes.where("error_code is null").isEmpty()
    ids = lambda df: df.select("payment_id").distinct().count()
    new = stored.read("payments").where("paid_at = timestamp_ntz'2026-07-01 00:00:00' and method = 'credit_card'").join(t.payments, "payment_id", "left_anti")
    assert ids(stored.read("payments")) == ids(t.payments) + new.count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revenue_by_title(spark, scale):
    t = Tables.load(spark, data_dir(scale))
    got = {r.content_id: (r.revenue, r.accounts) for r in billing.revenue_by_title(t).collect()}
    want = {c: (v, n) for c, v, n in duck(data_dir(scale)).execute(billing.REVENUE_BY_TITLE_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(got[c][1] == want[c][1] and got[c][0] == pytest.approx(want[c][0]) for c in want)
    total = t.once("payments").where("status = 'SUCCESS'").selectExpr("double(sum(amount))").first()[0]
    assert sum(v for v, _ in got.values()) == pytest.approx(total)
