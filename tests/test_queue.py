"""The whole queue equals its requests applied one at a time (a plain-Python replay)."""

import re

import pytest

from cinelytics.operators import queue
from cinelytics.sources.tables import Tables

EMAIL = re.compile(r"^.+@.+\..+$")


def replay(t):
    users = {r.user_id: r.asDict() for r in t.users.collect()}
    plans = {r.plan_id: r.asDict() for r in t.plans.collect()}
    profiles = {r.profile_id: r.user_id for r in t.profiles.collect()}
    next_user = max(users) if users else 0
    out = {}
    for r in sorted(t.account_requests.collect(), key=lambda r: r.seq):
        if r.kind == "REGISTER":
            taken = r.email is not None and any(u["email"] == r.email for u in users.values())
            if taken:
                code = -20001
            elif r.plan_id not in plans:
                code = -20002
            elif None in (r.user_name, r.email, r.birth_date, r.city):
                code = -1400
            elif len(r.user_name) > 50 or (r.phone is not None and len(r.phone) > 20) or len(r.city) > 50:
                code = -12899
            elif not EMAIL.match(r.email):
                code = -2290
            elif r.referrer_id is not None and r.referrer_id not in users:
                code = -2291
            else:
                code = None
            uid = None
            if code is None:
                next_user += 1
                uid = next_user
                users[uid] = {"user_id": uid, "email": r.email, "plan_id": r.plan_id}
                profiles[("new", uid)] = uid
            out[r.seq] = (code is None, code, uid)
        elif r.kind == "CHANGE_PLAN":
            if r.user_id not in users or r.plan_id not in plans:
                out[r.seq] = (False, 100, r.user_id)
                continue
            n = sum(1 for owner in profiles.values() if owner == r.user_id)
            if n > plans[r.plan_id]["max_profiles"]:
                out[r.seq] = (False, -20003, r.user_id)
                continue
            users[r.user_id]["plan_id"] = r.plan_id
            out[r.seq] = (True, None, r.user_id)
        else:
            holders = [u for u, row in users.items() if r.email is not None and row["email"] == r.email]
            if len(holders) != 1:
                out[r.seq] = (False, 100, None)
                continue
            gone = holders[0]
            del users[gone]
            profiles = {p: o for p, o in profiles.items() if o != gone}
            out[r.seq] = (True, None, gone)
    return out, users


@pytest.mark.parametrize("root_name", ["small", "odd"])
def test_queue_equals_one_by_one(spark, request, root_name):
    t = Tables.load(spark, request.getfixturevalue(root_name))
    want, final_users = replay(t)
    change = queue.apply_account_requests(t)
    got = {r.seq: (r.accepted, r.error_code, r.user_id) for r in change.outcomes.collect()}
    assert got == want
    stored = {r.user_id: r.plan_id for r in change.tables["users"].collect()}
    assert stored == {u: row["plan_id"] for u, row in final_users.items()}


def test_interleaved_requests(spark, small):
    import datetime as dt

    from cinelytics.schema import schema_of

    base = Tables.load(spark, small)
    users = base.users.orderBy("user_id").limit(3).collect()
    a, b, c = users[0], users[1], users[2]
    when = dt.datetime(2026, 6, 28)
    born = dt.date(1990, 1, 1)
    top = max(r.user_id for r in base.users.select("user_id").collect())
    # Made-up requests for this test: one address registered, erased and registered again.
    rows = [
        (1, "ERASE", when, None, a.email, None, None, None, None, None, None),
        (2, "REGISTER", when, None, a.email, "Ana Test", None, born, "Cali", 1, None),
        (3, "REGISTER", when, None, a.email, "Ana Again", None, born, "Cali", 2, None),
        (4, "ERASE", when, None, a.email, None, None, None, None, None, None),
        (5, "REGISTER", when, None, a.email, "Ana Third", None, born, "Cali", 3, None),
        (6, "CHANGE_PLAN", when, a.user_id, None, None, None, None, None, 2, None),
        (7, "REGISTER", when, None, "new.person@example.org", "x" * 60, None, born, "Cali", 1, None),
        (8, "REGISTER", when, None, "new.person@example.org", "Short", None, born, "Cali", 1, None),
        (9, "ERASE", when, None, "nobody@example.org", None, None, None, None, None, None),
        (10, "CHANGE_PLAN", when, b.user_id, None, None, None, None, None, 99, None),
        (11, "ERASE", when, None, c.email, None, None, None, None, None, None),
        (12, "CHANGE_PLAN", when, c.user_id, None, None, None, None, None, 1, None),
        # Referrers: erased before, created within the queue, not yet created, and created but erased.
        (13, "REGISTER", when, None, "by.c@example.org", "By C", None, born, "Cali", 1, c.user_id),
        (14, "REGISTER", when, None, "by.new@example.org", "By New", None, born, "Cali", 1, top + 3),
        (15, "REGISTER", when, None, "by.later@example.org", "By Later", None, born, "Cali", 1, top + 5),
        (16, "REGISTER", when, None, "by.gone@example.org", "By Gone", None, born, "Cali", 1, top + 1),
        (17, "REGISTER", when, None, "by.newer@example.org", "By Newer", None, born, "Cali", 1, top + 4),
    ]
    reqs = spark.createDataFrame(rows, schema_of("account_requests"))
    t = base.with_tables(account_requests=reqs)
    want, _ = replay(t)
    got = {r.seq: (r.accepted, r.error_code, r.user_id) for r in queue.apply_account_requests(t).outcomes.collect()}
    assert got == want
    assert got[2] == (True, None, top + 1) and got[3][1] == -20001 and got[4] == (True, None, top + 1)
    assert got[5] == (True, None, top + 2) and got[6][1] == 100 and got[7][1] == -12899 and got[8][0]
    assert [got[seq][1] for seq in range(13, 18)] == [-2291, None, -2291, -2291, None]


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_email_timeline_does_not_depend_on_the_number_of_chunks(spark, request, scale):
    t = Tables.load(spark, request.getfixturevalue(scale))
    cols = ["seq", "accepted", "error_code", "erases_seq", "erases_user"]
    usual, got = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for chunks in (1, 13):  # a single chunk holds every address whole
            spark.conf.set("spark.sql.shuffle.partitions", chunks)
            got.append(sorted(map(tuple, queue.email_timeline(t, t.account_requests).select(*cols).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert got[0] == got[1]


def test_hot_address_resolved_in_chunks(spark, small):
    import datetime as dt

    from cinelytics.schema import schema_of

    base = Tables.load(spark, small)
    holder = base.users.orderBy("user_id").first()
    when = dt.datetime(2026, 6, 29)
    born = dt.date(1985, 5, 5)
    # Made-up queue for this test: one address receives hundreds of registrations and erasures
    # (with invalid and repeated requests mixed in), so it spans several range chunks.
    rows = []
    for seq in range(1, 301):
        if seq % 7 == 0:
            rows.append((seq, "REGISTER", when, None, holder.email, "y" * 70, None, born, "Pasto", 1, None))
        elif seq % 3 == 0:
            rows.append((seq, "ERASE", when, None, holder.email, None, None, None, None, None, None))
        else:
            rows.append((seq, "REGISTER", when, None, holder.email, f"Hot {seq}", None, born, "Pasto", 1 + seq % 3, None))
    rows.append((301, "REGISTER", when, None, "quiet@example.org", "Quiet", None, born, "Pasto", 2, None))
    rows.append((302, "ERASE", when, None, "quiet@example.org", None, None, None, None, None, None))
    t = base.with_tables(account_requests=spark.createDataFrame(rows, schema_of("account_requests")))
    want, _ = replay(t)
    change = queue.apply_account_requests(t)
    got = {r.seq: (r.accepted, r.error_code, r.user_id) for r in change.outcomes.collect()}
    assert got == want
