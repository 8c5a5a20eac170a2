"""Cascading deletes agree with a row-by-row computation of the same rules."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cinelytics.operators.cascade import cascade_delete, cascade_delete_suspended, delete_with_children
from cinelytics.schema import TABLE_COLUMNS, schema_of
from cinelytics.sources.tables import Tables


def _rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def _expected_users(t, roots):
    users = _rows(t.users, "user_id", "referrer_id")
    profiles = _rows(t.profiles, "profile_id", "user_id")
    payers = {u for (u,) in _rows(t.payments, "user_id")}
    accepted = set(roots)
    while True:
        refused = {r for r in accepted if r in payers}
        refused |= {ref for uid, ref in users if ref in accepted and uid not in accepted}
        if not refused:
            break
        accepted -= refused
    owner = {p: u for p, u in profiles if u in accepted}
    removed = {r: 0 for r in accepted}
    for uid, _ in users:
        if uid in accepted:
            removed[uid] += 1
    for _, u in profiles:
        if u in accepted:
            removed[u] += 1
    for name in ("plays", "ratings", "favorites"):
        for (p,) in _rows(t.table(name), "profile_id"):
            if p in owner:
                removed[owner[p]] += 1
    return {r: (r in accepted, removed.get(r, 0)) for r in roots}


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_cascade_from_accounts(spark, request, scale):
    t = Tables.load(spark, request.getfixturevalue(scale))
    keys = t.users.where(F.col("status").isin("SUSPENDED", "INACTIVE")).select("user_id")
    roots = [k for (k,) in _rows(keys, "user_id")]
    change = cascade_delete(t, "users", keys)
    got = {r.root_id: (r.deleted, r.rows_removed) for r in change.outcomes.collect()}
    assert got == _expected_users(t, roots)
    kept_users = {u for (u,) in _rows(change.tables["users"], "user_id")}
    gone = {r for r, (deleted, _) in got.items() if deleted}
    assert not gone & kept_users
    assert not {u for (u,) in _rows(change.tables["profiles"], "user_id")} & gone
    assert not {r for (r,) in _rows(change.tables["users"], "referrer_id")} & gone


def test_cascade_from_titles(spark, odd):
    t = Tables.load(spark, odd)
    keys = t.content.select("content_id")
    change = cascade_delete(t, "content", keys)
    played = {c for (c,) in _rows(t.plays, "content_id")}
    removed = {}
    for name in ("content", "content_genres", "ratings", "favorites"):
        for (c,) in _rows(t.table(name), "content_id"):
            if c not in played:
                removed[c] = removed.get(c, 0) + 1
    want = {c: (c not in played, removed.get(c, 0)) for (c,) in _rows(keys, "content_id")}
    got = {r.root_id: (r.deleted, r.rows_removed) for r in change.outcomes.collect()}
    assert got == want
    per_table = {r.table_name: r.rows_removed for r in change.extra["removed"].collect()}
    assert per_table["content"] == sum(1 for c, (d, _) in want.items() if d)


def test_refused_account_keeps_its_referrer(spark, small):
    base = Tables.load(spark, small)
    # Made-up accounts: 1 referred 2, which has a payment; nothing holds 3.
    users = base.users.limit(3).collect()
    rows = [u.asDict() | {"user_id": i + 1, "status": "SUSPENDED", "referrer_id": 1 if i == 1 else None} for i, u in enumerate(users)]
    payment = base.payments.limit(1).withColumn("user_id", F.lit(2).cast("bigint"))
    t = base.with_tables(users=spark.createDataFrame(rows, base.users.schema), payments=payment)
    change = cascade_delete_suspended(t)
    assert {r.user_id: r.deleted for r in change.outcomes.collect()} == {1: False, 2: False, 3: True}
    assert {(r.user_id, r.referrer_id) for r in change.tables["users"].collect()} == {(1, None), (2, 1)}


# Who refers to whom in the made-up tables below: the child's column, its parent, whether deletion cascades.
LINKS = {
    "seasons": [("content_id", "content", True)], "episodes": [("season_id", "seasons", True)], "profiles": [("user_id", "users", True)],
    "plays": [("profile_id", "profiles", True), ("content_id", "content", False), ("episode_id", "episodes", False)],
    "content_links": [("source_id", "content", True), ("target_id", "content", False)],
    "payments": [("user_id", "users", False)], "users": [("referrer_id", "users", False)], "content": [],
    "reports": [("content_id", "content", False), ("reporter_id", "users", False), ("moderator_id", "users", False)],
}
KEYS = {"seasons": "season_id", "episodes": "episode_id", "profiles": "profile_id", "users": "user_id", "content": "content_id"}


def _made_up(base, pick):
    """A few rows of every table that refer to one another at random; ids start at `base`."""
    some = lambda n: [base + i for i in range(n)]
    any_of = lambda ids, chance=1.0: pick.choice(ids) if pick.random() < chance else None
    titles, seasons, episodes, users, profiles = some(3), some(3), some(4), some(3), some(3)
    return {
        "content": [{"content_id": c} for c in titles],
        "seasons": [{"season_id": s, "content_id": any_of(titles)} for s in seasons],
        "episodes": [{"episode_id": e, "season_id": any_of(seasons)} for e in episodes],
        "users": [{"user_id": u, "referrer_id": any_of(users, 0.6)} for u in users],
        "profiles": [{"profile_id": p, "user_id": any_of(users)} for p in profiles],
        "plays": [{"play_id": base + i, "profile_id": any_of(profiles), "content_id": any_of(titles), "episode_id": any_of(episodes, 0.7)} for i in range(2)],
        "content_links": [{"source_id": any_of(titles), "target_id": any_of(titles)} for _ in range(pick.randint(0, 2))],
        "payments": [{"payment_id": base, "user_id": any_of(users)}] * (pick.random() < 0.3),
        "reports": [{"report_id": base, "content_id": any_of(titles), "reporter_id": any_of(users)}] * (pick.random() < 0.2),
    }


def _gone(rows, roots):
    """Rows that go with the roots (table, position), or None if a row that stays points at one of them."""
    gone = {(t, i) for t, own in rows.items() if t in KEYS for i, r in enumerate(own) if (t, r[KEYS[t]]) in roots}
    while True:
        keys = {(t, rows[t][i][KEYS[t]]) for t, i in gone if t in KEYS}
        more = {(t, i) for t, links in LINKS.items() for i, r in enumerate(rows[t]) if any(down and (p, r.get(c)) in keys for c, p, down in links)}
        if more <= gone:
            break
        gone |= more
    held = any((p, r.get(c)) in keys for t, links in LINKS.items() for i, r in enumerate(rows[t]) if (t, i) not in gone for c, p, _ in links)
    return None if held else gone


def test_roots_of_several_tables_equal_a_search_over_all_sets(spark):
    pick = random.Random(4)
    worlds = [_made_up(100 * i, pick) for i in range(60)]
    frames = {}
    for name in TABLE_COLUMNS:
        columns = [c for c, _ in TABLE_COLUMNS[name]]
        frames[name] = spark.createDataFrame([tuple(r.get(c) for c in columns) for w in worlds for r in w.get(name, [])], schema_of(name))
    keys = {name: frames[name].where(f"{KEYS[name]} % 100 < 2") for name in ("content", "seasons", "users")}
    want = {}
    for rows in worlds:
        roots = [(t, r[KEYS[t]]) for t in keys for r in rows[t] if r[KEYS[t]] % 100 < 2]
        best = next(s for n in range(len(roots), -1, -1) for s in combinations(roots, n) if _gone(rows, set(s)) is not None)
        want |= {root: (root in best, len(_gone_below(rows, root)) if root in best else 0) for root in roots}
    change = delete_with_children(Tables(spark, None, frames), keys)
    got = {(r.table_name, r.row_id): (r.deleted, r.rows_removed) for r in change.outcomes.collect()}
    assert got == want
    assert {True, False} == {deleted for deleted, _ in got.values()}
    after = Tables(spark, None, frames | change.tables)
    assert delete_with_children(after, keys).outcomes.where("deleted").count() == 0


def _gone_below(rows, root):
    """The root and all rows below it, whoever points at them."""
    free = {t: [{c: v for c, v in r.items() if c == KEYS.get(t) or any(c == l and down for l, _, down in LINKS[t])} for r in own] for t, own in rows.items()}
    return _gone(free, {root})
