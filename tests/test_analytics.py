"""Approximate reports, referral networks and learned models, checked against brute force."""

from collections import defaultdict

import pytest
from conftest import duck

from cinelytics.operators import graph, models, sketches
from cinelytics.sources.tables import Tables


@pytest.mark.parametrize("root_name", ["small", "odd"])
def test_viewer_estimates_within_bounds(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    got = {r.content_id: r.viewers_estimate for r in sketches.approx_viewers_by_title(Tables.load(spark, root)).collect()}
    true = dict(duck(root).execute("SELECT content_id, count(DISTINCT profile_id) FROM plays GROUP BY 1").fetchall())
    assert set(got) == set(true)
    for k, v in true.items():
        assert abs(got[k] - v) <= max(2, 0.1 * v)


def test_quantiles_within_rank_error(spark, small):
    rows = sketches.approx_progress_quantiles(Tables.load(spark, small)).collect()
    con = duck(small)
    for r in rows:
        values = sorted(float(v) for (v,) in con.execute(
            "SELECT progress_pct FROM (SELECT DISTINCT * FROM plays) WHERE progress_pct IS NOT NULL AND device = ?",
            [r.device]).fetchall())
        assert r.plays == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            at_or_below = sum(v <= est for v in values) / len(values)
            below = sum(v < est for v in values) / len(values)
            assert below - 0.01 <= q <= at_or_below + 0.01


def test_heavy_titles_by_month(spark, small):
    got = {(r.play_month, r.content_id): r.plays_estimate
           for r in sketches.approx_top_titles_by_month(Tables.load(spark, small)).collect()}
    rows = duck(small).execute(
        "SELECT date_trunc('month', started_at)::DATE m, content_id, count(*) n, sum(count(*)) OVER (PARTITION BY 1) "
        "FROM (SELECT DISTINCT * FROM plays) GROUP BY 1, 2").fetchall()
    totals = defaultdict(int)
    for m, _, n, _ in rows:
        totals[m] += n
    for m, c, n, _ in rows:
        share = n / totals[m]
        if share >= 0.02:
            assert got[(m, c)] == n
        if share < 0.01:
            assert (m, c) not in got


def _brute_networks(users):
    ids = {u for u, _ in users}
    parent = dict(users)
    adj = defaultdict(set)
    for u, r in users:
        if r is not None and r != u and r in ids:
            adj[u].add(r)
            adj[r].add(u)
    comp = {}
    for u in ids:
        if u in comp:
            continue
        stack, seen = [u], {u}
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            comp[x] = min(seen)
    depth = {}
    for u in ids:
        d, x, visited = 0, u, set()
        while parent.get(x) is not None and parent[x] in ids:
            if x in visited:
                d = None
                break
            visited.add(x)
            x = parent[x]
            d += 1
        depth[u] = d
    return comp, depth


@pytest.mark.parametrize("root_name", ["small", "odd"])
def test_referral_networks_match_brute_force(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    users = Tables.load(spark, root).users
    comp, depth = _brute_networks([(r.user_id, r.referrer_id) for r in users.select("user_id", "referrer_id").collect()])
    sizes = defaultdict(int)
    for v in comp.values():
        sizes[v] += 1
    rows = graph.referral_networks(users).collect()
    assert len(rows) == len(comp)
    for r in rows:
        assert r.network_id == comp[r.user_id]
        assert r.network_size == sizes[comp[r.user_id]]
        assert r.depth == depth[r.user_id], r


def test_rating_model_beats_the_mean(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables.load(spark, root)
    out = models.rating_model(t).collect()
    data = models.latest_ratings(t)
    train = data.where("rating_id % 10 != 0").agg({"stars": "avg"}).first()[0]
    assert out and all(1.0 <= r.predicted <= 5.0 for r in out)
    rmse = (sum((r.predicted - r.stars) ** 2 for r in out) / len(out)) ** 0.5
    base = (sum((train - r.stars) ** 2 for r in out) / len(out)) ** 0.5
    assert rmse <= base + 0.02
    assert len(out) == data.where("rating_id % 10 = 0").count()


def test_churn_model_auc(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = models.churn_model(Tables.load(spark, root)).collect()
    pos = [r.score for r in rows if r.label == 1]
    neg = [r.score for r in rows if r.label == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.75


@pytest.mark.parametrize("root_name", ["small", "odd"])
def test_co_viewed_titles_match_pair_count(spark, request, root_name):
    from conftest import assert_same

    from cinelytics.operators import coview

    root = request.getfixturevalue(root_name)
    got = coview.co_viewed_titles(Tables.load(spark, root), block=16, pairs_per_group=300)
    assert_same(got, duck(root), coview.CO_VIEWED_TITLES_SQL)


@pytest.mark.parametrize("most_listed", [0, 3])
def test_co_viewed_titles_of_profiles_with_many_titles(spark, small, most_listed):
    from conftest import assert_same

    from cinelytics.operators import coview

    got = coview.co_viewed_titles(Tables.load(spark, small), block=16, pairs_per_group=30, most_listed=most_listed)
    assert_same(got, duck(small), coview.CO_VIEWED_TITLES_SQL)


def test_co_viewed_titles_copy_no_watched_pair_to_title_blocks(spark):
    from cinelytics.operators import coview

    # Made-up plays: 200 profiles that each finish two neighbouring titles of 200.
    rows = [(p, (p + i) % 200) for p in range(200) for i in (0, 1)] * 2
    plays = spark.createDataFrame(rows, "profile_id bigint, content_id bigint").selectExpr("*", "100 AS progress_pct")
    t = Tables(spark, frames={"plays": plays, "profiles": spark.range(200).withColumnRenamed("id", "profile_id")})
    got = coview.co_viewed_titles(t, min_shared=1, block=1)
    assert "FlatMapGroupsInPandas" not in got._jdf.queryExecution().toString()
    assert {(r.content_id, r.neighbor_id, r.shared) for r in got.collect()} == {
        (a, b % 200, 1) for a in range(200) for b in (a + 1, a + 199)
    }


def test_ranks_within_equals_row_number(spark, small):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from cinelytics.operators.numbering import ranks_within

    t = Tables.load(spark, small)
    df = t.plays.select("device", "play_id", "progress_pct").dropDuplicates(["play_id"])
    order = [F.col("progress_pct").desc_nulls_last(), F.col("play_id").asc()]
    want_df = df.withColumn("rank", F.row_number().over(Window.partitionBy("device").orderBy(*order)))
    want = {(r.play_id, r.rank) for r in want_df.collect()}
    assert {(r.play_id, r.rank) for r in ranks_within(df, ["device"], order).collect()} == want


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_scan_within_equals_window(spark, request, scale):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from cinelytics.operators.numbering import scan_within

    t = Tables.load(spark, request.getfixturevalue(scale))
    df = t.plays.select("device", "play_id", "episode_id", "progress_pct").dropDuplicates(["play_id"])
    sums = {"done_before": (F.col("progress_pct") >= 90).cast("int")}
    lasts = {"episode_before": F.col("episode_id")}
    cols = ["play_id", "done_before", "episode_before"]
    before = Window.partitionBy("device").orderBy("play_id").rowsBetween(Window.unboundedPreceding, -1)
    by_window = df.select(
        "play_id", F.coalesce(F.sum(sums["done_before"]).over(before), F.lit(0)),
        F.last("episode_id", ignorenulls=True).over(before),
    )
    by_chunks = scan_within(df, "device", "play_id", sums, lasts, partitions=7).select(*cols)
    assert sorted(map(tuple, by_chunks.collect())) == sorted(map(tuple, by_window.collect()))


def test_long_referral_chain_settles(spark):
    # Made-up accounts for this test: a chain of 200 referrals, a self-referral and a 2-cycle.
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 201)] + [(500, 500), (600, 601), (601, 600)]
    users = spark.createDataFrame(rows, "user_id bigint, referrer_id bigint")
    got = {r.user_id: (r.network_id, r.network_size, r.depth) for r in graph.referral_networks(users).collect()}
    assert all(got[i] == (1, 200, i - 1) for i in range(1, 201))
    assert got[500] == (500, 1, None)
    assert got[600][:2] == (600, 2) and got[600][2] is None and got[601] == (600, 2, None)
