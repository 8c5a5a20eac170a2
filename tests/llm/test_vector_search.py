"""Nearest neighbours against brute force, over vectors made up for the test."""

import numpy as np

from cinelytics.llm.vector_search import nearest_neighbours


def brute(rows, queries, nearest):
    fine = {(i, tuple(v)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    out = {}
    for q, v in fine:
        if q in queries:
            near = [(-float(np.dot(np.float64(np.float32(v)), np.float64(np.float32(w)))), i) for i, w in fine if i != q]
            out[q] = sorted(near)[:nearest]
    return out


def test_recall_and_odd_vectors(spark):
    random = np.random.default_rng(4)
    rows = [(i, [float(x) for x in np.float32(random.normal(size=16) * random.uniform(0.5, 2))]) for i in range(1500)]
    rows[3] = (3, [8 * x for x in rows[3][1]])  # its copies are nearest to it
    rows += [(2000 + i, rows[3][1]) for i in range(60)]  # many equal vectors
    rows += [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [None] * 16), (3, rows[3][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0 or vec_id = 3"), 10).collect():
        got.setdefault(r.query_id, []).append((r["rank"], -r.score, r.vec_id))
    want = brute(rows, {i for i, _ in rows if i % 20 == 0 or i == 3}, 10)
    assert got.keys() == want.keys()
    hits = [len({i for _, _, i in got[q]} & {i for _, i in want[q]}) for q in want]
    assert np.mean(hits) / 10 >= 0.95
    assert [i for _, _, i in sorted(got[3])] == list(range(2000, 2010))
    assert all([r for r, _, _ in sorted(got[q])] == list(range(1, 11)) for q in got)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert nearest_neighbours(one, one).count() == 0
    assert nearest_neighbours(one.where("false"), one).count() == 0
