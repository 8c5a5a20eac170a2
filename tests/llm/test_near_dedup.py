"""Near-duplicate classes against all-pairs similarity, over small made-up texts."""

import random

import numpy as np

from cinelytics.llm.darts import signatures
from cinelytics.llm.near_dedup import keep_one_of_each, near_duplicates


def classes(docs, least=0.8):
    sets = []
    for _, t in docs:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and both >= least * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for (i, _), g in zip(docs, group):
        first[g] = min(first.get(g, i), i)
    return {i: first[g] for (i, _), g in zip(docs, group)}


def test_classes_equal_those_of_all_pairs(spark):
    # All texts are made up for the test.
    pick = random.Random(6)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(4))
    docs = [(0, None), (1, ""), (2, "one two"), (3, "ONE two"), (4, "one two three"), (5, ""), (6, "5")]
    while len(docs) < 260:
        text = [word() for _ in range(pick.randint(20, 200))]
        for _ in range(pick.choice([1, 2, 3, 30])):
            copy = list(text)
            for _ in range(pick.randint(0, 3)):
                copy[pick.randrange(len(copy))] = word()
            docs.append((len(docs), " ".join(copy)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates(table).collect()}
    want = classes(docs)
    assert got == want
    assert sorted(r.doc_id for r in keep_one_of_each(table).collect()) == sorted(set(want.values()))


def test_chains_of_revisions_stay_whole(spark):
    # All texts are made up for the test. Only neighbours in a chain are similar enough.
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(5))
    docs = []
    for _ in range(15):
        text = [word() for _ in range(58)]
        for _ in range(40):
            docs.append((len(docs), " ".join(text)))
            text[pick.randrange(5, 53)] = word()
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {i: i - i % 40 for i, _ in docs} == classes(docs)


def test_signatures_estimate_weighted_similarity():
    elements = np.arange(1, 6, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    rows = signatures(np.r_[elements, elements], np.array([0, 5, 10]), 4000, np.array([1, 2, 3, 0.5, 1, 1, 1, 3, 0.25, 2]))
    assert abs((rows[0] == rows[1]).mean() - 6.25 / 8.5) < 0.04
