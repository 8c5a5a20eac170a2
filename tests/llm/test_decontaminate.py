"""Benchmark overlap against a word-by-word search over small made-up texts."""

import random
import re

from cinelytics.llm.decontaminate import benchmark_hits, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlap(text, items, window=13):
    mine, hit, found = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        size = min(len(theirs), window)
        cut = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for at in range(len(mine) - size + 1):
            if tuple(mine[at : at + size]) in cut:
                hit.update(range(at, at + size))
                found.add(str(item_id))
    return len(mine), len(hit), sorted(found)


def test_hits_match_a_search_by_words(spark):
    # All texts are made up for the test.
    pick = random.Random(5)
    line = lambda n: " ".join(pick.choice(["oak", "Elm", "ash", "fir", "élan", "7", "yew"]) for _ in range(n))
    items = [(1, line(20)), (2, line(13)), (3, line(12)), (4, "One two"), (5, ""), (6, None), (7, "!?"), (8, "One two")]
    docs = [(None, None), (0, ""), (1, "ONE,two"), (1, "ONE,two"), (2, items[0][1] + " " + line(300)), (3, line(40) + items[2][1])]
    docs += [(i, line(pick.randint(0, 60)) + "\n" + words_of(pick, items) + " " + line(pick.randint(0, 900))) for i in range(4, 60)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(((r.doc_id or -1, r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(table, bench).collect()), key=repr)
    want = sorted(((i or -1, *overlap(t, items)) for i, t in docs), key=repr)
    assert got == want
    kept = drop_contaminated(table, bench)
    clean = [(i, t) for i, t in docs if not (o := overlap(t, items))[1] or 20 * o[1] < o[0]]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(clean, key=repr)


def words_of(pick, items):
    """Part of a random item's text."""
    text = words(pick.choice(items)[1])
    start = pick.randint(0, 8)
    return " ".join(text[start : start + pick.randint(1, 20)])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id string")
    some = spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, item_id string")
    assert benchmark_hits(none, some).count() == 0
    assert benchmark_hits(some, none).collect()[0].n_hit == 0
