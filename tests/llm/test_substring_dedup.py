"""Repeated word runs against a comparison of all windows, over small made-up texts."""

import random
from collections import Counter

from cinelytics.llm.substring_dedup import remove_repeats


def brute(docs, window):
    texts = [((t or "").encode().split()) for _, t in docs]
    seen = Counter(tuple(t[i : i + window]) for t in texts for i in range(len(t) - window + 1))
    for (doc_id, _), t in zip(docs, texts):
        gone = {j for i in range(len(t) - window + 1) if seen[tuple(t[i : i + window])] > 1 for j in range(i, i + window)}
        yield doc_id, len(t), len(gone), b" ".join(w for j, w in enumerate(t) if j not in gone).decode()


def test_same_words_go_as_in_a_full_comparison(spark):
    # All texts are made up for the test.
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("abcdé") for _ in range(3))
    line = lambda n: [word() for _ in range(n)]
    shared = [line(n) for n in (34, 35, 36, 60, 150, 400)]
    docs = [(None, None), (0, ""), (1, "a " * 90), (2, " ".join(shared[4])), (2, " ".join(shared[4]))]
    for i in range(3, 90):
        parts = []
        for _ in range(pick.randint(0, 5)):
            from_ = pick.choice(shared)
            start = pick.randint(0, len(from_) // 2)
            parts += pick.choice([line(pick.randint(0, 50)), from_[start : start + pick.randint(20, 300)]])
        docs.append((i, pick.choice([" ", "\n", "\t "]).join(parts)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in remove_repeats(table).collect()), key=repr)
    assert got == sorted(brute(docs, 35), key=repr)
    assert sum(r[2] for r in got) > 1000


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string, key int")).count() == 0
