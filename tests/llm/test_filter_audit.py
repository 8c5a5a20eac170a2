"""The audit of filter interactions against filters that are really applied one after another."""

import os
import re
from itertools import permutations

from cinelytics.llm.filter_audit import failure_cells, filter_steps


def failures(rows):
    """The failed filters of each (doc_id, text, part)."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        failed += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        out.append(failed + "E" * any((t or "") == text and i < doc_id for i, t, _ in rows))
    return out


def expected(rows, labels):
    """All steps by brute force."""
    failed, found = failures(rows), {}
    for part in {p or "" for _, _, p in rows}:
        docs = [(i, f) for (i, _, p), f in zip(rows, failed) if (p or "") == part]
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[1] for d in docs) - len(gone), sum(d[1] == f for d in docs),
                    sum(labels.get(d[0], (0, 0))[0] == 1 for d in gone), sum(labels.get(d[0], (0, 0))[1] == 1 for d in gone),
                ]
        for f in "ABCDE":
            total = sum(v[1] for (p, o, s), v in found.items() if p == part and o[s - 1] == f)
            for (p, o, s), v in found.items():
                if p == part and o[s - 1] == f:
                    v.append(total)
    return {k: tuple(v) for k, v in found.items()}


def steps(docs, labels):
    return {tuple(r[:3]): tuple(r[3:]) for r in filter_steps(failure_cells(docs, labels)).collect()}


def test_equals_filters_applied_in_every_order(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    known = {r.doc_id: (r.quality, r.toxic) for r in labels.collect()}
    assert steps(docs, labels) == expected([(r.doc_id, r.text, r.lang) for r in docs.collect()], known)


def test_odd_rows(spark):
    words = " ".join(f"word{i}" for i in range(120))
    # Made-up documents: copies across parts, repeated rows, null and empty texts, a very long one.
    rows = [
        (1, words, "en"), (1, words, "en"), (2, words, "de"), (3, words, None), (4, None, "en"), (5, "", "en"), (6, "", ""),
        (7, "SHOUT | " * 60, "en"), (8, "the same " * 300_000, "de"), (9, "\x0b\x0c é", "de"),
    ]
    known = {1: (1, 0), 2: (1, 1), 5: (None, 1), 7: (0, 1)}
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, lang string, mask int, part int")
    labels = spark.createDataFrame([(i, *v) for i, v in known.items()] * 2, "doc_id long, quality int, toxic int")
    assert steps(docs, labels) == expected(rows, known)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert steps(docs.where("false"), labels) == {}
    assert steps(docs, labels)["en", "BACDE", 2] == (0, 1, 0, 1, 0, 0, 120)
