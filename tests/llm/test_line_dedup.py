"""Repeated passages of lines go but for their first place; all texts are made up for the test."""

import random

from cinelytics.llm.line_dedup import drop_repeated_lines


def test_passages_stay_once_and_other_lines_always(spark):
    pick = random.Random(9)
    line = lambda: " ".join("".join(pick.choice("abcdefg") for _ in range(5)) for _ in range(8))
    passage, common = [line() for _ in range(12)], line()
    docs = [(None, None, "x"), (0, "", "x"), (1, "one line", "x"), (2, "one line", "x")]
    own = {}
    for i in range(3, 60):
        own[i] = [line() for _ in range(pick.randint(1, 9))]
        at = pick.randint(0, len(own[i]))
        docs.append((i, "\n".join([*own[i][:at], common, *(passage if i % 2 else []), *own[i][at:]]), "x"))
    docs += [(100, docs[10][1] + "\n", "x"), (101, "a\nb\n\nc\nd", "x"), (101, "a\nb\n\nc\nd", "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, key string")
    got = {r.doc_id: r for r in drop_repeated_lines(table).collect()}
    assert len(got) == len({i for i, _, _ in docs}) and got[None].text is None
    assert [got[i].text for i in (0, 1, 2, 101)] == ["", "one line", "one line", "a\nb\n\nc\nd"]
    for i, lines in own.items():
        kept = got[i].text.split("\n")
        assert set(lines) <= set(kept)
        assert i % 2 or common in kept  # beside the passage, the common line is part of it
        assert got[i].removed_chars == len(dict((d, t) for d, t, _ in docs)[i]) - len(got[i].text)
    left = [sum(x in got[i].text for x in passage) for i in own if i % 2]
    assert left[0] == 12 and max(left[1:]) == 0
    assert got[100].removed_chars > 0


def test_short_passages_equal_a_search_by_lines(spark):
    pick = random.Random(4)
    docs = [(i, [pick.choice("abcdefghijklmnopqrst") * 3 for _ in range(pick.randint(1, 12))]) for i in range(60)]
    first, want = {}, {}
    for i, lines in docs:
        gone = set()
        for at, pair in enumerate(zip(lines, lines[1:])):
            doc, place = first.setdefault(pair, (i, at))
            if doc != i or at >= place + 2:
                gone |= {at, at + 1}
        want[i] = [x for at, x in enumerate(lines) if at not in gone]
    table = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in docs], "doc_id long, text string")
    assert {r.doc_id: r.text.split() for r in drop_repeated_lines(table).collect()} == want


def test_each_spelling_has_its_own_first_place(spark):
    docs = [(0, "red\n\nblue"), *((i, "red\nblue\nown " + str(i)) for i in range(1, 5))]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {0: "red\n\nblue", 1: "red\nblue\nown 1", 2: "own 2", 3: "own 3", 4: "own 4"}


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
