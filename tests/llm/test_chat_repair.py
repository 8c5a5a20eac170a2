"""Chat repair against a search over all edits, and its handling of odd tables."""

import random
import re
from itertools import product

import pytest

from cinelytics.llm import chat_repair
from cinelytics.llm.chat_repair import EditTree, apply_edits, cheapest_edits, faults, repair_chats

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(turns, found):
    """Cost, letters and repaired turns of every edit with at most two inserts before each turn and at the end."""
    inserts = [[], *[[("I", r, "")] for r in ("user", "assistant")]]
    inserts += [[("I", a, ""), ("I", b, "")] for a in ("user", "assistant") for b in ("user", "assistant")]
    options = []
    for (role, text), fault in zip(turns, found):
        own = [("D", None, None)]
        if fault not in ("blank", "duplicate"):
            own += [("K", role, text), ("R", "user", text), ("R", "assistant", text)]
        options.append(own)
    for edits in product(*[o for own in options for o in (inserts, own)], inserts):
        steps = []
        for place, edit in enumerate(edits):
            steps += edit if place % 2 == 0 else [edit]
        kept = [(role, text) for letter, role, text in steps if letter != "D"]
        if SOUND.fullmatch("".join(role[:1] or "?" for role, _ in kept)):
            cost = sum({"D": 4, "I": 3, "K": 0, "R": 3}[s[0]] for s in steps)
            cost += sum(3 for f, own in zip(found, edits[1::2]) if f == "truncated" and own[0] != "D")
            yield cost, "".join(s[0] for s in steps), kept


@pytest.mark.parametrize("seed", range(12))
def test_edits_equal_a_search_over_all(seed):
    pick = random.Random(seed)
    for _ in range(4):
        # Chats made up for the test.
        turns = [
            (pick.choice(["user", "assistant", "system", "tool", " "]), pick.choice(["a.", "b", "", "c!", "d?", " "]))
            for _ in range(pick.randint(0, 3))
        ]
        found = faults(turns)
        cost, audit, kept = min(all_edits(turns, found), key=lambda e: e[:2])
        assert cheapest_edits(turns, found) == (cost, audit)
        assert apply_edits(turns, audit) == kept


@pytest.mark.parametrize("prime", [chat_repair._PRIME, 7])
def test_sequences_compare_like_strings_even_if_hashes_collide(monkeypatch, prime):
    monkeypatch.setattr(chat_repair, "_PRIME", prime)
    pick, tree, known = random.Random(3), EditTree(), {0: ""}
    for _ in range(400):
        node, letter = pick.choice(list(known)[-30:]), pick.choice("DIK")
        known[tree.add(node, letter)] = known[node] + letter
    for _ in range(4000):
        a, b = pick.choice(list(known)), pick.choice(list(known))
        assert tree.text(a) == known[a]
        assert tree.before(a, b) == (known[a] < known[b])


def test_first_fault_counts():
    # Turns made up for the test.
    turns = [("user", "Hi."), ("user", "Hi."), ("user", " \n"), ("user", " \n"), ("assistant", "cut"), ("assistant", "cut"), ("user", "ok?\t")]
    assert faults(turns) == [None, "duplicate", "blank", "blank", "truncated", "duplicate", None]


def test_odd_tables(spark):
    shape = "conv_id long, turn int, role string, text string, audit string, gaps string"
    rows = [
        (1, 0, "user", "Hello."), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."),
        (2, None, None, None), (None, 5, "system", "Be kind."), (None, 6, "user", "Why?"), (None, 9, "assistant", "So."),
    ]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], shape)
    got = {r.conv_id: r.asDict() for r in repair_chats(turns).collect()}
    assert (got[1]["gaps"], got[1]["duplicate"], got[1]["audit"], got[1]["cost"]) == (2, 1, "KKD", 4)
    assert [tuple(t) for t in got[1]["turns"]] == [("user", "Hello."), ("assistant", "Hello.")]
    assert (got[2]["gaps"], got[2]["blank"], got[2]["audit"], got[2]["turns"]) == (0, 1, "D", [])
    assert (got[None]["gaps"], got[None]["audit"], got[None]["illegal"]) == (2, "KKK", 0)
    assert repair_chats(turns.where("false")).count() == 0


def test_long_chats_and_texts(spark):
    said = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000)]
    said += [(2, 0, "user", "long " * 400_000 + "?"), (2, 1, "user", "a.")]
    got = {r.conv_id: r for r in repair_chats(spark.createDataFrame(said, "conv_id long, turn int, role string, text string")).collect()}
    assert got[1].audit == "K" * 3000 and got[1].cost == 0
    assert got[2].audit == "KR" and got[2].truncated == 0
