"""Repairing chats whose turns are missing, repeated, cut off or out of order.

A sound chat is empty, or one optional system turn followed by pairs of a user and an assistant
turn. The cheapest edits that make a chat sound are found turn by turn: for every place that a
sound chat can be at, the best edits so far are kept. These edit sequences share their beginnings
as linked nodes of a tree. Of equally cheap sequences the one that comes first in ASCII wins; where
two of them part is found by their ancestors at distances 1, 2, 4, ... and rolling hashes, and
what the hashes call equal is compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

# Places in a sound chat. Each leads on by one role, except that a system turn may open the chat.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: ("user", _USER), _SYSTEM: ("user", _USER), _USER: ("assistant", _ASSISTANT), _ASSISTANT: ("user", _USER)}
_SOUND_PAIRS = {"su", "ua", "au"}
_WHITE_SPACE = " \t\n\v\f\r"

_BASE, _PRIME = 1_000_003, (1 << 61) - 1

REPAIRED_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, turns array<struct<role: string, text: string>>"
)


class EditTree:
    """Sequences of letters as nodes that share their beginnings; node 0 is the empty one."""

    def __init__(self) -> None:
        self.letters = [""]
        self.depths = [0]
        self.hashes = [0]
        self.ancestors: list[list[int]] = [[]]  # at distances 1, 2, 4, ...
        self._same: dict[int, int] = {}

    def add(self, node: int, letter: str) -> int:
        """The sequence of `node` with one more letter."""
        above, step = [node], 0
        while len(self.ancestors[above[step]]) > step:
            above.append(self.ancestors[above[step]][step])
            step += 1
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * _BASE + ord(letter)) % _PRIME)
        self.ancestors.append(above)
        return len(self.letters) - 1

    def text(self, node: int) -> str:
        out = []
        while node:
            out.append(self.letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(out))

    def before(self, a: int, b: int) -> bool:
        """Whether the sequence of `a` comes before that of `b` in ASCII order; a beginning comes before the whole."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._lift(a, depth), self._lift(b, depth)
        if self.hashes[x] != self.hashes[y]:
            for step in reversed(range(len(self.ancestors[x]))):
                above_x, above_y = self.ancestors[x], self.ancestors[y]
                if step < len(above_x) and self.hashes[above_x[step]] != self.hashes[above_y[step]]:
                    x, y = above_x[step], above_y[step]
            parted = (self.letters[x], self.letters[y])
            x, y = self.ancestors[x][0], self.ancestors[y][0]
        else:
            parted = None
        parted = self._first_difference(x, y) or parted
        return parted[0] < parted[1] if parted else self.depths[a] < self.depths[b]

    def _lift(self, node: int, depth: int) -> int:
        """The beginning of `node`'s sequence that has this length."""
        while self.depths[node] > depth:
            node = self.ancestors[node][(self.depths[node] - depth).bit_length() - 1]
        return node

    def _first_difference(self, x: int, y: int) -> tuple[str, str] | None:
        """The letters where two sequences of equal hash and length part after all, else None.

        Nodes found equal are remembered, so no stretch is compared twice.
        """
        parted, walked = None, []
        while (x := self._known(x)) != (y := self._known(y)):
            if self.letters[x] != self.letters[y]:
                parted = (self.letters[x], self.letters[y])
                walked = []
            else:
                walked.append((x, y))
            x, y = self.ancestors[x][0], self.ancestors[y][0]
        for one, other in walked:  # all that lies above the first difference is equal
            if (one := self._known(one)) != (other := self._known(other)):
                self._same[one] = other
        return parted

    def _known(self, node: int) -> int:
        while node in self._same:
            node = self._same[node]
        return node


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """Each turn's first fault: `blank`, `duplicate` (of an earlier turn), `truncated`, or None."""
    found, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(_WHITE_SPACE)
        if not text:
            found.append("blank")
        elif turn in seen:
            found.append("duplicate")
        else:
            found.append(None if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def cheapest_edits(turns: list[tuple[str, str]], found: list[str | None]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a chat sound, the first ones in ASCII order of equal ones."""
    tree = EditTree()

    def offer(best: dict[int, tuple[int, int]], place: int, cost: int, node: int, letter: str) -> bool:
        held = best.get(place)
        if held and held[0] < cost:
            return False
        new = tree.add(node, letter)
        if held and held[0] == cost and not tree.before(new, held[1]):
            return False
        best[place] = (cost, new)
        return True

    def with_inserts(best: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
        waiting = sorted(best, key=lambda place: best[place][0])
        while waiting:
            place = waiting.pop(0)
            cost, node = best[place]
            if offer(best, _NEXT[place][1], cost + INSERT_COST, node, INSERT):
                waiting.append(_NEXT[place][1])
        return best

    best = with_inserts({_START: (0, 0)})
    for (role, _), fault in zip(turns, found):
        after: dict[int, tuple[int, int]] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for place, (cost, node) in best.items():
            offer(after, place, cost + DELETE_COST, node, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            wanted, following = _NEXT[place]
            if role[:1] == wanted[0]:
                offer(after, following, cost + extra, node, KEEP)
            elif role[:1] == "s" and place == _START:
                offer(after, _SYSTEM, cost + extra, node, KEEP)
            offer(after, following, cost + REROLE_COST + extra, node, REROLE)
        best = with_inserts(after)
    ends = [best[place] for place in (_START, _ASSISTANT) if place in best]
    cost, node = ends[0]
    for other_cost, other in ends[1:]:
        if other_cost < cost or (other_cost == cost and tree.before(other, node)):
            cost, node = other_cost, other
    return cost, tree.text(node)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of `audit`; what is inserted or gets another role follows from its place."""
    out, place, rest = [], _START, iter(turns)
    for letter in audit:
        turn = next(rest) if letter != INSERT else ("", "")
        if letter == DELETE:
            continue
        role, following = _NEXT[place]
        if letter == KEEP:
            role = turn[0]
            following = _SYSTEM if role[:1] == "s" else following
        out.append((role, turn[1]))
        place = following
    return out


def repair_chats(turns: DataFrame) -> DataFrame:
    """One row per chat of `turns` (conv_id, turn, role, text) with its faults and the repaired turns.

    Returns conv_id, gaps (numbers missing between the smallest and largest `turn`), blank,
    duplicate and truncated (turns by their first fault), illegal (neighbours whose roles can't
    follow each other), cost and audit (the cheapest edits, a letter each: Delete, Insert, Keep,
    Rerole) and turns (role, text) after them. Turns are ordered by `turn`, equal ones by role and
    text, null first. Null roles and texts are empty; a turn whose role doesn't begin like one of
    the three is never kept as it is. Rows without conv_id form one chat, repeated rows are turns
    of their own, and other columns are ignored. A chat is handled as a whole, as one row.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("said"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            counts: dict[str, list[int]] = {name: [] for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
            audits, repaired = [], []
            for chat in batch.column("said").to_pylist():
                said, numbers = [(t["role"], t["text"]) for t in chat], {t["turn"] for t in chat} - {None}
                counts["gaps"].append(max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
                found = faults(said)
                cost, audit = cheapest_edits(said, found)
                for name in ("blank", "duplicate", "truncated"):
                    counts[name].append(found.count(name))
                counts["illegal"].append(sum(a[0][:1] + b[0][:1] not in _SOUND_PAIRS for a, b in zip(said, said[1:])))
                counts["cost"].append(cost)
                audits.append(audit)
                repaired.append([{"role": r, "text": t} for r, t in apply_edits(said, audit)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"), *(pa.array(v, pa.int64()) for v in counts.values()),
                    pa.array(audits, pa.string()), pa.array(repaired, shape),
                ],
                ["conv_id", *counts, "audit", "turns"],
            )

    return chats.mapInArrow(repair, REPAIRED_SCHEMA)
