"""Chats as training text, with the exact places of the turns found from the template's output alone.

A template is any function from a list of (role, text) turns to one string. It is treated as a
black box: a chat's successive prefixes are rendered, and what a longer prefix adds to the
shorter one's output is the added turn's span. If the output doesn't begin with the earlier
one, the template rewrites its history and no span can be trusted; such chats are marked.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]]], str]

TURN, TEXT, END = "<|turn|>", "<|text|>", "</s>"
# Control strings of this template and of others in use. Inside a text they get a backslash after the first character.
_CONTROL = r"(?:\|turn\|>|\|text\|>|\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"
_RAW = re.compile(rf"([<\[])(\\*)(?={_CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")

FORMATTED_SCHEMA = (
    "conv_id bigint, formatted string, rewrites_history boolean, "
    "turns array<struct<role: string, start: bigint, end: bigint, text_start: bigint, text_end: bigint>>"
)
DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites_history boolean"
)


def escape(text: str) -> str:
    """The text without any control string; `unescape` gives it back."""
    return _RAW.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """The standard template: every turn between control strings, which no escaped role or text contains."""
    return "".join([f"{TURN}{role}{TEXT}{text}{END}" for role, text in turns])


def turn_spans(turns: list[tuple[str, str]], template: Template) -> tuple[str, list[tuple[int, int, int, int]] | None]:
    """The rendered chat, and for each turn its first and last character and those of its text.

    None instead of spans if the template rewrites what it wrote for earlier turns. The text
    is what varies when two other texts take its place.
    """
    before, spans = template([]), []
    for i, (role, _) in enumerate(turns):
        now = template(turns[: i + 1])
        if not now.startswith(before):
            return template(turns), None
        probes = [template([*turns[:i], (role, probe)]) for probe in ("0", "1")]
        # Usually only what this turn added needs a look, however long the chat is.
        known = len(before) if all(p.startswith(before) for p in probes) else 0
        head = known + len(os.path.commonprefix([p[known:] for p in probes]))
        tail = len(probes[0]) - head - 1
        spans.append((len(before), len(now), min(head, len(now)), max(head, len(now) - tail)))
        before = now
    return before, spans


def format_chats(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per chat of `turns` (conv_id, turn, role, text).

    Roles and texts are escaped before they reach the template, which thus only joins strings.
    Returns conv_id, formatted, rewrites_history and turns (role and character positions, from
    0; null if history is rewritten). Turns are ordered by `turn`, equal ones by role and text,
    null first. Null roles and texts are empty; rows without conv_id form one chat; repeated
    rows are turns of their own. Other columns are ignored.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("said"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "end", "text_start", "text_end")
        shape = pa.list_(pa.struct([("role", pa.string()), *((n, pa.int64()) for n in names)]))
        for batch in batches:
            formatted, spans = [], []
            for chat in batch.column("said"):
                said = chat.as_py()
                text, places = turn_spans([(escape(t["role"]), escape(t["text"])) for t in said], template)
                formatted.append(text)
                spans.append(places and [{"role": t["role"], **dict(zip(names, p))} for t, p in zip(said, places)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"), pa.array(formatted, pa.string()), pa.array([s is None for s in spans]),
                    pa.array(spans, shape),
                ],
                ["conv_id", "formatted", "rewrites_history", "turns"],
            )

    return chats.mapInArrow(render, FORMATTED_SCHEMA)


def chat_digests(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format chats and sum up what can be read back: all turns, and the text that a model is trained on.

    Returns conv_id, n_turns, turns_sha256 (role, line end, text, line end for every turn),
    loss_chars and loss_sha256 (texts of `trained_role`, one after another), formatted_chars
    and rewrites_history.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for chat in batch.to_pylist():
                formatted = chat["formatted"]
                said = [
                    (
                        unescape(formatted[t["start"] + len(TURN) : t["text_start"] - len(TEXT)]),
                        unescape(formatted[t["text_start"] : t["text_end"]]),
                    )
                    for t in chat["turns"]
                ]
                trained = "".join(text for role, text in said if role == trained_role)
                everything = "".join(f"{role}\n{text}\n" for role, text in said)
                rows.append((
                    chat["conv_id"], len(said), digest(everything), len(trained), digest(trained), len(formatted), chat["rewrites_history"],
                ))
            columns = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(shape)]
            yield pa.RecordBatch.from_arrays(columns, schema=shape)

    types = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}
    shape = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in DIGEST_SCHEMA.split(", "))])
    return format_chats(turns).mapInArrow(read, DIGEST_SCHEMA)
