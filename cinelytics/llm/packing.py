"""Packing documents into training sequences of equal length.

Pieces are packed by their lengths alone. Lengths are placed longest first, each into the
shortest open pack; packs that hold the same lengths are one pattern with a count, so the work
depends on the capacity and not on the number of pieces. Pieces then join the patterns by
their rank among the pieces of their length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelytics.llm.stored import stored
from cinelytics.llm.tokens import encoder
from cinelytics.llm.words import slices
from cinelytics.operators.numbering import positions

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def pack_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packs for `histogram` (length: count) as (lengths in a pack, number of such packs)."""
    done: list[tuple[tuple[int, ...], int]] = []
    room: list[tuple[int, tuple[int, ...], int]] = []  # (-space left, lengths, count): the shortest packs first
    for length in sorted(histogram, reverse=True):
        left, grown = histogram[length], []
        while left:
            if room and -room[0][0] >= length:
                space, lengths, count = heapq.heappop(room)
            elif grown:  # packs that took this length already are the shortest with room for another
                for pack in grown:
                    heapq.heappush(room, pack)
                grown = []
                if -room[0][0] >= length:
                    continue
                space, lengths, count = -capacity, (), left
            else:
                space, lengths, count = -capacity, (), left
            used = min(left, count)
            left -= used
            pack = (space + length, (*lengths, length), used)
            if pack[0]:
                grown.append(pack)
            else:
                done.append((pack[1], used))
            if lengths and count > used:
                heapq.heappush(room, (space, lengths, count - used))
        for pack in grown:
            heapq.heappush(room, pack)
    return done + [(lengths, count) for _, lengths, count in room]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` of 1 to `capacity`.

    Sequences are numbered from 0 and filled from offset 0 without gaps. `pieces` is read twice.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    first, total = {}, 0
    for length in sorted(counts):
        first[length], total = total, total + counts[length]
    slots, sequences = [], 0  # (first place, sequence of that place, offset): places follow the pieces' order below
    for lengths, count in pack_patterns(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((first[length], sequences, offset))
            first[length], offset = first[length] + count, offset + length
        sequences += count
    begins, starts, offsets = (np.array(x, dtype=np.int64) for x in zip(*sorted(slots))) if slots else [np.zeros(0, np.int64)] * 3

    ties = [F.col(c) for c in ("doc_id", "start") if c in pieces.columns]
    placed = positions(pieces, [F.col("length"), *ties], name="_place", start=0)
    names = [*pieces.columns, "sequence_id", "offset"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("_place").to_numpy()
            slot = np.searchsorted(begins, place, side="right") - 1
            own = [batch.column(c) for c in names[:-2]]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(starts[slot] + place - begins[slot]), pa.array(offsets[slot])], names
            )

    added = StructType.fromDDL("sequence_id bigint, offset bigint")
    return placed.mapInArrow(assign, StructType([*pieces.schema.fields, *added.fields]))


def token_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer_file: str | None = None) -> DataFrame:
    """Encode `docs` (doc_id, text), end each with `end_id`, and cut it into pieces of at most `capacity` ids.

    A null or empty text is one piece with the end id alone; repeated rows are cut each on its own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, size = encoder(tokenizer_file), np.array([end_id], dtype="<u4").tobytes(), 4 * capacity
        for part in (p for batch in batches for p in slices(batch, "text")):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode.encode(part.column("text").to_pylist())):
                ids += end
                for at in range(0, len(ids), size):
                    piece = ids[at : at + size]
                    rows.append((doc_id, at // 4, len(piece) // 4, crc32(piece), len(ids) // 4))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
        encode.forget()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 0, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset. The pieces'
    lengths and checksums are stored once, so that texts are encoded once.
    """
    return pack_pieces(stored(token_pieces(docs, capacity, end_id, tokenizer_file), "token_pieces"), capacity)
