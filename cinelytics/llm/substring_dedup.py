"""Removing word sequences that occur more than once, by looking up each document's blocks among all others.

The corpus is its own reference. Every document is cut into blocks wherever the smallest hash
of the short word runs inside a sliding window changes; equal windows lie in blocks with equal
such hashes, so each window can be looked up by its block. The index holds every block of
every document. A block that stands elsewhere as a whole needs no look at its words; only
where a block is known in several versions are single windows compared.

Hot blocks are counted before they are shuffled, and no task ever sees all places of one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.stored import stored
from cinelytics.llm.words import BLANK, mix, signed, slices, smallest_within, split_words, text_bytes, window_hashes

GRAM = 6  # words in the short runs whose smallest hash names a block
COPIED, COMPARED, LENT = 0, 1, 2  # a block's windows all recur; must be compared; are there for others to compare with


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with a key that only repeated rows share; those have the same result."""
    ids = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return ids.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))


def reference_blocks(keyed: DataFrame, window: int) -> DataFrame:
    """Every block of every document: key, first and size (its windows' first word and number), name and content hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            words = split_words(part.column("text"), BLANK)
            full = window_hashes(words.hashes, window)
            if not len(full):
                continue
            grams = window_hashes(words.hashes, GRAM)
            smallest = smallest_within(grams, window - GRAM + 1)
            text = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))[: len(full)]
            at = np.flatnonzero(np.arange(len(full)) + window <= words.bounds[text + 1])
            if not len(at):
                continue
            begins = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(smallest[at]) != 0)])
            first, size = at[begins], np.diff(np.r_[begins, len(at)])
            # The first and the last window of a block cover all its words.
            content = mix(mix(full[first] + size.astype(np.uint64)) + full[first + size - 1])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key").take(pa.array(text[first])), pa.array((first - words.bounds[text[first]]).astype(np.int32)),
                    pa.array(size.astype(np.int32)), pa.array(signed(grams[smallest[first]])), pa.array(signed(content)),
                ],
                ["key", "first", "size", "name", "content"],
            )

    return keyed.mapInArrow(cut, "key bigint, first int, size int, name bigint, content bigint")


def _recurring(blocks: DataFrame) -> DataFrame:
    """Per key the blocks that recur or may partly recur: array `parts` of (first, size, state)."""
    versions = blocks.groupBy("name", "content").agg(
        F.count(F.lit(1)).alias("places"), F.min(F.struct("key", "first", "size")).alias("one")
    )
    names = versions.groupBy("name").agg(F.count(F.lit(1)).alias("versions"))
    known = versions.join(names.where("versions > 1").withColumnRenamed("name", "_name"), F.col("name") == F.col("_name"), "left")
    known = known.where("places > 1 or versions > 1").drop("_name")
    state = F.when(F.col("places") > 1, COPIED).otherwise(COMPARED)
    own = blocks.join(known.select("name", "content", state.alias("state")), ["name", "content"]).select("key", "first", "size", "state")
    lent = known.where("places > 1 and versions > 1").select("one.*", F.lit(LENT).alias("state"))
    return own.unionByName(lent).groupBy("key").agg(F.collect_set(F.struct("first", "size", "state")).alias("parts"))


def _compared_windows(keyed: DataFrame, recurring: DataFrame, window: int) -> DataFrame:
    """Per key the first words (`also`) of single windows that recur, among blocks known in several versions."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            words = split_words(part.column("text"), BLANK)
            full = window_hashes(words.hashes, window)
            parts = part.column("parts")
            row = np.repeat(np.arange(part.num_rows), parts.value_lengths().to_numpy())
            first, size, state = (parts.flatten().field(i).to_numpy() for i in range(3))
            some = state != COPIED
            row, first, size, state = row[some], first[some], size[some], state[some]
            if not len(row):
                continue
            nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            row, at, lent = np.repeat(row, size), np.repeat(first, size) + nth, np.repeat(state == LENT, size)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key").take(pa.array(row)), pa.array(at.astype(np.int32)), pa.array(lent),
                    pa.array(signed(full[words.bounds[row] + at])),
                ],
                ["key", "at", "lent", "hash"],
            )

    unsure = recurring.where(F.exists("parts", lambda p: p["state"] != COPIED))
    texts = keyed.join(unsure, "key").dropDuplicates(["key"])
    windows = texts.mapInArrow(cut, "key bigint, at int, lent boolean, hash bigint")
    again = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("places")).where("places > 1").select("hash")
    return windows.where("not lent").join(again, "hash").groupBy("key").agg(F.collect_list("at").alias("also"))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """One row per row of `docs` (doc_id, text) without any run of `window` words that also stands elsewhere.

    Returns doc_id, n_words, n_removed, spans (word positions `start` and `end` of what was
    removed) and text, the kept words with one blank between them. Words are what stands between
    ASCII white space. All places of a repeated run go, in the same document too, and repeated
    rows remove each other. A null text has no words. Other columns are ignored.
    """
    keyed = _keyed(docs)
    recurring = stored(_recurring(reference_blocks(keyed, window)), "recurring")
    single = _compared_windows(keyed, recurring, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            data, offsets = text_bytes(part.column("text"))
            rows = []
            for i, (parts, also) in enumerate(zip(part.column("parts"), part.column("also"))):
                words = data[offsets[i] : offsets[i + 1]].tobytes().split()
                ends = np.zeros(len(words) + 1, dtype=np.int64)
                if parts.is_valid:
                    first, size, state = (parts.values.field(k).to_numpy() for k in range(3))
                    whole = state == COPIED
                    np.add.at(ends, first[whole], 1)
                    np.add.at(ends, first[whole] + size[whole] - 1 + window, -1)
                if also.is_valid:
                    at = also.values.to_numpy()
                    np.add.at(ends, at, 1)
                    np.add.at(ends, at + window, -1)
                gone = np.cumsum(ends)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.r_[0, gone.view(np.int8), 0]))
                spans = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
                kept, at = [], 0
                for span in spans:
                    kept += words[at : span["start"]]
                    at = span["end"]
                kept += words[at:]
                rows.append((len(words), int(gone.sum()), spans, b" ".join(kept).decode()))
            types = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "spans", "text"])

    found = keyed.join(recurring, "key", "left").join(single, "key", "left").drop("key")
    shape = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, text string"
    return found.mapInArrow(cut, shape)
