"""Removing passages of several lines that occur in more than one place.

Every two consecutive lines are looked up, so a repeated passage of two lines or more is found
whole, whatever stands around it. Of every pair of lines that occurs again, the first place
stays and the others go, once their bytes have been compared with it. The first place of a
line is in no later pair, so one copy of each line always stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelytics.llm.prefilter import may_match
from cinelytics.llm.stored import stored
from cinelytics.llm.words import mix, signed, slices, split_words, text_bytes

_CODES = np.arange(256, dtype=np.uint64)
LINES = np.where(_CODES == 10, np.uint64(0), mix((_CODES + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)))


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first byte, end byte and hash of every two consecutive lines, with the empty ones between them."""
    lines = split_words(texts, LINES)
    text = np.repeat(np.arange(len(texts)), np.diff(lines.bounds))
    first = np.flatnonzero(text[1:] == text[:-1])
    between = (lines.starts[first + 1] - lines.ends[first]).astype(np.uint64)
    content = mix(lines.hashes[first] * np.uint64(0xD6E8FEB86659FD93) + lines.hashes[first + 1])
    return text[first], lines.starts[first], lines.ends[first + 1], mix(content + between)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The rows of `docs` (doc_id, text, others) without passages of two lines or more that stand in an earlier place.

    Places that overlap are one. The first place is the one with the smallest doc_id, then the earliest in its text; null
    ids come first. Adds `removed_chars`. Repeated rows get the same result, null texts stay
    null. All other columns are kept, so none may be named `removed_chars` or start with `_line`.
    """
    names = docs.columns
    keyed = docs.withColumn("_line_key", F.xxhash64("doc_id", "text"))
    texts = keyed.select("_line_key", F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            _, offsets = text_bytes(part.column("text"))
            text, start, end, content = _pairs(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(text)), part.column("_line_key").take(pa.array(text)),
                    pa.array(start - offsets[text]), pa.array(end - offsets[text]), pa.array(signed(content)),
                ],
                ["doc_id", "key", "start", "end", "hash"],
            )

    pairs = texts.mapInArrow(cut, "doc_id bigint, key bigint, start bigint, end bigint, hash bigint").distinct()
    pairs = stored(pairs, "line_pairs")
    place = F.struct("doc_id", "key", "start", "end")
    repeated = pairs.groupBy("hash").agg(F.count(F.lit(1)).alias("places"), F.min(place).alias("first")).where("places > 1")
    firsts = repeated.select("hash", "first.key", "first.start", "first.end")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            data, offsets = text_bytes(part.column("text"))
            hashes, passages = [], []
            for i, wanted in enumerate(part.column("wanted").to_pylist()):
                for w in wanted:
                    hashes.append(w["hash"])
                    passages.append(data[offsets[i] + w["start"] : offsets[i] + w["end"]].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(passages, pa.binary())], ["hash", "passage"])

    wanted = firsts.groupBy("key").agg(F.collect_list(F.struct("hash", "start", "end")).alias("wanted"))
    holders = may_match(texts, "_line_key", firsts.select(F.col("key").alias("_line_key")))
    holders = holders.join(wanted, F.col("_line_key") == F.col("key")).dropDuplicates(["_line_key"]).drop("key")
    passages = holders.mapInArrow(read, "hash bigint, passage binary")
    later = pairs.join(firsts.select("hash", F.struct("key", "end").alias("first")), "hash")
    later = later.where((F.col("key") != F.col("first.key")) | (F.col("start") >= F.col("first.end")))
    suspects = later.join(passages, "hash").groupBy(F.col("key").alias("_line_key")).agg(
        F.collect_list(F.struct("start", "end", "passage")).alias("_line_suspects")
    )

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_text = names.index("text")
        for part in (p for batch in batches for p in slices(batch, "text")):
            kept, removed = part.column("text").to_pylist(), np.zeros(part.num_rows, dtype=np.int64)
            suspects = part.column("_line_suspects")
            for i in np.flatnonzero(suspects.is_valid().to_numpy(zero_copy_only=False)).tolist():
                text, out, at = kept[i].encode(), [], 0
                for s in sorted(suspects[i].as_py(), key=lambda s: s["start"]):
                    if text[s["start"] : s["end"]] == s["passage"]:
                        out.append(text[at : s["start"]])
                        at = max(at, s["end"] + (text[s["end"] : s["end"] + 1] == b"\n"))
                short = b"".join([*out, text[at:]]).decode()
                removed[i], kept[i] = len(kept[i]) - len(short), short
            columns = [part.column(c) for c in names]
            columns[at_text] = pa.array(kept, part.column("text").type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], [*names, "removed_chars"])

    found = keyed.join(suspects, "_line_key", "left").drop("_line_key")
    added = StructType.fromDDL("removed_chars bigint")
    return found.mapInArrow(drop, StructType([*docs.schema.fields, *added.fields]))
