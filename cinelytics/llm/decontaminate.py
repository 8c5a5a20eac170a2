"""Finding benchmark passages in documents, by winnowed fingerprints.

Every window of words keeps the smallest hash of the shorter word runs inside it as its
fingerprint. Equal windows have equal fingerprints, so a passage as long as a window can't be
missed. Documents are tested against a bit table of the benchmark's fingerprints, whose size is
fixed; the few windows that pass are joined with the benchmark's windows, compared in full,
and extend to the spans that they cover. Words are case-folded runs of letters and digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.stored import stored
from cinelytics.llm.words import FOLDED, Words, signed, slices, smallest_within, split_words, window_hashes

GRAM = 8  # words in a fingerprint's run, for windows that are longer than that
TABLE_BITS = 24  # the bit table has 2**24 bits whatever the benchmark's size; a fuller one only lets more windows pass


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and full hash of every run of `size` words, runs across two texts included."""
    full = window_hashes(words.hashes, size)
    if size <= GRAM:
        return full, full
    grams = window_hashes(words.hashes, GRAM)
    return grams[smallest_within(grams, size - GRAM + 1)], full


def _places(words: Words, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Of windows at the words `at`, those inside one text, and their texts."""
    text = np.searchsorted(words.bounds, at, side="right") - 1
    inside = at + size <= words.bounds[text + 1]
    return at[inside], text[inside]


def benchmark_windows(items: DataFrame, window: int = 13) -> DataFrame:
    """Every window of every benchmark item: item_id (as text), size, print (fingerprint), hash.

    An item shorter than `window` is one window; one without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            words = split_words(part.column("text"), FOLDED)
            lengths = np.minimum(np.diff(words.bounds), window)
            for size in np.unique(lengths[lengths > 0]).tolist():
                prints, full = _windows(words, size)
                at, text = _places(words, np.arange(len(full)), size)
                own = lengths[text] == size
                at, text = at[own], text[own]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("item_id").take(pa.array(text)), pa.array(np.full(len(at), size, dtype=np.int32)),
                        pa.array(signed(prints[at])), pa.array(signed(full[at])),
                    ],
                    ["item_id", "size", "print", "hash"],
                )

    texts = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    return texts.mapInArrow(cut, "item_id string, size int, print bigint, hash bigint")


def _bit_table(windows: DataFrame) -> np.ndarray:
    """The fingerprints as a table of 2**TABLE_BITS bits, put together by Spark."""
    bit = F.shiftrightunsigned("print", 64 - TABLE_BITS)
    cells = windows.select(bit.alias("b")).selectExpr("shiftright(b, 6) cell", "shiftleft(1L, cast(b & 63 AS int)) bits")
    rows = cells.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.int64)
    table[rows["cell"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return table.view(np.uint8)


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with what it shares with `items` (item_id, text).

    Returns doc_id, text_hash, n_words, n_hit (words inside any shared window), spans (word
    positions `at` and `size` of the shared windows, in order) and items (distinct ids as text,
    sorted). A null text has no words. Repeated rows get a row each; other columns are ignored.
    """
    windows = stored(benchmark_windows(items, window).distinct(), "benchmark_windows")
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # at most `window` values
    table = _bit_table(windows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            words = split_words(part.column("text"), FOLDED)
            found = [np.zeros((0, 4), dtype=np.int64)]
            for size in sizes:
                prints, full = _windows(words, size)
                bit = prints >> np.uint64(64 - TABLE_BITS)
                passed = np.flatnonzero(table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                at, text = _places(words, passed, size)
                found.append(np.column_stack([text, at - words.bounds[text], np.full(len(at), size), signed(full[at])]))
            hits = np.concatenate(found)
            hits = hits[np.argsort(hits[:, 0], kind="stable")]
            bounds = np.searchsorted(hits[:, 0], np.arange(part.num_rows + 1))
            values = pa.StructArray.from_arrays([pa.array(hits[:, i]) for i in (1, 2, 3)], ["at", "size", "hash"])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), part.column("text_hash"), pa.array(np.diff(words.bounds)),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values),
                ],
                ["doc_id", "text_hash", "n_words", "windows"],
            )

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    shape = "doc_id bigint, text_hash bigint, n_words bigint, windows array<struct<at: bigint, size: bigint, hash: bigint>>"
    scanned = texts.mapInArrow(scan, shape).withColumn("_row", F.monotonically_increasing_id())
    scanned = stored(scanned, "scanned_documents")
    shared = scanned.select("_row", F.inline("windows")).join(windows.select("size", "hash", "item_id"), ["size", "hash"])
    found = shared.groupBy("_row").agg(
        F.array_sort(F.collect_set(F.struct("at", "size"))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["at"] + s["size"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), s["at"] + s["size"] - F.greatest(acc["end"], s["at"]))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    return scanned.join(found, "_row", "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("spans", F.expr("array()")).alias("spans"), F.coalesce("items", F.expr("array()")).alias("items"),
    )


def is_contaminated(one_in: int = 20) -> Column:
    """Whether at least one in `one_in` of a document's words is shared with the benchmark."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """The rows of `docs`, unchanged, that share less than one in `one_in` of their words with `items`."""
    bad = benchmark_hits(docs, items, window).where(is_contaminated(one_in)).select(F.col("text_hash").alias("_bad")).distinct()
    return docs.join(bad, F.xxhash64(docs["text"]) == bad["_bad"], "left_anti")
