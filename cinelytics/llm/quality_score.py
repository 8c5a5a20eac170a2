"""Text quality by supervised subword embeddings, learned from labelled documents.

A text is the bag of its words, its pairs of neighbouring words and its byte runs, hashed to a
fixed number of slots. Every slot has a learned vector; the mean of a text's vectors goes through
a softmax over the two labels. Vectors and output weights are learned together by stochastic
gradient descent. Once they are, each slot adds a fixed amount to the score, so texts are
scored from one number per slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelytics.llm.words import BLANK, mix, slices, split_words, text_bytes

SLOT_BITS = 16
RUNS = (2, 3, 4)  # lengths of the byte runs
STRETCH = 1 << 16  # bytes handled at once


class Model(NamedTuple):
    bias: float
    gains: np.ndarray  # what each slot adds to the logit of label 1, before the mean


def text_slots(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of the features of a string column's texts, and the text of each, a stretch at a time.

    Neighbouring words are paired by a symmetric hash, so all words that stand twice in a row
    share one slot.
    """
    shift = np.uint64(64 - SLOT_BITS)
    words = split_words(column, BLANK)
    text = np.repeat(np.arange(len(column)), np.diff(words.bounds))
    yield (mix(words.hashes) >> shift).astype(np.int64), text
    beside = text[1:] == text[:-1]
    yield (mix((words.hashes[1:] ^ words.hashes[:-1])[beside] + np.uint64(1)) >> shift).astype(np.int64), text[1:][beside]
    data, offsets = text_bytes(column)
    for at in range(0, len(data), STRETCH):
        part = data[at : at + STRETCH + max(RUNS) - 1]
        text = np.searchsorted(offsets, np.arange(at, at + len(part)), side="right") - 1
        run = part.astype(np.uint32)
        for size in range(2, max(RUNS) + 1):
            n = min(len(part) - size + 1, STRETCH)
            if n <= 0:
                break
            run = run[: len(part) - size + 1] * np.uint32(0x9E3779B1) + part[size - 1 :] + np.uint32(size)
            if size in RUNS:
                inside = text[:n] == text[size - 1 : size - 1 + n]
                slot = (run[:n] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - SLOT_BITS)
                yield slot[inside].astype(np.int64), text[:n][inside]


def slot_counts(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its slots, in ascending order, and how often it has each."""
    found = list(text_slots(column))
    slots, text = (np.concatenate(x) for x in zip(*found))
    keys, counts = np.unique(text << SLOT_BITS | slots, return_counts=True)
    bounds = np.searchsorted(keys >> SLOT_BITS, np.arange(len(column) + 1))
    own = keys & ((1 << SLOT_BITS) - 1)
    return [(own[a:b], counts[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def fit(
    texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], size: int = 8, epochs: int = 5, rate: float = 0.5, seed: int = 11
) -> Model:
    """Learn slot vectors and output weights from the slot counts of labelled texts (0 or 1), one text at a time."""
    pick = np.random.default_rng(seed)
    vectors = pick.uniform(-1 / size, 1 / size, (1 << SLOT_BITS, size)).astype(np.float32)
    output, bias = np.zeros((2, size), dtype=np.float32), np.zeros(2, dtype=np.float32)
    step, steps = 0, epochs * len(texts)
    for _ in range(epochs):
        for i in pick.permutation(len(texts)).tolist():
            slots, counts = texts[i]
            now, step = rate * (1 - step / steps), step + 1
            if not len(slots):
                continue
            share = (counts / counts.sum()).astype(np.float32)
            unit = share / np.sqrt((share * share).sum())  # the same step for long texts as for short ones
            mean = share @ vectors[slots]
            logits = output @ mean + bias
            chances = np.exp(logits - logits.max())
            error = chances / chances.sum()
            error[labels[i]] -= 1
            pull = error @ output
            output -= now * error[:, None] * mean
            bias -= now * 0.1 * error
            vectors[slots] -= now * unit[:, None] * pull
    return Model(float(bias[1] - bias[0]), vectors @ (output[1] - output[0]))


def learn(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> Model:
    """Fit on at most `sample` different texts of `docs` (doc_id, text) that `labels` (doc_id, quality) marks with 0 or 1.

    The texts are chosen by a hash, copies count as one text with its smallest label. One task
    learns from the sample's slot counts; the driver gets one number per slot.
    """
    marks = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("hash"), "text")
    marked = texts.select("doc_id", "hash").join(marks, "doc_id").groupBy("hash").agg(F.min(F.struct("quality", "doc_id")).alias("first"))
    chosen = marked.orderBy("hash").limit(sample).select("hash", "first.doc_id", "first.quality")
    found = texts.join(F.broadcast(chosen), ["doc_id", "hash"]).dropDuplicates(["hash"]).select("hash", "quality", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            bags = slot_counts(part.column("text"))
            slots, counts = ([x.astype(kind).tobytes() for x in column] for column, kind in zip(zip(*bags), (np.uint16, np.uint32)))
            yield pa.RecordBatch.from_arrays(
                [part.column("hash"), part.column("quality").cast(pa.int32()), pa.array(slots, pa.binary()), pa.array(counts, pa.binary())],
                ["hash", "quality", "slots", "counts"],
            )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("slots", "counts", "quality")))]
        if rows:
            bags = [(np.frombuffer(s, dtype=np.uint16).astype(np.int64), np.frombuffer(c, dtype=np.uint32).astype(np.float64)) for s, c, _ in rows]
            model = fit(bags, [label for _, _, label in rows])
            yield pa.RecordBatch.from_arrays([pa.array([model.bias]), pa.array([model.gains.tobytes()], pa.binary())], ["bias", "gains"])

    bags = found.mapInArrow(count, "hash bigint, quality int, slots binary, counts binary")
    fitted = bags.repartition(1).sortWithinPartitions("hash").mapInArrow(train, "bias double, gains binary").collect()
    if not fitted:
        return Model(0.0, np.zeros(1 << SLOT_BITS, dtype=np.float32))
    return Model(fitted[0]["bias"], np.frombuffer(fitted[0]["gains"], dtype=np.float32))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of `docs` with `quality_score` (0 to 1, higher: label 1 is likelier) for their `text`, all that is looked at.

    A null or empty text gets the score that the learned bias gives.
    All other columns are kept; an earlier `quality_score` is replaced.
    """
    docs = docs.drop("quality_score")
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            gains, sizes = np.zeros(part.num_rows), np.zeros(part.num_rows)
            for slots, text in text_slots(part.column("text")):
                gains += np.bincount(text, model.gains[slots], part.num_rows)
                sizes += np.bincount(text, minlength=part.num_rows)
            logit = model.bias + gains / np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-np.clip(logit, -500, 500))))], [*names, "quality_score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, *StructType.fromDDL("quality_score double").fields]))
