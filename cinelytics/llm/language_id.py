"""Language identification with a string kernel.

A text is the set of its byte runs of one to four bytes, hashed to a fixed number of slots.
The kernel of two texts is the number of slots they share over the geometric mean of their
sizes. A bounded sample of labelled texts gives landmarks (Nyström's approximation of the
kernel) and a ridge regression of each language against the rest. Since the kernel is linear
in the slots, landmarks and regressions fold into one matrix, and a batch of texts is scored
by one matrix product.

The regression only tells languages apart: its scores add up to one even for a text unlike all
of them. How much a text is like its language at all is measured by the share of its slots
that are usual there, less what any text would share by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelytics.llm.words import slices, text_bytes

SLOTS = 1 << 15
LONGEST = 4
UNKNOWN = "und"
USUAL = 0.01  # of a language's sampled texts hold a slot that is usual there


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # slots x languages
    bias: np.ndarray
    usual: np.ndarray  # slots x languages: 1 where the slot is usual in the language


def slot_sets(column: pa.Array) -> np.ndarray:
    """For each text (row) whether each slot (column) holds one of its byte runs."""
    data, offsets = text_bytes(column)
    out = np.zeros((len(column), SLOTS), dtype=bool)
    flat = out.reshape(-1)
    for at in range(0, len(data), 1 << 16):  # short stretches keep the scratch arrays small
        part = data[at : at + (1 << 16) + LONGEST - 1]
        text = np.searchsorted(offsets, np.arange(at, at + len(part)), side="right") - 1
        run = np.zeros(len(part), dtype=np.uint32)
        for size in range(1, LONGEST + 1):
            n = len(part) - size + 1
            if n <= 0:
                break
            run = run[:n] * np.uint32(0x9E3779B1) + part[size - 1 :] + np.uint32(size)
            inside = text[:n] == text[size - 1 :]
            slot = (run * np.uint32(0x85EBCA6B)) >> np.uint32(32 - 15)
            flat[(text[:n] * SLOTS + slot)[inside]] = True
    return out


def _unit_rows(sets: np.ndarray) -> np.ndarray:
    rows = sets.astype(np.float32)
    rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    return rows


def fit(packed: list[bytes], labels: list[str], landmarks: int = 256, ridge: float = 1e-3, seed: int = 7) -> Model:
    """Kernel ridge regression of each label against the rest, on `landmarks` of the rows (slot sets, a bit per slot)."""
    languages = sorted(set(labels))

    def unpack(some: list[bytes]) -> np.ndarray:
        return _unit_rows(np.unpackbits(np.frombuffer(b"".join(some), dtype=np.uint8)).reshape(len(some), -1))

    chosen = unpack([packed[i] for i in np.random.default_rng(seed).permutation(len(packed))[:landmarks]])
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    kernel = [unpack(packed[at : at + 100]) @ chosen.T for at in range(0, len(packed), 100)]
    features = np.concatenate(kernel) @ root
    targets = (np.array(labels)[:, None] == np.array(languages)).astype(np.float64)
    balance = 1 / targets.sum(axis=0)[np.argmax(targets, axis=1)]
    balance /= balance.sum()
    mean, target_mean = balance @ features, balance @ targets
    centred = features - mean
    gram = centred.T @ (centred * balance[:, None]) + ridge * np.eye(features.shape[1])
    coefficients = np.linalg.solve(gram, centred.T @ ((targets - target_mean) * balance[:, None]))
    weights = chosen.T @ (root @ coefficients)
    usual = np.zeros((SLOTS, len(languages)), dtype=np.float32)
    for i, language in enumerate(languages):
        own = [p for p, label in zip(packed, labels) if label == language]
        held = sum(np.unpackbits(np.frombuffer(p, dtype=np.uint8)).astype(np.int32) for p in own)
        usual[:, i] = held >= max(1, USUAL * len(own))
    return Model(languages, weights.astype(np.float32), (target_mean - mean @ coefficients).astype(np.float32), usual)


def _likeness(hits: np.ndarray, size: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """From 0 (chance) to 1 (all slots are usual): how much each text is like the language it is most like."""
    chance = usual.mean(axis=0)
    return np.clip((hits / np.maximum(size, 1e-9) - chance) / np.maximum(1 - chance, 1e-9), 0, 1).max(axis=1)


def learn(labelled: DataFrame, per_language: int = 500) -> Model:
    """Fit on at most `per_language` different texts of each language of `labelled` (text, lang), chosen by a hash of the text.

    Rows without text or language are left out. Only the sample's slot sets reach the driver.
    """
    order = Window.partitionBy("lang").orderBy("hash")
    texts = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    # Only hashes are ranked, so that copies shrink to one before texts are moved.
    chosen = texts.select("lang", "hash").distinct().withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language)
    sample = texts.join(F.broadcast(chosen.select("lang", "hash")), ["lang", "hash"]).dropDuplicates(["lang", "hash"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            sets = np.packbits(slot_sets(part.column("text")), axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row.tobytes() for row in sets], pa.binary()), part.column("lang")], ["slots", "lang"]
            )

    rows = sample.select("text", "lang").mapInArrow(encode, "slots binary, lang string").collect()
    if not rows:
        none = np.zeros((SLOTS, 0), dtype=np.float32)
        return Model([], none, np.zeros(0, dtype=np.float32), none)
    known = sorted((r["lang"], bytes(r["slots"])) for r in rows)
    return fit([slots for _, slots in known], [lang for lang, _ in known])


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of `docs` with `lang_pred`, `lang_score` and `lang_likeness` for their `text`, which is all that is looked at.

    The score (0 to 1) tells how clearly it is this language rather than another one that was
    learned, the likeness (0 to 1) how much the text is like any of them; it doesn't depend on
    how many there are. A null text, one without letters, or any text if no language was
    learned, is `und` with 0 for both. All other columns are kept, so none may have these names.
    """
    names = docs.columns
    n = len(model.languages)
    columns = np.concatenate([model.weights, model.usual, np.ones((SLOTS, 1), dtype=np.float32)], axis=1)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*model.languages, UNKNOWN], dtype=object)
        for part in (p for batch in batches for p in slices(batch, "text")):
            best, score, likeness = [], [], []
            for at in range(0, part.num_rows, 256):
                texts = part.column("text").slice(at, 256)
                products = _unit_rows(slot_sets(texts)) @ columns
                guess = products[:, :n] + model.bias
                top = guess.argmax(axis=1) if model.languages else np.zeros(len(texts), dtype=np.int64)
                named = np.array([bool(model.languages) and _has_letter(t) for t in texts.to_pylist()], dtype=bool)
                value = guess[np.arange(len(top)), top] if model.languages else np.zeros(len(top))
                best.append(np.where(named, top, len(languages) - 1))
                score.append(np.where(named, np.clip(value, 0, 1), 0).astype(np.float64))
                like = _likeness(products[:, n:-1], products[:, -1:], model.usual) if model.languages else value
                likeness.append(np.where(named, like, 0).astype(np.float64))
            yield pa.RecordBatch.from_arrays(
                [
                    *part.columns, pa.array(languages[np.concatenate(best)], pa.string()),
                    pa.array(np.concatenate(score)), pa.array(np.concatenate(likeness)),
                ],
                [*names, "lang_pred", "lang_score", "lang_likeness"],
            )

    added = StructType.fromDDL("lang_pred string, lang_score double, lang_likeness double")
    return docs.mapInArrow(predict, StructType([*docs.schema.fields, *added.fields]))
