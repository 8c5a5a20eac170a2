"""Quality scores on documents that were never learned from, and on odd rows."""

import os
import random

import numpy as np
import pyarrow as pa

from cinelytics.llm.jobs import document_quality
from cinelytics.llm.quality_score import SLOT_BITS, learn, score_quality, slot_counts


def test_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality is not null")
    held = document_quality(spark, root).where("held_out").join(labels, "doc_id")
    rows = [(r.quality, r.predicted) for r in held.select("quality", "predicted").collect()]
    low = [predicted for quality, predicted in rows if quality == 0]
    high = [predicted for quality, predicted in rows if quality == 1]
    assert len(low) > 50 and sum(low) / len(low) < 0.1
    assert sum(high) / len(high) > 0.98


def test_odd_rows(spark):
    pick = random.Random(1)
    # Made-up texts: plain words against shouted ones.
    texts = [" ".join("".join(pick.choices("abcde", k=5)) for _ in range(60)) for _ in range(40)]
    rows = [(i, t.upper() + "!!" if i % 2 else t, "kept") for i, t in enumerate(texts)]
    rows += [(50, None, "kept"), (51, "", None), (52, "!", None), (53, "plain bead cab " * 200_000, None), (53, "plain bead cab " * 200_000, None), (None, "ad", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([(i, 1 - i % 2, "x") for i in range(40)] * 2 + [(50, 1, ""), (52, None, ""), (None, 1, "")], "doc_id long, quality int, text string")
    found = [(r.doc_id, r.quality_score) for r in score_quality(docs, learn(docs, labels)).collect()]
    scores = dict(found)
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(0, 40, 2)) > 0.5 > max(scores[i] for i in range(1, 40, 2))
    assert scores[50] == scores[51]
    nothing = learn(docs.where("false"), labels)
    assert {r.quality_score for r in score_quality(docs, nothing).collect()} == {0.5}
    assert score_quality(docs.where("false"), nothing).count() == 0


def test_slots_depend_on_the_text_alone():
    texts = ["one one two", "", "é" * 100_000, "x" * 70_000 + " end", "one one two"]
    together = slot_counts(pa.array(texts))
    for text, (slots, counts) in zip(texts, together):
        (alone,) = slot_counts(pa.array([text]))
        assert np.array_equal(slots, alone[0]) and np.array_equal(counts, alone[1])
        assert not len(slots) or slots.max() < 1 << SLOT_BITS
