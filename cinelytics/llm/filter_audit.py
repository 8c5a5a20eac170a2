"""How a corpus' filters interact: what each removes, alone and in every order of all of them.

Documents are first counted per part of the corpus and set of filters that they fail, so all
that follows works on a few cells. A walk in Gray-code order then passes every subset of the
filters, switching one filter on or off at a time: each cell keeps the number of active filters
that it fails, and the survivors are a running sum. What a filter removes after any others is
the difference of two stored states.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]+"
COUNTS = ("rows", "good", "toxic")  # of a cell: documents, those labelled as good, those labelled as toxic

STEPS_SCHEMA = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def text_failures(text: Column) -> dict[str, Column]:
    """Per filter, whether a text fails it: A under 100 words, B under 80 % different words,
    C over 10 % capitals A-Z, D any of #$%&*|. Words stand between white space; case counts."""
    words = F.filter(F.split(text, BLANK), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": capitals * 100 > F.length(text) * 10,
        "D": F.rlike(text, F.lit("[#$%&*|]")),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents per part and set of failed filters: part, mask (bit i for the i-th filter), rows, good, toxic.

    `docs` has doc_id, text and the column `part`, `labels` has doc_id, quality and toxic. The
    filters are those of `text_failures` and, last, E: a row with a smaller doc_id has the same
    text. Null texts are empty, null parts are the part "", and a null doc_id comes before all
    others. Repeated rows count each, repeated labels once: a document is good or toxic if any
    of its labels says so. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(F.col("text"))
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())), F.lit(0))
    own = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text")
    )
    # 128 bits stand for the text from here on.
    own = own.select("doc_id", "part", mask.alias("mask"), F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), "text").alias("y"))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    own = own.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    alike = ["x", "y", "mask", "part", "good", "toxic"]
    rows = own.groupBy("doc_id", *alike).agg(F.count(F.lit(1)).alias("n"))
    # Copies shrink to one row per part and label before they meet, however many there are.
    groups = rows.groupBy(*alike).agg(F.sum("n").alias("rows"), F.min(F.struct("doc_id", "n")).alias("first"))
    least = F.min(F.struct("first.doc_id")).over(Window.partitionBy("x", "y"))
    firsts = F.when(least["doc_id"].eqNullSafe(F.col("first.doc_id")), F.col("first.n")).otherwise(0)
    split = groups.withColumn("firsts", firsts).select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct("mask", F.col("firsts").alias("n")),
            F.struct((F.col("mask") + (1 << len(failures))).alias("mask"), (F.col("rows") - F.col("firsts")).alias("n")),
        )).alias("cell"),
    )
    return split.where("cell.n > 0").groupBy("part", "cell.mask").agg(
        F.sum("cell.n").alias("rows"), F.sum(F.col("cell.n") * F.col("good")).alias("good"), F.sum(F.col("cell.n") * F.col("toxic")).alias("toxic")
    )


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """For every subset of the filters (as bits), the sums of `counts` over the cells that fail none of them."""
    states = np.zeros((1 << filters, counts.shape[1]), dtype=np.int64)
    failing, active = np.zeros(len(masks), dtype=np.int64), 0
    alive = states[0] = counts.sum(axis=0)
    for i in range(1, 1 << filters):
        toggled = (i & -i).bit_length() - 1  # the one filter in which this Gray code differs from the last one
        active ^= 1 << toggled
        hit = masks >> toggled & 1 == 1
        if active >> toggled & 1:
            alive = alive - counts[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            alive = alive + counts[hit & (failing == 0)].sum(axis=0)
        states[active] = alive
    return states


def filter_steps(cells: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """For every part of `cells` (see `failure_cells`), every order of the filters and every step of it, what happens there.

    Returns part, filter_order, step (from 1) and the documents kept after the step, removed in
    it, redundant (failing its filter, but removed before), unique_fails (failing its filter
    only), good_lost and toxic_lost (removed in it, by label) and shapley: what its filter
    removes, summed over all orders. All orders are listed, so keep the filters few.
    """
    types = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}
    size, orders = len(filters), list(permutations(range(len(filters))))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, cells in ((p, c) for b in batches for p, c in zip(b.column("part").to_pylist(), b.column("cells").to_pylist())):
            masks = np.array([c["mask"] for c in cells], dtype=np.int64)
            counts = np.array([[c[name] for name in COUNTS] for c in cells], dtype=np.int64)
            states = survivors(masks, counts, size)
            fails = [int(counts[masks >> f & 1 == 1, 0].sum()) for f in range(size)]
            only = [int(counts[masks == 1 << f, 0].sum()) for f in range(size)]
            shares = [0] * size
            for before in range(1 << size):
                n = before.bit_count()
                for f in (f for f in range(size) if not before >> f & 1):
                    shares[f] += factorial(n) * factorial(size - n - 1) * int(states[before, 0] - states[before | 1 << f, 0])
            out = []
            for order in orders:
                name, before = "".join(filters[f] for f in order), 0
                for step, f in enumerate(order, 1):
                    after = before | 1 << f
                    removed, good, toxic = (states[before] - states[after]).tolist()
                    out.append((part, name, step, int(states[after, 0]), removed, fails[f] - removed, only[f], good, toxic, shares[f]))
                    before = after
            yield pa.RecordBatch.from_arrays([pa.array(c, shape.field(i).type) for i, c in enumerate(zip(*out))], schema=shape)

    shape = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in STEPS_SCHEMA.split(", "))])
    gathered = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("cells"))  # at most 2 ** filters each
    return gathered.mapInArrow(walk, STEPS_SCHEMA)
