"""Near-duplicate documents: dart signatures propose pairs, exact similarity of word shingles decides.

Documents are sets of five-word shingles. Signatures are cut into bands; documents that agree
on a whole band share a bucket. First, the best connected document of a bucket leads and is
compared with all others, then the best of those that are similar to no document yet, and so
on for a few rounds. Groups of copies thus become one class at a few comparisons per copy. In
buckets that still hold several classes, every pair of different classes is compared then,
unless the sets' sizes and their rarest shingles prove that it can't be similar enough. Exact
copies are one document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.darts import signatures
from cinelytics.llm.prefilter import may_match
from cinelytics.llm.stored import stored
from cinelytics.llm.words import FOLDED, mix, signed, slices, split_words, window_hashes
from cinelytics.operators.graph import connected

SHINGLE = 5
BANDS, ROWS = 24, 4  # a pair with similarity 0.8 misses all bands once in 300,000 times
ROUNDS = 3  # with leaders, before all pairs that are left
COMMON = 1 << 17  # shingles whose frequency is known when the rarest of a text are picked


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and their bounds per text; a text of fewer words is one shingle."""
    words = split_words(texts, FOLDED)
    counts = np.diff(words.bounds)
    grams = window_hashes(words.hashes, SHINGLE)
    text = np.repeat(np.arange(len(texts)), counts)
    inside = np.arange(len(grams)) + SHINGLE <= words.bounds[text[: len(grams)] + 1]
    hashes, owner = grams[inside], text[: len(grams)][inside]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        if len(short):
            hashes = np.r_[hashes, window_hashes(words.hashes, size)[words.bounds[short]]]
            owner = np.r_[owner, short]
    order = np.argsort(owner, kind="stable")
    return hashes[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))


def _buckets(texts: DataFrame) -> DataFrame:
    """(node, bucket) for every band of every distinct text that has words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            hashes, bounds = _shingles(part.column("text"))
            some = np.diff(bounds) > 0
            rows = signatures(hashes, bounds, BANDS * ROWS)[some].reshape(-1, BANDS, ROWS)
            bucket = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(rows), 1))
            for i in range(ROWS):
                bucket = mix(bucket * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
            values = pa.array(signed(bucket.reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("node").filter(pa.array(some)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * BANDS, pa.int32()), values),
                ],
                ["node", "buckets"],
            )

    signed_texts = texts.mapInArrow(sign, "node bigint, buckets array<bigint>").dropDuplicates(["node"])
    return signed_texts.select("node", F.explode("buckets").alias("bucket"))


def _shingle_sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles): the distinct shingles of each text of `nodes`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            hashes, bounds = _shingles(part.column("text"))
            # 32 bits tell the few thousand shingles of two texts apart.
            sets = [np.unique((hashes[a:b] >> np.uint64(32)).astype(np.uint32)) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"]
            )

    texts = may_match(texts, "node", nodes)
    # Spark would move a semi join ahead of that filter and shuffle all texts; nodes are distinct anyway.
    return texts.join(nodes, "node").dropDuplicates(["node"]).mapInArrow(cut, "node bigint, shingles binary")


def _similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts have at least this Jaccard similarity.

    Sets are much larger than pairs, so each side's join moves only those that its pairs name.
    """
    pairs = stored(pairs, "near_pairs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                one, other = (np.frombuffer(v.as_buffer(), dtype=np.uint32) for v in (x, y))
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(both >= least * (len(one) + len(other) - both))
            mask = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(mask) for c in ("a", "b")], ["a", "b"])

    one = may_match(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a", pairs)
    other = may_match(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b", pairs)
    return pairs.join(one, "a").join(other, "b").mapInArrow(compare, "a bigint, b bigint")


def _common_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in a quarter of the texts, in ascending order, and how often each occurs there."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(values)], ["shingle"])

    counts = sets.where("pmod(node, 4) = 0").select("shingles").mapInArrow(spread, "shingle int").groupBy("shingle").count()
    top = counts.where("count > 2").orderBy(F.desc("count"), "shingle").limit(COMMON).toArrow()
    shingles, count = top.column("shingle").to_numpy().view(np.uint32), top.column("count").to_numpy()
    order = np.argsort(shingles)
    return shingles[order], count[order]


def _pairs_apart(classes: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of different classes of `classes` (node, class), with all that have a similarity of at least `least`.

    All sets are put in one order, rare shingles first. The first shingle that two similar sets
    share then stands near the start of both, and what follows it bounds how many they share.
    The order decides only how many other pairs come along.
    """
    sets = stored(sets.join(classes, "node"), "near_apart")
    common, count = _common_shingles(sets)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, places, sizes = [], [], []
            for value in batch.column("shingles"):
                own = np.frombuffer(value.as_buffer(), dtype=np.uint32)
                often = np.zeros(len(own), dtype=np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, own), len(common) - 1)
                    often = np.where(common[at] == own, count[at], 0)
                first = np.argsort(often, kind="stable")[: int(len(own) * (1 - least) + 1e-6) + 1]
                shingles.append(own[first])
                places.append(np.arange(len(first), dtype=np.int32))
                sizes.append(len(own))
            if not sizes:
                continue
            row = np.repeat(np.arange(len(sizes)), [len(p) for p in places])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node").take(pa.array(row)), batch.column("class").take(pa.array(row)),
                    pa.array(np.concatenate(shingles).view(np.int32)), pa.array(np.concatenate(places)),
                    pa.array(np.array(sizes, dtype=np.int32)[row]),
                ],
                ["node", "class", "shingle", "place", "size"],
            )

    starts = stored(sets.mapInArrow(begin, "node bigint, class bigint, shingle int, place int, size int"), "near_starts")
    shared = starts.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    starts = stored(starts.join(shared.select("shingle"), "shingle"), "near_shared")
    one, other = starts.alias("one"), starts.alias("other")
    both = F.least(F.col("one.size") - F.col("one.place"), F.col("other.size") - F.col("other.place"))
    enough = both >= F.lit(least) * (F.col("one.size") + F.col("other.size") - both) - F.lit(1e-6)
    met = (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.node") < F.col("other.node"))
    pairs = one.join(other, met & (F.col("one.class") != F.col("other.class")) & enough)
    return pairs.select(F.col("one.node").alias("a"), F.col("other.node").alias("b")).distinct()


def _links(texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between different texts, enough to connect every group of near-duplicates."""
    buckets = stored(_buckets(texts), "near_buckets")
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    nodes = buckets.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("degree"), F.collect_list("bucket").alias("buckets"))
    nodes = stored(nodes, "near_nodes")  # at most BANDS buckets each
    sets = stored(_shingle_sets(texts, nodes.select("node")), "near_shingles")
    members = nodes.select(F.explode("buckets").alias("bucket"), "node", "degree", F.lit(True).alias("alone"))
    links = None
    for _ in range(ROUNDS):
        leaders = members.where("alone").groupBy("bucket").agg(F.max(F.struct("degree", "node")).alias("leader"))
        # A leader meets all others of its bucket now and leaves it.
        led = members.join(leaders.select("bucket", F.col("leader.node").alias("leader")), "bucket", "left")
        led = stored(led.where("leader is null or node <> leader"), "near_members")
        # Leaders are few, so all on one side they need few sets there.
        pairs = led.where("leader is not null").select(F.col("node").alias("a"), F.col("leader").alias("b"))
        found = stored(_similar(pairs.distinct(), sets, least), "near_links")
        links = found if links is None else links.unionByName(found)
        placed = found.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("placed", F.lit(True))
        alone = F.col("alone") & F.col("placed").isNull()
        members = stored(led.join(placed, "node", "left").select("bucket", "node", "degree", alone.alias("alone")), "near_members")
    labels = connected(links)
    members = members.join(labels, "node", "left").select("bucket", "node", F.coalesce("label", "node").alias("class"))
    mixed = members.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    apart = stored(members.join(mixed.select("bucket"), "bucket").select("node", "class").distinct(), "near_classes")
    more = _similar(_pairs_apart(apart, sets, least), sets, least)
    return labels.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(more)


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, text_hash, and class_id, the smallest doc_id of its class.

    A class holds documents that a chain of pairs connects, each with a similarity of at least
    `least`. Words are runs of letters and digits in any case; a text of fewer than five words
    is one shingle. Texts without words, null ones included, are classes of their own. Repeated
    rows are in one class. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("node"), "text")
    texts = rows.select("node", "text").where("text is not null")
    groups = connected(_links(texts, least)).withColumnRenamed("label", "group")
    has_word = F.rlike("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"))
    placed = rows.select("doc_id", "node", F.coalesce(has_word, F.lit(False)).alias("worded")).join(groups, "node", "left")
    placed = placed.withColumn("group", F.coalesce("group", "node"))
    first = placed.where("worded").groupBy("group").agg(F.min("doc_id").alias("first"))
    return placed.join(first, "group", "left").select(
        "doc_id", F.col("node").alias("text_hash"), F.when(F.col("worded"), F.col("first")).otherwise(F.col("doc_id")).alias("class_id")
    )


def keep_one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of `docs`, unchanged, but of every class of near-duplicates only the one with the smallest doc_id.

    If that id has several rows, one of them stays. Rows without id are kept only if no row
    with one is in their class.
    """
    classes = near_duplicates(docs, least)
    spare = classes.where("class_id is distinct from doc_id").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash"))
    return docs.join(spare.distinct(), same, "left_anti").dropDuplicates(["doc_id", "text"])
