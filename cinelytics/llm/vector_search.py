"""Approximate nearest neighbours by inner product, with a pruned graph per shard.

Distinct vectors are dealt to shards of bounded size. Each shard is a directed graph: new
vectors search the graph so far for neighbours, and of those an edge is kept only if no kept
neighbour is much closer to it (relaxed pruning), which leaves a few short and some long edges.
A query walks every shard's graph with a beam, and the shards' best finds are merged.
An extra coordinate gives all vectors of a shard equal length, so that the nearest by distance
is the one with the largest inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.session import new_run_dir

DEGREE = 32
BEAM = 64  # candidates kept while the graph is built
SEARCH_BEAM = 192  # and for a query; a few very long vectors make the others look alike, which needs a wide beam
SLACK = 1.2  # how much closer a kept neighbour must be to make an edge superfluous
SHARD_VECTORS = 1 << 14
QUERY_BLOCK = 1 << 11
INDEX_SCHEMA = "dims int, shard int, vectors binary, edges binary, ids array<array<bigint>>"
FOUND_SCHEMA = "query_id bigint, vec_id bigint, score double"


def _walk(points: np.ndarray, edges: np.ndarray, targets: np.ndarray, beam: int, width: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` best points found for each target and their inner products, best first; -1 where there are fewer."""
    rows = np.arange(len(targets))[:, None]
    ids = np.full((len(targets), beam), -1, dtype=np.int32)
    value = np.full((len(targets), beam), -np.inf, dtype=np.float32)
    ids[:, 0], value[:, 0] = 0, targets @ points[0]
    done = ids < 0
    active = np.arange(len(targets))
    while len(active):
        own, seen = ids[active], done[active]
        pick = np.argsort(seen, axis=1, kind="stable")[:, :width]
        line = rows[: len(active)]
        skip = seen[line, pick]
        seen[line, pick] = True
        near = np.where(skip[:, :, None], -1, edges[own[line, pick]]).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        score = np.matmul(points[near], targets[active][:, :, None])[:, :, 0]
        # A worse one than the whole beam can't enter; one that is in it already must not enter twice.
        useful = (near >= 0) & (score > value[active][:, -1:])
        a, b = np.nonzero(useful)
        useful[a, b] = ~(own[a] == near[a, b][:, None]).any(axis=1)
        score = np.where(useful, score, -np.inf)
        all_ids = np.concatenate([own, np.where(useful, near, -1)], axis=1)
        all_value = np.concatenate([value[active], score], axis=1)
        all_seen = np.concatenate([seen, ~useful], axis=1)
        best = np.argsort(-all_value, axis=1, kind="stable")[:, :beam]
        ids[active], value[active], done[active] = all_ids[line, best], all_value[line, best], all_seen[line, best]
        active = active[~done[active].all(axis=1)]
    return ids, value


def _prune(points: np.ndarray, at: np.ndarray, near: np.ndarray, squared: float) -> np.ndarray:
    """At most DEGREE diverse edges for each point of `at` among the candidates `near` (-1: none)."""
    out = np.full((len(at), DEGREE), -1, dtype=np.int32)
    for begin in range(0, len(at), 256):
        own, ids = at[begin : begin + 256], near[begin : begin + 256]
        vectors = points[ids]
        far = squared - np.matmul(vectors, points[own][:, :, None])[:, :, 0]
        open_ = (ids >= 0) & (ids != own[:, None])
        order = np.argsort(np.where(open_, far, np.inf), axis=1, kind="stable")
        line = np.arange(len(own))[:, None]
        ids, far, open_, vectors = ids[line, order], far[line, order], open_[line, order], vectors[line, order]
        between = squared - np.matmul(vectors, vectors.transpose(0, 2, 1))
        rows = np.arange(len(own))
        for slot in range(DEGREE):
            first = open_.argmax(axis=1)
            has = open_[rows, first]
            if not has.any():
                break
            out[begin + rows[has], slot] = ids[rows, first][has]
            open_ &= SLACK**2 * between[rows, first] > far
            open_[rows, first] = False
    return out


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points (the vectors with one more coordinate) and the edges of their graph, DEGREE per point, -1 where unused."""
    norms = np.einsum("ij,ij->i", vectors, vectors)
    squared = float(norms.max())
    points = np.column_stack([vectors, np.sqrt(np.maximum(squared - norms, 0))]).astype(np.float32)
    edges = np.full((len(points), DEGREE), -1, dtype=np.int32)
    start = 0
    while start < len(points):
        end = min(len(points), max(256, start + min(start // 2, 1024)))
        new = np.arange(start, end)
        inside = np.argpartition(-(points[new] @ points[new].T), min(DEGREE, len(new) - 1), axis=1)[:, : DEGREE + 1] + start
        near = np.concatenate([inside, _walk(points, edges, points[new], BEAM)[0]], axis=1) if start else inside
        edges[new] = _prune(points, new, near, squared)
        # Edges back: every chosen neighbour weighs its new admirers, nearest first, against its own edges.
        source, target = np.repeat(new, DEGREE), edges[new].reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", points[source], points[target]), target))
        source, target = source[order], target[order]
        hubs, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
        few = place < DEGREE
        back = np.full((len(hubs), DEGREE), -1, dtype=np.int32)
        back[np.searchsorted(hubs, target[few]), place[few]] = source[few]
        both = np.sort(np.concatenate([edges[hubs], back], axis=1), axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        edges[hubs] = _prune(points, hubs, both, squared)
        start = end
    return points, edges


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding) rows whose vector is neither null nor zero nor has a null or non-finite component."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    return rows.where(fine & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()).distinct()


def build_index(vectors: DataFrame, folder: str, nearest: int) -> None:
    """Store one graph per shard of `vectors` (vec_id, embedding) in `folder`.

    Equal vectors are one point with their `nearest` + 1 smallest ids, which is all that a
    search for `nearest` neighbours can return of them.
    """
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    few = usable(vectors).withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= nearest + 1)
    points = few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = points.select(F.size("embedding").alias("dims"), "embedding", "ids")
    shards = -(-vectors.count() // SHARD_VECTORS) or 1

    def build(table: pa.Table) -> pa.Table:
        values = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        data = values.astype(np.float32).reshape(table.num_rows, -1)
        order = np.lexsort(data.T)
        data = data[order]
        _, edges = build_graph(data)
        row = [table.column("dims")[:1], table.column("shard")[:1], [data.tobytes()], [edges.tobytes()]]
        ids = table.column("ids").combine_chunks().take(pa.array(order)).to_pylist()
        types = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        columns = [pa.array(getattr(v, "to_pylist", lambda v=v: v)(), t) for v, t in zip(row, types)]
        return pa.table([*columns, pa.array([ids], pa.list_(pa.list_(pa.int64())))], ["dims", "shard", "vectors", "edges", "ids"])

    dealt = points.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    dealt.groupBy("dims", "shard").applyInArrow(build, INDEX_SCHEMA).write.parquet(folder)


def search_index(index: DataFrame, queries: DataFrame, nearest: int) -> DataFrame:
    """The `nearest` vectors of an index for each row of `queries` (vec_id, embedding) but its own.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision;
    equal scores are ranked by vec_id. Queries meet the shards in blocks of bounded size.
    """
    asked = usable(queries)
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    packed = asked.groupBy(F.size("embedding").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list("vec_id").alias("query_ids"), F.flatten(F.collect_list("embedding")).alias("targets")
    )
    shards = index.groupBy("dims").agg(F.collect_list("shard").alias("shards"))
    visits = packed.join(shards, "dims").withColumn("shard", F.explode("shards")).drop("shards", "block")
    pairs = visits.join(index, ["dims", "shard"])

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                dims = row["dims"].as_py()
                data = np.frombuffer(row["vectors"].as_buffer(), dtype=np.float32).reshape(-1, dims)
                edges = np.frombuffer(row["edges"].as_buffer(), dtype=np.int32).reshape(len(data), -1)
                asked_ids = row["query_ids"].values.to_numpy()
                targets = row["targets"].values.to_numpy().astype(np.float32).reshape(-1, dims)
                found = np.concatenate(
                    [_walk(data, edges, targets[at : at + 512], SEARCH_BEAM)[0] for at in range(0, len(targets), 512)]
                )[:, : nearest + 1]
                line, slot = np.nonzero(found >= 0)
                point = found[line, slot]
                score = np.einsum("ij,ij->i", targets[line].astype(np.float64), data[point].astype(np.float64))
                ids = row["ids"].values
                offsets = ids.offsets.to_numpy()
                count = np.diff(offsets)[point]
                pair = np.repeat(np.arange(len(point)), count)
                nth = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
                vec_id = ids.values.to_numpy()[offsets[point][pair] + nth]
                query_id = asked_ids[line[pair]]
                other = vec_id != query_id
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_id[other]), pa.array(vec_id[other]), pa.array(score[pair][other])], ["query_id", "vec_id", "score"]
                )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.mapInArrow(search, FOUND_SCHEMA).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 20) -> DataFrame:
    """Index all of `vectors` and search it for `queries`; see `search_index`."""
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "vector_index")
    build_index(vectors, folder, nearest)
    return search_index(spark.read.parquet(folder), queries, nearest)
