"""Token ids as flat binary files that training jobs map into memory.

A store is a folder of shards. `<shard>.ids` holds the unsigned little-endian ids of the
shard's documents one after another, 16 bits each if the vocabulary allows it, else 32;
`<shard>.docs` holds 64-bit integers: for each document its id (0 for null) and the offset of
its first token in the shard. The table `shards` lists the finished shards in order, with the
number of tokens before each, so that a document's place in the whole store is a sum of two
numbers. Files of failed or repeated tasks are never listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.llm.tokens import encoder
from cinelytics.llm.words import slices

SHARD_SCHEMA = "shard int, name string, id_bytes int, documents bigint, null_ids bigint, tokens bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
READ_BYTES = 1 << 22


def write_token_files(docs: DataFrame, folder: str, end_id: int, tokenizer_file: str | None = None) -> None:
    """Store the ids of `docs` (doc_id, text; other columns are ignored) in `folder`, in ascending doc_id order.

    Null ids come first; rows with equal ids are ordered by their text's hash. A null or empty
    text is stored as its end id alone, an empty table as a store without shards.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "_tie"]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("_tie"))
    ordered = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    numbered = ordered.select(F.spark_partition_id().alias("shard"), "doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        end = np.array([end_id], dtype="<u4").tobytes()
        where, root = fs.FileSystem.from_uri(folder)
        name, shard, ids_file, docs_file = uuid.uuid4().hex, None, None, None
        documents = nulls = tokens = 0
        for batch in batches:
            for part in slices(batch, "text"):
                if ids_file is None:
                    shard = part.column("shard")[0].as_py()
                    where.create_dir(root, recursive=True)
                    ids_file = where.open_output_stream(f"{root}/{name}.ids")
                    docs_file = where.open_output_stream(f"{root}/{name}.docs")
                encoded = [ids + end for ids in encode.encode(part.column("text").to_pylist())]
                sizes = np.array([len(ids) // 4 for ids in encoded], dtype="<i8")
                index = np.empty((len(encoded), 2), dtype="<i8")
                index[:, 0] = part.column("doc_id").fill_null(0).to_numpy()
                index[:, 1] = tokens + np.cumsum(sizes) - sizes
                ids_file.write(np.frombuffer(b"".join(encoded), dtype="<u4").astype(f"<u{width}").tobytes())
                docs_file.write(index.tobytes())
                documents, tokens = documents + len(encoded), tokens + int(sizes.sum())
                nulls += part.column("doc_id").null_count
        encode.forget()
        if ids_file is not None:
            ids_file.close()
            docs_file.close()
            row = [[shard], [name], [width], [documents], [nulls], [tokens]]
            types = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["shard", "name", "id_bytes", "documents", "null_ids", "tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names)

    numbered.mapInArrow(write, SHARD_SCHEMA).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a store: doc_id, start (tokens of all documents before it), n_tokens, ids (32-bit little-endian)."""
    shards = spark.read.parquet(f"{folder}/shards")
    # One row per shard: this window is as small as the list of files.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    based = shards.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    spread = based.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, root = fs.FileSystem.from_uri(folder)
        is_local = isinstance(where, fs.LocalFileSystem)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with where.open_input_file(f"{root}/{shard['name']}.docs") as f:
                index = np.frombuffer(f.read(), dtype="<i8").reshape(-1, 2)
            starts, width = np.append(index[:, 1], shard["tokens"]), shard["id_bytes"]
            path = f"{root}/{shard['name']}.ids"
            with pa.memory_map(path) if is_local else where.open_input_file(path) as f:
                at = 0
                while at < len(index):
                    limit = starts[at] + READ_BYTES // 4
                    end = max(at + 1, int(np.searchsorted(starts, limit, side="right")) - 1)
                    raw = f.read_at(int(starts[end] - starts[at]) * width, int(starts[at]) * width)
                    ids = np.frombuffer(raw, dtype=f"<u{width}").astype("<u4")
                    bounds = starts[at : end + 1] - starts[at]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(index[at:end, 0], mask=np.arange(at, end) < shard["null_ids"]),
                            pa.array(shard["base"] + starts[at:end]),
                            pa.array(np.diff(bounds)),
                            pa.array([ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    at = end

    return spread.mapInArrow(read, DOCUMENT_SCHEMA)
