"""Runnable jobs over a folder of tables: `job(spark, root)` applies an operator with its standard parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import (
    decontaminate,
    filter_audit,
    language_id,
    license_scan,
    line_dedup,
    near_dedup,
    packing,
    quality_score,
    substring_dedup,
    token_files,
    vector_search,
)
from cinelytics.session import new_run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of all documents and list what they hold, with a checksum per document."""
    folder = new_run_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, root, "documents"), folder, end_id=2)
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), capacity=1024, end_id=0)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, in windows of 13 words, and in which items."""
    hits = decontaminate.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
    )


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """License and copyright notices of every document: base phrases with their places, and all labels."""
    found = license_scan.license_notices(_table(spark, root, "documents"))
    base = F.filter("notices", lambda n: n["kind"] == license_scan.BASE)
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    starts = F.transform(base, lambda n: n["start"].cast("bigint"))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        license_scan.confidence(F.col("notices")).alias("score"),
    )


def training_split() -> Column:
    """Whether a document may be learned from: the checksum of its id leaves four of five for that, the rest to measure."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, root, "documents")
    model = language_id.learn(docs.where(training_split()))
    texts = docs.select("doc_id", (~F.coalesce(training_split(), F.lit(True))).alias("held_out"), "text")
    return language_id.identify(texts, model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, root: str, least: float = 0.3) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones, and whether it reaches `least`."""
    docs = _table(spark, root, "documents")
    model = quality_score.learn(docs.where(training_split()), _table(spark, root, "labels"))
    texts = docs.select("doc_id", (~F.coalesce(training_split(), F.lit(True))).alias("held_out"), "text")
    score = F.col("quality_score")
    return quality_score.score_quality(texts, model).select(
        "doc_id", "held_out", score.alias("score"), (score >= least).cast("int").alias("predicted")
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five usual filters remove from the documents of each language, in every order of the filters."""
    return filter_audit.filter_steps(filter_audit.failure_cells(_table(spark, root, "documents"), _table(spark, root, "labels")))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    vectors = _table(spark, root, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), nearest=20)


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without runs of 35 words that stand anywhere else, with a digest of it."""
    kept = substring_dedup.remove_repeats(_table(spark, root, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, named by its smallest doc_id."""
    return near_dedup.near_duplicates(_table(spark, root, "documents")).select("doc_id", "class_id")


def text_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without passages of several lines that an earlier document has."""
    return line_dedup.drop_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))
