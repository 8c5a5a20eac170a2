"""From raw documents to packed training sequences: the stages of a corpus, in order.

Each stage takes what the one before it kept, stored as a table, and all but the last return
the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import decontaminate, language_id, line_dedup, near_dedup, packing
from cinelytics.session import new_run_dir

LEAST_LIKENESS = 0.45  # 14,000 labelled texts that were not learned from all have more than 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters or unlike all languages go."""
    found = language_id.identify(docs, language_id.learn(docs))
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("lang_likeness") >= LEAST_LIKENESS)).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which nothing remains go."""
    kept = line_dedup.drop_repeated_lines(docs).where("removed_chars = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        size = F.when(F.col("removed_chars") > 0, F.length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_dedup.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't hold a notable share of benchmark text."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in training sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near-duplicates", one_of_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_run_dir(spark, f"corpus_{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
