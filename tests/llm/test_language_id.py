"""Language identification measured on documents it never learned from."""

import os
import random

from corpus_pipeline import known_language
from cinelytics.llm.jobs import document_languages
from cinelytics.llm.language_id import identify, learn


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    held = document_languages(spark, root).where("held_out and lang_pred <> 'und'").join(truth, "doc_id")
    right, total = held.selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert total > 100 and right / total > 0.95


def test_texts_without_letters_and_empty_tables(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 !?", None), (4, "the old house", "en"), (5, "das alte Haus", "de"), (5, "das alte Haus", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = sorted((r.doc_id, r.lang_pred) for r in identify(docs, learn(docs)).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (5, "de")]
    nothing = learn(docs.where("false"))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
    assert identify(docs.where("false"), nothing).count() == 0


def test_texts_unlike_all_languages_go_and_clean_ones_stay(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    # Random characters and sentences in other languages, made up for the test.
    pick = random.Random(5)
    strange = ["".join(pick.choice("qwxzkjvbpfgh0123456789#$%&*+=/") for _ in range(n)) for n in (200, 2000, 20000)]
    strange += ["Старый дом стоит у реки, и никто в нём давно не живёт.", "古い家は川のそばに立っていて、長い間誰も住んでいません。"]
    added = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(strange)], docs.schema)
    kept = {r.doc_id for r in known_language(spark, docs.unionByName(added), root).select("doc_id").collect()}
    assert kept == {r.doc_id for r in docs.where(r"text rlike '\\p{L}'").select("doc_id").collect()}


def test_copies_of_a_text_take_one_place_in_the_sample(spark):
    rows = [(f"made up text number {i * i}", lang) for i in range(20) for lang in ("en", "de")]
    once, often = (spark.createDataFrame(rows * n, "text string, lang string") for n in (1, 30))
    assert (learn(once, per_language=8).weights == learn(often, per_language=8).weights).all()
