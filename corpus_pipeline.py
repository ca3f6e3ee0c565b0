"""Turn raw documents into token files for training.

Each stage takes the documents that the one before it kept.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclens.llm import decontamination, language, mixing, near_dedup, token_files
from synclens.llm.text import materialise
from synclens.session import new_location
from synclens.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: those without text or without any letter.

    Where no document is labelled, no language can be learned, and only the letters count.
    """
    model = language.train(docs)
    if not model:
        return docs.filter(language.has_letters(docs.text))
    found = language.identify(docs, model)
    return found.filter(found.lang_pred != language.UNKNOWN).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Near duplicates share four fifths of their five-word sequences.  Rows that repeat an id, or
    have none, are documents of their own.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("key"))
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    if not ids.filter("n > 1 or doc_id is null").isEmpty():
        # Row numbers in the order of the ids, written so that every later read sees the same.
        ordered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("at")).orderBy(
            F.col("doc.doc_id").asc_nulls_last(), "at")
        rows = materialise(ordered.select("doc", F.monotonically_increasing_id().alias("key")), "numbered-documents")
    found = near_dedup.near_duplicates(
        rows.select(F.col("key").alias("doc_id"), "doc.text"), shingle=5, similar=80)
    dropped = found.filter("not kept").select(F.col("doc_id").alias("key"))
    return rows.join(dropped, "key", "left_anti").select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that largely repeat benchmark items."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return decontamination.contamination(docs, benchmark).filter("not contaminated").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token files and report what these hold."""
    path = new_location(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, vocabulary, path)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed_sources),
    ("token files", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``.

    Every stage's result is written to the session's work folder before the next one reads it.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
