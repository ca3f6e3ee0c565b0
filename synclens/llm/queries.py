"""The corpus jobs over a folder of raw tables, each ``<folder>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclens.llm import (collocations, decontamination, exact_dedup, html_text, language, mixing,
                          near_dedup, personal_data, repeats, resampling, secrets, toxicity)
from synclens.llm import token_files as token_io
from synclens.session import new_location
from synclens.sources.tables import table_path


def _read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table)).select(*columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes of each document."""
    return mixing.mix_report(_read(spark, folder, "documents", "doc_id", "text", "source"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    return decontamination.contamination(
        _read(spark, folder, "documents", "doc_id", "text"),
        _read(spark, folder, "benchmark", "item_id", "text")).select(
        "row.doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = _read(spark, folder, "documents", "doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    model = language.train(docs.filter(fold != 1))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "row.doc_id", F.coalesce(F.crc32(F.col("row.doc_id").cast("string")) % 3 == 1, F.lit(False))
        .alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(_read(spark, folder, "documents", "doc_id", "text"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    return secrets.secret_spans(_read(spark, folder, "documents", "doc_id", "text"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.personal_spans(_read(spark, folder, "documents", "doc_id", "text"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back what each one holds."""
    path = new_location(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_io.write_token_files(_read(spark, folder, "documents", "doc_id", "text"), vocabulary, path)
    return token_io.read_token_files(spark, path)


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.main_text(_read(spark, folder, "pages", "page_id", "url", "html"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly equal texts."""
    return near_dedup.near_duplicates(_read(spark, folder, "documents", "doc_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing long repeated passages takes from each document."""
    return repeats.repeated_passages(_read(spark, folder, "documents", "doc_id", "text"))


def benchmark_like_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are as frequent as in the benchmark."""
    return resampling.importance_draw(_read(spark, folder, "documents", "doc_id", "text"),
                                      _read(spark, folder, "benchmark", "text"), longest=1)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from four fifths of the labelled ones."""
    docs = _read(spark, folder, "documents", "doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = toxicity.train(docs, _read(spark, folder, "labels", "doc_id", "toxic").filter(fold != 0))
    return toxicity.toxicity(docs, model).select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.col("sentences").alias("toxic_sentences"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words that are most typical of each language."""
    return collocations.collocations(_read(spark, folder, "documents", "text", "lang"))
