"""The operators over a folder of tables: each function takes (spark, source_dir).

The tokenizer's definition is ``word_bpe_49k.json`` in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import (decontamination, language, language_model, near_duplicates, nearest, packing, quality, repeats, store,
                          token_counts, token_files, tokens, web_archive)
from cardlake.session import materialize

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer() -> str:
    return tokens.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def fold(folds: int) -> Column:
    """A stable fold of each document, from the CRC-32 of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of the documents is held out of learning."""
    documents = table(spark, source_dir, "documents")
    return language_model.score(documents.select("doc_id", "text", (fold(10) == 0).alias("held_out")))


def documents_as_token_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and describe each document."""
    index, folder = token_files.store_documents(table(spark, source_dir, "documents"), tokenizer())
    return token_files.read(spark, index, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their distance."""
    return decontamination.leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def near_duplicates_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates that each document is in."""
    return near_duplicates.near_duplicate_groups(table(spark, source_dir, "documents"))


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token totals by source, language and tokenizer version after loading all documents as one batch."""
    documents = table(spark, source_dir, "documents")
    totals = token_counts.TokenTotals(spark, store.new_folder(spark, "token-totals"))
    counted = token_counts.count_tokens(documents, tokenizer(), TOKENIZER.removesuffix(".json"))
    totals.commit("documents", token_counts.changes(None, counted))
    return totals.totals()


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document, and whether fixed and learned rules keep it."""
    documents = table(spark, source_dir, "documents")
    statistics = materialize(quality.add_statistics(documents.select("doc_id", "text")).drop("text"), "quality-statistics")
    rules = quality.rules_from_labels(statistics, table(spark, source_dir, "labels"))
    failed = quality.base_failed()
    return statistics.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                             failed.alias("base_failed"), (~failed & quality.accepted(rules)).alias("kept"))


def document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's predicted language; a third of the documents is held out of learning."""
    documents = table(spark, source_dir, "documents")
    held_out = fold(3) == 1
    profiles = language.learn_profiles(documents.where(~held_out))
    rows = documents.select("doc_id", "text", held_out.alias("held_out"))
    return language.identify(rows, profiles).drop("text")


def pages_as_web_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as WARC bundles, read them back and describe each record."""
    index, folder = web_archive.write_pages(table(spark, source_dir, "pages"))
    return web_archive.read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack(table(spark, source_dir, "documents"), tokenizer()).drop("ids")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of documents that an earlier document already has."""
    return repeats.repeated_passages(table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = table(spark, source_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
