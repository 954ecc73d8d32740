"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it
keeps, with the columns of ``documents``; the last returns packed pieces.
Stages are written and read again in between, so each starts from a table.
A NULL text has no language and goes in the first stage; further columns are kept
up to the last stage, whatever their names; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import decontamination, language, near_duplicates, packing, repeats
from cardlake.llm.queries import fold, table, tokenizer
from cardlake.session import materialize

#: Score below which a text is in no language with a profile.  Of 3,358 documents held out of learning, garbled
#: ones included, none with a letter scored less than 0.39; a script that no profile knows scores about 0.
LEAST_LANGUAGE_SCORE = 0.3
#: Rows that a Python worker gets at a time have about this size, unless the session sets another.
BATCH_BYTES = "4m"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with batches limited by their size: thousands of whole texts at a time fill an executor's memory."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        limit = "spark.sql.execution.arrow.maxBytesPerBatch"
        if spark.conf.get(limit, None) is None:
            spark.conf.set(limit, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return run_stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language with a profile; ``lang`` becomes the predicted one and all other columns stay."""
    profiles = language.learn_profiles(docs.where(fold(3) != 1))
    others = F.struct(*(c for c in docs.columns if c != "text"))  # apart, so that none of them clashes with the prediction
    found = language.identify(docs.select("text", others.alias("others")), profiles)
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    columns = {c: F.col("others").getField(c) for c in docs.columns} | {"text": F.col("text"), "lang": F.col("lang_pred")}
    return kept.select(*(column.alias(name) for name, column in columns.items()))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    first = near_duplicates.near_duplicate_groups(docs).where("doc_id = group_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has; those left without a word go."""
    cut = repeats.remove_passages(docs, repeats.repeated_passages(docs))
    return cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, apart from items so short that chance explains them."""
    leaks = decontamination.leaks(docs, table(spark, sf_dir, "benchmark")).where(F.col("item_words") >= decontamination.SHORTEST_ITEM)
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces with their token ids and places in the sequences."""
    return packing.pack(docs, tokenizer())


STAGES = [
    ("language", in_small_batches(keep_known_languages)),
    ("near duplicates", in_small_batches(keep_one_of_near_duplicates)),
    ("repeated passages", in_small_batches(cut_repeated_passages)),
    ("benchmark leaks", in_small_batches(drop_benchmark_leaks)),
    ("packing", in_small_batches(pack_sequences)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is stored under the shared checkpoint folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
