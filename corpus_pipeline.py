"""From raw documents to token ids: the stages a training corpus passes through, each stored before the next.

Every stage is a function of (session, documents, table folder).  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import benchmark_leaks, language_id, near_duplicates, secret_scan, sentence_pieces
from starloom.session import new_work_dir


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with neutral names for all columns but the text, so that none is taken for one that a stage adds."""
    return docs.select([F.col(f"`{c}`").alias(c if c == "text" else f"own {i}") for i, c in enumerate(docs.columns)])


def _together(docs: DataFrame, names: list[str]) -> DataFrame:
    """The columns that ``_apart`` renamed, under their own ``names``."""
    return docs.select([F.col(c if c == "text" else f"own {i}").alias(c) for i, c in enumerate(names)])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those with a narrow margin, or without a letter, go."""
    known = language_id.identify(_apart(docs), language_id.learn(docs)).where(~F.col("lang_rejected"))
    return _together(known, docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each(docs).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.  They are matched by text, so a null id makes no difference."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    key = near_duplicates.text_key()
    leaks = benchmark_leaks.find_leaks(docs.select(key.alias("doc_id"), "text"), items)
    return (docs.withColumn("_key", key).join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti")
            .select(docs.columns))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in the text and ``n_chars`` following it."""
    pairs = secret_scan.letter_pairs(docs)
    found = secret_scan.find_secrets(_apart(docs), pairs, secret_scan.evidence_needed(docs, pairs))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return _together(secret_scan.mask_secrets(found), docs.columns).withColumn("n_chars", length)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as piece ids, in place of their text."""
    return sentence_pieces.encode(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model").drop("text")


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret masking", without_secrets),
    ("piece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared working folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        place = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(place)
        docs = spark.read.parquet(place)
    return docs
