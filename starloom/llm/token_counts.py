"""Token counts: how long the documents are once encoded, and what any context limit would keep.

Documents are aggregated by their exact encoded length.  Sums over that short
table, from the longest length down, then answer totals, quantiles and truncated totals for
every limit, without going back to the documents.
"""

from __future__ import annotations

import base64
import os

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.columns import with_text_columns

#: How text is cut before the merges of a rank file apply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLOCK_BITS = 10


def with_token_count(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``docs`` plus ``n_tokens``, the length of the whole text in byte-level BPE; null and empty texts have 0.

    ``ranks_file`` is a tiktoken rank file.  It is read once, here, and sent to
    the tasks, so the executors need no copy.  Text that looks like a special
    token counts as ordinary text.  An existing ``n_tokens`` is replaced.
    """
    with open(ranks_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

        def compute(column: pa.Array) -> list:
            return [[len(encoding.encode_ordinary(text)) if text else 0 for text in column.to_pylist()]]

        return compute

    return with_text_columns(docs, "text", "n_tokens long", start)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, read as a context limit.

    ``n_docs`` documents have exactly this length and ``docs_over`` a greater one;
    ``total_within`` counts the tokens of documents that fit, and
    ``total_truncated`` those left when every longer document is cut to the limit.
    ``share_within`` is the share of documents that fit, so the first row at or
    above q holds the q-quantile.  Null lengths are left out.  An empty table
    gives no rows.

    The sums run in two steps, over blocks of lengths and then inside each
    block, so no task sorts all lengths.
    """
    exact = (lengths.where(F.col("n_tokens").isNotNull()).groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))
             .withColumn("_block", F.shiftright("n_tokens", _BLOCK_BITS)))
    tokens = F.col("n_tokens") * F.col("n_docs")
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (exact.groupBy("_block").agg(F.sum("n_docs").alias("_docs"), F.sum(tokens).alias("_tokens"))
              .select("_block", F.coalesce(F.sum("_docs").over(later), F.lit(0)).alias("_docs_later"),
                      F.coalesce(F.sum("_tokens").over(later), F.lit(0)).alias("_tokens_later"),
                      F.sum("_docs").over(everything).alias("_all_docs"),
                      F.sum("_tokens").over(everything).alias("_all_tokens")))
    longer = Window.partitionBy("_block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    docs_over = F.col("_docs_later") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    tokens_over = F.col("_tokens_later") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))
    return (exact.join(blocks, "_block")
            .select("n_tokens", "n_docs", docs_over.alias("docs_over"),
                    (F.col("_all_tokens") - tokens_over).alias("total_within"), "_all_docs")
            .select("n_tokens", "n_docs", "docs_over", "total_within",
                    (F.col("total_within") + F.col("n_tokens") * F.col("docs_over")).alias("total_truncated"),
                    (1 - F.col("docs_over") / F.col("_all_docs")).alias("share_within")))


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """One row, ``total``: the tokens left when every document is cut to ``limit`` tokens."""
    fits: Column = F.col("n_tokens") <= limit
    kept = F.when(fits, F.col("n_tokens")).otherwise(F.lit(limit)) * F.col("n_docs")
    return histogram.agg(F.coalesce(F.sum(kept), F.lit(0)).alias("total"))


def length_quantile(histogram: DataFrame, q: float) -> DataFrame:
    """One row, ``n_tokens``: the smallest length that at least the share ``q`` of the documents does not exceed."""
    return histogram.where(F.col("share_within") >= q).agg(F.min("n_tokens").alias("n_tokens"))


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The length histogram of all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("text")
    return length_histogram(with_token_count(docs, f"{folder}/byte_bpe_50k.tiktoken").select("n_tokens"))
