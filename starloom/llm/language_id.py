"""Language identification by compression.

Each language has a dictionary of its own raw text.  A text belongs to the
language whose dictionary lets zstandard write it in the fewest bytes.  Long
texts are compressed in independent blocks: within one long frame the text
would soon serve as its own dictionary, and the languages would look alike.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.columns import with_text_columns
from starloom.llm.text import texts_of

UNKNOWN = "und"
_NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _letters(column: pa.Array) -> list[bytes]:
    """The words in lower case, single-spaced: punctuation, digits and capitals tell no language."""
    texts = texts_of(pc.utf8_lower(column))
    gap = _NOT_LETTER[texts.data]
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    data = np.where(gap, 32, texts.data).astype(np.uint8)[keep].tobytes()
    bounds = np.concatenate([[0], np.cumsum(keep)])[texts.bounds]
    return [data[i:j] for i, j in pairwise(bounds.tolist())]


def learn(docs: DataFrame, texts_per_language: int = 200, chars_per_text: int = 1000) -> dict[str, bytes]:
    """Dictionaries by language, from labelled rows ``doc_id``, ``text``, ``lang``.

    The sample is bounded: per language the first ``chars_per_text`` characters
    of ``texts_per_language`` texts, picked by a hash of ``doc_id``.  The texts
    are picked on narrow rows first; those few ids go to every task, and no other text moves.
    Rows with a null in any of the three columns teach nothing.
    """
    known = docs.select("doc_id", "text", "lang").dropna()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (known.select("doc_id", "lang").withColumn("_n", F.row_number().over(order))
              .where(F.col("_n") <= texts_per_language).select("doc_id").distinct())
    rows = (known.join(F.broadcast(picked), "doc_id", "left_semi")
            .select("lang", "doc_id", F.substring("text", 1, chars_per_text).alias("text"))
            .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= texts_per_language)
            .orderBy("lang", "_n").toPandas())
    return {str(lang): b" ".join(_letters(pa.array(group))) for lang, group in rows.groupby("lang")["text"]}


class _Sizes:
    """Compressed bytes of a text under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], block: int, level: int = 6):
        self.block = block
        self.coders = []
        for raw in dictionaries.values():
            shared = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=level)
            self.coders.append(zstandard.ZstdCompressor(
                dict_data=shared, level=level, write_content_size=False, write_dict_id=False))

    def of(self, data: bytes) -> list[int]:
        parts = [data[i:i + self.block] for i in range(0, len(data), self.block)]
        return [sum(len(c.compress(p)) for p in parts) for c in self.coders]


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01,
             block: int = 1024) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_rejected``.

    ``score`` is the margin: the share of bytes that the best language saves
    against the second best, 0 to 1.  ``lang_rejected`` is true where the margin
    is under ``min_margin``, and where the text is null or has no letter; then
    the language is ``und`` and the score 0.  Equal sizes go to the language
    that comes first by name.  With a single language every score is 1; with none
    all texts are ``und``.  Columns of ``docs`` with the three names are replaced.
    """
    names = sorted(dictionaries)
    ordered = {name: dictionaries[name] for name in names}

    def start():
        sizes = _Sizes(ordered, block)

        def compute(column: pa.Array) -> list:
            lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_pylist()
            found = [_verdict(names, sizes.of(text)) if usable and names else (UNKNOWN, 0.0)
                     for text, usable in zip(_letters(column), lettered, strict=True)]
            return [[lang for lang, _ in found], [score for _, score in found],
                    [lang == UNKNOWN or score < min_margin for lang, score in found]]

        return compute

    return with_text_columns(docs, "text", "lang_pred string, score double, lang_rejected boolean", start)


def _verdict(names: list[str], sizes: list[int]) -> tuple[str, float]:
    best = min(range(len(names)), key=sizes.__getitem__)
    others = sizes[:best] + sizes[best + 1:]
    return names[best], 1 - sizes[best] / min(others) if others else 1.0


def held_out(doc_id: str = "doc_id"):
    """The quarter of the documents that no dictionary may learn from; a null id is in none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    dictionaries = learn(docs.where(~held_out()))
    return (identify(docs.select("doc_id", "text"), dictionaries)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_rejected"))
