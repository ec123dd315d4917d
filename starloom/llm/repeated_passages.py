"""Long passages that occur more than once in a corpus, removed byte by byte.

Texts are parsed at triggers: the position of the least rolling hash in every
window.  Equal passages have equal triggers, so they fall into equal phrases wherever they
stand, and a corpus full of repetition has few distinct ones.  Each trigger stands for all
strings that begin in its phrase.  If the phrase with what follows it occurs twice,
all those strings do; if the bytes after the trigger occur once, none does.  Only phrases at the
edges of a repetition remain.  They are cut into blocks that are settled in the same two ways, and the
blocks at the very edge into smaller ones, down to single strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.components import stored
from starloom.llm.near_duplicates import text_key
from starloom.llm.text import Texts, as_long, mix, slices, texts_of

#: An open phrase or block is cut into about this many parts.
PARTS = 6

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


class _Hashes:
    """Hashes of any span of ``data``, from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        powers = lambda base: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(data), base, np.uint64)]))
        self.back, power = powers(_INVERSE), powers(_BASE)[:-1]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * power, dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def _window_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of ``x[i:i + width]`` for each ``i`` (van Herk's two running minima)."""
    n = len(x)
    padded = np.concatenate([x, np.full(-n % width + width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    left = np.minimum.accumulate(padded, axis=1).ravel()
    right = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1:n + width - 1])


def _phrases(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Per phrase: text, trigger, first and last start of a string in it, hash after the trigger, hash of the phrase with what follows."""
    data, half = texts.data, length // 2
    size = np.diff(texts.bounds)
    whole = np.flatnonzero(size >= length)
    none = np.zeros(0, np.int64)
    if not len(whole):
        return (none,) * 6
    count = size[whole] - length + 1
    text = np.repeat(whole, count)
    start = np.arange(count.sum()) + np.repeat(texts.bounds[whole] - np.cumsum(count) + count, count)
    eight = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), 0, (1,))
    # The position in the low half settles ties and says where the least hash is.
    order = (mix(eight) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(eight), dtype=np.uint64)
    trigger = (_window_least(order, half)[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(first[1:], len(start)) - 1
    hashes = _Hashes(data)
    begin, end, at, owner = start[first], start[last], trigger[first], text[first]
    after = hashes.of(at, at + half)
    return owner, at - texts.bounds[owner], begin - texts.bounds[owner], end - texts.bounds[owner], after, hashes.of(begin, end + length)


def _blocks(batch: pa.RecordBatch, width: int, length: int) -> pa.RecordBatch:
    """Each row's starts in blocks of ``width``, counted back from the trigger, with what all strings of a block share and what they cover."""
    column = batch["context"].cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    at, first, last, base = (batch[c].to_numpy().astype(np.int64) for c in ("at", "first", "last", "base"))
    nearest = (at - last) // width
    n = (at - first) // width - nearest + 1
    row = np.repeat(np.arange(len(n)), n)
    near = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - nearest, n)) * width
    to_data = (bounds[:-1] - bounds[0] - base)[row]
    at = at[row]
    begin, end = np.maximum(first[row], at - near - width + 1), np.minimum(last[row], at - near)
    hashes, shift = _Hashes(data), at + to_data - near
    core, whole = hashes.of(shift, shift - width + 1 + length), hashes.of(begin + to_data, end + to_data + length)
    rows = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [batch["key"].take(rows), *(pa.array(x.astype(np.int32)) for x in (at, begin, end)), batch["copied"].take(rows),
         pa.array(as_long(core)), pa.array(as_long(whole))], names=["key", "at", "first", "last", "copied", "core", "whole"])


def _settled(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(blocks whose whole string occurs again, so all their strings do; blocks still open, with one copy of each string they may share a part with)

    A block whose core occurs nowhere else holds no repeated string and is in neither.
    """
    strings = stored(blocks.groupBy("core", "whole").agg(
        F.count_if(~F.col("copied")).alias("n"), F.max("copied").alias("copied"),
        F.min(F.struct("key", "at", "first", "last")).alias("one")), "strings")
    again = strings.where((F.col("n") > 1) | ((F.col("n") > 0) & F.col("copied"))).select("whole")
    known = (F.col("n") > 1) | F.col("copied")
    cores = (strings.groupBy("core").agg(F.count(F.lit(1)).alias("strings"), F.count_if(~known).alias("open"))
             .where((F.col("strings") > 1) & (F.col("open") > 0)).select("core"))
    found = blocks.where(~F.col("copied")).join(again, "whole", "left_semi").select("key", "first", "last")
    return found, strings.join(cores, "core", "left_semi").select("one.*", known.alias("copied"))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Rows (``key``, ``spans``): for each text (by ``text_key``) that shares a string of ``length`` bytes, where such strings start.

    A span (``first``, ``last``) holds the first and last start in bytes.  Strings are compared by 64-bit hashes.
    """
    keyed = docs.where(F.octet_length("text") >= length).select(text_key().alias("key"), "text")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            owner, at, first, last, after, phrase = _phrases(texts_of(part.column("text")), length)
            yield pa.RecordBatch.from_arrays(
                [part["key"].take(pa.array(owner)), *(pa.array(x.astype(np.int32)) for x in (at, first, last)),
                 pa.array(np.zeros(len(owner), bool)), pa.array(after.view(np.int64)), pa.array(phrase.view(np.int64))],
                names=["key", "at", "first", "last", "copied", "core", "whole"])

    row = "key binary, at int, first int, last int, copied boolean"
    phrases = stored(keyed.mapInArrow(parse, f"{row}, core long, whole long"), "phrases")
    shared = phrases.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("core")
    some, open_ = _settled(stored(phrases.join(shared, "core", "left_semi"), "phrases"))
    found = [some]

    # Only the bytes around open phrases are needed from here on.
    asked = open_.groupBy("key").agg(F.collect_list(F.struct("at", "first", "last", "copied")).alias("asked"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            for key, text, asked in zip(part["key"], part["text"], part["asked"], strict=True):
                data, asked = text.as_py().encode(), asked.as_py()
                columns = {c: [x[c] for x in asked] for c in ("at", "first", "last", "copied")}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(asked), pa.binary()), *(pa.array(columns[c], pa.int32()) for c in ("at", "first", "last")),
                     pa.array(columns["copied"], pa.bool_()), pa.array(columns["first"], pa.int32()),
                     pa.array([data[x["first"]:x["last"] + length] for x in asked], pa.binary())],
                    names=["key", "at", "first", "last", "copied", "base", "context"])

    contexts = stored(keyed.dropDuplicates(["key"]).join(asked, "key").mapInArrow(surroundings, f"{row}, base int, context binary"), "contexts")
    rows = contexts
    for width in [PARTS ** k for k in range(8, -1, -1) if PARTS ** k < length // 2]:
        def cut(batches: Iterator[pa.RecordBatch], width: int = width) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "context"):
                yield _blocks(part, width, length)

        some, open_ = _settled(stored(rows.mapInArrow(cut, f"{row}, core long, whole long"), "blocks"))
        found.append(some)
        rows = open_.join(contexts.select("key", "at", "base", "context"), ["key", "at"])
    return reduce(DataFrame.unionByName, found).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with ``rest``, ``n_bytes``, ``n_removed`` and ``n_spans`` for ``text``.

    ``rest`` (binary, as a cut may split a character) is the UTF-8 text without each byte that lies in a string of ``length``
    bytes that also starts elsewhere, in the same text or another.  All copies go.
    Strings are judged on the input, and none crosses two texts.  A null text is empty.
    Columns of ``docs`` that have one of the four names are replaced; an empty table gives an empty one.
    """
    spans = repeated_spans(docs.select("text"), length)
    added = StructType.fromDDL("rest binary, n_bytes long, n_removed long, n_spans long")
    own = [c for c in docs.columns if c.lower() not in ("text", *added.names)]
    schema = StructType([*docs.select([F.col(f"`{c}`") for c in own]).schema.fields, *added.fields])
    # Columns go by place while they travel, so that none can clash.
    names = [f"own{i}" for i in range(len(own))]
    joined = (docs.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(own, names, strict=True)), "text", text_key().alias("key"))
              .join(spans, "key", "left").select(*names, "text", "spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = []
            for text, spans in zip(part["text"], part["spans"], strict=True):
                data, kept, at, n = (text.as_py() or "").encode(), [], 0, 0
                end = -1
                for first, last in sorted((s["first"], s["last"]) for s in spans.as_py() or ()):
                    if first > end:  # touching runs are one
                        kept.append(data[at:first])
                        n += 1
                    end = max(end, last + length)
                    at = end
                rest = b"".join([*kept, data[at:]])
                rows.append((rest, len(data), len(data) - len(rest), n))
            rest, size, removed, n = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([*(part[c] for c in names), pa.array(rest, pa.binary()), pa.array(size, pa.int64()),
                                              pa.array(removed, pa.int64()), pa.array(n, pa.int64())],
                                             names=schema.names)

    return joined.mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document once passages of 400 bytes that occur again are gone."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
