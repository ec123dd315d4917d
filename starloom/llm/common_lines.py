"""Lines that many documents share, such as menus and licence notes, removed from a growing corpus.

The store keeps, for hashed lines, in how many documents each was found: one sorted run for each
batch of documents.  A new batch is merged against the runs, leaves out the lines that are known as
common already, and adds the others as its own run.  When ``FAN`` runs of one size have come
together, they are compacted into one, so a thousand batches are a handful of runs.

Runs are bucketed by line, so a new batch meets them without shuffling what is stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starloom.llm.components import stored
from starloom.llm.text import Texts, as_long, hash_spans, mix, repeated, slices, texts_of, word_spans
from starloom.session import new_work_dir
from starloom.sinks import fs

#: So many runs of one size are compacted into one.
FAN = 4
#: A line in more than one of this many documents of some batch is sent to every task.
FREQUENT = 1000

_RUN = "line long, docs long, frequent boolean"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class _Lines:
    """The lines of several texts: line ``i`` is in text ``text[i]`` and begins, with the line break before it, at ``start[i]``."""

    texts: Texts
    text: np.ndarray
    start: np.ndarray
    first: np.ndarray  # the first line of each text
    key: np.ndarray  # 0 for a blank line


def _lines(column: pa.Array) -> _Lines:
    texts = texts_of(column)
    breaks = np.flatnonzero(texts.data == 10)
    count = np.diff(np.searchsorted(breaks, texts.bounds)) + 1
    first = np.cumsum(count) - count
    start = np.zeros(count.sum(), np.int64)
    later = np.ones(len(start), bool)
    later[first] = False
    start[first], start[later] = texts.bounds[:-1], breaks
    word, end = word_spans(texts)
    one, last = np.searchsorted(word, start), np.searchsorted(word, np.append(start[1:], len(texts.data))) - 1
    filled = one <= last
    key = np.zeros(len(start), np.uint64)
    key[filled] = hash_spans(_LOWER[texts.data], word[one[filled]], end[last[filled]]) | np.uint64(1)
    return _Lines(texts, np.repeat(np.arange(len(count)), count), start, first, key)


def _once_per_text(lines: _Lines) -> np.ndarray:
    """The lines that are not blank, each key once per text."""
    filled = np.flatnonzero(lines.key)
    both = mix(lines.key[filled] + mix(lines.text[filled].astype(np.uint64)))
    again = repeated(both)
    return np.concatenate([filled[~again], filled[again][np.unique(both[again], return_index=True)[1]]])


def line_counts(docs: DataFrame) -> DataFrame:
    """Rows (``line``, ``docs``): in how many rows of ``docs`` each hashed line occurs.

    White space around a line and the case of A to Z make no difference; blank lines are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            lines = _lines(part["text"])
            keys, n = np.unique(lines.key[_once_per_text(lines)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(as_long(keys)), pa.array(n)], names=["line", "docs"])

    return docs.select("text").mapInArrow(count, "line long, docs long").groupBy("line").agg(F.sum("docs").alias("docs"))


class LineRuns:
    """The sorted runs below ``root``.  A run over batches 4 to 7 lies in ``from=4/to=7``.

    Runs that a compacted one covers stay on disk unread.  Only finished runs are read, so a batch that died
    is added again under its number.
    """

    def __init__(self, spark: SparkSession, root: str, min_docs: int = 10, buckets: int | None = None):
        self.spark, self.root, self.min_docs = spark, root.rstrip("/"), min_docs
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def runs(self) -> list[tuple[int, int]]:
        """First and last batch of every run that counts, in order."""
        found, next_ = [], 0
        while lasts := fs.partition_values(self.spark, f"{self.root}/from={next_}", "to", finished=(".",)):
            found.append((next_, lasts[-1]))
            next_ = lasts[-1] + 1
        return found

    def _place(self, run: tuple[int, int]) -> str:
        return f"{self.root}/from={run[0]}/to={run[1]}"

    def _table(self, run: tuple[int, int]) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        self.spark.sql(f"CREATE TABLE {name} ({_RUN}) USING parquet CLUSTERED BY (line) SORTED BY (line) "
                       f"INTO {self.buckets} BUCKETS LOCATION '{self._place(run)}'")
        return name

    def read(self, run: tuple[int, int]) -> DataFrame:
        name = self._table(run)
        rows = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")  # the entry only; a table with a location keeps its files
        return rows

    def _write(self, rows: DataFrame, run: tuple[int, int]) -> None:
        name = self._table(run)
        rows.select("line", "docs", "frequent").write.insertInto(name, overwrite=True)
        self.spark.sql(f"DROP TABLE {name}")

    def add(self, docs: DataFrame, batch: int) -> None:
        """Count the lines of ``docs`` as batch number ``batch``, the next after all others; one that is there already stays as it is."""
        runs = self.runs()
        if runs and runs[-1][1] >= batch:
            return
        fresh = line_counts(docs).withColumn("frequent", F.col("docs") * FREQUENT > docs.count())
        for run in runs:
            known = self.read(run).where(F.col("docs") >= self.min_docs).hint("merge")
            # A frequent line goes on being counted, so that it is known as one.
            fresh = fresh.join(known, (fresh["line"] == known["line"]) & ~fresh["frequent"], "left_anti")
        self._write(fresh, (batch, batch))
        size = FAN
        while (batch + 1) % size == 0:
            whole = (batch + 1 - size, batch)
            self._write(self._merged([run for run in self.runs() if run[0] >= whole[0]]), whole)
            size *= FAN

    def _merged(self, runs: list[tuple[int, int]]) -> DataFrame:
        # Read as plain files: Spark 4.1 takes a union of bucketed tables for bucketed and would not bring equal lines together.
        rows = self.spark.read.schema(_RUN).parquet(*map(self._place, runs))
        return rows.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("frequent").alias("frequent"))

    def common(self) -> DataFrame:
        """Rows (``line``, ``frequent``): the lines found in at least ``min_docs`` documents."""
        runs = self.runs()
        if not runs:
            return self.spark.createDataFrame([], "line long, frequent boolean")
        return self._merged(runs).where(F.col("docs") >= self.min_docs).select("line", "frequent")


def without_lines(docs: DataFrame, common: DataFrame) -> DataFrame:
    """``docs`` without the lines in ``common`` (as :meth:`LineRuns.common` returns them), plus ``n_lines`` and ``n_dropped``.

    Texts are split at line feeds, and what stays is joined by them.  A null text counts as one blank line and
    stays null.  Existing columns ``n_lines`` and ``n_dropped`` are replaced.

    At most ``FREQUENT`` times as many lines as a document has on average are frequent in a batch, so they are sent to every task.
    The others are joined with the documents that hold them.
    """
    common = stored(common, "common-lines")
    frequent = np.sort(common.where("frequent").select("line").toArrow()["line"].to_numpy())
    everywhere = docs.sparkSession.sparkContext.broadcast(frequent)
    is_frequent = lambda keys: np.isin(as_long(keys), everywhere.value)
    row = F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), F.coalesce("text", F.lit("")))))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            lines = _lines(part["text"])
            at = _once_per_text(lines)
            at = at[~is_frequent(lines.key[at])]
            yield pa.RecordBatch.from_arrays([part["_row"].take(pa.array(lines.text[at])), pa.array(as_long(lines.key[at]))], names=["_row", "line"])

    found = (docs.select(row.alias("_row"), "text").mapInArrow(pairs, "_row binary, line long")
             .join(common.where("not frequent"), "line", "left_semi").groupBy("_row").agg(F.collect_set("line").alias("_common")))
    added = ["n_lines", "n_dropped"]
    kept = docs.select([docs[f"`{c}`"] for c in docs.columns if c.lower() not in added])
    schema, names = StructType([*kept.schema.fields, *(StructField(c, LongType()) for c in added)]), kept.columns

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            lines, here = _lines(part["text"]), part["_common"]
            own = np.repeat(np.arange(len(part)), pc.fill_null(pc.list_value_length(here), 0).to_numpy(zero_copy_only=False))
            told = lambda keys, text: mix(keys + mix(text.astype(np.uint64)))
            listed = here.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            gone = (lines.key != 0) & (is_frequent(lines.key) | np.isin(told(lines.key, lines.text), told(listed, own)))
            n_lines, n_dropped = (np.bincount(x, minlength=len(part)) for x in (lines.text, lines.text[gone]))
            size = np.diff(np.append(lines.start, len(lines.texts.data)))
            stays = np.repeat(~gone, size)
            # The first line that stays loses the line break before it.
            left = np.flatnonzero(~gone)
            leads = left[np.unique(lines.text[left], return_index=True)[1]]
            leads = leads[leads != lines.first[lines.text[leads]]]
            stays[lines.start[leads]] = False
            ends = np.concatenate([[0], np.cumsum(stays)])[lines.texts.bounds].astype(np.int32)
            text = pa.Array.from_buffers(pa.string(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(lines.texts.data[stays])])
            columns = {name: part[name] for name in names} | {"text": pc.if_else(part["text"].is_valid(), text, None)}
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(n_lines), pa.array(n_dropped)], names=[*columns, *added])

    return kept.withColumn("_row", row).join(found, "_row", "left").drop("_row").mapInArrow(drop, schema)


def documents_without_common_lines(spark: SparkSession, sf_dir: str, batches: int = 6) -> DataFrame:
    """Every document without the lines that at least ten documents hold, the files of the table taken as they came in."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    files = sorted(map(unquote, docs.inputFiles()))
    runs = LineRuns(spark, new_work_dir(spark, "line-runs"))
    for batch, some in enumerate(np.array_split(files, min(batches, len(files)))):
        runs.add(spark.read.schema(docs.schema).parquet(*some.tolist()), batch)
    return without_lines(docs, runs.common()).select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
