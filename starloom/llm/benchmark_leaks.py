"""Benchmark decontamination: test items found inside training documents.

An item leaks into a document that holds at least ``containment`` of its
five-word shingles.  Similarity of whole texts cannot find a short item in a
long document, so items are partitioned by size, and a document is compared
with each partition in windows that fit it: an item of up to ``L`` shingles lies
inside a window of ``2 L`` that moves by ``L``.  The two then share a large part of
their shingles, and one of a few dozen MinHash values agrees almost surely.  Items of one or two
shingles are too small for that and are looked up by a shingle itself.  Each hit is
verified by exact containment in the whole document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.llm.text import mix, shingles, slices

_SMALLEST = 8
_LOOKED_UP = 2  # items of up to so many shingles are found without MinHash


@dataclass
class _Partition:
    """Items of up to ``size`` shingles: per hash function their minima in order, and whose they are."""

    size: int
    minima: list[np.ndarray] = field(default_factory=list)
    items: list[np.ndarray] = field(default_factory=list)


@dataclass
class Queries:
    """A block of items, prepared for the search."""

    shingles: list[np.ndarray]
    seeds: np.ndarray
    partitions: list[_Partition]
    #: The shingles of the items that are looked up, in order, and whose they are.
    tiny: np.ndarray
    tiny_items: np.ndarray


def _queries(texts: list[str | None], hashes: int) -> Queries:
    found = shingles(pa.array(texts, pa.string()))
    sets = [np.unique(part) for part in np.split(found.hash, np.searchsorted(found.text, np.arange(1, len(texts))))]
    seeds = mix(np.arange(1, hashes + 1, dtype=np.uint64)) | np.uint64(1)
    by_size = defaultdict(list)
    tiny = sorted((h, i) for i, own in enumerate(sets) if len(own) <= _LOOKED_UP for h in own.tolist())
    for i, own in enumerate(sets):
        if len(own) > _LOOKED_UP:
            by_size[max(_SMALLEST, 1 << int(len(own) - 1).bit_length())].append(i)
    partitions = []
    for size, items in sorted(by_size.items()):
        partition = _Partition(size)
        for seed in seeds:
            low = np.array([(sets[i] * seed).min() for i in items], np.uint64)
            order = np.argsort(low)
            partition.minima.append(low[order])
            partition.items.append(np.array(items)[order])
        partitions.append(partition)
    return Queries(sets, seeds, partitions, np.array([h for h, _ in tiny], np.uint64), np.array([i for _, i in tiny], np.int64))


def _candidates(h: np.ndarray, bounds: np.ndarray, queries: Queries) -> set[tuple[int, int]]:
    """(document, item) for every window that shares a MinHash value with an item of its size, or a shingle with a tiny one."""
    out: set[tuple[int, int]] = set()
    if len(queries.tiny):
        first, last = (np.searchsorted(queries.tiny, h, side) for side in ("left", "right"))
        at = np.flatnonzero(last > first)
        for doc, a, b in zip((np.searchsorted(bounds, at, "right") - 1).tolist(), first[at].tolist(), last[at].tolist(), strict=True):
            out.update((doc, item) for item in queries.tiny_items[a:b].tolist())
    if not queries.partitions:
        return out
    step = _SMALLEST
    length = np.diff(bounds)
    full = np.flatnonzero(length > 0)
    blocks = -(-length[full] // step)
    owner = np.repeat(full, blocks)
    at = np.repeat(bounds[:-1][full] - np.concatenate([[0], np.cumsum(blocks)[:-1]]) * step, blocks)
    at += np.arange(len(owner)) * step
    for k, seed in enumerate(queries.seeds):
        low, doc, size = np.minimum.reduceat(h * seed, at), owner, step
        for partition in queries.partitions:
            while size < partition.size:  # two neighbours of a document make a block of twice the size
                first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
                place = np.arange(len(doc)) - np.repeat(first, np.diff(np.append(first, len(doc))))
                heads = np.flatnonzero(place % 2 == 0)
                low, doc, size = np.minimum.reduceat(low, heads), doc[heads], size * 2
            known = partition.minima[k]
            window = low.copy()
            same = doc[1:] == doc[:-1]
            window[:-1][same] = np.minimum(low[:-1], low[1:])[same]
            left = np.searchsorted(known, window)
            for i in np.flatnonzero(known[np.minimum(left, len(known) - 1)] == window):
                j = left[i]
                while j < len(known) and known[j] == window[i]:
                    out.add((int(doc[i]), int(partition.items[k][j])))
                    j += 1
    return out


def _leaks(column: pa.Array, queries: Queries, containment: float) -> Iterator[tuple[int, int, int, int]]:
    """(document, item, shared shingles, shingles of the item)"""
    found = shingles(column)
    bounds = np.searchsorted(found.text, np.arange(len(column) + 1))
    if not len(found.hash):
        return
    by_doc = defaultdict(list)
    for doc, item in _candidates(found.hash, bounds, queries):
        by_doc[doc].append(item)
    for doc, items in sorted(by_doc.items()):
        own = np.unique(found.hash[bounds[doc]:bounds[doc + 1]])
        for item in sorted(items):
            wanted = queries.shingles[item]
            shared = int((own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted).sum())
            if shared >= containment * len(wanted):
                yield doc, item, shared, len(wanted)


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = 0.8, hashes: int = 40,
               items_per_pass: int = 20_000) -> DataFrame:
    """Rows ``doc_id``, ``item_id``, ``n_shared``, ``n_item``: items (``item_id``, ``text``) found in documents.

    The items go to the tasks in blocks of ``items_per_pass``, one pass over the
    documents for each, so the memory of a task does not grow with their number.
    An item of fewer than five words is a single shingle: it leaks only into a text that
    consists of it.  Null texts, and texts without a word, match nothing.  Repeated documents
    and items each give their own rows.
    """
    spark = docs.sparkSession
    schema = docs.select("doc_id").schema.add(items.schema["item_id"]).add("n_shared", "long").add("n_item", "long")
    id_type = to_arrow_schema(schema).field("item_id").type
    ids = docs.select("doc_id", "text")
    slice_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, -(-items.count() // items_per_pass))))
    passes = [row[0] for row in items.select(slice_of).distinct().orderBy(slice_of).collect()]
    out = spark.createDataFrame([], schema)
    for block in passes:
        rows = items.where(slice_of == block).select("item_id", "text").orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(([r.text for r in rows], [r.item_id for r in rows]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            texts, item_ids = shared.value
            queries = _queries(texts, hashes)
            for part in slices(batches, "text"):
                leaks = list(_leaks(part.column("text"), queries, containment))
                if leaks:
                    doc, item, n_shared, n_item = zip(*leaks, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(doc)), pa.array([item_ids[i] for i in item], id_type),
                         pa.array(n_shared, pa.int64()), pa.array(n_item, pa.int64())],
                        names=["doc_id", "item_id", "n_shared", "n_item"])

        out = out.unionByName(ids.mapInArrow(run, schema))
    return out


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
