"""Near-duplicate texts by consistent weighted sampling.

A text is its five-word shingles, weighted by TF-IDF, and two texts are near
duplicates when their weighted Jaccard similarity is at least 0.8.  Improved
consistent weighted sampling (Ioffe, 2010) draws one sample from each of ``BANDS * ROWS``
bins of the shingles; empty bins borrow from full ones.  Two texts draw the same sample with a chance
equal to their similarity.  Bands of samples give candidate buckets.

At first each text is compared only with one of a few leading members of its buckets, and those found similar are
joined into components.  One leading member is the most central, which shares buckets with most texts.  Edited copies are
often only like the original and not like each other, and the original is in the buckets of them all.  So a large group
gathers around it at once.  A sketch of one bit per sample travels with each member and picks its leading member.

Then every two members of a bucket that are still in different components are compared, so no link within a bucket is lost.
A crowded bucket is dealt in blocks of bounded size, and each pair of blocks is compared on its own.
The largest component of a bucket meets only the other members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import connected_components, stored
from starloom.llm.text import as_long, distinct, mix, shingles, slices

BANDS, ROWS = 20, 5
_BINS = BANDS * ROWS
#: A shingle in under one of this many texts has the full weight.
RARE = 100
_SLOT_BITS = 20
#: So many members of a bucket lead it at first, on average.
LEADERS = 6
#: Bytes of text in a block of a crowded bucket; two blocks are compared at a time.
BLOCK_BYTES = 2 << 20

_DRAWS = 1 << 14
_random = np.random.default_rng(20100)
_R = _random.gamma(2, 1, _DRAWS)
_LOG_C = np.log(_random.gamma(2, 1, _DRAWS))
_BETA = _random.random(_DRAWS)


def text_key(text: str = "text") -> Column:
    return F.unhex(F.md5(F.col(text)))


def _counted(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, times) for the distinct shingles of each text, by text."""
    found = shingles(column)
    at, times = distinct(mix(found.hash + mix(np.arange(len(column), dtype=np.uint64))[found.text]))
    return found.text[at], found.hash[at], times


def _runs(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and its length."""
    at = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    return at, np.diff(np.append(at, len(text)))


def _by_group(column: pa.Array, slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shingle, group), each pair once, and all groups.  Texts with the same least shingle, which names them, are a group.

    With ``slots``, only the shingles in those that are set.
    """
    found = shingles(column)
    h = found.hash
    if not len(h):
        return h, h, h
    at, size = _runs(found.text)
    least = np.minimum.reduceat(h, at)
    group, mixed = np.repeat(least, size), np.repeat(mix(least), size)
    if slots is not None:
        here = slots[_slot(h)]
        h, group, mixed = h[here], group[here], mixed[here]
    once, _ = distinct(mix(h + mixed))
    return h[once], group[once], np.unique(least)


def _slot(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def common_shingles(docs: DataFrame) -> tuple[dict[int, float], float]:
    """Inverse document frequency of the shingles in at least one of ``RARE`` texts, 0.5 to 1, and the weight of all others.

    Texts with the same least shingle are mostly copies of each other and count
    once.  Otherwise the shared words of a large group of near copies would weigh little, and
    its members would seem less alike than those of a small group.

    The first pass counts shingles in a fixed number of slots.  A slot holds at least what each of its
    shingles has, so only shingles of full slots can be common, and the second pass counts those one by one.
    Spark adds up and filters both; what leaves it are full slots and common shingles.  The table has at
    most ``RARE`` times as many rows as a text has shingles on average, and none for a shingle of a single text.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(1 << _SLOT_BITS, np.int64)
        for part in slices(batches, "text"):
            h, _, groups = _by_group(part.column("text"))
            slots += np.bincount(_slot(h), minlength=len(slots))
            yield pa.RecordBatch.from_arrays([pa.array(as_long(groups)), pa.array(np.zeros(len(groups), np.int64))], names=["key", "n"])
        used = np.flatnonzero(slots)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(slots[used])], names=["key", "n"])

    spark = docs.sparkSession
    texts = docs.select("text")
    # Rows of groups have no count, rows of slots have one.
    filled = stored(texts.mapInArrow(fill, "key long, n long").groupBy("key", (F.col("n") > 0).alias("is_slot"))
                    .agg(F.sum("n").alias("n")), "shingle-slots")
    total = filled.where(~F.col("is_slot")).count()
    full = np.zeros(1 << _SLOT_BITS, bool)
    full[filled.where(F.col("is_slot") & (F.col("n") * RARE > total)).select("key").toPandas()["key"].to_numpy(np.int64)] = True
    known = spark.sparkContext.broadcast(full)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            h, group, _ = _by_group(part.column("text"), known.value)
            yield pa.RecordBatch.from_arrays([pa.array(as_long(h)), pa.array(as_long(group))], names=["h", "group"])

    weight = lambda n: max(0.5, min(1.0, float(np.log(total / min(n, total)) / np.log(RARE)))) if total else 1.0
    rows = (texts.mapInArrow(count, "h long, group long").distinct().groupBy("h").agg(F.count(F.lit(1)).alias("n"))
            .where((F.col("n") > 1) & (F.col("n") * RARE > total)).toPandas())
    return {h: weight(n) for h, n in zip(rows["h"].tolist(), rows["n"].tolist(), strict=True)}, weight(1)


class _Weights:
    def __init__(self, common: dict[int, float], other: float):
        self.other = other
        self.known = np.array(sorted(common), np.int64)
        self.value = np.array([common[h] for h in self.known.tolist()])

    def of(self, h: np.ndarray, times: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return times * self.other
        at = np.minimum(np.searchsorted(self.known, as_long(h)), len(self.known) - 1)
        return times * np.where(self.known[at] == as_long(h), self.value[at], self.other)


def _borrow(samples: np.ndarray) -> np.ndarray:
    """Every empty bin takes the sample of a full one, tried in an order that is the same for all texts."""
    full = samples != 0
    text, bin_ = np.nonzero(~full)
    out, attempt = samples.copy(), 1
    while len(text):
        source = (mix(np.arange(_BINS, dtype=np.uint64) + np.uint64(attempt * 1000)) % np.uint64(_BINS)).astype(np.int64)[bin_]
        found = full[text, source]
        out[text[found], bin_[found]] = samples[text[found], source[found]]
        text, bin_, attempt = text[~found], bin_[~found], attempt + 1
    return out


def _buckets(column: pa.Array, weights: _Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(texts that have words, their band keys as one row each, their sketches as two numbers each, their full bins)"""
    text, h, times = _counted(column)
    if not len(text):
        return np.zeros(0, np.int64), np.zeros((0, BANDS), np.uint64), np.zeros((0, 2), np.uint64), np.zeros(0, np.int64)
    draw = (h & np.uint64(_DRAWS - 1)).astype(np.int64)
    r = _R[draw]
    t = np.floor(np.log(weights.of(h, times)) / r + _BETA[draw])
    # The rest of the hash parts shingles that share a draw.
    cost = _LOG_C[draw] - r * (t - _BETA[draw] + 1) + (h >> np.uint64(40)) * 1e-12
    at, size = _runs(text)
    full = text[at]
    place = np.repeat(np.arange(len(full)) * _BINS, size) + (mix(h) % np.uint64(_BINS)).astype(np.int64)
    least = np.full(len(full) * _BINS, np.inf)
    np.minimum.at(least, place, cost)
    first = np.flatnonzero(cost == least[place])
    samples = np.zeros(len(full) * _BINS, np.uint64)
    samples[place[first]] = mix(h[first] + t[first].astype(np.int64).view(np.uint64)) | np.uint64(1)
    samples = samples.reshape(-1, _BINS)
    drawn = (samples != 0).sum(axis=1)
    samples = _borrow(samples)
    bits = np.zeros((len(full), 128), np.uint8)
    bits[:, :_BINS] = samples >> np.uint64(63)
    sketch = np.packbits(bits, axis=1).view(np.uint64)
    samples = samples.reshape(-1, BANDS, ROWS)
    key = np.zeros(samples.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key + samples[:, :, k])
    return full, key, sketch, drawn


def _similar(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts, each as its sorted shingles and their weights."""
    (h1, w1), (h2, w2) = left, right
    at = np.minimum(np.searchsorted(h2, h1), len(h2) - 1)
    both = h2[at] == h1
    shared = np.minimum(w1[both], w2[at[both]]).sum()
    return shared / (w1.sum() + w2.sum() - shared)


def _verified(pairs: DataFrame, texts: DataFrame, common, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _Weights(*common.value)

        def sets(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
            text, h, times = _counted(column)
            weight = weights.of(h, times)
            order = np.lexsort((h, text))
            cuts = np.searchsorted(text, np.arange(1, len(column)))
            return list(zip(np.split(h[order], cuts), np.split(weight[order], cuts), strict=True))

        for whole in batches:
            for batch in slices(iter([whole]), "text_b"):
                a = batch["a"].dictionary_encode()  # one text is often compared with many
                firsts = np.unique(a.indices.to_numpy(), return_index=True)[1]
                one, other = sets(batch["text_a"].take(pa.array(firsts))), sets(batch["text_b"])
                keep = [_similar(one[i], x) >= similarity for i, x in zip(a.indices.to_pylist(), other, strict=True)]
                kept = batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
                if kept.num_rows:
                    yield kept

    named = lambda side: texts.select(F.col("key").alias(side), F.col("text").alias(f"text_{side}"))
    return (pairs.join(named("b"), "b").join(named("a"), "a").select("a", "b", "text_a", "text_b")
            .mapInArrow(run, "a binary, b binary"))


def _links_between(members: DataFrame, texts: DataFrame, common, similarity: float) -> DataFrame:
    """All pairs (``a``, ``b``) of similar texts that share a bucket and have different roots.

    ``members`` has ``bucket``, ``key``, ``root`` and ``size``, the bytes of the text.  Those of the bucket's largest component need
    no comparison with each other.  They fill blocks of their own, after the blocks of the others, and each pair of blocks that
    can hold a link is a group.  So a group is of bounded size, and the work follows the pairs of different components.
    """
    sizes = members.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"),
                                                  *[F.bit_xor(F.xxhash64("key", F.lit(k))).alias(f"mark{k}") for k in (0, 1)])
    buckets = (sizes.groupBy("bucket").agg(F.count(F.lit(1)).alias("roots"), F.sum("n").alias("n"), F.sum("size").alias("size"),
                                           F.max(F.struct("n", "root", "size")).alias("main"), *[F.bit_xor(f"mark{k}").alias(f"mark{k}") for k in (0, 1)])
               .where(F.col("roots") > 1)
               # Buckets with the same members are one.
               .groupBy("mark0", "mark1", "n").agg(F.min(F.struct("bucket", "size", "main")).alias("one")).select("one.*"))
    blocks = lambda size: F.ceil(size / BLOCK_BYTES).cast("int")
    buckets = buckets.select("bucket", F.col("main.root").alias("main"), blocks(F.col("size") - F.col("main.size")).alias("others"),
                             blocks(F.col("main.size")).alias("mains"))
    is_main, place = F.col("root") == F.col("main"), F.xxhash64("key")
    own = F.when(is_main, F.col("others") + F.pmod(place, "mains")).otherwise(F.pmod(place, "others")).cast("int")
    last = F.when(is_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    placed = (members.join(buckets, "bucket").select("bucket", "key", "root", "others", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("met"))
              .where(F.col("own") != F.col("met"))
              .select("bucket", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "own", "others", "key", "root"))

    def compare(group: pa.Table) -> pa.Table:
        low, high, others = (group[c][0].as_py() for c in ("low", "high", "others"))
        text, h, times = _counted(group["text"])
        weight = _Weights(*common.value).of(h, times)
        total = np.bincount(text, weight, group.num_rows)
        near = group["own"].to_numpy() == low
        # The texts of the first block, then those of the second, each by weight.
        order = np.lexsort((total, ~near))
        rank = np.argsort(order)
        by_text = np.argsort(rank[text], kind="stable")
        shingle, weight = np.unique(h, return_inverse=True)[1][by_text], weight[by_text]
        start = np.searchsorted(rank[text][by_text], np.arange(len(order) + 1))
        total, n, table = total[order], int(near.sum()), np.zeros(len(h))
        root = group["root"].combine_chunks().dictionary_encode().indices.to_numpy()[order]
        found = []
        for i in range(n):
            mine = slice(start[i], start[i + 1])
            table[shingle[mine]] = weight[mine]
            # Texts whose weights differ by more cannot be similar.  The first block meets itself once, along with the first of the largest component.
            least, most = total[i] * similarity * (1 - 1e-9), total[i] / similarity * (1 + 1e-9)
            for first, end in ((i + 1, n), (n, len(order))) if high == others else ((n, len(order)),):
                a, b = first + np.searchsorted(total[first:end], [least, most])
                if a < b:
                    there = slice(start[a], start[b])
                    shared = np.add.reduceat(np.minimum(table[shingle[there]], weight[there]), start[a:b] - start[a])
                    alike = (shared / (total[i] + total[a:b] - shared) >= similarity) & (root[a:b] != root[i])
                    found += [(i, j) for j in (a + np.flatnonzero(alike)).tolist()]
            table[shingle[mine]] = 0
        one, other = np.array(found, np.int64).reshape(-1, 2).T
        key = group["key"].combine_chunks()
        return pa.table({"a": key.take(pa.array(order[one])), "b": key.take(pa.array(order[other]))})

    return placed.join(texts, "key").groupBy("bucket", "low", "high").applyInArrow(compare, "a binary, b binary")


def text_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Rows (``key``, ``root``): the texts that have a near duplicate (others may be there alone), by ``text_key``, and the least key of their class."""
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(common_shingles(docs))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _Weights(*common.value)
        for part in slices(batches, "text"):
            text, keys, sketch, drawn = _buckets(part.column("text"), weights)
            # Bits that may differ in two similar texts; few full bins make a rough sketch.
            slack = (_BINS / 2 * (1 - similarity + 3 / np.sqrt(drawn))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["key"].take(pa.array(text)),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(as_long(keys.reshape(-1)))),
                 pa.array(as_long(sketch[:, 0].copy())), pa.array(as_long(sketch[:, 1].copy())), pa.array(slack),
                 pc.binary_length(part["text"]).cast(pa.int64()).take(pa.array(text))],
                names=["key", "buckets", "bits1", "bits2", "slack", "size"])

    about = ["bits1", "bits2", "slack", "size"]
    keyed = docs.where(F.col("text").isNotNull()).select(text_key().alias("key"), "text")
    signed = stored(keyed.mapInArrow(sign, "key binary, buckets array<long>, bits1 long, bits2 long, slack int, size long"), "text-sketches")
    shared = signed.dropDuplicates(["key"]).select("key", *about, F.explode("buckets").alias("bucket"))
    crowded = (signed.select("key", F.explode("buckets").alias("bucket")).groupBy("bucket")
               .agg(F.min("key").alias("least"), F.max("key").alias("most"), F.count(F.lit(1)).alias("n"))
               .where(F.col("least") != F.col("most")).select("bucket", "n"))
    members = stored(shared.join(crowded, "bucket").select("bucket", "key", *about, "n"), "text-buckets")
    involved = members.groupBy("key").agg(F.sum("n").alias("weight"))
    texts = stored(keyed.join(involved, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text")), "candidate-texts")

    # The members that the others are compared with at first: the most central one of each bucket, and a share picked by hash.
    members = members.join(involved, "key")
    central = members.groupBy("bucket").agg(F.max(F.struct("weight", "key"))["key"].alias("first"))
    leads = (F.col("key") == F.col("first")) | (F.pmod(F.xxhash64("key"), F.ceil(F.col("n") / LEADERS)) == 0)
    members = stored(members.join(central, "bucket").select("bucket", "key", *about, "weight", leads.alias("leads")), "text-buckets")
    one, other = members.where("leads").alias("one"), members.alias("other")
    differing = sum(F.bit_count(F.col(f"one.{c}").bitwiseXOR(F.col(f"other.{c}"))) for c in ("bits1", "bits2"))
    maybe = ((F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.key") != F.col("other.key"))
             & (differing <= F.greatest("one.slack", "other.slack")))
    beyond = F.greatest(differing - round(_BINS / 2 * (1 - similarity)), F.lit(0)).alias("beyond")
    best = (one.join(other, maybe).select(F.col("other.key").alias("key"), F.struct(beyond, -F.col("one.weight"), "one.key").alias("leader"))
            .groupBy("key").agg(F.min("leader")["key"].alias("leader")))
    pairs = best.select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b")).distinct()
    joined = stored(connected_components(_verified(pairs, texts, common, similarity)), "text-classes")

    members = (members.select("bucket", "key", "size").join(joined.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("root", F.coalesce("root", "key")))
    links = _links_between(stored(members, "text-buckets"), texts, common, similarity)
    classes = connected_components(stored(links, "text-links").unionByName(joined.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    return classes.withColumnRenamed("node", "key")


def with_class(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row (``doc_id``, ``class_id``, ``class_size``) per document; the class id is the least ``doc_id`` of the class.

    Equal texts are one class.  A text without a word is only like its exact copies,
    and a null text is alone.  Repeated rows are each returned.
    """
    classes = text_classes(docs, similarity)
    keyed = docs.select("doc_id", text_key().alias("key"))
    # A null text has no key; its own id keeps such rows apart.
    rows = (keyed.join(classes, "key", "left")
            .withColumn("class", F.coalesce("root", "key", F.encode(F.concat(F.lit("null "), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), "utf-8"))))
    least = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return rows.join(least, "class").select("doc_id", "class_id", "class_size")


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row for each class of near duplicates: that of the least ``doc_id``.  Null texts all stay."""
    classes = text_classes(docs, similarity)
    row = F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), "text")))
    named = docs.where(F.col("text").isNotNull()).withColumn("_row", row)
    kept = (named.select("doc_id", "_row", text_key().alias("key")).join(classes, "key", "left")
            .groupBy(F.coalesce("root", "key")).agg(F.min(F.struct("doc_id", "_row"))["_row"].alias("_row")).select("_row"))
    return named.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row").unionByName(docs.where(F.col("text").isNull()))


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to."""
    return with_class(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
