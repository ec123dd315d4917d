"""How two tokenizers cut the same text: which tokens overlap, and where both cut at once.

Both token sequences cover the same bytes.  A pair of pointers walks along them: the
two tokens it stands on overlap and are a link, then the one that ends first gives way to the
next.  Where both end together, a group of tokens on either side is complete.

All documents of a slice walk at once: the pointers are NumPy vectors, one step moves every
document, and finished ones leave the vectors.  Long documents start at several known common cuts,
so that the number of steps doesn't grow with the longest text.

How often a pair of ids is linked over the corpus shows which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.columns import with_text_columns
from starloom.llm.components import stored
from starloom.llm.token_counts import SPLIT

#: A long document may start anew at every so many tokens.
_STRIDE = 128

#: Pairs linked in more than one of this many documents are sent to every task.
COMMON = 1000


def _piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())]


def _walk(a_end: np.ndarray, b_end: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(A token, B token) of every link, and the last A token of every group; ``a_end`` and ``b_end`` are byte offsets.

    ``starts`` are the first A tokens of the documents.
    """
    tried = np.arange(_STRIDE - 1, len(a_end) - 1, _STRIDE)
    tried = tried[b_end[np.searchsorted(b_end, a_end[tried])] == a_end[tried]]
    i = np.unique(np.concatenate([starts, tried + 1]))
    j = np.searchsorted(b_end, np.concatenate([[0], a_end])[i], "right")
    stop = np.append(i[1:], len(a_end))
    left, right, cuts = [], [], []
    while len(i):
        left.append(i)
        right.append(j)
        a, b = a_end[i], b_end[j]
        cuts.append(i[a == b])
        i, j = i + (a <= b), j + (b <= a)
        live = i < stop
        if not live.all():
            i, j, stop = i[live], j[live], stop[live]
    return np.concatenate(left), np.concatenate(right), np.sort(np.concatenate(cuts))


def _written(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids as text, ``a1,a2|b1;a3|b2``, as bytes, and where each group ends in it."""
    a_close, b_close = a_last + 1, b_last + 1  # where each group closes
    group_a, group_b = (np.repeat(np.arange(len(x)), np.diff(x, prepend=0)) for x in (a_close, b_close))
    cells = np.zeros((len(a) + len(b), digits.shape[1] + 1), np.uint8)
    at_a = np.arange(len(a)) + np.concatenate([[0], b_close])[group_a]
    at_b = np.arange(len(b)) + a_close[group_b]
    for at, ids, last, end in ((at_a, a, a_last, b"|"), (at_b, b, b_last, b";")):
        cells[at, :-1] = digits[ids]
        cells[at, -1] = ord(",")
        cells[at[last], -1] = end[0]
    used = cells != 0
    return cells[used], np.cumsum(used.sum(axis=1))[at_b[b_last]]


def with_alignment(docs: DataFrame, ranks_file: str, piece_file: str) -> DataFrame:
    """``docs`` plus how the tokens of A, a rank file, and of B, a piece model, lie on each text.

    Both encode a space and the text; strings of special tokens are plain text.

    ============================== ==================================================================
    n_a, n_b                       tokens
    n_groups                       stretches between places where both cut
    n_links                        pairs of overlapping tokens
    groups                         the ids, as ``a1,a2|b1;a3|b2,b3``
    link_a, link_b, link_times     the distinct linked id pairs, and how often each is linked
    ============================== ==================================================================

    Null and empty texts, and those that A or B cannot give back byte by byte, have no tokens: zeros and
    empty lists.  Existing columns of these names are replaced.
    """
    context = docs.sparkSession.sparkContext
    with open(ranks_file, "rb") as ranks, open(piece_file, "rb") as pieces:
        content = context.broadcast((ranks.read(), pieces.read()))

    def start():
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.value[0].splitlines())}
        one = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        other = sentencepiece.SentencePieceProcessor(model_proto=content.value[1])
        a_bytes, b_bytes = [b""] * (max(ranks.values()) + 1), _piece_bytes(other)
        for token, rank in ranks.items():
            a_bytes[rank] = token
        a_size, b_size = (np.array(list(map(len, x))) for x in (a_bytes, b_bytes))
        most = max(len(a_size), len(b_size))
        digits = np.array([str(i).encode() for i in range(most)]).view(np.uint8).reshape(most, -1)

        def compute(column: pa.Array) -> list:
            n = len(column)
            ids_a, ids_b, kept = [], [], []
            for row, text in enumerate(column.to_pylist()):
                if not text:
                    continue
                a, b, whole = one.encode_ordinary(f" {text}"), other.encode(text), f" {text}".encode()
                if b"".join(map(a_bytes.__getitem__, a)) == whole == b"".join(map(b_bytes.__getitem__, b)):
                    kept.append(row)
                    ids_a.append(np.array(a, np.int32))
                    ids_b.append(np.array(b, np.int32))
            n_a, n_b, n_groups, n_links, n_pairs = (np.zeros(n, np.int64) for _ in range(5))
            if not kept:
                none = pa.array([[]] * n, pa.list_(pa.int32()))
                return [n_a, n_b, n_groups, n_links, [""] * n, none, none, none]
            n_a[kept], n_b[kept] = list(map(len, ids_a)), list(map(len, ids_b))
            a, b = np.concatenate(ids_a), np.concatenate(ids_b)
            doc_a = np.repeat(np.arange(n), n_a)
            a_end, b_end = np.cumsum(a_size[a]), np.cumsum(b_size[b])
            left, right, a_last = _walk(a_end, b_end, (np.cumsum(n_a) - n_a)[kept])
            n_groups = np.bincount(doc_a[a_last], minlength=n)
            n_links = np.bincount(doc_a[left], minlength=n)
            text, ends = _written(a, b, a_last, np.searchsorted(b_end, a_end[a_last]), digits)
            # A text ends before the mark that closes its last group.
            ends = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_groups)])]
            flat = text.tobytes()
            groups = [flat[x:max(x, y - 1)].decode() for x, y in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            per_doc = len(a_size) * len(b_size)
            pairs, times = np.unique(doc_a[left] * per_doc + a[left].astype(np.int64) * len(b_size) + b[right], return_counts=True)
            n_pairs = np.bincount(pairs // per_doc, minlength=n)
            pairs %= per_doc
            offsets = pa.array(np.concatenate([[0], np.cumsum(n_pairs)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (pairs // len(b_size), pairs % len(b_size), times)]
            return [n_a, n_b, n_groups, n_links, groups, *lists]

        return compute

    return with_text_columns(docs, "text", "n_a long, n_b long, n_groups long, n_links long, groups string, "
                             "link_a array<int>, link_b array<int>, link_times array<int>", start)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Rows (``a``, ``b``, ``n_docs``, ``is_best``): how many documents link two ids, and whether none links ``a`` more widely.

    ``aligned`` has ``link_a`` and ``link_b``, as :func:`with_alignment` adds them.
    """
    pair = F.explode(F.arrays_zip("link_a", "link_b")).alias("p")
    counts = stored(aligned.select(pair).groupBy(F.col("p.link_a").alias("a"), F.col("p.link_b").alias("b")).agg(F.count(F.lit(1)).alias("n_docs")), "link-counts")
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("is_best"))


def with_link_sums(aligned: DataFrame) -> DataFrame:
    """``aligned`` plus ``n_best``, the links that are the best of their A id, and ``count_sum``, the documents of every link added up.

    Ties are all best.  ``aligned`` must be stored, as it is read three times, and name its rows in ``row``.

    Pairs in more than one of ``COMMON`` documents make up most links.  There are at most ``COMMON`` times as many as a
    document has pairs on average, so every task gets them.  The others are joined.
    """
    spark = aligned.sparkSession
    counts = stored(link_counts(aligned), "link-counts")
    is_common = F.col("n_docs") * COMMON > aligned.count()
    table = counts.where(is_common).orderBy("a", "b").toArrow()
    known = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("a", "b", "n_docs", "is_best")])

    def add_up(batches):
        a, b, n_docs, is_best = known.value
        keys = (a.astype(np.int64) << 32) + b
        n_docs, is_best = np.append(n_docs, 0), np.append(is_best, False)
        for batch in batches:
            size = np.diff(batch["link_a"].offsets.to_numpy())
            left, right, times = (batch[c].flatten().to_numpy() for c in ("link_a", "link_b", "link_times"))
            pair = (left.astype(np.int64) << 32) + right
            at = np.searchsorted(keys, pair)
            rare = np.append(keys, -1)[at] != pair
            at[rare] = len(keys)
            row = np.repeat(np.arange(len(size)), size)
            sums = [np.bincount(row, x[at] * times, len(size)).astype(np.int64) for x in (is_best, n_docs)]
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[rare], minlength=len(size)))]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x[rare])) for x in (left, right, times)]
            yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, sums), *lists], names=["row", "n_best", "count_sum", "a", "b", "times"])

    common = stored(aligned.select("row", "link_a", "link_b", "link_times").mapInArrow(
        add_up, "row long, n_best long, count_sum long, a array<int>, b array<int>, times array<int>"), "link-sums")
    rare = (common.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("p")).select("row", "p.*")
            .join(counts.where(~is_common), ["a", "b"])
            .select("row", F.when(F.col("is_best"), F.col("times")).otherwise(0).cast("long").alias("n_best"), (F.col("n_docs") * F.col("times")).alias("count_sum")))
    sums = common.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row")


def document_alignments(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document with the size of its alignment, a digest of its groups, and how usual its links are in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = with_alignment(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", groups, "link_a", "link_b", "link_times")
    return with_link_sums(stored(aligned, "alignments")).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
