"""SentencePiece encoding, with giant documents encoded in parallel chunks.

A text is cut into the vocabulary pieces of the highest total score.  That is a
shortest-path problem, so a chunk of a document can be summed up without knowing what
comes before it: a matrix holds, for every way to enter the chunk and every way to leave it, the best
score in between.  A boundary state is how many characters the piece that crosses the boundary
takes from the next chunk.  Matrices combine associatively in max-plus
algebra.  A scan over a document's matrices gives the best state at each
boundary, and then every chunk is encoded on its own.

Pieces never hold a space after another character, so a path always passes the
start of a word.  Most of a chunk therefore needs one pass, whatever the entry.

A merge-based (BPE) model has no total score: its merges settle the pieces.  There the
only steps of a path are the pieces that the merges give, and all are equally good.  Merges never cross two
characters that no piece holds side by side, so a chunk sees its text from the last such place before it to
the first one after it, and finds the pieces at its borders as they are in the whole text.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from starloom.llm.columns import with_text_columns
from starloom.session import new_work_dir

SPACE = "▁"  # how the vocabulary writes a space
_UNKNOWN_PENALTY = 10.0
# A word with the spaces before it, or one of the characters that are always written as bytes.
_UNITS = re.compile(f" *[^ \n{SPACE}]+| +|\n|{SPACE}")


@dataclass
class Vocabulary:
    """Pieces with id and score, the ids of the 256 single bytes, and the library's encoder for the same model.

    ``neighbours`` are the pairs of characters inside the pieces of a merge-based model; other models have None.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    bytes: list[int]
    longest: int
    unknown: float
    by_id: np.ndarray
    processor: sentencepiece.SentencePieceProcessor
    neighbours: frozenset[str] | None
    sizes: np.ndarray

    def _forward(self, text: str, last_start: int) -> list[float]:
        """Best score for each end; no piece begins at ``last_start`` or later."""
        scores, longest, unknown = self.scores, self.longest, self.unknown
        n = len(text)
        best = [-math.inf] * (n + 1)
        best[0] = 0.0
        for i in range(min(n, last_start)):
            so_far = best[i]
            if so_far == -math.inf:
                continue
            for j in range(i + 1, min(n, i + longest) + 1):
                score = scores.get(text[i:j])
                if score is None:
                    if j > i + 1:
                        continue
                    score = unknown
                best[j] = max(best[j], so_far + score)
        return best

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, whose own first space is written out.

        The library takes the character that stands for a space as one, so that character is written as its bytes here.
        """
        if SPACE not in text:
            return self.processor.encode(text)
        ids: list[int] = []
        for i, part in enumerate(text.split(SPACE)):
            if i:
                ids.extend(self.bytes[b] for b in SPACE.encode())
            ids.extend(self.processor.encode(part))
        return ids

    def next_cut(self, text: str, at: int, step: int = 1) -> int:
        """The nearest place from ``at`` on, or before it with a ``step`` of -1, that no merge crosses."""
        while 0 < at < len(text) and text[at - 1:at + 1] in self.neighbours:
            at += step
        return at

    def merged(self, text: str, before: int, size: int) -> np.ndarray:
        """As ``transfer``, for a merge-based model; the chunk has ``before`` characters of ``text`` before it."""
        ends = np.concatenate([[0], np.cumsum(self.sizes[self.encode(text)])]) - before
        matrix = np.full((self.longest, self.longest), -np.inf)
        enter = ends[(ends >= 0) & (ends < min(self.longest, size + 1))]
        matrix[enter, ends[np.searchsorted(ends, size)] - size] = 0.0
        return matrix

    def transfer(self, text: str, size: int) -> np.ndarray:
        """The matrix of a chunk: ``text`` holds its ``size`` characters and what a crossing piece may take after them."""
        n = self.longest
        starts = [m.start() for m in _UNITS.finditer(text)]
        inner = [s for s in starts if n <= s <= size]
        matrix = np.full((n, n), -np.inf)
        if not inner:  # one unbroken run: every entry needs its own pass
            for i in range(min(n, size + 1)):
                self._leave(text, i, size, matrix[i])
            return matrix
        first, last = inner[0], inner[-1]
        middle = self.by_id[self.encode(text[first:last])].sum()
        leave = np.full(n, -np.inf)
        self._leave(text, last, size, leave)
        for i in range(n):
            matrix[i] = self._forward(text[i:first], first)[-1] + middle + leave
        return matrix

    def _leave(self, text: str, start: int, size: int, row: np.ndarray) -> None:
        tail = text[start:size + self.longest - 1]
        best = self._forward(tail, size - start)
        found = best[size - start:]
        row[:len(found)] = found


def load_vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a serialized SentencePiece model with byte fallback.

    The model's pieces, scores and merges stay as they are.  Only the space that the library puts
    before a text is left to the caller, since a chunk may begin inside a word.
    """
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    normal = {i: piece for i, piece in enumerate(proto.pieces) if piece.type == piece.NORMAL}
    if any(SPACE in piece.piece.lstrip(SPACE) or "\n" in piece.piece for piece in normal.values()):
        raise ValueError("a piece has a space after another character, or a line break")
    proto.normalizer_spec.add_dummy_prefix = False
    ids = {piece.piece.replace(SPACE, " "): i for i, piece in normal.items()}
    scores = {text: normal[i].score for text, i in ids.items()}
    single = {piece.piece: i for i, piece in enumerate(proto.pieces) if piece.type == piece.BYTE}
    single = [single[f"<0x{b:02X}>"] for b in range(256)]
    unknown = min(scores.values()) - _UNKNOWN_PENALTY
    by_id = np.zeros(len(proto.pieces))
    by_id[list(normal)] = [piece.score for piece in normal.values()]
    by_id[[i for b, i in enumerate(single) if b & 0xC0 != 0x80]] = unknown  # once for each character
    sizes = np.zeros(len(proto.pieces), np.int64)
    sizes[list(ids.values())] = [len(text) for text in ids]
    sizes[[i for b, i in enumerate(single) if b & 0xC0 != 0x80]] = 1
    merges = proto.trainer_spec.model_type == proto.trainer_spec.BPE
    neighbours = frozenset(text[i:i + 2] for text in ids for i in range(len(text) - 1)) if merges else None
    return Vocabulary(ids, scores, single, max(map(len, ids)), unknown, by_id,
                      sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString()), neighbours, sizes)


def cut_text(text: str, chunk: int, vocabulary: Vocabulary) -> Iterator[tuple[int, int, str]]:
    """(characters before the chunk, its size, text with what its borders need) for each chunk of about ``chunk`` characters.

    A border inside a run of over ``chunk`` characters that merges may cross moves to the end of the run,
    so no chunk carries much more text than its own.
    """
    start, left = 0, 0
    while start < len(text):
        end = start + chunk if start + 2 * chunk <= len(text) else len(text)
        if vocabulary.neighbours is None:
            yield 0, end - start, text[start:end + vocabulary.longest]
            start = end
            continue
        before, right = vocabulary.next_cut(text, end, -1), vocabulary.next_cut(text, end)
        if right - before > chunk:
            end = before = right
        yield start - left, end - start, text[left:right]
        start, left = end, before


def best_states(matrices: np.ndarray) -> list[int]:
    """The boundary states of the best path through a document's chunks, the two ends (state 0) included."""
    # Hillis-Steele scan: after the round with step s, each product reaches back over 2 s chunks.
    reach, step = matrices.copy(), 1
    while step < len(reach):
        left, right = reach[:-step], reach[step:]
        joined = np.stack([(left[:, i, :, None] + right).max(axis=1) for i in range(left.shape[1])], axis=1)
        reach = np.concatenate([reach[:step], joined])
        step *= 2
    states = [0]
    for k in range(len(matrices) - 1, 0, -1):
        states.append(int(np.argmax(reach[k - 1][0] + matrices[k][:, states[-1]])))
    return [*states, 0][::-1]


def _id_lists(flat: array, ends: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(np.frombuffer(flat, np.int32)))


def _encode_short(docs: DataFrame, model) -> DataFrame:
    def start():
        vocabulary = load_vocabulary(model.value)

        def compute(column: pa.Array) -> list:
            flat, ends = array("i"), []
            for text in column.to_pylist():
                if text:
                    flat.extend(vocabulary.encode(f" {text}"))
                ends.append(len(flat))
            return [_id_lists(flat, ends)]

        return compute

    return with_text_columns(docs, "text", "piece_ids array<int>", start)


def _encode_long(docs: DataFrame, model, chunk: int) -> DataFrame:
    """Rows ``_row``, ``piece_ids`` for rows ``_row``, ``text``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model.value)
        for batch in batches:
            for row, text in zip(batch["_row"].to_pylist(), batch["text"], strict=True):
                for k, (before, size, part) in enumerate(cut_text(f" {text.as_py()}", chunk, vocabulary)):
                    yield pa.RecordBatch.from_pydict({"_row": [row], "_k": pa.array([k], pa.int32()), "_before": pa.array([before], pa.int32()),
                                                      "_size": pa.array([size], pa.int32()), "text": [part]})

    spark = docs.sparkSession
    place = new_work_dir(spark, "text-chunks")
    # A chunk's row number is hashed, so one document's chunks spread over all tasks.
    (docs.select("_row", "text").mapInArrow(cut, "_row long, _k int, _before int, _size int, text string")
     .repartition("_row", "_k").write.parquet(place))
    pieces = spark.read.parquet(place)

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model.value)
        for batch in batches:
            found = [(vocabulary.transfer(text, size) if vocabulary.neighbours is None else vocabulary.merged(text, before, size)).tobytes()
                     for text, before, size in zip(*(batch[c].to_pylist() for c in ("text", "_before", "_size")), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["_row"], batch["_k"], pa.array(found, pa.binary())], names=["_row", "_k", "m"])

    def states(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_k")
        side = math.isqrt(len(rows["m"].iloc[0]) // 8)
        found = best_states(np.stack([np.frombuffer(m).reshape(side, side) for m in rows["m"]]))
        return pd.DataFrame({"_row": rows["_row"], "_k": rows["_k"], "enter": found[:-1], "leave": found[1:]})

    # A chunk of text shrinks to one small matrix, so even the longest text a row can hold fits a group.
    borders = (pieces.mapInArrow(transfer, "_row long, _k int, m binary").groupBy("_row")
               .applyInPandas(states, "_row long, _k int, enter int, leave int"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model.value)
        for batch in batches:
            flat, ends = array("i"), []
            for row in batch.to_pylist():
                flat.extend(vocabulary.encode(row["text"][row["_before"] + row["enter"]:row["_before"] + row["_size"] + row["leave"]]))
                ends.append(len(flat))
            yield pa.RecordBatch.from_arrays([batch["_row"], batch["_k"], _id_lists(flat, ends)], names=["_row", "_k", "ids"])

    parts = pieces.join(borders, ["_row", "_k"]).mapInArrow(encode, "_row long, _k int, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("_k", "ids")))
    return parts.groupBy("_row").agg(F.flatten(ordered["ids"]).alias("piece_ids"))


def encode(docs: DataFrame, model_file: str, chunk: int = 1 << 16) -> DataFrame:
    """``docs`` plus ``piece_ids``, the ids that the model gives the whole ``text``.

    Texts of ``2 * chunk`` characters or more are encoded in chunks, on many tasks.
    The result is the same for any ``chunk`` of at least 64, except where two paths score
    equally.  Null and empty texts have no ids.  The model file is read once, here, and sent to
    the tasks.  An existing ``piece_ids`` is replaced.
    """
    if chunk < 64:
        raise ValueError("a chunk must hold at least 64 characters")
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    docs = docs.drop("piece_ids")
    giant = F.coalesce(F.length("text") >= 2 * chunk, F.lit(False))
    place = new_work_dir(spark, "giant-texts")
    # Written first, so that a row keeps its number however often a task runs.
    docs.where(giant).withColumn("_row", F.monotonically_increasing_id()).write.parquet(place)
    giants = spark.read.parquet(place)
    short = _encode_short(docs.where(~giant), model)
    if giants.isEmpty():
        return short
    long = giants.join(_encode_long(giants.select("_row", "text"), model, chunk), "_row").drop("_row")
    return short.unionByName(long)


def decode(rows: DataFrame, model_file: str, into: str = "decoded") -> DataFrame:
    """``rows`` plus the text that ``piece_ids`` stand for; null and empty ids give an empty text."""
    with open(model_file, "rb") as file:
        model = rows.sparkSession.sparkContext.broadcast(file.read())
    kept = rows.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model.value)
        table = {i: piece.encode() for piece, i in vocabulary.ids.items()} | {i: bytes([b]) for b, i in enumerate(vocabulary.bytes)}
        size = np.zeros(max(table) + 1, np.int64)
        for i, raw in table.items():
            size[i] = len(raw)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = part["piece_ids"].fill_null([]) if part["piece_ids"].null_count else part["piece_ids"]
                flat = ids.flatten().to_numpy(zero_copy_only=False)
                raw = b"".join(map(table.__getitem__, flat.tolist()))
                upto = np.concatenate([[0], np.cumsum(size[flat])])
                ends = upto[list(accumulate(len(x) if x is not None else 0 for x in ids))]
                starts = np.concatenate([[0], ends[:-1]])
                texts = [raw[a + 1:b].decode() if b > a else "" for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, into])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(into, StringType())]))


def document_pieces(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as piece ids, and whether decoding them gives the text back."""
    model = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    back = decode(encode(docs, model), model)
    return back.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
