"""Secrets in text: known patterns, and strings that are too random to be language.

Three patterns find assigned credentials, access key ids and long hexadecimal
strings.  Every other token of 12 or more characters is a candidate.  Its encoding is inferred from its alphabet,
and it must pass a battery of randomness tests there: chi-squared uniformity, runs and serial
correlation.  Since ordinary words may pass with few characters, a second figure says how much likelier the token is as a
random string than as text, under letter pairs counted over all documents.  That
likelihood ratio is an e-value: under "this is text" its mean is at most one.  It
grows with the token's length.  Multiplied by the p-value of the tests it is still one, so a token
that only just passes them needs more to speak for it.  The e-BH rule over all
candidates turns these products into a bound on the share of false finds.

Many ordinary words are that long, so the likelihood ratios of whole columns are computed at once.
Only texts with a known pattern or a ratio that is high enough are looked at one by one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.columns import with_text_columns
from starloom.llm.text import slices, texts_of, word_spans

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SHORTEST = 12
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{_SHORTEST},}}={{0,2}}")
_ANY_KNOWN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
              r"""|AKIA[A-Z0-9]{16}|[0-9a-f]{24}""")

#: Alphabets a random string may be written in, from the narrowest.
_ENCODINGS = ("0123456789", "0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
              "0123456789abcdefghijklmnopqrstuvwxyz", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_")

# Letters without their case, digits, and one class for all else.
_CLASSES = 37
_CLASS = np.full(256, 36, np.int64)
for _i in range(26):
    _CLASS[65 + _i] = _CLASS[97 + _i] = _i
_CLASS[48:58] = np.arange(26, 36)

#: For each byte, one bit for each encoding that has it; the last encoding has all that a candidate may hold.
_FITS = np.array([sum(1 << i for i, a in enumerate(_ENCODINGS) if chr(b) in a) for b in range(256)], np.int64)
#: Log probability of each character class in a random string of each encoding.
_SHARE = np.array([np.log(np.maximum(np.bincount(_CLASS[np.frombuffer(a.encode(), np.uint8)], minlength=_CLASSES), 1) / len(a))
                   for a in _ENCODINGS])

#: A token is not random when the tests reject it at this p-value.
_REJECTED = 0.001

_MOST = 400  # natural log of the largest e-value told apart; any threshold lies far below


def _upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(token: str) -> tuple[str, float]:
    """The inferred alphabet, and the combined p-value of the three tests under "uniformly random"."""
    alphabet = next(a for a in _ENCODINGS if set(a).issuperset(token))
    x = np.array([alphabet.index(c) for c in token], float)
    n, k = len(x), len(alphabet)
    counts = np.bincount(x.astype(int), minlength=k)
    chi = (counts ** 2).sum() * k / n - n
    uniform = _upper_tail((chi - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n))
    high = x >= k / 2
    n1, n0 = int(high.sum()), int((~high).sum())
    if n1 and n0 and n > 2:
        mean = 2 * n1 * n0 / n + 1
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        runs = 2 * _upper_tail(abs(1 + np.count_nonzero(high[1:] != high[:-1]) - mean) / spread)
    else:
        runs = 2.0 ** (1 - n)
    serial = 0.0 if x.std() == 0 else 2 * _upper_tail(abs(np.corrcoef(x[1:], x[:-1])[0, 1] if x[1:].std() and x[:-1].std() else 1) * math.sqrt(n - 1))
    return alphabet, min(1.0, 3 * min(uniform, runs, serial))


def letter_pairs(docs: DataFrame) -> np.ndarray:
    """Log probability of each character class after another, over all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CLASSES ** 2, np.int64)
        for part in slices(batches, "text"):
            kind = _CLASS[texts_of(part.column("text")).data]
            counts += np.bincount(kind[:-1] * _CLASSES + kind[1:], minlength=_CLASSES ** 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_CLASSES ** 2)), pa.array(counts)], names=["pair", "n"])

    found = docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(_CLASSES ** 2)
    table[found["pair"]] = found["n"]
    table = table.reshape(_CLASSES, _CLASSES)
    alone = (table.sum(axis=0) + 1) / (table.sum() + _CLASSES)
    # One pseudo-count per row, spread as the characters are: a pair that was never seen is as rare as its second character.
    return np.log((table + alone) / (table.sum(axis=1, keepdims=True) + 1))


def _evidence(column: pa.Array, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, evidence that it is random) for each candidate, in order.

    The evidence is the log of how much likelier the candidate is as a random string of its alphabet than as text, plus
    the log of its p-value in the randomness tests.  The tests can only lower it, so they run where it is above 0.
    """
    texts = texts_of(column)
    start, end = word_spans(texts, _FITS == 0)
    long = end - start >= _SHORTEST
    start, size = start[long], (end - start)[long]
    if not len(start):
        return start, np.zeros(0)
    first = np.cumsum(size) - size
    data = texts.data[np.arange(size.sum()) + np.repeat(start - first, size)]
    fits = np.bitwise_and.reduceat(_FITS[data], first)
    alphabet = np.log2(fits & -fits).astype(np.int64)
    kind = _CLASS[data]
    gain = _SHARE[np.repeat(alphabet, size), kind]
    gain[1:] -= pairs[kind[:-1], kind[1:]]
    gain[first] = 0
    evidence = np.add.reduceat(gain, first)
    for i in np.flatnonzero(evidence > 0):
        p = randomness(data[first[i]:first[i] + size[i]].tobytes().decode("ascii"))[1]
        evidence[i] = evidence[i] + math.log(p) if p >= _REJECTED else -math.inf
    return np.searchsorted(texts.bounds, start, "right") - 1, evidence


def _known(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the three patterns, in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _unknown(text: str, known: list[tuple[int, int, int]]) -> list[tuple[bool, int, int]]:
    """(whether no known secret touches it, start, end) of each candidate, in order."""
    return [(not any(a < m.end() and m.start() < b for a, _, b in known), m.start(), m.end()) for m in _CANDIDATE.finditer(text)]


def _may_hold_known(column: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(column, _ANY_KNOWN), False).to_numpy(zero_copy_only=False)


def evidence_needed(docs: DataFrame, pairs: np.ndarray, false_share: float = 0.01) -> float:
    """The evidence from which a candidate counts as a find, by the e-BH rule over all candidates.

    With m candidates, of which k reach the threshold t, t is the least value with
    exp(t) >= m / (false_share * k).  Only counts per tenth of a unit leave the tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(10 * _MOST + 1, np.int64)
        for part in slices(batches, "text"):
            column = part.column("text")
            text, evidence = _evidence(column, pairs)
            free = np.ones(len(text), bool)
            for i in np.intersect1d(text, np.flatnonzero(_may_hold_known(column))):
                whole = column[int(i)].as_py()
                free[np.searchsorted(text, i):np.searchsorted(text, i, "right")] = [ok for ok, _, _ in _unknown(whole, _known(whole))]
            counts += np.bincount((10 * np.clip(evidence[free], 0, _MOST)).astype(np.int64), minlength=len(counts))
        level = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(counts[level])], names=["level", "n"])

    found = docs.select("text").mapInArrow(run, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).toPandas()
    found = found.sort_values("level", ascending=False)
    total, reached = found["n"].sum(), found["n"].cumsum()
    enough = found["level"] / 10 >= np.log(total / (false_share * reached)) if len(found) else []
    passing = found["level"][enough] if len(found) else []
    return float(passing.min()) / 10 if len(passing) else math.inf


def find_secrets(docs: DataFrame, pairs: np.ndarray, needed: float) -> DataFrame:
    """``docs`` plus ``secrets``: spans of the whole text as (kind, start, end), by start and kind.

    Positions count code points; the end is exclusive.  A candidate is a find when its
    evidence reaches ``needed``.
    Null and empty texts have none.  An existing ``secrets`` is replaced.
    """
    def start():
        def spans(text: str, evidence: np.ndarray) -> list[dict]:
            known = _known(text)
            more = [(a, 3, b) for (free, a, b), e in zip(_unknown(text, known), evidence, strict=True)
                    if free and e >= needed]
            return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(known + more)]

        def compute(column: pa.Array) -> list:
            text, evidence = _evidence(column, pairs)
            wanted = _may_hold_known(column).copy()
            wanted[text[evidence >= needed]] = True
            first = np.searchsorted(text, np.arange(len(column) + 1))
            return [[spans(column[i].as_py(), evidence[first[i]:first[i + 1]]) if scan else [] for i, scan in enumerate(wanted.tolist())]]

        return compute

    return with_text_columns(docs, "text", "secrets array<struct<kind: string, start: int, end: int>>", start)


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every span of ``secrets`` in ``text`` replaced by ``mask``; overlapping spans get one."""
    # (text so far, end of the last span): each span adds what lies before it, unless it begins inside the last.
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("end"))

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["end"]
        gap = F.substring(F.col("text"), state["end"] + 1, span["start"] - state["end"])
        touching = fresh & (span["start"] == state["end"]) & (state["end"] > 0)
        return F.struct(F.when(fresh & ~touching, F.concat(state["done"], gap, F.lit(mask))).otherwise(state["done"]).alias("done"),
                        F.greatest(state["end"], span["end"]).alias("end"))

    def finish(state: Column) -> Column:
        return F.concat(state["done"], F.substring(F.col("text"), state["end"] + 1, F.length("text")))

    masked = F.aggregate("secrets", begin, step, finish)
    return docs.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text")))


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's secrets: counts of the known kinds, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    pairs = letter_pairs(docs)
    found = find_secrets(docs, pairs, evidence_needed(docs, pairs)).drop("text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = _listing(F.filter("secrets", lambda s: s["kind"] != "random"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(base, 256).alias("base_sha256"),
                        _listing(F.col("secrets")).alias("spans"))
