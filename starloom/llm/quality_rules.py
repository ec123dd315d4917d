"""Quality rules that can be read: text statistics, and a decision list learned from labelled ones.

``text_statistics`` counts words, symbols and repetition in every text.
``learn_rules`` then covers the low-quality examples one rule after another: it
grows a conjunction of thresholds on one part of the sample, prunes it on the
other, removes what it covers and starts again.  ``keep_by_rules`` turns the list into one
Spark ``CASE WHEN``, so applying it costs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.columns import with_text_columns
from starloom.llm.text import Texts, hash_spans, mix, repeated, texts_of, word_spans

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
              "n_upper", "n_letters", "n_digits", "n_marks"]


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_SYMBOL, _MARK = _bytes("#*$%&|<>"), _bytes("!?\"'()[]{}=/\\_~^+@;:")
_UPPER, _LOWER, _DIGIT = (_bytes(x) for x in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"))
_CODE_POINT = np.array([b & 0xC0 != 0x80 for b in range(256)])  # all but the later bytes of a character


def _later_copies(key: np.ndarray) -> np.ndarray:
    """Which values equal an earlier one."""
    out = np.zeros(len(key), bool)
    maybe = np.flatnonzero(repeated(key))
    first = np.unique(key[maybe], return_index=True)[1]
    out[maybe] = True
    out[maybe[first]] = False
    return out


def _statistics(texts: Texts) -> list[np.ndarray]:
    data, n = texts.data, len(texts)
    start, end = word_spans(texts)
    first = np.searchsorted(start, texts.bounds)
    n_words = np.diff(first)
    owner = np.repeat(np.arange(n), n_words)
    words = hash_spans(data, start, end)

    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[start] += 1
    np.subtract.at(in_word, end, 1)
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)

    # Lines, and which of them hold a word.  Every text begins a line.
    breaks = np.flatnonzero(data == 10)
    line = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]))
    line_text = np.repeat(np.arange(n), texts.per_text(data == 10) + 1)
    line_end = np.minimum(np.concatenate([line[1:] - 1, [len(data)]]), texts.bounds[line_text + 1])
    next_text = np.concatenate([line_text[1:] != line_text[:-1], [True]])
    line_end[next_text] = texts.bounds[line_text[next_text] + 1]
    worded = np.searchsorted(start, line_end) > np.searchsorted(start, line)
    line, line_end, line_text = line[worded], line_end[worded], line_text[worded]
    copies = _later_copies(mix(hash_spans(data, line, line_end) + line_text.astype(np.uint64)))

    # Windows of three words; a window's text is part of its key.
    covered = np.zeros(len(words), bool)
    if len(words) > 2:
        window = np.flatnonzero(owner[:-2] == owner[2:])
        a, b, c = (words[window + k] for k in range(3))
        key = mix(mix(mix(a + owner[window].astype(np.uint64)) + b) + c)
        twice = window[repeated(key)]
        for k in range(3):
            covered[twice + k] = True
    per_text = lambda flags: np.bincount(owner[flags], minlength=n)
    return [n_words, texts.per_text(in_word & _CODE_POINT[data]), texts.per_text(_SYMBOL[data]),
            np.bincount(line_text[copies], minlength=n), per_text(covered), np.bincount(line_text, minlength=n),
            texts.per_text(_UPPER[data]), texts.per_text(_UPPER[data] | _LOWER[data]),
            texts.per_text(_DIGIT[data]), texts.per_text(_MARK[data])]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with one long column per name in ``STATISTICS``, from the whole ``text``.

    A word is a run of anything but white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line; ``n_repeat_words`` the words inside
    three-word windows that the text holds more than once.  A null or empty text
    has zeros.  Columns that have one of these names are replaced.
    """
    def start():
        return lambda column: _statistics(texts_of(column))

    return with_text_columns(docs, "text", ", ".join(f"{name} long" for name in STATISTICS), start)


#: The features that rules may test: ratios that depend neither on the length of the text nor on its language.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "copied_lines": ("n_dup_lines", "n_lines"),
    "upper_share": ("n_upper", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
}


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``feature <= threshold`` when not ``above``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        value = rows[self.feature].to_numpy()
        return value >= self.threshold if self.above else value <= self.threshold

    def column(self) -> Column:
        over, under = FEATURES[self.feature]
        value = F.col(over) / F.greatest(F.col(under), F.lit(1))
        return value >= self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule]) if rule else np.ones(len(rows), bool)


def _best_condition(rows: pd.DataFrame, bad: np.ndarray) -> tuple[float, Condition | None]:
    """The condition of the highest information gain over the covered rows."""
    p, n = bad.sum(), (~bad).sum()
    best, found = 1e-9, None
    for feature in FEATURES:
        value = rows[feature].to_numpy()
        order = np.argsort(value, kind="stable")
        v, hits = value[order], np.cumsum(bad[order])
        cut = np.flatnonzero(v[1:] > v[:-1])  # between two different values
        if not len(cut):
            continue
        below = hits[cut]
        for above, good, size in ((False, below, cut + 1), (True, p - below, len(v) - cut - 1)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(good > 0, good * (np.log2(good / size) - np.log2(p / (p + n))), 0)
            i = int(np.argmax(gain))
            if gain[i] > best:
                best, found = gain[i], Condition(feature, above, float((v[cut[i]] + v[cut[i] + 1]) / 2))
    return best, found


def _grow(rows: pd.DataFrame, bad: np.ndarray, most: int) -> Rule:
    rule: Rule = ()
    while len(rule) < most and bad.any() and not bad.all():
        _, condition = _best_condition(rows, bad)
        if condition is None:
            break
        rule += (condition,)
        held = condition.holds(rows)
        rows, bad = rows[held], bad[held]
    return rule


def _worth(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> float:
    held = _covers(rule, rows)
    return (bad[held].sum() - (~bad[held]).sum()) / max(held.sum(), 1)


def fit_decision_list(sample: pd.DataFrame, bad: np.ndarray, min_precision: float = 0.9, min_covered: int = 5,
                      max_conditions: int = 4, max_rules: int = 20) -> list[Rule]:
    """Ordered rules for the ``bad`` rows of a sample that has a column per feature.

    Two thirds of the sample grow a rule and the rest prune it.  Learning ends
    with the first rule that is right for fewer than ``min_precision`` of the
    rows it covers, or that covers fewer than ``min_covered``.
    """
    sample, bad = sample.reset_index(drop=True), np.asarray(bad, bool)
    growing = np.arange(len(sample)) % 3 != 0
    rules: list[Rule] = []
    while len(rules) < max_rules and bad.any():
        rule = _grow(sample[growing], bad[growing], max_conditions)
        rest, rest_bad = sample[~growing], bad[~growing]
        # Ties go to the shorter rule.
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: _worth(r, rest, rest_bad), default=())
        held = _covers(rule, sample)
        if not rule or held.sum() < min_covered or bad[held].mean() < min_precision:
            break
        rules.append(rule)
        sample, bad, growing = sample[~held], bad[~held], growing[~held]
    return rules


def learn_rules(docs: DataFrame, labels: DataFrame, sample_size: int = 20_000) -> list[Rule]:
    """The decision list for ``labels.quality = 0``, from at most ``sample_size`` labelled documents.

    The sample is picked by a hash of ``doc_id`` from the labels alone.  It is small
    enough to go to every task, so no other document's text moves or is counted.  Rows with a null
    id or label teach nothing; a document with both labels counts as good.  No
    labels or one kind only give an empty list.
    """
    known = (labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(F.max("quality").alias("_quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size))
    rows = text_statistics(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")).drop("text")
    rows = rows.orderBy(F.xxhash64("doc_id"), *STATISTICS).limit(sample_size).toPandas()
    for name, (over, under) in FEATURES.items():
        rows[name] = rows[over] / rows[under].clip(lower=1)
    return fit_decision_list(rows, (rows["_quality"] == 0).to_numpy())


def keep_by_rules(rules: list[Rule]) -> Column:
    """False where a rule holds, tried in order; true for all other rows."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        verdict = F.when(holds, F.lit(False)).otherwise(verdict)
    return verdict


def base_failed() -> Column:
    """Too short to judge, or more than half of the words repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's statistics and whether it is kept: by the two fixed limits, then by the learned rules."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    rules = learn_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return (text_statistics(docs).drop("text")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed().alias("base_failed"), (~base_failed() & keep_by_rules(rules)).alias("kept")))
