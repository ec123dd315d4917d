"""Personal data replaced by keyed surrogates of the same type.

An entity gets the same surrogate wherever it occurs, so references still agree,
and two entities never share one.  A surrogate keeps the format: digits stay
digits, capitals stay capitals, separators stay where they are; names keep their script and the gender of
the form of address.  Valid check digits of cards and bank accounts stay valid, and phone numbers keep their country
code, so one number written with and without it gets one surrogate.  Without the key nobody can tell which entity a surrogate stands for.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.columns import with_text_columns
from starloom.session import new_work_dir

_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
    "ip": re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"),
    "card": re.compile(r"(?<![\d.-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,4}(?!\d)"),
    "iban": re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "ssn": re.compile(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"),
    "phone": re.compile(r"(?<![\w.])(?:\+\d{1,3}(?:[ .-]|(?=\()))?(?P<national>(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4})(?![\d-])|(?<![\w.-])555-\d{4}(?![\d-])"),
}
# Arrow knows word boundaries only between ASCII characters, so the Russian forms of address stand without.
_ANY = r"@|\d[\d .()-]{6}|\b(?:Mrs?|Ms|Miss|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?)\b|Господин|Госпожа"
#: Forms of address that tell a gender.
_MALE, _FEMALE = "Mr|Herrn?|Monsieur|Señor|Sr|Господин", "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
#: A part of a name, without the ending of a possessive.
_PART = r"[^\W\d_a-zа-я](?:\w|['’-](?!s\b)(?=\w))+"
_PERSON = re.compile(rf"\b(?:(?P<m>{_MALE})|(?P<f>{_FEMALE}))\b\.?[  ](?P<name>{_PART}(?:[  ]{_PART}){{0,2}})")

#: Syllables for invented names, and the endings that mark a gender, by script.
_SYLLABLES = {"latin": ("b d f g k l m n r s t v".split(), "a e i o u".split(), {"given_m": "on", "given_f": "ina", "surname": "er"}),
              "cyrillic": ("б в г д к л м н р с т".split(), "а е и о у".split(), {"given_m": "ий", "given_f": "ина", "surname": "ко"}),
              "greek": ("β γ δ κ λ μ ν π ρ σ τ".split(), "α ε ι ο".split(), {"given_m": "ος", "given_f": "ινα", "surname": "ιδης"}),
              "han": ("安 白 成 德 方 高 国 海 华 江 金 林 明 宁 平 青 山 石 文 新 云 志".split(), [""], {"given_m": "", "given_f": "", "surname": ""})}
_SCRIPTS = {"cyrillic": re.compile("[а-яё]"), "greek": re.compile("[α-ωά-ώ]"), "han": re.compile("[\u4e00-\u9fff]")}


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, type, entity) without overlaps.  Two spellings of one entity, such as a number with and without spaces, agree."""
    found = []
    for kind, pattern in _PATTERNS.items():
        for m in pattern.finditer(text):
            part = "national" if kind == "phone" and m["national"] else 0
            entity = m[0].lower() if kind == "email" else re.sub(r"[^0-9A-Z.]" if kind == "ip" else r"[^0-9A-Z]", "", m[part])
            found.append((*m.span(part), kind, entity))
    names: dict[str, str] = {}
    for m in _PERSON.finditer(text):
        *given, last = m["name"].split()
        names.update(dict.fromkeys(given, "given_m" if m["m"] else "given_f"))
        names[last] = "surname"
    names |= {name.upper(): kind for name, kind in names.items()}
    if names:  # once a person is introduced, each part of the name refers to them
        for m in re.finditer(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?!\w)", text):
            found.append((m.start(), m.end(), names[m[0]], m[0].casefold()))
    kept, end = [], 0
    for item in sorted(found, key=lambda x: (x[0], -x[1])):
        if item[0] >= end:
            kept.append(item)
            end = item[1]
    return kept


def _stream(key: bytes, *parts: object) -> Iterator[int]:
    """An endless keyed sequence of numbers for one entity."""
    block = 0
    while True:
        yield from hmac.digest(key, "\0".join(map(str, (*parts, block))).encode(), "sha256")
        block += 1


def _card_sum(digits: str) -> int:
    """The Luhn sum modulo 10; 0 for a valid card number."""
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10


def _account_rest(iban: str) -> int:
    """The remainder by 97 of an IBAN; 1 for a valid one."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def surrogate(key: bytes, kind: str, entity: str, attempt: int = 0) -> str:
    """The replacement of an entity, in its plainest spelling."""
    numbers = _stream(key, kind, entity, attempt)
    pick = lambda choices: choices[(next(numbers) << 8 | next(numbers)) % len(choices)]
    if kind in ("given_m", "given_f", "surname"):
        script = next((name for name, letters in _SCRIPTS.items() if letters.search(entity)), "latin")
        onsets, vowels, endings = _SYLLABLES[script]
        # Each failed attempt has more names to choose from.
        return "".join(pick(onsets) + pick(vowels) for _ in range((1 if script == "han" else 3) + attempt)) + pick(onsets) + endings[kind]
    if kind == "ip":
        return ".".join(str(1 + pick(range(254))) for _ in range(4))
    body, domain = entity, ""
    if kind == "email":
        local, _, host = entity.partition("@")
        body, domain = local + "x" * max(0, 6 + attempt - len(local)), f"@{host.rpartition('.')[0] and 'mail'}{pick(range(1000))}.example.{pick(('com', 'net', 'org'))}"
    out = "".join(pick("0123456789") if c.isdigit() else pick("abcdefghijklmnopqrstuvwxyz") if c.islower()
                  else pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c.isupper() else c for c in body)
    if kind == "card":
        out = entity[0] + out[1:]
        if _card_sum(entity) == 0:
            out = out[:-1] + str(-_card_sum(out[:-1] + "0") % 10)
    if kind == "iban":
        out = entity[:2] + out[2:]
        if _account_rest(entity) == 1:
            out = f"{out[:2]}{98 - _account_rest(out[:2] + '00' + out[4:]):02}{out[4:]}"
    return out + domain


def _spell(plain: str, like: str, kind: str) -> str:
    """``plain`` with the capitals or separators of the mention ``like``."""
    if kind in ("email", "ip"):
        return plain
    if kind in ("given_m", "given_f", "surname"):
        return plain.upper() if like.isupper() and len(like) > 1 else plain.capitalize()
    rest = iter(plain)
    return "".join(next(rest, "") if c.isalnum() else c for c in like)


def choose_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """One row (``kind``, ``entity``, ``surrogate``) per distinct entity; surrogates differ within a kind and are no entity themselves.

    All entities make a first attempt.  Where some collide, the first by name
    keeps the surrogate and the others try again, until none is left.
    """
    spark = entities.sparkSession

    def propose(attempt: int):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                frame["surrogate"] = [surrogate(key, k, e, attempt) for k, e in zip(frame["kind"], frame["entity"], strict=True)]
                yield frame

        return run

    def stored(rows: DataFrame) -> DataFrame:
        place = new_work_dir(spark, "surrogates")
        rows.write.parquet(place)
        return spark.read.parquet(place)

    real = stored(entities.select("kind", "entity").distinct())
    taken = real.select("kind", F.col("entity").alias("surrogate"))
    waiting, settled, attempt = real, [], 0
    while attempt == 0 or not waiting.isEmpty():
        tried = waiting.mapInPandas(propose(attempt), "kind string, entity string, surrogate string")
        free = tried.join(taken, ["kind", "surrogate"], "left_anti")
        won = stored(free.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")))
        settled.append(won.select("kind", "entity", "surrogate"))
        taken = taken.unionByName(won.select("kind", "surrogate"))
        waiting = stored(waiting.join(won, ["kind", "entity"], "left_anti"))
        attempt += 1
    return reduce(DataFrame.unionByName, settled)


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``, plus ``n_replaced``.

    Only documents with personal data are stored, joined and rewritten; all
    others pass through.  Null texts stay null.  Repeated rows are each
    returned.  An existing ``n_replaced`` is replaced.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c.lower() != "n_replaced"]

    def start():
        def compute(column: pa.Array) -> list:
            wanted = pc.fill_null(pc.match_substring_regex(column, _ANY), False).to_pylist()
            return [[[dict(zip(("start", "end", "kind", "entity"), e, strict=True)) for e in find_entities(text.as_py())] if scan else []
                     for text, scan in zip(column, wanted, strict=True)]]

        return compute

    found = with_text_columns(docs.drop("n_replaced"), "text", "_found array<struct<start: int, end: int, kind: string, entity: string>>", start)
    place = new_work_dir(spark, "personal-data")
    found.where(F.size("_found") > 0).withColumn("_row", F.monotonically_increasing_id()).write.parquet(place)
    private = spark.read.parquet(place)
    mentions = private.select("_row", F.inline("_found"))
    chosen = choose_surrogates(mentions, key)
    new = (mentions.join(chosen, ["kind", "entity"]).groupBy("_row")
           .agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind", "surrogate"))).alias("_new")))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch["text"].to_pylist(), batch["_new"].to_pylist(), strict=True):
                parts, at = [], 0
                for s in spans:
                    parts += text[at:s["start"]], _spell(s["surrogate"], text[s["start"]:s["end"]], s["kind"])
                    at = s["end"]
                texts.append("".join([*parts, text[at:]]))
            kept = [c for c in batch.schema.names if c != "_new"]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch[c] for c in kept], names=kept)

    changed = private.join(new, "_row").select(*columns, F.size("_new").alias("n_replaced"), "_new")
    changed = changed.mapInArrow(rewrite, changed.drop("_new").schema)
    return found.where(F.size("_found") == 0).select(*columns, F.lit(0).alias("n_replaced")).unionByName(changed)


def private_documents(spark: SparkSession, sf_dir: str, key: bytes = b"replace this key in production") -> DataFrame:
    """Every document with its personal data replaced, and the number of replacements."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return replace_entities(docs, key)
