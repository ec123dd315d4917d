"""Turning CSV records into sale messages: clean, type, withhold bad numbers, encode.

A record is published only when every integer and decimal cell it holds is a
number that fits its field.  The message is one JSON object with the 50 fields
in declared order and explicit nulls; its arrival order is the record's
(file_order, record_no), carried outside the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.cells import clean, failure, to_decimal, to_int
from starloom.functions.messages import encode_event
from starloom.model import DECIMAL_FIELDS, FIELD_ORDER, INT_FIELDS
from starloom.operators.common import compute_once
from starloom.sources.landing import file_order_key

_RECORD_KEY = ["path", "file_order", "record_no"]


def clean_records(records: DataFrame) -> DataFrame:
    """The records with every field cleaned: edge white space removed, blank as null."""
    return compute_once(records, _RECORD_KEY, **{f: clean(F.col(f)) for f in FIELD_ORDER})


def clean_cells_long(records: DataFrame) -> DataFrame:
    """One row per (path, record_no, field) with the cleaned value."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), clean(F.col(f)).alias("value")) for f in FIELD_ORDER])
    return records.select("path", "record_no", F.inline(pairs))


_NUMERIC = [f for f in FIELD_ORDER if f in INT_FIELDS or f in DECIMAL_FIELDS]


def _typed_value(f: str) -> F.Column:
    return to_int(F.col(f)) if f in INT_FIELDS else to_decimal(F.col(f), *DECIMAL_FIELDS[f])


def _with_failures(cleaned: DataFrame) -> DataFrame:
    """Cleaned records plus, per numeric field, its typed value and failure reason, each computed once."""
    typed = compute_once(cleaned, _RECORD_KEY + FIELD_ORDER, **{f"_t_{f}": _typed_value(f) for f in _NUMERIC})
    return compute_once(typed, typed.columns,
                        **{f"_r_{f}": failure(F.col(f), F.col(f"_t_{f}")) for f in _NUMERIC})


def _bad_fields(fields: list[str]) -> F.Column:
    flags = [F.when(F.col(f"_r_{f}").isNotNull(), F.lit(f)) for f in fields]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def typed_integers(cleaned: DataFrame) -> DataFrame:
    """The eight integer fields typed, with the names of those that failed."""
    checked = _with_failures(cleaned)
    return checked.select("path", "record_no", *[F.col(f"_t_{f}").alias(f) for f in INT_FIELDS],
                          _bad_fields(INT_FIELDS).alias("bad_fields"))


def typed_decimals(cleaned: DataFrame) -> DataFrame:
    """The four decimal fields typed, with the names of those that failed."""
    fields = list(DECIMAL_FIELDS)
    checked = _with_failures(cleaned)
    return checked.select("path", "record_no", *[F.col(f"_t_{f}").alias(f) for f in fields],
                          _bad_fields(fields).alias("bad_fields"))


def typed_records(cleaned: DataFrame) -> DataFrame:
    """Records with all 50 fields typed and ``_rejects``: an array of (field, text, reason)."""
    checked = _with_failures(cleaned)
    cols = [F.col(f"_t_{f}").alias(f) if f in _NUMERIC else F.col(f) for f in FIELD_ORDER]
    rejects = [F.when(F.col(f"_r_{f}").isNotNull(), F.struct(
        F.lit(f).alias("field"), F.col(f).alias("text"), F.col(f"_r_{f}").alias("reason"))) for f in _NUMERIC]
    return checked.select(*_RECORD_KEY, *cols,
                          F.filter(F.array(*rejects), lambda x: x.isNotNull()).alias("_rejects"))


def cell_rejects(typed: DataFrame) -> DataFrame:
    """One row per cell that could not be typed: path, record_no, field, text, reason."""
    return typed.select("path", "record_no", F.inline("_rejects"))


def messages(typed: DataFrame) -> DataFrame:
    """The publishable records as JSON messages: path, file_order, record_no, value."""
    ok = typed.where(F.size("_rejects") == 0)
    return ok.select(*_RECORD_KEY, encode_event().alias("value"))


def publish_counts(exports: DataFrame, typed: DataFrame) -> DataFrame:
    """Per selected file: records read, published and withheld."""
    per_file = typed.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.size("_rejects") == 0).alias("published"),
        F.count_if(F.size("_rejects") > 0).alias("withheld"),
    )
    return exports.select("path", "file_order").join(per_file, "path", "left").select(
        "path", "file_order",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("records", "published", "withheld")])


def as_log(msgs: DataFrame, topic: str, partition: int = 0, order_time: Column | None = None) -> DataFrame:
    """Messages in the landed-log shape, ordered by (file_order, record_no).

    The offset packs (file_order, record_no) into one rising number.  Since a topic with several writers
    gives messages offsets of its own, the order also travels in the headers: by ``order_time``, by default the time of this
    run, then by the file's place in the reading order and the record's in the file.
    """
    offset = F.shiftleft(F.col("file_order").cast("bigint"), 32) + F.col("record_no").cast("bigint")
    time = F.current_timestamp() if order_time is None else order_time
    sent = {
        "path": F.col("path"), "file_order": F.col("file_order").cast("string"), "record_no": F.col("record_no").cast("string"),
        "order_time": F.unix_micros(time).cast("string"),
        "order_key": F.concat(file_order_key(F.col("path")), F.lpad(F.col("record_no").cast("string"), 10, "0")),
    }
    headers = F.array(*[F.struct(F.lit(name).alias("key"), value.cast("binary").alias("value")) for name, value in sent.items()])
    return msgs.select(
        offset.alias("offset"),
        F.lit(partition).cast("int").alias("partition"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).cast("int").alias("timestamp_type"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        headers.alias("headers"),
    )
