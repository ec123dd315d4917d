"""Decoding the message log into typed sale events, and setting malformed ones aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.messages import decode_reason, parse_payload, typed_fields
from starloom.operators.common import compute_once
from starloom.model import EVENT_SCHEMA, FIELD_ORDER, LOG_SCHEMA
from starloom.sources.topic import with_order

META = ["topic", "partition", "offset", "timestamp", "sequence"]

# Rows of a decoded log with the raw value kept (null for events when landed).
DECODED_SCHEMA = T.StructType(
    [LOG_SCHEMA[c] for c in META[:-1]]
    + [T.StructField("sequence", T.StringType()), T.StructField("reason", T.StringType()), LOG_SCHEMA["value"]]
    + list(EVENT_SCHEMA.fields)
)


def decode_log(log: DataFrame, keep_value: bool = False, carried: tuple[str, ...] = ()) -> DataFrame:
    """Every landed row with its decode outcome: ``reason`` is null for an event.

    The result is narrow (no shuffle): topic, partition, offset, timestamp, sequence,
    reason, optionally the raw value and ``carried`` columns of the log, then the 50 typed fields.

    The payload is parsed once per row and each field typed once
    (:func:`compute_once`).  Catalyst does not push filters
    below a generator, so later predicates on the fields (constraint checks,
    accepted rows) read the typed struct instead of parsing the payload again.
    """
    parsed = compute_once(with_order(log), [*META, *carried, "value"], _parsed=parse_payload(F.col("value")))
    typed = compute_once(parsed, [*META, *carried, "value", "_parsed"], _event=typed_fields(F.col("_parsed")))
    reason = decode_reason(F.col("value"), F.col("_parsed"), F.col("_event"))
    decoded = compute_once(typed, [*META, *carried, "value", "_event"], reason=reason)
    keep = ["value"] if keep_value else []
    return decoded.select(*META, "reason", *keep, *carried, *[F.col("_event")[f].alias(f) for f in FIELD_ORDER])


def accepted(decoded: DataFrame) -> DataFrame:
    """Rows that decoded into a sale event."""
    return decoded.where(F.col("reason").isNull())


def malformed(decoded: DataFrame) -> DataFrame:
    """Rows that could not be decoded, with their reason."""
    return decoded.where(F.col("reason").isNotNull())
