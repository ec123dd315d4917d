"""Column functions that encode sale events as JSON messages and decode them back.

Decoding is strict: a message becomes an event only when its bytes are UTF-8,
form one JSON object, and every field present fits its declared type.

Spark's JSON reader is more lenient: it takes the number 5 for the text ``5``, the text ``"4.2"`` for a number, and
stops reading after the first object.  So string and decimal fields are read
as ``VARIANT``, which keeps the type each value was written in, and the text is read as the value of a member,
where anything left over after it is an error.  Of a repeated key the last value counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.model import EVENT_SCHEMA, FIELD_ORDER

CORRUPT = "_corrupt_record"

# Reasons a message is kept out of every star table.
REASON_EMPTY = "empty"
REASON_BAD_FIELD = "bad field"
REASON_NOT_OBJECT = "not an object"

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}


def _is_integer(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.IntegerType)


# The reader itself only takes JSON integers within 32 bits for an integer field.
_FIELDS = T.StructType([T.StructField(f.name, f.dataType if _is_integer(f) else T.VariantType()) for f in EVENT_SCHEMA])
_MEMBER = T.StructType([T.StructField("event", _FIELDS), T.StructField(CORRUPT, T.StringType())])
# Fails only on JSON syntax, never on a field's type.
_SYNTAX = T.StructType([T.StructField("event", T.StringType()), T.StructField(CORRUPT, T.StringType())])


def _as_member(value: Column) -> Column:
    return F.concat(F.lit('{"event":'), value.cast("string"), F.lit("}"))


def parse_payload(value: Column) -> Column:
    """The message value read as JSON: ``event`` holds the 50 fields as they were written, next to the reader's corrupt-record column."""
    return F.from_json(_as_member(value), _MEMBER, _JSON_OPTIONS)


def typed_fields(parsed: Column) -> Column:
    """The 50 fields of :func:`parse_payload` in their declared types; null where the value written doesn't fit."""
    def typed(field: T.StructField) -> Column:
        written = parsed["event"][field.name]
        if _is_integer(field):
            return written
        # Only a JSON string can be had as bytes.
        text = F.try_variant_get(written, "$", "binary")
        if isinstance(field.dataType, T.StringType):
            return text.cast("string")
        is_truth = F.try_variant_get(written, "$", "string").isin("true", "false")
        return F.when(text.isNull() & ~is_truth, F.try_variant_get(written, "$", field.dataType.simpleString()))

    return F.struct(*[typed(f).alias(f.name) for f in EVENT_SCHEMA])


def decode_reason(value: Column, parsed: Column, typed: Column) -> Column:
    """Why a message is not a sale event, or null when it is one.

    ``'empty'`` for a null or zero-length value, ``'bad field'`` for a JSON
    object with a field that does not fit its type, and ``'not an object'``
    for anything else: invalid UTF-8, invalid or truncated JSON, or JSON that
    is not an object.  ``parsed`` is :func:`parse_payload` of ``value`` and
    ``typed`` is :func:`typed_fields` of that; both are passed in so that
    a plan computes each once per row.
    """
    text = value.cast("string")
    # As an element and as a member the text must be exactly one value; no other text is both.
    one_element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(1)
    one_member = parsed[CORRUPT].isNull() | F.from_json(_as_member(value), _SYNTAX, _JSON_OPTIONS)[CORRUPT].isNull()
    is_object = F.ltrim(text, F.lit(" \t\n\r")).startswith("{")
    misfit = [parsed["event"][f.name].isNotNull() & typed[f.name].isNull() & ~F.is_variant_null(parsed["event"][f.name])
              for f in EVENT_SCHEMA if not _is_integer(f)]
    return (
        F.when(value.isNull() | (F.octet_length(value) == 0), F.lit(REASON_EMPTY))
        .when(~(F.is_valid_utf8(value) & is_object & one_element & one_member), F.lit(REASON_NOT_OBJECT))
        .when(parsed[CORRUPT].isNotNull() | reduce(Column.__or__, misfit), F.lit(REASON_BAD_FIELD))
    )


def encode_event(fields: list[Column] | None = None) -> Column:
    """One JSON object per row with the 50 fields in declared order.

    Nulls are written explicitly and non-ASCII text is left unescaped; integer
    and decimal columns become JSON numbers.
    """
    cols = fields if fields is not None else [F.col(f) for f in FIELD_ORDER]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
