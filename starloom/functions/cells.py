"""Cleaning and typing CSV cells, as column expressions.

A number is an optional sign, then digits with an optional fraction or a
fraction alone, then an optional exponent; single underscores between digits
are allowed and ignored.  Anything else (``abc``, ``NaN``, ``inf``, ``1,5``,
``0x1p3``, ``1d``) is not a number.  Integers are truncated toward zero and
must fit 32 bits; decimals are rounded half away from zero from the written
digits and must fit their precision.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the information separators U+001C..U+001F, at either end.
_EDGE_SPACE = r"(?U)\A[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"

# Possessive, so that a long number is matched in a loop and not by recursion.
_DIGITS = r"[0-9](?:_?[0-9])*+"
NUMBER = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"

ColumnOrName = Column | str

REASON_NOT_A_NUMBER = "not a number"
REASON_OUT_OF_RANGE = "out of range"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(raw: ColumnOrName) -> Column:
    """Text with white space removed at both ends; null when nothing is left."""
    raw = _col(raw)
    return F.nullif(F.regexp_replace(raw, _EDGE_SPACE, ""), F.lit(""))


def is_number(text: ColumnOrName) -> Column:
    return _col(text).rlike(NUMBER)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _digits(plain: Column) -> Column:
    """The number as ``0.d * 10^p``: its digits ``d`` without leading zeros, and the place ``p`` of the decimal point.

    The place is null for an exponent beyond 64 bits.  No text is long enough to
    outweigh one, so its sign alone decides.
    """
    parts = F.struct(F.regexp_extract(plain, r"^[+-]?([0-9]*)", 1).alias("whole"),
                     F.regexp_extract(plain, r"\.([0-9]*)", 1).alias("fraction"),
                     F.regexp_extract(plain, r"[eE]\+?(-?[0-9]+)$", 1).alias("exponent"))

    def place(x: Column) -> Column:
        digits = F.ltrim(F.concat(x["whole"], x["fraction"]), F.lit("0"))
        power = F.when(x["exponent"] == "", F.lit(0)).otherwise(x["exponent"].try_cast("bigint"))
        # try_add: a sum beyond 64 bits is null as well.
        return F.struct(digits.alias("d"), F.try_add(power, (F.length(digits) - F.length(x["fraction"])).cast("bigint")).alias("p"))

    return _bind(parts, place)


def _scaled(text: Column, scale: int, most: int, half_up: bool) -> Column:
    """The number times ``10^scale`` as a whole number of at most ``most`` digits; null when it has more."""
    def size(x: Column) -> Column:
        n = x["n"]  # digits before the point once scaled
        short = F.when((n >= 0) & (n <= most), n).otherwise(0).cast("int")
        kept = F.concat(F.lit("0"), F.rpad(F.substring(x["d"], F.lit(1), short), short, F.lit("0"))).cast("decimal(20,0)")
        up = F.when(F.substring(x["d"], short + 1, F.lit(1)) >= "5", 1).otherwise(0) if half_up else F.lit(0)
        return (F.when((x["d"] == "") | (n < 0) | (n.isNull() & text.rlike("[eE]-")), F.lit(0).cast("decimal(20,0)"))
                .when(n <= most, (kept + up).cast("decimal(20,0)")))

    scaled = lambda x: F.struct(x["d"].alias("d"), F.try_add(x["p"], F.lit(scale).cast("bigint")).alias("n"))
    found = _bind(_bind(_digits(F.replace(text, F.lit("_"), F.lit(""))), scaled), size)
    return found * F.when(text.startswith("-"), -1).otherwise(1)


def to_int(text: ColumnOrName) -> Column:
    """A cleaned number truncated toward zero as INT; null for null, bad text or overflow."""
    text = _col(text)
    return F.when(is_number(text), _scaled(text, 0, 10, half_up=False).try_cast("int"))


def to_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """A cleaned number rounded half away from zero to ``scale``; null for bad text or overflow.

    ``precision`` may be up to 18.
    """
    text = _col(text)
    unit = F.lit(Decimal(1).scaleb(-scale))
    return F.when(is_number(text), (_scaled(text, scale, precision, half_up=True) * unit).try_cast(f"decimal({precision},{scale})"))


def failure(text: ColumnOrName, typed: ColumnOrName) -> Column:
    """Why a cleaned cell could not be typed, or null when it could (or is null)."""
    text, typed = _col(text), _col(typed)
    return (F.when(text.isNull() | typed.isNotNull(), F.lit(None).cast("string"))
            .when(is_number(text), F.lit(REASON_OUT_OF_RANGE))
            .otherwise(F.lit(REASON_NOT_A_NUMBER)))
