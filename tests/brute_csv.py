"""Plain-Python statements of what the CSV queries return, for comparison."""

from __future__ import annotations

import csv
import io
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from starloom.model import DECIMAL_FIELDS, FIELD_ORDER, INT_FIELDS

NUMBER = re.compile(r"^[+-]?(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)"
                    r"(?:[eE][+-]?[0-9](?:_?[0-9])*)?$")
SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def selection(paths, folder="file:/data/drop/"):
    out = []
    for p in paths:
        if not p.startswith(folder) or "/" in p[len(folder):]:
            continue
        name = p.rsplit("/", 1)[1]
        low = name.lower()
        if not (low.endswith(".csv") and "mock_data" in low):
            continue
        if low == "mock_data.csv":
            rank = 0
        else:
            m = re.search(r"\((\d+)\)", name)
            rank = int(m.group(1)) if m else 999
        out.append((p, name, rank))
    out.sort(key=lambda t: (t[2], t[1].lower(), t[1]))
    return [(p, n, r, i + 1) for i, (p, n, r) in enumerate(out)]


def records(content: bytes):
    """(header, [dict field -> raw text or None]) of one file."""
    reader = csv.reader(io.StringIO(content.decode("utf-8"), newline=""))
    header = next(reader, None)
    if header is None:
        return [], []
    rows = []
    for row in reader:
        if row == []:
            continue
        d = {}
        for f in FIELD_ORDER:
            idx = max((i for i, h in enumerate(header) if h == f), default=None)
            d[f] = row[idx] if idx is not None and idx < len(row) else None
        rows.append(d)
    return header, rows


def clean(text):
    if text is None:
        return None
    t = text.strip(SPACE)
    return t or None


def to_int(text):
    """(value, reason)"""
    if text is None:
        return None, None
    if not NUMBER.match(text):
        return None, "not a number"
    d = Decimal(text.replace("_", ""))
    if not -(2 ** 31) - 1 < d < 2 ** 31:
        return None, "out of range"
    return int(d), None


def to_decimal(text, precision, scale):
    if text is None:
        return None, None
    if not NUMBER.match(text):
        return None, "not a number"
    try:
        q = Decimal(text.replace("_", "")).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, "out of range"
    if abs(q) >= Decimal(10) ** (precision - scale):
        return None, "out of range"
    return q, None


def typed(rec):
    """(typed dict, [(field, text, reason)])"""
    out, bad = {}, []
    for f in FIELD_ORDER:
        t = clean(rec[f])
        if f in INT_FIELDS:
            v, r = to_int(t)
        elif f in DECIMAL_FIELDS:
            v, r = to_decimal(t, *DECIMAL_FIELDS[f])
        else:
            v, r = t, None
        if r:
            bad.append((f, t, r))
        out[f] = v
    return out, bad
