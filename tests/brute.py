"""Plain-Python statements of what the star queries return, for comparison.

Everything here works row by row on small inputs; it is the brute-force side
of the tests, written straight from the rules the library implements.
"""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from starloom.model import DECIMAL_FIELDS, DIMENSIONS, FIELD_ORDER, INT_FIELDS

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _reject_constant(name):
    raise ValueError(name)


def decode(value: bytes | None):
    """(event dict or None, reason or None) for one message value."""
    if value is None or len(value) == 0:
        return None, "empty"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, "not an object"
    try:
        obj = json.loads(text, parse_float=Decimal, parse_constant=_reject_constant)
    except ValueError:
        return None, "not an object"
    if not isinstance(obj, dict):
        return None, "not an object"
    event = {}
    for f in FIELD_ORDER:
        v = obj.get(f)
        if v is None:
            event[f] = None
        elif f in INT_FIELDS:
            if isinstance(v, bool) or not isinstance(v, int) or not INT_MIN <= v <= INT_MAX:
                return None, "bad field"
            event[f] = v
        elif f in DECIMAL_FIELDS:
            if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
                return None, "bad field"
            p, s = DECIMAL_FIELDS[f]
            try:
                q = Decimal(v).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
            except InvalidOperation:
                return None, "bad field"
            if len(q.as_tuple().digits) > p and q != 0:
                return None, "bad field"
            if abs(q) >= Decimal(10) ** (p - s):
                return None, "bad field"
            event[f] = q
        else:
            if not isinstance(v, str):
                return None, "bad field"
            event[f] = v
    return event, None


def distinct_messages(rows):
    """rows: dicts with topic, partition, offset, timestamp, value; copies removed."""
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def accepted_for(dim, event) -> bool:
    if event[dim.key.source] is None:
        return False
    for c in dim.columns:
        v = event[c.source]
        if c.width is not None and v is not None and len(v.rstrip(" ")) > c.width:
            return False
    return True


def dimension(dim, messages):
    """{key: row tuple} for one dimension from decoded distinct messages."""
    best = {}
    for m in messages:
        ev = m["event"]
        if ev is None or not accepted_for(dim, ev):
            continue
        pos = (m["timestamp"], m["partition"], m["offset"])
        k = ev[dim.key.source]
        if k not in best or best[k][0] < pos:
            best[k] = (pos, tuple(ev[c.source] for c in dim.columns))
    return {k: v[1] for k, v in best.items()}


def load(rows):
    """Decode distinct messages; returns list of dicts with event and reason."""
    out = []
    for r in distinct_messages(rows):
        ev, reason = decode(r["value"])
        out.append({**r, "event": ev, "reason": reason})
    return out


def star_counts(messages):
    counts = {"fact_sales": sum(1 for m in messages if m["event"] is not None)}
    for dim in DIMENSIONS:
        counts[dim.name] = len(dimension(dim, messages))
    return counts
