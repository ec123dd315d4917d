"""Decoding agrees with the plain-Python rules on generated payloads."""

import json
from decimal import Decimal

import brute
from helpers import message, write_log
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.model import DECIMAL_FIELDS, FIELD_ORDER, INT_FIELDS
from starloom.plans import messages

# Values of every JSON type, some of them out of range or of the wrong type for a field.
VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2 ** 40), max_value=2 ** 40),
    st.decimals(min_value=-10 ** 6, max_value=10 ** 6, places=3, allow_nan=False),
    st.text(max_size=8), st.lists(st.integers(), max_size=2),
)


def _field_value(name):
    if name in INT_FIELDS:
        good = st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1)
    elif name in DECIMAL_FIELDS:
        good = st.decimals(min_value=-99, max_value=99, places=3, allow_nan=False)
    else:
        good = st.text(max_size=12)
    return st.one_of(good, good, good, VALUES)


@st.composite
def payloads(draw):
    names = draw(st.lists(st.sampled_from(FIELD_ORDER + ["extra", "ID"]), unique=True, max_size=12))
    obj = {n: draw(_field_value(n)) for n in names}
    text = json.dumps({k: (float(v) if isinstance(v, Decimal) else v) for k, v in obj.items()},
                      ensure_ascii=draw(st.booleans()), separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    cut = draw(st.sampled_from([None, None, None, 1, 5]))
    if cut:
        text = text[:-cut]
    return text.encode("utf-8")


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads(), min_size=150, max_size=200))
def test_decode_matches_plain_python(spark, tmp_path_factory, values):
    folder = str(tmp_path_factory.mktemp("gen"))
    write_log(spark, folder, [message(i, v) for i, v in enumerate(values)])
    ok = {r.offset: r for r in messages.json_decode_messages(spark, folder).collect()}
    bad = {r.offset: r.reason for r in messages.quarantine_bad_messages(spark, folder).collect()}
    for i, v in enumerate(values):
        event, reason = brute.decode(v)
        if reason is None:
            assert i in ok, v
            assert all(ok[i][f] == event[f] for f in FIELD_ORDER), v
        else:
            assert bad.get(i) == reason, v
