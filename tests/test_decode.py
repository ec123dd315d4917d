"""Decoding messages: every message is either a typed event or a reject with a reason."""

from decimal import Decimal

import brute
from helpers import message, sale, write_log

from starloom.plans import messages


def _decode(spark, folder, rows):
    write_log(spark, folder, rows)
    ok = {(r.partition, r.offset): r for r in messages.json_decode_messages(spark, folder).collect()}
    bad = {(r.partition, r.offset): r.reason for r in messages.quarantine_bad_messages(spark, folder).collect()}
    return ok, bad


def test_reasons_and_types(spark, tmp_tables):
    # Made-up payloads covering each way a message can be malformed.
    values = [
        None, b"", b"   ", b"{bad", b'{"id": 1', b"null", b"[]", b'"sale"', b"\xff\xfe{\"id\": 1}",
        b'{"customer_first_name": "a\xff"}', b"{}", b'{"id": "7"}', b'{"id": 1.5}', b'{"id": 3000000000}',
        b'{"product_rating": 99.95}', b'{"product_rating": 100}', b'{"product_price": "4.20"}',
        b'{"customer_postal_code": 12345}', b'{"store_name": true}', b'{"store_name": {"a": 1}}',
        b"{'id': 1}", b'{"id": 1} trailing', b'{"id": NaN}', b'{"product_price": 2.675}',
        b'{"product_price": -1.005, "product_rating": 4.25}', b'{"ID": 5, "extra": [1, 2]}',
        '{"sale_date": "5/4/2021", "store_name": "  Ёж  "}'.encode(), b'{"id": -0, "store_name": null}',
        b'{"product_weight": 1e1, "sale_total_price": 12345678.125}',
        b'{"id":1}{"id":2}', b'{"id":1} x }', b'{"id":1}]', b'{"id":1},"x":{}', b'{"id":1},{"id":2}', b'{"id":1},{"id":2}]}',
        b'{"extra":{"store_name":5},"store_name":"A"}', b'{"extra":{"a":1,"a":2},"id":4}',
        b'{"store_n\\u0061me":5}', b'{"product_pric\\u0065":4.5}', b'{"product_price":1e-999999999}', b'{"product_price":1e99999}',
        b'{"id":1,"id":2}', b'{"id":1,"id":"2"}', b'{"store_name":5,"store_name":"A"}', b'{"store_name":"A","store_name":null}',
        b' \n{"id":3}\t', b'{"store_name":{"a":1,"a":2}}', b'{"id":1,}', b'{"id":01}', b'{"product_price":true}',
    ]
    rows = [message(i, v) for i, v in enumerate(values)]
    ok, bad = _decode(spark, tmp_tables, rows)
    assert len(ok) + len(bad) == len(values)
    assert not set(ok) & set(bad)
    for i, v in enumerate(values):
        event, reason = brute.decode(v)
        key = (0, i)
        if reason is None:
            assert key in ok, v
            for f, want in event.items():
                assert ok[key][f] == want, (v, f)
        else:
            assert bad.get(key) == reason, v
    assert bad[(0, 0)] == "empty" and bad[(0, 1)] == "empty"
    assert ok[(0, 23)].product_price == Decimal("2.68")
    assert ok[(0, 24)].product_price == Decimal("-1.01") and ok[(0, 24)].product_rating == Decimal("4.3")
    assert ok[(0, 26)].store_name == "  Ёж  "


def test_copies_count_once_and_keep_every_column(spark, tmp_tables):
    m = message(5, sale(id=1, sale_customer_id=9))
    ok, bad = _decode(spark, tmp_tables, [m, m, m, message(6, b"{bad"), message(6, b"{bad")])
    assert list(ok) == [(0, 5)] and bad == {(0, 6): "not an object"}


def test_whole_log_matches_plain_python(spark, sf001):
    import pyarrow.parquet as pq
    rows = pq.read_table(f"{sf001}/sales_topic.parquet").to_pylist()
    msgs = brute.load(rows)
    want_bad = {(m["partition"], m["offset"]): m["reason"] for m in msgs if m["reason"]}
    got_bad = {(r.partition, r.offset): r.reason for r in messages.quarantine_bad_messages(spark, sf001).collect()}
    assert got_bad == want_bad
    assert messages.json_decode_messages(spark, sf001).count() == len(msgs) - len(want_bad)
