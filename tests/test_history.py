"""Customer versions against a walk over all events in arrival order."""

import random

import brute
import pytest
from helpers import message, sale, write_log

from starloom.model import DIM_CUSTOMER
from starloom.plans import star


def plain_versions(rows):
    seen = {}
    for m in sorted(brute.load(rows), key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        event = m["event"]
        if event and brute.accepted_for(DIM_CUSTOMER, event):
            values = tuple(event[c.source] for c in DIM_CUSTOMER.columns)
            found = seen.setdefault(values[0], [])
            if not found or found[-1][0] != values:
                found.append((values, m["timestamp"]))
    return sorted(((values[0], i + 1, *values[1:], start, (found[i + 1][1] if i + 1 < len(found) else None))
                   for found in seen.values() for i, (values, start) in enumerate(found)), key=repr)


@pytest.mark.parametrize("slices", ["1", "7", "23"])
def test_versions_equal_a_walk_over_the_events(spark, tmp_tables, slices):
    rng, rows = random.Random(int(slices)), []
    for i in range(600):  # made-up sales; customer 1 has half of them, runs of equal values and several at one time
        who = 1 if rng.random() < 0.5 else rng.randint(2, 30)
        rows.append(message(i, sale(sale_customer_id=who, customer_email=rng.choice([None, "a", "b", "a" * 151]), customer_age=rng.choice([None, 3])),
                            partition=i % 3, seconds=i // 4))
    write_log(spark, tmp_tables, rows + rows[::9])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", slices)
    try:
        found = star.customer_history(spark, tmp_tables).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    names = ["offset", "partition", "timestamp", "timestamp_type", "topic", "key", "value", "headers"]
    plain = plain_versions([dict(zip(names, r, strict=True)) for r in rows])
    naive = lambda row: tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in row)
    assert sorted(map(naive, found), key=repr) == sorted(map(naive, plain), key=repr)
