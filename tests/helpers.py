"""Building small message logs for tests."""

from __future__ import annotations

import datetime as dt
import json

from starloom.model import FIELD_ORDER, LOG_SCHEMA

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def sale(**fields):
    """A sale payload with all 50 keys; unspecified fields are null."""
    base = {f: None for f in FIELD_ORDER}
    base.update(fields)
    return base


def payload(obj) -> bytes:
    return json.dumps(obj, ensure_ascii=False).encode("utf-8")


def message(offset, value, partition=0, seconds=None, topic="sales_topic"):
    ts = T0 + dt.timedelta(seconds=offset if seconds is None else seconds)
    if isinstance(value, dict):
        value = payload(value)
    return (offset, partition, ts, 1, topic, None, value, None)


def write_log(spark, folder, rows, name="sales_topic"):
    """Write ``rows`` (tuples of :func:`message`) as ``<folder>/<name>.parquet``; returns ``folder``."""
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
