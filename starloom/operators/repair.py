"""Bringing back quarantined messages whose only fault is how a number was written.

A producer that sends ``"3"`` or ``3.9`` for a quantity loses the sale to the quarantine.  Here the numbers
are typed by the more lenient rules for CSV cells, and the repaired messages are
loaded at their own place in the arrival order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.cells import clean, to_decimal, to_int
from starloom.functions.messages import REASON_BAD_FIELD
from starloom.model import DECIMAL_FIELDS, DIMENSIONS, FIELD_ORDER, STRING_FIELDS
from starloom.operators.common import compute_once, stored, union_all
from starloom.operators.events import META
from starloom.operators.loading import load_events
from starloom.operators.star import dimension_rows
from starloom.sinks.store import StarStore, stored_position

# Strings keep the type they were written in; numbers are read as the text that stands in the message.
_WRITTEN = T.StructType([T.StructField(f, T.VariantType() if f in STRING_FIELDS else T.StringType()) for f in FIELD_ORDER])


def _repaired_field(written: Column, field: str) -> Column:
    if field in STRING_FIELDS:
        return F.try_variant_get(written, "$", "binary").cast("string")
    text = clean(written)
    return to_decimal(text, *DECIMAL_FIELDS[field]) if field in DECIMAL_FIELDS else to_int(text)


def repaired_messages(quarantine: DataFrame) -> DataFrame:
    """The messages of ``quarantine`` that can be repaired, as decoded events.

    Every field that doesn't fit must be a number field whose JSON string or number can be typed as a CSV cell; a blank
    string gives null.
    """
    bad = quarantine.where(F.col("reason") == REASON_BAD_FIELD).withColumn("sequence", F.lit(""))
    read = compute_once(bad, META, _written=F.from_json(F.col("value").cast("string"), _WRITTEN))
    typed = compute_once(read, [*META, "_written"], _event=F.struct(*[_repaired_field(F.col("_written")[f], f).alias(f) for f in FIELD_ORDER]))

    def is_lost(field: str) -> Column:
        written = F.col("_written")[field]
        filled = written.isNotNull() & ~F.is_variant_null(written) if field in STRING_FIELDS else clean(written).isNotNull()
        return filled & F.col("_event")[field].isNull()

    return typed.where(~reduce(Column.__or__, map(is_lost, FIELD_ORDER))).select(*META, "_event.*")


def replay_quarantine(store: StarStore) -> DataFrame:
    """Load what can be repaired from the quarantine of ``store``, take it out of there, and report.

    Per table: ``rows_added``, ``rows_replaced`` (rows that a repaired message supplies from now on) and ``row_count``
    afterwards.  A second replay finds nothing to repair and changes no table.
    """
    target = store.for_load("replays")
    batch = target.next_batch()
    events = stored(repaired_messages(store.read_quarantine()), "repaired-messages")
    changes = [events.agg(F.count(F.lit(1)).alias("rows_added"), F.lit(0).cast("long").alias("rows_replaced")).withColumn("table_name", F.lit("fact_sales"))]
    for dim in DIMENSIONS:
        now = store.read_dimension_with_position(dim).select(dim.key.name, stored_position(F.lit(1)).alias("_now"))
        new = dimension_rows(events, dim, keep_position=True).select(dim.key.name, F.struct("_pos.*", F.lit(0).alias("priority")).alias("_new"))
        changes.append(new.join(now, dim.key.name, "left").agg(F.count_if(F.col("_now").isNull()).alias("rows_added"),
                                                               F.count_if(F.col("_new") > F.col("_now")).alias("rows_replaced"))
                       .withColumn("table_name", F.lit(dim.name)))
    report = stored(union_all(changes), "replay-report")  # counted before anything changes
    load_events(target, events, batch)
    target.write_repaired(events, batch)
    return report.join(store.report(), "table_name").select("table_name", "rows_added", "rows_replaced", "row_count")
