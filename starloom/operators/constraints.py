"""Key and width constraints of the star's dimension tables.

An event is kept out of a dimension when the dimension's key is null or one of
its string columns is longer than the column's width in characters, trailing
spaces not counted.  The check runs before the latest-row aggregation, so its
outcome never depends on how the log is split into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.model import Dimension

REASON_NULL_KEY = "null key"
REASON_TOO_LONG = "too long"


def violations(dim: Dimension) -> Column:
    """An array of ``struct(column_name, reason)``, empty when the event is accepted.

    Column names are the dimension's own; values are read from the event fields
    the columns copy.
    """
    checks = [F.when(F.col(dim.key.source).isNull(),
                     F.struct(F.lit(dim.key.name).alias("column_name"), F.lit(REASON_NULL_KEY).alias("reason")))]
    for c in dim.columns:
        if c.width is not None:
            checks.append(F.when(F.length(F.rtrim(F.col(c.source))) > c.width,
                                 F.struct(F.lit(c.name).alias("column_name"), F.lit(REASON_TOO_LONG).alias("reason"))))
    return F.filter(F.array(*checks), lambda v: v.isNotNull())


def is_accepted(dim: Dimension) -> Column:
    """True when the event may change the dimension."""
    cond = F.col(dim.key.source).isNotNull()
    for c in dim.columns:
        if c.width is not None:
            cond = cond & F.coalesce(F.length(F.rtrim(F.col(c.source))) <= c.width, F.lit(True))
    return cond


def _tagged(table_name: str):
    def tag(v: Column) -> Column:
        return F.struct(F.lit(table_name).alias("table_name"), v["column_name"].alias("column_name"),
                        v["reason"].alias("reason"))
    return tag


def constraint_rejects(events: DataFrame, dims: tuple[Dimension, ...]) -> DataFrame:
    """One row per (table_name, partition, offset, column_name) that breaks a constraint.

    The violations of all dimensions are gathered in one projection and
    exploded, so the events are read once.  Copies of a message give equal
    rows, so the narrow result is deduplicated instead of the wide events.
    """
    tagged = [F.transform(violations(dim), _tagged(dim.name)) for dim in dims]
    out = events.select("topic", "partition", "offset", F.explode(F.concat(*tagged)).alias("v"))
    return (
        out.select(F.col("v.table_name").alias("table_name"), "topic", "partition", "offset",
                   F.col("v.column_name").alias("column_name"), F.col("v.reason").alias("reason"))
        .dropDuplicates(["table_name", "topic", "partition", "offset", "column_name"])
        .drop("topic")
    )
