"""Latest row per key: the last event to arrive replaces the whole row.

The winner is chosen with ``max_by`` over one struct of all attribute columns,
ordered by the arrival position.  Aggregating the whole struct, not each column
on its own, keeps nulls from the winning event instead of stale values from
earlier ones.  Spark plans it as a partial aggregate before the shuffle, so a
hot key (one customer on a third of all sales) is reduced to one row per task
before any data moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def position() -> Column:
    """The arrival position as one comparable struct; ``sequence`` is empty unless the producer sent an order."""
    return F.struct(F.col("timestamp").alias("ts"), "sequence", "partition", "offset")


def latest_by_key(df: DataFrame, key: str | list[str], columns: list[str], pos: Column | None = None,
                  keep_position: bool = False) -> DataFrame:
    """One row per ``key`` (a column or a list of them): ``columns`` from the row of greatest ``pos``.

    With ``keep_position`` the winning position is returned as ``_pos``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    pos = pos if pos is not None else position()
    winner = F.max_by(F.struct(*[F.col(c) for c in columns], pos.alias("_pos")), pos)
    out = df.groupBy(*keys).agg(winner.alias("_w"))
    cols = [F.col(k) for k in keys] + [F.col("_w")[c].alias(c) for c in columns]
    if keep_position:
        cols.append(F.col("_w")["_pos"].alias("_pos"))
    return out.select(*cols)
