"""Every version of a dimension row, with its period of validity.

The events are sorted by key and arrival and cut into slices of about equal size, so
a key on a tenth of all events fills several slices instead of one task.  Each slice compares its own
neighbours.  What a key was at the end of a slice, how many versions it had and when its next
one begins are carried over the borders in a table with one row per key and slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.model import Dimension
from starloom.operators.common import stored
from starloom.operators.star import dimension_candidates


def versions(events: DataFrame, dim: Dimension) -> DataFrame:
    """The dimension's columns plus ``version``, ``valid_from`` and ``valid_to``, one row per version of a key.

    An event opens a version when any attribute differs from the key's event just
    before; null equals null.  Copies of a message equal the event before them and open none.
    """
    key, attributes = dim.key.name, [c.name for c in dim.attributes]
    rows = stored(dimension_candidates(events, dim).select(key, F.struct(*attributes).alias("_row"), "_pos"), "history-events")
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(rows.repartitionByRange(slices, key, "_pos").withColumn("_slice", F.spark_partition_id()), "history-slices")

    part = ["_slice", key]
    inside = Window.partitionBy(*part).orderBy("_pos")
    over_slices = Window.partitionBy(key).orderBy("_slice")
    ends = rows.groupBy(*part).agg(F.max_by("_row", "_pos").alias("_last"))
    before = ends.select(*part, F.lag("_last").over(over_slices).alias("_carried"))
    seen = rows.withColumn("_own", F.lag("_row").over(inside)).join(before, part)
    opened = stored(seen.where(~F.col("_row").eqNullSafe(F.coalesce("_own", "_carried"))).select(*part, "_row", "_pos"), "history-versions")

    counts = opened.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos.ts").alias("_first"))
    earlier = F.sum("_n").over(over_slices.rowsBetween(Window.unboundedPreceding, -1))
    carried = counts.select(*part, F.coalesce(earlier, F.lit(0)).alias("_earlier"), F.lead("_first").over(over_slices).alias("_next"))
    return (opened.withColumn("_number", F.row_number().over(inside)).withColumn("_until", F.lead("_pos.ts").over(inside)).join(carried, part)
            .select(key, (F.col("_earlier") + F.col("_number")).cast("int").alias("version"), *[F.col("_row")[c].alias(c) for c in attributes],
                    F.col("_pos.ts").alias("valid_from"), F.coalesce("_until", "_next").alias("valid_to")))
