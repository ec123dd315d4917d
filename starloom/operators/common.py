"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def compute_once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """``df`` projected to ``keep`` plus ``exprs``, each evaluated once per row.

    The expressions pass through a one-row generator.  The optimizer neither
    inlines them into later projections that use them many times nor pushes
    later filters below them, so an expensive parse or split runs exactly once.
    """
    packed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared working folder and read back, so that later steps read it instead of computing it again."""
    from starloom.session import new_work_dir
    place = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def number_rows(df: DataFrame, order: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1, 2, 3, ... in ascending ``order``, which must be unique.

    The rows are range-partitioned on ``order``, so every task holds one
    contiguous slice and no slice depends on a hot key.  Each row's number
    within its slice comes from ``monotonically_increasing_id`` after a sort
    inside the slice; the slice sizes, one row per task, give the start of each
    slice.  The numbered slices are checkpointed (to the session's checkpoint
    folder) first, so a recomputed task cannot shift them.
    """
    from starloom.session import checkpoint_root
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    slice_id = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    sizes = sliced.groupBy(slice_id.alias("_slice")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per task: a bounded table, numbered on one partition and broadcast.
    starts = sizes.select("_slice", (F.sum("_n").over(Window.orderBy("_slice")) - F.col("_n")).alias("_start"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        sliced.join(F.broadcast(starts), slice_id == F.col("_slice"))
        .withColumn(name, F.col("_start") + local + 1)
        .drop("_mid", "_slice", "_start")
    )


def running_total(df: DataFrame, within: list[str], order: list[Column], amount: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``amount`` up to each row in ``order``, counted anew for each value of ``within``.

    Rows of equal order have the same total, and nulls in ``within`` are a group.  The rows are sorted into slices of about
    equal size, so a group that holds a third of all rows fills several tasks; what came before a slice is carried
    over in a table with one row per slice and group.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # As a struct, a null group equals itself in a join.
    grouped = df.withColumn("_group", F.struct(F.lit(0).alias("_"), *within))
    rows = stored(grouped.repartitionByRange(slices, "_group", *order).withColumn("_slice", F.spark_partition_id()), "running-total")
    part = ["_slice", "_group"]
    earlier = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*part).agg(F.sum(amount).alias("_n")).select(*part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.sum(amount).over(Window.partitionBy(*part).orderBy(*order))
    return rows.withColumn(name, inside).join(before, part).withColumn(name, F.col(name) + F.col("_before")).drop(*part, "_before")
