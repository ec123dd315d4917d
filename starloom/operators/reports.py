"""Reports over a load: row counts, rejects, reconciliation and key checks.

All of them aggregate narrow projections.  Copies of a message are removed on
a handful of columns before counting, and every grouping runs as a partial
aggregate first, so hot keys and hot copy groups shrink inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIMENSIONS, STAR_TABLES, Dimension
from starloom.operators.common import union_all
from starloom.operators.constraints import REASON_NULL_KEY, REASON_TOO_LONG, is_accepted
from starloom.operators.latest import position
from starloom.sources.topic import MESSAGE_KEY


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for the six star tables, 0 for an empty table."""
    parts = [tables[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in STAR_TABLES]
    return union_all(parts)


def _key_text(dim: Dimension):
    return F.col(dim.key.source).cast("string")


def latest_sources(events: DataFrame, dims: tuple[Dimension, ...] = DIMENSIONS) -> DataFrame:
    """For every dimension row, the message that supplied it.

    Only the winning position is needed, so the five dimensions are stacked
    into one (table_name, key_value, position) projection and reduced by one
    aggregation: the events are read once, not once per dimension.
    """
    stacked = events.select(F.explode(F.array(*[
        F.when(is_accepted(dim), F.struct(
            F.lit(dim.name).alias("table_name"), _key_text(dim).alias("key_value"),
            position().alias("pos")))
        for dim in dims])).alias("k")).where(F.col("k").isNotNull())
    latest = stacked.groupBy(F.col("k.table_name").alias("table_name"), F.col("k.key_value").alias("key_value")) \
        .agg(F.max("k.pos").alias("pos"))
    return latest.select("table_name", "key_value", F.col("pos.partition").alias("partition"),
                         F.col("pos.offset").alias("offset"))


def reject_summary(decoded: DataFrame, dims: tuple[Dimension, ...] = DIMENSIONS) -> DataFrame:
    """Messages kept out of each star table, counted per (table_name, reason).

    A malformed message counts against all six tables under its decode reason;
    an event breaking a dimension's constraints counts once against that
    dimension, as 'null key' when its key is null and 'too long' otherwise.
    """
    malformed = F.col("reason").isNotNull()
    entries = [F.when(malformed, F.struct(F.lit(t).alias("table_name"), F.col("reason").alias("reason")))
               for t in STAR_TABLES]
    for dim in dims:
        entries.append(F.when(~malformed & ~is_accepted(dim), F.struct(
            F.lit(dim.name).alias("table_name"),
            F.when(F.col(dim.key.source).isNull(), F.lit(REASON_NULL_KEY)).otherwise(F.lit(REASON_TOO_LONG))
            .alias("reason"))))
    rejected = F.filter(F.array(*entries), lambda e: e.isNotNull())
    per_message = (
        decoded.select(*MESSAGE_KEY, rejected.alias("r"))
        .where(F.size("r") > 0)
        .dropDuplicates(MESSAGE_KEY)
    )
    return (
        per_message.select(F.explode("r").alias("e"))
        .groupBy(F.col("e.table_name").alias("table_name"), F.col("e.reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def fact_event_reconcile(decoded: DataFrame) -> DataFrame:
    """Per log partition: landed rows, distinct messages, malformed messages, facts and their total."""
    per_message = decoded.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("reason").alias("reason"),
        F.first("sale_total_price").alias("total_price"),
    )
    ok = F.col("reason").isNull()
    return per_message.groupBy("partition").agg(
        F.sum("copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~ok).alias("malformed"),
        F.count_if(ok).alias("facts"),
        F.sum(F.when(ok, F.col("total_price"))).cast(T.DecimalType(22, 2)).alias("total_price"),
    )


_FACT_KEYS = ((DIM_CUSTOMER, "customer_id"), (DIM_PRODUCT, "product_id"), (DIM_SELLER, "seller_id"))


def orphan_fact_keys(events: DataFrame) -> DataFrame:
    """Fact ids with no dimension row because every event with the id was rejected there.

    The fact table holds every event; a dimension holds a key when at least one
    of its events was accepted.  So an id is an orphan exactly when none of its
    events passed the dimension's constraints, and one aggregation per id finds
    it without joining facts to dimensions.
    """
    per_message = events.select(
        *MESSAGE_KEY,
        F.array(*[F.struct(F.lit(col).alias("key_column"), F.col(dim.key.source).alias("key_value"),
                           is_accepted(dim).alias("ok")) for dim, col in _FACT_KEYS]).alias("k"),
    ).dropDuplicates(MESSAGE_KEY)
    return (
        per_message.select(F.explode("k").alias("k"))
        .where(F.col("k.key_value").isNotNull())
        .groupBy(F.col("k.key_column").alias("key_column"), F.col("k.key_value").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("fact_rows"), F.bool_or("k.ok").alias("_kept"))
        .where(~F.col("_kept"))
        .drop("_kept")
    )


def key_outcomes(events: DataFrame, dims: tuple[Dimension, ...] = DIMENSIONS) -> DataFrame:
    """One row per (table_name, key_value) among events with a key, and whether any event was accepted."""
    stacked = events.select(F.explode(F.array(*[
        F.struct(F.lit(dim.name).alias("table_name"), _key_text(dim).alias("key_value"),
                 is_accepted(dim).alias("ok")) for dim in dims])).alias("k"))
    return (
        stacked.where(F.col("k.key_value").isNotNull())
        .groupBy(F.col("k.table_name").alias("table_name"), F.col("k.key_value").alias("key_value"))
        .agg(F.bool_or("k.ok").alias("kept"))
    )


def dimension_key_coverage(events: DataFrame, dims: tuple[Dimension, ...] = DIMENSIONS) -> DataFrame:
    """Per dimension: distinct event keys, keys whose every event was rejected, and dimension rows.

    A dimension holds one row per key with at least one accepted event, so one
    aggregation over the stacked keys of all five dimensions gives all three
    counts in a single pass over the events.
    """
    keys = key_outcomes(events, dims).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("event_keys"),
        F.count_if(~F.col("kept")).alias("rejected_only_keys"),
        F.count_if(F.col("kept")).alias("dimension_rows"),
    )
    names = union_all([events.sparkSession.createDataFrame([(d.name,)], "table_name string") for d in dims])
    return (
        names.join(F.broadcast(keys), "table_name", "left")
        .select("table_name",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ("event_keys", "rejected_only_keys", "dimension_rows")])
    )


def approx_dimension_cardinality(events: DataFrame, dims: tuple[Dimension, ...] = DIMENSIONS,
                                 rsd: float = 0.01) -> DataFrame:
    """Estimated row count of each dimension: HyperLogLog++ over the accepted keys.

    Each task keeps one sketch per table, so the shuffle carries five sketches
    per task whatever the data size.  ``rsd`` 0.01 keeps the estimate well
    within 5% of the exact count.
    """
    stacked = events.select(F.explode(F.array(*[
        F.struct(F.lit(dim.name).alias("table_name"),
                 F.when(is_accepted(dim), _key_text(dim)).alias("key_value")) for dim in dims])).alias("k"))
    est = stacked.groupBy(F.col("k.table_name").alias("table_name")).agg(
        F.approx_count_distinct("k.key_value", rsd).cast("double").alias("approx_rows"))
    names = union_all([events.sparkSession.createDataFrame([(d.name,)], "table_name string") for d in dims])
    return names.join(est, "table_name", "left").select(
        "table_name", F.coalesce("approx_rows", F.lit(0.0)).alias("approx_rows"))


def daily_sales_summary(facts: DataFrame) -> DataFrame:
    """Per sale date: facts, units sold, units returned (negative quantities) and revenue.

    Facts without a valid sale date are reported under a null date.
    """
    return facts.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum(F.when(F.col("quantity") > 0, F.col("quantity")).otherwise(F.lit(0))).cast("bigint").alias("units_sold"),
        F.sum(F.when(F.col("quantity") < 0, -F.col("quantity").cast("bigint")).otherwise(F.lit(0))).cast("bigint").alias("units_returned"),
        F.sum("total_price").cast(T.DecimalType(22, 2)).alias("revenue"),
    )


def late_sale_report(events: DataFrame, late_days: int = 30) -> DataFrame:
    """Per sale month: facts, facts that arrived more than ``late_days`` after their sale date,
    the largest lag in days, and the revenue of the late facts.

    Late sales decide how far back a reload or a dimension history must reach.
    Copies of a message count once; facts without a valid sale date fall under
    a null month.
    """
    from starloom.functions.dates import parse_month_first
    per_message = events.select(
        *MESSAGE_KEY, parse_month_first("sale_date").alias("_sale"), F.to_date("timestamp").alias("_arrived"),
        "sale_total_price",
    ).dropDuplicates(MESSAGE_KEY)
    lag = F.datediff("_arrived", "_sale")
    late = lag > F.lit(late_days)
    return per_message.groupBy(F.trunc("_sale", "month").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_if(late).alias("late_facts"),
        F.max(lag).alias("max_lag_days"),
        F.sum(F.when(late, F.col("sale_total_price"))).cast(T.DecimalType(22, 2)).alias("late_revenue"),
    )
