"""How many units of each product will sell in the next four weeks.

The log is cut into periods of 28 days, counted back from its end.  The forecast is a weighted mean
of a product's demand per period, in which each older period counts ``decay`` times as much as the
one after it: 0 repeats the last period, and 1 is the mean of the whole log.  The decay is the one that would have
forecast the last period best from those before it, summed over all products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD = dt.timedelta(days=28)
DECAYS = (0.0, 0.5, 0.75, 0.9, 1.0)


def _mean_weight(span: dt.timedelta, decay: float) -> float:
    """The summed weights of the periods in ``span``; the oldest counts by the part of it that the log covers."""
    whole, rest = divmod(max(span, PERIOD), PERIOD)
    return sum(decay ** k for k in range(whole)) + decay ** whole * (rest / PERIOD)


def _period(end: dt.datetime) -> Column:
    """0 for the 28 days up to and including ``end``, 1 for those before, and so on."""
    ago = F.unix_micros(F.lit(end)) - F.unix_micros("timestamp")
    return F.floor(ago / F.lit(PERIOD // dt.timedelta(microseconds=1)))


def weighted_demand(sales: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per product: ``recent_units``, and for each decay its forecast from all periods and from all but the last.

    ``sales`` has one row per message with ``timestamp``, ``product_id`` and ``quantity``.  Everything comes out of one
    grouping, so a product on a third of all sales is one small row per task before any data moves.
    """
    sold = F.when(F.col("quantity") > 0, F.col("quantity")).otherwise(0)

    def mean(decay: float, skipped: int) -> Column:
        age = F.col("_period") - skipped
        total = F.sum(F.when(age >= 0, sold * F.pow(F.lit(decay), age)).otherwise(0.0))
        return total / F.lit(_mean_weight(end - start - skipped * PERIOD, decay))

    return (sales.where(F.col("product_id").isNotNull()).withColumn("_period", _period(end)).groupBy("product_id")
            .agg(F.sum(F.when(F.col("_period") == 0, sold).otherwise(0)).alias("recent_units"),
                 *[mean(d, 0).alias(f"next_{i}") for i, d in enumerate(DECAYS)],
                 *[mean(d, 1).alias(f"last_{i}") for i, d in enumerate(DECAYS)]))


def forecast_errors(demand: DataFrame) -> DataFrame:
    """Per decay, the absolute errors in forecasting the last period from those before it, summed over all products.

    Decay 0 is the error of repeating the period before.  Without products all errors are 0.
    """
    wrong = demand.agg(*[F.coalesce(F.sum(F.abs(F.col(f"last_{i}") - F.col("recent_units"))), F.lit(0.0)).alias(f"e{i}")
                         for i in range(len(DECAYS))])
    return wrong.select(F.inline(F.array(*[F.struct(F.lit(d).alias("decay"), F.col(f"e{i}").alias("absolute_error"))
                                           for i, d in enumerate(DECAYS)])))


def forecast(demand: DataFrame, errors: DataFrame) -> DataFrame:
    """``recent_units`` and ``forecast_units`` per product, by the decay of least error; of equal ones, the smallest."""
    best = errors.orderBy("absolute_error", "decay").first()["decay"]
    return demand.select("product_id", "recent_units", F.col(f"next_{DECAYS.index(best)}").alias("forecast_units"))
