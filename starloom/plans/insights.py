"""Sales reports over the message log.  The log is decoded once, and only the fields a report needs are kept."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE, Dimension
from starloom.operators import forecast, insights
from starloom.operators.common import stored
from starloom.operators.star import dimension_rows, fact_rows
from starloom.plans.messages import read_sales_log
from starloom.plans.star import fact_sales, sale_events
from starloom.sources.topic import MESSAGE_KEY

_FACT_FIELDS = ["sale_date", "sale_customer_id", "sale_product_id", "sale_seller_id", "sale_quantity", "sale_total_price"]


def _events(spark: SparkSession, tables_dir: str, dim: Dimension) -> DataFrame:
    """The sale events with the fields of ``dim`` and of the facts."""
    fields = dict.fromkeys([*MESSAGE_KEY, "sequence", *[c.source for c in dim.columns], *_FACT_FIELDS])
    return stored(sale_events(spark, tables_dir).select(*fields), "sales")


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buying customer, rated from 1 to 5 by recency, frequency and revenue."""
    events = _events(spark, tables_dir, DIM_CUSTOMER)
    return insights.customer_value_scores(fact_rows(events), dimension_rows(events, DIM_CUSTOMER))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, revenue and buyers of every product, ranked within its category."""
    events = _events(spark, tables_dir, DIM_PRODUCT)
    return insights.product_performance(fact_rows(events), dimension_rows(events, DIM_PRODUCT))


def store_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales totals by country, state, city and store."""
    events = _events(spark, tables_dir, DIM_STORE)
    return insights.store_sales_rollup(events.dropDuplicates(MESSAGE_KEY), dimension_rows(events, DIM_STORE))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers won per month, and how many of them buy in the months after."""
    return insights.customer_cohorts(fact_sales(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product the ten products that most share its buyers."""
    return insights.bought_together(fact_sales(spark, tables_dir))


def _demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    span = read_sales_log(spark, tables_dir).agg(F.min("timestamp").alias("start"), F.max("timestamp").alias("end")).first()
    sales = (sale_events(spark, tables_dir)
             .select(*MESSAGE_KEY, F.col("sale_product_id").alias("product_id"), F.col("sale_quantity").alias("quantity"))
             .dropDuplicates(MESSAGE_KEY))
    nothing = dt.datetime.fromtimestamp(0, dt.UTC)
    return stored(forecast.weighted_demand(sales, span["start"] or nothing, span["end"] or nothing), "demand")


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each product sold in the last 28 days, and those expected in the next 28."""
    demand = _demand(spark, tables_dir)
    return forecast.forecast(demand, forecast.forecast_errors(demand))


def demand_forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each way to forecast would have missed the last 28 days; decay 0 repeats the 28 days before."""
    return forecast.forecast_errors(_demand(spark, tables_dir))
