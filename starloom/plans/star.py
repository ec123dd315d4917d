"""Queries that build the sales star, or check it, from the message log.

The log is decoded once per landed row without a shuffle; copies of a message
are removed only where a result counts messages, and then on narrow columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_STORE, DIM_SUPPLIER, DIMENSIONS, Dimension
from starloom.operators import reports
from starloom.operators.constraints import constraint_rejects as _constraint_rejects
from starloom.operators.events import accepted, decode_log
from starloom.operators.history import versions
from starloom.operators.star import dimension_rows, fact_rows
from starloom.plans.messages import read_sales_log


def decoded_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with its decode outcome (copies not yet removed)."""
    return decode_log(read_sales_log(spark, tables_dir))


def sale_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that decode into sale events (copies not yet removed)."""
    return accepted(decoded_log(spark, tables_dir))


def _dimension(spark: SparkSession, tables_dir: str, dim: Dimension) -> DataFrame:
    return dimension_rows(sale_events(spark, tables_dir), dim)


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest accepted row per customer id."""
    return _dimension(spark, tables_dir, DIM_CUSTOMER)


def dim_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest accepted row per seller id."""
    return _dimension(spark, tables_dir, DIM_SELLER)


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest accepted row per product id."""
    return _dimension(spark, tables_dir, DIM_PRODUCT)


def dim_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest accepted row per exact store name."""
    return _dimension(spark, tables_dir, DIM_STORE)


def dim_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest accepted row per exact supplier name."""
    return _dimension(spark, tables_dir, DIM_SUPPLIER)


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact per decoded message."""
    return fact_rows(sale_events(spark, tables_dir))


def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every row of each dimension, the (partition, offset) of the event that supplied it."""
    return reports.latest_sources(sale_events(spark, tables_dir))


def constraint_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events kept out of a dimension by a null key or an over-long value."""
    return _constraint_rejects(sale_events(spark, tables_dir), DIMENSIONS)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages kept out of each star table, per reason."""
    return reports.reject_summary(decoded_log(spark, tables_dir))


def fact_event_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log partition: rows, messages, malformed messages, facts and their total price."""
    return reports.fact_event_reconcile(decoded_log(spark, tables_dir))


def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact ids whose every event was rejected by the matching dimension."""
    return reports.orphan_fact_keys(sale_events(spark, tables_dir))


def dimension_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension: event keys, keys only ever rejected, and the dimension's rows."""
    return reports.dimension_key_coverage(sale_events(spark, tables_dir))


def approx_dimension_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated dimension row counts from sketches of the accepted keys."""
    return reports.approx_dimension_cardinality(sale_events(spark, tables_dir))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer, with the time from which and until which it held."""
    return versions(sale_events(spark, tables_dir), DIM_CUSTOMER)


def daily_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale date: facts, units sold and returned, and revenue, from the fact table."""
    return reports.daily_sales_summary(fact_rows(sale_events(spark, tables_dir)))


def late_sale_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale month: facts, facts that arrived more than 30 days late, the largest lag and late revenue."""
    return reports.late_sale_report(sale_events(spark, tables_dir))
