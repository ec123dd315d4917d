"""The six star tables built from decoded sale events.

* Each dimension projects its columns from the event, drops the events that
  break its constraints, and keeps the latest row per key.
* The fact table takes one row per message: redelivered copies of a message
  count once, while equal payloads at different offsets stay separate facts.
  Copies are removed on the narrow fact projection, not on the wide event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import parse_month_first
from starloom.model import Dimension
from starloom.operators.constraints import is_accepted
from starloom.operators.latest import latest_by_key, position
from starloom.sources.topic import MESSAGE_KEY


def dimension_candidates(events: DataFrame, dim: Dimension) -> DataFrame:
    """The accepted events of ``dim`` projected to its columns plus the arrival position."""
    return events.where(is_accepted(dim)).select(
        *[F.col(c.source).alias(c.name) for c in dim.columns],
        position().alias("_pos"),
    )


def dimension_rows(events: DataFrame, dim: Dimension, keep_position: bool = False) -> DataFrame:
    """The dimension table: the latest accepted row per key."""
    cand = dimension_candidates(events, dim)
    return latest_by_key(cand, dim.key.name, [c.name for c in dim.attributes], F.col("_pos"),
                         keep_position=keep_position)


def fact_columns() -> list:
    return [
        parse_month_first(F.col("sale_date")).alias("sale_date"),
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_product_id").alias("product_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_quantity").alias("quantity"),
        F.col("sale_total_price").alias("total_price"),
    ]


def fact_rows(events: DataFrame, keep_message: bool = False, deduplicate: bool = True) -> DataFrame:
    """One fact per message.

    With ``keep_message`` the message's topic, partition and offset stay on the
    row.  ``deduplicate=False`` is for input already holding one row per message.
    """
    facts = events.select(*MESSAGE_KEY, *fact_columns())
    if deduplicate:
        facts = facts.dropDuplicates(MESSAGE_KEY)
    if not keep_message:
        facts = facts.drop(*MESSAGE_KEY)
    return facts
