"""A star with integer keys: every dimension row has a number, and every sale the numbers of its five rows.

A row is numbered by the arrival of the first accepted event for its natural key.  What arrives later
comes after it, so a larger log gives every row the number it had before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.model import DIMENSIONS, Dimension
from starloom.operators.common import number_rows
from starloom.operators.star import dimension_candidates, fact_columns
from starloom.sources.topic import MESSAGE_KEY


def key_name(dim: Dimension) -> str:
    """The column that numbers the rows of ``dim``, such as ``customer_key``."""
    return f"{dim.name.removeprefix('dim_')}_key"


def keyed_dimension(events: DataFrame, dim: Dimension) -> DataFrame:
    """The latest accepted row per natural key, numbered from 1 by the first one's arrival."""
    natural, attributes = dim.key.name, [c.name for c in dim.attributes]
    rows = dimension_candidates(events, dim).groupBy(natural).agg(
        F.max_by(F.struct(*attributes), "_pos").alias("_row"), F.min("_pos").alias("_first"))
    return number_rows(rows, ["_first", natural], key_name(dim)).select(
        key_name(dim), natural, *[F.col("_row")[c].alias(c) for c in attributes])


def keyed_facts(events: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """One fact per message with the number of its row in each of the keyed ``dimensions``, null where there is none.

    Only natural keys and numbers are joined.  Spark broadcasts a dimension when its measured
    size allows, and otherwise splits a customer or store with many sales over several tasks.
    """
    facts = events.select(*MESSAGE_KEY, *fact_columns(), "store_name", "supplier_name").dropDuplicates(MESSAGE_KEY)
    for dim in DIMENSIONS:
        facts = facts.join(dimensions[dim.name].select(dim.key.name, key_name(dim)), dim.key.name, "left").drop(dim.key.name)
    return facts.select("partition", "offset", "sale_date", "customer_key", "product_key", "seller_key", "store_key", "supplier_key",
                        "quantity", "total_price")


def load_keyed_star(events: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the five keyed dimensions and ``fact_sales`` below ``folder``, a new one; the stored tables by name."""
    spark, tables = events.sparkSession, {}

    def write(name: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{folder}/{name}")
        tables[name] = spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    for dim in DIMENSIONS:
        write(dim.name, keyed_dimension(events, dim))
    write("fact_sales", keyed_facts(events, tables))
    return tables
