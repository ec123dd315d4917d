"""Queries over the message log itself: decoding, rejects, copies and order.

Each function takes a session and the folder that holds the landed log
(``sales_topic.parquet``) and returns a DataFrame; nothing runs until it is
consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import parse_month_first
from starloom.model import FIELD_ORDER
from starloom.operators.events import accepted, decode_log, malformed
from starloom.sources import topic

LOG_TABLE = "sales_topic"


def log_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/{LOG_TABLE}.parquet"


def read_sales_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic.read_log(spark, log_path(tables_dir))


def json_decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sale events: one row per message that decodes, keyed by (partition, offset)."""
    events = accepted(decode_log(read_sales_log(spark, tables_dir)))
    return topic.distinct_messages(events).select("partition", "offset", "timestamp", *FIELD_ORDER)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that do not decode, with their raw bytes and the reason."""
    bad = malformed(decode_log(read_sales_log(spark, tables_dir), keep_value=True))
    return topic.distinct_messages(bad.select(*topic.MESSAGE_KEY, "value", "reason")).select(
        "partition", "offset", "timestamp", "value", "reason")


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages landed more than once, and how many rows each has."""
    return topic.redelivered_messages(read_sales_log(spark, tables_dir))


def message_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message numbered by arrival order, malformed ones included."""
    msgs = topic.distinct_messages(
        read_sales_log(spark, tables_dir).select("topic", "partition", "offset", "timestamp"))
    return topic.arrival_ranks(msgs).select("partition", "offset", "timestamp", "arrival_rank")


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads sent more than once at different offsets, as after a producer retry.

    Messages group on the SHA-256 digest and length of their exact bytes, so
    only 40 bytes per message cross the shuffle instead of the payload.
    """
    decoded = decode_log(read_sales_log(spark, tables_dir), keep_value=True)
    msgs = accepted(decoded).select(
        *topic.MESSAGE_KEY,
        F.sha2(F.col("value"), 256).alias("_digest"), F.octet_length("value").alias("_len"),
    ).dropDuplicates(topic.MESSAGE_KEY)
    pos = F.struct(F.col("timestamp").alias("ts"), F.col("partition").alias("partition"),
                   F.col("offset").alias("offset"))
    groups = msgs.groupBy("_digest", "_len").agg(
        F.min(pos).alias("_first"), F.count(F.lit(1)).alias("messages"))
    return groups.where(F.col("messages") > 1).select(
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "messages",
    )


def parse_sale_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's sale date text and the strict month-first date it gives."""
    return json_decode_messages(spark, tables_dir).select(
        "partition", "offset", F.col("sale_date").alias("sale_date_text"),
        parse_month_first(F.col("sale_date")).alias("sale_date"))
