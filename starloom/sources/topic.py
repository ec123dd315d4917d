"""The message log: a topic as landed rows, or read live from Kafka.

A landed log holds the columns of Spark's Kafka source.  Landing a topic more
than once leaves redelivered copies: rows equal in (topic, partition, offset)
are one message.  A topic that is created again starts with offset 0 again, so over several
loads the append time belongs to a message's name too.  Copies are equal in every column and
share it.  Arrival order is ascending (timestamp, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model import LOG_SCHEMA
from starloom.operators.common import number_rows

MESSAGE_KEY = ["topic", "partition", "offset", "timestamp"]

#: One task decodes at most about this many messages.
TASK_ROWS = 100_000


def read_log(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """A landed message log stored as Parquet, read with the declared schema.

    Decoding is CPU-bound, so a scan whose rows lie in a few tasks, as those of
    large row groups do, is spread round-robin before any work (:func:`spread`);
    a log that the scan splits evenly is left as it is.
    """
    return spread(spark.read.schema(LOG_SCHEMA).parquet(path), min_partitions)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` dealt evenly over at least ``min_partitions`` partitions (default: the cluster's parallelism) of ``TASK_ROWS`` rows at most.

    A scan may have many splits and yet hold all rows in a few of them, since a Parquet row group is never divided.  So the rows of
    each are counted, which for Parquet only reads the footers.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(max(target, -(-df.count() // TASK_ROWS)))
    sizes = df.groupBy(F.spark_partition_id().alias("split")).agg(F.count(F.lit(1)).alias("n")).agg(F.sum("n"), F.max("n")).first()
    rows, most = sizes[0] or 0, sizes[1] or 0
    if most > TASK_ROWS or most * target > 2 * rows:
        return df.repartition(max(target, -(-rows // TASK_ROWS)))
    return df


def read_log_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The log files of ``folder`` read as a stream, oldest files first.

    ``file_glob`` picks the log's files when the folder holds other tables;
    ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """A live topic read as a stream from the earliest offset.

    ``minPartitions`` splits a single hot topic partition over several tasks;
    ``maxOffsetsPerTrigger`` bounds the size of one micro-batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("includeHeaders", "true")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().withColumnRenamed("timestampType", "timestamp_type")


def header(name: str) -> Column:
    """The text of message header ``name``; null when the message has none."""
    return F.get(F.filter("headers", lambda x: x["key"] == F.lit(name)), F.lit(0))["value"].cast("string")


def with_order(log: DataFrame) -> DataFrame:
    """``log`` with the order its producer gave each message.

    Several writers don't keep a common order in a topic, so a producer may send it along: header
    ``order_time`` (microseconds since 1970) takes the place of the append time, and ``order_key``
    orders messages of one time, as ``sequence``.  Messages without them keep the log's own order.
    """
    sent = F.timestamp_micros(header("order_time").try_cast("bigint"))
    return log.withColumns({"timestamp": F.coalesce(sent, "timestamp"), "sequence": F.coalesce(header("order_key"), F.lit(""))})


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message; redelivered copies are equal in every column."""
    return log.dropDuplicates(MESSAGE_KEY)


def redelivered_messages(log: DataFrame) -> DataFrame:
    """Messages landed more than once, with the number of landed rows.  In one log, the offset alone names a message of its partition."""
    return (
        log.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("partition", "offset", "copies")
    )


def arrival_ranks(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number distinct messages 1, 2, 3, ... by ascending (timestamp, partition, offset)."""
    return number_rows(messages, ["timestamp", "partition", "offset"], "arrival_rank", partitions)
