"""Publishing messages to a Kafka topic.

The message's arrival order travels in its headers, because parallel writers
do not keep a global order in the topic; the loader takes the order from the
headers when they are present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send ``messages`` (columns ``value`` and ``headers``) as unkeyed records.

    Producer settings: one broker acknowledgement, 50 ms linger, 64 KiB
    batches and three retries.
    """
    (messages.select("value", "headers").write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "1")
        .option("kafka.linger.ms", "50")
        .option("kafka.batch.size", "65536")
        .option("kafka.retries", "3")
        .save())
