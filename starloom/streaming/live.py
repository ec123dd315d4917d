"""A star that follows a drop folder: exports are published as they arrive, and loaded while the next ones come.

Two streams run in a chain.  The first turns each new file into messages and adds them to the log; the
second loads the log into the star.  The order of files and records travels in the messages' headers,
so it decides which sale wins, however the streams cut their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.model import DIMENSIONS, LOG_SCHEMA
from starloom.operators import publish
from starloom.operators.common import stored, union_all
from starloom.sinks import fs
from starloom.sinks.store import StarStore
from starloom.sources import landing
from starloom.sources.topic import header
from starloom.streaming.star_stream import StreamLoadFailed, star_batch_writer, start_continuous


class LiveLoad:
    """The two streams from the exports of ``folder`` over the log below ``log_root`` into ``store``.

    Both keep their checkpoints below ``log_root``, so a load that is started there again goes on where it stopped.
    """

    def __init__(self, store: StarStore, log_root: str, folder: str, topic: str = "sales_topic"):
        self.store, self.folder, self.topic = store, folder, topic
        self.root = log_root.rstrip("/")
        self.queries: list[StreamingQuery] = []

    def _publish(self, files: DataFrame, batch_id: int) -> None:
        """Add the messages of the exports among ``files`` to the log, as a log partition of their own."""
        place = f"batch-{batch_id}"
        if fs.exists(files.sparkSession, f"{self.root}/log/{place}/_SUCCESS"):
            return  # published before a restart
        exports = landing.select_exports(files, self.folder)
        records = landing.csv_records(landing.parse_files(exports, files))
        typed = stored(publish.typed_records(publish.clean_records(records)), "typed-records")
        publish.cell_rejects(typed).write.mode("overwrite").parquet(f"{self.root}/rejects/{place}")
        sent = publish.messages(typed).join(files.select("path", "modification_time"), "path")
        publish.as_log(sent, self.topic, batch_id, F.col("modification_time")).write.mode("overwrite").parquet(f"{self.root}/log/{place}")

    def start(self, files: DataFrame, interval: str = "1 second") -> LiveLoad:
        """Start both streams; ``files`` is a stream in the landing-table shape."""
        spark = self.store.spark
        fs.write_text(spark, f"{self.root}/log/_started", "")  # the second stream needs the folder
        log = spark.readStream.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.root}/log")
        self.queries = [start_continuous(files, self._publish, f"{self.root}/publisher", interval),
                        start_continuous(log, star_batch_writer(self.store, compact_every=50), f"{self.root}/loader", interval)]
        return self

    def run_on(self) -> None:
        """Wait until a stream fails or is stopped, then stop both."""
        try:
            self.store.spark.streams.awaitAnyTermination()
        finally:
            self.stop()

    def drain(self) -> None:
        """Wait until the star holds every file that has arrived, then stop."""
        try:
            for query in self.queries:
                query.processAllAvailable()
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
        for query in self.queries:
            if query.exception() is not None:
                raise StreamLoadFailed(f"live load failed: {query.exception()}")

    def withheld(self) -> DataFrame:
        """The cells that keep records from being published: path, record_no, field, text, reason."""
        return self.store.spark.read.option("recursiveFileLookup", "true").parquet(f"{self.root}/rejects")

    def sources(self) -> DataFrame:
        """For every row of the six tables, the file and record that supplied it: table_name, key_value, path, record_no."""
        log = self.store.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.root}/log")
        records = log.select("partition", "offset", header("path").alias("path"), header("record_no").cast("int").alias("record_no"))
        rows = [self.store.facts_with_message().select(F.lit("fact_sales").alias("table_name"), F.lit(None).cast("string").alias("key_value"), "partition", "offset")]
        for dim in DIMENSIONS:
            rows.append(self.store.read_dimension_with_position(dim).select(
                F.lit(dim.name).alias("table_name"), F.col(dim.key.name).cast("string").alias("key_value"),
                F.col("applied_partition").alias("partition"), F.col("applied_offset").alias("offset")))
        return union_all(rows).join(records.dropDuplicates(["partition", "offset"]), ["partition", "offset"]).select("table_name", "key_value", "path", "record_no")
