"""A Parquet star store that stays correct under retries, restarts, several loads and any batching.

Layout below the store's root::

    generation=G/<dimension>/changes/load=L/batch_id=N/    latest row per key of a batch, with its position
    generation=G/<dimension>/compacted/try=K/rows/         many change sets folded into one; ``covers`` names them
    generation=G/fact_sales/load=L/batch_id=N/             the facts of a batch, with their message key
    generation=G/fact_ranges/load=L/batch_id=N/            the offsets that they span
    generation=G/landed/load=L/batch_id=N/outcome=event/   the typed events of a batch
    generation=G/landed/load=L/batch_id=N/outcome=reject/  its malformed messages, with value and reason
    generation=G/repaired/load=L/batch_id=N/               messages taken out of the quarantine
    generation=G/rejects/load=L/batch_id=N/                constraint violations per dimension

* Each load (a stream's checkpoint, or the one-shot batches together) has folders of its own, so
  batch numbers that start anew overwrite nothing.  A batch written again after a failure replaces its earlier write.
* Reading a dimension folds the newest compacted set and the change sets it does not cover
  with the latest-row rule, so the result does not depend on how the log was split into batches.
* Facts keep their message key, and copies of a message count once.  Only batches
  whose offsets overlap can hold copies, so only those are compared.
* A full reload builds a new generation.  Readers see it once it is finished, and nothing is deleted.
"""

from __future__ import annotations

import copy
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.model import DIMENSIONS, FACT_SALES_SCHEMA, Dimension
from starloom.operators.latest import latest_by_key
from starloom.sinks import fs
from starloom.sources.topic import MESSAGE_KEY

POSITION_COLUMNS = [
    T.StructField("applied_ts", T.TimestampType()),
    T.StructField("applied_partition", T.IntegerType()),
    T.StructField("applied_offset", T.LongType()),
    T.StructField("applied_sequence", T.StringType()),
]
MESSAGE_COLUMNS = [
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
]
_RANGES = "topic string, partition int, low struct<timestamp:timestamp,offset:bigint>, high struct<timestamp:timestamp,offset:bigint>"
QUARANTINE_SCHEMA = T.StructType(MESSAGE_COLUMNS + [
    T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])
REJECTS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def change_set_schema(dim: Dimension) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType) for f in dim.schema.fields] + POSITION_COLUMNS)


def fact_store_schema() -> T.StructType:
    return T.StructType(list(FACT_SALES_SCHEMA.fields) + MESSAGE_COLUMNS)


def stored_position(priority: F.Column | None = None) -> F.Column:
    """The position of a stored row, comparable with an event's arrival position.

    ``priority`` breaks a tie between rows at the same position: a row already
    held by the store (priority 1) is replaced only by a strictly later event.
    """
    return F.struct(F.col("applied_ts").alias("ts"), F.coalesce("applied_sequence", F.lit("")).alias("sequence"),
                    F.col("applied_partition").alias("partition"), F.col("applied_offset").alias("offset"),
                    (priority if priority is not None else F.lit(0)).alias("priority"))


def applied_columns() -> list[F.Column]:
    """The position in ``_pos`` as the columns it is stored in."""
    return [F.col("_pos.ts").alias("applied_ts"), F.col("_pos.partition").alias("applied_partition"),
            F.col("_pos.offset").alias("applied_offset"), F.col("_pos.sequence").alias("applied_sequence")]


class StarStore:
    """The six star tables of one load target, stored as Parquet below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.load = "batches"
        self.generation = 0
        for generation in fs.partition_values(spark, self.root, "generation"):
            if fs.exists(spark, f"{self.root}/generation={generation}/finished"):
                self.generation = generation

    def for_load(self, load: str | None) -> StarStore:
        """This store, writing the batches of the load named ``load``; null keeps the present one."""
        other = copy.copy(self)
        other.load = load or self.load
        return other

    # -- paths --------------------------------------------------------------
    def _table(self, name: str) -> str:
        return f"{self.root}/generation={self.generation}/{name}"

    def _changes(self, dim: Dimension) -> str:
        return f"{self._table(dim.name)}/changes"

    def _batch(self, table: str, batch_id: int) -> str:
        return f"{table}/load={self.load}/batch_id={int(batch_id)}"

    @property
    def checkpoint(self) -> str:
        """Where the stream that fills this generation keeps its checkpoint."""
        return self._table("checkpoint")

    def next_batch(self) -> int:
        """A number after those of all batches of this load."""
        return max(fs.partition_values(self.spark, f"{self._table('fact_sales')}/load={self.load}", "batch_id"), default=-1) + 1

    # -- writing -------------------------------------------------------------
    def _write_batch(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Write one batch into its own folder, replacing an earlier write of it.

        Writing the folder directly, instead of through a partitioned write,
        spares the sort of every row by a constant partition value.
        """
        df.write.mode("overwrite").parquet(self._batch(table, batch_id))

    def write_change_set(self, dim: Dimension, rows: DataFrame, batch_id: int) -> None:
        """``rows``: the dimension's columns plus ``_pos``, at most one row per key."""
        self._write_batch(rows.select(*dim.column_names, *applied_columns()), self._changes(dim), batch_id)

    def write_facts(self, facts: DataFrame, batch_id: int) -> None:
        """``facts``: the fact columns plus their message key, each message once."""
        self._write_batch(facts.select(*fact_store_schema().fieldNames()), self._table("fact_sales"), batch_id)
        written = self.spark.read.schema(fact_store_schema()).parquet(self._batch(self._table("fact_sales"), batch_id))
        at = F.struct("timestamp", "offset")
        self._write_batch(written.groupBy("topic", "partition").agg(F.min(at).alias("low"), F.max(at).alias("high")),
                          self._table("fact_ranges"), batch_id)

    def write_change_sets(self, dim: Dimension, rows: DataFrame) -> None:
        """Many change sets in one job: ``rows`` carries ``batch_id`` and at most one row per key and batch."""
        (rows.select(*dim.column_names, *applied_columns(), "batch_id")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(f"{self._changes(dim)}/load={self.load}"))

    def write_landed(self, rows: DataFrame, batch_id: int) -> None:
        """The decoded rows of a batch, events apart from malformed messages."""
        outcome = F.when(F.col("reason").isNull(), "event").otherwise("reject")
        (rows.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome")
            .parquet(self._batch(self._table("landed"), batch_id)))

    def read_landed_batch(self, schema: T.StructType, batch_id: int) -> DataFrame:
        """The events of one batch, without a look at any other."""
        place = f"{self._batch(self._table('landed'), batch_id)}/outcome=event"
        return self.spark.read.schema(schema).parquet(place) if fs.exists(self.spark, place) else self.spark.createDataFrame([], schema)

    def write_rejects(self, rows: DataFrame, batch_id: int) -> None:
        self._write_batch(rows.select(*REJECTS_SCHEMA.fieldNames()), self._table("rejects"), batch_id)

    def write_repaired(self, messages: DataFrame, batch_id: int) -> None:
        """Take ``messages`` (their message key) out of the quarantine."""
        self._write_batch(messages.select(*MESSAGE_KEY), self._table("repaired"), batch_id)

    def new_generation(self) -> None:
        """Start over with six empty, typed tables.  Other readers keep the present ones until :meth:`finish_generation`."""
        self.generation = max(fs.partition_values(self.spark, self.root, "generation"), default=-1) + 1
        for dim in DIMENSIONS:
            self.import_dimension(dim, self.spark.createDataFrame([], change_set_schema(dim)))
        self.write_facts(self.spark.createDataFrame([], fact_store_schema()), -1)

    def finish_generation(self) -> None:
        """Make this generation the one that readers see."""
        fs.write_text(self.spark, self._table("finished"), "")

    # -- reading -------------------------------------------------------------
    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        """All batches of a table, with the columns ``load`` and ``batch_id``."""
        full = T.StructType([*schema.fields, T.StructField("load", T.StringType()), T.StructField("batch_id", T.IntegerType())])
        if not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", path).parquet(path)

    def _landed(self, schema: T.StructType, outcome: str) -> DataFrame:
        rows = self._read(self._table("landed"), T.StructType([*schema.fields, T.StructField("outcome", T.StringType())]))
        return rows.where(F.col("outcome") == outcome).drop("outcome")

    def read_landed(self, schema: T.StructType) -> DataFrame:
        """The typed event table; copies of a message may be there more than once."""
        return self._landed(schema, "event")

    def newest_compaction(self, dim: Dimension) -> tuple[dict[str, int], str] | None:
        """The newest finished compaction of ``dim``: per load the last batch it covers, and the folder of its rows."""
        place = f"{self._table(dim.name)}/compacted"
        for k in reversed(fs.partition_values(self.spark, place, "try", finished=("rows",))):
            return json.loads(fs.read_text(self.spark, f"{place}/try={k}/covers")), f"{place}/try={k}/rows"
        return None

    def _uncovered(self, dim: Dimension, covered: dict[str, int]) -> dict[str, list[int]]:
        """Per load, the batches with a change set that a compaction of ``covered`` lacks."""
        loads = fs.folder_names(self.spark, self._changes(dim), "load")
        batches = {load: fs.partition_values(self.spark, f"{self._changes(dim)}/load={load}", "batch_id") for load in loads}
        return {load: [n for n in found if n > covered.get(load, -1)] for load, found in batches.items()}

    def read_change_sets(self, dim: Dimension) -> DataFrame:
        """The newest compacted set and the change sets after it, positions included."""
        schema = change_set_schema(dim)
        covered, place = self.newest_compaction(dim) or ({}, None)
        folders = [f"{self._changes(dim)}/load={load}/batch_id={n}" for load, found in self._uncovered(dim, covered).items() for n in found]
        changes = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        changes = changes.withColumn("_priority", F.lit(0))
        if place is None:
            return changes
        return self.spark.read.schema(schema).parquet(place).withColumn("_priority", F.lit(1)).unionByName(changes)

    def read_dimension_with_position(self, dim: Dimension) -> DataFrame:
        cols = [c.name for c in dim.attributes] + [c.name for c in POSITION_COLUMNS]
        return latest_by_key(self.read_change_sets(dim), dim.key.name, cols, stored_position(F.col("_priority")))

    def _write_compacted(self, dim: Dimension, rows: DataFrame, covers: dict[str, int]) -> DataFrame:
        place = f"{self._table(dim.name)}/compacted"
        target = f"{place}/try={max(fs.partition_values(self.spark, place, 'try'), default=-1) + 1}"
        fs.write_text(self.spark, f"{target}/covers", json.dumps(covers))
        rows.write.mode("errorifexists").parquet(f"{target}/rows")
        return self.spark.read.schema(change_set_schema(dim)).parquet(f"{target}/rows")

    def import_dimension(self, dim: Dimension, rows: DataFrame) -> None:
        """Take over rows from an earlier load: the dimension's columns plus applied_ts,
        applied_partition and applied_offset.  They become the compacted base of the
        current generation, so later events replace a row only when strictly later."""
        if "applied_sequence" not in rows.columns:
            rows = rows.withColumn("applied_sequence", F.lit(""))
        self._write_compacted(dim, rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in change_set_schema(dim)]), {})

    def read_dimension(self, dim: Dimension) -> DataFrame:
        """The current row per key, without its position."""
        return self.read_dimension_with_position(dim).select(*dim.column_names)

    def _overlapping(self) -> list[tuple[str, int]]:
        """The fact batches whose offsets overlap with those of another batch."""
        ranges = self._read(self._table("fact_ranges"), T.StructType.fromDDL(_RANGES))
        log = Window.partitionBy("topic", "partition").orderBy("low", "high", "load", "batch_id")
        before = F.max("high").over(log.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("low")
        after = F.min("low").over(log.rowsBetween(1, Window.unboundedFollowing)) <= F.col("high")
        return [tuple(r) for r in ranges.withColumn("_hit", before | after).where("_hit").select("load", "batch_id").distinct().collect()]

    def facts_with_message(self) -> DataFrame:
        """The facts with their message key, each message once."""
        facts = self._read(self._table("fact_sales"), fact_store_schema())
        overlapping = self._overlapping()
        if not overlapping:
            return facts.drop("load", "batch_id")
        names = [f"{load}/{batch}" for load, batch in overlapping]
        shared = F.concat("load", F.lit("/"), F.col("batch_id").cast("string")).isin(names)
        return (facts.where(~shared).unionByName(facts.where(shared).dropDuplicates(MESSAGE_KEY))).drop("load", "batch_id")

    def read_facts(self) -> DataFrame:
        return self.facts_with_message().select(*FACT_SALES_SCHEMA.fieldNames())

    def read_quarantine(self) -> DataFrame:
        """Malformed messages with their reason, without those repaired since."""
        rows = self._landed(QUARANTINE_SCHEMA, "reject").drop("load", "batch_id").dropDuplicates(MESSAGE_KEY)
        repaired = self._read(self._table("repaired"), T.StructType(MESSAGE_COLUMNS)).select(*MESSAGE_KEY)
        return rows.join(repaired, MESSAGE_KEY, "left_anti").select(*QUARANTINE_SCHEMA.fieldNames())

    def read_rejects(self) -> DataFrame:
        rows = self._read(self._table("rejects"), REJECTS_SCHEMA)
        return rows.dropDuplicates(["table_name", "partition", "offset", "column_name"]).drop("load", "batch_id")

    def tables(self) -> dict[str, DataFrame]:
        out = {"fact_sales": self.read_facts()}
        for dim in DIMENSIONS:
            out[dim.name] = self.read_dimension(dim)
        return out

    def count_rows(self, name: str) -> DataFrame:
        """One row, ``row_count``: the rows of table ``name`` as a read returns them.

        A dimension has one row per key over all its change sets, so counting distinct keys
        gives the count without folding whole rows.
        """
        if name == "fact_sales":
            rows = self.read_facts()
        else:
            dim = next(d for d in DIMENSIONS if d.name == name)
            rows = self.read_change_sets(dim).select(dim.key.name).distinct()
        return rows.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))

    def report(self) -> DataFrame:
        """Row counts of the six tables as stored, read back from the store."""
        from starloom.model import STAR_TABLES
        from starloom.operators.common import union_all
        return union_all([self.count_rows(name).select(F.lit(name).alias("table_name"), "row_count")
                          for name in STAR_TABLES])

    # -- compaction ----------------------------------------------------------
    def compact(self, dim: Dimension) -> DataFrame:
        """Fold all change sets of ``dim`` into one set; later change sets read on top of it."""
        covered, place = self.newest_compaction(dim) or ({}, None)
        fresh = {load: found[-1] for load, found in self._uncovered(dim, covered).items() if found}
        if place and not fresh:
            return self.spark.read.schema(change_set_schema(dim)).parquet(place)
        rows = self.read_dimension_with_position(dim).select(*change_set_schema(dim).fieldNames())
        return self._write_compacted(dim, rows, covered | fresh)
