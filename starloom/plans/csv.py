"""Queries over the CSV drop folder, and the publish run that turns it into messages.

The folder is given as a landing table (``landing_files.parquet`` in the
table folder, one row per file) or read with :func:`read_drop_folder`.
``DROP_FOLDER`` is where the sales exports land by default.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import publish
from starloom.operators.common import stored
from starloom.plans.load import load_log, new_star
from starloom.session import new_work_dir
from starloom.sinks import fs
from starloom.sources import landing
from starloom.sources.topic import header, read_log

# The default folder the sales exports are dropped into.
DROP_FOLDER = "file:/data/drop/"
TOPIC = "sales_topic"


class CellRejectsFound(RuntimeError):
    """Raised by a publish run without quarantine when a record holds a bad number."""


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/landing_files.parquet")


def _parsed_files(files: DataFrame, folder: str = DROP_FOLDER):
    exports = landing.select_exports(files, folder)
    return exports, landing.parse_files(exports, files)


def _parsed(spark: SparkSession, tables_dir: str, folder: str = DROP_FOLDER):
    return _parsed_files(landing_files(spark, tables_dir), folder)


def _typed_files(files: DataFrame, folder: str = DROP_FOLDER) -> tuple[DataFrame, DataFrame]:
    exports, parsed = _parsed_files(files, folder)
    return exports, publish.typed_records(publish.clean_records(landing.csv_records(parsed)))


def _typed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _typed_files(landing_files(spark, tables_dir))


def csv_file_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export files of the drop folder with their rank and reading order."""
    return landing.select_exports(landing_files(spark, tables_dir), DROP_FOLDER)


def csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every export, bound to the 50 sale fields by header name, as raw text."""
    return landing.csv_records(_parsed(spark, tables_dir)[1])


def csv_header_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export: sale fields missing from its header, unknown columns, and records."""
    return landing.header_report(_parsed(spark, tables_dir)[1])


def clean_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of every record, trimmed, blank as null."""
    return publish.clean_cells_long(csv_records(spark, tables_dir))


def coerce_integer_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight integer fields of each record, truncated toward zero, with the failed fields."""
    return publish.typed_integers(publish.clean_records(csv_records(spark, tables_dir)))


def coerce_decimal_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four decimal fields of each record, rounded half away from zero, with the failed fields."""
    return publish.typed_decimals(publish.clean_records(csv_records(spark, tables_dir)))


def csv_cell_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell whose number cannot be typed, with its text and reason."""
    return publish.cell_rejects(_typed(spark, tables_dir)[1])


def publish_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export: records read, published as messages and withheld."""
    exports, typed = _typed(spark, tables_dir)
    return publish.publish_counts(exports, typed)


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages a publish run sends: path, file_order, record_no and the JSON value."""
    return publish.messages(_typed(spark, tables_dir)[1])


class PublishRun(NamedTuple):
    """What a publish run wrote: the folders of its messages and of the withheld cells, and how many records went where."""

    log: str
    rejects: str
    published: int
    withheld: int


def publish_run(spark: SparkSession, tables_dir: str, log_root: str, quarantine: bool = True,
                topic: str = TOPIC) -> PublishRun:
    """Publish the landing table of ``tables_dir`` as a new run of the log below ``log_root``."""
    return publish_files(spark, landing_files(spark, tables_dir), log_root, DROP_FOLDER, quarantine, topic)


def publish_files(spark: SparkSession, files: DataFrame, log_root: str, folder: str = DROP_FOLDER,
                  quarantine: bool = True, topic: str = TOPIC) -> PublishRun:
    """Publish the exports among ``files`` (one row per file) as a new run of the log below ``log_root``.

    Runs are numbered ``run=0, 1, 2, ...``; readers take the newest run, so a
    run replaces what an earlier one published, as a recreated topic does,
    and nothing earlier is deleted.  Without ``quarantine`` a single bad
    number fails the run before anything is written.
    """
    typed = stored(_typed_files(files, folder)[1], "typed-records")  # each file is parsed once
    counts = typed.agg(F.count_if(F.size("_rejects") == 0).alias("published"), F.count_if(F.size("_rejects") > 0).alias("withheld")).first()
    if not quarantine and counts.withheld:
        raise CellRejectsFound(f"{counts.withheld} records with bad numbers in the drop folder; publish run stopped")
    runs = fs.partition_values(spark, log_root, "run")
    run_dir = f"{log_root.rstrip('/')}/run={(runs[-1] + 1) if runs else 0}"
    run = PublishRun(f"{run_dir}/log", f"{run_dir}/rejects", counts.published, counts.withheld)
    publish.as_log(publish.messages(typed), topic).write.parquet(run.log)
    publish.cell_rejects(typed).write.parquet(run.rejects)
    return run


def read_published_log(spark: SparkSession, log_root: str) -> DataFrame:
    """The messages of the newest finished publish run below ``log_root``."""
    runs = fs.partition_values(spark, log_root, "run", finished=("log", "rejects"))
    if not runs:
        raise FileNotFoundError(f"no finished publish run below {log_root}")
    return read_log(spark, f"{log_root.rstrip('/')}/run={runs[-1]}/log")


def publish_csv_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every valid record as one JSON message; returns the messages as written to the log."""
    log_root = new_work_dir(spark, "published")
    publish_run(spark, tables_dir, log_root)
    logged = read_published_log(spark, log_root)
    return logged.select(header("path").alias("path"), header("file_order").cast("int").alias("file_order"),
                         header("record_no").cast("int").alias("record_no"),
                         F.col("value").cast("string").alias("value"))


def csv_to_star_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the drop folder, then load the published messages into a new star; the load report."""
    log_root = new_work_dir(spark, "published")
    publish_run(spark, tables_dir, log_root)
    return load_log(new_star(spark), read_published_log(spark, log_root))
