"""The CSV drop folder: picking the sales exports and reading their records.

The folder arrives as one row per file (``path``, ``modification_time``,
``length``, ``content``), the shape of Spark's ``binaryFile`` source.  Each
file's bytes are split into records and cells by column expressions on the
JVM; one file is one unit of work, and no Python runs per row.

CSV rules: the first line is the header; cells are separated by commas; a
cell that starts with a double quote runs to the closing quote and may hold
commas, line breaks and doubled quotes; lines end in LF or CRLF, and a CR alone is text.  A blank
line is no record.  A leading byte-order mark stays part of the first header
name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model import FIELD_ORDER
from starloom.operators.common import compute_once, number_rows
from starloom.sources.topic import spread

# A quoted cell (with anything after its closing quote kept as text) or a bare one.
_TEXT = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_CELL = rf'(?:"(?:[^"]++|"")*+"{_TEXT}|{_TEXT})'
# Each match takes one line break and the record after it; the content is read
# with a line break put in front, so every record is preceded by one.
_RECORD_AFTER_BREAK = rf"\r?\n({_CELL}(?:,{_CELL})*+)"
# Each match takes one comma and the cell after it; a record is read with a comma put in front.
_CELL_AFTER_COMMA = rf",({_CELL})"
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'

# The sales exports: names ending in .csv and containing mock_data, both ignoring case.
EXPORT_NAME = r"(?i)^.*mock_data.*\.csv$"
# The file that always comes first, and the rank of a file without a number in parentheses.
FIRST_FILE = "mock_data.csv"
UNNUMBERED_RANK = 999


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files below ``folder``, one row each, in the landing-table shape."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .withColumnRenamed("modificationTime", "modification_time"))


def read_drop_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of ``folder`` as they arrive, oldest first, in the landing-table shape."""
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).withColumnRenamed("modificationTime", "modification_time")


def _name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _rank(name: Column) -> Column:
    number = F.regexp_extract(name, r"\(([0-9]+)\)", 1)
    return (F.when(F.lower(name) == F.lit(FIRST_FILE), F.lit(0))
            .when(number != "", number.try_cast("int"))
            .otherwise(F.lit(UNNUMBERED_RANK)))


def file_order_key(path: Column) -> Column:
    """Text that sorts export files as :func:`select_exports` orders them, for files that are not all known yet."""
    name, end = _name(path), F.lit("\0")  # no file name holds this character, and it sorts before all others
    return F.concat(F.lpad(_rank(name).cast("string"), 10, "0"), F.lower(name), end, name, end)


def select_exports(files: DataFrame, folder: str) -> DataFrame:
    """The export files lying directly in ``folder``, with their rank and reading order.

    rank is 0 for ``mock_data.csv``, else the number in the first ``(digits)``
    of the name, else 999; file_order numbers the files by (rank, lower-cased
    name, name).  Only the small per-file columns take part in the numbering,
    which runs range-partitioned like any other dense order.
    """
    prefix = folder if folder.endswith("/") else folder + "/"
    meta = files.select("path", _name(F.col("path")).alias("file_name"))
    inside = F.col("path").startswith(F.lit(prefix)) & ~F.substring(F.col("path"), len(prefix) + 1, 1 << 30).contains("/")
    picked = meta.where(inside & F.col("file_name").rlike(EXPORT_NAME))
    ranked = picked.withColumn("rank", _rank(F.col("file_name"))).withColumn("_lower", F.lower("file_name"))
    numbered = number_rows(ranked, ["rank", "_lower", "file_name", "path"], "file_order")
    return numbered.select("path", "file_name", "rank", F.col("file_order").cast("int").alias("file_order"))


def split_cells(record: Column) -> Column:
    """The cells of one record, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CELL_AFTER_COMMA), 1)
    return F.transform(raw, unquote)


def unquote(cell: Column) -> Column:
    inner = F.replace(F.regexp_extract(cell, _QUOTED, 1), F.lit('""'), F.lit('"'))
    rest = F.regexp_extract(cell, _QUOTED, 2)
    return F.when(cell.startswith('"') & cell.rlike(_QUOTED), F.concat(inner, rest)).otherwise(cell)


def parse_files(exports: DataFrame, files: DataFrame) -> DataFrame:
    """One row per selected file: path, file_order, the header names and the raw records after it."""
    chosen = files.select("path", "content").join(exports.select("path", "file_order"), "path")
    lines = F.regexp_extract_all(F.concat(F.lit("\n"), F.col("content").cast("string")),
                                 F.lit(_RECORD_AFTER_BREAK), 1)
    split = compute_once(chosen, ["path", "file_order"], _lines=lines)
    first = F.element_at("_lines", 1)
    header = F.when(first == "", F.array().cast("array<string>")).otherwise(split_cells(first))
    body = F.filter(F.slice("_lines", 2, F.greatest(F.size("_lines"), F.lit(1))), lambda r: r != "")
    return compute_once(split, ["path", "file_order"], header=header, records=body)


def bind(header: Column, cells: Column, field: str) -> Column:
    """The cell under ``field``: the last header column of that exact name, null when absent or short."""
    back = F.array_position(F.reverse(header), F.lit(field))
    idx = F.size(header) - back + 1
    return F.when(back > 0, F.try_element_at(cells, idx.cast("int")))


def csv_records(parsed: DataFrame) -> DataFrame:
    """One row per record: path, file_order, record_no and the 50 fields as raw text."""
    rows = parsed.select("path", "file_order", "header",
                         F.posexplode("records").alias("_i", "_record"))
    # A file's records come out of the task that split the file; spreading
    # them lets every core cut cells, even when one file holds most records.
    rows = compute_once(spread(rows), ["path", "file_order", "header"],
                        record_no=(F.col("_i") + 1).cast("int"), _cells=split_cells(F.col("_record")))
    return rows.select("path", "file_order", "record_no",
                       *[bind(F.col("header"), F.col("_cells"), f).alias(f) for f in FIELD_ORDER])


def header_report(parsed: DataFrame) -> DataFrame:
    """Per file: the sale fields its header lacks, its unknown columns, and its record count."""
    fields = F.array(*[F.lit(f) for f in FIELD_ORDER])
    return parsed.select(
        "path",
        F.array_except(fields, F.col("header")).alias("missing_fields"),
        F.filter(F.col("header"), lambda h: ~F.array_contains(fields, h)).alias("unknown_columns"),
        F.size("records").cast("bigint").alias("records"),
    )
