"""Folder listing through the cluster's Hadoop file system (HDFS, S3, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, replacing one of that name."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    file = fs.open(p)
    try:
        return bytes(file.readAllBytes()).decode("utf-8")
    finally:
        file.close()


def folder_names(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of the ``column=<value>`` sub-folders of ``path``, in order; empty when it does not exist."""
    fs, p = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()] if fs.exists(p) else []
    return sorted(name.split("=", 1)[1] for name in names if name.startswith(f"{column}="))


def partition_values(spark: SparkSession, path: str, column: str, finished: tuple[str, ...] = ()) -> list[int]:
    """Integer values of ``column=<n>`` sub-folders of ``path``; empty when it does not exist.

    With ``finished`` only those count in which each of these folders (``"."`` for the sub-folder itself) holds
    the ``_SUCCESS`` file that Spark writes last, so a write that died half-way is not seen.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    prefix = f"{column}="
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        done = (exists(spark, f"{status.getPath()}/{part}/_SUCCESS") for part in finished)
        if status.isDirectory() and name.startswith(prefix) and all(done):
            try:
                out.append(int(name[len(prefix):]))
            except ValueError:
                continue
    return sorted(out)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the file system writes it in listings, e.g. ``file:/data/drop``."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())
