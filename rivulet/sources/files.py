"""Batch readers for plain files and generated ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_json(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, multi_line: bool = True
) -> DataFrame:
    """Rows of JSON files: with ``multi_line`` each file is one document (an array gives one row per element).

    Without a schema the fields are inferred (in name order) and a key missing
    from an object is null.  A multi-line file cannot be split, so the read
    is parallel across files, not within one.
    """
    reader = spark.read.option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: ``value``, line terminators removed."""
    return spark.read.text(path)


def scan_range(spark: SparkSession, start: int, end: int, partitions: int | None = None) -> DataFrame:
    """The integers ``start`` to ``end - 1`` as ``value``, generated on the executors."""
    return spark.range(start, end, 1, partitions).select(F.col("id").alias("value"))


def finished_folders(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Numbers of the ``<name>=<n>`` folders under ``folder`` whose write succeeded, in order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [status.getPath() for status in fs.listStatus(path)]
    found = [p for p in found if p.getName().startswith(f"{name}=")]
    done = [p for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return sorted(int(p.getName().split("=", 1)[1]) for p in done)
