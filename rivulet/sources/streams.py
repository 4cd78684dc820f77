"""Stream sources.

Live sources (rate, socket, watched directory, agent landing folder) use
Spark's built-in readers.  A recorded source is a landed table read as a
stream of its files: replayable, so a query over it can stop and restart
from its checkpoint, and bounded, so ``availableNow`` runs it to the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.sources.tables import AGENT_EVENTS, SCHEMAS, pin_settings, table_path

# A backlog is taken in micro-batches of this size.
BATCH_BYTES = 64 << 30


def rate_stream(spark: SparkSession, rows_per_second: int = 1, partitions: int | None = None) -> DataFrame:
    """Ticks ``timestamp, value`` from a rate source, ``value`` counting from 0."""
    pin_settings(spark)
    reader = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second))
    if partitions:
        reader = reader.option("numPartitions", str(partitions))
    return reader.load()


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """UTF-8 lines ``value`` from a TCP socket, with their arrival time as ``received``.

    The socket source cannot replay after a failure; use it for development
    only and land lines in a log for production.
    """
    pin_settings(spark)
    lines = spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
    return lines.select(F.current_timestamp().alias("received"), "value")


def text_file_stream(
    spark: SparkSession, directory: str, max_files_per_trigger: int | None = None, modified_after: str | None = None
) -> DataFrame:
    """Lines of files arriving in ``directory``: ``path, modified, value``.

    ``modified_after`` (an ISO instant) skips files already there before it.
    """
    pin_settings(spark)
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    lines = reader.load(directory)
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        "value",
    )


def agent_event_stream(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Events ``headers, body`` that a log agent lands as JSON lines in ``directory``."""
    pin_settings(spark)
    reader = spark.readStream.schema(AGENT_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(directory)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isFile()


def recorded_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> DataFrame:
    """The landed table ``name`` under ``base_dir`` read as a stream of its Parquet files.

    A micro-batch takes files of about ``max_bytes_per_trigger``, or a number of files if one is given.

    A table stored as a single file is streamed from its folder with a name
    filter, since a file stream watches folders.
    """
    pin_settings(spark)
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(base_dir)
    return reader.option("pathGlobFilter", "*.parquet").parquet(path)
