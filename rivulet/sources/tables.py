"""Readers for the landed tables and the fixed schemas of each source.

Every raw input arrives as a Parquet table under one folder, one file or
directory per table.  Readers only name the table; Catalyst prunes columns and
pushes filters into the scan, so callers select what they need afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Consumer envelope of a message-log record, as the Kafka source delivers it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Lines of files landed in a watched directory.
FILE_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

# Lines received on a text socket, with their arrival time.
SOCKET_LINES = T.StructType(
    [T.StructField("received", T.TimestampType()), T.StructField("value", T.StringType())]
)

# Events of a log-collection agent.
AGENT_EVENTS = T.StructType(
    [
        T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
        T.StructField("body", T.StringType()),
    ]
)

# Records of a sharded data stream.
SHARD_RECORDS = T.StructType(
    [
        T.StructField("sequence_number", T.StringType()),
        T.StructField("shard_id", T.StringType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
    ]
)

# Whole JSON files of people, one row per file.
PERSON_FILES = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("content", T.StringType())]
)

# Writes received by a time-series store.
POINT_WRITES = T.StructType(
    [
        T.StructField("measurement", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("word", T.StringType()),
        T.StructField("written", T.TimestampType()),
    ]
)

# Ticks of a rate source.
TICKS = T.StructType(
    [T.StructField("timestamp", T.TimestampType()), T.StructField("value", T.LongType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "topic_records": ENVELOPE,
    "file_lines": FILE_LINES,
    "socket_lines": SOCKET_LINES,
    "agent_events": AGENT_EVENTS,
    "shard_records": SHARD_RECORDS,
    "person_files": PERSON_FILES,
    "point_writes": POINT_WRITES,
    "ticks": TICKS,
}

# Identity of a record in each source that can redeliver it.
RECORD_KEYS: dict[str, list[str]] = {
    "topic_records": ["topic", "partition", "offset"],
    "shard_records": ["shard_id", "sequence_number"],
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def pin_settings(spark: SparkSession) -> None:
    """Render and parse times in UTC: all times here are instants written as UTC text.

    JSON objects may repeat a key; the last value counts.
    """
    for name, value in {"spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true"}.items():
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema when it has one.

    Declaring the schema skips footer inference and fixes the column order the
    operators rely on; extra columns in the files are ignored.  The session is
    pinned to UTC, the zone of every time text the jobs read or write.
    """
    pin_settings(spark)
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
