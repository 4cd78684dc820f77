"""Jobs over ticks of a rate source (``ticks``: timestamp, counter value).

The generator jobs publish their messages to a topic; without a broker the
topic is a recorded log folder.  The rate-stream jobs run as real streams
over the recorded ticks, with checkpoints, into their sinks, and return
what the sink holds at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import messages, signals
from rivulet.session import run_dir
from rivulet.sources.keyed import KeyedTable
from rivulet.sources.points import COMPACT_EVERY, PointStore, as_points
from rivulet.sources.streams import recorded_stream
from rivulet.sources.tables import ENVELOPE, read_table
from rivulet.sources.topics import publish, to_envelopes
from rivulet.streaming.runner import run_available

# Time-series query window of the end-to-end sine job: the day before this instant.
SINE_QUERY_NOW = "2024-03-15 00:00:00"


def _ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ticks")


def _publish(spark: SparkSession, generated: DataFrame, topic: str, servers: str | None, log: str | None) -> None:
    """Publish generated payloads as keyless messages at the tick time (offset = tick index).

    Without ``servers`` they are appended to the recorded log in the folder
    ``log``, or in a fresh run folder.
    """
    envelopes = to_envelopes(generated, topic, F.col("payload"), offset=F.col("i"), timestamp=F.col("timestamp"))
    publish(envelopes, servers=servers, log_path=None if servers else log or run_dir(spark, f"topic-{topic}"))


def gen_random_int_messages(spark: SparkSession, base_dir: str, seed: int = 0, servers: str | None = None, log: str | None = None) -> DataFrame:
    """One random integer in [0, 100) per tick, as text, published to ``rnd-int``."""
    ticks = _ticks(spark, base_dir)
    generated = signals.random_int_messages(ticks, seed, keep=["timestamp"])
    _publish(spark, generated, "rnd-int", servers, log)
    return generated.drop("timestamp")


def gen_int_pair_messages(spark: SparkSession, base_dir: str, seed: int = 0, servers: str | None = None, log: str | None = None) -> DataFrame:
    """A JSON array of two random integers per tick, published to ``int-pairs``."""
    ticks = _ticks(spark, base_dir)
    generated = signals.int_pair_messages(ticks, seed, keep=["timestamp"])
    _publish(spark, generated, "int-pairs", servers, log)
    return generated.drop("timestamp")


def gen_sine_messages(spark: SparkSession, base_dir: str, servers: str | None = None, log: str | None = None) -> DataFrame:
    """``50 * sin(0.1 * i)`` per tick as decimal text, published to ``sine-wave``."""
    ticks = _ticks(spark, base_dir)
    generated = signals.sine_messages(ticks, keep=["timestamp"])
    _publish(spark, generated, "sine-wave", servers, log)
    return generated.drop("timestamp")


def gen_timed_sine_messages(spark: SparkSession, base_dir: str, servers: str | None = None, log: str | None = None) -> DataFrame:
    """The sine sample with its UTC tick time as a JSON object, published to ``sine-json``."""
    ticks = _ticks(spark, base_dir)
    generated = signals.timed_sine_messages(ticks, keep=["timestamp"])
    _publish(spark, generated, "sine-json", servers, log)
    return generated.drop("timestamp")


def published_messages_read_back(spark: SparkSession, base_dir: str, log: str | None = None) -> DataFrame:
    """Publish all four kinds of messages to one log, then read it as a consumer would.

    Whoever knows the folder ``log`` (a fresh run folder by default) can read
    the topics from there, from the start.
    """
    log = log or run_dir(spark, "published-log")
    for generate in (gen_random_int_messages, gen_int_pair_messages, gen_sine_messages, gen_timed_sine_messages):
        generate(spark, base_dir, log=log)
    messages_read = spark.read.schema(ENVELOPE).parquet(log)
    return messages_read.select("topic", "key", F.col("value").cast("string").alias("value"), "timestamp")


def sine_wave_end_to_end(spark: SparkSession, base_dir: str, now: str = SINE_QUERY_NOW) -> DataFrame:
    """Generate, publish, consume, store as points and query back the last day of a sine wave.

    Messages are published with the tick time as record time and the tick
    index as offset.  A stream consumes the topic, decodes each payload back
    to a double and writes every micro-batch as points at record time.  When
    ticks share a time the later offset (the greater index) is the point the
    store keeps.
    """
    out = run_dir(spark, "sine-end-to-end")
    ticks = _ticks(spark, base_dir)
    generated = signals.sine_messages(ticks, keep=["timestamp"])
    envelopes = to_envelopes(generated, "sine-wave", F.col("payload"), F.col("i"), F.col("timestamp"))
    publish(envelopes, log_path=f"{out}/topic")

    consumed = spark.readStream.schema(ENVELOPE).parquet(f"{out}/topic")
    decoded = messages.decode_decimals(consumed).select("offset", "number", "timestamp", "reason")
    valid = messages.rows_where(decoded, F.col("reason").isNull())
    points = as_points(valid, "sine-wave", "value", F.col("number"), F.col("timestamp"), seq=F.col("offset"))
    store = PointStore(spark, path=f"{out}/points")
    write = store.foreach_batch(compact_every=COMPACT_EVERY)
    run_available(points, f"{out}/_checkpoint", foreach_batch=write)

    stop = F.to_timestamp(F.lit(now))
    start = stop - F.expr("INTERVAL 1 DAY")
    return store.read(measurement="sine-wave", start=start, stop=stop).select("measurement", "field", "time", "value")


def _tick_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return recorded_stream(spark, base_dir, "ticks")


def ticks_echo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tick passed through a stream unchanged, each exactly once (file sink with checkpoint)."""
    out = run_dir(spark, "ticks-echo")
    run_available(_tick_stream(spark, base_dir), f"{out}/_checkpoint", path=f"{out}/data")
    return spark.read.parquet(f"{out}/data").select("timestamp", "value")


def ticks_even_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ticks of a stream whose counter is even."""
    out = run_dir(spark, "ticks-even")
    run_available(signals.even_ticks(_tick_stream(spark, base_dir)), f"{out}/_checkpoint", path=f"{out}/data")
    return spark.read.parquet(f"{out}/data").select("timestamp", "value")


def ticks_even_to_keyed_table(spark: SparkSession, base_dir: str, compact_every: int = 100) -> DataFrame:
    """Even ticks upserted every batch into a keyed table on ``value``, read back at the end."""
    out = run_dir(spark, "ticks-even-keyed")
    table = KeyedTable(spark, keys=["value"], path=f"{out}/table")
    stream = signals.even_ticks(_tick_stream(spark, base_dir))
    run_available(stream, f"{out}/_checkpoint", foreach_batch=table.foreach_batch(compact_every=compact_every))
    return table.read().select("timestamp", "value")


def ticks_triangle_to_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """A triangle-wave point per tick (``trwave``/``tr``) written each batch to the point store."""
    out = run_dir(spark, "ticks-triangle")
    store = PointStore(spark, path=f"{out}/points")
    stream = signals.triangle_points(_tick_stream(spark, base_dir))
    write = store.foreach_batch(compact_every=COMPACT_EVERY)
    run_available(stream, f"{out}/_checkpoint", foreach_batch=write)
    return store.written().select("measurement", "field", "value", "time")


# DuckDB SQL stating the results of the tick jobs.
TICKS_ECHO_SQL = 'SELECT "timestamp", value FROM ticks'

TICKS_EVEN_VALUES_SQL = 'SELECT "timestamp", value FROM ticks WHERE value % 2 = 0'

TICKS_EVEN_TO_KEYED_TABLE_SQL = TICKS_EVEN_VALUES_SQL

TICKS_TRIANGLE_TO_POINTS_SQL = """
SELECT 'trwave' AS measurement, 'tr' AS field,
       (5.0::DOUBLE - (20.0::DOUBLE / 30.0::DOUBLE) * abs(((value % 30) + 30) % 30 - 15.0::DOUBLE))::FLOAT AS value,
       "timestamp" AS time
FROM ticks
"""

SINE_WAVE_END_TO_END_SQL = """
WITH ranked AS (
  SELECT "timestamp", 50.0::DOUBLE * sin(0.1::DOUBLE * value) AS v,
         row_number() OVER (PARTITION BY "timestamp" ORDER BY value DESC) AS rn
  FROM ticks)
SELECT 'sine-wave' AS measurement, 'value' AS field, "timestamp" AS time, v AS value
FROM ranked
WHERE rn = 1
  AND "timestamp" >= TIMESTAMPTZ '2024-03-14 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-03-15 00:00:00+00'
"""
