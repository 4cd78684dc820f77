"""Jobs over lines received on a text socket (``socket_lines``: received, value).

Batches are intervals of the received time aligned to the epoch, so a
recorded stream yields the same batches however it is replayed.  Every row
counts, including lines the sender repeated.  The jobs that must run as
streams (echo, running totals into a keyed table, complete-mode totals) read
the recorded lines as a file stream with a checkpoint; the others are the
same operators over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import line_length
from rivulet.operators.preview import first_per_group
from rivulet.operators.sequences import prior_max
from rivulet.operators.words import count_per_interval, interval_start, running_totals_per_interval, word_count
from rivulet.session import run_dir
from rivulet.sources.keyed import KeyedTable
from rivulet.sources.points import PointStore, as_points
from rivulet.sources.streams import recorded_stream
from rivulet.sources.tables import read_table
from rivulet.streaming.runner import run_available
from rivulet.streaming.sinks import Snapshot
from rivulet.streaming.word_counts import IntervalHistory


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "socket_lines")


def socket_lines_echo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line passed through a stream unchanged, each exactly once."""
    out = run_dir(spark, "socket-echo")
    stream = recorded_stream(spark, base_dir, "socket_lines").select("value")
    run_available(stream, f"{out}/_checkpoint", path=f"{out}/data")
    return spark.read.parquet(f"{out}/data").select("value")


def socket_line_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with its length in Unicode code points."""
    return _lines(spark, base_dir).select("received", "value", line_length("value").cast("int").alias("length"))


def socket_lines_preview_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten lines of every 5-second batch (by time, then text) and whether more exist."""
    lines = _lines(spark, base_dir).withColumn("batch_start", interval_start("received", 5))
    first = first_per_group(lines, ["batch_start"], [F.col("received"), F.col("value")], 10)
    return first.select("batch_start", "position", "received", "value", "more")


def socket_word_count_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of every 5-second batch, restarting from zero each batch."""
    return count_per_interval(_lines(spark, base_dir), "received", 5)


def socket_word_count_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 1-second batch, every word seen in it with its running total up to the batch end."""
    return running_totals_per_interval(_lines(spark, base_dir), "received", 1)


def socket_word_count_history(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Every changed running count stored as a history row under an id of (batch, word).

    The lines are read as a stream, ``max_files`` files a micro-batch (the
    stream's default if not given); each appends what it counted to a keyed
    table.  Lines may come late or in any order, and replaying a micro-batch
    rewrites its rows instead of adding any.
    """
    out = run_dir(spark, "word-count-history")
    history = IntervalHistory(KeyedTable(spark, keys=IntervalHistory.KEYS, path=f"{out}/table"), "received", 1)
    stream = recorded_stream(spark, base_dir, "socket_lines", max_files_per_trigger=max_files)
    run_available(stream, f"{out}/_checkpoint", foreach_batch=history.write)
    return history.read()


def socket_word_count_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every changed running count written as an integer point at the batch time, tagged with its word.

    The empty word cannot be a tag value, so its points carry no tag.
    """
    changes = socket_word_count_changes(spark, base_dir)
    word = F.when(F.length("word") > 0, F.col("word"))
    points = as_points(changes, "wordcount", "count", F.col("count").cast("bigint"), F.col("batch_start"), word=word)
    store = PointStore(spark, path=run_dir(spark, "word-count-points"))
    store.write(points, batch_id=0)
    return store.written(0).select("measurement", "field", "word", "value", "time")


def socket_running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word totals of the line stream, emitted whole every batch; the final table."""
    out = run_dir(spark, "socket-running-count")
    snapshot = Snapshot(spark, f"{out}/table")
    counts = word_count(recorded_stream(spark, base_dir, "socket_lines").select("value"))
    run_available(counts, f"{out}/_checkpoint", foreach_batch=snapshot.write, output_mode="complete")
    return snapshot.read().select("word", "count")


def socket_current_word_counts(spark: SparkSession, base_dir: str, compact_every: int = 100) -> DataFrame:
    """Current word totals kept in a keyed table on word, upserted with each batch's changed totals."""
    out = run_dir(spark, "socket-current-counts")
    table = KeyedTable(spark, keys=["word"], path=f"{out}/table")
    counts = word_count(recorded_stream(spark, base_dir, "socket_lines").select("value"))
    upsert = table.foreach_batch(compact_every=compact_every)
    run_available(counts, f"{out}/_checkpoint", foreach_batch=upsert, output_mode="update")
    return table.read().select("word", "count")


def socket_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute of received time: lines, the busiest second and its lines.

    Shows how bursty the sender is, to choose a batch interval that keeps
    micro-batches even.  Lines are counted per second first (partial before
    the shuffle), then per minute; ties go to the earlier second.
    """
    per_second = _lines(spark, base_dir).groupBy(F.date_trunc("second", "received").alias("second")).agg(
        F.count(F.lit(1)).alias("n")
    )
    busiest = F.max(F.struct(F.col("n"), F.negative(F.unix_micros("second")).alias("earlier"), F.col("second")))
    per_minute = per_second.groupBy(F.date_trunc("minute", "second").alias("minute")).agg(
        F.sum("n").cast("bigint").alias("lines"), busiest.alias("b")
    )
    return per_minute.select(
        "minute", "lines", F.col("b.second").alias("busiest_second"), F.col("b.n").alias("busiest_lines")
    )


def socket_sessions(spark: SparkSession, base_dir: str, silence: int = 60) -> DataFrame:
    """Sessions of socket traffic: runs of lines with no more than ``silence`` seconds between them.

    Lines are first added up per instant.  The instant before each one, and the
    session start at or before it, are running maxima scanned day by day, so
    the whole stream never passes through one task.
    """
    day = 86_400_000_000
    instants = (
        read_table(spark, base_dir, "socket_lines")
        .select(F.unix_micros("received").alias("at"), F.size(F.split("value", " ")).alias("words"))
        .groupBy("at")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("words").alias("words"))
        .withColumn("all", F.lit(0))
    )
    stepped = prior_max(instants, ["all"], "at", "at", "before", chunk=day)
    begins = F.col("before").isNull() | (F.col("at") - F.col("before") > silence * 1_000_000)
    marked = stepped.withColumn("begin", F.when(begins, F.col("at")))
    placed = prior_max(marked, ["all"], "at", "begin", "earlier", chunk=day)
    start = F.coalesce("begin", "earlier")
    return placed.groupBy(F.timestamp_micros(start).alias("session_start")).agg(
        F.timestamp_micros(F.max("at")).alias("session_end"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("words").cast("bigint").alias("words"),
    )


# DuckDB SQL stating the results of the socket jobs.
_WORDS = """
words AS (SELECT received, unnest(string_split(value, ' ')) AS word FROM socket_lines)
"""

SOCKET_LINES_ECHO_SQL = "SELECT value FROM socket_lines"

SOCKET_LINE_LENGTHS_SQL = "SELECT received, value, length(value)::INTEGER AS length FROM socket_lines"

SOCKET_WORD_COUNT_PER_BATCH_SQL = f"""
WITH {_WORDS}
SELECT to_timestamp(floor(epoch_us(received) / 5000000) * 5) AS batch_start, word, count(*)::BIGINT AS count
FROM words GROUP BY ALL
"""

SOCKET_RUNNING_WORD_COUNT_SQL = f"""
WITH {_WORDS}
SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word
"""

SOCKET_CURRENT_WORD_COUNTS_SQL = SOCKET_RUNNING_WORD_COUNT_SQL

SOCKET_WORD_COUNT_CHANGES_SQL = f"""
WITH {_WORDS},
per_second AS (SELECT date_trunc('second', received) AS batch_start, word, count(*) AS n FROM words GROUP BY ALL)
SELECT batch_start, word, sum(n) OVER (PARTITION BY word ORDER BY batch_start)::BIGINT AS count FROM per_second
"""

SOCKET_WORD_COUNT_POINTS_SQL = f"""
SELECT 'wordcount' AS measurement, 'count' AS field, CASE WHEN word <> '' THEN word END AS word,
       count AS value, batch_start AS time
FROM ({SOCKET_WORD_COUNT_CHANGES_SQL})
"""

SOCKET_LINES_PREVIEW_PER_BATCH_SQL = """
WITH batched AS (
  SELECT to_timestamp(floor(epoch_us(received) / 5000000) * 5) AS batch_start, received, value FROM socket_lines),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY received, value) AS position,
         count(*) OVER (PARTITION BY batch_start) AS n
  FROM batched)
SELECT batch_start, position::INTEGER AS position, received, value, n > 10 AS more FROM ranked WHERE position <= 10
"""

SOCKET_BURSTS_SQL = """
WITH per_second AS (SELECT date_trunc('second', received) AS second, count(*) AS n FROM socket_lines GROUP BY ALL),
ranked AS (SELECT *, date_trunc('minute', second) AS minute,
                  row_number() OVER (PARTITION BY date_trunc('minute', second) ORDER BY n DESC, second) AS rn,
                  sum(n) OVER (PARTITION BY date_trunc('minute', second)) AS lines
           FROM per_second)
SELECT minute, lines::BIGINT AS lines, second AS busiest_second, n::BIGINT AS busiest_lines FROM ranked WHERE rn = 1
"""

SOCKET_SESSIONS_SQL = """
WITH stepped AS (
  SELECT received, value, lag(received) OVER (ORDER BY received) AS before FROM socket_lines),
marked AS (
  SELECT received, value,
         sum(CASE WHEN before IS NULL OR received - before > INTERVAL 60 SECOND THEN 1 ELSE 0 END)
           OVER (ORDER BY received) AS session
  FROM stepped)
SELECT min(received) AS session_start, max(received) AS session_end, count(*)::BIGINT AS lines,
       sum(len(string_split(value, ' ')))::BIGINT AS words
FROM marked GROUP BY session
"""
