"""Jobs over the writes a time-series store received (``point_writes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import lineproto
from rivulet.operators.points import current_points
from rivulet.operators.preview import number_rows
from rivulet.operators.sequences import next_in_order, segmented_running
from rivulet.sources.points import SERIES
from rivulet.sources.tables import read_table

# Default query window: the day before this instant.
LAST_DAY_NOW = "2024-03-15 00:00:00"


def points_current_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The points the store holds: per point the last write wins."""
    return current_points(read_table(spark, base_dir, "point_writes"))


def points_last_day_series(
    spark: SparkSession,
    base_dir: str,
    measurement: str = "sine-wave",
    now: str = LAST_DAY_NOW,
    span: str = "1 day",
) -> DataFrame:
    """Stored points of one measurement in ``[now - span, now)``, series by series in time order.

    Position numbers the rows by field, word tag (null first) and time; the
    numbering is distributed, so a long series is not sorted in one task.
    """
    stop = F.to_timestamp(F.lit(now))
    start = stop - F.expr(f"INTERVAL {span}")
    points = points_current_values(spark, base_dir).where(
        (F.col("measurement") == measurement) & (F.col("time") >= start) & (F.col("time") < stop)
    )
    order = [F.col("field").asc(), F.col("word").asc_nulls_first(), F.col("time").asc()]
    numbered = number_rows(points, order, "position")
    return numbered.select("position", "measurement", "field", "word", "time", "value")


def points_line_protocol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored point as one line of line protocol, with its identity columns."""
    points = points_current_values(spark, base_dir)
    line = lineproto.line(
        F.col("measurement"),
        F.col("field"),
        lineproto.float_text(F.col("value")),
        F.col("time"),
        "word",
        F.col("word"),
    )
    return points.select("measurement", "field", "word", "time", line.alias("line"))


def point_rewrites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points written more than once with different values: what the store overwrote.

    One row per point with its number of writes, distinct values, the range
    of values and the first and last receive time.  Writes are first reduced
    to one row per (point, value), so a point written many times costs one
    partial row per task.
    """
    writes = read_table(spark, base_dir, "point_writes").withColumn("time", F.coalesce("time", "written"))
    per_value = writes.groupBy(*SERIES, "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("written").alias("w0"), F.max("written").alias("w1")
    )
    per_point = per_value.groupBy(*SERIES).agg(
        F.sum("n").cast("bigint").alias("writes"),
        F.count(F.lit(1)).alias("values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min("w0").alias("first_written"),
        F.max("w1").alias("last_written"),
    )
    return per_point.where(F.col("values") > 1).select(
        "measurement", "field", "word", "time", "writes", "values",
        "min_value", "max_value", "first_written", "last_written",
    )


def points_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored points rolled up per series and minute: count, mean, minimum, maximum and last value.

    The rollup a dashboard reads instead of raw points; it aggregates
    partially before the shuffle, and ``last`` is the value at the latest
    time of the minute.
    """
    stored = points_current_values(spark, base_dir)
    minute = F.date_trunc("minute", "time").alias("minute")
    return stored.groupBy("measurement", "field", "word", minute).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.max_by("value", "time").alias("last"),
    )


def point_series_gaps(spark: SparkSession, base_dir: str, min_gap_seconds: int = 600) -> DataFrame:
    """Periods longer than ``min_gap_seconds`` without any stored point, per series.

    One row per gap: the series, the last point before it, the next point
    after it and the gap in seconds.  The next point is found by a chunked
    scan (one chunk per day of point time), so a dense series is spread over
    many tasks.
    """
    stored = points_current_values(spark, base_dir).select(*SERIES, F.unix_micros("time").alias("_us"))
    day_us = 86_400 * 1_000_000
    stepped = next_in_order(stored, ["measurement", "word", "field"], "_us", "_next_us", chunk=day_us)
    gaps = stepped.where(F.col("_next_us") - F.col("_us") > F.lit(min_gap_seconds * 1_000_000))
    return gaps.select(
        "measurement",
        "field",
        "word",
        F.col("time").alias("last_before"),
        F.timestamp_micros("_next_us").alias("next_after"),
        ((F.col("_next_us") - F.col("_us")) / 1_000_000).alias("gap_seconds"),
    )


def points_on_grid(spark: SparkSession, base_dir: str, step_seconds: int = 600) -> DataFrame:
    """Every series on one regular grid of times, the last known value carried forward.

    Each point fills the grid times from its own up to the next point of its
    series, so a long gap needs no look back, and a long series is spread over
    many tasks.  A series starts at its first point and ends at its last.
    """
    stored = points_current_values(spark, base_dir).select(*SERIES, "value", F.unix_micros("time").alias("_us"))
    stepped = next_in_order(stored, ["measurement", "word", "field"], "_us", "_next", chunk=86_400 * 1_000_000)
    step = F.lit(step_seconds * 1_000_000)
    first = F.col("_us") + F.pmod(-F.col("_us"), step)
    last = F.coalesce(F.col("_next") - 1, F.col("_us"))
    filled = stepped.where(first <= last).withColumn("_grid", F.explode(F.sequence(first, last, step)))
    return filled.select(
        "measurement", "field", "word", F.timestamp_micros("_grid").alias("time"), "value", F.col("time").alias("point_time")
    )


def point_limit_incidents(
    spark: SparkSession, base_dir: str, measurement: str = "cpu-temp", limit: float = 50.0
) -> DataFrame:
    """Periods in which the values of a series stayed above ``limit``, however long the pauses between its points.

    A point belongs to the incident named by how many points at or below the
    limit came before it.  That count runs over a day of points in one task and
    is carried from day to day, so an incident may last for many.
    """
    stored = points_current_values(spark, base_dir).where(F.col("measurement") == measurement)
    marked = stored.select(
        "field", "word", "time", "value", F.unix_micros("time").alias("_us"), F.when(F.col("value") > limit, 0).otherwise(1).alias("_calm")
    )
    day = F.floor(F.col("_us") / (86_400 * 1_000_000))
    counted = segmented_running(marked, ["field", "word"], "_us", "_calm", "_before", day)
    return counted.where("_calm = 0").groupBy("field", "word", "_before").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count("*").alias("points"), F.max("value").alias("peak")
    ).drop("_before")


# DuckDB SQL stating the results of the point jobs.
POINTS_CURRENT_VALUES_SQL = """
WITH timed AS (SELECT measurement, field, word, coalesce("time", written) AS "time", value, written FROM point_writes),
ranked AS (SELECT *, row_number() OVER (PARTITION BY measurement, word, field, "time"
                                        ORDER BY written DESC, value DESC) AS rn FROM timed)
SELECT measurement, field, word, "time", value, written FROM ranked WHERE rn = 1
"""

POINTS_LAST_DAY_SERIES_SQL = f"""
SELECT row_number() OVER (ORDER BY field, word NULLS FIRST, "time")::BIGINT AS position,
       measurement, field, word, "time", value
FROM ({POINTS_CURRENT_VALUES_SQL})
WHERE measurement = 'sine-wave'
  AND "time" >= TIMESTAMPTZ '2024-03-14 00:00:00+00' AND "time" < TIMESTAMPTZ '2024-03-15 00:00:00+00'
"""

POINT_REWRITES_SQL = """
WITH w AS (SELECT measurement, field, word, coalesce("time", written) AS "time", value, written FROM point_writes)
SELECT measurement, field, word, "time", count(*)::BIGINT AS writes, count(DISTINCT value)::BIGINT AS "values",
       min(value) AS min_value, max(value) AS max_value, min(written) AS first_written, max(written) AS last_written
FROM w GROUP BY measurement, field, word, "time" HAVING count(DISTINCT value) > 1
"""

POINTS_PER_MINUTE_SQL = f"""
SELECT measurement, field, word, date_trunc('minute', "time") AS minute, count(*)::BIGINT AS points,
       avg(value) AS mean, min(value) AS "min", max(value) AS "max", arg_max(value, "time") AS "last"
FROM ({POINTS_CURRENT_VALUES_SQL}) GROUP BY ALL
"""

POINT_SERIES_GAPS_SQL = f"""
WITH stepped AS (
  SELECT measurement, field, word, "time",
         lead("time") OVER (PARTITION BY measurement, word, field ORDER BY "time") AS next_after
  FROM ({POINTS_CURRENT_VALUES_SQL}))
SELECT measurement, field, word, "time" AS last_before, next_after,
       (epoch_us(next_after) - epoch_us("time")) / 1000000.0 AS gap_seconds
FROM stepped WHERE epoch_us(next_after) - epoch_us("time") > 600000000
"""

POINTS_ON_GRID_SQL = f"""
WITH stepped AS (
  SELECT measurement, field, word, "time", value, epoch_us("time") AS us,
         lead(epoch_us("time")) OVER (PARTITION BY measurement, word, field ORDER BY "time") AS next_us
  FROM ({POINTS_CURRENT_VALUES_SQL})),
filled AS (
  SELECT *, unnest(range((us + 599999999) // 600000000 * 600000000, coalesce(next_us, us + 1), 600000000)) AS grid FROM stepped)
SELECT measurement, field, word, make_timestamptz(grid) AS "time", value, "time" AS point_time FROM filled
"""

POINT_LIMIT_INCIDENTS_SQL = f"""
WITH counted AS (
  SELECT field, word, "time", value,
         count(*) FILTER (WHERE value <= 50) OVER (PARTITION BY field, word ORDER BY "time") AS calm_before
  FROM ({POINTS_CURRENT_VALUES_SQL}) WHERE measurement = 'cpu-temp')
SELECT field, word, min("time") AS start_time, max("time") AS end_time, count(*)::BIGINT AS points, max(value) AS peak
FROM counted WHERE value > 50 GROUP BY field, word, calm_before
"""
