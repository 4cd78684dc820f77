"""Resolving a time-series store's write log into the points it holds.

A point is identified by measurement, word tag, field and time; a write
without a time takes the time it was received.  The store keeps the last
write of each point: the greatest ``written``, and among writes received
together the greater value.  Exact repeats collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.sources.points import SERIES


def current_points(writes: DataFrame) -> DataFrame:
    """``measurement, field, word, time, value, written``: one row per stored point.

    One aggregation on the point identity; the winning write is the maximum
    of (written, value), computed partially before the shuffle.
    """
    timed = writes.withColumn("time", F.coalesce("time", "written"))
    latest = timed.groupBy(*SERIES).agg(F.max(F.struct("written", "value")).alias("w"))
    return latest.select(
        "measurement", "field", "word", "time", F.col("w.value").alias("value"), F.col("w.written").alias("written")
    )
