"""Word counts of a live line stream, delivered per micro-batch to a sink.

These take a streaming frame of lines and run as continuous queries; the
jobs in ``rivulet.plans`` compute the same results from recorded streams by
event-time intervals.

* ``count_each_batch``: counts that restart in every micro-batch (stateless),
  tagged with the batch id.
* ``word_count`` under update output mode: the running totals of the words
  a batch changed; ``history_each_batch`` stores every such total under an
  id of (batch, word) and ``points_each_batch`` writes them as points at the
  batch time.  The batch time comes from ``current_timestamp()``, which a
  stream fixes per batch in its offset log, so a replayed batch writes the
  same points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.ids import row_id, with_row_id
from rivulet.operators.words import count_per_interval, totals_so_far, word_count
from rivulet.sources.keyed import KeyedTable
from rivulet.sources.points import PointStore, as_points

BatchWriter = Callable[[DataFrame, int], None]


def count_each_batch(write: BatchWriter, text_col: str = "value") -> BatchWriter:
    """A ``foreachBatch`` function counting the words of each micro-batch alone: ``word, count, batch_id``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write(word_count(batch, text_col).withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    return run


def running_totals(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Running word totals of a line stream, with the batch time as ``time``; start in update mode."""
    return word_count(lines, text_col).withColumn("time", F.current_timestamp())


def history_each_batch(table: KeyedTable) -> BatchWriter:
    """A ``foreachBatch`` function storing each changed total under an id of (batch id, word)."""

    def run(changed: DataFrame, batch_id: int) -> None:
        batch = F.lit(batch_id).cast("bigint")
        rows = changed.select("word", "count", batch.alias("batch_id"), row_id(batch, F.col("word")).alias("id"))
        table.upsert(rows, batch_id)

    return run


class IntervalHistory:
    """The running total of every word at the end of every interval that has it, whatever order lines come in.

    ``table`` is keyed on ``id``, which stands for an interval and a word, and
    on ``part``, the micro-batch.  Each micro-batch stores only what it counted
    itself, so none reads what others wrote, a late line adds to its own
    interval and a batch that runs again replaces its rows.  Totals are worked
    out on reading.
    """

    KEYS = ["id", "part"]

    def __init__(self, table: KeyedTable, time_col: str, seconds: int) -> None:
        self.table, self.time_col, self.seconds = table, time_col, seconds

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store the counts of one micro-batch."""
        counts = count_per_interval(batch, self.time_col, self.seconds)
        part = F.lit(batch_id).cast("bigint").alias("part")
        self.table.upsert(with_row_id(counts, "batch_start", "word").select("id", part, *counts.columns), batch_id)

    def read(self) -> DataFrame:
        """``batch_start, word, count, id``: the history as of the last micro-batch."""
        counts = self.table.read().groupBy("batch_start", "word").agg(F.sum("count").alias("count"))
        return totals_so_far(counts).select("batch_start", "word", "count", row_id(F.col("batch_start"), F.col("word")).alias("id"))


def points_each_batch(store: PointStore, measurement: str = "wordcount", field: str = "count") -> BatchWriter:
    """A ``foreachBatch`` function writing each changed total as an integer point tagged with its word."""

    def run(changed: DataFrame, batch_id: int) -> None:
        word = F.when(F.length("word") > 0, F.col("word"))
        points = as_points(changed, measurement, field, F.col("count").cast("bigint"), F.col("time"), word=word)
        store.write(points, batch_id)

    return run
