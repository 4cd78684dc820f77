"""Word counting over lines, for tables and streams alike.

A word is a token of the single-space split (see ``functions.text``): empty
tokens are words too, and nothing is folded.  Counting is a ``groupBy`` whose
partial aggregation runs before the shuffle, so a word that holds a third of
all tokens costs one partial row per task, not one row per token.

The three streaming readings of "word count" are all here: per batch
(``count_per_interval``: counts restart in every interval), running totals
emitted whole (``word_count`` under complete output mode) and running totals
emitted for changed words only (``running_totals_per_interval`` for recorded
streams, ``word_count`` under update output mode for live ones).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import split_tokens
from rivulet.operators.sequences import segmented_running


def token_rows(lines: DataFrame, text_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``pos`` (0-based) and ``word``.

    Null lines yield no rows.
    """
    keep = keep or []
    return lines.select(*keep, F.posexplode(split_tokens(text_col)).alias("pos", "word"))


def words(lines: DataFrame, text_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence with the ``keep`` columns and ``word``."""
    keep = keep or []
    return lines.select(*keep, F.explode(split_tokens(text_col)).alias("word"))


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``word, count``: occurrences of every word over all lines."""
    return words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def interval_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    if seconds == 1:
        return F.date_trunc("second", col)
    return F.window(col, f"{seconds} seconds").start


def count_per_interval(lines: DataFrame, time_col: str, seconds: int, text_col: str = "value") -> DataFrame:
    """``batch_start, word, count``: counts that restart in every interval of ``seconds``.

    Intervals are aligned to the epoch, so a recorded stream gives the same
    batches however it is replayed.
    """
    batched = lines.select(interval_start(time_col, seconds).alias("batch_start"), F.col(text_col))
    return (
        words(batched, text_col, keep=["batch_start"])
        .groupBy("batch_start", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def running_totals_per_interval(
    lines: DataFrame, time_col: str, seconds: int = 1, text_col: str = "value"
) -> DataFrame:
    """``batch_start, word, count``: for every interval and word seen in it, the total so far.

    The count is the word's occurrences over all lines up to the end of that
    interval: what an update-mode running count emits when each interval is
    one micro-batch.
    """
    return totals_so_far(count_per_interval(lines, time_col, seconds, text_col))


def totals_so_far(per_interval: DataFrame) -> DataFrame:
    """Running totals of counts that restart in every interval, one row per (``batch_start``, ``word``).

    The running sum per word is a segmented scan over days, so a word seen in
    every interval is summed by many tasks.
    """
    day = F.date_trunc("day", "batch_start")
    running = segmented_running(per_interval, ["word"], "batch_start", "count", "running", day, how="sum")
    return running.select("batch_start", "word", F.col("running").cast("bigint").alias("count"))
