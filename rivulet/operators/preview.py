"""Previews and positions: the first rows of each group, and row numbers over a total order.

``first_per_group`` ranks with ``row_number() <= n + 1``; Catalyst turns that
filter into a partial group limit before the shuffle, so a group holding a
third of all rows sends at most ``n + 1`` rows per task, not the whole group.

``number_rows`` numbers rows 1..N in a global order without gathering them
in one task: rows are range-partitioned and sorted, every partition counts
its rows, and the small table of per-partition offsets (one row per
partition) is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import shared_dir


def first_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    n: int,
    position_col: str = "position",
    more_col: str = "more",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order_cols`` order, numbered from 1.

    ``more_col`` is true on every kept row of a group that has more than ``n`` rows.
    """
    ranked = df.withColumn(position_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)))
    kept = ranked.where(F.col(position_col) <= n + 1)
    more = F.max(position_col).over(Window.partitionBy(*group_cols)) > n
    return kept.withColumn(more_col, more).where(F.col(position_col) <= n).withColumn(
        position_col, F.col(position_col).cast("int")
    )


def number_rows(df: DataFrame, order_cols: list[Column], out_col: str = "position") -> DataFrame:
    """Adds ``out_col``: 1..N in ``order_cols`` order over the whole frame.

    The order should be total (ties get distinct, arbitrary numbers).  The
    sorted frame is checkpointed to the shared checkpoint folder so that the
    counts and the rows come from one and the same sort.
    """
    sorted_rows = df.orderBy(*order_cols).withColumn("_rowid", F.monotonically_increasing_id())
    shared_dir(df.sparkSession)
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_rowid"), 33)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_rowid").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = sorted_rows.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(out_col, F.col("_offset") + local + 1).drop("_rowid", "_part", "_offset")
