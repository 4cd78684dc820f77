"""Bounded-memory summaries: distinct counts, heavy hitters and quantiles.

All are Spark's built-in mergeable sketches, one of fixed size per task.
Sketches are merged in two levels, tasks into about ``fanout`` groups and then
the groups, so no single task merges one sketch per input split of a very
large input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _task_group(fanout: int) -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(fanout)).alias("_group")


def distinct_estimate(items: DataFrame, column: str, lg_k: int = 18, fanout: int = 1024) -> DataFrame:
    """One row: ``distinct`` (estimated distinct values of ``column``) and ``rows`` (exact row count).

    ``lg_k`` sets the sketch size, 2**lg_k registers; the relative standard
    error is about 1.04 / sqrt(2**lg_k), 0.2% for the default.  Null values
    are not counted as a value; the empty string is one.
    """
    # The sketch skips empty strings, so every value gets a character in front.
    value = F.concat(F.lit("="), F.col(column).cast("string"))
    per_group = items.groupBy(_task_group(fanout)).agg(
        F.hll_sketch_agg(value, lg_k).alias("_sketch"), F.count(F.lit(1)).alias("_rows")
    )
    merged = per_group.agg(F.hll_union_agg("_sketch").alias("_sketch"), F.sum("_rows").alias("rows"))
    return merged.select(F.hll_sketch_estimate("_sketch").alias("distinct"), F.col("rows").cast("bigint"))


def heavy_hitters(items: DataFrame, column: str, share: float, k: int, fanout: int = 1024) -> DataFrame:
    """``item, count``: items whose estimated count is at least ``share`` of all items.

    A sketch tracks ``k`` items; its estimates are off by at most about
    ``2.7 / k`` of all items.  Choose ``k`` so that this is below the margin
    the caller needs around ``share``.  Null items are ignored.
    """
    tracked = F.lit(k)
    per_group = items.where(F.col(column).isNotNull()).groupBy(_task_group(fanout)).agg(
        F.call_function("approx_top_k_accumulate", F.col(column), tracked).alias("_sketch"),
        F.count(F.lit(1)).alias("_rows"),
    )
    merged = per_group.agg(
        F.call_function("approx_top_k_combine", F.col("_sketch"), tracked).alias("_sketch"), F.sum("_rows").alias("_rows")
    ).where("_rows > 0")
    # No more than 1 / share items can hold that share; twice as many leave room for errors.
    top = F.call_function("approx_top_k_estimate", F.col("_sketch"), F.lit(min(k, math.ceil(2 / share))))
    return (
        merged.select(F.explode(top).alias("_top"), "_rows")
        .where(F.col("_top.count") >= F.lit(share) * F.col("_rows"))
        .select("_top.item", "_top.count")
    )


def quantile_estimates(values: DataFrame, column: str, shares: list[float], k: int = 2000, fanout: int = 1024) -> DataFrame:
    """One row: ``n`` (exact number of values) and ``q``, an array with a value of the input for each share.

    ``k`` sets the sketch size; the rank error is about 0.2% for the default.
    Without values ``n`` is 0 and ``q`` null.
    """
    known = values.where(F.col(column).isNotNull())
    per_group = known.groupBy(_task_group(fanout)).agg(
        F.kll_sketch_agg_double(column, k).alias("_sketch"), F.count(F.lit(1)).alias("_rows")
    )
    merged = per_group.agg(F.kll_merge_agg_double("_sketch", k).alias("_sketch"), F.sum("_rows").alias("_rows"))
    found = F.kll_sketch_get_quantile_double("_sketch", F.array(*map(F.lit, shares)))
    return merged.select(F.coalesce("_rows", F.lit(0)).cast("bigint").alias("n"), F.when(F.col("_rows") > 0, found).alias("q"))
