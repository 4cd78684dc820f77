"""Segmented running aggregates against a brute force, with one hot group and tiny chunks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rivulet.operators.preview import number_rows


def _rows(seed=3):
    rng = random.Random(seed)
    rows = []
    for order in range(600):
        group = "hot" if order % 3 else f"g{rng.randrange(5)}"
        rows.append((group, order, rng.randrange(-50, 50)))
    return rows


def test_number_rows_is_dense_in_order(spark):
    rows = [(f"k{i % 13}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, i long").repartition(7)
    got = number_rows(df, [F.col("k"), F.col("i")], "n").collect()
    want = {key: n + 1 for n, key in enumerate(sorted(rows))}
    assert {(r.k, r.i): r.n for r in got} == want


def test_hot_word_running_sum_is_spread_over_tasks(spark):
    import datetime as dt

    from rivulet.operators.words import running_totals_per_interval

    # Made-up lines: the word "hot" fills most lines, one line per hour over twenty days.
    start = dt.datetime(2024, 3, 1)
    rows = [(start + dt.timedelta(hours=h), "hot hot cold" if h % 5 else "hot") for h in range(24 * 20)]
    lines = spark.createDataFrame(rows, "received timestamp, value string")
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals = running_totals_per_interval(lines, "received", 1)
        tasks = totals.where(F.col("word") == "hot").select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert tasks > 1
    last = totals.where(F.col("word") == "hot").agg(F.max("count")).first()[0]
    assert last == sum(2 if h % 5 else 1 for h in range(24 * 20))
