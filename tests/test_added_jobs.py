"""Monitoring jobs: duplicate landed files, topic throughput, point overwrites, shard summaries."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same, duck

from rivulet.plans import agents, landing, points, shards, sockets, topics

CASES = [
    (landing, "file_copies", landing.FILE_COPIES_SQL),
    (topics, "topic_throughput_per_minute", topics.TOPIC_THROUGHPUT_PER_MINUTE_SQL),
    (points, "point_rewrites", points.POINT_REWRITES_SQL),
    (shards, "shard_summary", shards.SHARD_SUMMARY_SQL),
    (points, "points_per_minute", points.POINTS_PER_MINUTE_SQL),
    (sockets, "socket_bursts", sockets.SOCKET_BURSTS_SQL),
    (shards, "shard_late_records", shards.SHARD_LATE_RECORDS_SQL),
    (topics, "topic_offset_gaps", topics.TOPIC_OFFSET_GAPS_SQL),
    (agents, "agent_host_activity", agents.AGENT_HOST_ACTIVITY_SQL),
    (points, "point_series_gaps", points.POINT_SERIES_GAPS_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_duckdb(spark, request, which, module, name, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(module, name)(spark, base), duck(base), sql)


def test_file_copies_on_made_up_files(spark):
    # Made-up landed files: c and d repeat a's numbered lines, b swaps them.
    t0 = dt.datetime(2024, 3, 1)
    rows = []
    for path, minute, lines in [("a", 0, ["x", "y"]), ("b", 5, ["y", "x"]), ("c", 9, ["x", "y"]), ("d", 7, ["x", "y"])]:
        for n, value in enumerate(lines, 1):
            rows.append((path, t0 + dt.timedelta(minutes=minute), n, value))
    df = spark.createDataFrame(rows, "path string, modified timestamp, line_no int, value string")
    files = landing.file_fingerprints(df)
    assert files.select("fingerprint").distinct().count() == 2


def test_shard_late_records_on_made_up_shard(spark):
    import tempfile

    # Made-up shard records: sequence 3 arrives before sequence 2, and 10 is numerically after 9.
    t0 = dt.datetime(2024, 3, 1)
    rows = [
        ("1", "s", "k", t0, b"a"),
        ("2", "s", "k", t0 + dt.timedelta(seconds=5), b"b"),
        ("3", "s", "k", t0 + dt.timedelta(seconds=2), b"c"),
        ("9", "s", "k", t0 + dt.timedelta(seconds=9), b"d"),
        ("10", "s", "k", t0 + dt.timedelta(seconds=8), b"e"),
        ("10", "s", "k", t0 + dt.timedelta(seconds=8), b"e"),
    ]
    schema = "sequence_number string, shard_id string, partition_key string, arrival timestamp, data binary"
    folder = tempfile.mkdtemp(prefix="shards-")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/shard_records.parquet")
    got = sorted((r.sequence_number, r.lateness_us) for r in shards.shard_late_records(spark, folder).collect())
    assert got == [("10", 1_000_000), ("3", 3_000_000)]


def test_gaps_add_up_to_the_partition_summary(spark, sf_mid):
    from pyspark.sql import functions as F

    gaps = topics.topic_offset_gaps(spark, sf_mid).groupBy("topic", "partition").agg(F.sum("missing").alias("m"))
    summary = topics.topic_partition_summary(spark, sf_mid)
    joined = summary.join(gaps, ["topic", "partition"], "left").select("missing", F.coalesce("m", F.lit(0)).alias("m"))
    assert joined.where(F.col("missing") != F.col("m")).count() == 0
    assert joined.agg(F.sum("m")).first()[0] > 0
