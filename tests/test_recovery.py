"""Stores and jobs after a crash, a replay and bad input."""

from __future__ import annotations

import os
import tempfile

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from rivulet.functions import lineproto
from rivulet.operators.messages import quarantine
from rivulet.operators.sketches import distinct_estimate
from rivulet.plans import sockets, ticks, topics
from rivulet.plans.agents import event_time
from rivulet.sources.keyed import KeyedTable
from rivulet.sources.points import PointStore, as_points


@pytest.fixture(params=["true", "false"])
def adaptive(spark, request):
    spark.conf.set("spark.sql.adaptive.enabled", request.param)
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_keyed_table_survives_an_unfinished_snapshot_and_a_replay(spark, adaptive):
    path = tempfile.mkdtemp(prefix="keyed-")
    table = KeyedTable(spark, keys=["k"], path=path)
    write = table.foreach_batch(compact_every=2)
    rows = [spark.createDataFrame([(i, i), (9, i)], "k int, v int") for i in range(3)]
    write(rows[0], 0)
    # What a crash while writing the snapshot leaves behind.
    os.makedirs(f"{path}/_snapshots/version={1:020d}/_temporary")
    expected = {(0, 0), (1, 1), (9, 1)}
    for _ in range(3):
        write(rows[1], 1)
        assert {tuple(r) for r in table.read().collect()} == expected
    os.makedirs(f"{path}/_snapshots/version={7:020d}/_temporary")
    write(rows[2], 2)
    assert {tuple(r) for r in table.read().collect()} == {(0, 0), (1, 1), (2, 2), (9, 2)}


def test_point_store_survives_an_unfinished_snapshot_and_a_replay(spark, adaptive):
    path = tempfile.mkdtemp(prefix="points-")
    store = PointStore(spark, path=path)
    write = store.foreach_batch(compact_every=2)
    ticks = spark.range(4).withColumn("time", F.timestamp_seconds("id"))
    points = as_points(ticks, "m", "f", F.col("id").cast("double"), F.col("time"))
    write(points, 0)
    os.makedirs(f"{path}/_snapshots/batch={1:020d}/_temporary")
    for _ in range(3):
        write(points.withColumn("value", F.col("value") + 1), 1)
        assert sorted(r.value for r in store.read().collect()) == [1.0, 2.0, 3.0, 4.0]


@pytest.mark.parametrize("job, topic", [(topics.sine_records_to_points, "sine-wave"), (topics.timed_sine_to_points, "sine-json")])
def test_point_jobs_keep_every_record_in_one_place(spark, sf_small, job, topic):
    out = tempfile.mkdtemp(prefix="sine-")
    written = job(spark, sf_small, out=out).count()
    log = spark.read.parquet(f"{sf_small}/topic_records.parquet").where(F.col("topic") == topic)
    rejected = {(r.partition, r.offset) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert rejected == {(r.partition, r.offset) for r in quarantine(log).collect()}
    assert written + len(rejected) == log.select("partition", "offset").distinct().count()


def test_agent_times_beyond_a_timestamp_are_null(spark):
    df = spark.createDataFrame([({"timestamp": t},) for t in ("9" * 18, "1709251200000", "x")], "headers map<string,string>")
    got = [r.n for r in df.select(F.date_trunc("minute", event_time()).isNull().alias("n")).collect()]
    assert got == [True, False, True]


def test_the_empty_word_is_a_word(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "item string")
    assert distinct_estimate(df, "item").first()[0] == 3


def test_a_backslash_does_not_swallow_the_next_character(spark):
    df = spark.createDataFrame([("end\\",)], "t string")
    assert df.select(lineproto.escape_key(F.col("t"))).first()[0] == "end\\\\"


def test_published_messages_are_there_for_others(spark, sf_small):
    log = tempfile.mkdtemp(prefix="log-") + "/topics"
    read = ticks.published_messages_read_back(spark, sf_small, log=log)
    n = spark.read.parquet(f"{sf_small}/ticks.parquet").count()
    assert {r.topic: r["count"] for r in read.groupBy("topic").count().collect()} == dict.fromkeys(
        ["rnd-int", "int-pairs", "sine-wave", "sine-json"], n
    )
    assert read.where("key is not null").count() == 0
    assert quarantine(spark.read.parquet(log)).count() == 0


@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
def test_socket_sessions_match_duckdb(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_same(sockets.socket_sessions(spark, base), duck(base), sockets.SOCKET_SESSIONS_SQL)
