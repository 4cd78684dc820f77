"""Tick jobs: generators, rate-stream sinks and the sine round trip."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from rivulet.functions.signals import sine, triangle
from rivulet.operators import signals
from rivulet.plans import ticks as jobs

CASES = [
    ("ticks_echo", jobs.TICKS_ECHO_SQL),
    ("ticks_even_values", jobs.TICKS_EVEN_VALUES_SQL),
    ("ticks_even_to_keyed_table", jobs.TICKS_EVEN_TO_KEYED_TABLE_SQL),
    ("ticks_triangle_to_points", jobs.TICKS_TRIANGLE_TO_POINTS_SQL),
    ("sine_wave_end_to_end", jobs.SINE_WAVE_END_TO_END_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_mid, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_mid), duck(sf_mid), sql)


def test_triangle_fixed_points(spark):
    xs = [-1, 0, 1, 3, 7, 8, 15, 16, 29, 30]
    want = [-13 / 3, -5, -13 / 3, -3, -1 / 3, 1 / 3, 5, 13 / 3, -13 / 3, -5]
    df = spark.createDataFrame([(x,) for x in xs], "x long")
    got = [r.v for r in df.select(triangle("x").alias("v")).collect()]
    assert got == pytest.approx(want, abs=1e-6)


def test_sine_fixed_points(spark):
    df = spark.createDataFrame([(i,) for i in (0, 1, 2, 3, 10)], "i long")
    got = [round(r.v, 6) for r in df.select(sine("i").alias("v")).collect()]
    assert got == [0.0, 4.991671, 9.933467, 14.77601, 42.073549]


def _ticks(spark, n, partitions):
    return spark.range(0, n, 1, partitions).select(F.col("id").alias("value"), F.current_timestamp().alias("timestamp"))


def test_random_ints_ignore_partitioning_and_are_uniform(spark):
    n = 20000
    a = {r.i: r.payload for r in signals.random_int_messages(_ticks(spark, n, 1)).collect()}
    b = {r.i: r.payload for r in signals.random_int_messages(_ticks(spark, n, 7)).collect()}
    assert a == b
    values = [int(p) for p in a.values()]
    assert all(0 <= v < 100 and str(v) == a[i] for i, v in zip(a, values))
    counts = Counter(values)
    bound = 5 * math.sqrt(n * 0.0099)
    assert all(abs(counts[v] - n / 100) <= bound for v in range(100))


def test_int_pairs_are_two_independent_ints(spark):
    n = 20000
    rows = signals.int_pair_messages(_ticks(spark, n, 3)).collect()
    pairs = [[e["randomInt"] for e in json.loads(r.payload)] for r in rows]
    assert all(len(p) == 2 and all(0 <= v < 100 for v in p) for p in pairs)
    equal = sum(1 for a, b in pairs if a == b)
    assert abs(equal - n * 0.01) <= 5 * math.sqrt(n * 0.0099)


def test_sine_payload_round_trips(spark, sf_mid):
    rows = jobs.gen_sine_messages(spark, sf_mid).collect()
    assert rows and all(float(r.payload) == r.value for r in rows)
    assert all(r.value == 50 * math.sin(0.1 * r.i) or abs(r.value - 50 * math.sin(0.1 * r.i)) < 1e-9 for r in rows)


def test_timed_sine_payload_round_trips(spark, sf_mid):
    got = jobs.gen_timed_sine_messages(spark, sf_mid)
    ticks = spark.read.parquet(f"{sf_mid}/ticks.parquet")
    joined = got.join(ticks, got.i == ticks.value).select(
        "payload", "time", "sin", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("want")
    )
    for r in joined.collect():
        doc = json.loads(r.payload)
        assert set(doc) == {"time", "sin"}
        assert doc["time"] == r.time == r.want and len(r.time.split(".")[1]) == 6
        assert doc["sin"] == r.sin


def test_generators_publish_recorded_logs(spark, sf_small):
    got = jobs.gen_random_int_messages(spark, sf_small)
    assert got.count() == spark.read.parquet(f"{sf_small}/ticks.parquet").count()
