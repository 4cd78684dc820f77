"""The time-series store reader: slice planning, query text and answer parsing (no store needed)."""

from __future__ import annotations

import datetime as dt
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from rivulet.sources.point_reader import (
    PointsDataSource,
    flux_query,
    parse_points_csv,
    parse_rfc3339,
    time_slices,
)

UTC = dt.timezone.utc


def test_slices_cover_the_window_without_overlap():
    slices = time_slices("2024-03-14T00:00:00Z", "2024-03-15T00:00:00Z", 8)
    assert len(slices) == 8
    assert slices[0][0] == "2024-03-14T00:00:00.000000Z" and slices[-1][1] == "2024-03-15T00:00:00.000000Z"
    assert all(a[1] == b[0] for a, b in zip(slices, slices[1:]))
    assert time_slices("2024-03-15T00:00:00Z", "2024-03-14T00:00:00Z", 8) == []


def test_flux_query_filters_measurement():
    q = flux_query("b", "2024-03-14T00:00:00Z", "2024-03-15T00:00:00Z", [("measurement", ["sine-wave"])])
    assert q == ('from(bucket: "b") |> range(start: 2024-03-14T00:00:00Z, stop: 2024-03-15T00:00:00Z)'
                 ' |> filter(fn: (r) => r._measurement == "sine-wave")')


def test_rfc3339_fractions():
    assert parse_rfc3339("2024-03-14T00:00:01.123456789Z") == dt.datetime(2024, 3, 14, 0, 0, 1, 123456, UTC)
    assert parse_rfc3339("2024-03-14T00:00:01Z") == dt.datetime(2024, 3, 14, 0, 0, 1, 0, UTC)
    assert parse_rfc3339("2024-03-14T01:00:01.5+01:00") == dt.datetime(2024, 3, 14, 0, 0, 1, 500000, UTC)


def test_answer_parsing_spans_tables():
    # Made-up query answer: two tables, the second with a word tag.
    answer = (
        ",result,table,_start,_stop,_time,_value,_field,_measurement\n"
        ",_result,0,2024-03-14T00:00:00Z,2024-03-15T00:00:00Z,2024-03-14T00:00:01.5Z,4.99,value,sine-wave\n"
        "\n"
        ",result,table,_start,_stop,_time,_value,_field,_measurement,word\n"
        ",_result,1,2024-03-14T00:00:00Z,2024-03-15T00:00:00Z,2024-03-14T00:00:02Z,3,count,wordcount,to\n"
    )
    rows = list(parse_points_csv(answer.splitlines()))
    assert rows == [
        ("sine-wave", "value", None, 4.99, dt.datetime(2024, 3, 14, 0, 0, 1, 500000, UTC)),
        ("wordcount", "count", "to", 3.0, dt.datetime(2024, 3, 14, 0, 0, 2, 0, UTC)),
    ]


def test_source_plans_one_partition_per_slice(spark):
    spark.dataSource.register(PointsDataSource)
    source = PointsDataSource({"start": "2024-03-14T00:00:00Z", "stop": "2024-03-15T00:00:00Z", "slices": "6"})
    assert len(source.reader(None).partitions()) == 6
    df = spark.read.format("points").option("url", "http://store").option("org", "o").option("token", "t")
    assert df is not None


def _echo(options, query):
    """A stand-in for the store: one made-up point a query, with the query as its word."""
    quoted = query.replace('"', '""')
    return ["_time,_value,_field,_measurement,word", f'2024-03-14T00:00:00Z,1,value,m,"{quoted}"']


def test_filters_reach_the_store(spark):
    class Echo(PointsDataSource):
        ask = staticmethod(_echo)

        @classmethod
        def name(cls):
            return "points_echo"

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(Echo)
    points = spark.read.format("points_echo").options(bucket="b", slices="2").load()
    day = points.where("time >= timestamp'2024-03-14 00:00:00' and time <= timestamp'2024-03-14 00:00:01.999999'")
    found = day.where(F.col("measurement") == "a${b}").where("field in ('é', 'value') and value > 0").select("word", "value").collect()
    tags = r' |> filter(fn: (r) => r._measurement == "a\${b}") |> filter(fn: (r) => r._field == "é" or r._field == "value")'
    edges = [f"2024-03-14T00:00:0{i}.000000Z" for i in range(3)]
    assert {r.word for r in found} == {f'from(bucket: "b") |> range(start: {a}, stop: {b}){tags}' for a, b in zip(edges, edges[1:])}
    assert day.where("value > 1").count() == 0
    assert day.where("time < timestamp'2024-03-13 00:00:00'").count() == 0
    with pytest.raises(Exception, match="give start and stop"):
        points.where("measurement = 'a'").collect()


def test_store_settings_from_an_ini_file(spark):
    import os
    import tempfile

    from rivulet.sources.points import PointStore

    path = os.path.join(tempfile.mkdtemp(prefix="ini-"), "store.ini")
    with open(path, "w") as fh:
        # Made-up connection settings; no such store exists.
        fh.write("[influx2]\nurl=http://store.invalid:8086\norg=team\ntoken = not-a-real-token\n")
    store = PointStore.from_config(spark, path, bucket="metrics")
    assert (store.url, store.org, store.bucket, store.token) == ("http://store.invalid:8086", "team", "metrics", "not-a-real-token")
    assert store.path is None


def test_point_store_compaction_keeps_stored_points(spark):
    import datetime as dt
    import tempfile

    from rivulet.sources.points import PointStore, as_points

    store = PointStore(spark, path=tempfile.mkdtemp(prefix="points-") + "/store")
    t = dt.datetime(2024, 3, 1)

    def batch(rows):
        df = spark.createDataFrame(rows, "v double, t timestamp")
        return as_points(df, "m", "f", F.col("v"), F.col("t"))

    store.write(batch([(1.0, t), (2.0, t + dt.timedelta(seconds=1))]), 0)
    store.write(batch([(5.0, t)]), 1)
    before = sorted((r.time, r.value) for r in store.read().collect())
    store.compact(1)
    assert sorted((r.time, r.value) for r in store.read().collect()) == before
    store.write(batch([(1.0, t), (2.0, t + dt.timedelta(seconds=1))]), 0)  # a replayed old batch
    store.write(batch([(7.0, t + dt.timedelta(seconds=1))]), 2)
    assert sorted(r.value for r in store.read().collect()) == [5.0, 7.0]
