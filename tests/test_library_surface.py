"""Sources, column functions, UDF extension points and sinks on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rivulet.functions.decode import normalize_utc, parse_json_fields
from rivulet.functions.udfs import arrow_udf, flat_map_udtf, nondeterministic_udf
from rivulet.operators import messages
from rivulet.sources.files import scan_json, scan_range, scan_text
from rivulet.streaming.sinks import BatchPreview


def test_scan_json_people_array(spark):
    folder = tempfile.mkdtemp(prefix="people-")
    # Made-up people, with a missing age, an age of exactly 21 and an explicit null.
    people = [{"name": "Odile"}, {"name": "Tarek", "age": 44}, {"name": "Wanja", "age": 12},
              {"name": "Exact", "age": 21}, {"name": "Nul", "age": None}]
    with open(os.path.join(folder, "people.json"), "w") as fh:
        json.dump(people, fh, indent=2)
    df = scan_json(spark, folder)
    assert df.columns == ["age", "name"]
    rows = sorted((r.name, r.age) for r in df.collect())
    assert rows == sorted((p["name"], p.get("age")) for p in people)
    assert sorted(r.name for r in df.where(F.col("age") > 21).collect()) == ["Tarek"]
    plus = {r.name: r.a for r in df.select("name", (F.col("age") + 1).alias("a")).collect()}
    assert plus == {"Odile": None, "Tarek": 45, "Wanja": 13, "Exact": 22, "Nul": None}


def test_scan_text_and_range(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    # Made-up lines of text.
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("red kite\nand\na red boat")
    assert [r.value for r in scan_text(spark, folder).collect()] == ["red kite", "and", "a red boat"]
    small = scan_range(spark, 1, 10001, 4).select((F.col("value") - 1).alias("v")).where(F.col("v") < 10)
    assert sorted(r.v for r in small.collect()) == list(range(10))


def test_normalize_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 12, 0, 0),)], "t timestamp_ntz")
    got = df.select(F.date_format(normalize_utc("t", "Europe/Berlin"), "yyyy-MM-dd HH:mm:ss").alias("u")).first().u
    assert got == "2024-03-01 11:00:00"


def test_normalize_utc_in_another_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 12, 0, 0),)], "t timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        micros = df.select(F.unix_micros(normalize_utc("t", "Europe/Berlin")).alias("u")).first().u
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2024, 3, 1, 11, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_parse_json_fields_modes(spark):
    df = spark.createDataFrame([('{"time": "t", "sin": 1.5}',), ("{'time': 't'}",)], "s string")
    got = [r.f for r in df.select(parse_json_fields("s", "time string, sin double").alias("f")).collect()]
    assert got[0].sin == 1.5 and got[1] is None
    with pytest.raises(PySparkException):
        df.select(parse_json_fields("s", "time string, sin double", on_error="fail").alias("f")).collect()


def test_on_error_policies(spark):
    rows = [(None, b"51", "rnd-int", 0, 1, None, 0), (None, b"x", "rnd-int", 0, 2, None, 0)]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    decoded = messages.decode_integers(spark.createDataFrame(rows, schema))
    assert messages.apply_on_error(decoded, "drop").count() == 1
    assert messages.apply_on_error(decoded, "null").count() == 2
    with pytest.raises(PySparkException):
        messages.apply_on_error(decoded, "fail").collect()


def test_udf_extension_points(spark):
    df = spark.createDataFrame([("to be",), ("or",)], "line string")
    double_len = arrow_udf(lambda s: len(s) * 2, "int")
    assert [r.n for r in df.select(double_len("line").alias("n")).collect()] == [10, 4]
    counter = nondeterministic_udf(lambda: 7, "int")
    assert [r.c for r in df.select(counter().alias("c")).collect()] == [7, 7]
    words = flat_map_udtf(lambda line: ((w,) for w in line.split(" ")), "word string")
    assert sorted(r.word for r in words(F.lit("not to be")).collect()) == ["be", "not", "to"]


def test_batch_preview_shows_first_rows_and_more_flag(spark):
    shown = []
    preview = BatchPreview(n=2, order=[F.col("v")], show=shown.append)
    preview.write(spark.range(5).select(F.col("id").alias("v")), 3)
    assert shown == ["batch 3\n(0,)\n(1,)\n..."]


def test_shared_dir_comes_from_the_session(spark):
    from rivulet.session import run_dir, shared_dir

    root = shared_dir(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert run_dir(spark, "job").startswith(root + "/job-")
    assert run_dir(spark, "job") != run_dir(spark, "job")
