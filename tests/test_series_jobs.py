"""As-of joins, grids and incidents, against DuckDB SQL and brute force. Made-up rows fill the odd cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from oracle import assert_same, duck
from rivulet.plans import points, topics

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
WRITES = "measurement string, field string, value double, time timestamp, word string, written timestamp"


@pytest.mark.parametrize(
    "job,sql",
    [
        (topics.lines_with_last_reading, topics.LINES_WITH_LAST_READING_SQL),
        (points.points_on_grid, points.POINTS_ON_GRID_SQL),
        (points.point_limit_incidents, points.POINT_LIMIT_INCIDENTS_SQL),
    ],
)
def test_jobs_match_sql(spark, sf_mid, job, sql):
    assert assert_same(job(spark, sf_mid), duck(sf_mid), sql) > 0


@pytest.fixture()
def made_up_points(spark, tmp_path):
    """A series with runs over many days, gaps longer than a day, points on and between grid times."""
    rng = random.Random(2)
    rows, at = [], START - dt.timedelta(days=1)
    for _ in range(400):
        at += dt.timedelta(seconds=rng.choice([1, 300, 600, 3600, 200_000]))
        rows.append(("cpu-temp", "celsius", rng.choice([49.0, 50.0, 50.5, 60.0, 60.0]), at, rng.choice([None, "w"]), at))
    rows.append(("cpu-temp", "celsius", 70.0, START + dt.timedelta(seconds=1), "alone", START))
    spark.createDataFrame(rows, WRITES).write.parquet(str(tmp_path / "point_writes.parquet"))
    series: dict = {}
    for _, _, value, time, word, _ in rows:
        series.setdefault(word, []).append((time, value))
    return str(tmp_path), series


def test_grid_matches_brute_force(spark, made_up_points):
    folder, series = made_up_points
    expected, step = set(), dt.timedelta(minutes=10)
    for word, own in series.items():
        at = START - dt.timedelta(days=2)
        while at <= own[-1][0]:
            if at >= own[0][0]:
                expected.add((word, at, *max(p for p in own if p[0] <= at)[::-1]))
            at += step
    utc = dt.timezone.utc
    rows = points.points_on_grid(spark, folder).selectExpr("word", "unix_micros(time) t", "value", "unix_micros(point_time) p").collect()
    found = {(r.word, dt.datetime.fromtimestamp(r.t / 1e6, utc), r.value, dt.datetime.fromtimestamp(r.p / 1e6, utc)) for r in rows}
    assert found == expected and len(rows) == len(expected)


def test_incidents_match_brute_force(spark, made_up_points):
    folder, series = made_up_points
    expected = []
    for word, own in series.items():
        run: list = []
        for time, value in [*own, (None, 0.0)]:
            if value > 50:
                run.append((time, value))
            elif run:
                expected.append((word, int(run[0][0].timestamp()), int(run[-1][0].timestamp()), len(run), max(v for _, v in run)))
                run = []
    rows = points.point_limit_incidents(spark, folder).selectExpr("word", "unix_seconds(start_time)", "unix_seconds(end_time)", "points", "peak")
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(expected, key=repr)


def test_every_reading_is_accepted_or_rejected_once(spark, sf_small, tmp_path):
    found = topics.readings_to_table(spark, sf_small, str(tmp_path / "out"))
    records = spark.read.parquet(f"{sf_small}/topic_records.parquet").where("topic != 'text-lines'").dropDuplicates(["topic", "partition", "offset"])
    rejected = spark.read.parquet(str(tmp_path / "out" / "records")).where("outcome = 'rejected'")
    assert found.count() + rejected.count() == records.count()
    quarantined = topics.payload_quarantine(spark, sf_small).where("topic != 'text-lines'")
    assert rejected.select("topic", "partition", "offset").exceptAll(quarantined.select("topic", "partition", "offset")).count() == 0
    assert rejected.count() == quarantined.count()
    sums = topics.int_pair_sums(spark, sf_small).selectExpr("partition", "offset", "double(total) reading")
    assert found.where("topic = 'int-pairs'").select("partition", "offset", "reading").exceptAll(sums).count() == 0
    timed = found.where("topic = 'sine-json'").select("reading", "time").exceptAll(topics.timed_sine_to_points(spark, sf_small).select("value", "time"))
    assert timed.count() == 0
    again = topics.readings_to_table(spark, sf_small, str(tmp_path / "out"))
    assert again.count() == found.count()
