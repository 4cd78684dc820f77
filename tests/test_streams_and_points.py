"""Point, agent, shard, landing-directory and topic-stream jobs against DuckDB SQL."""

from __future__ import annotations

import re

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from rivulet.plans import agents, landing, points, shards, topics

CASES = [
    (points, "points_current_values", points.POINTS_CURRENT_VALUES_SQL),
    (points, "points_last_day_series", points.POINTS_LAST_DAY_SERIES_SQL),
    (agents, "agent_event_bodies", agents.AGENT_EVENT_BODIES_SQL),
    (shards, "shard_records_ingest", shards.SHARD_RECORDS_INGEST_SQL),
    (shards, "shard_word_count_per_batch", shards.SHARD_WORD_COUNT_PER_BATCH_SQL),
    (landing, "dir_new_file_lines", landing.DIR_NEW_FILE_LINES_SQL),
    (landing, "dir_word_count_per_file", landing.DIR_WORD_COUNT_PER_FILE_SQL),
    (landing, "dir_word_count_preview", landing.DIR_WORD_COUNT_PREVIEW_SQL),
    (topics, "topic_records_ingest", topics.TOPIC_RECORDS_INGEST_SQL),
    (topics, "topic_lines_running_word_count", topics.TOPIC_LINES_RUNNING_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_duckdb(spark, request, which, module, name, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(module, name)(spark, base), duck(base), sql)


def unescape(text: str) -> str:
    return re.sub(r"\\([ ,=\\])", r"\1", text)


def _parse_line(line: str):
    """Parse one line of line protocol, undoing backslash escapes."""
    parts = re.split(r"(?<!\\) ", line)
    assert len(parts) == 3, line
    head, field, stamp = parts
    series = re.split(r"(?<!\\),", head)
    measurement = unescape(series[0])
    tag = None
    if len(series) > 1:
        key, value = re.split(r"(?<!\\)=", series[1], maxsplit=1)
        assert key == "word"
        tag = unescape(value)
    fkey, fval = re.split(r"(?<!\\)=", field, maxsplit=1)
    return measurement, tag, unescape(fkey), float(fval), int(stamp)


def test_line_protocol_round_trips(spark, odd_dir):
    rows = points.points_line_protocol(spark, odd_dir).withColumn("ns", F.unix_micros("time") * 1000)
    current = {
        (r.measurement, r.field, r.word, r.time): r.value for r in points.points_current_values(spark, odd_dir).collect()
    }
    for r in rows.collect():
        m, tag, field, value, ns = _parse_line(r.line)
        assert (m, field, ns) == (r.measurement, r.field, r.ns)
        assert tag == (r.word if r.word else None)
        assert value == current[(r.measurement, r.field, r.word, r.time)]


def test_agent_preview_keeps_first_ten(spark, sf_mid):
    got = agents.agent_event_bodies_preview(spark, sf_mid)
    per_batch = got.groupBy("batch_start").agg(F.max("position").alias("m"), F.count(F.lit(1)).alias("n"))
    assert per_batch.where((F.col("m") != F.col("n")) | (F.col("n") > 10)).count() == 0
