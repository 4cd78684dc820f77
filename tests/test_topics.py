"""Message-log jobs against DuckDB SQL over the same tables, plus decoder edge cases."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from rivulet.operators import messages
from rivulet.plans import topics

CASES = [
    ("topic_records_decoded", topics.TOPIC_RECORDS_DECODED_SQL),
    ("topic_records_formatted", topics.TOPIC_RECORDS_FORMATTED_SQL),
    ("topic_key_counts", topics.TOPIC_KEY_COUNTS_SQL),
    ("topic_latest_by_key", topics.TOPIC_LATEST_BY_KEY_SQL),
    ("topic_partition_summary", topics.TOPIC_PARTITION_SUMMARY_SQL),
    ("late_records", topics.LATE_RECORDS_SQL),
    ("ints_over_50", topics.INTS_OVER_50_SQL),
    ("int_value_counts", topics.INT_VALUE_COUNTS_SQL),
    ("int_pair_sums", topics.INT_PAIR_SUMS_SQL),
    ("sine_records_to_points", topics.SINE_RECORDS_TO_POINTS_SQL),
    ("timed_sine_to_points", topics.TIMED_SINE_TO_POINTS_SQL),
    ("topic_lines_word_count_per_batch", topics.TOPIC_LINES_WORD_COUNT_PER_BATCH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_mid, name, sql):
    assert_same(getattr(topics, name)(spark, sf_mid), duck(sf_mid), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(topics, name)(spark, odd_dir), duck(odd_dir), sql)


def _envelopes(spark, payloads, topic):
    rows = [(None, p, topic, 0, i, None, 0) for i, p in enumerate(payloads)]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    return spark.createDataFrame(rows, schema)


def test_integer_rule(spark):
    # Made-up payloads, including damaged ones, for the integer rule.
    payloads = [b"50", b"51", b" 51 ", b"+51", b"051", b"51.0", b"x", b"", b"5_1", b"9" * 20, b"-3", b"4\xff", None]
    got = messages.decode_integers(_envelopes(spark, payloads, "rnd-int")).orderBy("offset").collect()
    assert [r.number for r in got] == [50, 51, 51, 51, 51, None, None, None, None, None, -3, None, None]
    assert [r.reason is None for r in got] == [True] * 5 + [False] * 5 + [True, False, False]


def test_int_array_rule(spark):
    # Made-up payloads, including damaged JSON, for the integer-array rule.
    payloads = [
        b'[{"randomInt":3},{"randomInt":4}]', b"oops", b"", b"[]", b"{}", b'{"randomInt":3}', b"7", b"null",
        b'"a"', b"[1]", b'[{"randomInt":3},{}]', b'[{"randomInt":"3"}]', b"[{'randomInt':1}]",
        b'[{"randomInt":1}] x', b'[{"randomInt":1.5}]', b'[{"randomInt":1}] []', b'[{"randomInt":1e2}]',
        b'[{"randomInt": 2, "other": "x"}]', b'[{"randomInt":1}]]',
    ]
    got = messages.decode_int_arrays(_envelopes(spark, payloads, "int-pairs")).orderBy("offset").collect()
    valid = {r.offset: r.total for r in got if r.reason is None}
    assert valid == {0: 7, 17: 2}


def test_timed_value_rule(spark):
    # Made-up payloads, including damaged JSON and impossible dates, for the timed-value rule.
    payloads = [
        b'{"time": "2021-03-01 10:00:00.250000", "sin": 0.0}',
        b'{"time": "2021-03-01 10:00:01.5", "sin": "4.5"}',
        b'{"time": "2021-03-01 10:00:01", "sin": -1, "unit": "mV"}',
        b'{"time": "2021-03-01T10:00:01.5", "sin": 1}',
        b'{"time": "2021-02-30 10:00:01", "sin": 1}',
        b"{'time': '2021-03-01 10:00:01', 'sin': 1}",
        b'{"time": "2021-03-01 10:00:01"}',
        b'{"time": "2021-03-01 10:00:01", "sin": 1e400}',
        b'{"time": "2021-03-01 10:00:01", "sin": null}',
    ]
    got = messages.decode_timed_values(_envelopes(spark, payloads, "sine-json")).orderBy("offset")
    rows = got.select("offset", F.date_format("time", "HH:mm:ss.SSSSSS").alias("t"), "number", "reason").collect()
    valid = {r.offset: (r.t, r.number) for r in rows if r.reason is None}
    assert valid == {0: ("10:00:00.250000", 0.0), 1: ("10:00:01.500000", 4.5), 2: ("10:00:01.000000", -1.0)}


def test_quarantine_is_complement_of_valid(spark, sf_mid):
    rejected = topics.payload_quarantine(spark, sf_mid)
    assert rejected.where(F.col("reason").isNull()).count() == 0
    n_ints = topics.int_value_counts(spark, sf_mid).agg(F.sum("records")).first()[0]
    n_rejected_ints = rejected.where(F.col("topic") == "rnd-int").count()
    distinct_ints = topics._records(spark, sf_mid, "rnd-int").count()
    assert n_ints + n_rejected_ints == distinct_ints


def test_quantiles_bracket_ranks(spark, sf_mid):
    row = topics.sine_value_quantiles(spark, sf_mid).first()
    values = sorted(r.value for r in topics.sine_points(spark, sf_mid).collect())
    assert row.n == len(values)
    for q, est in [(0.01, row.p01), (0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)]:
        le = sum(1 for v in values if v <= est) / len(values)
        lt = sum(1 for v in values if v < est) / len(values)
        assert lt - 0.01 <= q <= le + 0.01
        assert est in values


def test_the_last_of_repeated_keys_counts(spark):
    from rivulet.functions.decode import parse_json_fields
    from rivulet.sources.tables import pin_settings

    pin_settings(spark)
    # Text made up for the test.
    df = spark.createDataFrame([('{"a": 1, "b": 2, "a": 3}',), ('{"a": 1} {"a": 2}',)], "text string")
    assert [r.a for r in df.select(parse_json_fields("text", "a int")["a"].alias("a")).collect()] == [3, None]
