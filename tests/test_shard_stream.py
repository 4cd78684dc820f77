"""The sharded stream reader with a client, and the dedupe that keeps ranges of offsets.

All records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from oracle import assert_same, duck

from rivulet.plans import shards
from rivulet.sources.shards import ShardReader


def _records(shard: str, numbers: range) -> pa.Table:
    when = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        {"sequence_number": f"{n:020d}", "shard_id": shard, "partition_key": "p", "arrival": when, "data": b"\xff%d" % n} for n in numbers
    ]
    schema = pa.schema([(c, pa.string()) for c in ("sequence_number", "shard_id", "partition_key")])
    return pa.Table.from_pylist(rows, schema.append(pa.field("arrival", pa.timestamp("us", "UTC"))).append(pa.field("data", pa.binary())))


def test_one_partition_for_each_shard_with_news():
    reader = ShardReader(client=None)
    planned = reader.partitions({"a": "9", "b": "5"}, {"a": "10", "b": "5", "c": "1"})
    assert [(p.shard_id, p.after, p.upto) for p in planned] == [("a", "9", "10"), ("c", None, "1")]


def test_job_lands_the_recorded_shards(spark, sf_small):
    assert assert_same(shards.shard_stream_ingest(spark, sf_small), duck(sf_small), shards.SHARD_RECORDS_INGEST_SQL) > 0
