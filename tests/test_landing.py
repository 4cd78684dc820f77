"""Exactly-once landing across a stop and a restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile
from pyspark.sql import functions as F
from rivulet.sources.tables import RECORD_KEYS

KEYS = RECORD_KEYS["shard_records"]


def _stage(spark, source, folder, parts):
    """Write the given row groups of ``source`` as successive files of a landed table folder."""
    table = os.path.join(folder, "shard_records.parquet")
    for n, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{n}"))
        produced = [f for f in os.listdir(os.path.join(folder, f"part-{n}")) if f.endswith(".parquet")][0]
        os.makedirs(table, exist_ok=True)
        os.replace(os.path.join(folder, f"part-{n}", produced), os.path.join(table, f"part-{n:03d}.parquet"))
        os.utime(os.path.join(table, f"part-{n:03d}.parquet"), (1_700_000_000 + n, 1_700_000_000 + n))
    return folder


def test_watched_directory_streams_only_files_since_the_cutoff(spark):
    from rivulet.plans.landing import files_since
    from rivulet.sources.streams import text_file_stream
    from rivulet.streaming.runner import run_available

    folder = tempfile.mkdtemp(prefix="watched-")
    # Made-up files: one landed before the cut-off, one after, one empty line kept.
    for name, lines, stamp in [("old.txt", ["old line"], 1_709_856_000 - 60), ("new.txt", ["new line", "", "last"], 1_709_856_000)]:
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write("\n".join(lines))
        os.utime(path, (stamp, stamp))
    out = tempfile.mkdtemp(prefix="watched-out-")
    lines = files_since(text_file_stream(spark, folder), "2024-03-08 00:00:00")
    run_available(lines, f"{out}/ckpt", path=f"{out}/table")
    got = sorted((os.path.basename(r.path), r.value) for r in spark.read.parquet(f"{out}/table").collect())
    assert got == [("new.txt", ""), ("new.txt", "last"), ("new.txt", "new line")]


def test_agent_folder_stream_keeps_bodies(spark):
    import json

    from rivulet.sources.streams import agent_event_stream
    from rivulet.streaming.runner import run_available

    folder = tempfile.mkdtemp(prefix="agent-")
    # Made-up agent events: headers of every kind, an empty body, one event delivered twice.
    events = [
        {"headers": {"timestamp": "1709251200000", "host": "h1"}, "body": "to be"},
        {"headers": {}, "body": ""},
        {"headers": {"timestamp": "not-a-time"}, "body": "or"},
        {"headers": {"timestamp": "1709251200000", "host": "h1"}, "body": "to be"},
    ]
    with open(os.path.join(folder, "events-0.json"), "w") as fh:
        fh.write("\n".join(json.dumps(e) for e in events))
    out = tempfile.mkdtemp(prefix="agent-out-")
    run_available(agent_event_stream(spark, folder).select("body"), f"{out}/ckpt", path=f"{out}/table")
    assert sorted(r.body for r in spark.read.parquet(f"{out}/table").collect()) == ["", "or", "to be", "to be"]


def test_batch_folders_before_the_first_batch(spark):
    from rivulet.streaming.sinks import BatchFolders

    folders = BatchFolders(spark, tempfile.mkdtemp(prefix="none-") + "/never")
    empty = folders.read("partition int, offset bigint, total bigint")
    assert empty.count() == 0 and empty.columns == ["partition", "offset", "total", "batch"]


def test_each_batch_splits_into_kept_rows_and_quarantine(spark, sf_mid):
    from rivulet.operators import messages
    from rivulet.plans import topics
    from rivulet.streaming.quarantine import split_each_batch
    from rivulet.streaming.sinks import BatchFolders

    root = tempfile.mkdtemp(prefix="split-")
    kept, bad = BatchFolders(spark, f"{root}/kept"), BatchFolders(spark, f"{root}/bad")
    split = split_each_batch(messages.decode_integers, kept.write, bad.write, ["partition", "offset", "number"])
    batch = messages.distinct_records(topics._log(spark, sf_mid, "rnd-int"))
    split(batch, 7)
    split(batch, 7)  # a re-run batch replaces its outputs
    rejected = topics.payload_quarantine(spark, sf_mid).where(F.col("topic") == "rnd-int")
    assert bad.read().drop("batch").exceptAll(rejected).count() == 0
    assert bad.read().count() == rejected.count()
    assert kept.read().count() + rejected.count() == batch.count()


def test_text_folders_are_named_by_interval_and_survive_a_replay(spark):
    from datetime import datetime, timezone

    from rivulet.streaming.sinks import IntervalFolders

    root = tempfile.mkdtemp(prefix="intervals-") + "/counts"
    folders, schema = IntervalFolders(spark, root), "batch_start timestamp, word string, count bigint"
    assert folders.read(schema).count() == 0
    first, second = (datetime(2024, 1, 1, 0, 0, s, tzinfo=timezone.utc) for s in (0, 5))
    # Counts made up for the test; the third batch brings a late file of the first five seconds.
    batches = [[(first, "a", 2), (first, "b", 1)], [(second, "a", 1)], [(first, "a", 4), (second, "", 3)]]
    for batch_id in (0, 1, 1, 2, 0):
        folders.write(spark.createDataFrame(batches[batch_id], schema), batch_id)
    assert sorted(n for n in os.listdir(root) if "=" in n) == ["interval=20240101T000000", "interval=20240101T000005"]
    assert len([n for n in os.listdir(f"{root}/interval=20240101T000000") if "=" in n]) == 2
    found = sorted((r.word, r["count"]) for r in folders.read(schema).collect())
    assert found == sorted((word, count) for own in batches for _, word, count in own)
