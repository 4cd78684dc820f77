"""Socket-line jobs against DuckDB SQL, plus the three readings of a streaming word count."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from rivulet.sources.files import finished_folders
from rivulet.operators.words import word_count
from rivulet.plans import sockets as jobs
from rivulet.sources.keyed import KeyedTable
from rivulet.streaming.runner import run_available

CASES = [
    ("socket_lines_echo", jobs.SOCKET_LINES_ECHO_SQL),
    ("socket_line_lengths", jobs.SOCKET_LINE_LENGTHS_SQL),
    ("socket_word_count_per_batch", jobs.SOCKET_WORD_COUNT_PER_BATCH_SQL),
    ("socket_running_word_count", jobs.SOCKET_RUNNING_WORD_COUNT_SQL),
    ("socket_current_word_counts", jobs.SOCKET_CURRENT_WORD_COUNTS_SQL),
    ("socket_word_count_changes", jobs.SOCKET_WORD_COUNT_CHANGES_SQL),
    ("socket_word_count_points", jobs.SOCKET_WORD_COUNT_POINTS_SQL),
    ("socket_lines_preview_per_batch", jobs.SOCKET_LINES_PREVIEW_PER_BATCH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_duckdb(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, base), duck(base), sql)


def test_replayed_history_batch_adds_no_rows(spark, sf_small):
    from rivulet.functions.ids import row_id

    changes = jobs.socket_word_count_changes(spark, sf_small)
    history = changes.withColumn("id", row_id(F.col("batch_start"), F.col("word")))
    table = KeyedTable(spark, keys=["id"], path=tempfile.mkdtemp(prefix="history-") + "/t")
    table.upsert(history, version=0)
    once = sorted(table.read().collect(), key=lambda r: r.id)
    table.upsert(history, version=1)
    assert sorted(table.read().collect(), key=lambda r: r.id) == once


def test_history_is_the_same_in_one_batch_and_in_several(spark):
    from datetime import datetime, timedelta, timezone

    from rivulet.sources.tables import SOCKET_LINES
    from rivulet.streaming.word_counts import IntervalHistory

    # Lines made up for the test; the second second is cut by a file's end, and the last file comes late.
    base, start = tempfile.mkdtemp(prefix="lines-"), datetime(2024, 1, 1, tzinfo=timezone.utc)
    lines = [[(0, "red blue"), (1.0, "red")], [(1.5, "red green"), (2, "blue")], [(4.5, "red  red")], [(0.5, "red blue"), (3, "blue")]]
    files = [[(start + timedelta(seconds=after), text) for after, text in own] for own in lines]
    for rows in files:
        spark.createDataFrame(rows, SOCKET_LINES).coalesce(1).write.mode("append").parquet(f"{base}/socket_lines.parquet")
        time.sleep(1.1)
    expected = sorted(tuple(r) for r in jobs.socket_word_count_changes(spark, base).collect())
    for max_files in (None, 1):
        history = jobs.socket_word_count_history(spark, base, max_files)
        assert sorted(tuple(r)[:3] for r in history.collect()) == expected

    root = tempfile.mkdtemp(prefix="replay-")
    for order in ((0, 1, 1, 2, 2, 3), (3, 2, 1, 0, 0)):
        table = KeyedTable(spark, keys=IntervalHistory.KEYS, path=f"{root}/{order[0]}")
        history = IntervalHistory(table, "received", 1)
        for batch_id, at in enumerate(dict.fromkeys(order)):
            for _ in range(order.count(at)):
                history.write(spark.createDataFrame(files[at], SOCKET_LINES), batch_id)
        assert sorted(tuple(r)[:3] for r in history.read().collect()) == expected


def test_ids_after_an_aggregate_hash_each_row_once(spark):
    from rivulet.functions.ids import ROW_ID_NAMESPACE, row_id, with_row_id

    # Made-up keys: null, empty, repeated, and every possible variant digit among many.
    keys = [(None, None), (None, "~"), ("", ""), ("a|1:b", "ä 😀"), ("a|1:b", "ä 😀"), *((str(n), "x") for n in range(100))]
    counts = spark.createDataFrame(keys, "a string, b string").groupBy("a", "b").count()
    rows = with_row_id(counts, "a", "b")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("sha1(") == 1

    def expected(*parts):
        return str(uuid.uuid5(ROW_ID_NAMESPACE, "|".join("~" if p is None else f"{len(p)}:{p}" for p in parts)))

    assert rows.columns == ["a", "b", "count", "id"]
    assert sorted(r.id for r in rows.collect()) == sorted(expected(*key) for key in set(keys))
    assert all(r.id == expected(r.a, r.b) for r in rows.withColumn("id", row_id(F.col("a"), F.col("b"))).collect())


def test_history_ids_are_unique_and_stable(spark, sf_small):
    first = jobs.socket_word_count_history(spark, sf_small)
    second = jobs.socket_word_count_history(spark, sf_small)
    a = {(r.batch_start, r.word): r.id for r in first.collect()}
    b = {(r.batch_start, r.word): r.id for r in second.collect()}
    assert a == b and len(set(a.values())) == len(a)
    assert all(len(i) == 36 for i in a.values())


def _stage_batches(spark, folder, batches):
    """Write one text file per batch with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    for n, lines in enumerate(batches):
        path = os.path.join(folder, f"batch-{n:03d}.txt")
        with open(path, "w") as fh:
            fh.write("\n".join(lines))
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))


def _run_counts(spark, folder, checkpoint, mode, sink):
    stream = spark.readStream.option("maxFilesPerTrigger", "1").text(folder)
    run_available(word_count(stream), checkpoint, foreach_batch=sink, output_mode=mode)


def test_three_readings_of_streaming_word_count(spark):
    root = tempfile.mkdtemp(prefix="counts-")
    _stage_batches(spark, f"{root}/in", [["a b a"], ["b c"]])
    seen = {"complete": [], "update": []}
    for mode in seen:
        def grab(df, batch_id, mode=mode):
            seen[mode].append((batch_id, sorted((r.word, r["count"]) for r in df.collect())))
        _run_counts(spark, f"{root}/in", f"{root}/ckpt-{mode}", mode, grab)
    assert seen["complete"] == [(0, [("a", 2), ("b", 1)]), (1, [("a", 2), ("b", 2), ("c", 1)])]
    assert seen["update"] == [(0, [("a", 2), ("b", 1)]), (1, [("b", 2), ("c", 1)])]


def test_keyed_counts_continue_after_restart(spark):
    root = tempfile.mkdtemp(prefix="restart-")
    _stage_batches(spark, f"{root}/in", [["a b a"], ["b c"]])
    table = KeyedTable(spark, keys=["word"], path=f"{root}/table")
    _run_counts(spark, f"{root}/in", f"{root}/ckpt", "update", table.foreach_batch())
    time.sleep(0.01)
    _stage_batches(spark, f"{root}/more", [["a"]])
    os.replace(f"{root}/more/batch-000.txt", f"{root}/in/batch-002.txt")
    os.utime(f"{root}/in/batch-002.txt", (1_700_000_010, 1_700_000_010))
    _run_counts(spark, f"{root}/in", f"{root}/ckpt", "update", table.foreach_batch())
    got = {r.word: r["count"] for r in table.read().collect()}
    assert got == {"a": 3, "b": 2, "c": 1}


def test_replayed_batch_leaves_table_unchanged(spark):
    root = tempfile.mkdtemp(prefix="replay-")
    table = KeyedTable(spark, keys=["word"], path=f"{root}/table")
    batch = spark.createDataFrame([("a", 2), ("b", 1)], "word string, count long")
    table.upsert(batch, version=0)
    before = sorted(table.read().collect())
    table.upsert(batch, version=0)
    assert sorted(table.read().collect()) == before


def test_per_batch_counts_sum_to_running_totals(spark, sf_mid):
    per_batch = jobs.socket_word_count_per_batch(spark, sf_mid).groupBy("word").agg(F.sum("count").alias("n"))
    totals = jobs.socket_running_word_count(spark, sf_mid)
    diff = per_batch.join(totals, "word", "full").where(F.col("n").isNull() | F.col("count").isNull() | (F.col("n") != F.col("count")))
    assert diff.count() == 0


def test_live_word_count_sinks_over_three_batches(spark):
    from rivulet.sources.points import PointStore
    from rivulet.streaming.word_counts import count_each_batch, history_each_batch, points_each_batch, running_totals

    root = tempfile.mkdtemp(prefix="live-")
    _stage_batches(spark, f"{root}/in", [["a b a"], ["b c"], ["a"]])
    stream = spark.readStream.option("maxFilesPerTrigger", "1").text(f"{root}/in")

    per_batch = []
    run_available(stream, f"{root}/ckpt-t2", foreach_batch=count_each_batch(
        lambda df, _: per_batch.extend((r.batch_id, r.word, r["count"]) for r in df.collect())))
    assert sorted(per_batch) == [(0, "a", 2), (0, "b", 1), (1, "b", 1), (1, "c", 1), (2, "a", 1)]

    history = KeyedTable(spark, keys=["id"], path=f"{root}/history")
    run_available(running_totals(stream), f"{root}/ckpt-k5", foreach_batch=history_each_batch(history),
                  output_mode="update")
    rows = sorted((r.batch_id, r.word, r["count"]) for r in history.read().collect())
    assert rows == [(0, "a", 2), (0, "b", 1), (1, "b", 2), (1, "c", 1), (2, "a", 3)]

    store = PointStore(spark, path=f"{root}/points")
    run_available(running_totals(stream), f"{root}/ckpt-k7", foreach_batch=points_each_batch(store),
                  output_mode="update")
    written = store.written()
    assert written.count() == 5
    assert written.select("batch", "time").distinct().count() == 3


def test_console_sink_delivers_every_row(spark, sf_small):
    import contextlib
    import io

    from rivulet.sources.streams import recorded_stream

    out = tempfile.mkdtemp(prefix="console-")
    with contextlib.redirect_stdout(io.StringIO()):
        query = run_available(recorded_stream(spark, sf_small, "socket_lines"), f"{out}/ckpt", fmt="console")
    delivered = sum(p["numInputRows"] for p in query.recentProgress)
    assert delivered == spark.read.parquet(f"{sf_small}/socket_lines.parquet").count()


def test_compaction_keeps_the_table_and_prunes_old_versions(spark):
    root = tempfile.mkdtemp(prefix="compact-")
    table = KeyedTable(spark, keys=["word"], path=f"{root}/table")
    table.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "word string, count long"), version=0)
    table.upsert(spark.createDataFrame([("a", 2)], "word string, count long"), version=1,
                 deletes=spark.createDataFrame([("b",)], "word string"))
    table.compact(1)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 2)]
    # A replayed old batch is already in the snapshot and must not change the table.
    table.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "word string, count long"), version=0)
    table.upsert(spark.createDataFrame([("c", 5)], "word string, count long"), version=2)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 2), ("c", 5)]
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(version" in plan


def test_streaming_upserts_compact_as_they_go(spark):
    root = tempfile.mkdtemp(prefix="compact-stream-")
    _stage_batches(spark, f"{root}/in", [["a b a"], ["b c"], ["a"], ["d"]])
    table = KeyedTable(spark, keys=["word"], path=f"{root}/table")
    _run_counts(spark, f"{root}/in", f"{root}/ckpt", "update", table.foreach_batch(compact_every=2))
    assert {r.word: r["count"] for r in table.read().collect()} == {"a": 3, "b": 2, "c": 1, "d": 1}
    assert finished_folders(spark, f"{root}/table/_snapshots", "version") == [1, 3]


def test_three_readings_agree_on_random_batches(spark):
    import random

    from rivulet.streaming.sinks import Snapshot
    from rivulet.streaming.word_counts import count_each_batch

    rng = random.Random(17)
    # Made-up lines with tabs, accents, emoji, empty lines and repeated spaces.
    vocab = ["a", "A", "b,", "é", "😀", "x\ty", "", "  ", "word"]
    batches = [[" ".join(rng.choice(vocab) for _ in range(rng.randrange(0, 6))) for _ in range(rng.randrange(1, 8))]
               for _ in range(5)]
    root = tempfile.mkdtemp(prefix="readings-")
    _stage_batches(spark, f"{root}/in", batches)
    stream = spark.readStream.option("maxFilesPerTrigger", "1").text(f"{root}/in")

    per_batch = {}

    def add(df, _):
        for r in df.collect():
            per_batch[r.word] = per_batch.get(r.word, 0) + r["count"]

    run_available(stream, f"{root}/ckpt-t2", foreach_batch=count_each_batch(add))
    snapshot = Snapshot(spark, f"{root}/complete")
    run_available(word_count(stream), f"{root}/ckpt-t3", foreach_batch=snapshot.write, output_mode="complete")
    table = KeyedTable(spark, keys=["word"], path=f"{root}/update")
    run_available(word_count(stream), f"{root}/ckpt-t4", foreach_batch=table.foreach_batch(), output_mode="update")
    whole = word_count(spark.read.text(f"{root}/in"))

    expected = {r.word: r["count"] for r in whole.collect()}
    assert per_batch == expected
    assert {r.word: r["count"] for r in snapshot.read().collect()} == expected
    assert {r.word: r["count"] for r in table.read().collect()} == expected
