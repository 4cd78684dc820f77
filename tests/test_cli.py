"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from rivulet.__main__ import job_names, main


def test_lists_every_job_module():
    names = job_names()
    for expected in ["topics.payload_quarantine", "words.top_words", "people.people_names", "sockets.socket_lines_echo"]:
        assert expected in names
    assert "people.land_people" not in names


def test_writes_a_result(spark, sf_small):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    main(["text_files.text_word_count", sf_small, "--out", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("word").distinct().count() > 0
