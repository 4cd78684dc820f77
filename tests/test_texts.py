"""Texts of all sources in one table, trending words and keywords of files, against DuckDB."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from oracle import assert_same, duck

from rivulet.operators.words import word_count
from rivulet.plans import texts as jobs
from rivulet.plans.words import all_sources_word_count
from rivulet.sources.tables import FILE_LINES


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name", ["text_sources_to_table", "trending_words", "file_keywords"])
def test_jobs_match_duckdb(spark, request, name, which):
    base = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, base), duck(base), getattr(jobs, f"{name.upper()}_SQL"))


def test_words_of_the_table_are_those_of_all_sources(spark, sf_small):
    texts = jobs.text_sources_to_table(spark, sf_small)
    assert set(word_count(texts, "text").collect()) == set(all_sources_word_count(spark, sf_small).collect())


def test_keywords_leave_out_words_of_every_file_and_break_ties_by_word(spark):
    # Files made up for the test; "all" is in each, and one file has no words.
    base, at = tempfile.mkdtemp(prefix="files-"), datetime(2024, 1, 1, tzinfo=timezone.utc)
    values = {"a": "all b a b", "b": "all c  é z", "c": "all " + " ".join(f"w{i:02d}" for i in range(12))}
    rows = [(path, at, 1, value) for path, value in values.items()]
    spark.createDataFrame(rows, FILE_LINES).write.parquet(f"{base}/file_lines.parquet")
    found = {}
    for r in jobs.file_keywords(spark, base).orderBy("path", "rank").collect():
        found.setdefault(r.path, []).append(r.word)
    assert found == {"a": ["b", "a"], "b": ["c", "z", "é"], "c": [f"w{i:02d}" for i in range(10)]}
