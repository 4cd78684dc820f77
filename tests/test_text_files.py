"""Landed-text jobs: tokens, token rows and word counts."""

from __future__ import annotations

from oracle import assert_same, duck
from pyspark.sql import functions as F

from rivulet.functions.text import line_length, split_tokens
from rivulet.operators.words import word_count
from rivulet.plans import text_files


def test_split_edge_cases(spark):
    rows = [("a  b ",), ("",), ("a\tb",), ("A a,",), ("é😀",), (None,)]
    df = spark.createDataFrame(rows, "value string")
    got = df.select(split_tokens("value").alias("t"), line_length("value").alias("n")).collect()
    assert [r.t for r in got] == [["a", "", "b", ""], [""], ["a\tb"], ["A", "a,"], ["é😀"], None]
    assert [r.n for r in got] == [5, 0, 3, 4, 2, None]


def test_word_count_small_text(spark):
    df = spark.createDataFrame([("red kite",), ("and",), ("a red kite",)], "value string")
    got = {r.word: r["count"] for r in word_count(df).collect()}
    assert got == {"red": 2, "kite": 2, "and": 1, "a": 1}


def test_tokens_join_back_to_line(spark, sf_small):
    df = text_files.text_line_tokens(spark, sf_small)
    lines = spark.read.parquet(f"{sf_small}/file_lines.parquet")
    joined = df.join(lines, ["path", "line_no"]).where(F.array_join("tokens", " ") != F.col("value"))
    assert joined.count() == 0


def test_word_count_matches_duckdb(spark, sf_mid):
    assert_same(text_files.text_word_count(spark, sf_mid), duck(sf_mid), text_files.TEXT_WORD_COUNT_SQL)


def test_token_rows_match_duckdb(spark, sf_small):
    assert_same(text_files.text_token_rows(spark, sf_small), duck(sf_small), text_files.TEXT_TOKEN_ROWS_SQL)


def test_line_tokens_match_duckdb(spark, sf_small):
    assert_same(text_files.text_line_tokens(spark, sf_small), duck(sf_small), text_files.TEXT_LINE_TOKENS_SQL)
