"""Word statistics over all text sources: exact counts against DuckDB, sketches against exact counts."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from rivulet.operators.sketches import heavy_hitters
from rivulet.plans import words as jobs


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_word_count_matches_duckdb(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(jobs.all_sources_word_count(spark, base), duck(base), jobs.ALL_SOURCES_WORD_COUNT_SQL)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_top_words_match_duckdb(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(jobs.top_words(spark, base), duck(base), jobs.TOP_WORDS_SQL)


def test_distinct_estimate_within_two_percent(spark, sf_mid):
    row = jobs.approx_distinct_words(spark, sf_mid).first()
    exact = jobs.all_sources_word_count(spark, sf_mid).agg(F.count(F.lit(1)), F.sum("count")).first()
    assert abs(row.distinct_words - exact[0]) <= 0.02 * exact[0]
    assert row.tokens == exact[1]


def test_heavy_hitters_bounds(spark, sf_mid):
    counts = {r.word: r["count"] for r in jobs.all_sources_word_count(spark, sf_mid).collect() if r.word != ""}
    total = sum(counts.values())
    got = {r.word: r["count"] for r in jobs.approx_top_words(spark, sf_mid).collect()}
    for word, n in counts.items():
        if n >= 0.006 * total:
            assert word in got
        if n < 0.004 * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.001 * total


def test_heavy_hitters_on_skewed_partitions(spark):
    # Made-up tokens: one item holds a third of all rows, many rare items fill the rest.
    rows = [("hot",)] * 3000 + [(f"w{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "item string").repartition(5)
    got = {r.item: r["count"] for r in heavy_hitters(df, "item", 0.05, k=50).collect()}
    assert set(got) == {"hot"}
    assert 3000 - 9000 / 51 <= got["hot"] <= 3000


def test_distinct_estimate_on_a_dominant_value(spark):
    from rivulet.operators.sketches import distinct_estimate

    # Made-up items: one value holds a third of the rows, the rest are distinct.
    df = spark.range(0, 30000, 1, 12).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("item")
    )
    row = distinct_estimate(df, "item", fanout=4).first()
    assert row.rows == 30000
    assert abs(row.distinct - 20001) <= 0.01 * 20001
