"""Plan shape: per-row jobs neither shuffle nor run Python; payloads are parsed once per wrapper."""

from __future__ import annotations

import re

import pytest

from rivulet.plans import people, sockets, text_files, ticks, topics

PER_ROW = [
    (text_files, "text_line_tokens"),
    (text_files, "text_token_rows"),
    (sockets, "socket_line_lengths"),
    (people, "people_names"),
    (people, "people_over_21"),
    (ticks, "gen_random_int_messages"),
    (ticks, "gen_timed_sine_messages"),
]

PYTHON_NODES = r"ArrowEvalPython|BatchEvalPython|MapInPandas|MapInArrow|PythonUDTF|FlatMapGroupsInPandas"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", PER_ROW, ids=[n for _, n in PER_ROW])
def test_per_row_jobs_do_not_shuffle(spark, sf_small, module, name):
    plan = _plan(getattr(module, name)(spark, sf_small))
    assert "Exchange" not in plan
    assert not re.search(PYTHON_NODES, plan)


def _int_pair_sums_plan_input(spark, base):
    from pyspark.sql import functions as F

    from rivulet.operators import messages

    decoded = messages.decode_int_arrays(topics._records(spark, base, "int-pairs"))
    return messages.rows_where(decoded.select("partition", "offset", "total", "reason"), F.col("reason").isNull())


def test_payloads_are_parsed_once_per_wrapper(spark, sf_small):
    plan = _plan(_int_pair_sums_plan_input(spark, sf_small))
    assert plan.count("parseJson") == 2
    from rivulet.operators import messages

    plan = _plan(messages.quarantine(spark.read.parquet(f"{sf_small}/topic_records.parquet")))
    assert plan.count("parseJson") == 4
    assert not re.search(PYTHON_NODES, plan)


def test_topic_filters_reach_the_scan(spark, sf_small):
    df = _int_pair_sums_plan_input(spark, sf_small)
    text = df._jdf.queryExecution().toString()
    assert "EqualTo(topic,int-pairs)" in text
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in text


def test_previews_limit_each_group_before_the_shuffle(spark, sf_small):
    plan = _plan(sockets.socket_lines_preview_per_batch(spark, sf_small))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_word_counts_aggregate_before_the_shuffle(spark, sf_small):
    plan = _plan(text_files.text_word_count(spark, sf_small))
    assert "partial_count" in plan and "Exchange hashpartitioning(word" in plan


def test_late_records_scan_in_chunks(spark, sf_small):
    plan = _plan(topics.late_records(spark, sf_small))
    assert re.search(r"Window \[.*\], \[topic#\d+, partition#\d+, _chunk#\d+L?\]", plan)
