"""Word statistics over every text source at once.

The sources are the landed file lines, the socket lines, the agent event
bodies, the text topic (one line per distinct record, valid UTF-8 only) and
the shard records (one line per distinct record, valid UTF-8 only).  All are
projected to one ``value`` column and unioned, so one scan per source feeds
one aggregation with partial counts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.decode import utf8_text
from rivulet.operators.messages import distinct_records
from rivulet.operators.sketches import distinct_estimate, heavy_hitters
from rivulet.operators.words import word_count, words
from rivulet.plans.topics import text_line_records
from rivulet.sources.tables import RECORD_KEYS, read_table


def all_source_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text line of every source as ``value``."""
    files = read_table(spark, base_dir, "file_lines").select("value")
    socket = read_table(spark, base_dir, "socket_lines").select("value")
    agent = read_table(spark, base_dir, "agent_events").select(F.col("body").alias("value"))
    topic = text_line_records(spark, base_dir).select("value")
    shards = distinct_records(
        read_table(spark, base_dir, "shard_records").select(*RECORD_KEYS["shard_records"], "data"),
        RECORD_KEYS["shard_records"],
    ).select(utf8_text("data").alias("value"))
    shards = shards.where(F.col("value").isNotNull())
    return files.unionByName(socket).unionByName(agent).unionByName(topic).unionByName(shards)


def all_sources_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word over all text sources."""
    return word_count(all_source_lines(spark, base_dir))


def top_words(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent non-empty words (ties by word), ranked from 1.

    Sort-then-limit plans as a per-task top-n merged in one task.
    """
    counts = all_sources_word_count(spark, base_dir).where(F.col("word") != "")
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def approx_distinct_words(spark: SparkSession, base_dir: str, lg_k: int = 18) -> DataFrame:
    """Estimated distinct words (HyperLogLog sketch, about 0.2% error) and the exact token count."""
    estimate = distinct_estimate(words(all_source_lines(spark, base_dir)), "word", lg_k)
    return estimate.select(F.col("distinct").cast("bigint").alias("distinct_words"), F.col("rows").alias("tokens"))


def approx_top_words(spark: SparkSession, base_dir: str, share: float = 0.005, k: int = 10_000) -> DataFrame:
    """Non-empty words holding at least ``share`` of all non-empty tokens, with estimated counts.

    With 10,000 tracked words the estimates are off by less than 0.05% of the
    tokens: every word above 0.6% is reported, none below 0.4%.
    """
    tokens = words(all_source_lines(spark, base_dir)).where(F.col("word") != "")
    return heavy_hitters(tokens, "word", share, k).withColumnRenamed("item", "word")


# DuckDB SQL: every line of every text source.
ALL_SOURCE_LINES_SQL = """
SELECT value FROM file_lines
UNION ALL SELECT value FROM socket_lines
UNION ALL SELECT body AS value FROM agent_events
UNION ALL SELECT try(decode(value)) FROM (SELECT DISTINCT topic, "partition", "offset", value FROM topic_records
                                          WHERE topic = 'text-lines')
          WHERE try(decode(value)) IS NOT NULL
UNION ALL SELECT try(decode(data)) FROM (SELECT DISTINCT shard_id, sequence_number, data FROM shard_records)
          WHERE try(decode(data)) IS NOT NULL
"""

ALL_SOURCES_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM ({ALL_SOURCE_LINES_SQL}))
GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM ({ALL_SOURCES_WORD_COUNT_SQL}) WHERE word <> ''
ORDER BY count DESC, word LIMIT 20
"""
