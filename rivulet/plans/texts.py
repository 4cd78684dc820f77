"""Jobs that compare texts: between files, and from day to day over all sources.

A word is what lies between single spaces; the empty word is left out here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.decode import utf8_text
from rivulet.operators.words import words
from rivulet.plans.agents import event_time
from rivulet.session import run_dir
from rivulet.sources.tables import RECORD_KEYS, read_table

# A word in more than this part of all (file, word) pairs is common, so there are fewer common words than this.
COMMON_WORDS = 10_000


def source_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``source, origin, time, payload`` of every text received, records delivered twice once."""

    def texts(table: str, source: str, origin: Column, time: Column, payload: str) -> DataFrame:
        rows = read_table(spark, base_dir, table)
        if table in RECORD_KEYS:
            rows = rows.dropDuplicates(RECORD_KEYS[table])
        return rows.select(
            F.lit(source).alias("source"), origin.alias("origin"), time.alias("time"), F.col(payload).cast("binary").alias("payload"),
            *(["topic"] if table == "topic_records" else []),
        )

    topic = texts("topic_records", "topic", utf8_text("key"), F.col("timestamp"), "value")
    return (
        texts("file_lines", "file", F.col("path"), F.col("modified"), "value")
        .union(texts("socket_lines", "socket", F.lit(None).cast("string"), F.col("received"), "value"))
        .union(texts("agent_events", "agent", F.col("headers").getItem("host"), event_time(), "body"))
        .union(topic.where("topic = 'text-lines'").drop("topic"))
        .union(texts("shard_records", "shard", F.col("shard_id"), F.col("arrival"), "data"))
    )


def text_sources_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The texts of all sources in one table; payloads that are no text land beside it.

    Both are written in one pass, to folders named by outcome, and only the
    accepted ones are read back.
    """
    path = f"{run_dir(spark, 'texts')}/table"
    text = utf8_text("payload")
    rows = source_texts(spark, base_dir).select(
        "source", "origin", "time", text.alias("text"), F.when(text.isNull(), F.col("payload")).alias("payload"),
        F.when(text.isNull(), "rejected").otherwise("accepted").alias("outcome"),
    )
    rows.write.partitionBy("outcome").parquet(path)
    landed = spark.read.schema(rows.schema).parquet(path)
    return landed.where("outcome = 'accepted'").select("source", "origin", "time", "text")


def best(rows: DataFrame, group: str, score: str, decimals: int, n: int) -> DataFrame:
    """The ``n`` words of each group with the greatest scores, with their ``rank``; ties go to the smaller word.

    Each task keeps its own ``n`` best of a group before the shuffle.
    """
    order = Window.partitionBy(group).orderBy(F.round(score, decimals).desc(), "word")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def trending_words(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The words whose share of a day's text rose most since the day before.

    A word or a whole day that is missing has a share of zero.  The first day
    has nothing to rise from and gives no rows.
    """
    texts = source_texts(spark, base_dir).where("time is not null").select(F.to_date("time").alias("day"), utf8_text("payload").alias("text"))
    found = words(texts, "text", keep=["day"]).where("word != ''").groupBy("day", "word").agg(F.count("*").alias("count"))
    path = f"{run_dir(spark, 'day-words')}/counts"
    found.write.parquet(path)
    counts = spark.read.schema(found.schema).parquet(path)
    # The calendar has under four million days, so their totals fit into every task.
    totals = F.broadcast(counts.groupBy("day").agg(F.sum("count").alias("total")))
    first = counts.agg(F.min("day")).scalar()
    shares = counts.join(totals, "day").withColumn("share", F.col("count") / F.col("total"))
    before = F.lag(F.struct("day", "share")).over(Window.partitionBy("word").orderBy("day"))
    rises = shares.withColumn("before", before).select(
        "day", "word", "count",
        (F.col("share") - F.when(F.col("before.day") == F.date_sub("day", 1), F.col("before.share")).otherwise(0.0)).alias("rise"),
    )
    return best(rises.where((F.col("rise") > 0) & (F.col("day") > first)), "day", "rise", 12, n).select("day", "rank", "word", "count", "rise")


def file_keywords(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The words that tell each landed file from the others: frequent in it, and found in few.

    A score is the word's occurrences in the file times the logarithm of all
    files over those that hold it; words that every file holds score nothing.
    Common words meet their number of files without a shuffle, so no task
    gets a row of every file.
    """
    lines = read_table(spark, base_dir, "file_lines")
    found = words(lines, "value", keep=["path"]).where("word != ''").groupBy("path", "word").agg(F.count("*").alias("occurrences"))
    path = f"{run_dir(spark, 'file-words')}/counts"
    found.write.parquet(path)
    counts = spark.read.schema(found.schema).parquet(path)
    files = counts.groupBy("word").agg(F.count("*").alias("files"))
    is_common = F.col("files") * COMMON_WORDS > counts.agg(F.count("*")).scalar()
    common = F.broadcast(files.where(is_common))
    rare = counts.join(common, "word", "left_anti").join(files.where(~is_common), "word")
    every = lines.select("path").distinct().agg(F.count("*")).scalar()
    scored = counts.join(common, "word").unionByName(rare).withColumn("score", F.col("occurrences") * F.log(every / F.col("files")))
    return best(scored.where("score > 0"), "path", "score", 9, n).select("path", "rank", "word", "occurrences", "files", "score")


# DuckDB SQL: the text of every source, with where and when it came from.
TEXT_SOURCES_TO_TABLE_SQL = """
SELECT * FROM (
    SELECT 'file' AS source, path AS origin, modified AS time, value AS text FROM file_lines
    UNION ALL SELECT 'socket', NULL, received, value FROM socket_lines
    UNION ALL SELECT 'agent', headers['host'], make_timestamptz(try_cast(headers['timestamp'] AS BIGINT) * 1000), body FROM agent_events
    UNION ALL SELECT 'topic', try(decode(key)), "timestamp", try(decode(value))
        FROM (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM topic_records WHERE topic = 'text-lines')
    UNION ALL SELECT 'shard', shard_id, arrival, try(decode(data))
        FROM (SELECT DISTINCT shard_id, sequence_number, arrival, data FROM shard_records)
) WHERE text IS NOT NULL
"""

# DuckDB SQL stating which words rose most from one day to the next.
TRENDING_WORDS_SQL = f"""
WITH tokens AS (SELECT (time AT TIME ZONE 'UTC')::DATE AS day, unnest(string_split(text, ' ')) AS word
                FROM ({TEXT_SOURCES_TO_TABLE_SQL}) WHERE time IS NOT NULL),
     counts AS (SELECT day, word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY ALL),
     shares AS (SELECT *, count / sum(count) OVER (PARTITION BY day) AS share FROM counts),
     rises AS (SELECT a.day, a.word, a.count, a.share - coalesce(b.share, 0) AS rise
               FROM shares a LEFT JOIN shares b ON a.word = b.word AND a.day = b.day + 1)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY round(rise, 12) DESC, word)::INTEGER AS rank, word, count, rise
FROM rises WHERE rise > 0 AND day > (SELECT min(day) FROM counts) QUALIFY rank <= 10
"""

# DuckDB SQL stating the ten words that characterize each file.
FILE_KEYWORDS_SQL = """
WITH counts AS (SELECT path, word, count(*) AS occurrences
                FROM (SELECT path, unnest(string_split(value, ' ')) AS word FROM file_lines) WHERE word <> '' GROUP BY ALL),
     files AS (SELECT word, count(*) AS files FROM counts GROUP BY word),
     scores AS (SELECT path, word, occurrences, files,
                       occurrences * ln((SELECT count(*) FROM (SELECT DISTINCT path FROM file_lines)) / files) AS score
                FROM counts JOIN files USING (word))
SELECT path, row_number() OVER (PARTITION BY path ORDER BY round(score, 9) DESC, word)::INTEGER AS rank, word, occurrences, files, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
