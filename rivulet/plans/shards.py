"""Jobs over a sharded record stream (``shard_records``).

A record is identified by (shard_id, sequence_number); a record read twice
is an exact copy.  Both jobs run as streams with a checkpoint holding the
consumed positions and the identities already seen, so a restart resumes
after the last committed batch and a copy arriving in a later batch is
still dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.decode import utf8_text
from rivulet.operators.messages import dedupe_stream, distinct_records
from rivulet.operators.sequences import prior_max_by_range
from rivulet.operators.words import count_per_interval
from rivulet.session import run_dir
from rivulet.sources.shards import RecordedShards, shard_format
from rivulet.sources.streams import recorded_stream
from rivulet.sources.tables import RECORD_KEYS, read_table, table_path
from rivulet.streaming.runner import run_available
from rivulet.streaming.landing import land_distinct, read_landed
from rivulet.streaming.sinks import PartialCounts

SHARD_KEY = RECORD_KEYS["shard_records"]


def shard_records_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every distinct shard record once, raw bytes kept, through a checkpointed stream."""
    out = run_dir(spark, "shard-ingest")
    land_distinct(recorded_stream(spark, base_dir, "shard_records"), SHARD_KEY, f"{out}/data", f"{out}/_checkpoint")
    return read_landed(spark, f"{out}/data").select("sequence_number", "shard_id", "partition_key", "arrival", "data")


def shard_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every distinct record of a stream that reads each shard in its own task, from where it stopped."""
    out = run_dir(spark, "shard-stream")
    spark.dataSource.register(shard_format(RecordedShards(table_path(base_dir, "shard_records"))))
    land_distinct(spark.readStream.format("shards").load(), SHARD_KEY, f"{out}/data", f"{out}/_checkpoint")
    return read_landed(spark, f"{out}/data").select("sequence_number", "shard_id", "partition_key", "arrival", "data")


def shard_word_count_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 1-second arrival batch of distinct, valid UTF-8 shard records.

    Each micro-batch lands its partial counts under its batch id; the result
    sums them, so a second split across micro-batches still counts once.
    """
    out = run_dir(spark, "shard-counts")
    sink = PartialCounts(spark, f"{out}/counts", keys=["batch_start", "word"])
    records = dedupe_stream(recorded_stream(spark, base_dir, "shard_records"), SHARD_KEY)
    lines = records.select("arrival", utf8_text("data").alias("value")).where(F.col("value").isNotNull())

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        sink.write(count_per_interval(batch, "arrival", 1), batch_id)

    run_available(lines, f"{out}/_checkpoint", foreach_batch=count_batch)
    return sink.read().select("batch_start", "word", "count")


def shard_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shard: distinct records, records read twice, sequence range and arrival range.

    Sequence numbers are decimal text of up to 56 digits, so they are ordered
    by length and then text.  Records are first reduced to one row per
    identity, then to one row per shard; both steps aggregate before the
    shuffle.
    """
    records = read_table(spark, base_dir, "shard_records")
    per_record = records.groupBy(*SHARD_KEY).agg(
        F.count(F.lit(1)).alias("reads"), F.min("arrival").alias("a0"), F.max("arrival").alias("a1")
    )
    ordered = F.struct(F.length("sequence_number").alias("n"), F.col("sequence_number").alias("s"))
    summary = per_record.groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("reads").cast("bigint").alias("reads"),
        F.min(ordered).alias("lo"),
        F.max(ordered).alias("hi"),
        F.min("a0").alias("first_arrival"),
        F.max("a1").alias("last_arrival"),
    )
    return summary.select(
        "shard_id",
        "records",
        (F.col("reads") - F.col("records")).alias("copies"),
        F.col("lo.s").alias("first_sequence"),
        F.col("hi.s").alias("last_sequence"),
        "first_arrival",
        "last_arrival",
    )


def shard_late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that arrived earlier than a record with a smaller sequence number of their shard.

    ``lateness_us`` is how much earlier, in microseconds, than the latest
    such arrival.  Sequence numbers are compared as numbers (their
    length, then their digits), and a shard holding most records is still scanned by many tasks.
    """
    records = distinct_records(read_table(spark, base_dir, "shard_records").select(*SHARD_KEY, "arrival"), SHARD_KEY)
    digits = F.ltrim("sequence_number", F.lit("0"))
    ordered = records.withColumn("_seq", F.concat(F.lpad(F.length(digits).cast("string"), 10, "0"), digits))
    scanned = prior_max_by_range(ordered, ["shard_id"], "_seq", "arrival", "latest_before")
    return scanned.where(F.col("arrival") < F.col("latest_before")).select(
        "shard_id",
        "sequence_number",
        "arrival",
        (F.unix_micros("latest_before") - F.unix_micros("arrival")).alias("lateness_us"),
    )


# DuckDB SQL stating the results of the shard jobs.
SHARD_RECORDS_INGEST_SQL = """
SELECT DISTINCT sequence_number, shard_id, partition_key, arrival, data FROM shard_records
"""

SHARD_WORD_COUNT_PER_BATCH_SQL = """
WITH recs AS (SELECT DISTINCT shard_id, sequence_number, arrival, data FROM shard_records),
lines AS (SELECT arrival, try(decode(data)) AS t FROM recs WHERE try(decode(data)) IS NOT NULL)
SELECT date_trunc('second', arrival) AS batch_start, word, count(*)::BIGINT AS count
FROM (SELECT arrival, unnest(string_split(t, ' ')) AS word FROM lines)
GROUP BY ALL
"""

SHARD_SUMMARY_SQL = """
SELECT shard_id, count(DISTINCT sequence_number)::BIGINT AS records,
       (count(*) - count(DISTINCT sequence_number))::BIGINT AS copies,
       arg_min(sequence_number, (length(sequence_number), sequence_number)) AS first_sequence,
       arg_max(sequence_number, (length(sequence_number), sequence_number)) AS last_sequence,
       min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM shard_records GROUP BY shard_id
"""

SHARD_LATE_RECORDS_SQL = """
WITH recs AS (SELECT DISTINCT shard_id, sequence_number, arrival FROM shard_records),
scanned AS (
  SELECT *, max(arrival) OVER (PARTITION BY shard_id ORDER BY lpad(sequence_number, 64, '0')
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM recs)
SELECT shard_id, sequence_number, arrival, (epoch_us(latest_before) - epoch_us(arrival))::BIGINT AS lateness_us
FROM scanned WHERE arrival < latest_before
"""
