"""Jobs over the consumed message log (``topic_records``).

Every job counts each distinct record (topic, partition, offset) once:
redelivered copies are exact copies and are dropped by an aggregate on the
identity, partial before the shuffle.  Payloads are decoded where they are read,
so only what a job needs of them is shuffled, and rows are kept with
``rows_where`` so that no filter drags the decode below itself.  Topic
filters are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.decode import format_micros, utf8_text
from rivulet.operators import messages
from rivulet.operators.messages import RECORD_ID, distinct_records, rows_where
from rivulet.operators.sequences import last_known, next_in_order, prior_max
from rivulet.operators.sketches import quantile_estimates
from rivulet.operators.words import count_per_interval, word_count
from rivulet.session import run_dir
from rivulet.sources.keyed import KeyedTable
from rivulet.sources.points import COMPACT_EVERY, PointStore, as_points, point_columns
from rivulet.sources.tables import ENVELOPE, read_table
from rivulet.sources.topics import recorded_log_stream
from rivulet.streaming.landing import land_distinct, land_outcomes, read_landed, read_outcome
from rivulet.streaming.offset_ranges import dedupe_by_ranges
from rivulet.streaming.quarantine import split_each_batch
from rivulet.streaming.runner import run_available
from rivulet.streaming.sinks import BatchFolders, PartialCounts


def _log(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    log = read_table(spark, base_dir, "topic_records")
    return log if topic is None else log.where(F.col("topic") == topic)


def _records(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    """Distinct records of the log (optionally of one topic), all envelope columns."""
    return distinct_records(_log(spark, base_dir, topic))


def _once(projected: DataFrame) -> DataFrame:
    """Drop redelivered copies of already projected rows.

    Cheap projections (UTF-8 text, times) run where records are read, so
    only the columns a job needs cross the dedupe shuffle; a copy projects
    to the same row, so the result equals projecting distinct records.
    """
    return projected.dropDuplicates([c for c in RECORD_ID if c in projected.columns])


def topic_records_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct record with its payload as UTF-8 text (null if null or invalid) and record time."""
    return _once(_log(spark, base_dir).select(*RECORD_ID, utf8_text("value").alias("value"), "timestamp"))


def topic_records_formatted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct record as ``Received <payload> (<UTC time>) from Kafka``; invalid UTF-8 skipped."""
    text = utf8_text("value")
    line = F.concat(
        F.lit("Received "),
        F.coalesce(text, F.lit("null")),
        F.lit(" ("),
        format_micros("timestamp"),
        F.lit(") from Kafka"),
    )
    log = _log(spark, base_dir)
    return _once(log.where(F.col("value").isNull() | text.isNotNull()).select(*RECORD_ID, line.alias("line")))


def topic_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct records per topic and raw message key; keyless records form their own group."""
    return messages.key_counts(read_table(spark, base_dir, "topic_records"))


def topic_latest_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compacted log, landed in a keyed table on (topic, partition, key) and read back.

    The latest record of each key is upserted; a key whose latest value is
    null (a delete) is removed from the table.
    """
    log = read_table(spark, base_dir, "topic_records")
    latest = messages.latest_by_key(log, apply_deletes=False)
    table = KeyedTable(spark, keys=["topic", "partition", "key"], path=run_dir(spark, "latest-by-key"))
    table.upsert(latest.where(F.col("value").isNotNull()), version=0, deletes=latest.where(F.col("value").isNull()))
    return table.read().select("topic", "partition", "key", "offset", "value", "timestamp")


def topic_partition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, redeliveries, offset range, missing offsets and time range."""
    return messages.partition_summary(read_table(spark, base_dir, "topic_records"))


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose time is earlier than that of an earlier offset in their partition, and by how much."""
    records = _once(_log(spark, base_dir).select(*RECORD_ID, "timestamp"))
    scanned = prior_max(records, ["topic", "partition"], "offset", "timestamp", out_col="latest_before")
    return scanned.where(F.col("timestamp") < F.col("latest_before")).select(
        *RECORD_ID,
        "timestamp",
        (F.unix_micros("latest_before") - F.unix_micros("timestamp")).alias("lateness_us"),
    )


def ints_over_50(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-integer messages whose value exceeds 50, as the original text, from a stream.

    Each micro-batch lands valid messages and a quarantine of the malformed
    ones in one pass, so bad payloads never stop the stream.
    """
    decoded = messages.decode_integers(_distinct_topic_stream(spark, base_dir, "rnd-int"))
    found = _landed_outcomes(spark, decoded.select("partition", "offset", "text", "number", "value", "reason"), "ints-over-50")
    return found.where("number > 50").select("partition", "offset", F.col("text").alias("value"))


def _landed_outcomes(spark: SparkSession, decoded: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Land a decoded stream, rejects in a folder of their own, and read back what was accepted."""
    out = out or run_dir(spark, name)
    land_outcomes(decoded, f"{out}/records", f"{out}/_checkpoint")
    return read_outcome(spark, f"{out}/records", decoded.schema)


def int_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid random-integer messages per integer value."""
    decoded = messages.decode_integers(_log(spark, base_dir, "rnd-int")).select(*RECORD_ID, "number", "reason")
    valid = _once(rows_where(decoded, F.col("reason").isNull()))
    return valid.groupBy(F.col("number").alias("value")).agg(F.count(F.lit(1)).alias("records"))


def int_pair_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid JSON-array message, the sum of its randomInt fields, from a stream.

    Malformed or empty messages go to a quarantine without stopping it.
    """
    decoded = messages.decode_int_arrays(_distinct_topic_stream(spark, base_dir, "int-pairs"))
    found = _landed_outcomes(spark, decoded.select("partition", "offset", "total", "value", "reason"), "int-pair-sums")
    return found.select("partition", "offset", "total")


def readings_to_table(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """One table of node readings from the four numeric topics, read as a stream.

    Records that fail to decode land beside it, with their payload and reason.
    With the same ``out`` a later run goes on where the last one stopped.
    """
    log = recorded_log_stream(spark, base_dir).where(F.col("topic").isin("rnd-int", "int-pairs", "sine-wave", "sine-json"))
    decoded = messages.decode_readings(dedupe_by_ranges(log, ["topic", "partition"]))
    decoded = decoded.select(*RECORD_ID, "node", F.col("reading_time").alias("time"), "reading", "value", "reason")
    return _landed_outcomes(spark, decoded, "readings", out).select(*RECORD_ID, "node", "time", "reading")


def lines_with_last_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text message with the latest sine reading that its node had sent by then.

    Nodes are compared by their raw message key.  Of readings with one time the
    one of the greater partition counts, then of the greater offset.
    """
    lines = _log(spark, base_dir, "text-lines").select("key", "partition", "offset", "timestamp", utf8_text("value").alias("line"))
    decoded = messages.decode_decimals(_log(spark, base_dir, "sine-wave")).select("key", *RECORD_ID, "timestamp", "number", "reason")
    readings = _once(rows_where(decoded, F.col("reason").isNull())).select("key", "timestamp", "partition", "offset", "number")
    found = last_known(_once(lines.where(F.col("line").isNotNull())), readings, ["key"], "timestamp", ["partition", "offset"])
    return found.select(
        "partition", "offset", "timestamp", "line", F.col("last.number").alias("reading"), F.col("last.timestamp").alias("reading_time")
    )


def payload_quarantine(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Every distinct record that its topic's payload rule rejects, landed in a quarantine table.

    The table (Parquet at ``table_path``, or a fresh run folder) holds the raw
    payload and the reason, for inspection and replay once a rule is fixed.
    """
    path = table_path or f"{run_dir(spark, 'quarantine')}/table"
    messages.quarantine(_log(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*RECORD_ID, "value", "reason")


def sine_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point rows of the valid sine-wave messages at their record time."""
    decoded = messages.decode_decimals(_log(spark, base_dir, "sine-wave"))
    valid = _once(rows_where(decoded.select(*RECORD_ID, "number", "timestamp", "reason"), F.col("reason").isNull()))
    return as_points(valid, "sine-wave", "value", F.col("number"), F.col("timestamp"), seq=F.col("offset"))


def _distinct_topic_stream(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """The recorded log of one topic as a stream, redelivered records dropped."""
    return dedupe_by_ranges(recorded_log_stream(spark, base_dir).where(F.col("topic") == topic), ["topic", "partition"])


def _stream_points(spark: SparkSession, base_dir: str, topic: str, decode, time: str, name: str, out: str | None) -> DataFrame:
    """Write a topic's valid messages as points, batch by batch, and keep the others in a quarantine beside them."""
    out = out or run_dir(spark, name)
    store = PointStore(spark, path=f"{out}/points")
    split = split_each_batch(
        decode,
        store.foreach_batch(compact_every=COMPACT_EVERY),
        BatchFolders(spark, f"{out}/quarantine").write,
        point_columns("sine-wave", "value", F.col("number"), F.col(time), seq=F.col("offset")),
    )
    run_available(_distinct_topic_stream(spark, base_dir, topic), f"{out}/_checkpoint", foreach_batch=split)
    return store.written().select("measurement", "field", "value", "time")


def sine_records_to_points(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Valid sine-wave messages, consumed as a stream, written as points at record time.

    Each micro-batch is written from the executors under its batch id, so a
    replayed batch writes identical points.  Rejected messages land in
    ``quarantine`` next to ``points`` under ``out`` (or a fresh run folder).
    """
    return _stream_points(spark, base_dir, "sine-wave", messages.decode_decimals, "timestamp", "sine-points", out)


def timed_sine_to_points(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Valid timed sine JSON messages, consumed as a stream, written as points at their payload time.

    Rejected messages land in ``quarantine``, as for the untimed ones.
    """
    return _stream_points(spark, base_dir, "sine-json", messages.decode_timed_values, "time", "timed-sine-points", out)


def sine_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact count and approximate 1st, 25th, 50th, 75th and 99th percentiles of sine values.

    The percentiles are values from the input, with a rank error of about 0.2%.
    """
    stats = quantile_estimates(sine_points(spark, base_dir), "value", [0.01, 0.25, 0.5, 0.75, 0.99])
    return stats.select(
        "n",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p01", "p25", "p50", "p75", "p99"])],
    )


def text_line_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct text-topic records with valid UTF-8 payloads: ``timestamp, value`` (text)."""
    lines = _log(spark, base_dir, "text-lines")
    lines = lines.select("partition", "offset", "timestamp", utf8_text("value").alias("value"))
    return _once(lines.where(F.col("value").isNotNull())).select("timestamp", "value")


def topic_lines_word_count_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the text topic in 5-second record-time batches, restarting every batch.

    The topic is consumed as a stream of message pairs (payload as text);
    each micro-batch lands its partial counts per (batch, word) under its
    batch id, and the result sums them, so a 5-second batch split across
    micro-batches still counts once.
    """
    out = run_dir(spark, "topic-line-counts")
    sink = PartialCounts(spark, f"{out}/counts", keys=["batch_start", "word"])
    records = _distinct_topic_stream(spark, base_dir, "text-lines")
    lines = records.select("timestamp", utf8_text("value").alias("value")).where(F.col("value").isNotNull())

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        sink.write(count_per_interval(batch, "timestamp", 5), batch_id)

    run_available(lines, f"{out}/_checkpoint", foreach_batch=count_batch)
    return sink.read().select("batch_start", "word", "count")


def topic_throughput_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and minute of record time: distinct records, payload bytes and keyless records.

    A feed of the log's traffic: a drop in records or a jump in keyless share
    points at a stalled or misconfigured producer.
    """
    sized = _log(spark, base_dir).select(
        *RECORD_ID, "timestamp", F.col("key").isNull().alias("keyless"), F.octet_length("value").alias("bytes")
    )
    records = _once(sized)
    minute = F.date_trunc("minute", "timestamp").alias("minute")
    return records.groupBy("topic", minute).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("payload_bytes"),
        F.count_if("keyless").alias("keyless"),
    )


def topic_offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run of offsets missing between two consumed records of a partition.

    One row per gap: the offsets ``first_missing`` to ``last_missing`` and how
    many (``missing``).  Gaps before the first and after the last consumed
    offset are not known and not listed.  A partition holding most of the log
    is scanned in offset chunks by many tasks.
    """
    offsets = _once(_log(spark, base_dir).select(*RECORD_ID))
    stepped = next_in_order(offsets, ["topic", "partition"], "offset", "next_offset")
    gaps = stepped.where(F.col("next_offset") > F.col("offset") + 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("first_missing"),
        (F.col("next_offset") - 1).alias("last_missing"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def topic_records_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every distinct record of the log once, envelope unchanged, through a checkpointed stream.

    The checkpoint holds the consumed positions and the ranges of offsets
    already landed; the file sink commits each batch once, so a restart
    neither loses nor repeats records.
    """
    out = run_dir(spark, "topic-ingest")
    land_distinct(
        recorded_log_stream(spark, base_dir), ["topic", "partition"], f"{out}/data", f"{out}/_checkpoint", dedupe=dedupe_by_ranges
    )
    return read_landed(spark, f"{out}/data").select(*ENVELOPE.fieldNames())


def topic_lines_running_word_count(spark: SparkSession, base_dir: str, compact_every: int = 100) -> DataFrame:
    """Running word totals of the text topic in a keyed table on word, updated every batch.

    The stream drops redelivered records, counts words with state kept in
    the checkpoint and emits only the changed totals, which each batch
    upserts into the keyed table (version = batch id).
    """
    out = run_dir(spark, "topic-running-count")
    table = KeyedTable(spark, keys=["word"], path=f"{out}/table")
    records = _distinct_topic_stream(spark, base_dir, "text-lines")
    lines = records.select(utf8_text("value").alias("value")).where(F.col("value").isNotNull())
    upsert = table.foreach_batch(compact_every=compact_every)
    run_available(word_count(lines), f"{out}/_checkpoint", foreach_batch=upsert, output_mode="update")
    return table.read().select("word", "count")


# DuckDB SQL stating the results of the topic jobs.  ``distinct_records`` is the log
# reduced to one row per (topic, partition, offset); copies are exact.
_DISTINCT = "distinct_records AS (SELECT DISTINCT * FROM topic_records)"

TOPIC_RECORDS_DECODED_SQL = f"""
WITH {_DISTINCT}
SELECT topic, "partition", "offset", try(decode(value)) AS value, "timestamp" FROM distinct_records
"""

TOPIC_RECORDS_FORMATTED_SQL = f"""
WITH {_DISTINCT}
SELECT topic, "partition", "offset",
       'Received ' || coalesce(try(decode(value)), 'null') || ' ('
       || strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f') || ') from Kafka' AS line
FROM distinct_records
WHERE value IS NULL OR try(decode(value)) IS NOT NULL
"""

TOPIC_KEY_COUNTS_SQL = f"""
WITH {_DISTINCT}
SELECT topic, key, count(*)::BIGINT AS records FROM distinct_records GROUP BY topic, key
"""

TOPIC_LATEST_BY_KEY_SQL = f"""
WITH {_DISTINCT},
ranked AS (
  SELECT topic, "partition", key, "offset", value, "timestamp",
         row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM distinct_records WHERE key IS NOT NULL)
SELECT topic, "partition", key, "offset", value, "timestamp" FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, "partition",
       count(DISTINCT "offset")::BIGINT AS records,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS copies,
       min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM topic_records GROUP BY topic, "partition"
"""

LATE_RECORDS_SQL = f"""
WITH {_DISTINCT},
scanned AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM distinct_records)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(latest_before) - epoch_us("timestamp"))::BIGINT AS lateness_us
FROM scanned WHERE "timestamp" < latest_before
"""

_INT_TEXT = f"""
WITH {_DISTINCT},
texts AS (SELECT "partition", "offset", try(decode(value)) AS t FROM distinct_records WHERE topic = 'rnd-int'),
ints AS (SELECT "partition", "offset", t, try_cast(trim(t) AS BIGINT) AS n FROM texts
         WHERE regexp_full_match(t, ' *[+-]?[0-9]+ *'))
"""

INTS_OVER_50_SQL = _INT_TEXT + """
SELECT "partition", "offset", t AS value FROM ints WHERE n > 50
"""

INT_VALUE_COUNTS_SQL = _INT_TEXT + """
SELECT n AS value, count(*)::BIGINT AS records FROM ints WHERE n IS NOT NULL GROUP BY n
"""

INT_PAIR_SUMS_SQL = f"""
WITH {_DISTINCT},
texts AS (SELECT "partition", "offset", try(decode(value)) AS t FROM distinct_records WHERE topic = 'int-pairs'),
docs AS (SELECT "partition", "offset", t::JSON AS j FROM texts WHERE json_valid(t) AND json_type(t::JSON) = 'ARRAY'),
elems AS (SELECT "partition", "offset", json_extract(j, '$[*]') AS es FROM docs)
SELECT "partition", "offset",
       list_sum(list_transform(es, lambda e: (e ->> '$.randomInt')::BIGINT))::BIGINT AS total
FROM elems
WHERE len(es) > 0
  AND list_bool_and(list_transform(es, lambda e: coalesce(json_type(e) = 'OBJECT'
                                          AND json_type(e -> '$.randomInt') IN ('BIGINT', 'UBIGINT'), false)))
"""

_DECIMAL_RE = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

SINE_RECORDS_TO_POINTS_SQL = f"""
WITH {_DISTINCT},
texts AS (SELECT "timestamp", try(decode(value)) AS t FROM distinct_records WHERE topic = 'sine-wave')
SELECT 'sine-wave' AS measurement, 'value' AS field, try_cast(trim(t) AS DOUBLE) AS value, "timestamp" AS time
FROM texts
WHERE regexp_full_match(t, {_DECIMAL_RE}) AND isfinite(try_cast(trim(t) AS DOUBLE))
"""

TIMED_SINE_TO_POINTS_SQL = f"""
WITH {_DISTINCT},
texts AS (SELECT try(decode(value)) AS t FROM distinct_records WHERE topic = 'sine-json'),
docs AS (SELECT t::JSON AS j FROM texts WHERE json_valid(t) AND json_type(t::JSON) = 'OBJECT'),
fields AS (
  SELECT CASE WHEN json_type(j -> '$.time') = 'VARCHAR'
                   AND regexp_full_match(j ->> '$.time',
                        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
              THEN try_cast((j ->> '$.time') || '+00' AS TIMESTAMPTZ) END AS time,
         CASE WHEN json_type(j -> '$.sin') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   AND isfinite(try_cast(j ->> '$.sin' AS DOUBLE))
              THEN try_cast(j ->> '$.sin' AS DOUBLE)
              WHEN json_type(j -> '$.sin') = 'VARCHAR' AND regexp_full_match(j ->> '$.sin', {_DECIMAL_RE})
                   AND isfinite(try_cast(trim(j ->> '$.sin') AS DOUBLE))
              THEN try_cast(trim(j ->> '$.sin') AS DOUBLE) END AS value
  FROM docs)
SELECT 'sine-wave' AS measurement, 'value' AS field, value, time FROM fields
WHERE time IS NOT NULL AND value IS NOT NULL
"""

TOPIC_RECORDS_INGEST_SQL = "SELECT DISTINCT * FROM topic_records"

TOPIC_LINES_RUNNING_WORD_COUNT_SQL = f"""
WITH {_DISTINCT},
texts AS (SELECT try(decode(value)) AS t FROM distinct_records WHERE topic = 'text-lines')
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(t, ' ')) AS word FROM texts WHERE t IS NOT NULL)
GROUP BY word
"""

TOPIC_LINES_WORD_COUNT_PER_BATCH_SQL = f"""
WITH {_DISTINCT},
texts AS (SELECT "timestamp", try(decode(value)) AS t FROM distinct_records WHERE topic = 'text-lines')
SELECT to_timestamp(floor(epoch("timestamp") / 5) * 5) AS batch_start, word, count(*)::BIGINT AS count
FROM (SELECT "timestamp", unnest(string_split(t, ' ')) AS word FROM texts WHERE t IS NOT NULL)
GROUP BY ALL
"""

TOPIC_THROUGHPUT_PER_MINUTE_SQL = f"""
WITH {_DISTINCT}
SELECT topic, date_trunc('minute', "timestamp") AS minute, count(*)::BIGINT AS records,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (WHERE key IS NULL)::BIGINT AS keyless
FROM distinct_records GROUP BY ALL
"""

TOPIC_OFFSET_GAPS_SQL = f"""
WITH {_DISTINCT},
stepped AS (
  SELECT topic, "partition", "offset",
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM distinct_records))
SELECT topic, "partition", "offset" + 1 AS first_missing, next_offset - 1 AS last_missing,
       (next_offset - "offset" - 1)::BIGINT AS missing
FROM stepped WHERE next_offset > "offset" + 1
"""

LINES_WITH_LAST_READING_SQL = f"""
WITH {_DISTINCT},
lines AS (SELECT key, "partition", "offset", "timestamp", try(decode(value)) AS line FROM distinct_records
          WHERE topic = 'text-lines' AND try(decode(value)) IS NOT NULL),
texts AS (SELECT key, "partition", "offset", "timestamp", try(decode(value)) AS t FROM distinct_records
          WHERE topic = 'sine-wave' AND key IS NOT NULL),
readings AS (SELECT *, try_cast(trim(t) AS DOUBLE) AS reading FROM texts
             WHERE regexp_full_match(t, {_DECIMAL_RE}) AND isfinite(try_cast(trim(t) AS DOUBLE))),
latest AS (SELECT * FROM readings
           QUALIFY row_number() OVER (PARTITION BY key, "timestamp" ORDER BY "partition" DESC, "offset" DESC) = 1)
SELECT l."partition", l."offset", l."timestamp", l.line, r.reading, r."timestamp" AS reading_time
FROM lines l ASOF LEFT JOIN latest r ON l.key = r.key AND l."timestamp" >= r."timestamp"
"""
