"""Decoding and checking message-log records (consumer envelopes).

A record is identified by (topic, partition, offset); a redelivered copy is an
exact copy of its row.  Each topic has one payload rule; a decoder returns the
decoded columns plus ``reason``, null for accepted records and a short label
for rejected ones, so one pass yields both the good rows and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.decode import (
    parse_decimal_text,
    parse_integer_text,
    parse_payload_time,
    strict_json,
    utf8_text,
    variant_kind,
)

RECORD_ID = ["topic", "partition", "offset"]

# Kinds that ``schema_of_variant`` reports for JSON integers and for JSON numbers.
INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_KINDS = INTEGER_KINDS + ["DECIMAL", "FLOAT", "DOUBLE"]


def distinct_records(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per record identity; redelivered copies are dropped.

    Copies are exact, so any row of a group is the record.  The dedupe is an
    aggregate on the identity, so copies that meet in one task are already
    merged before the shuffle.
    """
    return records.dropDuplicates(keys or RECORD_ID)


def dedupe_stream(
    records: DataFrame, keys: list[str], event_time: str | None = None, delay: str | None = None
) -> DataFrame:
    """Drop redelivered records from a stream by identity.

    Without ``delay`` every identity stays in the state store (exact, state
    grows with the records).  With ``event_time`` and ``delay`` identities
    are forgotten once the watermark passes them, which bounds the state
    when copies are known to arrive within ``delay``.
    """
    if delay is None:
        return records.dropDuplicates(keys)
    return records.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(keys)


def _reason(*checks: tuple[Column, str]) -> Column:
    """First label whose check fails, or null when every check passes."""
    out = None
    for ok, label in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(label)).otherwise(out if out is not None else F.lit(None))
    return out


def _masked(applies: Column | None):
    """Wrap expressions so that they are evaluated only on rows where ``applies`` holds."""
    if applies is None:
        return lambda expr: expr
    return lambda expr: F.when(applies, expr)


def _text_checks() -> list[tuple[Column, str]]:
    return [
        (F.col("value").isNotNull(), "null payload"),
        (F.col("text").isNotNull(), "invalid utf-8"),
    ]


# Each decoder adds its columns in stages (text, then the parsed document,
# then fields, then ``reason``).  A stage is its own projection, and Catalyst
# does not inline an expensive expression into several uses of a projection,
# so a payload is parsed once however many checks read the result.  A filter
# on ``reason`` directly above the stages would be pushed below them with the
# whole decode inlined, so callers keep rows with ``rows_where``.  ``applies``
# restricts the work to matching rows, for one pass over mixed topics.


def decode_integers(records: DataFrame, applies: Column | None = None) -> DataFrame:
    """Integer-text payloads: adds ``text``, ``number`` (BIGINT) and ``reason``."""
    m = _masked(applies)
    df = records.withColumn("text", m(utf8_text("value")))
    df = df.withColumn("number", m(parse_integer_text("text")))
    return df.withColumn("reason", m(_reason(*_text_checks(), (F.col("number").isNotNull(), "not an integer"))))


def decode_int_arrays(records: DataFrame, field: str = "randomInt", applies: Column | None = None) -> DataFrame:
    """JSON-array payloads: adds ``text``, ``total`` (sum of ``field`` over the objects) and ``reason``.

    Valid payloads are strict JSON arrays, non-empty, whose every element is an
    object holding ``field`` as a JSON integer; other keys are ignored.  The sum
    is within one message only.
    """
    m = _masked(applies)

    def holds_integer(e: Column) -> Column:
        member = F.try_variant_get(e, f"$.{field}", "variant")
        return (variant_kind(e) == "OBJECT") & variant_kind(member).isin(INTEGER_KINDS)

    def add(acc: Column, e: Column) -> Column:
        return F.try_add(acc, F.try_variant_get(e, f"$.{field}", "bigint"))

    df = records.withColumn("text", m(utf8_text("value")))
    df = df.withColumn("_doc", m(strict_json("text")))
    df = df.withColumn("_elements", m(F.try_variant_get("_doc", "$", "array<variant>")))
    df = df.withColumns(
        {
            "total": m(F.aggregate("_elements", F.lit(0).cast("bigint"), add)),
            "_all_ints": m(F.forall("_elements", holds_integer)),
        }
    )
    reason = _reason(
        *_text_checks(),
        (F.col("_doc").isNotNull(), "not strict json"),
        (F.col("_elements").isNotNull(), "not an array"),
        (F.array_size("_elements") > 0, "empty array"),
        (F.col("_all_ints"), f"element without integer {field}"),
        (F.col("total").isNotNull(), "sum overflows"),
    )
    return df.withColumn("reason", m(reason)).drop("_doc", "_elements", "_all_ints")


def decode_decimals(records: DataFrame, applies: Column | None = None) -> DataFrame:
    """Decimal-text payloads: adds ``text``, ``number`` (finite DOUBLE) and ``reason``."""
    m = _masked(applies)
    df = records.withColumn("text", m(utf8_text("value")))
    df = df.withColumn("number", m(parse_decimal_text("text")))
    return df.withColumn("reason", m(_reason(*_text_checks(), (F.col("number").isNotNull(), "not a finite decimal"))))


def decode_timed_values(
    records: DataFrame, time_key: str = "time", value_key: str = "sin", applies: Column | None = None
) -> DataFrame:
    """JSON-object payloads ``{time, value}``: adds ``text``, ``time`` (instant), ``number`` and ``reason``.

    The time is text ``yyyy-MM-dd HH:mm:ss`` with an optional 1-6 digit
    fraction, read as UTC; the value is a finite JSON number or a string holding
    decimal text.  Extra keys are ignored.
    """
    m = _masked(applies)
    df = records.withColumn("text", m(utf8_text("value")))
    df = df.withColumn("_doc", m(strict_json("text")))
    df = df.withColumns(
        {
            "_kind": m(variant_kind(F.col("_doc"))),
            "_t": m(F.try_variant_get("_doc", f"$.{time_key}", "variant")),
            "_v": m(F.try_variant_get("_doc", f"$.{value_key}", "variant")),
        }
    )
    df = df.withColumns(
        {
            "_t_kind": m(variant_kind(F.col("_t"))),
            "_v_kind": m(variant_kind(F.col("_v"))),
            "_v_num": m(F.try_variant_get("_v", "$", "double")),
        }
    )
    finite = ~F.isnan("_v_num") & (F.abs("_v_num") != F.lit(float("inf")))
    number = F.when(F.col("_v_kind").isin(NUMBER_KINDS) & finite, F.col("_v_num")).when(
        F.col("_v_kind") == "STRING", parse_decimal_text(F.try_variant_get("_v", "$", "string"))
    )
    time = F.when(F.col("_t_kind") == "STRING", parse_payload_time(F.try_variant_get("_t", "$", "string")))
    df = df.withColumns({"time": m(time), "number": m(number)})
    reason = _reason(
        *_text_checks(),
        (F.col("_doc").isNotNull(), "not strict json"),
        (F.col("_kind") == "OBJECT", "not an object"),
        (F.col("time").isNotNull(), f"bad or missing {time_key}"),
        (F.col("number").isNotNull(), f"bad or missing {value_key}"),
    )
    return df.withColumn("reason", m(reason)).drop("_doc", "_kind", "_t", "_v", "_t_kind", "_v_kind", "_v_num")


def decode_text(records: DataFrame, applies: Column | None = None) -> DataFrame:
    """Free-text payloads: adds ``text`` and ``reason`` (null or invalid UTF-8 only)."""
    m = _masked(applies)
    df = records.withColumn("text", m(utf8_text("value")))
    return df.withColumn("reason", m(_reason(*_text_checks())))


# The payload rule of each topic.
TOPIC_DECODERS = {
    "rnd-int": decode_integers,
    "int-pairs": decode_int_arrays,
    "sine-wave": decode_decimals,
    "sine-json": decode_timed_values,
    "text-lines": decode_text,
}


# Where the decoders of numeric topics leave a record's value and, if it carries one, its time.
_READINGS = {"rnd-int": ("number", None), "int-pairs": ("total", None), "sine-wave": ("number", None), "sine-json": ("number", "time")}


def decode_readings(records: DataFrame) -> DataFrame:
    """Records of the numeric topics: adds ``node``, ``reading_time``, ``reading`` (DOUBLE) and ``reason``.

    One pass: each topic's decoder runs only on its own rows.  ``node`` is the
    message key as text, null if missing or not UTF-8.  The time is the one in
    the message, where the topic has one, else the record's.
    """
    df, columns = records, records.columns
    for n, (topic, (value, time)) in enumerate(_READINGS.items()):
        df = TOPIC_DECODERS[topic](df, applies=F.col("topic") == topic).select(
            *columns,
            F.col(value).cast("double").alias(f"_reading{n}"),
            F.col(time or "timestamp").alias(f"_time{n}"),
            F.col("reason").alias(f"_reason{n}"),
        )
        columns = df.columns
    topics = list(enumerate(_READINGS))
    time = F.coalesce(*(F.when(F.col("topic") == topic, F.col(f"_time{n}")) for n, topic in topics))
    return df.select(
        *records.columns,
        utf8_text("key").alias("node"),
        time.alias("reading_time"),
        F.coalesce(*(F.col(f"_reading{n}") for n, _ in topics)).alias("reading"),
        F.coalesce(*(F.col(f"_reason{n}") for n, _ in topics)).alias("reason"),
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Every record its topic's rule rejects: ``topic, partition, offset, value, reason``.

    Payloads are decoded where they are read; only the rejected ones are
    shuffled, to drop redelivered copies.  One pass: each topic's decoder runs
    only on that topic's rows.  Records of topics without a rule
    are rejected only for a null or invalid UTF-8 payload.
    """
    df = records.select(*RECORD_ID, "value")
    reasons = []
    for n, (topic, decode) in enumerate(TOPIC_DECODERS.items()):
        df = decode(df, applies=F.col("topic") == topic).withColumnRenamed("reason", f"_reason{n}")
        reasons.append(F.col(f"_reason{n}"))
    others = ~F.col("topic").isin(list(TOPIC_DECODERS))
    df = decode_text(df, applies=others).withColumnRenamed("reason", "_reason_other")
    reason = F.coalesce(*reasons, F.col("_reason_other"))
    checked = df.select(*RECORD_ID, "value", reason.alias("reason"))
    return distinct_records(rows_where(checked, F.col("reason").isNotNull()))


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` where ``condition`` holds, without a filter node.

    A filter over decoded columns would be pushed below the projections that
    decode them, with the whole decode inlined into it, so each payload would
    be parsed twice.  Exploding a one-element array that is null where the
    condition fails keeps exactly the same rows and leaves the decode where
    it is.
    """
    packed = F.when(condition, F.array(F.struct(*[F.col(c) for c in df.columns])))
    return df.select(F.explode(packed).alias("_row")).select("_row.*")


def apply_on_error(decoded: DataFrame, on_error: str = "drop") -> DataFrame:
    """Apply a policy to rejected rows of a decoded frame (one with ``reason``).

    ``"drop"`` keeps accepted rows, ``"null"`` keeps every row (rejected rows
    carry nulls and their reason), ``"fail"`` stops the query at the first
    rejected row with its reason.
    """
    if on_error == "null":
        return decoded
    if on_error == "drop":
        return rows_where(decoded, F.col("reason").isNull())
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("rejected payload: "), F.col("reason")))
        return decoded.where(F.when(F.col("reason").isNotNull(), failure).isNull())
    raise ValueError("on_error must be 'drop', 'null' or 'fail'")


def key_counts(records: DataFrame) -> DataFrame:
    """``topic, key, records``: distinct records per topic and raw key (null key its own group)."""
    return distinct_records(records.select(*RECORD_ID, "key")).groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records")
    )


def latest_by_key(records: DataFrame, apply_deletes: bool = True) -> DataFrame:
    """Compacted log: per (topic, partition, key) the record of highest offset.

    Copies are exact, so taking the maximum needs no dedupe first; it is an
    aggregate that runs partially before the shuffle.  With ``apply_deletes``
    a null value at the highest offset (a delete) leaves no row.  Keyless
    records are ignored.
    """
    latest = (
        records.where(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(F.max_by(F.struct("offset", "value", "timestamp"), "offset").alias("r"))
        .select("topic", "partition", "key", "r.offset", "r.value", "r.timestamp")
    )
    return latest.where(F.col("value").isNotNull()) if apply_deletes else latest


def partition_summary(records: DataFrame) -> DataFrame:
    """Per (topic, partition): records, copies, offset range, missing offsets and time range.

    Records are first reduced to one row per offset (with its delivery count),
    then to one row per partition; both steps aggregate before the shuffle, so
    a partition holding most of the log costs one partial row per task.
    """
    per_offset = records.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("timestamp").alias("t0"),
        F.max("timestamp").alias("t1"),
    )
    summary = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("deliveries").alias("rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
    )
    return summary.select(
        "topic",
        "partition",
        "records",
        (F.col("rows") - F.col("records")).alias("copies"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        "first_time",
        "last_time",
    )
