"""Strict decoders for message payloads, as column expressions.

Each decoder returns null for input it rejects instead of raising, so one bad
message never stops a stream; callers keep the rejects as rows (quarantine)
by testing the decoded column for null.  Everything here is a built-in Spark
expression and stays inside whole-stage code generation.

JSON is parsed into VARIANT with ``try_parse_json``, which rejects single
quotes and non-finite literals but stops reading after the first document.
Trailing text is caught by parsing the text inside an array, ``[text]``:
after a complete value an array accepts only a comma (which makes a second
element, or fails) or its closing bracket.  Only text that goes on with a
closing bracket of its own escapes that check, so text containing ``]`` is
also parsed inside an object, which rejects a ``]`` there.  The document is
the array's single element, so most payloads are parsed once or twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a signed decimal integer: ASCII spaces, optional sign, ASCII digits.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"
# Text of a decimal number: optional sign, digits with at most one point among, before or after them, optional exponent.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
# Payload time: date, a space, time of day, optional 1 to 6 fraction digits.
PAYLOAD_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# Spark pattern for the same text; the optional fraction takes 1 to 6 digits.
PAYLOAD_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Pattern that renders an instant with all six fraction digits.
MICROS_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_text(payload: Column | str) -> Column:
    """Payload bytes as a string, or null when null or not valid UTF-8."""
    text = _c(payload).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def strict_json(text: Column | str) -> Column:
    """VARIANT of ``text`` when it is one strict JSON document, else null.

    Strict means double-quoted strings, no NaN or infinity, and nothing but
    white space after the document.
    """
    t = _c(text)
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))), "$", "array<variant>")
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    no_bracket_tail = F.when(F.instr(t, "]") > 0, as_member.isNotNull()).otherwise(F.lit(True))
    return let(elements, lambda els: F.when((F.array_size(els) == 1) & no_bracket_tail, els[0]))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it.

    Catalyst does not share a subexpression between a condition and its
    branches; a lambda argument is bound once per row.
    """
    return F.transform(F.array(value), body)[0]


def variant_kind(v: Column) -> Column:
    """Top-level JSON kind of a VARIANT: OBJECT, ARRAY, STRING, BIGINT, DECIMAL(..), DOUBLE, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def parse_integer_text(text: Column | str) -> Column:
    """BIGINT of integer text (spaces and one sign allowed), null otherwise.

    ``'051'``, ``' 51 '`` and ``'+51'`` give 51; ``'51.0'``, ``'5_1'``,
    ``'1e2'``, the empty string and values beyond 64 bits give null.
    """
    t = _c(text)
    return F.when(t.rlike(INTEGER_TEXT), F.trim(t).try_cast("bigint"))


def parse_decimal_text(text: Column | str) -> Column:
    """Finite DOUBLE of decimal number text, null otherwise (``nan``, ``inf``, ``4,99``)."""
    t = _c(text)
    value = F.trim(t).try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(t.rlike(DECIMAL_TEXT) & finite, value)


def parse_payload_time(text: Column | str) -> Column:
    """UTC instant of ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` text; null for any other text.

    A fraction of ``.5`` is half a second; impossible calendar dates give null.
    """
    t = _c(text)
    return F.when(t.rlike(PAYLOAD_TIME_TEXT), F.try_to_timestamp(t, F.lit(PAYLOAD_TIME_PATTERN)))


def format_micros(ts: Column | str) -> Column:
    """Instant as UTC text with six fraction digits, even when they are zero."""
    return F.date_format(_c(ts), MICROS_PATTERN)


def normalize_utc(wall_clock: Column | str, zone: str) -> Column:
    """The instant of a zone-less wall-clock time read in ``zone``.

    For ``TIMESTAMP`` columns (already instants) nothing needs converting;
    this is for ``TIMESTAMP_NTZ`` values recorded as local time.
    """
    local = F.convert_timezone(F.lit(zone), F.current_timezone(), _c(wall_clock).cast("timestamp_ntz"))
    return local.cast("timestamp")


def parse_json_fields(text: Column | str, schema: str, on_error: str = "null") -> Column:
    """Fields of a strict JSON object as a struct of ``schema`` (DDL, e.g. ``"time string, sin double"``).

    Text that is not strict JSON or does not fit the schema gives null, or
    with ``on_error="fail"`` fails the query with the offending text.
    """
    t = _c(text)
    fields = F.try_variant_get(strict_json(t), "$", schema)
    if on_error == "fail":
        bad = fields.isNull() & t.isNotNull()
        return F.when(bad, F.raise_error(F.concat(F.lit("payload does not fit the schema: "), t))).otherwise(fields)
    if on_error != "null":
        raise ValueError("on_error must be 'null' or 'fail' for a column; filter rows to drop them")
    return fields
