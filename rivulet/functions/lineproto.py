"""Line-protocol text of time-series points, built with column expressions.

A line is ``measurement[,tag=value] field=value time``.  Measurement names
escape commas, spaces and backslashes with a backslash; tag keys, tag values and
field keys also escape equals signs.  Float values are written in decimal text that parses back to
the same double, integers carry the ``i`` suffix, and times are integer
nanoseconds since the epoch.  An empty tag value cannot be written, so the
tag is left out for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _escape(text: Column, chars: str) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for ch in chars:
        out = F.regexp_replace(out, "\\" + ch if ch != " " else " ", "\\\\" + ch)
    return out


def escape_measurement(text: Column) -> Column:
    """Escape a measurement name: comma and space."""
    return _escape(text, ", ")


def escape_key(text: Column) -> Column:
    """Escape a tag key, tag value or field key: comma, equals sign and space."""
    return _escape(text, ",= ")


def epoch_nanos(ts: Column) -> Column:
    """Instant as integer nanoseconds since the epoch."""
    return F.unix_micros(ts) * F.lit(1000)


def float_text(value: Column) -> Column:
    """Decimal text of a double that parses back to the same double."""
    return value.cast("double").cast("string")


def line(
    measurement: Column,
    field: Column,
    value_text: Column,
    time: Column,
    tag_key: str | None = None,
    tag_value: Column | None = None,
) -> Column:
    """One line of line protocol; the tag is written only when its value is non-empty."""
    head = escape_measurement(measurement)
    if tag_key is not None and tag_value is not None:
        tag = F.when(
            tag_value.isNotNull() & (F.length(tag_value) > 0),
            F.concat(F.lit("," + tag_key + "="), escape_key(tag_value)),
        ).otherwise(F.lit(""))
        head = F.concat(head, tag)
    stamp = epoch_nanos(time).cast("string")
    return F.concat(head, F.lit(" "), escape_key(field), F.lit("="), value_text, F.lit(" "), stamp)
