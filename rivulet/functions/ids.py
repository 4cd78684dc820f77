"""Stable row ids.

A replayed batch or a rerun must write the same ids, so ids are name-based
UUIDs (version 5, RFC 4122): SHA-1 of a namespace and a name built from the
row's natural key.  The expression runs in the JVM and equals Python's
``uuid.uuid5(namespace, name)``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Namespace of the ids made here (uuid5 of the URL namespace and this package name).
ROW_ID_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "rivulet:row-id")


def name_of(*parts: Column) -> Column:
    """Unambiguous name text from key columns: each part length-prefixed, nulls marked."""
    pieces = []
    for part in parts:
        text = part.cast("string")
        pieces.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~")))
    return F.concat_ws("|", *pieces)


def name_digest(name: Column, namespace: uuid.UUID = ROW_ID_NAMESPACE) -> Column:
    """SHA-1, in hexadecimal digits, that the version-5 UUID of ``name`` in ``namespace`` is made of."""
    return F.sha1(F.concat(F.lit(namespace.bytes), F.encode(name, "UTF-8")))


def uuid_text(digest: Column) -> Column:
    """Version-5 UUID text (lower-case, 8-4-4-4-12) of a ``name_digest``."""
    # The version digit becomes 5, the two upper bits of the variant digit binary 10.
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-5"),
        F.substring(digest, 14, 3),
        F.lit("-"),
        variant,
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )


def uuid5(name: Column, namespace: uuid.UUID = ROW_ID_NAMESPACE) -> Column:
    """Version-5 UUID text of ``name`` in ``namespace``."""
    return uuid_text(name_digest(name, namespace))


def row_id(*key: Column) -> Column:
    """Stable UUID of a row identified by ``key`` columns."""
    return uuid5(name_of(*key))


def with_row_id(rows: DataFrame, *key: str) -> DataFrame:
    """Adds ``id``, the ``row_id`` of the columns ``key``; for rows that come out of an aggregate.

    An aggregate works out its output without sharing subexpressions, so
    ``row_id`` there hashes every row several times.  The digest is a column of
    its own here, which Spark does not merge into the text that uses it often.
    """
    digested = rows.withColumn("_digest", name_digest(name_of(*map(F.col, key))))
    return digested.withColumn("id", uuid_text(F.col("_digest"))).drop("_digest")
