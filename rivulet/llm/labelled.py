"""Labelled documents, and word features of texts in numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import loads

_MIX = np.uint64(0x9E3779B97F4A7C15)


def remainder(doc_id: Column, by: int) -> Column:
    """Remainder of the CRC-32 of the id as text; zero for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % by, F.lit(0))


def known_labels(labels: DataFrame, label: str, usable: Column) -> DataFrame:
    """``(doc_id, label)`` of every usable id; ids with a null or with contrary labels are left out."""
    return (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & usable)
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
        .select("doc_id", "label")
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """At most ``most`` labelled documents as ``(doc_id, text, lang, label)``.

    Ids are taken in order of a hash, so a rerun takes the same.
    """
    known = known_labels(labels, label, usable).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text", "lang").join(F.broadcast(known), "doc_id")


def flat(texts: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array of bytes, mapped by ``table``, with a blank (zero) around each.

    Returns the array, padded for wide loads, and where each text ends.
    """
    data = table[np.frombuffer(b" " + b" ".join(texts) + b" " * 9, np.uint8)]
    return data, np.cumsum([len(t) + 1 for t in texts])


def words(data: np.ndarray, ends: np.ndarray, stem: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of non-zero bytes, and how many lie before the end of each text.

    The hash sees the first and last eight bytes and the length, or only the
    first ``stem`` bytes.
    """
    full = data != 0
    edge = np.flatnonzero(full[1:] != full[:-1]) + 1
    start, stop = edge[::2], edge[1::2]
    size = (stop - start).astype(np.uint64)
    wide = loads(data, "<u8")
    cut = np.uint64(64) - np.uint64(8) * np.minimum(size, np.uint64(stem or 8))
    mixed = ((wide[start] << cut) >> cut) * _MIX
    if not stem:
        mixed = (mixed ^ (wide[np.maximum(stop - 8, start)] * (size > 8) + size)) * _MIX
    return (mixed ^ (mixed >> np.uint64(29))) * _MIX, np.searchsorted(start, ends)


def sums(values: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between the places in ``upto``."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[upto]
    return np.diff(total, prepend=0.0)
