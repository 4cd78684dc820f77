"""Near-duplicates by SimHash.

A document's fingerprint takes each of its 64 bits by majority over the hashes
of its word shingles.  Documents whose fingerprints differ in few bits are
linked; every such pair is found by comparing tiles of fingerprints bit by bit.

Two fingerprints at most three bits apart agree on one quarter at least, and
their numbers of set bits differ by three at most.  So fingerprints are dealt
by each quarter and a band of bit counts, and tiles are compared within those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rivulet.llm.common import staged, text_blocks
from rivulet.llm.components import components

SHINGLE_WORDS = 3
RADIUS = 3
TILE = 1024
_BAND = 8


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """SimHash of a text, as a signed 64-bit number; zero for a text without words.

    ASCII letters are lower-cased and words split at ASCII white space.  Fewer
    words than a shingle make one of all of them.  A bit is set if more than
    half of the shingles' XXH64 values have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(len(words) - shingle + 1, 1)
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts[:count].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    hashes = np.fromiter((digest(line[a:b], seed) for a, b in pairs), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for k in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.int64)[0])


@F.arrow_udf(LongType())
def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of every text; a null is an empty text."""
    return pa.array((fingerprint(t) for _, block in text_blocks(texts) for t in block), pa.int64(), size=len(texts))


def tile_links(cells: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints sorted by cell and bit count, as few as connect what is near.

    Tiles are compared with those that follow while they share a cell; a pair
    of tiles in one cell is skipped if their bit counts are too far apart.
    """
    ones = np.bitwise_count(prints).astype(np.int16)
    label = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        end = min(i + TILE, len(prints)) - 1
        for j in range(i, len(prints), TILE):
            last = min(j + TILE, len(prints)) - 1
            if cells[j] > cells[end]:
                break
            if cells[i] == cells[last] and ones[j] - ones[end] > RADIUS:
                break
            near = np.bitwise_count(prints[i : end + 1, None] ^ prints[None, j : last + 1]) <= RADIUS
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            while len(a):
                a, b = label[a], label[b]
                apart = a != b
                a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
                np.minimum.at(label, b, a)
                while (label[label] != label).any():
                    label = label[label]
    moved = np.flatnonzero(label != np.arange(len(label)))
    return prints[moved], prints[label[moved]]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the rows of a partition, holding back the last cell until it is whole."""
    held = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def found(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in tile_links(cells, prints)], ["a", "b"])

    for batch in batches:
        cells = np.concatenate([held[0], batch["cell"].to_numpy()])
        prints = np.concatenate([held[1], batch["fingerprint"].to_numpy().view(np.uint64)])
        whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
        held = cells[whole:], prints[whole:]
        if whole:
            yield found(cells[:whole], prints[:whole])
    if len(held[0]):
        yield found(*held)


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values at most three bits apart."""
    ones = F.bit_count("fingerprint")
    band = F.floor(ones / _BAND)
    bands = F.array_distinct(F.array(band, F.floor((ones + RADIUS) / _BAND)))
    quarters = F.array(
        *(F.shiftleft(F.shiftrightunsigned("fingerprint", 16 * q).bitwiseAND(F.lit(0xFFFF)) + q * 0x10000, 8) for q in range(4))
    )
    return (
        prints.select("fingerprint", F.explode(quarters).alias("quarter"), bands.alias("bands"))
        .select("fingerprint", F.explode(F.transform("bands", lambda b: F.col("quarter") + b)).alias("cell"))
        .repartition("cell")
        .sortWithinPartitions("cell", F.bit_count("fingerprint"))
        .mapInArrow(_links, "a long, b long")
    )


def grouped(docs: DataFrame) -> DataFrame:
    """``docs`` with ``fingerprint`` (a long) and ``root``, the same for all documents of a group.

    Equal fingerprints are handled once, so copies cost nothing; texts without
    words share the fingerprint zero and are linked like any others.
    """
    docs = staged(docs.withColumn("fingerprint", fingerprints("text")).drop("text"), "fingerprints")
    roots = components(near_links(docs.select("fingerprint").distinct()))
    prints = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    prints = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    least = prints.groupBy("root").agg(F.min("first").alias("component_id"))
    return docs.join(prints.drop("first").join(least, "root"), "fingerprint")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    The component is named by the smallest ``doc_id`` reachable over links,
    nulls aside.  Repeated rows each get a row.  No documents give no rows.
    """
    return grouped(docs.select("doc_id", "text")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every group: the one with the smallest id, then the smallest hash of its text.

    A row that is repeated whole stays once.  Columns are kept as they are.
    """
    mark = F.xxhash64("text").alias("mark")
    groups = grouped(docs.select("doc_id", mark, "text"))
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "mark")).alias("kept"))
    first = first.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.mark").alias("kept_mark"))
    once = Window.partitionBy("kept_id", "kept_mark").orderBy("kept_id")
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_mark"))
    return (
        docs.join(first, same).withColumn("turn_", F.row_number().over(once)).where("turn_ = 1").select(*docs.columns)
    )
