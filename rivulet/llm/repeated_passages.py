"""Remove passages that an earlier document has: every byte covered by a 50-byte string that also starts there.

Comparing all suffixes of a corpus in one place is out of reach, so the work is
dealt out by anchors.  The anchor of a 50-byte string is the least hash among
its 24-byte pieces; equal strings have equal anchors.

1. Anchors found in one document only are ruled out, from four bytes each.
2. What is left goes to where its anchor is dealt, with its text.  A stretch
   equal to one of an earlier document goes whole.
   Anchors of very many stretches would fill one task; each string under them is dealt by a hash of its own.
3. Stretches that share an anchor but differ are settled by merging the
   Burrows-Wheeler transforms of shards of them: suffixes that share 50
   characters form an interval, and its earliest document keeps them.
4. The strings found are taken out of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import binary_column, loads
from rivulet.llm.suffix_merge import merged, repeated_intervals, sort_shard

LENGTH = 50
PIECE = 24
STRETCH = 80
SEGMENT = 1 << 17
UNIT = 3000
COMMON = 3000
SHARDS = 4
TEXT_TOGETHER = 1 << 26

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_FOUND = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("key", "<i8"), ("start", "<i8"), ("count", "<i4"), ("gone", "<i4")])


def segments(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Rows, offsets and bytes of texts, about a megabyte at a time.

    Long texts are cut so that every string of ``LENGTH`` bytes lies in one segment.
    """
    rows, offsets, parts, held = [], [], [], 0
    for row, value in enumerate(binary_column(texts)):
        data = value.as_py()
        for at in range(0, max(len(data) - LENGTH + 1, 0), SEGMENT):
            parts.append(data[at : at + SEGMENT + LENGTH - 1])
            rows.append(row)
            offsets.append(at)
            held += len(parts[-1])
            if held >= SEGMENT:
                yield np.array(rows), np.array(offsets), parts
                rows, offsets, parts, held = [], [], [], 0
    if parts:
        yield np.array(rows), np.array(offsets), parts


def stretches(parts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: anchor, segment, start in the joined bytes, count; and those bytes."""
    data = np.frombuffer(b"".join(parts) + b"\0" * STRETCH, np.uint8)
    n = len(data) - STRETCH
    wide = loads(data, "<u8")
    mixed = wide[:n] * _A
    for k in range(8, PIECE, 8):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _A + wide[k : n + k] * _B
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _A
    least, span = mixed ^ (mixed >> np.uint64(29)), 1
    pieces = LENGTH - PIECE + 1
    while span < pieces:
        step = min(span, pieces - span)
        least[:-step] = np.minimum(least[:-step], least[step:])
        span += step
    ends = np.cumsum([len(p) for p in parts])
    inside = np.zeros(n + 1, np.int8)
    inside[np.concatenate([[0], ends[:-1]])] += 1
    inside[ends - LENGTH + 1] -= 1
    inside = np.cumsum(inside[:n], dtype=np.int8) > 0
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])]))
    count = np.diff(new, append=n)
    new, count = new[inside[new]], count[inside[new]]
    # Text that repeats itself has the same least hash again and again; its runs are cut to what a stretch holds.
    most = STRETCH - LENGTH + 1
    times = -(-count // most)
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    new, count = np.repeat(new, times) + nth * most, np.minimum(np.repeat(count, times) - nth * most, most)
    return least[new], np.searchsorted(ends, new, side="right"), new, count, data


def _anchor_lists(buckets: int):
    """For every bucket of anchors, half of each anchor's bits, the number from each document, and the documents' keys."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(anchor, rows[part]) for rows, _, parts in segments(batch["data"]) for anchor, part, *_ in [stretches(parts)]]
            if not found:
                continue
            anchors, rows = np.concatenate([a for a, _ in found]), np.concatenate([r for _, r in found])
            keys, bucket = batch["key"].to_numpy(), (anchors % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
            order = np.argsort(bucket, kind="stable")
            out = []
            for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                present, counts = np.unique(rows[own], return_counts=True)
                out.append((int(bucket[own[0]]), (anchors[own] >> np.uint64(32)).astype("<u4").tobytes(), counts.astype("<u4").tobytes(), keys[present].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["bucket", "anchors", "counts", "keys"])

    return lists


def _shared_anchors(blocks: int):
    """The anchors of a bucket that several documents have, packed for every block of documents.

    A common anchor has more than ``COMMON`` stretches.  It is given as half of
    its bits and its bucket, which is what was counted, so all documents agree.
    """

    def shared_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in batch.to_pylist()]
        for bucket in sorted({r["bucket"] for r in rows}):
            own = [r for r in rows if r["bucket"] == bucket]
            join = lambda name, kind: np.frombuffer(b"".join(r[name] for r in own), kind)
            anchors, counts, keys = join("anchors", "<u4"), join("counts", "<u4"), join("keys", "<i8")
            doc = np.repeat(np.arange(len(keys), dtype=np.int32), counts)
            order = np.argsort(anchors, kind="stable")
            first = np.flatnonzero(np.diff(anchors[order].astype(np.int64), prepend=-1))
            many = np.minimum.reduceat(doc[order], first) != np.maximum.reduceat(doc[order], first) if len(first) else first > 0
            times = np.diff(first, append=len(order))
            shared = np.zeros(len(anchors), bool)
            shared[order] = np.repeat(many, times)
            common = anchors[order][first[many & (times > COMMON)]]
            doc, anchors = doc[shared], anchors[shared]
            block = (keys.view(np.uint64) % np.uint64(blocks)).astype(np.int64)[doc]
            order = np.argsort(block, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(order) else []:
                present, counts = np.unique(doc[part], return_counts=True)
                held = np.isin(anchors[part], common)
                packed = keys[present], counts.astype("<u4"), anchors[part], keys[doc[part[held]]], _code(anchors[part[held]], bucket)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(block[part[0]])]), *(pa.array([x.tobytes()]) for x in packed)],
                    ["block", "keys", "counts", "anchors", "common_keys", "common"],
                )

    return shared_in


def _code(halves: np.ndarray, bucket: int) -> np.ndarray:
    """Half of an anchor's bits and the bucket that it was counted in."""
    return (halves.astype("<u8") << np.uint64(32)) + np.uint64(bucket)


def _anchors_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a document, with its shared anchors of all buckets and which of them are common."""
    rows = [r for batch in batches for r in batch.to_pylist()]
    for block in sorted({r["block"] for r in rows}):
        own = [r for r in rows if r["block"] == block]
        join = lambda name, kind: np.frombuffer(b"".join(r[name] for r in own), kind)
        keys = np.repeat(join("keys", "<i8"), join("counts", "<u4"))
        present = np.unique(keys)

        def by_document(owners: np.ndarray, values: np.ndarray) -> pa.Array:
            order = np.argsort(owners, kind="stable")
            cuts = values.itemsize * np.searchsorted(owners[order], present)
            data = values[order].tobytes()
            return pa.array([data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)])], pa.binary())

        yield pa.RecordBatch.from_arrays(
            [pa.array(present), by_document(keys, join("anchors", "<u4")), by_document(join("common_keys", "<i8"), join("common", "<u8"))],
            ["key", "shared", "common"],
        )


def _shared_stretches(buckets: int, lists: int):
    """Stretches with shared anchors, packed by bucket; copies within a batch are settled here.

    ``lists`` is the number of buckets that anchors were counted in.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, keys = batch["doc"].to_numpy(), batch["key"].to_numpy()
            shared = [np.frombuffer(x, "<u4") for x in batch["shared"].to_pylist()]
            found, texts = [], []
            for rows, offsets, parts in segments(batch["data"]):
                anchor, part, start, count, data = stretches(parts)
                row = rows[part]
                here = np.unique(rows)
                known = np.concatenate([shared[r].astype(np.uint64) + (np.uint64(r) << np.uint64(32)) for r in here])
                keep = np.flatnonzero(np.isin((anchor >> np.uint64(32)) + (row.astype(np.uint64) << np.uint64(32)), known))
                anchor, part, start, count, row = (x[keep] for x in (anchor, part, start, count, row))
                own = np.zeros(len(keep), _FOUND)
                base = np.cumsum([0] + [len(p) for p in parts[:-1]])
                own["anchor"], own["doc"], own["key"], own["count"] = anchor, docs[row], keys[row], count
                own["start"] = start - base[part] + offsets[part]
                text = data[np.minimum(start[:, None] + np.arange(STRETCH), len(data) - 1)]
                text[np.arange(STRETCH) >= (count + LENGTH - 1)[:, None]] = 0
                found.append(own)
                texts.append(text)
            if found:
                common = np.unique(np.frombuffer(b"".join(batch["common"].to_pylist()), "<u8"))
                found, texts, _ = _copies(np.concatenate(found), np.concatenate(texts))
                yield from _packed(*_dealt_on(found, texts, common, lists), buckets)

    return cut


def _dealt_on(found: np.ndarray, texts: np.ndarray, common: np.ndarray, lists: int) -> tuple[np.ndarray, np.ndarray]:
    """Give what need not meet under its anchor another one, so that no task gets all of a common anchor.

    Stretches that are settled go by their document.  Under a common anchor
    every other string becomes a stretch by itself, whose anchor is its hash.
    """
    settled = found["gone"] != 0
    found["anchor"][settled] = found["key"][settled].view(np.uint64)
    code = ((found["anchor"] >> np.uint64(32)) << np.uint64(32)) + found["anchor"] % np.uint64(lists)
    split = np.isin(code, common) & ~settled
    if split.any():
        times = found["count"][split]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        single = np.repeat(found[split], times)
        strings = np.zeros((len(single), STRETCH), np.uint8)
        row = np.repeat(np.flatnonzero(split), times)
        strings[:, :LENGTH] = texts[row[:, None], nth[:, None] + np.arange(LENGTH)]
        single["start"] += nth
        single["count"] = 1
        single["anchor"] = _text_hash(np.full(len(single), LENGTH), strings)
        single, strings, _ = _copies(single, strings)
        settled = single["gone"] != 0
        single["anchor"][settled] = single["key"][settled].view(np.uint64)
        found, texts = np.concatenate([found[~split], single]), np.concatenate([texts[~split], strings])
    order = np.argsort(found["anchor"], kind="stable")
    return found[order], texts[order]


def _text_hash(seed: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """A hash of every text and the number beside it."""
    same = seed.astype(np.uint64)
    for column in np.ascontiguousarray(texts).view("<u8").T:
        same = (same ^ (same >> np.uint64(31))) * _A + column * _B
    return same ^ (same >> np.uint64(32))


def _copies(found: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mark stretches that an earlier document has as a whole; returns them ordered by anchor and text, and a text's number."""
    same = _text_hash(found["count"], texts)
    order = np.lexsort((found["doc"], same, found["anchor"]))
    found, texts, same = found[order], texts[order], same[order]
    new = np.ones(len(found), bool)
    new[1:] = (found["anchor"][1:] != found["anchor"][:-1]) | (same[1:] != same[:-1])
    number = np.cumsum(new) - 1
    found["gone"] |= found["doc"] > found["doc"][new][number]
    return found, texts, number


def _packed(found: np.ndarray, texts: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row a bucket, compressed, since stretches of one passage have most bytes in common."""
    pack = zstandard.ZstdCompressor(3).compress
    bucket = found["anchor"] % np.uint64(buckets)
    rows = []
    for b in np.unique(bucket):
        own = bucket == b
        kept = texts[own & (found["gone"] == 0)]
        rows.append((int(b), pack(found[own].tobytes()), pack(kept.tobytes())))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "found", "texts"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of string starts to remove: ``key, start, count``."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = [r for batch in batches for r in batch.to_pylist()]
    for bucket in sorted({r["bucket"] for r in rows}):
        own = [r for r in rows if r["bucket"] == bucket]
        found = np.frombuffer(b"".join(unpack(r["found"]) for r in own), _FOUND)
        texts = np.frombuffer(b"".join(unpack(r["texts"]) for r in own), np.uint8).reshape(-1, STRETCH)
        gone = found[found["gone"] != 0]
        found, texts, number = _copies(found[found["gone"] == 0], texts)
        out = [(gone["key"], gone["start"], gone["count"])]
        whole = found["gone"] != 0
        out.append(tuple(found[name][whole] for name in ("key", "start", "count")))
        out += _differing(found[~whole], texts[~whole], number[~whole])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], ["key", "start", "count"]
        )


def _differing(found: np.ndarray, texts: np.ndarray, number: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Settle stretches that share an anchor but not the whole text; all of one text are of one document."""
    if not len(found):
        return
    first = np.flatnonzero(np.diff(number, prepend=-1))
    group = np.cumsum(np.diff(found["anchor"][first], prepend=found["anchor"][first][:1]) != 0)
    size, copies = np.bincount(group), np.diff(first, append=len(number))
    several = np.flatnonzero(size[group] > 1)
    # A unit ends with an anchor once it has enough texts.
    unit = (np.cumsum(size * (size > 1)) - 1)[group[several]] // UNIT
    for own in np.split(several, np.flatnonzero(np.diff(unit)) + 1) if len(several) else []:
        docs, lengths = found["doc"][first[own]], found["count"][first[own]] + LENGTH - 1
        text, start = _earlier(texts[first[own]], lengths, docs)
        times = copies[own[text]]
        row = np.repeat(first[own[text]] - np.cumsum(times) + times, times) + np.arange(times.sum())
        yield found["key"][row], found["start"][row] + np.repeat(start, times), np.ones(len(row), np.int64)


def _earlier(texts: np.ndarray, lengths: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and place of all strings of ``LENGTH`` bytes that a text of an earlier document has too.

    A zero byte within a text would close it, so zeros become the byte 255,
    which UTF-8 never has.
    """
    width = texts.shape[1] + 1
    inside = np.arange(width) < lengths[:, None]
    padded = np.pad(texts, ((0, 0), (0, 1)))
    padded = np.where(inside & (padded == 0), np.uint8(255), padded)
    closed = np.arange(width) <= lengths[:, None]
    shards, starts, owners, places = [], 0, [], []
    for part in np.array_split(np.arange(len(texts)), min(SHARDS, len(texts))):
        shard = sort_shard(padded[part][closed[part]])
        owner, place = np.nonzero(closed[part])
        owners.append(part[owner][shard.rows])
        places.append(place[shard.rows])
        shards.append(shard)
    rows, common = merged(shards, LENGTH)
    owner, place = np.concatenate(owners)[rows], np.concatenate(places)[rows]
    first = repeated_intervals(common, LENGTH)
    least = np.repeat(np.minimum.reduceat(docs[owner], first), np.diff(first, append=len(rows)))
    gone = docs[owner] > least
    return owner[gone], place[gone]


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes that the removed strings cover, and the runs of bytes that went."""
    for batch in batches:
        texts, spans = [], []
        for data, removed in zip(binary_column(batch["data"]), batch["removed"]):
            data = data.as_py()
            runs: list[list[int]] = []
            if removed.is_valid:
                start, count = (removed.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(start, kind="stable")
                start, stop = start[order], (start + count)[order] + LENGTH - 1
                reach = np.maximum.accumulate(stop)
                new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
                runs = np.stack([start[new], reach[np.concatenate([new[1:] - 1, [len(reach) - 1]])]], 1).tolist()
            free, kept = 0, []
            for a, b in runs:
                kept.append(data[free:a])
                free = b
            texts.append(b"".join([*kept, data[free:]]))
            spans.append(runs)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(x.as_py()) for x in binary_column(batch["data"])], pa.int64()),
             pa.array(texts, pa.binary()), pa.array(spans, pa.list_(pa.list_(pa.int64())))],
            ["doc_id", "n_bytes", "kept", "spans"],
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, kept, spans`` of every document: what is left of its bytes, and the runs removed.

    Earlier means a smaller ``doc_id``; a null id is later than all others, and
    rows with one id leave each other alone.  Null texts are empty.  Repeated
    rows each get a row.
    """
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    lists = size // TEXT_TOGETHER + 1
    dealt = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * lists)
    texts = docs.select(
        F.xxhash64("doc_id", "text").alias("key"),
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    shared = (
        texts.select("key", "data")
        .mapInArrow(_anchor_lists(lists), "bucket long, anchors binary, counts binary, keys binary")
        .repartition(lists, "bucket")
        .mapInArrow(_shared_anchors(lists), "block long, keys binary, counts binary, anchors binary, common_keys binary, common binary")
        .repartition(lists, "block")
        .mapInArrow(_anchors_by_document, "key long, shared binary, common binary")
    )
    removed = (
        texts.join(shared, "key")
        .mapInArrow(_shared_stretches(dealt, lists), "bucket long, found binary, texts binary")
        .repartition("bucket")
        .mapInArrow(_removed, "key long, start long, count long")
        .groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("removed"))
    )
    # Both joins take the same columns of the texts, so Spark shuffles the texts once.
    return texts.join(removed, "key", "left").mapInArrow(
        _remaining, "doc_id long, n_bytes long, kept binary, spans array<array<long>>"
    )


def kept_digests(docs: DataFrame) -> DataFrame:
    """Sizes and a SHA-256 of what is left of every document."""
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + F.get(s, F.lit(1)) - F.get(s, F.lit(0)))
    return without_repeats(docs).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
