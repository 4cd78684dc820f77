"""Pack tokenized documents into windows of one length by multiway differencing.

Documents longer than a window fill whole windows first.  What is left is
packed a few thousand pieces at a time: partial partitions are merged, two at a
time, so that the fullest windows of one meet the emptiest of the other
(Karmarkar and Karp).  That gives nearly equal windows.  If the fullest exceeds
the capacity, the windows become more.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import text_blocks
from rivulet.llm.tokens import word_tokenizer

WINDOW = 4096
END_ID = 2
TOGETHER = 4096


def differenced(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of every piece, from merging partial partitions with opposing imbalances."""
    # A partial partition: sums of its windows in use, largest first, and the node of each.
    order = np.argsort(-sizes, kind="stable")
    heap = [(-int(sizes[i]), k, np.array([sizes[i]]), np.array([i])) for k, i in enumerate(order)]
    heapq.heapify(heap)
    joins, nodes, turn = [], len(sizes), len(sizes)
    while len(heap) > 1:
        _, _, sums, own = heapq.heappop(heap)
        _, _, more, other = heapq.heappop(heap)
        over = max(len(sums) + len(more) - windows, 0)
        # The smallest of each that find no empty window opposite are put together.
        if over:
            new = np.arange(nodes, nodes + over)
            nodes += over
            joins.append((own[len(own) - over :], other[len(other) - over :][::-1], new))
            both = sums[len(sums) - over :] + more[len(more) - over :][::-1]
            sums = np.concatenate([sums[: len(sums) - over], more[: len(more) - over], both])
            own = np.concatenate([own[: len(own) - over], other[: len(other) - over], new])
        else:
            sums, own = np.concatenate([sums, more]), np.concatenate([own, other])
        down = np.argsort(-sums, kind="stable")
        sums, own = sums[down], own[down]
        spread = sums[0] - (sums[-1] if len(sums) == windows else 0)
        heapq.heappush(heap, (-int(spread), turn, sums, own))
        turn += 1
    window = np.zeros(nodes, np.int64)
    window[heap[0][3]] = np.arange(len(heap[0][3]))
    for left, right, new in reversed(joins):
        window[left] = window[right] = window[new]
    return window[: len(sizes)]


def windows_for(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of every piece, with windows added until none holds more than ``capacity``.

    Pieces that fill a window have one to themselves.  The others start with as
    few windows as could hold them.  How far the fullest lies above the mean
    tells how many more to try; each failure at least doubles the step, and the
    last step is halved until one window less has failed.
    """
    window = np.empty(len(sizes), np.int64)
    full = sizes == capacity
    window[full] = np.arange(full.sum())
    rest = sizes[~full]
    if not len(rest):
        return window
    total = int(rest.sum())
    # Two pieces of over half a window never share one.
    count = max(-(-total // capacity), int((2 * rest > capacity).sum()), 1)
    few, step, best = count - 1, 1, None
    while best is None or count - few > 1:
        tried = count if best is None else (few + count) // 2
        found = differenced(rest, tried)
        over = int(np.bincount(found, rest).max()) - capacity
        if over <= 0:
            best, count = found, tried
        elif best is None:
            room = total / tried - over
            few, count = tried, max(tried + step, min(-(-total // max(int(room), 1)), tried + tried // 8))
            step *= 2
        else:
            few = tried
    window[~full] = best + full.sum()
    return window


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Cut every document's ids, and an end id, into pieces of at most a window.

    Returns ``doc_id, start, length, ids, doc_tokens``; ``ids`` are
    little-endian 32-bit numbers.  A null or empty text is the end id alone.
    ``tokenizer`` is a file that every executor can open.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        names = ["doc_id", "start", "length", "ids", "doc_tokens"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
        for batch in batches:
            # Pieces of one block of texts are held at a time.
            for first, texts in text_blocks(batch["text"]):
                rows: list[tuple] = []
                doc_ids = batch["doc_id"].slice(first, len(texts)).to_pylist()
                for doc_id, ids in zip(doc_ids, words.encode([t.decode() for t in texts])):
                    ids += end
                    for at in range(0, len(ids), 4 * window):
                        piece = ids[at : at + 4 * window]
                        rows.append((doc_id, at // 4, len(piece) // 4, piece, len(ids) // 4))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def packed(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``window``.

    Pieces are packed with others of their partition, ``TOGETHER`` at a time,
    so nothing is shuffled.  A sequence's pieces follow each other from offset
    zero.  Other columns pass through.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for table in _together(batches, TOGETHER):
            sizes = table["length"].to_numpy()
            within = windows_for(sizes, window)
            order = np.argsort(within, kind="stable")
            upto = np.cumsum(sizes[order])
            first = np.flatnonzero(np.diff(within[order], prepend=-1))
            base = np.repeat(upto[first] - sizes[order][first], np.diff(first, append=len(order)))
            offset = np.empty(len(order), np.int64)
            offset[order] = upto - sizes[order] - base
            table = table.append_column("sequence_id", pa.array(sequence + within)).append_column("offset", pa.array(offset))
            sequence += int(within.max()) + 1
            yield from table.to_batches()

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    return pieces.mapInArrow(pack, schema)


def _together(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of ``rows`` rows; the last takes up to as many more, so that no small rest is packed alone."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        while sum(map(len, held)) >= 2 * rows:
            table = pa.Table.from_batches(held)
            yield table.slice(0, rows)
            held = table.slice(rows).to_batches()
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents; one row a piece, with the CRC-32 of its ids in place of them.

    ``tokenizer`` defaults to the word vocabulary in the folder that
    ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packed(pieces)
