"""Finds stretches of text that repeat with a period, word for word.

A run repeats its first ``period`` words at least four times, so each of its
words occurs four times or more within it.  Words that are rarer than that in a
segment of text split it; the parts are counted anew until nothing splits any
more.  Few words are left, and only those are compared with the words ``lag``
places on, for every lag that still fits four times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import text_blocks

LEAST_WORDS = 6
REPEATS = 4
_PROBES = 16


def surviving_words(ids: np.ndarray, repeats: int = REPEATS, least: int = LEAST_WORDS) -> np.ndarray:
    """Places of the words that are left after splitting at rare ones, in order.

    A segment is a stretch of neighbouring places; it goes when it is shorter than ``least``.
    """
    places = np.arange(len(ids))
    while len(places):
        segment = np.cumsum(np.diff(places, prepend=places[0]) != 1)
        _, word, count = np.unique(segment * (int(ids.max()) + 1) + ids[places], return_inverse=True, return_counts=True)
        stays = (count[word] >= repeats) & (np.bincount(segment)[segment] >= least)
        if stays.all():
            break
        places = places[stays]
    return places


def _extent(ids: np.ndarray, place: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``place`` in which words ``lag`` apart are equal; empty if those at ``place`` differ."""

    def equal(at: int, step: int) -> int:
        """How many places from ``at`` on, going by ``step``, equal the word ``lag`` after them."""
        found, size = 0, 64
        while True:
            room = min(size, len(ids) - lag - at if step > 0 else at + 1)
            if room <= 0:
                return found
            low = at if step > 0 else at - room + 1
            same = (ids[low : low + room] == ids[low + lag : low + lag + room])[::step]
            if not same.all():
                return found + int(same.argmin())
            found, at, size = found + room, at + step * room, size * 2

    return place - equal(place - 1, -1), place + equal(place, 1) + lag


def lag_runs(ids: np.ndarray, longest: int, repeats: int = REPEATS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, for periods that fit ``repeats`` times into ``longest`` words.

    A run holds ``repeats`` multiples of its period as places, whose words are
    equal.  So a lag compares only every ``lag``-th word, and looks closely
    where that many are equal in a row.
    """
    runs, seen = [], set()
    for lag in range(1, longest // repeats + 1):
        every = ids[::lag]
        same = every[1:] == every[:-1]
        row = same[: max(len(same) - repeats + 2, 0)].copy()
        for k in range(1, repeats - 1):
            row &= same[k : k + len(row)]
        starts = np.flatnonzero(row) * lag
        # All words between the first of these multiples and the one before the last repeat too.
        for ahead in np.linspace(1, (repeats - 2) * lag - 1, _PROBES, dtype=np.int64) if len(starts) else ():
            starts = starts[ids[starts + ahead] == ids[starts + ahead + lag]]
        end = 0
        for place in starts.tolist():
            if place >= end:
                start, stop = _extent(ids, place, lag)
                end = max(stop - lag, place + 1)
                # A run of a shorter period has been found before, with the same ends.
                if stop - start >= max(least, repeats * lag) and (start, stop) not in seen:
                    seen.add((start, stop))
                    runs.append((start, stop - start, lag))
    return runs


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of every list of words, by start and period."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    # A word of its own stands before each text.
    first = np.cumsum(lengths + 1) - lengths
    words = pa.array((w for words in texts for w in (b"\n", *words)), pa.binary()).dictionary_encode()
    ids = words.indices.to_numpy().astype(np.int64)
    ids[first - 1] = len(words.dictionary) + np.arange(len(texts))
    places = surviving_words(ids)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not len(places):
        return found
    # Survivors close ranks, with a word of its own before each segment.
    new = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    kept = np.insert(ids[places], new, -1 - np.arange(len(new)))
    where = np.insert(places, new, -1)
    longest = int(np.diff(new, append=len(places)).max())
    for start, length, period in lag_runs(kept, longest):
        text = int(np.searchsorted(first, where[start], "right")) - 1
        found[text].append((int(where[start] - first[text]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that only repeat the first period of a run."""
    if runs:
        stays = np.ones(len(words), bool)
        for start, length, period in runs:
            stays[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(stays)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of every document.

    ``runs`` is an array of ``start, length, period`` in words, by start and
    period: every stretch of at least six words and four periods that no
    neighbouring word prolongs.  ``collapsed`` is the text with each run cut to
    its first period and single spaces between words.  Words end at ASCII
    white space.  Null, empty and blank texts have no runs and an empty
    ``collapsed``; repeated rows each get a row.  No documents give no rows.
    """
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    run = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_blocks(batch["text"]):
                words = [t.split() for t in texts]
                runs = runs_of_texts(words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(at, len(texts)),
                        pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs], run),
                        pa.array([collapsed(*pair).decode() for pair in zip(words, runs)], pa.string()),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """One row a document: its number of runs, the one repeating most often, and digests of all runs and of what is left.

    Among runs that repeat equally often the first one counts, then the one
    with the shorter period.  ``exponent_milli`` is a thousand times length by period.
    """
    most = F.aggregate(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        most.alias("most"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
