"""Toxicity classifier: a small convolutional network over hashed words.

A word's embedding is the sum of one for the word and one for its first
letters, both hashed, so inflected forms help each other.  Filters one, two and three words wide slide over
a text; the strongest answer of each filter feeds a logistic output.  All
labelled documents train it, dealt into shards whose changes are averaged after
every pass.  Each language gets a threshold of its own, which flags a document
without touching its score.
"""

from __future__ import annotations

import dataclasses
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import staged, text_blocks
from rivulet.llm.labelled import flat, known_labels, remainder, words
from rivulet.llm.quality_classifier import scorer

BITS = 15
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
STEM = 4
EPOCHS = 5
SHARD_DOCUMENTS = 8000
BROADCAST_IDS = 1 << 20
BLOCK = 1024
CHANGES = "network int, block int, shard int, places binary, change binary"

# All weights lie in one table with a row for each bucket, then rows for the filters, shift, output and bias.
_SHAPES = [*((w, DIMENSIONS, FILTERS) for w in WIDTHS), (len(WIDTHS) * FILTERS,), (len(WIDTHS) * FILTERS,), (1,)]
_ROWS = (2 << BITS) + math.ceil(sum(map(math.prod, _SHAPES)) / DIMENSIONS)

_LETTERS = np.zeros(256, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
for _byte in b"abcdefghijklmnopqrstuvwxyz":
    _LETTERS[[_byte, _byte - 32]] = _byte


def word_ids(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two buckets, of word and stem, for all words (runs of letters, in lower case), and counts up to the end of each text."""
    letters = flat(texts, _LETTERS)
    (whole, upto), (stems, _) = words(*letters), words(*letters, stem=STEM)
    ids = np.stack([whole, stems]) >> np.uint64(64 - BITS)
    return ids.astype(np.int64) + np.array([[0], [1 << BITS]]), upto


@dataclasses.dataclass
class ToxicityModel:
    """Filters applied to every bucket beforehand: ``answers[width][place]`` is buckets by filters."""

    answers: list[list[np.ndarray]]
    shift: np.ndarray
    output: np.ndarray
    bias: float

    def pooled(self, ids: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """The strongest answer of every filter in every text, at least zero."""
        start = np.concatenate([[0], upto[:-1]])
        pooled = []
        for width, tables in zip(WIDTHS, self.answers):
            own = np.zeros((len(upto), FILTERS), np.float32)
            some = np.flatnonzero(upto - start >= width)
            if len(some):
                count = ids.shape[1] - width + 1
                moved = sum(table.take(own_ids[k : count + k], 0) for k, table in enumerate(tables) for own_ids in ids)
                # Odd runs of the reduction hold the windows that reach into the next text.
                bounds = np.stack([start[some], upto[some] - width + 1], 1).ravel()
                own[some] = np.maximum.reduceat(np.concatenate([moved, moved[-1:]]), bounds)[::2]
            pooled.append(own)
        return np.maximum(np.concatenate(pooled, 1) + self.shift, 0)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Chance that each text is toxic."""
        return 1 / (1 + np.exp(-(self.pooled(*word_ids(texts)) @ self.output + self.bias).astype(np.float64)))


def parts_of(table: np.ndarray) -> list[np.ndarray]:
    """Views of the embeddings, the filters of each width, shift, output and bias in a table of weights."""
    rest = table[2 << BITS :].reshape(-1)
    ends = np.cumsum([math.prod(shape) for shape in _SHAPES])
    return [table[: 2 << BITS], *(rest[end - math.prod(shape) : end].reshape(shape) for end, shape in zip(ends, _SHAPES))]


def untrained(random: np.random.Generator) -> np.ndarray:
    """Two tables: the weights to start from, and what each has moved (sums of squares)."""
    network = np.stack([np.zeros((_ROWS, DIMENSIONS), np.float32), np.full((_ROWS, DIMENSIONS), 1e-2, np.float32)])
    embeddings, *filters, _, output, _ = parts_of(network[0])
    embeddings[:] = random.normal(0, 0.01, embeddings.shape)
    for f in [*filters, output]:
        f[:] = random.normal(0, 0.5, f.shape)
    return network


def learn(network: np.ndarray, bags: list[np.ndarray], labels: np.ndarray, order: np.ndarray, rate: float = 0.05) -> None:
    """Change a network by one pass over the texts in ``order``, given as word ids.

    Only the windows that win the pooling pass errors back.  Steps shrink with
    what a weight has moved before, so rare words learn as fast as common ones.
    """
    weights, moved = parts_of(network[0]), parts_of(network[1])
    embeddings, *filters, shift, output, bias = weights

    def move(k: int, at, by: np.ndarray) -> None:
        moved[k][at] += by * by
        weights[k][at] -= rate * by / np.sqrt(moved[k][at])

    for i in order:
        ids = bags[i]
        if ids.shape[1] < max(WIDTHS):
            continue
        vectors = embeddings.take(ids[0], 0) + embeddings.take(ids[1], 0)
        stacked = np.concatenate([f.transpose(0, 2, 1) for f in filters]).reshape(-1, DIMENSIONS)
        answers = iter((stacked @ vectors.T).reshape(-1, FILTERS, len(vectors)))
        places, tops = [], []
        for width in WIDTHS:
            count = ids.shape[1] - width + 1
            answer = next(answers)[:, :count]
            for k in range(1, width):
                answer = answer + next(answers)[:, k : count + k]
            places.append(answer.argmax(1))
            tops.append(answer.max(1))
        raw = np.concatenate(tops) + shift
        pooled = np.maximum(raw, 0)
        error = 1 / (1 + np.exp(-(pooled @ output + bias[0]))) - labels[i]
        if abs(error) < 0.01:
            continue
        back = np.where(raw > 0, error * output, 0).astype(np.float32)
        move(-2, slice(None), error * pooled)
        move(-1, slice(None), np.float32([error]))
        move(-3, slice(None), back)
        touched, amounts = [], []
        for w, (width, f) in enumerate(zip(WIDTHS, filters)):
            own = back[w * FILTERS : (w + 1) * FILTERS]
            # Words by filters, for the window that won each filter.
            window = places[w] + np.arange(width)[:, None]
            touched.append(ids.take(window, 1).swapaxes(0, 1).ravel())
            amounts.append(np.repeat(own[:, None] * f.transpose(0, 2, 1), 2, 0).reshape(-1, DIMENSIONS))
            move(w + 1, slice(None), vectors.take(window, 0).transpose(0, 2, 1) * own)
        rows, which = np.unique(np.concatenate(touched), return_inverse=True)
        change = np.zeros((len(rows), DIMENSIONS), np.float32)
        np.add.at(change, which, np.concatenate(amounts))
        move(0, rows, change)


def model_of(network: np.ndarray) -> ToxicityModel:
    """What scoring needs of a network."""
    embeddings, *filters, shift, output, bias = parts_of(network[0])
    return ToxicityModel([[embeddings @ f[k] for k in range(len(f))] for f in filters], shift, output, float(bias[0]))


def constant_model(share: float) -> ToxicityModel:
    """Gives every text the same score, for labels of one class or none."""
    network = np.zeros((1, _ROWS, DIMENSIONS), np.float32)
    parts_of(network[0])[-1][0] = np.log((share + 1e-3) / (1 - share + 1e-3))
    return model_of(network)


def train(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.05, seed: int = 42) -> ToxicityModel:
    """Learn from labelled texts in memory (labels 0 and 1)."""
    if len(set(labels.tolist())) < 2:
        return constant_model(float(np.mean(labels)) if len(labels) else 0.5)
    random = np.random.default_rng(seed)
    network, bags = untrained(random), bags_of(texts)
    for _ in range(epochs):
        learn(network, bags, labels, random.permutation(len(texts)), rate)
    return model_of(network)


def bags_of(texts: list[bytes]) -> list[np.ndarray]:
    """The word ids of each text."""
    ids, upto = word_ids(texts)
    return np.split(ids, upto[:-1], 1)


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for shard in np.unique(shards).tolist():
            yield shard, batch.filter(pa.array(shards == shard))


def shard_learner(networks: np.ndarray, epoch: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass over every shard, each from the same networks; gives the rows of weights that changed.

    Network 0 and 1 leave out the documents of that half, the last takes all.
    """

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, pieces in itertools.groupby(_by_shard(batches), lambda piece: piece[0]):
            random, own = np.random.default_rng([epoch, shard]), networks.copy()
            for _, piece in pieces:
                labels, halves = piece["label"].to_numpy(), piece["half"].to_numpy()
                for first, texts in text_blocks(piece["text"]):
                    bags, here = bags_of(texts), slice(first, first + len(texts))
                    for k, network in enumerate(own):
                        learn(network, bags, labels[here], random.permutation(np.flatnonzero(halves[here] != k)))
            rows = []
            for k, (before, after) in enumerate(zip(networks, own)):
                places = np.flatnonzero((before != after).any((0, 2)))
                for block in np.unique(places // BLOCK).tolist():
                    at = places[places // BLOCK == block]
                    rows.append((k, block, shard, *_packed(at % BLOCK, (after[:, at] - before[:, at]).swapaxes(0, 1))))
            yield _change_batch(rows)

    return changes


def _packed(places: np.ndarray, change: np.ndarray) -> tuple[bytes, bytes]:
    return places.astype(np.int32).tobytes(), change.astype(np.float32).tobytes()


def _unpacked(places: bytes, change: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(places, np.int32), np.frombuffer(change, np.float32).reshape(-1, 2, DIMENSIONS)


def _change_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"network": pa.int32(), "block": pa.int32(), "shard": pa.int32(), "places": pa.binary(), "change": pa.binary()}
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def mean_change(changes: pa.Table) -> pa.Table:
    """The mean change of each row of a block over the shards that changed it, so rare words are not held back."""
    total, count = np.zeros((BLOCK, 2, DIMENSIONS)), np.zeros(BLOCK)
    changes = changes.sort_by("shard")
    for places, change in zip(changes["places"], changes["change"]):
        at, by = _unpacked(places.as_py(), change.as_py())
        total[at] += by
        count[at] += 1
    at = np.flatnonzero(count)
    row = (changes["network"][0].as_py(), changes["block"][0].as_py(), None, *_packed(at, total[at] / count[at, None, None]))
    return pa.Table.from_batches([_change_batch([row])])


def trained(rows: DataFrame, seed: int = 42) -> np.ndarray:
    """Three networks learned from ``rows`` (see ``training_rows``): without each half, and from all."""
    networks = np.stack([untrained(np.random.default_rng(seed))] * 3)
    texts = rows.select("text", "label", "half", "shard")
    for epoch in range(EPOCHS):
        changes = texts.mapInArrow(shard_learner(networks, epoch), CHANGES)
        for r in changes.groupBy("network", "block").applyInArrow(mean_change, CHANGES).collect():
            at, by = _unpacked(r["places"], r["change"])
            networks[r["network"]][:, r["block"] * BLOCK + at] += by.swapaxes(0, 1)
    return networks


def _best_cut(counts: pd.DataFrame) -> pd.DataFrame:
    """The cut of one language, from its documents and toxic ones at each thousandth of the score."""
    toxic = np.bincount(counts.thousandth, counts.toxic, 1001)
    clean = np.bincount(counts.thousandth, counts.documents, 1001) - toxic
    right = toxic[::-1].cumsum()[::-1] + clean.cumsum() - clean
    cuts = np.arange(1001) / 1000
    best = np.argmax(right / counts.documents.sum() - 1e-3 * np.abs(cuts - 0.5))
    return pd.DataFrame({"lang": counts.lang[:1], "cut": cuts[best]})


def language_thresholds(scored: DataFrame) -> DataFrame:
    """``(lang, cut)``: the thousandth that gets most documents of a language right, with a slight pull to a half.

    Counts every row of ``scored``, which has ``lang, label, score``.
    """
    return (
        scored.where("lang is not null")
        .groupBy("lang", F.floor(F.col("score") * 1000).cast("int").alias("thousandth"))
        .agg(F.count("*").alias("documents"), F.sum("label").alias("toxic"))
        .groupBy("lang")
        .applyInPandas(_best_cut, "lang string, cut double")
    )


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from."""
    return remainder(doc_id, 5) == 0


def training_rows(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """Every labelled document as ``(text, lang, label, half, shard)``, in shards of about ``SHARD_DOCUMENTS``.

    Hashes deal the documents and order them, so a rerun learns the same.
    """
    known = known_labels(labels, "toxic", usable)
    count = known.count()
    shards = max(1, math.ceil(count / SHARD_DOCUMENTS))
    if count <= BROADCAST_IDS:  # Spares a shuffle of all texts.
        known = F.broadcast(known)
    rows = docs.join(known, "doc_id").select(
        "text", "lang", F.col("label").cast("int").alias("label"),
        F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int").alias("shard"),
        F.xxhash64("text", "doc_id").alias("place"),
    )
    # More partitions than shards, so that few of them hold two.
    return staged(rows.repartition(4 * shards, "shard").sortWithinPartitions("shard", "place"), "labelled-texts")


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> tuple[ToxicityModel, DataFrame]:
    """The model and the thresholds by language, both from all documents that ``labels.toxic`` marks and ``usable`` allows.

    For the thresholds each half of them is scored by a network that learned from the other half.
    """
    rows = training_rows(docs, labels, F.lit(True) if usable is None else usable)
    count, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if 0 < toxic < count:
        *halves, model = map(model_of, trained(rows))
    else:
        *halves, model = [constant_model(toxic / count if count else 0.5)] * 3
    first, second = (
        rows.where(F.col("half") == k).select("lang", "label", scorer(half)("text").alias("score")) for k, half in enumerate(halves)
    )
    return model, staged(language_thresholds(first.union(second)), "thresholds")


def scored_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted, flagged``.

    ``predicted`` cuts at a half; ``flagged`` at the threshold of the
    document's language (a half for null and unseen ones).  A text with no
    words gets the score of the biases alone.  Repeated rows score alike.
    """
    model, cuts = fit(docs, labels, ~held_out(F.col("doc_id")))
    scores = docs.select("doc_id", "lang", held_out(F.col("doc_id")).alias("held_out"), scorer(model)("text").alias("score"))
    return scores.join(F.broadcast(cuts), "lang", "left").select(
        "doc_id", "held_out", "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= F.coalesce("cut", F.lit(0.5))).alias("flagged"),
    )
