"""Quality classifier: supervised subword embeddings.

Every word, pair of words and four-byte piece of a word has a learned vector,
found by hashing.  A document is the mean of its vectors; a softmax layer turns the mean
into the chance of each class.  Both are trained by stochastic gradient
descent, a document at a time.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import loads, text_blocks
from rivulet.llm.labelled import flat, labelled_sample, remainder, sums, words

BITS = 16
DIMENSIONS = 8
TRAINING_DOCUMENTS = 4000

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[9, 10, 11, 12, 13, 32]] = 0


def features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words, word pairs and pieces of all texts, each with its counts up to the end of each text.

    The hashes of a pair are joined by exclusive or, so a word that follows
    itself falls into one bucket, whatever the word.
    """
    data, ends = flat(texts, _PLAIN)
    hashes, upto = words(data, ends)
    yield (hashes >> np.uint64(64 - BITS)).astype(np.int64), upto
    pairs = np.concatenate([[np.uint64(1)], hashes[1:] ^ hashes[:-1]])[: len(hashes)]
    pairs[np.concatenate([[0], upto[:-1]])[upto > np.concatenate([[0], upto[:-1]])]] = 1
    pairs = (pairs * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITS)
    yield pairs.astype(np.int64) + (2 << BITS), upto
    inner = (data[1:-2] != 0) & (data[2:-1] != 0)
    at = np.flatnonzero(inner)
    piece = loads(data, "<u4")[at] * np.uint32(0x9E3779B1)
    yield (piece >> np.uint32(32 - BITS)).astype(np.int64) + (1 << BITS), np.searchsorted(at, ends)


@dataclasses.dataclass
class QualityModel:
    """What scoring needs of the embeddings and the output layer.

    The output layer is linear and the document vector a mean, so every bucket
    is left with one number: how much it speaks for class 1.
    """

    evidence: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Chance of class 1 of each text; a text without words gets that of the bias."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for ids, upto in features(texts):
            total += sums(self.evidence[ids], upto)
            count += np.diff(upto, prepend=0)
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 6, rate: float = 0.5, seed: int = 42) -> QualityModel:
    """Learn embeddings and output layer from labelled texts (labels 0 and 1).

    Without texts of both classes every score is the share of class 1, or a half.
    """
    if len(set(labels.tolist())) < 2:
        share = float(np.mean(labels)) if len(labels) else 0.5
        return QualityModel(np.zeros(3 << BITS, np.float32), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    bags = []
    for text in texts:
        ids, counts = np.unique(np.concatenate([ids for ids, _ in features([text])]), return_counts=True)
        bags.append((ids.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (3 << BITS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(texts), 0
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            ids, share = bags[i]
            now = rate * (1 - step / steps)
            mean = share @ vectors[ids]
            raw = output @ mean + bias
            chance = np.exp(raw - raw.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            back = error @ output
            output -= now * np.outer(error, mean)
            bias -= now * error
            # Each bucket moves by its share; scaled up, since shares of long texts are tiny.
            vectors[ids] -= (now * 20) * share[:, None] * back
            step += 1
    return QualityModel(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def scorer(model) -> "callable":
    """A column function that scores a text column with ``model.score``."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([[], *(model.score(texts) for _, texts in text_blocks(column))]), pa.float64())

    return score


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> QualityModel:
    """Train on at most ``TRAINING_DOCUMENTS`` documents that ``labels.quality`` marks and ``usable`` allows."""
    sample = labelled_sample(
        docs, labels, "quality", F.lit(True) if usable is None else usable, TRAINING_DOCUMENTS
    ).toPandas().sort_values(["doc_id", "text"])
    return train([(t or "").encode() for t in sample.text], sample.label.to_numpy(int))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from."""
    return remainder(doc_id, 3) == 1


def scored_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for quality: ``doc_id, held_out, score, predicted``.

    Null and empty texts get the score of the output layer's bias.  Repeated
    rows are scored alike; other columns are not looked at.
    """
    model = fit(docs, labels, ~held_out(F.col("doc_id")))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), scorer(model)("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
