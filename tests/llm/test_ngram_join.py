"""The n-gram join against all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rivulet.llm.ngram_join import connected, ngram_components


def gram_set(text: str | None) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return frozenset(tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))) if words else frozenset()


def brute_force(sets: list[frozenset], percent: int = 85) -> list[int]:
    """The smallest index every set reaches."""
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if label[a] != label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return label


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = str(rng.randrange(10**6))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Groups of near copies around the threshold, exact copies, shared passages, short, empty and null texts."""
    rng = random.Random(6)
    passage = [str(rng.randrange(10**6)) for _ in range(30)]
    found: list[str | None] = [None, "", " \n", "one", "ONE ", "one two", "a b c d", "A  b c\td", "É b c d", "é b c d"]
    for _ in range(12):
        words = [str(rng.randrange(10**6)) for _ in range(rng.randint(20, 150))] + passage
        found += [edited(rng, words, rng.randint(0, 5)) for _ in range(rng.randint(1, 30))]
    found += [found[20]] * 30 + [" ".join(passage), " ".join(passage * 40)]
    rng.shuffle(found)
    return found


@pytest.mark.parametrize("cell_keys", [1 << 21, 700])
def test_components_match_brute_force(spark, texts, cell_keys):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(5, texts[5], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string, n_shingles int").repartition(4)
    sets = [gram_set(t) for t in texts]
    expected = [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, brute_force(sets)))]
    found = ngram_components(docs, cell_keys=cell_keys).collect()
    assert sorted(map(tuple, found)) == sorted([*expected, expected[5]])


def test_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (4, "a b c d e"), (None, "other")], "doc_id long, text string")
    found = ngram_components(docs).collect()
    assert sorted((r.n_shingles, r.component_id or -1) for r in found) == [(1, -1), (2, 4), (2, 4), (2, 4)]


def test_products_in_many_blocks():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 60, 4000, dtype=np.uint64)
    sets = [np.unique(np.where(rng.random(4000) < rng.choice([0.02, 0.06, 0.09]), rng.integers(0, 1 << 60, 4000, dtype=np.uint64), base)) for _ in range(150)]
    assert connected(sets).tolist() == brute_force([frozenset(s.tolist()) for s in sets])


def test_no_documents(spark):
    assert ngram_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
