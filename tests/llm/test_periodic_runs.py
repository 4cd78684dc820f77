"""Periodic runs against a brute-force search. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from rivulet.llm.periodic_runs import periodic_runs, run_digests, runs_of_texts


def brute_force(words: list) -> list[tuple[int, int, int]]:
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(6, 4 * period):
                runs.setdefault((start, stop), period)
            start = stop - period + 1
    return sorted(((a, b - a, p) for (a, b), p in runs.items()), key=lambda r: (r[0], r[2]))


def made_up(rng: random.Random) -> list[bytes]:
    """Words of a small vocabulary with periodic stretches, some with a slip in them."""
    words: list[bytes] = []
    for _ in range(rng.randint(0, 6)):
        part = [b"%d" % rng.randint(0, rng.choice([1, 3, 30])) for _ in range(rng.randint(1, 12))]
        words += part * rng.choice([1, 1, 3, 4, 5, 9]) + part[: rng.randint(0, len(part))]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = b"slip"
    return words


def test_runs_match_brute_force():
    rng = random.Random(8)
    texts = [made_up(rng) for _ in range(1500)] + [[b"a"] * n for n in range(9)] + [[b"a", b"b"] * 4, [b"a", b"b"] * 3 + [b"a"]]
    for k in range(0, len(texts), 100):
        found = runs_of_texts(texts[k : k + 100])
        for words, runs in zip(texts[k : k + 100], found):
            assert runs == brute_force(words), words


def test_long_texts():
    rng = random.Random(2)
    part = [b"%d" % rng.randint(0, 400) for _ in range(9000)]
    text = [b"x"] * 3 + part * 4 + [b"y"] + [b"%d" % rng.randint(0, 1) for _ in range(3000)]
    (runs,) = runs_of_texts([text])
    assert (3, 36_000, 9000) in runs
    assert [r for r in runs if r[0] > 36_000] == [(a + 36_004, n, p) for a, n, p in brute_force(text[36_004:])]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = [b"\t ".join(made_up(rng)).decode() for _ in range(300)] + [None, "", " \n", "é é é é é é é", "a b " * 8]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(3, texts[3], "x", "y"), (None, "go " * 7, "x", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string, start string").repartition(3)


def test_texts_lose_what_only_repeats(docs):
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    found = periodic_runs(docs).collect()
    assert len(found) == docs.count()
    expected = set()
    for doc_id, text in texts:
        words = (text or "").encode().split()
        runs = brute_force(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.add((doc_id, tuple(runs), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    assert {(r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in found} == expected


def test_digests(docs):
    by_id = {r.doc_id: r for r in docs.collect()}
    for row in run_digests(docs).collect():
        runs = brute_force((by_id[row.doc_id].text or "").encode().split())
        assert row.n_runs == len(runs)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()


def test_no_documents(docs):
    assert run_digests(docs.limit(0)).count() == 0
