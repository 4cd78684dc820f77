"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from rivulet.llm import (
    components, graph_index, mixing, nearest, packing, pii, quality_classifier, quality_rules, repeated_passages, simhash,
    suffix_merge, token_counts, toxicity,
)
from rivulet.llm.tokens import WordTokenizer

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string"
LETTERS = "abcdefghijklmnopqrstuvwxyzé"


def invented(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, repeated rows, nulls, empty, blank and very long texts."""
    rng = random.Random(5)
    texts = [invented(rng, rng.randint(1, 200)) for _ in range(40)]
    passage = invented(rng, 60)
    texts += [texts[0]] * 5 + [texts[1] + " end", f"{invented(rng, 9)} {passage}", f"{passage}\n{invented(rng, 9)}"]
    texts += [None, None, "", " \t\n", "word", "no " * 400, invented(rng, 30_000), "a b \x1fc", "line\nline\n\nline #*"]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None, "x") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, "no id", None, "s1", None, None), (None, texts[0], None, "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(40)] + [(1, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


def test_every_operator_takes_no_documents(no_docs, labels):
    none = labels.limit(0)
    for result in (
        repeated_passages.kept_digests(no_docs), quality_classifier.scored_quality(no_docs, none), mixing.mixed_documents(no_docs),
        simhash.duplicate_groups(no_docs), pii.personal_data(no_docs), toxicity.scored_toxicity(no_docs, none),
        quality_rules.judged(no_docs, none), packing.packed_documents(no_docs), simhash.without_duplicates(no_docs),
        mixing.resampled(no_docs), pii.redacted(no_docs),
    ):
        assert result.count() == 0


def test_repeated_passages_match_brute_force(docs, rows):
    first, expected = {}, Counter()
    late = 2**63 - 1
    ordered = sorted(((late if r[0] is None else r[0], r[0], (r[1] or "").encode()) for r in rows), key=lambda r: r[0])
    for order, doc_id, data in ordered:
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], order) < order:
                gone[at : at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        expected[doc_id, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, repeated_passages.kept_digests(docs).collect())) == expected


def test_a_passage_of_very_many_documents_is_dealt_out():
    rng = random.Random(12)
    passage = invented(rng, 20)
    texts = [f"{invented(rng, 12)} {passage} {invented(rng, 12)}".encode() for _ in range(repeated_passages.COMMON + 500)]
    keys = np.arange(len(texts))
    batches = [pa.RecordBatch.from_arrays([pa.array(k), pa.array(k), pa.array([texts[i] for i in k])], ["key", "doc", "data"]) for k in np.array_split(keys, 6)]
    shared = {}
    lists = repeated_passages._anchor_lists(1)(iter(batches))
    for batch in repeated_passages._anchors_by_document(repeated_passages._shared_anchors(3)(lists)):
        for r in batch.to_pylist():
            shared[r["key"]] = r
    joined = batches
    for name in ("shared", "common"):
        joined = [b.append_column(name, pa.array([shared[k][name] for k in b["key"].to_pylist()])) for b in joined]
    packed = pa.Table.from_batches(repeated_passages._shared_stretches(16, 1)(iter(joined)))
    unpack = zstandard.ZstdDecompressor().decompress
    rows = Counter()
    for r in packed.to_pylist():
        rows[r["bucket"]] += len(unpack(r["texts"]))
    assert max(rows.values()) < 2 * sum(rows.values()) / 16

    gone = {(k, s + i) for b in repeated_passages._removed(iter(packed.to_batches())) for k, s, n in zip(*b.to_pydict().values()) for i in range(n)}
    first, expected = {}, set()
    for key, data in enumerate(texts):
        expected |= {(key, at) for at in range(len(data) - 49) if first.setdefault(data[at : at + 50], key) < key}
    assert gone == expected


def test_merged_shards_are_in_order():
    rng = np.random.default_rng(3)
    for _ in range(40):
        shards, suffixes = [], []
        for _ in range(rng.integers(1, 5)):
            text = b"".join(bytes(rng.integers(97, 99, rng.integers(0, 20)).astype(np.uint8)) + b"\0" for _ in range(3))
            shards.append(suffix_merge.sort_shard(np.frombuffer(text, np.uint8)))
            suffixes += [text[i : text.index(b"\0", i) + 1] for i in shards[-1].rows]
        order, common = suffix_merge.merged(shards, 6)
        found = [suffixes[i] for i in order]
        assert [s[:6] for s in found] == sorted(s[:6] for s in suffixes)
        for a, b, shared in zip(found, found[1:], common[1:]):
            assert shared == min(6, len(os.path.commonprefix([a[:-1], b[:-1]])))


def test_mix_comes_near_its_targets_and_repeats(spark, docs, no_docs):
    rng = random.Random(1)
    sized = spark.createDataFrame([(i, f"s{i % 5}" if i % 6 else None, rng.randint(0, 90)) for i in range(3000)], "doc_id long, source string, size long")
    mixed = mixing.mix(sized)
    totals = mixed.groupBy("source").agg(F.first("source_size").alias("n"), F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("k")).collect()
    assert sum(r.t for r in totals) == pytest.approx(1.5 * sum(r.n for r in totals))
    for r in totals:
        assert r.t <= 2 * r.n + 1e-6 and abs(r.k - r.t) <= 200
    assert Counter(mixed.collect()) == Counter(mixing.mix(sized.repartition(7)).collect())
    assert mixing.mixed_documents(docs).where("taken > 2 * size").count() == 0
    assert mixing.resampled(docs).columns == docs.columns


def test_near_duplicates_match_brute_force(docs, rows):
    prints = np.array([simhash.fingerprint((r[1] or "").encode()) for r in rows]).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    label = np.arange(len(rows))
    while True:
        least = np.where(near, label[None], len(rows)).min(1)
        if (least == label).all():
            break
        label = least
    smallest = {k: min(r[0] for r, x in zip(rows, label) if x == k and r[0] is not None) if any(r[0] is not None for r, x in zip(rows, label) if x == k) else None for k in set(label)}
    expected = Counter((r[0], f"{int(p):016x}", smallest[k]) for r, p, k in zip(rows, prints, label))
    assert Counter(map(tuple, simhash.duplicate_groups(docs).collect())) == expected
    kept = simhash.without_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5)]
    roots = dict(map(tuple, components.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert roots == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)}


def test_rule_counts_match_brute_force(docs, rows, labels):
    expected = Counter()
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        expected[doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed] += 1
    judged = quality_rules.judged(docs, labels.where("quality = 1"))
    assert Counter(tuple(r)[:7] for r in judged.collect()) == expected
    assert judged.where("base_failed and kept").count() == 0


def test_documents_of_rare_untrusted_words_are_turned_away(spark):
    rng = random.Random(21)
    good, odd = (invented(rng, n).split() for n in (20_000, 300))
    texts = [" ".join(rng.choices(good, k=400)) for _ in range(300)] + [" ".join(rng.sample(odd, 100)) for _ in range(10)]
    docs = spark.createDataFrame([(i, t, "en", "s", None, "x") for i, t in enumerate(texts)], DOCUMENTS)
    judged = quality_rules.judged(docs, docs.where("doc_id < 150").select("doc_id"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == set(range(300, 310))


def test_base_spans_follow_the_patterns():
    rng = random.Random(2)
    pieces = ["a.b+c@d-e.fr", "x@y", "@", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+", "12", ".", " ", "é", "a@b.c@d.e"]

    def plain(text: str) -> set:
        found = {("email", m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)}
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            found |= {("ip", m.start(), m.end())} if all(int(p) < 256 for p in m[0].split(".")) else set()
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            found |= {("card", m.start(), m.end())} if 12 <= len(digits) <= 19 and pii.luhn(digits) else set()
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            found |= {("phone", m.start(), m.end())} if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15 else set()
        return found

    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 9)))
        assert {(pii.KINDS[k], a, b) for a, k, b, base in pii.candidates(text) if base} == plain(text), text


def test_personal_data_is_counted_by_kind(spark):
    texts = [
        "+1 (555) 010-9999 then ann@example.org, bob@example.org and 10.0.0.1",
        "4111 1111 1111 1111",
        f"1.2.3.{'0' * 5000}4",
        None,
    ]
    found = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [(2, 1, 0, 1), (0, 0, 1, 0), (0, 1, 0, 0), (0, 0, 0, 0)]
    spans = ["phone:0:17,email:23:38,email:40:55,ip:60:68", "card:0:19", "ip:0:5007", ""]
    assert [r.base_sha256 for r in found] == [hashlib.sha256(s.encode()).hexdigest() for s in spans]


def test_redaction_leaves_nothing_to_find(spark, docs):
    texts = spark.createDataFrame([(1, "write to ann@example.org or +1 (555) 010-9999"), (2, None), (3, "clean")], "doc_id long, text string")
    assert [r.text for r in pii.redacted(texts).orderBy("doc_id").collect()] == ["write to <EMAIL> or <PHONE>", None, "clean"]
    assert pii.personal_data(docs).count() == docs.count()


def test_classifiers_learn_what_they_are_shown():
    rng = random.Random(4)
    good = [invented(rng, 60) for _ in range(300)]
    junk = [" ".join([invented(rng, 1)] * 50) for _ in range(300)]
    insults = [f"{t} you grumblefish {invented(rng, 9)}" for t in good[:150]]
    model = quality_classifier.train([t.encode() for t in good[:200] + junk[:200]], np.repeat([1, 0], 200))
    assert (model.score([t.encode() for t in good[200:]]) > 0.5).mean() > 0.97
    assert (model.score([t.encode() for t in junk[200:]]) < 0.5).mean() > 0.97
    texts = [t.encode() for t in insults[:100] + good[150:250]]
    model = toxicity.train(texts, np.repeat([1, 0], 100))
    assert (model.score([t.encode() for t in insults[100:]]) > 0.5).mean() > 0.9
    assert (model.score([t.encode() for t in good[250:]]) < 0.5).mean() > 0.9


def test_toxicity_steps_and_scores_match_plain_loops():
    """One step for each text, short, empty and repetitive ones too, written out filter by filter."""
    texts, labels = [b"red blue red blue red green", b"", b"red blue", b"one two three one two three four", b"red red red red"], [1, 0, 1, 0, 0]
    network = toxicity.untrained(np.random.default_rng(3))
    expected = network.astype(np.float64)
    bags = toxicity.bags_of(texts)

    def answers(ids, embeddings, filters):
        for f in filters:
            for c in range(toxicity.FILTERS):
                places = range(ids.shape[1] - len(f) + 1)
                best = max(((sum(embeddings[ids[:, p + k]].sum(0) @ f[k][:, c] for k in range(len(f))), -p) for p in places), default=(0, 0))
                yield best[0], -best[1], f, c

    def chance(ids):
        embeddings, *filters, shift, output, bias = toxicity.parts_of(expected[0])
        raw = np.array([top for top, *_ in answers(ids, embeddings, filters)]) + shift
        return 1 / (1 + np.exp(-(np.maximum(raw, 0) @ output + bias[0]))), raw

    for ids, label in zip(bags, labels):
        if ids.shape[1] < 3:
            continue
        error, change = chance(ids)[0] - label, np.zeros_like(expected[0])
        embeddings, *filters, shift, output, bias = toxicity.parts_of(expected[0])
        by_embedding, *by_filters, by_shift, by_output, by_bias = toxicity.parts_of(change)
        raw = chance(ids)[1]
        by_output[:], by_bias[0], by_shift[:] = error * np.maximum(raw, 0), error, np.where(raw > 0, error * output, 0)
        for j, (_, place, f, c) in enumerate(answers(ids, embeddings, filters)):
            for k in range(len(f)):
                by_filters[len(f) - 1][k][:, c] += by_shift[j] * embeddings[ids[:, place + k]].sum(0)
                for bucket in ids[:, place + k]:
                    by_embedding[bucket] += by_shift[j] * f[k][:, c]
        expected[1] += change**2
        expected[0] -= 0.05 * change / np.sqrt(expected[1])
    toxicity.learn(network, bags, np.array(labels), np.arange(len(texts)))
    assert np.allclose(network, expected, atol=1e-5)
    long_enough = [k for k, ids in enumerate(bags) if ids.shape[1] >= 3]
    scores = toxicity.model_of(network).score(texts)
    assert scores[long_enough] == pytest.approx([chance(bags[k])[0] for k in long_enough], abs=1e-5)


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    """With shards of 100, more than one of them; a threshold counts every document of its language."""
    monkeypatch.setattr(toxicity, "SHARD_DOCUMENTS", 100)
    rng = random.Random(8)
    rows = [(i, f"{invented(rng, 9)} {'you grumblefish' if i % 2 else 'my friend'} {invented(rng, 9)}", "en") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as toxic")
    learned = toxicity.training_rows(docs, labels, F.lit(True))
    assert (learned.count(), learned.select("shard").distinct().count()) == (600, 6)
    assert toxicity.scored_toxicity(docs, labels).where("held_out and predicted != doc_id % 2").count() == 0
    # 9,000 clean documents at 0.6 and 9,001 toxic ones at 0.7, then three the other way round.
    scored = spark.range(18_004).selectExpr(
        "'en' as lang", "int(id >= 9000 and id < 18001) as label", "case when id < 9000 then 0.6D when id < 18001 then 0.7D else 0.9D end as score"
    )
    assert [tuple(r) for r in toxicity.language_thresholds(scored).collect()] == [("en", 0.601)]


def test_scores_cover_every_row(docs, labels):
    for scored in (quality_classifier.scored_quality(docs, labels), toxicity.scored_toxicity(docs, labels)):
        assert scored.where("score between 0 and 1 and predicted = int(score >= 0.5)").count() == docs.count()


def test_tokens_and_sequences_round_trip(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = WordTokenizer(path)
    packed = packing.packed(packing.token_pieces(docs, path)).collect()
    by_sequence, by_doc = {}, {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append(r)
        by_doc.setdefault((r.doc_id, r.doc_tokens), {})[r.start] = r.ids
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0] + [r.length for r in own[:-1]]).tolist()
        assert sum(r.length for r in own) <= 4096
    for doc_id, text, *_ in rows:
        ids = tokenizer.library.encode(text or "", add_special_tokens=False).ids + [2]
        if doc_id is not None:
            pieces = by_doc[doc_id, len(ids)]
            assert np.frombuffer(b"".join(pieces[k] for k in sorted(pieces)), "<u4").tolist() == ids


def test_differencing_fills_windows_evenly():
    sizes = np.random.default_rng(0).integers(1, 2000, 2000)
    window = packing.windows_for(sizes, 4096)
    filled = np.bincount(window, sizes)
    assert filled.max() <= 4096 and sizes.sum() / (len(filled) * 4096) > 0.97


def test_one_window_less_would_not_hold_the_pieces():
    sizes = np.random.default_rng(0).integers(1, 3000, 1500)
    count = packing.windows_for(sizes, 4096).max() + 1
    assert np.bincount(packing.differenced(sizes, count - 1), sizes).max() > 4096


@pytest.mark.parametrize("size, count, fewest", [(1400, 600, 300), (2049, 300, 300), (4096, 5, 5), (1, 4096, 1)])
def test_windows_for_pieces_of_one_size(size, count, fewest):
    filled = np.bincount(packing.windows_for(np.full(count, size), 4096), minlength=fewest) * size
    assert filled.min() > 0 and filled.max() <= 4096 and len(filled) <= fewest * 1.02 + 1


def test_token_counts_across_blocks(spark, tmp_path):
    rng = random.Random(8)
    files = {f"f{k}": [rng.choice([0, 0, 1, 2, 9]) for _ in range(rng.randint(0, 60))] for k in range(30)}
    for path, ids in files.items():
        (tmp_path / path).write_bytes(np.array(ids, "<u2").tobytes() + b"\7")
    table = spark.read.format("binaryFile").load(str(tmp_path))
    expected = set()
    for path, ids in files.items():
        start = 0
        for at, token in enumerate(ids):
            if token == 0:
                expected.add((start, at - start, True, path))
                start = at + 1
        if start < len(ids):
            expected.add((start, len(ids) - start, False, path))
    found = token_counts.document_tokens(table, end_id=0, width=2, block_tokens=7)
    assert {(r.start, r.n_tokens, r.ended, os.path.basename(r.path)) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_token_counts_of_a_file_over_two_gigabytes(spark, tmp_path):
    ends, tokens = [5, 1 << 28, (1 << 29) + 7], (1 << 29) + 10
    with open(tmp_path / "ids", "wb") as file:
        for end in ends:
            file.seek(4 * end)
            file.write((9).to_bytes(4, "little"))
        file.truncate(4 * tokens)
    found = token_counts.document_tokens(spark.read.format("binaryFile").load(str(tmp_path)), end_id=9)
    expected = [(k, a + 1, b - a - 1, b < tokens) for k, (a, b) in enumerate(zip([-1, *ends], [*ends, tokens]))]
    assert sorted((r.document, r.start, r.n_tokens, r.ended) for r in found.collect()) == expected


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[100:180] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1005, [1.0, 2.0]), rows[3]]
    found = nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0)
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    hits = 0
    for query in range(0, 600, 20):
        best = [i for i in np.lexsort((np.arange(600), -exact[query])) if i != query][:20]
        hits += len(set(best) & set(by_query[query]))
        assert len(by_query[query]) == 20
    assert set(by_query) == set(range(0, 600, 20)) and hits / 600 >= 0.9
    assert len(graph_index.build(vectors[:1]).search(vectors[:3], 1)[0]) == 3


def test_likeness_is_the_mean_log_ratio_of_counts(spark):
    texts = ["a b a", "a c", "b b b b", None, ""]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, trusted boolean")
    grams = [[*(t or "").split(), *zip((t or "").split(), [*(t or "").split()[1:], None])] for t in texts]
    every, target = Counter(g for x in grams for g in x), Counter(g for x in grams[:2] for g in x)
    scale = target.total() / every.total()
    expected = [sum(math.log((target[g] + 1) / ((every[g] - 1) * scale + 1)) for g in x) / (len(x) or 1) for x in grams]
    judged = quality_rules.judged(docs, docs.where("doc_id < 2").select("doc_id"))
    found = [r.likeness for r in judged.orderBy("doc_id").collect()]
    assert found == pytest.approx(expected, abs=1e-6)


def test_counts_of_neighbouring_buckets_share_a_row(spark):
    rng = random.Random(8)
    grams = [(rng.choice([None, 1]), rng.choice([0, 15, 16, 17, 1023, rng.randrange(1024)])) for _ in range(2000)]
    every, target = Counter(b for _, b in grams), Counter(b for known, b in grams if known)
    rows = quality_rules.bucket_counts(spark.createDataFrame(grams, "known int, bucket int")).collect()
    assert sorted(r.row for r in rows) == sorted({b // quality_rules.ROW for b in every})
    for r in rows:
        buckets = range(r.row * quality_rules.ROW, (r.row + 1) * quality_rules.ROW)
        assert (r.every, r.target) == ([every[b] for b in buckets], [target[b] for b in buckets])
