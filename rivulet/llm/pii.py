"""Personal data in texts: exact patterns, and more spans by weak supervision.

Patterns with checks give the base spans.  Looser patterns give candidates
that the base misses: a number without its country code, an address spelled
out, a card number that fails its check digit.  Several labelers vote on every
candidate or pass.  Expectation-maximisation over the counts of all vote
patterns tells how far each labeler can be trusted and how likely each
candidate is personal data; a span classifier learns from those chances and
decides.
"""

from __future__ import annotations

import bisect
import dataclasses
import itertools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import staged

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:int,kind:int,end:int,base:boolean,votes:array<int>,around:array<int>>>"
TRAINING_SPANS = 20_000
CONTEXT_BUCKETS = 256

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]{2,63}){1,4}", re.I)
_NATIONAL = re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])")
_DIGITS = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_WORDS = re.compile(r"[^\W\d_]+")

# Words that announce each kind, in the languages of the corpus.
CONTEXT = (
    {"email", "mail", "contact", "write", "correo", "courriel", "kontakt"},
    {"ip", "address", "host", "server", "client", "direccion", "adresse"},
    {"card", "credit", "visa", "payment", "tarjeta", "carte", "karte"},
    {"phone", "call", "tel", "mobile", "fax", "telefono", "telefon", "téléphone", "teléfono"},
)
# Common top-level domains, and the first digits of card issuers.
DOMAINS = {"com", "org", "net", "edu", "gov", "io", "co", "uk", "de", "fr", "es", "info"}
ISSUERS = ("34", "35", "36", "37", "38", "4", "51", "52", "53", "54", "55", "6011", "62", "65")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_byte(digits: str) -> bool:
    """Whether a number is at most 255, however many zeros lead it."""
    value = digits.lstrip("0")
    return len(value) < 4 and int(value or 0) < 256


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, leftmost first: each ``@`` with a domain takes all it can before it.

    Looking around each ``@`` keeps long runs of letters from being scanned again and again.
    """
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > free and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        if domain and start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def candidates(text: str) -> list[tuple[int, int, int, bool]]:
    """``(start, kind, end, base)`` of everything that may be personal data, in order."""
    found = [(a, 0, b, True) for a, b in emails(text)]
    if "at" in text:
        found += [(m.start(), 0, m.end(), False) for m in _SPELLED.finditer(text)] if "dot" in text.lower() else []
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            found.append((m.start(), 1, m.end(), all(_is_byte(p) for p in m[0].split("."))))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = _NOT_DIGITS.sub("", m[0])
                if 12 <= len(digits) <= 19:
                    found.append((m.start(), 2, m.end(), luhn(digits)))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                    found.append((m.start(), 3, m.end(), True))
        found += [(m.start(), 3, m.end(), False) for m in _NATIONAL.finditer(text)]
    return _apart(found)


def _apart(found: list[tuple[int, int, int, bool]]) -> list[tuple[int, int, int, bool]]:
    """All base spans, and the candidates that overlap none, in order."""
    base = sorted((a, b) for a, _, b, sure in found if sure)
    starts, reach = [a for a, _ in base], list(itertools.accumulate((b for _, b in base), max))

    def clear(start: int, end: int) -> bool:
        before = bisect.bisect_left(starts, end)
        return before == 0 or reach[before - 1] <= start

    return sorted(x for x in found if x[3] or clear(x[0], x[2]))


def votes(text: str, start: int, kind: int, end: int) -> tuple[list[int], list[int]]:
    """What each labeler says of a span (1 for, -1 against, 0 nothing), and buckets of the words before it.

    In order: the check of the kind, a gazetteer, the words before it, what it
    touches, its layout.
    """
    span, before = text[start:end], text[max(0, start - 40) : start]
    words = [w.lower() for w in _WORDS.findall(before)][-4:]
    digits = _NOT_DIGITS.sub("", span)
    if kind == 0:
        check = 1 if "@" in span else 0
        known = 1 if re.split(r"[^A-Za-z]+", span)[-1].lower() in DOMAINS else -1
    elif kind == 1:
        parts = span.split(".")
        check = 1 if all(len(p) < 4 and int(p) < 256 for p in parts) else -1
        known = -1 if parts[0].strip("0") == "" else 0
    elif kind == 2:
        check, known = (1 if luhn(digits) else -1), (1 if digits.startswith(ISSUERS) else -1)
    else:
        check, known = (1 if 9 <= len(digits) <= 15 else -1), (1 if span[0] == "+" else 0)
    context = 1 if CONTEXT[kind].intersection(words) else 0
    touches = -1 if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum() else 1
    layout = 0 if kind < 2 else (1 if len(digits) in (10, 11, 12, 15, 16) else -1)
    return [check, known, context, touches, layout], [zlib.crc32(w.encode()) % CONTEXT_BUCKETS for w in words]


@dataclasses.dataclass
class SpanModel:
    """Logistic regression over kind, votes and the words before a span."""

    weights: np.ndarray

    @staticmethod
    def features(kind: int, said: list[int], around: list[int]) -> np.ndarray:
        """One row: kind, each vote for and against, share of each context bucket, one."""
        row = np.zeros(4 + 2 * len(said) + CONTEXT_BUCKETS + 1)
        row[kind] = row[-1] = 1
        for k, vote in enumerate(said):
            row[4 + 2 * k], row[5 + 2 * k] = vote > 0, vote < 0
        for bucket in around:
            row[4 + 2 * len(said) + bucket] += 0.25
        return row

    def accepts(self, kind: int, said: list[int], around: list[int]) -> bool:
        """Whether a candidate is personal data."""
        return float(self.features(kind, said, around) @ self.weights) > 0


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that a span is personal data, for every pattern of votes, by expectation-maximisation.

    A labeler has a chance of each vote among real spans and among others; the
    votes are taken as independent given the truth.  Starts from the mean vote.
    """
    chance = np.clip(0.5 + patterns.mean(1), 0.05, 0.95)
    said = np.stack([patterns == v for v in (-1, 0, 1)], 2)
    for _ in range(rounds):
        for_, against = counts * chance, counts * (1 - chance)
        real = (np.einsum("p,plv->lv", for_, said) + 1) / (for_.sum() + 3)
        other = (np.einsum("p,plv->lv", against, said) + 1) / (against.sum() + 3)
        odds = np.log((for_.sum() + 1) / (against.sum() + 1)) + np.einsum("lv,plv->p", np.log(real / other), said)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def fit(found: DataFrame) -> SpanModel:
    """Weigh the labelers over all candidates, and train the span classifier on their chances.

    ``found`` has the ``spans`` of every document.  Counts of vote patterns
    cover all of them; the classifier learns from at most ``TRAINING_SPANS``,
    taken in order of a hash.  Without candidates nothing more is accepted.
    """
    size = 4 + 10 + CONTEXT_BUCKETS + 1
    spans = found.select(F.explode("spans").alias("s")).select("s.kind", "s.votes", "s.around", "s.base")
    counts = spans.groupBy("votes").count().orderBy("votes").collect()
    if not counts:
        return SpanModel(np.zeros(size))
    chance = reliabilities(np.array([r["votes"] for r in counts]), np.array([r["count"] for r in counts], float))
    by_votes = {tuple(r["votes"]): c for r, c in zip(counts, chance)}
    distinct = spans.groupBy("kind", "votes", "around").count()
    sample = distinct.orderBy(F.xxhash64("kind", "votes", "around"), "kind", "votes", "around").limit(TRAINING_SPANS).collect()
    rows = np.array([SpanModel.features(r["kind"], r["votes"], r["around"]) for r in sample])
    truth = np.array([by_votes[tuple(r["votes"])] for r in sample])
    share = np.array([r["count"] for r in sample], float)
    share /= share.sum()
    weights = np.zeros(size)
    for _ in range(300):
        error = 1 / (1 + np.exp(-rows @ weights)) - truth
        weights -= 2.0 * (rows.T @ (error * share) + 1e-4 * weights)
    return SpanModel(weights)


def _spans(text: str) -> list[dict]:
    """All candidates of a text with what the labelers say."""
    rows = []
    for start, kind, end, base in candidates(text):
        said, around = votes(text, start, kind, end)
        rows.append({"start": start, "kind": kind, "end": end, "base": base, "votes": said, "around": around})
    return rows


def span_finder() -> "callable":
    """A column function from a text to its candidates; offsets count code points."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        item = pa.struct(
            [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()),
             ("votes", pa.list_(pa.int32())), ("around", pa.list_(pa.int32()))]
        )
        return pa.array([_spans(t.as_py() or "") for t in texts], pa.list_(item))

    return find


def accepted(model: SpanModel) -> "callable":
    """A column function that keeps the base spans and those the model accepts."""

    @F.arrow_udf(SPANS)
    def keep(spans: pa.Array) -> pa.Array:
        kept = [
            [s for s in row or [] if s["base"] or model.accepts(s["kind"], s["votes"], s["around"])]
            for row in spans.to_pylist()
        ]
        return pa.array(kept, spans.type)

    return keep


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas, by start, then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def _count_of(spans: Column, kind: int) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redactor(model: SpanModel) -> "callable":
    """A column function that puts the kind in the place of every span; overlapping spans become one."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else _redacted(t, model) for t in texts.to_pylist()], pa.string())

    return redact


def _redacted(text: str, model: SpanModel) -> str:
    parts, free = [], 0
    for s in _spans(text):
        if s["base"] or model.accepts(s["kind"], s["votes"], s["around"]):
            if s["start"] >= free:
                parts += [text[free : s["start"]], f"<{KINDS[s['kind']].upper()}>"]
            free = max(free, s["end"])
    return "".join([*parts, text[free:]])


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of every document, counted and written out.

    ``n_email`` to ``n_phone`` and ``base_sha256`` cover the base spans,
    ``spans`` all of them.  A null or empty text has none.  Repeated rows each
    get a row.
    """
    found = staged(docs.select("doc_id", span_finder()("text").alias("spans")), "spans")
    base = F.filter("spans", lambda s: s["base"])
    counts = [_count_of(base, kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", accepted(fit(found))("spans").alias("spans")).select(
        "doc_id", *counts, F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as ``<EMAIL>``; a null text stays null."""
    model = fit(staged(docs.select(span_finder()("text").alias("spans")), "spans"))
    return docs.withColumn("text", redactor(model)("text"))
