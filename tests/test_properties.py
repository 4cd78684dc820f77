"""Properties over many generated inputs: strict JSON agrees with Python's json module, waves stay in bounds."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import functions as F

from rivulet.functions.decode import strict_json
from rivulet.functions.signals import sine, triangle
from rivulet.sources.points import send_in_batches


def _value(rng: random.Random, depth: int = 0):
    kind = rng.randrange(7 if depth < 3 else 4)
    if kind == 0:
        return rng.randrange(-10**6, 10**6)
    if kind == 1:
        return rng.uniform(-1e3, 1e3)
    if kind == 2:
        return rng.choice(["", "a", "é😀", 'q"uote', "back\\slash", "]", "}", " , "])
    if kind == 3:
        return rng.choice([True, False, None])
    if kind in (4, 5):
        return [_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return {f"k{i}": _value(rng, depth + 1) for i in range(rng.randrange(4))}


def _mutate(rng: random.Random, text: str) -> str:
    """Made-up damage of the kinds seen in message logs: junk after the document, cuts, quotes."""
    choice = rng.randrange(9)
    if choice == 0:
        return text + rng.choice([" x", "]", "}", ",1", " []", "]]", "\n", "  ", "}}", ", 2"])
    if choice == 1 and len(text) > 1:
        return text[: rng.randrange(1, len(text))]
    if choice == 2:
        return text.replace('"', "'")
    if choice == 3:
        return rng.choice(["NaN", "Infinity", "-Infinity", "", " ", "[1,]", "{,}", "[01]", "nul"])
    return text


def _python_valid(text: str) -> bool:
    def reject(_):
        raise ValueError("non-finite")

    try:
        json.loads(text, parse_constant=reject)
    except ValueError:
        return False
    return True


def test_strict_json_agrees_with_python(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(3000):
        text = json.dumps(_value(rng), separators=rng.choice([(",", ":"), (", ", ": ")]), ensure_ascii=rng.random() < 0.5)
        texts.append(_mutate(rng, text))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ok for r in df.select("t", strict_json("t").isNotNull().alias("ok")).collect()}
    wrong = [t for t in texts if got[t] != _python_valid(t)]
    assert wrong == []


def test_waves_stay_in_bounds(spark):
    df = spark.range(-5000, 5000).select(
        triangle("id").alias("tri"), triangle("id", phase=3.5, period=7.0, amplitude=2.0).alias("tri2"), sine("id").alias("s")
    )
    row = df.agg(F.min("tri"), F.max("tri"), F.min("tri2"), F.max("tri2"), F.min("s"), F.max("s")).first()
    assert -5 <= row[0] and row[1] <= 5 and -1 <= row[2] and row[3] <= 1 and -50 <= row[4] and row[5] <= 50
    assert math.isclose(row[0], -5) and math.isclose(row[1], 5)


def test_point_lines_go_out_in_bounded_requests():
    bodies = []
    sent = send_in_batches((f"m f={i} {i}" for i in range(12)), bodies.append, batch_lines=5)
    assert sent == 12
    assert [b.count(b"\n") + 1 for b in bodies] == [5, 5, 2]


def _random_text(rng: random.Random, alphabet: str) -> str:
    return "".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 12)))


def _python_integer(text: str):
    """The integer rule in plain Python: spaces, one optional sign, ASCII digits, 64-bit range."""
    body = text.strip(" ")
    if body and body[0] in "+-":
        sign, digits = body[0], body[1:]
    else:
        sign, digits = "", body
    if not digits or not all("0" <= c <= "9" for c in digits) or " " in body:
        return None
    value = int(sign + digits)
    return value if -(2**63) <= value < 2**63 else None


def _python_decimal(text: str):
    """The decimal rule in plain Python: sign, digits with at most one point, optional exponent, finite."""
    import re

    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    value = float(text.strip(" "))
    return value if math.isfinite(value) else None


def test_number_rules_agree_with_python(spark):
    from rivulet.functions.decode import parse_decimal_text, parse_integer_text

    rng = random.Random(5)
    texts = [_random_text(rng, "0123456789 +-.eE_x") for _ in range(4000)]
    texts += ["9" * 19, "9223372036854775807", "9223372036854775808", "-9223372036854775808", "1e400", " 051 ", "5.", ".5", "-.5e3", "5.e1", ".", "-.", ".e1", "1.2.3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_integer_text("t").alias("i"), parse_decimal_text("t").alias("d")).collect()
    assert [r.t for r in rows if r.i != _python_integer(r.t)] == []
    assert [r.t for r in rows if r.d != _python_decimal(r.t)] == []


def test_line_protocol_of_integer_and_tagged_points(spark):
    import datetime as dt

    from rivulet.sources.points import as_points, line_protocol

    # Made-up counts, one word with a space and a comma, one empty word.
    rows = [("to be,", 3, dt.datetime(2024, 3, 1, 0, 0, 1)), ("", 2, dt.datetime(2024, 3, 1, 0, 0, 2))]
    df = spark.createDataFrame(rows, "word string, n long, t timestamp")
    word = F.when(F.length("word") > 0, F.col("word"))
    points = as_points(df, "word count", "count", F.col("n"), F.col("t"), word=word)
    got = [r.line for r in points.select(line_protocol(points).alias("line")).orderBy("line").collect()]
    assert got == [
        "word\\ count count=2i 1709251202000000000",
        "word\\ count,word=to\\ be\\, count=3i 1709251201000000000",
    ]
