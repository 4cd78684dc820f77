"""Message generators over ticks (a rate stream or a recorded tick table).

Each takes frames with a tick counter ``value`` (the index ``i``) and a tick
``timestamp`` and adds a payload column ready to publish.  Values are pure
functions of the index, so generation is a projection: no shuffle, no
state, and the same rows for any partitioning or replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.decode import format_micros
from rivulet.functions.signals import random_int, sine, triangle
from rivulet.sources.points import as_points


def random_int_messages(ticks: DataFrame, seed: int = 0, bound: int = 100, keep: list[str] | None = None) -> DataFrame:
    """``i, payload``: one integer in ``[0, bound)`` per tick, as decimal text.

    Every generator also carries the tick columns named in ``keep``.
    """
    payload = random_int(F.col("value"), bound, seed).cast("string")
    return ticks.select(F.col("value").alias("i"), payload.alias("payload"), *(keep or []))


def int_pair_messages(
    ticks: DataFrame, seed: int = 0, bound: int = 100, field: str = "randomInt", keep: list[str] | None = None
) -> DataFrame:
    """``i, payload``: a JSON array of two objects ``{field: n}``, independent integers per position."""
    pair = F.array(
        *[F.struct(random_int(F.col("value"), bound, seed, position=p).alias(field)) for p in (0, 1)]
    )
    return ticks.select(F.col("value").alias("i"), F.to_json(pair).alias("payload"), *(keep or []))


def sine_messages(
    ticks: DataFrame, amplitude: float = 50.0, step: float = 0.1, keep: list[str] | None = None
) -> DataFrame:
    """``i, value, payload``: ``amplitude * sin(step * i)`` and its decimal text (round-trips exactly)."""
    value = sine(F.col("value"), amplitude, step)
    return ticks.select(
        F.col("value").alias("i"), value.alias("value"), value.cast("string").alias("payload"), *(keep or [])
    )


def timed_sine_messages(
    ticks: DataFrame, amplitude: float = 50.0, step: float = 0.1, keep: list[str] | None = None
) -> DataFrame:
    """``i, time, sin, payload``: the sine sample with its UTC tick time as a JSON object."""
    time = format_micros(F.col("timestamp"))
    value = sine(F.col("value"), amplitude, step)
    return ticks.select(
        F.col("value").alias("i"),
        time.alias("time"),
        value.alias("sin"),
        F.to_json(F.struct(time.alias("time"), value.alias("sin"))).alias("payload"),
        *(keep or []),
    )


def triangle_points(
    ticks: DataFrame, phase: float = 0.0, period: float = 30.0, amplitude: float = 10.0
) -> DataFrame:
    """Points ``trwave``/``tr`` of a triangle wave over the tick counter, at the tick time."""
    wave = triangle(F.col("value"), phase, period, amplitude)
    return as_points(ticks, "trwave", "tr", wave, F.col("timestamp"), seq=F.col("value"))


def even_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks whose counter is even (0 included)."""
    return ticks.where(F.pmod(F.col("value"), F.lit(2)) == 0)
