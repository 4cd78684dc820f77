"""Generated signals as pure functions of a tick index.

Every value depends only on its inputs (seed, index, element position), never
on partitioning or on a running sum, so a generator runs in parallel on any
number of tasks and a rerun reproduces it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def random_int(index: Column | str, bound: int = 100, seed: int = 0, position: int = 0) -> Column:
    """Uniform integer in ``[0, bound)`` keyed by (seed, index, position).

    A 64-bit xxHash of the three keys, reduced with a non-negative modulo;
    the reduction bias is below ``bound / 2**64``.
    """
    return F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), _c(index), F.lit(position)), F.lit(bound)).cast(
        "bigint"
    )


def sine(index: Column | str, amplitude: float = 50.0, step: float = 0.1) -> Column:
    """``amplitude * sin(step * index)`` in radians, from the index directly."""
    return F.lit(float(amplitude)) * F.sin(F.lit(float(step)) * _c(index).cast("double"))


def triangle(x: Column | str, phase: float = 0.0, period: float = 30.0, amplitude: float = 10.0) -> Column:
    """Triangle wave centred on zero with peak-to-peak ``amplitude``, as FLOAT.

    With ``m = (x - phase) mod period`` taken non-negative the value is
    ``amplitude/2 - (2*amplitude/period) * |m - period/2|``: the minimum
    ``-amplitude/2`` at ``m = 0`` and the maximum ``amplitude/2`` at half period.
    """
    if period <= 0:
        raise ValueError("period must be positive")
    m = F.pmod(_c(x).cast("double") - F.lit(float(phase)), F.lit(float(period)))
    slope = 2.0 * amplitude / period
    return (F.lit(amplitude / 2.0) - F.lit(slope) * F.abs(m - F.lit(period / 2.0))).cast("float")
