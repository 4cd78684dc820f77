"""Extension points for user code that built-in expressions cannot state.

No built-in job here runs Python per row.  When user code must, these keep
it on the fast path: scalar functions run over Arrow batches, functions of
no argument are marked non-deterministic so Catalyst neither folds nor
reorders them, and flat-maps run as Python table functions joined
laterally, one output row per yielded tuple.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def arrow_udf(func: Callable, return_type: T.DataType | str) -> Callable[..., Column]:
    """A scalar Python function applied over Arrow batches (as projection or predicate)."""
    return F.udf(func, return_type, useArrow=True)


def nondeterministic_udf(func: Callable, return_type: T.DataType | str) -> Callable[..., Column]:
    """A Python function called once per row, never cached or folded (e.g. a random id)."""
    return F.udf(func, return_type, useArrow=True).asNondeterministic()


def flat_map_udtf(func: Callable, return_type: str):
    """A Python table function yielding any number of rows per input row.

    ``func`` takes the argument columns' values and yields tuples matching
    ``return_type``; call the result with columns, or register it and use it
    in a lateral join.
    """

    class FlatMap:
        def eval(self, *args):
            yield from func(*args)

    return F.udtf(FlatMap, returnType=return_type)
