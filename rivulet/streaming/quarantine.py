"""Splitting each micro-batch into accepted rows and a quarantine, without stopping the stream.

A decoder adds ``reason`` (null when a record is accepted).  Every
micro-batch is decoded once and kept in memory while both outputs are
written: accepted rows to one batch-keyed sink, rejected records (with their
raw payload and reason) to another.  A bad payload never fails the batch,
and a re-run batch replaces both of its outputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.messages import RECORD_ID, rows_where


def split_each_batch(
    decode: Callable[[DataFrame], DataFrame],
    accepted: Callable[[DataFrame, int], None],
    rejected: Callable[[DataFrame, int], None],
    accepted_cols: list[Column | str],
    keep: Column | None = None,
):
    """A ``foreachBatch`` function writing accepted rows (those matching ``keep``) and rejects.

    ``accepted`` and ``rejected`` write one batch under its id, as the sinks' ``write`` does.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch).persist()
        try:
            ok = F.col("reason").isNull() if keep is None else F.col("reason").isNull() & keep
            accepted(rows_where(decoded, ok).select(*accepted_cols), batch_id)
            bad = rows_where(decoded, F.col("reason").isNotNull())
            rejected(bad.select(*RECORD_ID, "value", "reason"), batch_id)
        finally:
            decoded.unpersist()

    return run
