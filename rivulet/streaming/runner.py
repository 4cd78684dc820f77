"""Starting streaming queries with a checkpoint, continuous or bounded.

Every query keeps a checkpoint: consumed positions, operator state and the
batch ids already committed.  Sinks key their writes on the batch id, so a
batch re-run after a failure rewrites the same output instead of adding to
it, and a restarted query continues after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchWriter = Callable[[DataFrame, int], None]


def start(
    stream: DataFrame,
    checkpoint: str,
    foreach_batch: BatchWriter | None = None,
    path: str | None = None,
    output_mode: str = "append",
    fmt: str = "parquet",
    processing_time: str | None = None,
    available_now: bool = False,
    query_name: str | None = None,
    options: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Start ``stream`` into a batch function, a file sink at ``path``, the console or another sink format.

    ``available_now`` processes everything available and stops; otherwise
    ``processing_time`` (such as ``"5 seconds"``) sets the batch interval.
    ``options`` go to the sink, e.g. ``{"kafka.bootstrap.servers": ..., "topic": ...}``
    with ``fmt="kafka"`` to publish a stream with ``key``/``value`` columns.
    ``partition_by`` names the columns that a file sink makes folders of.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    writer = writer.format(fmt)
    if fmt in ("console", "memory", "kafka"):
        return writer.start()
    if path is None:
        raise ValueError("give a batch function or an output path")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.option("path", path).start()


def run_available(stream: DataFrame, checkpoint: str, **kwargs) -> StreamingQuery:
    """Process all input available now, then stop; raises if a batch failed."""
    query = start(stream, checkpoint, available_now=True, **kwargs)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
    return query
