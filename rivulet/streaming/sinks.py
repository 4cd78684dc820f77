"""Batch-keyed sinks for ``foreachBatch``: a re-run batch replaces its own output.

* ``BatchFolders`` writes every micro-batch to its own folder named by batch
  id, replacing that folder when the batch runs again.
* ``IntervalFolders`` writes text, one JSON object per row, to a folder per
  interval of event time and, inside it, micro-batch.
* ``PartialCounts`` lands each micro-batch's counts per key in its own
  folder; reading sums them per key.  Counts of one key that arrive in
  several micro-batches (a 5-second interval split by the trigger) add up,
  and a replayed batch is counted once.
* ``Snapshot`` keeps the latest complete result table of a complete-mode
  query, one folder per batch; reading takes the newest.
* ``BatchPreview`` shows the first rows of each micro-batch and whether more
  exist; only ``n + 1`` rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.sources.files import finished_folders

_BATCH = "batch"


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{_BATCH}={int(batch_id):020d}"


class BatchFolders:
    """One Parquet folder per micro-batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write ``batch`` to its own folder, replacing it if the batch runs again."""
        batch.write.mode("overwrite").parquet(_batch_path(self.root, batch_id))

    def exists(self) -> bool:
        """Whether any batch has been written yet."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def read(self, schema: T.StructType | str | None = None) -> DataFrame:
        """All batches' rows, with a ``batch`` column.

        Before the first batch the result is empty, with ``schema`` and ``batch``.
        """
        if not self.exists():
            if schema is None:
                raise ValueError("no batch written yet; give the row schema")
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn(_BATCH, F.lit(None).cast("int"))
        return self.spark.read.option("basePath", self.root).parquet(self.root)


class IntervalFolders:
    """Text rows under ``root/interval=<start>/batch=<id>``, one JSON object per row.

    An interval that arrives in several micro-batches has a folder for each,
    so late rows add to it and a batch that runs again replaces only its own.
    """

    def __init__(self, spark: SparkSession, root: str, start_col: str = "batch_start") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.start_col = start_col

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write each interval's rows of one micro-batch to a folder of their own."""
        rows = batch.select(
            F.to_json(F.struct(*batch.columns)).alias("value"),
            F.date_format(self.start_col, "yyyyMMdd'T'HHmmss").alias("interval"),
            F.lit(f"{int(batch_id):020d}").alias(_BATCH),
        )
        # Rows of an interval meet in one file, or a few where there are many.
        rows.hint("rebalance", "interval").write.partitionBy("interval", _BATCH).option(
            "partitionOverwriteMode", "dynamic"
        ).mode("overwrite").text(self.root)

    def read(self, schema: T.StructType | str) -> DataFrame:
        """The rows of all intervals; before the first batch, none."""
        if not BatchFolders(self.spark, self.root).exists():
            return self.spark.createDataFrame([], schema)
        lines = self.spark.read.text(self.root)
        return lines.select(F.from_json("value", schema).alias("r")).select("r.*")


class PartialCounts:
    """Per-key counts landed per micro-batch; ``read`` sums them per key."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], count_col: str = "count") -> None:
        self.folders = BatchFolders(spark, root)
        self.keys = list(keys)
        self.count_col = count_col

    def write(self, partial: DataFrame, batch_id: int) -> None:
        """Land one micro-batch's counts per key under its batch id."""
        self.folders.write(partial.select(*self.keys, self.count_col), batch_id)

    def read(self) -> DataFrame:
        """Counts per key summed over all landed batches."""
        return (
            self.folders.read()
            .groupBy(*self.keys)
            .agg(F.sum(self.count_col).cast("bigint").alias(self.count_col))
        )


class Snapshot:
    """The complete result of each micro-batch; ``read`` returns the newest one."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.folders = BatchFolders(spark, root)

    def write(self, complete: DataFrame, batch_id: int) -> None:
        """Keep the complete result of one micro-batch."""
        self.folders.write(complete, batch_id)

    def read(self) -> DataFrame:
        """The complete result of the newest micro-batch."""
        batches = finished_folders(self.folders.spark, self.folders.root, _BATCH)
        if not batches:
            raise ValueError("no batch written yet")
        return self.folders.spark.read.parquet(_batch_path(self.folders.root, batches[-1]))


class BatchPreview:
    """Shows the first ``n`` rows of every micro-batch (in ``order`` if given) and whether more exist."""

    def __init__(self, n: int = 10, order: list[Column] | None = None, show: Callable[[str], None] = print) -> None:
        self.n = n
        self.order = order
        self.show = show

    def rows(self, batch: DataFrame) -> tuple[list, bool]:
        """The first ``n`` rows of ``batch`` and whether it holds more."""
        ordered = batch.orderBy(*self.order) if self.order else batch
        head = ordered.limit(self.n + 1).collect()
        return head[: self.n], len(head) > self.n

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Show the head of one micro-batch."""
        head, more = self.rows(batch)
        lines = [f"batch {batch_id}"] + [str(tuple(r)) for r in head] + (["..."] if more else [])
        self.show("\n".join(lines))
