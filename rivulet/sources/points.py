"""Time-series points: writing them to a store and reading them back.

A point is (measurement, word tag, field, value, time); the store keeps one
value per (measurement, tag, field, time), the last write winning.

Two backends share one interface:

* ``http`` posts line protocol to a store's write endpoint (InfluxDB 2 API:
  ``/api/v2/write?org=&bucket=&precision=ns`` with a token).  Lines are built
  by column expressions in the JVM; each task opens one connection and sends
  its partition in requests of ``batch_lines`` lines, so the driver never
  sees a point.
* ``files`` keeps the points as Parquet under one folder, one ``batch=<id>``
  folder per write, partitioned by measurement.  Writing the same batch id
  again replaces it, so a replayed micro-batch writes identical points.
  Reads prune by measurement and push the time range into the scan.
  ``compact`` snapshots the stored points under ``_snapshots/batch=<n>``;
  reads then resolve the newest snapshot with the later batches only.
"""

from __future__ import annotations

import configparser
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions import lineproto
from rivulet.sources.files import finished_folders
from rivulet.sources.point_reader import PUSHDOWN_KEY, PointsDataSource
from rivulet.sources.tables import pin_settings

POINT_COLUMNS = ["measurement", "field", "word", "value", "time"]
SERIES = ["measurement", "word", "field", "time"]
_BATCH = "batch"
_SNAPSHOTS = "_snapshots"

# Micro-batches between snapshots of a Parquet point store written by a stream.
COMPACT_EVERY = 100


def point_columns(
    measurement: str,
    field: str,
    value: Column,
    time: Column,
    word: Column | None = None,
    seq: Column | None = None,
) -> list[Column]:
    """The columns ``measurement, field, word, value, time, seq`` of point rows.

    ``value`` keeps its type (an integer count stays integer); ``seq`` orders
    writes of the same point within one batch (the later wins).
    """
    return [
        F.lit(measurement).alias("measurement"),
        F.lit(field).alias("field"),
        (word if word is not None else F.lit(None).cast("string")).alias("word"),
        value.alias("value"),
        time.cast("timestamp").alias("time"),
        (seq if seq is not None else F.lit(None).cast("bigint")).cast("bigint").alias("seq"),
    ]


def as_points(df: DataFrame, *args, **kwargs) -> DataFrame:
    """Point rows from any frame; the arguments are those of ``point_columns``."""
    return df.select(*point_columns(*args, **kwargs))


def line_protocol(points: DataFrame) -> Column:
    """Line-protocol text of point rows; integer values get the ``i`` suffix."""
    value_type = dict(points.dtypes)["value"]
    if value_type in ("bigint", "int", "smallint", "tinyint"):
        text = F.concat(F.col("value").cast("string"), F.lit("i"))
    else:
        text = lineproto.float_text(F.col("value"))
    return lineproto.line(F.col("measurement"), F.col("field"), text, F.col("time"), "word", F.col("word"))


def send_in_batches(lines: Iterable[str], send: Callable[[bytes], None], batch_lines: int) -> int:
    """Join ``lines`` into newline-separated bodies of at most ``batch_lines`` and send each.

    Returns the number of lines sent.
    """
    buf: list[str] = []
    sent = 0
    for text in lines:
        buf.append(text)
        if len(buf) >= batch_lines:
            send("\n".join(buf).encode("utf-8"))
            sent += len(buf)
            buf = []
    if buf:
        send("\n".join(buf).encode("utf-8"))
        sent += len(buf)
    return sent


def http_sender(url: str, org: str, bucket: str, token: str, timeout: float = 30.0) -> Callable[[bytes], None]:
    """A function posting one line-protocol body to the store's write endpoint."""
    query = urllib.parse.urlencode({"org": org, "bucket": bucket, "precision": "ns"})
    endpoint = f"{url.rstrip('/')}/api/v2/write?{query}"

    def send(body: bytes) -> None:
        request = urllib.request.Request(
            endpoint,
            data=body,
            method="POST",
            headers={"Authorization": f"Token {token}", "Content-Type": "text/plain; charset=utf-8"},
        )
        with urllib.request.urlopen(request, timeout=timeout) as response:
            if response.status >= 300:
                raise OSError(f"point write failed with HTTP {response.status}")

    return send


class PointStore:
    """A time-series store reached over HTTP or kept as Parquet files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        url: str | None = None,
        org: str | None = None,
        bucket: str | None = None,
        token: str | None = None,
        batch_lines: int = 5000,
    ) -> None:
        if (path is None) == (url is None):
            raise ValueError("give either a folder path or a store url")
        self.spark = spark
        self.path = path.rstrip("/") if path else None
        self.url, self.org, self.bucket, self.token = url, org, bucket, token
        self.batch_lines = batch_lines

    @classmethod
    def from_config(cls, spark: SparkSession, config_path: str, bucket: str, section: str = "influx2") -> "PointStore":
        """A store reached over HTTP with ``url``, ``org`` and ``token`` read from an ini file section.

        The token stays in the file the operator controls; it is never part of
        code or job arguments.
        """
        parser = configparser.ConfigParser()
        if not parser.read(config_path):
            raise FileNotFoundError(config_path)
        conf = parser[section]
        return cls(spark, url=conf["url"], org=conf["org"], bucket=bucket, token=conf["token"])

    def write(self, points: DataFrame, batch_id: int) -> None:
        """Write point rows (see ``as_points``) as one batch."""
        if self.path is None:
            send_factory = (self.url, self.org, self.bucket, self.token)
            batch_lines = self.batch_lines

            def post_partition(rows) -> None:
                sender = http_sender(*send_factory)
                send_in_batches((r[0] for r in rows), sender, batch_lines)

            points.select(line_protocol(points)).foreachPartition(post_partition)
            return
        (
            points.write.mode("overwrite")
            .partitionBy("measurement")
            .parquet(f"{self.path}/{_BATCH}={int(batch_id):020d}")
        )

    def foreach_batch(self, compact_every: int | None = None):
        """A ``foreachBatch`` function writing each micro-batch under its batch id.

        With ``compact_every``, every that many batches the store is
        snapshotted after the write.
        """

        def write(batch: DataFrame, batch_id: int) -> None:
            """Write one micro-batch under its batch id."""
            self.write(batch, batch_id)
            if compact_every and batch_id % compact_every == compact_every - 1:
                self.compact(batch_id)

        return write

    def _snapshots(self) -> list[int]:
        """Batches with a finished snapshot, in order."""
        return finished_folders(self.spark, f"{self.path}/{_SNAPSHOTS}", _BATCH)

    def compact(self, batch_id: int) -> None:
        """Snapshot the stored points as of ``batch_id``; later reads start from it.

        A finished snapshot is never written again, so a replay changes nothing.
        """
        if self.path is None or batch_id in self._snapshots():
            return
        stored = self.read().withColumn("seq", F.lit(None).cast("bigint"))
        target = f"{self.path}/{_SNAPSHOTS}/{_BATCH}={int(batch_id):020d}"
        stored.write.mode("overwrite").partitionBy("measurement").parquet(target)

    def written(self, batch_id: int | None = None) -> DataFrame:
        """The point rows as written (one row per write), optionally of one batch."""
        raw = self.spark.read.option("basePath", self.path).parquet(self.path)
        if batch_id is not None:
            raw = raw.where(F.col(_BATCH) == batch_id)
        return raw

    def _resolvable(self) -> DataFrame:
        """Writes still able to decide a point: the newest finished snapshot and the batches after it."""
        raw = self.written()
        snapshots = self._snapshots()
        if not snapshots:
            return raw
        newest = snapshots[-1]
        folder = f"{self.path}/{_SNAPSHOTS}"
        base = self.spark.read.option("basePath", folder).parquet(f"{folder}/{_BATCH}={newest:020d}")
        return raw.where(F.col(_BATCH) > newest).unionByName(base.select(*raw.columns))

    def read(self, measurement: str | None = None, start=None, stop=None, slices: int = 8) -> DataFrame:
        """Stored points (last write of each point wins) in ``[start, stop)`` of one measurement.

        Over HTTP, ``start`` and ``stop`` are ISO instants and the window is
        read in ``slices`` parallel time slices (``point_reader``); the store
        has already resolved overwrites.  Filters on the result reach the
        store too, so ``where`` can give the window instead.
        """
        pin_settings(self.spark)
        if self.path is None:
            self.spark.dataSource.register(PointsDataSource)
            self.spark.conf.set(PUSHDOWN_KEY, "true")
            options = {"url": self.url, "org": self.org, "token": self.token, "bucket": self.bucket, "slices": str(slices)}
            given = {"start": start, "stop": stop, "measurement": measurement}
            options |= {name: str(value) for name, value in given.items() if value is not None}
            return self.spark.read.format("points").options(**options).load()
        raw = self._resolvable()
        if measurement is not None:
            raw = raw.where(F.col("measurement") == measurement)
        if start is not None:
            raw = raw.where(F.col("time") >= F.lit(start).cast("timestamp"))
        if stop is not None:
            raw = raw.where(F.col("time") < F.lit(stop).cast("timestamp"))
        latest = Window.partitionBy(*SERIES).orderBy(
            F.col(_BATCH).desc(), F.col("seq").desc_nulls_last(), F.col("value").desc()
        )
        return (
            raw.withColumn("_rank", F.row_number().over(latest))
            .where(F.col("_rank") == 1)
            .select("measurement", "field", "word", "value", "time")
        )
