"""Keyed tables: a write of an existing key replaces it, a delete removes it.

Two backends share one interface:

* ``cassandra`` writes and reads through the Spark Cassandra connector
  (``org.apache.spark.sql.cassandra``), where every write is an upsert by
  primary key.  The connector jar must be on the classpath.
* ``files`` keeps the table as Parquet versions under one folder.  Each write
  lands in its own ``version=<n>`` folder, replacing that folder, so replaying
  the write of version ``n`` (a re-run micro-batch) changes nothing.  Reading
  keeps, per key, the row of the highest version and drops deleted keys; it
  is one aggregation on the key, partial before the shuffle.  ``compact``
  writes the current rows as a snapshot under ``_snapshots/version=<n>``;
  reads then take the newest finished snapshot plus only the versions after it
  (the older version folders are pruned by their partition value, not
  deleted), so a stream writing a version per batch keeps reads short.  A
  snapshot counts once Spark has marked it as a success, and a finished one is
  never written again, so a crash or a replay at any point changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.files import finished_folders

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"
_DELETED = "_deleted"
_VERSION = "version"
_SNAPSHOTS = "_snapshots"


class KeyedTable:
    """A table keyed on ``keys``, stored in Cassandra or in a folder of Parquet versions."""

    def __init__(
        self,
        spark: SparkSession,
        keys: list[str],
        path: str | None = None,
        keyspace: str | None = None,
        table: str | None = None,
        options: dict[str, str] | None = None,
    ) -> None:
        if (path is None) == (keyspace is None or table is None):
            raise ValueError("give either a folder path or a Cassandra keyspace and table")
        self.spark = spark
        self.keys = list(keys)
        self.path = path.rstrip("/") if path else None
        self.keyspace = keyspace
        self.table = table
        self.options = dict(options or {})

    @property
    def is_cassandra(self) -> bool:
        """Whether the table lives in Cassandra rather than in a folder."""
        return self.path is None

    def _version_path(self, version: int) -> str:
        return f"{self.path}/{_VERSION}={int(version):020d}"

    def upsert(self, rows: DataFrame, version: int, deletes: DataFrame | None = None) -> None:
        """Write ``rows`` (replacing their keys) and remove the keys in ``deletes``.

        ``version`` orders writes: a later version wins over an earlier one,
        and writing the same version again replaces it.
        """
        if self.is_cassandra:
            if deletes is not None:
                raise NotImplementedError("the DataFrame Cassandra connector cannot delete rows")
            (
                rows.write.format(CASSANDRA_FORMAT)
                .options(keyspace=self.keyspace, table=self.table, **self.options)
                .mode("append")
                .save()
            )
            return
        out = rows.withColumn(_DELETED, F.lit(False))
        if deletes is not None:
            tomb = deletes.select(*self.keys)
            for field in rows.schema.fields:
                if field.name not in self.keys:
                    tomb = tomb.withColumn(field.name, F.lit(None).cast(field.dataType))
            out = out.unionByName(tomb.select(*rows.columns).withColumn(_DELETED, F.lit(True)))
        out.write.mode("overwrite").parquet(self._version_path(version))

    def compact(self, version: int) -> None:
        """Snapshot the current rows as of ``version``; later reads start from it."""
        if self.is_cassandra:
            return
        snapshots = f"{self.path}/{_SNAPSHOTS}"
        if version in finished_folders(self.spark, snapshots, _VERSION):
            return
        current = self.read().withColumn(_DELETED, F.lit(False))
        current.write.mode("overwrite").parquet(f"{snapshots}/{_VERSION}={int(version):020d}")

    def read(self) -> DataFrame:
        """The current rows: per key the latest version, deleted keys left out."""
        if self.is_cassandra:
            return (
                self.spark.read.format(CASSANDRA_FORMAT)
                .options(keyspace=self.keyspace, table=self.table, **self.options)
                .load()
            )
        raw = self.spark.read.option("basePath", self.path).parquet(self.path)
        snapshot_path = f"{self.path}/{_SNAPSHOTS}"
        snapshots = finished_folders(self.spark, snapshot_path, _VERSION)
        if snapshots:
            newest = snapshots[-1]
            base = self.spark.read.option("basePath", snapshot_path).parquet(f"{snapshot_path}/{_VERSION}={newest:020d}")
            raw = raw.where(F.col(_VERSION) > newest).unionByName(base.select(*raw.columns))
        columns = [c for c in raw.columns if c not in (_VERSION, _DELETED)]
        values = [c for c in columns if c not in self.keys]
        latest = raw.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values, _DELETED), _VERSION).alias("_row")
        )
        return latest.where(~F.col(f"_row.{_DELETED}")).select(
            *self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]
        ).select(*columns)

    def foreach_batch(self, deletes_where: str | None = None, compact_every: int | None = None):
        """A ``foreachBatch`` function upserting each micro-batch as version ``batch_id``.

        With ``deletes_where``, the batch's rows matching that SQL condition
        delete their keys instead of being written.  With ``compact_every``,
        every that many batches the table is snapshotted after the write.
        """

        def write(batch: DataFrame, batch_id: int) -> None:
            """Upsert one micro-batch as version ``batch_id``."""
            if deletes_where is None:
                self.upsert(batch, batch_id)
            else:
                cond = F.expr(deletes_where)
                self.upsert(batch.where(~cond), batch_id, deletes=batch.where(cond))
            if compact_every and batch_id % compact_every == compact_every - 1:
                self.compact(batch_id)

        return write
