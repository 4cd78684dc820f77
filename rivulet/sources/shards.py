"""Reading a sharded record stream, with one task for each shard.

``shard_format`` makes a Spark data source from a client: an object that knows
the newest sequence number of every shard and reads a shard between two of them.  A
stream's offset is the last sequence number taken of each shard, and Spark keeps
it in the checkpoint, so a restart goes on where the last batch ended.  Shards
may appear, fall silent or disappear while the stream runs.

Clients travel to the executors, so they hold addresses and settings, not open
connections.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SHARD_SCHEMA = "sequence_number string, shard_id string, partition_key string, arrival timestamp, data binary"


class ShardClient(Protocol):
    """What a stream needs of the service that holds the shards."""

    def ends(self) -> dict[str, str]:
        """The newest sequence number of every shard that has records."""

    def read(self, shard_id: str, after: str | None, upto: str) -> Iterator[pa.RecordBatch]:
        """Records of a shard after one sequence number (null: from its start) up to another, in the columns of ``SHARD_SCHEMA``."""


def sequence_order(number: str) -> tuple[int, str]:
    """Sorts decimal text as numbers."""
    digits = number.lstrip("0")
    return len(digits), digits


@dataclass
class ShardRange(InputPartition):
    """The records of one shard that one batch takes."""

    shard_id: str
    after: str | None
    upto: str


class ShardReader(DataSourceStreamReader):
    """Plans one partition for each shard with new records."""

    def __init__(self, client: ShardClient) -> None:
        self.client = client

    def initialOffset(self) -> dict:
        """No shard has been read."""
        return {}

    def latestOffset(self) -> dict:
        """The newest record of every shard."""
        return self.client.ends()

    def partitions(self, start: dict, end: dict) -> list[ShardRange]:
        """What came to each shard between two offsets."""
        return [
            ShardRange(shard, start.get(shard), upto)
            for shard, upto in sorted(end.items())
            if shard not in start or sequence_order(start[shard]) < sequence_order(upto)
        ]

    def read(self, partition: ShardRange) -> Iterator[pa.RecordBatch]:
        """The records of one range."""
        return self.client.read(partition.shard_id, partition.after, partition.upto)


def shard_format(client: ShardClient, name: str = "shards") -> type[DataSource]:
    """The data source ``name`` over a client, for ``spark.dataSource.register``."""

    class ShardSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return SHARD_SCHEMA

        def streamReader(self, schema) -> ShardReader:
            return ShardReader(client)

    return ShardSource


class RecordedShards:
    """A client over recorded shards: a Parquet table with the columns of ``SHARD_SCHEMA``.

    ``pyarrow`` opens the path, on every executor.  Records need no order, and a
    record may be there more than once.  Sequence numbers of one shard are equally long.
    """

    def __init__(self, path: str) -> None:
        self.path = path

    def _table(self) -> ds.Dataset:
        store, path = fs.FileSystem.from_uri(self.path)
        return ds.dataset(path, filesystem=store, format="parquet")

    def ends(self) -> dict[str, str]:
        """The greatest sequence number of every shard, from two columns read a batch at a time."""
        found: dict[str, str] = {}
        for batch in self._table().to_batches(columns=["shard_id", "sequence_number"]):
            newest = pa.table(batch).group_by("shard_id").aggregate([("sequence_number", "max")])
            for shard, number in zip(newest["shard_id"].to_pylist(), newest["sequence_number_max"].to_pylist()):
                found[shard] = max(found.get(shard, number), number, key=sequence_order)
        return found

    def read(self, shard_id: str, after: str | None, upto: str) -> Iterator[pa.RecordBatch]:
        """Records of one range; row groups of other shards or numbers are skipped."""
        wanted = (pc.field("shard_id") == shard_id) & (pc.field("sequence_number") <= upto)
        if after is not None:
            wanted &= pc.field("sequence_number") > after
        columns = [column.split()[0] for column in SHARD_SCHEMA.split(", ")]
        return self._table().to_batches(columns=columns, filter=wanted)
