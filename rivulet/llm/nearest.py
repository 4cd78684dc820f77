"""Approximate nearest neighbours by inner product, over a graph index for each shard.

Equal vectors are indexed once.  Every shard holds a bounded number of distinct
vectors and one navigable graph over them.  A block of queries goes to every
shard, and the best of all shards are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import staged
from rivulet.llm.graph_index import GraphIndex, build

SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
BEAM = 160

_INDEX = "size int, shard int, ids binary, counts binary, vectors binary, levels array<binary>"


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` without vectors that are null, zero or not finite.

    An id that is repeated counts once, with its smallest vector.
    """
    number = lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def shard_indexes(vectors: DataFrame, nearest: int) -> DataFrame:
    """One row a shard: distinct vectors in double precision, the ids of each, and the graph's levels.

    Of equal vectors only the ``nearest + 1`` smallest ids are kept: no query
    can return more of them.
    """
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = staged(
        vectors.withColumn("rank", rank).where(F.col("rank") <= nearest + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("size", F.size("embedding")),
        "distinct-vectors",
    )
    shards = distinct.groupBy("size").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"))
    shard = F.pmod(F.xxhash64(F.get("ids", F.lit(0))), F.col("shards")).cast("int").alias("shard")

    def index(rows: pa.Table) -> pa.Table:
        rows = rows.take(pa.array(np.argsort([hash(ids[0] * 0x9E3779B97F4A7C15 % 2**61) for ids in rows["ids"].to_pylist()], kind="stable")))
        ids = rows["ids"].combine_chunks()
        size = rows["size"][0].as_py()
        exact = rows["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, size)
        # One more dimension gives all vectors one length; the order by inner product stays.
        length = (exact**2).sum(1)
        even = np.concatenate([exact, np.sqrt(np.maximum(length.max() - length, 0))[:, None]], 1)
        graph = build((even / np.sqrt(length.max())).astype(np.float32))
        counts = np.diff(ids.offsets.to_numpy()).astype(np.int64)
        row = {
            "size": size, "shard": rows["shard"][0].as_py(), "ids": ids.flatten().to_numpy().tobytes(),
            "counts": counts.tobytes(), "vectors": exact.tobytes(), "levels": [x.astype(np.int32).tobytes() for x in graph.levels],
        }
        types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.binary())]
        return pa.table({k: pa.array([v], t) for (k, v), t in zip(row.items(), types)})

    return (
        distinct.join(F.broadcast(shards), "size").select("size", "embedding", "ids", shard)
        .groupBy("size", "shard").applyInArrow(index, _INDEX)
    )


def _search(nearest: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch[name][k] for name in batch.schema.names}
                size = row["size"].as_py()
                take = lambda name, kind: np.frombuffer(row[name].as_buffer(), kind)
                exact, ids, counts = take("vectors", "f8").reshape(-1, size), take("ids", "i8"), take("counts", "i8")
                length = (exact**2).sum(1)
                even = np.concatenate([exact, np.sqrt(np.maximum(length.max() - length, 0))[:, None]], 1)
                levels = [np.frombuffer(x.as_buffer(), "i4") for x in row["levels"]]
                sizes = [len(exact)]
                while len(sizes) < len(levels):
                    sizes.append(sizes[-1] // 16)
                graph = GraphIndex(
                    (even / np.sqrt(length.max())).astype(np.float32), [x.reshape(n, -1) for x, n in zip(levels, sizes)]
                )
                query_ids = row["query_ids"].values.to_numpy()
                queries = row["queries"].values.flatten().to_numpy().astype(np.float64).reshape(-1, size)
                unit = np.pad(queries / np.sqrt((queries**2).sum(1))[:, None], ((0, 0), (0, 1))).astype(np.float32)
                found, _ = graph.search(unit, min(BEAM, len(exact)))
                yield _best(query_ids, queries, found, exact, ids, counts, nearest)

    return search


def _best(query_ids, queries, found, exact, ids, counts, nearest) -> pa.RecordBatch:
    """The best ids of a shard for each query, with equal vectors spelled out and scores in double precision."""
    ends = np.cumsum(counts)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query_id, query, nodes in zip(query_ids, queries, found):
        nodes = nodes[nodes >= 0]
        every = np.concatenate([ids[ends[n] - counts[n] : ends[n]] for n in nodes])
        score = np.repeat(exact[nodes] @ query, counts[nodes])
        every, score = every[every != query_id], score[every != query_id]
        top = np.lexsort((every, -score))[:nearest]
        out.append((np.full(len(top), query_id), every[top], score[top]))
    columns = [pa.array(np.concatenate(c)) for c in zip(*out)]
    return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = 20) -> DataFrame:
    """The ``nearest`` other vectors of every query: ``query_id, rank, vec_id, score``.

    Nearness is the inner product, in double precision on the vectors as given;
    ties go to the smaller id.  Vectors meet those of their own length only.
    Without usable vectors there are no rows.
    """
    vectors = staged(usable(vectors.select("vec_id", "embedding")), "vectors")
    indexes = staged(shard_indexes(vectors, nearest), "graph-index")
    shards = indexes.groupBy("size").agg(F.collect_list("shard").alias("shards"))
    queries = vectors.where(is_query).withColumn("size", F.size("embedding"))
    sizes = queries.groupBy("size").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks"))
    asked = (
        queries.join(F.broadcast(sizes), "size")
        .groupBy("size", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows"))
        .join(F.broadcast(shards), "size")
        .select("size", "block", F.explode("shards").alias("shard"), F.col("rows.vec_id").alias("query_ids"), F.col("rows.embedding").alias("queries"))
    )
    found = asked.join(indexes, ["size", "shard"]).drop("block").mapInArrow(_search(nearest), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
