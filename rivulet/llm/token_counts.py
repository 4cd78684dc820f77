"""Token counts of documents in flat token files without an index.

A file holds the ids of one document after another, each closed by an end id.
Every task reads only its own blocks of a file, so files can be of any size.
Blocks are searched for the end id in whole arrays; a running maximum
over the blocks tells where a document that began in an earlier block started.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20
TASK_BYTES = 1 << 27


def document_tokens(files: DataFrame, end_id: int, width: int = 4, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row a document: ``path, document, start, n_tokens, ended``.

    ``files`` has ``path`` and ``length``, as Spark's ``binaryFile`` reader
    gives them; its ``content`` is not read.  Executors open the paths with
    ``pyarrow.fs``.  Ids are little-endian, ``width`` bytes each.  ``document`` and
    ``start`` count from zero within the file, and the end id is not counted.
    Ids after the last end id are a document that has not ended; an empty
    document counts zero tokens; an empty file has no rows.  Odd bytes at the
    end of a file are not an id and are left out.
    """
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = []
            for path, start, tokens in zip(*(batch[c].to_pylist() for c in ("path", "start", "tokens"))):
                store, name = fs.FileSystem.from_uri(path)
                count = min(block_tokens, tokens - start)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(count * width, start * width), f"<u{width}", count)
                places.append(np.flatnonzero(ids == end_id) + start)
            yield pa.RecordBatch.from_arrays(
                [batch["path"], batch["start"], batch["tokens"], pa.array(places, pa.list_(pa.int64()))],
                ["path", "start", "tokens", "ends"],
            )

    size = files.select(F.sum("length")).first()[0] or 0
    tasks = max(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES + 1)
    blocks = (
        files.select("path", F.expr(f"length div {width}").alias("tokens"))
        .where("tokens > 0")
        .select("path", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("start"))
        .repartition(tasks, "path", "start")
        .mapInArrow(ends, "path string, start long, tokens long, ends array<long>")
    )
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    last_block = F.col("start") + block_tokens >= F.col("tokens")
    stitched = (
        blocks.withColumn("open", F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)))
        .withColumn("number", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
        .withColumn("rest", last_block & (F.coalesce(F.array_max("ends"), F.col("open")) < F.col("tokens") - 1))
        .withColumn("stops", F.when(F.col("rest"), F.array_append("ends", F.col("tokens"))).otherwise(F.col("ends")))
        .withColumn("starts", F.concat(F.array("open"), "ends"))
    )
    return stitched.select(
        "path", "number", "tokens", "starts", F.posexplode("stops").alias("k", "stop")
    ).select(
        "path",
        (F.col("number") + F.col("k")).alias("document"),
        (F.get("starts", F.col("k")) + 1).alias("start"),
        (F.col("stop") - F.get("starts", F.col("k")) - 1).alias("n_tokens"),
        (F.col("stop") < F.col("tokens")).alias("ended"),
    )
