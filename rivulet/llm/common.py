"""Helpers the corpus operators share: word splitting, staged tables, text blocks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import run_dir

WHITE_SPACE = " \t\n\u000b\f\r"
_SLICE = 256


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage with a table every executor can reach, so what follows
    neither repeats the work nor depends on the executors that did it.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space; null gives none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def binary_column(column: pa.Array) -> pa.Array:
    """A text column as UTF-8 bytes, nulls as empty ones."""
    return column.cast(pa.large_binary()).fill_null(b"")


def text_blocks(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole texts of about ``size`` bytes, each with the index of its first row.

    Arrays of several bytes a character are then built for one run at a time.
    """
    texts, first, held = [], 0, 0
    for at in range(0, len(column), _SLICE):
        for row, value in enumerate(binary_column(column.slice(at, _SLICE)), at):
            data = value.as_py()
            if texts and held + len(data) > size:
                yield first, texts
                texts, first, held = [], row, 0
            texts.append(data)
            held += len(data)
    if texts:
        yield first, texts
    del texts
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system, which Python workers would keep while they wait for the next task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def loads(buffer: np.ndarray, kind: str) -> np.ndarray:
    """An unsigned integer of type ``kind`` read at every byte of ``buffer`` (padded by the caller)."""
    width = np.dtype(kind).itemsize
    return np.ndarray((len(buffer) - width + 1,), kind, buffer, strides=(1,))
