"""Jobs over a watched landing directory (``file_lines``: path, modified, line_no, value).

A file arrives at its modification time; batches are 5-second intervals of
arrival, aligned to the epoch.  A file landed late counts in the interval
of its own modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.preview import first_per_group
from rivulet.operators.words import count_per_interval
from rivulet.session import run_dir
from rivulet.sources.streams import recorded_stream
from rivulet.sources.tables import read_table
from rivulet.streaming.runner import run_available
from rivulet.streaming.sinks import IntervalFolders

# Default cut-off of the new-files job.
NEW_FILES_CUTOFF = "2024-03-08 00:00:00"

COUNT_ROW = T.StructType(
    [
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def files_since(lines: DataFrame, cutoff: str, modified_col: str = "modified") -> DataFrame:
    """Lines of files modified at or after ``cutoff`` (works on a table or a stream)."""
    return lines.where(F.col(modified_col) >= F.to_timestamp(F.lit(cutoff)))


def dir_new_file_lines(spark: SparkSession, base_dir: str, cutoff: str = NEW_FILES_CUTOFF) -> DataFrame:
    """Lines of the files that landed at or after ``cutoff``; older files contribute nothing."""
    lines = read_table(spark, base_dir, "file_lines")
    return files_since(lines, cutoff).select("path", "line_no", "value")


def dir_word_count_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 5-second arrival batch, written as text, one folder per batch.

    The directory is read as a file stream with a checkpoint, so a restart
    does not read a file twice.  Folders are named by the start of the five
    seconds; inside, each micro-batch has its own, which a re-run replaces.
    The result adds them up per (batch_start, word).
    """
    out = run_dir(spark, "dir-counts")
    folders = IntervalFolders(spark, f"{out}/batches")
    stream = recorded_stream(spark, base_dir, "file_lines").select("modified", "value")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        folders.write(count_per_interval(batch, "modified", 5), batch_id)

    run_available(stream, f"{out}/_checkpoint", foreach_batch=count_batch)
    rows = folders.read(COUNT_ROW)
    return rows.groupBy("batch_start", "word").agg(F.sum("count").cast("bigint").alias("count"))


def dir_word_count_preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per 5-second arrival batch, the first ``n`` words in code-point order with their counts."""
    counts = count_per_interval(read_table(spark, base_dir, "file_lines"), "modified", 5)
    first = first_per_group(counts, ["batch_start"], [F.col("word")], n)
    return first.select("batch_start", "word", "count", "more")


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """``path, modified, lines, fingerprint``: one row per landed file.

    The fingerprint combines, order-free, two hashes of every (line_no, line)
    pair of the file, so files with the same numbered lines share it however
    their rows are spread over tasks; it aggregates partially before the
    shuffle like any count.
    """
    return lines.groupBy("path").agg(
        F.min("modified").alias("modified"),
        F.count(F.lit(1)).alias("lines"),
        F.struct(
            F.bit_xor(F.xxhash64("line_no", "value")).alias("h1"),
            F.bit_xor(F.hash("line_no", "value").cast("bigint")).alias("h2"),
        ).alias("fingerprint"),
    )


def file_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose numbered lines repeat a file landed earlier under another name.

    The earliest file of each fingerprint (by modification time, then path)
    is the original; every later one is listed with it.  The original is a
    partial aggregate joined back, so content shared by millions of files is
    not gathered in one task.
    """
    files = file_fingerprints(read_table(spark, base_dir, "file_lines"))
    firsts = files.groupBy("fingerprint", "lines").agg(F.min(F.struct("modified", "path")).alias("original"))
    later = files.join(firsts, ["fingerprint", "lines"]).where(F.struct("modified", "path") > F.col("original"))
    return later.select(
        "path", "modified", "lines",
        F.col("original.path").alias("original_path"), F.col("original.modified").alias("original_modified"),
    )


# DuckDB SQL stating the results of the landing-directory jobs.
DIR_NEW_FILE_LINES_SQL = """
SELECT path, line_no, value FROM file_lines WHERE modified >= TIMESTAMPTZ '2024-03-08 00:00:00+00'
"""

DIR_WORD_COUNT_PER_FILE_SQL = """
SELECT to_timestamp(floor(epoch_us(modified) / 5000000) * 5) AS batch_start, word, count(*)::BIGINT AS count
FROM (SELECT modified, unnest(string_split(value, ' ')) AS word FROM file_lines)
GROUP BY ALL
"""

DIR_WORD_COUNT_PREVIEW_SQL = f"""
WITH counts AS ({DIR_WORD_COUNT_PER_FILE_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY word) AS rn,
                  count(*) OVER (PARTITION BY batch_start) AS n FROM counts)
SELECT batch_start, word, count, n > 10 AS more FROM ranked WHERE rn <= 10
"""

FILE_COPIES_SQL = """
WITH files AS (
  SELECT path, min(modified) AS modified, count(*) AS lines,
         string_agg(line_no::VARCHAR || ':' || length(value)::VARCHAR || ':' || value, chr(10) ORDER BY line_no) AS body
  FROM file_lines GROUP BY path),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY body, lines ORDER BY modified, path) AS rn,
         first_value(path) OVER (PARTITION BY body, lines ORDER BY modified, path) AS original_path,
         first_value(modified) OVER (PARTITION BY body, lines ORDER BY modified, path) AS original_modified
  FROM files)
SELECT path, modified, lines, original_path, original_modified FROM ranked WHERE rn > 1
"""
