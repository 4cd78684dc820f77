"""Jobs over the lines of text files landed in a directory (``file_lines``).

Each line is one row (path, line_no, value).  A file landed twice under two
names is two files: its lines count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import split_tokens
from rivulet.operators.words import token_rows, word_count
from rivulet.sources.tables import read_table


def text_line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with its array of single-space tokens (empty tokens kept)."""
    lines = read_table(spark, base_dir, "file_lines")
    return lines.select("path", "line_no", split_tokens("value").alias("tokens"))


def text_token_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token occurrence with its line and 0-based position."""
    lines = read_table(spark, base_dir, "file_lines")
    return token_rows(lines, "value", keep=["path", "line_no"]).select(
        "path", "line_no", F.col("pos").cast("int").alias("pos"), "word"
    )


def text_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word over all landed lines."""
    return word_count(read_table(spark, base_dir, "file_lines").select("value"))


# DuckDB SQL stating the results of the word count over landed lines.
TEXT_WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM file_lines)
GROUP BY word
"""

# DuckDB SQL stating the results of the token rows of landed lines.
TEXT_TOKEN_ROWS_SQL = """
SELECT path, line_no, (pos - 1)::INTEGER AS pos, tokens[pos] AS word
FROM (SELECT path, line_no, string_split(value, ' ') AS tokens FROM file_lines),
     LATERAL (SELECT unnest(range(1, len(tokens) + 1)) AS pos)
"""

# DuckDB SQL stating the results of the token arrays of landed lines.
TEXT_LINE_TOKENS_SQL = """
SELECT path, line_no, string_split(value, ' ') AS tokens FROM file_lines
"""
