"""Column functions over lines of text.

Tokens are what a single space separates: repeated, leading and trailing
spaces yield empty tokens, an empty line yields one empty token, and nothing
is trimmed, folded or normalised.  ``split`` with limit -1 gives exactly that
inside the JVM, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token separator: one space character, U+0020 (a regex of one literal char).
SPACE = " "


def split_tokens(line: Column | str) -> Column:
    """Array of the space-separated tokens of ``line``, empty tokens kept."""
    return F.split(F.col(line) if isinstance(line, str) else line, SPACE, -1)


def line_length(line: Column | str) -> Column:
    """Number of Unicode code points in ``line`` (spaces and tabs included)."""
    return F.length(F.col(line) if isinstance(line, str) else line)
