"""Line splitting and white-space classes shared by the per-line rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line boundaries of Python's str.splitlines(): \r\n, then \n \v \f \r \x1c \x1d \x1e \x85    .
LINE_BREAK = "\\r\\n|[\\n\\u000B\\u000C\\r\\u001C\\u001D\\u001E\\u0085\\u2028\\u2029]"

# Unicode white space as Python's str.isspace() sees it (Java's White_Space plus \x1c-\x1f).
# Patterns that use these classes must carry the (?U) flag.
WS = "[\\s\\x1C-\\x1F]"
NON_WS = "[^\\s\\x1C-\\x1F]"
# A Unicode word character: any letter, any number, or underscore.
WORD = "[\\p{L}\\p{N}_]"


def split_lines(text: Column) -> Column:
    """Split a string the way str.splitlines() does: breaks removed, one trailing empty piece dropped."""
    parts = F.split(text, LINE_BREAK, -1)
    trailing_empty = F.when(F.element_at(parts, -1) == F.lit(""), 1).otherwise(0)
    return F.slice(parts, 1, F.size(parts) - trailing_empty)


def starts_after_space(line: Column, prefix_regex: str) -> Column:
    """True when the line, after leading Unicode white space, starts with the given pattern."""
    return line.rlike(f"(?U)^{WS}*(?:{prefix_regex})")
