"""Per-line modularity rules: function and class definitions, comment lines.

Two rule sets exist.  ``default`` follows the documented intent: a definition
is a line starting with ``def``/``async def``/``class`` and a name; a comment
line starts with ``#`` or a triple quote, or lies inside a triple-quoted block.
``compat`` is the legacy counting, kept to compare with stored scores: prefix tests
(``default = 1`` counts as a function), a quote toggle per line, ``#`` inside a
block counted twice and one extra line per code cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nblens.functions.text import NON_WS, WORD, WS

FUNCTION_DEF = f"(?U)^{WS}*(?:async{WS}+)?def{WS}+({WORD}+)"
CLASS_DEF = f"(?U)^{WS}*class{WS}+({WORD}+)"
COMPAT_FUNCTION = f"(?U)^{WS}*def{NON_WS}*{WS}+{NON_WS}"
COMPAT_CLASS = f"(?U)^{WS}*class{NON_WS}*{WS}+{NON_WS}"
QUOTE_START = f"(?U)^{WS}*(?:\"\"\"|''')"
HASH_START = f"(?U)^{WS}*#"


def triple_quote_toggles(line: Column) -> Column:
    """Non-overlapping occurrences of three double quotes plus those of three single quotes."""
    return F.regexp_count(line, F.lit('"""')) + F.regexp_count(line, F.lit("'''"))


def starts_comment(line: Column) -> Column:
    """True when the line starts, after white space, with a triple quote or '#'."""
    return line.rlike(QUOTE_START) | line.rlike(HASH_START)


# Lines per block in the two-level prefix sums of block_parities / in_block_from_toggles.
PREFIX_BLOCK = 64


def _total(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0), lambda acc, x: acc + x)


def line_toggles(lines: Column) -> Column:
    """``array<int>``: triple-quote toggles of each line."""
    return F.transform(lines, triple_quote_toggles)


def block_totals(toggles: Column) -> Column:
    """``array<int>``: toggles summed over consecutive blocks of ``PREFIX_BLOCK`` lines."""
    b = PREFIX_BLOCK
    blocks = F.floor((F.size(toggles) + (b - 1)) / b).cast("int")
    return F.transform(F.array_repeat(F.lit(0), blocks), lambda _z, k: _total(F.slice(toggles, k * b + 1, F.lit(b))))


def toggles_before_blocks(totals: Column) -> Column:
    """``array<int>``: toggles over all blocks before each block."""
    return F.transform(totals, lambda _t, k: _total(F.slice(totals, 1, k)))


def in_block_from_toggles(toggles: Column, before: Column) -> Column:
    """``array<boolean>``: per line, whether an odd number of toggles precedes it in the cell.

    ``toggles`` and ``before`` must be plain columns (computed once per row): the
    lambda reads them for every line.  Work per line is at most one block.
    """
    b = PREFIX_BLOCK
    return F.transform(
        toggles,
        lambda _t, i: ((F.element_at(before, F.floor(i / b).cast("int") + 1)
                        + _total(F.slice(toggles, F.floor(i / b).cast("int") * b + 1, i % b))) % 2) == 1,
    )


def default_comment_count(lines: Column) -> Column:
    """Comment lines of one cell under the default rules, in one left-to-right fold."""
    state = F.aggregate(
        lines,
        F.struct(F.lit(0).alias("odd"), F.lit(0).cast("long").alias("n")),
        lambda acc, line: F.struct(
            ((acc["odd"] + triple_quote_toggles(line)) % 2).alias("odd"),
            (acc["n"] + F.when((acc["odd"] == 1) | starts_comment(line), 1).otherwise(0)).alias("n"),
        ),
    )
    return state["n"]


def compat_comment_count(lines: Column) -> Column:
    """Comments of one cell under the legacy counting (may exceed the line count)."""
    state = F.aggregate(
        lines,
        F.struct(F.lit(False).alias("open"), F.lit(0).cast("long").alias("n")),
        lambda acc, line: F.struct(
            F.when(line.rlike(QUOTE_START), ~acc["open"]).otherwise(acc["open"]).alias("open"),
            (acc["n"]
             + F.when(acc["open"], 1).otherwise(0)
             + F.when(line.rlike(QUOTE_START), F.when(acc["open"], 0).otherwise(1))
                .when(line.rlike(HASH_START), 1).otherwise(0)).alias("n"),
        ),
    )
    return state["n"]


def count_matching(lines: Column, pattern: str) -> Column:
    """Number of lines matching ``pattern``."""
    return F.size(F.filter(lines, lambda line: line.rlike(pattern))).cast("long")


def cell_stats(lines: Column, rules: str = "default") -> Column:
    """``struct<line_count, func_count, class_count, comment_count>`` of one code cell."""
    if rules == "default":
        funcs, classes, comments = (count_matching(lines, FUNCTION_DEF), count_matching(lines, CLASS_DEF),
                                    default_comment_count(lines))
    elif rules == "compat":
        funcs, classes, comments = (count_matching(lines, COMPAT_FUNCTION), count_matching(lines, COMPAT_CLASS),
                                    compat_comment_count(lines))
    else:
        raise ValueError(f"unknown rules {rules!r}; use 'default' or 'compat'")
    return F.struct(
        F.size(lines).cast("long").alias("line_count"),
        funcs.alias("func_count"),
        classes.alias("class_count"),
        comments.alias("comment_count"),
    )


def notebook_metrics(code_lines: Column, rules: str = "default") -> Column:
    """``struct<func_count, class_count, comment_count, lines_of_code>`` over all code cells.

    ``code_lines`` is ``array<array<string>>`` (one entry per code cell).  Under
    the default rules lines_of_code is code lines minus comment lines; under
    compat one line per code cell is added, so it may go negative.
    """
    zero = F.lit(0).cast("long")
    total = F.aggregate(
        F.transform(code_lines, lambda lines: cell_stats(lines, rules)),
        F.struct(zero.alias("lines"), zero.alias("f"), zero.alias("c"), zero.alias("k")),
        lambda acc, s: F.struct(
            (acc["lines"] + s["line_count"]).alias("lines"),
            (acc["f"] + s["func_count"]).alias("f"),
            (acc["c"] + s["class_count"]).alias("c"),
            (acc["k"] + s["comment_count"]).alias("k"),
        ),
    )
    extra = F.size(code_lines).cast("long") if rules == "compat" else zero
    return F.struct(
        total["f"].alias("func_count"),
        total["c"].alias("class_count"),
        total["k"].alias("comment_count"),
        (total["lines"] + extra - total["k"]).alias("lines_of_code"),
    )
