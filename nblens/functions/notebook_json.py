"""Parse notebook JSON text into ordered cells without leaving the JVM.

A notebook is a JSON object with a top-level ``cells`` list.  A cell carries its
text under ``source`` or, in old files, ``input``; either may be one string or a
list of strings.  Files in the wild are messy: truncated, not objects, cells that
are not objects, ``NaN`` numbers, repeated keys.  The parse is two-staged so the
common case stays cheap:

1. ``from_json`` into a narrow struct.  Cell outputs (often large base64 images)
   are skipped by the parser, ``NaN`` is accepted and a repeated key keeps its
   last value.  ``source``/``input``/``cell_type`` are kept as VARIANT so a list
   and a string that looks like a list stay distinct, and a key that is present
   with ``null`` stays distinct from an absent key.
2. Only when stage 1 fails (a cell that is not an object), the ``cells`` array is
   read element by element as raw JSON text and each object element re-parsed.

Text after a complete JSON object is not valid JSON, so such documents have no cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nblens.functions.text import split_lines

# Strict JSON as Python's json module reads it: no single-quoted strings; NaN and Infinity allowed.
# Images and generated code make strings of tens of millions of characters.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true",
                "maxStringLen": str((1 << 31) - 1), "maxNestingDepth": "100000"}

CELL_FIELDS = "cell_type: variant, source: variant, input: variant"
DOCUMENT_SCHEMA = f"struct<cells: array<struct<{CELL_FIELDS}>>>"
RAW_CELLS_SCHEMA = "struct<cells: array<string>>"
ONE_CELL_SCHEMA = f"struct<{CELL_FIELDS}>"

# JSON white space (space, tab, newline, carriage return) around a document.
JSON_BLANKS = " \t\n\r"


def ends_like_object(content: Column) -> Column:
    """True when the last non-blank character is '}' (rejects trailing text after a document)."""
    return F.endswith(F.rtrim(content, F.lit(JSON_BLANKS)), F.lit("}"))


def only_value(content: Column, schema: str) -> Column:
    """The text parsed as one JSON value of ``schema``; NULL when other text follows the value.

    The parser stops after the first value of a document, so the text is read as the only
    element of an array.
    """
    values = F.from_json(F.concat(F.lit("["), content, F.lit("]")), f"array<{schema}>", JSON_OPTIONS)
    return F.get(F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, F.get(v, F.lit(0)))), F.lit(0))


def _cell_struct(cell: Column, pos: Column) -> Column:
    return F.struct(
        pos.cast("int").alias("cell_pos"),
        F.when(F.schema_of_variant(cell["cell_type"]) == "STRING",
               F.variant_get(cell["cell_type"], "$", "string")).alias("cell_type"),
        cell["source"].alias("source"),
        cell["input"].alias("input"),
    )


def parse_cells(content: Column) -> Column:
    """Cells of a notebook document, in order.

    Returns ``array<struct<cell_pos int, cell_type string, source variant, input variant>>``.
    ``cell_pos`` is the 0-based position among all elements of ``cells``; elements
    that are not objects are dropped.  Documents without a top-level ``cells``
    array (empty, invalid, not an object, cells only under ``worksheets``) give [].
    """
    strict = only_value(content, DOCUMENT_SCHEMA)["cells"]
    # A JSON null element parses to a null struct; it is not an object cell.
    fast = F.filter(F.transform(strict, lambda c, i: F.when(c.isNotNull(), _cell_struct(c, i))),
                    lambda c: c.isNotNull())

    raw = only_value(content, RAW_CELLS_SCHEMA)["cells"]
    reparsed = F.transform(
        raw,
        lambda e, i: F.when(
            F.startswith(F.ltrim(e), F.lit("{")),
            _cell_struct(F.from_json(e, ONE_CELL_SCHEMA, JSON_OPTIONS), i),
        ),
    )
    slow = F.filter(reparsed, lambda c: c.isNotNull())

    empty = F.array().cast(
        "array<struct<cell_pos:int, cell_type:string, source:variant, input:variant>>")
    return F.when(ends_like_object(content), F.coalesce(fast, slow, empty)).otherwise(empty)


def variant_lines(value: Column) -> Column:
    """Lines held by a ``source``/``input`` value.

    A string is split like str.splitlines(); an array gives its string elements
    unchanged (trailing newlines kept); anything else gives [].
    """
    kind = F.schema_of_variant(value)
    as_string = split_lines(F.variant_get(value, "$", "string"))
    only_strings = F.filter(F.variant_get(value, "$", "array<string>"), lambda x: x.isNotNull())
    mixed = F.filter(
        F.transform(
            F.variant_get(value, "$", "array<variant>"),
            lambda e: F.when(F.schema_of_variant(e) == "STRING", F.variant_get(e, "$", "string")),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        F.when(kind == "STRING", as_string)
        .when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), only_strings)
        .when(kind.startswith("ARRAY"), mixed)
        .otherwise(F.array().cast("array<string>"))
    )


def cell_text_value(cell: Column) -> Column:
    """The value that holds a cell's text: ``source`` when the key exists (even if null), else ``input``."""
    return F.coalesce(cell["source"], cell["input"])


def cell_lines(cell: Column) -> Column:
    """Lines of one parsed cell (see :func:`variant_lines`)."""
    value = cell_text_value(cell)
    return F.when(value.isNull(), F.array().cast("array<string>")).otherwise(variant_lines(value))

