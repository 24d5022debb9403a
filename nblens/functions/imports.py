"""Import statements found on code lines.

The rules are lexical and line based: everything from the first ``#`` is cut,
the rest is split at ``;``, and each piece is tested against an ``import`` and
a ``from`` form.  Library names are root packages with their case kept;
relative imports give nothing.  An import inside a string or docstring counts,
while names after a backslash continuation are not seen.

``\\s`` here is the ASCII white space set (space, tab, \\n, \\r, \\f, \\v), which is
Java's default ``\\s``.  ``(?d)`` makes ``.`` stop only at ``\\n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IDENT = "[A-Za-z_][A-Za-z0-9_]*"
# 'import' form; group 1 is the imported list.
IMPORT_FORM = "(?d)^\\s*import\\s+(.+)"
# 'from' form; group 1 is the root package.  The lookahead is a Unicode word boundary.
FROM_FORM = f"^\\s*from\\s+({IDENT})[A-Za-z0-9_.]*\\s+import(?![\\p{{L}}\\p{{N}}_])"
LEADING_IDENT = f"^\\s*({IDENT})"
# One comma part of an 'import' list written 'name(.name)* as alias'.
ALIASED_PART = f"^\\s*({IDENT})(?:\\.{IDENT})*\\s+as\\s+({IDENT})\\s*$"
# Text after the 'import' keyword of a 'from' piece.
FROM_NAMES = f"^\\s*from\\s+{IDENT}[A-Za-z0-9_.]*\\s+import(?![\\p{{L}}\\p{{N}}_])(?d)(.*)"
FROM_NAME_PART = f"^\\s*({IDENT}|\\*)"

# A name, not itself a member or the end of a longer word, with its member.
MEMBER_USE = f"(?<![\\p{{L}}\\p{{N}}_.]){IDENT}\\.{IDENT}"

# Import styles, tested in this order; the first that matches wins.
IMPORT_STYLES = [
    ("relative", "^\\s*from\\s+\\."),
    ("future", "^\\s*from\\s+__future__\\s+import\\b"),
    ("from_star", "^\\s*from\\s+\\S+\\s+import\\s+\\*"),
    ("from", "^\\s*from\\s+\\S+\\s+import\\b"),
    ("import_as", "(?d)^\\s*import\\s+.*\\bas\\b"),
    ("import", "^\\s*import\\s"),
]


def statement_pieces(line: Column) -> Column:
    """The ';'-separated pieces of a line once everything from the first '#' is removed."""
    return F.split(F.substring_index(line, "#", 1), ";", -1)


def piece_libraries(piece: Column) -> Column:
    """Root package names imported by one statement piece."""
    from_import = F.array(F.regexp_extract(piece, FROM_FORM, 1))
    plain = F.filter(
        F.transform(F.split(F.regexp_extract(piece, IMPORT_FORM, 1), ",", -1),
                    lambda part: F.regexp_extract(part, LEADING_IDENT, 1)),
        lambda name: name != F.lit(""),
    )
    return (F.when(piece.rlike(IMPORT_FORM), plain)
            .when(piece.rlike(FROM_FORM), from_import)
            .otherwise(F.array().cast("array<string>")))


def line_libraries(line: Column) -> Column:
    """All root package names imported on a line, in order, repeats kept."""
    return F.flatten(F.transform(statement_pieces(line), piece_libraries))


def may_import(line: Column) -> Column:
    """Cheap pre-test: only lines containing 'import' can import anything."""
    return F.instr(line, "import") > 0


def notebook_libraries_from_lines(code_lines: Column) -> Column:
    """Sorted, duplicate-free library names over ``array<array<string>>`` of code-cell lines."""
    per_cell = F.transform(
        code_lines,
        lambda lines: F.flatten(F.transform(F.filter(lines, may_import), line_libraries)),
    )
    return F.array_sort(F.array_distinct(F.flatten(per_cell)))


def piece_aliases(piece: Column) -> Column:
    """``array<struct<library, alias>>`` for 'import a.b as c' parts of an import piece."""
    parts = F.split(F.regexp_extract(piece, IMPORT_FORM, 1), ",", -1)
    pairs = F.transform(
        F.filter(parts, lambda p: p.rlike(ALIASED_PART)),
        lambda p: F.struct(F.regexp_extract(p, ALIASED_PART, 1).alias("library"),
                           F.regexp_extract(p, ALIASED_PART, 2).alias("alias")),
    )
    return F.when(piece.rlike(IMPORT_FORM), pairs).otherwise(
        F.array().cast("array<struct<library:string, alias:string>>"))


def piece_from_names(piece: Column) -> Column:
    """``array<struct<library, name>>`` for the names of a 'from x import a, b' piece."""
    library = F.regexp_extract(piece, FROM_FORM, 1)
    tail = F.translate(F.regexp_extract(piece, FROM_NAMES, 1), "()", "")
    names = F.filter(F.transform(F.split(tail, ",", -1), lambda p: F.regexp_extract(p, FROM_NAME_PART, 1)),
                     lambda n: n != F.lit(""))
    pairs = F.transform(names, lambda n: F.struct(library.alias("library"), n.alias("name")))
    return F.when(piece.rlike(FROM_FORM), pairs).otherwise(
        F.array().cast("array<struct<library:string, name:string>>"))


def piece_style(piece: Column) -> Column:
    """The first import style a piece matches, or NULL."""
    expr = None
    for style, pattern in IMPORT_STYLES:
        expr = (F.when(piece.rlike(pattern), F.lit(style)) if expr is None
                else expr.when(piece.rlike(pattern), F.lit(style)))
    return expr


def piece_bindings(piece: Column) -> Column:
    """``array<struct<name, library>>``: the names that an 'import' piece gives to libraries."""
    def binding(part: Column) -> Column:
        root = F.regexp_extract(part, LEADING_IDENT, 1)
        aliased = part.rlike(ALIASED_PART)
        return F.struct(F.when(aliased, F.regexp_extract(part, ALIASED_PART, 2)).otherwise(root).alias("name"), root.alias("library"))

    parts = F.split(F.regexp_extract(piece, IMPORT_FORM, 1), ",", -1)
    return F.filter(F.transform(parts, binding), lambda b: b["library"] != F.lit(""))


def member_uses(piece: Column) -> Column:
    """Every 'name.member' on a statement piece, in order; strings count too."""
    return F.regexp_extract_all(piece, F.lit(MEMBER_USE), F.lit(0))
