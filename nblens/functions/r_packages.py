"""Packages that R notebooks load through ``library()`` and ``require()``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nblens.functions.json_kind import document_kind
from nblens.functions.notebook_json import JSON_OPTIONS

NAME = "[A-Za-z][A-Za-z0-9.]*"
# Group 2 is a quoted name, group 3 a bare one.
LOAD_CALL = f"(?<![\\p{{L}}\\p{{N}}_.])(?:library|require)\\s*\\(\\s*(?:([\"'])({NAME})\\1|({NAME}))(?=\\s*[,)])"
# With this argument a bare name is a variable that holds the package's name.
BY_VARIABLE = "character.only"

METADATA = "struct<metadata: struct<kernelspec: struct<name: variant>, language_info: struct<name: variant>>>"


def is_r_notebook(content: Column) -> Column:
    """True for a JSON object whose kernel is 'ir' or whose language is 'R', in any case."""
    metadata = F.from_json(content, METADATA, JSON_OPTIONS)["metadata"]

    def names(value: Column, name: str) -> Column:
        text = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
        return F.coalesce(F.lower(text) == name, F.lit(False))

    found = names(metadata["kernelspec"]["name"], "ir") | names(metadata["language_info"]["name"], "r")
    return found & (document_kind(content) == "object")


def line_packages(line: Column) -> Column:
    """Names of the packages that calls on a line load, in no order, repeats kept."""
    code = F.substring_index(line, "#", 1)
    quoted = F.regexp_extract_all(code, F.lit(LOAD_CALL), F.lit(2))
    bare = F.when(~F.contains(code, F.lit(BY_VARIABLE)), F.regexp_extract_all(code, F.lit(LOAD_CALL), F.lit(3)))
    return F.filter(F.concat(quoted, F.coalesce(bare, F.array().cast("array<string>"))), lambda name: name != F.lit(""))


def packages_from_lines(code_lines: Column) -> Column:
    """Sorted, duplicate-free package names over ``array<array<string>>`` of code-cell lines."""
    lines = F.filter(F.flatten(code_lines), lambda line: F.contains(line, F.lit("library")) | F.contains(line, F.lit("require")))
    return F.array_sort(F.array_distinct(F.flatten(F.transform(lines, line_packages))))
