"""Per-notebook and per-cell views of notebook files.

All of these are narrow: a notebook's cells are handled inside the row that
holds its file, so no shuffle happens and files without cells keep their
zero row.  Exploded views (cells, lines) are offered for per-cell and per-line
reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nblens.functions import imports as imp
from nblens.functions import modularity as mod
from nblens.functions import r_packages as rp
from nblens.functions.notebook_json import cell_lines, parse_cells
from nblens.functions.tokens import cell_head_tokens


def computed_once(base: DataFrame, keep: list, computed: list) -> DataFrame:
    """Evaluate the ``computed`` columns once per row, behind a generator.

    Catalyst pushes a filter through a projection by substituting the projected
    expression, so a later filter on a parsed column (even the ``size > 0`` test
    it infers for ``explode``) would parse the JSON a second time, below the
    projection and inside the scan.  A filter cannot move below a generator's
    output, so emitting the computed columns through ``inline`` of a one-element
    array keeps every later filter above the single parse.
    """
    return base.select(*keep, F.inline(F.array(F.struct(*computed))))


def _cells(files: DataFrame) -> DataFrame:
    return files.select("nb_id", F.explode(parse_cells(F.col("content"))).alias("cell"))


def notebook_cells(files: DataFrame) -> DataFrame:
    """One row per object cell: ``nb_id, cell_pos, cell_type, lines``."""
    return _cells(files).select(
        "nb_id",
        F.col("cell.cell_pos").alias("cell_pos"),
        F.col("cell.cell_type").alias("cell_type"),
        cell_lines(F.col("cell")).alias("lines"),
    )


def code_cells(files: DataFrame) -> DataFrame:
    """One row per code cell: ``nb_id, cell_pos, lines``."""
    return (_cells(files)
            .where(F.col("cell.cell_type") == "code")
            .select("nb_id", F.col("cell.cell_pos").alias("cell_pos"),
                    cell_lines(F.col("cell")).alias("lines")))


def code_lines(files: DataFrame) -> DataFrame:
    """One row per code-cell line: ``nb_id, cell_pos, line_pos, line``."""
    return code_cells(files).select("nb_id", "cell_pos", F.posexplode("lines").alias("line_pos", "line"))


def code_of(content: F.Column) -> F.Column:
    """``array<array<string>>``: the lines of each code cell of a document, in cell order."""
    code = F.filter(parse_cells(content), lambda c: c["cell_type"] == F.lit("code"))
    return F.transform(code, cell_lines)


def notebook_code(files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``nb_id, code``: the lines of each code cell as ``array<array<string>>``; [] without cells."""
    return files.select("nb_id", *extra, code_of(F.col("content")).alias("code"))


def notebook_features(files: DataFrame, rules: str = "default", libraries: bool = True,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per notebook file with its library set and modularity metrics.

    Columns: ``nb_id``, ``libraries`` (sorted, distinct; when requested), then
    ``func_count, class_count, comment_count, lines_of_code`` under ``rules``.
    ``extra`` passes further columns of ``files`` through.  The JSON is parsed
    once per file.
    """
    base = files.select("nb_id", *extra, code_of(F.col("content")).alias("code"))
    metrics = mod.notebook_metrics(F.col("code"), rules)
    cols = []
    if libraries:
        cols.append(imp.notebook_libraries_from_lines(F.col("code")).alias("libraries"))
    cols += [metrics["func_count"].alias("func_count"), metrics["class_count"].alias("class_count"),
             metrics["comment_count"].alias("comment_count"),
             metrics["lines_of_code"].alias("lines_of_code")]
    return computed_once(base, ["nb_id", *extra], cols)


def notebook_libraries(files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``nb_id, libraries``: sorted distinct root packages imported by each file's code cells.

    ``extra`` passes further columns of ``files`` through.
    """
    return computed_once(notebook_code(files, extra), ["nb_id", *extra],
                         [imp.notebook_libraries_from_lines(F.col("code")).alias("libraries")])


def notebook_metrics(files: DataFrame, rules: str = "default") -> DataFrame:
    """``nb_id`` and the four modularity metrics; files without cells score zeros."""
    return notebook_features(files, rules=rules, libraries=False)


def library_pairs(features: DataFrame) -> DataFrame:
    """One row per (notebook file, library) from a frame with ``nb_id, libraries``."""
    return features.select("nb_id", F.explode("libraries").alias("library"))


def line_imports(files: DataFrame) -> DataFrame:
    """One row per distinct (nb_id, cell_pos, line_pos, library) imported on a code line."""
    lines = code_lines(files).where(imp.may_import(F.col("line")))
    return lines.select("nb_id", "cell_pos", "line_pos",
                        F.explode(F.array_distinct(imp.line_libraries(F.col("line")))).alias("library"))


def import_pieces(files: DataFrame) -> DataFrame:
    """One row per ';' piece of a code line that mentions 'import': ``nb_id, piece``."""
    lines = code_lines(files).where(imp.may_import(F.col("line")))
    return lines.select("nb_id", F.explode(imp.statement_pieces(F.col("line"))).alias("piece"))


def cell_metrics(files: DataFrame) -> DataFrame:
    """Per code cell: ``nb_id, cell_pos, func_count, class_count, comment_count, line_count``."""
    stats = mod.cell_stats(F.col("lines"), "default")
    return code_cells(files).select(
        "nb_id", "cell_pos",
        stats["func_count"].alias("func_count"), stats["class_count"].alias("class_count"),
        stats["comment_count"].alias("comment_count"), stats["line_count"].alias("line_count"))


def comment_lines(files: DataFrame) -> DataFrame:
    """Per code-cell line: ``nb_id, cell_pos, line_pos, in_block, is_comment``.

    Block state is a prefix parity of triple-quote toggles.  It is computed in
    two levels (block totals, then a partial sum inside the line's block), with
    each intermediate array emitted once per cell, so a cell of n lines costs
    O(n) work however long it is, and no shuffle is needed.
    """
    keys = ["nb_id", "cell_pos"]
    cells = computed_once(code_cells(files), keys, [F.col("lines").alias("lines"),
                                                    mod.line_toggles(F.col("lines")).alias("toggles")])
    cells = computed_once(cells, [*keys, "lines", "toggles"],
                          [mod.toggles_before_blocks(mod.block_totals(F.col("toggles"))).alias("before")])
    flagged = computed_once(cells, [*keys, "lines"],
                            [mod.in_block_from_toggles(F.col("toggles"), F.col("before")).alias("flags")])
    lines = flagged.select(*keys, F.posexplode(F.arrays_zip("lines", "flags")).alias("line_pos", "z"))
    return lines.select(*keys, "line_pos", F.col("z.flags").alias("in_block"),
                        (F.col("z.flags") | mod.starts_comment(F.col("z.lines"))).alias("is_comment"))


def definitions(files: DataFrame, kind: str) -> DataFrame:
    """Function ('function') or class ('class') definitions: ``nb_id, cell_pos, line_pos, name``."""
    pattern = {"function": mod.FUNCTION_DEF, "class": mod.CLASS_DEF}[kind]
    keyword = "def" if kind == "function" else "class"
    lines = code_lines(files).where(F.instr(F.col("line"), keyword) > 0)
    return (lines.where(F.col("line").rlike(pattern))
            .select("nb_id", "cell_pos", "line_pos", F.regexp_extract("line", pattern, 1).alias("name")))


def cell_head_token_rows(files: DataFrame) -> DataFrame:
    """Per code cell: ``nb_id, cell_pos, tokens`` under the legacy tokenizer."""
    return (_cells(files).where(F.col("cell.cell_type") == "code")
            .select("nb_id", F.col("cell.cell_pos").alias("cell_pos"),
                    cell_head_tokens(F.col("cell")).alias("tokens")))


def cell_type_counts(files: DataFrame) -> DataFrame:
    """Per notebook file: code, markdown, raw and other object cells."""
    types = computed_once(files, ["nb_id"], [
        F.transform(parse_cells(F.col("content")), lambda c: c["cell_type"]).alias("types")])

    def count(pred) -> F.Column:
        return F.size(F.filter(F.col("types"), pred)).cast("long")

    return types.select(
        "nb_id",
        count(lambda t: t == "code").alias("code_cells"),
        count(lambda t: t == "markdown").alias("markdown_cells"),
        count(lambda t: t == "raw").alias("raw_cells"),
        count(lambda t: t.isNull() | ~t.isin("code", "markdown", "raw")).alias("other_cells"),
    )


def r_notebook_libraries(files: DataFrame) -> DataFrame:
    """``nb_id, libraries``: sorted distinct packages that each R notebook loads; other files give no row."""
    return computed_once(notebook_code(files.where(rp.is_r_notebook(F.col("content")))), ["nb_id"],
                         [rp.packages_from_lines(F.col("code")).alias("libraries")])


def member_usage(files: DataFrame) -> DataFrame:
    """``library, member, notebook_count, use_count``: what notebooks use of the libraries that they import.

    ``files`` has ``path`` and ``content``.  Names bound by 'import' hold in the whole file, whatever
    the order of its cells, and a name bound to several libraries counts for each.
    """
    empty = F.array().cast("array<string>")
    pieces = F.flatten(F.transform(F.flatten(code_of(F.col("content"))), imp.statement_pieces))
    read = computed_once(files, ["path"], [pieces.alias("pieces")])
    bindings = F.flatten(F.transform(F.filter("pieces", lambda p: p.rlike(imp.IMPORT_FORM)), imp.piece_bindings))
    plain = F.filter("pieces", lambda p: F.contains(p, F.lit(".")) & ~p.rlike(imp.IMPORT_FORM) & ~p.rlike(imp.FROM_FORM))
    uses = F.coalesce(F.flatten(F.transform(plain, imp.member_uses)), empty)
    found = computed_once(read, ["path"], [F.array_distinct(bindings).alias("bindings"), uses.alias("uses")])
    used = found.where(F.size("bindings") > 0).select("path", "bindings", F.explode("uses").alias("use"))
    # Uses of a file are counted in the task that reads it, before any shuffle.
    counted = used.select("path", F.substring_index("use", ".", -1).alias("member"), F.explode(F.filter(
        "bindings", lambda b: b["name"] == F.substring_index("use", ".", 1))["library"]).alias("library"))
    per_file = counted.groupBy("path", "library", "member").agg(F.count(F.lit(1)).alias("uses"))
    return per_file.groupBy("library", "member").agg(F.count(F.lit(1)).alias("notebook_count"),
                                                     F.sum("uses").cast("long").alias("use_count"))
