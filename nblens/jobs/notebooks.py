"""Per-notebook, per-cell and per-line jobs over the notebook files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nblens.functions import imports as imp
from nblens.functions.json_kind import document_kind
from nblens.functions.notebook_json import JSON_OPTIONS
from nblens.operators import notebooks as nb
from nblens.operators import scores as sc
from nblens.sources.store import TableStore, corpus_store_root
from nblens.sources.tables import Corpus


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).notebook_files()


def notebook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object cell of every notebook, in order, with its type and source lines."""
    return nb.notebook_cells(_files(spark, data_dir))


def notebook_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root packages imported on each code line."""
    return nb.line_imports(_files(spark, data_dir))


def cell_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Definitions, comment lines and lines of each code cell."""
    return nb.cell_metrics(_files(spark, data_dir))


def comment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code-cell line, whether it is in a triple-quoted block and whether it is a comment."""
    return nb.comment_lines(_files(spark, data_dir))


def function_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every function definition in code cells, with its name and place."""
    return nb.definitions(_files(spark, data_dir), "function")


def class_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class definition in code cells, with its name and place."""
    return nb.definitions(_files(spark, data_dir), "class")


def cell_head_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy tokens of the first line of each code cell."""
    return nb.cell_head_token_rows(_files(spark, data_dir))


def notebook_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The library set of each notebook file, stored as table ``notebook_libraries``."""
    store = TableStore(spark, corpus_store_root(spark, data_dir))
    return store.replace("notebook_libraries", nb.notebook_libraries(_files(spark, data_dir)))


def cell_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code, markdown, raw and other cells per notebook file."""
    return nb.cell_type_counts(_files(spark, data_dir))


def kernel_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notebook files per kernel name (``metadata.kernelspec.name``); files that are not objects are left out."""
    files = _files(spark, data_dir)
    kernel_value = F.from_json(F.col("content"), "struct<metadata: struct<kernelspec: struct<name: variant>>>",
                               JSON_OPTIONS)["metadata"]["kernelspec"]["name"]
    kernel = F.when(F.schema_of_variant(kernel_value) == "STRING", F.variant_get(kernel_value, "$", "string"))
    return (files.where(document_kind(F.col("content")) == "object")
            .groupBy(kernel.alias("kernel")).agg(F.count(F.lit(1)).alias("notebook_count")))


def largest_notebooks(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` files with the most code-cell lines, with their size in characters."""
    code_line_count = F.aggregate(nb.code_of(F.col("content")), F.lit(0).cast("long"),
                                  lambda acc, lines: acc + F.size(lines))
    sized = _files(spark, data_dir).select("nb_id", code_line_count.alias("code_lines"),
                                           F.length("content").cast("long").alias("content_chars"))
    return sc.largest(sized, k)


def lines_of_code_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notebook files per decade bucket of lines of code."""
    return sc.lines_histogram(nb.notebook_metrics(_files(spark, data_dir)))


def import_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aliases given to each library in 'import ... as ...', with notebook counts."""
    pieces = nb.import_pieces(_files(spark, data_dir))
    pairs = pieces.select("nb_id", F.explode(imp.piece_aliases(F.col("piece"))).alias("p"))
    return (pairs.select("nb_id", "p.library", "p.alias").distinct()
            .groupBy("library", "alias").agg(F.count(F.lit(1)).alias("notebook_count")))


def from_import_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names imported from each library with 'from ... import', with notebook counts."""
    pieces = nb.import_pieces(_files(spark, data_dir))
    pairs = pieces.select("nb_id", F.explode(imp.piece_from_names(F.col("piece"))).alias("p"))
    return (pairs.select("nb_id", "p.library", "p.name").distinct()
            .groupBy("library", "name").agg(F.count(F.lit(1)).alias("notebook_count")))


def import_style_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import statements by style (plain, aliased, from, star, relative, future)."""
    lines = nb.code_lines(_files(spark, data_dir)).where(
        (F.instr("line", "import") > 0) | (F.instr("line", "from") > 0))
    styled = (lines.select("nb_id", F.explode(imp.statement_pieces(F.col("line"))).alias("piece"))
              .select("nb_id", imp.piece_style(F.col("piece")).alias("style"))
              .where(F.col("style").isNotNull()))
    return styled.groupBy("style").agg(F.count(F.lit(1)).alias("piece_count"),
                                       F.countDistinct("nb_id").alias("notebook_count"))


def duplicate_notebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of notebook files with identical non-empty content, keyed by the content's SHA-256.

    Only the 64-character digest travels through the shuffle, never the content.
    """
    files = _files(spark, data_dir).where(F.length("content") > 0)
    hashed = files.select("nb_id", F.sha2(F.col("content"), 256).alias("content_sha256"))
    groups = hashed.groupBy("content_sha256").agg(F.count(F.lit(1)).alias("file_count"),
                                                  F.array_sort(F.collect_list("nb_id")).alias("nb_ids"))
    return groups.where(F.col("file_count") >= 2)


def library_modularity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average metrics of the notebook files using each library."""
    return sc.library_modularity(nb.notebook_features(_files(spark, data_dir)))


def notebook_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per notebook file with its library set and the four modularity metrics.

    The staging table of the full refresh: every later report can start here
    instead of parsing the files again.
    """
    return nb.notebook_features(_files(spark, data_dir))


def r_notebook_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packages that each R notebook loads, over the files of both crawls."""
    corpus = Corpus(spark, data_dir)
    return nb.r_notebook_libraries(corpus.notebook_files().unionByName(corpus.notebook_files(table="r_notebook_files")))


def library_member_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which functions and other members of each imported library notebooks use, and how often."""
    return nb.member_usage(Corpus(spark, data_dir).notebook_files(with_path=True).select("path", "content"))
