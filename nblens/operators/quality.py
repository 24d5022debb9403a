"""Data-quality checks over the indexes and stored files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nblens.functions.json_kind import notebook_kind
from nblens.functions.paths import notebook_path, repo_path


def _check(name: str, count_df: DataFrame) -> DataFrame:
    """One report row from a one-row ``n`` frame."""
    return count_df.select(F.lit(name).alias("check_name"), F.col("n").cast("long").alias("row_count"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def integrity_report(index_lines: DataFrame, repo_lines: DataFrame, metadata_ids: DataFrame,
                     file_ids: DataFrame, months: DataFrame) -> DataFrame:
    """Nine defect counts; every check always yields a row.

    ``index_lines`` and ``repo_lines`` are the full index tables (all columns, so
    identical lines are detected on whole lines); ``metadata_ids`` is
    ``repo_id`` per metadata file; ``file_ids`` is ``nb_id`` per notebook file;
    ``months`` is ``repo_id, month``.
    """
    index_ids = index_lines.select("nb_id", "repo_id")
    repo_ids = repo_lines.select("repo_id").where(F.col("repo_id").isNotNull()).distinct()
    # count_distinct over a struct of the whole line also counts lines with null fields.
    line_stats = index_lines.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("repo_id").isNull()).alias("null_repo_id"),
        F.count_distinct(F.struct(*index_lines.columns)).alias("distinct"))
    repo_stats = repo_lines.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("owner_login").isNull()).alias("null_owner"),
        F.count_distinct(F.struct(*repo_lines.columns)).alias("distinct"))
    checks = [
        _check("repeated_index_lines", line_stats.select((F.col("total") - F.col("distinct")).alias("n"))),
        _check("null_repo_id", line_stats.select(F.col("null_repo_id").alias("n"))),
        _check("unknown_repo", _count(index_ids.where(F.col("repo_id").isNotNull())
                                      .join(repo_ids, "repo_id", "left_anti"))),
        _check("missing_notebook_file", _count(index_ids.select("nb_id").distinct()
                                               .join(file_ids, "nb_id", "left_anti"))),
        _check("unindexed_notebook_file", _count(file_ids.join(index_ids.select("nb_id"), "nb_id", "left_anti"))),
        _check("repeated_repository_lines", repo_stats.select((F.col("total") - F.col("distinct")).alias("n"))),
        _check("null_owner_login", repo_stats.select(F.col("null_owner").alias("n"))),
        _check("repository_without_metadata", _count(repo_ids.join(metadata_ids, "repo_id", "left_anti"))),
        _check("undated_repository", _count(repo_ids.join(months.where(F.col("month").isNotNull()),
                                                          "repo_id", "left_anti"))),
    ]
    return reduce(DataFrame.unionByName, checks)


def format_census(files: DataFrame) -> DataFrame:
    """Notebook files per format kind."""
    return files.groupBy(notebook_kind(F.col("content")).alias("kind")).agg(F.count(F.lit(1)).alias("file_count"))


def quarantine_reason(content: F.Column) -> F.Column:
    """Why a notebook file yields no top-level cells (NULL when it has a cells array)."""
    kind = notebook_kind(content)
    return F.when(kind == "cells", F.lit(None).cast("string")).when(kind == "worksheets", F.lit("no_cells")) \
        .otherwise(kind)


def file_coverage(index: DataFrame, notebook_paths: DataFrame, metadata_paths: DataFrame) -> DataFrame:
    """Object paths of each indexed pair and whether files with just these paths exist."""
    pairs = index.select("nb_id", "repo_id").distinct().select(
        "nb_id", "repo_id", notebook_path(F.col("nb_id")).alias("notebook_path"), repo_path(F.col("repo_id")).alias("repo_path"))
    files = notebook_paths.select(F.col("path").alias("notebook_path"), F.lit(True).alias("has_notebook_file")).distinct()
    repos = metadata_paths.select(F.col("path").alias("repo_path"), F.lit(True).alias("has_repo_file")).distinct()
    return pairs.join(files, "notebook_path", "left").join(repos, "repo_path", "left").select(
        "nb_id", "repo_id", "notebook_path", F.coalesce("has_notebook_file", F.lit(False)).alias("has_notebook_file"),
        "repo_path", F.coalesce("has_repo_file", F.lit(False)).alias("has_repo_file"))
