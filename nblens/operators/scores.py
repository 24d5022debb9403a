"""Notebook scores: modularity metrics joined to repository and owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE_COLUMNS = ("repo_id", "owner_login", "nb_id", "func_count", "class_count", "comment_count", "lines_of_code")
METRICS = ("func_count", "class_count", "comment_count", "lines_of_code")


def owned_index(index: DataFrame, repos: DataFrame) -> DataFrame:
    """Index lines with their owner: one row per (index line, repository line) with equal repo_id.

    Null and unknown repo_id drop out.  A repository holding a large share of the
    index makes this join skewed; adaptive execution splits the skewed partition.
    """
    return (index.where(F.col("repo_id").isNotNull()).select("nb_id", "repo_id")
            .join(repos.where(F.col("repo_id").isNotNull()).select("repo_id", "owner_login"), "repo_id"))


def notebook_scores(index: DataFrame, repos: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per (index line, repository line, file) with the file's four metrics."""
    return owned_index(index, repos).join(metrics.select("nb_id", *METRICS), "nb_id").select(*SCORE_COLUMNS)


def scored_notebooks(index: DataFrame, repos: DataFrame, features: DataFrame) -> DataFrame:
    """Score rows with the file's library set: notebook_scores columns plus ``libraries``.

    ``features`` holds ``nb_id``, ``libraries`` and the four metrics, so one join
    carries both; rankings need no second join on ``nb_id``.
    """
    return (owned_index(index, repos).join(features.select("nb_id", "libraries", *METRICS), "nb_id")
            .select(*SCORE_COLUMNS, "libraries"))


def notebooks_using(scored: DataFrame, library: str) -> DataFrame:
    """Score rows whose notebook file imports ``library`` (exact, case-sensitive)."""
    return scored.where(F.array_contains("libraries", F.lit(library))).select(*SCORE_COLUMNS)


def owner_modularity(scores: DataFrame) -> DataFrame:
    """Per owner totals, average and maximum lines over distinct score rows with an owner."""
    distinct = scores.where(F.col("owner_login").isNotNull()).distinct()
    return distinct.groupBy("owner_login").agg(
        F.count(F.lit(1)).alias("notebook_count"),
        F.sum("func_count").cast("long").alias("func_total"),
        F.sum("class_count").cast("long").alias("class_total"),
        F.sum("comment_count").cast("long").alias("comment_total"),
        F.sum("lines_of_code").cast("long").alias("lines_total"),
        (F.sum("lines_of_code") / F.count(F.lit(1))).alias("avg_lines"),
        F.max("lines_of_code").cast("long").alias("max_lines"))


def repository_modularity(scores: DataFrame) -> DataFrame:
    """Per (repository, owner) totals over distinct score rows."""
    return scores.distinct().groupBy("repo_id", "owner_login").agg(
        F.count(F.lit(1)).alias("notebook_count"),
        F.sum("func_count").cast("long").alias("func_total"),
        F.sum("class_count").cast("long").alias("class_total"),
        F.sum("comment_count").cast("long").alias("comment_total"),
        F.sum("lines_of_code").cast("long").alias("lines_total"))


def library_modularity(features: DataFrame) -> DataFrame:
    """Mean metrics of the notebook files using each library (one file counted once)."""
    pairs = features.select(F.explode("libraries").alias("library"), *METRICS)
    return pairs.groupBy("library").agg(
        F.count(F.lit(1)).alias("notebook_count"),
        F.avg("func_count").alias("avg_functions"), F.avg("class_count").alias("avg_classes"),
        F.avg("comment_count").alias("avg_comments"), F.avg("lines_of_code").alias("avg_lines"))


def lines_histogram(metrics: DataFrame) -> DataFrame:
    """Files per decade bucket of lines of code."""
    loc = F.col("lines_of_code")
    bucket = (F.when(loc <= 0, "0").when(loc < 10, "1-9").when(loc < 100, "10-99")
              .when(loc < 1000, "100-999").when(loc < 10000, "1000-9999").otherwise("10000+"))
    return metrics.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("file_count"))


def largest(code: DataFrame, k: int = 20) -> DataFrame:
    """``rank, nb_id, code_lines, content_chars`` for the files with the most code-cell lines."""
    from nblens.operators.trends import ranked_top
    return ranked_top(code, [F.desc("code_lines"), F.asc("nb_id")], k, ["nb_id", "code_lines", "content_chars"])
