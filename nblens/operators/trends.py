"""Library use by month (the trend job) and the reports derived from it.

A notebook's month is its repository's month of last update.  Each notebook
index line counts on its own, so a repeated line counts twice; a line adds one
to (library, month) for each distinct library of its notebook file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nblens.functions.months import repo_month, undated_reason

TREND_COLUMNS = ("library", "month", "notebook_count")


def ranked_top(df: DataFrame, order: list, k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank`` column.

    The limit runs first as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so only ``k`` rows ever meet in one task.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns).orderBy("rank")


def repository_months(metadata: DataFrame) -> DataFrame:
    """``repo_id, month`` for every metadata file (month NULL when unusable)."""
    return metadata.select("repo_id", repo_month(F.col("content")).alias("month"))


def dated_repositories(metadata: DataFrame) -> DataFrame:
    """``repo_id, month`` for repositories with a month."""
    return repository_months(metadata).where(F.col("month").isNotNull())


def library_month_counts(index: DataFrame, months: DataFrame, libraries: DataFrame) -> DataFrame:
    """Count indexed notebooks per library and month.

    ``index``: ``nb_id, repo_id`` lines; ``months``: ``repo_id, month`` (non-null);
    ``libraries``: ``nb_id, libraries`` per notebook file.

    Pairs are aggregated per (repository, library) before the month is attached,
    so a repository holding a large share of all notebooks shrinks to one row
    per library before the join on ``repo_id``.
    """
    pairs = libraries.select("nb_id", F.explode("libraries").alias("library"))
    lines = index.where(F.col("repo_id").isNotNull()).select("nb_id", "repo_id")
    per_repo = (pairs.join(lines, "nb_id")
                .groupBy("repo_id", "library").agg(F.count(F.lit(1)).alias("n")))
    return (per_repo.join(months.select("repo_id", "month"), "repo_id")
            .groupBy("library", "month")
            .agg(F.sum("n").cast("long").alias("notebook_count")))


def new_owners_by_month(index: DataFrame, repos: DataFrame, months: DataFrame, libraries: DataFrame) -> DataFrame:
    """``library, month, new_owners``: owners by the first month in which they use each library.

    Tables are those of :func:`library_month_counts` and ``repo_id, owner_login`` lines.  Notebooks
    collapse to the libraries of each repository before owners and months are attached.
    """
    lines = index.where(F.col("repo_id").isNotNull()).select("nb_id", "repo_id")
    used = (libraries.select("nb_id", F.explode("libraries").alias("library")).join(lines, "nb_id")
            .select("repo_id", "library").distinct())
    owners = repos.where(F.col("owner_login").isNotNull()).select("repo_id", "owner_login").distinct()
    first = (used.join(months.select("repo_id", "month"), "repo_id").join(owners, "repo_id")
             .groupBy("library", "owner_login").agg(F.min("month").alias("month")))
    return first.groupBy("library", "month").agg(F.count(F.lit(1)).alias("new_owners"))


def library_trend(counts: DataFrame, library: str) -> DataFrame:
    """``month, notebook_count`` of one library in month order; stored batches add up."""
    return (counts.where(F.col("library") == F.lit(library))
            .groupBy("month").agg(F.sum("notebook_count").cast("long").alias("notebook_count"))
            .orderBy("month"))


def top_libraries(counts: DataFrame, k: int = 10) -> DataFrame:
    """``rank, library, notebook_count``: libraries with the most dated notebooks."""
    totals = counts.groupBy("library").agg(F.sum("notebook_count").cast("long").alias("notebook_count"))
    return ranked_top(totals, [F.desc("notebook_count"), F.asc("library")], k,
                      ["library", "notebook_count"])


def cumulative_counts(counts: DataFrame) -> DataFrame:
    """Running total per library in month order."""
    w = (Window.partitionBy("library").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select(*TREND_COLUMNS, F.sum("notebook_count").over(w).cast("long").alias("cumulative_count"))


def _previous_month(month: F.Column) -> F.Column:
    return F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), -1), "yyyy-MM")


def month_growth(counts: DataFrame) -> DataFrame:
    """Change against the calendar month just before (0 when that month has no row)."""
    w = Window.partitionBy("library").orderBy("month")
    rows = counts.withColumns({"last_month": F.lag("month").over(w), "last_count": F.lag("notebook_count").over(w)})
    previous = F.when(F.col("last_month") == _previous_month(F.col("month")), F.col("last_count")).otherwise(0).cast("long")
    return rows.select(*TREND_COLUMNS, previous.alias("previous_count"),
                       (F.col("notebook_count") - previous).alias("change"))


def rank_by_month(counts: DataFrame) -> DataFrame:
    """Rank of each library within its month; ties share a rank and the next is skipped."""
    w = Window.partitionBy("month").orderBy(F.desc("notebook_count"))
    return counts.select("month", "library", "notebook_count", F.rank().over(w).cast("int").alias("rank"))


def first_month(counts: DataFrame) -> DataFrame:
    """First month, its count, and the total per library."""
    first = counts.groupBy("library").agg(
        F.min_by(F.struct("month", "notebook_count"), F.col("month")).alias("first"),
        F.sum("notebook_count").cast("long").alias("total_count"))
    return first.select("library", F.col("first.month").alias("first_month"),
                        F.col("first.notebook_count").alias("first_month_count"), "total_count")


def rollup(counts: DataFrame) -> DataFrame:
    """Counts at four levels: (library, year, month), (library, year), library, overall."""
    with_year = counts.withColumn("year", F.substring("month", 1, 4))
    rolled = (with_year.rollup("library", "year", "month")
              .agg(F.sum("notebook_count").cast("long").alias("notebook_count"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("level"), "library", "year", "month", "notebook_count")


def rising(counts: DataFrame, end_month: str = "2017-06", k: int = 10) -> DataFrame:
    """Libraries whose use grew most between the six months ending at ``end_month`` and the six before."""
    end = F.to_date(F.lit(end_month + "-01"))
    m = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    age = F.months_between(end, m).cast("int")
    windowed = counts.where((age >= 0) & (age < 12)).withColumn("recent_half", age < 6)
    sums = windowed.groupBy("library").agg(
        F.sum(F.when(F.col("recent_half"), F.col("notebook_count")).otherwise(0)).cast("long").alias("recent"),
        F.sum(F.when(~F.col("recent_half"), F.col("notebook_count")).otherwise(0)).cast("long").alias("earlier"))
    ranked = sums.where(F.col("recent") > 0).withColumn("growth", F.col("recent") - F.col("earlier"))
    return ranked_top(ranked, [F.desc("growth"), F.asc("library")], k,
                      ["library", "earlier", "recent", "growth"])


def dated_notebook_lines(index: DataFrame, months: DataFrame, file_ids: DataFrame) -> DataFrame:
    """``nb_id, repo_id, month`` for index lines with a dated repository and an existing file."""
    lines = index.where(F.col("repo_id").isNotNull()).join(months, "repo_id")
    return lines.join(file_ids.select("nb_id").distinct(), "nb_id", "left_semi")


def monthly_share(counts: DataFrame, dated_lines: DataFrame) -> DataFrame:
    """Counts divided by the dated notebook lines of the same month."""
    per_month = dated_lines.groupBy("month").agg(F.count(F.lit(1)).alias("dated_notebooks"))
    return (counts.join(per_month, "month")
            .select(*TREND_COLUMNS, "dated_notebooks",
                    (F.col("notebook_count") / F.col("dated_notebooks")).alias("share")))


def catalog_coverage(catalog: DataFrame, counts: DataFrame) -> DataFrame:
    """Total count, first and last month per distinct catalog name (0 and NULL when unused)."""
    names = catalog.select("library").distinct()
    per_lib = counts.groupBy("library").agg(
        F.sum("notebook_count").cast("long").alias("notebook_count"),
        F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    return (names.join(per_lib, "library", "left")
            .select("library", F.coalesce("notebook_count", F.lit(0)).cast("long").alias("notebook_count"),
                    "first_month", "last_month"))


def undated_repositories(repos: DataFrame, metadata: DataFrame) -> DataFrame:
    """``repo_id, reason`` for indexed repositories without a month.

    Reasons, first that applies: no_file, unreadable, no_field, bad_format.
    """
    files = metadata.select("repo_id", F.lit(True).alias("has_file"),
                            undated_reason(F.col("content")).alias("reason"))
    ids = repos.select("repo_id").where(F.col("repo_id").isNotNull()).distinct()
    reason = F.when(F.col("has_file").isNull(), F.lit("no_file")).otherwise(F.col("reason"))
    return (ids.join(files, "repo_id", "left")
            .select("repo_id", reason.alias("reason")).where(F.col("reason").isNotNull()))
