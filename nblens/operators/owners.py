"""Owner rankings per library: the dashboard's recommendations and related profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nblens.functions.paths import owner_link
from nblens.operators.trends import ranked_top

# Ranking name and the score column it ranks by.
RANKED_METRICS = {"classes": "class_count", "functions": "func_count",
                  "comments": "comment_count", "lines": "lines_of_code"}


def owned_library_scores(scored: DataFrame) -> DataFrame:
    """Score rows with a non-null owner, one row per library their file imports."""
    return (scored.where(F.col("owner_login").isNotNull())
            .select("owner_login", "nb_id", "func_count", "class_count", "comment_count", "lines_of_code",
                    F.explode("libraries").alias("library")))


def _owned_users(scored: DataFrame, library: str) -> DataFrame:
    return scored.where(F.col("owner_login").isNotNull() & F.array_contains("libraries", F.lit(library)))


def owner_best(scored: DataFrame, library: str) -> DataFrame:
    """Per owner, the best value of each metric over their notebooks using ``library``."""
    rows = _owned_users(scored, library)
    return rows.groupBy("owner_login").agg(
        F.countDistinct("nb_id").alias("notebook_count"),
        F.max("func_count").cast("long").alias("best_functions"),
        F.max("class_count").cast("long").alias("best_classes"),
        F.max("comment_count").cast("long").alias("best_comments"),
        F.max("lines_of_code").cast("long").alias("best_lines"))


def top_owners(scored: DataFrame, library: str, metric_column: str, k: int = 5) -> DataFrame:
    """``rank, owner_login, value``: owners by the best ``metric_column`` of a notebook using ``library``."""
    best = (_owned_users(scored, library)
            .groupBy("owner_login").agg(F.max(metric_column).cast("long").alias("value")))
    return ranked_top(best, [F.desc("value"), F.asc("owner_login")], k, ["owner_login", "value"])


def recommendations(scored: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` owners for every catalog library and each of the four metrics.

    One aggregate gives each (library, owner) its four maxima; the four rankings
    are then one window over (library, metric).  The rank filter becomes a
    per-partition group limit before the window's shuffle, so a library used by
    most owners never gathers all of them in one task.
    """
    names = catalog.select("library").distinct()
    pairs = owned_library_scores(scored).join(names, "library", "left_semi")
    best = pairs.groupBy("library", "owner_login").agg(
        *[F.max(col).cast("long").alias(name) for name, col in RANKED_METRICS.items()])
    long_form = best.unpivot(["library", "owner_login"], list(RANKED_METRICS), "metric", "value")
    w = Window.partitionBy("library", "metric").orderBy(F.desc("value"), F.asc("owner_login"))
    ranked = long_form.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("library", "metric", F.col("rank").cast("int").alias("rank"), "owner_login", "value",
                         owner_link(F.col("owner_login")).alias("link"))


def stored_rankings(scores: DataFrame, libraries: DataFrame, library: str, k: int = 5) -> DataFrame:
    """``metric, rank, owner_login, value, link``: the four rankings for one library from stored tables.

    ``scores`` holds notebook scores and ``libraries`` the library set of each notebook; rows that
    were appended twice change nothing.
    """
    users = libraries.where(F.array_contains("libraries", F.lit(library))).select("nb_id").distinct()
    best = (scores.where(F.col("owner_login").isNotNull()).join(users, "nb_id", "left_semi").groupBy("owner_login")
            .agg(*[F.max(column).cast("long").alias(name) for name, column in RANKED_METRICS.items()]))
    w = Window.partitionBy("metric").orderBy(F.desc("value"), "owner_login")
    ranked = best.unpivot("owner_login", list(RANKED_METRICS), "metric", "value").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "metric", F.col("rank").cast("int").alias("rank"), "owner_login", "value", owner_link(F.col("owner_login")).alias("link"))


def example_notebooks(index: DataFrame, repos: DataFrame, features: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most modular notebooks of each catalog library, with where to find them.

    ``index`` has ``nb_id, repo_id, nb_path``, ``repos`` has ``repo_id, owner_login, repo_name`` and
    ``features`` the library set, metrics and ``content_sha256`` of each file.  Copies of a notebook
    are one example, the first by id, repository, owner, name and path; so copies are dropped before
    libraries are looked at.
    """
    place = ["nb_id", "repo_id", "owner_login", "repo_name", "nb_path"]
    found = (index.select("nb_id", "repo_id", "nb_path").join(repos.where(F.col("owner_login").isNotNull()), "repo_id")
             .join(features.where(F.size("libraries") > 0), "nb_id"))
    nulls_last = [x for c in place for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    facts = F.struct("libraries", (F.col("func_count") + F.col("class_count")).cast("long").alias("definitions"),
                     F.col("comment_count").cast("long").alias("comment_count"))
    examples = (found.groupBy("content_sha256").agg(F.min(F.struct(*nulls_last)).alias("place"), F.first(facts).alias("facts"))
                .select("place.*", "facts.*").select(*place, "definitions", "comment_count", F.explode("libraries").alias("library"))
                .join(catalog.select("library").distinct(), "library", "left_semi"))
    w = Window.partitionBy("library").orderBy(F.desc("definitions"), F.desc("comment_count"), "nb_id")
    return (examples.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("library", "rank", "nb_id", "owner_login", "repo_name", "nb_path", "definitions", "comment_count"))


def owner_library_profile(scored: DataFrame) -> DataFrame:
    """``owner_login, library, notebook_count`` over score rows with an owner."""
    pairs = owned_library_scores(scored)
    return pairs.groupBy("owner_login", "library").agg(F.countDistinct("nb_id").alias("notebook_count"))


def library_distinct_owners(scored: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct owners per library, exactly or as a HyperLogLog++ estimate."""
    pairs = owned_library_scores(scored).select("library", "owner_login")
    if approximate:
        return pairs.groupBy("library").agg(
            F.approx_count_distinct("owner_login", rsd).cast("long").alias("approx_owner_count"))
    return pairs.groupBy("library").agg(F.countDistinct("owner_login").alias("owner_count"))


def owner_monthly_activity(index: DataFrame, repos: DataFrame, months: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Distinct dated notebooks with an existing file per (owner, month)."""
    lines = (index.where(F.col("repo_id").isNotNull())
             .join(repos.where(F.col("owner_login").isNotNull()).select("repo_id", "owner_login"), "repo_id")
             .join(months, "repo_id")
             .join(file_ids.select("nb_id").distinct(), "nb_id", "left_semi"))
    return lines.groupBy("owner_login", "month").agg(F.countDistinct("nb_id").alias("notebook_count"))
