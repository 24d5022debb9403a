"""Modularity scoring and owner ranking jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nblens.operators import notebooks as nb
from nblens.operators import owners as own
from nblens.operators import scores as sc
from nblens.operators import similarity
from nblens.operators.joins import broadcast_if_small
from nblens.sources.store import TableStore, corpus_store_root
from nblens.sources.tables import Corpus


def scored_corpus(corpus: Corpus, rules: str = "default") -> DataFrame:
    """Score rows with each file's library set, from the raw tables; each notebook is parsed once."""
    features = nb.notebook_features(corpus.notebook_files(), rules=rules)
    return sc.scored_notebooks(corpus.notebook_index(), corpus.repository_index(), features)


def notebook_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second batch job: score every notebook file and attach repository and owner.

    Writes table ``notebook_scores`` (replacing earlier contents) and returns it.
    """
    corpus = Corpus(spark, data_dir)
    metrics = nb.notebook_metrics(corpus.notebook_files())
    scores = sc.notebook_scores(corpus.notebook_index(), corpus.repository_index(), metrics)
    return TableStore(spark, corpus_store_root(spark, data_dir)).replace("notebook_scores", scores)


def notebook_scores_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modularity job under the legacy counting rules, stored as ``notebook_scores_compat``."""
    corpus = Corpus(spark, data_dir)
    metrics = nb.notebook_metrics(corpus.notebook_files(), rules="compat")
    scores = sc.notebook_scores(corpus.notebook_index(), corpus.repository_index(), metrics)
    return TableStore(spark, corpus_store_root(spark, data_dir)).replace("notebook_scores_compat", scores)


def notebooks_using_library(spark: SparkSession, data_dir: str, library: str = "numpy") -> DataFrame:
    """Score rows of the notebooks that import ``library``."""
    return sc.notebooks_using(scored_corpus(Corpus(spark, data_dir)), library)


def owner_best_metrics(spark: SparkSession, data_dir: str, library: str = "numpy") -> DataFrame:
    """Each owner's best value of all four metrics over notebooks using ``library``."""
    return own.owner_best(scored_corpus(Corpus(spark, data_dir)), library)


def _top_owners(spark: SparkSession, data_dir: str, library: str, column: str, k: int) -> DataFrame:
    return own.top_owners(scored_corpus(Corpus(spark, data_dir)), library, column, k)


def top_owners_by_classes(spark: SparkSession, data_dir: str, library: str = "numpy", k: int = 5) -> DataFrame:
    """Top ``k`` owners for ``library`` by the class count of their best notebook."""
    return _top_owners(spark, data_dir, library, "class_count", k)


def top_owners_by_functions(spark: SparkSession, data_dir: str, library: str = "numpy", k: int = 5) -> DataFrame:
    """Top ``k`` owners for ``library`` by the function count of their best notebook."""
    return _top_owners(spark, data_dir, library, "func_count", k)


def top_owners_by_functions_as_written(spark: SparkSession, data_dir: str, library: str = "numpy",
                                       k: int = 5) -> DataFrame:
    """The legacy functions panel, which ranks by class count; kept to compare with stored dashboards."""
    return _top_owners(spark, data_dir, library, "class_count", k)


def top_owners_by_comments(spark: SparkSession, data_dir: str, library: str = "numpy", k: int = 5) -> DataFrame:
    """Top ``k`` owners for ``library`` by the comment count of their best notebook."""
    return _top_owners(spark, data_dir, library, "comment_count", k)


def top_owners_by_lines(spark: SparkSession, data_dir: str, library: str = "numpy", k: int = 5) -> DataFrame:
    """Top ``k`` owners for ``library`` by the lines of code of their best notebook."""
    return _top_owners(spark, data_dir, library, "lines_of_code", k)


def owner_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top owners for every catalog library and metric, stored as ``owner_recommendations``."""
    corpus = Corpus(spark, data_dir)
    catalog = broadcast_if_small(corpus.library_catalog().select("library").distinct())
    recs = own.recommendations(scored_corpus(corpus), catalog, k)
    return TableStore(spark, corpus_store_root(spark, data_dir)).replace("owner_recommendations", recs)


def example_notebooks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The most modular notebooks using each catalog library, as examples for new coders."""
    corpus = Corpus(spark, data_dir)
    files = corpus.notebook_files().withColumn("content_sha256", F.sha2(F.col("content"), 256))
    catalog = broadcast_if_small(corpus.library_catalog().select("library").distinct())
    return own.example_notebooks(corpus.table("notebook_index"), corpus.table("repository_index"),
                                 nb.notebook_features(files, extra=("content_sha256",)), catalog, k)


def owner_library_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, the libraries their scored notebooks use and in how many notebooks."""
    return own.owner_library_profile(scored_corpus(Corpus(spark, data_dir)))


def similar_owners(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each owner the ``k`` others whose library use is most alike, to widen recommendations."""
    return similarity.similar_owners(own.owner_library_profile(scored_corpus(Corpus(spark, data_dir))), k)


def owner_modularity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner totals and averages of the metrics over their distinct score rows."""
    corpus = Corpus(spark, data_dir)
    scores = sc.notebook_scores(corpus.notebook_index(), corpus.repository_index(),
                                nb.notebook_metrics(corpus.notebook_files()))
    return sc.owner_modularity(scores)


def repository_modularity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (repository, owner) totals of the metrics over distinct score rows."""
    corpus = Corpus(spark, data_dir)
    scores = sc.notebook_scores(corpus.notebook_index(), corpus.repository_index(),
                                nb.notebook_metrics(corpus.notebook_files()))
    return sc.repository_modularity(scores)


def library_distinct_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct owners per library, counted exactly."""
    return own.library_distinct_owners(scored_corpus(Corpus(spark, data_dir)))


def approx_distinct_owners_per_library(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct owners per library (mergeable, fixed memory per group)."""
    return own.library_distinct_owners(scored_corpus(Corpus(spark, data_dir)), approximate=True, rsd=rsd)


def approx_lines_quantiles_per_library(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lines of code per library.

    ``percentile_approx`` keeps a bounded quantile summary per group, so a
    library used by most notebooks does not gather its values in one place;
    rank error is at most ``n / accuracy``.
    """
    features = nb.notebook_features(Corpus(spark, data_dir).notebook_files())
    pairs = features.select(F.explode("libraries").alias("library"), "lines_of_code")
    q = F.percentile_approx("lines_of_code", [0.5, 0.9, 0.99], accuracy)
    return (pairs.groupBy("library").agg(q.alias("q"))
            .select("library", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99")))
