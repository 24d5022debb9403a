"""Take an owner out of every stored table.

The tables are made again from the stored features of each file and the index tables without the
owner's repositories, so no notebook is parsed.  The ids of removed repositories are kept in a
table of their own: later removals leave them out too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nblens.plans.refresh import SERVING_TABLES, replace_serving_tables
from nblens.sources.store import TableStore, stored
from nblens.sources.tables import Corpus

REMOVED = "removed_repositories"


def largest_owner(repos: DataFrame) -> str | None:
    """The owner of most repositories; ties go to the smallest login."""
    counts = repos.where(F.col("owner_login").isNotNull()).groupBy("owner_login").agg(F.countDistinct("repo_id").alias("n"))
    first = counts.orderBy(F.desc("n"), "owner_login").first()
    return first and first["owner_login"]


def only_in(index: DataFrame, removed: DataFrame) -> DataFrame:
    """``nb_id`` of notebooks all of whose index lines name a repository of ``removed``."""
    marked = index.join(removed.select("repo_id", F.lit(True).alias("removed")), "repo_id", "left")
    gone = marked.groupBy("nb_id").agg(F.every(F.coalesce("removed", F.lit(False))).alias("gone"))
    return gone.where("gone").select("nb_id")


def _counts(store: TableStore) -> dict[str, int]:
    return {name: store.read(name).count() for name in SERVING_TABLES}


def remove_owner(corpus: Corpus, store: TableStore, owner: str | None, k: int = 5) -> DataFrame:
    """``table_name, rows_before, rows_after`` of the serving tables that a refresh has stored.

    Afterwards they hold what a refresh would store if the index tables lacked all lines of the
    owner's repositories and the corpus lacked the notebooks that only those lines name.  An unknown
    owner changes nothing, and a second removal neither.  A later refresh reads the raw inputs
    again, so the owner must be taken out of them as well.

    Readers see each table either before or after the removal.  Older versions that ``store`` wrote
    itself are deleted.  Those of other runs aren't this run's to delete: their folders are listed in
    table ``expired_versions`` (``table_name, path``), to be deleted once no reader uses them.
    """
    before = _counts(store)
    repos, index = corpus.repository_index(), corpus.notebook_index()
    removed = repos.where(F.col("owner_login") == F.lit(owner)).select("repo_id").where(F.col("repo_id").isNotNull())
    if removed.isEmpty():
        after = before
    else:
        if store.exists(REMOVED):
            removed = removed.unionByName(store.read(REMOVED))
        removed = store.replace(REMOVED, removed.distinct())
        index = stored(index, "index-lines")
        features = store.read("notebook_features").join(only_in(index, removed), "nb_id", "left_anti")
        features = store.replace("notebook_features", features)
        replace_serving_tables(index.join(removed, "repo_id", "left_anti"), repos.join(removed, "repo_id", "left_anti"),
                               corpus, features, store, k)
        after = _counts(store)
        expired = [(name, path) for name in ("notebook_features", *SERVING_TABLES) for path in store.drop_older(name)]
        store.replace("expired_versions", store.spark.createDataFrame(expired, "table_name string, path string"))
    rows = [(name, before[name], after[name]) for name in SERVING_TABLES]
    return store.spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")
