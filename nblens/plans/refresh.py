"""Full rebuild of the serving tables from the raw corpus.

Every notebook file is parsed once: the per-file features (library set and
metrics) are written as a table first, which also cuts the lineage, and the
four serving tables are derived from that table.  Each table is replaced by a
commit record, so readers never see a half-written table, two runs give the
same tables, and a run stopped midway leaves the previous versions in place
until it is started again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nblens.operators import notebooks as nb
from nblens.operators import owners as own
from nblens.operators import scores as sc
from nblens.operators import trends as tr
from nblens.operators.joins import broadcast_if_small
from nblens.sources.store import TableStore
from nblens.sources.tables import Corpus

SERVING_TABLES = ("library_month_counts", "notebook_libraries", "notebook_scores", "owner_recommendations")


def refresh(corpus: Corpus, store: TableStore, k: int = 5) -> DataFrame:
    """Rebuild the serving tables and return ``table_name, row_count``."""
    features = store.replace("notebook_features", nb.notebook_features(corpus.notebook_files()))
    tables = replace_serving_tables(corpus.notebook_index(), corpus.repository_index(), corpus, features, store, k)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()])


def replace_serving_tables(index: DataFrame, repos: DataFrame, corpus: Corpus, features: DataFrame,
                           store: TableStore, k: int) -> dict[str, DataFrame]:
    """Write the four serving tables from the index tables and the stored features of each file.

    They depend on nothing else but small tables, so their jobs are submitted together and share
    the cluster.
    """
    scored = sc.scored_notebooks(index, repos, features)
    catalog = broadcast_if_small(corpus.library_catalog().select("library").distinct())
    plans = {
        "notebook_libraries": features.select("nb_id", "libraries"),
        "library_month_counts": tr.library_month_counts(index, tr.dated_repositories(corpus.repo_metadata()), features),
        "notebook_scores": scored.select(*sc.SCORE_COLUMNS),
        "owner_recommendations": own.recommendations(scored, catalog, k),
    }
    with ThreadPoolExecutor(max_workers=len(plans)) as pool:
        futures = {name: pool.submit(store.replace, name, df) for name, df in plans.items()}
        return {name: futures[name].result() for name in SERVING_TABLES}
