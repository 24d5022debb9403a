"""Merge notebook scores into a stored table keyed by (nb_id, repo_id, owner_login).

Rows of a run replace stored rows with the same key (a null owner_login
matches a null one) and other stored rows stay; the merged table is committed
as a new version.  Running again with the same files changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nblens.operators.scores import SCORE_COLUMNS
from nblens.sources.store import TableStore

KEY = ("nb_id", "repo_id", "owner_login")
TABLE = "notebook_scores_merged"


def upsert_scores(store: TableStore, scores: DataFrame) -> DataFrame:
    """Merge ``scores`` into the stored table by key and return the committed table."""
    incoming = scores.select(*SCORE_COLUMNS).dropDuplicates(list(KEY))
    if not store.exists(TABLE):
        return store.replace(TABLE, incoming)
    stored = store.read(TABLE).alias("s")
    keys = incoming.select(*KEY).alias("i")
    condition = [stored["nb_id"] == keys["nb_id"], stored["repo_id"] == keys["repo_id"],
                 stored["owner_login"].eqNullSafe(keys["owner_login"])]
    kept = stored.join(keys, condition, "left_anti").select(*SCORE_COLUMNS)
    return store.replace(TABLE, kept.unionByName(incoming))
