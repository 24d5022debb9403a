"""Graph and sketch jobs over library sets and owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nblens.functions.json_kind import notebook_kind
from nblens.operators import graphs as gr
from nblens.operators import notebooks as nb
from nblens.operators import sketches as sk
from nblens.operators.scores import owned_index
from nblens.sources.store import stored
from nblens.sources.tables import Corpus


def library_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two libraries are imported by the same notebook file, with their Jaccard index."""
    libraries = nb.notebook_libraries(Corpus(spark, data_dir).notebook_files())
    return gr.cooccurrence(stored(libraries.select("libraries"), "library-sets"))


def library_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of each library in the graph of libraries imported together."""
    return gr.pagerank(nb.notebook_libraries(Corpus(spark, data_dir).notebook_files()))


def owner_copy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners linked by byte-identical notebook files, grouped into connected components."""
    corpus = Corpus(spark, data_dir)
    files = corpus.notebook_files()
    keyed = (files.where(notebook_kind(F.col("content")) == "cells")
             .select("nb_id", F.sha2(F.col("content"), 256).alias("content_key")))
    owners = owned_index(corpus.notebook_index(), corpus.repository_index()).where(
        F.col("owner_login").isNotNull()).select("nb_id", "owner_login")
    return gr.connected_owner_clusters(owners.join(keyed, "nb_id").select("owner_login", "content_key"))


def approx_heavy_hitter_libraries(spark: SparkSession, data_dir: str, share: float = 0.01,
                                  k: int = 1000) -> DataFrame:
    """Libraries holding at least ``share`` of all (file, library) pairs, from one bounded-memory pass."""
    pairs = nb.library_pairs(nb.notebook_libraries(Corpus(spark, data_dir).notebook_files()))
    found = sk.heavy_hitters(pairs.select(F.col("library").alias("item")), share, k)
    return found.select(F.col("item").alias("library"), F.col("approx_count").cast("long").alias("approx_pair_count"))
