"""The corpus tables as Parquet, one folder per corpus.

A corpus folder holds one Parquet dataset per table (``<name>.parquet``).
Scans select only the columns a job uses so that Parquet column pruning keeps
the large ``content`` columns out of jobs that do not need them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nblens.functions.paths import notebook_id, repo_id

TABLES = (
    "notebook_index", "repository_index", "repo_metadata", "notebook_files",
    "library_catalog", "collection_pages", "dataset_archives", "r_notebook_files",
)


def spread_coarse_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than there are cores.

    Parsing notebook JSON costs far more than reading it, so a file stored as
    one large row group would otherwise be parsed by a single task.  Large
    inputs already arrive in many splits and are left as they are; only a
    coarse input pays one round-robin shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as it is
        return df
    return df.repartition(cores) if splits < cores else df


@dataclass(frozen=True)
class Corpus:
    """Handle on a folder of corpus tables."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    # Indexes -----------------------------------------------------------------
    def notebook_index(self) -> DataFrame:
        """One row per index line: ``nb_id, repo_id`` (repeats kept, null repo_id kept)."""
        return self.table("notebook_index").select("nb_id", "repo_id")

    def repository_index(self) -> DataFrame:
        """One row per repository line: ``repo_id, owner_login`` (repeats kept)."""
        return self.table("repository_index").select("repo_id", "owner_login")

    def library_catalog(self) -> DataFrame:
        return self.table("library_catalog").select(F.col("libraries").alias("library"), "category")

    # Files -------------------------------------------------------------------
    def notebook_files(self, with_time: bool = False, with_path: bool = False, table: str = "notebook_files") -> DataFrame:
        """``nb_id, content`` for files named ``nb_<id>.ipynb``.

        On request also ``modified_at``, or ``path`` and ``data_file``, the Parquet file of the row.
        ``table`` may name the files of another crawl.
        """
        cols = [notebook_id(F.col("path")).alias("nb_id"), F.col("content")]
        if with_time:
            cols.append(F.col("modified_at"))
        if with_path:
            cols += [F.col("path"), F.col("_metadata.file_path").alias("data_file")]
        files = self.table(table).select(*cols).where(F.col("nb_id").isNotNull())
        return spread_coarse_scan(files)

    def notebook_file_names(self) -> DataFrame:
        """``path, nb_id`` of every notebook file (the content column is not read)."""
        return self.table("notebook_files").select("path", notebook_id(F.col("path")).alias("nb_id"))

    def repo_metadata(self) -> DataFrame:
        """``repo_id, content`` for files named ``repo_<id>.json``."""
        return (self.table("repo_metadata")
                .select(repo_id(F.col("path")).alias("repo_id"), "content")
                .where(F.col("repo_id").isNotNull()))

    def collection_pages(self) -> DataFrame:
        return self.table("collection_pages")

    def dataset_archives(self) -> DataFrame:
        return self.table("dataset_archives")
