"""Data-quality jobs: index integrity, file formats, quarantine and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nblens.functions.paths import notebook_id
from nblens.jobs import trends as tr_jobs
from nblens.operators import quality as q
from nblens.operators import trends as tr
from nblens.sources.store import TableStore, corpus_store_root
from nblens.sources.tables import Corpus

# SQL statement of index_file_coverage over the raw tables (used by tests).
INDEX_FILE_COVERAGE_SQL = """
WITH pairs AS (
    SELECT DISTINCT nb_id, repo_id, 'nb_' || CAST(nb_id AS VARCHAR) || '.ipynb' AS notebook_path,
           'repo_' || CAST(repo_id AS VARCHAR) || '.json' AS repo_path
    FROM notebook_index)
SELECT nb_id, repo_id, notebook_path,
       EXISTS (SELECT 1 FROM notebook_files f WHERE f.path = notebook_path) AS has_notebook_file, repo_path,
       EXISTS (SELECT 1 FROM repo_metadata r WHERE r.path = repo_path) AS has_repo_file
FROM pairs
"""


INDEX_INTEGRITY_REPORT_SQL = "WITH " + tr_jobs.MONTHS_CTE + r""",
repo_ids AS (SELECT DISTINCT repo_id FROM repository_index WHERE repo_id IS NOT NULL),
files AS (SELECT CAST(regexp_extract(path, '(?:^|/)nb_([0-9]+)\.ipynb$', 1) AS BIGINT) AS nb_id
          FROM notebook_files WHERE regexp_matches(path, '(?:^|/)nb_([0-9]+)\.ipynb$')),
checks AS (
  SELECT 'repeated_index_lines' AS check_name,
         (SELECT COUNT(*) FROM notebook_index) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM notebook_index)) AS n
  UNION ALL SELECT 'null_repo_id', (SELECT COUNT(*) FROM notebook_index WHERE repo_id IS NULL)
  UNION ALL SELECT 'unknown_repo', (SELECT COUNT(*) FROM notebook_index
                                    WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM repo_ids))
  UNION ALL SELECT 'missing_notebook_file', (SELECT COUNT(*) FROM (SELECT DISTINCT nb_id FROM notebook_index)
                                             WHERE nb_id NOT IN (SELECT nb_id FROM files))
  UNION ALL SELECT 'unindexed_notebook_file', (SELECT COUNT(*) FROM files
                                               WHERE nb_id NOT IN (SELECT nb_id FROM notebook_index))
  UNION ALL SELECT 'repeated_repository_lines',
         (SELECT COUNT(*) FROM repository_index) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM repository_index))
  UNION ALL SELECT 'null_owner_login', (SELECT COUNT(*) FROM repository_index WHERE owner_login IS NULL)
  UNION ALL SELECT 'repository_without_metadata', (SELECT COUNT(*) FROM repo_ids
                                                   WHERE repo_id NOT IN (SELECT repo_id FROM metadata_files))
  UNION ALL SELECT 'undated_repository', (SELECT COUNT(*) FROM repo_ids WHERE repo_id NOT IN
                                          (SELECT repo_id FROM repository_months WHERE month IS NOT NULL))
)
SELECT check_name, CAST(n AS BIGINT) AS row_count FROM checks"""


# File kinds of the notebook files (shared by the census and quarantine statements).
NOTEBOOK_KINDS_CTE = r"""
readable AS (
  SELECT path, json_type(content) = 'OBJECT' AS is_object FROM notebook_files WHERE json_valid(content)
), objects AS (
  SELECT f.path, json_type(f.content, '$.cells') = 'ARRAY' AS has_cells,
         json_exists(f.content, '$.worksheets') AS has_worksheets
  FROM notebook_files f JOIN readable r ON f.path = r.path WHERE r.is_object
), kinds AS (
  SELECT f.path,
         CASE WHEN length(f.content) = 0 THEN 'empty' WHEN r.path IS NULL THEN 'invalid_json'
              WHEN NOT r.is_object THEN 'not_object' WHEN coalesce(o.has_cells, false) THEN 'cells'
              WHEN o.has_worksheets THEN 'worksheets' ELSE 'no_cells' END AS kind
  FROM notebook_files f LEFT JOIN readable r ON f.path = r.path LEFT JOIN objects o ON f.path = o.path
)"""

NOTEBOOK_FORMAT_CENSUS_SQL = "WITH " + NOTEBOOK_KINDS_CTE + """
SELECT kind, CAST(COUNT(*) AS BIGINT) AS file_count FROM kinds GROUP BY kind"""

MALFORMED_NOTEBOOK_QUARANTINE_SQL = "WITH " + NOTEBOOK_KINDS_CTE + r"""
SELECT path, TRY_CAST(regexp_extract(path, '(?:^|/)nb_([0-9]+)\.ipynb$', 1) AS BIGINT) AS nb_id,
       CASE WHEN kind = 'worksheets' THEN 'no_cells' ELSE kind END AS reason
FROM kinds WHERE kind <> 'cells'"""


def index_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each kind of index defect and store the report as ``index_integrity_report``."""
    corpus = Corpus(spark, data_dir)
    metadata = corpus.repo_metadata()
    report = q.integrity_report(
        corpus.table("notebook_index"), corpus.table("repository_index"), metadata.select("repo_id"),
        corpus.notebook_file_names().select("nb_id").where(F.col("nb_id").isNotNull()),
        tr.repository_months(metadata))
    return TableStore(spark, corpus_store_root(spark, data_dir)).replace("index_integrity_report", report)


def notebook_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notebook files by format and health."""
    return q.format_census(Corpus(spark, data_dir).table("notebook_files").select("content"))


def malformed_notebook_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside notebook files without a top-level cells array, with the reason.

    One pass writes table ``notebook_triage`` partitioned by ``status``: the
    ``clean`` partition holds the passing files unchanged, the ``quarantine``
    partition the failing ones with their reason.  Returns the quarantine rows.
    """
    files = Corpus(spark, data_dir).table("notebook_files")
    reason = q.quarantine_reason(F.col("content"))
    checked = files.select("path", notebook_id(F.col("path")).alias("nb_id"), "content", "modified_at",
                           reason.alias("reason"),
                           F.when(reason.isNull(), "clean").otherwise("quarantine").alias("status"))
    store = TableStore(spark, corpus_store_root(spark, data_dir))
    triage = store.replace("notebook_triage", checked, partition_by=("status",))
    return triage.where(F.col("status") == "quarantine").select("path", "nb_id", "reason")


def clean_notebook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passing files of the latest triage (``path, content, modified_at``)."""
    triage = TableStore(spark, corpus_store_root(spark, data_dir)).read("notebook_triage")
    return triage.where(F.col("status") == "clean").select("path", "content", "modified_at")


def index_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each indexed (notebook, repository) pair, its object paths and whether each file exists."""
    corpus = Corpus(spark, data_dir)
    return q.file_coverage(corpus.notebook_index(), corpus.table("notebook_files"), corpus.table("repo_metadata"))
