"""Library-by-month trend jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nblens.operators import notebooks as nb
from nblens.operators import owners as own
from nblens.operators import trends as tr
from nblens.operators.joins import broadcast_if_small
from nblens.sources.store import TableStore, corpus_store_root
from nblens.sources.tables import Corpus


# SQL statements of some jobs over the raw tables, for checking them in another engine.
MONTHS_CTE = r"""
metadata_files AS (
  SELECT CAST(regexp_extract(path, '(?:^|/)repo_([0-9]+)\.json$', 1) AS BIGINT) AS repo_id, content
  FROM repo_metadata WHERE regexp_matches(path, '(?:^|/)repo_([0-9]+)\.json$')
), readable AS (
  SELECT repo_id, json_type(content) = 'OBJECT' AS is_object,
         json_type(content, '$.updated_at') AS field_type,
         CASE WHEN json_type(content, '$.updated_at') = 'VARCHAR'
              THEN json_extract_string(content, '$.updated_at') END AS updated_at
  FROM metadata_files WHERE json_valid(content)
), metadata_parts AS (
  SELECT f.repo_id, coalesce(r.is_object, false) AS is_object, r.field_type,
         regexp_matches(r.updated_at,
                        '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[Tt][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}[Zz]$') AS shaped,
         regexp_extract(r.updated_at, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[Tt]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})',
                        ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
  FROM metadata_files f LEFT JOIN readable r ON f.repo_id = r.repo_id
), repository_months AS (
  SELECT repo_id, is_object, field_type,
         CASE WHEN is_object AND shaped
               AND TRY_CAST(p.y || '-' || lpad(p.mo, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) IS NOT NULL
               AND TRY_CAST(p.h AS INTEGER) <= 23 AND TRY_CAST(p.mi AS INTEGER) <= 59
               AND TRY_CAST(p.s AS INTEGER) <= 59
              THEN p.y || '-' || lpad(p.mo, 2, '0') END AS month
  FROM metadata_parts
)"""

REPOSITORY_MONTHS_SQL = "WITH " + MONTHS_CTE + "\nSELECT repo_id, month FROM repository_months"

UNDATED_REPOSITORIES_SQL = "WITH " + MONTHS_CTE + r""",
ids AS (SELECT DISTINCT repo_id FROM repository_index WHERE repo_id IS NOT NULL)
SELECT i.repo_id,
       CASE WHEN m.repo_id IS NULL THEN 'no_file'
            WHEN NOT m.is_object THEN 'unreadable'
            WHEN m.field_type IS NULL OR m.field_type = 'NULL' THEN 'no_field'
            ELSE 'bad_format' END AS reason
FROM ids i LEFT JOIN repository_months m ON i.repo_id = m.repo_id
WHERE m.month IS NULL"""

OWNER_MONTHLY_ACTIVITY_SQL = "WITH " + MONTHS_CTE + r""",
files AS (SELECT DISTINCT CAST(regexp_extract(path, '(?:^|/)nb_([0-9]+)\.ipynb$', 1) AS BIGINT) AS nb_id
          FROM notebook_files WHERE regexp_matches(path, '(?:^|/)nb_([0-9]+)\.ipynb$'))
SELECT r.owner_login, m.month, CAST(COUNT(DISTINCT n.nb_id) AS BIGINT) AS notebook_count
FROM notebook_index n
JOIN repository_index r ON n.repo_id = r.repo_id AND r.owner_login IS NOT NULL
JOIN repository_months m ON n.repo_id = m.repo_id AND m.month IS NOT NULL
JOIN files f ON n.nb_id = f.nb_id
GROUP BY r.owner_login, m.month"""


def trend_counts(corpus: Corpus) -> DataFrame:
    """``library, month, notebook_count`` computed from the raw corpus tables."""
    return tr.library_month_counts(corpus.notebook_index(), tr.dated_repositories(corpus.repo_metadata()),
                                   nb.notebook_libraries(corpus.notebook_files()))


def library_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first batch job: count notebooks per library and month, and store the table.

    Writes ``library_month_counts`` (replacing earlier contents, so a rerun does
    not double counts) and returns the stored rows.
    """
    corpus = Corpus(spark, data_dir)
    store = TableStore(spark, corpus_store_root(spark, data_dir))
    return store.replace("library_month_counts", trend_counts(corpus))


def repository_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository's month of last update, from its metadata file."""
    return tr.repository_months(Corpus(spark, data_dir).repo_metadata())


def library_trend(spark: SparkSession, data_dir: str, library: str = "numpy") -> DataFrame:
    """Monthly series of notebooks using one library, in month order (the dashboard's chart)."""
    return tr.library_trend(trend_counts(Corpus(spark, data_dir)), library)


def top_libraries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` libraries with the most dated notebooks over all months."""
    return tr.top_libraries(trend_counts(Corpus(spark, data_dir)), k)


def library_cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of notebooks per library through the months."""
    return tr.cumulative_counts(trend_counts(Corpus(spark, data_dir)))


def library_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each library's count against the calendar month before."""
    return tr.month_growth(trend_counts(Corpus(spark, data_dir)))


def library_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every library within each month (ties share a rank)."""
    return tr.rank_by_month(trend_counts(Corpus(spark, data_dir)))


def library_first_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each library's first dated month, its count then, and its total."""
    return tr.first_month(trend_counts(Corpus(spark, data_dir)))


def library_new_owners_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many owners use each library for the first time in each month."""
    corpus = Corpus(spark, data_dir)
    return tr.new_owners_by_month(corpus.notebook_index(), corpus.repository_index(), tr.dated_repositories(corpus.repo_metadata()),
                                  nb.notebook_libraries(corpus.notebook_files()))


def library_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts rolled up by (library, year, month), (library, year), library and overall."""
    return tr.rollup(trend_counts(Corpus(spark, data_dir)))


def rising_libraries(spark: SparkSession, data_dir: str, end_month: str = "2017-06", k: int = 10) -> DataFrame:
    """Libraries whose use grew most between the six months ending at ``end_month`` and the six before."""
    return tr.rising(trend_counts(Corpus(spark, data_dir)), end_month, k)


def library_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each library's share of the dated notebooks of each month."""
    corpus = Corpus(spark, data_dir)
    months = tr.dated_repositories(corpus.repo_metadata())
    dated = tr.dated_notebook_lines(corpus.notebook_index(), months, corpus.notebook_file_names())
    return tr.monthly_share(trend_counts(corpus), dated)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use of every catalog library, including entries nobody imports."""
    corpus = Corpus(spark, data_dir)
    return tr.catalog_coverage(corpus.library_catalog(), trend_counts(corpus))


def uncatalogued_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported names that no catalog entry equals, with the number of files importing each."""
    corpus = Corpus(spark, data_dir)
    pairs = nb.library_pairs(nb.notebook_libraries(corpus.notebook_files()))
    catalog = broadcast_if_small(corpus.library_catalog().select("library").distinct())
    return (pairs.join(catalog, "library", "left_anti")
            .groupBy("library").agg(F.count(F.lit(1)).alias("notebook_count")))


def undated_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed repositories without a month, with the reason."""
    corpus = Corpus(spark, data_dir)
    return tr.undated_repositories(corpus.repository_index(), corpus.repo_metadata())


def owner_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dated notebooks per owner and month."""
    corpus = Corpus(spark, data_dir)
    return own.owner_monthly_activity(corpus.notebook_index(), corpus.repository_index(),
                                      tr.dated_repositories(corpus.repo_metadata()), corpus.notebook_file_names())
