"""Jobs against their SQL statements, run in DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from nblens.jobs import quality as qj
from nblens.jobs import trends as trj

TABLES = ("notebook_index", "repository_index", "repo_metadata", "notebook_files", "library_catalog")

CASES = [
    ("repository_months", trj.repository_months, trj.REPOSITORY_MONTHS_SQL),
    ("undated_repositories", trj.undated_repositories, trj.UNDATED_REPOSITORIES_SQL),
    ("owner_monthly_activity", trj.owner_monthly_activity, trj.OWNER_MONTHLY_ACTIVITY_SQL),
    ("index_file_coverage", qj.index_file_coverage, qj.INDEX_FILE_COVERAGE_SQL),
    ("index_integrity_report", qj.index_integrity_report, qj.INDEX_INTEGRITY_REPORT_SQL),
    ("notebook_format_census", qj.notebook_format_census, qj.NOTEBOOK_FORMAT_CENSUS_SQL),
    ("malformed_notebook_quarantine", qj.malformed_notebook_quarantine, qj.MALFORMED_NOTEBOOK_QUARANTINE_SQL),
]


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, corpus_dir, name, job, sql):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{corpus_dir}/{table}.parquet')")
    want = sorted(con.execute(sql).fetchall(), key=repr)
    got = sorted((tuple(r) for r in job(spark, corpus_dir).collect()), key=repr)
    assert got == want
