"""Physical plans: the batch jobs stay in the JVM, parse each notebook once and prune scans."""

from __future__ import annotations

import re

import pytest

from nblens.jobs import scores as scj
from nblens.jobs import trends as trj
from nblens.operators import notebooks as nb
from nblens.operators import owners as own
from nblens.operators import scores as sc
from nblens.operators.joins import broadcast_if_small
from nblens.sources.tables import Corpus

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    return Corpus(spark, sf001)


def test_trends_plan(corpus):
    plan = _plan(trj.trend_counts(corpus))
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("from_json") >= 1
    # The notebook features are produced by one generator, after which filters apply.
    assert plan.count("Generate inline") == 1


def test_recommendation_plan(corpus):
    scored = scj.scored_corpus(corpus)
    catalog = broadcast_if_small(corpus.library_catalog().select("library").distinct())
    plan = _plan(own.recommendations(scored, catalog))
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("Generate inline") == 1
    assert "WindowGroupLimit" in plan


def test_scores_plan_prunes_and_pushes(corpus):
    df = sc.notebook_scores(corpus.notebook_index(), corpus.repository_index(), nb.notebook_metrics(corpus.notebook_files()))
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    schemas = set(re.findall(r"ReadSchema: (struct<[^\n]*>)", text))
    assert "struct<nb_id:bigint,repo_id:bigint>" in schemas
    assert "struct<repo_id:bigint,owner_login:string>" in schemas
    assert "IsNotNull(repo_id)" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_file_name_scans_skip_content(corpus):
    text = corpus.notebook_file_names()._jdf.queryExecution().executedPlan().toString()
    assert "content" not in text


def test_coarse_scans_are_spread_and_fine_ones_kept(spark):
    from nblens.sources.tables import spread_coarse_scan
    cores = spark.sparkContext.defaultParallelism
    coarse = spark.range(100).coalesce(1)
    assert spread_coarse_scan(coarse).rdd.getNumPartitions() == cores
    fine = spark.range(100).repartition(cores * 2)
    assert spread_coarse_scan(fine).rdd.getNumPartitions() == cores * 2


def test_broadcast_only_after_a_size_check(spark):
    small = spark.range(10)
    large = spark.range(1000)
    assert "broadcast" in _plan(spark.range(5).join(broadcast_if_small(small, max_rows=100), "id")).lower()
    plan = spark.range(5).join(broadcast_if_small(large, max_rows=100), "id")._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert "strategy=broadcast" not in plan
