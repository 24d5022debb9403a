"""Very large, deeply nested and broken inputs; long chains of linked owners.  All rows are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from nblens.functions.months import repo_month
from nblens.operators.graphs import connected_owner_clusters

CELL = {"cell_type": "code", "source": ["import numpy"]}


def test_months_need_one_whole_object(spark):
    dated = '{"updated_at": "2015-03-04T05:06:07Z"}'
    rows = spark.createDataFrame([(dated,), (dated + " x }",), (dated * 2,), (dated.replace("2015", "0000"),)], "c string")
    assert [r[0] for r in rows.select(repo_month(F.col("c"))).collect()] == ["2015-03", None, None, None]


def test_a_long_chain_of_owners_is_one_cluster(spark):
    order = [0, *range(299, 0, -1)]
    ties = [(f"{owner:03}", f"k{i + j}") for i, owner in enumerate(order) for j in (0, 1)] + [("alone", "own")]
    rows = connected_owner_clusters(spark.createDataFrame(ties, "owner_login string, content_key string")).collect()
    assert len(rows) == 300 and {(r.cluster, r.cluster_size) for r in rows} == {("000", 300)}
