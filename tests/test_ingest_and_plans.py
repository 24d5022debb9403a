"""Links, archives, stored tables, refresh, incremental runs, upserts, publishing and streams."""

from __future__ import annotations

import io
import os
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
import truth
from nblens.jobs import scores as scj
from nblens.operators.scores import SCORE_COLUMNS
from nblens.plans import upsert
from nblens.sources import archives as ar
from nblens.sources.store import TableStore
from nblens.sources.tables import Corpus


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def test_unpack_and_quarantine(spark):
    good = _zip([("notebooks/", b""), ("notebooks/nb_1.ipynb", b'{"cells": []}'), ("csv/notebooks.csv", b"nb_id,repo_id\n1,5\n")])
    broken = good[: len(good) // 2]  # truncated on purpose
    df = spark.createDataFrame([("good.zip", good), ("broken.zip", broken)], "archive string, data binary")
    out = ar.unpack(df).cache()
    members = {(r[0], r[1]): (r[2], bytes(r[3])) for r in ar.members(out).collect()}
    assert members == {("good.zip", "notebooks/nb_1.ipynb"): (13, b'{"cells": []}'),
                       ("good.zip", "csv/notebooks.csv"): (18, b"nb_id,repo_id\n1,5\n")}
    assert [r[0] for r in ar.unreadable(out).collect()] == ["broken.zip"]


def test_upsert_is_idempotent(spark, sf001, scratch):
    corpus = Corpus(spark, sf001)
    store = TableStore(spark, os.path.join(scratch, f"ups-{uuid.uuid4().hex}"))
    scores = scj.scored_corpus(corpus).select(*SCORE_COLUMNS)
    early = scores.where(F.col("nb_id") < 1200)
    upsert.upsert_scores(store, early)
    upsert.upsert_scores(store, scores)
    once = sorted(tuple(r) for r in upsert.upsert_scores(store, scores).collect())
    want = sorted(set(tuple(r) for r in scores.collect()))
    assert once == want


def test_csv_indexes(spark, scratch):
    from nblens.sources import files as fs
    folder = os.path.join(scratch, f"csv-{uuid.uuid4().hex}")
    os.makedirs(folder)
    # Made-up index files: a quoted login holding a comma, a doubled quote and a line break.
    with open(os.path.join(folder, "notebooks.csv"), "w") as fh:
        fh.write("nb_id,repo_id\n1,10\n2,\n3,11\n1,10\n")
    with open(os.path.join(folder, "repositories.csv"), "w") as fh:
        fh.write('repo_id,owner_login\n10,ann\n11,"b,""ob""\nsecond line"\n12,\n')
    with open(os.path.join(folder, "LibraryCategory.csv"), "w") as fh:
        fh.write("Libraries\nnumpy\npandas\ntorch\n")
    index = [tuple(r) for r in fs.scan_notebook_index(spark, os.path.join(folder, "notebooks.csv")).collect()]
    assert sorted(index, key=str) == sorted([(1, 10), (2, None), (3, 11), (1, 10)], key=str)
    repos = {r[0]: r[1] for r in fs.scan_repository_index(spark, os.path.join(folder, "repositories.csv"), line_breaks=True).collect()}
    assert repos == {10: "ann", 11: 'b,"ob"\nsecond line', 12: None}
    catalog = [r[0] for r in fs.scan_library_catalog(spark, os.path.join(folder, "LibraryCategory.csv")).collect()]
    assert sorted(catalog) == ["numpy", "pandas", "torch"]


def test_metadata_folder(spark, scratch):
    from nblens.functions.months import repo_month
    from nblens.sources import files as fs
    folder = os.path.join(scratch, f"meta-{uuid.uuid4().hex}")
    os.makedirs(folder)
    # Made-up metadata files: a good date, a missing field, an empty file and a truncated one.
    for name, text in [("repo_1.json", '{"updated_at": "2017-01-31T23:59:59Z"}'), ("repo_2.json", "{}"),
                       ("repo_3.json", ""), ("repo_4.json", '{"updated_at": "2017-')]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    got = {r[0]: r[1] for r in fs.scan_metadata_folder(spark, folder)
           .select("repo_id", repo_month(F.col("content"))).collect()}
    assert got == {1: "2017-01", 2: None, 3: None, 4: None}
