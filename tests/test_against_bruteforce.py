"""Spark jobs against the plain-Python statement of the rules on whole corpora."""

from __future__ import annotations

from collections import Counter

import pytest

import bruteforce as bf
import truth
from nblens.jobs import notebooks as nbj
from nblens.jobs import quality as qj
from nblens.jobs import scores as scj
from nblens.jobs import trends as trj
from nblens.sources.tables import Corpus
from nblens.operators import notebooks as nb


@pytest.fixture(scope="module", params=["sf001", "odd_dir", "sf01"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


def test_features(spark, corpus_dir):
    c = truth.corpus(corpus_dir)
    files = Corpus(spark, corpus_dir).notebook_files()
    got = {r["nb_id"]: (list(r["libraries"]), (r["func_count"], r["class_count"], r["comment_count"],
                                               r["lines_of_code"]))
           for r in nb.notebook_features(files).collect()}
    assert got == {k: (c["libs"][k], c["metrics"][k]) for k in c["content"]}
    compat = {r["nb_id"]: (r["func_count"], r["class_count"], r["comment_count"], r["lines_of_code"])
              for r in nb.notebook_metrics(files, "compat").collect()}
    assert compat == c["compat"]


def test_repository_months(spark, corpus_dir):
    c = truth.corpus(corpus_dir)
    got = {r["repo_id"]: r["month"] for r in trj.repository_months(spark, corpus_dir).collect()}
    assert got == c["months"]


def test_library_trends(spark, corpus_dir):
    c = truth.corpus(corpus_dir)
    got = {(r["library"], r["month"]): r["notebook_count"] for r in trj.library_trends(spark, corpus_dir).collect()}
    assert got == truth.trends(c)


def test_library_trends_do_not_depend_on_time_zone(spark, corpus_dir):
    before = sorted(trj.trend_counts(Corpus(spark, corpus_dir)).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(trj.trend_counts(Corpus(spark, corpus_dir)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


@pytest.mark.parametrize("rules", ["default", "compat"])
def test_notebook_scores(spark, corpus_dir, rules):
    c = truth.corpus(corpus_dir)
    job = scj.notebook_scores if rules == "default" else scj.notebook_scores_compat
    got = Counter(tuple(r) for r in job(spark, corpus_dir).collect())
    assert got == truth.scores(c, rules)


def test_notebook_cells(spark, corpus_dir):
    c = truth.corpus(corpus_dir)
    got = {(r["nb_id"], r["cell_pos"]): (r["cell_type"], list(r["lines"]))
           for r in nbj.notebook_cells(spark, corpus_dir).collect()}
    want = {(k, pos): (ctype, lines) for k, v in c["content"].items() for pos, ctype, lines, _ in bf.cells(v)}
    assert got == want


def test_line_level_views(spark, corpus_dir):
    c = truth.corpus(corpus_dir)
    imports, comments, funcs, classes = set(), {}, {}, {}
    for k, v in c["content"].items():
        for pos, lines in bf.code_cells(v):
            for i, (line, flags) in enumerate(zip(lines, bf.comment_flags(lines))):
                comments[(k, pos, i)] = flags
                for lib in bf.line_libraries(line):
                    imports.add((k, pos, i, lib))
                m = bf.FUNC.match(line)
                if m:
                    funcs[(k, pos, i)] = m.group(1)
                m = bf.CLASS.match(line)
                if m:
                    classes[(k, pos, i)] = m.group(1)
    assert {tuple(r) for r in nbj.notebook_imports(spark, corpus_dir).collect()} == imports
    assert {(r[0], r[1], r[2]): (r[3], r[4]) for r in nbj.comment_lines(spark, corpus_dir).collect()} == comments
    assert {(r[0], r[1], r[2]): r[3] for r in nbj.function_definitions(spark, corpus_dir).collect()} == funcs
    assert {(r[0], r[1], r[2]): r[3] for r in nbj.class_definitions(spark, corpus_dir).collect()} == classes


def test_format_census(spark, corpus_dir):
    c = truth.corpus(corpus_dir)
    files = c["tables"]["files"]
    want = Counter(bf.notebook_kind(x) for x in truth._table(corpus_dir, "notebook_files")["content"])
    got = {r["kind"]: r["file_count"] for r in qj.notebook_format_census(spark, corpus_dir).collect()}
    assert got == dict(want)
    assert len(files) > 0


def test_cell_level_views(spark, corpus_dir):
    c = truth.corpus(corpus_dir)
    metrics, tokens = {}, {}
    for k, v in c["content"].items():
        for pos, ctype, lines, cell in bf.cells(v):
            if ctype != "code":
                continue
            comments = sum(1 for _, is_c in bf.comment_flags(lines) if is_c)
            metrics[(k, pos)] = (sum(1 for x in lines if bf.FUNC.match(x)), sum(1 for x in lines if bf.CLASS.match(x)),
                                 comments, len(lines))
            tokens[(k, pos)] = bf.head_tokens(cell)
    assert {(r[0], r[1]): tuple(r[2:]) for r in nbj.cell_metrics(spark, corpus_dir).collect()} == metrics
    assert {(r[0], r[1]): list(r[2]) for r in nbj.cell_head_tokens(spark, corpus_dir).collect()} == tokens
