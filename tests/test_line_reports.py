"""Import styles, aliases, names, kernels, cell kinds, sizes and undated repositories."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import bruteforce as bf
import truth
from nblens.jobs import notebooks as nbj
from nblens.jobs import trends as trj


@pytest.fixture(scope="module", params=["sf001", "odd_dir", "sf01"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


def test_import_reports(spark, corpus_dir):
    c = truth.corpus(corpus_dir)
    aliases, names = defaultdict(set), defaultdict(set)
    styles, style_nbs = Counter(), defaultdict(set)
    for nb, content in c["content"].items():
        for _, lines in bf.code_cells(content):
            for line in lines:
                for piece in bf.pieces(line):
                    for pair in bf.piece_aliases(piece):
                        aliases[pair].add(nb)
                    for pair in bf.piece_from_names(piece):
                        names[pair].add(nb)
                    style = bf.piece_style(piece)
                    if style:
                        styles[style] += 1
                        style_nbs[style].add(nb)
    assert {(r[0], r[1]): r[2] for r in nbj.import_aliases(spark, corpus_dir).collect()} == \
        {k: len(v) for k, v in aliases.items()}
    assert {(r[0], r[1]): r[2] for r in nbj.from_import_names(spark, corpus_dir).collect()} == \
        {k: len(v) for k, v in names.items()}
    assert {r[0]: (r[1], r[2]) for r in nbj.import_style_counts(spark, corpus_dir).collect()} == \
        {k: (styles[k], len(style_nbs[k])) for k in styles}


def test_notebook_shapes(spark, corpus_dir):
    c = truth.corpus(corpus_dir)
    kernels = Counter(k for ok, k in map(bf.kernel, c["content"].values()) if ok)
    assert {r[0]: r[1] for r in nbj.kernel_language_counts(spark, corpus_dir).collect()} == dict(kernels)
    kinds = {}
    for nb, content in c["content"].items():
        counts = Counter()
        for _, ctype, _, _ in bf.cells(content):
            counts[ctype if ctype in ("code", "markdown", "raw") else "other"] += 1
        kinds[nb] = (counts["code"], counts["markdown"], counts["raw"], counts["other"])
    assert {r[0]: tuple(r[1:]) for r in nbj.cell_type_counts(spark, corpus_dir).collect()} == kinds
    sizes = sorted(((-sum(len(lines) for _, lines in bf.code_cells(v)), k, len(v)) for k, v in c["content"].items()))
    want = [(i + 1, k, -neg, n) for i, (neg, k, n) in enumerate(sizes[:20])]
    assert [tuple(r) for r in nbj.largest_notebooks(spark, corpus_dir).collect()] == want
    buckets = Counter()
    for f, cl, k, loc in c["metrics"].values():
        buckets["0" if loc <= 0 else "1-9" if loc < 10 else "10-99" if loc < 100 else "100-999" if loc < 1000
                else "1000-9999" if loc < 10000 else "10000+"] += 1
    assert {r[0]: r[1] for r in nbj.lines_of_code_histogram(spark, corpus_dir).collect()} == dict(buckets)


def test_undated_repositories(spark, corpus_dir):
    t = truth.corpus(corpus_dir)["tables"]
    contents = dict(zip(t["meta"]["repo_id"].astype(int), t["meta"]["content"]))
    ids = set(t["repos"]["repo_id"].dropna().astype(int))
    want = {r: bf.undated_reason(contents.get(r)) for r in ids}
    want = {k: v for k, v in want.items() if v}
    assert {r[0]: r[1] for r in trj.undated_repositories(spark, corpus_dir).collect()} == want
