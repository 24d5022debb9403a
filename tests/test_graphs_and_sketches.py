"""Co-occurrence, PageRank, copy clusters and heavy hitters against plain-Python answers."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest

import truth
from nblens.jobs import graphs as grj
from nblens.jobs import notebooks as nbj
from nblens.operators import graphs as gr


@pytest.fixture(scope="module", params=["sf001", "sf01"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def c(corpus_dir):
    return truth.corpus(corpus_dir)


def test_cooccurrence(spark, corpus_dir, c):
    pairs, singles = Counter(), Counter()
    for libs in c["libs"].values():
        singles.update(libs)
        pairs.update(itertools.combinations(libs, 2))
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in grj.library_cooccurrence(spark, corpus_dir).collect()}
    want = {}
    for (a, b), n in pairs.items():
        either = singles[a] + singles[b] - n
        want[(a, b)] = (n, either, n / either)
    assert got == want


def _pagerank(libsets, d=0.85, iters=2000):
    nodes = sorted({x for s in libsets for x in s})
    n = len(nodes)
    w = defaultdict(Counter)
    for s in libsets:
        for a, b in itertools.combinations(s, 2):
            w[a][b] += 1
            w[b][a] += 1
    r = {v: 1 / n for v in nodes}
    for _ in range(iters):
        dangling = sum(r[v] for v in nodes if not w[v])
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for u in nodes:
            total = sum(w[u].values())
            for v, x in w[u].items():
                new[v] += d * r[u] * x / total
        r = new
    return r


def test_pagerank_small_graph(spark):
    # Made-up library sets, including a library that is never imported with another.
    sets = [["a", "b"], ["a", "b", "c"], ["c", "d"], ["e"], ["a", "c"], ["b"]]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sets)], "nb_id long, libraries array<string>")
    got = {r["library"]: r["score"] for r in gr.pagerank(df).collect()}
    want = _pagerank(sets)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-4 * v


def test_owner_copy_clusters(spark, corpus_dir, c):
    import hashlib
    import bruteforce as bf
    owners_by_repo = defaultdict(list)
    for repo, owner in c["repos"]:
        if repo is not None and owner is not None:
            owners_by_repo[repo].append(owner)
    ties = defaultdict(set)
    for nb, repo in c["index"]:
        content = c["content"].get(nb)
        if repo is None or content is None or not content or bf.notebook_kind(content) != "cells":
            continue
        for owner in owners_by_repo.get(repo, []):
            ties[hashlib.sha256(content.encode()).hexdigest()].add(owner)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for owners in ties.values():
        if len(owners) >= 2:
            first, *rest = sorted(owners)
            for o in rest:
                ra, rb = find(first), find(o)
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(set)
    for o in list(parent):
        comps[find(o)].add(o)
    want = {o: (min(m), len(m)) for m in comps.values() for o in m}
    got = {r[0]: (r[1], r[2]) for r in grj.owner_copy_clusters(spark, corpus_dir).collect()}
    assert got == want


def test_heavy_hitters_guarantee(spark, corpus_dir, c):
    counts = Counter(lib for libs in c["libs"].values() for lib in libs)
    n = sum(counts.values())
    got = {r[0]: r[1] for r in grj.approx_heavy_hitter_libraries(spark, corpus_dir).collect()}
    for lib, f in counts.items():
        if f >= 0.01 * n:
            assert lib in got
        if f < 0.005 * n:
            assert lib not in got
    for lib, est in got.items():
        assert counts[lib] <= est <= counts[lib] + 0.005 * n


def test_heavy_hitters_with_tiny_summaries(spark):
    from nblens.operators.sketches import heavy_hitters
    # Made-up skewed stream: one item holds a third of all rows.
    rows = ["hot"] * 3000 + [f"x{i % 500}" for i in range(6000)]
    df = spark.createDataFrame([(x,) for x in rows], "item string").repartition(7)
    got = {r[0]: r[1] for r in heavy_hitters(df, share=0.05, k=20).collect()}
    n = len(rows)
    assert "hot" in got and 3000 <= got["hot"] <= 3000 + n / 21
    assert all(k == "hot" or Counter(rows)[k] >= 0.05 * n - n / 21 for k in got)


def test_duplicate_notebooks(spark, corpus_dir):
    import hashlib
    raw = truth._table(corpus_dir, "notebook_files")
    import bruteforce as bf
    groups = defaultdict(list)
    for path, content in zip(raw["path"], raw["content"]):
        if content and bf.nb_id(path) is not None:
            groups[hashlib.sha256(content.encode()).hexdigest()].append(bf.nb_id(path))
    want = {h: (len(ids), sorted(ids)) for h, ids in groups.items() if len(ids) >= 2}
    got = {r[0]: (r[1], list(r[2])) for r in nbj.duplicate_notebooks(spark, corpus_dir).collect()}
    assert got == want
