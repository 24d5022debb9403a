"""Trend, ranking and quality reports against plain-Python answers on the sf0.01 corpus."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
import truth
from nblens.jobs import notebooks as nbj
from nblens.jobs import quality as qj
from nblens.jobs import scores as scj
from nblens.jobs import trends as trj


@pytest.fixture(scope="module", params=["sf001", "sf01"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def c(corpus_dir):
    return truth.corpus(corpus_dir)


@pytest.fixture(scope="module")
def counts(c):
    return truth.trends(c)


def test_library_trend_is_ordered(spark, corpus_dir, counts):
    rows = [tuple(r) for r in trj.library_trend(spark, corpus_dir, "numpy").collect()]
    assert rows == sorted((m, n) for (lib, m), n in counts.items() if lib == "numpy")
    assert trj.library_trend(spark, corpus_dir, "no-such-library").count() == 0


def test_top_libraries(spark, corpus_dir, counts):
    totals = Counter()
    for (lib, _), n in counts.items():
        totals[lib] += n
    want = sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:10]
    got = [tuple(r) for r in trj.top_libraries(spark, corpus_dir).collect()]
    assert got == [(i + 1, lib, n) for i, (lib, n) in enumerate(want)]


def test_month_windows(spark, corpus_dir, counts):
    by_lib = defaultdict(dict)
    for (lib, m), n in counts.items():
        by_lib[lib][m] = n
    cum = {(r[0], r[1]): r[3] for r in trj.library_cumulative_counts(spark, corpus_dir).collect()}
    growth = {(r[0], r[1]): (r[3], r[4]) for r in trj.library_month_growth(spark, corpus_dir).collect()}
    ranks = {(r[0], r[1]): r[3] for r in trj.library_rank_by_month(spark, corpus_dir).collect()}
    for lib, months in by_lib.items():
        running = 0
        for m in sorted(months):
            running += months[m]
            assert cum[(lib, m)] == running
            y, mo = int(m[:4]), int(m[5:])
            prev = f"{y - (mo == 1):04d}-{12 if mo == 1 else mo - 1:02d}"
            p = months.get(prev, 0)
            assert growth[(lib, m)] == (p, months[m] - p)
    for (lib, m), n in counts.items():
        assert ranks[(m, lib)] == 1 + sum(1 for (l2, m2), n2 in counts.items() if m2 == m and n2 > n)


def test_rollup_levels(spark, corpus_dir, counts):
    rows = trj.library_rollup(spark, corpus_dir).collect()
    level0 = [r for r in rows if r["level"] == 0]
    assert len(level0) == 1 and level0[0]["notebook_count"] == sum(counts.values())
    assert sum(r["notebook_count"] for r in rows if r["level"] == 3) == sum(counts.values())
    assert {r["library"] for r in rows if r["level"] == 1} == {lib for lib, _ in counts}


def test_catalog_and_uncatalogued(spark, corpus_dir, c, counts):
    cov = {r["library"]: r["notebook_count"] for r in trj.catalog_coverage(spark, corpus_dir).collect()}
    assert set(cov) == set(c["catalog"])
    for name in cov:
        assert cov[name] == sum(n for (lib, _), n in counts.items() if lib == name)
    files_per_lib = Counter(lib for libs in c["libs"].values() for lib in libs)
    want = {lib: n for lib, n in files_per_lib.items() if lib not in set(c["catalog"])}
    got = {r["library"]: r["notebook_count"] for r in trj.uncatalogued_libraries(spark, corpus_dir).collect()}
    assert got == want


def _owner_rows(c):
    return [(owner, nb, m) for (repo, owner, nb, *m), n in truth.scores(c).items() for _ in range(n)
            if owner is not None]


@pytest.mark.parametrize("job,slot", [(scj.top_owners_by_classes, 1), (scj.top_owners_by_functions, 0),
                                      (scj.top_owners_by_comments, 2), (scj.top_owners_by_lines, 3),
                                      (scj.top_owners_by_functions_as_written, 1)])
def test_top_owners(spark, corpus_dir, c, job, slot):
    best = {}
    for owner, nb, m in _owner_rows(c):
        if "numpy" in c["libs"][nb]:
            best[owner] = max(best.get(owner, m[slot]), m[slot])
    want = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:5]
    got = [tuple(r) for r in job(spark, corpus_dir).collect()]
    assert got == [(i + 1, o, v) for i, (o, v) in enumerate(want)]


def test_owner_recommendations(spark, corpus_dir, c):
    metrics = {"functions": 0, "classes": 1, "comments": 2, "lines": 3}
    want = {}
    for lib in set(c["catalog"]):
        for name, slot in metrics.items():
            best = {}
            for owner, nb, m in _owner_rows(c):
                if lib in c["libs"][nb]:
                    best[owner] = max(best.get(owner, m[slot]), m[slot])
            for i, (o, v) in enumerate(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:5]):
                want[(lib, name, i + 1)] = (o, v, "https://github.com/" + o)
    got = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in scj.owner_recommendations(spark, corpus_dir).collect()}
    assert got == want


def test_owner_and_library_summaries(spark, corpus_dir, c):
    rows = _owner_rows(c)
    owners = defaultdict(set)
    for owner, nb, _ in rows:
        for lib in c["libs"][nb]:
            owners[lib].add(owner)
    got = {r[0]: r[1] for r in scj.library_distinct_owners(spark, corpus_dir).collect()}
    assert got == {lib: len(o) for lib, o in owners.items()}
    approx = {r[0]: r[1] for r in scj.approx_distinct_owners_per_library(spark, corpus_dir).collect()}
    assert set(approx) == set(got)
    assert all(abs(approx[k] - got[k]) <= 0.15 * got[k] + 2 for k in got)
    stats = {r[0]: r for r in nbj.library_modularity_stats(spark, corpus_dir).collect()}
    for lib, row in stats.items():
        users = [k for k, libs in c["libs"].items() if lib in libs]
        assert row["notebook_count"] == len(users)
        assert math.isclose(row["avg_lines"], sum(c["metrics"][k][3] for k in users) / len(users))


def test_quantiles_within_rank_error(spark, corpus_dir, c):
    pops = defaultdict(list)
    for k, libs in c["libs"].items():
        for lib in libs:
            pops[lib].append(c["metrics"][k][3])
    rows = {r[0]: r[1:] for r in scj.approx_lines_quantiles_per_library(spark, corpus_dir).collect()}
    assert set(rows) == set(pops)
    for lib, values in pops.items():
        values.sort()
        n = len(values)
        for q, got in zip((0.5, 0.9, 0.99), rows[lib]):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(values) if v == got]
            assert ok and min(abs(i - target) for i in ok) <= 0.01 * n + 1


def test_integrity_report(spark, corpus_dir, c):
    t = c["tables"]
    index, repos = t["index"], t["repos"]
    repo_ids = set(repos["repo_id"].dropna().astype(int))
    file_ids = set(c["content"])
    want = {
        "repeated_index_lines": len(index) - len(index.drop_duplicates()),
        "null_repo_id": int(index["repo_id"].isna().sum()),
        "unknown_repo": int(sum(1 for r in index["repo_id"].dropna().astype(int) if r not in repo_ids)),
        "missing_notebook_file": len(set(index["nb_id"].astype(int)) - file_ids),
        "unindexed_notebook_file": len(file_ids - set(index["nb_id"].astype(int))),
        "repeated_repository_lines": len(repos) - len(repos.drop_duplicates()),
        "null_owner_login": int(repos["owner_login"].isna().sum()),
        "repository_without_metadata": len(repo_ids - set(c["months"])),
        "undated_repository": len({r for r in repo_ids if c["months"].get(r) is None}),
    }
    got = {r[0]: r[1] for r in qj.index_integrity_report(spark, corpus_dir).collect()}
    assert got == want


def test_quarantine_and_coverage(spark, corpus_dir, c):
    raw = truth._table(corpus_dir, "notebook_files")
    want = {}
    for path, content in zip(raw["path"], raw["content"]):
        kind = bf.notebook_kind(content)
        if kind != "cells":
            want[path] = "no_cells" if kind == "worksheets" else kind
    got = {r["path"]: r["reason"] for r in qj.malformed_notebook_quarantine(spark, corpus_dir).collect()}
    assert got == want
    clean = qj.clean_notebook_files(spark, corpus_dir)
    assert clean.count() == len(raw) - len(want)


def test_index_file_coverage_matches_sql(spark, corpus_dir):
    import duckdb
    con = duckdb.connect()
    for name in ("notebook_index", "notebook_files", "repo_metadata"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{corpus_dir}/{name}.parquet')")
    want = sorted(tuple(r) for r in con.execute(qj.INDEX_FILE_COVERAGE_SQL).fetchall())
    got = sorted(tuple(r) for r in qj.index_file_coverage(spark, corpus_dir).collect())
    assert got == want


def test_file_coverage_takes_exact_paths_only(spark):
    from nblens.operators.quality import file_coverage
    index = spark.createDataFrame([(7, 1), (8, None)], "nb_id long, repo_id long")
    notebooks = spark.createDataFrame([("nb_007.ipynb",), ("dir/nb_7.ipynb",), ("nb_8.ipynb",)], "path string")
    repos = spark.createDataFrame([("repo_1.json",), ("repo_1.json",)], "path string")
    got = {r["nb_id"]: tuple(r)[2:] for r in file_coverage(index, notebooks, repos).collect()}
    assert got == {7: ("nb_7.ipynb", False, "repo_1.json", True), 8: ("nb_8.ipynb", True, None, False)}


def test_more_trend_reports(spark, corpus_dir, c, counts):
    by_lib = defaultdict(dict)
    for (lib, m), n in counts.items():
        by_lib[lib][m] = n
    first = {r[0]: tuple(r[1:]) for r in trj.library_first_month(spark, corpus_dir).collect()}
    assert first == {lib: (min(ms), ms[min(ms)], sum(ms.values())) for lib, ms in by_lib.items()}
    dated = Counter()
    for nb, repo in c["index"]:
        if repo is not None and c["months"].get(repo) and nb in c["content"]:
            dated[c["months"][repo]] += 1
    share = {(r[0], r[1]): (r[3], r[4]) for r in trj.library_monthly_share(spark, corpus_dir).collect()}
    assert share == {(lib, m): (dated[m], n / dated[m]) for (lib, m), n in counts.items()}

    def month_index(m):
        return int(m[:4]) * 12 + int(m[5:]) - 1
    end = month_index("2017-06")
    recent, earlier = Counter(), Counter()
    for (lib, m), n in counts.items():
        age = end - month_index(m)
        if 0 <= age < 6:
            recent[lib] += n
        elif 6 <= age < 12:
            earlier[lib] += n
    rows = sorted(((recent[lib] - earlier[lib], lib) for lib in recent if recent[lib] > 0), key=lambda x: (-x[0], x[1]))
    want = [(i + 1, lib, earlier[lib], recent[lib], g) for i, (g, lib) in enumerate(rows[:10])]
    assert [tuple(r) for r in trj.rising_libraries(spark, corpus_dir).collect()] == want


def test_owner_reports(spark, corpus_dir, c):
    rows = [key for key, n in truth.scores(c).items() for _ in range(n)]
    using = Counter(r for r in rows if "numpy" in c["libs"][r[2]])
    assert Counter(tuple(r) for r in scj.notebooks_using_library(spark, corpus_dir).collect()) == using
    best = defaultdict(lambda: [set(), 0, 0, 0, 0])
    for repo, owner, nb, f, cl, k, loc in using:
        if owner is None:
            continue
        b = best[owner]
        b[0].add(nb)
        b[1:] = [max(b[1], f), max(b[2], cl), max(b[3], k), max(b[4], loc)]
    got = {r[0]: tuple(r[1:]) for r in scj.owner_best_metrics(spark, corpus_dir).collect()}
    assert got == {o: (len(b[0]), *b[1:]) for o, b in best.items()}
    profile = defaultdict(set)
    for repo, owner, nb, *_ in rows:
        if owner is not None:
            for lib in c["libs"][nb]:
                profile[(owner, lib)].add(nb)
    got = {(r[0], r[1]): r[2] for r in scj.owner_library_profile(spark, corpus_dir).collect()}
    assert got == {k: len(v) for k, v in profile.items()}
    distinct = set(rows)
    per_owner = defaultdict(list)
    per_repo = defaultdict(list)
    for row in distinct:
        per_repo[(row[0], row[1])].append(row)
        if row[1] is not None:
            per_owner[row[1]].append(row)
    got = {r[0]: tuple(r[1:]) for r in scj.owner_modularity_summary(spark, corpus_dir).collect()}
    want = {o: (len(v), sum(x[3] for x in v), sum(x[4] for x in v), sum(x[5] for x in v), sum(x[6] for x in v),
                sum(x[6] for x in v) / len(v), max(x[6] for x in v)) for o, v in per_owner.items()}
    assert got == want
    got = {(r[0], r[1]): tuple(r[2:]) for r in scj.repository_modularity_summary(spark, corpus_dir).collect()}
    want = {k: (len(v), sum(x[3] for x in v), sum(x[4] for x in v), sum(x[5] for x in v), sum(x[6] for x in v))
            for k, v in per_repo.items()}
    assert got == want


def test_rollup_every_level(spark, corpus_dir, counts):
    want = Counter()
    for (lib, m), n in counts.items():
        want[(3, lib, m[:4], m)] += n
        want[(2, lib, m[:4], None)] += n
        want[(1, lib, None, None)] += n
        want[(0, None, None, None)] += n
    got = {tuple(r[:4]): r[4] for r in trj.library_rollup(spark, corpus_dir).collect()}
    assert got == dict(want)
    cov = {r[0]: (r[2], r[3]) for r in trj.catalog_coverage(spark, corpus_dir).collect()}
    for name, (first, last) in cov.items():
        months = [m for (lib, m) in counts if lib == name]
        assert (first, last) == ((min(months), max(months)) if months else (None, None))
