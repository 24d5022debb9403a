"""Expected answers computed in plain Python from the corpus tables (see bruteforce.py)."""

from __future__ import annotations

import functools
import os
from collections import Counter, defaultdict

import pandas as pd

import bruteforce as bf


def _table(d: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


@functools.lru_cache(maxsize=4)
def corpus(d: str) -> dict:
    files = _table(d, "notebook_files")
    files = files.assign(nb_id=files["path"].map(bf.nb_id))
    files = files[files["nb_id"].notna()]
    content = dict(zip(files["nb_id"].astype(int), files["content"]))
    meta = _table(d, "repo_metadata")
    meta = meta.assign(repo_id=meta["path"].map(bf.repo_id))
    meta = meta[meta["repo_id"].notna()]
    months = {int(r): bf.repo_month(c) for r, c in zip(meta["repo_id"], meta["content"])}
    index = _table(d, "notebook_index")
    repos = _table(d, "repository_index")
    libs = {k: bf.libraries(v) for k, v in content.items()}
    metrics = {k: bf.metrics(v) for k, v in content.items()}
    compat = {k: bf.metrics(v, "compat") for k, v in content.items()}
    index_lines = [(int(a), None if pd.isna(b) else int(b)) for a, b in zip(index["nb_id"], index["repo_id"])]
    repo_lines = [(None if pd.isna(a) else int(a), None if pd.isna(b) else b)
                  for a, b in zip(repos["repo_id"], repos["owner_login"])]
    return dict(content=content, months=months, index=index_lines, repos=repo_lines, libs=libs,
                metrics=metrics, compat=compat, catalog=list(_table(d, "library_catalog")["libraries"]),
                tables=dict(files=files, meta=meta, index=index, repos=repos))


def trends(c: dict) -> dict:
    out = Counter()
    for nb, repo in c["index"]:
        if repo is None or c["months"].get(repo) is None or nb not in c["content"]:
            continue
        for lib in c["libs"][nb]:
            out[(lib, c["months"][repo])] += 1
    return dict(out)


def scores(c: dict, rules: str = "default") -> Counter:
    owners = defaultdict(list)
    for repo, owner in c["repos"]:
        if repo is not None:
            owners[repo].append(owner)
    m = c["metrics"] if rules == "default" else c["compat"]
    out = Counter()
    for nb, repo in c["index"]:
        if repo is None or nb not in c["content"]:
            continue
        for owner in owners.get(repo, []):
            out[(repo, owner, nb) + m[nb]] += 1
    return out
