"""Similar owners, removal of an owner, landing of archives and queries run by a database, against plain Python."""

from __future__ import annotations

import datetime
import hashlib
import io
import random
import uuid
import warnings
import zipfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from nblens.operators import similarity
from nblens.operators.similarity import similar_owners
from nblens.plans import landing, refresh
from nblens.plans.removal import remove_owner
from nblens.sources.store import TableStore
from nblens.sources.tables import Corpus


def nearest(libraries: dict[str, set], k: int) -> set:
    out = set()
    for own, mine in libraries.items():
        scored = [(-len(mine & theirs) / len(mine | theirs), other) for other, theirs in libraries.items()
                  if other != own and mine & theirs]
        out |= {(own, place, other, -far) for place, (far, other) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.mark.parametrize("k", [1, 5])
def test_similar_owners(spark, k):
    draw = random.Random(k)
    names = [f"lib{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    libraries = {f"owner{i}": set(draw.choices(names, weights, k=draw.choice([1, 1, 2, 3, 5, 8, 30]))) for i in range(400)}
    libraries |= {f"Copy{i}": {"lib0", "lib3"} for i in range(40)} | {"alone": {"own-1", "own-2"}, "é": {"lib0"}}
    rows = [(o, x) for o, mine in libraries.items() for x in mine]
    profile = spark.createDataFrame(rows + rows[:50], "owner_login string, library string")
    found = [tuple(r) for r in similar_owners(profile, k).collect()]
    assert len(found) == len(set(found)) and set(found) == nearest(libraries, k)
    assert not any(r[0] == "alone" for r in found)


def test_similar_owners_of_nobody(spark):
    assert similar_owners(spark.createDataFrame([], "owner_login string, library string")).count() == 0


def test_similar_owners_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ASKED_SETS", 64)
    monkeypatch.setattr(similarity, "OTHER_SETS", 150)
    monkeypatch.setattr(similarity, "SLICE_SETS", 20)
    draw = random.Random(3)
    common, rare = [f"lib{i}" for i in range(25)], [f"rare{i}" for i in range(400)]
    libraries = {f"owner{i}": set(draw.sample(common, draw.randint(5, 20)) + draw.sample(rare, draw.randint(0, 3)))
                 for i in range(500)}
    owners = spark.createDataFrame([(o, o, sorted(x)) for o, x in libraries.items()],
                                   "owner_login string, set_id string, libraries array<string>")
    pairs = similarity.similar_sets(similarity.distinct_sets(owners, 3), 4)
    assert pairs.count() <= 500 * 4 * 4  # nearly all 250,000 pairs have a library in common
    profile = spark.createDataFrame([(o, x) for o, mine in libraries.items() for x in mine], "owner_login string, library string")
    assert {tuple(r) for r in similar_owners(profile, 3).collect()} == nearest(libraries, 3)


def _tables(store: TableStore) -> dict[str, Counter]:
    return {name: Counter(str(r) for r in store.read(name).collect()) for name in refresh.SERVING_TABLES}


@pytest.fixture(scope="module")
def refreshed(spark, sf001, scratch):
    """The serving tables of a corpus, in a folder of the test."""
    store = TableStore(spark, f"{scratch}/tables-{uuid.uuid4().hex}")
    refresh.refresh(Corpus(spark, sf001), store)
    return store


def _corpus_without(spark, source: str, folder: str, owners: set) -> Corpus:
    """A copy of a corpus without the owners' repositories and the notebooks that only they have."""
    def read(name):
        return spark.read.parquet(f"{source}/{name}.parquet")

    gone = {r.repo_id for r in read("repository_index").collect() if r.owner_login in owners} - {None}
    places = defaultdict(set)
    for r in read("notebook_index").collect():
        places[r.nb_id].add(r.repo_id)
    paths = [f"nb_{nb}.ipynb" for nb, repos in places.items() if repos <= gone]
    for name, rows in (("repository_index", ~F.coalesce(F.col("repo_id").isin(gone), F.lit(False))),
                       ("notebook_index", ~F.coalesce(F.col("repo_id").isin(gone), F.lit(False))),
                       ("notebook_files", ~F.col("path").isin(paths)), ("repo_metadata", F.lit(True)),
                       ("library_catalog", F.lit(True))):
        read(name).where(rows).write.parquet(f"{folder}/{name}.parquet")
    return Corpus(spark, folder)


def test_removed_owners_leave_every_table(spark, sf001, scratch, refreshed):
    corpus = Corpus(spark, sf001)
    before = _tables(refreshed)
    logins = corpus.repository_index().where("owner_login is not null").groupBy("owner_login").agg(
        F.countDistinct("repo_id").alias("n")).orderBy(F.desc("n"), "owner_login").limit(2).collect()
    owners = [r.owner_login for r in logins]
    for n in (1, 2):  # the second removal must not bring the first owner back
        counts = {r.table_name: (r.rows_before, r.rows_after) for r in remove_owner(corpus, refreshed, owners[n - 1]).collect()}
        expected = TableStore(spark, f"{scratch}/expected-{uuid.uuid4().hex}")
        refresh.refresh(_corpus_without(spark, sf001, f"{scratch}/without-{uuid.uuid4().hex}", set(owners[:n])), expected)
        after = _tables(refreshed)
        assert after == _tables(expected)
        assert counts == {name: (before[name].total(), after[name].total()) for name in after}
        assert before["notebook_scores"].total() > after["notebook_scores"].total()
        before = after
    for owner in (owners[0], "nobody-of-this-name", None):
        assert all(r.rows_before == r.rows_after for r in remove_owner(corpus, refreshed, owner).collect())
        assert _tables(refreshed) == before
    # Nothing that the store wrote still names the owners.
    hidden = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    scores = hidden.schema(refreshed.read("notebook_scores").schema).parquet(f"{refreshed.root}/notebook_scores")
    assert scores.where(F.col("owner_login").isin(owners)).count() == 0
    assert refreshed.read("expired_versions").count() == 0


def _zip(members: list[tuple[str, bytes]]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z, warnings.catch_warnings():
        warnings.simplefilter("ignore")  # a repeated name is made on purpose
        for name, data in members:
            z.writestr(name, data)
    return out.getvalue()


@pytest.fixture
def versions(spark, scratch):
    """Made-up files and archives that hold the same names at different times, with the versions to land."""
    def at(day):
        return datetime.datetime(2017, 6, day, 12, 0, 0, 5, tzinfo=datetime.timezone.utc)

    files = [(f"nb_{i}.ipynb", f"folder {i} é" if i else "", at(10)) for i in range(6)] + [("notes.txt", "other", at(1))]
    archives = {
        "b.zip": (at(10), [("nb_1.ipynb", b"tie with the folder"), ("x/nb_7.ipynb", b"b"), ("csv/notebooks.csv", b"nb_id,repo_id\n7,1\n7,1\n8,\n")]),
        "a.zip": (at(10), [("y/nb_7.ipynb", b"a, y"), ("x/nb_7.ipynb", b"a, x"), ("nb_9.ipynb", b"\xff\xfe")]),
        "new.zip": (at(20), [("deep/er/nb_2.ipynb", b"newer"), ("nb_3.ipynb", b""), ("nb_x.ipynb", b"no"), ("my_nb_4.ipynb", b"no"),
                             ("csv/notebooks.csv", b"nb_id,repo_id\r\n2,5\r\n")]),
        "old.zip": (at(2), [("nb_5.ipynb", b"older"), ("nb_10.ipynb", b"{broken")])}
    expected = {}
    for path, text, when in files:
        expected[path] = ((when, 1), "folder", text.encode())
    for archive in sorted(archives, reverse=True):
        when, members = archives[archive]
        for name, data in sorted(members, reverse=True):
            base = name.split("/")[-1]
            if base.startswith("nb_") and base[3:-6].isdigit() and (base not in expected or expected[base][0] <= (when, 0)):
                expected[base] = ((when, 0), archive, data)
    packed = [(n, when, _zip(members)) for n, (when, members) in archives.items()] + [("cut.zip", at(25), _zip([("nb_1.ipynb", b"x" * 99)])[:60])]
    folder = f"{scratch}/landing-{uuid.uuid4().hex}"
    spark.createDataFrame(files, "path string, content string, modified_at timestamp").repartition(3).write.parquet(
        f"{folder}/notebook_files.parquet")
    spark.createDataFrame(packed, "archive string, modified_at timestamp, data binary").write.parquet(f"{folder}/dataset_archives.parquet")
    spark.createDataFrame([(1, 3), (1, 3), (2, None)], "nb_id long, repo_id long").write.parquet(f"{folder}/notebook_index.parquet")
    return folder, {(p, source, when[0], len(data), hashlib.sha256(data).hexdigest()) for p, (when, source, data) in expected.items()}
