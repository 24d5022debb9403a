"""The most similar sets, exactly: blocks of sets are compared with each other as matrices.

Owners with equal library sets are one set.  Every block of sets meets every other block in a task
of its own, which counts the common libraries of all their pairs at once and passes on only the
nearest sets of each, so the pairs themselves are never rows of a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nblens.sources.store import stored

# Sets that ask for their nearest and sets that they are compared with, in one step of a task.
ASKED_SETS = 1024
OTHER_SETS = 16384
# So many of the asked sets are compared at once, which bounds a task's memory.
SLICE_SETS = 256
# A library in fewer than one of so many pairs is counted pair by pair, others by a matrix product.
RARE_PAIRS = 128


def distinct_sets(owners: DataFrame, k: int) -> DataFrame:
    """``set_id, libraries, logins``: each different library set with its first ``k + 1`` owners.

    ``owners`` has ``owner_login, set_id, libraries``.
    """
    first = Window.partitionBy("set_id").orderBy("owner_login")
    named = owners.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    return named.groupBy("set_id").agg(F.first("libraries").alias("libraries"),
                                       F.array_sort(F.collect_list("owner_login")).alias("logins"))


def common_counts(a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
    """How many elements each list of ``a`` shares with each list of ``b``; no list has one twice."""
    names = a.flatten().unique()
    in_a, in_b = (np.repeat(np.arange(len(x)), x.value_lengths()) for x in (a, b))
    name_a, name_b = (pc.fill_null(pc.index_in(x.flatten(), names), -1).to_numpy() for x in (a, b))
    in_b, name_b = in_b[name_b >= 0], name_b[name_b >= 0]
    count_b = np.bincount(name_b, minlength=len(names))
    often = np.bincount(name_a, minlength=len(names)) * count_b * RARE_PAIRS > len(a) * len(b)
    column = np.cumsum(often) - 1
    has_a, has_b = (np.zeros((len(x), int(often.sum())), dtype=np.float32) for x in (a, b))
    for has, row, name in ((has_a, in_a, name_a), (has_b, in_b, name_b)):
        has[row[often[name]], column[name[often[name]]]] = 1
    common = has_a @ has_b.T

    in_a, name_a = in_a[~often[name_a]], name_a[~often[name_a]]
    in_b, first = in_b[np.argsort(name_b, kind="stable")], np.cumsum(count_b) - count_b
    times = count_b[name_a]
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    np.add.at(common, (np.repeat(in_a, times), in_b[np.repeat(first[name_a], times) + step]), 1)
    return common


def nearest_sets(a: pa.ListArray, b: pa.ListArray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` lists of ``b`` most similar to each of ``a``, earlier ones first among equals: places in both, similarity."""
    common = common_counts(a, b)
    sizes = np.add.outer(a.value_lengths().to_numpy(), b.value_lengths().to_numpy())
    similarity = np.divide(common, sizes - common, dtype=np.float64)
    last = max(len(b) - k, 0)
    least = np.partition(similarity, last, axis=1)[:, last, None]
    row, other = np.nonzero((similarity >= least) & (similarity > 0))
    found = similarity[row, other]
    order = np.lexsort((other, -found, row))
    row, other, found = row[order], other[order], found[order]
    near = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[near], other[near], found[near]


def _blocks(sets: DataFrame, n: int) -> DataFrame:
    """``set_id, libraries`` of all sets as arrays in ``n`` rows, each by the sets' first owners."""
    facts = F.struct(F.col("logins")[0].alias("login"), "set_id", "libraries")
    blocks = sets.groupBy(F.pmod(F.xxhash64("set_id"), F.lit(n)).alias("block")).agg(F.sort_array(F.collect_list(facts)).alias("sets"))
    return blocks.select("sets.set_id", "sets.libraries")


def similar_sets(sets: DataFrame, k: int) -> DataFrame:
    """``set_id, other_id, similarity``: at least the ``k`` most similar sets of each set, itself included.

    Among equally similar sets, those whose first owner comes first are kept.
    """
    total, cores = sets.count(), sets.sparkSession.sparkContext.defaultParallelism
    n_asked, n_others = (max(1, -(-total // size)) for size in (ASKED_SETS, OTHER_SETS))
    asked = _blocks(sets, n_asked).repartition(min(n_asked, cores))
    others = _blocks(sets, n_others).repartition(n_others).toDF("other_id", "others")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, libraries, other_ids, others in zip(*(batch[c] for c in range(4)), strict=True):
                for at in range(0, len(ids), SLICE_SETS):
                    row, other, found = nearest_sets(libraries.values[at:at + SLICE_SETS], others.values, k)
                    yield pa.record_batch([ids.values.take(pa.array(row + at)), other_ids.values.take(pa.array(other)),
                                           pa.array(found)], names=["set_id", "other_id", "similarity"])

    # Spark pairs the partitions of both sides, so neither has to fit into one task.
    return asked.crossJoin(others.hint("shuffle_replicate_nl")).mapInArrow(
        compare, "set_id string, other_id string, similarity double")


def _nearest_owners(pairs: DataFrame, sets: DataFrame, k: int) -> DataFrame:
    """``set_id, near``: the first ``k + 1`` owners by similarity, then login, of each set's partners.

    Each partner has an owner that comes before all owners of later ones, so ``k + 1`` partners are enough.
    """
    named = pairs.join(sets.select(F.col("set_id").alias("other_id"), "logins"), "other_id")
    order = Window.partitionBy("set_id").orderBy(F.desc("similarity"), F.col("logins")[0])
    best = named.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    owners = F.transform("logins", lambda login: F.struct((-F.col("similarity")).alias("far"), login.alias("login")))
    return best.groupBy("set_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list(owners))), 1, k + 1).alias("near"))


def similar_owners(profile: DataFrame, k: int = 5) -> DataFrame:
    """``owner_login, rank, other_login, similarity``: the ``k`` owners whose library sets are most alike.

    ``profile`` has a row for each ``owner_login`` and ``library``.  Similarity is the number of
    common libraries by that of all libraries of both; ties go to the smaller login.  Owners who
    share no library with anyone have no rows.
    """
    owners = profile.groupBy("owner_login").agg(F.sort_array(F.collect_set("library")).alias("libraries"))
    owners = stored(owners.withColumn("set_id", F.md5(F.to_json("libraries"))), "owner-libraries")
    sets = stored(distinct_sets(owners, k), "library-sets")
    near = _nearest_owners(similar_sets(sets, k + 1), sets, k)
    others = F.slice(F.filter("near", lambda x: x["login"] != F.col("owner_login")), 1, k)
    return (owners.select("owner_login", "set_id").join(near, "set_id")
            .select("owner_login", F.posexplode(others).alias("place", "other"))
            .select("owner_login", (F.col("place") + 1).cast("int").alias("rank"),
                    F.col("other.login").alias("other_login"), (-F.col("other.far")).alias("similarity")))
