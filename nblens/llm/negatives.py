"""Hard negatives for contrastive training: rows of other labels that score nearly like positives.

Scores are inner products of vectors scaled to whole numbers, so they are exact and ties are real.
Anchors meet all rows in blocks.  Within a block a threshold join finds the pairs that reach an
anchor's threshold:

* Dimensions are ordered by weight, and the inverted index leaves out a row's leading ones as long
  as their norm alone can't lift any anchor to its threshold.
* Partial scores are added up over the indexed dimensions, from the weightiest on, and rows are
  dropped once the norms of what remains can't make up the difference.
* The first threshold lies near the top of an anchor's windows.  It is lowered, for the anchors
  that need it, until every window is full or wholly searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nblens.sources.store import stored

SHARD_ROWS = 16_384
ANCHOR_ROWS = 4_096
AT_ONCE = 64
CHUNK = 8
# How far down from the top of its windows to their bottom an anchor's threshold goes, step by step.
DEPTHS = (1 / 8, 1 / 4, 1 / 2, 1)
ROUNDING = 1 + 1e-9


class Vectors(NamedTuple):
    """Rows of a block; vectors hold whole numbers."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _norms_before(vectors: np.ndarray) -> np.ndarray:
    """For each vector the norm of its dimensions before each chunk, and of all at the end."""
    sums = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], CHUNK), axis=1)
    return np.sqrt(np.cumsum(np.pad(sums, ((0, 0), (1, 0))), axis=1)) * ROUNDING


def reaching(queries: np.ndarray, floors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (query, row, score) with a score of at least the query's floor."""
    weight = np.argsort((rows**2).sum(axis=0))
    queries, rows = queries[:, weight], rows[:, weight]
    asked, own = _norms_before(queries), _norms_before(rows)
    chunks = own.shape[1] - 1
    reach = np.full(chunks + 1, np.inf)  # by how much of a floor a leading part can lift a row of norm 1
    if (floors > 0).all():
        reach = (asked / floors[:, None]).max(axis=0)
    left_out = np.array([(own[:, c] * reach[c] < 1) if np.isfinite(reach[c]) else own[:, c] < 0
                         for c in range(1, chunks + 1)]).sum(axis=0)
    number = np.argsort(left_out, kind="stable")  # so that each chunk's posting lists are the first rows
    rows, own, left_out = rows[number], own[number], left_out[number]
    partial = np.zeros((len(queries), len(rows)))
    for c in reversed(range(chunks)):
        listed = int(np.searchsorted(left_out, c, "right"))
        part = slice(c * CHUNK, (c + 1) * CHUNK)
        partial[:, :listed] += queries[:, part] @ rows[:listed, part].T
        alive = np.ones(len(rows), dtype=bool)
        alive[:listed] = (partial[:, :listed] + asked[:, c, None] * own[:listed, c] >= floors[:, None]).any(axis=0)
        if 2 * alive.sum() < len(rows):
            rows, own, left_out, number = rows[alive], own[alive], left_out[alive], number[alive]
            partial = partial[:, alive]
    rest = asked[:, left_out] * own[np.arange(len(own)), left_out]
    query, row = np.nonzero(partial + rest >= floors[:, None])
    score = partial[query, row]
    for c in np.unique(left_out[row]):
        these, lead = left_out[row] == c, slice(0, c * CHUNK)
        score[these] += np.einsum("nd,nd->n", queries[query[these], lead], rows[row[these], lead])
    good = score >= floors[query]
    return query[good], number[row[good]], score[good]


def _firsts(query: np.ndarray, inside: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` marked entries of each query in a list sorted by query, and how many each has."""
    at = np.flatnonzero(inside)
    own = query[at]
    return at[np.arange(len(at)) - np.searchsorted(own, own) < k], own


def fill_windows(anchors: Vectors, low: np.ndarray, high: np.ndarray, rows: Vectors, same_label: bool,
                 k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, window, row, score) of the ``k`` best rows in each window of scores of each anchor.

    ``low`` and ``high`` have a line for each anchor.  Ties go to smaller ids.
    """
    reach = np.linalg.norm(anchors.vectors, axis=1) * np.linalg.norm(rows.vectors, axis=1).max() * ROUNDING
    real = low <= high
    top = np.minimum(np.where(real, high, -np.inf).max(axis=1), reach)
    bottom = np.maximum(np.where(real, low, np.inf).min(axis=1), -reach)
    left = np.flatnonzero(top >= bottom)
    for depth in DEPTHS:
        if not len(left):
            return
        floors = (bottom if depth == 1 else top - depth * (top - bottom))[left]
        query, row, score = reaching(anchors.vectors[left], floors, rows.vectors)
        fits = ((rows.labels[row] == anchors.labels[left][query]) == same_label) & (rows.ids[row] != anchors.ids[left][query])
        query, row, score = query[fits], row[fits], score[fits]
        order = np.lexsort((rows.ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        found, full = [], np.ones(len(left), dtype=bool)
        for w in range(low.shape[1]):
            chosen, own = _firsts(query, (score >= low[left, w][query]) & (score <= high[left, w][query]), k)
            found.append((np.full(len(chosen), w), chosen))
            full &= ~real[left, w] | (floors <= low[left, w]) | (np.bincount(own, minlength=len(left)) >= k)
        full |= depth == 1
        window, chosen = (np.concatenate(x) for x in zip(*found, strict=True))
        done = full[query[chosen]]
        window, chosen = window[done], chosen[done]
        yield left[query[chosen]], window, row[chosen], score[chosen]
        left = left[~full]


def _vectors(table: pa.Table, scale: float) -> Vectors:
    table = table.combine_chunks()
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return Vectors(table["vec_id"].to_numpy(), table["label"].to_numpy(), np.floor(flat * scale).reshape(len(table), -1))


def _best_rows(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int, scale: float) -> DataFrame:
    """``anchor_id, window, rank, vec_id, score``: the ``k`` best rows in each of the anchors' ``windows``."""
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-anchors.count() // ANCHOR_ROWS))

    def spread(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return table.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"),
                                  other: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))})

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if len(left) and len(right):
            windows = left["windows"].to_pylist()
            own, among = _vectors(left, scale), _vectors(right, scale)
            width = max(map(len, windows))
            low, high = (np.array([[x[side] for x in w] + [empty] * (width - len(w)) for w in windows])
                         for side, empty in (("low", np.inf), ("high", -np.inf)))
            for at in range(0, len(left), AT_ONCE):
                part = slice(at, at + AT_ONCE)
                some = Vectors(*(x[part] for x in own))
                for anchor, window, row, score in fill_windows(some, low[part], high[part], among, same_label, k):
                    out.append((some.ids[anchor], window, among.ids[row], score.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] or [np.zeros(0, dtype=np.int64)] * 4
        return pa.table([pa.array(x, pa.int64()) for x in columns], names=["anchor_id", "window", "vec_id", "score"])

    keys = ["dims", "block", "shard"]
    found = (spread(anchors, "block", blocks, "shard", shards).groupBy(*keys)
             .cogroup(spread(rows, "shard", shards, "block", blocks).groupBy(*keys))
             .applyInArrow(search, "anchor_id long, window long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def usable(vectors: DataFrame, scale: float) -> DataFrame:
    """``vec_id, label, vector, dims`` of rows with an id, a label and finite numbers only."""
    vector = F.col("embedding").cast("array<double>")
    norm2 = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)  # null or not finite if any number is
    rows = vectors.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("own"),
                          norm2.alias("norm2"))
    good = F.col("vec_id").isNotNull() & F.col("own.label").isNotNull() & (F.col("norm2") * scale**2 < 2.0**62)
    rows = rows.where(good & (F.size("own.vector") > 0)).groupBy("vec_id").agg(F.min("own").alias("own"))
    return rows.select("vec_id", "own.*", F.size("own.vector").alias("dims"))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80,
         high_percent: int = 100, scale: float = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; components become ``floor(scale * x)`` and scores
    are inner products, exact below 2^53.  An anchor's positives are the best other rows of its label.
    For each of them come the best rows of other labels that score from ``low_percent`` to
    ``high_percent`` % of the positive; ties go to smaller ids.  A positive with a negative score has
    no such rows.

    Rows without an id or label, and vectors that are null, empty, or hold nulls, numbers that aren't
    finite or ones too large for scores of 64 bits, take no part.  Of rows with the same id the one
    with the smallest label and vector counts.  Vectors meet only those of equal length.
    """
    rows = stored(usable(vectors, scale), "labelled-vectors")
    anchors = rows.where(is_anchor)
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = stored(_best_rows(anchors.withColumn("windows", everything), rows, True, positives, scale)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                          (F.col("rank") - 1).cast("long").alias("window")), "positives")
    low = F.ceil(F.col("positive_score") * low_percent / 100).cast("double")
    high = F.floor(F.col("positive_score") * high_percent / 100).cast("double")
    windows = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
        "window", low.alias("low"), high.alias("high")))).alias("windows"))
    asked = stored(anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "score-windows")
    found = _best_rows(asked, rows, False, negatives, scale)
    return found.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
