"""Near-duplicate documents by SimHash, found with the general pigeonhole principle.

The 64 bits of a fingerprint are grouped into parts of correlated bits.  Two fingerprints that
differ in at most ``distance`` bits differ in at most t(i) bits of some part i whenever the
thresholds t(i) add up to distance - parts + 1 (a threshold of -1 skips its part).  Dynamic
programming picks the thresholds with the fewest expected probes and candidates for the measured
bits, and the cheapest number of parts; each fingerprint then probes its parts' values within
those thresholds, and every candidate pair is verified over all bits.

Pairs are formed between distinct fingerprints only, so copies cost nothing, and a fingerprint
has at most 43,744 others within three bits: links grow in proportion to the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nblens.llm.words import pieces
from nblens.operators.components import connected_components
from nblens.sources.store import stored

BITS = 64
SEED = 42
# A verified candidate costs about this share of a probe, which is shuffled.
CANDIDATE_COST = 0.2


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of all ``shingle``-word runs of a text in lower case (A-Z only), repeats included."""
    votes, total, carry = np.zeros(BITS, dtype=np.int64), 0, []
    for piece in pieces(np.frombuffer((text or "").encode(), dtype=np.uint8)):
        words = carry + piece.tobytes().lower().split()
        runs = list(map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)))
        if runs:
            hashes = np.fromiter((xxh64_intdigest(x, SEED) for x in runs), dtype="<u8", count=len(runs))
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            votes += bits.sum(axis=0, dtype=np.int64)
            total += len(runs)
        carry = words[-(shingle - 1):] if shingle > 1 else []
    if not total:
        return xxh64_intdigest(b" ".join(carry), SEED) if carry else 0
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, tie, fingerprint`` per row; ``tie`` is a hash of the text.

    A text without words, null or empty, has fingerprint zero.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch["text"]),
                                dtype=np.uint64, count=len(batch)).view(np.int64)
            yield pa.record_batch([batch["doc_id"], batch["tie"], pa.array(found)],
                                  names=["doc_id", "tie", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("tie"), "text").mapInArrow(
        compute, f"doc_id {kind}, tie long, fingerprint long")


def bit_moments(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for each two bits how often both are set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch["fingerprint"].to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            rows, both = rows + len(bits), both + bits.T @ bits
        values = np.append(both.ravel(), rows).astype(np.int64)
        yield pa.record_batch([pa.array(np.arange(len(values))), pa.array(values)], names=["at", "value"])

    sums = prints.select("fingerprint").mapInArrow(count, "at long, value long").groupBy("at").agg(F.sum("value"))
    values = np.array([v for _, v in sorted(map(tuple, sums.collect()))], dtype=float)
    if not len(values):
        return 0, np.zeros((BITS, BITS))
    return int(values[-1]), values[:-1].reshape(BITS, BITS)


def correlated_parts(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of near-equal size, each grown by the bit most correlated with it."""
    share = both / max(rows, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    tied = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        group: list[int] = []
        for _ in range(len(free) // (parts - k)):
            near = tied[group] if group else tied
            group.append(max(sorted(free), key=lambda b, near=near: near[:, b].sum()))
            free.remove(group[-1])
        groups.append(group)
    return groups


def _costs(rows: int, differ: np.ndarray, distance: int) -> list[float]:
    """Expected probes and candidates of a part at thresholds -1 to ``distance``."""
    chance = np.zeros(len(differ) + 1)  # of two fingerprints differing in so many of the part's bits
    chance[0] = 1
    for p in differ:
        chance[1:], chance[0] = chance[1:] * (1 - p) + chance[:-1] * p, chance[0] * (1 - p)
    probes = [sum(comb(len(differ), k) for k in range(t + 1)) for t in range(distance + 1)]
    return [0.0] + [rows * n + CANDIDATE_COST * rows**2 / 2 * chance[: t + 1].sum() for t, n in enumerate(probes)]


def thresholds(rows: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The cheapest parts with their thresholds, as (bits, threshold); skipped parts are left out."""
    p = np.diag(both) / max(rows, 1)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(2, distance + 2):
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}  # by the sum of (threshold + 1)
        for bits in correlated_parts(rows, both, parts):
            costs, longer = _costs(rows, 2 * p[bits] * (1 - p[bits]), distance), {}
            for spent, (cost, chosen) in plans.items():
                for t in range(-1, distance - spent + 1):
                    new = (cost + costs[t + 1], [*chosen, (bits, t)])
                    longer[spent + t + 1] = min(longer.get(spent + t + 1, (np.inf, [])), new, key=lambda x: x[0])
            plans = longer
        best = min(best, plans[distance + 1], key=lambda x: x[0])
    return [(bits, t) for bits, t in best[1] if t >= 0]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``src < dst`` for every two distinct fingerprints that differ in at most ``distance`` bits.

    ``prints`` holds distinct values in ``fingerprint`` and is read several times.
    """
    if distance < 1:
        return prints.select(F.col("fingerprint").alias("src"), F.col("fingerprint").alias("dst")).limit(0)
    index, probes = [], []
    for k, (bits, threshold) in enumerate(thresholds(*bit_moments(prints), distance)):
        flips = [sum(1 << b for b in c) for n in range(threshold + 1) for c in combinations(bits, n)]
        value = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        index.append(F.struct(F.lit(k).alias("part"), value.alias("value")))
        probes += [F.struct(F.lit(k).alias("part"), value.bitwiseXOR(F.lit(_signed(x))).alias("value")) for x in flips]
    left = prints.select(F.col("fingerprint").alias("src"), F.explode(F.array(*probes)).alias("at"))
    right = prints.select(F.col("fingerprint").alias("dst"), F.explode(F.array(*index)).alias("at"))
    near = (F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance)
    left, right = left.select("src", "at.*"), right.select("dst", "at.*")
    on = (left["part"] == right["part"]) & (left["value"] == right["value"])
    return left.join(right, on & near).select("src", "dst")


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, tie, fingerprint, component_id`` per row of ``documents``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Rows without an id take part,
    and get a null component only where no document they reach has an id.
    """
    rows = stored(fingerprints(documents, shingle), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_pairs(prints, distance)).withColumnRenamed("node", "fingerprint")
    labelled = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = stored(labelled.join(smallest, "root").select("fingerprint", "component_id", "root"), "components")
    return rows.join(components, "fingerprint")


def keep_one_of_each(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates: that of the smallest id.

    Of rows with the same id, or without ids, the one with the smallest text hash stays, and one
    of rows that are equal in both.
    """
    groups = near_duplicates(documents, shingle, distance)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "tie")
    first = stored(groups.groupBy("root").agg(F.min(order).alias("o")).select("o.doc_id", "o.tie"), "kept-ids")
    rows = documents.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    kept = rows.join(first, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("tie")))
    return kept.dropDuplicates(["id", "hash"]).select("doc.*")
