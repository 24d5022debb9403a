"""Best-fit packing of token sequences by minimum bin slack.

The fullest sequence that the remaining lengths allow is found by subset sums over a bitset, is
taken as often as there are pieces for it, and the search goes on with what is left.  Only how
many pieces have each length matters for that, so the plan is made from a table of at most
``capacity`` counts.  Pieces then find their places by their number among those of equal length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nblens.sources.store import stored

CAPACITY = 1024
# Pieces of one length are numbered in so many groups side by side.
GROUPS = 4096


def cut_pieces(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids`` from ``doc_id, ids``: whole documents where they fit.

    A longer one is cut into pieces of ``capacity`` ids, of which the first may be shorter.
    """
    n = F.floor(F.octet_length("ids") / 4)
    rows = documents.select("doc_id", "ids", n.alias("n")).where("n > 0")
    first = (F.col("n") - 1) % capacity + 1
    rows = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / capacity).cast("int") - 1)))
    start = F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * capacity).cast("long")
    length = F.when(F.col("piece") == 0, first).otherwise(F.lit(capacity)).cast("long")
    rows = rows.withColumns({"start": start, "length": length})
    ids = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return rows.select("doc_id", "piece", "start", "length", ids.alias("ids"))


class Filling(NamedTuple):
    """Sequences of equal make-up: how many, and the lengths in each, in order."""

    times: int
    lengths: list[int]


def fullest(counts: np.ndarray, space: int) -> list[int]:
    """Lengths, as many of each as ``counts`` has at most, with the largest sum up to ``space``."""
    reach, taken, mask = 1, [], (1 << (space + 1)) - 1
    for length in np.flatnonzero(counts[: space + 1])[::-1].tolist():
        left, lot = min(int(counts[length]), space // length), 1
        while left and not reach >> space:
            lot = min(lot, left)
            taken.append((length, lot, reach))
            reach |= (reach << (length * lot)) & mask
            left, lot = left - lot, lot * 2
        if reach >> space:
            break
    total, found = reach.bit_length() - 1, []
    for length, lot, before in reversed(taken):
        if not before >> total & 1:
            total -= length * lot
            found += [length] * lot
    return found


def fill(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Sequences that hold ``counts[n]`` pieces of each length n, each filled as far as possible."""
    counts, plan = counts.copy(), []
    for largest in range(capacity, 0, -1):
        while counts[largest]:
            counts[largest] -= 1
            lengths = [largest, *sorted(fullest(counts, capacity - largest), reverse=True)]
            counts[largest] += 1
            kinds, each = np.unique(lengths, return_counts=True)
            times = int((counts[kinds] // each).min())
            counts[kinds] -= times * each
            plan.append(Filling(times, lengths))
    return plan


def places(plan: list[Filling]) -> dict[str, np.ndarray]:
    """For each length in turn, which numbers of its pieces go to which sequences and offsets."""
    rows, given, sequence = [], {}, 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            number = given.get(length, 0)
            rows.append((length, number, sequence, offset))
            given[length], offset = number + times, offset + length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return dict(zip(("length", "number", "sequence", "offset"), table.T, strict=True))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``capacity`` as the method finds.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns come along, through one
    shuffle.  Equal rows are interchangeable, and no row may be missing a length.
    """
    columns = pieces.columns
    group = F.pmod(F.xxhash64(*[c for c in columns if c != "length"]), F.lit(GROUPS)).cast("int")
    rows = stored(pieces.select(F.struct("*").alias("piece"), F.col("length").cast("int").alias("size"),
                                group.alias("group")), "pieces")
    groups = stored(rows.groupBy("size", "group").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for size, n in groups.groupBy("size").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        counts[size] = n
    plan = places(fill(counts, capacity))
    span = int(counts.max()) + 1
    keys = plan["length"] * span + plan["number"]

    @F.arrow_udf("sequence_id long, offset long")
    def place(size: pa.Array, number: pa.Array) -> pa.Array:
        number = number.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, size.to_numpy(zero_copy_only=False).astype(np.int64) * span + number, "right") - 1
        return pa.StructArray.from_arrays([pa.array(plan["sequence"][at] + number - plan["number"][at]),
                                           pa.array(plan["offset"][at])], names=["sequence_id", "offset"])

    before = F.sum("n").over(Window.partitionBy("size").orderBy("group")) - F.col("n")
    firsts = groups.select("size", "group", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("size", "group").orderBy(F.xxhash64("piece"))) - 1
    numbered = rows.withColumn("within", within).join(firsts, ["size", "group"])
    placed = numbered.select("piece", place("size", F.col("before") + F.col("within")).alias("at"))
    return placed.select(*(F.col("piece")[c].alias(c) for c in columns), "at.sequence_id", "at.offset")
