"""Near-duplicate documents by MinHash, over sketches that fill in rounds.

A sketch has a fixed number of coordinates.  In each round every shingle of a text falls into one
coordinate at random, which keeps the smallest value that it gets; a text goes on to the next round
while it has empty coordinates, and later rounds only give larger values.  After as many rounds as
there are coordinates, each further round fills one of them with certainty.  So every coordinate
is filled in nearly linear time, and the share of equal coordinates in two sketches keeps as close
to the similarity of the sets as that of independent MinHash values.

Texts that agree in a whole band of coordinates are compared by their full sets of shingles.  With
32 bands of 6, two texts of similarity 0.85 miss each other with a chance of 3 in 10 million.

Only distinct texts are compared, and not all pairs of those that share a band:

* Each bucket first compares a few of its texts with all others, and later rounds, with more of
  them, leave out pairs that links already join.  A large group of near copies is joined after the
  first rounds.
* Each set has a row of bits, each of which tells whether an odd number of its shingles fall there.
  Sets differ in at least as many shingles as their bits do, so most pairs that are too far apart
  are left out by their bits, however many such texts share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nblens.llm.words import Powers, mix, text_bytes, word_values
from nblens.operators.components import connected_components
from nblens.sources.store import stored

SHINGLE = 5
PERCENT = 85
BANDS = 32
BAND = 6
SLICE_WORDS = 200_000
# Texts of a bucket that are compared with all others in the first round, and how their number grows.
LEADERS = 8
GROWTH = 16
# Bits that tell sets apart, in 64-bit numbers.
PARITIES = 8

_EMPTY = np.uint64((1 << 64) - 1)
_STEP = 0x9E3779B97F4A7C15
_WORDS = Powers(0xC2B2AE3D27D4EB4F)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def shingle_sets(values: list[np.ndarray], shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of texts given by the values of their words, with each hash's text number.

    A text with fewer words than a shingle has one hash, of all its words; one without words has none.
    """
    lengths = np.array([len(v) for v in values])
    counts = np.where(lengths < shingle, np.minimum(lengths, 1), lengths - shingle + 1)
    text = np.repeat(np.arange(len(values)), counts)
    ends = np.cumsum(counts)
    start = np.arange(len(text)) + (np.cumsum(lengths) - lengths - ends + counts)[text]
    width = np.minimum(lengths, shingle)[text]
    sums = _WORDS.prefix(np.concatenate(values))
    hashes = mix(_WORDS.stretch(sums, start, start + width) + width.astype(np.uint64))
    for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True):
        hashes[a:b].sort()
    new = np.ones(len(text), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return text[new], hashes[new]


def sketches(text: np.ndarray, hashes: np.ndarray, texts: int, coordinates: int) -> np.ndarray:
    """One row of filled coordinates for each text that has a hash."""
    filled = np.full((texts, coordinates), _EMPTY)
    flat = filled.reshape(-1)
    for turn in range(2 * coordinates):
        if not len(text):
            break
        drawn = mix(hashes + np.uint64(turn * _STEP & (1 << 64) - 1))
        place = (drawn % np.uint64(coordinates)).astype(np.int64) if turn < coordinates else turn - coordinates
        np.minimum.at(flat, text * coordinates + place, np.uint64(turn << 48) | drawn >> np.uint64(16))
        going_on = (filled == _EMPTY).any(axis=1)[text]
        text, hashes = text[going_on], hashes[going_on]
    return filled


def band_keys(filled: np.ndarray, band: int) -> np.ndarray:
    """One value for each band of each sketch; equal only for equal bands at the same place."""
    parts = filled.reshape(len(filled), -1, band)
    keys = np.arange(parts.shape[1], dtype=np.uint64) + np.zeros((len(filled), 1), dtype=np.uint64)
    for k in range(band):
        keys = mix(keys * np.uint64(_STEP) + parts[:, :, k])
    return keys


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows with the word values of their lower-cased texts, in slices of about ``SLICE_WORDS`` words."""
    for batch in batches:
        raw, bounds = text_bytes(batch["text"])
        first, size, values = 0, 0, []
        for i in range(len(batch)):
            values.append(word_values(_LOWER[raw[bounds[i]:bounds[i + 1]]]))
            size += len(values[-1])
            if size >= SLICE_WORDS or i + 1 == len(batch):
                yield batch.slice(first, len(values)), values
                first, size, values = i + 1, 0, []


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)),
                                    pa.array(values.view(np.int64)))


def sketched(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, key, n_shingles, bands`` from ``doc_id, key, text``; texts without words have no bands."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in _slices(batches):
            text, hashes = shingle_sets(values, shingle)
            counts = np.bincount(text, minlength=len(values))
            keys = band_keys(sketches(text, hashes, len(values), BANDS * BAND), BAND)[counts > 0]
            yield pa.record_batch([rows["doc_id"], rows["key"], pa.array(counts),
                                   _lists(keys.reshape(-1), np.where(counts > 0, BANDS, 0))],
                                  names=["doc_id", "key", "n_shingles", "bands"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "key", "text").mapInArrow(
        compute, f"doc_id {kind}, key binary, n_shingles long, bands array<long>")


def parity_bits(text: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """For each text ``PARITIES`` numbers; two sets differ in at least as many hashes as these do in bits."""
    width = 64 * PARITIES
    place = text * width + (hashes % np.uint64(width)).astype(np.int64)
    odd = (np.bincount(place, minlength=texts * width) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.uint64)


def full_sets(texts: DataFrame, shingle: int) -> DataFrame:
    """``key, hashes, bits``: all distinct shingles of each text, and their parity bits."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in _slices(batches):
            text, hashes = shingle_sets(values, shingle)
            bits = parity_bits(text, hashes, len(values))
            yield pa.record_batch([rows["key"], _lists(hashes, np.bincount(text, minlength=len(values))),
                                   _lists(bits, np.full(len(values), PARITIES))], names=["key", "hashes", "bits"])

    return texts.select("key", "text").mapInArrow(compute, "key binary, hashes array<long>, bits array<long>")


def groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``key, root``: texts have the same root when pairs that are alike and share a bucket join them.

    ``members`` has ``bucket, key, n_shingles, size``, where ``size`` counts the bucket's texts.
    Texts are compared in the order of a hash: the first ``LEADERS`` or so of a bucket, then
    ``GROWTH`` times as many, and so on.
    """
    order = F.shiftrightunsigned(F.xxhash64("key"), 11) / F.lit(float(1 << 53))
    turn = F.ceil(F.log(float(GROWTH), F.greatest(order * F.col("size") / LEADERS, F.lit(1.0)))).cast("int")
    members = stored(members.withColumns({"order": order, "turn": turn}), "bucket-members")
    roots = sets.select("key", F.col("key").alias("root"), "bits")
    hashes = sets.select("key", "hashes")
    bits = reduce(add, (F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits")[i])) for i in range(PARITIES)))
    sizes = F.col("n_shingles_a") + F.col("n_shingles")
    tasks = 4 * members.sparkSession.sparkContext.defaultParallelism
    last = members.agg(F.max("turn")).first()[0]
    for k in range(0 if last is None else last + 1):
        rows = members.where(F.col("size") > (LEADERS * GROWTH**(k - 1) if k else 1)).join(roots, "key")
        rows = rows.repartition(tasks)  # few bytes, but much to compute, which adaptive execution would put into one task
        first = rows.where(F.col("turn") == k).select(
            "bucket", *(F.col(c).alias(f"{c}_a") for c in ("key", "n_shingles", "order", "root", "bits")))
        pairs = first.join(rows, "bucket").where(
            (F.col("order_a") <= F.col("order")) & (F.col("key_a") != F.col("key")) & (F.col("root_a") != F.col("root"))
            & (100 * F.least("n_shingles_a", "n_shingles") >= percent * F.greatest("n_shingles_a", "n_shingles"))
            & ((100 + percent) * bits <= (100 - percent) * sizes)
        ).select("key_a", "root_a", "key", "root").distinct().repartition(tasks)
        compared = (pairs.join(hashes.withColumnsRenamed({"key": "key_a", "hashes": "hashes_a"}), "key_a")
                    .join(hashes, "key"))
        common = F.size(F.array_intersect("hashes_a", "hashes"))
        alike = 100 * common >= percent * (F.size("hashes_a") + F.size("hashes") - common)
        joined = connected_components(
            compared.where(alike).select(F.col("root_a").alias("src"), F.col("root").alias("dst")))
        joined = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(joined, "root", "left").select("key", F.coalesce("next", "root").alias("root"), "bits"), "roots")
    return roots.select("key", "root")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per row of ``documents`` (``doc_id, text``).

    A document's set holds its distinct shingles in lower case (A-Z only).  Two documents are linked
    when their sets have at least ``percent`` % of their union in common; ``component_id`` is the
    smallest ``doc_id`` that links lead to, and its document is the one kept.  Documents without
    words are linked with nothing.  Repeated rows are copies of each other.  Rows without an id take
    part; their component is null where no document that they reach has an id.
    """
    documents = documents.select("doc_id", F.unhex(F.md5("text")).alias("key"), "text")
    rows = stored(sketched(documents, shingle), "sketches")
    texts = stored(rows.where("n_shingles > 0").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "distinct-texts")
    buckets = texts.select("key", "n_shingles", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(buckets.join(shared, "bucket"), "shared-buckets")
    # One row of each text that shares a bucket; its id keeps the copies of a text apart.
    wanted = texts.join(members.select("key").distinct(), "key", "left_semi").select("key", "first_id")
    on = (documents["key"] == wanted["key"]) & documents["doc_id"].eqNullSafe(wanted["first_id"])
    sets = stored(full_sets(documents.join(wanted, on, "left_semi").dropDuplicates(["key"]), shingle), "shingle-sets")

    labelled = texts.select("key", "first_id").join(groups(members, sets, percent), "key", "left")
    labelled = stored(labelled.withColumn("root", F.coalesce("root", "key")), "labelled-texts")
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = labelled.join(smallest, "root").select("key", "component_id")
    linked = F.col("n_shingles") > 0
    component = F.when(linked, F.col("component_id")).otherwise(F.col("doc_id"))
    return (rows.select("doc_id", "key", "n_shingles").join(stored(labelled, "components"), "key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))
