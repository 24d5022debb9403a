"""Substring deduplication: words in passages that also stand earlier in the corpus are removed.

Every window of ``WINDOW`` words gets a Rabin-Karp hash.  Windows of equal words meet in one
bucket, where all but the earliest are found; neighbouring ones merge into intervals of words,
which are cut out of the texts.  Windows are judged on the input, not on what removal leaves.

Hashes make up most of what is shuffled.  Each task first drops the windows that repeat an
earlier one among its own documents, so a passage that fills the corpus reaches its bucket
once per task.  A bucket is chosen by the smallest hash of the five-word runs in a window,
which neighbouring windows mostly share, so that they travel as stretches of hashes.  Windows
around a frequent run would fill one bucket; they are spread over all by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nblens.llm.words import Powers, mix, text_bytes, word_bounds, word_values
from nblens.sources.store import stored

WINDOW = 20
ANCHOR = 5
SLICE_WORDS = 1_500_000
BUCKETS_PER_PARTITION = 4
LAST_ID = (1 << 63) - 1
# A run is frequent from this part of an even bucket on; runs of fewer windows in a slice aren't counted there.
FREQUENT_PART = 8
LEAST_IN_SLICE = 64

_WORDS = Powers(0xD1342543DE82EF95)


def _lengths_to_index(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(lengths)), lengths)


def _stretches(doc: np.ndarray, start: np.ndarray, key: np.ndarray | None = None) -> np.ndarray:
    """Where a new stretch begins: another document or key, or a start that doesn't follow the last."""
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    if key is not None:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = np.minimum(values[:-step], values[step:]), have + step
    return values


STRETCHES = ("bucket int, known boolean, ids array<long>, ties array<long>, doc array<int>, start array<int>, "
             "count array<int>, hashes binary")


def _row(bucket: int, ids: np.ndarray, ties: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray,
         hashes: np.ndarray | None) -> dict:
    own, doc = np.unique(doc, return_inverse=True)
    return {"bucket": bucket, "known": hashes is None, "ids": ids[own], "ties": ties[own], "doc": doc.astype(np.int32),
            "start": start.astype(np.int32), "count": count.astype(np.int32),
            "hashes": b"" if hashes is None else hashes.tobytes()}


class Windows(NamedTuple):
    """The windows of some documents in order, and whether each repeats an earlier one among them."""

    ids: np.ndarray
    ties: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    hashes: np.ndarray
    anchors: np.ndarray
    repeated: np.ndarray


def slice_windows(ids: np.ndarray, ties: np.ndarray, values: list[np.ndarray], window: int) -> Windows | None:
    order = np.lexsort((ties, ids))
    ids, ties, values = ids[order], ties[order], [values[i] for i in order]
    lengths = np.array([len(v) for v in values])
    lengths[1:][(ids[1:] == ids[:-1]) & (ties[1:] == ties[:-1])] = 0  # the same document again
    words = np.concatenate([v[:n] for v, n in zip(values, lengths, strict=True)])
    n_windows = np.maximum(lengths - window + 1, 0)
    doc = _lengths_to_index(n_windows)
    if not len(doc):
        return None
    start = np.arange(len(doc)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    at = start + (np.cumsum(lengths) - lengths)[doc]
    sums = _WORDS.prefix(words)
    hashes = mix(_WORDS.stretch(sums, at, at + window))
    run = min(ANCHOR, window)
    runs = np.arange(len(words) - run + 1)
    anchors = _smallest(mix(_WORDS.stretch(sums, runs, runs + run)), window - run + 1)[at]

    by_hash = np.argsort(hashes, kind="stable")
    repeated = np.zeros(len(hashes), dtype=bool)
    repeated[by_hash[1:]] = hashes[by_hash[1:]] == hashes[by_hash[:-1]]
    return Windows(ids, ties, doc, start, hashes, anchors, repeated)


def slice_rows(windows: Windows, buckets: int, frequent: np.ndarray) -> Iterator[dict]:
    """Windows by bucket; those that repeat an earlier one here are known repeats."""
    ids, ties, doc, start, hashes, anchors, repeated = windows
    if repeated.any():
        d, s = doc[repeated], start[repeated]
        first = _stretches(d, s)
        count = np.diff(np.append(first, len(d)))
        yield _row(int(ids[0] % buckets), ids, ties, d[first], s[first], count, None)

    doc, start, hashes = doc[~repeated], start[~repeated], hashes[~repeated]
    anchors = anchors[~repeated]
    bucket = (np.where(np.isin(anchors, frequent), hashes, anchors) % np.uint64(buckets)).astype(np.int64)
    by_bucket = np.argsort(bucket, kind="stable")
    doc, start, hashes, bucket = doc[by_bucket], start[by_bucket], hashes[by_bucket], bucket[by_bucket]
    first = _stretches(doc, start, bucket)
    count = np.diff(np.append(first, len(doc)))
    cuts = np.flatnonzero(np.append(True, np.diff(bucket[first]) != 0))
    for a, b in zip(cuts, np.append(cuts[1:], len(first)), strict=True):
        low, high = first[a], first[b] if b < len(first) else len(doc)
        yield _row(int(bucket[low]), ids, ties, doc[first[a:b]], start[first[a:b]], count[a:b], hashes[low:high])


def _slices(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Windows]:
    ids, ties, values, words = [], [], [], 0

    def windows() -> Iterator[Windows]:
        found = slice_windows(np.array(ids, dtype=np.int64), np.array(ties, dtype=np.int64), values, window)
        if found:
            yield found

    for batch in batches:
        raw, bounds = text_bytes(batch["text"])
        for i, (key, tie) in enumerate(zip(batch["id"].to_pylist(), batch["tie"].to_pylist(), strict=True)):
            values.append(word_values(raw[bounds[i]:bounds[i + 1]]))
            ids.append(key)
            ties.append(tie)
            words += len(values[-1])
            if words >= SLICE_WORDS:
                yield from windows()
                ids, ties, values, words = [], [], [], 0
    if ids:
        yield from windows()


def _window_rows(window: int, buckets: int, frequent: np.ndarray):
    schema = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), ("ids", pa.list_(pa.int64())),
                        ("ties", pa.list_(pa.int64())), ("doc", pa.list_(pa.int32())), ("start", pa.list_(pa.int32())),
                        ("count", pa.list_(pa.int32())), ("hashes", pa.binary())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in _slices(batches, window):
            rows: list[dict] = []
            for row in slice_rows(windows, buckets, frequent):
                rows.append(row)
                if len(rows) == 256:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return compute


def frequent_anchors(rows: DataFrame, window: int, buckets: int) -> np.ndarray:
    """Runs of words that would bring a large part of a bucket's windows on their own, at most a few per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in _slices(batches, window):
            anchors, n = np.unique(windows.anchors[~windows.repeated], return_counts=True)
            often = n >= LEAST_IN_SLICE
            yield pa.record_batch([pa.array([None, *anchors[often].view(np.int64).tolist()], pa.int64()),
                                   pa.array([int(n.sum()), *n[often].tolist()], pa.int64())], names=["anchor", "n"])

    counts = stored(rows.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")), "anchors")
    total = counts.where(F.col("anchor").isNull()).first()
    if total is None:
        return np.zeros(0, dtype=np.uint64)
    found = counts.where(F.col("anchor").isNotNull() & (F.col("n") * FREQUENT_PART * buckets > total["n"]))
    return np.array([r["anchor"] for r in found.collect()], dtype=np.int64).view(np.uint64)


def _later_windows(table: pa.Table) -> pa.Table:
    """Stretches of windows in one bucket whose words also start earlier."""
    ids, ties, starts, counts, found = [], [], [], [], []
    hashes, offsets = [], []
    for row in table.to_batches():
        for i in range(len(row)):
            doc, start, count = (row[c][i].values.to_numpy() for c in ("doc", "start", "count"))
            own_ids, own_ties = row["ids"][i].values.to_numpy()[doc], row["ties"][i].values.to_numpy()[doc]
            if row["known"][i].as_py():
                found.append((own_ids, own_ties, start, count))
                continue
            stretch = _lengths_to_index(count)
            within = np.arange(len(stretch)) - np.repeat(np.cumsum(count) - count, count)
            hashes.append(np.frombuffer(row["hashes"][i].as_buffer(), dtype=np.uint64))
            offsets.append(len(stretch))
            ids.append(own_ids[stretch])
            ties.append(own_ties[stretch])
            starts.append(start[stretch] + within.astype(np.int32))
    if hashes:
        value, key, tie, start = (np.concatenate(x) for x in (hashes, ids, ties, starts))
        order = np.argsort(value)
        same = value[order[1:]] == value[order[:-1]]
        twice = order[np.append(same, False) | np.append(False, same)]
        value, key, tie, start = value[twice], key[twice], tie[twice], start[twice]
        order = np.lexsort((start, tie, key, value))
        value, key, tie, start = value[order], key[order], tie[order], start[order]
        if len(value):
            first = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
            of = np.repeat(first, np.diff(np.append(first, len(value))))
            later = (key != key[of]) | (tie != tie[of]) | (start != start[of])
            key, tie, start = key[later], tie[later], start[later]
            order = np.lexsort((start, tie, key))
            key, tie, start = key[order], tie[order], start[order]
            first = _stretches(key, start, tie)
            counts = np.diff(np.append(first, len(key)))
            found.append((key[first], tie[first], start[first], counts))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0)] * 4
    return pa.table([pa.array(c.astype(t)) for c, t in zip(columns, ("i8", "i8", "i4", "i4"), strict=True)],
                    names=["id", "tie", "start", "count"])


def repeated_windows(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``id, tie, windows``: per document the windows, as (start, count), whose words also start earlier.

    ``id`` is ``doc_id`` with the largest long for null, ``tie`` a hash of the text.  Earlier means
    a smaller (id, tie), or an earlier word of the same document.
    """
    buckets = BUCKETS_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = keyed(documents).select("id", "tie", "text")
    rows = texts.mapInArrow(_window_rows(window, buckets, frequent_anchors(texts, window, buckets)), STRETCHES)
    later = rows.groupBy("bucket").applyInArrow(_later_windows, "id long, tie long, start int, count int")
    return later.groupBy("id", "tie").agg(F.collect_list(F.struct("start", "count")).alias("windows"))


def keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.struct("*").alias("doc"), F.coalesce("doc_id", F.lit(LAST_ID)).cast("long").alias("id"),
                            F.xxhash64("text").alias("tie"), "text")


def cut_words(raw: np.ndarray, first: np.ndarray, count: np.ndarray, window: int) -> tuple[bytes, int, int]:
    """A text without the words that its repeated windows cover, its words, and how many are gone.

    A removed word takes the spaces after it along; everything else stays as it is.
    """
    start, _ = word_bounds(raw)
    edges = np.zeros(len(start) + 1, dtype=np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + count + window - 1, -1)
    gone = np.cumsum(edges[:-1]) > 0
    if not gone.any():
        return raw.tobytes(), len(start), 0
    keep = np.repeat(np.append(True, ~gone), np.diff(np.concatenate(([0], start, [len(raw)]))))
    return raw[keep].tobytes(), len(start), int(gone.sum())


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each row as ``doc``, its remaining ``kept_text``, ``n_words`` and ``n_removed``.

    No row is dropped: a text that only repeats others becomes empty, a null text stays null.
    Rows that repeat both id and text are one document and keep the same words.
    """
    @F.arrow_udf("kept string, n_words long, n_removed long")
    def cut(text: pa.Array, windows: pa.Array) -> pa.Array:
        raw, bounds = text_bytes(text)
        kept, words, removed = [], [], []
        for i, (known, stretches) in enumerate(zip(text.is_valid(), windows, strict=True)):
            pairs = stretches.values.flatten() if stretches.is_valid else [pa.array([], pa.int32())] * 2
            new, n, gone = cut_words(raw[bounds[i]:bounds[i + 1]], *(p.to_numpy().astype(np.int64) for p in pairs),
                                     window)
            kept.append(new.decode() if known.as_py() else None)
            words.append(n)
            removed.append(gone)
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(words, pa.int64()),
                                           pa.array(removed, pa.int64())], names=["kept", "n_words", "n_removed"])

    found = repeated_windows(documents, window)
    rows = keyed(documents).drop("text").join(found, ["id", "tie"], "left")
    return (rows.select("doc", cut(F.col("doc.text"), F.col("windows")).alias("cut"))
            .select("doc", F.col("cut.kept").alias("kept_text"), "cut.n_words", "cut.n_removed"))


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with the repeated words cut out of ``text``; an ``n_chars`` column follows."""
    new = {"text": F.col("kept_text")}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.length("kept_text").cast(documents.schema["n_chars"].dataType)
    return remove_repeats(documents, window).select(
        *(new.get(c, F.col("doc")[c]).alias(c) for c in documents.columns))
