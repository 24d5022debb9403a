"""Compact files of token ids: canonical Huffman codes of limited length, in independent blocks.

A token folder holds two Parquet datasets.  ``codes`` has the code length of every id that occurs
(``id, bits``); codes are canonical, so lengths are all a reader needs.  ``blocks`` has one row per
block, in the order of the documents: the range ``part`` and the number ``block`` in it, the
documents' ids and token counts, the number of ids before the block in its part, the packed codes,
and the bit offset of every ``LANE``-th token.  A reader needs no other block to decode one, and
decodes all lanes of a block side by side, one table look-up per token.

Spark's writers and readers move the files, so any store that Spark reaches will do, and a lost
task writes its part again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nblens.llm.tokens import ids_by_byte, with_token_ids
from nblens.sources.store import stored

LANE = 64
BLOCK_TOKENS = 1 << 16
MAX_BITS = 18

BLOCKS = ("part int, block int, doc_ids array<long>, n_tokens array<int>, before long, "
          "lanes array<int>, codes binary")


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Code lengths of up to ``limit`` bits with the smallest total size, by package-merge.

    ``counts`` are positive; there may be at most 2^limit of them.
    """
    n = len(counts)
    if n <= 1:
        return np.ones(n, dtype=np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} ids need codes of more than {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    levels, packages = [], np.zeros(0, dtype=np.int64)
    for _ in range(limit):
        weights = np.concatenate([leaves, packages])
        by_weight = np.argsort(weights, kind="stable")
        levels.append(by_weight < n)
        weights = weights[by_weight]
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    out = np.empty(n, dtype=np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes of ``ids`` from their lengths: shorter first, then by id."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        ids, bits = ids[order].astype(np.int64), bits[order].astype(np.int64)
        self.width = int(bits.max()) if len(bits) else 1
        span = np.left_shift(1, self.width - bits)
        first = np.cumsum(span) - span  # the codes, left-aligned to ``width`` bits
        self.code = np.zeros(int(ids.max()) + 1 if len(ids) else 0, dtype=np.uint32)
        self.bits = np.zeros(len(self.code), dtype=np.int64)
        self.code[ids], self.bits[ids] = first, bits
        # For every ``width`` bits that can come next: the id, and the bits it takes.
        self.next_id = np.zeros(1 << self.width, dtype=np.uint32)
        self.next_bits = np.ones(1 << self.width, dtype=np.int64)
        used = int(span.sum())
        self.next_id[:used], self.next_bits[:used] = np.repeat(ids, span), np.repeat(bits, span)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes of ``ids`` one after the other, and the bit offset of every lane."""
        bits, places, packed = self.bits[ids], np.arange(self.width), []
        for at in range(0, len(ids), BLOCK_TOKENS):
            own = self.code[ids[at:at + BLOCK_TOKENS], None]
            spread = (own >> (self.width - 1 - places).astype(np.uint32)).astype(np.uint8) & 1
            packed.append(spread[places < bits[at:at + BLOCK_TOKENS, None]])
        stream = np.packbits(np.concatenate(packed)) if packed else np.zeros(0, np.uint8)
        return stream.tobytes(), (np.cumsum(bits) - bits)[::LANE]

    def unpack(self, codes: bytes, lanes: np.ndarray, n: int) -> np.ndarray:
        """The first ``n`` ids of a block, decoded from all lanes at once."""
        raw = np.frombuffer(codes + bytes(8), dtype=np.uint8).astype(np.uint32)
        at, found = lanes.astype(np.int64), np.zeros((len(lanes), LANE), dtype="<u4")
        last = len(codes) * 8
        for step in range(LANE):
            byte, shift = at >> 3, at & 7
            ahead = raw[byte] << 24 | raw[byte + 1] << 16 | raw[byte + 2] << 8 | raw[byte + 3]
            key = (ahead << shift.astype(np.uint32)) >> np.uint32(32 - self.width)
            found[:, step] = self.next_id[key]
            at = np.minimum(at + self.next_bits[key], last)  # the last lane may be short
        return found.ravel()[:n]


def _codebook(codes: DataFrame) -> Codebook:
    """The codes, of which there are at most as many as the vocabulary has ids."""
    table = codes.toArrow()
    return Codebook(table["id"].to_numpy(), table["bits"].to_numpy())


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            own = np.bincount(ids_by_byte(ids), minlength=len(total))
            own[: len(total)] += total
            total = own
    ids = np.flatnonzero(total)
    yield pa.record_batch([pa.array(ids), pa.array(total[ids])], names=["id", "n"])


def write_tokens(tokens: DataFrame, path: str) -> None:
    """Write the documents of ``tokens`` (``doc_id, ids``) to the new folder ``path``, by ascending id.

    ``ids`` are in order of their bytes, as ``with_token_ids`` gives them on request.  ``tokens`` is read
    three times, so it should be stored.  Documents without an id come first.
    """
    spark = tokens.sparkSession
    counts = tokens.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = counts.toArrow()
    found = pa.table({"id": counts["id"], "bits": pa.array(code_lengths(counts["n"].to_numpy()))})
    spark.createDataFrame(found).coalesce(1).write.parquet(f"{path}/codes")
    book = spark.sparkContext.broadcast(_codebook(spark.createDataFrame(found)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, before = 0, 0
        doc_ids: list[int | None] = []
        arrays: list[np.ndarray] = []

        def emit() -> pa.RecordBatch:
            ids = np.concatenate(arrays)
            codes, lanes = book.value.pack(ids)
            row = {"part": part, "block": block, "doc_ids": doc_ids, "n_tokens": [len(x) for x in arrays],
                   "before": before, "lanes": lanes, "codes": codes}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                            ("n_tokens", pa.list_(pa.int32())), ("before", pa.int64()), ("lanes", pa.list_(pa.int32())),
                            ("codes", pa.binary())])
        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                own = ids_by_byte(ids)
                if arrays and size + len(own) > BLOCK_TOKENS:
                    yield emit()
                    block, before, size, doc_ids, arrays = block + 1, before + size, 0, [], []
                doc_ids.append(doc_id)
                arrays.append(own)
                size += len(own)
        if arrays:
            yield emit()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = tokens.select("doc_id", "ids").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, BLOCKS).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in a token folder; ``start`` counts the ids before it."""
    book = spark.sparkContext.broadcast(_codebook(spark.read.parquet(f"{path}/codes")))
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("size"))
    first = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    # One row per task that wrote, so it fits every reader.
    blocks = blocks.join(F.broadcast(parts.select("part", first.alias("first"))), "part")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                sizes = batch["n_tokens"][row].values.to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                ids = book.value.unpack(batch["codes"][row].as_py(), batch["lanes"][row].values.to_numpy(),
                                        int(ends[-1]))
                starts = ends - sizes + batch["start"][row].as_py()
                own = [x.tobytes() for x in np.split(ids, ends[:-1])]
                yield pa.record_batch([batch["doc_ids"][row].values, pa.array(starts), pa.array(own, pa.binary())],
                                      names=["doc_id", "start", "ids"])

    return blocks.select("doc_ids", "n_tokens", "lanes", "codes", (F.col("first") + F.col("before")).alias("start")
                         ).mapInArrow(read, "doc_id long, start long, ids binary")


def write_documents(documents: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode whole texts (null counts as empty), end each with ``end_id``, and write them to ``path``."""
    write_tokens(stored(with_token_ids(documents, vocabulary, end_id, by_byte=True), "token-ids"), path)
