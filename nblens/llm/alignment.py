"""Token alignment between two vocabularies over the bytes of each text.

All tokens of both encodings are intervals of the same bytes.  Sorted by where they start, a group
ends where the next start reaches the furthest end so far; within a group every token of one side is
linked with every token of the other.  How many documents link two ids is then counted over the
whole corpus, and each document is measured by the counts of its links.

Counts of frequent pairs go to every task.  A pair is frequent from a share of all links on, so at
most ``FREQUENT_PAIRS`` can be; the others, whose rows are few for each pair, meet in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nblens.llm.tokens import Encoder
from nblens.sources.store import stored

FREQUENT_PAIRS = 1 << 21
SLICE_TOKENS = 200_000
# Groups with more links than this are linked by their distinct ids.
LARGE_GROUP = 4096


class Vocabulary:
    """Encodes texts and knows the bytes of each of its ids."""

    def __init__(self, entries: list[bytes]):
        self.entries = entries
        self.lengths = np.array([len(x) for x in entries], dtype=np.int64)

    def ids(self, text: str) -> np.ndarray | None:
        """Ids of a text with a space in front; None if they don't spell it again."""
        raise NotImplementedError

    def spells(self, ids: list[int], expected: str) -> bool:
        return b"".join(map(self.entries.__getitem__, ids)) == expected.encode()


class ByteLevel(Vocabulary):
    """A byte-level BPE file of the tokenizers library; a text gets a space in front."""

    def __init__(self, path: str):
        self.encoder = Encoder.of(path)
        # Entries spell visible Latin-1 characters as themselves and the other bytes from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        vocabulary = self.encoder.tokenizer.get_vocab()
        entries = [b""] * (max(vocabulary.values()) + 1)
        for entry, number in vocabulary.items():
            entries[number] = bytes(byte_of[c] for c in entry)
        super().__init__(entries)
        # With an entry for every byte and texts taken as they are, nothing can be spelled otherwise.
        self.exact = self.encoder.tokenizer.normalizer is None and {bytes([b]) for b in range(256)} <= set(entries)

    def ids(self, text: str) -> np.ndarray | None:
        ids = np.frombuffer(self.encoder.encode(" " + text), dtype="<u4").astype(np.int64)
        return ids if self.exact or self.spells(ids.tolist(), " " + text) else None


class Pieces(Vocabulary):
    """A sentencepiece model, which itself puts a space in front of a text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        super().__init__([bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                          for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))])

    def ids(self, text: str) -> np.ndarray | None:
        ids = self.model.encode(text)
        return np.array(ids, dtype=np.int64) if self.spells(ids, " " + text) else None


class Groups(NamedTuple):
    """Groups of two token streams over the same bytes: the first token of each side, and how many."""

    first_a: np.ndarray
    n_a: np.ndarray
    first_b: np.ndarray
    n_b: np.ndarray


def coalesce(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Groups:
    """The smallest groups of tokens that cover the same bytes on both sides."""
    ends = np.concatenate([np.cumsum(lengths_a), np.cumsum(lengths_b)])
    starts = ends - np.concatenate([lengths_a, lengths_b])
    side = np.repeat([0, 1], [len(lengths_a), len(lengths_b)])
    order = np.lexsort((side, starts))
    furthest = np.maximum.accumulate(ends[order])
    new = np.ones(len(order), dtype=bool)
    new[1:] = starts[order][1:] >= furthest[:-1]
    group = np.cumsum(new) - 1
    n = int(group[-1]) + 1 if len(group) else 0
    n_b = np.bincount(group, weights=side[order], minlength=n).astype(np.int64)
    n_a = np.bincount(group, minlength=n) - n_b
    return Groups(np.cumsum(n_a) - n_a, n_a, np.cumsum(n_b) - n_b, n_b)


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def linked_ids(a: np.ndarray, b: np.ndarray, groups: Groups, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (document, id in a, id in b) with how often each occurs; ``doc`` numbers each group's document."""
    large = groups.n_a * groups.n_b > LARGE_GROUP
    first_a, n_a, first_b, n_b = (x[~large] for x in groups)
    token_a = np.repeat(first_a, n_a) + _within(n_a)
    width = np.repeat(n_b, n_a)
    token_b = np.repeat(np.repeat(first_b, n_a), width) + _within(width)
    found = [(np.repeat(np.repeat(doc[~large], n_a), width), np.repeat(a[token_a], width), b[token_b],
              np.ones(len(token_b), dtype=np.int64))]
    for g in np.flatnonzero(large):
        ids_a, times_a = np.unique(a[groups.first_a[g]:][:groups.n_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[groups.first_b[g]:][:groups.n_b[g]], return_counts=True)
        found.append((np.full(len(ids_a) * len(ids_b), doc[g]), np.repeat(ids_a, len(ids_b)),
                      np.tile(ids_b, len(ids_a)), np.outer(times_a, times_b).ravel()))
    of, x, y, times = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.argsort((of << 42) | (x << 21) | y)
    of, x, y = of[order], x[order], y[order]
    new = np.ones(len(of), dtype=bool)
    new[1:] = (of[1:] != of[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])
    first = np.flatnonzero(new)
    return of[first], x[first], y[first], np.add.reduceat(times[order], first) if len(first) else times


class Speller:
    """Writes groups as text: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, size_a: int, size_b: int):
        self.of_b = 2 * size_a
        self.words = [b"%d%c" % (i, mark) for n, last in ((size_a, b"|"), (size_b, b";")) for i in range(n)
                      for mark in (b",", last)]

    def spelled(self, a: np.ndarray, b: np.ndarray, groups: Groups) -> np.ndarray:
        """The word of each token, in order of groups, those of side a first."""
        out = np.empty(len(a) + len(b), dtype=np.int64)
        last_a, last_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        last_a[groups.first_a + groups.n_a - 1] = 1
        last_b[groups.first_b + groups.n_b - 1] = 1
        out[np.arange(len(a)) + np.repeat(groups.first_b, groups.n_a)] = 2 * a + last_a
        out[np.arange(len(b)) + np.repeat(groups.first_a + groups.n_a, groups.n_b)] = self.of_b + 2 * b + last_b
        return out

    def digest(self, words: np.ndarray) -> str:
        return sha256(b"".join(map(self.words.__getitem__, words.tolist()))[:-1]).hexdigest() if len(words) else ""


class Aligner:
    """Two vocabularies opened once in each Python worker."""

    _open: dict[tuple[str, str], Aligner] = {}

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = ByteLevel(path_a), Pieces(path_b)
        self.speller = Speller(len(self.a.entries), len(self.b.entries))

    @classmethod
    def of(cls, path_a: str, path_b: str) -> Aligner:
        if (path_a, path_b) not in cls._open:
            cls._open[path_a, path_b] = cls(path_a, path_b)
        return cls._open[path_a, path_b]

    def encoded(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids on both sides; none where either side doesn't spell the text."""
        if text:
            a, b = self.a.ids(text), self.b.ids(text)
            if a is not None and b is not None:
                return a, b
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def aligned(self, pairs: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, pa.Array]:
        """Counts, digest and links of documents given by their ids on both sides."""
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
        tokens_a, tokens_b = (np.array([len(x) for x in side]) for side in zip(*pairs, strict=True))
        groups = coalesce(self.a.lengths[a], self.b.lengths[b])
        doc = np.repeat(np.arange(len(pairs)), tokens_a)[groups.first_a]  # both sides of a text end at one byte
        of, x, y, times = linked_ids(a, b, groups, doc)
        words, bounds = self.speller.spelled(a, b, groups), np.append(0, np.cumsum(tokens_a + tokens_b))
        n_links = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(n_links, doc, groups.n_a * groups.n_b)
        offsets = np.append(0, np.cumsum(np.bincount(of, minlength=len(pairs)))).astype(np.int32)
        links = pa.StructArray.from_arrays([pa.array(x << 32 | y), pa.array(times)], names=["pair", "times"])
        return {"n_a": pa.array(tokens_a), "n_b": pa.array(tokens_b),
                "n_groups": pa.array(np.bincount(doc, minlength=len(pairs))), "n_links": pa.array(n_links),
                "groups_sha256": pa.array([self.speller.digest(words[s:e]) for s, e in zip(bounds, bounds[1:])]),
                "links": pa.ListArray.from_arrays(pa.array(offsets), links)}


def aligned_texts(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``doc_id`` with token, group and link counts, the digest of the groups, and the distinct linked ids."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.of(path_a, path_b)
        for batch in batches:
            first, size, pairs = 0, 0, []
            for i, text in enumerate(batch["text"]):
                pairs.append(aligner.encoded(text.as_py()))
                size += len(pairs[-1][0])
                if size >= SLICE_TOKENS or i + 1 == len(batch):
                    columns = {"doc_id": batch["doc_id"].slice(first, len(pairs)), **aligner.aligned(pairs)}
                    yield pa.record_batch(list(columns.values()), names=list(columns))
                    first, size, pairs = i + 1, 0, []

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "links array<struct<pair: long, times: long>>")


def pair_counts(texts: DataFrame) -> DataFrame:
    """``pair, docs, best``: how many texts link two ids, and whether none links the first with another id more often."""
    counts = stored(texts.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs")),
                    "pair-counts")
    counts = counts.withColumn("id", F.shiftright("pair", 32))
    most = counts.groupBy("id").agg(F.max("docs").alias("most"))  # at most one row for each id of the vocabulary
    return counts.join(F.broadcast(most), "id").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def align(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row per row of ``documents`` (``doc_id, text``), with the columns of :func:`aligned_texts` and

    * ``n_best``: its links to the id that most documents link with the same id of side a, ties included;
    * ``count_sum``: over its links, the number of documents that link the same two ids.

    ``path_a`` names a byte-level file of the tokenizers library and ``path_b`` a sentencepiece model;
    names of special tokens are ordinary text.  Texts that are null or empty, or that one side can't
    spell again, have no tokens: counts are zero and the digest is empty.  Repeated rows count each.
    """
    texts = stored(aligned_texts(documents, path_a, path_b).withColumn("row", F.monotonically_increasing_id()),
                   "aligned-texts")
    counts = stored(pair_counts(texts), "rated-pairs")
    total = counts.agg(F.sum("docs")).first()[0] or 0
    often = F.col("docs") > total // FREQUENT_PAIRS
    links = texts.select("row", F.inline("links"))
    frequent = F.broadcast(counts.where(often))
    rated = links.join(frequent, "pair").unionByName(
        links.join(frequent, "pair", "left_anti").join(counts.where(~often), "pair"))
    sums = rated.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return texts.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
