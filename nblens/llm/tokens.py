"""Token ids of whole texts, as binary columns of little-endian unsigned 32-bit integers.

A text is encoded in pieces that begin at white space after something else.  The split patterns
of byte-level and word-end BPE vocabularies never join the two, so the pieces' ids put together
are those of the whole text, and a piece that a Python worker remembers is not encoded again.  Whole
columns are cut and put together as arrays, so that only their different pieces are looked up.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nblens.llm.words import SPACES, text_bytes

# Unicode's White_Space characters, which the vocabularies' split patterns call \s.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters that every split pattern takes for letters and that no normal form changes.
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
# A word of such letters ends at white space or at a mark that never joins letters, unlike "'".
_WORD = f" ?[{LETTERS}]+(?=[{WHITE_SPACE}.,;:!?#*$%&|<>()]|\\Z)"
_PIECE = re.compile(f"{_WORD}|[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
_IS_WORD = re.compile(f" ?[{LETTERS}]+").fullmatch

# About what a worker's recent pieces may take in memory, and those before them once more.
REMEMBERED_BYTES = 64 << 20
# A remembered piece takes so much beside its characters and ids.
ENTRY_BYTES = 160
LONGEST_REMEMBERED = 64
# Texts of about so many bytes are cut at once.
CUT_BYTES = 1 << 21

_SPACE, _MARK, _LETTER = (np.isin(np.arange(256), list(x)) for x in (
    SPACES, b".,;:!?#*$%&|<>()", b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def piece_starts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces begin in the UTF-8 bytes of texts: at each text, at white space and at marks after letters.

    White space that follows other white space begins no piece.  After characters that share their
    first bytes with Unicode's wider spaces there is no cut either, which only makes a piece longer.
    """
    at = np.flatnonzero((_SPACE | _MARK)[raw])
    at = at[at >= 3]
    last, second, third = (raw[at - n] for n in (1, 2, 3))
    latin = (second == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7)
    wide = (last >= 0x80) & ((second == 0xC2) | (third == 0xE1) | (third == 0xE2) | (third == 0xE3))
    begins = np.where(_SPACE[raw[at]], ~_SPACE[last] & ~wide, _LETTER[last] | latin)
    starts = np.zeros(len(raw) + 1, dtype=bool)
    starts[at[begins]] = True
    starts[bounds] = True
    return np.flatnonzero(starts[:-1])


class Memory(dict):
    """Values of ``find`` by string; short strings are remembered while they are in use."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find, self.older, self.room = find, {}, REMEMBERED_BYTES

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.find(key)
        if len(key) <= LONGEST_REMEMBERED:
            self.room -= ENTRY_BYTES + 2 * len(key) + len(found)
            if self.room < 0:
                self.older, self.room = dict(self), REMEMBERED_BYTES
                self.clear()
            self[key] = found
        return found


class Encoder:
    """Ids of texts under one vocabulary file of the tokenizers library."""

    _open: dict[str, Encoder] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.lower = self.tokenizer.model, self.tokenizer.normalizer is not None
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {n: spell(chr(n))[0][0] for n in range(256) if n == 32 or _IS_WORD(chr(n))}
        # ASCII characters in normal form, so that fewer pieces differ; 32 stands for all white space, for instance.
        self.normal = np.arange(256, dtype=np.uint8)
        if self.lower:
            self.normal[:128] = [ord(self.tokenizer.normalizer.normalize_str(chr(n))) for n in range(128)]
        self.pieces = Memory(self.piece_ids)

    @classmethod
    def of(cls, path: str) -> Encoder:
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def piece_ids(self, piece: str) -> bytes:
        if _IS_WORD(piece):  # needs no normalising or splitting, only the merges
            word = piece.lstrip(" ").lower() if self.lower else piece
            ids = [x.id for x in self.model.tokenize(word.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text in which names of special tokens are ordinary text."""
        return b"".join(map(self.pieces.__getitem__, _PIECE.findall(text)))

    def encode_special(self, text: str) -> bytes:
        """Ids of a text in which names of special tokens stand for those tokens."""
        if not any(name in text for name in self.special):
            return self.encode(text)
        self.tokenizer.encode_special_tokens = False
        try:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        finally:
            self.tokenizer.encode_special_tokens = True

    def encode_column(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """What ``encode_special`` gives for each text, nulls being empty, with ``end_id`` after it."""
        raw, bounds = text_bytes(texts)
        found, at = [pa.array([], pa.binary())], 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CUT_BYTES, "right")) - 1)
            found.append(self._encode_bytes(raw[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at], end_id))
            at = to
        ids = pa.concat_arrays(found)
        named = [pc.fill_null(pc.match_substring(texts, name), False) for name in self.special]
        rows = np.flatnonzero(np.any([x.to_numpy(zero_copy_only=False) for x in named], axis=0)) if named else []
        if len(rows):
            end = b"" if end_id is None else struct.pack("<I", end_id)
            whole = pa.array([self.encode_special(texts[int(row)].as_py()) + end for row in rows], pa.binary())
            place = np.arange(len(texts))
            place[rows] = len(texts) + np.arange(len(rows))
            ids = pa.concat_arrays([ids, whole]).take(pa.array(place))
        return ids

    def _encode_bytes(self, raw: np.ndarray, bounds: np.ndarray, end_id: int | None) -> pa.Array:
        starts, raw = piece_starts(raw, bounds), self.normal[raw]
        cuts = np.append(starts, len(raw)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(raw)]).dictionary_encode()
        known = [self.pieces[x] for x in pieces.dictionary.to_numpy(zero_copy_only=False).tolist()]
        ids, sizes = np.frombuffer(b"".join(known), dtype="<u4"), np.array([len(x) // 4 for x in known], dtype=np.int64)
        piece = pieces.indices.to_numpy()
        size = sizes[piece]
        ends = np.append(0, np.cumsum(size))
        out = ids[np.repeat((np.cumsum(sizes) - sizes)[piece] - ends[:-1], size) + np.arange(ends[-1])]
        ends = ends[np.searchsorted(starts, bounds)]
        if end_id is not None:
            out = np.insert(out, ends[1:], end_id)
            ends = ends + np.arange(len(ends))
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(out)])


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_byte_order(ids: pa.Array) -> pa.Array:
    """Each text's ids with all their first bytes first, then all second ones, and so on, which compresses better."""
    _, offsets, data = ids.buffers()
    if not data:
        return ids
    raw = np.frombuffer(data, np.uint8)
    bounds, out = np.frombuffer(offsets, np.int32)[ids.offset:ids.offset + len(ids) + 1].tolist(), np.empty_like(raw)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        out[a:b].reshape(4, -1)[:] = raw[a:b].reshape(-1, 4).T
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, offsets, pa.py_buffer(out)], offset=ids.offset)


def ids_by_byte(ids: pa.BinaryScalar) -> np.ndarray:
    """The ids of one text from what ``by_byte_order`` gives."""
    return np.frombuffer(ids.as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def token_ids(text: Column, vocabulary: str, end_id: int | None = None, by_byte: bool = False) -> Column:
    """The ids of a text, null counting as empty, with ``end_id`` after them.

    ``vocabulary`` is the path of a tokenizers file that executors can open.  Where a text holds the
    name of a special token, it gets that token's id, as from the library's own call.  With ``by_byte``
    the ids are in order of their bytes, for storing.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        ids = Encoder.of(vocabulary).encode_column(texts, end_id)
        return by_byte_order(ids) if by_byte else ids

    # Declared nondeterministic, or filters that Catalyst moves below it would encode all texts again.
    return encode.asNondeterministic()(text)


def with_token_ids(documents: DataFrame, vocabulary: str, end_id: int | None = None, by_byte: bool = False) -> DataFrame:
    """``doc_id`` and the ``ids`` of each document's whole text."""
    return documents.select("doc_id", token_ids(F.col("text"), vocabulary, end_id, by_byte).alias("ids"))
