"""Zip archives of notebooks: unpack members, set aside unreadable archives.

Each archive is one row of bytes; unpacking runs in the task that holds it.
An archive counts as readable only when every member decompresses with a
correct checksum, so members are first verified in a streaming pass (memory:
one read buffer) and only then emitted, one Arrow batch at a time.
"""

from __future__ import annotations

import sys
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle

# Functions here run in Python workers; ship them by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = "archive string, member string, size long, content binary, error string"
BATCH_BYTES = 64 << 20


def _verify(zf: zipfile.ZipFile) -> None:
    for info in zf.infolist():
        if info.is_dir():
            continue
        with zf.open(info) as fh:
            while fh.read(1 << 20):
                pass


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive, data in zip(batch["archive"], batch["data"]):
            try:
                zf = zipfile.ZipFile(io.BytesIO(data))
                _verify(zf)
            except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, ValueError,
                    RuntimeError) as err:
                yield pd.DataFrame([(archive, None, None, None, f"{type(err).__name__}: {err}")],
                                   columns=["archive", "member", "size", "content", "error"])
                continue
            rows, size = [], 0
            for info in zf.infolist():
                if info.is_dir() or info.filename.endswith("/"):
                    continue
                content = zf.read(info)
                rows.append((archive, info.filename, len(content), content, None))
                size += len(content)
                if size >= BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=["archive", "member", "size", "content", "error"])
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["archive", "member", "size", "content", "error"])


def unpack(archives: DataFrame) -> DataFrame:
    """``archive, member, size, content, error``: members of readable archives (error NULL)
    and one row per unreadable archive (member NULL, error set)."""
    return archives.select("archive", "data").mapInPandas(_unpack, MEMBER_SCHEMA)


def members(unpacked: DataFrame) -> DataFrame:
    """Member files of readable archives."""
    return unpacked.where(F.col("error").isNull()).select("archive", "member", "size", "content")


def unreadable(unpacked: DataFrame) -> DataFrame:
    """Archives that could not be read, with the error."""
    return unpacked.where(F.col("error").isNotNull()).select("archive", "error")
