"""Where jobs write their tables, and how a table is replaced atomically.

Tables live under a shared folder taken from the session: ``spark.checkpoint.dir``
when the cluster names one, else a folder in the session's warehouse directory.
A replaced table is written as a new version folder and becomes visible only
when a one-row commit record is added, so readers never see a half-written
table and a job that stops midway leaves the previous version in place.
Old versions are kept until they are dropped, and only by the run that wrote them.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for written tables and checkpoints.

    ``spark.checkpoint.dir`` is used when set.  Only when it is unset (local
    sessions, tests) a folder inside the warehouse directory is chosen and
    registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_nblens"
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared root and return the written table.

    Cuts the lineage: later steps read the files, so neither a second use nor a lost
    executor computes ``df`` again.  The folder stays until the shared root is cleaned.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/nblens/steps/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Version of the stored-table layout and of the rules that fill incremental
# state; a new version starts from empty state instead of merging into tables
# written under other rules.
STATE_VERSION = 3


def corpus_store_root(spark: SparkSession, data_dir: str, purpose: str = "tables") -> str:
    """A stable folder for one corpus's written tables (same corpus, same folder)."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/nblens/v{STATE_VERSION}/{digest}/{purpose}"


@dataclass(frozen=True)
class TableStore:
    """Named tables under ``root``, each replaced atomically by a commit record."""

    spark: SparkSession
    root: str
    _written: list[str] = field(default_factory=list, init=False, repr=False, compare=False)

    def _commits(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def replace(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the new contents of ``name`` and return the committed table."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        path = f"{self.root}/{name}/v={version}"
        self._written.append(path)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        record = self.spark.createDataFrame([(version, path)], "version string, path string")
        record.coalesce(1).write.mode("append").parquet(self._commits(name))
        if partition_by:
            return self.spark.read.parquet(path)
        # The schema is known, so reading back needs no footer inspection.
        return self.spark.read.schema(df.schema).parquet(path)

    def commit_log(self, name: str) -> DataFrame | None:
        """All commit records of ``name`` (``version, path`` and any extra fields), or None."""
        try:
            return self.spark.read.parquet(self._commits(name))
        except Exception as err:  # a table never written has no commit folder
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def commit(self, name: str, path: str, **fields: str) -> None:
        """Publish ``path`` as the newest version of ``name`` (one small appended record)."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        cols = {"version": version, "path": path, **fields}
        schema = ", ".join(f"{k} string" for k in cols)
        record = self.spark.createDataFrame([tuple(cols.values())], schema)
        record.coalesce(1).write.mode("append").parquet(self._commits(name))

    def new_path(self, name: str, part: str = "") -> str:
        """A fresh folder for data that a later :meth:`commit` may publish."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        return f"{self.root}/{name}/v={version}" + (f"/{part}" if part else "")

    def latest_path(self, name: str) -> str | None:
        try:
            commits = self.spark.read.parquet(self._commits(name))
        except Exception as err:  # a table never written has no commit folder
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        row = commits.orderBy(F.desc("version")).select("path").first()
        return row["path"] if row else None

    def drop_older(self, name: str) -> list[str]:
        """Delete the versions of ``name`` before the newest that this object wrote; return the paths of the others."""
        log = self.commit_log(name)
        older = [r["path"] for r in log.orderBy(F.desc("version")).select("path").collect()[1:]] if log is not None else []
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self._written:
            if path in older:
                folder = jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(conf).delete(folder, True)
        return [path for path in older if path not in self._written]

    def read(self, name: str) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None
