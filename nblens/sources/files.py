"""Raw file inputs: notebook and metadata folders, and the CSV index files.

Notebook and metadata files are read whole with the ``binaryFile`` source
(one row per file, content as bytes) and decoded as UTF-8; invalid byte
sequences become U+FFFD.  Spark's file scans skip zero-length files, so
``include_empty`` adds them back from the scan's own file listing (their
content is the empty string); only the names of empty files pass through the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nblens.functions.paths import notebook_id, repo_id


def _path_key(path: F.Column) -> F.Column:
    """A path with the slashes after its scheme collapsed ('file:///a' and 'file:/a' compare equal)."""
    return F.regexp_replace(path, "^([A-Za-z][A-Za-z0-9+.-]*):/+", "$1:/")


def _base_name(path: F.Column) -> F.Column:
    return F.substring_index(path, "/", -1)


def read_whole_files(spark: SparkSession, root: str, glob: str, include_empty: bool = True) -> DataFrame:
    """``path`` (base name), ``full_path``, ``content`` (string), ``modified_at`` for files under ``root``."""
    reader = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true"))
    raw = reader.load(root)
    files = raw.select(F.col("path").alias("full_path"),
                       F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
                       F.col("modificationTime").alias("modified_at"))
    if include_empty:
        listed = raw.inputFiles()
        read_paths = raw.select(_path_key(F.col("path")).alias("key"))
        candidates = spark.createDataFrame([(p,) for p in listed], "full_path string")
        empty_paths = (candidates.withColumn("key", _path_key(F.col("full_path")))
                       .join(read_paths, "key", "left_anti").select("full_path"))
        empty = _with_times(spark, empty_paths)
        files = files.unionByName(empty)
    return files.select(_base_name(F.col("full_path")).alias("path"), "full_path", "content", "modified_at")


def _with_times(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """Empty files with their modification times, looked up through the Hadoop file system."""
    rows = paths.collect()
    if not rows:
        return spark.createDataFrame([], "full_path string, content string, modified_at timestamp")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    import datetime
    for row in rows:
        p = jvm.org.apache.hadoop.fs.Path(row["full_path"])
        millis = p.getFileSystem(conf).getFileStatus(p).getModificationTime()
        out.append((row["full_path"], "", datetime.datetime.fromtimestamp(millis / 1000, datetime.timezone.utc)))
    return spark.createDataFrame(out, "full_path string, content string, modified_at timestamp")


def scan_notebook_folder(spark: SparkSession, root: str, include_empty: bool = True) -> DataFrame:
    """Notebook files ``nb_<id>.ipynb`` under ``root``: ``nb_id, path, content, modified_at``."""
    files = read_whole_files(spark, root, "*.ipynb", include_empty)
    return (files.select(notebook_id(F.col("path")).alias("nb_id"), "path", "content", "modified_at")
            .where(F.col("nb_id").isNotNull()))


def scan_metadata_folder(spark: SparkSession, root: str) -> DataFrame:
    """Repository metadata files ``repo_<id>.json`` under ``root``: ``repo_id, content``."""
    files = read_whole_files(spark, root, "*.json", include_empty=True)
    return files.select(repo_id(F.col("path")).alias("repo_id"), "content").where(F.col("repo_id").isNotNull())


def _csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    # Quoted fields may hold doubled quotes; every column is read as text.
    return (spark.read.option("header", "true").option("escape", '"').option("multiLine", line_breaks)
            .option("inferSchema", "false").csv(path))


def scan_notebook_index(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """``nb_id, repo_id`` from a notebook index CSV (header ``nb_id,repo_id``).

    With ``line_breaks`` quoted fields may hold some; one task then reads each file.
    """
    df = _csv(spark, path, line_breaks)
    return df.select(F.col("nb_id").try_cast("bigint").alias("nb_id"), F.col("repo_id").try_cast("bigint").alias("repo_id"))


def scan_repository_index(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """``repo_id, owner_login`` from a repository index CSV.

    With ``line_breaks`` quoted fields may hold some; one task then reads each file.
    """
    df = _csv(spark, path, line_breaks)
    return df.select(F.col("repo_id").try_cast("bigint").alias("repo_id"), F.col("owner_login"))


def scan_library_catalog(spark: SparkSession, path: str) -> DataFrame:
    """``library`` from a catalog CSV whose header names the column ``Libraries``."""
    df = _csv(spark, path)
    name = next((c for c in df.columns if c.lower() == "libraries"), df.columns[0])
    return df.select(F.col(name).alias("library"))
