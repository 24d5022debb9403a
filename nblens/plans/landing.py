"""Bring the notebooks of downloaded archives into the corpus beside the files of the folder.

A file may lie in the folder and in several archives.  Its latest version is chosen by names and
times alone; only then are texts read, once, and those of the folder stay where they are unless
an archive holds a later version.  Each table is replaced as a whole, so a run that stops midway
leaves the last landing readable and can be started again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nblens.sources import archives as ar
from nblens.sources.store import TableStore, stored

NOTEBOOK_NAME = r"(?:^|/)nb_[0-9]+\.ipynb\z"
INDEX_MEMBER = "csv/notebooks.csv"
FOLDER = "folder"


def index_lines(members: DataFrame) -> DataFrame:
    """``archive, i, nb_id, repo_id``: the lines of each archive's own ``csv/notebooks.csv``, repeats included."""
    text = F.make_valid_utf8(F.col("content").cast("string"))
    lines = (members.where(F.col("member") == INDEX_MEMBER)
             .select("archive", F.posexplode(F.split(text, "\\r?\\n", -1)).alias("i", "line"))
             .where((F.col("i") > 0) & (F.trim("line") != "")))
    fields = F.split(F.col("line"), ",", -1)
    rows = lines.select("archive", "i", F.trim(fields[0]).try_cast("bigint").alias("nb_id"),
                        F.trim(F.get(fields, 1)).try_cast("bigint").alias("repo_id"))
    return rows.where(F.col("nb_id").isNotNull())


def latest_versions(folder: DataFrame, packed: DataFrame) -> DataFrame:
    """The version of each path to land, from ``path, modified_at, place`` and ``path, modified_at, archive, member``.

    The latest wins; ties go to the folder, then to the smallest archive and member name.
    """
    def version(archive: Column, member: Column, place: Column) -> Column:
        return F.struct((-F.unix_micros("modified_at")).alias("age"), archive.isNotNull().alias("packed"),
                        archive.alias("archive"), member.alias("member"), place.alias("place"))

    none = F.lit(None).cast("string")
    no_place = F.lit(None).cast(folder.schema["place"].dataType)
    versions = folder.select("path", version(none, none, F.col("place")).alias("v")).unionByName(
        packed.select("path", version(F.col("archive"), F.col("member"), no_place).alias("v")))
    return versions.groupBy("path").agg(F.min("v").alias("v")).select("path", "v.*")


def land(files: DataFrame, archives: DataFrame, index: DataFrame, store: TableStore) -> DataFrame:
    """Write and return ``landed_notebooks``: ``path, source, modified_at, content, size, content_sha256``.

    ``files`` is a table of ``path, content, modified_at`` read from files, ``archives`` has
    ``archive, modified_at, data`` and ``index`` has ``nb_id, repo_id``.  ``source`` is "folder" or an
    archive's name.  Size and digest are those of a file's own bytes; bytes that aren't UTF-8 are
    replaced in ``content``.  Also written are ``landed_index``, the index with the lines of every
    readable archive, and ``archive_quarantine``, the archives that can't be read.
    """
    unpacked = store.replace("archive_members", ar.unpack(archives))
    store.replace("archive_quarantine", ar.unreadable(unpacked).distinct())
    members = ar.members(unpacked)

    lines = index_lines(members).distinct().select("nb_id", "repo_id")  # an archive listed twice counts once
    store.replace("landed_index", index.select("nb_id", "repo_id").unionByName(lines))

    times = archives.groupBy("archive").agg(F.max("modified_at").alias("modified_at"))
    packed = members.where(F.col("member").rlike(NOTEBOOK_NAME)).withColumn("path", F.substring_index("member", "/", -1))
    placed = files.withColumn("place", F.struct("_metadata.file_path", "_metadata.row_index"))
    folder = placed.select("path", "modified_at", "place")
    chosen = stored(latest_versions(folder, packed.select("path", "archive", "member").join(times, "archive")), "latest-versions")

    # Few files of the folder are outdated, so their places go to the texts and not the texts to them.
    outdated = folder.join(chosen.where(~F.col("packed")), ["path", "place"], "left_anti").select("place")
    size, digest = F.octet_length("content").cast("long"), F.sha2(F.col("content").cast("binary"), 256)
    kept = placed.join(outdated, "place", "left_anti").select(
        "path", F.lit(FOLDER).alias("source"), "modified_at", "content", size.alias("size"), digest.alias("content_sha256"))
    wanted = chosen.where("packed").select("archive", "member")
    added = (packed.join(wanted, ["archive", "member"], "left_semi").join(times, "archive")
             .select("path", F.col("archive").alias("source"), "modified_at",
                     F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
                     size.alias("size"), digest.alias("content_sha256")))
    # A name may stand twice in one archive, or an archive twice in the list.
    rest = [c for c in added.columns if c != "path"]
    added = added.groupBy("path").agg(F.min_by(F.struct(*rest), "content_sha256").alias("v")).select("path", "v.*")
    return store.replace("landed_notebooks", kept.unionByName(added))
