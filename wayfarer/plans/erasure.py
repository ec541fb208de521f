"""Erasing users from an archive by rewriting only the files that hold them.

The users' rows lie in some of an archive's files. Those are found with a scan
of two columns, written anew without the rows, and replaced in one step: the
next version of the archive lists the untouched files where they are and the new
ones. Until that list is written, readers see the archive as it was. The
replaced files still hold the users, so they are handed back for deletion.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer import session
from wayfarer.plans import archive


@dataclass
class Erasure:
    receipt: DataFrame  #: (userId, removed), a row per user asked for
    replaced: list[str]  #: files that are no longer part of the archive but still hold erased rows


def _in_root(path: str) -> str:
    """A data file's name below the archive's root: version folder and file."""
    return "/".join(path.rsplit("/", 2)[1:])


def erase_users(spark: SparkSession, root: str, user_ids: Iterable[int]) -> Erasure:
    """Remove all rows of the given users from the versioned archive at ``root``.

    All other rows stay as they are, as often as they occur. Users without rows
    get a receipt of 0, an id given twice counts once, and if no row is to go
    the archive isn't touched. The caller deletes the files named in
    ``replaced`` once no reader of the old version is left; until then they are
    the only ones with erased rows.
    """
    users = sorted({int(u) for u in user_ids})
    asked = spark.createDataFrame([(u,) for u in users], "userId int")
    listed = F.coalesce(F.col("userId").isin(users), F.lit(False))
    # One row per file and erased user, whatever the size of the archive.
    found = session.checkpointed(
        archive.read_versioned(spark, root).where(listed)
        .groupBy(F.col("_metadata.file_path").alias("file"), "userId").agg(F.count("*").alias("rows"))
    )
    removed = found.groupBy("userId").agg(F.sum("rows").alias("removed"))
    receipt = asked.join(removed, "userId", "left").select("userId", F.coalesce("removed", F.lit(0)).alias("removed"))
    holding = sorted(r.file for r in found.select("file").distinct().toLocalIterator())
    if holding:
        gone = {_in_root(path) for path in holding}
        files = [path for part in archive.version_paths(spark, root) for path, _ in session.data_files(spark, part)]
        kept = [name for name in map(_in_root, files) if name not in gone]
        archive.write_version(archive.read_archive(spark, *holding).where(~listed), root, kept_files=kept)
    return Erasure(receipt, holding)
