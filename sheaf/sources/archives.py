"""ZIP archives expanded into one row per member, placed under a folder named after the archive.

The archives are found by the distributed tree listing (no archive bytes are read by it)
and their paths spread over tasks.  Each task opens its archives and
reads only the central directory, so member sizes come without inflating any member.  The
archives must sit on storage every executor mounts as a POSIX path.
"""

from __future__ import annotations

import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.sources.listing import file_inventory

MEMBER_SCHEMA = "archive string, member string, size long, error string"

# rows handed back to Spark at a time, so an archive with millions of members stays bounded
MEMBER_CHUNK = 10_000


def list_archives(spark: SparkSession, root: str, suffix: str = ".zip") -> DataFrame:
    """``path`` of every file under ``root`` whose name ends with ``suffix`` (hidden names included)."""
    listed = file_inventory(spark, [root])
    return listed.where(~F.col("is_dir") & F.col("name").endswith(suffix)).select("path")


def _members(batches):
    for pdf in batches:
        for archive in pdf["path"]:
            rows = []
            try:
                with zipfile.ZipFile(archive) as zf:
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        rows.append((archive, info.filename, info.file_size, None))
                        if len(rows) >= MEMBER_CHUNK:
                            yield pd.DataFrame(rows, columns=["archive", "member", "size", "error"])
                            rows = []
            except (zipfile.BadZipFile, OSError, EOFError, ValueError) as exc:
                rows = [(archive, None, None, f"{type(exc).__name__}: {exc}")]
            if rows:
                yield pd.DataFrame(rows, columns=["archive", "member", "size", "error"])


def archive_folder(archive):
    """Folder beside the archive named after its cleaned file name.

    Characters other than ASCII letters, digits and '.' become '.', runs of dots collapse,
    leading dots go, and a final '.zip' is dropped.
    """
    name = F.regexp_extract(archive, r"([^/]*)$", 1)
    parent = F.regexp_extract(archive, r"^(.*)/[^/]*$", 1)
    cleaned = F.regexp_replace(F.regexp_replace(name, r"[^A-Za-z0-9.]", "."), r"\.{2,}", ".")
    cleaned = F.regexp_replace(F.regexp_replace(cleaned, r"^\.+", ""), r"\.zip$", "")
    return F.concat(parent, F.lit("/"), cleaned)


def archive_members(paths: DataFrame) -> DataFrame:
    """``archive, folder, member_path, size, error`` for every member of every archive in ``paths``.

    A damaged or unreadable archive gives one row with ``member_path`` NULL and ``error`` set.
    """
    n = max(1, paths.sparkSession.sparkContext.defaultParallelism * 2)
    members = paths.select("path").distinct().repartition(n, "path").mapInPandas(_members, MEMBER_SCHEMA)
    folder = archive_folder(F.col("archive"))
    return members.select(
        "archive",
        folder.alias("folder"),
        F.when(F.col("member").isNotNull(), F.concat(folder, F.lit("/"), F.col("member"))).alias("member_path"),
        F.col("size").cast("bigint").alias("size"),
        "error",
    )
